"""The quality report counts right and takes little work."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import jobs
from pitwall.functions.keys import surrogate_key
from pitwall.plans import quality
from pitwall.plans.staging import STAGERS
from pitwall.schemas import FEEDS

NOON = dt.datetime(2024, 5, 19, 12)


@pytest.mark.parametrize("model", sorted(quality.HASHED_COLUMNS))
def test_ids_are_hashes_of_the_declared_columns(spark, model):
    feed = model.removeprefix("stage_")
    value = {T.StringType(): "x", T.TimestampType(): NOON, T.BooleanType(): True,
             T.DoubleType(): 1.5}
    full = tuple(value.get(f.dataType, n) if not isinstance(f.dataType, T.ArrayType) else None
                 for n, f in enumerate(FEEDS[feed]))
    empty = ("y", *[None] * (len(full) - 1))
    staged = STAGERS[feed](spark.createDataFrame([full, empty], FEEDS[feed]))
    columns = quality.HASHED_COLUMNS[model]
    assert {type(staged.schema[c].dataType) for c in columns} <= {T.LongType, T.TimestampType}
    key = dict(quality.UNIQUE_COLUMNS)[model]
    again = surrogate_key(staged.schema, *columns)
    assert staged.where(F.col(key) == again).count() == 2


def test_repeats_and_nulls_count_the_same_either_way(spark):
    # Made-up samples: one is there three times under other keys, one twice without any
    # value, one twice without a car number, and one in two versions.
    places = [(1, 4, NOON)] * 3 + [(None, None, None)] * 2 + [(1, None, NOON)] * 2
    rows = [(str(n), 1, 1, *place) for n, place in enumerate(places)]
    rows += [("v", 1, 1, 1, 44, NOON), ("v", 2, 1, 1, 44, NOON)]
    raw = spark.createDataFrame([(*r, *[0] * 6) for r in rows], FEEDS["car_data"])
    staged = STAGERS["car_data"](raw)
    count = lambda **how: {(r.check_name, r.column_name): r.failures for r in
                           quality.model_check_counts("stage_car_data", staged, **how).collect()}
    assert count(staged_here=True) == count() == {
        ("unique", "telemetry_id"): 3, ("not_null", "telemetry_id"): 0,
        ("not_null", "session_key"): 2, ("not_null", "driver_number"): 4,
        ("not_null", "recorded_at"): 2}
    none = quality.model_check_counts("stage_car_data", staged.limit(0), staged_here=True)
    assert {r.failures for r in none.collect()} == {0}


def test_report_shuffles_no_hashes_of_telemetry(spark, small):
    plan = jobs.build_quality_report(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_key" in plan
    assert "hashpartitioning(telemetry_id" not in plan


def test_report_stages_the_calendar_and_rosters_once(spark, small):
    files = jobs.build_quality_report(spark, small).inputFiles()
    assert any("raw_laps" in f for f in files)
    assert not [f for f in files if "raw_sessions" in f or "raw_drivers" in f]


def test_report_over_empty_feeds_has_every_check(spark, small, tmp_path):
    for feed, raw in jobs.Feeds(spark, small).present().items():
        raw.limit(0).write.parquet(str(tmp_path / f"raw_{feed}.parquet"))
    report = jobs.build_quality_report(spark, str(tmp_path)).collect()
    assert len(report) == 64 and {r.failures for r in report} == {0}
