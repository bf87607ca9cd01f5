"""The full rebuild writes the fourteen marts, reruns identically and runs
every declared check after writing."""

import datetime as dt

import pytest

from pitwall import jobs
from pitwall.schemas import FEEDS


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_rebuild_counts_equal_queries_and_rerun_is_identical(spark, small, tmp_path):
    wh = str(tmp_path / "wh")
    counts = {r.mart: r.rows for r in
              jobs.rebuild_marts(spark, small, wh, fail_on_check=False).collect()}
    assert list(counts) == jobs.MARTS
    for name in jobs.MARTS:
        assert counts[name] == getattr(jobs, f"build_{name}")(spark, small).count(), name
    before = {n: _rows(spark.read.parquet(f"{wh}/{n}")) for n in jobs.MARTS}
    jobs.rebuild_marts(spark, small, wh, fail_on_check=False)
    after = {n: _rows(spark.read.parquet(f"{wh}/{n}")) for n in jobs.MARTS}
    assert before == after
    assert spark.table("stg_laps").count() > 0


def test_rebuild_fails_on_dirty_data_but_keeps_tables(spark, odd, tmp_path):
    wh = str(tmp_path / "wh")
    with pytest.raises(jobs.QualityCheckFailed) as info:
        jobs.rebuild_marts(spark, odd, wh)
    assert info.value.report.where("failures > 0").count() > 0
    for name in jobs.MARTS:
        spark.read.parquet(f"{wh}/{name}").count()


def test_quality_report_agrees_with_check_queries(spark, odd):
    report = {(r.model, r.check_name, r.column_name): r.failures
              for r in jobs.build_quality_report(spark, odd).collect()}
    unique = jobs.build_check_unique_keys(spark, odd).groupBy(
        "model", "column_name").count().collect()
    for r in unique:
        assert report[(r.model, "unique", r.column_name)] == r["count"]
    for r in jobs.build_check_required_not_null(spark, odd).collect():
        assert report[(r.model, "not_null", r.column_name)] == r.null_rows
    assert report[("stage_laps", "lap_times_positive", None)] == \
        jobs.build_check_lap_times_positive(spark, odd).count()
    assert report[("fct_lap_analysis", "no_orphan_laps", None)] == \
        jobs.build_check_no_orphan_laps(spark, odd).count()
    assert report[("agg_season_standings", "points_non_negative", None)] == \
        jobs.build_check_points_non_negative(spark, odd).count()
    outside = {(r.model, r.column_name): 0 for r in
               jobs.build_check_accepted_values(spark, odd).collect()}
    for r in jobs.build_check_accepted_values(spark, odd).collect():
        outside[(r.model, r.column_name)] += r.rows
    for (model, column), rows in outside.items():
        assert report[(model, "accepted_values", column)] == rows
    assert len(report) == 18 + 41 + 2 + 3


def test_every_present_feed_is_staged_and_checked(spark, small, tmp_path):
    for feed, raw in jobs.Feeds(spark, small).present().items():
        raw.write.parquet(str(tmp_path / f"raw_{feed}.parquet"))
    # Made-up places on the track, one without a car number.
    t = dt.datetime(2024, 5, 19, 12)
    spots = [("a", 1, 1, 9158, 4, t, 1, 2, 3), ("b", 1, 1, 9158, None, t, 1, 2, 3)]
    spark.createDataFrame(spots, FEEDS["location"]).write.parquet(
        str(tmp_path / "raw_location.parquet"))
    jobs.rebuild_marts(spark, str(tmp_path), str(tmp_path / "wh"), fail_on_check=False)
    assert spark.table("stg_location").count() == 2
    report = spark.read.parquet(str(tmp_path / "wh" / "quality_report"))
    found = {(r.check_name, r.column_name): r.failures
             for r in report.where("model = 'stage_location'").collect()}
    assert found == {("unique", "location_id"): 0, ("not_null", "location_id"): 0,
                     ("not_null", "session_key"): 0, ("not_null", "driver_number"): 1}
