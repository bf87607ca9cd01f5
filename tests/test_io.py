"""Sinks and sources: round trips, layouts and reruns."""

import datetime as dt
import glob
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.schemas import FEEDS, required_columns
from pitwall.sources.feeds import Feeds, read_delivered, read_feed, write_feed, write_feed_table


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_write_feed_partitions_by_day_and_appends(spark, small, tmp_path):
    raw = read_feed(spark, small, "position")
    path = str(tmp_path / "position")
    write_feed(raw, path)
    back = spark.read.parquet(path)
    cols = FEEDS["position"].fieldNames()
    assert _multiset(back.select(*cols)) == _multiset(raw)
    assert back.where(F.to_date("date") != F.col("day")).count() == 0
    days_before = set(os.listdir(path))
    write_feed(raw.limit(5), path)
    assert set(os.listdir(path)) >= days_before
    assert spark.read.parquet(path).count() == raw.count() + 5


def test_read_feed_typed_keeps_every_row(spark, odd):
    typed = jobs.build_read_feed_typed(spark, odd)
    assert typed.columns == FEEDS["laps"].fieldNames()
    assert typed.count() == spark.read.parquet(f"{odd}/raw_laps.parquet").count()


def test_land_slices_round_trip(spark, small, tmp_path):
    out = str(tmp_path / "land")
    slices = jobs.build_land_raw_slices(spark, small, out, "live_timing", "20240519T120000Z")
    rows = slices.collect()
    assert rows and all("ingest_run_id=20240519T120000Z" in r.uri for r in rows)
    total = 0
    for r in rows:
        back = spark.read.parquet(r.uri)
        assert back.columns == FEEDS["laps"].fieldNames()
        assert back.count() == r.rows
        total += r.rows
        if r.session_type is None:
            assert "session=" not in r.uri
    cur = jobs.current_session_slices(read_feed(spark, small, "sessions"))
    want = (read_feed(spark, small, "laps").join(cur, "session_key")
            .where(F.col("slice_year").isNotNull()).count())
    assert total == want
    again = jobs.build_land_raw_slices(spark, small, out, "live_timing", "20240601T000000Z")
    assert again.count() == slices.count()
    for r in rows:
        assert spark.read.parquet(r.uri).count() == r.rows


def test_ingest_batch_logs_and_moves_pointer(spark, small, tmp_path):
    root = str(tmp_path / "ingest")
    laps = read_feed(spark, small, "laps")
    ok = jobs.ingest_feed_batch(laps, root, "live_timing", "laps", 2024, 3, "Race",
                                "20240519T120000Z", required_columns("laps")).first()
    assert ok.status == "success" and ok.row_count == laps.count()
    assert ok.uri.endswith("/ingest_run_id=20240519T120000Z/part-000.parquet")
    assert ok.checksum == hashlib.md5(ok.uri.encode()).hexdigest()
    assert spark.read.parquet(ok.uri).count() == laps.count()
    bad = jobs.ingest_feed_batch(laps.drop("lap_number"), root, "live_timing", "laps",
                                 2024, 3, "Race", "20240519T130000Z",
                                 required_columns("laps")).first()
    assert bad.status == "quarantined" and bad.error_message.startswith("Missing")
    assert spark.read.parquet(f"{root}/manifest/ingest_objects").count() == 2
    assert spark.read.parquet(f"{root}/manifest/ingest_runs").count() == 2
    again = jobs.ingest_feed_batch(laps, root, "live_timing", "laps", 2024, 3, "Race",
                                   "20240519T120000Z", required_columns("laps")).first()
    assert again.row_count == ok.row_count  # a rerun replaces its log rows
    assert spark.read.parquet(f"{root}/manifest/ingest_objects").count() == 2
    assert spark.read.parquet(f"{root}/manifest/ingest_runs").count() == 2
    pointer = jobs.read_pointer(spark, f"{root}/manifest/latest_objects").collect()
    assert [p.latest_ingest_run_id for p in pointer] == ["20240519T120000Z"]


def test_export_overwrites_only_exported_folders(spark, medium, tmp_path):
    out = str(tmp_path / "export")
    keep = os.path.join(out, "collection=laps", "year=1999", "meeting=1", "session=1")
    os.makedirs(keep)
    spark.range(3).write.parquet(os.path.join(keep, "data"))
    report = jobs.build_export_recent_sessions(spark, medium, out).collect()
    assert os.path.exists(os.path.join(keep, "data"))
    assert report and all(r.rows > 0 for r in report)
    for r in report:
        if r.session_key is None:
            path = f"{out}/collection={r.collection}/year={r.year}/meeting={r.meeting_key}"
        else:
            path = (f"{out}/collection={r.collection}/year={r.year}/meeting={r.meeting_key}"
                    f"/session={r.session_key}")
        assert spark.read.parquet(path).count() == r.rows
    again = jobs.build_export_recent_sessions(spark, medium, out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, report))


def test_team_colour_lookup(spark, small):
    out = jobs.build_load_team_colors(spark, small).collect()
    assert out and all(r.hex_color is None or r.hex_color.startswith("#") for r in out)


def test_run_log_appends(spark, small, tmp_path):
    path = str(tmp_path / "runs")
    first = jobs.build_log_ingest_runs(spark, small, path).count()
    jobs.build_log_ingest_runs(spark, small, path)
    assert spark.read.parquet(path).count() == 2 * first


def test_pointer_snapshots_never_overwrite(spark, small, tmp_path):
    base = str(tmp_path / "pointer")
    one = jobs.build_upsert_latest_objects(spark, small, base).count()
    two = jobs.build_upsert_latest_objects(spark, small, base).count()
    assert one == two
    assert len([d for d in os.listdir(base) if d.startswith("snapshot=")]) == 2


def test_observed_required_nulls_match_the_report(spark, odd):
    from pitwall.sources.feeds import observe_required_nulls, required_null_report

    laps = read_feed(spark, odd, "laps")
    observed, obs = observe_required_nulls(laps, "laps", "laps_nulls_test")
    assert observed.count() == laps.count()
    report = {r.column_name: r.null_rows
              for r in required_null_report(laps, "laps").collect()}
    assert {k: v for k, v in obs.get.items() if v} == report


def test_delivered_columns_show_what_a_file_lacks(spark, small, tmp_path):
    read_feed(spark, small, "laps").drop("lap_number").write.parquet(
        str(tmp_path / "raw_laps.parquet"))
    delivered = read_delivered(spark, str(tmp_path), "laps")
    assert jobs.contract_violations({"laps": ("laps", delivered.columns)})[0][1] == "quarantined"
    assert list(Feeds(spark, str(tmp_path)).present()) == ["laps"]


@pytest.mark.parametrize("feed", ["laps", "weather", "position", "sessions"])
def test_feed_tables_keep_every_version_in_their_layout(spark, medium, tmp_path, feed):
    raw, path = read_feed(spark, medium, feed), str(tmp_path / feed)
    merge_small = "spark.sql.adaptive.coalescePartitions.enabled"  # would leave one file
    spark.conf.set(merge_small, False)
    write_feed_table(raw.repartition(3), feed, path)
    spark.conf.unset(merge_small)
    table = spark.read.parquet(path)
    assert ("day" in table.columns) == (feed == "position")
    assert table.select(raw.columns).exceptAll(raw).isEmpty() and table.count() == raw.count()
    if feed in ("laps", "weather"):  # a file covers few sessions
        files = table.groupBy(F.input_file_name()).agg(F.count_distinct("session_key").alias("n"))
        sessions = table.select("session_key").distinct().count()
        assert files.count() > 1 and files.agg(F.max("n")).first()[0] < sessions
