"""Run log, pointer upserts, current objects and backfill planning."""

import datetime as dt

from pitwall.plans import manifest
from pitwall.schemas import INGEST_OBJECTS

T0 = dt.datetime(2024, 5, 1)


def obj(run, ds, year, rnd, stype, status="success", minutes=0, uri=None):
    return (run, "live_timing", ds, year, rnd, stype, status, 10, uri or f"u/{run}/{ds}",
            "x", "1.0", None, T0 + dt.timedelta(minutes=minutes))


def test_upsert_null_round_matches_minus_one_and_keeps_stored_key(spark):
    rows = [obj("r1", "laps", 2024, -1, "Race", minutes=1),
            obj("r2", "laps", 2024, None, "Race", minutes=2),
            obj("r3", "laps", 2024, None, "race", minutes=3),
            obj("r4", "laps", 2024, None, None, minutes=4),
            obj("r5", "laps", 2024, None, "", minutes=5),
            obj("r6", "laps", 2024, 3, "Race", status="error", minutes=6)]
    updates = spark.createDataFrame(rows, INGEST_OBJECTS)
    got = {(r.round, r.session_type): r.latest_ingest_run_id
           for r in manifest.upsert_latest_objects(None, updates).collect()}
    assert got == {(-1, "Race"): "r2", (None, "race"): "r3", (None, None): "r5"}


def test_upsert_onto_existing_pointer(spark):
    first = manifest.upsert_latest_objects(
        None, spark.createDataFrame([obj("r1", "laps", 2024, 1, None, minutes=1)],
                                    INGEST_OBJECTS))
    later = spark.createDataFrame([obj("r0", "laps", 2024, 1, None, minutes=9),
                                   obj("r9", "pit", 2024, 1, None, minutes=2)],
                                  INGEST_OBJECTS)
    got = {(r.dataset, r.latest_ingest_run_id)
           for r in manifest.upsert_latest_objects(first, later).collect()}
    assert got == {("laps", "r0"), ("pit", "r9")}


def test_upsert_keeps_the_stored_key(spark):
    stored = manifest.upsert_latest_objects(None, spark.createDataFrame(
        [obj("r1", "laps", 2024, -1, "", minutes=1)], INGEST_OBJECTS))
    update = spark.createDataFrame([obj("r2", "laps", 2024, None, None, minutes=2)],
                                   INGEST_OBJECTS)
    row = manifest.upsert_latest_objects(stored, update).first()
    assert (row["round"], row.session_type, row.latest_ingest_run_id) == (-1, "", "r2")


def test_read_current_objects_keeps_retries_of_latest_run(spark):
    rows = [obj("r1", "laps", 2024, 1, "Race", minutes=1),
            obj("r2", "laps", 2024, 1, "Race", minutes=2, uri="a"),
            obj("r2", "laps", 2024, 1, "Race", minutes=3, uri="b"),
            obj("r3", "laps", 2024, 1, "Race", status="error", minutes=4)]
    objects = spark.createDataFrame(rows, INGEST_OBJECTS)
    pointer = manifest.upsert_latest_objects(None, objects)
    got = sorted(r.uri for r in manifest.read_current_objects(objects, pointer).collect())
    assert got == ["a", "b"]


def test_log_runs_counts_distinct_datasets(spark):
    rows = [obj("r1", "laps", 2024, 1, "Race", minutes=1),
            obj("r1", "laps", 2024, 1, "Race", minutes=5),
            obj("r1", "pit", 2024, 1, "Race", status="quarantined", minutes=3)]
    runs = manifest.log_ingest_runs(spark.createDataFrame(rows, INGEST_OBJECTS)).collect()
    assert len(runs) == 1
    r = runs[0]
    assert (r.datasets_processed, r.status) == (2, "partial")
    assert r.start_time == r.end_time == T0 + dt.timedelta(minutes=5)


def test_pending_slices_brute_force(spark):
    slices = [("s", "laps", y, r) for y in (2023, 2024, 2025) for r in (None, 1, 2, 3)]
    slices += [("s", "pit", 2024, 1), ("s", "wx", 2024, 5)]
    cps = [("s", "laps", 2024, 2, T0), ("s", "pit", 2024, None, T0)]
    sdf = spark.createDataFrame(slices, "source string, dataset string, year long, round long")
    cdf = spark.createDataFrame(cps, "source string, dataset string, last_completed_year long,"
                                     " last_completed_round long, updated_at timestamp")
    got = {tuple(r) for r in manifest.pending_slices(sdf, cdf).collect()}
    cp = {(s, d): (y, r) for s, d, y, r, _ in cps}
    want = set()
    for s, d, y, r in slices:
        if (s, d) not in cp:
            want.add((s, d, y, r))
            continue
        cy, cr = cp[(s, d)]
        if y > cy or (y == cy and r is not None and cr is not None and r > cr):
            want.add((s, d, y, r))
    assert got == want
