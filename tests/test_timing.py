"""Lap timing in detail: equal to DuckDB statements, and the cases the tables lack."""

import datetime as dt
import random

import pytest
from pitwall.operators.intervals import match_intervals
from pitwall.plans import timing
from pitwall.plans.sql import oracle_queries
from pitwall.plans.staging import StagedFeeds
from pitwall.schemas import FEEDS

START = dt.datetime(2024, 5, 19, 13)


def _at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def _feed(spark, name, *rows):
    """Made-up rows of a feed; columns that a row leaves out are null."""
    names = FEEDS[name].fieldNames()
    rows = [{"_key": f"k{i}", "_id": 1, "session_key": 7, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], FEEDS[name])


def test_intervals_of_any_length_hold_the_same_points_as_by_comparing_all(spark):
    rng = random.Random(4)
    points = [(rng.randint(0, 2), _at(rng.uniform(-2e5, 2e5))) for _ in range(300)] + [(1, None)]
    spans = [(i % 3, i, _at(start := rng.uniform(-2e5, 2e5)), _at(start + 10 ** rng.uniform(-1, 6)))
             for i in range(80)] + [(1, 80, _at(0), None), (2, 81, _at(5), _at(5)),
                                    (0, 82, None, _at(9)), (None, 83, _at(0), _at(9))]
    points += [(key, end) for key, _, _, end in spans[:9]] + [(k, s) for k, _, s, _ in spans[:9]]
    got = match_intervals(spark.createDataFrame(points, "k int, t timestamp"),
                          spark.createDataFrame(spans, "k int, i int, a timestamp, b timestamp"),
                          ["k"], "t", "a", "b").select("k", "t", "i").collect()
    want = [(k, t, i) for k, t in points for key, i, a, b in spans
            if k == key and t and a and a <= t and (b is None or t < b)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_overlapping_laps_share_samples(spark):
    laps = _feed(spark, "laps", *({"driver_number": 1, "lap_number": n, "date_start": _at(start),
                                   "lap_duration": seconds} for n, start, seconds in (
        (1, 0, 90.0), (2, 80, 90.0), (3, 170, None), (4, None, 90.0), (5, 300, float("inf")))))
    samples = _feed(spark, "car_data", *({"driver_number": 1, "date": _at(t), "speed": v}
                                         for t, v in ((0, 10), (85, 20), (90, None), (170, 40))))
    staged = StagedFeeds({"laps": laps, "car_data": samples})
    rows = timing.telemetry_by_lap(staged.laps, staged.car_data).collect()
    assert {r.lap_number: (r.samples, r.avg_speed_kmh, r.max_speed_kmh) for r in rows} == {
        1: (2, 15.0, 20), 2: (2, 20.0, 20), 3: (0, None, None), 4: (0, None, None),
        5: (0, None, None)}


def test_phases_change_with_the_latest_announcement(spark):
    sessions = _feed(spark, "sessions", {"session_type": "Qualifying"})
    control = _feed(spark, "race_control", *({"date": _at(t), "qualifying_phase": phase}
                                             for t, phase in ((10, 1), (50, 2), (50, 3), (60, None),
                                                              (None, 3), (70, 0))))
    laps = _feed(spark, "laps", *({"driver_number": d, "lap_number": n, "date_start": _at(t),
                                   "lap_duration": seconds} for d, n, t, seconds in (
        (1, 1, 5, 80.0), (2, 1, 49, 80.0), (1, 2, 50, 79.0), (2, 2, 65, 78.0), (2, 3, 70, 90.0))))
    staged = StagedFeeds({"sessions": sessions, "race_control": control, "laps": laps})
    rows = timing.qualifying_phase_times(staged.sessions, staged.laps, staged.race_control)
    assert {(r.driver_number, r.phase): (r.timed_laps, r.phase_rank, r.gap_to_fastest_seconds)
            for r in rows.collect()} == {(1, 1): (1, 1, 0.0), (2, 1): (2, 1, 0.0),
                                         (1, 3): (1, 2, 1.0), (2, 3): (1, 1, 0.0)}


def test_chart_with_ties_missing_times_and_lapped_drivers(spark):
    sessions = _feed(spark, "sessions", {"session_type": "Race", "is_cancelled": False})
    laps = _feed(spark, "laps", *({"driver_number": d, "lap_number": n, "date_start": _at(t),
                                   "lap_duration": seconds} for d, n, t, seconds in (
        (1, 1, 0, None), (1, 2, 90, 90.0), (1, 3, 180, 90.0), (2, 1, 0, 90.0), (2, 2, 90, 89.0),
        (3, 1, 0, 170.0), (3, 2, 170, None), (4, 1, 0, 80.0), (4, 3, 200, 60.0))))
    staged = StagedFeeds({"sessions": sessions, "laps": laps})
    rows = timing.race_lap_chart(staged.sessions, staged.laps).collect()
    assert {(r.driver_number, r.lap_number): (r.lap_position, r.gap_to_leader_seconds,
                                              r.places_gained) for r in rows} == {
        (4, 1): (1, 0.0, None), (1, 1): (2, 10.0, None), (2, 1): (2, 10.0, None),
        (3, 1): (4, 90.0, None), (2, 2): (1, 0.0, 1), (1, 2): (2, 1.0, 0),
        (4, 3): (1, 0.0, None), (1, 3): (2, 10.0, 0)}


def test_corrections_ignore_order_and_repeats(spark):
    def versions(order):
        rows = [(2, 81.0), (1, 80.0), (3, 81.0), (4, None), (5, None), (6, 80.0)]
        laps = _feed(spark, "laps", *({"_key": "a", "_id": rows[i][0], "lap_duration": rows[i][1]}
                                      for i in order))
        others = {feed: spark.createDataFrame([], FEEDS[feed]) for feed in timing.CORRECTED}
        found = timing.timing_corrections({**others, "laps": laps}).collect()
        return sorted((r.version_id, r.previous_version_id, r.old_value, r.new_value)
                      for r in found)
    assert versions(range(6)) == versions([5, 5, 3, 0, 4, 2, 1, 0]) == [
        (2, 1, 80.0, 81.0), (4, 3, 81.0, None), (6, 5, None, 80.0)]
