"""Hand-worked cases on small made-up feeds: safety-car periods, pit laps,
pole ties, three teammates, status mapping and tyre-stint overlaps."""

import datetime as dt
from pitwall.plans import facts, metrics
from pitwall.plans.staging import StagedFeeds
from pitwall.schemas import FEEDS

T0 = dt.datetime(2024, 5, 19, 13, 0)


def _rows(feed, rows):
    names = FEEDS[feed].fieldNames()
    out = []
    for i, r in enumerate(rows):
        full = dict.fromkeys(names)
        full.update(_key=f"{feed}-{i}", _id=1, meeting_key=1)
        full.update(r)
        out.append(full)
    return out


def _df(spark, feed, rows):
    return spark.createDataFrame(_rows(feed, rows), FEEDS[feed])


def _minutes(m):
    return T0 + dt.timedelta(minutes=m)


def test_safety_car_periods_and_accurate_laps(spark):
    # Made-up race-control messages: a period 10-20, a stray close at 25,
    # a second open at 30 that never closes, and a repeated open at 32.
    rc = _df(spark, "race_control", [
        dict(session_key=1, date=_minutes(10), category="SafetyCar",
             message="SAFETY CAR DEPLOYED"),
        dict(session_key=1, date=_minutes(20), category="SafetyCar",
             message="Safety car in this lap"),
        dict(session_key=1, date=_minutes(25), category="SafetyCar",
             message="VIRTUAL SAFETY CAR ENDING"),
        dict(session_key=1, date=_minutes(30), category="safetycar",
             message="VIRTUAL SAFETY CAR DEPLOYED"),
        dict(session_key=1, date=_minutes(32), category="SafetyCar",
             message="SAFETY CAR DEPLOYED"),
        dict(session_key=1, date=None, category="SafetyCar", message="SAFETY CAR DEPLOYED"),
        dict(session_key=1, date=_minutes(1), category="Flag", message="DEPLOYED"),
    ])
    periods = sorted((r.period_start, r.period_end) for r in
                     metrics.safety_car_periods(StagedFeeds({"race_control": rc})
                                                .race_control).collect())
    assert periods == [(_minutes(10), _minutes(20)), (_minutes(30), None)]

    laps = _df(spark, "laps", [
        dict(session_key=1, driver_number=1, lap_number=1, date_start=_minutes(5)),
        dict(session_key=1, driver_number=1, lap_number=2, date_start=_minutes(10)),
        dict(session_key=1, driver_number=1, lap_number=3, date_start=_minutes(20)),
        dict(session_key=1, driver_number=1, lap_number=4, date_start=_minutes(22)),
        dict(session_key=1, driver_number=1, lap_number=5, date_start=_minutes(23),
             is_pit_out_lap=True),
        dict(session_key=1, driver_number=1, lap_number=6, date_start=_minutes(24)),
        dict(session_key=1, driver_number=1, lap_number=7, date_start=_minutes(90)),
        dict(session_key=1, driver_number=1, lap_number=8, date_start=None),
    ])
    pit = _df(spark, "pit", [dict(session_key=1, driver_number=1, lap_number=6)])
    s = StagedFeeds({"laps": laps, "pit": pit, "race_control": rc})
    got = {r.lap_number: r.is_accurate for r in
           metrics.flag_accurate_laps(s.laps, s.pit, s.race_control).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False, 6: False, 7: False,
                   8: True}


def test_two_pole_sitters_keep_one_row_each(spark):
    sessions = _df(spark, "sessions", [dict(session_key=5, session_type="QUALIFYING",
                                            year=2024)])
    laps = _df(spark, "laps", [
        dict(session_key=5, driver_number=1, lap_number=1, lap_duration=80.0),
        dict(session_key=5, driver_number=2, lap_number=1, lap_duration=79.5),
        dict(session_key=5, driver_number=3, lap_number=1, lap_duration=81.0),
        dict(session_key=5, driver_number=3, lap_number=2, lap_duration=None),
    ])
    position = _df(spark, "position", [
        dict(session_key=5, driver_number=1, date=_minutes(1), position=1),
        dict(session_key=5, driver_number=2, date=_minutes(1), position=1),
        dict(session_key=5, driver_number=3, date=_minutes(1), position=3),
        dict(session_key=5, driver_number=3, date=_minutes(1), position=2),
    ])
    s = StagedFeeds({"sessions": sessions, "laps": laps, "position": position,
                     "drivers": _df(spark, "drivers", [])})
    rows = {r.driver_number: r for r in
            facts.fct_qualifying(s.sessions, s.laps, s.position, s.drivers).collect()}
    assert set(rows) == {1, 2, 3}
    assert all(r.pole_time == 79.5 for r in rows.values())
    assert rows[1].gap_to_pole_seconds == 0.5
    assert rows[3].qualifying_position == 2 and rows[3].laps_driven == 1


def test_status_categories(spark):
    codes = ["Finished", "+1 Lap", " +3 Laps", "Retired", "Did not start",
             "Disqualified", "Accident", "Unknown thing", None]
    df = spark.createDataFrame([(c,) for c in codes], "status string")
    got = [r.status_category for r in metrics.normalize_status(df).collect()]
    assert got == ["Finished", "Finished", "Finished", "DNF", "DNS", "DSQ", "DNF",
                   "Other", "Other"]


def test_overlapping_stints_pick_highest_and_age_counts_from_start(spark):
    laps = _df(spark, "laps", [
        dict(session_key=1, driver_number=4, lap_number=n) for n in (1, 10, 11, 30)])
    stints = _df(spark, "stints", [
        dict(session_key=1, driver_number=4, stint_number=1, lap_start=1, lap_end=10,
             compound="SOFT", tyre_age_at_start=3),
        dict(session_key=1, driver_number=4, stint_number=2, lap_start=10, lap_end=20,
             compound="HARD", tyre_age_at_start=None),
    ])
    sessions = _df(spark, "sessions", [dict(session_key=1, session_type="Race")])
    s = StagedFeeds({"laps": laps, "sessions": sessions, "stints": stints,
                     "weather": _df(spark, "weather", []),
                     "drivers": _df(spark, "drivers", [])})
    out = {r.lap_number: (r.stint_number, r.tyre_compound, r.tyre_age, r.had_rain)
           for r in facts.fct_lap_analysis(s.laps, s.sessions, s.stints, s.weather,
                                           s.drivers).collect()}
    assert out == {1: (1, "SOFT", 3, None), 10: (2, "HARD", 0, None),
                   11: (2, "HARD", 1, None), 30: (None, None, None, None)}
