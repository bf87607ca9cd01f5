"""Staging: the current version of every feed record, renamed and keyed.

Each ``stg_*`` function takes the raw feed as delivered (all versions, late
rows and exact repeats), keeps the highest ``_id`` per ``_key`` and projects
the staged columns. ``keep`` appends raw columns such as ``_key`` and ``_id``
after the staged ones, for marts that need a version tie-breaker.

Projections are SQL expressions applied in one ``selectExpr`` per feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pitwall.functions.keys import surrogate_key_sql
from pitwall.functions.parsing import seconds_from_text_sql, wind_cardinal_sql
from pitwall.operators.latest import latest_by_key


def _stage(raw: DataFrame, id_name: str | None, id_cols: Sequence[str],
           columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    out = []
    if id_name:
        out.append(f"{surrogate_key_sql(raw.schema, *id_cols)} AS {id_name}")
    out.extend(columns)
    out.extend(f"`{k}`" for k in keep)
    return latest_by_key(raw).selectExpr(*out)


def _c(name: str, alias: str | None = None) -> str:
    return f"`{name}` AS `{alias or name}`"


def stg_car_data(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, "telemetry_id", ["session_key", "driver_number", "date"], [
        _c("meeting_key"), _c("session_key"), _c("driver_number"),
        _c("date", "recorded_at"), _c("rpm"), _c("speed", "speed_kmh"),
        _c("n_gear", "gear"), _c("throttle", "throttle_pct"),
        _c("brake", "brake_pct"), _c("drs", "drs_status")], keep)


def stg_location(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, "location_id", ["session_key", "driver_number", "date"], [
        _c("meeting_key"), _c("session_key"), _c("driver_number"),
        _c("date", "recorded_at"), _c("x", "pos_x"), _c("y", "pos_y"),
        _c("z", "pos_z")], keep)


def stg_position(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, "position_id", ["session_key", "driver_number", "date"], [
        _c("meeting_key"), _c("session_key"), _c("driver_number"),
        _c("date", "recorded_at"), _c("position", "race_position")], keep)


def stg_intervals(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, "interval_id", ["session_key", "driver_number", "date"], [
        _c("meeting_key"), _c("session_key"), _c("driver_number"),
        _c("date", "recorded_at"),
        _c("gap_to_leader", "gap_to_leader_raw"),
        f"{seconds_from_text_sql('gap_to_leader')} AS gap_to_leader_seconds",
        _c("interval", "interval_raw"),
        f"{seconds_from_text_sql('interval')} AS interval_seconds"], keep)


def stg_laps(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Laps; the lap time is the feed's own, with no fallback to sector sums."""
    return _stage(raw, "lap_id", ["session_key", "driver_number", "lap_number"], [
        _c("meeting_key"), _c("session_key"), _c("driver_number"),
        _c("lap_number"), _c("date_start", "lap_start_time"),
        _c("duration_sector_1", "sector1_seconds"),
        _c("duration_sector_2", "sector2_seconds"),
        _c("duration_sector_3", "sector3_seconds"),
        _c("i1_speed", "speed_trap_i1"), _c("i2_speed", "speed_trap_i2"),
        _c("st_speed", "speed_trap_st"), _c("is_pit_out_lap"),
        _c("lap_duration", "lap_time_seconds"), _c("segments_sector_1"),
        _c("segments_sector_2"), _c("segments_sector_3")], keep)


def stg_stints(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tyre stints covering laps ``lap_start`` to ``lap_end``, both included."""
    return _stage(raw, "stint_id", ["session_key", "driver_number", "stint_number"], [
        _c("meeting_key"), _c("session_key"), _c("driver_number"),
        _c("stint_number"), _c("lap_start"), _c("lap_end"),
        "lap_end - lap_start + 1 AS stint_laps",
        _c("compound", "tyre_compound"), _c("tyre_age_at_start")], keep)


def stg_weather(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, "weather_id", ["session_key", "date"], [
        _c("meeting_key"), _c("session_key"), _c("date", "recorded_at"),
        _c("air_temperature", "air_temp_celsius"),
        _c("track_temperature", "track_temp_celsius"),
        _c("humidity", "humidity_pct"), _c("pressure", "pressure_mbar"),
        "rainfall > 0 AS is_raining", _c("rainfall"),
        _c("wind_speed", "wind_speed_ms"),
        _c("wind_direction", "wind_direction_deg"),
        f"{wind_cardinal_sql('wind_direction')} AS wind_cardinal"], keep)


def stg_pit(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, "pit_stop_id", ["session_key", "driver_number", "lap_number"], [
        _c("meeting_key"), _c("session_key"), _c("driver_number"),
        _c("lap_number"), _c("date", "pit_time"),
        _c("lane_duration", "pit_lane_seconds"),
        _c("stop_duration", "pit_stop_seconds"),
        _c("pit_duration", "pit_total_seconds")], keep)


def stg_race_control(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, "race_control_id",
                  ["session_key", "date", "driver_number", "category", "message"], [
        _c("meeting_key"), _c("session_key"), _c("date", "event_time"),
        _c("driver_number"), _c("lap_number"), _c("category"), _c("flag"),
        _c("scope"), _c("sector"), _c("qualifying_phase"), _c("message")], keep)


def stg_team_radio(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, "radio_id", ["session_key", "driver_number", "date"], [
        _c("meeting_key"), _c("session_key"), _c("driver_number"),
        _c("date", "broadcast_time"), _c("recording_url")], keep)


def stg_drivers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Session rosters, text copied as delivered (case, spaces, NULLs)."""
    return _stage(raw, "driver_session_id", ["session_key", "driver_number"], [
        _c("meeting_key"), _c("session_key"), _c("driver_number"),
        _c("broadcast_name"), _c("full_name"), _c("first_name"), _c("last_name"),
        _c("name_acronym"), _c("team_name"), _c("team_colour"),
        _c("headshot_url"), _c("country_code")], keep)


def _points_gained() -> str:
    # A NULL start stays NULL here; results read it as 0 on their own.
    return "points_current - points_start AS points_gained"


def stg_championship_drivers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, "championship_driver_id", ["session_key", "driver_number"], [
        _c("meeting_key"), _c("session_key"), _c("driver_number"),
        _c("position_start"), _c("position_current"), _c("points_start"),
        _c("points_current"), _points_gained()], keep)


def stg_championship_teams(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, "championship_team_id", ["session_key", "_team_key"], [
        _c("meeting_key"), _c("session_key"), _c("team_name"),
        _c("position_start"), _c("position_current"), _c("points_start"),
        _c("points_current"), _points_gained()], keep)


def stg_overtakes(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Overtakes as delivered, already detected upstream."""
    return _stage(raw, "overtake_id",
                  ["session_key", "date", "overtaking_driver_number",
                   "overtaken_driver_number"], [
        _c("meeting_key"), _c("session_key"), _c("overtaking_driver_number"),
        _c("overtaken_driver_number"), _c("date", "overtake_time"),
        _c("position", "overtake_position")], keep)


def stg_sessions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sessions with their length in whole minutes, truncated toward zero."""
    return _stage(raw, None, [], [
        _c("session_key"), _c("meeting_key"), _c("session_type"),
        _c("session_name"), _c("date_start", "session_start"),
        _c("date_end", "session_end"),
        "CAST(timestampdiff(MINUTE, date_start, date_end) AS BIGINT)"
        " AS session_duration_minutes",
        _c("circuit_key"), _c("circuit_short_name"), _c("country_key"),
        _c("country_code"), _c("country_name"), _c("location"), _c("gmt_offset"),
        _c("year", "season_year"), _c("is_cancelled")], keep)


def stg_meetings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _stage(raw, None, [], [
        _c("meeting_key"), _c("meeting_name"), _c("meeting_official_name"),
        _c("location"), _c("country_key"), _c("country_code"),
        _c("country_name"), _c("circuit_key"), _c("circuit_short_name"),
        _c("circuit_type"), _c("gmt_offset"), _c("date_start", "meeting_start"),
        _c("date_end", "meeting_end"), _c("year", "season_year"),
        _c("is_cancelled")], keep)


# Staging function per feed name.
STAGERS = {
    "car_data": stg_car_data,
    "location": stg_location,
    "position": stg_position,
    "intervals": stg_intervals,
    "laps": stg_laps,
    "stints": stg_stints,
    "weather": stg_weather,
    "pit": stg_pit,
    "race_control": stg_race_control,
    "team_radio": stg_team_radio,
    "drivers": stg_drivers,
    "championship_drivers": stg_championship_drivers,
    "championship_teams": stg_championship_teams,
    "overtakes": stg_overtakes,
    "sessions": stg_sessions,
    "meetings": stg_meetings,
}


# Raw version columns kept on staged frames that marts build from: marts
# break ties between two current rows of one business key by version.
VERSION_COLUMNS = ("_id", "_key")


class StagedFeeds:
    """Staged feeds with their version columns, by feed name.

    Built lazily from raw feeds (a dict of frames by feed name, or any object
    with one attribute per feed such as :class:`pitwall.sources.feeds.Feeds`),
    or read from staged tables
    written once by a full rebuild, so every mart over them skips the
    current-version shuffle.
    """

    def __init__(self, raw=None, tables: dict[str, DataFrame] | None = None):
        self._raw = raw
        self._tables = dict(tables or {})

    def __getattr__(self, feed: str) -> DataFrame:
        if feed.startswith("_") or feed not in STAGERS:
            raise AttributeError(feed)
        if feed in self._tables:
            return self._tables[feed]
        raw = (self._raw[feed] if isinstance(self._raw, dict)
               else getattr(self._raw, feed))
        return STAGERS[feed](raw, keep=VERSION_COLUMNS)


def without_versions(staged: DataFrame) -> DataFrame:
    """A staged frame as published: the version columns dropped."""
    return staged.drop(*VERSION_COLUMNS)
