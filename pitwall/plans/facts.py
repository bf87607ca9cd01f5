"""Facts: race results, qualifying, lap analysis and pit stops.

Every input is a staged feed with its version columns kept (see
:class:`pitwall.plans.staging.StagedFeeds`). Facts take driver names and
teams from that session's roster, never from the dimensions. Detail feeds are aggregated before they are joined, and the
small session side is joined last-mile so AQE can broadcast it when its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.keys import surrogate_key
from pitwall.operators.latest import top_per_group

RACE_TYPES = ["race"]
QUALIFYING_TYPES = ["qualifying", "sprint qualifying", "sprint shootout"]


def session_rows(sessions: DataFrame) -> DataFrame:
    """One current session row per ``session_key`` (highest ``_id``)."""
    return top_per_group(sessions, ["session_key"], ["_id", "_key"]).drop("_id", "_key")


def roster_rows(drivers: DataFrame) -> DataFrame:
    """One current roster row per session and driver (highest ``_id``)."""
    staged = drivers.where(F.col("driver_number").isNotNull())
    return (top_per_group(staged, ["session_key", "driver_number"], ["_id", "_key"])
            .select("session_key", "driver_number",
                    F.col("full_name").alias("driver_name"),
                    F.col("name_acronym").alias("driver_code"), "team_name"))


def last_positions(position: DataFrame, alias: str) -> DataFrame:
    """The latest sample per session and driver; ties to the lowest position."""
    latest = top_per_group(position, ["session_key", "driver_number"], [
        "recorded_at", "race_position ASC"])
    return latest.select("session_key", "driver_number",
                         F.col("race_position").alias(alias))


def race_sessions(sessions: DataFrame) -> DataFrame:
    """Races that were not cancelled; a NULL cancellation flag excludes."""
    s = session_rows(sessions)
    return s.where(F.lower("session_type").isin(RACE_TYPES)
                   & (F.col("is_cancelled") == F.lit(False)))


def fct_race_results(sessions: DataFrame, position: DataFrame, laps: DataFrame,
                     championship: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per race and driver with a position sample."""
    races = race_sessions(sessions).select(
        "session_key", "meeting_key", F.col("season_year").alias("year"),
        "circuit_short_name")
    keys = races.select("session_key")

    finish = last_positions(position.join(keys, "session_key", "left_semi"),
                            "finish_position")
    lap_totals = (laps.join(keys, "session_key", "left_semi")
            .groupBy("session_key", "driver_number")
            .agg(F.max("lap_number").alias("laps_completed"),
                 F.sum("lap_time_seconds").alias("total_race_time_seconds")))
    points = (top_per_group(
                championship.join(keys, "session_key", "left_semi"),
                ["session_key", "driver_number"], ["_id", "_key"])
              .select("session_key", "driver_number",
                      (F.col("points_current") - F.coalesce("points_start", F.lit(0.0)))
                      .alias("session_points")))
    roster = roster_rows(drivers).join(keys, "session_key", "left_semi")

    pair = ["session_key", "driver_number"]
    joined = (finish.join(races, "session_key")
              .join(lap_totals, pair, "left")
              .join(points, pair, "left")
              .join(roster, pair, "left"))
    return joined.select(
        surrogate_key(joined.schema, "session_key", "driver_number").alias("result_id"),
        "year", "meeting_key", "session_key", "circuit_short_name", "driver_number",
        "driver_name", "driver_code", "team_name", "finish_position",
        F.coalesce("session_points", F.lit(0.0)).alias("points"),
        "laps_completed", "total_race_time_seconds",
        (F.col("finish_position") == 1).alias("is_winner"),
        (F.col("finish_position") <= 3).alias("is_podium"))


def fct_qualifying(sessions: DataFrame, laps: DataFrame, position: DataFrame,
                   drivers: DataFrame) -> DataFrame:
    """Best lap, timed laps, classified position and gap to pole per driver."""
    sessions = session_rows(sessions).where(
        F.lower("session_type").isin(QUALIFYING_TYPES)).select(
        "session_key", "meeting_key", F.col("season_year").alias("year"),
        "session_type", "circuit_short_name")
    keys = sessions.select("session_key")
    pair = ["session_key", "driver_number"]

    best = (laps.join(keys, "session_key", "left_semi")
            .where(F.col("lap_time_seconds").isNotNull())
            .groupBy(*pair)
            .agg(F.min("lap_time_seconds").alias("best_lap_seconds"),
                 F.count(F.lit(1)).alias("laps_driven")))
    classified = last_positions(position.join(keys, "session_key", "left_semi"),
                                "qualifying_position")
    roster = roster_rows(drivers).join(keys, "session_key", "left_semi")

    rows = (best.join(sessions, "session_key")
            .join(classified, pair, "left")
            .join(roster, pair, "left"))
    # The pole sitter is the driver classified first; with two such rows the
    # lower time is taken so the result keeps one row per driver.
    pole = (rows.where(F.col("qualifying_position") == 1)
            .groupBy("session_key").agg(F.min("best_lap_seconds").alias("pole_time")))
    out = rows.join(pole, "session_key", "left")
    return out.select(
        surrogate_key(out.schema, "session_key", "driver_number").alias("qualifying_id"),
        "year", "meeting_key", "session_key", "session_type", "circuit_short_name",
        "driver_number", "driver_name", "driver_code", "team_name",
        "qualifying_position", "best_lap_seconds", "laps_driven", "pole_time",
        (F.col("best_lap_seconds") - F.col("pole_time")).alias("gap_to_pole_seconds"))


def session_weather(weather: DataFrame) -> DataFrame:
    """Whole-session weather averages; rain if any sample had rainfall."""
    return (weather.groupBy("session_key")
            .agg(F.avg("air_temp_celsius").alias("avg_air_temp"),
                 F.avg("track_temp_celsius").alias("avg_track_temp"),
                 F.avg("humidity_pct").alias("avg_humidity"),
                 F.bool_or(F.coalesce(F.col("rainfall") > 0, F.lit(False)))
                 .alias("had_rain"),
                 F.avg("wind_speed_ms").alias("avg_wind_speed")))


def lap_stints(laps: DataFrame, stints: DataFrame) -> DataFrame:
    """Every lap (one row per ``_key``) with the tyre stint holding it.

    One keyed left range join: equality on session and driver, then
    ``lap_start <= lap_number <= lap_end`` as the residual condition, so laps
    in no stint keep a row with NULL tyre columns. On overlapping stints the
    highest stint number wins; a lap matches at most the few stints of its
    driver in that race. The laps are shuffled once, by session and driver,
    and the choice per lap is a top-1 on ``_key``.
    """
    s = stints.select(
        F.col("session_key").alias("__s"), F.col("driver_number").alias("__d"),
        "stint_number", "lap_start", "lap_end", "tyre_compound", "tyre_age_at_start")
    matched = laps.join(s, (F.col("session_key") == F.col("__s"))
                        & (F.col("driver_number") == F.col("__d"))
                        & F.col("lap_number").between(F.col("lap_start"),
                                                      F.col("lap_end")), "left")
    best = top_per_group(matched, ["_key"], ["stint_number", "lap_start ASC",
                                             "tyre_compound ASC NULLS LAST"])
    return best.withColumn(
        "tyre_age", F.col("lap_number") - F.col("lap_start")
        + F.coalesce("tyre_age_at_start", F.lit(0)))


def fct_lap_analysis(laps: DataFrame, sessions: DataFrame, stints: DataFrame,
                     weather: DataFrame, drivers: DataFrame) -> DataFrame:
    """Every current lap of an existing session with tyre, age and weather."""
    sessions = session_rows(sessions).select(
        "session_key", F.col("season_year").alias("year"), "session_type",
        "circuit_short_name")
    laps = laps.join(sessions.select("session_key"), "session_key", "left_semi")
    pair = ["session_key", "driver_number"]
    joined = (lap_stints(laps, stints)
              .join(sessions, "session_key")
              .join(session_weather(weather), "session_key", "left")
              .join(roster_rows(drivers).drop("team_name"), pair, "left"))
    return joined.select(
        "lap_id", "year", "session_key", "session_type", "circuit_short_name",
        "driver_number", "driver_name", "driver_code", "lap_number",
        "lap_time_seconds", "sector1_seconds", "sector2_seconds", "sector3_seconds",
        "speed_trap_i1", "speed_trap_i2", "speed_trap_st", "is_pit_out_lap",
        "tyre_compound", "stint_number", "tyre_age", "avg_air_temp",
        "avg_track_temp", "avg_humidity", "had_rain", "avg_wind_speed")


def fct_pitstops(pit: DataFrame, sessions: DataFrame,
                 drivers: DataFrame) -> DataFrame:
    """Every current pit stop of an existing session, with driver names."""
    sessions = session_rows(sessions).select(
        "session_key", F.col("season_year").alias("year"), "meeting_key",
        "circuit_short_name")
    pits = pit.drop("meeting_key", "_id", "_key")
    joined = (pits.join(sessions, "session_key")
              .join(roster_rows(drivers).drop("team_name"),
                    ["session_key", "driver_number"], "left"))
    return joined.select(
        "pit_stop_id", "year", "meeting_key", "session_key", "circuit_short_name",
        "driver_number", "driver_name", "driver_code", "lap_number", "pit_time",
        "pit_lane_seconds", "pit_stop_seconds", "pit_total_seconds")
