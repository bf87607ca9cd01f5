"""Lap timing in detail: telemetry per lap, qualifying phases, race order, corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.intervals import match_intervals
from pitwall.operators.latest import top_per_group
from pitwall.operators.rewrite import union_all
from pitwall.plans.facts import QUALIFYING_TYPES, race_sessions, session_rows
from pitwall.plans.metrics import with_safety_car

#: No lap lasts longer; the bound keeps the end of an absurd one within the calendar.
LONGEST_LAP_SECONDS = 1e9


def lap_end() -> Column:
    """When a staged lap ended: null without a start or a positive, finite lap time."""
    seconds = F.col("lap_time_seconds")
    timed = (seconds > 0) & (seconds < float("inf"))
    micros = F.round(F.least(seconds, F.lit(LONGEST_LAP_SECONDS)) * 1_000_000).cast("long")
    return F.when(timed, F.timestamp_micros(F.unix_micros("lap_start_time") + micros))


def telemetry_by_lap(laps: DataFrame, car_data: DataFrame) -> DataFrame:
    """Speed, engine, throttle and brake use on every current lap.

    A lap owns its driver's samples from its start up to, but not including, its end; where
    laps overlap, a sample counts for each. Laps without samples have NULL measures.
    """
    spans = laps.select("_key", "session_key", "driver_number", "lap_start_time",
                        lap_end().alias("lap_end_time")).where("lap_end_time IS NOT NULL")
    owned = match_intervals(
        car_data.select("session_key", "driver_number", "recorded_at", "speed_kmh", "rpm",
                        "throttle_pct", "brake_pct"),
        spans, ["session_key", "driver_number"], "recorded_at", "lap_start_time", "lap_end_time")
    measures = owned.groupBy("_key").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("speed_kmh").alias("avg_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"), F.max("rpm").alias("max_rpm"),
        F.avg("throttle_pct").alias("avg_throttle_pct"),
        F.avg("brake_pct").alias("avg_brake_pct"))
    return laps.join(measures, "_key", "left").select(
        "lap_id", "session_key", "driver_number", "lap_number",
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"), "avg_speed_kmh",
        "max_speed_kmh", "max_rpm", "avg_throttle_pct", "avg_brake_pct")


def qualifying_phase_times(sessions: DataFrame, laps: DataFrame,
                           race_control: DataFrame) -> DataFrame:
    """Each driver's best lap in every phase of a qualifying session, with rank and gap.

    A lap belongs to the phase that race control last announced at or before its start, the
    higher one of two at the same instant. Laps before the first announcement, and phases
    below 1, count as the first phase.
    """
    keys = session_rows(sessions).where(
        F.lower("session_type").isin(QUALIFYING_TYPES)).select("session_key")
    announced = (race_control.join(keys, "session_key", "left_semi")
                 .where("event_time IS NOT NULL AND qualifying_phase IS NOT NULL")
                 .groupBy("session_key", F.col("event_time").alias("since"))
                 .agg(F.greatest(F.max("qualifying_phase"), F.lit(1)).alias("phase")))
    opening = keys.select("session_key", F.lit("1900-01-01").cast("timestamp").alias("since"),
                          F.lit(1).cast("long").alias("phase"))
    # A session has few announcements.
    following = F.lead("since").over(Window.partitionBy("session_key").orderBy("since"))
    phases = announced.unionByName(opening).withColumn("until", following)
    timed = laps.where("lap_time_seconds IS NOT NULL AND lap_start_time IS NOT NULL").select(
        "session_key", "driver_number", "lap_start_time", "lap_time_seconds")
    placed = match_intervals(timed, phases, ["session_key"], "lap_start_time", "since", "until")
    best = placed.groupBy("session_key", "driver_number", "phase").agg(
        F.count(F.lit(1)).alias("timed_laps"), F.min("lap_time_seconds").alias("best_lap_seconds"))
    phase = Window.partitionBy("session_key", "phase")
    return best.select(
        "session_key", "driver_number", "phase", "timed_laps", "best_lap_seconds",
        F.rank().over(phase.orderBy("best_lap_seconds")).cast("long").alias("phase_rank"),
        (F.col("best_lap_seconds") - F.min("best_lap_seconds").over(phase))
        .alias("gap_to_fastest_seconds"))


def race_lap_chart(sessions: DataFrame, laps: DataFrame) -> DataFrame:
    """Running order, gap to the leader and places gained as drivers complete each lap.

    A lap without a usable time is completed when the driver's next lap starts; without
    that either, it has no row. Lapped drivers are compared on equal lap numbers.
    """
    races = race_sessions(sessions).select("session_key")
    one = top_per_group(laps.join(races, "session_key", "left_semi"),
                        ["session_key", "driver_number", "lap_number"], ["_id", "_key"])
    driver = Window.partitionBy("session_key", "driver_number").orderBy("lap_number")
    next_start = F.when(F.lead("lap_number").over(driver) == F.col("lap_number") + 1,
                        F.lead("lap_start_time").over(driver))
    done = one.select("session_key", "driver_number", "lap_number",
                      F.coalesce(lap_end(), next_start).alias("completed_at")).where(
        "completed_at IS NOT NULL")
    lap = Window.partitionBy("session_key", "lap_number")
    behind = F.unix_micros("completed_at") - F.min(F.unix_micros("completed_at")).over(lap)
    chart = done.select("*", F.rank().over(lap.orderBy("completed_at")).cast("long")
                        .alias("lap_position"), (behind / 1e6).alias("gap_to_leader_seconds"))
    before = F.when(F.lag("lap_number").over(driver) == F.col("lap_number") - 1,
                    F.lag("lap_position").over(driver))
    return chart.withColumn("places_gained", before - F.col("lap_position"))


def pit_stop_cost(pitstops: DataFrame, sessions: DataFrame, chart: DataFrame,
                  race_control: DataFrame) -> DataFrame:
    """Places and time to the leader that each race pit stop cost.

    The driver's place and gap on the lap before the stop are compared with those on the lap
    after it, so the laps into and out of the pits lie between. ``chart`` is a
    :func:`race_lap_chart`; without a row there, a side and the differences are NULL.
    """
    def side(name: str, offset: int) -> DataFrame:
        return chart.select("session_key", "driver_number",
                            (F.col("lap_number") - offset).alias("lap_number"),
                            F.col("lap_position").alias(f"position_{name}"),
                            F.col("gap_to_leader_seconds").alias(f"gap_{name}"))

    lap = ["session_key", "driver_number", "lap_number"]
    stops = (pitstops.select(*lap, "pit_time")
             .join(race_sessions(sessions).select("session_key"), "session_key", "left_semi")
             .join(side("before", -1), lap, "left").join(side("after", 1), lap, "left"))
    return with_safety_car(stops, race_control, "pit_time").select(
        *lap, "pit_time", "position_before", "position_after",
        (F.col("position_after") - F.col("position_before")).alias("places_lost"),
        (F.col("gap_after") - F.col("gap_before")).alias("time_lost_seconds"),
        "under_safety_car")


#: The measure of each feed on which published results rest.
CORRECTED = {"laps": "lap_duration", "position": "position",
             "championship_drivers": "points_current", "pit": "stop_duration"}


def timing_corrections(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every change of a measure from one version of a record to the next.

    ``feeds`` holds raw feeds by name, all versions in any order. Repeated deliveries count
    once. A value that appears or disappears has changed as well.
    """
    def changes(feed: str) -> DataFrame:
        versions = feeds[feed].select(
            "_key", "_id", "session_key", "driver_number",
            F.col(CORRECTED[feed]).cast("double").alias("new_value")).dropDuplicates(
            ["_key", "_id"])
        record = Window.partitionBy("_key").orderBy("_id")
        return versions.select(
            F.lit(feed).alias("feed"), F.col("_key").alias("record_key"),
            F.col("_id").alias("version_id"),
            F.lag("_id").over(record).alias("previous_version_id"), "session_key",
            "driver_number", F.lag("new_value").over(record).alias("old_value"),
            "new_value").where("previous_version_id IS NOT NULL AND NOT old_value <=> new_value")

    return union_all([changes(feed) for feed in CORRECTED])
