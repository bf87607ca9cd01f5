"""Derived racing metrics over the facts: championship order, running points,
personal bests, pit sequences, teammate duels, era rates, points share and
pace-usable laps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.aggregates import PAIR_KEYS, teammate_pairs
from pitwall.plans.facts import session_rows

# Regulation eras by year, bounds included; the last one is open-ended.
ERAS = [
    ("1950-1970", 1950, 1970),
    ("1971-1993", 1971, 1993),
    ("1994-2013", 1994, 2013),
    ("2014-2021", 2014, 2021),
    ("2022+", 2022, None),
]

# Race-control text that opens and closes a safety-car period (any case).
SAFETY_CAR_CATEGORY = "safetycar"
SAFETY_CAR_OPEN = "DEPLOYED"
SAFETY_CAR_CLOSE = ["IN THIS LAP", "ENDING"]


def season_positions(results: DataFrame) -> DataFrame:
    """Championship order per season, summed across a driver's teams.

    ``rank`` gives 1 plus the number of strictly better records, so exact
    ties share a place and the next place is skipped.
    """
    totals = (results.where(F.col("finish_position").isNotNull())
              .groupBy("year", "driver_number")
              .agg(F.count(F.lit(1)).alias("races"),
                   F.sum("points").alias("total_points"),
                   F.count_if("is_winner").alias("wins"),
                   F.count_if("is_podium").alias("podiums")))
    order = Window.partitionBy("year").orderBy(
        F.desc("total_points"), F.desc("wins"), F.desc("podiums"))
    return totals.withColumn("season_position",
                             F.rank().over(order).cast("bigint"))


def points_progression(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Running points per driver through each season, in race start order."""
    starts = session_rows(sessions).select(
        "session_key", F.col("session_start"))
    rows = results.select("year", "driver_number", "session_key", "points").join(
        starts, "session_key", "left")
    order = Window.partitionBy("year", "driver_number").orderBy(
        F.asc_nulls_last("session_start"), F.asc("session_key"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "year", "driver_number", "session_key", "session_start", "points",
        F.row_number().over(order).cast("bigint").alias("race_number"),
        F.sum("points").over(running).alias("cumulative_points"))


def personal_best_laps(laps: DataFrame) -> DataFrame:
    """Flag laps equal to the driver's fastest time in the session.

    The minimum is a grouped aggregate joined back, not a window, so a hot
    session is pre-aggregated map-side and the join can be split by AQE.
    """
    pair = ["session_key", "driver_number"]
    best = laps.groupBy(*pair).agg(F.min("lap_time_seconds").alias("best"))
    out = laps.join(best, pair, "left")
    return out.select(
        "lap_id", "session_key", "driver_number", "lap_number", "lap_time_seconds",
        F.coalesce(F.col("lap_time_seconds") == F.col("best"), F.lit(False))
        .alias("is_personal_best"))


def pit_stop_sequence(pitstops: DataFrame, sessions: DataFrame) -> DataFrame:
    """Stops of each driver in each race numbered in order, with totals."""
    races = session_rows(sessions).where(
        F.lower("session_type") == "race").select("session_key")
    stops = pitstops.join(races, "session_key", "left_semi")
    driver_race = Window.partitionBy("session_key", "driver_number")
    order = driver_race.orderBy(F.asc("lap_number"), F.asc_nulls_last("pit_time"),
                                F.asc("pit_stop_id"))
    return stops.select(
        "session_key", "driver_number", "lap_number", "pit_time", "pit_stop_seconds",
        F.row_number().over(order).cast("bigint").alias("stop_number"),
        F.count(F.lit(1)).over(driver_race).alias("stops_in_race"),
        F.sum("pit_stop_seconds").over(driver_race).alias("total_stationary_seconds"))


def teammate_duels(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Race record plus qualifying wins and points advantage per pair.

    The qualifying that counts for a race is the highest session typed
    exactly 'Qualifying' in the race's meeting.
    """
    pairs = teammate_pairs(results)
    quali = qualifying.where(F.col("session_type") == "Qualifying")
    # A meeting has a handful of qualifying sessions; keep the newest.
    meeting_quali = (quali.groupBy("meeting_key")
                     .agg(F.max("session_key").alias("quali_session")))
    grid = quali.select(F.col("session_key").alias("quali_session"),
                        "driver_number", "qualifying_position")
    g1 = grid.select("quali_session", F.col("driver_number").alias("driver_1_number"),
                     F.col("qualifying_position").alias("q1"))
    g2 = grid.select("quali_session", F.col("driver_number").alias("driver_2_number"),
                     F.col("qualifying_position").alias("q2"))
    rows = (pairs.join(meeting_quali, "meeting_key", "left")
            .join(g1, ["quali_session", "driver_1_number"], "left")
            .join(g2, ["quali_session", "driver_2_number"], "left"))
    both = F.col("q1").isNotNull() & F.col("q2").isNotNull()
    return (rows.groupBy(*PAIR_KEYS)
            .agg(F.count(F.lit(1)).alias("races_together"),
                 F.count_if(F.col("driver_1_position") < F.col("driver_2_position"))
                 .alias("driver_1_ahead_count"),
                 F.count_if(both & (F.col("q1") < F.col("q2")))
                 .alias("driver_1_qualifying_wins"),
                 F.count_if(both & (F.col("q2") < F.col("q1")))
                 .alias("driver_2_qualifying_wins"),
                 F.sum(F.col("driver_1_points") - F.col("driver_2_points"))
                 .alias("driver_1_points_advantage"))
            .select(*PAIR_KEYS, "races_together", "driver_1_ahead_count",
                    (F.col("races_together") - F.col("driver_1_ahead_count"))
                    .alias("driver_2_ahead_count"),
                    "driver_1_qualifying_wins", "driver_2_qualifying_wins",
                    "driver_1_points_advantage"))


def era_of(year: Column) -> Column:
    expr = None
    for name, low, high in ERAS:
        cond = year >= low if high is None else year.between(low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def era_rates(results: DataFrame) -> DataFrame:
    """Rates per regulation era, with per-season averages."""
    rows = (results.where(F.col("finish_position").isNotNull()
                          & (F.col("year") >= 1950))
            .withColumn("era", era_of(F.col("year"))))
    entries = rows.groupBy("era").agg(
        F.count(F.lit(1)).alias("races_entered"),
        F.try_divide(F.count_if("is_winner").cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("win_rate"),
        F.try_divide(F.count_if("is_podium").cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("podium_rate"),
        F.avg("points").alias("points_per_race"))
    seasons = (rows.groupBy("era", "driver_number", "year")
               .agg(F.count_if("is_winner").alias("w"), F.count_if("is_podium").alias("p"))
               .groupBy("era")
               .agg(F.avg("w").alias("avg_wins_per_season"),
                    F.avg("p").alias("avg_podiums_per_season")))
    races = (rows.groupBy("era", "year")
             .agg(F.count_distinct("session_key").alias("n"))
             .groupBy("era").agg(F.avg("n").alias("races_per_season")))
    return (entries.join(seasons, "era").join(races, "era")
            .select("era", "races_entered", "win_rate", "podium_rate",
                    "points_per_race", "avg_wins_per_season",
                    "avg_podiums_per_season", "races_per_season"))


def career_points_share(results: DataFrame) -> DataFrame:
    """A driver's career points over all points scored in their races."""
    field = results.groupBy("session_key").agg(F.sum("points").alias("race_points"))
    per_driver = (results.select("driver_number", "session_key", "points")
                  .join(field, "session_key")
                  .groupBy("driver_number")
                  .agg(F.count(F.lit(1)).alias("races"),
                       F.sum("points").alias("career_points"),
                       F.sum("race_points").alias("field_points")))
    return per_driver.select(
        "driver_number", "races", "career_points", "field_points",
        F.when(F.col("field_points") != 0,
               F.col("career_points") / F.col("field_points")).alias("points_share"))


def safety_car_periods(race_control: DataFrame) -> DataFrame:
    """(session_key, period_start, period_end) from safety-car messages.

    A period opens at a 'DEPLOYED' message while none is open and closes at
    the next 'IN THIS LAP' or 'ENDING' message; an unclosed period has a NULL
    end. Messages per session are few, so the per-session window is small.
    """
    msgs = race_control.where(
        (F.lower("category") == SAFETY_CAR_CATEGORY)
        & F.col("event_time").isNotNull() & F.col("message").isNotNull())
    text = F.upper("message")
    closes = F.lit(False)
    for word in SAFETY_CAR_CLOSE:
        closes = closes | text.contains(word)
    kind = (F.when(text.contains(SAFETY_CAR_OPEN), F.lit(1))
            .when(closes, F.lit(-1)).otherwise(F.lit(0)))
    events = msgs.select("session_key", "event_time", "race_control_id",
                         kind.alias("kind")).where(F.col("kind") != 0)
    order = Window.partitionBy("session_key").orderBy("event_time", "kind",
                                                      "race_control_id")
    following = order.rowsBetween(1, Window.unboundedFollowing)
    marked = events.select(
        "session_key", "event_time", "kind",
        F.lag("kind").over(order).alias("prev_kind"),
        F.min(F.when(F.col("kind") == -1, F.col("event_time"))).over(following)
        .alias("next_close"))
    return marked.where((F.col("kind") == 1)
                        & (F.col("prev_kind").isNull() | (F.col("prev_kind") == -1))
                        ).select("session_key",
                                 F.col("event_time").alias("period_start"),
                                 F.col("next_close").alias("period_end"))


def with_safety_car(df: DataFrame, race_control: DataFrame, at: str) -> DataFrame:
    """``df`` with ``under_safety_car``: whether the instant ``at`` lies in a safety-car
    period of its session, both ends included; false for a NULL instant."""
    # A session has a handful of safety-car periods, so they travel as one array.
    periods = (safety_car_periods(race_control).groupBy("session_key")
               .agg(F.collect_list(F.struct("period_start", "period_end")).alias("periods")))
    held = F.exists("periods", lambda p: (F.col(at) >= p["period_start"])
                    & (p["period_end"].isNull() | (F.col(at) <= p["period_end"])))
    return df.join(periods, "session_key", "left").withColumn(
        "under_safety_car", F.coalesce(held, F.lit(False))).drop("periods")


def flag_accurate_laps(laps: DataFrame, pit: DataFrame,
                       race_control: DataFrame) -> DataFrame:
    """Laps usable for pace: not out-laps, not pit laps, not under safety car."""
    lap_key = ["session_key", "driver_number", "lap_number"]
    pit_laps = pit.select(*lap_key).distinct().withColumn(
        "in_pit", F.lit(True))
    out = with_safety_car(laps.join(pit_laps, lap_key, "left"), race_control, "lap_start_time")
    bad = (F.coalesce(F.col("is_pit_out_lap"), F.lit(False))
           | F.coalesce(F.col("in_pit"), F.lit(False))
           | F.col("under_safety_car"))
    return out.select("lap_id", "session_key", "driver_number", "lap_number",
                      (~bad).alias("is_accurate"))


# Finishing status categories and the codes that map to each. Matching
# ignores case and surrounding spaces; a classified finisher laps down
# ('+1 Lap', '+2 Laps', ...) counts as Finished; anything else is 'Other'.
LAPPED_PATTERN = r"^\+[0-9]+ laps?$"
STATUS_CATEGORIES = {
    "Finished": ["finished"],
    "DNF": ["dnf", "retired", "accident", "collision", "engine", "gearbox",
            "hydraulics", "brakes", "spun off", "mechanical"],
    "DNS": ["dns", "did not start", "withdrew"],
    "DSQ": ["dsq", "disqualified", "excluded"],
}


def normalize_status(results: DataFrame, status_col: str = "status") -> DataFrame:
    """Map status codes to Finished, DNF, DNS, DSQ or Other.

    The mapping is a small fixed lookup, so it is a ``CASE`` expression kept
    inside whole-stage code generation rather than a join.
    """
    code = F.lower(F.trim(F.col(status_col)))
    expr = F.when(code.rlike(LAPPED_PATTERN), F.lit("Finished"))
    for category, codes in STATUS_CATEGORIES.items():
        expr = expr.when(code.isin(codes), F.lit(category))
    return results.withColumn("status_category", expr.otherwise(F.lit("Other")))


# Tyre-age bands for degradation: laps 0-4 on the tyre, 5-9, and so on.
TYRE_AGE_BAND_LAPS = 5


def tyre_degradation(lap_analysis: DataFrame, accurate: DataFrame) -> DataFrame:
    """Race pace by compound and tyre-age band, with the loss against the
    compound's freshest band in the same race.

    Laps count when timed on a known compound in a session typed exactly
    'Race', with a positive time (the lap-time check rejects the rest), and
    usable for pace (not an in- or out-lap, not under a safety car). Bands
    per race and compound are few, so the window over them is small; laps
    reach it already aggregated.
    """
    ok = accurate.where(F.col("is_accurate")).select("lap_id", "session_key",
                                                     "driver_number", "lap_number")
    laps = (lap_analysis.withColumn("tyre_compound", F.upper("tyre_compound"))
            .where((F.col("session_type") == "Race")
                   & (F.col("tyre_compound") != "UNKNOWN")
                   & F.col("tyre_age").isNotNull()
                   & (F.col("lap_time_seconds") > 0))
            .join(ok, ["lap_id", "session_key", "driver_number", "lap_number"],
                  "left_semi"))
    band = (F.floor(F.col("tyre_age") / TYRE_AGE_BAND_LAPS) * TYRE_AGE_BAND_LAPS)
    bands = (laps.withColumn("tyre_age_band", band.cast("bigint"))
             .groupBy("session_key", "year", "circuit_short_name", "tyre_compound",
                      "tyre_age_band")
             .agg(F.count(F.lit(1)).alias("laps"),
                  F.count_distinct("driver_number").alias("drivers"),
                  F.avg("lap_time_seconds").alias("avg_lap_seconds"),
                  F.min("lap_time_seconds").alias("best_lap_seconds")))
    race = Window.partitionBy("session_key", "tyre_compound").orderBy("tyre_age_band")
    freshest = F.first("avg_lap_seconds").over(
        race.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return bands.withColumn("pace_loss_seconds", F.col("avg_lap_seconds") - freshest)
