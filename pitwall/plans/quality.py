"""Declared data checks. Each check returns the violating rows, so an empty
result is a pass; :func:`quality_report` counts failures for every declared
check in one table.

For the report, each model is evaluated once: one grouped aggregate on its
unique column (map-side partial counts) carries its NULL and accepted-value
counts too, and a small global aggregate turns the groups into failures.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.rewrite import union_all

# Columns declared unique, per model.
UNIQUE_COLUMNS: list[tuple[str, str]] = [
    ("stage_laps", "lap_id"),
    ("stage_car_data", "telemetry_id"),
    ("stage_weather", "weather_id"),
    ("stage_stints", "stint_id"),
    ("stage_position", "position_id"),
    ("stage_pit", "pit_stop_id"),
    ("stage_race_control", "race_control_id"),
    ("stage_drivers", "driver_session_id"),
    ("stage_sessions", "session_key"),
    ("stage_meetings", "meeting_key"),
    ("stage_championship_drivers", "championship_driver_id"),
    ("stage_location", "location_id"),
    ("stage_intervals", "interval_id"),
    ("stage_team_radio", "radio_id"),
    ("stage_championship_teams", "championship_team_id"),
    ("stage_overtakes", "overtake_id"),
    ("dim_drivers", "driver_number"),
    ("dim_teams", "team_key"),
    ("dim_circuits", "circuit_key"),
    ("fct_race_results", "result_id"),
    ("fct_lap_analysis", "lap_id"),
    ("fct_qualifying", "qualifying_id"),
    ("fct_pitstops", "pit_stop_id"),
]

# The columns that the unique id of a staged model is a hash of. Only numbers and instants:
# texts may hold the separator, and then different rows can share an id.
HASHED_COLUMNS: dict[str, list[str]] = {
    "stage_laps": ["session_key", "driver_number", "lap_number"],
    "stage_car_data": ["session_key", "driver_number", "recorded_at"],
    "stage_weather": ["session_key", "recorded_at"],
    "stage_stints": ["session_key", "driver_number", "stint_number"],
    "stage_position": ["session_key", "driver_number", "recorded_at"],
    "stage_pit": ["session_key", "driver_number", "lap_number"],
    "stage_drivers": ["session_key", "driver_number"],
    "stage_championship_drivers": ["session_key", "driver_number"],
    "stage_location": ["session_key", "driver_number", "recorded_at"],
    "stage_intervals": ["session_key", "driver_number", "recorded_at"],
    "stage_team_radio": ["session_key", "driver_number", "broadcast_time"],
    "stage_overtakes": ["session_key", "overtake_time", "overtaking_driver_number",
                        "overtaken_driver_number"],
}

# Columns declared required (never NULL), per model.
NOT_NULL_COLUMNS: list[tuple[str, str]] = [
    ("stage_laps", "lap_id"), ("stage_laps", "session_key"),
    ("stage_laps", "driver_number"), ("stage_laps", "lap_number"),
    ("stage_car_data", "telemetry_id"), ("stage_car_data", "session_key"),
    ("stage_car_data", "driver_number"), ("stage_car_data", "recorded_at"),
    ("stage_weather", "weather_id"), ("stage_weather", "session_key"),
    ("stage_stints", "stint_id"), ("stage_stints", "session_key"),
    ("stage_stints", "driver_number"),
    ("stage_position", "position_id"), ("stage_position", "session_key"),
    ("stage_position", "driver_number"), ("stage_position", "race_position"),
    ("stage_pit", "pit_stop_id"), ("stage_pit", "session_key"),
    ("stage_pit", "driver_number"), ("stage_pit", "lap_number"),
    ("stage_race_control", "race_control_id"), ("stage_race_control", "session_key"),
    ("stage_drivers", "driver_session_id"), ("stage_drivers", "session_key"),
    ("stage_drivers", "driver_number"),
    ("stage_sessions", "session_key"), ("stage_sessions", "meeting_key"),
    ("stage_meetings", "meeting_key"), ("stage_meetings", "season_year"),
    ("stage_championship_drivers", "championship_driver_id"),
    ("stage_championship_drivers", "session_key"),
    ("stage_championship_drivers", "driver_number"),
    ("stage_location", "location_id"), ("stage_location", "session_key"),
    ("stage_location", "driver_number"),
    ("stage_intervals", "interval_id"), ("stage_intervals", "session_key"),
    ("stage_intervals", "driver_number"),
    ("stage_team_radio", "radio_id"), ("stage_team_radio", "session_key"),
    ("stage_team_radio", "driver_number"), ("stage_team_radio", "recording_url"),
    ("stage_championship_teams", "championship_team_id"),
    ("stage_championship_teams", "session_key"),
    ("stage_overtakes", "overtake_id"), ("stage_overtakes", "session_key"),
    ("stage_overtakes", "overtaking_driver_number"),
    ("stage_overtakes", "overtaken_driver_number"),
    ("dim_drivers", "driver_number"),
    ("dim_teams", "team_key"),
    ("dim_constructors", "constructor_key"),
    ("dim_circuits", "circuit_key"),
    ("fct_race_results", "result_id"),
    ("fct_lap_analysis", "lap_id"),
    ("fct_qualifying", "qualifying_id"),
    ("fct_pitstops", "pit_stop_id"),
]

# Accepted values: session types and the eight compass points.
SESSION_TYPES = ["Practice", "Qualifying", "Race", "Sprint", "Sprint Qualifying",
                 "Sprint Shootout"]
COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
ACCEPTED_VALUES: list[tuple[str, str, list[str]]] = [
    ("stage_sessions", "session_type", SESSION_TYPES),
    ("stage_weather", "wind_cardinal", COMPASS_POINTS),
]


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """(value, occurrences) for each non-NULL value held by several rows."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """(value, rows) for each value outside the set; NULL passes."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(F.col(col).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def check_lap_times_positive(stage_laps: DataFrame) -> DataFrame:
    """Current laps with a lap time of zero or less; NULL passes."""
    return stage_laps.where(F.col("lap_time_seconds") <= 0).select(
        "lap_id", "session_key", "driver_number", "lap_number", "lap_time_seconds")


def check_no_orphan_laps(lap_analysis: DataFrame, results: DataFrame) -> DataFrame:
    """Race laps whose session and driver have no race-result row."""
    race_laps = lap_analysis.where(F.lower("session_type") == "race")
    return (race_laps.join(results.select("session_key", "driver_number"),
                           ["session_key", "driver_number"], "left_anti")
            .select("lap_id", "session_key", "driver_number", "lap_number"))


def check_points_non_negative(standings: DataFrame) -> DataFrame:
    return standings.where(F.col("total_points") < 0).select(
        "year", "driver_number", "driver_name", "driver_code", "team_name",
        "total_points")


def check_points_monotonic(progression: DataFrame) -> DataFrame:
    """Races after which a driver's running season points fell."""
    from pyspark.sql import Window

    order = Window.partitionBy("year", "driver_number").orderBy("race_number")
    prev = progression.withColumn("previous_points",
                                  F.lag("cumulative_points").over(order))
    return prev.where(F.col("cumulative_points") < F.col("previous_points")).select(
        "year", "driver_number", "session_key", "previous_points",
        "cumulative_points")


def _named(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], "*")


def _union(frames: list[DataFrame]) -> DataFrame:
    return union_all(frames)


def check_unique_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Every repeated non-NULL value of every declared unique column."""
    return _union([_named(check_unique(models[m], c), model=m, column_name=c)
                   for m, c in UNIQUE_COLUMNS if m in models])


def check_required_not_null(models: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts for declared required columns that have any."""
    return null_counts(models).where(F.col("null_rows") > 0)


def null_counts(models: Mapping[str, DataFrame]) -> DataFrame:
    """NULL rows of every declared required column: one pass per model."""
    frames = []
    by_model: dict[str, list[str]] = {}
    for m, c in NOT_NULL_COLUMNS:
        if m in models:
            by_model.setdefault(m, []).append(c)
    for m, cols in by_model.items():
        counts = models[m].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                     F.col(c).alias("null_rows")) for c in cols])).alias("r"))
            .select("r.*"))
    return _union(frames)


def check_accepted(models: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside the accepted sets, per model and column."""
    return _union([_named(check_accepted_values(models[m], c, values),
                          model=m, column_name=c)
                   for m, c, values in ACCEPTED_VALUES if m in models])


def check_relationships(models: Mapping[str, DataFrame]) -> DataFrame:
    """Child keys with no parent row: (relation, value, rows)."""
    def orphans(relation, child, ccol, parent, pcol):
        kids = child.where(F.col(ccol).isNotNull()).select(F.col(ccol).alias("k"))
        parents = parent.select(F.col(pcol).alias("k")).distinct()
        return (kids.join(parents, "k", "left_anti")
                .groupBy(F.col("k").cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(relation).alias("relation"), "value", "rows"))

    m = models
    return _union([
        orphans("laps_to_sessions", m["stage_laps"], "session_key",
                m["stage_sessions"], "session_key"),
        orphans("results_to_drivers", m["fct_race_results"], "driver_number",
                m["dim_drivers"], "driver_number"),
        orphans("results_to_teams", m["fct_race_results"], "team_name",
                m["dim_teams"], "team_name"),
        orphans("pitstops_to_drivers", m["fct_pitstops"], "driver_number",
                m["dim_drivers"], "driver_number"),
        orphans("sessions_to_meetings", m["stage_sessions"], "meeting_key",
                m["stage_meetings"], "meeting_key"),
    ])


def model_check_counts(model: str, df: DataFrame, by: tuple[str, ...] = (),
                       staged_here: bool = False) -> DataFrame:
    """Unique, not-null and accepted-value failures of one model in one pass.

    With ``by``, failures are counted for each value of these columns, which come first.

    ``staged_here`` says that this run computed the ids of ``df`` from its columns, so that
    they need no check of their own. Rows then share an id exactly if they agree in the
    columns it is a hash of, and are grouped by these: they take far fewer bytes to shuffle
    than random digits.

    With a unique column the rows are grouped by it once (map-side partial
    counts); each group carries its NULL and outside-the-set counts for the
    other declared columns, and one small global aggregate then yields every
    failure count. Rows are (model, check_name, column_name, failures).
    """
    unique = [c for m, c in UNIQUE_COLUMNS if m == model]
    nulls = [c for m, c in NOT_NULL_COLUMNS if m == model]
    accepted = [(c, v) for m, c, v in ACCEPTED_VALUES if m == model]
    partial = ([F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in nulls]
               + [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(v)).alias(f"a_{c}")
                  for c, v in accepted])
    rows = []
    if unique:
        key = unique[0]
        hashed = HASHED_COLUMNS.get(model) if staged_here else None
        groups = df.groupBy(*by, *[F.col(c).alias(f"__k_{c}") for c in hashed or [key]]).agg(
            F.count(F.lit(1)).alias("__n"), *partial)
        # A hash is never NULL, even if the columns under it are.
        has_value = F.lit(True) if hashed else F.col(f"__k_{key}").isNotNull()
        totals = groups.groupBy(*by).agg(
            F.count_if(has_value & (F.col("__n") > 1)).alias(f"u_{key}"),
            *[F.sum(f"n_{c}").alias(f"n_{c}") for c in nulls],
            *[F.sum(f"a_{c}").alias(f"a_{c}") for c, _ in accepted])
    else:
        totals = df.groupBy(*by).agg(*partial)
    for c in unique:
        rows.append(("unique", c, f"u_{c}"))
    for c in nulls:
        rows.append(("not_null", c, f"n_{c}"))
    for c, _ in accepted:
        rows.append(("accepted_values", c, f"a_{c}"))
    return totals.select(*by, F.explode(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(check).alias("check_name"),
                 F.lit(col).alias("column_name"),
                 F.coalesce(F.col(metric), F.lit(0)).cast("bigint").alias("failures"))
        for check, col, metric in rows])).alias("r")).select(*by, "r.*")


#: Models whose rows belong to one session. Their hashed ids contain the session key, so
#: that a repeated id lies within one session.
SESSION_MODELS = ["stage_sessions", "stage_drivers", "stage_laps", "stage_stints", "stage_pit",
                  "stage_position", "stage_weather", "stage_championship_drivers",
                  "stage_car_data", "stage_race_control", "fct_race_results", "fct_qualifying",
                  "fct_lap_analysis", "fct_pitstops"]


def session_failures(models: Mapping[str, DataFrame]) -> DataFrame:
    """The checks that fail in each session, with their number of failures.

    Added up over all sessions, these are the failures of :func:`quality_report`.
    """
    by = ("session_key",)
    found = [model_check_counts(m, models[m], by) for m in SESSION_MODELS if m in models]
    whole = {("stage_laps", "lap_times_positive"): check_lap_times_positive(models["stage_laps"]),
             ("fct_lap_analysis", "no_orphan_laps"): check_no_orphan_laps(
                 models["fct_lap_analysis"], models["fct_race_results"])}
    found += [rows.groupBy(*by).agg(F.count(F.lit(1)).alias("failures")).select(
        *by, F.lit(model).alias("model"), F.lit(check).alias("check_name"),
        F.lit(None).cast("string").alias("column_name"), "failures")
        for (model, check), rows in whole.items()]
    return _union(found).where("failures > 0")


def quality_report(models: Mapping[str, DataFrame], staged_here: bool = False) -> DataFrame:
    """Every declared check with its failure count; the run passes when all
    counts are 0. Each model is evaluated once for its column checks.

    ``staged_here`` is explained at :func:`model_check_counts`."""
    declared_models = sorted({m for m, _ in UNIQUE_COLUMNS}
                             | {m for m, _ in NOT_NULL_COLUMNS}
                             | {m for m, _, _ in ACCEPTED_VALUES})
    column_checks = _union([model_check_counts(m, models[m], staged_here=staged_here)
                            for m in declared_models if m in models])
    whole = _union([
        _named(check_lap_times_positive(models["stage_laps"]).agg(
            F.count(F.lit(1)).alias("failures")),
            model="stage_laps", check_name="lap_times_positive"),
        _named(check_no_orphan_laps(models["fct_lap_analysis"],
                                    models["fct_race_results"]).agg(
            F.count(F.lit(1)).alias("failures")),
            model="fct_lap_analysis", check_name="no_orphan_laps"),
        _named(check_points_non_negative(models["agg_season_standings"]).agg(
            F.count(F.lit(1)).alias("failures")),
            model="agg_season_standings", check_name="points_non_negative"),
    ]).select("model", "check_name", F.lit(None).cast("string").alias("column_name"),
              F.col("failures").cast("bigint"))
    return column_checks.unionByName(whole)
