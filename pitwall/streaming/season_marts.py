"""Aggregates and dimensions that follow the sessions a stream refreshes.

A full rebuild reads every session ever held. Here each table is brought up to date
from what a batch changed:

* Yearly aggregates are rebuilt for the seasons of the refreshed sessions, from the
  facts of those seasons alone.
* Tyre strategies are rebuilt session by session.
* Careers are merged from sums that are kept for each driver and season.
* Drivers and teams are picked from the current roster rows kept for each session,
  circuits from the calendar feeds.

All tables equal those of a full rebuild whose facts are limited to finished sessions.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.rewrite import spread_folders
from pitwall.plans import aggregates as agg
from pitwall.plans import dimensions as dims
from pitwall.plans.staging import VERSION_COLUMNS, StagedFeeds, stg_drivers
from pitwall.schemas import FEEDS
from pitwall.session import join_path
from pitwall.streaming.feeds import read_partitioned

#: Folder of the seasons table for rows without a year.
NO_YEAR = 0
WRITE_THREADS = 4

#: Aggregates of one year each, built from race results.
YEARLY: dict[str, Callable[[DataFrame], DataFrame]] = {
    "agg_season_standings": agg.agg_season_standings,
    "agg_team_standings": agg.agg_team_standings,
    "agg_era_comparison": agg.agg_era_comparison,
    "agg_head_to_head": agg.agg_head_to_head,
    "career_seasons": agg.career_seasons,
}


def replace_parts(rows: DataFrame, part: str, values: list[int], path: str) -> None:
    """Replace the parts ``values`` of a table partitioned by ``part`` with ``rows``.

    Every part also gets one row of NULLs, so that its folder is replaced even where no
    rows are left. :func:`read_parts` leaves these out.
    """
    spark = rows.sparkSession
    emptied = spark.createDataFrame([(v,) for v in sorted(values)], f"`{part}` long")
    rows = rows.withColumn("_row", F.lit(True)).unionByName(emptied, allowMissingColumns=True)
    (spread_folders(rows, [part]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path))


def read_parts(spark: SparkSession, path: str, part: str,
               values: list[int] | None = None) -> DataFrame:
    """The rows of a table of :func:`replace_parts`; with ``values``, of these parts alone."""
    reader = spark.read.option("basePath", path)
    if values is not None:
        path = f"{path}/{part}={{{','.join(map(str, sorted(values)))}}}"
    return reader.parquet(path).where("_row").drop("_row", part)


def write_side_by_side(writes: list[Callable[[], None]]) -> None:
    """Run several writes at once; Spark schedules their jobs side by side."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()


def _seasons(calendar: DataFrame, sessions: list[int]) -> list[int]:
    """Years that any version of the sessions was ever filed under."""
    rows = calendar.where(F.col("session_key").isin(sessions))
    return [r[0] for r in rows.select(F.coalesce("year", F.lit(NO_YEAR))).distinct().collect()]


def refresh_aggregates(spark: SparkSession, target: str, calendar: DataFrame,
                       rewritten: list[int], facts: list[str]) -> None:
    """Bring the aggregates in ``target`` up to date after facts of sessions were rewritten.

    ``calendar`` holds all versions of the sessions feed. Seasons that a session has left
    through a later version are rebuilt too.
    """
    seasons = _seasons(calendar, rewritten)
    year = F.coalesce("year", F.lit(NO_YEAR))
    # A season has some hundred sessions.
    held = [r[0] for r in calendar.where(year.isin(seasons)).select("session_key").distinct()
            .collect()]

    def season_rows(fact: str) -> DataFrame:
        return read_parts(spark, join_path(target, fact), "session", held).where(
            year.isin(seasons))

    def by_season(name: str, rows: DataFrame) -> Callable[[], None]:
        return lambda: replace_parts(rows.withColumn("season", year), "season", seasons,
                                     join_path(target, name))

    writes = []
    if "fct_race_results" in facts and seasons:
        results = season_rows("fct_race_results")
        writes += [by_season(name, build(results)) for name, build in YEARLY.items()]
    if "fct_qualifying" in facts and seasons:
        writes.append(by_season("pole_seasons", agg.pole_seasons(season_rows("fct_qualifying"))))
    if "fct_lap_analysis" in facts:
        laps = read_parts(spark, join_path(target, "fct_lap_analysis"), "session", rewritten)
        strategies = agg.agg_tyre_strategy(laps).withColumn("session", F.col("session_key"))
        writes.append(lambda: replace_parts(strategies, "session", rewritten,
                                            join_path(target, "agg_tyre_strategy")))
    write_side_by_side(writes)
    if {"fct_race_results", "fct_qualifying"} <= set(facts) and seasons:
        careers, poles = (read_parts(spark, join_path(target, name), "season")
                          for name in ("career_seasons", "pole_seasons"))
        agg.merge_careers(careers, poles).write.mode("overwrite").parquet(
            join_path(target, "agg_career_stats"))


def refresh_dimensions(spark: SparkSession, target: str, sources: dict[str, str],
                       touched: list[int]) -> None:
    """Bring the dimensions in ``target`` up to date after records of sessions arrived."""
    writes = {}
    if "drivers" in sources and touched:
        rows = read_partitioned(spark, sources["drivers"], FEEDS["drivers"], touched)
        path = join_path(target, "rosters")
        staged = stg_drivers(rows, keep=VERSION_COLUMNS)
        replace_parts(staged.withColumn("session", F.col("session_key")), "session", touched, path)
        roster = read_parts(spark, path, "session")
        writes = {"dim_drivers": dims.dim_drivers(roster), "dim_teams": dims.dim_teams(roster),
                  "dim_constructors": dims.dim_constructors(roster)}
    if {"sessions", "meetings"} <= set(sources):
        calendar = StagedFeeds({feed: read_partitioned(spark, sources[feed], FEEDS[feed])
                                for feed in ("sessions", "meetings")})
        writes["dim_circuits"] = dims.dim_circuits(calendar.sessions, calendar.meetings)
    write_side_by_side([
        lambda name=name, rows=rows: rows.write.mode("overwrite").parquet(join_path(target, name))
        for name, rows in writes.items()])


def read_mart(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A fact, aggregate or dimension that the refresh stream keeps in ``target``."""
    path = join_path(target, name)
    if name.startswith("dim_") or name == "agg_career_stats":
        return spark.read.parquet(path)
    return read_parts(spark, path, "season" if name in YEARLY else "session")
