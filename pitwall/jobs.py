"""Runnable jobs: each takes a session and a raw folder and returns a DataFrame.

A raw folder holds one Parquet table per feed (``raw_laps.parquet`` and so
on) plus ``ingest_objects.parquet``. Jobs that publish a table write it
under ``warehouse`` (by default a fresh folder inside the cluster's
checkpoint folder), replacing any earlier version, and return it read back.

Run one from the command line::

    python -m pitwall.jobs agg_season_standings /data/raw /data/warehouse
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitwall.operators.rewrite import union_all, write_table
from pitwall.plans import aggregates as agg
from pitwall.plans import dimensions as dims
from pitwall.plans import facts, freshness, manifest, metrics, quality, timing
from pitwall.plans import sessions as sess
from pitwall.plans import staging as stg
from pitwall.schemas import INGEST_OBJECTS, LATEST_OBJECTS, required_columns
from pitwall.session import join_path, new_folder, use_utc
from pitwall.sources import export, landing
from pitwall.sources.feeds import (
    Feeds,
    count_versions,
    required_null_report,
    write_feed,
    write_feed_table,
)
from pitwall.sources.seeds import read_team_colors, team_colour_lookup

log = logging.getLogger(__name__)


def _feeds(spark: SparkSession, root: str) -> Feeds:
    use_utc(spark)
    return Feeds(spark, root)


def _staged(spark: SparkSession, root: str) -> stg.StagedFeeds:
    """Staged feeds (version columns kept) built lazily from a raw folder."""
    return stg.StagedFeeds(_feeds(spark, root))


def _publish(df: DataFrame, warehouse: str | None, name: str) -> DataFrame:
    """Replace the table ``name`` in the warehouse and return it read back."""
    spark = df.sparkSession
    base = warehouse or new_folder(spark, "warehouse")
    path = join_path(base, name)
    write_table(df, path, count_rows=False)
    return spark.read.parquet(path)


# Staging views -------------------------------------------------------------

def stage_sessions(spark, root):
    """Current session records, renamed, with their length in minutes."""
    return stg.stg_sessions(_feeds(spark, root).sessions)


def stage_meetings(spark, root):
    """Current meeting records, renamed."""
    return stg.stg_meetings(_feeds(spark, root).meetings)


def stage_drivers(spark, root):
    """Current roster records with a hashed session-driver id."""
    return stg.stg_drivers(_feeds(spark, root).drivers)


def stage_laps(spark, root):
    """Current lap records, renamed, with a hashed lap id."""
    return stg.stg_laps(_feeds(spark, root).laps)


def stage_stints(spark, root):
    """Current tyre stints with their lap count."""
    return stg.stg_stints(_feeds(spark, root).stints)


def stage_pit(spark, root):
    """Current pit stops, renamed, with a hashed id."""
    return stg.stg_pit(_feeds(spark, root).pit)


def stage_position(spark, root):
    """Current running-position samples with a hashed id."""
    return stg.stg_position(_feeds(spark, root).position)


def stage_weather(spark, root):
    """Current weather samples with a rain flag and a compass point."""
    return stg.stg_weather(_feeds(spark, root).weather)


def stage_championship_drivers(spark, root):
    """Current driver championship state with points gained."""
    return stg.stg_championship_drivers(_feeds(spark, root).championship_drivers)


def stage_car_data(spark, root):
    """Current telemetry samples, renamed, with a hashed id."""
    return stg.stg_car_data(_feeds(spark, root).car_data)


def stage_race_control(spark, root):
    """Current race-control messages with a hashed id."""
    return stg.stg_race_control(_feeds(spark, root).race_control)


# Dimensions ----------------------------------------------------------------

def build_dim_drivers(spark, root, warehouse=None):
    """Publish the driver dimension: latest roster entry per car number."""
    return _publish(dims.dim_drivers(_staged(spark, root).drivers), warehouse,
                    "dim_drivers")


def build_dim_teams(spark, root, warehouse=None):
    """Publish the team dimension: latest colour per exact team name."""
    return _publish(dims.dim_teams(_staged(spark, root).drivers), warehouse,
                    "dim_teams")


def build_dim_constructors(spark, root, warehouse=None):
    """Publish the team dimension under constructor names."""
    return _publish(dims.dim_constructors(_staged(spark, root).drivers), warehouse,
                    "dim_constructors")


def build_dim_circuits(spark, root, warehouse=None):
    """Publish the circuit dimension from each circuit's newest session."""
    f = _staged(spark, root)
    return _publish(dims.dim_circuits(f.sessions, f.meetings), warehouse,
                    "dim_circuits")


def build_dim_seasons(spark, root, warehouse=None):
    """Publish the season dimension: meetings, rounds and date span."""
    return _publish(dims.dim_seasons(_staged(spark, root).meetings), warehouse,
                    "dim_seasons")


# Facts ---------------------------------------------------------------------

def race_results(f: stg.StagedFeeds) -> DataFrame:
    return facts.fct_race_results(f.sessions, f.position, f.laps,
                                  f.championship_drivers, f.drivers)


def qualifying_results(f: stg.StagedFeeds) -> DataFrame:
    return facts.fct_qualifying(f.sessions, f.laps, f.position, f.drivers)


def lap_analysis(f: stg.StagedFeeds) -> DataFrame:
    return facts.fct_lap_analysis(f.laps, f.sessions, f.stints, f.weather, f.drivers)


def pitstops(f: stg.StagedFeeds) -> DataFrame:
    return facts.fct_pitstops(f.pit, f.sessions, f.drivers)


def build_fct_race_results(spark, root, warehouse=None):
    """Publish race results per race and driver."""
    return _publish(race_results(_staged(spark, root)), warehouse, "fct_race_results")


def build_fct_qualifying(spark, root, warehouse=None):
    """Publish qualifying results per session and driver."""
    return _publish(qualifying_results(_staged(spark, root)), warehouse,
                    "fct_qualifying")


def build_fct_lap_analysis(spark, root, warehouse=None):
    """Publish every lap with tyre stint, tyre age and session weather."""
    return _publish(lap_analysis(_staged(spark, root)), warehouse, "fct_lap_analysis")


def build_fct_pitstops(spark, root, warehouse=None):
    """Publish every pit stop with session context and driver names."""
    return _publish(pitstops(_staged(spark, root)), warehouse, "fct_pitstops")


# Aggregates ----------------------------------------------------------------

def build_agg_season_standings(spark, root, warehouse=None):
    """Publish season standings per year, driver and team."""
    results = race_results(_staged(spark, root))
    return _publish(agg.agg_season_standings(results), warehouse,
                    "agg_season_standings")


def build_agg_team_standings(spark, root, warehouse=None):
    """Publish team standings per year."""
    results = race_results(_staged(spark, root))
    return _publish(agg.agg_team_standings(results), warehouse, "agg_team_standings")


def build_agg_career_stats(spark, root, warehouse=None):
    """Publish career totals per driver number and name."""
    f = _staged(spark, root)
    return _publish(agg.agg_career_stats(race_results(f), qualifying_results(f)),
                    warehouse, "agg_career_stats")


def build_agg_era_comparison(spark, root, warehouse=None):
    """Publish the yearly field comparison, ordered by year."""
    results = race_results(_staged(spark, root))
    out = _publish(agg.agg_era_comparison(results), warehouse, "agg_era_comparison")
    return out.orderBy("year")


def build_agg_head_to_head(spark, root, warehouse=None):
    """Publish teammate finishing records per year and pair."""
    results = race_results(_staged(spark, root))
    return _publish(agg.agg_head_to_head(results), warehouse, "agg_head_to_head")


def build_agg_tyre_strategy(spark, root, warehouse=None):
    """Publish race stint pace with each driver's compound sequence."""
    laps = lap_analysis(_staged(spark, root))
    return _publish(agg.agg_tyre_strategy(laps), warehouse, "agg_tyre_strategy")


def build_stint_pace_gap(spark, root):
    """Race stint pace against the median stint on the same compound."""
    laps = lap_analysis(_staged(spark, root)).where("lap_time_seconds > 0")
    return agg.stint_pace_gap(agg.agg_tyre_strategy(laps))


# Derived metrics ------------------------------------------------------------

def build_season_positions(spark, root):
    """Championship order per season, summed across teams."""
    return metrics.season_positions(race_results(_staged(spark, root)))


def build_points_progression(spark, root):
    """Running season points per driver, race by race."""
    f = _staged(spark, root)
    return metrics.points_progression(race_results(f), f.sessions)


def build_personal_best_laps(spark, root):
    """Every current lap flagged when it equals the driver's session best."""
    return metrics.personal_best_laps(_staged(spark, root).laps)


def build_pit_stop_sequence(spark, root):
    """Race pit stops numbered per driver, with count and stationary time."""
    f = _staged(spark, root)
    return metrics.pit_stop_sequence(pitstops(f), f.sessions)


def build_teammate_duels(spark, root):
    """Teammate duels with qualifying wins and points advantage."""
    f = _staged(spark, root)
    return metrics.teammate_duels(race_results(f), qualifying_results(f))


def build_era_rates(spark, root):
    """Rate metrics per regulation era."""
    return metrics.era_rates(race_results(_staged(spark, root)))


def build_career_points_share(spark, root):
    """Each driver's career points over all points in their races."""
    return metrics.career_points_share(race_results(_staged(spark, root)))


def build_flag_accurate_laps(spark, root):
    """Every current lap flagged usable for pace analysis or not."""
    f = _staged(spark, root)
    return metrics.flag_accurate_laps(f.laps, f.pit, f.race_control)


def build_tyre_degradation(spark, root):
    """Race pace per compound and tyre-age band with the loss to fresh tyres."""
    f = _staged(spark, root)
    return metrics.tyre_degradation(
        lap_analysis(f), metrics.flag_accurate_laps(f.laps, f.pit, f.race_control))


def build_telemetry_by_lap(spark, root):
    """Speed, engine, throttle and brake use on every current lap."""
    f = _staged(spark, root)
    return timing.telemetry_by_lap(f.laps, f.car_data)


def build_qualifying_phase_times(spark, root):
    """Best laps per qualifying phase and driver, with rank and gap."""
    f = _staged(spark, root)
    return timing.qualifying_phase_times(f.sessions, f.laps, f.race_control)


def build_race_lap_chart(spark, root):
    """Running order and gaps of every race, lap by lap."""
    f = _staged(spark, root)
    return timing.race_lap_chart(f.sessions, f.laps)


def build_pit_stop_cost(spark, root):
    """Places and time that each race pit stop cost."""
    f = _staged(spark, root)
    return timing.pit_stop_cost(pitstops(f), f.sessions, timing.race_lap_chart(f.sessions, f.laps),
                                f.race_control)


def build_driver_team_history(spark, root):
    """From when to when each driver drove for each team."""
    f = _staged(spark, root)
    return dims.driver_team_history(f.drivers, f.sessions)


def build_timing_corrections(spark, root):
    """Every change that later versions made to times, positions and points."""
    f = _feeds(spark, root)
    return timing.timing_corrections({feed: getattr(f, feed) for feed in timing.CORRECTED})


# Data-quality checks ---------------------------------------------------------

def check_models(f: Feeds, store: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Every model a declared check runs on, built lazily from the present feeds.

    The feeds in ``store`` are staged once, as tables that all models read.
    """
    s = stg.StagedFeeds(f)
    s = stg.StagedFeeds(f, {feed: _publish(getattr(s, feed), None, f"stg_{feed}")
                            for feed in store})
    results = race_results(s)
    models = {f"stage_{name}": stg.without_versions(getattr(s, name))
              for name in f.present()}
    models.update({
        "dim_drivers": dims.dim_drivers(s.drivers),
        "dim_teams": dims.dim_teams(s.drivers),
        "dim_constructors": dims.dim_constructors(s.drivers),
        "dim_circuits": dims.dim_circuits(s.sessions, s.meetings),
        "fct_race_results": results,
        "fct_qualifying": qualifying_results(s),
        "fct_lap_analysis": lap_analysis(s),
        "fct_pitstops": pitstops(s),
        "agg_season_standings": agg.agg_season_standings(results),
    })
    return models


def build_check_unique_keys(spark, root):
    """Repeated values of every declared unique column."""
    return quality.check_unique_keys(check_models(_feeds(spark, root)))


def build_check_required_not_null(spark, root):
    """NULL counts of declared required columns that have any."""
    return quality.check_required_not_null(check_models(_feeds(spark, root)))


def build_check_accepted_values(spark, root):
    """Session types and compass points outside their accepted sets."""
    f = _feeds(spark, root)
    return quality.check_accepted({"stage_sessions": stg.stg_sessions(f.sessions),
                                   "stage_weather": stg.stg_weather(f.weather)})


def build_check_lap_times_positive(spark, root):
    """Current laps with a lap time of zero or less."""
    return quality.check_lap_times_positive(stg.stg_laps(_feeds(spark, root).laps))


def build_check_no_orphan_laps(spark, root):
    """Race laps without a race-result row."""
    f = _staged(spark, root)
    return quality.check_no_orphan_laps(lap_analysis(f), race_results(f))


def build_check_points_non_negative(spark, root):
    """Season standings rows with negative points."""
    results = race_results(_staged(spark, root))
    return quality.check_points_non_negative(agg.agg_season_standings(results))


def build_check_points_monotonic(spark, root):
    """Races after which a driver's running points fell."""
    f = _staged(spark, root)
    return quality.check_points_monotonic(
        metrics.points_progression(race_results(f), f.sessions))


def build_check_relationships(spark, root):
    """Child keys with no parent row, per declared relation."""
    s = _staged(spark, root)
    return quality.check_relationships({
        "stage_laps": stg.without_versions(s.laps),
        "stage_sessions": stg.without_versions(s.sessions),
        "stage_meetings": stg.without_versions(s.meetings),
        "fct_race_results": race_results(s),
        "fct_pitstops": pitstops(s),
        "dim_drivers": dims.dim_drivers(s.drivers),
        "dim_teams": dims.dim_teams(s.drivers),
    })


def build_quality_report(spark, root):
    """Every declared check with its failure count."""
    # Nearly every model joins the calendar and the rosters. Both are small.
    models = check_models(_feeds(spark, root), store=("sessions", "drivers"))
    return quality.quality_report(models, staged_here=True)


# Calendar and dispatch ---------------------------------------------------------

def latest_start(f: Feeds):
    """The newest session start in the feed, as a scalar subquery."""
    return f.sessions.select(F.max("date_start")).scalar()


def default_as_of(f: Feeds):
    """One hour after the newest session start: the moment a live run sees."""
    return latest_start(f) + F.make_dt_interval(F.lit(0), F.lit(1))


def build_recent_sessions(spark, root, as_of=None, hours=sess.EXPORT_LOOKBACK_HOURS):
    """Sessions started within the lookback, newest first."""
    f = _feeds(spark, root)
    return sess.recent_sessions(f.sessions, as_of if as_of is not None
                                else default_as_of(f), hours)


def build_sessions_on_day(spark, root, day=None):
    """Session rows starting on one UTC day (default: the newest start's)."""
    f = _feeds(spark, root)
    return sess.sessions_on_day(f.sessions, day if day is not None else latest_start(f))


def build_session_phase(spark, root, as_of=None):
    """Live and finished flags of current sessions at one instant."""
    f = _feeds(spark, root)
    return sess.session_phase(f.sessions, as_of if as_of is not None
                              else default_as_of(f))


def build_dispatch_session_actions(spark, root, as_of=None, calendar=None):
    """Decisions for one moment; an empty sessions feed is bootstrapped first
    from ``calendar`` = (calendar payloads, timetable payloads, target path)."""
    f = _feeds(spark, root)
    sessions = f.sessions
    if calendar is not None:
        payloads, timetables, target = calendar
        written = bootstrap_sessions(sessions, payloads, timetables, target)
        if written is not None:
            sessions = written
    return sess.dispatch_actions(sessions, as_of if as_of is not None
                                 else default_as_of(f))


def bootstrap_sessions(existing: DataFrame, calendar: DataFrame,
                       timetables: DataFrame, target: str) -> DataFrame | None:
    """Append flattened calendar rows to ``target`` only when ``existing`` is
    empty; return what was written, or None when nothing was."""
    if not existing.isEmpty():
        return None
    rows = sess.flatten_timetable(calendar, timetables)
    rows.write.mode("append").parquet(target)
    return existing.sparkSession.read.parquet(target)


# Freshness -------------------------------------------------------------------

FRESHNESS_COLUMNS = {
    "raw_car_data": "date", "raw_position": "date", "raw_weather": "date",
    "raw_pit": "date", "raw_race_control": "date", "raw_laps": "date_start",
    "raw_sessions": "date_start", "raw_meetings": "date_start",
    "ingest_objects": "logged_at",
}


def build_source_freshness(spark, root, as_of=None):
    """Newest event per feed, its age in hours and a pass/warn/error status."""
    f = _feeds(spark, root)
    tables = {name: (f.ingest_objects() if name == "ingest_objects"
                     else getattr(f, name[len("raw_"):]))
              for name in FRESHNESS_COLUMNS}
    when = as_of if as_of is not None else (
        f.ingest_objects().select(F.max("logged_at")).scalar())
    return freshness.source_freshness(tables, FRESHNESS_COLUMNS, when)


# Feeds, seeds and landing ----------------------------------------------------------

def build_read_feed_typed(spark, root):
    """raw_laps with its fixed schema; NULLs in required columns are logged."""
    laps = _feeds(spark, root).laps
    report = required_null_report(laps, "laps").collect()
    for row in report:
        log.warning("raw_laps.%s holds %d NULL rows", row["column_name"],
                    row["null_rows"])
    return laps


def build_write_feed_partitioned(spark, root, table=None):
    """Append raw_position to a day-partitioned feed table; return it read back."""
    path = table or new_folder(spark, "feed-position")
    write_feed(_feeds(spark, root).position, path)
    return spark.read.parquet(path)


def load_feed_tables(feeds: dict[str, DataFrame], target: str) -> DataFrame:
    """Write feeds by name into their tables under ``target``, every version kept.

    Returns rows, records and versions of each feed and session, counted in the tables.
    """
    def load(feed: str) -> DataFrame:
        path = join_path(target, feed)
        write_feed_table(feeds[feed], feed, path)
        table = feeds[feed].sparkSession.read.parquet(path)
        return count_versions(table).select(F.lit(feed).alias("feed"), "*")

    with ThreadPoolExecutor(max_workers=4) as pool:
        return union_all(list(pool.map(load, feeds)))


def build_load_team_colors(spark, root):
    """The seed, applied to every team of the roster."""
    return team_colour_lookup(dims.dim_teams(_staged(spark, root).drivers),
                              read_team_colors(spark))


def current_session_slices(raw_sessions: DataFrame) -> DataFrame:
    """Each session's (year, session_type) from its current row."""
    staged = stg.stg_sessions(raw_sessions, keep=stg.VERSION_COLUMNS)
    return facts.session_rows(staged).select(
        "session_key", F.col("season_year").alias("slice_year"),
        F.col("session_type").alias("slice_session"))


def build_land_raw_slices(spark, root, out_root=None, source="live_timing",
                          run_id=None):
    """Land all raw_laps rows in (year, session type) slices of one run."""
    f = _feeds(spark, root)
    laps = f.laps
    batch = (laps.join(current_session_slices(f.sessions), "session_key")
             .where(F.col("slice_year").isNotNull())
             .select(*laps.columns, "slice_year", "slice_session"))
    return landing.land_slices(batch, {"year": "slice_year", "session": "slice_session"},
                               out_root or new_folder(spark, "landing"), source,
                               "laps", run_id or new_run_id())


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def build_log_ingest_runs(spark, root, log_path=None):
    """Append one run-log row per (run, source) of the object log."""
    runs = manifest.log_ingest_runs(_feeds(spark, root).ingest_objects())
    runs.write.mode("append").parquet(log_path or new_folder(spark, "ingest-runs"))
    return runs


def build_log_ingest_objects(spark, root, out_root=None, source="live_timing",
                             run_id=None, log_path=None):
    """Land raw_laps slices, then append one object-log row per slice."""
    run_id = run_id or new_run_id()
    slices = build_land_raw_slices(spark, root, out_root, source, run_id)
    rows = manifest.object_log_rows(slices, run_id, source)
    path = log_path or new_folder(spark, "ingest-objects")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def build_upsert_latest_objects(spark, root, pointer_root=None):
    """Apply every successful landing to an empty pointer table."""
    updates = _feeds(spark, root).ingest_objects()
    base = pointer_root or new_folder(spark, "latest-objects")
    return write_pointer_snapshot(manifest.upsert_latest_objects(
        read_pointer(spark, base), updates), base)


def read_pointer(spark, base: str) -> DataFrame | None:
    """The newest snapshot of a pointer table, or None before the first."""
    try:
        snaps = spark.read.parquet(base)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = snaps.select(F.max("snapshot")).scalar()
    return snaps.where(F.col("snapshot") == newest).drop("snapshot")


def write_pointer_snapshot(pointer: DataFrame, base: str) -> DataFrame:
    """Write the pointer as a new snapshot folder; older ones stay readable."""
    spark = pointer.sparkSession
    snap = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    path = f"{base.rstrip('/')}/snapshot={snap}"
    pointer.write.mode("errorifexists").parquet(path)
    return spark.read.schema(LATEST_OBJECTS).parquet(path)


def build_read_current_objects(spark, root):
    """Object-log rows of the latest successful run of each slice."""
    objects = _feeds(spark, root).ingest_objects()
    return manifest.read_current_objects(objects,
                                         manifest.upsert_latest_objects(None, objects))


# Export ----------------------------------------------------------------------

def build_export_recent_sessions(spark, root, out_root=None, as_of=None,
                                 hours=sess.EXPORT_LOOKBACK_HOURS):
    """Export raw rows of sessions that started in the lookback window."""
    f = _feeds(spark, root)
    recent = sess.recent_sessions(f.sessions, as_of if as_of is not None
                                  else default_as_of(f), hours)
    selected, skipped = export.selected_sessions(recent)
    export.report_skipped(skipped)
    out = out_root or new_folder(spark, "export")
    feeds = f.present()
    per_session = export.export_sessions(
        {k: v for k, v in feeds.items() if k not in export.MEETING_COLLECTIONS},
        selected, out)
    per_meeting = export.export_meetings(feeds, selected, out)
    return per_session.unionByName(per_meeting)


def publish_feeds(feeds: dict[str, DataFrame], recent: DataFrame, out_root: str,
                  warehouse: str) -> DataFrame:
    """Export, stage and check feeds that no mart reads.

    The raw rows of the ``recent`` sessions go to ``out_root``, the current versions of all
    records to a table ``stage_<feed>`` in ``warehouse``. Failed checks are reported and
    remove no rows. Returns one row per feed, also for an empty one.
    """
    selected, skipped = export.selected_sessions(recent)
    export.report_skipped(skipped)
    exported = (export.export_sessions(feeds, selected, out_root).groupBy("collection")
                .agg(F.sum("rows").alias("exported_rows")))

    def publish(feed: str) -> DataFrame:
        staged = _publish(stg.STAGERS[feed](feeds[feed]), warehouse, f"stage_{feed}")
        failed = quality.model_check_counts(f"stage_{feed}", staged)
        of = lambda check: F.coalesce(F.sum(F.when(F.col("check_name") == check,
                                                   F.col("failures"))), F.lit(0))
        return failed.agg(of("unique").alias("repeated_ids"), of("not_null").alias("null_values")
                          ).select(F.lit(feed).alias("feed"),
                                   F.lit(staged.count()).cast("long").alias("staged_rows"), "*")

    with ThreadPoolExecutor(max_workers=4) as pool:
        published = union_all(list(pool.map(publish, feeds)))
    return published.join(exported, published["feed"] == exported["collection"], "left").select(
        "feed", F.coalesce("exported_rows", F.lit(0)).cast("long").alias("exported_rows"),
        "staged_rows", "repeated_ids", "null_values")


# Validated ingest ------------------------------------------------------------

def ingest_feed_batch(batch: DataFrame, root: str, source: str, dataset: str,
                      year: int, round_: int | None, session_type: str | None,
                      run_id: str, required: list[str] | None) -> DataFrame:
    """Check a batch's contract, land or quarantine it, log the run and the
    object, and move the latest-object pointer on success.

    Manifest tables live under ``<root>/manifest``: ``ingest_runs`` and
    ``ingest_objects`` get a folder for each run and slice, which a rerun of the
    same run replaces, and ``latest_objects`` gets a new snapshot. Returns the
    object-log row of this batch.
    """
    spark = batch.sparkSession
    errors = landing.contract_errors(batch.columns, required)
    if errors:
        status = "quarantined"
        uri = landing.slice_path(root, source, dataset, year, round_, None, run_id,
                                 quarantine=True) + "/error.json"
        landing.quarantine_batch(spark, errors, source, dataset, uri)
        rows = batch.count()
        message = "; ".join(errors)
    else:
        status = "success"
        uri = landing.slice_path(root, source, dataset, year, round_, session_type,
                                 run_id) + "/part-000.parquet"
        rows = landing.land_parquet(batch, uri)
        message = None
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    obj = spark.createDataFrame(
        [(run_id, source, dataset, year, round_, session_type, status, rows, uri,
          hashlib.md5(uri.encode()).hexdigest(), manifest.SCHEMA_VERSION, message,
          now)], INGEST_OBJECTS)
    mroot = f"{root.rstrip('/')}/manifest"
    slice_id = hashlib.md5(repr((source, dataset, year, round_, session_type)).encode())
    entry = f"run={run_id}/slice={slice_id.hexdigest()}"
    obj.write.mode("overwrite").parquet(f"{mroot}/ingest_objects/{entry}")
    manifest.log_ingest_runs(obj).write.mode("overwrite").parquet(f"{mroot}/ingest_runs/{entry}")
    if status == "success":
        pointer_base = f"{mroot}/latest_objects"
        write_pointer_snapshot(manifest.upsert_latest_objects(
            read_pointer(spark, pointer_base), obj), pointer_base)
    return obj


def contract_violations(batches: dict[str, tuple[str, list[str]]]) -> list[tuple]:
    """(dataset, status, errors) per batch from its (feed, column names)."""
    out = []
    for dataset, (feed, columns) in batches.items():
        errors = landing.contract_errors(columns, required_columns(feed))
        out.append((dataset, "quarantined" if errors else "accepted", errors))
    return out


# Full rebuild ----------------------------------------------------------------

MARTS = ["dim_drivers", "dim_teams", "dim_constructors", "dim_circuits",
         "fct_race_results", "fct_qualifying", "fct_lap_analysis", "fct_pitstops",
         "agg_season_standings", "agg_team_standings", "agg_career_stats",
         "agg_era_comparison", "agg_head_to_head", "agg_tyre_strategy"]


class QualityCheckFailed(RuntimeError):
    """Raised after a rebuild whose declared checks found violations."""

    def __init__(self, report: DataFrame, failing: int):
        super().__init__(f"{failing} declared data checks failed")
        self.report = report


def rebuild_marts(spark, root, warehouse=None, fail_on_check=True,
                  threads: int = 4) -> DataFrame:
    """Stage every feed that is present, rewrite the fourteen marts, then run every check.

    Each feed is staged once and written as a table under ``_staged``: the
    current-version shuffle runs once per feed, and every mart and check
    reads the staged table instead of repeating it. The staged feeds are
    also published as temporary views ``stg_<feed>``. Dimensions and facts
    are written next, several at a time (Spark runs the jobs concurrently);
    aggregates then read the written facts. Checks run after the tables are
    replaced, so the tables stay written when a check fails.
    """
    f = _feeds(spark, root)
    base = warehouse or new_folder(spark, "warehouse")
    staged_path = join_path(base, "_staged")
    present = f.present()
    _write_all({name: stg.STAGERS[name](raw, keep=stg.VERSION_COLUMNS)
                for name, raw in present.items()}, staged_path, threads)
    tables = {name: spark.read.parquet(join_path(staged_path, name)) for name in present}
    for name, df in tables.items():
        stg.without_versions(df).createOrReplaceTempView(f"stg_{name}")
    s = stg.StagedFeeds(tables=tables)
    first = {
        "dim_drivers": dims.dim_drivers(s.drivers),
        "dim_teams": dims.dim_teams(s.drivers),
        "dim_constructors": dims.dim_constructors(s.drivers),
        "dim_circuits": dims.dim_circuits(s.sessions, s.meetings),
        "fct_race_results": race_results(s),
        "fct_qualifying": qualifying_results(s),
        "fct_lap_analysis": lap_analysis(s),
        "fct_pitstops": pitstops(s),
    }
    counts = _write_all(first, base, threads)
    read = {n: spark.read.parquet(join_path(base, n)) for n in first}
    second = {
        "agg_season_standings": agg.agg_season_standings(read["fct_race_results"]),
        "agg_team_standings": agg.agg_team_standings(read["fct_race_results"]),
        "agg_career_stats": agg.agg_career_stats(read["fct_race_results"],
                                                 read["fct_qualifying"]),
        "agg_era_comparison": agg.agg_era_comparison(read["fct_race_results"]),
        "agg_head_to_head": agg.agg_head_to_head(read["fct_race_results"]),
        "agg_tyre_strategy": agg.agg_tyre_strategy(read["fct_lap_analysis"]),
    }
    counts.update(_write_all(second, base, threads))

    models = {f"stage_{n}": spark.table(f"stg_{n}") for n in present}
    models.update(read)
    models["agg_season_standings"] = spark.read.parquet(
        join_path(base, "agg_season_standings"))
    report_path = join_path(base, "quality_report")
    write_table(quality.quality_report(models), report_path, count_rows=False)
    report = spark.read.parquet(report_path)
    failing = report.where(F.col("failures") > 0).count()
    if failing:
        log.error("%d declared data checks failed; see %s", failing, report_path)
        if fail_on_check:
            raise QualityCheckFailed(report, failing)
    rows = [(name, counts[name]) for name in MARTS]
    return spark.createDataFrame(rows, "mart string, rows bigint")


def _write_all(tables: dict[str, DataFrame], base: str, threads: int) -> dict[str, int]:
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {name: pool.submit(write_table, df, join_path(base, name))
                   for name, df in tables.items()}
        return {name: fut.result() for name, fut in futures.items()}


def build_rebuild_marts(spark, root, warehouse=None):
    """The rebuild as a query: check failures are logged, not raised."""
    return rebuild_marts(spark, root, warehouse, fail_on_check=False)


def main(argv: list[str]) -> int:
    """``python -m pitwall.jobs NAME RAW_ROOT [WAREHOUSE]``: run one job."""
    from pitwall.session import build_session

    if len(argv) < 2:
        print(__doc__)
        return 2
    name, root = argv[0], argv[1]
    spark = build_session()
    job = globals().get(name) or globals().get(f"build_{name}")
    if job is None:
        print(f"unknown job {name}")
        return 2
    args = [spark, root] + argv[2:3]
    df = job(*args)
    df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
