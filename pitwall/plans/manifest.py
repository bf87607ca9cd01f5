"""The ingest manifest: run log, object log, latest-object pointer and
backfill planning.

The pointer table is upserted on plain Parquet by computing a complete new
snapshot (a full outer merge on normalised slice keys) and writing it to a
new folder; the snapshot being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.schemas import LATEST_OBJECTS

SCHEMA_VERSION = "1.0"
SLICE_KEYS = ["source", "dataset", "year", "round", "session_type"]


def log_ingest_runs(objects: DataFrame) -> DataFrame:
    """One run-log row per (run, source) from its logged objects.

    Start and end both take the logging moment (the latest ``logged_at``).
    The run failed if any object errored, was partial if any was
    quarantined, and succeeded otherwise; its error message is the latest
    one logged. Every measure is a plain aggregate with map-side partial
    results, so a run that logged a huge number of objects stays cheap.
    """
    errored = F.count_if(F.col("status") == "error")
    quarantined = F.count_if(F.col("status") == "quarantined")
    status = (F.when(errored > 0, F.lit("failed"))
              .when(quarantined > 0, F.lit("partial"))
              .otherwise(F.lit("success")))
    message = F.max_by("error_message",
                       F.when(F.col("error_message").isNotNull(), F.col("logged_at")))
    return (objects.groupBy("run_id", "source")
            .agg(F.max("logged_at").alias("logged"),
                 F.count_distinct("dataset").alias("datasets_processed"),
                 status.alias("status"),
                 message.alias("error_message"))
            .select("run_id", "source", F.col("logged").alias("start_time"),
                    F.col("logged").alias("end_time"), "status",
                    "datasets_processed", "error_message"))


def object_log_rows(slices: DataFrame, run_id: str, source: str,
                    logged_at: Column | None = None) -> DataFrame:
    """Object-log rows for landed slices (dataset, year, session_type, uri, rows).

    The checksum is the MD5 of the URI text, not of the content.
    """
    when = logged_at if logged_at is not None else F.current_timestamp()
    return slices.select(
        F.lit(run_id).alias("run_id"), F.lit(source).alias("source"), "dataset",
        F.col("year").cast("bigint").alias("year"),
        (F.col("round").cast("bigint") if "round" in slices.columns
         else F.lit(None).cast("bigint")).alias("round"),
        "session_type", F.lit("success").alias("status"),
        F.col("rows").cast("bigint").alias("row_count"), "uri",
        F.md5("uri").alias("checksum"), F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.lit(None).cast("string").alias("error_message"), when.alias("logged_at"))


def _norm(df: DataFrame) -> DataFrame:
    # A NULL round matches -1 and a NULL session type matches '', as stored.
    return (df.withColumn("_round", F.coalesce(F.col("round"), F.lit(-1)))
              .withColumn("_stype", F.coalesce(F.col("session_type"), F.lit(""))))


_MATCH = ["source", "dataset", "year", "_round", "_stype"]


def upsert_latest_objects(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Apply successful object-log rows to the pointer table as one upsert.

    Updates apply in ``logged_at`` order (ties by run id, then URI); the last
    one wins whatever its run id. A match keeps the stored key values and
    replaces the run id, URI, count, checksum and time; no match inserts.
    """
    ups = updates.where(F.col("status") == "success").select(
        *SLICE_KEYS, F.col("run_id").alias("latest_ingest_run_id"), "uri",
        "row_count", "checksum", F.col("logged_at").alias("updated_at"))
    rows = _norm(ups).withColumn("_new", F.lit(1))
    if current is not None:
        rows = _norm(current.select(*LATEST_OBJECTS.fieldNames())).withColumn(
            "_new", F.lit(0)).unionByName(rows)
    # The stored entry comes first, so its key values stay and updates win.
    # Grouped max_by/min_by aggregate partially on the map side, so a slice
    # logged a huge number of times is not gathered whole into one task.
    order = F.struct("_new", "updated_at", "latest_ingest_run_id", "uri")
    payload = F.struct("latest_ingest_run_id", "uri", "row_count", "checksum",
                       "updated_at")
    merged = rows.groupBy(*_MATCH).agg(
        F.max_by(payload, order).alias("v"),
        F.min_by(F.struct("round", "session_type"), order).alias("k"))
    return merged.select(
        "source", "dataset", "year", F.col("k.round").alias("round"),
        F.col("k.session_type").alias("session_type"), "v.latest_ingest_run_id",
        "v.uri", "v.row_count", "v.checksum", "v.updated_at")


def read_current_objects(objects: DataFrame, pointer: DataFrame) -> DataFrame:
    """Object-log rows of the latest successful run of each slice."""
    ok = objects.where(F.col("status") == "success").alias("o")
    p = pointer.alias("p")
    cond = ((F.col("o.source") == F.col("p.source"))
            & (F.col("o.dataset") == F.col("p.dataset"))
            & (F.col("o.year") == F.col("p.year"))
            & F.col("o.round").eqNullSafe(F.col("p.round"))
            & F.col("o.session_type").eqNullSafe(F.col("p.session_type"))
            & (F.col("o.run_id") == F.col("p.latest_ingest_run_id")))
    return ok.join(p, cond, "left_semi")


def pending_slices(slices: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Slices after each (source, dataset)'s last completed year and round.

    A NULL round is pending only in a later year; a NULL checkpoint round
    marks its whole year done. Without a checkpoint every slice is pending.
    """
    cand = slices.select("source", "dataset", "year", "round").distinct()
    cp = checkpoints.select("source", "dataset",
                            F.col("last_completed_year").alias("cy"),
                            F.col("last_completed_round").alias("cr"))
    joined = cand.join(cp, ["source", "dataset"], "left")
    later_year = F.col("year") > F.col("cy")
    same_year = (F.col("year") == F.col("cy")) & (F.col("round") > F.col("cr"))
    pending = F.col("cy").isNull() | F.coalesce(later_year | same_year, F.lit(False))
    # A checkpoint whose year is NULL matches nothing, so all of it is pending.
    return joined.where(pending).select("source", "dataset", "year", "round")
