"""Typed scans and partitioned appends of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitwall.operators.rewrite import cluster_for_write
from pitwall.schemas import FEEDS, INGEST_OBJECTS, required_columns


def feed_path(root: str, feed: str) -> str:
    """Location of a feed table in a raw folder: ``<root>/raw_<feed>.parquet``."""
    return f"{root.rstrip('/')}/raw_{feed}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Scan a feed with its fixed schema; every delivered row is kept.

    Column pruning and filters still reach the Parquet scan, since the
    schema only fixes types and names.
    """
    return spark.read.schema(FEEDS[feed]).parquet(feed_path(root, feed))


def read_delivered(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A feed with only those columns that its stored files have.

    ``read_feed`` fills a missing column with NULLs; a contract check needs to
    see that it is missing.
    """
    stored = set(spark.read.parquet(feed_path(root, feed)).columns)
    return read_feed(spark, root, feed).select(
        *[name for name in FEEDS[feed].fieldNames() if name in stored])


def read_ingest_objects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(INGEST_OBJECTS).parquet(
        f"{root.rstrip('/')}/ingest_objects.parquet")


class Feeds:
    """Lazy access to the raw feeds of one folder, ``feeds.laps`` and so on."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, feed: str) -> DataFrame:
        if feed not in FEEDS:
            raise AttributeError(feed)
        return read_feed(self.spark, self.root, feed)

    def present(self) -> dict[str, DataFrame]:
        """Every feed that has a table in the folder."""
        found = {}
        for feed in FEEDS:
            try:
                found[feed] = read_feed(self.spark, self.root, feed)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
        return found

    def ingest_objects(self) -> DataFrame:
        return read_ingest_objects(self.spark, self.root)


def observe_required_nulls(df: DataFrame, feed: str,
                           name: str | None = None) -> tuple[DataFrame, Observation]:
    """Attach NULL counts of the feed's required columns to ``df``.

    The counts are gathered while ``df`` is consumed, with no extra scan;
    read them from the returned observation afterwards. Rows are never dropped.
    """
    obs = Observation(name or f"required_nulls_{feed}")
    cols = [c for c in required_columns(feed) if c in df.columns]
    metrics = [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    return df.observe(obs, *metrics), obs


def required_null_report(df: DataFrame, feed: str) -> DataFrame:
    """(column_name, null_rows) for required columns holding NULLs; one pass."""
    cols = [c for c in required_columns(feed) if c in df.columns]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
        for c in cols])).alias("r")).select("r.*")
    return stacked.where(F.col("null_rows") > 0)


def with_day(df: DataFrame, ts_col: str = "date") -> DataFrame:
    """Add the UTC calendar day of ``ts_col``; the session zone must be UTC."""
    return df.withColumn("day", F.to_date(F.col(ts_col)))


#: Feeds whose tables have a folder for each UTC day, and the columns by which rows are
#: clustered. The calendar feeds are small and have neither.
DAILY = ("car_data", "location", "position", "intervals")
BY_DRIVER = ("laps", "stints", "pit", "team_radio")
BY_SESSION = ("weather", "race_control", "drivers", "championship_drivers",
              "championship_teams", "overtakes")


def write_feed_table(df: DataFrame, feed: str, path: str) -> None:
    """Append rows to the table of a feed, in the layout that this feed has.

    Clustered tables without days are cut into ranges of their clustering columns, so that
    each file covers few sessions and a filter on one skips the others. ``_key`` comes last
    in the ranges: a session with very many rows is spread over several files.
    """
    if feed in DAILY:
        write_feed(df, path)
        return
    if feed in BY_DRIVER or feed in BY_SESSION:
        cluster = ["session_key", *["driver_number"] * (feed in BY_DRIVER), "_key"]
        df = df.repartitionByRange(*cluster).sortWithinPartitions(*cluster)
    df.write.mode("append").parquet(path)


def count_versions(df: DataFrame) -> DataFrame:
    """Rows, records and versions of each session of a feed; of the whole feed without one.

    Counted in steps, so that repeats are added up before they are shuffled by session.
    """
    session = F.col("session_key") if "session_key" in df.columns else F.lit(None).cast("long")
    return (df.groupBy(session.alias("session_key"), "_key", "_id").agg(F.count("*").alias("n"))
            .groupBy("session_key", "_key").agg(F.sum("n").alias("n"), F.count("*").alias("ids"))
            .groupBy("session_key").agg(F.sum("n").alias("stored_rows"),
                                        F.count("*").alias("records"),
                                        F.sum("ids").alias("versions")))


def write_feed(df: DataFrame, path: str, ts_col: str = "date",
               cluster_by: tuple[str, ...] = ("session_key", "driver_number")) -> None:
    """Append rows to a day-partitioned feed table, clustered within files.

    Each day folder gets its rows through one rebalancing shuffle: a hot day
    or session is split across tasks by AQE instead of landing in a single
    one, and rows are sorted by session, driver and instant inside every file
    so Parquet row-group statistics skip whole files for session filters.
    Appends add files; existing partitions are not rewritten.
    """
    out = cluster_for_write(with_day(df, ts_col), ["day"], [*cluster_by, ts_col])
    out.write.mode("append").partitionBy("day").parquet(path)
