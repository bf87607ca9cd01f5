"""Spark session helpers: UTC time, adaptive execution and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "pitwall",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the timing jobs.

    On a cluster, leave ``master`` unset and let ``spark-submit`` decide; the
    shuffle partition count then stays at the cluster's setting and AQE
    coalesces small partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """All feed instants are UTC; render and truncate them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_in_few_tasks(spark: SparkSession) -> None:
    """List many folders in a few tasks for each core, instead of in one task for each folder.

    Streams list the folders of all sessions several times whenever they start.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                   3 * spark.sparkContext.defaultParallelism)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder, so tests and one-machine runs work too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that every executor can reach")
        root = tempfile.mkdtemp(prefix="pitwall-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return str(root).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run's outputs."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts if p)
