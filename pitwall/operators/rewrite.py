"""Writing tables and cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pitwall.session import work_root

#: Each task adds its own cost to a write, so there are only enough to even out the load.
TASKS_PER_CORE = 3


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and cut lineage.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union many frames by column name as a balanced tree.

    Each union re-checks the plan it builds, so pairing halves keeps plan
    construction near-linear in the number of frames instead of quadratic.
    """
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames)
                  else frames[i] for i in range(0, len(frames), 2)]
    return frames[0]


def cluster_for_write(df: DataFrame, partition_cols: list[str],
                      sort_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Arrange rows for a partitioned write.

    A REBALANCE shuffle on the partition columns puts each output folder's
    rows together, so tasks write few, full files; AQE splits a hot folder
    (a session holding a third of the rows) across several tasks and merges
    small ones. Sorting within tasks clusters the files for row-group
    skipping.
    """
    return (df.hint("rebalance", *partition_cols)
              .sortWithinPartitions(*partition_cols, *sort_cols))


def spread_folders(df: DataFrame, partition_cols: list[str], *parts: Column) -> DataFrame:
    """Arrange rows for a write into very many small folders.

    Opening files takes longer than filling them here, so folders are dealt evenly to
    tasks. :func:`cluster_for_write` goes by bytes and would leave them all to one task.
    Rows of one folder that differ in ``parts`` may go to different tasks.
    """
    spark = df.sparkSession
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *partition_cols, *parts).sortWithinPartitions(*partition_cols)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None,
                count_rows: bool = True) -> int | None:
    """Write ``df`` as Parquet; return the row count observed during the write.

    The count is an observed metric of the write itself, so the data is not
    scanned a second time.
    """
    obs = Observation(f"rows_{abs(hash(path))}") if count_rows else None
    out = df.observe(obs, F.count(F.lit(1)).alias("rows")) if obs else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if obs is None:
        return None
    return int(obs.get["rows"])
