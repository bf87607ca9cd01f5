"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import new_folder

#: Makes Spark delete the shuffle files of a query as soon as the query has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read from there.

    That cuts its lineage, and a lost executor takes nothing with it. Shuffle files of
    this step go once it is written, so a job of many steps needs the disk of one at a time.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEAN_UP)
        else:
            spark.conf.set(CLEAN_UP, before)
    return spark.read.parquet(path)


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the node's least neighbour.

    With ``both_ways`` only neighbours above the node are moved (large star);
    otherwise a node and its neighbours below it are (small star).
    """
    if both_ways:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    moved = edges.join(least, edges["a"] == least["node"])
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .union(least.select(F.col("node"), F.col("least"))))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the edges ``(a, b)``.

    The component is its least node. Alternating stars halve the distance to
    it, so the number of passes grows with the logarithm of the longest path.
    Loops, repeated edges and edges with a null are allowed and change nothing.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state or not seen[0]:
            break
        state = seen
        edges = stored(_to_least(_to_least(edges, both_ways=True), both_ways=False), "edges")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                 .union(edges.select("b", "b").distinct()))
