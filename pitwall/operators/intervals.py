"""Matching instants with the time intervals that hold them.

Spark joins on equal keys, so time is cut into buckets. An interval goes into the one or
two buckets that it touches, an instant into one, and only pairs of one bucket are
compared. Long intervals use wider buckets, so no interval is copied more than twice
whatever its length. A key with very many instants is spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Microseconds in a bucket of level 0; each level doubles it.
BUCKET = 60_000_000
#: An interval without an end lasts for 300 years.
OPEN = 300 * 366 * 86_400 * 1_000_000


def match_intervals(points: DataFrame, intervals: DataFrame, keys: list[str], at: str,
                    start: str, end: str) -> DataFrame:
    """Every pair of a point and an interval with equal ``keys`` and start <= at < end.

    ``at``, ``start`` and ``end`` name timestamps. A null end leaves an interval open. Rows
    with a null key, instant or start match nothing, nor do intervals that end before they
    start. The result has the columns of both sides, the keys once.
    """
    width = f"shiftleft(CAST({BUCKET} AS BIGINT), __level)"
    spans = (intervals
             .withColumn("__from", F.unix_micros(start))
             .withColumn("__to", F.coalesce(F.unix_micros(end), F.col("__from") + OPEN))
             .where("__from < __to")
             .withColumn("__level", F.expr(
                 f"IF(__to - __from < {BUCKET}, 0, length(bin((__to - __from) div {BUCKET})))")))
    touched = F.expr(f"array_distinct(array(__from div {width}, (__to - 1) div {width}))")
    # Few levels are in use: lengths of one kind of interval differ by some powers of two.
    levels = spans.agg(F.collect_set("__level")).scalar()
    placed = (points.withColumn("__at", F.unix_micros(at)).withColumn("__levels", levels)
              .withColumn("__level", F.explode("__levels"))
              .withColumn("__bucket", F.expr(f"__at div {width}")))
    pairs = placed.join(spans.withColumn("__bucket", F.explode(touched)),
                        [*keys, "__level", "__bucket"])
    return pairs.where("__from <= __at AND __at < __to").drop(
        "__at", "__levels", "__level", "__bucket", "__from", "__to")
