"""Drawing documents that resemble a target collection.

Every text is a bag of hashed words and word pairs. A bucket's gain says how much
more common it is in the target texts than in all documents; the mean gain of a
document's features is its weight. Adding Gumbel noise to the weights and taking the
highest sums draws documents without replacement, in proportion to their weights.

The cutoff between drawn and undrawn documents is found without sorting them all:
each partition reports the median of the keys it still has, the weighted median of
these becomes the pivot, and at least a quarter of the keys drops out each time.
Only the documents above the cutoff are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import append_columns
from pitwall.llm.components import stored

BUCKETS = 10_000
#: So many keys are sorted at once instead of being halved further.
FEW_KEYS = 1000
#: Letters in lower case; all but ASCII letters, digits and bytes of other characters part words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _buckets(text: bytes | None, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the buckets of its runs of 1 to ``longest`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    run = [crc32(word) for word in words]
    found = list(run)
    for n in range(1, longest):
        run = [crc32(word, crc32(b" ", before)) for word, before in zip(words[n:], run)]
        found += run
    return len(words), np.array(found, np.int64) % buckets


def bucket_counts(df: DataFrame, text: str = "text", buckets: int = BUCKETS,
                  longest: int = 2) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    A task sums its own texts; one number for each bucket reaches the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(_buckets(value.as_py(), buckets, longest)[1],
                                     minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])],
                                         names=["bucket", "n"])

    parts = df.select(F.col(text).cast("binary").alias("text")).mapInArrow(
        count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the smoothed shares of each bucket, floored."""
    n, every, aimed = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(
        float(t + 1) * (every + n) / (float(s + 1) * (aimed + n))))
        for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(key: str) -> int:
    """Gumbel noise in thousandths, the same for a key each time."""
    h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def score(df: DataFrame, gains: np.ndarray, seed: int, doc_id: str = "doc_id",
          text: str = "text", longest: int = 2) -> DataFrame:
    """Ids of ``df`` with ``n_words``, ``n_features``, ``weight`` and ``score``."""
    def compute(part: pa.RecordBatch) -> list:
        rows = []
        for value, key in zip(part.column("n_words"), part.column("score").to_pylist()):
            words, found = _buckets(value.as_py(), len(gains), longest)
            weight = int(gains[found].sum()) // max(len(found), 1)
            rows.append((words, len(found), weight, weight + _noise(key)))
        return [list(column) for column in zip(*rows)] or [[], [], [], []]

    # Text and key are replaced by the columns whose names they carry.
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    return append_columns(
        df.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("n_words"),
                  key.alias("score")),
        "n_words long, n_features long, weight long, score long", compute)


def _order(score: Column, key: Column) -> Column:
    """A value that sorts high scores first, then small ids; rows without an id come last."""
    return F.struct((-score).alias("a"), key.isNull().alias("b"), key.alias("c"))


def _medians(keys: DataFrame) -> list:
    """The number of keys in each partition, and the median key as ``score`` and ``doc_id``."""
    def median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            order = pc.sort_indices(table, [("score", "descending"), ("doc_id", "ascending")])
            middle = table.take(order[len(order) // 2:len(order) // 2 + 1])
            yield from middle.append_column("n", pa.array([len(order)])).to_batches()

    kind = keys.schema["doc_id"].dataType.simpleString()
    return keys.mapInArrow(median, f"score long, doc_id {kind}, n long").collect()


def find_cutoff(keys: DataFrame, rank: int, few: int = FEW_KEYS) -> tuple:
    """``score`` and ``doc_id`` of the key at ``rank`` (from 0), high scores first.

    The pivot of a round is the median of the partitions' medians, weighted by how many
    keys each partition has left. At least a quarter of all keys lies on either side of
    it, so that much is discarded, whichever side the rank is on.
    """
    keys = keys.select("score", "doc_id")
    kind = keys.schema["doc_id"].dataType
    medians = _medians(keys)
    while (left := sum(row.n for row in medians)) > few:
        medians.sort(key=lambda row: (-row.score, row.doc_id is None, row.doc_id or 0))
        passed, at = 0, -1
        while 2 * passed < left:
            at += 1
            passed += medians[at].n
        pivot = medians[at]
        order = _order(F.col("score"), F.col("doc_id"))
        middle = _order(F.lit(pivot.score), F.lit(pivot.doc_id).cast(kind))
        above = keys.where(order < middle)
        medians = _medians(above)
        if rank < (n := sum(row.n for row in medians)):
            keys = above
            continue
        below = keys.where(order > middle)
        medians = _medians(below)
        passed = left - sum(row.n for row in medians)
        if rank < passed:
            return pivot.score, pivot.doc_id
        keys, rank = below, rank - passed
    return tuple(keys.orderBy(_order(F.col("score"), F.col("doc_id"))).offset(rank).first())


def draw(scored: DataFrame, percent: int, least_words: int, few: int = FEW_KEYS) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 ... for the drawn rows, null for the others.

    The share ``percent`` of all rows with ``least_words`` words or more is drawn,
    rounded down: those with the highest scores, ties to the smaller id. Rows that tie
    in both are ranked in any order.
    """
    scored = scored.drop("rank")
    able = scored.where(F.col("n_words") >= least_words)
    n = able.count() * percent // 100
    if not n:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score, doc_id = find_cutoff(able, n - 1, few)
    order = _order(F.col("score"), F.col("doc_id"))
    last = _order(F.lit(score), F.lit(doc_id).cast(scored.schema["doc_id"].dataType))
    drawn = (F.col("n_words") >= least_words) & (order <= last)
    # The number that Spark gives a row holds its partition and its place in there.
    place = F.monotonically_increasing_id()
    by_score = [F.desc("score"), F.asc_nulls_last("doc_id")]
    winners = stored(scored.where(drawn).repartitionByRange(*by_score)
                           .sortWithinPartitions(*by_score).withColumn("place", place), "drawn")
    part, before, starts = F.shiftright("place", 33), 0, {}
    for row in winners.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts[row.part], before = before, before + row["count"]
    start = F.create_map(*(F.lit(v).cast("long") for pair in starts.items() for v in pair))
    rank = start[part] + F.col("place").bitwiseAND(2**33 - 1) + 1
    ranked = winners.withColumn("rank", F.when(rank <= n, rank)).drop("place")
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(df: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             seed: int = 7, buckets: int = BUCKETS, longest: int = 2) -> DataFrame:
    """Draw ``percent`` of the documents of ``df``, those like the texts of ``target`` more often.

    Both need a column ``text``, ``df`` also ``doc_id``; other columns are left out. Returns
    ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row.
    A null or empty text has no features and weight 0. Repeated rows are separate documents
    with equal scores. With no documents the result is empty; with no target texts, rare
    buckets gain most. A text is held whole in one task, with some 100 bytes for each word.
    """
    gains = bucket_gains(bucket_counts(df, buckets=buckets, longest=longest),
                         bucket_counts(target, buckets=buckets, longest=longest))
    return draw(stored(score(df, gains, seed, longest=longest), "scores"), percent, least_words)
