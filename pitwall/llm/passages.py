"""Removing passages that an earlier document holds as well.

A passage is any run of ``length`` words. Comparing all of them would move every word
of the corpus several times, so shorter windows go first. Two documents with a common
passage also have its least-hashed short window in common: of each passage, only that
one is shuffled. Passages whose short window occurs in one document alone are done; the
others are compared at twice that length, and so on, until none is left or the windows
are as long as the passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pitwall.llm.batches import append_columns
from pitwall.llm.components import stored

#: Windows of the first level have at most so many words.
FIRST_WORDS = 8
#: Odd multipliers of the two rolling hashes.
STEPS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def levels(length: int) -> list[int]:
    """Window lengths up to ``length``. Two windows of a level cover one of the next."""
    found = [length]
    while found[0] > FIRST_WORDS:
        found.insert(0, (found[0] + 1) // 2)
    return found


class Windows:
    """Hashes of the word windows of several texts, laid end to end.

    Words are what white space of ASCII parts. A null text has none.
    """

    def __init__(self, texts: pa.Array):
        self.words = [(text or b"").split() for text in texts.to_pylist()]
        sizes = np.array([len(words) for words in self.words], np.int64)
        self.ends = np.cumsum(sizes)
        self.hashes = np.fromiter((xxh3_64_intdigest(word) for words in self.words
                                   for word in words), np.uint64, int(sizes.sum()))
        self.text = np.repeat(np.arange(len(sizes)), sizes)

    def inside(self, length: int) -> np.ndarray:
        """Where windows of a length start that lie in one text."""
        if len(self.text) < length:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.text[:len(self.text) - length + 1] == self.text[length - 1:])

    def runs(self, length: int, step: int = STEPS[0]) -> np.ndarray:
        """A hash for every run of words of a length, found from running sums."""
        n, size = len(self.hashes), max(len(self.hashes) + 1 - length, 0)
        up = np.multiply.accumulate(np.full(n + 1, step, np.uint64))
        down = np.multiply.accumulate(np.full(n + 1, pow(step, -1, 2**64), np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up[:n])])
        runs = (sums[length:] - sums[:size]) * down[:size]
        runs ^= runs >> np.uint64(32)
        runs *= np.uint64(STEPS[1])
        return (runs ^ runs >> np.uint64(29)).view(np.int64)

    def least(self, length: int, level: int) -> np.ndarray:
        """For every run of ``length`` words, its least hash of ``level`` words.

        Hashes of shorter windows have 48 bits, as they only propose passages.
        """
        found, reach = self.runs(level) >> (0 if level == length else 16), 1
        while reach < length - level + 1:
            step = min(reach, length - level + 1 - reach)
            found, reach = np.minimum(found[:-step], found[step:]), reach + step
        return found

    def among(self, keys: np.ndarray, starts: np.ndarray, wanted: pa.Array) -> np.ndarray:
        """The starts whose key is in their text's list of wanted ones."""
        bounds = np.searchsorted(starts, np.concatenate([[0], self.ends]))
        kept = [starts[a:b][np.isin(keys[starts[a:b]], listed.values)] for a, b, listed in zip(
            bounds[:-1], bounds[1:], wanted) if a < b and listed.is_valid]
        return np.concatenate([np.zeros(0, np.int64), *kept])


def _keys(docs: DataFrame, length: int, level: int, before: int | None) -> DataFrame:
    """Distinct keys of the windows to compare, with the document's id.

    On the last level, 16 bits of another hash make ``check``.
    """
    last = level == length

    def compute(part: pa.RecordBatch) -> list:
        windows = Windows(part.column("key"))
        starts = windows.inside(length)
        if before and len(starts):
            starts = windows.among(windows.least(length, before), starts, part.column("found"))
        if not len(starts):
            return [[[]] * part.num_rows] * (1 + last)
        keys, text = windows.least(length, level)[starts], windows.text[starts]
        order = np.lexsort((keys, text))
        new = np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(text[order]) != 0)])
        order = order[new]
        ends = np.searchsorted(text[order], np.arange(part.num_rows + 1)).astype(np.int32)
        columns = [pa.array(keys[order])]
        if last:
            checks = windows.runs(length, STEPS[1])[starts[order]] >> 48
            columns.append(pa.array(checks, pa.int32()))
        return [pa.ListArray.from_arrays(ends, column) for column in columns]

    # The text is replaced by its keys.
    found = append_columns(docs.withColumnRenamed("text", "key"),
                           "key array<long>" + ", check array<int>" * last, compute)
    if not last:
        return found.select("doc_id", F.explode("key").alias("key"))
    return found.select("doc_id", F.explode(F.arrays_zip("key", "check")).alias("k")).select(
        "doc_id", "k.*")


def _repeated(keys: DataFrame, last: bool) -> DataFrame:
    """Each document's keys that other documents have too; at last, that smaller ids have."""
    same = [name for name in keys.columns if name != "doc_id"]
    first = keys.groupBy(*same).agg(F.min("doc_id").alias("first"),
                                    *[F.max("doc_id").alias("latest")] * (not last))
    found = (keys.join(first, same).where("doc_id > first") if last
             else keys.join(first.where("first < latest"), same))
    return found.groupBy("doc_id").agg(F.collect_list("key").alias("found"))


def drop_repeated_passages(df: DataFrame, length: int = 13, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``df`` without words of passages that a document with a smaller id holds too.

    A passage is a run of ``length`` words with any white space between them; case and
    punctuation count. All passages are judged on the texts as given. The words that stay are
    joined by one space. Added are ``n_words``, the number before, and ``n_removed``.

    All rows stay. A null text stays null. Rows that repeat an id don't repeat each
    other, and texts without an id are neither changed nor compared. A text is held
    whole in one task, with some 200 bytes for each word.
    """
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    found, before = None, None
    for level in levels(length):
        left = docs if found is None else docs.join(found, "doc_id")
        found = stored(_repeated(_keys(left, length, level, before), level == length), "repeated")
        before = level
        if found.isEmpty():
            break

    def compute(part: pa.RecordBatch) -> list:
        windows = Windows(part.column(text).cast(pa.binary()))
        starts = windows.inside(length)
        starts = windows.among(windows.least(length, before), starts, part.column("n_removed"))
        change = np.zeros(len(windows.text) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
        stays = np.cumsum(change) == 0
        kept, start = [], 0
        for words, end, value in zip(windows.words, windows.ends, part.column(text)):
            chosen = [word for word, stay in zip(words, stays[start:end]) if stay]
            kept.append((b" ".join(chosen).decode() if value.is_valid else None,
                         len(words), len(words) - len(chosen)))
            start = end
        return [list(column) for column in zip(*kept)] or [[]] * 3

    # The list of repeated passages is replaced by the number of words removed.
    rows = df.drop("n_words", "n_removed")
    found = found.select(F.col("doc_id").alias("__id"), F.col("found").alias("n_removed"))
    rows = rows.join(found, rows[doc_id] == found["__id"], "left").drop("__id")
    kind = df.schema[text].dataType.simpleString()
    return append_columns(rows, f"`{text}` {kind}, n_words long, n_removed long", compute).select(
        *(c for c in df.columns if c not in ("n_words", "n_removed")), "n_words", "n_removed")
