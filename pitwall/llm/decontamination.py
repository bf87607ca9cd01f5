"""Finding benchmark passages in documents, reworded ones included.

Documents are read as passages over the words that the benchmark uses. A
randomised singular value decomposition of all passages' TF-IDF vectors gives a
space of few dimensions, in which passages and benchmark items are compared by
cosine. For each pair that is close, the longest common subsequence of words
decides: nearly all of an item is a copy; half of it counts as reworded if the
item's answer is there too, or a good part of its rarest words where no answer is known.

The benchmark is the query set. It is small and travels to every task; the
corpus is read in place, and only sums over it and matches leave a task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import append_columns, slices
from pitwall.llm.components import stored

#: More benchmark words than this are refused: their vectors go to every task.
MOST_WORDS = 1_000_000
WORD = re.compile(r"[^\W_]+")
ASCII_WORDS = {i: " " for i in range(128) if not chr(i).isalnum()}
BLOCK = 8  # words that are summed up first; windows consist of whole blocks
PASSAGE = 64  # words in a passage of the decomposition
DIMENSIONS = 104
OVERSAMPLING = 8
#: Cosine from which a window and an item are compared word by word.
CLOSE = 0.4
#: Share of an item's words that a copy has in order, and a reworded passage.
COPY, REWORDED = 0.8, 0.5
#: Share of the rarest words that stand in for an answer and must be there.
RARE_WORDS = 0.4


def split_words(text: str | None) -> list[str]:
    """The runs of letters and digits in a text, in lower case."""
    text = (text or "").lower()
    return text.translate(ASCII_WORDS).split() if text.isascii() else WORD.findall(text)


class Item:
    """A benchmark item as word numbers, and those of its answer.

    A reworded item must have the share ``needed`` of the answer's words.
    """

    def __init__(self, item_id: int, words: list[int], answer: list[int], needed: float = 1.0):
        self.item_id, self.words, self.answer = item_id, words, frozenset(answer)
        self.needed = needed * len(self.answer)
        self.where: dict[int, int] = {}  # a bit for each place of a word
        for i, word in enumerate(words):
            self.where[word] = self.where.get(word, 0) | 1 << i
        self.distinct = frozenset(self.where)

    def answered(self, held: set[int]) -> bool:
        """Whether enough of the answer is among some words."""
        return len(self.answer & held) >= self.needed

    def common(self, words: list[int], held: set[int], least: float = 0.0) -> float:
        """Share of the item in its longest common subsequence with ``words``; 0 if
        they miss too many of its words to reach the share ``least``. ``held`` has each of
        ``words`` once."""
        size = len(self.words)
        if len(self.distinct) - len(self.distinct & held) > (1 - least) * size:
            return 0.0
        places = [place for word in words if (place := self.where.get(word))]
        full = (1 << size) - 1
        free = full
        for place in places:
            match = place & free
            free = (free + match | free - match) & full
        return (size - free.bit_count()) / size


def joined(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All numbered words in some documents, and the number of the passage of each."""
    passages = [-(-len(doc) // PASSAGE) for doc in docs]
    firsts = np.cumsum([0, *passages[:-1]]) * PASSAGE
    words = np.concatenate(docs)
    lengths = [len(doc) for doc in docs]
    at = np.arange(len(words)) + np.repeat(firsts - np.cumsum([0, *lengths[:-1]]), lengths)
    known = np.flatnonzero(words)
    return words[known], at[known] // PASSAGE


def _sum(words: DataFrame, shape: tuple[int, ...],
         add: Callable[[np.ndarray, list[np.ndarray]], None]) -> np.ndarray:
    """An array summed over all documents: by task first, then in a tree of tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for part in slices(batches):
            add(total, [np.frombuffer(w, "<i4") for w in part.column("words").to_pylist()])
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = words.select("words").mapInArrow(run, "total binary").rdd.map(
        lambda row: np.frombuffer(row[0]).reshape(shape))
    return parts.treeAggregate(np.zeros(shape), np.add, np.add, depth=3)


def passage_counts(words: DataFrame, n_words: int) -> np.ndarray:
    """How many passages hold each word; at 0, the number of passages."""
    def add(total: np.ndarray, docs: list[np.ndarray]) -> None:
        held, passage = joined(docs)
        total += np.bincount(np.unique(passage * n_words + held) % n_words, minlength=n_words)
        total[0] += sum(-(-len(doc) // PASSAGE) for doc in docs)

    return _sum(words, (n_words,), add)


def word_vectors(words: DataFrame, n_words: int) -> np.ndarray:
    """A vector for each word; those of a passage add up to its place in the space.

    With the matrix ``A`` of all passages and random directions ``R``, one pass
    over the corpus gives ``A'A R``. That holds the leading right singular
    vectors and their singular values, by which the vectors are scaled.
    """
    counts = passage_counts(words, n_words)
    weights = 1 + np.log((counts[0] + 1) / (counts + 1))  # also a word of all passages counts
    weights[0] = 0  # words that are not in the benchmark
    random = np.random.default_rng(7).standard_normal((n_words, DIMENSIONS + OVERSAMPLING))
    weighted = weights[:, None] * random  # rounded, few distinct passages would drown in noise

    def add(total: np.ndarray, docs: list[np.ndarray]) -> None:
        held, passage = joined(docs)
        for first in range(0, int(passage[-1]) + 1 if len(held) else 0, 1000):
            start, end = np.searchsorted(passage, [first, first + 1000])
            if start == end:
                continue
            words = held[start:end]
            starts = np.flatnonzero(np.diff(passage[start:end], prepend=-1))
            sums = np.add.reduceat(weighted[words], starts)
            row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
            order = np.argsort(words, kind="stable")
            firsts = np.flatnonzero(np.diff(words[order], prepend=-1))
            total[words[order[firsts]]] += np.add.reduceat(sums[row[order]], firsts)

    product = weights[:, None] * _sum(words, random.shape, add)
    values, vectors = np.linalg.eigh(random.T @ product)
    kept = values > max(values.max(), 1e-12) * 1e-9
    left, scale, _ = np.linalg.svd(product @ vectors[:, kept] / np.sqrt(values[kept]),
                                   full_matrices=False)
    kept = scale[:DIMENSIONS] > 1e-6 * scale.max(initial=1e-12)
    left, scale = left[:, :DIMENSIONS][:, kept], scale[:DIMENSIONS][kept]
    return (weights[:, None] * left / scale).astype(np.float32)


class Searcher:
    """Compares the windows of documents with all items of similar length."""

    def __init__(self, items: list[Item], vectors: np.ndarray):
        self.vectors, self.telling = vectors, vectors.any(axis=1)
        self.by_size: dict[int, tuple[list[Item], np.ndarray]] = {}
        for item in items:
            size = 2 * BLOCK
            while size < 0.75 * len(item.words):
                size *= 2
            self.by_size.setdefault(size, ([], []))[0].append(item)
        for size, (group, _) in self.by_size.items():
            places = np.stack([vectors[item.words].sum(axis=0) for item in group])
            self.by_size[size] = group, places / self._length(places)

    @staticmethod
    def _length(places: np.ndarray) -> np.ndarray:
        return np.linalg.norm(places, axis=1, keepdims=True) + 1e-9

    def matches(self, doc: np.ndarray) -> list[tuple[int, int, float, bool]]:
        """Item, first word of the passage, common share and whether it is a copy."""
        at = np.flatnonzero(self.telling[doc])
        if not len(at):
            return []
        blocks = -(-len(doc) // BLOCK)
        windows = np.zeros((blocks + 1, self.vectors.shape[1]), np.float32)
        for start in range(0, len(at), 20_000):
            words = at[start:start + 20_000]
            starts = np.flatnonzero(np.diff(words // BLOCK, prepend=-1))
            windows[words[starts] // BLOCK] += np.add.reduceat(self.vectors[doc[words]], starts)
        windows = windows[:-1] + windows[1:]
        found, size = [], 2 * BLOCK
        while size <= max(self.by_size):
            if size > 2 * BLOCK:  # two neighbours of half the size, from every other place
                after = windows[2::2]
                windows = windows[::2].copy()
                windows[:len(after)] += after
            group, places = self.by_size.get(size, ([], windows[:0]))
            cosines = windows @ places.T / self._length(windows)
            best: dict[int, tuple[int, int, float, bool]] = {}
            read = None
            for window, i in np.argwhere(cosines >= CLOSE).tolist():
                if window != read:  # a window is often close to several items
                    read, start = window, max(0, (2 * window - 3) * size // 4)
                    words = doc[start:(2 * window + 7) * size // 4].tolist()
                    held = set(words)
                item = group[i]
                least = REWORDED if item.answered(held) else COPY
                share = item.common(words, held, least)
                if share >= least:
                    if i not in best or share > best[i][2]:
                        best[i] = item.item_id, start, share, share >= COPY
            found += best.values()
            size *= 2
        return found


def read_items(benchmark: DataFrame, item_id: str, text: str,
               answer: str | None) -> tuple[list[tuple[int, list[str], list[str]]], dict[str, int]]:
    """Ids, words and answer words of all items, and a number from 1 for each word."""
    columns = [F.col(item_id).cast("long"), F.col(text), F.col(answer) if answer else F.lit(None)]
    rows, total = [], 0
    for row in benchmark.select(*columns).toLocalIterator():
        words = split_words(row[1])
        total += len(words)
        if total > MOST_WORDS:
            raise ValueError(f"the benchmark has more than {MOST_WORDS} words; check it in parts")
        if words:
            rows.append((row[0], words, split_words(row[2])))
    known = sorted({w for _, words, answer in rows for w in words + answer})
    return rows, {w: i + 1 for i, w in enumerate(known)}


def find_passages(df: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  answer: str | None = None) -> DataFrame:
    """A row for each document and benchmark item that it holds.

    The rows hold ``doc_id``, ``item_id``, ``first_word`` (where the passage is,
    roughly), ``common`` (share of the item's words found in order) and ``copy``
    (false if reworded). ``answer`` names a benchmark column, all of whose words a
    reworded item must have. Where it has none, two in five of the item's rarest quarter of
    words are enough.

    Null and empty texts hold no item, and items without words are held by no
    document. Repeated rows are all reported. Other columns are ignored.
    """
    rows, numbers = read_items(benchmark, item_id, item_text, answer)
    schema = "doc_id long, item_id long, first_word long, common double, copy boolean"
    if not rows:
        return df.sparkSession.createDataFrame([], schema)

    def number(part: pa.RecordBatch) -> list:
        return [[np.array([numbers.get(w, 0) for w in split_words(t)], "<i4").tobytes()
                 for t in part.column("text").to_pylist()]]

    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    words = stored(append_columns(docs, "words binary", number).drop("text"), "document-words")
    vectors = word_vectors(words, len(numbers) + 1)
    rarity = np.linalg.norm(vectors, axis=1)
    items = []
    for name, own, answered in rows:
        own = [numbers[w] for w in own]
        rare = sorted(set(own), key=lambda w: (-rarity[w], w))
        answered = [numbers[w] for w in answered]
        items.append(Item(name, own, answered) if answered else
                     Item(name, own, rare[:max(1, len(rare) // 4)], RARE_WORDS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(items, vectors)
        for part in slices(batches):
            found = [(doc, *match) for doc, packed in zip(*(c.to_pylist() for c in part.columns),
                                                          strict=True)
                     for match in searcher.matches(np.frombuffer(packed, "<i4"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in found], kind) for i, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()))],
                names=["doc_id", "item_id", "first_word", "common", "copy"])

    return words.mapInArrow(search, schema)
