"""Languages of a text and their proportions.

Each language has a likelihood for every run of four bytes, counted on texts
whose language is known. A text is cut into short pieces, each written in one
language. Expectation-maximisation estimates the share of every language from
the likelihoods of the pieces. Then smaller sets of languages, led by the
largest shares, are tried: the set with the best likelihood wins, less a penalty
for each language in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import append_columns, slices

GRAM = 4
HASH_BITS = 16
PIECE_BYTES = 64
#: Texts of each language that the counts use at most.
FIT_TEXTS = 2_000
UNKNOWN = "und"
#: Everything but letters becomes a space; letters are lower-cased before.
LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def gram_hashes(text: str) -> np.ndarray:
    """A 16-bit hash for each run of four bytes of the padded text."""
    raw = b" " + text.lower().encode().translate(LETTERS_ONLY) + b"   "
    raw = np.frombuffer(raw, np.uint8).astype(np.uint32)
    grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    return grams * np.uint32(2_654_435_761) >> np.uint32(32 - HASH_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the log-likelihood of each hash (rows) in each of them."""

    names: tuple[str, ...]
    scores: np.ndarray

    def mixtures(self, texts: list[str], penalty: float = 2.0, rounds: int = 12) -> np.ndarray:
        """The share of each language in each text; 0 for those not in its set."""
        pieces, sizes, lengths = [], [], []
        for text in texts:
            grams = gram_hashes(text)
            starts = np.arange(0, len(grams), PIECE_BYTES)
            pieces.append(np.add.reduceat(self.scores[grams], starts, axis=0) / GRAM)
            sizes.append(len(starts))
            lengths.append(np.diff(np.append(starts, len(grams))) / PIECE_BYTES)
        scores, lengths = np.concatenate(pieces), np.concatenate(lengths)
        starts = np.cumsum([0, *sizes[:-1]])
        peak = scores.max(axis=1, keepdims=True)
        chances = np.exp(scores - peak)
        whole = np.add.reduceat(lengths, starts)[:, None]

        def settle(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            for _ in range(rounds):
                mine = np.repeat(shares, sizes, axis=0) * chances
                mine *= (lengths / (mine.sum(axis=1) + 1e-300))[:, None]
                shares = np.add.reduceat(mine, starts, axis=0) / whole
            found = (np.repeat(shares, sizes, axis=0) * chances).sum(axis=1) + 1e-300
            return shares, np.add.reduceat(np.log(found), starts)

        n = len(self.names)
        full, _ = settle(np.full((len(texts), n), 1 / n))
        rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
        best, value = np.zeros_like(full), np.full(len(texts), -np.inf)
        for size in range(1, n + 1):
            start = np.where(rank < size, np.maximum(full, 1e-6), 0)
            shares, likelihood = settle(start / start.sum(axis=1, keepdims=True))
            likelihood = likelihood - penalty * size * np.log1p(np.array(sizes))
            better = likelihood > value
            best[better], value[better] = shares[better], likelihood[better]
            if not better.any():
                break
        return best


def fit(known: DataFrame, text: str = "text", lang: str = "lang",
        doc_id: str = "doc_id") -> LanguageModel:
    """Count byte runs in texts whose language is in the column ``lang``.

    At most ``FIT_TEXTS`` texts of each language are used, picked by a hash of
    their id. Rows without a text or a language are left out.
    """
    known = known.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                         F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1_000_000)).alias("place"))
    known = known.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = dict(known.groupBy("lang").count().collect())
    names = tuple(sorted(counts))
    if not names:
        return LanguageModel((), np.zeros((1 << HASH_BITS, 0), np.float32))
    most = F.create_map(*(F.lit(v) for name in names
                          for v in (name, 1_000_000 * FIT_TEXTS // counts[name])))
    sample = known.where(F.col("place") < most[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(names), 1 << HASH_BITS), np.int64)
        for part in slices(batches):
            for name, value in zip(*(c.to_pylist() for c in part.columns), strict=True):
                totals[names.index(name)] += np.bincount(gram_hashes(value),
                                                         minlength=1 << HASH_BITS)
        yield pa.RecordBatch.from_pydict({"counts": [totals.astype("<i8").tobytes()]})

    parts = sample.repartition(6).mapInArrow(count, "counts binary").collect()
    totals = sum(np.frombuffer(row[0], "<i8") for row in parts).reshape(len(names), -1) + 0.5
    scores = np.log(totals / totals.sum(axis=1, keepdims=True))
    return LanguageModel(names, np.ascontiguousarray(scores.T, np.float32))


def detect(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with the main language ``lang_pred``, its share ``score`` (0 to 1)
    and the whole mixture as ``languages``, a map from language to share.

    A text that is null or has no letter gets ``und``, score 0 and an empty map,
    as does every text when the model knows no language. Equal shares go to the
    first language by name. Rows and other columns stay as they are.
    """
    def compute(part: pa.RecordBatch) -> list:
        texts = part.column(text).to_pylist()
        told = [i for i, t in enumerate(texts)
                if t and model.names and any(map(str.isalpha, t))]
        found = [(UNKNOWN, 0.0, [])] * len(texts)
        if told:
            shares = model.mixtures([texts[i] for i in told])
            for i, row in zip(told, shares.tolist(), strict=True):
                first = max(range(len(row)), key=row.__getitem__)
                found[i] = (model.names[first], min(1.0, row[first]),
                            [(n, s) for n, s in zip(model.names, row, strict=True) if s > 0])
        return [list(c) for c in zip(*found, strict=True)]

    return append_columns(df, "lang_pred string, score double, languages map<string, double>",
                          compute)
