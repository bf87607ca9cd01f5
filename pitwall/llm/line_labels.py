"""Quality rules for texts: line labels from a conditional random field.

A linear-chain conditional random field gives every line a score as content or
as boilerplate, from simple features of the line and from the label of the line
before. Viterbi decoding finds the best labels for the whole text. A text is
kept when enough of its words are in content lines.

The field is fitted on texts that are labelled good or bad as a whole. A first
fit, without regard to neighbours, gives every line the label of its text. Lines
of bad texts that it takes for content are then relabelled, and the second fit
learns from these mixed texts how often labels change from line to line.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import append_columns

#: Texts of either label that the fit uses at most, and lines of each.
FIT_TEXTS = 800
FIT_LINES = 60
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
INNER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a character
FEATURES = ("always", "short", "sentence end", "capitals", "symbols", "digits",
            "exclamation marks", "repeated words", "earlier line", "long words")


def count_bytes(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def line_features(line: bytes, words: list[bytes], again: bool) -> list[float]:
    """The values named in ``FEATURES``, each from 0 to 1."""
    n, size = len(words), max(1, len(line))
    if not n:
        return [1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    return [1.0, float(n < 4), float(words[-1][-1:] in b".?!\"'"),
            count_bytes(line, CAPITALS) / size, min(1.0, 2 * count_bytes(line, SYMBOLS) / n),
            count_bytes(line, DIGITS) / size, min(1.0, 2 * line.count(b"!") / n),
            1 - len(set(words)) / n if n > 3 else 0.0, float(again), float(size > 14 * n)]


@dataclass(frozen=True)
class LineField:
    """Weights for content (over boilerplate), and for keeping the label."""

    weights: tuple[float, ...]
    stay_bad: float
    stay_good: float

    def content(self, features: list[list[float]]) -> list[bool]:
        """Viterbi decoding: which lines are content."""
        gains = (np.array(features) @ np.array(self.weights)).tolist()
        bad, good, back = 0.0, 0.0, []
        for gain in gains:
            from_bad, from_good = bad + self.stay_bad > good, bad > good + self.stay_good
            back.append((not from_bad, not from_good))
            bad, good = (max(bad + self.stay_bad, good),
                         max(bad, good + self.stay_good) + gain)
        label, labels = good >= bad, []
        for to_bad, to_good in reversed(back):
            labels.append(label)
            label = to_good if label else to_bad
        return labels[::-1]


def fit_field(texts: list[tuple[list[list[float]], int]], rounds: int = 300,
              rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Fit to texts that hold the features of their lines and a label, 1 or 0."""
    longest = max((len(f) for f, _ in texts), default=0)
    x = np.zeros((longest, len(texts), len(FEATURES)))
    inside = np.zeros((longest, len(texts)))
    y = np.array([float(label) for _, label in texts])
    if not longest or y.min() == y.max():  # nothing to tell apart: all lines are content
        return LineField((1.0, *[0.0] * (len(FEATURES) - 1)), 0.0, 0.0)
    for i, (features, _) in enumerate(texts):
        x[:len(features), i] = features
        inside[:len(features), i] = 1
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())  # both labels weigh the same
    share = share / inside.sum(axis=0).clip(1)
    labels = inside * y
    alone = ascend(x, inside, labels, share, np.append(np.ones(len(FEATURES)), [0, 0]), rounds,
                   rate, decay)
    labels = np.where((x @ alone[:-2] > 0) & (inside > 0), 1.0, labels)
    params = ascend(x, inside, labels, share, np.ones(len(FEATURES) + 2), rounds, rate, decay)
    return LineField(tuple(params[:-2].tolist()), *params[-2:].tolist())


def ascend(x: np.ndarray, inside: np.ndarray, labels: np.ndarray, share: np.ndarray,
           free: np.ndarray, rounds: int, rate: float, decay: float) -> np.ndarray:
    """Gradient ascent on the likelihood of line labels, by forward and backward
    sums. Arrays run over lines, then texts; parameters where ``free`` is 0 stay 0."""
    longest, texts = inside.shape
    params, mean, square = np.zeros(len(free)), 0.0, 0.0
    both = inside[1:] * inside[:-1]
    kept_bad = ((1 - labels[1:]) * (1 - labels[:-1]) * both).sum(axis=0)
    kept_good = (labels[1:] * labels[:-1] * both).sum(axis=0)
    for step in range(1, rounds + 1):
        weights, stay = params[:-2], params[-2:]
        gain = x @ weights
        moves = np.array([[stay[0], 0.0], [0.0, stay[1]]])
        ahead = np.zeros((longest, texts, 2))
        ahead[0, :, 1] = gain[0]
        for t in range(1, longest):
            new = np.logaddexp(ahead[t - 1, :, :1] + moves[0], ahead[t - 1, :, 1:] + moves[1])
            new[:, 1] += gain[t]
            ahead[t] = np.where(inside[t][:, None] > 0, new, ahead[t - 1])
        total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        after = np.zeros((texts, 2))
        stays, expected = np.zeros((texts, 2)), np.zeros((longest, texts))
        for t in range(longest - 1, -1, -1):
            live = inside[t] > 0
            expected[t] = np.where(live, np.exp(ahead[t, :, 1] + after[:, 1] - total), 0)
            if t:
                here = after + np.stack([np.zeros(texts), gain[t]], axis=1)
                kept = np.exp(ahead[t - 1] + stay + here - total[:, None])
                stays += np.where(live[:, None], kept, 0)
                before = np.logaddexp(moves[:, 0] + here[:, :1], moves[:, 1] + here[:, 1:])
                after = np.where(live[:, None], before, after)
        slope = np.concatenate([
            np.einsum("tdf,td->f", x, (labels - expected) * inside * share),
            [(kept_bad - stays[:, 0]) @ share, (kept_good - stays[:, 1]) @ share],
        ]) * free - decay * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params = params + rate * (mean / (1 - 0.9**step)) / (
            np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return params


def read_lines(text: str | None) -> tuple[list[list[bytes]], list[list[float]], int]:
    """Words and features of each line, and how many lines repeat an earlier one."""
    seen: set[bytes] = set()
    words, features, again = [], [], 0
    for line in (text or "").encode().split(b"\n"):
        found = line.split()
        repeat = bool(found) and line in seen
        seen.add(line)
        again += repeat
        words.append(found)
        features.append(line_features(line, found, repeat))
    return words, features, again


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of three words that occurs at least twice."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    often = np.fromiter((counts[run] > 1 for run in runs), bool, len(runs))
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:len(runs) + shift] |= often
    return int(inside.sum())


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", good: str = "quality",
        doc_id: str = "doc_id") -> LineField:
    """The field for texts whose label in the column ``good`` is 1 or 0.

    It uses about ``FIT_TEXTS`` texts of each label, picked by a hash of their
    id, and the first ``FIT_LINES`` lines of each; null labels are left out.
    """
    known = labels.select(doc_id, good).where(F.col(good).isin(0, 1))
    counts = {row[0]: row[1] for row in known.groupBy(good).count().collect()}
    place = F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1_000_000))
    chosen = [place < 1_000_000 * FIT_TEXTS // max(1, counts.get(label, 0)) for label in (0, 1)]
    known = known.where(F.when(F.col(good) == 0, chosen[0]).otherwise(chosen[1]))
    # The chosen labels are few whatever the size of the corpus, so texts stay where they are.
    rows = docs.select(doc_id, text).join(F.broadcast(known), doc_id).select(
        F.slice(F.split(text, "\n"), 1, FIT_LINES).alias("lines"), good)
    texts = [(read_lines("\n".join(lines or [""]))[1], label) for lines, label in rows.collect()]
    return fit_field(texts)


def judge(df: DataFrame, field: LineField, text: str = "text", least_words: int = 50,
          most_repeated: float = 0.5, least_content: float = 0.5) -> DataFrame:
    """``df`` with counts over each whole text and whether to keep it.

    ``base_failed`` marks texts of under ``least_words`` words, or with more
    than the share ``most_repeated`` of words in repeated runs. Of the others,
    those are ``kept`` that have at least the share ``least_content`` of their
    words in lines labelled as content. Null and empty texts have no words and
    fail. Rows and other columns stay as they are.
    """
    added = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, base_failed boolean, content_share double, kept boolean")

    def one(value: str | None) -> tuple:
        raw = (value or "").encode()
        lines, features, again = read_lines(value)
        words = [w for line in lines for w in line]
        n, repeated = len(words), repeated_words(words)
        good = sum(len(line) for line, ok in zip(lines, field.content(features), strict=True) if ok)
        share = good / n if n else 0.0
        failed = n < least_words or repeated > most_repeated * n
        return (n, len(raw.translate(None, SPACES + INNER_BYTES)), count_bytes(raw, SYMBOLS),
                again, repeated, failed, share, not failed and share >= least_content)

    def compute(part: pa.RecordBatch) -> list:
        return [list(c) for c in zip(*map(one, part.column(text).to_pylist()), strict=True)]

    return append_columns(df, added, compute)
