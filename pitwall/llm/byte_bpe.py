"""Byte-level BPE over numpy matrices.

A text is split into pieces by a fixed pattern, and every piece is merged on
its own. Distinct pieces of similar length form the rows of one padded matrix.
In each round every row merges its leftmost pair of lowest rank, then closes
the gap; rows without a known pair leave the matrix. Ranks of pairs come from
an open-addressing hash table, looked up for whole columns at once.

Token ids are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pitwall.llm.batches import append_columns

#: How texts are split before merging. White space is the Unicode property,
#: which leaves out the separators U+001C to U+001F.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_RANK = np.iinfo(np.int64).max
#: Pieces with more bytes are merged with a heap: their matrix rows would need
#: time that grows with the square of the length.
LONGEST_ROW = 256
MATRIX_CELLS = 200_000
#: Encoded pieces that a Python worker remembers.
MEMO_SIZE = 200_000


class PairRanks:
    """Rank of the token that two neighbouring tokens merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs.keys(), np.uint64, len(pairs))
        values = np.fromiter(pairs.values(), np.int64, len(pairs))
        self.bits = max(4, int(4 * len(pairs) + 1).bit_length())
        self.keys = np.full(1 << self.bits, np.iinfo(np.uint64).max, np.uint64)
        self.ranks = np.full(1 << self.bits, NO_RANK, np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = self.ranks[slots] == NO_RANK
            _, first = np.unique(slots, return_index=True)
            placed = np.zeros(len(keys), bool)
            placed[first] = True
            placed &= free
            self.keys[slots[placed]] = keys[placed]
            self.ranks[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slots = slots[~placed] + 1 & (1 << self.bits) - 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; ``NO_RANK`` where a pair merges into no token."""
        keys = (left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)).ravel()
        found = np.full(keys.shape, NO_RANK, np.int64)
        slots, open_ = self._slots(keys), np.arange(len(keys))
        while len(open_):
            ranks = self.ranks[slots]
            hit = self.keys[slots] == keys[open_]
            found[open_[hit]] = ranks[hit]
            more = ~hit & (ranks != NO_RANK)
            open_, slots = open_[more], slots[more] + 1 & (1 << self.bits) - 1
        return found.reshape(left.shape)


class ByteBPE:
    """Encoder and decoder for the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs = PairRanks(ranks)
        self.split = regex.compile(split_pattern)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.memo: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of every text; a null text has none."""
        split = [self.split.findall(text) if text else [] for text in texts]
        if len(self.memo) > MEMO_SIZE:
            self.memo.clear()
        new = [p for p in set().union(*split) if p not in self.memo]
        self.memo.update(zip(new, self.merge([p.encode() for p in new]), strict=True))
        return [b"".join(map(self.memo.__getitem__, pieces)) for pieces in split]

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.tokens.__getitem__, ids))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of pieces, merged in matrices of similar row length."""
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                out[i] = np.array(self._merge_long(piece), "<u4").tobytes()
            else:
                buckets.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
        for width, members in buckets.items():
            rows = MATRIX_CELLS // width
            for start in range(0, len(members), rows):
                self._merge_rows(pieces, members[start:start + rows], width, out)
        return out

    def _merge_rows(self, pieces: list[bytes], rows: list[int], width: int,
                    out: list[bytes]) -> None:
        rows = np.array(rows)
        lengths = np.array([len(pieces[i]) for i in rows])
        padded = b"".join(pieces[i].ljust(width, b"\0") for i in rows)
        ids = self.byte_ids[np.frombuffer(padded, np.uint8).reshape(-1, width)]
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        ranks[np.arange(1, width) >= lengths[:, None]] = NO_RANK
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_RANK
            for i, row, n in zip(rows[done], ids[done].astype("<u4"), lengths[done], strict=True):
                out[i] = row[:n].tobytes()
            rows, lengths, ids, ranks = rows[~done], lengths[~done] - 1, ids[~done], ranks[~done]
            at, best = at[~done], best[~done]
            if not len(rows):
                break
            each, n = np.arange(len(rows)), ids.shape[1]
            ids[each, at] = best
            ids = ids[np.arange(n) != at[:, None] + 1].reshape(len(rows), n - 1)
            ranks = ranks[np.arange(n - 1) != at[:, None]].reshape(len(rows), n - 2)
            if n == 2:
                ranks = np.full((len(rows), 1), NO_RANK)
                continue
            for side in (at - 1, at):  # the merged token's pairs with its neighbours
                ok = (side >= 0) & (side + 1 < lengths)
                ranks[each[ok], side[ok]] = self.pairs.lookup(ids[each[ok], side[ok]],
                                                              ids[each[ok], side[ok] + 1])
                past = (side >= 0) & (side + 1 >= lengths) & (side < n - 2)
                ranks[each[past], side[past]] = NO_RANK

    def _merge_long(self, piece: bytes) -> list[int]:
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if both in self.ranks:
                    heapq.heappush(heap, (self.ranks[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j], after[i] = both, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [self.ranks[p] for p in parts if p is not None]


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, split_pattern: str) -> ByteBPE:
    lines = (line.split() for line in rank_file.splitlines() if line)
    return ByteBPE({base64.b64decode(token): int(rank) for token, rank in lines}, split_pattern)


def read_ranks(path: str) -> bytes:
    """The vocabulary file, read where the job starts and sent to its tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode_texts(df: DataFrame, rank_file: bytes, text: str = "text",
                 split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with ``n_tokens`` and the packed ids ``token_ids`` of each text.

    Whole texts are encoded, without special tokens. A null or empty text has
    no tokens. Rows and other columns stay as they are; repeated rows are
    encoded like any other.
    """
    def compute(part: pa.RecordBatch) -> list:
        packed = _codec(rank_file, split_pattern).encode(part.column(text).to_pylist())
        return [[len(ids) // 4 for ids in packed], packed]

    return append_columns(df, "n_tokens long, token_ids binary", compute)


def decode_tokens(df: DataFrame, rank_file: bytes, token_ids: str = "token_ids",
                  split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with ``decoded``, the bytes that the packed ids stand for.

    They are the UTF-8 bytes of the encoded text; null ids give null.
    """
    def compute(part: pa.RecordBatch) -> list:
        codec = _codec(rank_file, split_pattern)
        return [[None if ids is None else codec.decode(ids)
                 for ids in part.column(token_ids).to_pylist()]]

    return append_columns(df, "decoded binary", compute)
