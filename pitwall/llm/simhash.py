"""Near-duplicates by SimHash fingerprints, linked within a number of bits.

Two fingerprints that differ in at most ``2 * h`` bits have a common variant:
one that differs from each of them in at most ``h`` bits. So every distinct
fingerprint emits all its variants within ``h`` bits, and fingerprints that meet
in a variant are linked.

Variants are not shuffled one by one. The 64 bits are dealt into groups, and a
variant belongs to the bucket named by the parities of its groups. Flipping at
most ``h`` bits changes at most ``h`` parities, so a fingerprint goes to the few
buckets that hold its variants, and these are made there. Near fingerprints
still differ in some parities, so even a large family spreads over all buckets.
All fingerprints that share a variant are within ``2 * h`` bits of each other:
linking them to one of them, instead of pairwise, loses no connection.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import append_columns
from pitwall.llm.components import connected_components, stored

SEED = 42
#: Variants that one bucket holds on average, at most.
BUCKET_VARIANTS = 2_000_000
LEAST_PARITIES = 8


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of word shingles as a signed 64-bit number; 0 without words."""
    import xxhash

    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words)), strict=False)
    if len(tokens) < words:
        shingles = [tokens]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        block = hashes[start:start + 100_000].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, words: int, text: str = "text") -> DataFrame:
    """``df`` with ``fingerprint``, a long, from the shingles of the whole text."""
    def compute(part: pa.RecordBatch) -> list:
        return [[fingerprint(t, words) for t in part.column(text).to_pylist()]]

    return append_columns(df, "fingerprint long", compute)


def parity_masks(groups: int) -> list[int]:
    """The bits of each group: every ``groups``-th bit of the 64."""
    return [sum(1 << bit for bit in range(group, 64, groups)) for group in range(groups)]


def flips_by_parity(groups: int, most: int) -> dict[int, np.ndarray]:
    """All ways to flip at most ``most`` bits, by the parities they change."""
    flips: dict[int, list[int]] = {}
    for n in range(most + 1):
        for bits in combinations(range(64), n):
            change = 0
            for bit in bits:
                change ^= 1 << bit % groups
            flips.setdefault(change, []).append(sum(1 << bit for bit in bits))
    return {change: np.array(masks, np.uint64) for change, masks in flips.items()}


def meet(fingerprints: np.ndarray, bucket: int, groups: int, max_bits: int,
         flips: dict[int, np.ndarray]) -> np.ndarray:
    """For each fingerprint, the index of the first one that it is connected to
    through the variants in ``bucket``."""
    parities = np.zeros(len(fingerprints), np.int64)
    for group, mask in enumerate(parity_masks(groups)):
        odd = np.bitwise_count(fingerprints & np.uint64(mask)).astype(np.int64) & 1
        parities |= odd << group
    variants, owners = [], []
    for change, masks in flips.items():
        mine = np.flatnonzero(parities ^ bucket == change)
        variants.append((fingerprints[mine][:, None] ^ masks).ravel())
        owners.append(np.repeat(mine.astype(np.int32), len(masks)))
    variants = np.concatenate(variants)
    order = np.argsort(variants, kind="stable")
    variants = variants[order]
    same = variants[1:] == variants[:-1]
    shared = np.append(same, False) | np.insert(same, 0, False)
    labels = np.arange(len(fingerprints))
    if not shared.any():
        return labels
    members = np.concatenate(owners)[order[shared]]
    starts = np.flatnonzero(np.insert(~same, 0, True)[shared])
    sizes = np.diff(np.append(starts, len(members)))
    near = np.bitwise_count(fingerprints[members]
                            ^ np.repeat(fingerprints[members[starts]], sizes)) <= max_bits
    while True:
        least = np.repeat(np.minimum.reduceat(labels[members], starts), sizes)
        new = labels.copy()
        np.minimum.at(new, members[near], least[near])
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def link_fingerprints(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all ``node`` s whose fingerprints link.

    ``nodes`` has distinct ``fingerprint`` s, each with one ``node``. The edges
    are not all pairs, but connect the same components.
    """
    if max_bits % 2:
        raise ValueError("the largest number of differing bits must be even")
    variants = sum(math.comb(64, n) for n in range(max_bits // 2 + 1))
    full = max(1, nodes.count()) * variants / BUCKET_VARIANTS
    groups = min(30, max(LEAST_PARITIES, math.ceil(math.log2(full))))
    flips = flips_by_parity(groups, max_bits // 2)
    parities = " | ".join(f"shiftleft(bit_count(fingerprint & {signed(mask)}L) & 1, {group})"
                          for group, mask in enumerate(parity_masks(groups)))
    changes = ", ".join(map(str, flips))
    spread = nodes.select("node", "fingerprint", F.expr(parities).alias("parities")).select(
        "node", "fingerprint", F.expr(f"explode(array({changes}))").alias("change"), "parities"
    ).selectExpr("node", "fingerprint", "parities ^ change AS bucket")

    def edges(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        node = rows["node"].to_numpy()
        first = meet(rows["fingerprint"].to_numpy().view(np.uint64), int(key[0]), groups,
                     max_bits, flips)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": node[linked], "b": node[first[linked]]})

    return spread.groupBy("bucket").applyInPandas(edges, "a long, b long")


def signed(mask: int) -> int:
    """The signed 64-bit number with the bits of ``mask``."""
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(df: DataFrame, words: int, max_bits: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents link when their fingerprints, over shingles of ``words`` words,
    differ in at most ``max_bits`` bits (an even number); ``component_id`` is
    the smallest id that can be reached over links. Null, empty and blank
    texts have fingerprint 0 and link like any other. A row with a null id gets
    the component of its fingerprint, or null where no row with an id shares
    it. Repeated rows stay repeated. Other columns are ignored.
    """
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    marked = stored(add_fingerprints(docs, words).drop("text"), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    groups = connected_components(link_fingerprints(nodes.where("node IS NOT NULL"), max_bits))
    found = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
