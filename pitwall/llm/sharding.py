"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, and each claims the free slot it likes best. A
document's hash names a slot, so placing it takes one look-up in a broadcast
table. All shards get the same number of slots, give or take one, and when a
shard is added or removed, few documents move between the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime with many slots for each shard. It bounds the broadcast table.
TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that holds each slot."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards need distinct names and at least one slot each")
    if size < 3 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime over 2")
    order = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        order.append((int.from_bytes(digest[:8], "big") % size,
                      int.from_bytes(digest[8:16], "big") % (size - 1) + 1))
    table, tried, free = [-1] * size, [0] * len(shards), size
    while free:
        for shard, (start, step) in enumerate(order[:free]):
            slot = start
            while table[slot] >= 0:
                tried[shard] += 1
                slot = (start + tried[shard] * step) % size
            table[slot] = shard
            free -= 1
    return table


def place(df: DataFrame, shards: Sequence[str], key: str = "doc_id",
          size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with ``shard``, the name of the shard of each row.

    Rows with equal keys, nulls included, share a shard. A column named
    ``shard`` is replaced; all others stay.
    """
    rows = [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, size))]
    table = df.sparkSession.createDataFrame(rows, "__slot long, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size))
    return df.drop("shard").withColumn("__slot", slot).join(F.broadcast(table), "__slot").drop("__slot")


def write_shards(df: DataFrame, shards: Sequence[str], folder: str, key: str = "doc_id",
                 size: int = TABLE_SIZE) -> DataFrame:
    """Write the rows of ``df`` to one folder a shard, in mixed order; read them back.

    A shard with many rows is written by several tasks. Within a file, rows are
    ordered by a hash of their key, so neighbours in the input are apart.
    """
    placed = place(df, shards, key, size)
    (placed.hint("rebalance", "shard").sortWithinPartitions("shard", F.xxhash64(F.col(key), F.lit(1)))
           .write.partitionBy("shard").parquet(folder))
    return df.sparkSession.read.schema(placed.schema).parquet(folder)
