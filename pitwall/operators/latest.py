"""Newest row per key.

``row_number() == 1`` over a key partition plans as a ``WindowGroupLimit`` on
both sides of the shuffle, so each map task forwards at most one row per key:
a key with a huge number of exact repeats does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANK = "__rank"


def _sort_item(item: str) -> str:
    # A bare column name sorts newest first; anything else is a SQL sort item.
    return item if " " in item else f"`{item}` DESC"


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one whole row per ``keys``: the first by ``order``.

    ``order`` holds SQL sort items such as ``"race_position ASC"``; a bare
    column name sorts descending (highest, newest first), NULLs last.
    """
    partition = ", ".join(f"`{k}`" for k in keys)
    ordering = ", ".join(_sort_item(o) for o in order)
    rank = F.expr(f"row_number() OVER (PARTITION BY {partition} ORDER BY {ordering})")
    return df.withColumn(_RANK, rank).where(f"{_RANK} = 1").drop(_RANK)


def latest_by_key(df: DataFrame, keys: Sequence[str] = ("_key",),
                  order: Sequence[str] = ("_id",)) -> DataFrame:
    """The current version of each record: highest ``_id`` per ``_key``.

    Whole rows are kept; columns are never merged across versions, so an
    older version never fills a NULL of the current one. Exact repeats
    (same ``_key`` and ``_id``) collapse to one row.
    """
    return top_per_group(df, keys, order)
