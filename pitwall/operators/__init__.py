"""Relational building blocks the plans share."""

from pitwall.operators.latest import latest_by_key, top_per_group
from pitwall.operators.rewrite import checkpoint_df, union_all, write_table

__all__ = ["latest_by_key", "top_per_group", "checkpoint_df", "union_all",
           "write_table"]
