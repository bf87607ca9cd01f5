"""Hashed surrogate keys over business-key columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "<null>"
# Instants are rendered in UTC with microseconds, e.g. 2024-05-19 13:04:05.123000.
UTC_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def utc_text(col: Column) -> Column:
    """Timestamp as UTC text; the session time zone must be UTC."""
    return F.date_format(col, UTC_TEXT_FORMAT)


def _text_sql(name: str, dtype: T.DataType | None) -> str:
    if isinstance(dtype, T.TimestampType):
        return f"date_format(`{name}`, '{UTC_TEXT_FORMAT}')"
    return f"CAST(`{name}` AS STRING)"


def surrogate_key_sql(df_schema: T.StructType, *cols: str) -> str:
    """SQL text of :func:`surrogate_key`."""
    types = {f.name: f.dataType for f in df_schema.fields}
    parts = ", ".join(f"coalesce({_text_sql(c, types.get(c))}, '{NULL_MARKER}')"
                      for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def surrogate_key(df_schema: T.StructType, *cols: str) -> Column:
    """Lower-case hex MD5 of the columns' text joined by '-', NULL as '<null>'.

    Integers are written in decimal, instants as UTC text and strings as they
    are. The schema is needed to know which columns are instants.
    """
    return F.expr(surrogate_key_sql(df_schema, *cols))
