"""Feed freshness: newest event per table, its age and a status."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.rewrite import union_all

WARN_DAYS = 14
ERROR_DAYS = 30


def source_freshness(tables: Mapping[str, DataFrame], loaded_at: Mapping[str, str],
                     as_of: Column) -> DataFrame:
    """(table_name, latest, age_hours, status) per table.

    Each table is reduced to one row by a global ``max`` (partial
    aggregation per task), then the rows are unioned. A table with no value
    is an error; errors do not stop the other tables.
    """
    rows = union_all([df.agg(F.max(loaded_at[name]).alias("latest")).select(
        F.lit(name).alias("table_name"), "latest") for name, df in tables.items()])
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("latest"))) / F.lit(3.6e9)
    status = (F.when(F.col("latest").isNull(), F.lit("error"))
              .when(F.col("age_hours") > ERROR_DAYS * 24, F.lit("error"))
              .when(F.col("age_hours") > WARN_DAYS * 24, F.lit("warn"))
              .otherwise(F.lit("pass")))
    return (rows.withColumn("age_hours", age.cast("double"))
            .withColumn("status", status))
