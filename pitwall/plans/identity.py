"""Identity resolution across providers.

Each provider names drivers, teams and circuits with its own ids. A
crosswalk maps ``(entity, provider, provider_id)`` to one normalised id over
a validity range ``[valid_from, valid_to]`` (either end NULL is open), since
ids are reused and teams are renamed over time. Records of several providers
are resolved as of their own instant, unmapped ids are reported, and the
providers are unioned at a cut-over year: the older provider before it, the
newer one from it on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.latest import top_per_group

CROSSWALK_COLUMNS = ["entity", "provider", "provider_id", "normalized_id",
                     "valid_from", "valid_to"]


def _match(records: DataFrame, crosswalk: DataFrame, entity: str, id_col: str,
           at_col: str):
    cw = crosswalk.where(F.col("entity") == entity).select(
        F.col("provider").alias("__p"), F.col("provider_id").alias("__id"),
        "normalized_id", "valid_from", "valid_to")
    cond = ((F.col("provider") == F.col("__p"))
            & (F.col(id_col).cast("string") == F.col("__id"))
            & (F.col("valid_from").isNull() | (F.col(at_col) >= F.col("valid_from")))
            & (F.col("valid_to").isNull() | (F.col(at_col) <= F.col("valid_to"))))
    return cw, cond


def resolve_ids(records: DataFrame, crosswalk: DataFrame, entity: str, id_col: str,
                at_col: str, out_col: str, record_key: Sequence[str]) -> DataFrame:
    """Add ``out_col``: the normalised id of ``id_col`` valid at ``at_col``.

    A keyed range join: equality on (provider, id), the validity range as
    the residual condition. An id has a handful of ranges, so candidates per
    record are few; where ranges overlap, the one that started last wins.
    Unmapped ids get NULL. ``record_key`` identifies a record.
    """
    cw, cond = _match(records, crosswalk, entity, id_col, at_col)
    matched = records.join(cw, cond, "left")
    best = top_per_group(matched, list(record_key),
                         ["valid_from DESC NULLS LAST", "normalized_id ASC"])
    return best.select(*records.columns, F.col("normalized_id").alias(out_col))


def unmapped_ids(records: DataFrame, crosswalk: DataFrame, entity: str, id_col: str,
                 at_col: str) -> DataFrame:
    """(entity, provider, provider_id, records) for ids with no valid mapping."""
    cw, cond = _match(records, crosswalk, entity, id_col, at_col)
    missing = records.where(F.col(id_col).isNotNull()).join(cw, cond, "left_anti")
    return (missing.groupBy("provider", F.col(id_col).cast("string").alias("provider_id"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(entity).alias("entity"), "provider", "provider_id", "records"))


def union_at_cutover(older: DataFrame, newer: DataFrame, year_col: str,
                     cutover_year: int) -> DataFrame:
    """Older provider's rows before the cut-over year, newer provider's from it.

    Rows without a year belong to neither side and are kept from both.
    """
    unknown = F.col(year_col).isNull()
    return (older.where(unknown | (F.col(year_col) < cutover_year))
            .unionByName(newer.where(unknown | (F.col(year_col) >= cutover_year)),
                         allowMissingColumns=True))


def unmapped_uses(uses: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Ids that are used in a year for which the crosswalk has no valid entry.

    ``uses`` has (entity, provider_id, year), one row per use; ``crosswalk`` has
    (entity, provider_id, valid_from, valid_to) in years, both ends included and
    a NULL end open. A use without a year is never mapped.
    """
    valid = crosswalk.select(F.col("entity").alias("e"), F.col("provider_id").alias("p"),
                             "valid_from", "valid_to")
    covered = ((F.col("entity") == F.col("e")) & (F.col("provider_id") == F.col("p"))
               & F.col("year").isNotNull()
               & (F.col("valid_from").isNull() | (F.col("year") >= F.col("valid_from")))
               & (F.col("valid_to").isNull() | (F.col("year") <= F.col("valid_to"))))
    # Uses are counted per year first, so a busy id joins as a few rows.
    yearly = uses.groupBy("entity", "provider_id", "year").agg(F.count("*").alias("n"))
    return (yearly.join(valid, covered, "left_anti").groupBy("entity", "provider_id")
            .agg(F.sum("n").alias("uses"), F.min("year").cast("bigint").alias("first_year"),
                 F.max("year").cast("bigint").alias("last_year")))
