"""Time arithmetic: UTC offsets, local timetable text and run ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run ids look like 20240519T120000Z.
RUN_ID_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
# Timetable times are local wall-clock text such as 2024-05-19T15:00:00.
LOCAL_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def offset_interval(offset: Column) -> Column:
    """'[+|-]HH:MM[:SS]' as a day-time interval; the sign covers every part."""
    text = F.trim(offset)
    negative = text.startswith("-")
    body = F.regexp_replace(text, r"^[+-]", "")
    parts = F.split(body, ":")
    hours = F.coalesce(parts.getItem(0).try_cast("int"), F.lit(0))
    minutes = F.coalesce(F.get(parts, 1).try_cast("int"), F.lit(0))
    seconds = F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0))
    sign = F.when(negative, F.lit(-1)).otherwise(F.lit(1))
    return F.make_dt_interval(F.lit(0), hours * sign, minutes * sign,
                              (seconds * sign).cast("decimal(18,6)"))


def local_text_to_utc(local_text: Column, offset: Column) -> Column:
    """Local wall-clock text minus its UTC offset, as a UTC instant."""
    local = F.to_timestamp(local_text, LOCAL_TEXT_FORMAT)
    return local - offset_interval(offset)


def run_id_text(ts: Column) -> Column:
    return F.date_format(ts, RUN_ID_FORMAT)
