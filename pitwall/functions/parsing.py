"""Parsing of gap text and compass points from wind direction.

Each helper returns SQL text over a column name, so staging can project a
whole feed in one ``selectExpr``; the ``Column`` forms wrap the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number: optional sign, digits, optional decimal fraction ('+3.5', '12').
NUMBER_PATTERN = "^[+-]?[0-9]+([.][0-9]+)?$"

# Eight compass points; N covers >= 337.5 and < 22.5, then 45-degree bands
# from 22.5 with the lower bound included. Values outside 0-360 give N.
COMPASS_BANDS = [
    (22.5, 67.5, "NE"),
    (67.5, 112.5, "E"),
    (112.5, 157.5, "SE"),
    (157.5, 202.5, "S"),
    (202.5, 247.5, "SW"),
    (247.5, 292.5, "W"),
    (292.5, 337.5, "NW"),
]


def seconds_from_text_sql(name: str) -> str:
    """Seconds written as a plain number, else NULL ('+1 LAP', text, NULL)."""
    return (f"CASE WHEN `{name}` RLIKE '{NUMBER_PATTERN}' "
            f"THEN try_cast(`{name}` AS DOUBLE) END")


def wind_cardinal_sql(name: str) -> str:
    bands = " ".join(f"WHEN `{name}` >= {lo} AND `{name}` < {hi} THEN '{point}'"
                     for lo, hi, point in COMPASS_BANDS)
    return f"CASE WHEN `{name}` IS NULL THEN NULL {bands} ELSE 'N' END"


def seconds_from_text(name: str) -> Column:
    return F.expr(seconds_from_text_sql(name))


def wind_cardinal(name: str) -> Column:
    return F.expr(wind_cardinal_sql(name))
