"""Freshness statuses at their day boundaries, and the colour seed's schema."""

import datetime as dt

from pyspark.sql import functions as F

from pitwall.plans.freshness import source_freshness
from pitwall.sources.seeds import read_team_colors

AS_OF = dt.datetime(2024, 6, 1)


def test_status_boundaries(spark):
    ages = {"fresh": dt.timedelta(days=14), "stale": dt.timedelta(days=14, seconds=1),
            "late": dt.timedelta(days=30), "dead": dt.timedelta(days=30, seconds=1)}
    tables = {name: spark.createDataFrame([(AS_OF - age,)], "t timestamp")
              for name, age in ages.items()}
    tables["empty"] = spark.createDataFrame([(None,)], "t timestamp")
    out = {r.table_name: (r.status, r.age_hours) for r in source_freshness(
        tables, dict.fromkeys(tables, "t"), F.lit(AS_OF)).collect()}
    assert out["fresh"] == ("pass", 336.0)
    assert out["stale"][0] == "warn"
    assert out["late"] == ("warn", 720.0)
    assert out["dead"][0] == "error"
    assert out["empty"] == ("error", None)


def test_team_colour_seed(spark):
    seed = read_team_colors(spark)
    assert seed.columns == ["constructor_key", "hex_color", "color_name"]
    rows = seed.collect()
    assert len(rows) == 10 and all(r.hex_color.startswith("#") for r in rows)
