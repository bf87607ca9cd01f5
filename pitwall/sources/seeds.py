"""The team colour seed: a small CSV lookup read with a fixed schema."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.schemas import TEAM_COLORS


def team_colors_path() -> str:
    return str(resources.files("pitwall.seeds").joinpath("team_colors.csv"))


def read_team_colors(spark: SparkSession, path: str | None = None) -> DataFrame:
    """(constructor_key, hex_color, color_name) from the CSV seed."""
    return (spark.read.schema(TEAM_COLORS).option("header", True)
            .option("mode", "FAILFAST").csv(path or team_colors_path()))


def team_slug(name) -> "F.Column":
    """A team name as a seed-style key: trimmed, lower case, words joined by '_'."""
    return F.regexp_replace(F.lower(F.trim(name)), r"[^a-z0-9]+", "_")


def normalize_colour(colour) -> "F.Column":
    """'RRGGBB', '#RRGGBB' or lower case as upper-case '#RRGGBB'."""
    hexpart = F.upper(F.regexp_replace(F.trim(colour), "^#", ""))
    return F.when(hexpart.rlike("^[0-9A-F]{6}$"), F.concat(F.lit("#"), hexpart))


def team_colour_lookup(teams: DataFrame, seed: DataFrame) -> DataFrame:
    """Each team of the team dimension with its display colour.

    The seed's colour wins where the team's slug matches a seed key; the
    roster colour, normalised to '#RRGGBB', fills in otherwise. The seed is
    a fixed handful of rows, so the join broadcasts it.
    """
    t = teams.select("team_name", team_slug(F.col("team_name")).alias("constructor_key"),
                     normalize_colour(F.col("team_colour")).alias("roster_colour"))
    joined = t.join(F.broadcast(seed), "constructor_key", "left")
    return joined.select(
        "team_name", "constructor_key",
        F.coalesce("hex_color", "roster_colour").alias("hex_color"), "color_name",
        F.when(F.col("hex_color").isNotNull(), F.lit("seed"))
        .when(F.col("roster_colour").isNotNull(), F.lit("roster"))
        .alias("colour_source"))
