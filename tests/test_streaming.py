"""Streams equal batch results, across stops, restarts and replays."""

import datetime as dt

from pyspark.sql import functions as F
from pitwall.plans.staging import StagedFeeds
from pitwall.streaming import season_marts


def _multiset(df, cols):
    """Rows as texts; means may differ in their last digits with the order of rows."""
    return sorted(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r)
                  for r in df.select(*cols).collect())


def _deliver(df, folder, parts, total=3, by=None):
    tagged = df.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(total)))
    for i in parts:
        tagged.where(F.col("_part") == i).drop("_part").write.mode("append").parquet(
            folder, partitionBy=by)


def test_small_session_folders_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(40).selectExpr("id AS session", "id * 2 AS n")
    season_marts.replace_parts(rows, "session", list(range(41)), str(tmp_path))
    tasks = {path.name.split("-")[1] for path in tmp_path.glob("session=*/*.parquet")}
    assert len(tasks) > 1
    assert season_marts.read_parts(spark, str(tmp_path), "session").count() == 40
