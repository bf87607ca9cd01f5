"""Plan checks: no Python evaluation, no pair-all joins, pruned scans."""

import pytest

from pitwall import jobs
from pitwall.plans.staging import StagedFeeds
from pitwall.sources.feeds import Feeds

BUILDERS = {
    "fct_race_results": lambda f: jobs.race_results(f),
    "fct_qualifying": lambda f: jobs.qualifying_results(f),
    "fct_lap_analysis": lambda f: jobs.lap_analysis(f),
    "fct_pitstops": lambda f: jobs.pitstops(f),
    "agg_head_to_head": lambda f: jobs.agg.agg_head_to_head(jobs.race_results(f)),
    "agg_tyre_strategy": lambda f: jobs.agg.agg_tyre_strategy(jobs.lap_analysis(f)),
    "teammate_duels": lambda f: jobs.metrics.teammate_duels(jobs.race_results(f),
                                                            jobs.qualifying_results(f)),
    "flag_accurate_laps": lambda f: jobs.metrics.flag_accurate_laps(f.laps, f.pit,
                                                                     f.race_control),
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_no_python_or_pair_all_joins(spark, small, name):
    plan = _plan(BUILDERS[name](StagedFeeds(Feeds(spark, small))))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_current_versions_limit_before_the_shuffle(spark, small):
    plan = _plan(jobs.stage_laps(spark, small))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.build_check_lap_times_positive(spark, small))
    scan = [ln for ln in plan.splitlines() if "FileScan parquet" in ln][0]
    assert "segments_sector_1" not in scan and "st_speed" not in scan


def test_session_filter_reaches_the_scan(spark, small):
    from pyspark.sql import functions as F

    df = Feeds(spark, small).position.where(F.col("session_key") == 9000)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(session_key), EqualTo(session_key,9000)]" in plan
