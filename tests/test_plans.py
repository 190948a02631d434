"""Plan shape: filters reach the scan, no Python in the hot path, no Cartesian
products, windows always partitioned, top-k limited before the shuffle."""

import re

from panelstats.operators.quantiles import bracket_quartiles, fold_outside_brackets
from panelstats.operators.ranks import rank_ranges
from panelstats.operators.summary import entity_means, top_entities
from panelstats.plans import jobs
from panelstats.plans.report import REPORT_CODES, indicator_report


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_filter_and_columns_reach_the_scan(spark, data_dir):
    obs = jobs.observations(spark, str(data_dir / "sf0.001"), REPORT_CODES)
    text = plan_of(obs)
    assert re.search(r"PushedFilters: \[[^\]]*In\(indicator_code", text)
    assert "country_name" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_report_plan_has_no_python_or_cartesian_product(spark, data_dir):
    rep = indicator_report(jobs.observations(spark, str(data_dir / "sf0.001"), REPORT_CODES))
    text = plan_of(rep)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_rank_windows_are_partitioned_by_group_and_bucket(spark, data_dir):
    obs = jobs.observations(spark, str(data_dir / "sf0.001"))
    for keys in (["value"], ["value", "entity", "period"]):
        text = plan_of(rank_ranges(obs, ["indicator"], keys, rows_per_bucket=100).positioned())
        assert "Window [" in text
        assert not re.search(r"Window \[.*\], \[\], \[", text), "unpartitioned window"
        assert re.search(r"Window \[.*\], \[indicator#\d+, _bucket#\d+L?\]", text)


def test_box_plot_shuffles_few_keys_of_a_long_series(spark):
    """Of 100,000 distinct values only those near the quartiles are counted one by one."""
    vals = spark.range(100_000).selectExpr("'S' indicator", "cast(id as double) value")
    folded = fold_outside_brackets(vals, bracket_quartiles(vals, ["indicator"]), ["indicator"])
    assert folded.distinct().count() < 1_000
    assert "partial_count" in plan_of(folded.groupBy("indicator", "value", "folded").count())


def test_top_entities_limits_each_task_before_the_shuffle(spark, data_dir):
    means = entity_means(jobs.observations(spark, str(data_dir / "sf0.001")))
    top = top_entities(means, 10)
    top._jdf.queryExecution().executedPlan()
    text = top._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text
