"""Trimming laws, outlier rows, summaries and iterative trimming."""

import random

import numpy as np

from panelstats.operators.trim import iterative_trim, outlier_rows, trim_outliers, trim_summary
from tests.conftest import obs_frame
from tests.test_quantiles import fixture_obs


def as_bag(rows):
    return sorted(tuple(r) for r in rows)


def test_fixture_trimming(spark):
    kept = trim_outliers(fixture_obs(spark))
    removed = {(r["indicator"], r["value"]) for r in outlier_rows(fixture_obs(spark)).collect()}
    assert removed == {("E", 100.0), ("H", -50.0), ("H", 50.0), ("I", 9.0)}
    assert kept.where("indicator = 'F' AND value = 12").count() == 1  # on the fence
    assert kept.where("indicator = 'G' AND value = 13").count() == 1


def test_kept_plus_removed_is_the_input(spark):
    obs = fixture_obs(spark)
    kept = trim_outliers(obs).collect()
    removed = outlier_rows(obs).select("entity", "period", "indicator", "value").collect()
    assert as_bag(kept + removed) == as_bag(obs.collect())
    summary = {r["indicator"]: r for r in trim_summary(obs).collect()}
    for r in summary.values():
        assert r["n_before"] == r["n_after"] + r["n_low"] + r["n_high"]
        if r["n_before"] <= 6:
            assert r["n_low"] == r["n_high"] == 0
    assert (summary["H"]["n_low"], summary["H"]["n_high"]) == (1, 1)


def brute_iterative(values):
    v = list(values)
    passes = 0
    while len(v) >= 3:
        s = np.sort(v)
        n = len(s)
        h = (n - 1) // 2

        def med(o, m):
            return (s[o + (m + 1) // 2 - 1] + s[o + m // 2]) / 2

        q1, q3 = med(0, h), med(n - h, h)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        k = [x for x in v if lo <= x <= hi]
        if len(k) == len(v):
            break
        v, passes = k, passes + 1
    return sorted(v), passes


def test_iterative_trim_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(3):
        for i in range(rnd.randint(5, 300)):
            rows.append((f"E{i}", "2000", f"I{g}", float(rnd.paretovariate(1.2))))
    rows += rows[:10]
    got = iterative_trim(obs_frame(spark, rows), rows_per_bucket=17).collect()
    first = trim_outliers(obs_frame(spark, rows)).collect()
    for g in {r[2] for r in rows}:
        want, passes = brute_iterative([r[3] for r in rows if r[2] == g])
        mine = [r for r in got if r["indicator"] == g]
        assert sorted(r["value"] for r in mine) == want
        assert {r["passes"] for r in mine} == {passes}
        # the output is a sub-bag of one trimming pass
        assert len(mine) <= len([r for r in first if r["indicator"] == g])


def test_more_passes_read_the_observations_no_more_often(spark):
    def trim(values, group):
        spark.sparkContext.setJobGroup(group, group)
        try:
            obs = obs_frame(spark, [(f"E{i}", "2000", "I", v) for i, v in enumerate(values)])
            kept = iterative_trim(obs).collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        want, passes = brute_iterative(values)
        assert (sorted(r["value"] for r in kept), {r["passes"] for r in kept}) == (want, {passes})
        return passes, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    few, jobs_for_few = trim([float(i) for i in range(60)] + [500.0], "few-passes")
    many, jobs_for_many = trim([1.3 ** i for i in range(60)], "many-passes")
    assert few == 1 and many > 5
    assert jobs_for_many <= jobs_for_few + 3
