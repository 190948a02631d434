"""The report, its scaled variant and the rankings on a small made-up panel."""

import math

import pytest

from panelstats.operators.correlate import correlate_with_target
from panelstats.operators.summary import entity_means, rank_entities, top_entities
from panelstats.operators.trim import trim_outliers
from panelstats.plans.jobs import scatter_pairs
from panelstats.plans.report import indicator_report, report_top_entities
from tests.conftest import obs_frame


def panel(spark):
    rows = []
    for i in range(1, 13):
        for y in (2004, 2005):
            t = 100.0 if (i, y) == (12, 2005) else i + 0.5 * (y - 2004)
            rows.append((f"C{i:02d}", str(y), "T", t))
            if i > 1:
                x = -500.0 if (i, y) == (2, 2004) else 10.0 * i + 20 * ((i + y) % 3)
                rows.append((f"C{i:02d}", str(y), "X", x))
    return obs_frame(spark, rows)


LABELS = {"T": "Target", "X": "Feature"}
E1 = {
    "T": (1, -6.25, 3.5, 6.75, 10, 19.75, 12, 23, 149.5, 6.5, None),
    "X": (20, -42.5, 55, 90, 120, 217.5, 150, 21, 1900, 90.476190, 0.825325),
}
E2 = {
    "T": (1, -0.073232, 0.025253, 0.058081, 0.090909, 0.189394, 100, 23, 1.277778, 0.055556, None),
    "X": (-500, 0.703846, 0.853846, 0.907692, 0.953846, 1.103846, 150, 21, 19.076923, 0.908425,
          0.825325),
}
FIELDS = ["min_value", "low_fence", "q1", "median", "q3", "high_fence", "max_value", "n",
          "total", "mean", "corr"]


@pytest.mark.parametrize("scale,expected", [(False, E1), (True, E2)])
def test_report_values(spark, scale, expected):
    rep = {r["indicator"]: r for r in
           indicator_report(panel(spark), "T", ["X"], LABELS, scale=scale).collect()}
    assert set(rep) == {"T", "X"}
    for ind, want in expected.items():
        assert rep[ind]["label"] == LABELS[ind]
        for f, w in zip(FIELDS, want):
            got = rep[ind][f]
            if w is None:
                assert got is None, (ind, f)
            else:
                assert math.isclose(got, w, abs_tol=5e-7), (ind, f, got, w)


def test_pairs_and_pearson(spark):
    trimmed = trim_outliers(panel(spark))
    r = correlate_with_target(trimmed, "T").collect()[0]
    assert r["n_pairs"] == 20 and math.isclose(r["pearson"], 0.873698, abs_tol=5e-7)
    export = {r["key"]: (r["y"], r["x"]) for r in scatter_pairs(panel(spark), "T", "X").collect()}
    assert len(export) == 22 and export["C122005"] == (100.0, 140.0)


def test_rankings_and_ties(spark):
    top = report_top_entities(panel(spark), ["T", "X"])
    order = {ind: [r["entity"] for r in sorted(top.where(f"indicator = '{ind}'").collect(),
                                               key=lambda r: r["rank"])] for ind in "TX"}
    assert order["T"] == ["C12", "C11", "C10", "C09", "C08", "C07", "C06", "C05", "C04", "C03"]
    assert order["X"] == ["C10", "C12", "C11", "C07", "C09", "C08", "C04", "C06", "C05", "C03"]
    means = entity_means(trim_outliers(panel(spark)))
    full = rank_entities(means, rows_per_bucket=3).collect()
    short = top_entities(means, 10).collect()
    assert {tuple(r) for r in full if r["rank"] <= 10} == {tuple(r) for r in short}
    assert sorted(r["rank"] for r in full if r["indicator"] == "T") == list(range(1, 13))


def test_scaling_keeps_survivors_and_coefficient(spark):
    plain = {r["indicator"]: r for r in indicator_report(panel(spark), "T", ["X"]).collect()}
    scaled = {r["indicator"]: r for r in
              indicator_report(panel(spark), "T", ["X"], scale=True).collect()}
    for ind in "TX":
        assert plain[ind]["n"] == scaled[ind]["n"]
    assert math.isclose(plain["X"]["corr"], scaled["X"]["corr"], rel_tol=1e-9)


def test_constant_series_when_scaled(spark):
    rows = [(f"E{i}", "2000", "T", 4.0) for i in range(5)] + \
           [(f"E{i}", "2000", "X", float(i)) for i in range(5)]
    rep = {r["indicator"]: r for r in
           indicator_report(obs_frame(spark, rows), "T", ["X"], scale=True).collect()}
    t = rep["T"]
    assert (t["n"], t["min_value"], t["max_value"]) == (5, 4.0, 4.0)
    assert t["total"] is None and t["mean"] is None and t["q1"] is None
    assert rep["X"]["corr"] is None
    top = report_top_entities(obs_frame(spark, rows), ["T", "X"], scale=True).collect()
    assert {r["indicator"] for r in top} == {"X"}
