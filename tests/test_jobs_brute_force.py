"""Jobs without a SQL statement, checked on real data against brute force."""

import math

import numpy as np
import pytest

from panelstats.plans import jobs
from panelstats.plans import sql_statements as sql
from panelstats.plans.report import REPORT_CODES, REPORT_FEATURES, REPORT_TARGET
from tests.conftest import duck


@pytest.fixture(scope="module")
def sf001(data_dir):
    path = data_dir / "sf0.01"
    return path, duck(path)


def test_approx_box_plot_within_rank_error(spark, sf001):
    path, con = sf001
    obs = con.execute(sql.OBSERVATIONS).df()
    got = {r["indicator"]: r for r in jobs.approx_box_plot_job(spark, str(path)).collect()}
    assert set(got) == set(obs.indicator)
    for ind, grp in obs.groupby("indicator"):
        v = np.sort(grp.value.to_numpy())
        n = len(v)
        r = got[ind]
        assert r["n"] == n
        if n < 3:
            assert r["q1"] is None and r["low_fence"] is None
            continue
        d = math.ceil(0.001 * n)
        h = (n - 1) // 2
        ranks = {"q1": ((h + 1) // 2, h // 2 + 1), "median": ((n + 1) // 2, n // 2 + 1),
                 "q3": (n - h + (h + 1) // 2, n - h + h // 2 + 1)}
        for name, (a, b) in ranks.items():
            assert v[max(1, a - d) - 1] <= r[name] <= v[min(n, b + d) - 1], (ind, name)
        assert r["q1"] <= r["median"] <= r["q3"]
        assert math.isclose(r["high_fence"], r["q3"] + 1.5 * (r["q3"] - r["q1"]), rel_tol=1e-12)


def test_target_regression_matches_least_squares(spark, sf001):
    path, con = sf001
    trimmed = con.execute(sql.TRIMMED_OBSERVATIONS).df()
    trimmed = trimmed[trimmed.indicator.isin(REPORT_CODES)]
    design = trimmed[trimmed.indicator == REPORT_TARGET][["entity", "period", "value"]] \
        .rename(columns={"value": "y"})
    for i, code in enumerate(REPORT_FEATURES):
        part = trimmed[trimmed.indicator == code][["entity", "period", "value"]] \
            .rename(columns={"value": f"x{i}"})
        design = design.merge(part, on=["entity", "period"])
    x = np.column_stack([np.ones(len(design))] +
                        [design[f"x{i}"].to_numpy() for i in range(len(REPORT_FEATURES))])
    y = design.y.to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    got = {r["term"]: r for r in jobs.target_regression_job(spark, str(path)).collect()}
    assert list(got) == ["intercept", *REPORT_FEATURES]
    for term, b in zip(["intercept", *REPORT_FEATURES], beta):
        assert got[term]["n_rows"] == len(y)
        assert math.isclose(got[term]["coefficient"], b, rel_tol=1e-4, abs_tol=1e-12)
        assert abs(got[term]["r2"] - r2) < 1e-6
