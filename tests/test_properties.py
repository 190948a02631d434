"""Properties over generated panels: scale invariance, coefficient bounds, the
two coefficients agreeing on one-to-one pairs, independence of partitioning."""

import math

from hypothesis import HealthCheck, assume, given, settings
from hypothesis import strategies as st

from panelstats.operators.correlate import correlate_with_target
from panelstats.operators.quantiles import box_plot
from panelstats.operators.trim import trim_outliers
from panelstats.plans.report import indicator_report
from tests.conftest import obs_frame

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

series = st.lists(st.integers(min_value=-1000, max_value=1000), min_size=3, max_size=40)


def panel_rows(t_values, x_values):
    rows = [(f"E{i}", "2000", "T", float(v)) for i, v in enumerate(t_values)]
    rows += [(f"E{i}", "2000", "X", float(v)) for i, v in enumerate(x_values)]
    return rows


def on_fence(values, fences):
    return any(v in (fences["low_fence"], fences["high_fence"]) for v in values)


@SETTINGS
@given(t=series, x=series)
def test_scaling_keeps_survivors_and_coefficient(spark, t, x):
    assume(len(set(t)) > 1 and len(set(x)) > 1)
    obs = obs_frame(spark, panel_rows(t, x))
    fences = {r["indicator"]: r for r in box_plot(obs).collect()}
    assume(not on_fence(t, fences["T"]) and not on_fence(x, fences["X"]))
    plain = {r["indicator"]: r for r in indicator_report(obs, "T", ["X"]).collect()}
    scaled = {r["indicator"]: r for r in indicator_report(obs, "T", ["X"], scale=True).collect()}
    for ind in "TX":
        assert plain[ind]["n"] == scaled[ind]["n"]
    a, b = plain["X"]["corr"], scaled["X"]["corr"]
    assert (a is None) == (b is None)
    if a is not None:
        assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(t=series, x=series)
def test_coefficients_bounded_and_equal_on_one_to_one_pairs(spark, t, x):
    n = min(len(t), len(x))
    rows = panel_rows(t[:n], x[:n])  # every key once on each side
    res = correlate_with_target(obs_frame(spark, rows), "T").collect()[0]
    assert res["n_pairs"] == n
    if res["pearson"] is not None:
        assert -1.0 <= res["pearson"] <= 1.0
        assert math.isclose(res["corr"], res["pearson"], rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(t=series, parts=st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, t, parts):
    rows = panel_rows(t, t[::-1])
    base = obs_frame(spark, rows)
    again = base.repartition(parts)
    assert sorted(map(tuple, box_plot(base, rows_per_bucket=5).collect())) == \
        sorted(map(tuple, box_plot(again, rows_per_bucket=5).collect()))
    assert sorted(map(tuple, trim_outliers(base).collect())) == \
        sorted(map(tuple, trim_outliers(again).collect()))
