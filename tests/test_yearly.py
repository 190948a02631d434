"""Yearly series: growth, gaps and trends, on made-up values and against plain Python."""

import math

import pytest

from panelstats.operators.yearly import (
    correct_units,
    decoupling,
    emission_drivers,
    fill_gaps,
    growth_values,
    side_by_side,
    unit_slips,
)
from panelstats.plans import jobs
from panelstats.plans.report import REPORT_TARGET
from tests.conftest import obs_frame
from tests.test_quantiles import brute_box


def test_growth_needs_the_year_before(spark):
    obs = obs_frame(spark, [("A", "2000", "T", 4.0), ("A", "2001", "T", 5.0), ("A", "2003", "T", 6.0),
                            ("A", "2004", "T", 0.0), ("A", "2005", "T", 3.0), ("B", "2001", "T", -2.0),
                            ("B", "2002", "T", 1.0), ("B", "2003", "T", 1e-320), ("B", "2004", "T", 1e300),
                            ("A", " 2002", "T", 9.0), ("A", "2002", None, 9.0), ("A", "2002", "U", 9.0)])
    got = {(r.entity, r.period, r.indicator): r.value for r in growth_values(obs).collect()}
    assert got == {("A", "2001", "T"): 0.25, ("A", "2004", "T"): -1.0, ("B", "2002", "T"): 1.5, ("B", "2003", "T"): -1.0}


def test_gaps_are_filled_between_years_only(spark):
    obs = obs_frame(spark, [("A", "2000", "T", 1.0), ("A", "2004", "T", 3.0), ("A", "2002", "U", 7.0),
                            ("B", "1999", "U", 5.0)])
    panel = side_by_side(fill_gaps(obs), {"t": "T", "u": "U", "none": "V"})
    got = sorted(tuple(r) for r in panel.collect())
    assert got == [("A", 2000, 1.0, None, None, 0), ("A", 2001, 1.5, None, None, 1), ("A", 2002, 2.0, 7.0, None, 1),
                   ("A", 2003, 2.5, None, None, 1), ("A", 2004, 3.0, None, None, 0), ("B", 1999, None, 5.0, None, 0)]
    assert side_by_side(fill_gaps(obs_frame(spark, [])), {"t": "T"}).count() == 0


def test_values_in_the_wrong_unit(spark):
    obs = obs_frame(spark, [("A", "2000", "T", 5.0), ("A", "2003", "T", 6000.0), ("A", "2004", "T", 7.0), ("A", "2005", "T", 0.0),
                            ("B", "0999", "T", 0.002), ("B", "2001", "T", -2.0), ("B", "2002", "T", 2.0), ("B", "2003", "T", 2e3),
                            ("C", "2000", "T", 1.0), ("C", "2001", "T", 1000.0), ("A", "x", "T", 1.0)])
    got = {(r.entity, r.year): (r.expected, r.corrected) for r in unit_slips(obs).collect()}
    assert got == {("A", 2003): pytest.approx((35 ** 0.5, 6.0)), ("B", 999): pytest.approx((2.0, 2.0)), ("B", 2003): pytest.approx((2.0, 2.0))}
    fixed = {(r.entity, r.period): r.value for r in correct_units(obs).collect()}
    assert len(fixed) == 11 and (fixed["A", "2003"], fixed["A", "2005"], fixed["B", "0999"]) == pytest.approx((6.0, 0.0, 2.0))


def test_drivers_add_up_to_the_change(spark):
    panel = spark.createDataFrame(
        [("A", 2000, 1.0, 100.0, 1000.0), ("A", 2001, 2.0, 200.0, 2000.0), ("A", 2002, 2.0, 200.0, 2000.0),
         ("B", 2001, 3.0, 50.0, 400.0), ("B", 2002, 2.5, 60.0, 420.0), ("B", 2004, 1.0, 1.0, 1.0), ("C", 2002, 0.0, 1.0, 1.0)],
        "entity string, year int, co2 double, gdp_per_capita double, gni double")
    got = {r.year: tuple(r)[1:] for r in emission_drivers(panel).collect()}
    assert got.keys() == {2001, 2002}
    assert got[2001] == pytest.approx((1, 10, 20, 0, 10, 0), abs=1e-12)
    n, before, after, *effects = got[2002]
    assert (n, before, after) == pytest.approx((2, 20 + 24, 20 + 17.5)) and sum(effects) == pytest.approx(after - before)


def test_trends_over_the_same_years(spark):
    panel = spark.createDataFrame(
        [("A", 2000, 4.0, 10.0), ("A", 2001, 3.0, 20.0), ("A", 2002, 2.0, 30.0), ("A", 2003, None, 0.0),
         ("flat", 1990, 0.1, 1.0), ("flat", 1991, 0.1, 2.0), ("flat", 1997, 0.1, 8.0), ("one", 2000, 1.0, 1.0)],
        "entity string, year int, co2 double, gdp double")
    got = {r.entity: tuple(r)[1:] for r in decoupling(panel, "gdp", "co2", ("up", "down")).collect()}
    assert got == {"A": (3, 2000, 2002, -1.0, 10.0, True), "flat": (3, 1990, 1997, 0.0, 1.0, False)}


def fences(values):
    n, q1, _, q3 = brute_box(values)
    return (-math.inf, math.inf) if n < 3 else (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


def trimmed(series):
    """Per indicator its (entity, year) values inside the indicator's fences."""
    kept = {}
    for ind, cells in series.items():
        low, high = fences(list(cells.values()))
        kept[ind] = {k: v for k, v in cells.items() if low <= v <= high}
    return kept


def by_indicator(df):
    series = {}
    for r in df.collect():
        if r.indicator is not None and len(r.period) == 4 and r.period.isascii() and r.period.isdigit():
            series.setdefault(r.indicator, {})[r.entity, int(r.period)] = r.value
    return series


def test_clean_panel_matches_plain_python(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    names = {code: name for name, code in jobs.PANEL_COLUMNS.items()}
    series = by_indicator(jobs.newer_release(spark, folder, on_bad="drop"))
    want, filled = {}, {}
    for ind, cells in trimmed({i: c for i, c in series.items() if i in names}).items():
        for entity in {e for e, _ in cells}:
            years = sorted(y for e, y in cells if e == entity)
            for a, b in zip(years, [*years[1:], years[-1] + 1]):
                for y in range(a, b):
                    v = cells[entity, a]
                    if y > a:
                        v += (cells[entity, b] - v) * (y - a) / (b - a)
                        filled[entity, y] = filled.get((entity, y), 0) + 1
                    want.setdefault((entity, y), {})[names[ind]] = v
    got = {(r.entity, r.year): r for r in jobs.clean_panel_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        assert {n: r[n] for n in names.values() if r[n] is not None} == pytest.approx(want[key], rel=1e-12)
        assert r.n_filled == filled.get(key, 0)
    slopes = jobs.decoupling_report_job(spark, folder).collect()
    for r in slopes:
        both = [(y, c["co2"], c["gdp_per_capita"]) for (e, y), c in want.items()
                if e == r.entity and "co2" in c and "gdp_per_capita" in c]
        mean = [sum(c) / len(both) for c in zip(*both)]
        spread = sum((t - mean[0]) ** 2 for t, *_ in both)
        for i, slope in ((1, r.co2_slope), (2, r.gdp_slope)):
            assert slope == pytest.approx(sum((b[0] - mean[0]) * (b[i] - mean[i]) for b in both) / spread, rel=1e-8)
    assert slopes


def test_growth_correlations_match_plain_python(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    growth = {}
    for ind, cells in by_indicator(jobs.newer_release(spark, folder)).items():
        growth[ind] = {(e, y): (v - p) / abs(p) for (e, y), v in cells.items() if (p := cells.get((e, y - 1)))}
    kept = trimmed(growth)
    target = kept[REPORT_TARGET]
    got = {r.indicator: r for r in jobs.growth_correlations_job(spark, folder).collect()}
    assert got.keys() == {i for i, cells in growth.items() if cells} - {REPORT_TARGET}
    for ind, r in got.items():
        pairs = [(v, target[k]) for k, v in kept[ind].items() if k in target]
        assert (r.n_growth, r.n_pairs) == (len(growth[ind]), len(pairs))
        mx, my = (sum(s.values()) / len(s) for s in (kept[ind], target))
        top = sum((x - mx) * (y - my) for x, y in pairs)
        low = math.sqrt(sum((x - mx) ** 2 for x, _ in pairs)) * math.sqrt(sum((y - my) ** 2 for _, y in pairs))
        assert r.corr == pytest.approx(top / low, rel=1e-7)
