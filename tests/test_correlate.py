"""Pair alignment and the two correlation coefficients."""

import math
import random

import numpy as np

from panelstats.operators.correlate import align_with_target, correlate_with_target, correlation_matrix
from panelstats.operators.regression import line_fit, target_regression
from tests.conftest import obs_frame


def test_unequal_coverage_tells_the_coefficients_apart(spark):
    rows = [("A", "2004", "T", 1.0), ("B", "2004", "T", 2.0), ("C", "2004", "T", 3.0),
            ("D", "2004", "T", 6.0), ("A", "2004", "X", 2.0), ("B", "2004", "X", 4.0),
            ("C", "2004", "X", 6.0)]
    r = correlate_with_target(obs_frame(spark, rows), "T").collect()[0]
    assert r["n_pairs"] == 3
    assert math.isclose(r["corr"], 4 / (math.sqrt(8) * math.sqrt(5)), rel_tol=1e-12)
    assert math.isclose(r["pearson"], 1.0, rel_tol=1e-12)


def test_duplicates_multiply(spark):
    rows = [("A", "2004", "T", 1.0)] * 2 + [("A", "2004", "X", 5.0)] * 3
    assert align_with_target(obs_frame(spark, rows), "T").count() == 6
    r = correlate_with_target(obs_frame(spark, rows), "T").collect()[0]
    assert r["n_pairs"] == 6 and r["corr"] is None and r["pearson"] is None


def test_no_common_keys_gives_null(spark):
    rows = [("A", "2004", "T", 1.0), ("B", "2004", "T", 2.0), ("C", "2004", "X", 1.0)]
    r = correlate_with_target(obs_frame(spark, rows), "T").collect()[0]
    assert (r["n_pairs"], r["corr"], r["pearson"]) == (0, None, None)


def random_panel(seed, codes=("T", "X", "Y", "Z")):
    rnd = random.Random(seed)
    rows = []
    for e in range(30):
        for p in range(2000, 2006):
            for c in codes:
                if rnd.random() < 0.8:
                    base = {"T": e, "X": 2 * e + p - 2000}.get(c, 0)
                    for _ in range(rnd.choice([1, 1, 1, 2, 3])):
                        rows.append((f"E{e}", str(p), c, float(base + rnd.gauss(0, 3) * 1e6 / 1e6)))
    return rows


def test_factorised_sums_match_materialised_pairs(spark):
    rows = random_panel(4)
    df = obs_frame(spark, rows)
    means = {c: np.mean([r[3] for r in rows if r[2] == c]) for c in "TXYZ"}
    got = {r["indicator"]: r for r in correlate_with_target(df, "T").collect()}
    for c in "XYZ":
        pairs = [(a[3], b[3]) for a in rows if a[2] == c for b in rows
                 if b[2] == "T" and (a[0], a[1]) == (b[0], b[1])]
        x, y = np.array(pairs).T
        dx, dy = x - means[c], y - means["T"]
        centred = (dx * dy).sum() / (math.sqrt((dx * dx).sum()) * math.sqrt((dy * dy).sum()))
        assert got[c]["n_pairs"] == len(pairs)
        assert math.isclose(got[c]["corr"], centred, rel_tol=1e-9)
        assert math.isclose(got[c]["pearson"], np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    matrix = correlation_matrix(df, ["T", "X", "Y", "Z"]).collect()
    assert len(matrix) == 6
    for r in matrix:
        assert r["indicator_a"] < r["indicator_b"] and -1 <= r["corr"] <= 1


def test_regression_matches_least_squares_on_combinations(spark):
    rows = random_panel(7)
    feats = ["X", "Y", "Z"]
    res = {r["term"]: r for r in target_regression(obs_frame(spark, rows), "T", feats).collect()}
    by_key = {}
    for e, p, c, v in rows:
        by_key.setdefault((e, p), {}).setdefault(c, []).append(v)
    design, label = [], []
    for vals in by_key.values():
        if all(c in vals for c in ["T", *feats]):
            for t in vals["T"]:
                for x in vals["X"]:
                    for y in vals["Y"]:
                        for z in vals["Z"]:
                            design.append([1.0, x, y, z])
                            label.append(t)
    a, b = np.array(design), np.array(label)
    beta, *_ = np.linalg.lstsq(a, b, rcond=None)
    resid = b - a @ beta
    r2 = 1 - (resid @ resid) / ((b - b.mean()) @ (b - b.mean()))
    for term, coef in zip(["intercept", *feats], beta):
        assert math.isclose(res[term]["coefficient"], coef, rel_tol=1e-6, abs_tol=1e-9)
        assert res[term]["n_rows"] == len(label)
        assert abs(res[term]["r2"] - r2) < 1e-9


def test_regression_too_few_rows(spark):
    rows = [("A", "2000", c, float(i)) for i, c in enumerate("TXY")]
    res = target_regression(obs_frame(spark, rows), "T", ["X", "Y"]).collect()
    assert all(r["coefficient"] is None and r["r2"] is None for r in res)


def test_line_fit(spark):
    rows = random_panel(9, ("T", "X"))
    fit = line_fit(obs_frame(spark, rows), "T", "X").collect()[0]
    pairs = [(a[3], b[3]) for a in rows if a[2] == "X" for b in rows
             if b[2] == "T" and (a[0], a[1]) == (b[0], b[1])]
    x, y = np.array(pairs).T
    slope, intercept = np.polyfit(x, y, 1)
    assert fit["n_pairs"] == len(pairs)
    assert math.isclose(fit["slope"], slope, rel_tol=1e-9)
    assert math.isclose(fit["intercept"], intercept, rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(fit["r2"], np.corrcoef(x, y)[0, 1] ** 2, rel_tol=1e-9)
    flat = line_fit(obs_frame(spark, [("A", "1", "T", 1.0), ("A", "1", "X", 2.0)]), "T", "X").collect()[0]
    assert flat["n_pairs"] == 1 and flat["slope"] is None and flat["r2"] is None


def test_constant_series_has_no_coefficient(spark):
    rows = [(f"e{i}", "2000", "x", 0.1) for i in range(20)] + [(f"e{i}", "2000", "y", float(i)) for i in range(20)]
    got = correlate_with_target(obs_frame(spark, rows), "y").first()
    assert (got["n_pairs"], got["corr"], got["pearson"]) == (20, None, None)
