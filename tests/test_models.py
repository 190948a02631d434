"""Elasticities, trust in correlations, and peers, against plain numpy on made-up values."""

import itertools
import math
import random

import numpy as np
import pytest

from panelstats.operators.confidence import correlation_confidence, entity_moments
from panelstats.operators.peers import nearest_entities, peer_benchmark
from panelstats.operators.regression import elasticities
from panelstats.plans import jobs
from panelstats.plans.report import REPORT_TARGET
from tests.conftest import obs_frame

PANEL = "entity string, year int, y double, a double, b double"


def panel_rows(rng, entities=12):
    """Growth with effects of entity and year; some years missing, some values unusable."""
    rows = []
    for e in range(entities):
        level = rng.gauss(0, 3)
        for year in range(2000, 2015):
            if rng.random() < 0.2:
                continue
            a, b = math.exp(level + rng.gauss(0, 1)), math.exp(rng.gauss(year / 500, 1))
            rows.append((f"e{e}", year, math.exp(level + (year % 3) + rng.gauss(0, 0.1)) * a ** 0.7 * b ** -0.2, a, b))
    return [*rows, ("e0", 2020, 0.0, 1.0, 1.0), ("e0", 2021, None, 1.0, 1.0), ("e1", 2022, 1.0, -1.0, 1.0)]


def least_squares(rows, n_features):
    """Elasticities and r2 with one dummy column per entity and year."""
    used = [r for r in rows if all(v is not None and v > 0 for v in r[2:])]
    names = [sorted({r[i] for r in used}) for i in (0, 1)]
    dummies = np.array([[r[i] == n for i in (0, 1) for n in names[i]] for r in used], float)
    logs = np.log([r[2:] for r in used])
    left = [np.sum((logs[:, 0] - x @ np.linalg.lstsq(x, logs[:, 0])[0]) ** 2) for x in (dummies, np.hstack([logs[:, 1:], dummies]))]
    beta = np.linalg.lstsq(np.hstack([logs[:, 1:], dummies]), logs[:, 0])[0][:n_features]
    return beta, (len(used), *map(len, names)), 1 - left[1] / left[0]


def test_elasticities_match_dummy_columns(spark):
    rows = panel_rows(random.Random(4))
    beta, sizes, r2 = least_squares(rows, 2)
    scaled = [(e, y, t, a if a is None or e != "e3" else a * 1e6, b) for e, y, t, a, b in rows]
    for table in (rows, scaled):
        got = elasticities(spark.createDataFrame(table, PANEL), "y", ["a", "b"]).collect()
        assert [r.feature for r in got] == ["a", "b"]
        assert [r.elasticity for r in got] == pytest.approx(list(beta), rel=1e-8)
        assert {(r.n_rows, r.n_entities, r.n_years) for r in got} == {sizes}
        assert got[0].r2_within == pytest.approx(r2, abs=1e-9)


@pytest.mark.parametrize("change", [
    lambda e, y, t, a, b: (e, y, t, a, a * a),          # one feature follows from the other
    lambda e, y, t, a, b: (e, y, t, a, float(y)),       # a feature is an effect of the year
    lambda e, y, t, a, b: (e, y, 3.0, a, b),            # nothing to explain
    lambda e, y, t, a, b: (e, y, None, a, b),           # no rows
])
def test_elasticities_that_are_not_unique(spark, change):
    rows = [change(*r) for r in panel_rows(random.Random(5)) if r[2]]
    got = elasticities(spark.createDataFrame(rows, PANEL), "y", ["a", "b"]).collect()
    assert [(r.feature, r.elasticity, r.r2_within) for r in got] == [("a", None, None), ("b", None, None)]


def pearson(pairs):
    x, y = np.array(pairs, float).reshape(-1, 2).T
    if not len(x) or np.ptp(x) == 0 or np.ptp(y) == 0:
        return None
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / math.sqrt(x @ x) / math.sqrt(y @ y))


def check_confidence(obs, target, got):
    values = {}
    for e, p, i, v in obs:
        if None not in (e, p, i):
            values.setdefault(i, {}).setdefault((e, p), []).append(v)
    pairs = {i: [(k[0], x, y) for k, xs in cells.items() for x, y in itertools.product(xs, values[target].get(k, []))]
             for i, cells in values.items() if i != target}
    assert got.keys() == {i for i, found in pairs.items() if found}
    for i, r in got.items():
        entities = sorted({e for e, *_ in pairs[i]})
        whole = pearson([p[1:] for p in pairs[i]])
        assert (r.n_pairs, r.n_entities) == (len(pairs[i]), len(entities)) and r.pearson == pytest.approx(whole, abs=1e-9)
        without = {e: pearson([p[1:] for p in pairs[i] if p[0] != e]) for e in entities}
        if whole is None or None in without.values():
            assert tuple(r)[4:] == (None,) * 5
            continue
        error = math.sqrt((len(entities) - 1) * np.var(list(without.values())))
        most = max(abs(v - whole) for v in without.values())
        top = min(e for e, v in without.items() if abs(v - whole) >= most - 1e-9)
        assert r.top_entity == top
        assert tuple(r)[4:7] + (r.pearson_without,) == pytest.approx(
            (error, whole - 1.96 * error, whole + 1.96 * error, without[top]), abs=1e-9)


def test_confidence_with_repeated_keys_and_dominant_entities(spark):
    rng = random.Random(6)
    obs = []
    for e, p in itertools.product("ABCDE", range(2000, 2006)):
        big = 1e12 if e == "B" else 1.0
        obs += [(e, str(p), "T", rng.gauss(5, 1)), (e, str(p), "usual", rng.gauss(0, 1)), (e, str(p), "huge", big * rng.gauss(3, 1)),
                (e, str(p), "flat", 0.1), (e, str(p), "flat but A", rng.random() if e == "A" else 0.1)]
    obs += [("A", "2000", i, v) for i in ("T", "usual") for v in (1.0, 2.0, 2.0)]
    obs += [("A", "2001", "one", 1.0), ("A", "2002", "one", 2.0), ("Z", "2001", "unpaired", 1.0), ("A", None, "usual", 1.0)]
    got = {r.indicator: r for r in correlation_confidence(obs_frame(spark, obs), "T").collect()}
    check_confidence(obs, "T", got)
    assert got["usual"].std_error and got["huge"].std_error and got["flat but A"].std_error is None
    assert correlation_confidence(obs_frame(spark, []), "T").count() == 0


def test_moments_of_entities_need_one_shuffle(spark):
    obs = obs_frame(spark, [("A", "2000", i, v) for i, v in (("T", 1.0), ("T", 3.0), ("x", 5.0), ("x", 9.0))] + [("B", "2000", "x", 1.0)])
    moments = entity_moments(obs, "T")
    assert moments._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.indicator, r.entity, r.n, r.mx, r.my, r.xx, r.yy, r.xy) for r in moments.collect()] == [("x", "A", 4, 7.0, 2.0, 16.0, 4.0, 0.0)]


def near(points, k):
    """Nearest others by comparing all with all."""
    return {e: [o for _, o in sorted((sum((x - y) ** 2 for x, y in zip(p, q)), o) for o, q in points.items() if o != e)[:k]]
            for e, p in points.items()}


@pytest.mark.parametrize("box_points", [4096, 40])
def test_nearest_entities_over_many_boxes(spark, box_points):
    rng = random.Random(7)
    points = {f"e{i}": [rng.gauss(0, 1) ** 3 for _ in range(3)] for i in range(400)}
    points |= {f"same{i}": [0.5, 0.5, 0.5] for i in range(60)} | {"far": [1e3, 0.0, 0.0]}
    table = spark.createDataFrame(list(points.items()), "entity string, point array<double>")
    assert {r.entity: r.peers for r in nearest_entities(table, 5, box_points).collect()} == near(points, 5)


def test_benchmark_of_few_entities(spark):
    rows = [("A", 2000, 1.0, 1.0, 7.0), ("A", 2001, 3.0, None, 7.0), ("B", 2000, 5.0, 2.0, 7.0), ("C", 2000, 9.0, 9.0, 7.0),
            ("D", 2000, None, 1.0, 7.0), (None, 2000, 1.0, 1.0, 7.0)]
    got = {r.entity: tuple(r)[1:] for r in peer_benchmark(spark.createDataFrame(rows, PANEL), "y", ["a", "b"], 1).collect()}
    assert got == {"A": (2.0, 5.0, -3.0, ["B"]), "B": (5.0, 2.0, 3.0, ["A"]), "C": (9.0, 5.0, 4.0, ["B"])}
    alone = peer_benchmark(spark.createDataFrame(rows[:2], PANEL), "y", ["a", "b"]).collect()
    assert [tuple(r) for r in alone] == [("A", 2.0, None, None, [])]
    assert peer_benchmark(spark.createDataFrame([], PANEL), "y", ["a", "b"]).count() == 0


def test_jobs_on_a_table_folder(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    columns = list(jobs.PANEL_COLUMNS)
    panel = [(r.entity, r.year, *[r[c] for c in columns]) for r in jobs.clean_panel_job(spark, folder).collect()]
    got = sorted(jobs.panel_regression_job(spark, folder).collect(), key=lambda r: columns.index(r.feature))
    beta, sizes, r2 = least_squares(panel, 5)
    assert [r.feature for r in got] == columns[1:]
    assert [r.elasticity for r in got] == pytest.approx(list(beta), rel=1e-6)
    assert (got[0].n_rows, got[0].n_entities, got[0].n_years) == sizes and got[0].r2_within == pytest.approx(r2, abs=1e-8)

    means = {}
    for e in {r[0] for r in panel}:
        cells = [[r[i] for r in panel if r[0] == e and r[i] is not None] for i in range(2, 8)]
        if all(cells):
            means[e] = [sum(c) / len(c) for c in cells]
    features = np.array(list(means.values()))[:, 1:]
    points = dict(zip(means, (features - features.mean(axis=0)) / features.std(axis=0)))
    peers = {r.entity: r for r in jobs.peer_benchmark_job(spark, folder).collect()}
    assert {e: r.peers for e, r in peers.items()} == near(points, 10)
    for e, r in peers.items():
        assert r.peer_co2 == pytest.approx(np.mean([means[o][0] for o in r.peers])) and r.co2 == pytest.approx(means[e][0])

    trimmed = [(r.entity, r.period, r.indicator, r.value) for r in jobs.trim_outliers_job(spark, folder).collect()]
    check_confidence(trimmed, REPORT_TARGET, {r.indicator: r for r in jobs.correlation_confidence_job(spark, folder).collect()})
