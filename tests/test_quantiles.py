"""Halves-based quartiles, fences and the bucketed rank operator."""

import math
import random

import numpy as np
import pytest

from panelstats.operators.quantiles import approx_box_plot, box_plot
from panelstats.operators.ranks import sort_by_value, values_at_ranks
from tests.conftest import obs_frame

# (values, q1, median, q3, low fence, high fence)
SERIES = {
    "A": ([1, 2, 3], 1, 2, 3, -2, 6),
    "B": ([1, 2, 3, 4], 1, 2.5, 4, -3.5, 8.5),
    "C": ([1, 2, 3, 4, 100], 1.5, 3, 52, -74.25, 127.75),
    "D": ([1, 2, 3, 4, 5, 100], 1.5, 3.5, 52.5, -75, 129),
    "E": ([1, 2, 3, 4, 5, 6, 100], 2, 4, 6, -4, 12),
    "F": ([1, 2, 3, 4, 5, 6, 12], 2, 4, 6, -4, 12),
    "G": ([1, 2, 3, 4, 5, 6, 7, 13], 2, 4.5, 7, -5.5, 14.5),
    "H": ([-50, 2, 3, 4, 5, 6, 7, 8, 9, 50], 2.5, 5.5, 8.5, -6.5, 17.5),
    "I": ([5, 5, 5, 5, 5, 5, 9], 5, 5, 5, 5, 5),
}


def fixture_obs(spark):
    rows = [(f"e{j}", "2004", ind, float(v))
            for ind, (vals, *_rest) in SERIES.items() for j, v in enumerate(vals)]
    rows += [("e0", "2004", "tiny", 1.0), ("e1", "2004", "tiny", 2.0)]
    return obs_frame(spark, rows)


def brute_box(values):
    v = sorted(values)
    n = len(v)
    h = (n - 1) // 2

    def med(o, m):
        return (v[o + (m + 1) // 2 - 1] + v[o + m // 2]) / 2

    if n < 3:
        return n, None, med(0, n), None
    return n, med(0, h), med(0, n), med(n - h, h)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 2])
def test_fixture_series(spark, rows_per_bucket):
    got = {r["indicator"]: r for r in
           box_plot(fixture_obs(spark), rows_per_bucket=rows_per_bucket).collect()}
    for ind, (vals, q1, med, q3, low, high) in SERIES.items():
        r = got[ind]
        assert (r["n"], r["q1"], r["median"], r["q3"]) == (len(vals), q1, med, q3), ind
        assert (r["low_fence"], r["high_fence"]) == (low, high), ind
    tiny = got["tiny"]
    assert tiny["median"] == 1.5 and tiny["q1"] is None and tiny["high_fence"] is None


def random_obs(spark, seed, groups=4, heavy=True):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        n = rnd.randint(1, 400)
        for i in range(n):
            x = rnd.choice([rnd.gauss(0, 10), rnd.randint(-3, 3), 1e9 * rnd.random()])
            rows.append((f"E{rnd.randint(0, 40)}", str(1990 + rnd.randint(0, 9)), f"I{g}", float(x)))
        if heavy:
            rows += [("H", "2000", f"I{g}", 7.0)] * rnd.randint(0, 300)
    rows += rows[: len(rows) // 20]  # repeated rows
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_bucketed_box_plot_matches_brute_force(spark, seed):
    rows = random_obs(spark, seed)
    got = {r["indicator"]: r for r in box_plot(obs_frame(spark, rows), rows_per_bucket=37).collect()}
    by = {}
    for _, _, ind, v in rows:
        by.setdefault(ind, []).append(v)
    for ind, vals in by.items():
        n, q1, med, q3 = brute_box(vals)
        r = got[ind]
        assert (r["n"], r["q1"], r["median"], r["q3"]) == (n, q1, med, q3)


def test_missed_brackets_are_widened(spark, monkeypatch):
    """With a very coarse first pass the quartiles lie outside their brackets at first."""
    from panelstats.operators import quantiles

    passes = []
    fold = quantiles.fold_outside_brackets
    monkeypatch.setattr(quantiles, "fold_outside_brackets", lambda *a: passes.append(a) or fold(*a))
    rnd = random.Random(9)
    series = {ind: [rnd.lognormvariate(0, 3) for _ in range(n)] for ind, n in (("long", 20_000), ("short", 50))}
    obs = obs_frame(spark, [("e", "p", ind, v) for ind, vals in series.items() for v in vals])
    got = {r["indicator"]: r for r in box_plot(obs, accuracy=3).collect()}
    assert len(passes) > 1
    for ind, vals in series.items():
        r = got[ind]
        assert (r["n"], r["q1"], r["median"], r["q3"]) == brute_box(vals)


def test_values_at_ranks_and_sort_match_brute_force(spark):
    rows = random_obs(spark, 3)
    df = obs_frame(spark, rows)
    for rpb in (1_000_000, 23):
        got = sorted((r["indicator"], r["rank"], r["value"]) for r in
                     values_at_ranks(df, rows_per_bucket=rpb).collect())
        want = []
        for ind in sorted({r[2] for r in rows}):
            vals = sorted(v for _, _, i, v in rows if i == ind)
            want += [(ind, k + 1, v) for k, v in enumerate(vals)]
        assert got == sorted(want)
        srt = sorted((r["indicator"], r["pos"], r["value"], r["entity"], r["period"])
                     for r in sort_by_value(df, rows_per_bucket=rpb).collect())
        want = []
        for ind in sorted({r[2] for r in rows}):
            ordered = sorted(((v, e, p) for e, p, i, v in rows if i == ind))
            want += [(ind, k + 1, v, e, p) for k, (v, e, p) in enumerate(ordered)]
        assert srt == sorted(want)


def test_heavily_repeated_key_is_chunked(spark):
    from panelstats.operators import ranks

    rows = [("H", "2000", "I", 3.0)] * 70_000 + [("a", "2001", "I", 1.0), ("b", "2001", "I", 9.0)]
    got = values_at_ranks(obs_frame(spark, rows), rows_per_bucket=1000)
    assert ranks.CHUNK < 70_000
    summary = got.groupBy().agg({"rank": "max", "value": "sum"}).collect()[0]
    assert summary["max(rank)"] == 70_002 and summary["sum(value)"] == 210_010.0
    assert got.select("rank").distinct().count() == 70_002


def test_sorting_moves_rows_once(spark, monkeypatch):
    """Rows are numbered where one shuffle brings them; a key that fills buckets is spread over them."""
    from panelstats.operators import ranks

    written, write = {}, ranks.materialize

    def watched(df, name="intermediate"):
        written[name] = write(df, name)
        return written[name]

    monkeypatch.setattr(ranks, "materialize", watched)
    rows = [("H", "2000", "I", 3.0)] * 5000 + [(f"e{i}", "2001", "I", float(i % 7)) for i in range(3000)] + [("a", "2001", None, 1.0)]
    rows += [("z", "2000", "I", 0.0), ("y", "2000", "I", -0.0)]
    got = sort_by_value(obs_frame(spark, rows), rows_per_bucket=500)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 0
    assert written["bucketed_rows"].groupBy("_bucket").count().agg({"count": "max"}).first()[0] < 2000
    want = sorted((v, e, p) for e, p, i, v in rows if i)
    assert [tuple(r) for r in got.orderBy("pos").collect()] == [("I", k + 1, *w) for k, w in enumerate(want)]


def test_approx_box_plot_is_within_rank_error(spark):
    rnd = np.random.default_rng(5)
    vals = np.concatenate([rnd.lognormal(0, 2, 5000), np.full(500, 3.0)])
    df = obs_frame(spark, [("e", "p", "X", float(v)) for v in vals])
    r = approx_box_plot(df).collect()[0]
    v = np.sort(vals)
    n = len(v)
    d = math.ceil(0.001 * n)
    h = (n - 1) // 2
    for name, (a, b) in {"q1": ((h + 1) // 2, h // 2 + 1), "median": ((n + 1) // 2, n // 2 + 1),
                         "q3": (n - h + (h + 1) // 2, n - h + h // 2 + 1)}.items():
        assert v[max(1, a - d) - 1] <= r[name] <= v[min(n, b + d) - 1], name
    assert r["q1"] <= r["median"] <= r["q3"] and r["n"] == n
    assert r["low_fence"] == r["q1"] - 1.5 * (r["q3"] - r["q1"])
