"""Least-squares fits over aligned series.

Training rows are every combination of one row of each series sharing entity and
period, so duplicates multiply. As in :mod:`panelstats.operators.correlate`, no
combination is built: each series is reduced to per-key count, centred sum and
centred sum of squares, one row per key is assembled, and every moment of the
training rows is a sum over keys of products of those per-key values. One
aggregation yields the moment matrix; only that small matrix reaches the driver,
where the normal equations are solved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.operators.correlate import KEY, _suffixed, key_moments
from panelstats.session import join_small, materialize

REGRESSION_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("r2", T.DoubleType()),
])


def _moment_row(obs: DataFrame, codes: Sequence[str]):
    centres = materialize(obs.where(F.col("indicator").isin(list(codes)))
                          .groupBy("indicator").agg(F.avg("value").alias("centre")))
    centre_of = {r["indicator"]: r["centre"] for r in centres.collect()}
    rows = join_small(obs.where(F.col("indicator").isin(list(codes))), centres, "indicator")
    per_key = []
    for i, code in enumerate(codes):
        hit = "indicator = '" + code.replace("'", "''") + "'"
        per_key += [F.expr(f"count(CASE WHEN {hit} THEN 1 END) AS c{i}"),
                    F.expr(f"sum(CASE WHEN {hit} THEN value - centre END) AS s{i}"),
                    F.expr(f"sum(CASE WHEN {hit} THEN (value - centre) * (value - centre) END)"
                           f" AS q{i}"),
                    F.expr(f"min(CASE WHEN {hit} THEN value END) AS lo{i}"),
                    F.expr(f"max(CASE WHEN {hit} THEN value END) AS hi{i}")]
    k = len(codes)
    # At a key, w is the number of training rows (one row of every series, so the
    # product of the counts) and m{i} is series i's mean centred deviation.
    everywhere = " AND ".join(f"c{i} > 0" for i in range(k))
    weight = " * ".join(f"CAST(c{i} AS DOUBLE)" for i in range(k))
    wide = (rows.groupBy(*KEY).agg(*per_key).where(everywhere)
            .select("*", F.expr(f"{weight} AS w"),
                    *[F.expr(f"s{i} / c{i} AS m{i}") for i in range(k)]))
    sums = [F.expr("sum(w) AS n")]
    sums += [F.expr(f"sum(w * m{i}) AS l{i}") for i in range(k)]
    # A series that is constant over the training rows has no spread, whatever rounding leaves of it.
    sums += [F.expr(f"min(lo{i}) < max(hi{i}) AS varies{i}") for i in range(k)]
    for i in range(k):
        for j in range(i, k):
            term = f"w * q{i} / c{i}" if i == j else f"w * m{i} * m{j}"
            sums.append(F.expr(f"sum({term}) AS m{i}_{j}"))
    return wide.agg(*sums).first(), [centre_of.get(c) for c in codes]


def target_regression(trimmed: DataFrame, target: str, features: Sequence[str],
                      min_rows: int | None = None, max_condition: float = 1e12) -> DataFrame:
    """Ordinary least squares of the target on the features, with intercept.

    One row per term ('intercept', then each feature code) with its
    ``coefficient``; ``n_rows`` (training rows) and ``r2`` repeat on each row.
    Fewer than ``min_rows`` rows (default: terms + 1) or a rank-deficient design
    gives null coefficients and r2.
    """
    codes = [target, *features]
    k = len(codes)
    min_rows = k + 1 if min_rows is None else min_rows
    row, centres = _moment_row(trimmed, codes)
    n = float(row["n"] or 0.0)
    terms = ["intercept", *features]
    coef: list = [None] * k
    r2 = None
    if n >= min_rows:
        lin = np.array([row[f"l{i}"] for i in range(k)], dtype=float)
        m = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                m[i, j] = m[j, i] = row[f"m{i}_{j}"]
        cov = m - np.outer(lin, lin) / n          # centred on the training means
        cxx, cxy, syy = cov[1:, 1:], cov[1:, 0], cov[0, 0]
        scale = np.sqrt(np.maximum(np.diag(cxx), 0.0))
        if all(row[f"varies{i}"] for i in range(1, k)) and np.all(scale > 0):
            corr = cxx / np.outer(scale, scale)
            if np.linalg.cond(corr) < max_condition:
                beta = np.linalg.solve(corr, cxy / scale) / scale
                xbar = lin[1:] / n + np.array(centres[1:], dtype=float)
                ybar = lin[0] / n + centres[0]
                coef = [float(ybar - beta @ xbar), *[float(b) for b in beta]]
                if row["varies0"] and syy > 0:
                    r2 = float(min(1.0, max(0.0, (beta @ cxy) / syy)))
    rows = [(t, c, int(n), r2 if coef[0] is not None else None) for t, c in zip(terms, coef)]
    return trimmed.sparkSession.createDataFrame(rows, REGRESSION_SCHEMA)


def line_fit(obs: DataFrame, y_indicator: str, x_indicator: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` through all (x, y) pairs of
    two series aligned on (entity, period), duplicates multiplying.

    One row: ``n_pairs``, ``slope``, ``intercept`` and ``r2`` (squared Pearson).
    All three are null with fewer than two pairs or constant x; r2 is also null
    for constant y.
    """
    pair = obs.where(F.col("indicator").isin([y_indicator, x_indicator]))
    centres = materialize(pair.groupBy("indicator").agg(F.avg("value").alias("centre")))
    centre_of = {r["indicator"]: r["centre"] for r in centres.collect()}
    km = key_moments(pair, centres)
    xs = _suffixed(km.where(F.col("indicator") == F.lit(x_indicator)).drop("indicator"), "a")
    ys = _suffixed(km.where(F.col("indicator") == F.lit(y_indicator)).drop("indicator"), "b")
    ca, cb = F.col("c_a"), F.col("c_b")
    sums = xs.join(ys, KEY).agg(
        F.coalesce(F.sum(ca * cb), F.lit(0)).alias("n_pairs"),
        F.sum(F.col("s_a") * F.col("s_b")).alias("suv"),
        F.sum(F.col("q_a") * cb).alias("suu"),
        F.sum(F.col("q_b") * ca).alias("svv"),
        F.sum(F.col("s_a") * cb).alias("su"),
        F.sum(F.col("s_b") * ca).alias("sv"),
        F.min("lo_a").alias("lo_x"), F.max("hi_a").alias("hi_x"),
        F.min("lo_b").alias("lo_y"), F.max("hi_b").alias("hi_y"),
    )
    n = F.col("n_pairs").cast("double")
    sxx = n * F.col("suu") - F.col("su") * F.col("su")
    sxy = n * F.col("suv") - F.col("su") * F.col("sv")
    syy = n * F.col("svv") - F.col("sv") * F.col("sv")
    ok = (n >= 2) & (F.col("lo_x") < F.col("hi_x"))
    slope = F.when(ok, F.try_divide(sxy, sxx))
    mx = F.lit(centre_of.get(x_indicator)).cast("double")
    my = F.lit(centre_of.get(y_indicator)).cast("double")
    xbar = mx + F.col("su") / n
    ybar = my + F.col("sv") / n
    r = F.try_divide(sxy, F.sqrt(F.greatest(sxx, F.lit(0.0))) * F.sqrt(F.greatest(syy, F.lit(0.0))))
    r2 = F.when(ok & (F.col("lo_y") < F.col("hi_y")), F.least(F.lit(1.0), r * r))
    return sums.select(F.col("n_pairs").cast("long").alias("n_pairs"), slope.alias("slope"),
                       F.when(ok, ybar - slope * xbar).alias("intercept"), r2.alias("r2"))


ELASTICITY_SCHEMA = "feature string, elasticity double, n_rows bigint, n_entities bigint, n_years bigint, r2_within double"


def _years_together(rows: DataFrame) -> DataFrame:
    """``year, other, weight``: over all entities that have both years, the sum of one over their number of years.

    Entities with the same years are counted first, so only distinct sets of years are unfolded.
    """
    spans = rows.groupBy("entity").agg(F.sort_array(F.collect_list("year")).alias("years"))
    return (spans.groupBy("years").agg(F.count("*").alias("n"))
            .select("years", F.explode("years").alias("year"), (F.col("n") / F.size("years")).alias("weight"))
            .select("year", F.explode("years").alias("other"), "weight")
            .groupBy("year", "other").agg(F.sum("weight").alias("weight")))


def elasticities(panel: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """How the target responds to each feature within entities, both as logarithms.

    The model has an effect per entity and one per year, so neither lasting differences
    between entities nor shocks common to a year count. Entity effects go by centring each
    entity's rows. The year effects are solved together with the features, from sums over all
    rows: only tables of years by years and of features by features reach the driver.

    ``panel`` has at most one row per ``entity`` and ``year``; rows with a value that is null
    or not above zero are left out. One row per feature. ``elasticity`` and ``r2_within`` are
    null if the features can't be told apart or nothing is left to explain.
    """
    names = [target, *features]
    used = panel.where(" and ".join(f"`{c}` > 0" for c in names))
    own = Window.partitionBy("entity")
    logs = used.select("entity", "year", *[F.log(c).alias(f"v{i}") for i, c in enumerate(names)])
    cells = [f"v{i}" for i in range(len(names))]
    rows = materialize(logs.select("entity", "year", *[(F.col(c) - F.avg(c).over(own)).alias(c) for c in cells]),
                       "centred_panel")
    by_year = rows.groupBy("year").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in cells]).orderBy("year").collect()
    products = rows.agg(*[F.sum(F.col(a) * F.col(b)) for a in cells for b in cells]).first()
    n_entities = rows.select("entity").distinct().count()
    n_rows = sum(r["n"] for r in by_year)

    slopes, r2 = [None] * len(features), None
    if by_year:
        place = {r["year"]: i for i, r in enumerate(by_year)}
        overlap = np.diag([float(r["n"]) for r in by_year])
        for r in _years_together(rows).collect():
            overlap[place[r["year"]], place[r["other"]]] -= r["weight"]
        sums = np.array([[r[c] for c in cells] for r in by_year])
        before = np.array(products, float).reshape(len(cells), -1)
        moments = before - sums.T @ np.linalg.pinv(overlap, rcond=1e-11, hermitian=True) @ sums
        # What rounding leaves of a column that the effects explain entirely.
        spread = np.diag(moments)
        if np.all(spread > np.maximum(1e-12 * np.diag(before), 1e-22 * n_rows)):
            scale = np.sqrt(spread)
            corr = moments / np.outer(scale, scale)
            if np.linalg.cond(corr[1:, 1:]) < 1e10:
                beta = np.linalg.solve(corr[1:, 1:], corr[1:, 0])
                slopes = [float(b) for b in beta * scale[0] / scale[1:]]
                r2 = float(min(1.0, max(0.0, beta @ corr[1:, 0])))
    found = [(f, b, n_rows, n_entities, len(by_year), r2) for f, b in zip(features, slopes, strict=True)]
    return panel.sparkSession.createDataFrame(found, ELASTICITY_SCHEMA)
