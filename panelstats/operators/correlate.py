"""Aligning series on (entity, period) and correlating them.

Pairs are the inner join of two series on ``(entity, period)`` with bag
semantics: a key twice on one side and three times on the other gives six pairs.
:func:`align_with_target` materialises those pairs. The coefficients never need
them: for one key with feature rows x_i and target rows y_j,

    sum_ij (x_i - a)(y_j - b) = (sum_i (x_i - a)) * (sum_j (y_j - b))
    sum_ij (x_i - a)^2       = (count of y_j) * sum_i (x_i - a)^2

so every pair sum is a sum over keys of products of per-key aggregates. Each
series is first reduced to one row per key (partial aggregation collapses repeated
keys before the shuffle), then the reduced series are joined one-to-one. A key
repeated in a third of all rows costs nothing extra and no pair is ever built.

Values are centred on the series means before the per-key sums; this is exactly
the centred coefficient's own centring and keeps textbook Pearson numerically
stable for large magnitudes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.operators.summary import exact_mean
from panelstats.session import join_small, materialize

KEY = ["entity", "period"]


def pair_series(a: DataFrame, b: DataFrame) -> DataFrame:
    """Inner equi-join of two series on (entity, period): ``entity, period, x, y``
    with x from ``a`` and y from ``b``; duplicates multiply."""
    return (a.select(*KEY, F.col("value").alias("x"))
            .join(b.select(*KEY, F.col("value").alias("y")), KEY))


def pair_indicators(obs: DataFrame, feature: str, target: str) -> DataFrame:
    """Pairs of two indicators of one observation table: ``entity, period, x, y``
    with x the feature's and y the target's values."""
    return pair_series(obs.where(F.col("indicator") == F.lit(feature)),
                       obs.where(F.col("indicator") == F.lit(target)))


def align_with_target(trimmed: DataFrame, target: str,
                      features: Sequence[str] | None = None) -> DataFrame:
    """Every (feature row, target row) pair sharing entity and period:
    ``indicator, entity, period, x, y`` with the feature's code and values.

    One join for all features. The output is as large as the pairs themselves;
    a heavily repeated key is split across tasks by adaptive skew-join handling.
    """
    feats = trimmed.where(F.col("indicator") != F.lit(target))
    if features is not None:
        feats = feats.where(F.col("indicator").isin(list(features)))
    tgt = trimmed.where(F.col("indicator") == F.lit(target))
    return (feats.select("indicator", *KEY, F.col("value").alias("x"))
            .join(tgt.select(*KEY, F.col("value").alias("y")), KEY)
            .select("indicator", *KEY, "x", "y"))


def key_moments(obs: DataFrame, centres: DataFrame | None = None) -> DataFrame:
    """One row per ``(indicator, entity, period)``: ``c`` rows, ``s`` = sum of
    (value - centre), ``q`` = sum of squares of the same, ``lo``/``hi`` extremes.

    ``centres`` (``indicator, centre``, one row per indicator, already a small
    written table) defaults to each indicator's mean over ``obs``, which is then
    written below the checkpoint folder before being broadcast.
    """
    if centres is None:
        centres = materialize(obs.groupBy("indicator").agg(exact_mean().alias("centre")))
    centres = centres.select("indicator", "centre")
    d = F.col("value") - F.col("centre")
    return (join_small(obs, centres, "indicator")
            .groupBy("indicator", *KEY)
            .agg(F.count(F.lit(1)).alias("c"), F.sum(d).alias("s"),
                 F.sum(d * d).alias("q"), F.min("value").alias("lo"),
                 F.max("value").alias("hi")))


def _pair_sums(joined: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Pair sums from one-to-one joined key moments (columns suffixed _a, _b)."""
    ca, cb = F.col("c_a"), F.col("c_b")
    return joined.groupBy(*group_cols).agg(
        F.sum(ca * cb).alias("n_pairs"),
        F.sum(F.col("s_a") * F.col("s_b")).alias("suv"),
        F.sum(F.col("q_a") * cb).alias("suu"),
        F.sum(F.col("q_b") * ca).alias("svv"),
        F.sum(F.col("s_a") * cb).alias("su"),
        F.sum(F.col("s_b") * ca).alias("sv"),
        F.min("lo_a").alias("lo_x"), F.max("hi_a").alias("hi_x"),
        F.min("lo_b").alias("lo_y"), F.max("hi_b").alias("hi_y"),
    )


def centred_corr_expr() -> Column:
    """sum((x-mx)(y-my)) / (sqrt(sum((x-mx)^2)) * sqrt(sum((y-my)^2))) over the pairs,
    mx and my being the centres (the whole-series means); null on a zero
    denominator."""
    return F.try_divide(F.col("suv"), F.sqrt("suu") * F.sqrt("svv"))


def pearson_expr() -> Column:
    """Textbook Pearson over the pairs from centred sums (shift-invariant);
    null without pairs or when either side is constant over the pairs."""
    n = F.col("n_pairs").cast("double")
    cov = n * F.col("suv") - F.col("su") * F.col("sv")
    vx = F.greatest(n * F.col("suu") - F.col("su") * F.col("su"), F.lit(0.0))
    vy = F.greatest(n * F.col("svv") - F.col("sv") * F.col("sv"), F.lit(0.0))
    r = F.try_divide(cov, F.sqrt(vx) * F.sqrt(vy))
    varies = (F.col("lo_x") < F.col("hi_x")) & (F.col("lo_y") < F.col("hi_y"))
    return F.when((F.col("n_pairs") > 0) & varies,
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def _suffixed(df: DataFrame, suffix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in KEY else f"{c}_{suffix}")
                       for c in df.columns])


def correlate_with_target(trimmed: DataFrame, target: str,
                          features: Sequence[str] | None = None,
                          centres: DataFrame | None = None) -> DataFrame:
    """Per indicator other than the target: ``n_pairs``, the centred coefficient
    ``corr`` (centres = whole trimmed series means) and textbook ``pearson`` over
    the same pairs. Indicators with no pairs get ``n_pairs`` 0 and null
    coefficients. ``centres`` (one row per indicator with observations) defaults
    to the trimmed series means."""
    if centres is None:
        centres = materialize(trimmed.groupBy("indicator").agg(exact_mean().alias("centre")))
    km = key_moments(trimmed, centres)
    feats = km.where(F.col("indicator") != F.lit(target))
    present = centres.select("indicator").where(F.col("indicator") != F.lit(target))
    if features is not None:
        feats = feats.where(F.col("indicator").isin(list(features)))
        present = present.where(F.col("indicator").isin(list(features)))
    tgt = km.where(F.col("indicator") == F.lit(target)).drop("indicator")
    joined = _suffixed(feats, "a").join(_suffixed(tgt, "b"), KEY)
    sums = _pair_sums(joined, ["indicator_a"]).withColumnRenamed("indicator_a", "indicator")
    return (present.join(sums, "indicator", "left")
            .select("indicator",
                    F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
                    centred_corr_expr().alias("corr"),
                    pearson_expr().alias("pearson")))


def correlation_matrix(trimmed: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Textbook Pearson for every unordered pair of the given indicators that have
    observations, ``indicator_a < indicator_b``: ``n_pairs`` and ``corr``.

    Without any join: the rows are grouped once by (entity, period) into one wide
    row holding, per indicator, the count, centred sum, centred sum of squares and
    extremes at that key; one aggregation then sums every pair's products as
    columns, and the pairs are unfolded into rows at the end.
    """
    codes = sorted(set(indicators))
    rows = trimmed.where(F.col("indicator").isin(codes))
    centres = materialize(rows.groupBy("indicator").agg(exact_mean().alias("centre")))
    per_key = []
    for i, code in enumerate(codes):
        hit = "indicator = '" + code.replace("'", "''") + "'"
        per_key += [F.expr(f"count(CASE WHEN {hit} THEN 1 END) AS c{i}"),
                    F.expr(f"sum(CASE WHEN {hit} THEN value - centre END) AS s{i}"),
                    F.expr(f"sum(CASE WHEN {hit} THEN (value - centre) * (value - centre) END)"
                           f" AS q{i}"),
                    F.expr(f"min(CASE WHEN {hit} THEN value END) AS lo{i}"),
                    F.expr(f"max(CASE WHEN {hit} THEN value END) AS hi{i}")]
    wide = join_small(rows, centres, "indicator").groupBy(*KEY).agg(*per_key)
    sums = [F.expr(f"sum(c{i}) AS present{i}") for i in range(len(codes))]
    fields = ["n_pairs", "suv", "suu", "svv", "su", "sv", "lo_x", "hi_x", "lo_y", "hi_y"]
    pairs = []
    for i in range(len(codes)):
        for j in range(i + 1, len(codes)):
            both = f"c{i} > 0 AND c{j} > 0"
            p = f"p{i}_{j}_"
            sums += [F.expr(e) for e in (
                f"sum(c{i} * c{j}) AS {p}n_pairs",
                f"sum(s{i} * s{j}) AS {p}suv",
                f"sum(q{i} * c{j}) AS {p}suu",
                f"sum(q{j} * c{i}) AS {p}svv",
                f"sum(s{i} * c{j}) AS {p}su",
                f"sum(s{j} * c{i}) AS {p}sv",
                f"min(CASE WHEN {both} THEN lo{i} END) AS {p}lo_x",
                f"max(CASE WHEN {both} THEN hi{i} END) AS {p}hi_x",
                f"min(CASE WHEN {both} THEN lo{j} END) AS {p}lo_y",
                f"max(CASE WHEN {both} THEN hi{j} END) AS {p}hi_y")]
            a, b = (c.replace("'", "''") for c in (codes[i], codes[j]))
            pairs.append(
                f"named_struct('indicator_a', '{a}', 'indicator_b', '{b}', "
                f"'_present', present{i} > 0 AND present{j} > 0, "
                + ", ".join(f"'{f}', {p}{f}" for f in fields) + ")")
    if not pairs:
        return trimmed.sparkSession.createDataFrame(
            [], "indicator_a string, indicator_b string, n_pairs bigint, corr double")
    totals = wide.agg(*sums)
    return (totals.select(F.expr("inline(array(" + ", ".join(pairs) + "))"))
            .where(F.col("_present"))
            .select("indicator_a", "indicator_b",
                    F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
                    pearson_expr().alias("corr")))


def series_centered_corr(trimmed: DataFrame, target: str,
                         features: Sequence[str] | None = None,
                         centres: DataFrame | None = None) -> DataFrame:
    """Per feature: ``n_pairs`` and the centred coefficient ``corr`` only."""
    return correlate_with_target(trimmed, target, features, centres).select(
        "indicator", "n_pairs", "corr")


def pearson_corr(trimmed: DataFrame, target: str,
                 features: Sequence[str] | None = None) -> DataFrame:
    """Per feature: ``n_pairs`` and textbook Pearson over the pairs as ``corr``."""
    return correlate_with_target(trimmed, target, features).select(
        "indicator", "n_pairs", F.col("pearson").alias("corr"))
