"""Box-plot statistics with halves-based quartiles.

For a series sorted ascending as v1..vn, let h = (n-1) div 2 and
med(o, m) = (v[o + (m+1) div 2] + v[o + m div 2 + 1]) / 2, the median of the m
values after offset o. Then median = med(0, n), q1 = med(0, h) and
q3 = med(n-h, h): the medians of the lowest and highest h values, leaving out the
middle value, or both middle values when n is even. This is not ``percentile``:
for 1,2,3,4,5,6,7,13 it gives q1 = 2 and q3 = 7 where linear interpolation gives
2.75 and 6.25. With n < 3 the quartiles and fences are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.operators.ranks import ROWS_PER_BUCKET, rank_ranges
from panelstats.session import join_small, materialize

BOX_COLUMNS = ["n", "q1", "median", "q3", "iqr", "low_fence", "high_fence"]
QUARTILES = (0.25, 0.5, 0.75)
# How far a quartile's bracket reaches to either side, as a share of the series. A series
# starts with the narrowest one that is sure to hold the ranks it needs; after the widest
# comes the whole series.
REACHES = (0.0005, 0.005, 0.05)
SKETCH_ACCURACY = 10_000


def quartile_ranks(sizes: DataFrame, group_cols: Sequence[str],
                   offset: str | None = None) -> DataFrame:
    """Six rows per group: the ranks (``pos``) that q1, median and q3 average.

    ``sizes`` has the group columns and ``n``; with ``offset`` (a column name) the
    ranks are shifted by that many positions, for a sub-range of a sorted series.
    For m values after offset o the median averages ranks o + (m+1) div 2 and
    o + m div 2 + 1; h = (n-1) div 2, q1 uses (0, h) and q3 uses (n-h, h).
    """
    shift = offset or "0"
    picks = F.expr(f"""inline(array(
        named_struct('stat', 'median_a', 'pos', (n + 1) div 2),
        named_struct('stat', 'median_b', 'pos', n div 2 + 1),
        named_struct('stat', 'q1_a', 'pos', ((n - 1) div 2 + 1) div 2),
        named_struct('stat', 'q1_b', 'pos', ((n - 1) div 2) div 2 + 1),
        named_struct('stat', 'q3_a', 'pos', n - (n - 1) div 2 + ((n - 1) div 2 + 1) div 2),
        named_struct('stat', 'q3_b', 'pos', n - (n - 1) div 2 + ((n - 1) div 2) div 2 + 1)))""")
    return (sizes.select(*group_cols, "n", F.expr(f"{shift} AS _shift"), picks)
            .where("pos >= 1 AND pos <= n AND (stat LIKE 'median%' OR n >= 3)")
            .select(*group_cols, "stat", F.expr("CAST(pos + _shift AS BIGINT) AS pos")))


def quartiles_from_picks(picked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """q1, median and q3 per group from the values at the six ranks of
    :func:`quartile_ranks` (columns ``stat`` and ``value``)."""

    def mid(name):
        return F.expr(f"(max(CASE WHEN stat = '{name}_a' THEN value END)"
                      f" + max(CASE WHEN stat = '{name}_b' THEN value END)) / 2 AS {name}")

    return picked.groupBy(*group_cols).agg(mid("median"), mid("q1"), mid("q3"))


def with_fences(stats: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Add ``iqr`` and the fences ``q1 - k*iqr`` and ``q3 + k*iqr`` to q1/q3 columns."""
    k = repr(float(multiplier))
    return stats.select("*", F.expr("q3 - q1 AS iqr"),
                        F.expr(f"q1 - CAST({k} AS DOUBLE) * (q3 - q1) AS low_fence"),
                        F.expr(f"q3 + CAST({k} AS DOUBLE) * (q3 - q1) AS high_fence"))


def bracket_quartiles(vals: DataFrame, group_cols: Sequence[str],
                      accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per group its size ``n`` and approximate values around each quartile: ``cuts``
    holds a lower and an upper value for every quartile, for every reach in turn, and
    ``level`` is the first reach to try. One partial aggregation of bounded memory."""
    shares = [q + side * reach for reach in REACHES for q in QUARTILES for side in (-1, 1)]
    # Quartiles average ranks up to two places from their share of n, and the sketch errs too.
    first = F.lit(len(REACHES))
    for level in reversed(range(len(REACHES))):
        enough = REACHES[level] * F.col("n") >= 3 + F.col("n") / SKETCH_ACCURACY
        first = F.when(enough, level).otherwise(first)
    return (vals.groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", shares, accuracy).alias("cuts"))
            .withColumn("level", first))


def fold_outside_brackets(vals: DataFrame, brackets: DataFrame,
                          group_cols: Sequence[str]) -> DataFrame:
    """Values inside a bracket stay; those between brackets become the upper end of the
    bracket below them (minus infinity below the first) and are marked as ``folded``.

    ``(value, folded)`` sorts like the values themselves, so ranks stay right, but a
    series has hardly any distinct keys left outside its brackets.
    """
    v, inf = F.col("value"), float("inf")
    inside, below = F.lit(False), [F.lit(-inf), F.lit(-inf)]
    for i in range(len(QUARTILES)):
        at = F.col("level") * 2 * len(QUARTILES) + 2 * i
        low = F.coalesce(F.get("cuts", at), F.lit(-inf))
        high = F.coalesce(F.get("cuts", at + 1), F.lit(inf))
        inside = inside | v.between(low, high)
        below.append(F.when(high < v, high))
    return join_small(vals, brackets.select(*group_cols, "cuts", "level"), list(group_cols)).select(
        *group_cols, F.when(inside, v).otherwise(F.greatest(*below)).alias("value"),
        (~inside).alias("folded"))


def box_plot(obs: DataFrame, multiplier: float = 1.5,
             group_cols: Sequence[str] = ("indicator",), value_col: str = "value",
             rows_per_bucket: int = ROWS_PER_BUCKET, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact box-plot statistics per group: ``n, q1, median, q3, iqr, low_fence,
    high_fence``; one row per group with non-null values.

    A first pass brackets each quartile between approximate values. The second counts
    the distinct values inside the brackets and everything between them as one, so only
    a small part of a long series crosses the shuffle, and ranks those counts exactly
    (see :mod:`panelstats.operators.ranks`). A series whose quartile turns out to lie
    outside its bracket is counted again with a wider one. ``accuracy`` is that of the
    first pass and doesn't change the result.

    The result is one row per group and is written below the checkpoint folder, since
    trimming joins it back to every row. ``obs`` is read at least twice.
    """
    g = list(group_cols)
    vals = obs.select(*g, F.col(value_col).alias("value")).where(F.col("value").isNotNull())
    sizes = materialize(bracket_quartiles(vals, g, accuracy), "quartile_brackets")
    found, brackets = None, sizes
    while True:
        ranked = rank_ranges(fold_outside_brackets(vals, brackets, g), g, ["value", "folded"],
                             rows_per_bucket)
        picked = materialize(ranked.values_at(quartile_ranks(brackets, g)), "quartile_values")
        missed = picked.where("folded").select(*g).distinct()
        exact = picked.join(missed, g, "left_anti")
        found = exact if found is None else found.unionByName(exact)
        if missed.isEmpty():
            break
        brackets = materialize(brackets.join(missed, g, "left_semi")
                               .withColumn("level", F.col("level") + 1), "quartile_brackets")
    mids = quartiles_from_picks(found, g)
    stats = sizes.join(mids, g, "left").select(*g, F.col("n").cast("long"), "q1", "median", "q3")
    return materialize(with_fences(stats, multiplier).select(*g, *BOX_COLUMNS))


def series_median(obs: DataFrame, group_cols: Sequence[str] = ("indicator",),
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Exact median of each series (the mean of the two middle values for an even
    count)."""
    return box_plot(obs, group_cols=group_cols, rows_per_bucket=rows_per_bucket).select(
        *group_cols, "median")


def series_quartiles(obs: DataFrame, group_cols: Sequence[str] = ("indicator",),
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Halves-based q1 and q3 of each series (null below three values)."""
    return box_plot(obs, group_cols=group_cols, rows_per_bucket=rows_per_bucket).select(
        *group_cols, "q1", "q3")


def approx_box_plot(obs: DataFrame, multiplier: float = 1.5,
                    group_cols: Sequence[str] = ("indicator",), value_col: str = "value",
                    accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics from one aggregation pass with bounded rank error.

    q1, median and q3 are ``percentile_approx`` at 0.25, 0.5 and 0.75. The rank
    ceil(p*n) that it targets lies within one or two ranks of the two ranks the
    exact statistic averages, and the sketch adds at most n / ``accuracy`` ranks
    of error, so each statistic lies within ceil(0.001*n) ranks of the exact
    definition for every n. The three come from one sketch, so
    q1 <= median <= q3; ``n`` is exact and the fences follow from the reported
    quartiles. The sketch is a partial aggregate merged across tasks, so a group
    of any size costs bounded memory.
    """
    g = list(group_cols)
    vals = obs.select(*g, F.col(value_col).alias("value")).where(F.col("value").isNotNull())
    qs = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    enough = F.col("n") >= 3
    stats = qs.select(
        *g,
        "n",
        F.when(enough, F.get("_q", 0)).alias("q1"),
        F.get("_q", 1).alias("median"),
        F.when(enough, F.get("_q", 2)).alias("q3"),
    )
    return with_fences(stats, multiplier).select(*g, *BOX_COLUMNS)
