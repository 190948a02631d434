"""Outlier trimming on box-plot fences.

Each series is trimmed once, on fences computed from all of its observations
before any removal: an observation stays when ``low_fence <= value <=
high_fence``, a value on a fence stays, and a series with null fences (fewer than
three values) keeps every row. Entities and periods play no part. Repeated rows
keep their multiplicity. With the halves-based quartiles nothing is removed from
a series of at most six rows.

The fences are one row per indicator, so they are broadcast to the rows after a
size check; the hot indicator never meets a shuffle here.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.operators.quantiles import SKETCH_ACCURACY, box_plot
from panelstats.operators.ranks import number_splitters_below
from panelstats.session import join_small, materialize

# Repeated trimming counts a series in ranges of about so many rows, up to a number of ranges.
ROWS_PER_RANGE = 10_000
MOST_RANGES = 2_000


def _keep():
    return (F.col("low_fence").isNull() | F.col("high_fence").isNull()
            | F.col("value").between(F.col("low_fence"), F.col("high_fence")))


def attach_fences(obs: DataFrame, fences: DataFrame) -> DataFrame:
    """Observations with their series' ``low_fence`` and ``high_fence``."""
    return join_small(obs, fences.select("indicator", "low_fence", "high_fence"),
                      "indicator", "left")


def trim_outliers(obs: DataFrame, fences: DataFrame | None = None,
                  multiplier: float = 1.5) -> DataFrame:
    """Observations within their series' own fences (see the module docstring).

    ``fences`` defaults to :func:`box_plot` of ``obs``.
    """
    if fences is None:
        fences = box_plot(obs, multiplier)
    return attach_fences(obs, fences).where(_keep()).select(*obs.columns)


def outlier_rows(obs: DataFrame, fences: DataFrame | None = None,
                 multiplier: float = 1.5) -> DataFrame:
    """The observations trimming removes, with the fences that removed them and
    ``side`` 'low' or 'high'. Series with null fences contribute nothing."""
    if fences is None:
        fences = box_plot(obs, multiplier)
    side = (F.when(F.col("value") < F.col("low_fence"), F.lit("low"))
            .when(F.col("value") > F.col("high_fence"), F.lit("high")))
    return (attach_fences(obs, fences).withColumn("side", side)
            .where(F.col("side").isNotNull())
            .select(*obs.columns, "low_fence", "high_fence", "side"))


def trim_summary(obs: DataFrame, fences: DataFrame | None = None,
                 multiplier: float = 1.5) -> DataFrame:
    """Per indicator: ``n_before``, ``n_after`` kept, ``n_low`` and ``n_high``
    removed below and above the fences. One aggregation pass."""
    if fences is None:
        fences = box_plot(obs, multiplier)
    v = F.col("value")
    low = F.coalesce(v < F.col("low_fence"), F.lit(False))
    high = F.coalesce(v > F.col("high_fence"), F.lit(False))
    return attach_fences(obs, fences).groupBy("indicator").agg(
        F.count(F.lit(1)).alias("n_before"),
        F.sum(F.when(~low & ~high, 1).otherwise(0)).cast("long").alias("n_after"),
        F.sum(F.when(low, 1).otherwise(0)).cast("long").alias("n_low"),
        F.sum(F.when(high, 1).otherwise(0)).cast("long").alias("n_high"),
    )


def _trim_ranges(parts: pd.DataFrame, multiplier: float, max_passes: int | None) -> pd.DataFrame:
    """Repeated trimming of one series, given as ranges ``lo .. hi`` that hold ``m`` rows each.

    A range of one value is exact. Inside a wider one, values count as evenly spread; the
    numbers of all such ranges that mattered are returned as ``opened``. If there are none,
    the smallest and largest value left and the number of passes are exact.
    """
    parts = parts.sort_values("lo")
    lo, hi, m = (parts[c].to_numpy() for c in ("lo", "hi", "m"))
    end = np.cumsum(m)
    start = end - m
    opened: set[int] = set()

    def value_at(pos: int) -> float:
        i = int(np.searchsorted(end, pos, side="right"))
        if lo[i] == hi[i]:
            return float(lo[i])
        opened.add(i)
        share = (pos - start[i] + 0.5) / m[i]
        return float(lo[i] * (1 - share) + hi[i] * share)

    def rows_up_to(fence: float, side: str) -> int:
        i = int(np.searchsorted(hi, fence, side=side))
        if i == len(hi):
            return int(end[-1])
        if lo[i] > fence or (lo[i] == fence and side == "left"):
            return int(start[i])
        opened.add(i)
        return int(start[i] + m[i] * ((fence / 2 - lo[i] / 2) / (hi[i] / 2 - lo[i] / 2)))

    first, stop, passes = 0, int(end[-1]), 0
    while stop - first >= 3 and (max_passes is None or passes < max_passes):
        n = stop - first
        half = (n - 1) // 2
        q1, q3 = ((value_at(at + (half + 1) // 2 - 1) + value_at(at + half // 2)) / 2 for at in (first, stop - half))
        low, high = q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
        kept = max(first, rows_up_to(low, "left")), min(stop, rows_up_to(high, "right"))
        if kept == (first, stop):
            break
        (first, stop), passes = kept, passes + 1
    smallest, largest = np.inf, -np.inf
    if first < stop:
        smallest = lo[np.searchsorted(end, first, side="right")]
        largest = hi[np.searchsorted(end, stop - 1, side="right")]
    return pd.DataFrame({"indicator": parts["indicator"].iloc[:1].to_numpy(), "first": [smallest], "last": [largest],
                         "passes": [passes], "opened": [[int(parts["_bucket"].iloc[i]) for i in sorted(opened)]]})


def iterative_trim(obs: DataFrame, multiplier: float = 1.5,
                   rows_per_bucket: int = ROWS_PER_RANGE,
                   max_passes: int | None = None) -> DataFrame:
    """Trim repeatedly, recomputing each series' fences on its remaining rows,
    until a pass removes nothing. Adds ``passes``: the number of passes that
    removed something from that indicator (the same on all its rows).

    Fences cut on values, so the rows left after any pass are a contiguous range
    of the series in sorted order, and a pass needs only four values and the
    number of rows outside two fences. Each series is therefore counted in ranges of
    about ``rows_per_bucket`` rows, without sorting it. All passes are gone through on
    these counts; the ranges in which a quartile or a fence fell are then counted value
    by value, and the passes are gone through again, until every value and number they
    used is exact. So the observations are read a few times, however many passes there
    are. The first pass equals :func:`trim_outliers`.
    """
    g = ["indicator"]
    vals = obs.select("indicator", "value").where("indicator IS NOT NULL AND value IS NOT NULL")
    longest = vals.groupBy(*g).count().agg(F.max("count")).first()[0] or 0
    n_ranges = max(2, min(MOST_RANGES, math.ceil(longest / rows_per_bucket)))
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = materialize(vals.groupBy(*g).agg(F.percentile_approx("value", shares, SKETCH_ACCURACY).alias("_cuts")), "range_cuts")
    ranged = materialize(number_splitters_below(join_small(vals, cuts, g), "_cuts", F.col("value"), n_ranges).drop("_cuts"),
                         "ranged_values")
    parts = materialize(ranged.groupBy(*g, "_bucket").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("*").alias("m")), "value_ranges")

    def trim_series(series: pd.DataFrame) -> pd.DataFrame:
        return _trim_ranges(series, float(multiplier), max_passes)

    keep = None
    while True:
        tried = materialize(parts.groupBy(*g).applyInPandas(
            trim_series, "indicator string, first double, last double, passes int, opened array<bigint>"), "trimmed_ranges")
        exact = tried.where(F.size("opened") == 0).drop("opened")
        keep = exact if keep is None else keep.unionByName(exact)
        opened = tried.select(*g, F.explode("opened").alias("_bucket"))
        if opened.isEmpty():
            break
        values = join_small(ranged, opened, [*g, "_bucket"]).groupBy(*g, F.col("value").alias("lo")).agg(F.count("*").alias("m"))
        closed = parts.join(opened, [*g, "_bucket"], "left_anti").join(opened.select(*g).distinct(), g, "left_semi")
        parts = materialize(closed.unionByName(values.select(
            *g, F.lit(None).cast("long").alias("_bucket"), "lo", F.col("lo").alias("hi"), "m")), "value_ranges")
    return (join_small(obs, materialize(keep, "kept_ranges"), g)
            .where(F.col("value").between(F.col("first"), F.col("last")))
            .select("entity", "period", "indicator", "value", "passes"))
