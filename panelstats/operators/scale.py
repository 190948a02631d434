"""Min-max scaling of each series to the unit interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.operators.summary import series_extremes
from panelstats.session import join_small, materialize


def min_max_scale(obs: DataFrame, extremes: DataFrame | None = None) -> DataFrame:
    """Rescale each indicator's values to ``(v - min) / (max - min)``.

    ``extremes`` (``indicator, min_value, max_value``) defaults to the extremes of
    ``obs`` itself. A constant series (max = min) gets null values. Scaling is a
    positive affine map, so order within a series, trimming survivors and
    correlations are unchanged up to rounding.
    """
    if extremes is None:
        extremes = series_extremes(obs)
    ext = materialize(extremes.select("indicator", "min_value", "max_value"))
    span = F.col("max_value") - F.col("min_value")
    scaled = F.when(span > 0, (F.col("value") - F.col("min_value")) / span)
    return join_small(obs, ext, "indicator", "left").select(
        *[scaled.alias("value") if c == "value" else F.col(c) for c in obs.columns])


def trim_then_scale(trimmed: DataFrame) -> DataFrame:
    """Scale already-trimmed rows by their own (trimmed) minimum and maximum."""
    return min_max_scale(trimmed)
