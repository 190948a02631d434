"""Typed observations from raw six-field indicator records.

The raw record has the six fields of the published indicator file, all text:
country name, country code, indicator name, indicator code, year and value. An
*observation* is ``(entity, period, indicator, value)``: entity, period and
indicator are the code, year and indicator code exactly as given (no trimming or
case folding), and value follows the number rule of
:mod:`panelstats.functions.numbers`. Records with a null or empty country code or
year are not observations. The table has no key: repeated records stay repeated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelstats.functions.numbers import parse_value

RAW_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

OBS_COLUMNS = ["entity", "period", "indicator", "value"]


def select_indicator(raw: DataFrame, code: str, column: str = "indicator_code") -> DataFrame:
    """Records of one indicator code, matched exactly (case and spaces matter)."""
    return raw.where(F.col(column) == F.lit(code))


def select_indicators(raw: DataFrame, codes: Iterable[str],
                      column: str = "indicator_code") -> DataFrame:
    """Records whose indicator code is one of ``codes``, matched exactly."""
    return raw.where(F.col(column).isin(list(codes)))


def drop_missing_keys(df: DataFrame, entity: str = "country_code",
                      period: str = "year") -> DataFrame:
    """Drop records whose entity or period is null or empty (spaces count as text)."""
    return df.where((F.length(F.col(entity)) > 0) & (F.length(F.col(period)) > 0))


def coerce_values(df: DataFrame, text_col: str = "value_raw", out_col: str = "value",
                  on_bad: str = "zero") -> DataFrame:
    """Replace a value text column by its double under the number rule."""
    mode = "null" if on_bad == "drop" else on_bad
    out = df.withColumn(out_col, parse_value(text_col, mode))
    if text_col != out_col:
        out = out.drop(text_col)
    return out.where(F.col(out_col).isNotNull()) if on_bad == "drop" else out


def load_observations(raw: DataFrame, codes: Iterable[str] | None = None,
                      on_bad: str = "zero") -> DataFrame:
    """Typed observations ``entity, period, indicator, value`` from raw records.

    ``codes`` restricts the indicators (exact match; the filter reaches the
    Parquet scan). ``on_bad="zero"`` counts unparseable values as 0.0;
    ``on_bad="drop"`` drops those records instead.
    """
    if codes is not None:
        raw = select_indicators(raw, codes)
    obs = drop_missing_keys(raw).select(
        F.col("country_code").alias("entity"),
        F.col("year").alias("period"),
        F.col("indicator_code").alias("indicator"),
        parse_value("value", "null" if on_bad == "drop" else on_bad).alias("value"),
    )
    return obs.where(F.col("value").isNotNull()) if on_bad == "drop" else obs


def latest_observations(records: DataFrame, on_bad: str = "zero") -> DataFrame:
    """One observation per (entity, period, indicator): that of the last line that has the key.

    Later lines revise earlier ones, even where the later value is missing or unusable:
    it then counts as 0.0, or with ``on_bad="drop"`` the key has no observation.
    ``records`` are parsed lines with their ``line_no``.
    """
    value = parse_value("value", "null" if on_bad == "drop" else on_bad)
    latest = (drop_missing_keys(records)
              .groupBy(F.col("country_code").alias("entity"), F.col("year").alias("period"),
                       F.col("indicator_code").alias("indicator"))
              .agg(F.max(F.struct("line_no", value.alias("value"))).alias("last"))
              .select("entity", "period", "indicator", "last.value", "last.line_no"))
    return latest.where(F.col("value").isNotNull()) if on_bad == "drop" else latest
