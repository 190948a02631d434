"""Data-quality audits: rows and lines that cannot give a clean observation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.functions.numbers import parse_value, value_defect
from panelstats.sources.lines import parse_csv_lines


def invalid_values(raw: DataFrame) -> DataFrame:
    """Raw rows whose value text is not a number, whatever their keys, with the
    ``reason``: 'null', 'empty', 'not_finite' or 'not_a_number'. The raw codes,
    year and value text are kept unchanged."""
    return (raw.withColumn("reason", value_defect("value"))
            .where(F.col("reason").isNotNull())
            .select("country_code", "indicator_code", "year", "value", "reason"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Raw lines that cannot give a clean observation, each with the first reason
    that applies: 'empty', 'header', 'short' (under six fields), 'extra_fields'
    (over six), 'missing_key' (null country code or year) or 'bad_value'."""
    parsed = parse_csv_lines(lines, keep_all=True)
    reason = (F.when(F.col("line_kind") == "empty", F.lit("empty"))
              .when(F.col("line_kind") == "header", F.lit("header"))
              .when(F.col("n_fields") < 6, F.lit("short"))
              .when(F.col("n_fields") > 6, F.lit("extra_fields"))
              .when(F.col("country_code").isNull() | F.col("year").isNull(), F.lit("missing_key"))
              .when(parse_value("value", "null").isNull(), F.lit("bad_value")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("line_no", "reason", "line"))
