"""The indicator catalogue: labels for observations and code reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.session import join_small


def catalogue_labels(catalogue: DataFrame) -> DataFrame:
    """``indicator, label, topic, unit`` from a catalogue table."""
    return catalogue.select(F.col("indicator_code").alias("indicator"),
                            F.col("indicator_name").alias("label"), "topic", "unit")


def label_indicators(obs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Observations with the catalogue's label, topic and unit for their code
    (exact match); codes missing from the catalogue keep their rows with nulls.
    The catalogue has unique codes and one row per indicator, so it is broadcast
    after a size check and no observation is multiplied."""
    return join_small(obs, catalogue_labels(catalogue), "indicator", "left").select(
        *obs.columns, "label", "topic", "unit")


def unknown_indicators(raw: DataFrame, catalogue: DataFrame,
                       code_col: str = "indicator_code") -> DataFrame:
    """Codes present on one side only: ``side`` 'rows_only' with the number of raw
    rows carrying the code, or 'catalogue_only' with ``n_rows`` 0. Codes compare
    exactly; every raw row counts, whatever its keys."""
    counts = raw.groupBy(F.col(code_col).alias("indicator")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    codes = catalogue.select(F.col("indicator_code").alias("indicator")).distinct()
    rows_only = (join_small(counts, codes, "indicator", "left_anti")
                 .select("indicator", F.lit("rows_only").alias("side"), "n_rows"))
    cat_only = (codes.join(counts, "indicator", "left_anti")
                .select("indicator", F.lit("catalogue_only").alias("side"),
                        F.lit(0).cast("long").alias("n_rows")))
    return rows_only.unionByName(cat_only)
