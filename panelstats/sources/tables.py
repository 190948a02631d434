"""Plain table folders: one Parquet table per name inside a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelstats.sources.observations import RAW_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read raw six-field indicator records with the declared all-string schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder ``path`` and return the table read back.

    The folder must not exist yet: nothing already there is replaced.
    """
    if partition_by:
        # Brings the rows of a partition together, so files don't grow with the number of tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    out = df.sparkSession.read.format(fmt).schema(df.schema).load(path)
    # Partition columns come back last; restore the written column order.
    return out.select(*df.columns)
