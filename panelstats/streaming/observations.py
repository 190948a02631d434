"""Streaming ingest of observation files and the tables kept current from it.

* :func:`start_observation_ingest` appends typed observations to a Parquet table
  through the file sink, whose commit log makes every batch land exactly once,
  also after a restart from the checkpoint.
* :func:`start_series_moments` keeps per-indicator count, sum, mean, min and max
  in the streaming state store (bounded: one row per indicator).
* :func:`start_snapshot_refresh` follows the committed observation table and,
  after each batch, recomputes a batch result over every observation seen so far
  and puts it in place of the one before. Exact quartiles and the ranking built on
  them cannot be updated incrementally (fences move with every batch), so the
  report and the top-ten ranking are recomputed from the table rather than kept
  as state.
* :func:`start_scatter_export` joins target and feature observations as a
  stream-stream inner join. No watermark is set on purpose: a pair must appear
  whenever its second observation arrives, however late, so both sides stay in
  state (use the RocksDB state store provider for large inputs).

Every attempt at a batch writes its result to a folder of its own, and
:func:`latest_snapshot` reads the newest one that is complete. So a batch that failed
half-way and ran again leaves one complete result. A running query removes the results
that it has replaced, but for the last, which a reader may still be using.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelstats.functions.keys import compose_key
from panelstats.session import list_folder, remove_made, temporary_tables
from panelstats.sources.export import CSV_OPTIONS
from panelstats.sources.observations import RAW_SCHEMA, load_observations

OBS_TABLE_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("indicator", T.StringType()),
])


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_raw_stream(spark: SparkSession, source: str, base_path: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw six-field records from Parquet files arriving under ``source`` (a
    folder or a glob), read with the declared all-string schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_observation_ingest(raw_stream: DataFrame, table_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Append each batch's typed observations to the table at ``table_path``,
    partitioned by indicator. Rows have no event time, so none is late."""
    obs = load_observations(raw_stream)
    writer = (obs.writeStream.format("parquet").outputMode("append")
              .partitionBy("indicator").option("path", table_path))
    return _start(writer, checkpoint, trigger)


def read_observation_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of an ingested observation table, as a stream."""
    return spark.readStream.schema(OBS_TABLE_SCHEMA).parquet(table_path)


def read_observations(spark: SparkSession, table_path: str) -> DataFrame:
    """Every committed row of an ingested observation table."""
    return (spark.read.schema(OBS_TABLE_SCHEMA).parquet(table_path)
            .select("entity", "period", "indicator", "value"))


class _Snapshots:
    """The results that one run of a streaming query wrote, newest last."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._written: list[str] = []

    def replace(self, df: DataFrame, batch_id: int) -> None:
        target = f"{self._path}/batch-{batch_id:012d}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(target)
        self._written.append(target)
        remove_made(self._spark, self._written[:-2])
        self._written = self._written[-2:]


def start_snapshot_refresh(spark: SparkSession, table_path: str,
                           compute: Callable[[DataFrame], DataFrame],
                           snapshot_path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """After each batch of newly committed observations, put
    ``compute(all observations so far)`` in place of the last result."""
    snapshots = _Snapshots(spark, snapshot_path)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        with temporary_tables(spark):
            snapshots.replace(compute(read_observations(spark, table_path)), batch_id)

    writer = read_observation_stream(spark, table_path).writeStream.foreachBatch(refresh)
    return _start(writer, checkpoint, trigger)


def start_series_moments(raw_stream: DataFrame, snapshot_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running ``n, total, mean, min_value, max_value`` per indicator of the
    untrimmed observations; each batch replaces the whole (small) table."""
    obs = load_observations(raw_stream)
    v = F.col("value")
    moments = obs.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("n"), F.sum(v).alias("total"), F.avg(v).alias("mean"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"))

    snapshots = _Snapshots(raw_stream.sparkSession, snapshot_path)
    writer = moments.writeStream.outputMode("complete").foreachBatch(snapshots.replace)
    return _start(writer, checkpoint, trigger)


def start_scatter_export(raw_stream: DataFrame, out_path: str, checkpoint: str,
                         target: str, feature: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append headerless ``key,y,x`` CSV lines for every (target, feature) pair of
    observations sharing entity and period, as soon as both have arrived."""
    obs = load_observations(raw_stream, [target, feature])
    y = obs.where(F.col("indicator") == F.lit(target)).select(
        "entity", "period", F.col("value").alias("y"))
    x = obs.where(F.col("indicator") == F.lit(feature)).select(
        "entity", "period", F.col("value").alias("x"))
    pairs = y.join(x, ["entity", "period"]).select(compose_key().alias("key"), "y", "x")
    writer = (pairs.writeStream.format("csv").outputMode("append")
              .options(**CSV_OPTIONS).option("path", out_path))
    return _start(writer, checkpoint, trigger)


def latest_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The newest complete result written by a refresh or moments query."""
    complete = [(f.getPath().getName().split("-")[1], f.getModificationTime(), f.getPath().toString())
                for f in list_folder(spark, snapshot_path)
                if any(part.getPath().getName() == "_SUCCESS" for part in list_folder(spark, f.getPath().toString()))]
    if not complete:
        raise FileNotFoundError(f"no complete result in {snapshot_path} yet")
    return spark.read.parquet(max(complete)[2])


def run_until_caught_up(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger, in order."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
