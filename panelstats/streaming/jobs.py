"""Streaming jobs over a table folder: the observation file is read as a stream of
arriving files (``indicator_rows*.parquet``), processed until caught up, and the
kept-current result is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelstats.operators.summary import entity_means, top_entities
from panelstats.operators.trim import trim_outliers
from panelstats.plans.report import GDP_PER_CAPITA, REPORT_CODES, REPORT_TARGET, indicator_report
from panelstats.session import fresh_path, session_setting, small_splits
from panelstats.sources.export import read_pairs_csv
from panelstats.streaming.observations import (
    latest_snapshot,
    read_observations,
    read_raw_stream,
    run_until_caught_up,
    start_observation_ingest,
    start_scatter_export,
    start_series_moments,
    start_snapshot_refresh,
)

CAUGHT_UP = {"availableNow": True}
# Files that one task of an ingest may write at the same time; it sorts only the rows of further indicators.
OPEN_FILES = 500


def _source(spark: SparkSession, folder: str) -> DataFrame:
    folder = folder.rstrip("/")
    return read_raw_stream(spark, f"{folder}/indicator_rows*.parquet", base_path=folder)


def _ingest(spark: SparkSession, folder: str, name: str) -> str:
    table = fresh_path(spark, "streams", f"{name}-observations")
    # With the files of many indicators open at once, a task needn't sort its rows by indicator.
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        q = start_observation_ingest(_source(spark, folder), table,
                                     fresh_path(spark, "streams", f"{name}-ingest-checkpoint"),
                                     CAUGHT_UP)
        run_until_caught_up([q])
    return table


def streaming_load_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest arriving observation files into the typed table; return the table."""
    return read_observations(spark, _ingest(spark, folder, "load"))


def _refreshed(spark: SparkSession, folder: str, name: str, compute) -> DataFrame:
    table = _ingest(spark, folder, name)
    snaps = fresh_path(spark, "streams", f"{name}-snapshots")
    with small_splits(spark):
        q = start_snapshot_refresh(spark, table, compute, snaps,
                                   fresh_path(spark, "streams", f"{name}-refresh-checkpoint"),
                                   CAUGHT_UP)
        run_until_caught_up([q])
    return latest_snapshot(spark, snaps)


def streaming_indicator_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default report, recomputed after each batch of arriving rows."""
    return _refreshed(spark, folder, "report",
                      lambda obs: indicator_report(obs.where(obs.indicator.isin(REPORT_CODES))))


def streaming_top_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator's top-ten entities, recomputed after each batch."""
    return _refreshed(spark, folder, "top",
                      lambda obs: top_entities(entity_means(trim_outliers(obs)), 10))


def streaming_series_moments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running moments of every indicator's untrimmed series."""
    snaps = fresh_path(spark, "streams", "moments-snapshots")
    q = start_series_moments(_source(spark, folder), snaps,
                             fresh_path(spark, "streams", "moments-checkpoint"), CAUGHT_UP)
    run_until_caught_up([q])
    return latest_snapshot(spark, snaps)


def streaming_scatter_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 and GDP-per-capita pairs appended as they match; the folder read back."""
    out = fresh_path(spark, "exports", "streaming_scatter_export")
    q = start_scatter_export(_source(spark, folder), out,
                             fresh_path(spark, "streams", "scatter-checkpoint"),
                             REPORT_TARGET, GDP_PER_CAPITA, CAUGHT_UP)
    run_until_caught_up([q])
    return read_pairs_csv(spark, out)
