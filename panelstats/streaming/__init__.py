"""Structured Streaming jobs over arriving observation files."""

from panelstats.streaming.observations import (
    latest_snapshot,
    read_observation_stream,
    read_raw_stream,
    start_observation_ingest,
    start_scatter_export,
    start_series_moments,
    start_snapshot_refresh,
)

__all__ = [
    "latest_snapshot",
    "read_observation_stream",
    "read_raw_stream",
    "start_observation_ingest",
    "start_scatter_export",
    "start_series_moments",
    "start_snapshot_refresh",
]
