"""Readers and writers: raw indicator rows, CSV text lines, typed observations,
the headerless pairs export, and plain table folders."""

from panelstats.sources.observations import (
    OBS_COLUMNS,
    RAW_SCHEMA,
    drop_missing_keys,
    latest_observations,
    load_observations,
    select_indicator,
    select_indicators,
)
from panelstats.sources.lines import (
    HEADER,
    observations_from_split_lines,
    parse_csv_lines,
    project_lines,
    read_indicator_csv,
)
from panelstats.sources.tables import read_raw_rows, read_table, write_table
from panelstats.sources.export import read_pairs_csv, write_pairs_csv

__all__ = [
    "OBS_COLUMNS",
    "RAW_SCHEMA",
    "HEADER",
    "drop_missing_keys",
    "latest_observations",
    "load_observations",
    "select_indicator",
    "select_indicators",
    "observations_from_split_lines",
    "parse_csv_lines",
    "project_lines",
    "read_indicator_csv",
    "read_raw_rows",
    "read_table",
    "write_table",
    "read_pairs_csv",
    "write_pairs_csv",
]
