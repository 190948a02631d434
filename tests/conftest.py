"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelstats-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: Path):
    import duckdb

    con = duckdb.connect()
    for t in ["indicator_rows", "indicator_lines", "indicator_series"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _canon(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind in "fc":
            df[c] = df[c].astype(float)
    return df.sort_values(list(df.columns), na_position="first", kind="mergesort").reset_index(drop=True)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rtol=1e-7, atol=1e-9):
    """Same columns and, after sorting, the same rows; floats within tolerance."""
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g, w = _canon(got), _canon(want)
    for c in g.columns:
        for i, (a, b) in enumerate(zip(g[c], w[c])):
            a_na = a is None or (isinstance(a, float) and math.isnan(a))
            b_na = b is None or (isinstance(b, float) and math.isnan(b))
            if a_na or b_na:
                assert a_na == b_na, f"{c} row {i}: {a!r} vs {b!r}"
            elif isinstance(a, (int, float)) and isinstance(b, (int, float)):
                assert math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol), \
                    f"{c} row {i}: {a!r} vs {b!r}"
            else:
                assert a == b, f"{c} row {i}: {a!r} vs {b!r}"


def obs_frame(spark, rows):
    """Typed observations from (entity, period, indicator, value) tuples."""
    return spark.createDataFrame(rows, "entity string, period string, indicator string, value double")
