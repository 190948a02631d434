"""Session-level helpers: where tables go, who removes them, and size-checked broadcasts.

Intermediate results that must not be recomputed (sampled splitters, small summary
tables, observations read several times) are written as Parquet tables below the shared
folder that the cluster names in ``spark.checkpoint.dir``. Inside a
:func:`temporary_tables` block they are removed when the block ends, so a finished job
leaves only its result. Tables a job is asked to write go to a fresh folder below the
same root unless the caller passes a path.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a summary table may have and still be broadcast to every
# executor. Summary tables here have one row per indicator (or per indicator and
# bucket), so they stay far below this; bigger ones fall back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000

# Most bytes of a table file that one task reads. Observations repeat their codes and years so
# often that a row takes a few bytes in Parquet and a hundred in memory.
SPLIT_BYTES = 16 << 20

# Most rows that a Python worker gets at once where rows hold texts or sets of hashes. Spark and the
# worker each hold such a batch in several forms, besides the heap.
BATCH_ROWS = 1000

# Folders that the innermost temporary_tables block has to remove.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the session has none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "panelstats needs a shared checkpoint folder: set spark.checkpoint.dir "
            "or call spark.sparkContext.setCheckpointDir(...) first"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unused folder below the checkpoint root for one output of one run."""
    return f"{checkpoint_root(spark)}/{kind}/{name}-{uuid.uuid4().hex}"


def list_folder(spark: SparkSession, path: str) -> list:
    """The file system's status of everything directly in a folder; nothing if it doesn't exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return list(files.listStatus(target)) if files.exists(target) else []


def remove_made(spark: SparkSession, paths: Iterable[str]) -> None:
    """Remove files or folders that the caller made itself in this run."""
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    for path in paths:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`materialize` writes inside the block when it ends.

    Results must be written before that: a DataFrame that still reads an intermediate
    table can't be used afterwards.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        remove_made(spark, made)


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write an intermediate result as a Parquet table below the checkpoint folder
    and return the table read back.

    Used for summaries that are broadcast or reused several times, and for results
    that involve sampling, so that every later use sees the same rows even if an
    executor is lost and parts of the plan run again. Unlike an eager
    ``checkpoint()``, which runs the plan once to count and again to save, this
    runs it once; the read-back table also carries exact size statistics.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "intermediate", name)
    owned = _temporary.get()
    if owned is not None:
        owned.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a materialized summary ``small``.

    ``small`` is broadcast only after counting it; above ``max_rows`` the join is
    left to the planner (sort-merge with adaptive skew handling).
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting that holds inside the block and is put back afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextmanager
def small_splits(spark: SparkSession, most: int = SPLIT_BYTES) -> Iterator[None]:
    """Tasks of jobs that run inside the block read at most ``most`` bytes of table files each,
    or less if the session says so. What a task sorts or groups before a shuffle stays small
    then, however large the table is."""
    key = "spark.sql.files.maxPartitionBytes"
    now = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))
    with session_setting(spark, key, str(min(now, most))):
        yield


@contextmanager
def small_batches(spark: SparkSession, most: int = BATCH_ROWS) -> Iterator[None]:
    """Python workers of jobs that run inside the block get at most ``most`` rows at once, or
    fewer if the session says so."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    with session_setting(spark, key, str(min(now, most) if now > 0 else most)):
        yield
