"""The scatter export: headerless CSV lines ``key,y,x``.

Doubles are written in Java's shortest round-trip notation (for example
``1.23456789E10``), so reading the folder back gives the same doubles. Keys are
written exactly: no whitespace is trimmed, fields holding a comma, quote or line
break are quoted with quotes doubled, and the folder is read back record-aware so
that a key holding a carriage return survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelstats.session import list_folder, remove_made

PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
    ]
)


CSV_OPTIONS = {
    "header": "false",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_pairs_csv(pairs: DataFrame, path: str) -> None:
    """Write ``key, y, x`` rows as headerless CSV part files into a new folder."""
    pairs.select("key", "y", "x").write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export folder back as ``key string, y double, x double``."""
    return (spark.read.schema(PAIRS_SCHEMA).options(**CSV_OPTIONS)
            .option("multiLine", "true").csv(path))


class ExportFolder:
    """A folder of headerless ``key,y,x`` lines that holds one export, always the newest.

    The folder must be new or empty, so nothing that others put there is ever replaced.
    Each export's files are complete before those of the one before it are removed; in
    between, for a moment, both are there.
    """

    def __init__(self, spark: SparkSession, path: str):
        if list_folder(spark, path):
            raise FileExistsError(f"{path} already holds files; name a new or empty folder")
        self.path = path
        self._spark = spark
        self._files: list[str] = []

    def replace(self, pairs: DataFrame) -> None:
        """Write ``key, y, x`` rows in place of the export before. No rows leave no lines."""
        pairs.select("key", "y", "x").write.mode("append").options(**CSV_OPTIONS).csv(self.path)
        parts = [f.getPath() for f in list_folder(self._spark, self.path)]
        files = {p.toString() for p in parts if p.getName().startswith("part-")}
        remove_made(self._spark, self._files)
        self._files = sorted(files.difference(self._files))

    def read(self) -> DataFrame:
        return read_pairs_csv(self._spark, self.path)
