"""Raw CSV text lines of an indicator file.

Two readings of the same lines:

* :func:`parse_csv_lines` is quote-aware. A leading byte-order mark and one
  trailing carriage return are removed; empty lines and header lines are skipped.
  A field that starts with a double quote runs to the next quote not followed by
  another quote; inside it commas are content and two quotes stand for one, the
  enclosing quotes are dropped, and an unterminated quote runs to the end of the
  line. Text between a closing quote and the next comma is kept as content.
  Missing fields and fields with zero characters are null; fields after the sixth
  are ignored. Nothing is trimmed.
* :func:`project_lines` is the plain every-comma rule: quotes are
  ordinary characters and every comma splits, so a quoted name holding a comma
  shifts the later fields.

Both are plain column expressions evaluated row by row inside generated code, so
lines are parsed where they are read and never grouped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.functions.numbers import parse_value

# The header line of the published indicator file.
HEADER = "Country Name,Country Code,Indicator Name,Indicator Code,Year,Value"

FIELD_NAMES = ["country_name", "country_code", "indicator_name", "indicator_code",
               "year", "value"]
PROJECTED_NAMES = ["entity_name", "entity", "indicator_name", "indicator", "period",
                   "value_raw"]

# One CSV field with the comma before it; the first field gets one too. It is a quoted field (possibly unterminated,
# possibly followed by stray text) or an unquoted run without commas.
_FIELD = r',("(?:[^"]|"")*+(?:"|\z)[^,]*+|[^,]*+)'
_QUOTED = r'(?s)^"((?:[^"]|"")*+)"?(.*)\z'


def clean_line(line="line") -> Column:
    """The line without a leading U+FEFF and without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r\\z", "")


def _unquote(field: Column) -> Column:
    content = F.concat(
        F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(field, _QUOTED, 2),
    )
    text = F.when(field.startswith('"'), content).otherwise(field)
    return F.when(F.length(text) > 0, text)


def csv_fields(line="line") -> Column:
    """Raw (still quoted) field texts of a cleaned line, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), clean_line(line)), F.lit(_FIELD), F.lit(1))


def parse_csv_lines(lines: DataFrame, keep_all: bool = False) -> DataFrame:
    """Quote-aware records ``line_no`` plus the six named string fields.

    Empty and header lines are skipped unless ``keep_all``; then the extra columns
    ``n_fields`` and ``line_kind`` ('empty', 'header' or 'data') are added so that
    audits can classify every line.
    """
    cleaned = clean_line("line")
    kind = (F.when(F.length(cleaned) == 0, F.lit("empty"))
            .when(cleaned == F.lit(HEADER), F.lit("header"))
            .otherwise(F.lit("data")))
    staged = lines.select("line_no", "line", csv_fields("line").alias("_fields"),
                          kind.alias("line_kind"))
    # Generated as one row, so that filters on a field don't parse the line again.
    record = F.inline(F.array(F.struct(*[_unquote(F.get(F.col("_fields"), i)).alias(name)
                                         for i, name in enumerate(FIELD_NAMES)])))
    if keep_all:
        return staged.select("line_no", record, F.size("_fields").alias("n_fields"), "line_kind", "line")
    return staged.where(F.col("line_kind") == "data").select("line_no", record)


def project_lines(lines: DataFrame) -> DataFrame:
    """Every line split on every comma into the six positional fields.

    Empty fields are kept (c commas give c+1 fields); fields after the sixth are
    dropped and missing ones are null. Nothing is trimmed or unquoted.
    """
    parts = F.split(F.col("line"), ",", -1)
    return lines.select(
        "line_no",
        *[F.get(parts, i).alias(name) for i, name in enumerate(PROJECTED_NAMES)],
    )


def observations_from_split_lines(lines: DataFrame, codes: Iterable[str],
                                  on_bad: str = "zero") -> DataFrame:
    """Observations under the every-comma rule, for the given indicator codes.

    A line is used when it has at least four fields and field 4 equals one of
    ``codes`` exactly; missing fields 5 and 6 count as empty. Lines with an empty
    entity (field 2) or period (field 5) are dropped; the value (field 6) follows
    the number rule, so a quoted number such as ``"7"`` is not a number.
    """
    projected = project_lines(lines)
    obs = projected.where(
        F.col("indicator").isin(list(codes))
        & (F.length(F.coalesce(F.col("entity"), F.lit(""))) > 0)
        & (F.length(F.coalesce(F.col("period"), F.lit(""))) > 0)
    ).select(
        "entity",
        "period",
        "indicator",
        parse_value(F.coalesce(F.col("value_raw"), F.lit("")),
                    "null" if on_bad == "drop" else on_bad).alias("value"),
    )
    if on_bad == "drop":
        obs = obs.where(F.col("value").isNotNull())
    return obs


def read_indicator_csv(spark: SparkSession, path: str, quoted: bool = True) -> DataFrame:
    """Read indicator CSV text files into the six named string fields.

    The files are read as text lines (one task per file split) and parsed with
    :func:`parse_csv_lines`, or with the every-comma rule when ``quoted`` is
    false (fields then keep their quotes, and lines whose quoted names hold commas
    shift). ``line_no`` identifies each line within the read, in file order.
    """
    lines = (spark.read.text(path).withColumnRenamed("value", "line")
             .withColumn("line_no", F.monotonically_increasing_id()))
    if quoted:
        return parse_csv_lines(lines)
    fields = project_lines(lines)
    return fields.select("line_no", *[F.col(a).alias(b) for a, b in zip(PROJECTED_NAMES, FIELD_NAMES)])
