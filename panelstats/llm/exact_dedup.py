"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Rows are compared on the text without ASCII white space. One narrow scan takes length
and prefix hash. Only groups that share both go on, and only their texts are hashed
in full. Texts never cross a shuffle: the surviving groups reach the second scan as a
bitmap of fixed size, and the few rows that pass it by chance end up alone in their
full-hash group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.llm.keyfilter import build_filter, mark_members
from panelstats.session import materialize
from panelstats.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
PREFIX_CHARS = 128

# One row per document with its duplicates, for DuckDB over a view `documents`.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS kept,
       text_sha256
FROM d
"""


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          carry: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per input row: the id, ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the most characters in the original text stays, then
    the smallest id. A null or empty text equals every text of white space alone. Rows
    that repeat an id are judged as one document: all of them are kept or none. A null
    id sorts before others. ``carry`` names further expressions over the input's
    columns to return beside the decision. An empty table gives no rows.
    """
    carry = dict(carry or {})
    plain = without_white_space(docs[text_col])

    cells = (docs.select(F.length(plain).alias("size"),
                         F.xxhash64(F.substring(plain, 1, PREFIX_CHARS)).alias("prefix"))
             .groupBy("size", "prefix").count().where("count > 1").select("size", "prefix"))
    suspects = build_filter(cells)

    rows = docs.select(
        docs[id_col].alias("_id"), F.length(F.coalesce(docs[text_col], F.lit(""))).alias("_chars"),
        plain.alias("_plain"), *[c.alias(f"_carry_{name}") for name, c in carry.items()])
    keys = [F.length("_plain"), F.xxhash64(F.substring("_plain", 1, PREFIX_CHARS))]
    rows = mark_members(rows, suspects, keys, "_suspect")
    hashed = materialize(
        rows.withColumn("_hash", F.when(F.col("_suspect"), F.unhex(F.sha2("_plain", 256))))
        .drop("_plain", "_suspect"), "text-hashes")

    # Written on its own, so that the join back can split a group that holds most rows.
    groups = materialize(
        hashed.where("_hash is not null").groupBy("_hash")
        .agg(F.min(F.struct(-F.col("_chars"), F.col("_id").alias("id"))).alias("_first"), F.count("*").alias("_n"))
        .where("_n > 1"), "text-groups")
    keep = F.when(F.col("_n").isNull(), F.col("_id")).otherwise(F.col("_first.id"))
    return hashed.join(groups, "_hash", "left").select(
        F.col("_id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("_n", F.lit(1)).alias("group_size"), F.col("_id").eqNullSafe(keep).alias("kept"),
        *[F.col(f"_carry_{name}").alias(name) for name in carry])


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input's rows without the documents that repeat another's text.

    Rows with a null id can't be told apart and stay.
    """
    dropped = find_exact_duplicates(docs, id_col, text_col).where("not kept").select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate group of every document, with the hash of its text without white space."""
    docs = read_table(spark, folder, "documents")
    digest = F.sha2(without_white_space(docs["text"]), 256)
    return find_exact_duplicates(docs, carry={"text_sha256": digest})
