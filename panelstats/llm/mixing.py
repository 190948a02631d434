"""Mix sources to target weights with weighted sampling without replacement.

Every source gets a word target. Whole epochs of the source come first; the rest of
the target is filled from the source's documents in the order of exponential keys
divided by their quality weight (the exponential form of Efraimidis-Spirakis
sampling), up to the word budget. The order within a source is never sorted as a
whole: keys fall into ranges whose word sums place the cut, and only the range that
holds the cut is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelstats.session import materialize
from panelstats.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# Ranges of keys per source; one range of a source is sorted in one task.
KEY_RANGES = 16384


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the share of letters and blanks among the characters."""
    noise = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - noise / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Word targets from one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn. They share
    ``total_share`` of all words; no target passes ``max_epochs`` times its source's
    size, and the excess is shared again by weight. Sources in the order in which they
    reach their limit give the common level directly: all before the first that stays
    under its limit are at the limit, the rest get level times weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy("ratio", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    at_limit = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (total_share * F.sum("source_size").over(everything) - at_limit) / open_weight
    return (sizes.withColumn("weight", turn).withColumn("limit", max_epochs * F.col("source_size"))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                quality: Column | None = None, weights: Sequence[float] = WEIGHTS,
                total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per input row: the id, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``copies`` says how often the mix takes the document and ``taken`` the words that
    makes. Keys come from a hash of id and text, so reruns agree. Documents are taken
    whole; the cut lies where the source comes closest to its target. Null or empty
    texts have no words: they take part in whole epochs and count nothing. A null
    source is a source of its own. An empty table gives no rows.
    """
    quality = letter_share(docs[text_col]) if quality is None else quality
    uniform = (F.xxhash64(docs[id_col], docs[text_col], F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / (1 << 52)
    rows = materialize(docs.select(
        docs[id_col].alias("_id"), docs[source_col].alias("source"), count_words(docs[text_col]).alias("size"),
        (-F.log(uniform) / quality).alias("_key")), "mixing-keys")
    # 1 - exp(-key) grows with the key and spreads the keys over [0, 1).
    ranges = rows.withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES))

    sums = materialize(ranges.groupBy("source", "_range").agg(F.sum("size").alias("_words")), "mixing-ranges")
    targets = source_targets(sums.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             weights, total_share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (targets.withColumn("_epochs", epochs)
               .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")))
    before = F.sum("_words").over(Window.partitionBy("source").orderBy("_range")) - F.col("_words")
    placed = (sums.withColumn("_before", before)
              .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .select("_source", F.col("_range").alias("_r"), "_before", "_words", "source_size", "target",
                      "_epochs", "_rest"))

    joined = ranges.join(placed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r")))
    cut = (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") > F.col("_rest"))
    inside = Window.partitionBy("source", "_range").orderBy("_key", "_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_cut = (joined.where(cut).withColumn("_upto", F.col("_before") + F.sum("size").over(inside))
              .withColumn("_in", F.col("_upto") - F.col("size") / 2 <= F.col("_rest")).drop("_upto"))
    elsewhere = joined.where(~cut).withColumn("_in", F.col("_before") + F.col("_words") <= F.col("_rest"))
    copies = (F.col("_epochs") + F.when(F.col("_in") & (F.col("_rest") > 0), 1).otherwise(0)).cast("int")
    return at_cut.unionByName(elsewhere).select(
        F.col("_id").alias(id_col), "source", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"))


def repeat_by_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """The input's rows, each as often as the mix takes it."""
    copies = (mix_sources(docs, id_col, text_col, source_col).where("copies > 0")
              .select(F.col(id_col).alias("_id"), F.col("copies").alias("_copies")).dropDuplicates(["_id"]))
    return (docs.join(copies, F.col(id_col).eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mix_sources(read_table(spark, folder, "documents"))
