"""Repairing raw records that the plain load would lose, split off or count as zero.

Spaces and control characters around keys, codes spelled in another case than the
catalogue's, missing entity codes and thousands separators can be put right without
guessing. What stays unusable gets a reason instead of a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.functions.numbers import parse_value, strip_controls
from panelstats.operators.summary import FOUR_DIGITS
from panelstats.session import join_small, materialize
from panelstats.sources.observations import OBS_COLUMNS

# Digits in groups of three, parted by commas, with optional sign and fraction.
GROUPED = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\z"


def _filled(text: Column) -> Column:
    return F.when(F.length(text) > 0, text)


def _fold_case(text: Column) -> Column:
    """A-Z in lower case; other letters keep theirs."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def repair_records(raw: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The raw records with ``entity``, ``period``, ``indicator``, ``number``, whether that
    took a repair (``repaired``), and the ``reason`` why a record stays unusable, if it does.

    An indicator takes the catalogue's spelling if exactly one code there equals it but for
    the case of A-Z. A missing entity code is taken from other records with the same country
    name, if those agree on one. Reasons are 'no_entity', 'bad_year' and 'bad_value', the
    first that applies.
    """
    stripped = raw.withColumns({
        "entity": _filled(strip_controls("country_code")), "period": strip_controls("year"),
        "indicator": strip_controls("indicator_code"), "_text": strip_controls("value")})

    codes = materialize(catalogue.select("indicator_code").distinct()
                        .groupBy(_fold_case(F.col("indicator_code")).alias("_folded"))
                        .agg(F.collect_set("indicator_code").alias("_codes")), "catalogue_codes")
    spelled = join_small(stripped.withColumn("_folded", _fold_case(F.col("indicator"))), codes, "_folded", "left")
    other_case = (F.size("_codes") == 1) & ~F.array_contains("_codes", F.col("indicator"))
    spelled = spelled.withColumn("indicator", F.when(other_case, F.get("_codes", F.lit(0))).otherwise(F.col("indicator")))

    # Only records without a code meet the table of names, so a frequent name moves no others.
    named = (stripped.where(F.col("entity").isNotNull() & (F.length("country_name") > 0)).groupBy("country_name")
             .agg(F.min("entity").alias("_one"), F.max("entity").alias("_last")).where("_one = _last").drop("_last"))
    missing = (spelled.where(F.col("entity").isNull()).join(named, "country_name", "left")
               .withColumn("entity", F.col("_one")).drop("_one"))
    rows = spelled.where(F.col("entity").isNotNull()).unionByName(missing)

    grouped = F.coalesce(F.col("_text").rlike(GROUPED), F.lit(False))
    number = parse_value(F.when(grouped, F.replace("_text", F.lit(","), F.lit(""))).otherwise(F.col("_text")), "null")
    changed = grouped
    for new, old in (("entity", "country_code"), ("period", "year"), ("indicator", "indicator_code")):
        changed = changed | ~F.col(new).eqNullSafe(F.col(old))
    reason = (F.when(F.col("entity").isNull(), "no_entity")
              .when(~F.coalesce(F.col("period").rlike(FOUR_DIGITS), F.lit(False)), "bad_year")
              .when(F.col("number").isNull(), "bad_value"))
    return (rows.withColumns({"number": number, "repaired": changed}).withColumn("reason", reason)
            .select(*raw.columns, "entity", "period", "indicator", "number", "repaired", "reason"))


def repaired_observations(records: DataFrame) -> DataFrame:
    """The usable ones of :func:`repair_records` as observations, with ``repaired``."""
    return (records.where(F.col("reason").isNull()).drop("value").withColumnRenamed("number", "value")
            .select(*OBS_COLUMNS, "repaired"))
