"""Per-series summaries, coverage and entity rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.operators.ranks import ROWS_PER_BUCKET, rank_ranges

FOUR_DIGITS = r"^[0-9]{4}\z"


def exact_mean(value="value") -> Column:
    """The mean, free of rounding where all values are the same, so that a constant
    series has no spread around it."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def series_moments(obs: DataFrame, group_cols=("indicator",)) -> DataFrame:
    """Per series: ``n`` rows (repeated rows counted), ``total``, ``mean``,
    ``min_value`` and ``max_value``. One partial-plus-final aggregation."""
    v = F.col("value")
    return obs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v).alias("total"),
        exact_mean(v).alias("mean"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
    )


def series_extremes(obs: DataFrame) -> DataFrame:
    """Smallest and largest value of each series."""
    return obs.groupBy("indicator").agg(F.min("value").alias("min_value"),
                                        F.max("value").alias("max_value"))


def entity_means(obs: DataFrame) -> DataFrame:
    """Per ``(indicator, entity)``: ``n`` rows, ``mean_value`` and ``min_value``
    over all its periods. Entity codes compare exactly."""
    return obs.groupBy("indicator", "entity").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
    )


def top_entities(means: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities of each indicator with the highest mean.

    Order: ``mean_value`` descending, then ``min_value`` descending (a stable
    ascending sort read backwards lets the entity with the larger smallest value
    win a tie), then
    entity ascending in binary order. Fewer entities give fewer rows. The rank
    filter lets Spark keep only the top rows of each indicator in every task
    before the shuffle, so the hot indicator costs ``k`` rows per task.
    """
    w = Window.partitionBy("indicator").orderBy(
        F.desc("mean_value"), F.desc("min_value"), F.asc("entity"))
    return (means.where(F.col("mean_value").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("indicator", F.col("rank").cast("long"), "entity", "mean_value"))


def rank_entities(means: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Full league table: every entity of every indicator ranked 1..m under the
    order of :func:`top_entities`, numbered with the bucketed rank operator so
    that an indicator with very many entities is spread over many tasks."""
    keyed = means.where(F.col("mean_value").isNotNull()).select(
        "indicator", (-F.col("mean_value")).alias("_neg_mean"),
        (-F.col("min_value")).alias("_neg_min"), "entity")
    keys = ["_neg_mean", "_neg_min", "entity"]
    rr = rank_ranges(keyed, ["indicator"], keys, rows_per_bucket)
    return rr.positioned().select(
        "indicator", F.col("first_pos").cast("long").alias("rank"), "entity",
        (F.lit(0.0) - F.col("_neg_mean")).alias("mean_value"))


def keep_recent(obs: DataFrame, since: int) -> DataFrame:
    """Rows whose period is exactly four ASCII digits with value >= ``since``."""
    p = F.col("period")
    return obs.where(p.rlike(FOUR_DIGITS) & (p.try_cast("int") >= since))


def top_entities_since(trimmed: DataFrame, since: int, k: int = 10) -> DataFrame:
    """Top ``k`` entities per indicator ranked on periods from ``since`` only;
    ``trimmed`` is expected to be trimmed on fences from all periods."""
    return top_entities(entity_means(keep_recent(trimmed, since)), k)


def series_coverage(obs: DataFrame) -> DataFrame:
    """Per indicator: rows, distinct entities, distinct periods, distinct
    (entity, period) keys and the smallest and largest period text.

    Distinct counts are computed by grouping the distinct values first and then
    counting them, so each level is a partial-aggregated shuffle on well-spread
    keys rather than one set per indicator held in a single task.
    """
    rows = obs.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    keys = obs.groupBy("indicator", "entity", "period").agg(F.count(F.lit(1)).alias("_c"))
    n_keys = keys.groupBy("indicator").agg(F.count(F.lit(1)).alias("n_keys"))
    n_ent = (keys.select("indicator", "entity").distinct()
             .groupBy("indicator").agg(F.count(F.lit(1)).alias("n_entities")))
    n_per = (keys.select("indicator", "period").distinct()
             .groupBy("indicator").agg(F.count(F.lit(1)).alias("n_periods")))
    return (rows.join(n_ent, "indicator").join(n_per, "indicator").join(n_keys, "indicator")
            .select("indicator", "n_rows", "n_entities", "n_periods", "n_keys",
                    "first_period", "last_period"))


def entity_coverage(obs: DataFrame) -> DataFrame:
    """Per ``(indicator, entity)``: ``n_rows``, ``n_periods`` (distinct period
    texts) and the smallest and largest period text. Shows which entities report
    an indicator and over which years, and so which can pair with a target.
    Distinct periods are counted from a grouped (partial-aggregated) table of
    keys rather than a set per entity."""
    keys = obs.groupBy("indicator", "entity", "period").agg(F.count(F.lit(1)).alias("_c"))
    return keys.groupBy("indicator", "entity").agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_periods"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"))


def duplicate_keys(obs: DataFrame) -> DataFrame:
    """Observation keys ``(indicator, entity, period)`` seen more than once:
    ``n_rows`` observations with ``n_values`` distinct values among them."""
    per_value = obs.groupBy("indicator", "entity", "period", "value").agg(
        F.count(F.lit(1)).alias("_c"))
    return (per_value.groupBy("indicator", "entity", "period")
            .agg(F.sum("_c").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_values"))
            .where(F.col("n_rows") > 1))


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """Each distinct ``(entity, period, indicator, value)`` once; revisions with
    different values all stay."""
    return obs.select("entity", "period", "indicator", "value").distinct()
