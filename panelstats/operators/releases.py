"""Bringing a newer release of the indicator file into the stored observations.

The stored table is a bag: a key (entity, period, indicator) may repeat. A release holds
every key once, see :func:`panelstats.sources.latest_observations`. Keys compare exactly,
and a missing indicator equals another missing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.session import materialize
from panelstats.sources.observations import OBS_COLUMNS

KEY = ["entity", "period", "indicator"]


def merge_release(stored: DataFrame, release: DataFrame) -> DataFrame:
    """The release's observations, and the stored ones whose key it doesn't mention.

    Every key of the release appears once, however often it was stored. Merging the same
    release again changes nothing. The release is read twice, so it is written first: its
    lines are parsed once.
    """
    release = materialize(release.select(*OBS_COLUMNS), "release")
    new = release.select(*[F.col(c).alias(f"_{c}") for c in KEY])
    same = F.lit(True)
    for c in KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    kept = stored.select(*OBS_COLUMNS).join(new, same, "left_anti")
    return release.unionByName(kept)


def release_changes(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Per indicator, how many distinct keys the release adds, lacks, confirms and revises.

    A key in both is confirmed if the release's value equals any of the stored ones.
    Both tables are counted together by key and value and then by key, so nothing is
    joined and a key that is stored very often is folded before the shuffle.
    """
    def rows(df: DataFrame, of_release: bool) -> DataFrame:
        return df.select(*OBS_COLUMNS, F.lit(of_release).alias("new"), F.lit(not of_release).alias("old"))

    by_value = (rows(stored, False).unionByName(rows(release, True)).groupBy(*OBS_COLUMNS)
                .agg(F.max("new").alias("new"), F.max("old").alias("old")))
    by_key = by_value.groupBy(*KEY).agg(F.max("new").alias("new"), F.max("old").alias("old"),
                                        F.max(F.col("new") & F.col("old")).alias("same"))
    return by_key.groupBy("indicator").agg(
        F.count_if(F.expr("new and not old")).alias("n_added"), F.count_if(F.expr("old and not new")).alias("n_lacking"),
        F.count_if(F.col("same")).alias("n_confirmed"), F.count_if(F.expr("new and old and not same")).alias("n_revised"))
