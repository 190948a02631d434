"""Export keys: entity and period written as one string with no separator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compose_key(entity="entity", period="period") -> Column:
    """The export key: the entity immediately followed by the period."""
    e = F.col(entity) if isinstance(entity, str) else entity
    p = F.col(period) if isinstance(period, str) else period
    return F.concat(e, p)


def split_key(key="key") -> tuple[Column, Column]:
    """Entity and period recovered from an export key.

    The period is taken as the last four characters and the entity as the rest, as
    the entity ranking of exported keys does; a key shorter than four characters gives an empty
    entity and the whole key as period. When the source period was not four
    characters long the split is wrong by design.
    """
    k = F.col(key) if isinstance(key, str) else key
    entity = F.left(k, F.char_length(k) - 4)
    period = F.right(k, F.lit(4))
    return entity, period


def compose_keys(df: DataFrame, entity: str = "entity", period: str = "period") -> DataFrame:
    """Add the export ``key`` column (entity immediately followed by period)."""
    return df.withColumn("key", compose_key(entity, period))


def split_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Add ``entity`` and ``period`` recovered from the export ``key`` column."""
    entity, period = split_key(key)
    return df.withColumn("entity", entity).withColumn("period", period)
