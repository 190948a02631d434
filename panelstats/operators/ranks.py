"""Exact order statistics inside groups, without sorting a whole group in one task.

A window ``partitionBy(group).orderBy(key)`` puts every row of a group into one
task; one indicator can hold a large share of all rows, so this module never does
that. Instead:

1. Rows are counted per ``(group, key)`` and the counts are written once as a
   compact table of distinct keys with their multiplicity ``m``. Partial
   aggregation collapses repeated keys before the shuffle, so a key repeated in a
   third of all rows still costs one row per map task, and every later step reads
   this table instead of the raw input.
2. Each group's distinct keys are split into buckets of contiguous key ranges
   holding about ``rows_per_bucket`` keys. Splitters come from a per-group random
   sample whose size grows with the number of buckets and are written to the
   checkpoint folder, so every later use sees the same splitters. Each key finds
   its bucket by a binary search written as a short chain of built-in
   expressions. Groups small enough for one bucket skip the sampling entirely.
3. Bucket sizes are prefix-summed per group (a small table with one row per
   bucket), and a window per ``(group, bucket)`` numbers the keys inside each
   bucket.

The result gives each distinct key its multiplicity ``m`` and the 1-based position
``first_pos`` of its first copy in the group's sorted order; the copies occupy
``first_pos .. first_pos + m - 1``. Ties between equal keys are interchangeable.

Where nearly every row has a key of its own, counting saves nothing. :func:`number_rows`
then puts the rows themselves into buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.session import BROADCAST_MAX_ROWS, join_small, materialize

ROWS_PER_BUCKET = 1_000_000
OVERSAMPLE = 32
CHUNK = 1 << 16
SEED = 20240917


def _key(key_cols: Sequence[str]) -> Column:
    if len(key_cols) == 1:
        return F.col(key_cols[0])
    return F.struct(*[F.col(k).alias(k) for k in key_cols])


def number_splitters_below(rows: DataFrame, splitters: str, key: Column, most: int) -> DataFrame:
    """Add ``_bucket``: how many of the row's sorted ``splitters`` (at most ``most``) lie
    strictly below ``key``, by binary search."""
    rows = rows.withColumn("_bucket", F.lit(0).cast("long")).withColumn(
        "_nspl", F.coalesce(F.size(splitters), F.lit(0)))
    for s in reversed(range(int(math.ceil(math.log2(most))) + 1)):
        cand = F.col("_bucket") + F.lit(1 << s)
        rows = rows.withColumn(
            "_bucket",
            F.when((cand <= F.col("_nspl")) & (F.get(F.col(splitters), (cand - 1).cast("int")) < key),
                   cand).otherwise(F.col("_bucket")),
        )
    return rows.drop("_nspl")


@dataclass
class Bucketed:
    """Rows with a ``_bucket`` column and what is known about the bucketing."""

    rows: DataFrame
    n_buckets: int       # over all groups


def assign_buckets(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str],
                   rows_per_bucket: int = ROWS_PER_BUCKET,
                   oversample: int = OVERSAMPLE, seed: int = SEED, spread: bool = False) -> Bucketed:
    """Add ``_bucket``: per group, contiguous key ranges of about ``rows_per_bucket``
    rows of ``df``, numbered from 0 in key order. Runs one small job to size the
    buckets and, when any group needs more than one bucket, one job to sample
    splitters. ``df`` is normally the distinct-key table, so buckets hold about
    ``rows_per_bucket`` distinct keys. With ``spread``, a key that fills several buckets is
    spread over them; rows then change buckets when the result is computed again."""
    group_cols, key_cols = list(group_cols), list(key_cols)
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_nb", F.ceil(F.col("_n") / F.lit(rows_per_bucket)).cast("long"))
    row = counts.agg(F.max("_nb").alias("mx"), F.sum("_nb").alias("total")).first()
    max_nb, n_buckets = int(row["mx"] or 1), int(row["total"] or 0)
    if max_nb <= 1:
        return Bucketed(df.withColumn("_bucket", F.lit(0).cast("long")), n_buckets)

    key = _key(key_cols)
    sizes = materialize(counts.where(F.col("_nb") > 1))
    frac = F.least(F.lit(1.0), F.lit(float(oversample)) * F.col("_nb") / F.col("_n"))
    sample = (join_small(df.select(*group_cols, *key_cols), sizes, group_cols)
              .where(F.rand(seed) < frac))
    by_key = Window.partitionBy(*group_cols).orderBy(*key_cols)
    whole = Window.partitionBy(*group_cols)
    sample = (sample.withColumn("_r", F.row_number().over(by_key))
              .withColumn("_s", F.count(F.lit(1)).over(whole)))
    # Keep the sampled rows sitting at the j/nb quantiles, j = 1 .. nb-1.
    cut = (F.floor(F.col("_r") * F.col("_nb") / F.col("_s"))
           > F.floor((F.col("_r") - 1) * F.col("_nb") / F.col("_s")))
    splitters = materialize(
        sample.where(cut & (F.col("_r") < F.col("_s")))
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_r"), key.alias("k"))))
             .getField("k").alias("_spl"))
    )
    if spread:
        splitters = materialize(splitters.withColumn(
            "_copies", F.transform("_spl", lambda s: F.size(F.filter("_spl", lambda other: other == s)))))
    # One row per group holding its nb - 1 splitters: fewer values than there are buckets.
    if n_buckets <= BROADCAST_MAX_ROWS:
        rows = df.join(F.broadcast(splitters), group_cols, "left")
    else:
        rows = df.join(splitters, group_cols, "left")
    rows = number_splitters_below(rows, "_spl", key, max_nb)
    if spread:
        # Buckets between equal splitters are empty, and all rows of that key are alike.
        copies = F.when(F.get("_spl", F.col("_bucket").cast("int")) == key, F.get("_copies", F.col("_bucket").cast("int")))
        rows = rows.withColumn("_bucket", F.col("_bucket") + F.coalesce(F.pmod(F.monotonically_increasing_id(), copies), F.lit(0)))
    return Bucketed(rows.drop("_spl", "_copies"), n_buckets)


@dataclass
class RankRanges:
    """Distinct keys with their multiplicity and position, plus per-bucket totals."""

    keys: DataFrame      # group, _bucket, keys..., m
    buckets: DataFrame   # group, _bucket, _bn, _bstart
    group_cols: list
    key_cols: list
    n_buckets: int

    def bucket_table(self) -> DataFrame:
        if self.n_buckets <= BROADCAST_MAX_ROWS:
            return F.broadcast(self.buckets)
        return self.buckets

    def positioned(self, keys: DataFrame | None = None) -> DataFrame:
        """``keys`` (default: all) with ``first_pos``: the 1-based position of the
        first copy of each distinct key within its group."""
        keys = self.keys if keys is None else keys
        inside = Window.partitionBy(*self.group_cols, "_bucket").orderBy(*self.key_cols)
        before = F.coalesce(
            F.sum("m").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return (keys.withColumn("_before", before)
                .join(self.bucket_table(), [*self.group_cols, "_bucket"])
                .withColumn("first_pos", F.col("_bstart") + F.col("_before") + 1))

    def group_sizes(self) -> DataFrame:
        """Rows per group."""
        return self.buckets.groupBy(*self.group_cols).agg(F.sum("_bn").alias("n"))

    def values_at(self, targets: DataFrame) -> DataFrame:
        """Keys at requested positions.

        ``targets`` has the group columns, a ``pos`` column and any labels; the
        result adds the key columns. Only buckets that hold a requested position
        are numbered.
        """
        g = self.group_cols
        located = targets.join(self.bucket_table(), g).where(
            (F.col("pos") > F.col("_bstart")) & (F.col("pos") <= F.col("_bstart") + F.col("_bn"))
        ).drop("_bn", "_bstart")
        needed = located.select(*g, "_bucket").distinct()
        keys = self.keys.join(F.broadcast(needed), [*g, "_bucket"], "left_semi")
        placed = self.positioned(keys).select(*g, "_bucket", *self.key_cols, "m", "first_pos")
        return located.join(placed, [*g, "_bucket"]).where(
            (F.col("pos") >= F.col("first_pos")) & (F.col("pos") < F.col("first_pos") + F.col("m"))
        ).drop("_bucket", "m", "first_pos")


def rank_ranges(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str],
                rows_per_bucket: int = ROWS_PER_BUCKET) -> RankRanges:
    """Count, bucket and prefix-sum the distinct keys of ``df``; see the module
    docstring. Runs the one heavy job (distinct keys) and a few small ones."""
    group_cols, key_cols = list(group_cols), list(key_cols)
    distinct = materialize(
        df.groupBy(*group_cols, *key_cols).agg(F.count(F.lit(1)).alias("m")), "distinct_keys")
    b = assign_buckets(distinct, group_cols, key_cols, rows_per_bucket)
    order = Window.partitionBy(*group_cols).orderBy("_bucket")
    buckets = materialize(
        b.rows.groupBy(*group_cols, "_bucket").agg(F.sum("m").alias("_bn")).withColumn(
            "_bstart",
            F.coalesce(F.sum("_bn").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0))),
        "bucket_sizes")
    return RankRanges(b.rows, buckets, group_cols, key_cols, b.n_buckets)


def explode_positions(ranged: DataFrame, pos_col: str = "pos", chunk: int = CHUNK) -> DataFrame:
    """One row per position: each distinct key row with ``m`` and ``first_pos``
    becomes ``m`` rows numbered ``first_pos .. first_pos + m - 1``.

    Keys repeated more than ``chunk`` times are cut into chunks that are spread over
    the cluster before their positions are generated, so a heavily repeated key
    does not make one task emit all of its copies. ``ranged`` is written first, so both
    kinds of keys are read from one table and the series is sorted once.
    """
    ranged = materialize(ranged, "key_positions")
    last = F.col("first_pos") + F.col("m") - 1
    light = ranged.where(F.col("m") <= chunk).withColumn(
        pos_col, F.explode(F.sequence(F.col("first_pos"), last)))
    heavy = (ranged.where(F.col("m") > chunk)
             .withColumn("_cstart", F.explode(
                 F.sequence(F.col("first_pos"), last, F.lit(chunk).cast("long"))))
             .repartition("_cstart")
             .withColumn(pos_col, F.explode(F.sequence(
                 F.col("_cstart"), F.least(last, F.col("_cstart") + chunk - 1))))
             .drop("_cstart"))
    return light.unionByName(heavy).drop("m", "first_pos")


def values_at_ranks(obs: DataFrame, group_cols: Sequence[str] = ("indicator",),
                    value_col: str = "value",
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Every order statistic: one row per group and rank 1..n with the rank-th
    smallest value. Repeated values take consecutive ranks."""
    g = list(group_cols)
    vals = obs.select(*g, value_col).where(F.col(value_col).isNotNull())
    rr = rank_ranges(vals, g, [value_col], rows_per_bucket)
    out = explode_positions(rr.positioned().select(*g, value_col, "m", "first_pos"), "rank")
    return out.select(*g, F.col("rank").cast("long"), F.col(value_col))


def number_rows(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], pos_col: str,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The group and key columns of all rows, numbered 1..n by key within their group.

    Suits keys that hardly repeat: rows cross one shuffle, to the task that sorts their
    bucket, and are not counted per key before. ``df`` is read three times. Rows with a null
    group are left out.
    """
    g, keys = list(group_cols), list(key_cols)
    rows = df.select(*g, *keys).dropna(subset=g)
    # Equal keys are spread by chance, so each row's bucket is written before anything counts on it.
    rows = materialize(assign_buckets(rows, g, keys, rows_per_bucket, spread=True).rows, "bucketed_rows")
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*g, "_bucket").agg(F.count("*").alias("_bn"))
    starts = materialize(sizes.select(*g, "_bucket", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_start")), "bucket_starts")
    inside = Window.partitionBy(*g, "_bucket").orderBy(*keys)
    return (join_small(rows.withColumn("_at", F.row_number().over(inside)), starts, [*g, "_bucket"])
            .select(*g, (F.col("_start") + F.col("_at")).alias(pos_col), *keys))


def sort_by_value(obs: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each indicator's observations in ascending value order, then entity, then
    period (binary string order), numbered ``pos`` 1..n. Repeated observations are
    identical and take consecutive positions, so every column is fixed."""
    # Zeros of either sign are one value, so entity and period order them.
    value = F.when(F.col("value") == 0, 0.0).otherwise(F.col("value")).alias("value")
    return number_rows(obs.select("indicator", value, "entity", "period"), ["indicator"],
                       ["value", "entity", "period"], "pos", rows_per_bucket)
