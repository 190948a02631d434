"""How far a correlation can be trusted when the years of one entity depend on each other.

The jackknife leaves out one entity at a time. No pair is built and nothing is read again
per entity: pairs are reduced to one row of moments per entity, and the moments without an
entity are those of all pairs less its own. Where little would remain of a sum, so that the
difference would be rounding noise, the other entities are added up directly. That can
happen for at most two entities per side of a correlation, since an entity must hold nearly
all of the spread or nearly all pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.operators.correlate import KEY
from panelstats.session import join_small, materialize

# Least share of a sum of squares that must remain for the difference to be exact enough.
LEAST_REST = 1e-3
# Changes of a coefficient that are this close count as equal.
SAME_CHANGE = 1e-9


def _weighted_mean(value: str) -> Column:
    return F.sum(F.col("n") * F.col(value)) / F.sum("n")


def _pool(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Moments of all pairs of a group, from parts that carry the group's means ``cx`` and ``cy``."""
    dx, dy = F.col("mx") - F.col("cx"), F.col("my") - F.col("cy")
    return rows.groupBy(*by).agg(
        F.sum("n").alias("n"), F.first("cx").alias("mx"), F.first("cy").alias("my"),
        F.sum(F.col("xx") + F.col("n") * dx * dx).alias("xx"), F.sum(F.col("yy") + F.col("n") * dy * dy).alias("yy"),
        F.sum(F.col("xy") + F.col("n") * dx * dy).alias("xy"),
        F.min("lo_x").alias("lo_x"), F.max("hi_x").alias("hi_x"), F.min("lo_y").alias("lo_y"), F.max("hi_y").alias("hi_y"))


def _pool_few(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`_pool` for a few large groups: their means come from a first pass."""
    means = rows.groupBy(*by).agg(_weighted_mean("mx").alias("cx"), _weighted_mean("my").alias("cy"))
    return _pool(join_small(rows, materialize(means, "pair_means"), list(by)), by)


def _coefficient(xx: Column, yy: Column, xy: Column) -> Column:
    r = F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def _pooled_coefficient() -> Column:
    varies = (F.col("lo_x") < F.col("hi_x")) & (F.col("lo_y") < F.col("hi_y"))
    return F.when(varies, _coefficient(F.col("xx"), F.col("yy"), F.col("xy")))


def entity_moments(trimmed: DataFrame, target: str) -> DataFrame:
    """Per indicator and entity: number of pairs with the target, means, centred sums and extremes.

    Pairs share entity and period, and repeated keys multiply. Rows cross one shuffle, to the
    task of their entity: it has everything that the entity's pairs need, and an entity has no
    more rows than its indicators, periods and revisions make. The target's rows of a period
    are reduced to moments there, so no pair is built.
    """
    is_target = F.col("indicator") == F.lit(target)
    y, period = F.when(is_target, F.col("value")), Window.partitionBy(*KEY)
    n = F.count(F.when(is_target, 1)).over(period)
    rows = (trimmed.dropna(subset=["indicator", *KEY]).select("indicator", *KEY, "value").repartition("entity")
            .withColumns({"n": n, "my": F.avg(y).over(period), "yy": F.var_pop(y).over(period) * n,
                          "lo_y": F.min(y).over(period), "hi_y": F.max(y).over(period)})
            .where(~is_target & (F.col("n") > 0))
            .select("indicator", "entity", "n", F.col("value").alias("mx"), "my", F.lit(0.0).alias("xx"), "yy", F.lit(0.0).alias("xy"),
                    F.col("value").alias("lo_x"), F.col("value").alias("hi_x"), "lo_y", "hi_y"))
    one = Window.partitionBy("indicator", "entity")
    centred = rows.withColumns({c: F.sum(F.col("n") * F.col(m)).over(one) / F.sum("n").over(one)
                                for c, m in (("cx", "mx"), ("cy", "my"))})
    return _pool(centred, ["indicator", "entity"])


def _without_each(parts: DataFrame, whole: DataFrame) -> DataFrame:
    """``indicator, entity, pearson, r``: the coefficient of all pairs and that without the entity's."""
    total = whole.where("pearson is not null").select(
        "indicator", "pearson", *[F.col(c).alias(f"all_{c}") for c in ("n", "mx", "my", "xx", "yy", "xy")])
    left = F.col("all_n") - F.col("n")
    weight = F.try_divide(F.col("n") * F.col("all_n"), left)
    dx, dy = F.col("mx") - F.col("all_mx"), F.col("my") - F.col("all_my")
    rest = join_small(parts, total, "indicator").select(
        "indicator", "entity", "pearson", "all_xx", "all_yy",
        (F.col("all_xx") - F.col("xx") - weight * dx * dx).alias("xx"),
        (F.col("all_yy") - F.col("yy") - weight * dy * dy).alias("yy"),
        (F.col("all_xy") - F.col("xy") - weight * dx * dy).alias("xy"))
    enough = (F.col("xx") >= LEAST_REST * F.col("all_xx")) & (F.col("yy") >= LEAST_REST * F.col("all_yy"))
    rest = materialize(rest.withColumn("enough", F.coalesce(enough, F.lit(False))), "without_entity")

    alone = rest.where("not enough").select("indicator", F.col("entity").alias("left_out"))
    others = join_small(parts, alone, "indicator").where("entity <> left_out")
    direct = _pool_few(others, ["indicator", "left_out"]).select(
        "indicator", F.col("left_out").alias("entity"), _pooled_coefficient().alias("direct"))
    r = F.when(F.col("enough"), _coefficient(F.col("xx"), F.col("yy"), F.col("xy"))).otherwise(F.col("direct"))
    return (join_small(rest, materialize(direct, "without_main_entity"), ["indicator", "entity"], "left")
            .select("indicator", "entity", "pearson", r.alias("r")))


def correlation_confidence(trimmed: DataFrame, target: str) -> DataFrame:
    """Textbook Pearson of every indicator with the target, and how much it depends on single entities.

    ``std_error`` is the jackknife error over entities, ``low`` and ``high`` lie 1.96 errors
    from ``pearson``, and ``top_entity`` is the one whose removal changes the coefficient
    most, to ``pearson_without``. Among equal changes the smallest code counts. These five
    are null where the coefficient is undefined, with all entities or without one of them.
    Indicators without a pair are left out.
    """
    parts = materialize(entity_moments(trimmed, target), "entity_moments")
    sizes = parts.groupBy("indicator").agg(F.count("*").alias("n_entities"))
    whole = materialize(_pool_few(parts, ["indicator"]).withColumn("pearson", _pooled_coefficient())
                        .join(sizes, "indicator"), "pair_moments")
    each = materialize(_without_each(parts, whole).withColumn("change", F.abs(F.col("r") - F.col("pearson"))), "jackknife")
    spread = each.groupBy("indicator").agg(
        F.sqrt((F.count("*") - 1) * F.var_pop("r")).alias("std_error"), F.max("change").alias("most"),
        F.every(F.col("r").isNotNull()).alias("defined")).where("defined").drop("defined")
    spread = materialize(spread, "jackknife_errors")
    top = (join_small(each, spread, "indicator").where(F.col("change") >= F.col("most") - SAME_CHANGE)
           .groupBy("indicator").agg(F.min(F.struct("entity", "r")).alias("top")))
    return (whole.join(spread, "indicator", "left").join(top, "indicator", "left")
            .select("indicator", F.col("n").alias("n_pairs"), "n_entities", "pearson", "std_error",
                    (F.col("pearson") - 1.96 * F.col("std_error")).alias("low"),
                    (F.col("pearson") + 1.96 * F.col("std_error")).alias("high"),
                    F.col("top.entity").alias("top_entity"), F.col("top.r").alias("pearson_without")))
