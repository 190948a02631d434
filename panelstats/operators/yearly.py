"""Series with one value per year: growth, gaps between years, and trends.

Every function expects at most one observation per entity, indicator and year, as
:func:`panelstats.sources.latest_observations` gives them. A series then has at most as
many rows as there are years, so windows over one series stay small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.operators.summary import FOUR_DIGITS

SERIES = ["entity", "indicator"]


def keep_years(obs: DataFrame) -> DataFrame:
    """Observations whose period is exactly four ASCII digits, with ``year`` as a number."""
    return (obs.where(F.col("period").rlike(FOUR_DIGITS))
            .withColumn("year", F.col("period").try_cast("int")))


def growth_values(obs: DataFrame) -> DataFrame:
    """Each value's relative change since the year before, ``(v - p) / |p|``, as an observation.

    Values without one for the year before, or after a zero, have no growth; nor have
    those whose growth isn't finite. Rows without an indicator or a four-digit year are
    left out.
    """
    series = Window.partitionBy(*SERIES).orderBy("year")
    before = F.when(F.lag("year").over(series) == F.col("year") - 1, F.lag("value").over(series))
    growth = F.try_divide(F.col("value") - F.col("_before"), F.abs("_before"))
    return (keep_years(obs.where(F.col("indicator").isNotNull())).withColumn("_before", before)
            .select("entity", "period", "indicator", growth.alias("value"))
            .where(F.abs("value") < float("inf")))


def fill_gaps(obs: DataFrame) -> DataFrame:
    """``entity, indicator, year, value, filled``: missing years between two reported ones
    get values on the straight line between them. Nothing is filled before the first or
    after the last year of a series."""
    series = Window.partitionBy(*SERIES).orderBy("year")
    rows = keep_years(obs).withColumns({"_next": F.lead("year").over(series),
                                        "_to": F.lead("value").over(series)})
    last = F.coalesce(F.col("_next") - 1, F.col("year"))
    step = (F.col("_to") - F.col("value")) * (F.col("_year") - F.col("year")) / (F.col("_next") - F.col("year"))
    filled = F.col("_year") > F.col("year")
    return (rows.withColumn("_year", F.explode(F.sequence("year", last)))
            .select("entity", "indicator", F.col("_year").alias("year"),
                    F.when(filled, F.col("value") + step).otherwise(F.col("value")).alias("value"),
                    filled.alias("filled")))


def unit_slips(obs: DataFrame) -> DataFrame:
    """``entity, indicator, year, value, expected, corrected`` for values that look a thousand
    times too large or too small beside the same series' nearest other years.

    ``expected`` is the geometric mean of the nearest values before and after; the first
    and last year of a series take the two nearest. Zeros, rows without an indicator or a
    four-digit year, and series of fewer than three years are left out. Neighbours count as
    they are, so two slips side by side can hide each other.
    """
    series = Window.partitionBy(*SERIES).orderBy("year")
    rows = keep_years(obs.where(F.col("indicator").isNotNull() & (F.col("value") != 0)))
    beside = {f"_{i}": F.abs(F.lag("value", i).over(series)) for i in (1, 2)}
    beside |= {f"_{i}_on": F.abs(F.lead("value", i).over(series)) for i in (1, 2)}
    before, after = F.coalesce("_1", "_2_on"), F.coalesce("_1_on", "_2")
    ratio = F.abs("value") / F.col("expected")
    corrected = (F.when(ratio.between(10 ** 2.5, 10 ** 3.5), F.col("value") / 1000)
                 .when(ratio.between(10 ** -3.5, 10 ** -2.5), F.col("value") * 1000))
    return (rows.withColumns(beside).withColumn("expected", F.sqrt(before) * F.sqrt(after))
            .withColumn("corrected", corrected).where(F.col("corrected").isNotNull())
            .select("entity", "indicator", "year", "value", "expected", "corrected"))


def correct_units(obs: DataFrame) -> DataFrame:
    """The observations with the corrected values of :func:`unit_slips` in place of the originals."""
    slips = unit_slips(obs).select(*SERIES, F.format_string("%04d", "year").alias("period"), "corrected")
    return (obs.join(slips, [*SERIES, "period"], "left")
            .withColumn("value", F.coalesce("corrected", "value")).select(*obs.columns))


def side_by_side(yearly: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row per entity and year with one column per indicator, and ``n_filled``, the
    number of its filled values. ``columns`` maps column names to indicator codes."""
    cells = [F.max(F.when(F.col("indicator") == F.lit(code), F.col("value"))).alias(name)
             for name, code in columns.items()]
    return (yearly.where(F.col("indicator").isin(list(columns.values()))).groupBy("entity", "year")
            .agg(*cells, F.count_if(F.col("filled")).cast("int").alias("n_filled")))


def _slope(value: str) -> Column:
    """Least-squares slope per year; exactly zero where all values are the same."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.regr_slope(value, "year"))


def decoupling(panel: DataFrame, output: str, burden: str, names: tuple[str, str]) -> DataFrame:
    """Entities' trends of ``output`` and ``burden`` over the years in which both are known.

    ``decoupled`` marks those whose output grows while the burden falls. Entities with
    fewer than two such years have no trend and are left out. ``names`` are the columns
    for the slopes of output and burden.
    """
    both = panel.where(F.col(output).isNotNull() & F.col(burden).isNotNull())
    up, down = names
    return (both.groupBy("entity")
            .agg(F.count("*").alias("n_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 _slope(burden).alias(down), _slope(output).alias(up))
            .where("n_years >= 2")
            .withColumn("decoupled", (F.col(up) > 0) & (F.col(down) < 0)))


def emission_drivers(panel: DataFrame, burden: str = "co2", wealth: str = "gdp_per_capita",
                     income: str = "gni") -> DataFrame:
    """Each year's change in total emissions, split into what more people, more wealth per
    head and more emissions per unit of wealth add to it.

    ``burden`` and ``wealth`` are per head, so ``income / wealth`` estimates the people. The
    split weighs relative changes by the logarithmic mean of emissions before and after, so
    the three effects add up to the change. A year covers entities whose three values are
    above zero in it and in the year before.
    """
    rows = panel.where((F.col(burden) > 0) & (F.col(wealth) > 0) & (F.col(income) > 0)).select(
        "entity", "year", (F.col(income) / F.col(wealth)).alias("population"), F.col(wealth).alias("wealth"),
        (F.col(burden) / F.col(wealth)).alias("intensity"),
        (F.col(income) / F.col(wealth) * F.col(burden)).alias("emissions"))
    causes = ["population", "wealth", "intensity"]
    order = Window.partitionBy("entity").orderBy("year")
    rows = rows.withColumns({f"{c}_before": F.lag(c).over(order) for c in ["year", "emissions", *causes]})
    rows = rows.where(F.col("year_before") == F.col("year") - 1)
    # log1p keeps small changes exact.
    growth = F.log1p((F.col("emissions") - F.col("emissions_before")) / F.col("emissions_before"))
    weight = F.when(growth == 0, F.col("emissions")).otherwise((F.col("emissions") - F.col("emissions_before")) / growth)
    return (rows.withColumn("weight", weight).groupBy("year").agg(
        F.count("*").alias("n_entities"), F.sum("emissions_before").alias("emissions_before"),
        F.sum("emissions").alias("emissions_after"),
        *[F.sum(F.col("weight") * F.log(F.col(c) / F.col(f"{c}_before"))).alias(f"{c}_effect") for c in causes]))
