"""The indicator report: fences, trimming, trimmed summary and correlation with a
target, for any number of indicators in one grouped plan.

The default parameters ask how five economic indicators track CO2 emissions per
capita, with 1.5 IQR fences.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.operators.correlate import correlate_with_target
from panelstats.operators.quantiles import box_plot
from panelstats.operators.scale import min_max_scale
from panelstats.operators.summary import (
    entity_means,
    series_extremes,
    series_moments,
    top_entities,
)
from panelstats.operators.trim import trim_outliers
from panelstats.session import join_small, materialize

# The report's target and features, by indicator code.
REPORT_TARGET = "EN.ATM.CO2E.PC"
REPORT_FEATURES = ["TX.VAL.MRCH.CD.WT", "TM.VAL.MRCH.CD.WT", "TG.VAL.TOTL.GD.ZS",
                   "NY.GDP.PCAP.CD", "NY.GNP.MKTP.CD"]
REPORT_CODES = [REPORT_TARGET, *REPORT_FEATURES]
# Display labels printed with each report block: the target's, then the features' in order.
REPORT_LABELS = {
    "EN.ATM.CO2E.PC": "CO2 emissions metric tons per capita",
    "TX.VAL.MRCH.CD.WT": "Merchandise Exports $US",
    "TM.VAL.MRCH.CD.WT": "Merchandise Imports $US",
    "TG.VAL.TOTL.GD.ZS": "Merchandise Trade % of GDP",
    "NY.GDP.PCAP.CD": "GDP per capita $US",
    "NY.GNP.MKTP.CD": "GNI $US",
}
GDP_PER_CAPITA = "NY.GDP.PCAP.CD"

REPORT_COLUMNS = ["indicator", "label", "min_value", "low_fence", "q1", "median", "q3",
                  "high_fence", "max_value", "n", "total", "mean", "corr"]


@dataclass
class TrimmedPanel:
    """The shared middle of every report: the (optionally scaled) values, their
    fences, the trimmed rows and the trimmed per-series summary."""

    values: DataFrame
    fences: DataFrame
    trimmed: DataFrame
    stats: DataFrame
    raw_extremes: DataFrame | None


def trimmed_panel(obs: DataFrame, multiplier: float = 1.5, scale: bool = False) -> TrimmedPanel:
    """Fences on all rows of each series, one trimming pass, trimmed summary.

    The observations are read several times (distinct values for the fences, the
    trimmed summary, the correlation pairs), so they are first written once as a
    typed table below the checkpoint folder; raw text is parsed only once.

    With ``scale``, each series is first min-max scaled by its raw extremes (scaling
    comes before trimming, so fences are on the scaled values); the raw extremes are
    kept for the report.
    """
    obs = materialize(obs, "observations")
    raw_extremes = None
    values = obs
    if scale:
        raw_extremes = materialize(series_extremes(obs))
        values = min_max_scale(obs, raw_extremes)
    fences = box_plot(values, multiplier)
    trimmed = trim_outliers(values, fences)
    stats = materialize(series_moments(trimmed))
    return TrimmedPanel(values, fences, trimmed, stats, raw_extremes)


def _labels_frame(obs: DataFrame, labels) -> DataFrame:
    if isinstance(labels, Mapping):
        return obs.sparkSession.createDataFrame(
            list(labels.items()), "indicator string, label string")
    if labels is None:
        return obs.sparkSession.createDataFrame([], "indicator string, label string")
    return labels.select("indicator", "label")


def report_from_panel(panel: TrimmedPanel, target: str | None,
                      features: Sequence[str] | None, labels=None) -> DataFrame:
    """Assemble the report table from a trimmed panel (see :func:`indicator_report`)."""
    stats = panel.stats
    rows = stats.join(panel.fences.drop("n"), "indicator", "left")
    if panel.raw_extremes is not None:
        rows = rows.drop("min_value", "max_value").join(panel.raw_extremes, "indicator", "left")
    if target is not None:
        values = panel.trimmed.where(F.col("value").isNotNull())
        centres = stats.select("indicator", F.col("mean").alias("centre"))
        corr = correlate_with_target(values, target, features, centres).select("indicator", "corr")
        rows = rows.join(corr, "indicator", "left")
    else:
        rows = rows.withColumn("corr", F.lit(None).cast("double"))
    rows = join_small(rows, _labels_frame(stats, labels), "indicator", "left")
    return rows.select(*REPORT_COLUMNS)


def indicator_report(obs: DataFrame, target: str = REPORT_TARGET,
                     features: Sequence[str] = tuple(REPORT_FEATURES),
                     labels=None, multiplier: float = 1.5,
                     scale: bool = False) -> DataFrame:
    """Per indicator with observations: box-plot quartiles and fences on all its
    rows, one trimming pass, ``min_value``, ``max_value``, ``n``, ``total`` and
    ``mean`` of the trimmed rows, and for features the centred correlation with
    the trimmed target (centred on the whole trimmed series means, over the inner
    join on entity and period with duplicates multiplying). The target's ``corr``
    is null.

    ``obs`` may hold any indicators; only the target and features are reported.
    With ``scale`` the series are min-max scaled first, min/max are the raw
    extremes, and a constant series keeps only its row count and extremes.
    ``labels`` is a mapping or an ``(indicator, label)`` table; by default the
    report's own labels.
    """
    codes = [target, *features]
    obs = obs.where(F.col("indicator").isin(codes))
    panel = trimmed_panel(obs, multiplier, scale)
    return report_from_panel(panel, target, list(features),
                             REPORT_LABELS if labels is None else labels)


def normalized_report(obs: DataFrame, target: str = REPORT_TARGET,
                      features: Sequence[str] = tuple(REPORT_FEATURES),
                      labels=None, multiplier: float = 1.5) -> DataFrame:
    """The report with every series min-max scaled before its fences are computed;
    ``min_value`` and ``max_value`` are the raw extremes."""
    return indicator_report(obs, target, features, labels, multiplier, scale=True)


DECADE_REPORT_COLUMNS = ["indicator", "decade"] + REPORT_COLUMNS[1:]


def report_by_decade(obs: DataFrame, target: str = REPORT_TARGET,
                     features: Sequence[str] = tuple(REPORT_FEATURES),
                     labels=None, multiplier: float = 1.5) -> DataFrame:
    """The report computed separately for every decade of years: fences, trimming
    and summary per (indicator, decade) series, and each feature's centred
    correlation with the target's trimmed series of the same decade. Shows
    whether the relation to the target holds over time. Rows whose period is not
    a four-digit year have no decade and are left out.

    Each (indicator, decade) is treated as a series of its own. Pairs join on
    (entity, period), and equal periods share a decade, so once every trimmed
    series is centred on its own mean the target rows of all decades can share
    one code and each feature pairs only with its own decade's target.
    """
    codes = [target, *features]
    period = F.col("period")
    decade = F.when(period.rlike(r"^[0-9]{4}\z"),
                    (F.floor(period.cast("int") / 10) * 10).cast("int"))
    series = (obs.where(F.col("indicator").isin(codes))
              .withColumn("_decade", decade).where(F.col("_decade").isNotNull())
              .withColumn("indicator", F.concat_ws("@", "indicator", F.col("_decade").cast("string")))
              .drop("_decade"))
    panel = trimmed_panel(series, multiplier)
    means = panel.stats.select("indicator", F.col("mean").alias("_mean"))
    centred = (join_small(panel.trimmed, means, "indicator")
               .withColumn("value", F.col("value") - F.col("_mean")).drop("_mean"))
    is_target = F.col("indicator").startswith(target + "@")
    centred = centred.withColumn("indicator", F.when(is_target, F.lit(target))
                                 .otherwise(F.col("indicator")))
    zero = materialize(panel.stats.select(
        F.when(F.col("indicator").startswith(target + "@"), F.lit(target))
        .otherwise(F.col("indicator")).alias("indicator"),
        F.lit(0.0).alias("centre")).distinct())
    corr = correlate_with_target(centred, target, None, zero).select("indicator", "corr")
    rows = (panel.stats.join(panel.fences.drop("n"), "indicator", "left")
            .join(corr, "indicator", "left"))
    # Series codes are "<indicator>@<decade>", the decade being four digits.
    code = r"^(.*)@([0-9]{4})\z"
    rows = rows.select("*", F.regexp_extract("indicator", code, 2).cast("int").alias("decade")) \
        .withColumn("indicator", F.regexp_extract("indicator", code, 1))
    rows = join_small(rows, _labels_frame(panel.stats, REPORT_LABELS if labels is None else labels),
                      "indicator", "left")
    return rows.select(*DECADE_REPORT_COLUMNS)


def report_top_entities(obs: DataFrame, codes: Sequence[str] = tuple(REPORT_CODES),
                        k: int = 10, multiplier: float = 1.5,
                        scale: bool = False) -> DataFrame:
    """The ``k`` entities with the highest mean trimmed (optionally scaled) value
    for each listed indicator, as printed under each report block."""
    panel = trimmed_panel(obs.where(F.col("indicator").isin(list(codes))), multiplier, scale)
    return top_entities(entity_means(panel.trimmed), k)


def report_with_rankings(obs: DataFrame, target: str = REPORT_TARGET,
                         features: Sequence[str] = tuple(REPORT_FEATURES), labels=None,
                         k: int = 10, multiplier: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """The report and the top ``k`` entities of each of its indicators, both from one
    trimming of each series."""
    panel = trimmed_panel(obs.where(F.col("indicator").isin([target, *features])), multiplier)
    report = report_from_panel(panel, target, list(features),
                               REPORT_LABELS if labels is None else labels)
    return report, top_entities(entity_means(panel.trimmed), k)


def compare_reports(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """How the figures of one report and its ranking move to those of another: one row per
    indicator of the later report, with ``n_entered``, the entities new in its ranking."""
    figures = ["n", "mean", "corr"]
    old, new = (report.select("indicator", *[F.col(c).alias(f"{c}_{when}") for c in figures])
                for (report, _), when in ((before, "before"), (after, "after")))
    entered = (after[1].join(before[1], ["indicator", "entity"], "left_anti")
               .groupBy("indicator").agg(F.count("*").alias("n_entered")))
    return (new.join(old, "indicator", "left").join(entered, "indicator", "left")
            .select("indicator", *[f"{c}_{when}" for c in figures for when in ("before", "after")],
                    F.coalesce("n_entered", F.lit(0)).cast("long").alias("n_entered")))


def profile_all_indicators(obs: DataFrame, catalogue_labels: DataFrame | None = None,
                           multiplier: float = 1.5) -> DataFrame:
    """The report for every indicator in ``obs``, without correlation; ``label``
    from the catalogue (null for codes it lacks)."""
    panel = trimmed_panel(obs, multiplier)
    return report_from_panel(panel, None, None, catalogue_labels).drop("corr")
