"""Jobs over a folder of tables: one function per analysis, each taking the
session and the folder that holds ``indicator_rows.parquet``,
``indicator_lines.parquet`` and ``indicator_series.parquet``.

Jobs marked ``table_job`` write their result to a new folder below the session's
checkpoint root (see :func:`panelstats.session.fresh_path`) and return the table read
back, so that the returned DataFrame is the written result, not a plan that could be
recomputed differently. The tables written on the way there are removed, and tasks read
table files in small pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.functions.keys import compose_keys, split_keys
from panelstats.operators import catalogue as cat
from panelstats.operators import confidence, correlate, peers, quality, ranks, regression, releases, scale, summary, trim, yearly
from panelstats.operators.quantiles import approx_box_plot, box_plot
from panelstats.operators.repair import repair_records, repaired_observations
from panelstats.plans.report import (
    GDP_PER_CAPITA,
    REPORT_CODES,
    REPORT_FEATURES,
    REPORT_TARGET,
    compare_reports,
    indicator_report,
    normalized_report,
    profile_all_indicators,
    report_by_decade,
    report_top_entities,
    report_with_rankings,
    trimmed_panel,
)
from panelstats.session import fresh_path, materialize, small_splits, temporary_tables
from panelstats.sources.export import ExportFolder, read_pairs_csv, write_pairs_csv
from panelstats.sources.lines import observations_from_split_lines, parse_csv_lines, project_lines
from panelstats.sources.observations import RAW_SCHEMA, latest_observations, load_observations
from panelstats.sources.tables import read_raw_rows, read_table, write_table

RECENT_SINCE = 2005
# Columns of the yearly panel and the indicators they hold.
PANEL_COLUMNS = {
    "co2": "EN.ATM.CO2E.PC",
    "exports": "TX.VAL.MRCH.CD.WT",
    "imports": "TM.VAL.MRCH.CD.WT",
    "trade_pct": "TG.VAL.TOTL.GD.ZS",
    "gdp_per_capita": "NY.GDP.PCAP.CD",
    "gni": "NY.GNP.MKTP.CD",
}


# ---------------------------------------------------------------- inputs

def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The observation file's six string fields, read with the declared schema."""
    return read_raw_rows(spark, f"{folder.rstrip('/')}/indicator_rows.parquet")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines with their line numbers."""
    return read_table(spark, folder, "indicator_lines").select("line_no", "line")


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "indicator_series")


def observations(spark: SparkSession, folder: str, codes=None, on_bad: str = "zero") -> DataFrame:
    return load_observations(raw_rows(spark, folder), codes, on_bad)


def staged_observations(spark: SparkSession, folder: str, codes=None,
                        on_bad: str = "zero") -> DataFrame:
    """Typed observations written once below the checkpoint folder, for jobs that
    read them several times: the raw text is parsed once and later reads are
    columnar."""
    return materialize(observations(spark, folder, codes, on_bad), "observations")


def _publish(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    return write_table(df, fresh_path(df.sparkSession, "tables", name), partition_by)


def table_job(partition_by: Sequence[str] = ()) -> Callable:
    """A job whose result is written as a table, after which only that table is left."""

    def decorate(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @wraps(job)
        def run(spark: SparkSession, folder: str) -> DataFrame:
            with temporary_tables(spark), small_splits(spark):
                return _publish(job(spark, folder), job.__name__.removesuffix("_job"), partition_by)

        return run

    return decorate


def _trimmed(spark, folder, codes=None):
    return trim.trim_outliers(staged_observations(spark, folder, codes))


# ---------------------------------------------------------------- loading

@table_job(partition_by=["indicator"])
def load_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations of every indicator, written partitioned by indicator."""
    return observations(spark, folder)


@table_job(partition_by=["indicator"])
def load_observations_from_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations from raw CSV lines (quote-aware), written partitioned by
    indicator."""
    records = parse_csv_lines(raw_lines(spark, folder))
    return load_observations(records)


def parse_indicator_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV lines as quote-aware six-field records."""
    return parse_csv_lines(raw_lines(spark, folder))


def project_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV lines split on every comma into positional fields."""
    return project_lines(raw_lines(spark, folder))


@table_job()
def malformed_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot give a clean observation, written to a quarantine table."""
    return quality.malformed_lines(raw_lines(spark, folder))


@table_job()
def invalid_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose value is not a number, written to a quarantine table."""
    return quality.invalid_values(raw_rows(spark, folder))


# ---------------------------------------------------------------- catalogue and coverage

def label_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    return cat.label_indicators(observations(spark, folder), catalogue(spark, folder))


def unknown_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    return cat.unknown_indicators(raw_rows(spark, folder), catalogue(spark, folder))


def series_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary.series_coverage(observations(spark, folder))


def entity_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which entities report each indicator, how often and over which years."""
    return summary.entity_coverage(observations(spark, folder))


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary.duplicate_keys(observations(spark, folder))


@table_job()
def dedupe_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary.dedupe_observations(observations(spark, folder))


# ---------------------------------------------------------------- order statistics

@table_job()
def values_at_ranks_job(spark: SparkSession, folder: str) -> DataFrame:
    return ranks.values_at_ranks(observations(spark, folder))


@table_job()
def sort_by_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return ranks.sort_by_value(observations(spark, folder))


@table_job()
def box_plot_job(spark: SparkSession, folder: str) -> DataFrame:
    return box_plot(materialize(observations(spark, folder).select("indicator", "value"), "values"))


def approx_box_plot_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_box_plot(observations(spark, folder))


# ---------------------------------------------------------------- trimming and scaling

@table_job(partition_by=["indicator"])
def trim_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed observations of every indicator, written as a table."""
    return _trimmed(spark, folder)


@table_job()
def outlier_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return trim.outlier_rows(staged_observations(spark, folder))


@table_job()
def trim_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return trim.trim_summary(staged_observations(spark, folder))


@table_job()
def iterative_trim_job(spark: SparkSession, folder: str) -> DataFrame:
    return trim.iterative_trim(staged_observations(spark, folder))


@table_job()
def min_max_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    return scale.min_max_scale(staged_observations(spark, folder))


@table_job()
def trim_then_scale_job(spark: SparkSession, folder: str) -> DataFrame:
    return scale.trim_then_scale(_trimmed(spark, folder))


# ---------------------------------------------------------------- entities

@table_job()
def entity_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary.entity_means(_trimmed(spark, folder))


@table_job()
def top_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary.top_entities(summary.entity_means(_trimmed(spark, folder)), 10)


@table_job()
def rank_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    return summary.rank_entities(summary.entity_means(_trimmed(spark, folder)))


@table_job()
def top_entities_since_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten per indicator on periods from 2005, trimming on all periods."""
    return summary.top_entities_since(_trimmed(spark, folder), RECENT_SINCE, 10)


def latest_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest revision of every observation in the raw text lines."""
    return latest_observations(parse_csv_lines(raw_lines(spark, folder)))


# ---------------------------------------------------------------- correlation

@table_job(partition_by=["indicator"])
def align_with_target_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed (feature, target) pairs, written partitioned by feature."""
    pairs = correlate.align_with_target(_trimmed(spark, folder, REPORT_CODES),
                                        REPORT_TARGET, REPORT_FEATURES)
    return pairs


@table_job()
def correlate_all_with_target_job(spark: SparkSession, folder: str) -> DataFrame:
    panel = trimmed_panel(observations(spark, folder))
    centres = panel.stats.select("indicator", F.col("mean").alias("centre"))
    return correlate.correlate_with_target(panel.trimmed, REPORT_TARGET, None, centres)


@table_job()
def correlation_confidence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each correlation with the target can be trusted, and which entity sways it most."""
    return confidence.correlation_confidence(_trimmed(spark, folder), REPORT_TARGET)


@table_job()
def pearson_corr_job(spark: SparkSession, folder: str) -> DataFrame:
    return correlate.pearson_corr(_trimmed(spark, folder, REPORT_CODES),
                                  REPORT_TARGET, REPORT_FEATURES)


@table_job()
def feature_correlation_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return correlate.correlation_matrix(_trimmed(spark, folder, REPORT_CODES), REPORT_CODES)


def target_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    with temporary_tables(spark):
        return regression.target_regression(_trimmed(spark, folder, REPORT_CODES),
                                            REPORT_TARGET, REPORT_FEATURES)


# ---------------------------------------------------------------- reports

@table_job()
def indicator_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default report, written as a table."""
    return indicator_report(observations(spark, folder, REPORT_CODES))


@table_job()
def indicator_report_drop_bad_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default report with unparseable values dropped instead of zeroed."""
    obs = observations(spark, folder, REPORT_CODES, on_bad="drop")
    return indicator_report(obs)


@table_job()
def normalized_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The report with each series min-max scaled before trimming."""
    obs = observations(spark, folder, REPORT_CODES)
    return normalized_report(obs)


@table_job()
def report_by_decade_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default report per decade of years, written as a table."""
    return report_by_decade(observations(spark, folder, REPORT_CODES))


@table_job()
def indicator_report_top_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten entities of each report indicator, written beside the report."""
    top = report_top_entities(observations(spark, folder, REPORT_CODES))
    return top


@table_job()
def normalized_top_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    return report_top_entities(observations(spark, folder, REPORT_CODES), scale=True)


@table_job()
def profile_all_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    labels = cat.catalogue_labels(catalogue(spark, folder)).select("indicator", "label")
    return profile_all_indicators(observations(spark, folder), labels)


def _text_observations(spark, folder, codes):
    return observations_from_split_lines(raw_lines(spark, folder), codes)


@table_job()
def indicator_report_from_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default report from raw lines under the every-comma rule."""
    rep = indicator_report(_text_observations(spark, folder, REPORT_CODES))
    return rep


@table_job()
def indicator_report_top_entities_from_text_job(spark: SparkSession, folder: str) -> DataFrame:
    top = report_top_entities(_text_observations(spark, folder, REPORT_CODES))
    return top


def report_with_rankings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The default report with every indicator's top-ten ranking beneath it: one row per
    ranked entity, with its indicator's report row. Report and ranking are written as two
    tables side by side."""
    path = fresh_path(spark, "tables", "report_with_rankings")
    with temporary_tables(spark):
        report, ranking = report_with_rankings(observations(spark, folder, REPORT_CODES))
        report = write_table(report, f"{path}/report")
        ranking = write_table(ranking, f"{path}/ranking")
    return report.join(ranking, "indicator")


# ---------------------------------------------------------------- newer releases

def newer_release(spark: SparkSession, folder: str, on_bad: str = "zero") -> DataFrame:
    """The newer release: one observation per key from the raw text lines."""
    return latest_observations(parse_csv_lines(raw_lines(spark, folder)), on_bad)


@table_job(partition_by=["indicator"])
def merge_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored observations with those of the newer release in place of their keys."""
    return releases.merge_release(observations(spark, folder), newer_release(spark, folder))


def release_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the newer release would change in the stored observations, per indicator."""
    return releases.release_changes(observations(spark, folder), newer_release(spark, folder))


@table_job()
def release_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the newer release would move the default report and its rankings. The stored
    observations stay as they are."""
    stored = materialize(observations(spark, folder, REPORT_CODES), "observations")
    release = newer_release(spark, folder).where(F.col("indicator").isin(REPORT_CODES))
    return compare_reports(report_with_rankings(stored), report_with_rankings(releases.merge_release(stored, release)))


def repair_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Observations from all raw rows that can be repaired; the others go to a quarantine
    table beside them, raw and with a reason."""
    path = fresh_path(spark, "tables", "repair_observations")
    with temporary_tables(spark):
        records = materialize(repair_records(raw_rows(spark, folder), catalogue(spark, folder)), "repaired_records")
        write_table(records.where("reason IS NOT NULL").select(*RAW_SCHEMA.names, "reason"), f"{path}/quarantine")
        return write_table(repaired_observations(records), f"{path}/observations")


# ---------------------------------------------------------------- yearly series

@table_job()
def unit_slips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the newer release that were published in the wrong unit, with corrections."""
    return yearly.unit_slips(newer_release(spark, folder))


@table_job()
def emission_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    """What drives each year's change in total CO2: people, output per head, or CO2 per output."""
    return yearly.emission_drivers(_clean_panel(spark, folder, correct=True))


def _clean_panel(spark: SparkSession, folder: str, correct: bool = False) -> DataFrame:
    codes = list(PANEL_COLUMNS.values())
    latest = newer_release(spark, folder, on_bad="drop").where(F.col("indicator").isin(codes))
    years = materialize(yearly.keep_years(latest).drop("year", "line_no"), "yearly_observations")
    if correct:
        years = materialize(yearly.correct_units(years), "corrected_observations")
    return yearly.side_by_side(yearly.fill_gaps(trim.trim_outliers(years)), PANEL_COLUMNS)


@table_job()
def clean_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 and the five features side by side per entity and year, from the latest
    revisions: unusable values are gaps, outliers are removed, and gaps between two
    reported years are filled."""
    return _clean_panel(spark, folder)


@table_job()
def decoupling_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose output per head grows while their CO2 per head falls."""
    return yearly.decoupling(_clean_panel(spark, folder), "gdp_per_capita", "co2", ("gdp_slope", "co2_slope"))


@table_job()
def panel_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    """How CO2 responds to trade, output and income within entities, beside effects of entity and year."""
    target, *features = PANEL_COLUMNS
    return regression.elasticities(materialize(_clean_panel(spark, folder), "panel"), target, features)


@table_job()
def peer_benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's CO2 beside that of the ten entities most like it in trade, output and income."""
    target, *features = PANEL_COLUMNS
    return peers.peer_benchmark(_clean_panel(spark, folder), target, features)


@table_job()
def growth_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every indicator's yearly growth with that of the target."""
    panel = trimmed_panel(yearly.growth_values(newer_release(spark, folder)))
    centres = panel.stats.select("indicator", F.col("mean").alias("centre"))
    found = correlate.correlate_with_target(panel.trimmed, REPORT_TARGET, None, centres)
    sizes = panel.fences.select("indicator", F.col("n").alias("n_growth"))
    return found.join(sizes, "indicator").select("indicator", "n_growth", "n_pairs", "corr", "pearson")


# ---------------------------------------------------------------- scatter export

def scatter_pairs(obs: DataFrame, target: str = REPORT_TARGET,
                  feature: str = GDP_PER_CAPITA) -> DataFrame:
    """Raw target and feature values per entity-year: ``key, y, x``."""
    return compose_keys(correlate.pair_indicators(obs, feature, target)).select("key", "y", "x")


def export_pairs(pairs: DataFrame, name: str) -> DataFrame:
    """Write the pairs as headerless CSV into a new folder and read it back."""
    path = fresh_path(pairs.sparkSession, "exports", name)
    write_pairs_csv(pairs, path)
    return read_pairs_csv(pairs.sparkSession, path)


def scatter_export_job(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder, [REPORT_TARGET, GDP_PER_CAPITA])
    return export_pairs(scatter_pairs(obs), "scatter_export")


def scatter_export_from_text_job(spark: SparkSession, folder: str) -> DataFrame:
    obs = _text_observations(spark, folder, [REPORT_TARGET, GDP_PER_CAPITA])
    return export_pairs(scatter_pairs(obs), "scatter_export_from_text")


def refresh_scatter_export(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Export the stored observations' pairs into the new or empty folder ``path``, then
    the newer release's pairs in their place; returns the folder read back."""
    codes = [REPORT_TARGET, GDP_PER_CAPITA]
    export = ExportFolder(spark, path)
    export.replace(scatter_pairs(observations(spark, folder, codes)))
    export.replace(scatter_pairs(load_observations(parse_csv_lines(raw_lines(spark, folder)), codes)))
    return export.read()


def refresh_scatter_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """The refreshed export in a folder of its own below the checkpoint root."""
    return refresh_scatter_export(spark, folder, fresh_path(spark, "exports", "refresh_scatter_export"))


def split_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    pairs = scatter_pairs(observations(spark, folder, [REPORT_TARGET, GDP_PER_CAPITA]))
    return split_keys(pairs).select("key", "entity", "period", "y", "x")


@table_job()
def scatter_line_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    obs = observations(spark, folder, [REPORT_TARGET, GDP_PER_CAPITA])
    return regression.line_fit(obs, REPORT_TARGET, GDP_PER_CAPITA)


__all__ = [name for name in dir() if name.endswith("_job")] + [
    "raw_rows", "raw_lines", "catalogue", "observations", "staged_observations",
    "scatter_pairs", "export_pairs"]
