"""Every table-folder job against the SQL statement of what it returns, on the small folder and on the
folder of odd rows (nulls, repeated rows, repeated keys)."""

import pytest

from panelstats.plans import jobs
from panelstats.plans import sql_statements as sql
from panelstats.streaming import jobs as streaming
from tests.conftest import assert_frames_match, duck

CASES = {
    "observations": (jobs.load_observations_job, sql.OBSERVATIONS),
    "streamed_observations": (streaming.streaming_load_observations_job, sql.OBSERVATIONS),
    "project_lines": (jobs.project_lines_job, sql.PROJECT_LINES),
    "invalid_values": (jobs.invalid_values_job, sql.INVALID_VALUES),
    "label_indicators": (jobs.label_indicators_job, sql.LABEL_INDICATORS),
    "unknown_indicators": (jobs.unknown_indicators_job, sql.UNKNOWN_INDICATORS),
    "series_coverage": (jobs.series_coverage_job, sql.SERIES_COVERAGE),
    "duplicate_keys": (jobs.duplicate_keys_job, sql.DUPLICATE_KEYS),
    "entity_coverage": (jobs.entity_coverage_job, sql.ENTITY_COVERAGE),
    "dedupe_observations": (jobs.dedupe_observations_job, sql.DEDUPED_OBSERVATIONS),
    "values_at_ranks": (jobs.values_at_ranks_job, sql.VALUES_AT_RANKS),
    "sort_by_value": (jobs.sort_by_value_job, sql.SORTED_BY_VALUE),
    "box_plot": (jobs.box_plot_job, sql.BOX_PLOT),
    "trim_outliers": (jobs.trim_outliers_job, sql.TRIMMED_OBSERVATIONS),
    "outlier_rows": (jobs.outlier_rows_job, sql.OUTLIER_ROWS),
    "trim_summary": (jobs.trim_summary_job, sql.TRIM_SUMMARY),
    "min_max_scale": (jobs.min_max_scale_job, sql.MIN_MAX_SCALED),
    "trim_then_scale": (jobs.trim_then_scale_job, sql.TRIMMED_THEN_SCALED),
    "entity_means": (jobs.entity_means_job, sql.ENTITY_MEANS),
    "top_entities": (jobs.top_entities_job, sql.TOP_ENTITIES),
    "streamed_top_entities": (streaming.streaming_top_entities_job, sql.TOP_ENTITIES),
    "rank_entities": (jobs.rank_entities_job, sql.RANKED_ENTITIES),
    "top_entities_since": (jobs.top_entities_since_job, sql.TOP_ENTITIES_SINCE),
    "align_with_target": (jobs.align_with_target_job, sql.ALIGNED_PAIRS),
    "correlate_all_with_target": (jobs.correlate_all_with_target_job, sql.TARGET_CORRELATIONS),
    "pearson_corr": (jobs.pearson_corr_job, sql.PEARSON_WITH_TARGET),
    "feature_correlation_matrix": (jobs.feature_correlation_matrix_job, sql.CORRELATION_MATRIX),
    "indicator_report": (jobs.indicator_report_job, sql.INDICATOR_REPORT),
    "streamed_indicator_report": (streaming.streaming_indicator_report_job, sql.INDICATOR_REPORT),
    "indicator_report_drop_bad": (jobs.indicator_report_drop_bad_job, sql.INDICATOR_REPORT_DROP_BAD),
    "normalized_report": (jobs.normalized_report_job, sql.NORMALIZED_REPORT),
    "report_by_decade": (jobs.report_by_decade_job, sql.REPORT_BY_DECADE),
    "indicator_report_top_entities": (jobs.indicator_report_top_entities_job,
                                      sql.REPORT_TOP_ENTITIES),
    "normalized_top_entities": (jobs.normalized_top_entities_job, sql.NORMALIZED_TOP_ENTITIES),
    "profile_all_indicators": (jobs.profile_all_indicators_job, sql.ALL_INDICATOR_PROFILES),
    "indicator_report_from_text": (jobs.indicator_report_from_text_job, sql.TEXT_INDICATOR_REPORT),
    "indicator_report_top_entities_from_text": (jobs.indicator_report_top_entities_from_text_job,
                                                sql.TEXT_REPORT_TOP_ENTITIES),
    "scatter_export": (jobs.scatter_export_job, sql.SCATTER_PAIRS),
    "streamed_scatter_export": (streaming.streaming_scatter_export_job, sql.SCATTER_PAIRS),
    "scatter_export_from_text": (jobs.scatter_export_from_text_job, sql.TEXT_SCATTER_PAIRS),
    "split_keys": (jobs.split_keys_job, sql.SPLIT_SCATTER_KEYS),
    "scatter_line_fit": (jobs.scatter_line_fit_job, sql.SCATTER_LINE_FIT),
    "streamed_series_moments": (streaming.streaming_series_moments_job, sql.SERIES_MOMENTS),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = data_dir / request.param
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql_statement(spark, folder, name):
    path, con = folder
    job, query = CASES[name]
    got = job(spark, str(path)).toPandas()
    want = con.execute(query).df()
    assert_frames_match(got, want)
