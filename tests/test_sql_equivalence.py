"""Each query against the DuckDB statement that states its result."""

import pytest

from panelmill.plans import actions, analysis, feeds, panel
from tests.helpers import duck, rows_of_spark, rows_of_sql

CASES = [
    (actions.unpivot_actions, actions.UNPIVOT_ACTIONS_SQL),
    (actions.quarterly_actions, actions.QUARTERLY_ACTIONS_SQL),
    (actions.sheet_period_labels, actions.SHEET_PERIOD_LABELS_SQL),
    (feeds.credit_gap_indicators, feeds.CREDIT_GAP_INDICATORS_SQL),
    (feeds.debt_service_ratio_indicators, feeds.DEBT_SERVICE_RATIO_INDICATORS_SQL),
    (feeds.residential_property_price_indicators, feeds.RESIDENTIAL_PROPERTY_PRICE_INDICATORS_SQL),
    (feeds.commercial_property_price_indicators, feeds.COMMERCIAL_PROPERTY_PRICE_INDICATORS_SQL),
    (feeds.effective_exchange_rate_indicators, feeds.EFFECTIVE_EXCHANGE_RATE_INDICATORS_SQL),
    (feeds.policy_rate_indicators, feeds.POLICY_RATE_INDICATORS_SQL),
    (feeds.credit_gap_trend_slice, feeds.CREDIT_GAP_TREND_SLICE_SQL),
    (feeds.private_credit_slice, feeds.PRIVATE_CREDIT_SLICE_SQL),
    (feeds.coercion_failures, feeds.COERCION_FAILURES_SQL),
    (feeds.feed_preview, feeds.FEED_PREVIEW_SQL),
    (actions.unpivot_main_tools, actions.UNPIVOT_MAIN_TOOLS_SQL),
    (actions.unpivot_subcategories, actions.UNPIVOT_SUBCATEGORIES_SQL),
    (actions.quarterly_actions_split, actions.QUARTERLY_ACTIONS_SPLIT_SQL),
    (actions.action_panels, actions.ACTION_PANELS_SQL),
    (actions.validate_actions, actions.VALIDATE_ACTIONS_SQL),
    (feeds.total_credit_indicators, feeds.TOTAL_CREDIT_INDICATORS_SQL),
    (feeds.union_feed_extracts, feeds.UNION_FEED_EXTRACTS_SQL),
    (feeds.validate_feeds, feeds.VALIDATE_FEEDS_SQL),
    (feeds.load_feeds_from_manifest, feeds.LOAD_FEEDS_FROM_MANIFEST_SQL),
    (feeds.normalize_feeds, feeds.NORMALIZE_FEEDS_SQL),
    (panel.attach_indicators, panel.ATTACH_INDICATORS_SQL),
    (panel.scoped_panel, panel.SCOPED_PANEL_SQL),
    (panel.distinct_scoped_areas, panel.DISTINCT_SCOPED_AREAS_SQL),
    (panel.missing_summary, panel.MISSING_SUMMARY_SQL),
    (panel.coverage_by_period, panel.COVERAGE_BY_PERIOD_SQL),
    (panel.coverage_by_area, panel.COVERAGE_BY_AREA_SQL),
    (panel.missingness_map, panel.MISSINGNESS_MAP_SQL),
    (analysis.analysis_table, analysis.ANALYSIS_TABLE_SQL),
    (analysis.activation_trend, analysis.ACTIVATION_TREND_SQL),
    (analysis.dataset_summary, analysis.DATASET_SUMMARY_SQL),
    (analysis.validate_analysis_table, analysis.VALIDATE_ANALYSIS_TABLE_SQL),
    (analysis.complete_model_rows, analysis.COMPLETE_MODEL_ROWS_SQL),
    (analysis.standardized_indicators, analysis.STANDARDIZED_INDICATORS_SQL),
    (analysis.correlation_matrix, analysis.CORRELATION_MATRIX_SQL),
    (actions.net_policy_stance, actions.NET_POLICY_STANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, data_dir))
    want = rows_of_sql(duck(data_dir), sql)
    assert len(got) == len(want)
    assert got == want
