"""Tests that every named query expressible in SQL matches its reference SQL run in DuckDB."""

import pytest

from alarmsieve.plans import (
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    extraction,
    extraction_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL = {
    extraction.extract_training_table: extraction_sql.TRAINING_ROWS,
    extraction.merge_new_verdicts: extraction_sql.MERGED_TRAINING_ROWS,
    extraction.finding_features: extraction_sql.FINDING_FEATURES,
    extraction.feature_drift: extraction_sql.FEATURE_DRIFT,
    extraction.cve_features: extraction_sql.CVE_FEATURES,
    extraction.cve_score_rollup: extraction_sql.CVE_SCORE_ROLLUP,
    extraction.first_license: extraction_sql.FIRST_LICENSE,
    extraction.finding_context: extraction_sql.FINDING_CONTEXT,
    extraction.dropped_findings: extraction_sql.DROPPED_FINDINGS,
    extraction.version_affected: extraction_sql.VERSION_MATCHES,
    extraction.attach_labels: extraction_sql.FINDINGS_WITH_LABELS,
    extraction.label_lineage: extraction_sql.LABEL_LINEAGE,
    extraction.false_alarm_history: extraction_sql.FALSE_ALARM_HISTORY,
    extraction.history_lookup: extraction_sql.HISTORY_LOOKUP,
    extraction.false_alarm_rates: extraction_sql.FALSE_ALARM_RATES,
    exports.csv_round_trip: exports_sql.CSV_ROUND_TRIP,
    preparation.prepare_dataset: preparation_sql.PREPARED_DATASET,
    preparation.fit_category_maps: preparation_sql.FITTED_CATEGORIES,
    preparation.apply_category_maps: preparation_sql.APPLIED_CATEGORIES,
    preparation.unseen_categories: preparation_sql.UNSEEN_CATEGORIES,
    preparation.encode_large_vocabulary: preparation_sql.PACKAGE_CODES,
    preparation.encode_label: preparation_sql.STATUS_CLASSES,
    preparation.class_distribution: preparation_sql.CLASS_DISTRIBUTION,
    preparation.balanced_training_set: preparation_sql.BALANCED_SET_SIZES,
    scoring.load_bundle: scoring_sql.BUNDLE_CONTENTS,
    scoring.save_bundle: scoring_sql.SAVED_NODES,
    scoring.score_saved_model: scoring_sql.SCORES,
    scoring.score_open_findings: scoring_sql.OPEN_FINDING_SCORES,
    scoring.predict_margin: scoring_sql.MARGINS,
    scoring.score_first_rows: scoring_sql.FIRST_SCORES,
    evaluation.evaluate_saved_model: evaluation_sql.QUALITY,
    evaluation.check_saved_model: evaluation_sql.RELEASE_CHECK,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.confusion_totals: evaluation_sql.CONFUSION_TOTALS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.staged_log_loss: evaluation_sql.STAGED_LOG_LOSS,
    evaluation.evaluate_by_tool: evaluation_sql.QUALITY_BY_TOOL,
    evaluation.retune_threshold: evaluation_sql.RETUNED_THRESHOLD,
    streams.stream_score_findings: scoring_sql.FINDING_SCORES,
    streams.stream_confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    streams.stream_training_rows: extraction_sql.TRAINING_ROWS,
    streams.stream_false_alarm_history: extraction_sql.DATED_FALSE_ALARM_HISTORY,
    streams.stream_class_counts: streams_sql.DAILY_CLASS_COUNTS,
}


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(data_dir, SQL[query])
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [query for query in SQL if query.__module__ == evaluation.__name__]
)
def test_reports_match_reference_sql_on_empty_input(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(empty_dir, SQL[query]))
