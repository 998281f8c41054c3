"""Each table query equals its reference SQL run by DuckDB, on the regular
tables and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from rarewatch.plans import evaluation, forests, monitoring, preparation, scoring, streams
from rarewatch.plans import reference_sql as ref
from tests.oracle import assert_same_rows

CASES = {
    "cast_numeric": (preparation.cast_numeric, ref.CAST_NUMERIC_SQL),
    "drop_unlabelled": (preparation.drop_unlabelled, ref.DROP_UNLABELLED_SQL),
    "fill_features": (preparation.fill_features, ref.FILL_FEATURES_SQL),
    "dedup_rows": (preparation.dedup_rows, ref.DEDUP_ROWS_SQL),
    "stratified_split": (preparation.stratified_split, ref.STRATIFIED_SPLIT_SQL),
    "class_filter": (preparation.class_filter, ref.CLASS_FILTER_SQL),
    "union_classes": (preparation.union_classes, ref.UNION_CLASSES_SQL),
    "class_summary": (preparation.class_summary, ref.CLASS_SUMMARY_SQL),
    "label_index": (preparation.label_index, ref.LABEL_INDEX_SQL),
    "class_weights": (preparation.class_weights, ref.CLASS_WEIGHTS_SQL),
    "weighted_train_rows": (preparation.weighted_train_rows, ref.WEIGHTED_TRAIN_ROWS_SQL),
    "apply_threshold": (evaluation.apply_threshold, ref.APPLY_THRESHOLD_SQL),
    "confusion_counts": (evaluation.confusion_counts, ref.CONFUSION_COUNTS_SQL),
    "binary_metrics": (evaluation.binary_metrics, ref.BINARY_METRICS_SQL),
    "threshold_curve": (evaluation.threshold_curve, ref.THRESHOLD_CURVE_SQL),
    "roc_auc": (evaluation.roc_auc, ref.ROC_AUC_SQL),
    "pr_auc": (evaluation.pr_auc, ref.PR_AUC_SQL),
    "best_thresholds": (evaluation.best_thresholds, ref.BEST_THRESHOLDS_SQL),
    "tune_threshold": (evaluation.tune_threshold, ref.TUNE_THRESHOLD_SQL),
    "decision_report": (evaluation.decision_report, ref.DECISION_REPORT_SQL),
    "ranking_report": (evaluation.ranking_report, ref.RANKING_REPORT_SQL),
    "comparison_report": (evaluation.comparison_report, ref.COMPARISON_REPORT_SQL),
    "compare_rules": (evaluation.compare_rules, ref.COMPARE_RULES_SQL),
    "format_metrics": (evaluation.format_metrics, ref.FORMAT_METRICS_SQL),
    "model_leaderboard": (evaluation.model_leaderboard, ref.MODEL_LEADERBOARD_SQL),
    "metrics_by_merchant": (evaluation.metrics_by_merchant, ref.METRICS_BY_MERCHANT_SQL),
    "compare_model_auc": (evaluation.compare_model_auc, ref.COMPARE_MODEL_AUC_SQL),
    "review_capacity": (evaluation.review_capacity, ref.REVIEW_CAPACITY_SQL),
    "calibrate_scores": (evaluation.calibrate_scores, ref.CALIBRATE_SCORES_SQL),
    "compromised_merchants": (monitoring.compromised_merchants, ref.COMPROMISED_MERCHANTS_SQL),
    "cleaning_report": (monitoring.cleaning_report, ref.CLEANING_REPORT_SQL),
    "feature_drift": (monitoring.feature_drift, ref.FEATURE_DRIFT_SQL),
    "forest_feature_importance": (forests.forest_feature_importance, ref.FOREST_FEATURE_IMPORTANCE_SQL),
    "forest_summary": (forests.forest_summary, ref.FOREST_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


WALK_CASES = {
    "correct_prior": (forests.correct_prior, ref.CORRECT_PRIOR_SQL),
    "leaf_index": (forests.leaf_index, ref.LEAF_INDEX_SQL),
    "score_all_models": (forests.score_all_models, ref.SCORE_ALL_MODELS_SQL),
    "tree_prefix_auc": (forests.tree_prefix_auc, ref.TREE_PREFIX_AUC_SQL),
    "early_stop_trees": (forests.early_stop_trees, ref.EARLY_STOP_TREES_SQL),
    "prefix_forest_scores": (forests.prefix_forest_scores, ref.PREFIX_FOREST_SCORES_SQL),
    "evaluate_saved_model": (scoring.evaluate_saved_model, ref.EVALUATE_SAVED_MODEL_SQL),
    "feed_label_metrics": (scoring.feed_label_metrics, ref.FEED_LABEL_METRICS_SQL),
    "score_stream_job": (streams.score_stream_job, ref.SCORE_STREAM_JOB_SQL),
    "alert_stream_hourly": (streams.alert_stream_hourly, ref.ALERT_STREAM_HOURLY_SQL),
    "alert_once_stream": (streams.alert_once_stream, ref.ALERT_ONCE_STREAM_SQL),
    "require_label": (preparation.require_label, ref.REQUIRE_LABEL_SQL),
    "select_features": (preparation.select_features, ref.SELECT_FEATURES_SQL),
    "score_feed_model_check": (forests.score_feed_model_check, ref.SCORE_FEED_MODEL_CHECK_SQL),
    "scored_csv_roundtrip": (preparation.scored_csv_roundtrip, ref.SCORED_CSV_ROUNDTRIP_SQL),
}


@pytest.mark.parametrize("name", sorted(WALK_CASES))
def test_forest_walks_match_reference_sql(spark, sf001, name):
    query, sql = WALK_CASES[name]
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(WALK_CASES))
def test_forest_walks_match_reference_sql_on_odd_rows(spark, odd_dir, name):
    query, sql = WALK_CASES[name]
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
