"""Queries whose result SQL can state exactly, compared with that SQL (run by
DuckDB over the same parquet tables) on the sf0.01 tables and on the small
tables with nulls, copies and repeated keys."""

import pytest

from txnguard.operators import cleaning, evaluation, features, investigation, monitoring, quality, reports, training

from txnguard.plans import etl, export, monitoring_jobs, retraining
from txnguard.sources import logs

from .compare import assert_same_rows

CASES = [
    (reports.category_risk_report, reports.CATEGORY_RISK_REPORT_SQL, 1e-4),
    (reports.rate_by_state, reports.RATE_BY_STATE_SQL, 1e-9),
    (reports.business_impact, reports.BUSINESS_IMPACT_SQL, 1e-9),
    (reports.card_risk_report, reports.CARD_RISK_REPORT_SQL, 1e-9),
    (reports.merchant_risk_report, reports.MERCHANT_RISK_REPORT_SQL, 1e-9),
    (reports.merchant_summary, reports.MERCHANT_SUMMARY_SQL, 1e-9),
    (reports.compromise_points, reports.COMPROMISE_POINTS_SQL, 1e-9),
    (investigation.impossible_travel, investigation.IMPOSSIBLE_TRAVEL_SQL, 1e-9),
    (investigation.investigation_cases, investigation.INVESTIGATION_CASES_SQL, 1e-9),
    (investigation.decision_fairness, investigation.DECISION_FAIRNESS_SQL, 1e-9),
    (export.segment_extracts, export.SEGMENT_EXTRACTS_SQL, 1e-9),
    (retraining.retraining_set, retraining.RETRAINING_SET_SQL, 1e-9),
    (quality.dq_types, quality.DQ_TYPES_SQL, 1e-9),
    (evaluation.model_scorecard, evaluation.MODEL_SCORECARD_SQL, 1e-9),
    (reports.hourly_volume, reports.HOURLY_VOLUME_SQL, 1e-9),
    (monitoring.risk_distribution, monitoring.RISK_DISTRIBUTION_SQL, 1e-9),
    (monitoring.timeseries, monitoring.TIMESERIES_SQL, 1e-9),
    (monitoring.fraud_rate_drift, monitoring.FRAUD_RATE_DRIFT_SQL, 1e-9),
    (monitoring.alert_hotspots, monitoring.ALERT_HOTSPOTS_SQL, 1e-9),
    (monitoring.dashboard_metrics, monitoring.DASHBOARD_METRICS_SQL, 1e-9),
    (evaluation.prediction_label_join, evaluation.PREDICTION_LABEL_JOIN_SQL, 1e-9),
    (quality.dq_missing, quality.DQ_MISSING_SQL, 1e-9),
    (cleaning.row_errors, cleaning.ROW_ERRORS_SQL, 1e-9),
    (reports.value_counts, reports.VALUE_COUNTS_SQL, 1e-9),
    (reports.rate_by_time, reports.RATE_BY_TIME_SQL, 1e-9),
    (reports.amount_describe, reports.AMOUNT_DESCRIBE_SQL, 1e-9),
    (reports.amount_stats_by_class, reports.AMOUNT_STATS_BY_CLASS_SQL, 1e-9),
    (monitoring.risk_decision, monitoring.RISK_DECISION_SQL, 1e-9),
    (monitoring.triage_status, monitoring.TRIAGE_STATUS_SQL, 1e-9),
    (evaluation.performance_trend, evaluation.PERFORMANCE_TREND_SQL, 1e-9),
    (quality.dq_business_rules, quality.DQ_BUSINESS_RULES_SQL, 1e-9),
    (features.planar_distance, features.PLANAR_DISTANCE_SQL, 1e-9),
    (features.epoch_parts, features.EPOCH_PARTS_SQL, 1e-9),
    (features.location_clusters, features.LOCATION_CLUSTERS_SQL, 1e-9),
    (features.card_trailing_counts, features.TRAILING_COUNTS_SQL, 1e-9),
    (features.card_velocity, features.CARD_VELOCITY_SQL, 1e-9),
    (monitoring.recent_predictions, monitoring.RECENT_PREDICTIONS_SQL, 1e-9),
    (monitoring.fraud_alerts, monitoring.FRAUD_ALERTS_SQL, 1e-9),
    (monitoring.latency_metrics, monitoring.LATENCY_METRICS_SQL, 1e-9),
    (monitoring.recent_summary, monitoring.RECENT_SUMMARY_SQL, 1e-9),
    (logs.retention_purge, logs.RETENTION_PURGE_SQL, 1e-9),
    (logs.metrics_snapshot_24h, logs.METRICS_SNAPSHOT_24H_SQL, 1e-9),
    (logs.daily_stats_upsert, logs.DAILY_STATS_UPSERT_SQL, 1e-9),
    (logs.sink_masked_log, logs.SINK_MASKED_LOG_SQL, 1e-9),
    (features.geo_features, features.GEO_FEATURES_SQL, 1e-9),
    (training.class_weights, training.CLASS_WEIGHTS_SQL, 1e-9),
    (reports.amount_histogram, reports.AMOUNT_HISTOGRAM_SQL, 1e-9),
    (reports.rate_by_amount_bin, reports.RATE_BY_AMOUNT_BIN_SQL, 1e-9),
    (reports.arg_extremes, reports.ARG_EXTREMES_SQL, 1e-9),
    (reports.rate_by_segment, reports.RATE_BY_SEGMENT_SQL, 1e-9),
    (evaluation.performance_degradation, evaluation.PERFORMANCE_DEGRADATION_SQL, 1e-9),
    (monitoring.threshold_alerts, monitoring.THRESHOLD_ALERTS_SQL, 1e-9),
    (reports.correlation_matrix, reports.CORRELATION_MATRIX_SQL, 1e-9),
    (quality.dq_outliers, quality.DQ_OUTLIERS_SQL, 1e-9),
    (evaluation.model_evaluation, evaluation.MODEL_EVALUATION_SQL, 1e-9),
    (evaluation.validation_gate, evaluation.VALIDATION_GATE_SQL, 1e-9),
    (monitoring.health_score, monitoring.HEALTH_SCORE_SQL, 1e-9),
    (quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL, 1e-9),
    (reports.correlation_ranking, reports.CORRELATION_RANKING_SQL, 1e-9),
    (features.features_original, features.FEATURES_ORIGINAL_SQL, 1e-9),
    (etl.etl_job, etl.ETL_JOB_SQL, 1e-9),
    (features.features_enhanced, features.FEATURES_ENHANCED_SQL, 1e-6),
    (evaluation.select_best_model, evaluation.SELECT_BEST_MODEL_SQL, 1e-9),
    (monitoring.score_drift, monitoring.SCORE_DRIFT_SQL, 1e-9),
    (monitoring_jobs.monitoring_alerts_job, monitoring_jobs.MONITORING_ALERTS_SQL, 1e-9),
    (monitoring_jobs.model_evaluation_job, evaluation.MODEL_EVALUATION_SQL, 1e-9),
    (training.undersample, training.UNDERSAMPLE_SQL, 1e-9),
    (training.stratified_split, training.STRATIFIED_SPLIT_SQL, 1e-9),
    (quality.dq_issue_counts, quality.DQ_ISSUE_COUNTS_SQL, 1e-9),
    (quality.dq_duplicates, quality.DQ_DUPLICATES_SQL, 1e-9),
    (features.categorical_flags, features.CATEGORICAL_FLAGS_SQL, 1e-9),
    (features.time_features, features.TIME_FEATURES_SQL, 1e-9),
    (features.risk_scores, features.RISK_SCORES_SQL, 1e-9),
    (features.amount_percentiles, features.AMOUNT_PERCENTILES_SQL, 1e-9),
    (features.customer_age, features.CUSTOMER_AGE_SQL, 1e-9),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL, 1e-9),
    (evaluation.pr_curve, evaluation.PR_CURVE_SQL, 1e-9),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL, 1e-9),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL, 1e-9),
    (evaluation.cost_benefit, evaluation.COST_BENEFIT_SQL, 1e-6),
    (evaluation.recall_threshold, evaluation.RECALL_THRESHOLD_SQL, 1e-9),
    (features.amount_features, features.AMOUNT_FEATURES_SQL, 1e-9),
    (reports.fraud_modes, reports.FRAUD_MODES_SQL, 1e-9),
    (reports.geographic_stats, reports.GEOGRAPHIC_STATS_SQL, 1e-9),
    (reports.rate_by_demographic, reports.RATE_BY_DEMOGRAPHIC_SQL, 1e-9),
    (reports.top_k_risk, reports.TOP_K_RISK_SQL, 1e-9),
    (quality.dq_dimensions, quality.DQ_DIMENSIONS_SQL, 1e-9),
    (reports.box_stats, reports.BOX_STATS_SQL, 1e-9),
    (reports.dataset_overview, reports.DATASET_OVERVIEW_SQL, 1e-9),
    (features.label_encode, features.LABEL_ENCODE_SQL, 1e-9),
    (features.card_history, features.CARD_HISTORY_SQL, 1e-9),
    # Profile values are rounded to 4 places; float noise may move one step.
    (features.customer_profile_join, features.CUSTOMER_PROFILE_JOIN_SQL, 1.5e-4),
    (features.merchant_profile_join, features.MERCHANT_PROFILE_JOIN_SQL, 1.5e-4),
]


@pytest.mark.parametrize("query,sql,tol", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_query_matches_sql(spark, sf_dir, odd_dir, query, sql, tol, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(query(spark, d), d, sql, abs_=tol)
