"""Every job with an SQL statement of its result returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from floodwatch.plans import catalogue, catalogue_sql, evaluation, evaluation_sql, ingest, ingest_sql
from floodwatch.plans import records, records_sql
from tests.conftest import assert_same, duck_for

CASES = {
    "validate_flow_records": (records.validate_flow_records, records_sql.VALIDATE_FLOW_RECORDS_SQL),
    "duplicate_records_report": (records.duplicate_records_report, records_sql.DUPLICATE_RECORDS_REPORT_SQL),
    "record_counts": (records.record_counts, records_sql.RECORD_COUNTS_SQL),
    "ddos_share_report": (records.ddos_share_report, records_sql.DDOS_SHARE_REPORT_SQL),
    "attack_protocol_share": (records.attack_protocol_share, records_sql.ATTACK_PROTOCOL_SHARE_SQL),
    "destination_bytes": (records.destination_bytes, records_sql.DESTINATION_BYTES_SQL),
    "top_targets": (records.top_targets, records_sql.TOP_TARGETS_SQL),
    "target_traffic_report": (records.target_traffic_report, records_sql.TARGET_TRAFFIC_REPORT_SQL),
    "attack_time_span": (records.attack_time_span, records_sql.ATTACK_TIME_SPAN_SQL),
    "attack_time_span_by_target": (records.attack_time_span_by_target, records_sql.ATTACK_TIME_SPAN_BY_TARGET_SQL),
    "timed_records_by_class": (records.timed_records_by_class, records_sql.TIMED_RECORDS_BY_CLASS_SQL),
    "mixed_label_flows": (records.mixed_label_flows, records_sql.MIXED_LABEL_FLOWS_SQL),
    "flow_rollup": (records.flow_rollup, records_sql.FLOW_ROLLUP_SQL),
    "flow_rate_distributions": (records.flow_rate_distributions, records_sql.FLOW_RATE_DISTRIBUTIONS_SQL),
    "flow_rate_density_curves": (records.flow_rate_density_curves, records_sql.FLOW_RATE_DENSITY_CURVES_SQL),
    "attach_flow_rates": (records.attach_flow_rates, records_sql.ATTACH_FLOW_RATES_SQL),
    "unscored_records": (records.unscored_records, records_sql.UNSCORED_RECORDS_SQL),
    "record_features": (records.record_features, records_sql.RECORD_FEATURES_SQL),
    "five_number_summary": (records.five_number_summary, records_sql.FIVE_NUMBER_SUMMARY_SQL),
    "iqr_fences": (records.iqr_fences, records_sql.IQR_FENCES_SQL),
    "trim_outliers": (records.trim_outliers, records_sql.TRIM_OUTLIERS_SQL),
    "fit_gaussian": (records.fit_gaussian, records_sql.FIT_GAUSSIAN_SQL),
    "packet_feature_profile": (records.packet_feature_profile, records_sql.PACKET_FEATURE_PROFILE_SQL),
    "feature_density_curves": (records.feature_density_curves, records_sql.FEATURE_DENSITY_CURVES_SQL),
    "packet_feature_report": (records.packet_feature_report, records_sql.PACKET_FEATURE_REPORT_SQL),
    "attack_rate_timeline": (records.attack_rate_timeline, records_sql.ATTACK_RATE_TIMELINE_SQL),
    "top_attack_sources": (records.top_attack_sources, records_sql.TOP_ATTACK_SOURCES_SQL),
    "flow_duration_profile": (records.flow_duration_profile, records_sql.FLOW_DURATION_PROFILE_SQL),
    "attack_episodes": (records.attack_episodes, records_sql.ATTACK_EPISODES_SQL),
    "values_at_ranks": (records.values_at_ranks, records_sql.VALUES_AT_RANKS_SQL),
    "deduplicated_service_ranking": (
        catalogue.deduplicated_service_ranking,
        catalogue_sql.DEDUPLICATED_SERVICE_RANKING_SQL,
    ),
    "expand_port_catalogue": (catalogue.expand_port_catalogue, catalogue_sql.EXPAND_PORT_CATALOGUE_SQL),
    "ingest_port_catalogue": (catalogue.ingest_port_catalogue, catalogue_sql.INGEST_PORT_CATALOGUE_SQL),
    "port_catalogue_duplicates": (catalogue.port_catalogue_duplicates, catalogue_sql.PORT_CATALOGUE_DUPLICATES_SQL),
    "port_catalogue_dedup": (catalogue.port_catalogue_dedup, catalogue_sql.PORT_CATALOGUE_DEDUP_SQL),
    "service_counts": (catalogue.service_counts, catalogue_sql.SERVICE_COUNTS_SQL),
    "label_services": (catalogue.label_services, catalogue_sql.LABEL_SERVICES_SQL),
    "rank_services": (catalogue.rank_services, catalogue_sql.RANK_SERVICES_SQL),
    "top_attacked_services": (catalogue.top_attacked_services, catalogue_sql.TOP_ATTACKED_SERVICES_SQL),
    "unknown_attack_services": (catalogue.unknown_attack_services, catalogue_sql.UNKNOWN_ATTACK_SERVICES_SQL),
    "score_records": (evaluation.score_records, evaluation_sql.SCORE_RECORDS_SQL),
    "flag_ddos": (evaluation.flag_ddos, evaluation_sql.FLAG_DDOS_SQL),
    "detection_confusion_matrix": (evaluation.detection_confusion_matrix, evaluation_sql.DETECTION_CONFUSION_MATRIX_SQL),
    "stored_flow_confusion": (evaluation.stored_flow_confusion, evaluation_sql.DETECTION_CONFUSION_MATRIX_SQL),
    "threshold_sweep_confusion": (evaluation.threshold_sweep_confusion, evaluation_sql.THRESHOLD_SWEEP_CONFUSION_SQL),
    "detection_precision_recall": (evaluation.detection_precision_recall, evaluation_sql.DETECTION_PRECISION_RECALL_SQL),
    "confusion_by_target": (evaluation.confusion_by_target, evaluation_sql.CONFUSION_BY_TARGET_SQL),
    "fit_detection_profile": (evaluation.fit_detection_profile, evaluation_sql.FIT_DETECTION_PROFILE_SQL),
    "fitted_profile_confusion": (evaluation.fitted_profile_confusion, evaluation_sql.FITTED_PROFILE_CONFUSION_SQL),
    "profile_holdout_evaluation": (evaluation.profile_holdout_evaluation, evaluation_sql.PROFILE_HOLDOUT_EVALUATION_SQL),
    "capture_confusion_matrix": (evaluation.capture_confusion_matrix, evaluation_sql.CAPTURE_CONFUSION_MATRIX_SQL),
    "capture_class_share": (evaluation.capture_class_share, evaluation_sql.CAPTURE_CLASS_SHARE_SQL),
    "detection_delay": (records.detection_delay, evaluation_sql.DETECTION_DELAY_SQL),
    "attack_incident_report": (evaluation.attack_incident_report, evaluation_sql.ATTACK_INCIDENT_REPORT_SQL),
    "recent_traffic_features": (records.recent_traffic_features, records_sql.RECENT_TRAFFIC_FEATURES_SQL),
    "live_traffic_drift": (evaluation.live_traffic_drift, evaluation_sql.LIVE_TRAFFIC_DRIFT_SQL),
    "ingest_capture_records": (ingest.ingest_capture_records, ingest_sql.INGEST_CAPTURE_RECORDS_SQL),
    "capture_quality_report": (ingest.capture_quality_report, ingest_sql.CAPTURE_QUALITY_REPORT_SQL),
    "ingest_live_records": (ingest.ingest_live_records, ingest_sql.INGEST_LIVE_RECORDS_SQL),
    "live_line_quality_report": (ingest.live_line_quality_report, ingest_sql.LIVE_LINE_QUALITY_REPORT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck_for(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, dataset, name):
    path, con = dataset
    job, sql = CASES[name]
    assert_same(job(spark, path), con, sql)
