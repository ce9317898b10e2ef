"""Every job that SQL can state is compared with its DuckDB statement on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql, data_dir
from fuelflow.plans import cycle_reports as cr
from fuelflow.plans import holdout_reports as hr
from fuelflow.plans import snapshot_reports as sr
from fuelflow.plans import streams
from fuelflow.plans import training_reports as tr
from fuelflow.plans import pipeline_sql as ps
from fuelflow.plans import prepare
from fuelflow.plans.pipeline_sql import CYCLE_RETENTION_SQL

CASES = {
    "merge_cycle_history": (prepare.merged_cycles, ps.MERGED_CYCLES_SQL),
    "merge_snapshot_history": (prepare.merged_snapshots, ps.MERGED_SNAPSHOTS_SQL),
    "label_snapshots": (prepare.labelled_snapshots, ps.LABELLED_SNAPSHOTS_SQL),
    "prepare_cycle_training": (prepare.cycle_training, ps.CYCLE_TRAINING_SQL),
    "prepare_snapshot_training": (prepare.snapshot_training, ps.SNAPSHOT_TRAINING_SQL),
    "build_training_table": (prepare.training_table, ps.TRAINING_TABLE_SQL),
    "error_metrics": (hr.error_metrics, hr.ERROR_METRICS_SQL),
    "error_histogram": (hr.error_histogram, hr.ERROR_HISTOGRAM_SQL),
    "error_direction": (hr.error_direction, hr.ERROR_DIRECTION_SQL),
    "holdout_mse": (hr.holdout_mse, hr.HOLDOUT_MSE_SQL),
    "asymmetric_batch_loss": (hr.asymmetric_batch_loss, hr.ASYMMETRIC_BATCH_LOSS_SQL),
    "prediction_profile": (hr.prediction_profile, hr.PREDICTION_PROFILE_SQL),
    "promotion_gate": (hr.promotion_gate, hr.PROMOTION_GATE_SQL),
    "update_registry": (hr.update_registry, hr.UPDATE_REGISTRY_SQL),
    "training_history_tails": (hr.training_history_tails, hr.TRAINING_HISTORY_TAILS_SQL),
    "top_trials": (hr.top_trials, hr.TOP_TRIALS_SQL),
    "consumption_rate": (cr.consumption_rate, cr.CONSUMPTION_RATE_SQL),
    "encode_flags": (cr.encode_flags, cr.ENCODE_FLAGS_SQL),
    "cycle_quality_report": (cr.cycle_quality_report, cr.CYCLE_QUALITY_REPORT_SQL),
    "feed_revisions": (cr.feed_revisions, cr.FEED_REVISIONS_SQL),
    "quarantine_bad_cycles": (cr.quarantine_bad_cycles, cr.QUARANTINE_BAD_CYCLES_SQL),
    "cycle_lag_features": (cr.cycle_lag_features, cr.CYCLE_LAG_FEATURES_SQL),
    "cycle_chain_gaps": (cr.cycle_chain_gaps, cr.CYCLE_CHAIN_GAPS_SQL),
    "truck_daily_consumption": (cr.truck_daily_consumption, cr.TRUCK_DAILY_CONSUMPTION_SQL),
    "fleet_model_consumption": (cr.fleet_model_consumption, cr.FLEET_MODEL_CONSUMPTION_SQL),
    "missing_daily_files": (cr.missing_daily_files, cr.MISSING_DAILY_FILES_SQL),
    "snapshot_cycle_matches": (sr.snapshot_cycle_matches, sr.SNAPSHOT_CYCLE_MATCHES_SQL),
    "cycle_retention": (sr.cycle_retention, CYCLE_RETENTION_SQL),
    "usable_cycle_share": (sr.usable_cycle_share, sr.USABLE_CYCLE_SHARE_SQL),
    "running_max_runtime": (sr.running_max_runtime, sr.RUNNING_MAX_RUNTIME_SQL),
    "live_prediction_error": (sr.live_prediction_error, sr.LIVE_PREDICTION_ERROR_SQL),
    "snapshot_file_keys": (sr.snapshot_file_keys, sr.SNAPSHOT_FILE_KEYS_SQL),
    "snapshot_coverage": (sr.snapshot_coverage, sr.SNAPSHOT_COVERAGE_SQL),
    "late_arrivals": (sr.late_arrivals, sr.LATE_ARRIVALS_SQL),
    "missing_snapshot_slots": (sr.missing_snapshot_slots, sr.MISSING_SNAPSHOT_SLOTS_SQL),
    "table_summary": (tr.table_summary, tr.TABLE_SUMMARY_SQL),
    "target_histogram": (tr.target_histogram, tr.TARGET_HISTOGRAM_SQL),
    "feature_target_profile": (tr.feature_target_profile, tr.FEATURE_TARGET_PROFILE_SQL),
    "correlation_matrix": (tr.correlation_matrix, tr.CORRELATION_MATRIX_SQL),
    "correlation_pairs": (tr.correlation_pairs, tr.CORRELATION_PAIRS_SQL),
    "high_correlations": (tr.high_correlations, tr.HIGH_CORRELATIONS_SQL),
    "feature_grid_reshape": (tr.feature_grid_reshape, tr.FEATURE_GRID_RESHAPE_SQL),
    "holdout_split": (tr.holdout_split, tr.HOLDOUT_SPLIT_SQL),
    "validation_tail_split": (tr.validation_tail_split, tr.VALIDATION_TAIL_SPLIT_SQL),
    "stream_rate_alerts": (streams.stream_rate_alerts, streams.STREAM_RATE_ALERTS_SQL),
    "stream_truck_latest": (streams.stream_truck_latest, streams.STREAM_TRUCK_LATEST_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    compare_with_sql(spark, data_dir(folder), job, sql)
