"""Physical plans of the report jobs: no Cartesian products, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest

from conftest import data_dir
from fuelflow.plans import cycle_reports as cr
from fuelflow.plans import holdout_reports as hr
from fuelflow.plans import snapshot_reports as sr
from fuelflow.plans import training_reports as tr
from fuelflow.plans.prepare import merged_cycles, merged_snapshots

REPORT_JOBS = [
    hr.error_metrics, hr.error_histogram, hr.error_direction, hr.holdout_mse, hr.asymmetric_batch_loss,
    hr.prediction_profile, hr.approx_error_quantiles, hr.promotion_gate, hr.training_history_tails,
    hr.plateau_schedule_replay, hr.top_trials, cr.consumption_rate, cr.encode_flags, cr.cycle_quality_report,
    cr.feed_revisions, cr.cycle_lag_features, cr.cycle_chain_gaps, cr.truck_daily_consumption,
    cr.fleet_model_consumption, cr.missing_daily_files, sr.snapshot_cycle_matches, sr.cycle_retention,
    sr.usable_cycle_share, sr.running_max_runtime, sr.live_prediction_error, sr.localize_slot_times,
    sr.snapshot_file_keys, sr.snapshot_coverage, sr.late_arrivals, sr.approx_distinct_slots,
    sr.missing_snapshot_slots, tr.target_histogram, tr.feature_target_profile, tr.holdout_split,
    tr.validation_tail_split, tr.feature_grid_reshape,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda j: j.__name__)
def test_report_plan_has_no_cartesian_product_or_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_cycle_retention_reads_only_the_columns_it_needs(spark):
    plan = sr.cycle_retention(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "fuel_rate_pred" not in plan and "tyre_temp" not in plan
    assert "PushedFilters: [GreaterThanOrEqual(end_ts" in plan or "GreaterThanOrEqual(end_ts" in plan


@pytest.mark.parametrize(("merged", "columns"), [(merged_cycles, ["tonnage", "mean_trip_time"]),
                                                 (merged_snapshots, ["prediction", "quantity"])])
def test_merge_picks_the_same_rows_whichever_columns_are_read(spark, merged, columns):
    whole, narrow = (merged(spark, data_dir("odd"), c).select(*columns) for c in (None, columns))
    assert whole.exceptAll(narrow).count() == narrow.exceptAll(whole).count() == 0
