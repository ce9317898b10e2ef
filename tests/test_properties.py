"""Laws of the jobs without an SQL statement, checked against brute force on the given tables."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir, duck
from fuelflow.operators.intervals import interval_join
from fuelflow.operators.windows import chunked_lag, chunked_row_number, chunked_running_max
from fuelflow.plans import holdout_reports as hr
from fuelflow.plans import snapshot_reports as sr
from fuelflow.plans import training_reports as tr


def _random_rows(spark, n=400, groups=4, seed=7):
    rng = random.Random(seed)
    base = datetime(2024, 7, 1)
    # Made-up rows for the test: one hot group holds most of the rows, plus NULL groups and values.
    rows = []
    for i in range(n):
        g = "hot" if rng.random() < 0.6 else rng.choice([f"g{j}" for j in range(groups)] + [None])
        ts = base + timedelta(minutes=rng.randrange(0, 5000))
        v = None if rng.random() < 0.1 else rng.uniform(0, 100)
        rows.append((g, ts, v, i))
    return spark.createDataFrame(rows, "g string, ts timestamp, v double, id long")


def test_chunked_windows_equal_plain_windows(spark):
    df = _random_rows(spark)
    w = Window.partitionBy("g").orderBy("ts", "id")
    plain = df.withColumn("rn", F.row_number().over(w)).withColumn("prev", F.lag("v").over(w))
    mine = chunked_row_number(df, ["g"], [F.col("ts").asc(), F.col("id").asc()], "rn", num_chunks=5)
    assert sorted((r["id"], r["rn"]) for r in mine.collect()) == sorted((r["id"], r["rn"]) for r in plain.collect())
    lagged = chunked_lag(df, ["g"], ["ts", "id"], {"prev": "v"}, num_chunks=5)
    assert sorted((r["id"], r["prev"]) for r in lagged.collect()) == \
        sorted((r["id"], r["prev"]) for r in plain.collect())
    rw = Window.partitionBy("g").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    plain_max = df.withColumn("m", F.max("v").over(rw))
    mine_max = chunked_running_max(df, ["g"], "ts", "v", "m", num_chunks=5)
    assert sorted((r["id"], r["m"]) for r in mine_max.collect()) == \
        sorted((r["id"], r["m"]) for r in plain_max.collect())


def test_bucketed_interval_join_equals_plain_join(spark):
    snaps = spark.read.parquet(f"{data_dir('odd')}/snapshot_history.parquet").select(
        "truck_id", "snapshot_ts", F.col("run_time").alias("srt"))
    cycles = spark.read.parquet(f"{data_dir('odd')}/cycle_history.parquet").select(
        "truck_id", "start_ts", "end_ts", F.col("run_time").alias("crt"))
    plain = snaps.join(cycles, (snaps.truck_id == cycles.truck_id) & (snaps.snapshot_ts >= cycles.start_ts)
                       & (snaps.snapshot_ts <= cycles.end_ts)).select(snaps.truck_id, "snapshot_ts", "start_ts")
    expected = sorted(tuple(r) for r in plain.collect())
    for width in (0.5, 6.0, 100.0):
        got = interval_join(snaps, cycles, ["truck_id"], "snapshot_ts", "start_ts", "end_ts", width)
        assert sorted(tuple(r) for r in got.select("truck_id", "snapshot_ts", "start_ts").collect()) == expected


def test_plateau_replay_matches_a_plain_loop(spark):
    folder = data_dir("sf0.01")
    got = {r["run_id"]: r for r in hr.plateau_schedule_replay(spark, folder).collect()}
    rows = duck(folder).sql("select run_id, epoch, val_loss from epoch_log order by run_id, epoch").fetchall()
    runs: dict = {}
    for run, epoch, v in rows:
        runs.setdefault(run, []).append((epoch, None if v is None or math.isnan(v) else v))
    for run, curve in runs.items():
        best, best_epoch, wait, stop = math.inf, None, 0, None
        lbest, lwait, lr, drop = math.inf, 0, 1e-3, None
        for epoch, v in curve:
            if v is not None and v < best - 400:
                best, best_epoch, wait = v, epoch, 0
            else:
                wait += 1
            if v is not None and v < lbest - 1e-4:
                lbest, lwait = v, 0
            else:
                lwait += 1
                if lwait >= 25:
                    new = max(lr * 0.5, 5e-4)
                    if drop is None and new < lr:
                        drop = epoch
                    lr, lwait = new, 0
            if wait >= 70:
                stop = epoch
                break
        r = got[run]
        assert (r["stop_epoch"], r["best_epoch"], r["lr_drop_epoch"]) == (stop, best_epoch, drop)
        assert r["final_lr"] == pytest.approx(lr)
        assert (r["best_val_loss"] is None) == (best_epoch is None)


def test_approx_quantiles_are_close_in_rank(spark):
    folder = data_dir("sf0.01")
    got = {r["run_id"]: r for r in hr.approx_error_quantiles(spark, folder).collect()}
    rows = duck(folder).sql(
        "select run_id, abs(predicted - actual) from holdout_scores "
        "where predicted is not null and not isnan(predicted)").fetchall()
    errs: dict = {}
    for run, e in rows:
        errs.setdefault(run, []).append(e)
    for run, values in errs.items():
        values.sort()
        n = len(values)
        for col, p in (("q50", 0.5), ("q90", 0.9), ("q95", 0.95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == got[run][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_slots_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = dict(duck(folder).sql("select truck_id, count(distinct slot_local) from snapshots group by 1").fetchall())
    for r in sr.approx_distinct_slots(spark, folder).collect():
        assert abs(r["approx_slots"] - exact[r["truck_id"]]) <= 0.05 * exact[r["truck_id"]]


def test_localized_slots_show_their_wall_time(spark):
    out = sr.localize_slot_times(spark, data_dir("sf0.01"))
    back = out.withColumn("wall", F.from_utc_timestamp("slot_utc", "America/Santiago").cast("timestamp_ntz"))
    assert back.where(F.col("wall") != F.col("slot_local")).count() == 0


def test_holdout_split_is_stable_and_near_one_fifth(spark):
    folder = data_dir("sf0.01")
    a = {(r["origin"], r["truck_id"], r["ts"]): r["split"] for r in tr.holdout_split(spark, folder).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {(r["origin"], r["truck_id"], r["ts"]): r["split"] for r in tr.holdout_split(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    n = len(a)
    share = sum(1 for v in a.values() if v == "test") / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)


def test_feed_subset_columns_and_pruning_shapes(spark):
    folder = data_dir("sf0.01")
    subsets = tr.feed_subset_columns(spark, folder).collect()
    assert len({r["model"] for r in subsets}) == 15
    specto = [r for r in subsets if r["column"] in ("fuel_rate_pred", "rpm_mean")]
    assert specto and not any(r["available"] for r in specto)
    pruned = tr.prune_correlated_features(spark, folder).collect()
    assert len(pruned) == 59 and pruned[0]["kept"]
    kept = {r["feature"] for r in pruned if r["kept"]}
    assert all(r["pruned_by"] in kept for r in pruned if not r["kept"])


@pytest.mark.parametrize("job", [sr.cycle_retention, hr.error_metrics, hr.asymmetric_batch_loss,
                                 sr.running_max_runtime], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, job):
    from conftest import rows_of_spark
    folder = data_dir("odd")
    a = sorted(rows_of_spark(job(spark, folder)), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(rows_of_spark(job(spark, folder)), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_merging_the_same_loads_again_changes_nothing(spark):
    from conftest import rows_of_spark
    from fuelflow.operators.merge import merge_cycle_history, merge_snapshot_history
    from fuelflow.sources.tables import read_table
    folder = data_dir("odd")
    feed, history = read_table(spark, folder, "cycle_feed"), read_table(spark, folder, "cycle_history")
    once = merge_cycle_history(feed, history)
    twice = merge_cycle_history(feed, once)
    assert sorted(rows_of_spark(once), key=str) == sorted(rows_of_spark(twice), key=str)
    snaps, snap_hist = read_table(spark, folder, "snapshots"), read_table(spark, folder, "snapshot_history")
    s_once = merge_snapshot_history(snaps, snap_hist)
    s_twice = merge_snapshot_history(snaps, s_once)
    assert sorted(rows_of_spark(s_once), key=str) == sorted(rows_of_spark(s_twice), key=str)


def test_minmax_scaling_inverts(spark):
    from fuelflow.operators import features
    df = spark.createDataFrame([(3.0, -1.0), (5.5, 2.0), (9.0, 4.0)], "a double, b double")
    params = features.scaler_params(features.fit_minmax(df, ["a", "b"]))
    scaled = features.apply_scaler(df, ["a", "b"], params)
    back = scaled.select(*[features.minmax_inverse_expr(c, params).alias(c) for c in ("a", "b")])
    got = sorted((round(r["a"], 9), round(r["b"], 9)) for r in back.collect())
    assert got == [(3.0, -1.0), (5.5, 2.0), (9.0, 4.0)]
