"""Hand-sized cases with known answers for every boundary of the rules and metrics."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from fuelflow.functions.scalar import bernoulli_nll, kl_divergence, wall_to_instant
from fuelflow.operators import correlation, features, metrics, registry
from fuelflow.operators.filters import passes_cycle_outliers
from fuelflow.operators.labelling import cycle_retention, label_snapshots, usable_cycle_share
from fuelflow.operators.merge import keep_first
from fuelflow.operators.windows import chunked_running_max

BASE = datetime(2024, 7, 1, 0, 0, 0)


def hour(h: float) -> datetime:
    return BASE + timedelta(hours=h)


def test_cycle_outlier_rules(spark):
    kept = [(1500, 10, 3000), (1501, 11, 5000), (2640, 11, 5000), (1000, -1, 1000)]
    dropped = [(1500, 11, 3000), (2400, 10, 3000), (2641, 11, 5000), (1000, 10, 4000), (50, 1, 400),
               (4542, 30, 5000), (2000, 60, 5000), (1000, 0, 1000), (None, 10, 3000), (float("nan"), 10, 3000)]
    rows = [(i, float(q) if q is not None else None, float(h), float(t), 1.0, 1.0)
            for i, (q, h, t) in enumerate(kept + dropped)]
    df = spark.createDataFrame(rows, "id int, quantity double, duration_h double, tonnage double, "
                                     "loaded_time double, mean_trip_time double")
    got = {r["id"] for r in df.where(passes_cycle_outliers()).collect()}
    assert got == set(range(len(kept)))


def _label_inputs(spark):
    cycles = [("A", hour(0), hour(10), 1000.0, 8.0), ("A", hour(10), hour(20), 1200.0, 6.0),
              ("B", hour(0), hour(10), 900.0, 3.0), ("C", hour(0), hour(10), 800.0, 8.0)]
    snaps = [("A", 2, 2), ("A", 5, 4), ("A", 9, 9), ("A", 10, 0), ("A", 15, 3),
             ("B", 1, 1), ("B", 5, 4), ("B", 6, 5), ("B", 7, 6)]
    c = spark.createDataFrame(cycles, "truck_id string, start_ts timestamp, end_ts timestamp, "
                                      "quantity double, run_time double")
    s = spark.createDataFrame([(t, hour(h), float(r), 500.0, "True") for t, h, r in snaps],
                              "truck_id string, snapshot_ts timestamp, run_time double, "
                              "quantity double, is_normal string")
    return c, s


def test_labelling_matches_counts_ratios_and_labels(spark):
    c, s = _label_inputs(spark)
    ret = {(r["truck_id"], r["end_ts"]): r for r in cycle_retention(c, s, bucket_hours=3).collect()}
    a1, a2, b, cc = ret[("A", hour(10))], ret[("A", hour(20))], ret[("B", hour(10))], ret[("C", hour(10))]
    assert (a1["matched"], a1["kept"], a1["ratio"]) == (4, 3, 75.0)
    assert (a2["matched"], a2["kept"], a2["ratio"]) == (2, 2, 100.0)
    assert (b["matched"], b["kept"], b["ratio"], b["accepted"]) == (4, 1, 25.0, False)
    assert (cc["matched"], cc["kept"], cc["ratio"], cc["accepted"]) == (0, 0, None, True)
    share = usable_cycle_share(cycle_retention(c, s)).first()
    assert share["n_cycles"] == 4 and share["usable_share"] == 0.5
    far = F.lit(datetime(2030, 1, 1)).cast("timestamp")
    labels = label_snapshots(c, s, F.lit(datetime(2000, 1, 1)).cast("timestamp"), far, bucket_hours=3)
    got = sorted((r["truck_id"], r["end_ts"], round(r["quantity"], 6)) for r in labels.collect())
    assert got == sorted([("A", hour(10), 250.0), ("A", hour(10), 500.0), ("A", hour(10), 0.0),
                          ("A", hour(20), 0.0), ("A", hour(20), 600.0)])


def test_keep_first_lets_the_new_row_win_whole(spark):
    old = spark.createDataFrame([("k1", 1.0, 1), ("k2", 2.0, 1)], "k string, v double, src int")
    new = spark.createDataFrame([("k2", None, 0), ("k3", 3.0, 0)], "k string, v double, src int")
    got = {r["k"]: r["v"] for r in keep_first(new.unionByName(old), ["k"], [F.col("src")]).collect()}
    assert got == {"k1": 1.0, "k2": None, "k3": 3.0}


def test_running_max_skips_nulls(spark):
    rows = [("t", hour(i), v) for i, v in enumerate([1.0, 3.0, 2.0, None, 5.0])]
    df = spark.createDataFrame(rows, "truck_id string, snapshot_ts timestamp, run_time double")
    out = chunked_running_max(df, ["truck_id"], "snapshot_ts", "run_time", "fixed", num_chunks=3)
    assert [r["fixed"] for r in out.orderBy("snapshot_ts").collect()] == [1.0, 3.0, 3.0, 3.0, 5.0]


def _scores(spark, actual, predicted, origin="cycle"):
    rows = [(1, "m", i, origin, "t", float(a), float(p)) for i, (a, p) in enumerate(zip(actual, predicted))]
    return spark.createDataFrame(rows, "run_id long, model string, row_id long, origin string, truck_id string, "
                                       "actual double, predicted double")


def test_error_metrics_spread_and_quantile(spark):
    s = _scores(spark, [0] * 5, [10, 20, 30, 40, 100])
    r = metrics.error_metrics(s).where("origin = 'cycle'").first()
    assert r["mae"] == 40.0 and r["mae_ref"] == 40.0
    assert round(r["std_pop"], 3) == 31.623 and round(r["std_samp"], 3) == 35.355
    assert abs(r["q95"] - 88.0) < 1e-9


def test_direction_mse_and_asymmetric_loss(spark):
    s = _scores(spark, [100, 200, 300, 400], [110, 190, 300, 380])
    d = metrics.error_direction(s).first()
    assert (d["under_pct"], d["ref_under"], d["ref_over"]) == (50.0, 51, 49)
    assert metrics.holdout_mse(s).first()["mse"] == 150.0
    assert metrics.asymmetric_batch_loss(s, 4).first()["loss"] == pytest.approx(90.0)
    assert metrics.asymmetric_batch_loss(s, 8).first()["loss"] == pytest.approx(52.5)


def test_prune_signed_and_absolute(spark):
    a = [1, 2, 3, 4, 5]
    rows = [(float(x), 2.0 * x, float(c), float(d)) for x, c, d in zip(a, [5, 4, 3, 1, 2], [1, 0, 1, 0, 1])]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    signed = {r["feature"]: r["kept"] for r in correlation.prune_correlated(spark, df, ["a", "b", "c", "d"]).collect()}
    assert signed == {"a": True, "b": False, "c": True, "d": True}
    absolute = {r["feature"]: r["kept"]
                for r in correlation.prune_correlated(spark, df, ["a", "b", "c", "d"], absolute=True).collect()}
    assert absolute == {"a": True, "b": False, "c": False, "d": True}


def test_scalers(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, k double")
    mm = features.apply_scaler(df, ["x", "k"], features.scaler_params(features.fit_minmax(df, ["x", "k"])))
    assert [(r["x"], r["k"]) for r in mm.orderBy("x").collect()] == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]
    st = features.apply_scaler(df, ["x", "k"], features.scaler_params(features.fit_standard(df, ["x", "k"])),
                               kind="standard")
    got = [(round(r["x"], 4), r["k"]) for r in st.orderBy("x").collect()]
    assert got == [(-1.2247, 0.0), (0.0, 0.0), (1.2247, 0.0)]


def test_wall_clock_to_instant_across_clock_changes(spark):
    df = spark.createDataFrame([(datetime(2020, 4, 4, 23, 30),), (datetime(2020, 9, 6, 0, 30),),
                                (datetime(2024, 7, 5, 9, 0),)], "w timestamp_ntz")
    got = [r["u"] for r in df.select(wall_to_instant("w").alias("u")).collect()]
    assert got == [datetime(2020, 4, 5, 3, 30), datetime(2020, 9, 6, 4, 30), datetime(2024, 7, 5, 13, 0)]


def test_kl_and_bernoulli_terms(spark):
    df = spark.createDataFrame([([1.0, 0.0], [0.0, 0.0], [1.0, 0.0], [0.5, 0.5])],
                               "mu array<double>, lv array<double>, y array<double>, p array<double>")
    r = df.select(kl_divergence("mu", "lv").alias("kl"), bernoulli_nll("y", "p").alias("nll")).first()
    assert r["kl"] == pytest.approx(0.5) and r["nll"] == pytest.approx(2 * math.log(2), abs=1e-6)


def test_promotion_decisions(spark):
    schema = StructType([StructField("run_id", LongType()), StructField("model", StringType()),
                         StructField("row_id", LongType()), StructField("origin", StringType()),
                         StructField("truck_id", StringType()), StructField("actual", DoubleType()),
                         StructField("predicted", DoubleType())])
    rows = [(1, "m300", 1, "cycle", "t", 0.0, 300.0), (2, "m250", 1, "cycle", "t", 0.0, 250.0),
            (3, "m249", 1, "cycle", "t", 0.0, 249.999), (4, "none", 1, "cycle", "t", 0.0, float("nan"))]
    scores = spark.createDataFrame(rows, schema)
    reg = spark.createDataFrame([(m, 1, 250.0, "p", datetime(2024, 1, 1)) for m in ["m300", "m250", "m249"]],
                                "model string, version int, mae double, path string, registered_at timestamp")
    got = {r["model"]: r["decision"] for r in registry.promotion_gate(scores, reg).collect()}
    assert got == {"m300": "reject", "m250": "keep", "m249": "promote", "none": "reject"}
    at = F.lit(datetime(2024, 10, 3)).cast(TimestampType())
    new_reg = registry.update_registry(scores, reg, at)
    again = registry.update_registry(scores, new_reg, at)
    assert new_reg.count() == 4 and again.count() == 4


def test_rescale_moves_rows_to_the_production_scaler(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "x double")
    fitted = {"min__x": 10.0, "max__x": 20.0}
    production = {"min__x": 0.0, "max__x": 40.0}
    got = [r["x"] for r in features.rescale(df, ["x"], fitted, production).orderBy("x").collect()]
    assert got == [0.25, 0.375, 0.5]


def test_sort_rows_puts_nulls_last(spark):
    df = spark.createDataFrame([(2.0, "b"), (None, "a"), (1.0, "c"), (1.0, "a")], "v double, k string")
    got = [(r["v"], r["k"]) for r in features.sort_rows(df, ["v", "k"], [True, False]).collect()]
    assert got == [(1.0, "c"), (1.0, "a"), (2.0, "b"), (None, "a")]


def test_nan_reads_as_null_and_sessions_get_the_wide_table_setting(spark):
    from fuelflow.session import build_session
    from fuelflow.sources.tables import nan_to_null
    df = spark.createDataFrame([(float("nan"), 1.0, "x")], "a double, b double, c string")
    r = nan_to_null(df).first()
    assert r["a"] is None and r["b"] == 1.0 and r["c"] == "x"
    session = build_session("check")
    assert session.conf.get("spark.sql.constraintPropagation.enabled") == "false"
