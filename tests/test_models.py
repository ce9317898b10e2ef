"""Learners on the sf0.01 tables: held-out accuracy against the mean predictor, reloads and laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fuelflow.plans import models


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _baseline_mae(spark, folder) -> float:
    split = models.split_training(spark, folder)
    mean = split.train.agg(F.avg("quantity")).first()[0]
    return split.test.agg(F.avg(F.abs(F.col("quantity") - F.lit(mean)))).first()[0]


def _mae(rows) -> float:
    return float(np.mean([abs(r["predicted"] - r["actual"]) for r in rows]))


def test_gbt_beats_the_mean_and_reloads_identically(spark, folder):
    rows = models.fit_gbt_regressor(spark, folder).collect()
    assert rows and all(math.isfinite(r["predicted"]) for r in rows)
    assert _mae(rows) <= 0.6 * _baseline_mae(spark, folder)
    again = models.save_reload_model(spark, folder).collect()
    assert len(again) == len(rows)
    assert all(r["predicted_before"] == r["predicted_after"] for r in again)
    first = {(r["origin"], r["truck_id"], r["ts"]): r["predicted"] for r in rows}
    assert all(first[(r["origin"], r["truck_id"], r["ts"])] == r["predicted_before"] for r in again)


def test_gbt_importance_laws(spark, folder):
    rows = models.gbt_feature_importance(spark, folder).collect()
    assert len(rows) == 59
    assert abs(sum(r["importance_score"] for r in rows) - 100.0) < 1e-6
    top5 = {r["feature"] for r in rows if r["rank"] <= 5}
    assert top5 & {"run_time", "on_time", "on_time_mems"}


def test_mlp_beats_the_mean(spark, folder):
    rows = models.fit_mlp_regressor(spark, folder, [64, 32, 32, 16], [0.3, 0.3, 0.3, 0.0], local_epochs=10).collect()
    assert rows and all(math.isfinite(r["predicted"]) for r in rows)
    assert _mae(rows) <= 0.8 * _baseline_mae(spark, folder)


def test_vae_loss_terms_and_samples(spark, folder):
    curve = models.train_vae_generator(spark, folder).orderBy("epoch").collect()
    assert [r["epoch"] for r in curve] == list(range(1, 51))
    for r in curve:
        assert r["kl"] >= 0 and r["reconstruction"] >= 0
        assert r["loss"] == pytest.approx(r["kl"] + r["reconstruction"])
    samples = models.vae_generate(spark, folder)
    source = models.cycle_training(spark, folder).where(F.col("quantity") <= 2000)
    assert samples.count() == source.count()
    for c in models.VAE_COLUMNS:
        lo, hi = source.agg(F.min(c), F.max(c)).first()
        bad = samples.where((F.col(c) < lo - 1e-9) | (F.col(c) > hi + 1e-9)).count()
        assert bad == 0, c


def test_cnn_beats_the_mean(spark, folder):
    rows = models.train_cnn_regressor(spark, folder, [8, 16, 32], [64, 32, 16], local_epochs=5).collect()
    assert rows and all(math.isfinite(r["predicted"]) for r in rows)
    assert _mae(rows) <= 0.8 * _baseline_mae(spark, folder)


def test_search_ranks_every_trial_by_validation_error(spark, folder):
    rows = models.tune_architecture(spark, folder, trials=3, epochs=30).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 4))
    assert all(r["n_runs"] == 3 for r in rows)
    values = [r["mean_val_mse"] for r in rows]
    assert values == sorted(values)
    for r in rows:
        assert 64 <= r["units_1"] <= 512 and r["units_1"] % 16 == 0
        assert r["activation"] in ("relu", "linear") and 0.1 <= r["dropout"] <= 0.5


def test_search_space_is_reproducible():
    assert models.search_space(5) == models.search_space(5)


def test_retrain_promotes_and_stored_champions_rescore(spark, folder):
    from fuelflow.session import new_work_dir
    root = new_work_dir(spark, "retrain-test")
    metrics = models.fit_subsets(spark, folder, root)
    names = {r["model"] for r in metrics.collect()}
    assert names == {"gps", "loads", "mems", "gps_loads", "gps_mems", "loads_mems", "gps_loads_mems"}
    assert all(r["mae"] >= 0 for r in metrics.collect())
    reg = spark.createDataFrame([(r["model"], 1, r["mae"], f"models/{r['model']}/", None)
                                 for r in metrics.collect()],
                                "model string, version int, mae double, path string, registered_at timestamp")
    test = models.split_training(spark, folder).test
    scored = {r["model"]: r for r in models.score_champions(spark, root, reg, test).collect()}
    for r in metrics.collect():
        assert abs(round(scored[r["model"]]["fresh_mae"], 3) - r["mae"]) <= 1e-3
