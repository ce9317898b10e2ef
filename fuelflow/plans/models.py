"""Model jobs: boosted trees, the neural regressor, feature selection, per-feed models and promotion.

Every job builds the training table (materialised once), splits it by a hash
of each row's key, fits scalers on training rows only, and keeps its models,
scalers, metrics and curves under a fresh folder of the shared checkpoint
location. Training rows stay on the executors throughout.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from fuelflow.functions.scalar import wall_to_instant
from fuelflow.learn import models as ml
from fuelflow.learn import trainer
from fuelflow.learn.nn import dumps, loads
from fuelflow.learn.specs import (CNN_PRESET_DENSE, CNN_PRESET_DROPOUT, CNN_PRESET_FILTERS, MLP_PRESET_DROPOUT,
                                  MLP_PRESET_WIDTHS, ConvRegressorSpec, RegressorSpec, VAESpec)
from fuelflow.learn.store import ModelStore
from fuelflow.learn.stored import StoredNetwork, load_champions, score_with_all
from fuelflow.operators import correlation, features
from fuelflow.operators.curves import top_trials
from fuelflow.operators.metrics import error_metrics
from fuelflow.operators.registry import champions, mae_limit
from fuelflow.plans.prepare import cycle_training, training_table
from fuelflow.plans.training_reports import HOLDOUT_SEED, TEST_SHARE, split_key
from fuelflow.schema import FEATURES, TARGET, feed_subsets, model_name, subset_columns
from fuelflow.session import cut_lineage, lasting_dir, new_work_dir
from fuelflow.sources.files import existing
from fuelflow.sources.tables import read_table, write_csv, write_table

KEY = ["origin", "truck_id", "ts"]
VALIDATION_SEED = 21
REGISTERED_AT_UTC = "2024-10-03 00:00:00"


@dataclass
class Split:
    train: DataFrame
    test: DataFrame


def with_validation(rows: DataFrame) -> DataFrame:
    """Flag a fifth of the rows, by a hash of their key, for validation during fitting."""
    return rows.withColumn("is_validation", features.key_uniform(split_key(rows), VALIDATION_SEED) < F.lit(0.2))


def split_rows(table: DataFrame) -> Split:
    """Rows of the training table split into 'train' and 'test'; they also carry a validation flag."""
    tagged = with_validation(features.holdout_split(table, split_key(table), TEST_SHARE, HOLDOUT_SEED))
    return Split(tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test"))


def split_training(spark: SparkSession, data_dir: str) -> Split:
    """The whole training table of a data folder, split."""
    return split_rows(training_table(spark, data_dir))


def split_cycles(spark: SparkSession, data_dir: str) -> Split:
    """The real cycles among the training rows, split as in :func:`split_training`."""
    cycles = cycle_training(spark, data_dir).withColumnRenamed("end_ts", "ts")
    return split_rows(cycles.select(F.lit("cycle").alias("origin"), "*"))


def _scored(test: DataFrame, predicted: DataFrame) -> DataFrame:
    return predicted.select("origin", "truck_id", "ts", F.col(TARGET).alias("actual"), "predicted")


def train_gbt(spark: SparkSession, split: Split, columns: list[str], path: str | None = None):
    """Fit scaler and boosted trees on the train rows; return (model, scaler params, test predictions)."""
    params = ml.fit_scaler(split.train, columns)
    train = features.apply_scaler(split.train, columns, params)
    model = ml.fit_gbt(train, columns, TARGET, validation_col="is_validation")
    test = features.apply_scaler(split.test, columns, params)
    scored = _scored(split.test, ml.gbt_predict(model, test, columns))
    if path:
        ml.save_gbt(spark, model, params, columns, path)
    return model, params, scored


def fit_gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees predicting refuel litres from the 59 features; predictions for the test rows.

    The model and its scaler are saved, and the error metrics of the test rows
    are written next to them.
    """
    root = new_work_dir(spark, "gbt")
    split = split_training(spark, data_dir)
    _, _, scored = train_gbt(spark, split, FEATURES, f"{root}/model")
    run = scored.select(F.lit(1).alias("run_id"), F.lit("gbt").alias("model"), "origin", "actual", "predicted")
    write_table(error_metrics(cut_lineage(run)), f"{root}/metrics")
    return scored


def gbt_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 59 features ranked by boosted-tree importance, in percent; also written as CSV."""
    model, _, _ = train_gbt(spark, split_training(spark, data_dir), FEATURES)
    table = importance_table(spark, ml.importances(model, FEATURES))
    write_csv(table.coalesce(1), f"{new_work_dir(spark, 'importance')}/importance_csv")    # 59 rows, one file
    return table


IMPORTANCE_SCHEMA = StructType([StructField("feature", StringType()), StructField("importance_score", DoubleType()),
                                StructField("rank", IntegerType())])


def importance_table(spark: SparkSession, scores: list[tuple[str, float]]) -> DataFrame:
    order = sorted(range(len(scores)), key=lambda i: (-scores[i][1], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(f, s, rank[i]) for i, (f, s) in enumerate(scores)], IMPORTANCE_SCHEMA)


def save_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a fresh session and score the test rows with both; the two must agree."""
    path = f"{new_work_dir(spark, 'saved_model')}/gbt"
    split = split_training(spark, data_dir)
    _, _, before = train_gbt(spark, split, FEATURES, path)
    fresh = spark.newSession()
    after = ml.score_stored_gbt(fresh, path, split.test).select(*KEY, F.col("predicted").alias("predicted_after"))
    return (before.select(*KEY, F.col("predicted").alias("predicted_before"))
            .join(after, KEY, "inner"))


def predict_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted litres for every row of the training table from a model fitted on its train rows."""
    path = f"{new_work_dir(spark, 'predict')}/gbt"
    split = split_training(spark, data_dir)
    train_gbt(spark, split, FEATURES, path)
    rows = split.train.unionByName(split.test)
    scored = ml.score_stored_gbt(spark, path, rows)
    return scored.select(*KEY, "split", F.col(TARGET).alias("actual"), "predicted")


SELECTION_SCHEMA = StructType([
    StructField("feature", StringType()), StructField("importance_score", DoubleType()),
    StructField("rank", IntegerType()), StructField("kept", BooleanType()), StructField("pruned_by", StringType()),
])


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature selection: importance ranking, then correlation pruning in importance order.

    The importance table is written as CSV. Returned: one row per feature with
    its score, rank, and whether pruning kept it (and which feature pruned it).
    """
    split = split_cycles(spark, data_dir)
    model, _, _ = train_gbt(spark, split, FEATURES)
    scores = ml.importances(model, FEATURES)
    table = importance_table(spark, scores)
    write_csv(table.coalesce(1), f"{new_work_dir(spark, 'selection')}/importance_csv")
    ordered = [f for f, _ in sorted(scores, key=lambda x: -x[1])]
    values = correlation.correlation_values(split.train.unionByName(split.test), ordered)
    pruned = {f: (kept, by) for f, _, kept, by in correlation.greedy_prune(ordered, values, 0.5)}
    score = dict(scores)
    rank = {r["feature"]: r["rank"] for r in table.collect()}
    rows = [(f, score[f], rank[f], pruned[f][0], pruned[f][1]) for f in ordered]
    return spark.createDataFrame(rows, SELECTION_SCHEMA)


SUBSET_SCHEMA = StructType([StructField("model", StringType()), StructField("n_features", IntegerType()),
                            StructField("n_test", LongType()), StructField("mae", DoubleType()),
                            StructField("path", StringType())])


def fit_subsets(spark: SparkSession, data_dir: str, root: str, split: Split | None = None) -> DataFrame:
    """One boosted-tree model per feed subset whose columns the training table has; metrics per model."""
    split = split or split_training(spark, data_dir)
    available = set(split.train.columns)
    rows = []
    for feeds in feed_subsets():
        cols = subset_columns(feeds)
        if not all(c in available for c in cols):
            continue
        name = model_name(feeds)
        feats = [c for c in cols if c != TARGET]
        path = f"{root}/models/{name}"
        _, _, scored = train_gbt(spark, split, feats, path)
        real = scored.where(F.col("origin") == "cycle")
        stats = real.agg(F.count(F.lit(1)).alias("n"),
                         F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae")).first()
        rows.append((name, len(feats), int(stats["n"]), stats["mae"], path))
    metrics = spark.createDataFrame(rows, SUBSET_SCHEMA).withColumn("mae", F.bround("mae", 3))
    write_table(metrics, f"{root}/metrics")
    return spark.read.parquet(f"{root}/metrics")


def fit_feed_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out MAE of one model per available feed combination, each model saved with its scaler."""
    return fit_subsets(spark, data_dir, new_work_dir(spark, "feed_subsets")).drop("path")


CHAMPION_SCHEMA = StructType([StructField("model", StringType()), StructField("version", IntegerType()),
                              StructField("path", StringType()), StructField("stored_mae", DoubleType()),
                              StructField("fresh_mae", DoubleType()), StructField("n_test", LongType())])


def score_champions(spark: SparkSession, store: str, registry: DataFrame, test: DataFrame,
                    networks: list[StoredNetwork] = ()) -> DataFrame:
    """Score the real-cycle test rows with each model's champion and its own scaler.

    Champions are read from ``store``/<registry path>, or taken from ``networks``. One that is in neither, or reads a
    column that the rows lack, gets a NULL fresh MAE. The registry itself is small (one row per model version), so
    its champions are listed on the driver.
    """
    rows = []
    real = test.where(F.col("origin") == "cycle")
    known = {(n.model, n.version): n for n in networks if set(n.features) <= set(test.columns)}
    for r in champions(registry).collect():
        path = f"{store.rstrip('/')}/{r['path'].strip('/')}"
        network, scored = known.get((r["model"], r["version"])), None
        if existing(spark, [f"{path}/meta"]):
            scored = ml.score_stored_gbt(spark, path, real)
        elif network:
            scored = score_with_all(real, [network], [TARGET])
        fresh, n = None, None
        if scored is not None:
            fresh, n = scored.agg(F.avg(F.abs(F.col("predicted") - F.col(TARGET))), F.count("predicted")).first()
        rows.append((r["model"], r["version"], r["path"], r["mae"], fresh, n))
    return spark.createDataFrame(rows, CHAMPION_SCHEMA)


def retrain_and_promote(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Retrain every available feed model, gate each against its limit and champion, update the registry.

    Champions are those of the table ``model_registry`` and of earlier runs, which left their promoted models in the
    store. ``champion_fresh_mae`` is their error on this run's test rows. Promoted models stay in the store, and new
    versions of its registry name them. Without ``store_dir`` the store lies in the shared folder of the cluster, one
    for each data folder. Returned: the decision per retrained model.
    """
    store = ModelStore(spark, store_dir or lasting_dir(spark, "models", data_dir))
    split = split_training(spark, data_dir)
    registry = cut_lineage(read_table(spark, data_dir, "model_registry").unionByName(store.registry()))
    networks = load_champions(registry, *(read_table(spark, data_dir, t) for t in ("stored_scalers", "stored_layers")))
    fresh = score_champions(spark, store.root, registry, split.test, networks)

    run = store.new_path("retraining")
    metrics = fit_subsets(spark, data_dir, f"{store.root}/{run}", split)
    stored = fresh.select("model", "stored_mae", F.col("version").alias("_v"), F.col("fresh_mae").alias("champion_fresh_mae"))
    decided = (metrics.join(stored, "model", "left")
               .withColumn("limit_mae", mae_limit(F.col("model")))
               .withColumn("decision",
                           F.when(F.col("mae").isNull() | (F.col("mae") >= F.col("limit_mae")), F.lit("reject"))
                           .when(F.col("stored_mae").isNotNull() & (F.col("mae") >= F.col("stored_mae")),
                                 F.lit("keep"))
                           .otherwise(F.lit("promote"))))
    promoted = F.col("decision") == "promote"
    decided = cut_lineage(
        decided.withColumn("version", F.when(promoted, (F.coalesce(F.col("_v"), F.lit(0)) + 1).cast("int")))
        .withColumn("registry_path", F.when(promoted, F.concat(F.lit(f"{run}models/"), "model"))))
    at = wall_to_instant(F.to_timestamp_ntz(F.lit(REGISTERED_AT_UTC)), "UTC")
    store.extend_registry(decided.where(promoted).select(
        "model", "version", "mae", F.col("registry_path").alias("path"), at.alias("registered_at")))
    return decided.select("model", "n_features", "n_test", "mae", "limit_mae", "stored_mae", "champion_fresh_mae",
                          "decision", "version", "registry_path")


# ---- neural regressor -----------------------------------------------------------------------------

def _network_inputs(spark: SparkSession, split: Split, columns: list[str], kind: str = "minmax"):
    params = ml.fit_scaler(split.train, columns, kind)
    train = features.apply_scaler(split.train, columns, params, kind)
    test = features.apply_scaler(split.test, columns, params, kind)
    return params, train, test


def epoch_table(spark: SparkSession, history: trainer.History) -> DataFrame:
    schema = StructType([StructField("epoch", IntegerType()), StructField("loss", DoubleType()),
                         StructField("val_loss", DoubleType()), StructField("lr", DoubleType())])
    return spark.createDataFrame([(r["epoch"], r["loss"], r["val_loss"], r["lr"]) for r in history.rows], schema)


def fit_mlp(spark: SparkSession, data_dir: str, widths: list[int], dropout: list[float],
            schedule: trainer.Schedule, root: str) -> DataFrame:
    """Train the dense regressor with the asymmetric loss; save it, its scaler and its curve."""
    split = split_training(spark, data_dir)
    params, train, test = _network_inputs(spark, split, FEATURES)
    fit_rows = features.validation_tail_split(
        train, [F.col("ts").asc(), F.col("origin").asc(), F.col("truck_id").asc()], 0.8)
    target_stats = split.train.agg(F.avg(TARGET).alias("m"), F.stddev_pop(TARGET).alias("s")).first()
    spec = RegressorSpec(len(FEATURES), widths, dropout, target_stats["m"], target_stats["s"] or 1.0,
                         batch_size=4096, loss="asymmetric", seed=schedule.seed)
    shards = trainer.shard(fit_rows.where(F.col("part") == "fit"), KEY, spec.batch_size)
    val = trainer.shard(fit_rows.where(F.col("part") == "validation"), KEY, spec.batch_size)
    state, history = trainer.fit(spark, spec, shards, val, FEATURES, TARGET, schedule)
    ml.save_state(spark, state, f"{root}/model/state")
    ml.save_scaler(spark, params, f"{root}/model/scaler")
    ml.save_meta(spark, {"kind": "mlp", "features": FEATURES, "widths": widths, "dropout": dropout,
                         "y_mean": spec.y_mean, "y_std": spec.y_std}, f"{root}/model/meta")
    write_table(epoch_table(spark, history), f"{root}/epoch_log")
    scored = trainer.predict(spark, spec, state, test, FEATURES, "predicted", KEY + [TARGET])
    return scored.select(*KEY, F.col(TARGET).alias("actual"), "predicted")


def fit_mlp_regressor(spark: SparkSession, data_dir: str, widths: list[int] = MLP_PRESET_WIDTHS,
                      dropout: list[float] = MLP_PRESET_DROPOUT, local_epochs: int = 1) -> DataFrame:
    """Neural regressor trained on the cluster with the asymmetric loss; predictions for the test rows.

    Replicas are averaged and validated every ``local_epochs`` epochs.
    """
    schedule = trainer.Schedule(max_epochs=800, patience=70, min_delta=400.0, lr=1e-3, lr_patience=25,
                                lr_min=5e-4, local_epochs=local_epochs)
    return fit_mlp(spark, data_dir, widths, dropout, schedule, new_work_dir(spark, "mlp"))


# ---- convolutional regressor ---------------------------------------------------------------------

GRID_ROWS, GRID_COLS = 9, 3
GRID_FEATURES = FEATURES[:GRID_ROWS * GRID_COLS]


def fit_cnn(spark: SparkSession, data_dir: str, filters: list[int], dense: list[int], dropout: list[float],
            schedule: trainer.Schedule, root: str) -> DataFrame:
    """Train the convolutional regressor on standard-scaled 9 x 3 feature grids; save it and its curve."""
    split = split_training(spark, data_dir)
    params, train, test = _network_inputs(spark, split, GRID_FEATURES, kind="standard")
    fit_rows = features.validation_tail_split(
        train, [F.col("ts").asc(), F.col("origin").asc(), F.col("truck_id").asc()], 0.8)
    spread = split.train.agg(F.stddev_pop(TARGET)).first()[0] or 1.0
    spec = ConvRegressorSpec(GRID_ROWS, GRID_COLS, filters, dense, dropout, spread, batch_size=1024,
                             seed=schedule.seed)
    shards = trainer.shard(fit_rows.where(F.col("part") == "fit"), KEY, spec.batch_size)
    val = trainer.shard(fit_rows.where(F.col("part") == "validation"), KEY, spec.batch_size)
    state, history = trainer.fit(spark, spec, shards, val, GRID_FEATURES, TARGET, schedule)
    ml.save_state(spark, state, f"{root}/model/state")
    ml.save_scaler(spark, params, f"{root}/model/scaler")
    ml.save_meta(spark, {"kind": "cnn", "features": GRID_FEATURES, "filters": filters, "dense": dense,
                         "dropout": dropout, "y_std": spread}, f"{root}/model/meta")
    write_table(epoch_table(spark, history), f"{root}/epoch_log")
    scored = trainer.predict(spark, spec, state, test, GRID_FEATURES, "predicted", KEY + [TARGET])
    return scored.select(*KEY, F.col(TARGET).alias("actual"), "predicted")


def train_cnn_regressor(spark: SparkSession, data_dir: str, filters: list[int] = CNN_PRESET_FILTERS,
                        dense: list[int] = CNN_PRESET_DENSE,
                        dropout: list[float] = CNN_PRESET_DROPOUT, local_epochs: int = 1) -> DataFrame:
    """Convolutional regressor over each row's 9 x 3 feature grid; predictions for the test rows.

    Replicas are averaged and validated every ``local_epochs`` epochs.
    """
    schedule = trainer.Schedule(max_epochs=1200, patience=25, min_delta=500.0, lr=1e-3, lr_patience=25,
                                lr_min=5e-4, local_epochs=local_epochs)
    return fit_cnn(spark, data_dir, filters, dense, dropout, schedule,
                   new_work_dir(spark, "cnn"))


# ---- architecture search --------------------------------------------------------------------------

# Search space of the random search: units per layer as (low, high, step), activations, first dropout.
SEARCH_UNITS = [(64, 512, 16), (32, 256, 16), (16, 128, 16)]
SEARCH_ACTIVATIONS = ["relu", "linear"]
SEARCH_DROPOUT = [0.1, 0.2, 0.3, 0.4, 0.5]
SEARCH_LATER_DROPOUT = [0.3, 0.3]
SEARCH_SEED = 20
SEARCH_TRIALS = 150
SEARCH_EPOCHS = 150


def search_space(trials: int, seed: int = SEARCH_SEED) -> list[dict]:
    """A seeded list of hyper-parameter draws, one per trial."""
    rng = random.Random(seed)
    out = []
    for t in range(1, trials + 1):
        units = [rng.randrange(lo, hi + 1, step) for lo, hi, step in SEARCH_UNITS]
        out.append({"trial_id": t, "units_1": units[0], "units_2": units[1], "units_3": units[2],
                    "activation": rng.choice(SEARCH_ACTIVATIONS), "dropout": rng.choice(SEARCH_DROPOUT)})
    return out


TRIAL_SCHEMA = StructType([
    StructField("trial_id", LongType()), StructField("execution", IntegerType()),
    StructField("hp", StructType([StructField("units_1", IntegerType()), StructField("units_2", IntegerType()),
                                  StructField("units_3", IntegerType()), StructField("activation", StringType()),
                                  StructField("dropout", DoubleType())])),
    StructField("mse", DoubleType()), StructField("val_mse", DoubleType()),
])


def random_search(spark: SparkSession, data_dir: str, trials: int, executions: int, epochs: int,
                  root: str) -> DataFrame:
    """Train every drawn architecture ``executions`` times on the cluster; one row per execution."""
    split = split_training(spark, data_dir)
    _, train, _ = _network_inputs(spark, split, FEATURES)
    parts = features.validation_tail_split(
        train, [F.col("ts").asc(), F.col("origin").asc(), F.col("truck_id").asc()], 0.8)
    spread = split.train.agg(F.avg(TARGET).alias("m"), F.stddev_pop(TARGET).alias("s")).first()
    fit_rows = trainer.shard(parts.where(F.col("part") == "fit"), KEY, 60)
    val_rows = trainer.shard(parts.where(F.col("part") == "validation"), KEY, 60)
    results = []
    for hp in search_space(trials):
        for execution in range(1, executions + 1):
            seed = SEARCH_SEED * 1000 + hp["trial_id"] * 10 + execution
            spec = RegressorSpec(len(FEATURES), [hp["units_1"], hp["units_2"], hp["units_3"]],
                                 [hp["dropout"]] + SEARCH_LATER_DROPOUT, spread["m"], spread["s"] or 1.0,
                                 batch_size=60, loss="mse", seed=seed, activation=hp["activation"])
            schedule = trainer.Schedule(max_epochs=epochs, patience=25, min_delta=500.0, lr=1e-3,
                                        lr_patience=25, lr_min=5e-3, local_epochs=10, seed=seed)
            state, history = trainer.fit(spark, spec, fit_rows, val_rows, FEATURES, TARGET, schedule)
            train_mse = trainer.evaluate(spark, spec, state, fit_rows, FEATURES, TARGET)
            val_mse = trainer.evaluate(spark, spec, state, val_rows, FEATURES, TARGET)
            params = {k: hp[k] for k in ("units_1", "units_2", "units_3", "activation")}
            results.append((hp["trial_id"], execution, {**params, "dropout": float(hp["dropout"])},
                            train_mse, val_mse))
    table = spark.createDataFrame(results, TRIAL_SCHEMA)
    write_table(table, f"{root}/search_trials")
    return spark.read.schema(TRIAL_SCHEMA).parquet(f"{root}/search_trials")


def tune_architecture(spark: SparkSession, data_dir: str, trials: int = SEARCH_TRIALS,
                      epochs: int = SEARCH_EPOCHS) -> DataFrame:
    """Random search over widths, activation and dropout, three runs per trial, ranked by validation MSE."""
    runs = random_search(spark, data_dir, trials, 3, epochs, new_work_dir(spark, "search"))
    return top_trials(runs, 10)


# ---- variational autoencoder ----------------------------------------------------------------------

VAE_COLUMNS = [TARGET] + FEATURES[:27]
VAE_MAX_QUANTITY = 2000.0


@dataclass
class VAEFit:
    spec: VAESpec
    state: dict
    params: dict
    rows: DataFrame
    history: trainer.History


def _vae_rows(cycles: DataFrame) -> tuple[DataFrame, dict]:
    rows = cycles.where(F.col(TARGET) <= VAE_MAX_QUANTITY)
    params = ml.fit_scaler(rows, VAE_COLUMNS)
    scaled = features.apply_scaler(rows, VAE_COLUMNS, params)
    scaled = scaled.withColumn("_u", features.key_uniform(
        [features.key_text(F.col("truck_id")), features.key_text(F.col("end_ts"), True)], HOLDOUT_SEED))
    return scaled, params


def train_vae(spark: SparkSession, cycles: DataFrame, epochs: int = 50, root: str | None = None) -> VAEFit:
    """Fit the autoencoder on 80% of the ``cycles`` of up to 2000 litres, validating on the rest, one averaged round per epoch."""
    scaled, params = _vae_rows(cycles)
    spec = VAESpec(len(VAE_COLUMNS), 14, 5, batch_size=100, seed=HOLDOUT_SEED)
    train = trainer.shard(scaled.where(F.col("_u") >= 0.2), ["truck_id", "end_ts"], spec.batch_size)
    val = trainer.shard(scaled.where(F.col("_u") < 0.2), ["truck_id", "end_ts"], spec.batch_size)
    schedule = trainer.Schedule(max_epochs=epochs, patience=10 ** 9, min_delta=0.0, lr=1e-3,
                                lr_patience=10 ** 9, local_epochs=1, restore_best=False, seed=HOLDOUT_SEED)
    terms: list = []

    def on_round(epoch, state, loss, val_loss):
        terms.append(vae_terms(spark, spec, state, train, VAE_COLUMNS))

    state, history = trainer.fit(spark, spec, train, val, VAE_COLUMNS, TARGET, schedule, on_round)
    for row, (kl, recon) in zip(history.rows, terms):
        row["kl"], row["reconstruction"] = kl, recon
    if root:
        ml.save_state(spark, {k: v for k, v in state.items() if not k.startswith("adam.")}, f"{root}/vae/state")
        ml.save_scaler(spark, params, f"{root}/vae/scaler")
    return VAEFit(spec, state, params, scaled, history)


def vae_terms(spark: SparkSession, spec: VAESpec, state: dict, df: DataFrame, columns: list[str]) -> tuple[float, float]:
    """Mean KL and reconstruction terms of ``state`` over ``df``, on the executors."""
    bc = spark.sparkContext.broadcast(dumps(state))

    def part(iterator, bc=bc):
        local = loads(bc.value)
        kl = recon = 0.0
        n = 0
        rng = np.random.default_rng(spec.seed)
        for pdf in iterator:
            if len(pdf):
                a, b, m = spec.batch_terms(local, pdf[columns].to_numpy(dtype=np.float64), rng)
                kl, recon, n = kl + a, recon + b, n + m
        yield pd.DataFrame({"kl": [kl], "recon": [recon], "n": [n]})

    schema = "kl double, recon double, n long"
    agg = df.mapInPandas(part, schema).agg(F.sum("kl"), F.sum("recon"), F.sum("n")).first()
    bc.unpersist()
    n = agg[2] or 1
    return float(agg[0]) / n, float(agg[1]) / n


def train_vae_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch loss terms of the autoencoder over the target and the first 27 features."""
    root = new_work_dir(spark, "vae")
    fit_ = train_vae(spark, cycle_training(spark, data_dir), 50, root)
    rows = [(r["epoch"], r["kl"] + r["reconstruction"], r["kl"], r["reconstruction"], r["val_loss"])
            for r in fit_.history.rows]
    schema = StructType([StructField("epoch", IntegerType()), StructField("loss", DoubleType()),
                         StructField("kl", DoubleType()), StructField("reconstruction", DoubleType()),
                         StructField("val_loss", DoubleType())])
    table = spark.createDataFrame(rows, schema)
    write_table(table, f"{root}/epoch_log")
    return table


def vae_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent means of every autoencoder row."""
    fit_ = train_vae(spark, cycle_training(spark, data_dir), 50)
    spec, bc = fit_.spec, spark.sparkContext.broadcast(dumps(fit_.state))

    def enc(iterator, bc=bc):
        local = loads(bc.value)
        for pdf in iterator:
            if len(pdf):
                mu, _ = spec.encode(local, pdf[VAE_COLUMNS].to_numpy(dtype=np.float64))
                yield pd.DataFrame({"truck_id": pdf["truck_id"], "end_ts": pdf["end_ts"],
                                    "latent_mean": list(mu)})

    rows = fit_.rows.select("truck_id", "end_ts", *VAE_COLUMNS)
    latent = StructField("latent_mean", ArrayType(DoubleType()))
    return trainer.map_rows(rows, enc, StructType([rows.schema["truck_id"], rows.schema["end_ts"], latent]))


def vae_generate(spark: SparkSession, data_dir: str, samples: int = 1, seed: int = 20) -> DataFrame:
    """Synthetic rows sampled around every real row's latent code, decoded and un-scaled."""
    return generate_rows(spark, cycle_training(spark, data_dir), samples, seed)


def generate_rows(spark: SparkSession, cycles: DataFrame, samples: int = 1, seed: int = 20) -> DataFrame:
    """``samples`` synthetic rows for each of the ``cycles`` of up to 2000 litres, on which the autoencoder is trained."""
    fit_ = train_vae(spark, cycles, 50)
    spec, params = fit_.spec, fit_.params
    bc = spark.sparkContext.broadcast(dumps(fit_.state))
    lo = np.array([params[f"min__{c}"] for c in VAE_COLUMNS])
    hi = np.array([params[f"max__{c}"] for c in VAE_COLUMNS])

    def gen(iterator, bc=bc):
        local = loads(bc.value)
        for pdf in iterator:
            if not len(pdf):
                continue
            X = pdf[VAE_COLUMNS].to_numpy(dtype=np.float64)
            mu, lv = spec.encode(local, X)
            micros = pdf["_key"].to_numpy()
            outs = []
            for s in range(samples):
                eps = np.stack([np.random.default_rng([seed, int(k) & 0x7FFFFFFFFFFFFFFF, s])
                                .standard_normal(mu.shape[1]) for k in micros])
                p = spec.decode(local, mu + np.exp(lv / 2) * eps)
                values = lo + p * (hi - lo)
                frame = pd.DataFrame(values, columns=VAE_COLUMNS)
                frame.insert(0, "sample", s)
                frame.insert(0, "end_ts", pdf["end_ts"].to_numpy())
                frame.insert(0, "truck_id", pdf["truck_id"].to_numpy())
                outs.append(frame)
            yield pd.concat(outs, ignore_index=True)

    key = F.xxhash64("truck_id", F.unix_micros("end_ts"))
    fields = [StructField("truck_id", StringType()), StructField("end_ts", fit_.rows.schema["end_ts"].dataType),
              StructField("sample", IntegerType())] + [StructField(c, DoubleType()) for c in VAE_COLUMNS]
    rows = fit_.rows.select("truck_id", "end_ts", key.alias("_key"), *VAE_COLUMNS)
    return trainer.map_rows(rows, gen, StructType(fields))
