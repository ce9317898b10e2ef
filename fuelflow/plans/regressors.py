"""The families of regressors side by side: trained on the same rows, compared on the same hold-out rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelflow.learn import models as ml
from fuelflow.learn import trainer
from fuelflow.learn.specs import RegressorSpec
from fuelflow.learn.svr import fit_svr
from fuelflow.operators.features import apply_scaler
from fuelflow.operators.metrics import error_metrics, holdout_mse
from fuelflow.plans.models import KEY, Split, split_training
from fuelflow.schema import FEATURES, TARGET
from fuelflow.session import cut_lineage, new_work_dir

NETWORK_WIDTHS = [128, 64]
COMPONENTS = 20


def fit_network(spark: SparkSession, split: Split, columns: list[str], widths: list[int], path: str) -> DataFrame:
    """A dense network on scaled ``columns``, stored under ``path`` with its layout; returns the scored test rows."""
    mean, spread = split.train.agg(F.avg(TARGET), F.stddev_pop(TARGET)).first()
    spec = RegressorSpec(len(columns), widths, [0.0] * len(widths), mean or 0.0, spread or 1.0, batch_size=256, loss="mse")
    narrow = split.train.select(*KEY, "is_validation", TARGET, *columns)
    rows = {flag: trainer.shard(narrow.where(F.col("is_validation") == flag), KEY, spec.batch_size)
            for flag in (False, True)}
    schedule = trainer.Schedule(max_epochs=300, patience=60, min_delta=1.0, lr=3e-3, lr_patience=20, local_epochs=10)
    state, _ = trainer.fit(spark, spec, rows[False], rows[True], columns, TARGET, schedule)
    ml.save_state(spark, state, f"{path}/model")
    ml.save_meta(spark, {"kind": "mlp", "features": columns, "widths": widths, "y_mean": spec.y_mean,
                         "y_std": spec.y_std}, f"{path}/meta")
    return trainer.predict(spark, spec, state, split.test, columns, "predicted", [*KEY, TARGET])


def _spark_model(fit: Callable, split: Split, path: str) -> DataFrame:
    """A Spark ML regressor on the assembled features."""
    model = fit(split.train)
    model.write().save(f"{path}/model")
    return model.transform(split.test).withColumnRenamed("prediction", "predicted")


def _components(split: Split, count: int, path: str) -> tuple[Split, list[str]]:
    """The leading principal components of the train rows' features as columns, for all rows; stored under ``path``."""
    pca = PCA(k=count, inputCol=ml.VECTOR, outputCol="_components").fit(split.train)
    pca.write().save(f"{path}/components")
    names = [f"component_{i + 1}" for i in range(count)]

    def projected(rows: DataFrame) -> DataFrame:
        values = pca.transform(rows).withColumn("_values", vector_to_array("_components"))
        return values.withColumns({n: F.col("_values")[i] for i, n in enumerate(names)})

    return Split(projected(split.train), projected(split.test)), names


def compare_regressors(spark: SparkSession, data_dir: str, widths: list[int] = NETWORK_WIDTHS,
                       components: int = COMPONENTS) -> DataFrame:
    """Hold-out errors of six regressors: linear, a single tree, support vectors, boosted trees and two networks.

    All see the same scaled features; 'pca_network' sees their leading ``components``. Every model is stored with its
    scaler, and with the components where it reads them.
    """
    root = new_work_dir(spark, "regressors")
    raw = split_training(spark, data_dir)
    params = ml.fit_scaler(raw.train, FEATURES)
    # Scaled and assembled once, since every regressor reads the rows many times.
    split = Split(*(cut_lineage(ml.assemble(apply_scaler(rows, FEATURES, params), FEATURES)) for rows in (raw.train, raw.test)))
    leading, names = _components(split, components, f"{root}/pca_network")
    settings = {"featuresCol": ml.VECTOR, "labelCol": TARGET}
    boosted = split.train.drop(ml.VECTOR)
    scored = {
        "linear": _spark_model(LinearRegression(**settings, regParam=1e-3).fit, split, f"{root}/linear"),
        "tree": _spark_model(DecisionTreeRegressor(**settings, maxDepth=6, seed=20).fit, split, f"{root}/tree"),
        "svr": _spark_model(lambda rows: fit_svr(rows, ml.VECTOR, TARGET), split, f"{root}/svr"),
        "boosted": _spark_model(lambda _: ml.fit_gbt(boosted, FEATURES, TARGET, "is_validation"), split, f"{root}/boosted"),
        "network": fit_network(spark, split, FEATURES, widths, f"{root}/network"),
        "pca_network": fit_network(spark, leading, names, widths, f"{root}/pca_network"),
    }
    for name in scored:
        ml.save_scaler(spark, params, f"{root}/{name}/scaler")

    runs = [rows.select(F.lit(i).alias("run_id"), F.lit(name).alias("model"), F.lit("all rows").alias("origin"),
                        F.col(TARGET).alias("actual"), "predicted") for i, (name, rows) in enumerate(scored.items())]
    together = runs[0]
    for run in runs[1:]:
        together = together.union(run)
    together = cut_lineage(together)
    errors = error_metrics(together).where("origin = 'all'").join(holdout_mse(together).select("run_id", "mse"), "run_id")
    inputs = F.when(F.col("model") == "pca_network", components).otherwise(len(FEATURES))
    return errors.select(F.col("model").alias("regressor"), inputs.alias("n_inputs"), F.col("n").alias("n_test"), "mae",
                         F.sqrt("mse").alias("rmse"), "q95",
                         F.row_number().over(Window.orderBy("mae", "model")).alias("rank"))      # six rows
