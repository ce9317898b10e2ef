"""What the boosted-tree fuel model relies on: the features it splits on, and its error without each of them."""

from __future__ import annotations

import random

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from fuelflow.learn import models as ml
from fuelflow.operators.features import apply_scaler, key_uniform
from fuelflow.operators.windows import chunked_row_number
from fuelflow.plans.models import KEY, split_training, train_gbt
from fuelflow.plans.training_reports import split_key
from fuelflow.schema import FEATURES, TARGET
from fuelflow.session import new_work_dir

EXPLANATION_SCHEMA = StructType([
    StructField("feature", StringType()), StructField("n_splits", LongType()), StructField("n_trees", IntegerType()),
    StructField("mae", DoubleType()), StructField("permuted_mae", DoubleType()), StructField("rank", IntegerType())])


def split_counts(spark: SparkSession, path: str, columns: list[str]) -> dict[str, tuple[int, int]]:
    """Nodes that split on each feature, and trees with such a node, of the boosted trees stored under ``path``."""
    splits = (spark.read.parquet(f"{path}/data").select("treeID", F.col("nodeData.split.featureIndex").alias("feature"))
              .where("feature >= 0").groupBy("feature").agg(F.count("*"), F.count_distinct("treeID")))
    found = {columns[i]: (n, trees) for i, n, trees in splits.collect()}       # a row per feature
    return {c: found.get(c, (0, 0)) for c in columns}


def permuted_errors(model: GBTRegressionModel, test: DataFrame, columns: list[str], shuffled: list[str],
                    seed: int = 20) -> tuple[float | None, dict[str, float]]:
    """The model's mean absolute error on ``test``, and that after exchanging each ``shuffled`` column among its rows.

    Rows are put in a random order that depends on their keys and ``seed``. Every column then moves on by a random
    number of places of its own, so each value goes to exactly one row.
    """
    order = [key_uniform(split_key(test), seed), *map(F.col, KEY)]
    rows = chunked_row_number(test.select(*KEY, TARGET, *columns), [], order, name="_at")
    size, rng = rows.count(), random.Random(seed)
    mae = ml.mae(ml.gbt_predict(model, rows, columns), TARGET)
    if size < 2 or not shuffled:
        return mae, dict.fromkeys(shuffled, mae)
    moved = F.explode(F.array(*(
        F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("value"),
                 ((F.col("_at") + rng.randrange(size - 1)) % size + 1).alias("to")) for i, c in enumerate(shuffled))))
    received = (rows.select(moved.alias("m")).groupBy(F.col("m.to").alias("_at"))
                .agg(F.sort_array(F.collect_list(F.struct("m.i", "m.value"))).alias("_received")))
    one_by_one = rows.join(received, "_at").withColumn("_i", F.explode(F.array(*map(F.lit, range(len(shuffled))))))
    swapped = one_by_one.withColumns({
        c: F.when(F.col("_i") == i, F.col("_received")[i]["value"]).otherwise(F.col(c)) for i, c in enumerate(shuffled)})
    errors = (ml.gbt_predict(model, swapped.select("_i", TARGET, *columns), columns)
              .groupBy("_i").agg(F.avg(F.abs(F.col("predicted") - F.col(TARGET)))))
    return mae, {shuffled[i]: error for i, error in errors.collect()}


def explain_gbt_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: splits and trees that use it, and the hold-out error with its values exchanged among the rows."""
    path = f"{new_work_dir(spark, 'explained')}/gbt"
    split = split_training(spark, data_dir)
    model, params, _ = train_gbt(spark, split, FEATURES, path)
    counts = split_counts(spark, f"{path}/model", FEATURES)
    test = apply_scaler(split.test, FEATURES, params)
    mae, permuted = permuted_errors(model, test, FEATURES, [c for c in FEATURES if counts[c][0]])
    errors = [permuted.get(c, mae) for c in FEATURES]
    order = sorted(range(len(FEATURES)), key=lambda i: (-(errors[i] or 0.0), i))
    return spark.createDataFrame([(FEATURES[i], *counts[FEATURES[i]], mae, errors[i], rank) for rank, i in enumerate(order, 1)],
                                 EXPLANATION_SCHEMA)
