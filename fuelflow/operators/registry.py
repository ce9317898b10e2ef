"""Model promotion: gate each model's best new run against its limit and its champion.

The registry is a long table (model, version, mae, path, registered_at). A
model's champion is its highest version. A candidate is rejected when its MAE
reaches the model's limit, loses when it is no better than the champion's
stored MAE, and is promoted otherwise; a promotion appends a new version and
never rewrites earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelflow.operators.merge import keep_first
from fuelflow.operators.metrics import scored_rows
from fuelflow.schema import DEFAULT_MAE_LIMIT, MAE_LIMITS


def mae_limit(model: Column) -> Column:
    """The acceptance limit of a model name, in litres."""
    expr = None
    for name, limit in MAE_LIMITS.items():
        expr = (F.when(model == name, F.lit(limit)) if expr is None
                else expr.when(model == name, F.lit(limit)))
    return expr.otherwise(F.lit(DEFAULT_MAE_LIMIT))


def run_mae(scores: DataFrame, origin: str = "cycle") -> DataFrame:
    """Per (model, run_id) present in ``scores``: MAE on one origin's scored rows, rounded half to even."""
    runs = scores.select("model", "run_id").distinct()
    mae = (scored_rows(scores).where(F.col("origin") == origin)
           .groupBy("model", "run_id").agg(F.avg("err").alias("mae")))
    return runs.join(mae, ["model", "run_id"], "left").withColumn("mae", F.bround("mae", 3))


def champions(registry: DataFrame) -> DataFrame:
    """The highest version of each model in the registry."""
    return keep_first(registry, ["model"], [-F.col("version")])


def promotion_gate(scores: DataFrame, registry: DataFrame) -> DataFrame:
    """Per model: its candidate run, MAE, limit, the champion's stored MAE and the decision."""
    per_run = run_mae(scores)
    candidate = keep_first(per_run, ["model"],
                           [F.col("mae").isNull(), F.coalesce(F.col("mae"), F.lit(0.0)), F.col("run_id")])
    stored = champions(registry).select("model", F.col("mae").alias("stored_mae"))
    out = candidate.join(stored, ["model"], "left").withColumn("limit_mae", mae_limit(F.col("model")))
    decision = (F.when(F.col("mae").isNull() | (F.col("mae") >= F.col("limit_mae")), F.lit("reject"))
                .when(F.col("stored_mae").isNotNull() & (F.col("mae") >= F.col("stored_mae")), F.lit("keep"))
                .otherwise(F.lit("promote")))
    return out.select("model", "run_id", "mae", "limit_mae", "stored_mae", decision.alias("decision"))


def model_path(model: Column, version: Column) -> Column:
    """Relative storage folder of a model version: 'models/<model>/v<version>/'."""
    return F.format_string("models/%s/v%d/", model, version)


def promoted_versions(decisions: DataFrame, registry: DataFrame, registered_at: Column) -> DataFrame:
    """New registry rows for the promoted models: next version, candidate MAE, path and time."""
    latest = registry.groupBy("model").agg(F.max("version").alias("_v"))
    promoted = decisions.where(F.col("decision") == "promote").join(latest, ["model"], "left")
    version = (F.coalesce(F.col("_v"), F.lit(0)) + 1).cast("int")
    return promoted.select(
        "model", version.alias("version"), F.col("mae"),
        model_path(F.col("model"), version).alias("path"),
        registered_at.alias("registered_at"),
    )


def update_registry(scores: DataFrame, registry: DataFrame, registered_at: Column) -> DataFrame:
    """The registry with every old row unchanged plus one new version per promoted model."""
    new_rows = promoted_versions(promotion_gate(scores, registry), registry, registered_at)
    return registry.select("model", "version", "mae", "path", "registered_at").unionByName(new_rows)
