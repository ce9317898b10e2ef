"""Training curves and search trials: tails, schedule replay and the best trials.

A run's curve has one row per epoch and is bounded by its epoch budget, so the
replay gathers each run's epochs into one sorted array and folds it with a
JVM-side ``aggregate``: no Python, no per-row work on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelflow.functions.scalar import clean, present

# Tail fractions of a curve, as (label, numerator, denominator).
TAILS = [("all", 1, 1), ("3/4", 3, 4), ("1/2", 1, 2), ("1/3", 1, 3), ("1/4", 1, 4)]


def training_history_tails(epochs: DataFrame) -> DataFrame:
    """Per run and tail: length, first epoch, mean loss and mean/min validation loss of the tail."""
    stats = epochs.groupBy("run_id").agg(F.max("epoch").alias("_n"), F.first("model").alias("_model"))
    tails = F.array(*[F.struct(F.lit(lbl).alias("tail"), F.lit(num).alias("num"), F.lit(den).alias("den"))
                      for lbl, num, den in TAILS])
    rows = (epochs.join(stats, "run_id")
            .withColumn("_t", F.explode(tails))
            .withColumn("_k", ((F.col("_n") * F.col("_t.num")) / F.col("_t.den")).cast("long"))
            .where(F.col("epoch") > F.col("_n") - F.col("_k")))
    val = clean("val_loss")
    return rows.groupBy("run_id", F.col("_t.tail").alias("tail")).agg(
        F.first("_model").alias("model"),
        F.first("_k").cast("int").alias("n_epochs"),
        F.min("epoch").cast("int").alias("first_epoch"),
        F.avg("loss").alias("mean_loss"),
        F.avg(val).alias("mean_val_loss"),
        F.min(val).alias("min_val_loss"),
    )


def plateau_schedule_replay(epochs: DataFrame, patience: int = 70, min_delta: float = 400.0,
                            lr: float = 1e-3, lr_patience: int = 25, lr_factor: float = 0.5,
                            lr_min: float = 5e-4, lr_delta: float = 1e-4) -> DataFrame:
    """Replay early stopping and rate decay over each run's validation curve."""
    curve = (epochs.groupBy("run_id")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("epoch").cast("int").alias("epoch"),
                                                       clean("val_loss").alias("v")))).alias("_c")))
    init = F.struct(
        F.lit(float("inf")).alias("best"), F.lit(None).cast("int").alias("best_epoch"),
        F.lit(0).alias("wait"), F.lit(None).cast("int").alias("stop"),
        F.lit(float("inf")).alias("lbest"), F.lit(0).alias("lwait"),
        F.lit(lr).alias("lr"), F.lit(None).cast("int").alias("drop"),
    )

    def step(acc, x):
        stopped = acc["stop"].isNotNull()
        v, e = x["v"], x["epoch"]
        imp = F.coalesce(v < acc["best"] - F.lit(min_delta), F.lit(False))
        wait_next = F.when(imp, F.lit(0)).otherwise(acc["wait"] + 1)
        limp = F.coalesce(v < acc["lbest"] - F.lit(lr_delta), F.lit(False))
        lwait_inc = F.when(limp, F.lit(0)).otherwise(acc["lwait"] + 1)
        reduce_now = ~limp & (lwait_inc >= lr_patience)
        new_lr = F.greatest(acc["lr"] * F.lit(lr_factor), F.lit(lr_min))
        keep = lambda name, value: F.when(stopped, acc[name]).otherwise(value)
        return F.struct(
            keep("best", F.when(imp, v).otherwise(acc["best"])).alias("best"),
            keep("best_epoch", F.when(imp, e).otherwise(acc["best_epoch"])).alias("best_epoch"),
            keep("wait", wait_next).alias("wait"),
            keep("stop", F.when(wait_next >= patience, e).otherwise(acc["stop"])).alias("stop"),
            keep("lbest", F.when(limp, v).otherwise(acc["lbest"])).alias("lbest"),
            keep("lwait", F.when(reduce_now, F.lit(0)).otherwise(lwait_inc)).alias("lwait"),
            keep("lr", F.when(reduce_now, new_lr).otherwise(acc["lr"])).alias("lr"),
            keep("drop", F.when(reduce_now & acc["drop"].isNull() & (new_lr < acc["lr"]), e)
                 .otherwise(acc["drop"])).alias("drop"),
        )

    state = curve.select("run_id", F.aggregate("_c", init, step).alias("s"))
    return state.select(
        "run_id",
        F.col("s.stop").alias("stop_epoch"),
        F.col("s.best_epoch").alias("best_epoch"),
        F.when(F.col("s.best_epoch").isNotNull(), F.col("s.best")).alias("best_val_loss"),
        F.col("s.drop").alias("lr_drop_epoch"),
        F.col("s.lr").alias("final_lr"),
    )


def top_trials(trials: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` trials with the lowest mean validation error over their successful executions."""
    ok = trials.where(present("val_mse"))
    per_trial = ok.groupBy("trial_id").agg(
        F.avg("val_mse").alias("mean_val_mse"),
        F.avg(clean("mse")).alias("mean_mse"),
        F.count(F.lit(1)).alias("n_runs"),
        F.first("hp").alias("hp"),
    )
    best = per_trial.orderBy(F.col("mean_val_mse").asc(), F.col("trial_id").asc()).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("mean_val_mse").asc(), F.col("trial_id").asc())).cast("int"))
    return ranked.select("rank", "trial_id", "hp.units_1", "hp.units_2", "hp.units_3", "hp.activation",
                         "hp.dropout", "mean_val_mse", "mean_mse", "n_runs")
