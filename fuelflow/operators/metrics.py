"""Error metrics of predictions against actual litres.

Every metric groups by run (and origin) with partial aggregation. Exact
quantiles are taken by rank, through the chunked row numbering, so a run that
holds a third of all rows is never gathered into one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelflow.functions.scalar import present
from fuelflow.operators.histogram import equal_width_histogram
from fuelflow.operators.windows import chunked_row_number


def scored_rows(scores: DataFrame) -> DataFrame:
    """Rows whose prediction is neither NULL nor NaN, with the absolute error ``err``."""
    return (scores.where(present("predicted"))
            .withColumn("err", F.abs(F.col("predicted") - F.col("actual"))))


def exact_quantile(rows: DataFrame, group_cols: list[str], value: str, p: float,
                   name: str) -> DataFrame:
    """Linearly interpolated quantile ``p`` of ``value`` per group (position p * (n - 1) from 0)."""
    ranked = chunked_row_number(rows.select(*group_cols, value), group_cols,
                                [F.col(value).asc()], name="_rank")
    sizes = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    pos = F.lit(p) * (F.col("_n") - 1)
    lo_rank = F.floor(pos).cast("long") + 1
    hi_rank = F.ceil(pos).cast("long") + 1
    picked = (ranked.join(sizes, group_cols)
              .where((F.col("_rank") == lo_rank) | (F.col("_rank") == hi_rank)))
    frac = pos - F.floor(pos)
    return picked.groupBy(*group_cols).agg(
        F.max(F.when(F.col("_rank") == lo_rank, F.col(value))).alias("_lo"),
        F.max(F.when(F.col("_rank") == hi_rank, F.col(value))).alias("_hi"),
        F.max(frac).alias("_frac"),
    ).select(*group_cols, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias(name))


def error_metrics(scores: DataFrame) -> DataFrame:
    """Per (run_id, model, origin) and per run over both origins ('all'): n, mae, spreads, q95."""
    rows = scored_rows(scores).withColumn(
        "origin", F.explode(F.array(F.col("origin"), F.lit("all"))))
    keys = ["run_id", "model", "origin"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("err").alias("mae"),
        F.stddev_pop("err").alias("std_pop"),
        F.stddev_samp("err").alias("std_samp"),
    )
    q95 = exact_quantile(rows, keys, "err", 0.95, "q95")
    return (stats.join(q95, keys)
            .withColumn("mae_ref", F.bround("mae", 3))
            .select("run_id", "model", "origin", "n", "mae", "std_pop", "std_samp", "q95", "mae_ref"))


def error_histogram(scores: DataFrame, bins: int = 15, origin: str = "cycle") -> DataFrame:
    """Per run: equal-width histogram of absolute errors on one origin's rows, with percentages."""
    rows = scored_rows(scores).where(F.col("origin") == origin)
    hist = equal_width_histogram(rows, "err", bins, ["run_id"])
    return hist.select("run_id", "bin", "lo", "hi", "count",
                       (F.lit(100.0) * F.col("count") / F.col("n")).alias("pct"))


def error_direction(scores: DataFrame) -> DataFrame:
    """Per run: share of under-predicted rows, exact and in the legacy rounded-up form."""
    stats = scored_rows(scores).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("predicted") < F.col("actual")).alias("n_under"),
    )
    pct = F.lit(100.0) * F.col("n_under") / F.col("n")
    return stats.select(
        "run_id", "n", "n_under", pct.alias("under_pct"),
        (F.floor(pct) + 1).cast("int").alias("ref_under"),
        (F.lit(100) - (F.floor(pct) + 1)).cast("int").alias("ref_over"),
    )


def holdout_mse(scores: DataFrame) -> DataFrame:
    """Per run: n and mean squared error."""
    return scored_rows(scores).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("predicted") - F.col("actual"), 2)).alias("mse"),
    )


def asymmetric_batch_loss(scores: DataFrame, batch_size: int = 4096) -> DataFrame:
    """Per run and batch of ``batch_size`` rows in row_id order: mse scaled by (0.1 + n_under / B)."""
    rows = scored_rows(scores).select("run_id", "row_id", "actual", "predicted")
    ranked = chunked_row_number(rows, ["run_id"], [F.col("row_id").asc()], name="_rn")
    batched = ranked.withColumn("batch", ((F.col("_rn") - 1) / F.lit(batch_size)).cast("int"))
    stats = batched.groupBy("run_id", "batch").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("predicted") - F.col("actual"), 2)).alias("mse"),
        F.count_if(F.col("predicted") < F.col("actual")).alias("n_under"),
    )
    return stats.withColumn(
        "loss", F.col("mse") * (F.lit(0.1) + F.col("n_under") / F.lit(float(batch_size))))


def prediction_profile(scores: DataFrame, cell: float = 100.0) -> DataFrame:
    """Count grid of (actual, predicted) cells of ``cell`` litres per run and origin."""
    rows = scored_rows(scores)
    return rows.groupBy(
        "run_id", "origin",
        (F.floor(F.col("actual") / cell) * cell).cast("double").alias("actual_bin"),
        (F.floor(F.col("predicted") / cell) * cell).cast("double").alias("predicted_bin"),
    ).agg(F.count(F.lit(1)).alias("count"))


def approx_error_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: approximate 0.5, 0.9 and 0.95 quantiles of absolute error (mergeable sketches)."""
    stats = scored_rows(scores).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("err", [0.5, 0.9, 0.95], accuracy).alias("_q"),
    )
    return stats.select("run_id", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                        F.col("_q")[2].alias("q95"))
