"""Cycle-level reports: rates, flags, file quality, revisions, chain gaps and consumption."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelflow.functions.scalar import clean, flag_code, hours_between, litres_per_hour, local_date, present, safe_ratio
from fuelflow.operators.filters import (
    cycle_outlier_rules,
    failed_rules,
    filter_cycle_outliers,
    outlier_operands_missing,
    plausibility_rules,
)
from fuelflow.operators.windows import chunked_lag


def consumption_rate(feed: DataFrame) -> DataFrame:
    """Per row: litres per hour of cycle time and per hour of engine running time."""
    return feed.select(
        "file_day", "truck_id", "end_ts", "quantity", "duration_h", "run_time",
        litres_per_hour("quantity", "duration_h").alias("litres_per_hour"),
        safe_ratio("quantity", "run_time").alias("litres_per_run_hour"),
    )


def encode_flags(feed: DataFrame) -> DataFrame:
    """Per row: the text refuel flags and their 1/0/NULL codes."""
    return feed.select(
        "file_day", "truck_id", "end_ts",
        "is_normal", flag_code("is_normal").alias("is_normal_code"),
        "prev_is_normal", flag_code("prev_is_normal").alias("prev_is_normal_code"),
    )


def cycle_quality_report(feed: DataFrame) -> DataFrame:
    """Per daily file: rows, rows kept by the outlier rules, rows missing an operand, and failures per rule."""
    rules = cycle_outlier_rules()
    missing = outlier_operands_missing()
    kept = ~missing
    for cond in rules.values():
        kept = kept & cond
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(missing).alias("n_missing"),
    ] + [F.count_if(~missing & ~cond).alias(f"n_{name}") for name, cond in rules.items()]
    return feed.groupBy("file_day").agg(*aggs)


def feed_revisions(feed: DataFrame) -> DataFrame:
    """Cycles carried by two or more daily files, with litres and flag in the first and last file."""
    per_file = feed.groupBy("truck_id", "end_ts", "file_day").agg(
        F.first("quantity").alias("quantity"), F.first("is_normal").alias("is_normal"))
    per_key = per_file.groupBy("truck_id", "end_ts").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("file_day").alias("first_file_day"),
        F.max("file_day").alias("last_file_day"),
        F.min_by(F.struct("quantity", "is_normal"), "file_day").alias("_first"),
        F.max_by(F.struct("quantity", "is_normal"), "file_day").alias("_last"),
    ).where(F.col("n_files") >= 2)
    first_q, last_q = F.col("_first.quantity"), F.col("_last.quantity")
    return per_key.select(
        "truck_id", "end_ts", "n_files", "first_file_day", "last_file_day",
        first_q.alias("first_quantity"), last_q.alias("last_quantity"),
        F.when(present(first_q) & present(last_q), last_q - first_q).alias("quantity_change"),
        (~F.col("_first.is_normal").eqNullSafe(F.col("_last.is_normal"))).alias("flag_changed"),
    )


def quarantine_reasons(cycles: DataFrame) -> DataFrame:
    """Every cycle with ``reasons``: the plausibility rules it fails, in rule order."""
    return cycles.withColumn("reasons", failed_rules(plausibility_rules()))


def split_quarantine(cycles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean cycles, quarantined cycles with their reasons)."""
    tagged = quarantine_reasons(cycles)
    clean_rows = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return clean_rows, bad


def cycle_lag_features(cycles: DataFrame) -> DataFrame:
    """Per cycle: the previous-refuel columns of the truck's preceding cycle, i.e. two refuels back."""
    lagged = chunked_lag(cycles.select("truck_id", "end_ts", "prev_quantity", "prev_is_normal"),
                         ["truck_id"], ["end_ts"],
                         {"prev2_quantity": "prev_quantity", "prev2_is_normal": "prev_is_normal"})
    return lagged.select("truck_id", "end_ts", "prev2_quantity", "prev2_is_normal")


def cycle_chain_gaps(cycles: DataFrame) -> DataFrame:
    """Cycles that do not start at the truck's previous refuel, with the gap in hours."""
    lagged = chunked_lag(cycles.select("truck_id", "end_ts", "start_ts"), ["truck_id"], ["end_ts"],
                         {"prev_end_ts": "end_ts"})
    gap = hours_between("start_ts", "prev_end_ts")
    return (lagged.where(F.col("prev_end_ts").isNotNull())
            .withColumn("gap_h", gap)
            .where(F.col("gap_h") != 0)
            .select("truck_id", "end_ts", "prev_end_ts", "start_ts", "gap_h"))


def _run_hour_sums() -> list[Column]:
    rt = clean("run_time")
    return [
        F.sum(F.when(rt.isNotNull(), clean("quantity"))).alias("_q_rt"),
        F.sum(rt).alias("_rt"),
    ]


def _per_run_hour(q_rt: Column, rt: Column) -> Column:
    return F.when(rt.isNotNull() & (rt != 0), q_rt / rt)


def truck_daily_consumption(cycles: DataFrame) -> DataFrame:
    """Per truck and local day of refuel: cycles, litres, engine hours and litres per engine hour."""
    kept = filter_cycle_outliers(cycles)
    daily = kept.groupBy("truck_id", local_date("end_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_cycles"),
        F.sum(clean("quantity")).alias("litres"),
        *_run_hour_sums(),
    )
    return daily.select("truck_id", "day", "n_cycles", "litres", F.col("_rt").alias("run_hours"),
                        _per_run_hour(F.col("_q_rt"), F.col("_rt")).alias("litres_per_run_hour"))


def fleet_model_consumption(cycles: DataFrame, trucks: DataFrame) -> DataFrame:
    """Per truck model and site: trucks, cycles, litres per tonne and litres per engine hour.

    Cycles are reduced per truck before the join, so only one row per truck
    meets the fleet register.
    """
    kept = filter_cycle_outliers(cycles)
    per_truck = kept.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(clean("quantity")).alias("_q"),
        F.sum(clean("tonnage")).alias("_t"),
        *_run_hour_sums(),
    )
    joined = per_truck.join(trucks.select("truck_id", "model", "site"), "truck_id", "inner")
    fleet = joined.groupBy("model", "site").agg(
        F.count(F.lit(1)).alias("n_trucks"),
        F.sum("_n").alias("n_cycles"),
        F.sum("_q").alias("_q"), F.sum("_t").alias("_t"),
        F.sum("_q_rt").alias("_q_rt"), F.sum("_rt").alias("_rt"),
    )
    return fleet.select("model", "site", "n_trucks", "n_cycles",
                        F.try_divide(F.col("_q"), F.col("_t")).alias("litres_per_tonne"),
                        _per_run_hour(F.col("_q_rt"), F.col("_rt")).alias("litres_per_run_hour"))


def missing_days(feed: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Days of [first_day, last_day] for which the feed holds no file."""
    expected = feed.sparkSession.range(1).select(
        F.explode(F.sequence(first_day, last_day, F.expr("INTERVAL 1 DAY"))).alias("file_day"))
    present_days = feed.select("file_day").distinct()
    return expected.join(present_days, "file_day", "left_anti")
