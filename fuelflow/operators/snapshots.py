"""Snapshot-level reports: slot files, coverage, lateness, running-time repair and live error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelflow.functions.scalar import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    local_date,
    present,
    slot_day_key,
    slot_file_key,
    wall_to_instant,
)
from fuelflow.operators.intervals import interval_join
from fuelflow.operators.windows import chunked_running_max

SLOTS_PER_DAY = 48


def snapshot_cycle_matches(cycles: DataFrame, snapshots: DataFrame, bucket_hours: float = 6.0) -> DataFrame:
    """Every (cycle row, snapshot row) pair of one truck whose interval contains the snapshot."""
    ivals = cycles.select("truck_id", "start_ts", "end_ts", F.col("run_time").alias("cycle_run_time"))
    points = snapshots.select("truck_id", "snapshot_ts", "slot_local", F.col("run_time").alias("snapshot_run_time"))
    pairs = interval_join(points, ivals, ["truck_id"], "snapshot_ts", "start_ts", "end_ts", bucket_hours)
    return pairs.select("truck_id", "start_ts", "end_ts", "cycle_run_time", "snapshot_ts", "slot_local",
                        "snapshot_run_time")


def running_max_runtime(snapshots: DataFrame) -> DataFrame:
    """Running time made non-decreasing within each (truck, current cycle) in snapshot order."""
    rows = snapshots.select("truck_id", "last_refuel_ts", "snapshot_ts", "slot_local", "loaded_at", "run_time")
    return chunked_running_max(rows, ["truck_id", "last_refuel_ts"], "snapshot_ts", "run_time", "run_time_fixed")


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def live_prediction_error(labelled: DataFrame) -> DataFrame:
    """Per truck and local week: error of the live model's in-cycle predictions against the labels."""
    rows = labelled.where(present("prediction") & present("quantity"))
    diff = F.col("prediction") - F.col("quantity")
    return rows.groupBy("truck_id", week_start(local_date("snapshot_ts")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(diff)).alias("mae"), F.avg(diff).alias("bias"))


def distinct_slots(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("slot_local").distinct()


def localize_slot_times(snapshots: DataFrame) -> DataFrame:
    """Each distinct local slot time with its UTC instant."""
    return distinct_slots(snapshots).select("slot_local", wall_to_instant("slot_local").alias("slot_utc"))


def snapshot_file_keys(snapshots: DataFrame) -> DataFrame:
    """Each distinct local slot time with its day folder and file key."""
    return distinct_slots(snapshots).select("slot_local", slot_day_key("slot_local").alias("day_key"),
                                            slot_file_key("slot_local").alias("file_key"))


def on_grid(minutes: int = 30) -> Column:
    w = F.col("slot_local")
    return ((F.minute(w) % minutes) == 0) & (F.date_part(F.lit("SECOND"), w) == 0)


def snapshot_coverage(snapshots: DataFrame) -> DataFrame:
    """Per truck and local day: distinct on-grid slots present and their share of the day's 48."""
    rows = snapshots.where(on_grid()).select("truck_id", "slot_local").distinct()
    per_day = rows.groupBy("truck_id", F.to_date("slot_local").alias("day")).agg(
        F.count(F.lit(1)).alias("slots_present"))
    return per_day.withColumn("coverage", F.col("slots_present") / F.lit(float(SLOTS_PER_DAY)))


def late_arrivals(snapshots: DataFrame, lag_days: int = 3) -> DataFrame:
    """Per local day of snapshot time: rows, rows loaded more than ``lag_days`` late, worst lateness."""
    late_us = F.unix_micros("loaded_at") - F.unix_micros("snapshot_ts")
    rows = snapshots.select(local_date("snapshot_ts").alias("day"), late_us.alias("_late"))
    stats = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_late") > lag_days * MICROS_PER_DAY).alias("n_late"),
        F.max("_late").alias("_max"),
    )
    return stats.select("day", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"),
                        (F.col("_max") / F.lit(float(MICROS_PER_HOUR))).alias("max_lateness_h"))


def approx_distinct_slots(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per truck: exact row count and a HyperLogLog++ estimate of its distinct slot files."""
    return snapshots.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("slot_local", rsd).alias("approx_slots"))


def missing_slots(snapshots: DataFrame, first_slot: Column, last_slot: Column, minutes: int = 30) -> DataFrame:
    """Wall-clock slots of [first_slot, last_slot], every ``minutes``, that no snapshot file fills."""
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    expected = snapshots.sparkSession.range(1).select(
        F.explode(F.sequence(first_slot, last_slot, step)).alias("slot_local"))
    return expected.join(distinct_slots(snapshots), "slot_local", "left_anti")
