"""Labelling in-progress snapshots with the litres of the cycle that contains them.

A snapshot taken during a cycle carries the measures accumulated so far. Its
label spreads the cycle's final litres over the cycle by running time:
``label = cycle litres / cycle running time * snapshot running time``. A cycle
is trusted only if nearly all of its snapshots are consistent with it: a
snapshot whose running time exceeds the cycle's final running time (or is
missing) is dropped, and a cycle that drops more than ``max_dropped`` is
rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelflow.functions.scalar import clean, local_instant, safe_ratio, wall_to_instant
from fuelflow.operators.filters import filter_cycle_outliers, filter_flag_true, filter_time_range
from fuelflow.operators.intervals import interval_join
from fuelflow.schema import EARLIEST_CYCLE_LOCAL

MAX_DROPPED = 2


def label_window(as_of_local: str, lag_days: int) -> tuple[Column, Column]:
    """Instants bounding the labelled period: the earliest cycle day up to ``lag_days`` before the run."""
    end = F.to_timestamp_ntz(F.lit(as_of_local)) - F.make_interval(days=F.lit(lag_days))
    return local_instant(EARLIEST_CYCLE_LOCAL), wall_to_instant(end)


def labelling_cycles(merged_cycles: DataFrame, start: Column, end: Column) -> DataFrame:
    """Cycles eligible for labelling: outlier-free, ending in [start, end], after a normal refuel."""
    kept = filter_time_range(filter_cycle_outliers(merged_cycles), "end_ts", start, end)
    return filter_flag_true(kept, "prev_is_normal")


def _pairs(cycles: DataFrame, snapshots: DataFrame, snapshot_cols: list[str],
           bucket_hours: float) -> DataFrame:
    ivals = cycles.select(
        "truck_id", "start_ts", "end_ts",
        clean("run_time").alias("cycle_run_time"),
        clean("quantity").alias("cycle_quantity"),
    )
    points = snapshots.select(*snapshot_cols)
    return interval_join(points, ivals, ["truck_id"], "snapshot_ts", "start_ts", "end_ts", bucket_hours)


def _kept(snapshot_run_time: Column) -> Column:
    return F.coalesce(snapshot_run_time.isNotNull() & (snapshot_run_time <= F.col("cycle_run_time")),
                      F.lit(False))


def cycle_retention(cycles: DataFrame, snapshots: DataFrame, bucket_hours: float = 6.0) -> DataFrame:
    """Per cycle: snapshots matched, kept by the running-time check, dropped, ratio and acceptance.

    Cycles that match no snapshot are included with zero counts and a NULL ratio.
    """
    pairs = _pairs(cycles, snapshots, ["truck_id", "snapshot_ts", clean("run_time").alias("snap_run_time")],
                   bucket_hours)
    counts = pairs.groupBy("truck_id", "end_ts").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(_kept(F.col("snap_run_time"))).alias("kept"),
    )
    keys = cycles.select("truck_id", "end_ts")
    out = keys.join(counts, ["truck_id", "end_ts"], "left").fillna(0, ["matched", "kept"])
    return out.select(
        "truck_id", "end_ts",
        F.col("matched").cast("long").alias("matched"),
        F.col("kept").cast("long").alias("kept"),
        (F.col("matched") - F.col("kept")).cast("long").alias("dropped"),
        F.when(F.col("matched") > 0, F.lit(100.0) * F.col("kept") / F.col("matched")).alias("ratio"),
        ((F.col("matched") - F.col("kept")) <= MAX_DROPPED).alias("accepted"),
    )


def usable_cycle_share(retention: DataFrame) -> DataFrame:
    """Share of cycles with no dropped snapshot; cycles without snapshots count as usable."""
    return retention.agg(
        F.count(F.lit(1)).alias("n_cycles"),
        F.avg((F.col("dropped") == 0).cast("double")).alias("usable_share"),
    )


def label_snapshots(cycles: DataFrame, snapshots: DataFrame, start: Column, end: Column,
                    bucket_hours: float = 6.0) -> DataFrame:
    """Labelled snapshots: one row per (snapshot, accepting cycle) pair that passed the check.

    The snapshot's own refuel columns describe the previous refuel, so they
    move to ``prev_quantity`` and ``prev_is_normal``; ``quantity`` becomes the
    label and ``is_normal`` is 'True'. The cycle's ``start_ts`` and ``end_ts``
    are kept. A snapshot on the border of two cycles appears once per cycle.
    """
    snap_cols = [c for c in snapshots.columns if c not in ("prev_quantity", "prev_is_normal")]
    renamed = snapshots.select(
        *[F.col(c) for c in snap_cols if c not in ("quantity", "is_normal")],
        F.col("quantity").alias("prev_quantity"),
        F.col("is_normal").alias("prev_is_normal"),
    )
    pairs = _pairs(cycles, renamed, renamed.columns, bucket_hours)
    kept = _kept(clean("run_time"))
    per_cycle = Window.partitionBy("truck_id", "end_ts")
    scored = (pairs
              .withColumn("_matched", F.count(F.lit(1)).over(per_cycle))
              .withColumn("_kept", F.count_if(kept).over(per_cycle)))
    accepted = scored.where(kept & ((F.col("_matched") - F.col("_kept")) <= MAX_DROPPED))
    labelled = (accepted
                .withColumn("quantity", safe_ratio("cycle_quantity", "cycle_run_time") * clean("run_time"))
                .withColumn("is_normal", F.lit("True")))
    labelled = filter_time_range(labelled, "snapshot_ts", start, end)
    return labelled.drop("_matched", "_kept", "cycle_run_time", "cycle_quantity")
