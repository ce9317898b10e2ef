"""Priority de-duplication and history upserts.

``keep_first`` keeps one row per key: the one that sorts first under an
explicit priority. It is an aggregation (``min_by`` over a struct), so Spark
combines map-side before the shuffle and a key repeated millions of times
still costs one row per task, unlike a window that would sort the whole key
group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelflow.functions.scalar import clean

INF = float("inf")


def desc_nulls_last(c: str | Column) -> Column:
    """Ascending sort key that orders a double descending, NULL and NaN last."""
    return F.coalesce(-clean(c), F.lit(INF))


def asc_nulls_last(c: str | Column) -> Column:
    """Ascending sort key for a double, NULL and NaN last."""
    return F.coalesce(clean(c), F.lit(INF))


def keep_first(df: DataFrame, keys: list[str], priority: list[Column]) -> DataFrame:
    """One row per key: the row with the smallest ``priority`` tuple (NULLs first).

    Rows that tie on the priority are ordered by their remaining columns, in
    column order, ascending with NULLs first, so the pick is the same on every
    run whatever the partitioning. The minimum is taken over one struct of
    priority and row, so the row is carried once.
    """
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(priority)], *[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


CYCLE_PRIORITY = ["quantity", "tonnage", "run_time"]
SNAPSHOT_PRIORITY = ["slot_local", "loaded_at", "run_time"]
# Columns every merge carries and compares next, in this order and with NULLs first, so that rows of one key
# that tie on the priority are told apart alike in every job, however few columns the job reads.
CYCLE_TIEBREAK = ["start_ts", "prev_quantity", "is_normal", "prev_is_normal", "duration_h", "loaded_time"]
SNAPSHOT_TIEBREAK = ["quantity", "prev_quantity", "is_normal", "prev_is_normal", "duration_h", "last_refuel_ts",
                     "prediction", "tonnage"]


def _needed(df: DataFrame, keys: list[str], columns: list[str] | None, priority: list[str],
            extra: list[str] = ()) -> DataFrame:
    """Project to the keys, the wanted columns and what the priority reads, so scans are pruned."""
    if columns is None:
        return df
    wanted = list(dict.fromkeys(keys + list(columns) + priority + list(extra)))
    return df.select(*[c for c in wanted if c in df.columns])


def merge_cycle_history(feed: DataFrame, history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Upsert the daily cycle files into the stored cycle history.

    One row per (truck_id, end_ts). A cycle carried by the daily files wins
    whole over the stored history, and among the files the newest file_day
    wins. A key held twice by the same source keeps the row with the larger
    quantity (then tonnage, then run time), NULL and NaN last. ``columns``
    limits the result (besides the keys) to what the caller reads.
    """
    keys = ["truck_id", "end_ts"]
    history = _needed(history, keys, columns, CYCLE_PRIORITY + CYCLE_TIEBREAK)
    feed = _needed(feed, keys, columns, CYCLE_PRIORITY + CYCLE_TIEBREAK, ["file_day"])
    new = (feed.withColumn("_src", F.lit(0))
           .withColumn("_day", -F.unix_date(F.col("file_day")))
           .drop("file_day"))
    old = history.withColumn("_src", F.lit(1)).withColumn("_day", F.lit(0))
    both = new.unionByName(old.select(*new.columns))
    priority = [F.col("_src"), F.col("_day"), desc_nulls_last("quantity"),
                desc_nulls_last("tonnage"), desc_nulls_last("run_time"), *map(F.col, CYCLE_TIEBREAK)]
    merged = keep_first(both, keys, priority)
    out = history.columns if columns is None else list(dict.fromkeys(keys + list(columns)))
    return merged.select(*out)


def merge_snapshot_history(new: DataFrame, history: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Upsert newly loaded snapshots into the stored snapshot history.

    One row per (truck_id, snapshot_ts). Newly loaded rows win whole over the
    stored history; within a source the oldest slot file wins (a row re-sent in
    a later slot's file is a copy), then the earliest load, then the larger
    running time. ``columns`` limits the result (besides the keys).
    """
    keys = ["truck_id", "snapshot_ts"]
    new = _needed(new, keys, columns, SNAPSHOT_PRIORITY + SNAPSHOT_TIEBREAK)
    fresh = new.withColumn("_src", F.lit(0))
    old = history.select(*new.columns).withColumn("_src", F.lit(1))
    both = fresh.unionByName(old)
    priority = [F.col("_src"), F.col("slot_local"), F.col("loaded_at"),
                desc_nulls_last("run_time"), *map(F.col, SNAPSHOT_TIEBREAK)]
    merged = keep_first(both, keys, priority)
    out = new.columns if columns is None else list(dict.fromkeys(keys + list(columns)))
    return merged.select(*out)
