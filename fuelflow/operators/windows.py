"""Ordered window operators that survive a hot group.

A plain ``Window.partitionBy(group).orderBy(...)`` sorts each whole group in
one task, so a truck or a training run holding a third of all rows would run
on one core. These operators instead range-partition the rows on
(group, order) into chunks of bounded size, compute the window inside each
chunk, and carry the little state that crosses a chunk border (a row count,
a running maximum, the last row) through a small per-chunk summary table.

The chunked frame is written to the shared checkpoint folder first, so that
chunk numbers stay fixed even when a lost executor forces a recomputation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelflow.session import cut_lineage

CHUNK = "_chunk"


def range_chunks(df: DataFrame, group_cols: list[str], order: list[Column],
                 num_chunks: int | None = None) -> DataFrame:
    """Range-partition ``df`` on (group, order), tag each row with its chunk, and checkpoint it."""
    spark = df.sparkSession
    n = num_chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    parted = df.repartitionByRange(n, *keys).withColumn(CHUNK, F.spark_partition_id())
    return cut_lineage(parted)


def _by_group(group_cols: list[str]):
    return Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))


def _join_summary(rows: DataFrame, summary: DataFrame, group_cols: list[str]) -> DataFrame:
    keys = [CHUNK] + group_cols
    s = summary.select(*[F.col(c).alias(f"_s_{c}") for c in keys],
                       *[c for c in summary.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [rows[c].eqNullSafe(s[f"_s_{c}"]) for c in keys])
    joined = rows.join(s, cond, "left")
    return joined.drop(*[f"_s_{c}" for c in keys])


def chunked_row_number(df: DataFrame, group_cols: list[str], order: list[Column],
                       name: str = "row_number", num_chunks: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed way.
    """
    parted = range_chunks(df, group_cols, order, num_chunks)
    local_w = Window.partitionBy(CHUNK, *group_cols).orderBy(*order)
    local = parted.withColumn("_local", F.row_number().over(local_w))
    counts = parted.groupBy(CHUNK, *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = _by_group(group_cols).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = _join_summary(local, offsets, group_cols)
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_local", "_offset", CHUNK)


def chunked_lag(df: DataFrame, group_cols: list[str], order_cols: list[str],
                values: dict[str, str], num_chunks: int | None = None) -> DataFrame:
    """Add, for each row, columns of the preceding row of its group (NULL for the first).

    ``values`` maps each new column name to the column it copies. Rows are
    ordered ascending by ``order_cols``.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    parted = range_chunks(df, group_cols, order, num_chunks)
    local_w = Window.partitionBy(CHUNK, *group_cols).orderBy(*order)
    local = parted.withColumn("_pos", F.row_number().over(local_w))
    for new, src in values.items():
        local = local.withColumn(new, F.lag(src, 1).over(local_w))
    payload = F.struct(*[F.col(src).alias(new) for new, src in values.items()])
    rank = F.struct(*[F.col(c) for c in order_cols])
    lasts = parted.groupBy(CHUNK, *group_cols).agg(F.max_by(payload, rank).alias("_last"))
    prev_w = _by_group(group_cols).orderBy(CHUNK)
    carry = lasts.withColumn("_carry", F.lag("_last", 1).over(prev_w)).drop("_last")
    out = _join_summary(local, carry, group_cols)
    for new in values:
        out = out.withColumn(new, F.when(F.col("_pos") == 1, F.col(f"_carry.{new}")).otherwise(F.col(new)))
    return out.drop("_pos", "_carry", CHUNK)


def chunked_running_max(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                        name: str, num_chunks: int | None = None) -> DataFrame:
    """Add the running maximum of ``value_col`` within each group, ordered by ``order_col``.

    Rows with equal ``order_col`` are peers and share one value; NULL values
    are skipped, so a NULL takes the maximum seen so far.
    """
    order = [F.col(order_col).asc_nulls_first()]
    parted = range_chunks(df, group_cols, order, num_chunks)
    local_w = (Window.partitionBy(CHUNK, *group_cols).orderBy(*order)
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    value = F.nanvl(F.col(value_col).cast("double"), F.lit(None).cast("double"))
    local = parted.withColumn("_local", F.max(value).over(local_w))
    maxima = parted.groupBy(CHUNK, *group_cols).agg(F.max(value).alias("_m"))
    before = _by_group(group_cols).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.withColumn("_carry", F.max("_m").over(before)).drop("_m")
    out = _join_summary(local, carry, group_cols)
    return out.withColumn(name, F.greatest(F.col("_local"), F.col("_carry"))).drop("_local", "_carry", CHUNK)
