"""Streaming boards: arrival order and restarts do not change the result, and it equals the batch answer."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from fuelflow.plans import streams


def _write_parts(spark, table: str, column: str, cuts, root: str, order):
    df = spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{table}.parquet"))
    bounds = [None] + list(cuts) + [None]
    parts = []
    for i in range(len(bounds) - 1):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col(column) > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col(column) <= F.lit(bounds[i + 1]))
        parts.append(df.where(cond))
    return [(f"{root}/part-{k}", parts[k]) for k in order]


def _run(spark, board, table, column, cuts, order, sql):
    root = tempfile.mkdtemp(prefix="fuelflow-stream-src-")
    work = tempfile.mkdtemp(prefix="fuelflow-stream-work-")
    source = f"{root}/*/*.parquet"
    pieces = _write_parts(spark, table, column, cuts, root, order)
    result = None
    for path, part in pieces:
        part.write.parquet(path)
        result = board(spark, source, work)
    again = board(spark, source, work)
    expected = rows_of_duck(duck(data_dir("sf0.01")), sql, result.columns)
    assert_same_rows(rows_of_spark(result), expected)
    assert_same_rows(rows_of_spark(again), expected)


def test_rate_alerts_in_order_and_reversed(spark):
    cuts = ["2024-07-15", "2024-08-10"]
    for order in ([0, 1, 2], [2, 1, 0]):
        _run(spark, streams.rate_alert_board, "cycle_feed", "file_day", cuts, order, streams.STREAM_RATE_ALERTS_SQL)


def test_truck_board_in_order_and_reversed(spark):
    cuts = ["2024-07-20 00:00:00", "2024-08-20 00:00:00"]
    for order in ([0, 1, 2], [1, 2, 0]):
        _run(spark, streams.truck_latest_board, "snapshots", "loaded_at", cuts, order,
             streams.STREAM_TRUCK_LATEST_SQL)
