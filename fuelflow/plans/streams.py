"""Streaming jobs over the data folder: cycle rate alerts and the live truck board.

The tables of a data folder are single Parquet files, which a file stream
source addresses by a glob; a folder of daily files works the same way. Each
job drains its source, keeps its checkpoint and board under a fresh folder of
the shared checkpoint location, and returns the board as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelflow.schema import CYCLE_FEED_SCHEMA, SNAPSHOT_SCHEMA
from fuelflow.session import new_work_dir
from fuelflow.sources.tables import table_path
from fuelflow.streaming import boards


def _glob(data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def rate_alert_board(spark: SparkSession, source: str, work_dir: str, watermark: str | None = None) -> DataFrame:
    """Run (or resume) the rate-alert stream over ``source`` and return the alert board."""
    updates = boards.rate_alert_updates(boards.stream_source(spark, source, CYCLE_FEED_SCHEMA), watermark)
    boards.run_board(updates, f"{work_dir}/board", f"{work_dir}/checkpoint")
    return boards.read_board(spark, f"{work_dir}/board", ["truck_id", "end_ts"], updates.schema)


def truck_latest_board(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Run (or resume) the latest-snapshot stream over ``source`` and return the truck board."""
    updates = boards.latest_snapshot_updates(boards.stream_source(spark, source, SNAPSHOT_SCHEMA))
    boards.run_board(updates, f"{work_dir}/board", f"{work_dir}/checkpoint")
    return boards.read_board(spark, f"{work_dir}/board", ["truck_id"], updates.schema)


def stream_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per cycle whose daily row shows more than 240 litres per cycle hour."""
    return rate_alert_board(spark, _glob(data_dir, "cycle_feed"), new_work_dir(spark, "rate_alerts"))


STREAM_RATE_ALERTS_SQL = """
select truck_id, end_ts, file_day, quantity / duration_h as litres_per_hour
from cycle_feed
where duration_h > 0 and quantity is not null and not isnan(quantity) and not isnan(duration_h)
  and quantity / duration_h > 240
qualify row_number() over (partition by truck_id, end_ts order by file_day) = 1
"""


def stream_truck_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live board with the latest snapshot of every truck."""
    return truck_latest_board(spark, _glob(data_dir, "snapshots"), new_work_dir(spark, "truck_latest"))


STREAM_TRUCK_LATEST_SQL = """
select truck_id, snapshot_ts, slot_local, loaded_at, duration_h, run_time, prediction
from snapshots
qualify row_number() over (partition by truck_id order by snapshot_ts desc, loaded_at desc, slot_local desc) = 1
"""
