"""Structured Streaming jobs that keep upserted boards: rate alerts and the latest snapshot per truck.

Both read a file source with a declared schema and maintain one aggregate row
per key in the state store (combined map-side within each micro-batch). Each
micro-batch writes the keys it changed to its own ``batch=<id>`` folder, in
overwrite mode, so a replayed batch after a failure rewrites the same folder
and nothing is written twice. The board is read back by keeping, per key, the
row of the latest batch. A restart resumes from the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelflow.functions.scalar import litres_per_hour
from fuelflow.operators.filters import RATE_LIMIT
from fuelflow.operators.merge import keep_first


def _batch_writer(board_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{board_dir}/batch={batch_id}")
    return write


def run_board(updates: DataFrame, board_dir: str, checkpoint_dir: str) -> None:
    """Run an aggregating stream until its source is drained, upserting changed keys per batch."""
    query = (updates.writeStream.outputMode("update")
             .foreachBatch(_batch_writer(board_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_board(spark: SparkSession, board_dir: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current board: per key, the row written by the latest micro-batch."""
    with_batch = StructType(list(schema.fields)).add("batch", "long")
    rows = spark.read.schema(with_batch).parquet(board_dir)
    return keep_first(rows, keys, [-F.col("batch")]).drop("batch")


def alerting_rows(feed: DataFrame) -> DataFrame:
    """Daily cycle rows with more than the plausible litres per cycle hour."""
    rate = litres_per_hour("quantity", "duration_h")
    return (feed.where((F.col("duration_h") > 0) & (rate > RATE_LIMIT))
            .select("truck_id", "end_ts", "file_day", rate.alias("litres_per_hour")))


def rate_alert_updates(feed_stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per alerting cycle: the earliest daily file that showed it, with that file's rate.

    Only alerting rows reach the state store, one row per alerting cycle. With
    ``watermark`` (e.g. '30 days') the state of cycles that ended longer ago
    than that behind the latest seen cycle is dropped; rows arriving later
    than the watermark are then ignored, so leave it unset unless loads are
    known to arrive within it.
    """
    rows = alerting_rows(feed_stream)
    if watermark:
        rows = rows.withWatermark("end_ts", watermark)
    first = F.min_by(F.struct("file_day", "litres_per_hour"), "file_day")
    return (rows.groupBy("truck_id", "end_ts").agg(first.alias("_a"))
            .select("truck_id", "end_ts", "_a.file_day", "_a.litres_per_hour"))


def latest_snapshot_updates(snapshot_stream: DataFrame) -> DataFrame:
    """Per truck: the snapshot with the greatest (snapshot_ts, loaded_at, slot_local)."""
    payload = F.struct("snapshot_ts", "slot_local", "loaded_at", "duration_h", "run_time", "prediction")
    order: Column = F.struct("snapshot_ts", "loaded_at", "slot_local")
    return (snapshot_stream.groupBy("truck_id").agg(F.max_by(payload, order).alias("_s"))
            .select("truck_id", "_s.*"))


def stream_source(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """A Parquet file stream over a folder or glob, with a declared schema."""
    return spark.readStream.schema(schema).parquet(source)
