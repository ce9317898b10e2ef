"""The preparation pipeline: from loaded files to the training table.

merged cycles   = daily cycle files upserted into the cycle history
merged snapshots= newly loaded snapshots upserted into the snapshot history
labelled        = snapshots labelled by the accepted cycles that contain them
cycle training  = plausible merged cycles, flags as 0/1, 60 complete columns
snapshot training = the same over labelled snapshots, one row per snapshot
training table  = both, with ``origin`` and a time ``ts`` as part of the key

Every step is lazy; nothing is collected. Catalyst prunes each scan to the
columns a job needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelflow.functions.scalar import clean, flag_code, local_instant
from fuelflow.operators.filters import filter_plausible, filter_time_range
from fuelflow.operators.labelling import label_snapshots, label_window, labelling_cycles
from fuelflow.operators.merge import keep_first, merge_cycle_history, merge_snapshot_history
from fuelflow.schema import FLAG_COLUMNS, LAG_DAYS, TRAINING_COLUMNS, TRAINING_SINCE
from fuelflow.session import cut_lineage, tune_for_wide_tables
from fuelflow.sources.tables import read_table

# As-of time (local mine clock) of the scheduled run that these jobs reproduce by default.
DEFAULT_AS_OF = "2024-10-03 00:00:00"


@dataclass(frozen=True)
class RunConfig:
    """When a run happens and how far behind it stays."""

    as_of_local: str = DEFAULT_AS_OF
    lag_days: int = LAG_DAYS
    bucket_hours: float = 6.0


# Columns that the cycle rules read; jobs ask the merges for no more than they use.
OUTLIER_COLUMNS = ["quantity", "duration_h", "tonnage", "loaded_time", "mean_trip_time"]
PLAUSIBILITY_COLUMNS = ["quantity", "tonnage", "duration_h", "mean_trip_time", "off_time", "active_time",
                        "loaded_time"]
LABELLING_CYCLE_COLUMNS = ["start_ts", "run_time", "prev_is_normal"] + OUTLIER_COLUMNS


def merged_cycles(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The cycle history after upserting the daily cycle files (only ``columns`` besides the keys)."""
    tune_for_wide_tables(spark)
    return merge_cycle_history(read_table(spark, data_dir, "cycle_feed"),
                               read_table(spark, data_dir, "cycle_history"), columns)


def merged_snapshots(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The snapshot history after upserting the newly loaded snapshots (only ``columns`` besides the keys)."""
    tune_for_wide_tables(spark)
    return merge_snapshot_history(read_table(spark, data_dir, "snapshots"),
                                  read_table(spark, data_dir, "snapshot_history"), columns)


def labelling_cycle_rows(spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Merged cycles eligible for labelling, with just the columns labelling reads."""
    start, end = label_window(config.as_of_local, config.lag_days)
    return labelling_cycles(merged_cycles(spark, data_dir, LABELLING_CYCLE_COLUMNS), start, end)


def labelled_snapshots(spark: SparkSession, data_dir: str, config: RunConfig = RunConfig(),
                       snapshot_columns: list[str] | None = None) -> DataFrame:
    """Snapshots labelled by the accepted cycles of the labelling window."""
    start, end = label_window(config.as_of_local, config.lag_days)
    cycles = labelling_cycle_rows(spark, data_dir, config)
    snaps = merged_snapshots(spark, data_dir, snapshot_columns)
    return label_snapshots(cycles, snaps, start, end, config.bucket_hours)


def to_training_columns(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the keys and the 60 training columns as doubles, flags as 1/0, incomplete rows dropped."""
    values = []
    for c in TRAINING_COLUMNS:
        v = flag_code(c).cast("double") if c in FLAG_COLUMNS else clean(c)
        values.append(v.alias(c))
    return df.select(*key_cols, *values).na.drop("any", subset=TRAINING_COLUMNS)


def prepare_cycle_training(cycles: DataFrame) -> DataFrame:
    """Training rows from merged cycles: recent, plausible and complete. Key (truck_id, end_ts)."""
    recent = filter_time_range(cycles, "end_ts", local_instant(TRAINING_SINCE), strict_start=True)
    return to_training_columns(filter_plausible(recent), ["truck_id", "end_ts"])


def prepare_snapshot_training(labelled: DataFrame) -> DataFrame:
    """Training rows from labelled snapshots, one per (truck_id, snapshot_ts); the earlier cycle wins."""
    single = keep_first(labelled, ["truck_id", "snapshot_ts"], [F.col("end_ts")])
    recent = filter_time_range(single, "snapshot_ts", local_instant(TRAINING_SINCE), strict_start=True)
    return to_training_columns(filter_plausible(recent), ["truck_id", "snapshot_ts"])


TRAINING_SOURCE_COLUMNS = list(dict.fromkeys(TRAINING_COLUMNS + PLAUSIBILITY_COLUMNS))
SNAPSHOT_SOURCE_COLUMNS = list(dict.fromkeys(TRAINING_SOURCE_COLUMNS + ["slot_local", "loaded_at"]))


def cycle_training(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The cycle training table, materialised in the shared checkpoint folder.

    With ``columns``, only these and the keys are returned, and nothing is written.

    Cutting the lineage here keeps every consumer's plan small: the 60 derived
    columns otherwise make the optimizer's constraint inference explode as soon
    as a join is stacked on top.
    """
    rows = prepare_cycle_training(merged_cycles(spark, data_dir, TRAINING_SOURCE_COLUMNS))
    return cut_lineage(rows) if columns is None else rows.select("truck_id", "end_ts", *columns)


def snapshot_training(spark: SparkSession, data_dir: str, config: RunConfig = RunConfig(),
                      columns: list[str] | None = None) -> DataFrame:
    """The snapshot training table, like :func:`cycle_training`."""
    labelled = labelled_snapshots(spark, data_dir, config, SNAPSHOT_SOURCE_COLUMNS)
    rows = prepare_snapshot_training(labelled)
    return cut_lineage(rows) if columns is None else rows.select("truck_id", "snapshot_ts", *columns)


def build_training_table(cycle_rows: DataFrame, snapshot_rows: DataFrame,
                         columns: list[str] = TRAINING_COLUMNS) -> DataFrame:
    """Union of both training tables, keyed by (origin, truck_id, ts)."""
    a = cycle_rows.select(F.lit("cycle").alias("origin"), "truck_id", F.col("end_ts").alias("ts"),
                          *columns)
    b = snapshot_rows.select(F.lit("snapshot").alias("origin"), "truck_id",
                             F.col("snapshot_ts").alias("ts"), *columns)
    return a.unionByName(b)


def training_table(spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """The full training table of a data folder."""
    return build_training_table(cycle_training(spark, data_dir), snapshot_training(spark, data_dir, config))


def training_keys(spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """The keys of the full training table; no training row is written."""
    return build_training_table(cycle_training(spark, data_dir, []), snapshot_training(spark, data_dir, config, []), [])
