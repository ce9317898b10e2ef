"""Column names, declared schemas and the fixed presets of the fuel pipeline.

Everything that must stay equal across jobs lives here: the 60 training
columns in their fixed order, the four sensor feeds and the columns each one
owns, the acceptance limits for model promotion, and the mine's time zone.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The mine's local clock: slot files and local days follow it.
MINE_TZ = "America/Santiago"

# Measures carried by every cycle row and every snapshot row, in stored order.
REFUEL_COLUMNS = ["quantity", "prev_quantity", "is_normal", "prev_is_normal"]
TIME_COLUMNS = [
    "duration_h", "run_time", "loaded_time", "mean_trip_time", "off_time",
    "active_time", "on_time", "t_final", "loads_time_diff",
]
COUNT_COLUMNS = ["n_loads", "n_records", "n_loaded", "n_loaded_uphill"]
ROUTE_COLUMNS = ["gps_distance", "climb_diff", "elev_diff", "slope_distance", "angle", "od_distance"]
MOTION_COLUMNS = [
    "speed_mean", "speed_p25", "speed_p75", "pos_accel", "drive_force_sum",
    "drive_force_mean", "od_speed",
]
SLOPE_COLUMNS = [
    f"{kind}_{slope}_{load}"
    for kind in ("speed", "seconds", "dist", "force")
    for slope in ("up", "down", "flat")
    for load in ("loaded", "empty")
]
TYRE_COLUMNS = ["tyre_pressure_total", "tyre_pressure_mean", "tyre_temp", "loaded_time_mems", "on_time_mems"]
ENGINE_COLUMNS = ["fuel_rate_pred", "rpm_mean"]

FLAG_COLUMNS = ["is_normal", "prev_is_normal"]

MEASURE_COLUMNS = (
    ["quantity", "prev_quantity", "is_normal", "prev_is_normal", "duration_h", "run_time",
     "tonnage", "loaded_time", "mean_trip_time", "off_time", "active_time", "on_time",
     "t_final", "loads_time_diff"]
    + COUNT_COLUMNS + ROUTE_COLUMNS + MOTION_COLUMNS + SLOPE_COLUMNS
    + TYRE_COLUMNS + ENGINE_COLUMNS
)
DOUBLE_MEASURES = [c for c in MEASURE_COLUMNS if c not in FLAG_COLUMNS and c not in COUNT_COLUMNS]


def _measure_fields() -> list[StructField]:
    fields = []
    for c in MEASURE_COLUMNS:
        if c in FLAG_COLUMNS:
            fields.append(StructField(c, StringType()))
        elif c in COUNT_COLUMNS:
            fields.append(StructField(c, LongType()))
        else:
            fields.append(StructField(c, DoubleType()))
    return fields


CYCLE_HISTORY_SCHEMA = StructType(
    [StructField("truck_id", StringType()), StructField("end_ts", TimestampType()),
     StructField("start_ts", TimestampType())] + _measure_fields()
)
CYCLE_FEED_SCHEMA = StructType([StructField("file_day", DateType())] + CYCLE_HISTORY_SCHEMA.fields)
SNAPSHOT_SCHEMA = StructType(
    [StructField("truck_id", StringType()), StructField("snapshot_ts", TimestampType()),
     StructField("slot_local", TimestampNTZType()), StructField("last_refuel_ts", TimestampType())]
    + _measure_fields()
    + [StructField("prediction", DoubleType()), StructField("loaded_at", TimestampType())]
)
TRUCKS_SCHEMA = StructType([
    StructField("truck_id", StringType()), StructField("model", StringType()),
    StructField("payload_t", DoubleType()), StructField("feeds", ArrayType(StringType())),
    StructField("site", StringType()), StructField("commissioned", DateType()),
    StructField("notes", StringType()),
])
HOLDOUT_SCORES_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("model", StringType()),
    StructField("row_id", LongType()), StructField("origin", StringType()),
    StructField("truck_id", StringType()), StructField("actual", DoubleType()),
    StructField("predicted", DoubleType()),
])
EPOCH_LOG_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("model", StringType()),
    StructField("epoch", IntegerType()), StructField("loss", DoubleType()),
    StructField("val_loss", DoubleType()), StructField("logged_at", TimestampType()),
])
SEARCH_TRIALS_SCHEMA = StructType([
    StructField("trial_id", LongType()), StructField("execution", IntegerType()),
    StructField("hp", StructType([
        StructField("units_1", IntegerType()), StructField("units_2", IntegerType()),
        StructField("units_3", IntegerType()), StructField("activation", StringType()),
        StructField("dropout", DoubleType()),
    ])),
    StructField("mse", DoubleType()), StructField("val_mse", DoubleType()),
])
MODEL_REGISTRY_SCHEMA = StructType([
    StructField("model", StringType()), StructField("version", IntegerType()),
    StructField("mae", DoubleType()), StructField("path", StringType()),
    StructField("registered_at", TimestampType()),
])

TABLE_SCHEMAS = {
    "cycle_feed": CYCLE_FEED_SCHEMA,
    "cycle_history": CYCLE_HISTORY_SCHEMA,
    "snapshots": SNAPSHOT_SCHEMA,
    "snapshot_history": SNAPSHOT_SCHEMA,
    "trucks": TRUCKS_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "epoch_log": EPOCH_LOG_SCHEMA,
    "search_trials": SEARCH_TRIALS_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
}

# The training table: the target first, then the 59 features, in this fixed order.
TRAINING_COLUMNS = [
    "quantity", "prev_quantity", "tonnage", "t_final", "gps_distance", "n_loaded",
    "duration_h", "n_records", "n_loaded_uphill", "climb_diff", "elev_diff",
    "active_time", "off_time", "is_normal", "prev_is_normal", "loaded_time",
    "n_loads", "speed_mean", "speed_p25", "speed_p75", "mean_trip_time",
    "slope_distance", "on_time", "speed_up_loaded", "speed_up_empty",
    "speed_down_loaded", "speed_down_empty", "speed_flat_loaded", "speed_flat_empty",
    "seconds_up_loaded", "seconds_up_empty", "seconds_down_loaded", "seconds_down_empty",
    "seconds_flat_loaded", "seconds_flat_empty", "dist_up_loaded", "dist_up_empty",
    "dist_down_loaded", "dist_down_empty", "dist_flat_loaded", "dist_flat_empty",
    "angle", "pos_accel", "drive_force_sum", "drive_force_mean", "force_up_loaded",
    "force_up_empty", "force_down_loaded", "force_down_empty", "force_flat_loaded",
    "force_flat_empty", "loads_time_diff", "tyre_pressure_total", "tyre_pressure_mean",
    "tyre_temp", "loaded_time_mems", "od_speed", "od_distance", "on_time_mems", "run_time",
]
TARGET = "quantity"
FEATURES = TRAINING_COLUMNS[1:]

# Sensor feeds in their canonical order, and the columns each feed owns (target included).
FEED_ORDER = ["gps", "loads", "mems", "specto"]
FEATURE_GROUPS = {
    "gps": ["quantity", "prev_quantity", "t_final", "gps_distance", "duration_h", "n_records",
            "climb_diff", "elev_diff", "active_time", "off_time", "is_normal", "prev_is_normal",
            "speed_mean", "speed_p25", "speed_p75", "slope_distance"],
    "loads": ["quantity", "prev_quantity", "tonnage", "duration_h", "is_normal", "prev_is_normal",
              "loaded_time", "n_loads", "mean_trip_time"],
    "mems": ["quantity", "prev_quantity", "tyre_pressure_total", "tyre_pressure_mean",
             "tyre_temp", "loaded_time_mems", "on_time_mems"],
    "specto": ["quantity", "prev_quantity", "fuel_rate_pred", "rpm_mean"],
}


def feed_subsets() -> list[tuple[str, ...]]:
    """All 15 non-empty feed combinations, each in canonical feed order."""
    subsets = []
    for size in range(1, len(FEED_ORDER) + 1):
        subsets.extend(combinations(FEED_ORDER, size))
    return subsets


def model_name(feeds: tuple[str, ...] | list[str]) -> str:
    """Model name of a feed subset: 'global' for all four, else the feeds joined by '_'."""
    ordered = [f for f in FEED_ORDER if f in feeds]
    return "global" if len(ordered) == len(FEED_ORDER) else "_".join(ordered)


def subset_columns(feeds: tuple[str, ...] | list[str]) -> list[str]:
    """Ordered, duplicate-free union of the feature groups of the given feeds."""
    columns: list[str] = []
    for feed in FEED_ORDER:
        if feed in feeds:
            for c in FEATURE_GROUPS[feed]:
                if c not in columns:
                    columns.append(c)
    return columns


# Promotion limits on hold-out MAE in litres; every model not listed gets DEFAULT_MAE_LIMIT.
MAE_LIMITS = {
    "global": 250.0,
    "gps_loads_specto": 280.0,
    "gps_loads": 350.0,
    "loads_specto": 350.0,
    "gps": 350.0,
    "loads": 350.0,
    "mems": 350.0,
    "specto": 350.0,
}
DEFAULT_MAE_LIMIT = 300.0

# Fixed local times of a run: the earliest labelled cycle, the start of training data, and how many
# days a run stays behind its as-of time.
EARLIEST_CYCLE_LOCAL = "2019-11-04 00:00:00"
TRAINING_SINCE = "2019-11-01 00:00:00"
LAG_DAYS = 3
