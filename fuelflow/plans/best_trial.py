"""Training the network that won the hyper-parameter search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from fuelflow.learn import models as ml
from fuelflow.learn import trainer
from fuelflow.learn.networks import Network, load_network, save_network
from fuelflow.learn.specs import RegressorSpec
from fuelflow.operators.curves import top_trials
from fuelflow.operators.features import apply_scaler, validation_tail_split
from fuelflow.plans.models import SEARCH_LATER_DROPOUT, SEARCH_SEED, epoch_table, split_cycles
from fuelflow.schema import FEATURES, TARGET
from fuelflow.session import cut_lineage, new_work_dir
from fuelflow.sources.tables import read_table, write_table

CYCLE_KEY = ["truck_id", "ts"]
RESULT_SCHEMA = StructType([
    StructField("truck_id", StringType()), StructField("end_ts", TimestampType()),
    *(StructField(c, DoubleType()) for c in ("actual", "predicted", "predicted_reloaded"))])


def train_best_trial(spark: SparkSession, data_dir: str, epochs: int = 150) -> DataFrame:
    """The best trial's network, trained on real cycles: its hold-out predictions before and after a reload.

    Network, scaler and the losses of every epoch are stored. Without a ranked trial, or without rows to train on, the
    result is empty.
    """
    best = top_trials(read_table(spark, data_dir, "search_trials"), 1).first()
    split = split_cycles(spark, data_dir)
    mean, spread = split.train.agg(F.avg(TARGET), F.stddev_pop(TARGET)).first()
    if best is None or mean is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    root = new_work_dir(spark, "best-trial")
    scaler = ml.fit_scaler(split.train, FEATURES, "standard")
    scaled = apply_scaler(split.train, FEATURES, scaler, "standard")
    parts = cut_lineage(validation_tail_split(scaled, [F.col("ts").asc(), F.col("truck_id").asc()], 0.8))
    spec = RegressorSpec(len(FEATURES), [best.units_1, best.units_2, best.units_3], [best.dropout, *SEARCH_LATER_DROPOUT],
                         mean, spread or 1.0, batch_size=60, loss="mse", seed=SEARCH_SEED, activation=best.activation)
    rows = {part: trainer.shard(parts.where(F.col("part") == part), CYCLE_KEY, spec.batch_size)
            for part in ("fit", "validation")}
    schedule = trainer.Schedule(max_epochs=epochs, patience=25, min_delta=500.0, lr_patience=10**9, seed=SEARCH_SEED)
    state, history = trainer.fit(spark, spec, rows["fit"], rows["validation"], FEATURES, TARGET, schedule)
    write_table(epoch_table(spark, history), f"{root}/epoch_log")

    network = Network(spec, state, FEATURES, scaler, "standard")
    save_network(spark, network, f"{root}/network")
    before = network.score(split.test, [*CYCLE_KEY, TARGET])
    after = load_network(spark.newSession(), f"{root}/network").score(split.test, CYCLE_KEY, "predicted_reloaded")
    return before.join(after, CYCLE_KEY).select("truck_id", F.col("ts").alias("end_ts"), F.col(TARGET).alias("actual"),
                                                "predicted", "predicted_reloaded")
