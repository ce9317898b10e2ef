"""Replays of the monthly retraining: what each run would have decided with the data and the champion of its day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from fuelflow.functions.scalar import local_instant
from fuelflow.learn import models as ml
from fuelflow.learn.store import ModelStore
from fuelflow.plans.models import Split, train_gbt, with_validation
from fuelflow.plans.prepare import training_table
from fuelflow.schema import FEATURES, LAG_DAYS, MAE_LIMITS, TARGET
from fuelflow.session import lasting_dir

RUN_DATES = [date(2024, 6, 1), date(2024, 7, 1), date(2024, 8, 1), date(2024, 9, 1)]
MODEL = "global"

BACKTEST_SCHEMA = StructType([
    StructField("run_date", DateType()), StructField("n_train", LongType()), StructField("n_test", LongType()),
    StructField("mae", DoubleType()), StructField("champion_run", DateType()), StructField("stored_mae", DoubleType()),
    StructField("champion_mae", DoubleType()), StructField("decision", StringType())])


def _midnight(day: date):
    return local_instant(f"{day} 00:00:00")


def _mae(scored: DataFrame) -> float | None:
    return scored.agg(F.bround(F.avg(F.abs(F.col("predicted") - F.col(TARGET))), 3)).first()[0]


def retrain_monthly(spark: SparkSession, table: DataFrame, store_dir: str, run_date: date) -> tuple:
    """One run at local midnight of ``run_date``: train on what was known, test on the month that follows, and promote.

    The champion comes from the store in ``store_dir``, and a promoted model goes there, with its scaler. Returns a row
    of ``BACKTEST_SCHEMA``.
    """
    store = ModelStore(spark, store_dir)
    next_month = date(run_date.year + run_date.month // 12, run_date.month % 12 + 1, 1)
    known = F.col("ts") <= _midnight(run_date) - F.expr(f"interval {24 * LAG_DAYS} hours")
    train = with_validation(table.where(known))
    test = table.where((F.col("origin") == "cycle") & (F.col("ts") >= _midnight(run_date)) & (F.col("ts") < _midnight(next_month)))
    n_train, n_test = train.count(), test.count()

    mae = champion_mae = None
    path = store.new_path(MODEL)
    if n_train and n_test:
        train_gbt(spark, Split(train, test), FEATURES, f"{store.root}/{path}")
        mae = _mae(ml.score_stored_gbt(spark, f"{store.root}/{path}", test))
    champion = store.champion(MODEL)
    if champion and n_test:
        champion_mae = _mae(ml.score_stored_gbt(spark, f"{store.root}/{champion.path}", test))
    if mae is None or mae >= MAE_LIMITS[MODEL]:
        decision = "reject"
    else:
        decision = "keep" if champion and mae >= champion.mae else "promote"
    if decision == "promote":
        store.promote(MODEL, champion.version + 1 if champion else 1, mae, path, _midnight(run_date))
    stored = (champion.registered_on, champion.mae) if champion else (None, None)
    return run_date, n_train, n_test, mae, *stored, champion_mae, decision


def backtest_retraining(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Four monthly retrainings in order, each judged against the champion that the runs before it left in the store.

    A replay starts from an empty registry. Without ``store_dir`` the store lies in the shared folder of the cluster,
    one for each data folder, where later sessions find the last champion.
    """
    store_dir = store_dir or lasting_dir(spark, "backtest", data_dir)
    ModelStore(spark, store_dir).start_over()
    table = training_table(spark, data_dir)
    return spark.createDataFrame([retrain_monthly(spark, table, store_dir, day) for day in RUN_DATES], BACKTEST_SCHEMA)
