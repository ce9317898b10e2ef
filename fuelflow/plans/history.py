"""Keeping the merged cycle history up to date, one daily file at a time.

The history is stored by local month in a :class:`VersionedTable`. A run reads and rewrites only the months that its
file touches. The manifest also holds each month's rows and litres, so totals need no scan.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from fuelflow.functions.scalar import clean, local_date
from fuelflow.operators.merge import desc_nulls_last, keep_first
from fuelflow.schema import CYCLE_HISTORY_SCHEMA
from fuelflow.session import lasting_dir
from fuelflow.sources.tables import read_table
from fuelflow.sources.versions import VersionedTable

CYCLE_KEY = ["truck_id", "end_ts"]


def _month() -> Column:
    return F.coalesce(F.date_format(local_date("end_ts"), "yyyy-MM"), F.lit("unknown"))


def _one_per_cycle(rows: DataFrame) -> DataFrame:
    """Of rows with the same key the one with the largest quantity, NULL and NaN counting lowest."""
    return keep_first(rows.select(CYCLE_HISTORY_SCHEMA.names), CYCLE_KEY, [desc_nulls_last("quantity")])


def _keys_by_month(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy(_month().alias("month")).agg(F.count_distinct(*map(F.struct, CYCLE_KEY))).collect())


def _write_months(store: VersionedTable, rows: DataFrame, months: list[str]) -> dict[str, dict[str, Any]]:
    """Write ``rows``, all of ``months``, into a new folder; returns their entries for the manifest."""
    folder, counted = store.new_folder(), Observation()
    rows = rows.withColumn("month", _month())
    figures = [F.struct(F.count_if(F.col("month") == m), F.sum(F.when(F.col("month") == m, clean("quantity")))).alias(m)
               for m in months]
    rows.observe(counted, *figures).write.partitionBy("month").parquet(f"{store.root}/{folder}")
    return {m: {"path": f"{folder}/month={m}", "rows": counted.get[m][0], "litres": counted.get[m][1]} for m in months}


def start_history(store: VersionedTable, history: DataFrame) -> None:
    """Make ``history`` the stored history, one row per truck and refuel."""
    rows = _one_per_cycle(history)
    months = _keys_by_month(history)
    store.publish(_write_months(store, rows, sorted(months)) if months else {}, replace=True)


def apply_load(store: VersionedTable, load: DataFrame) -> dict[str, Any]:
    """Upsert the rows of one load: a stored row with the same key is replaced whole.

    Returns ``n_keys`` of the load, how many of them were ``n_inserted`` and ``n_replaced``, and ``n_history`` and
    ``litres`` of the whole history after it (None when no row has a quantity). Applying a load again changes nothing.
    """
    keys = _keys_by_month(load)
    before = store.manifest()
    if keys:
        new = _one_per_cycle(load)
        stored = store.read(sorted(keys)).join(new.select(CYCLE_KEY), CYCLE_KEY, "left_anti")
        store.publish(_write_months(store, stored.unionByName(new), sorted(keys)))
    after = store.manifest()
    total, earlier = (sum(month["rows"] for month in months.values()) for months in (after, before))
    litres = [month["litres"] for month in after.values() if month["litres"] is not None]
    n_keys = sum(keys.values())
    return {"n_keys": n_keys, "n_inserted": total - earlier, "n_replaced": n_keys - total + earlier, "n_history": total,
            "litres": sum(litres) if litres else None}


UPDATE_SCHEMA = StructType([StructField("file_day", DateType()), *(
    StructField(c, LongType()) for c in ("n_keys", "n_inserted", "n_replaced", "n_history")), StructField("litres", DoubleType())])


def daily_history_update(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replay the daily cycle files in order over the stored history; what each of these runs changed.

    Without ``store_dir`` the history lies in the shared folder of the cluster, one for each data folder, where later
    sessions find it.
    """
    store = VersionedTable(spark, store_dir or lasting_dir(spark, "cycle-history", data_dir), CYCLE_HISTORY_SCHEMA)
    start_history(store, read_table(spark, data_dir, "cycle_history"))
    feed = read_table(spark, data_dir, "cycle_feed")
    days = [r.file_day for r in feed.select("file_day").distinct().where("file_day is not null").orderBy("file_day").collect()]
    runs = [{"file_day": day, **apply_load(store, feed.where(F.col("file_day") == day))} for day in days]
    return spark.createDataFrame([tuple(run[c] for c in UPDATE_SCHEMA.names) for run in runs], UPDATE_SCHEMA)


DAILY_HISTORY_UPDATE_SQL = """
with loads as (
    select date '0001-01-01' as since, truck_id, end_ts, quantity from cycle_history
    union all select file_day, truck_id, end_ts, quantity from cycle_feed),
versions as (
    select since, truck_id, end_ts, max(case when not isnan(quantity) then quantity end) as litres
    from loads group by all),
spans as (
    select *, lead(since) over w as until, row_number() over w = 1 as is_first
    from versions window w as (partition by truck_id, end_ts order by since))
select d.file_day, count(*) filter (since = d.file_day) as n_keys,
       count(*) filter (since = d.file_day and is_first) as n_inserted,
       count(*) filter (since = d.file_day and not is_first) as n_replaced,
       count(*) as n_history, sum(litres) as litres
from (select distinct file_day from cycle_feed) d
join spans s on s.since <= d.file_day and (s.until is null or s.until > d.file_day)
group by d.file_day
"""
