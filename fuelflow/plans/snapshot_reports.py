"""Jobs over snapshot files, the merged snapshot history and the labelled snapshots.

Each job takes a session and the folder holding the tables. The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelflow.operators import labelling
from fuelflow.operators import snapshots as ops
from fuelflow.plans.pipeline_sql import CYCLE_RETENTION_SQL, LABELLED_SNAPSHOTS_SQL, nan_null
from fuelflow.plans.prepare import DEFAULT_AS_OF, RunConfig, labelled_snapshots, labelling_cycle_rows, merged_snapshots
from fuelflow.schema import LAG_DAYS
from fuelflow.sources.tables import read_table

WINDOW_DAYS = 90


def snapshot_cycle_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored snapshot paired with every stored cycle of its truck that contains it."""
    return ops.snapshot_cycle_matches(read_table(spark, data_dir, "cycle_history"),
                                      read_table(spark, data_dir, "snapshot_history"))


SNAPSHOT_CYCLE_MATCHES_SQL = """
select c.truck_id, c.start_ts, c.end_ts, c.run_time as cycle_run_time, s.snapshot_ts, s.slot_local,
       s.run_time as snapshot_run_time
from snapshot_history s join cycle_history c
  on s.truck_id = c.truck_id and s.snapshot_ts >= c.start_ts and s.snapshot_ts <= c.end_ts
"""


def cycle_retention(spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Per labelling cycle: snapshots matched, kept, dropped, the kept share and whether it is accepted."""
    cycles = labelling_cycle_rows(spark, data_dir, config)
    return labelling.cycle_retention(cycles, merged_snapshots(spark, data_dir, ["run_time"]), config.bucket_hours)


def usable_cycle_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelling cycles whose snapshots were all consistent."""
    return labelling.usable_cycle_share(cycle_retention(spark, data_dir))


USABLE_CYCLE_SHARE_SQL = f"""
select count(*)::bigint as n_cycles, avg(case when dropped = 0 then 1.0 else 0.0 end) as usable_share
from ({CYCLE_RETENTION_SQL})
"""


def running_max_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot running times repaired to never decrease within a truck's current cycle."""
    return ops.running_max_runtime(read_table(spark, data_dir, "snapshots"))


RUNNING_MAX_RUNTIME_SQL = f"""
select truck_id, last_refuel_ts, snapshot_ts, slot_local, loaded_at, run_time,
       max({nan_null('run_time')}) over (partition by truck_id, last_refuel_ts order by snapshot_ts
                                        range between unbounded preceding and current row) as run_time_fixed
from snapshots
"""


def live_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly error of the live model's in-cycle predictions against the snapshot labels, per truck."""
    labelled = labelled_snapshots(spark, data_dir, snapshot_columns=["run_time", "prediction", "quantity", "is_normal"])
    return ops.live_prediction_error(labelled)


LIVE_PREDICTION_ERROR_SQL = f"""
with l as (select * from ({LABELLED_SNAPSHOTS_SQL})
           where prediction is not null and not isnan(prediction) and quantity is not null and not isnan(quantity)),
d as (select truck_id, timezone('America/Santiago', snapshot_ts)::date as day, prediction - quantity as diff from l)
select truck_id, date_trunc('week', day)::date as week_start, count(*)::bigint as n, avg(abs(diff)) as mae,
       avg(diff) as bias
from d group by all
"""


def localize_slot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC instant of every distinct local slot time, across clock changes."""
    return ops.localize_slot_times(read_table(spark, data_dir, "snapshots"))


def snapshot_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage day folder and file key of every distinct local slot time."""
    return ops.snapshot_file_keys(read_table(spark, data_dir, "snapshots"))


SNAPSHOT_FILE_KEYS_SQL = """
select slot_local,
       format('{}/{}/{}', year(slot_local), month(slot_local), day(slot_local)) as day_key,
       format('{}/{}/{}/{}_{}_{}_{}_{}', year(slot_local), month(slot_local), day(slot_local), day(slot_local),
              month(slot_local), year(slot_local), hour(slot_local), minute(slot_local)) as file_key
from (select distinct slot_local from snapshots)
"""


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each local day's 48 half-hour slots that a truck has a snapshot file for."""
    return ops.snapshot_coverage(read_table(spark, data_dir, "snapshots"))


SNAPSHOT_COVERAGE_SQL = """
select truck_id, slot_local::date as day, count(distinct slot_local)::bigint as slots_present,
       count(distinct slot_local) / 48.0 as coverage
from snapshots where minute(slot_local) % 30 = 0 and second(slot_local) = 0 and microsecond(slot_local) = 0
group by all
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day: snapshot rows loaded too late for a run that stays three days behind."""
    return ops.late_arrivals(read_table(spark, data_dir, "snapshots"), LAG_DAYS)


LATE_ARRIVALS_SQL = """
with l as (select timezone('America/Santiago', snapshot_ts)::date as day,
                  epoch_us(loaded_at) - epoch_us(snapshot_ts) as late from snapshots)
select day, count(*)::bigint as n_rows, count(*) filter (where late > 3 * 86400000000)::bigint as n_late,
       count(*) filter (where late > 3 * 86400000000) / count(*) as late_share, max(late) / 3600000000.0 as max_lateness_h
from l group by day
"""


def approx_distinct_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck: rows and an approximate count of distinct slot files."""
    return ops.approx_distinct_slots(read_table(spark, data_dir, "snapshots"))


def missing_snapshot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hour slots of the 90-day window, ending three days before the run, with no snapshot file."""
    last = F.to_timestamp_ntz(F.lit(DEFAULT_AS_OF[:10] + " 00:00:00")) - F.make_interval(days=F.lit(LAG_DAYS))
    first = last - F.make_interval(days=F.lit(WINDOW_DAYS))
    return ops.missing_slots(read_table(spark, data_dir, "snapshots"), first, last, 30)


MISSING_SNAPSHOT_SLOTS_SQL = """
select g.s as slot_local
from generate_series(timestamp '2024-07-02 00:00:00', timestamp '2024-09-30 00:00:00', interval 30 minute) g(s)
where g.s not in (select slot_local from snapshots where slot_local is not null)
"""
