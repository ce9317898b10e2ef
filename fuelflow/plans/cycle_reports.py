"""Jobs over the daily cycle files and the merged cycle history.

Each job takes a session and the folder holding the tables. The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelflow.functions.scalar import flag_code
from fuelflow.operators import cycles as ops
from fuelflow.operators.correlation import pairwise_correlations
from fuelflow.plans.pipeline_sql import (
    MERGED_CYCLES_SQL,
    OUTLIER_MISSING_SQL,
    OUTLIER_RULES_SQL,
    PASSES_OUTLIERS_SQL,
    PLAUSIBILITY_RULES_SQL,
    flag_code_sql,
    nan_null,
)
from fuelflow.plans.prepare import DEFAULT_AS_OF, OUTLIER_COLUMNS, merged_cycles
from fuelflow.schema import FLAG_COLUMNS, LAG_DAYS, MEASURE_COLUMNS
from fuelflow.session import cut_lineage, new_work_dir
from fuelflow.sources.tables import read_table, write_table

LOOKBACK_DAYS = 91


def _ratio_sql(num: str, den: str) -> str:
    n, d = nan_null(num), nan_null(den)
    return f"(case when {n} is not null and {d} is not null and {d} <> 0 then {n} / {d} end)"


def consumption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres per cycle hour and per engine hour of every loaded cycle row."""
    return ops.consumption_rate(read_table(spark, data_dir, "cycle_feed"))


CONSUMPTION_RATE_SQL = f"""
select file_day, truck_id, end_ts, quantity, duration_h, run_time,
       {_ratio_sql('quantity', 'duration_h')} as litres_per_hour,
       {_ratio_sql('quantity', 'run_time')} as litres_per_run_hour
from cycle_feed
"""


def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loosely written refuel flags of every loaded cycle row as 1, 0 or NULL."""
    return ops.encode_flags(read_table(spark, data_dir, "cycle_feed"))


ENCODE_FLAGS_SQL = """
select file_day, truck_id, end_ts,
       is_normal, (case when lower(is_normal) = 'true' then 1 when lower(is_normal) = 'false' then 0 end)::int
         as is_normal_code,
       prev_is_normal, (case when lower(prev_is_normal) = 'true' then 1 when lower(prev_is_normal) = 'false' then 0
         end)::int as prev_is_normal_code
from cycle_feed
"""


def cycle_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily file: how many cycle rows break each outlier rule."""
    return ops.cycle_quality_report(read_table(spark, data_dir, "cycle_feed"))


CYCLE_QUALITY_REPORT_SQL = f"""
select file_day, count(*)::bigint as n_rows,
       count(*) filter (where not {OUTLIER_MISSING_SQL} and {PASSES_OUTLIERS_SQL})::bigint as n_kept,
       count(*) filter (where {OUTLIER_MISSING_SQL})::bigint as n_missing,
       {", ".join(f"count(*) filter (where not {OUTLIER_MISSING_SQL} and not {cond})::bigint as n_{name}"
                  for name, cond in OUTLIER_RULES_SQL.items())}
from cycle_feed group by file_day
"""


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles carried by several daily files, with the change of litres and flag from first to last."""
    return ops.feed_revisions(read_table(spark, data_dir, "cycle_feed"))


FEED_REVISIONS_SQL = """
with f as (select truck_id, end_ts, file_day, any_value(quantity) as quantity, any_value(is_normal) as is_normal
           from cycle_feed group by all),
r as (select *, row_number() over (partition by truck_id, end_ts order by file_day) as a,
             row_number() over (partition by truck_id, end_ts order by file_day desc) as z,
             count(*) over (partition by truck_id, end_ts) as n_files from f),
fi as (select * from r where a = 1 and n_files >= 2),
la as (select * from r where z = 1 and n_files >= 2)
select fi.truck_id, fi.end_ts, fi.n_files::bigint as n_files, fi.file_day as first_file_day,
       la.file_day as last_file_day, fi.quantity as first_quantity, la.quantity as last_quantity,
       case when fi.quantity is not null and not isnan(fi.quantity) and la.quantity is not null
                 and not isnan(la.quantity) then la.quantity - fi.quantity end as quantity_change,
       fi.is_normal is distinct from la.is_normal as flag_changed
from fi join la using (truck_id, end_ts)
"""


def quarantine_bad_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split merged cycles into a clean table and a quarantine with the rules each bad row broke.

    Both tables are written to a fresh folder; the quarantine is returned.
    """
    clean_rows, bad = ops.split_quarantine(merged_cycles(spark, data_dir))
    root = new_work_dir(spark, "quarantine")
    write_table(clean_rows, f"{root}/clean_cycles")
    write_table(bad, f"{root}/quarantined_cycles")
    return spark.read.parquet(f"{root}/quarantined_cycles").select("truck_id", "end_ts", "reasons")


QUARANTINE_BAD_CYCLES_SQL = f"""
select truck_id, end_ts, reasons from (
    select truck_id, end_ts,
           list_filter([{", ".join(f"case when not {cond} then '{name}' end"
                                   for name, cond in PLAUSIBILITY_RULES_SQL.items())}], lambda x: x is not null) as reasons
    from ({MERGED_CYCLES_SQL})
) where len(reasons) > 0
"""


def cycle_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merged cycle's refuel values from two refuels back."""
    return ops.cycle_lag_features(merged_cycles(spark, data_dir, ["prev_quantity", "prev_is_normal"]))


CYCLE_LAG_FEATURES_SQL = f"""
select truck_id, end_ts,
       lag(prev_quantity) over (partition by truck_id order by end_ts) as prev2_quantity,
       lag(prev_is_normal) over (partition by truck_id order by end_ts) as prev2_is_normal
from ({MERGED_CYCLES_SQL})
"""


def cycle_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged cycles that do not start at the truck's previous refuel: gaps and overlaps in hours."""
    return ops.cycle_chain_gaps(merged_cycles(spark, data_dir, ["start_ts"]))


CYCLE_CHAIN_GAPS_SQL = f"""
with l as (select truck_id, end_ts, lag(end_ts) over (partition by truck_id order by end_ts) as prev_end_ts, start_ts
           from ({MERGED_CYCLES_SQL}))
select truck_id, end_ts, prev_end_ts, start_ts,
       (epoch_us(start_ts) - epoch_us(prev_end_ts)) / 3600000000.0 as gap_h
from l where prev_end_ts is not null and epoch_us(start_ts) <> epoch_us(prev_end_ts)
"""


def _run_hour_sql() -> str:
    rt, q = nan_null("run_time"), nan_null("quantity")
    return f"sum(case when {rt} is not null then {q} end) as q_rt, sum({rt}) as rt"


def truck_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles, litres and litres per engine hour per truck and local day."""
    return ops.truck_daily_consumption(merged_cycles(spark, data_dir, OUTLIER_COLUMNS + ["run_time"]))


TRUCK_DAILY_CONSUMPTION_SQL = f"""
with d as (select truck_id, timezone('America/Santiago', end_ts)::date as day, count(*)::bigint as n_cycles,
                  sum({nan_null('quantity')}) as litres, {_run_hour_sql()}
           from ({MERGED_CYCLES_SQL}) where {PASSES_OUTLIERS_SQL} group by all)
select truck_id, day, n_cycles, litres, rt as run_hours,
       case when rt is not null and rt <> 0 then q_rt / rt end as litres_per_run_hour
from d
"""


def fleet_model_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres per tonne and per engine hour per truck model and site."""
    return ops.fleet_model_consumption(merged_cycles(spark, data_dir, OUTLIER_COLUMNS + ["run_time"]),
                                       read_table(spark, data_dir, "trucks"))


FLEET_MODEL_CONSUMPTION_SQL = f"""
with k as (select * from ({MERGED_CYCLES_SQL}) where {PASSES_OUTLIERS_SQL}),
t as (select truck_id, count(*) as n, sum({nan_null('quantity')}) as q, sum({nan_null('tonnage')}) as tn,
             {_run_hour_sql()} from k group by truck_id),
f as (select tr.model, tr.site, count(*)::bigint as n_trucks, sum(t.n)::bigint as n_cycles, sum(t.q) as q,
             sum(t.tn) as tn, sum(t.q_rt) as q_rt, sum(t.rt) as rt
      from t join trucks tr using (truck_id) group by tr.model, tr.site)
select model, site, n_trucks, n_cycles, case when tn <> 0 then q / tn end as litres_per_tonne,
       case when rt is not null and rt <> 0 then q_rt / rt end as litres_per_run_hour
from f
"""


def missing_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the 91-day lookback, ending three days before the run, with no daily cycle file."""
    as_of = F.to_date(F.lit(DEFAULT_AS_OF[:10]))
    last = F.date_sub(as_of, LAG_DAYS)
    first = F.date_sub(last, LOOKBACK_DAYS - 1)
    return ops.missing_days(read_table(spark, data_dir, "cycle_feed"), first, last)


MISSING_DAILY_FILES_SQL = """
select d::date as file_day from generate_series(date '2024-07-02', date '2024-09-30', interval 1 day) g(d)
where d::date not in (select file_day from cycle_feed where file_day is not null)
"""


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measures of the merged cycles, over the cycles that have both."""
    cycles = cut_lineage(merged_cycles(spark, data_dir))      # merged once, read for the means and for the products
    measures = cycles.select(*(flag_code(c).alias(c) if c in FLAG_COLUMNS else F.col(c) for c in MEASURE_COLUMNS))
    return pairwise_correlations(measures, MEASURE_COLUMNS)


_measures = ", ".join(f"{flag_code_sql(c) if c in FLAG_COLUMNS else c}::double as {c}" for c in MEASURE_COLUMNS)

SENSOR_CORRELATIONS_SQL = f"""
with cycles as (select row_number() over () as cycle, {_measures} from ({MERGED_CYCLES_SQL})),
v as (select * from (unpivot cycles on {", ".join(MEASURE_COLUMNS)} into name measure value v) where not isnan(v)),
names as (select unnest([{", ".join(f"'{c}'" for c in MEASURE_COLUMNS)}]) as name),
r as (select a.measure as var1, b.measure as var2, count(*) as n,
             case when min(a.v) < max(a.v) and min(b.v) < max(b.v) then corr(a.v, b.v) end as r
      from v a join v b on a.cycle = b.cycle and a.measure < b.measure group by all)
select a.name as var1, b.name as var2, coalesce(r.n, 0) as n, r.r
from names a join names b on a.name < b.name left join r on r.var1 = a.name and r.var2 = b.name
"""
