"""The preparation pipeline restated in plain SQL (DuckDB dialect) over the raw tables.

These statements are the independent statement of what the Spark jobs of
``fuelflow.plans.prepare`` compute; the test-suite runs them in DuckDB and
compares results. Column lists come from ``fuelflow.schema``.
"""

from __future__ import annotations

from fuelflow.operators.merge import CYCLE_TIEBREAK, SNAPSHOT_TIEBREAK
from fuelflow.schema import CYCLE_HISTORY_SCHEMA, DOUBLE_MEASURES, MEASURE_COLUMNS, SNAPSHOT_SCHEMA, TRAINING_COLUMNS


def nan_null(c: str) -> str:
    """A double column with NaN read as NULL."""
    return f"(case when isnan({c}) then null else {c} end)"


def flag_code_sql(c: str) -> str:
    return f"(case when lower({c}) = 'true' then 1 when lower({c}) = 'false' then 0 end)"


def _row_order(schema, keys: list[str], first: list[str]) -> str:
    """Order by the columns ``first``, then by every other non-key column, NULLs first: the merge's tie-break."""
    rest = [f.name for f in schema.fields if f.name not in keys + first]
    return ", ".join(f"{c} asc nulls first" for c in first + rest)


# Instants of the fixed local times the default run uses (America/Santiago, UTC-3 on those days).
EARLIEST_CYCLE_UTC = "timestamptz '2019-11-04 03:00:00+00'"
LABEL_END_UTC = "timestamptz '2024-09-30 03:00:00+00'"
TRAINING_SINCE_UTC = "timestamptz '2019-11-01 03:00:00+00'"

MERGED_CYCLES_SQL = f"""
select * exclude (_src, _day) from (
    select 0 as _src, file_day as _day, * exclude (file_day) from cycle_feed
    union all by name
    select 1 as _src, null::date as _day, * from cycle_history
) qualify row_number() over (
    partition by truck_id, end_ts
    order by _src, _day desc, {nan_null('quantity')} desc nulls last, {nan_null('tonnage')} desc nulls last,
             {nan_null('run_time')} desc nulls last, {_row_order(CYCLE_HISTORY_SCHEMA, ["truck_id", "end_ts"], CYCLE_TIEBREAK)}) = 1
"""

MERGED_SNAPSHOTS_SQL = f"""
select * exclude (_src) from (
    select 0 as _src, * from snapshots
    union all by name
    select 1 as _src, * from snapshot_history
) qualify row_number() over (
    partition by truck_id, snapshot_ts
    order by _src, slot_local, loaded_at, {nan_null('run_time')} desc nulls last,
             {_row_order(SNAPSHOT_SCHEMA, ["truck_id", "snapshot_ts"], SNAPSHOT_TIEBREAK)}) = 1
"""

_q, _h, _t = nan_null("quantity"), nan_null("duration_h"), nan_null("tonnage")
_lt, _mt = nan_null("loaded_time"), nan_null("mean_trip_time")

OUTLIER_MISSING_SQL = f"({_q} is null or {_h} is null or {_t} is null or {_lt} is null or {_mt} is null)"
OUTLIER_RULES_SQL = {
    "rate": f"coalesce({_h} <> 0 and {_q} / {_h} <= 240, false)",
    "regime": f"coalesce(({_q} <= 1500 and {_h} < 11 and {_t} < 4000) or ({_q} > 1500 and {_h} >= 11), false)",
    "quantity": f"coalesce({_q} > 50 and {_q} < 4542, false)",
    "tonnage": f"coalesce({_t} > 300 and {_t} < 8000, false)",
    "duration": f"coalesce({_h} < 60, false)",
    "negative": f"coalesce({_lt} >= 0 and {_mt} >= 0, false)",
}
PASSES_OUTLIERS_SQL = "(" + " and ".join(OUTLIER_RULES_SQL.values()) + ")"

_ot, _at = nan_null("off_time"), nan_null("active_time")
PLAUSIBILITY_RULES_SQL = {
    "quantity": f"coalesce({_q} > 0 and {_q} < 4542, false)",
    "tonnage": f"coalesce({_t} > 0 and {_t} < 10000, false)",
    "duration": f"coalesce({_h} < 60, false)",
    "trip_time": f"coalesce({_mt} >= 0, false)",
    "off_time": f"coalesce({_ot} < {_h}, false)",
    "active_time": f"coalesce({_at} < {_h}, false)",
    "loaded_time": f"coalesce({_lt} >= 0 and {_lt} <= 48, false)",
    "rate": f"coalesce({_h} <> 0 and {_q} / {_h} <= 240, false)",
}
PASSES_PLAUSIBILITY_SQL = "(" + " and ".join(PLAUSIBILITY_RULES_SQL.values()) + ")"

LABELLING_CYCLES_SQL = f"""
select * from ({MERGED_CYCLES_SQL})
where {PASSES_OUTLIERS_SQL} and end_ts >= {EARLIEST_CYCLE_UTC} and end_ts <= {LABEL_END_UTC}
  and lower(prev_is_normal) = 'true'
"""

CYCLE_RETENTION_SQL = f"""
with c as ({LABELLING_CYCLES_SQL}),
s as ({MERGED_SNAPSHOTS_SQL}),
p as (select c.truck_id, c.end_ts, count(s.snapshot_ts) as matched,
             count(*) filter (where {nan_null('s.run_time')} <= {nan_null('c.run_time')}) as kept
      from c left join s on s.truck_id = c.truck_id and s.snapshot_ts >= c.start_ts and s.snapshot_ts <= c.end_ts
      group by c.truck_id, c.end_ts)
select truck_id, end_ts, matched::bigint as matched, kept::bigint as kept, (matched - kept)::bigint as dropped,
       case when matched > 0 then 100.0 * kept / matched end as ratio, (matched - kept) <= 2 as accepted
from p
"""

_snap_measures = [c for c in MEASURE_COLUMNS if c not in ("quantity", "is_normal", "prev_quantity", "prev_is_normal")]

LABELLED_SNAPSHOTS_SQL = f"""
with c as ({LABELLING_CYCLES_SQL}),
s as ({MERGED_SNAPSHOTS_SQL}),
p as (select s.truck_id, s.snapshot_ts, s.slot_local, s.last_refuel_ts,
             {", ".join(f"s.{m}" for m in _snap_measures)},
             s.prediction, s.loaded_at, s.quantity as prev_quantity, s.is_normal as prev_is_normal,
             c.start_ts, c.end_ts, {nan_null('c.run_time')} as cycle_run_time, {nan_null('c.quantity')} as cycle_quantity,
             coalesce({nan_null('s.run_time')} <= {nan_null('c.run_time')}, false) as is_kept
      from s join c on s.truck_id = c.truck_id and s.snapshot_ts >= c.start_ts and s.snapshot_ts <= c.end_ts),
w as (select *, count(*) over (partition by truck_id, end_ts) as n_matched,
             count(*) filter (where is_kept) over (partition by truck_id, end_ts) as n_kept
      from p)
select * exclude (cycle_run_time, cycle_quantity, is_kept, n_matched, n_kept),
       (case when cycle_run_time <> 0 then cycle_quantity / cycle_run_time end) * {nan_null('run_time')} as quantity,
       'True' as is_normal
from w
where is_kept and n_matched - n_kept <= 2 and snapshot_ts >= {EARLIEST_CYCLE_UTC} and snapshot_ts <= {LABEL_END_UTC}
"""


def _training_select(keys: str) -> str:
    cols = []
    for c in TRAINING_COLUMNS:
        if c in ("is_normal", "prev_is_normal"):
            cols.append(f"{flag_code_sql(c)}::double as {c}")
        elif c in DOUBLE_MEASURES:
            cols.append(f"{nan_null(c)} as {c}")
        else:
            cols.append(f"{c}::double as {c}")
    return f"select {keys}, " + ", ".join(cols)


_COMPLETE = " and ".join(f"{c} is not null" for c in TRAINING_COLUMNS)

CYCLE_TRAINING_SQL = f"""
select * from (
    {_training_select('truck_id, end_ts')}
    from ({MERGED_CYCLES_SQL}) where end_ts > {TRAINING_SINCE_UTC} and {PASSES_PLAUSIBILITY_SQL}
) where {_COMPLETE}
"""

SNAPSHOT_TRAINING_SQL = f"""
select * from (
    {_training_select('truck_id, snapshot_ts')}
    from (select * from ({LABELLED_SNAPSHOTS_SQL})
          qualify row_number() over (partition by truck_id, snapshot_ts order by end_ts) = 1)
    where snapshot_ts > {TRAINING_SINCE_UTC} and {PASSES_PLAUSIBILITY_SQL}
) where {_COMPLETE}
"""

TRAINING_TABLE_SQL = f"""
select 'cycle' as origin, truck_id, end_ts as ts, * exclude (truck_id, end_ts) from ({CYCLE_TRAINING_SQL})
union all
select 'snapshot' as origin, truck_id, snapshot_ts as ts, * exclude (truck_id, snapshot_ts) from ({SNAPSHOT_TRAINING_SQL})
"""
