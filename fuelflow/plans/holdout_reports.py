"""Reports over hold-out predictions, training curves, search trials and the registry.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the raw tables; the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelflow.functions.scalar import wall_to_instant
from fuelflow.operators import curves, metrics, registry
from fuelflow.session import new_work_dir
from fuelflow.sources.tables import read_table, write_table

# Time stamped on registry rows written by the default run (UTC).
DEFAULT_REGISTERED_AT = "2024-10-03 00:00:00"

SCORED_ROWS_SQL = """
    select *, abs(predicted - actual) as err from holdout_scores
    where predicted is not null and not isnan(predicted)
"""


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and interpolated 95th percentile of absolute error per run and origin."""
    return metrics.error_metrics(read_table(spark, data_dir, "holdout_scores"))


ERROR_METRICS_SQL = f"""
with s as ({SCORED_ROWS_SQL}),
e as (select run_id, model, origin, err from s union all select run_id, model, 'all', err from s)
select run_id, model, origin, count(*)::bigint as n, avg(err) as mae, stddev_pop(err) as std_pop,
       stddev_samp(err) as std_samp, quantile_cont(err, 0.95) as q95, round_even(avg(err), 3) as mae_ref
from e group by run_id, model, origin
"""


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen-bin histogram of absolute errors on real-cycle rows, per run."""
    return metrics.error_histogram(read_table(spark, data_dir, "holdout_scores"))


ERROR_HISTOGRAM_SQL = f"""
with s as (select * from ({SCORED_ROWS_SQL}) where origin = 'cycle'),
st as (select run_id, min(err) as mn, max(err) as mx, count(*) as n, (max(err) - min(err)) / 15.0 as w
       from s group by run_id),
b as (select st.*, unnest(range(0, case when mx = mn then 1 else 15 end)) as bin from st),
c as (select s.run_id,
             case when st.mx = st.mn then 0
                  else least(14, greatest(0, ceil((s.err - st.mn) / st.w)::bigint - 1)) end as bin,
             count(*) as cnt
      from s join st using (run_id) group by all)
select b.run_id, b.bin::int as bin, b.mn + b.bin * b.w as lo, b.mn + b.bin * b.w + b.w as hi,
       coalesce(c.cnt, 0)::bigint as count, 100.0 * coalesce(c.cnt, 0) / b.n as pct
from b left join c on b.run_id = c.run_id and b.bin = c.bin
"""


def error_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of under-predicted hold-out rows per run, exact and as legacy reports rounded it."""
    return metrics.error_direction(read_table(spark, data_dir, "holdout_scores"))


ERROR_DIRECTION_SQL = f"""
with s as ({SCORED_ROWS_SQL}),
a as (select run_id, count(*)::bigint as n, count(*) filter (where predicted < actual)::bigint as n_under
      from s group by run_id)
select run_id, n, n_under, 100.0 * n_under / n as under_pct,
       (floor(100.0 * n_under / n) + 1)::int as ref_under, (100 - (floor(100.0 * n_under / n) + 1))::int as ref_over
from a
"""


def holdout_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error per run."""
    return metrics.holdout_mse(read_table(spark, data_dir, "holdout_scores"))


HOLDOUT_MSE_SQL = f"""
select run_id, count(*)::bigint as n, avg((predicted - actual) * (predicted - actual)) as mse
from ({SCORED_ROWS_SQL}) group by run_id
"""


def asymmetric_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """The under-prediction-penalising training loss per 4096-row batch of each run."""
    return metrics.asymmetric_batch_loss(read_table(spark, data_dir, "holdout_scores"))


ASYMMETRIC_BATCH_LOSS_SQL = f"""
with s as (select *, row_number() over (partition by run_id order by row_id) as rn from ({SCORED_ROWS_SQL})),
b as (select run_id, ((rn - 1) // 4096)::int as batch, count(*)::bigint as n,
             avg((predicted - actual) * (predicted - actual)) as mse,
             count(*) filter (where predicted < actual)::bigint as n_under
      from s group by all)
select run_id, batch, n, mse, n_under, mse * (0.1 + n_under / 4096.0) as loss from b
"""


def prediction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted-against-actual count grid of 100-litre cells per run and origin."""
    return metrics.prediction_profile(read_table(spark, data_dir, "holdout_scores"))


PREDICTION_PROFILE_SQL = f"""
select run_id, origin, floor(actual / 100) * 100.0 as actual_bin, floor(predicted / 100) * 100.0 as predicted_bin,
       count(*)::bigint as count
from ({SCORED_ROWS_SQL}) group by all
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 95th percentile of absolute error per run, from sketches."""
    return metrics.approx_error_quantiles(read_table(spark, data_dir, "holdout_scores"))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: reject, keep the champion, or promote the best new run."""
    return registry.promotion_gate(read_table(spark, data_dir, "holdout_scores"),
                                   read_table(spark, data_dir, "model_registry"))


PROMOTION_GATE_SQL = f"""
with runs as (select distinct model, run_id from holdout_scores),
m as (select model, run_id, round_even(avg(err), 3) as mae from ({SCORED_ROWS_SQL}) where origin = 'cycle'
      group by all),
r as (select runs.model, runs.run_id, m.mae from runs left join m using (model, run_id)),
c as (select * from r qualify row_number() over (partition by model order by mae is null, mae, run_id) = 1),
champ as (select model, mae as stored_mae from model_registry
          qualify row_number() over (partition by model order by version desc) = 1),
g as (select c.model, c.run_id, c.mae,
             case when c.model = 'global' then 250.0 when c.model = 'gps_loads_specto' then 280.0
                  when c.model in ('gps_loads', 'loads_specto', 'gps', 'loads', 'mems', 'specto') then 350.0
                  else 300.0 end as limit_mae,
             champ.stored_mae
      from c left join champ using (model))
select model, run_id, mae, limit_mae, stored_mae,
       case when mae is null or mae >= limit_mae then 'reject'
            when stored_mae is not null and mae >= stored_mae then 'keep' else 'promote' end as decision
from g
"""


def update_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with one new version per promoted model, written as a new table version."""
    at = wall_to_instant(F.to_timestamp_ntz(F.lit(DEFAULT_REGISTERED_AT)), "UTC")
    new_registry = registry.update_registry(read_table(spark, data_dir, "holdout_scores"),
                                            read_table(spark, data_dir, "model_registry"), at)
    path = write_table(new_registry, new_work_dir(spark, "model_registry"))
    return spark.read.schema(new_registry.schema).parquet(path)


UPDATE_REGISTRY_SQL = f"""
with gate as ({PROMOTION_GATE_SQL}),
latest as (select model, max(version) as v from model_registry group by model),
new_rows as (select gate.model, (coalesce(latest.v, 0) + 1)::int as version, gate.mae,
                    'models/' || gate.model || '/v' || (coalesce(latest.v, 0) + 1)::varchar || '/' as path,
                    timestamptz '2024-10-03 00:00:00+00' as registered_at
             from gate left join latest using (model) where gate.decision = 'promote')
select model, version, mae, path, registered_at from model_registry
union all select * from new_rows
"""


def training_history_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and best losses over the last whole, 3/4, 1/2, 1/3 and 1/4 of every training curve."""
    return curves.training_history_tails(read_table(spark, data_dir, "epoch_log"))


TRAINING_HISTORY_TAILS_SQL = """
with st as (select run_id, max(epoch) as n, any_value(model) as model from epoch_log group by run_id),
t as (select * from (values ('all', 1, 1), ('3/4', 3, 4), ('1/2', 1, 2), ('1/3', 1, 3), ('1/4', 1, 4))
      as v(tail, num, den)),
tr as (select e.run_id, t.tail, st.model, (st.n * t.num) // t.den as k, e.epoch, e.loss,
                case when isnan(e.val_loss) then null else e.val_loss end as v
         from epoch_log e join st using (run_id), t
         where e.epoch > st.n - (st.n * t.num) // t.den)
select run_id, tail, any_value(model) as model, any_value(k)::int as n_epochs, min(epoch)::int as first_epoch,
       avg(loss) as mean_loss, avg(v) as mean_val_loss, min(v) as min_val_loss
from tr group by run_id, tail
"""


def plateau_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each logged run should have stopped, and how its learning rate would have decayed."""
    return curves.plateau_schedule_replay(read_table(spark, data_dir, "epoch_log"))


def top_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten search trials with the lowest mean validation error."""
    return curves.top_trials(read_table(spark, data_dir, "search_trials"))


TOP_TRIALS_SQL = """
with ok as (select * from search_trials where val_mse is not null and not isnan(val_mse)),
p as (select trial_id, avg(val_mse) as mean_val_mse,
             avg(case when isnan(mse) then null else mse end) as mean_mse,
             count(*)::bigint as n_runs, any_value(hp) as hp
      from ok group by trial_id)
select (row_number() over (order by mean_val_mse, trial_id))::int as rank, trial_id,
       hp.units_1 as units_1, hp.units_2 as units_2, hp.units_3 as units_3, hp.activation as activation,
       hp.dropout as dropout, mean_val_mse, mean_mse, n_runs
from p order by mean_val_mse, trial_id limit 10
"""
