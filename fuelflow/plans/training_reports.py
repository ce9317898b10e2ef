"""Jobs over the prepared training tables: summaries, profiles, correlations, grids and splits.

Each job takes a session and the folder holding the tables. The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelflow.operators import correlation, features
from fuelflow.plans.pipeline_sql import CYCLE_TRAINING_SQL, SNAPSHOT_TRAINING_SQL, TRAINING_TABLE_SQL
from fuelflow.plans.prepare import cycle_training, snapshot_training, training_keys
from fuelflow.schema import FEATURES, TRAINING_COLUMNS
from fuelflow.session import cut_lineage

HOLDOUT_SEED = 20
TEST_SHARE = 0.2


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, width and largest target of the cycle and snapshot training tables."""
    return features.table_summary({"cycle": cycle_training(spark, data_dir, ["quantity"]),
                                   "snapshot": snapshot_training(spark, data_dir, columns=["quantity"])})


TABLE_SUMMARY_SQL = f"""
select 'cycle' as origin, count(*)::bigint as n_rows, 60 as n_columns, max(quantity) as max_quantity
from ({CYCLE_TRAINING_SQL})
union all
select 'snapshot', count(*)::bigint, 60, max(quantity) from ({SNAPSHOT_TRAINING_SQL})
"""


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the target over the cycle training rows."""
    return features.target_histogram(cut_lineage(cycle_training(spark, data_dir, ["quantity"])), 20)


TARGET_HISTOGRAM_SQL = f"""
with t as ({CYCLE_TRAINING_SQL}),
st as (select min(quantity) as mn, max(quantity) as mx, (max(quantity) - min(quantity)) / 20.0 as w from t),
b as (select st.*, unnest(range(0, case when mx = mn then 1 else 20 end)) as bin from st where mn is not null),
c as (select case when st.mx = st.mn then 0
                  else least(19, greatest(0, ceil((t.quantity - st.mn) / st.w)::bigint - 1)) end as bin,
             count(*) as cnt from t, st group by all)
select b.bin::int as bin, b.mn + b.bin * b.w as lo, b.mn + b.bin * b.w + b.w as hi,
       coalesce(c.cnt, 0)::bigint as count
from b left join c on b.bin = c.bin
"""


def feature_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and range of every feature within each of 20 target bins."""
    return features.feature_target_profile(cycle_training(spark, data_dir), FEATURES, 20)


FEATURE_TARGET_PROFILE_SQL = f"""
with t as ({CYCLE_TRAINING_SQL}),
st as (select min(quantity) as mn, max(quantity) as mx, (max(quantity) - min(quantity)) / 20.0 as w from t),
b as (select t.*, case when st.mx = st.mn then 0
                       else least(19, greatest(0, ceil((t.quantity - st.mn) / st.w)::bigint - 1)) end as bin
      from t, st),
u as (unpivot (select bin, {", ".join(FEATURES)} from b) on {", ".join(FEATURES)} into name feature value v)
select feature, bin::int as bin, count(*)::bigint as n, avg(v) as mean_value, min(v) as min_value,
       max(v) as max_value
from u group by feature, bin
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every ordered pair of the 60 training columns."""
    return correlation.correlation_matrix(spark, cycle_training(spark, data_dir), TRAINING_COLUMNS)


_long = "\n    union all\n    ".join(
    f"select rid, '{c}' as var, {i} as pos, {c} as v from t" for i, c in enumerate(TRAINING_COLUMNS))

CORRELATION_MATRIX_SQL = f"""
with t as (select row_number() over () as rid, * from ({CYCLE_TRAINING_SQL})),
l as (
    {_long}
),
m as (select a.var as var1, b.var as var2, a.pos as p1, b.pos as p2,
             corr(a.v, b.v) as r, stddev_pop(a.v) as sa, stddev_pop(b.v) as sb, count(*) as n
      from l a join l b on a.rid = b.rid group by all)
select var1, var2, case when n < 2 or sa = 0 or sb = 0 or isnan(r) then null else round(greatest(-1.0, least(1.0, r)), 12) end as r
from m
"""


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs of training columns ranked by correlation, strongest positive first."""
    return correlation.correlation_pairs(correlation_matrix(spark, data_dir), TRAINING_COLUMNS)


_positions = ", ".join(f"('{c}', {i})" for i, c in enumerate(TRAINING_COLUMNS))

CORRELATION_PAIRS_SQL = f"""
with m as ({CORRELATION_MATRIX_SQL}),
p as (select * from (values {_positions}) v(name, pos)),
x as (select m.var1, m.var2, m.r, p1.pos as p1, p2.pos as p2
      from m join p p1 on m.var1 = p1.name join p p2 on m.var2 = p2.name
      where p1.pos < p2.pos and m.r is not null)
select var1, var2, r, (row_number() over (order by r desc, p1, p2))::int as rank from x
"""


def high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of training columns with |r| above 0.5."""
    return correlation.high_correlations(correlation_pairs(spark, data_dir), 0.5)


HIGH_CORRELATIONS_SQL = f"""
select var1, var2, r from ({CORRELATION_PAIRS_SQL}) where abs(r) > 0.5
"""


def prune_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features kept or pruned by greedy signed correlation pruning in training column order."""
    return correlation.prune_correlated(spark, cycle_training(spark, data_dir), FEATURES, 0.5)


def feed_subset_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered model columns of every feed subset, and whether the training table has them."""
    return features.feed_subset_columns(spark, cycle_training(spark, data_dir, TRAINING_COLUMNS).columns)


def feature_grid_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 27 features of every cycle training row as a 9 x 3 grid."""
    return features.feature_grid_reshape(cycle_training(spark, data_dir), ["truck_id", "end_ts"], 9, 3)


FEATURE_GRID_RESHAPE_SQL = f"""
select truck_id, end_ts, quantity,
       [{", ".join("[" + ", ".join(FEATURES[3 * i + j] for j in range(3)) + "]" for i in range(9))}] as grid
from ({CYCLE_TRAINING_SQL})
"""


def split_key(df: DataFrame) -> list:
    """Key parts of a training-table row for the hold-out hash."""
    return [features.key_text(F.col("origin")), features.key_text(F.col("truck_id")),
            features.key_text(F.col("ts"), is_time=True)]


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for every training-table row, about one fifth test, by a hash of the row key."""
    table = training_keys(spark, data_dir)
    split = features.holdout_split(table, split_key(table), TEST_SHARE, HOLDOUT_SEED)
    return split.select("origin", "truck_id", "ts", "split")


HOLDOUT_SPLIT_SQL = f"""
select origin, truck_id, ts,
       case when {features.key_uniform_sql_text(['origin', 'truck_id', 'epoch_us(ts)::varchar'], HOLDOUT_SEED)}
                 < {TEST_SHARE} then 'test' else 'train' end as split
from ({TRAINING_TABLE_SQL})
"""


def validation_tail_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fifth of the training rows in time order, held out for validation."""
    table = cut_lineage(training_keys(spark, data_dir))     # ordering reads the keys more than once
    order = [F.col("ts").asc(), F.col("origin").asc(), F.col("truck_id").asc()]
    return features.validation_tail_split(table, order, 0.8).select("origin", "truck_id", "ts", "part")


VALIDATION_TAIL_SPLIT_SQL = f"""
with t as (select origin, truck_id, ts, row_number() over (order by ts, origin, truck_id) as rn,
                  count(*) over () as n from ({TRAINING_TABLE_SQL}))
select origin, truck_id, ts, case when rn <= floor(0.8 * n) then 'fit' else 'validation' end as part from t
"""
