"""Jobs that score rows with the production models of the registry.

A model's champion is its highest registered version. It is scored with its own stored scaler and network. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelflow.functions.scalar import flag_code
from fuelflow.learn.stored import StoredNetwork, load_champions, score_with_all, score_with_best
from fuelflow.schema import FEATURE_GROUPS
from fuelflow.sources.tables import read_table


def champions(spark: SparkSession, data_dir: str) -> list[StoredNetwork]:
    """The current networks of a data folder, the lowest registered error first."""
    return load_champions(*(read_table(spark, data_dir, t) for t in ("model_registry", "stored_scalers", "stored_layers")))


def score_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted litres of every hold-out row by every champion."""
    rows = read_table(spark, data_dir, "holdout_features").withColumn("actual", F.col("quantity"))
    scored = score_with_all(rows, champions(spark, data_dir), ["row_id", "origin", "actual"])
    return scored.select("model", "version", "row_id", "origin", "actual", "predicted")


def score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres used so far at every snapshot, by the best champion whose sensor feeds the snapshot has.

    A snapshot's own quantity and flag describe the refuel before it, and the cycle under way counts as normal.
    """
    rows = read_table(spark, data_dir, "snapshots").withColumns({
        "prev_quantity": F.col("quantity"), "prev_is_normal": flag_code("is_normal"), "is_normal": F.lit(1)})
    return score_with_best(rows, champions(spark, data_dir), ["truck_id", "snapshot_ts", "slot_local", "loaded_at"])


INPUTS = sorted({c for columns in FEATURE_GROUPS.values() for c in columns} - {"quantity"})


def _network_sql(rows: str) -> str:
    """Predictions of every champion for ``rows`` (an id ``r`` and the features) that have all of its features."""
    return f"""
with recursive champion as (
    select * from model_registry qualify row_number() over (partition by model order by version desc) = 1),
x as (unpivot (select r, {", ".join(f"{c}::double as {c}" for c in INPUTS)} from {rows})
      on {", ".join(INPUTS)} into name feature value v),
inputs as (
    select c.model, c.version, c.mae, c.path, x.r, count(*) as n,
           list((x.v - s.data_min) / case when s.data_max = s.data_min then 1 else s.data_max - s.data_min end
                order by s.position) as h
    from champion c join stored_scalers s on s.path = c.path join x on x.feature = s.feature
    where not isnan(x.v) group by all),
width as (select path, count(*) as n from stored_scalers group by path),
net as (select path, layer, list({{'w': weights, 'b': bias, 'a': activation}} order by unit) as units
        from stored_layers group by path, layer),
step as (
    select i.model, i.version, i.mae, i.path, i.r, 0 as layer, i.h
    from inputs i join width w on w.path = i.path and w.n = i.n
    union all
    select s.model, s.version, s.mae, s.path, s.r, net.layer,
           [case when u.a = 'relu' then greatest(0, u.b + list_inner_product(u.w, s.h))
                 else u.b + list_inner_product(u.w, s.h) end for u in net.units]
    from step s join net on net.path = s.path and net.layer = s.layer + 1)
select s.model, s.version, s.mae, s.r, s.h[1] as predicted
from step s join (select path, max(layer) as layer from net group by path) e on e.path = s.path and e.layer = s.layer
"""


SCORE_CHAMPION_SQL = f"""
with latest as (select * from model_registry qualify row_number() over (partition by model order by version desc) = 1),
p as ({_network_sql("(select row_id as r, * from holdout_features)")})
select l.model, l.version, f.row_id, f.origin, f.quantity as actual, p.predicted
from latest l cross join holdout_features f left join p on p.model = l.model and p.r = f.row_id
where l.path in (select path from stored_layers)
"""

_renamed = ("* replace (1 as is_normal, quantity as prev_quantity, case lower(is_normal) when 'true' then 1 "
            "when 'false' then 0 end as prev_is_normal)")

SCORE_SNAPSHOTS_SQL = f"""
with s as materialized (select row_number() over () as r, * from snapshots),
p as ({_network_sql(f"(select {_renamed} from s)")}),
best as (select * from p qualify row_number() over (partition by r order by mae, model) = 1)
select s.truck_id, s.snapshot_ts, s.slot_local, s.loaded_at, best.model, best.version, best.predicted
from s left join best on best.r = s.r
"""
