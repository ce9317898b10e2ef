"""Tables and models that outlive a run: versions, promotions, and monthly retrainings that build on each other."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest

from conftest import data_dir, duck
from fuelflow.plans import backtests, models
from fuelflow.plans.pipeline_sql import TRAINING_TABLE_SQL
from fuelflow.schema import FEATURES, TRAINING_COLUMNS
from fuelflow.session import new_work_dir


@pytest.fixture
def few_trees(monkeypatch):
    """Smaller models, where the decisions matter and not the accuracy."""
    monkeypatch.setattr(models.ml, "fit_gbt", partial(models.ml.fit_gbt, max_iter=8))


def made_up_rows(spark):
    """Three months of invented training rows; in the second the litres no longer follow the running time."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(540):
        ts = datetime(2024, 4, 1, 12) + timedelta(hours=4 * i)
        values = rng.uniform(0, 10, len(FEATURES))
        litres = 500 + 100 * values[-1] + (rng.normal(0, 200) if ts.month == 5 else 0)
        rows.append(("cycle", "truck", ts, float(litres), *map(float, values)))
    schema = "origin string, truck_id string, ts timestamp, " + ", ".join(f"{c} double" for c in TRAINING_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_backtest_counts_and_accuracy(spark):
    folder = data_dir("sf0.01")
    rows = backtests.backtest_retraining(spark, folder, new_work_dir(spark, "backtest-test")).collect()
    con = duck(folder)
    con.execute(f"create table t as {TRAINING_TABLE_SQL}")
    promoted = None
    for r, until in zip(rows, ["2024-07-01", "2024-08-01", "2024-09-01", "2024-10-01"], strict=True):
        start = f"(timestamp '{r.run_date}' at time zone 'America/Santiago')"
        test = f"origin = 'cycle' and ts >= {start} and ts < (timestamp '{until}' at time zone 'America/Santiago')"
        n_train, mean = con.sql(f"select count(*), avg(quantity) from t where ts <= {start} - interval 72 hours").fetchall()[0]
        n_test, plain = con.sql(f"select count(*), avg(abs(quantity - {mean or 0})) from t where {test}").fetchall()[0]
        assert (r.n_train, r.n_test) == (n_train, n_test)
        assert n_train < 1000 or r.mae <= 0.6 * plain
        assert (r.champion_run, r.stored_mae) == (promoted and (promoted.run_date, promoted.mae) or (None, None))
        promoted = r if r.decision == "promote" else promoted
    assert promoted


def test_a_second_retraining_scores_the_first_ones_champions(spark, few_trees):
    folder, store = data_dir("sf0.01"), new_work_dir(spark, "retrain-test")
    first = {r.model: r for r in models.retrain_and_promote(spark, folder, store).collect()}
    again = {r.model: r for r in models.retrain_and_promote(spark.newSession(), folder, store).collect()}
    promoted = {m for m, r in first.items() if r.decision == "promote"}
    assert promoted and set(again) == set(first)
    for m in promoted:
        assert again[m].stored_mae == first[m].mae and again[m].decision == "keep"
        assert again[m].champion_fresh_mae == pytest.approx(first[m].mae, abs=1e-3)
