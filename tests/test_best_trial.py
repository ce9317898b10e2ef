"""The winning network of the search: stored, rebuilt and scored again."""

from __future__ import annotations

import math

from conftest import data_dir
from fuelflow.plans import models
from fuelflow.plans.best_trial import train_best_trial


def test_the_reloaded_network_predicts_the_same(spark):
    folder = data_dir("sf0.01")
    rows = train_best_trial(spark, folder, epochs=10).collect()
    expected = {(r.truck_id, r.ts): r.quantity for r in models.split_cycles(spark, folder).test.collect()}
    assert {(r.truck_id, r.end_ts): r.actual for r in rows} == expected and len(rows) == len(expected)
    assert all(math.isfinite(r.predicted) and r.predicted == r.predicted_reloaded for r in rows)
