"""What the fuel model relies on, and correlations with missing values, on made-up rows and the small tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from conftest import compare_with_sql, data_dir
from fuelflow.operators.correlation import pairwise_correlations
from fuelflow.plans import cycle_reports
from fuelflow.plans.explanations import explain_gbt_model


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sensor_correlations_equal_sql(spark, name):
    rows = compare_with_sql(spark, data_dir(name), cycle_reports.sensor_correlations, cycle_reports.SENSOR_CORRELATIONS_SQL)
    assert len(rows) == 1891


def test_pairs_use_the_rows_that_have_both_values(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(1e6, 1, (200, 5)) * [1, 2, 3, 0, 1]        # invented measures far from zero, one constant
    values[rng.random(values.shape) < 0.3] = np.nan
    values[:, 4] = np.nan
    frame = pd.DataFrame(values, columns=list("dbaec"))
    found = {(r.var1, r.var2): (r.n, r.r) for r in pairwise_correlations(spark.createDataFrame(frame), list("dbaec")).collect()}
    assert len(found) == 10
    for (x, y), (n, r) in found.items():
        both = frame[[x, y]].dropna()
        assert x < y and n == len(both)
        assert r is None if set("ec") & {x, y} else r == pytest.approx(both[x].corr(both[y]), abs=1e-9)
    pairs = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (None, 9.0), (3.0, 5.0), (7.0, float("nan"))], "x double, y double")
    (example,) = pairwise_correlations(pairs, ["x", "y"]).collect()
    assert (example.n, round(example.r, 6)) == (3, 0.981981)
    assert [(r.n, r.r) for r in pairwise_correlations(pairs.limit(0), ["x", "y"]).collect()] in ([], [(0, None)])


def test_explanation_laws(spark):
    rows = explain_gbt_model(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 59 and sorted(r["rank"] for r in rows) == list(range(1, 60))
    assert len({r.mae for r in rows}) == 1
    for r in rows:
        assert r.n_trees <= r.n_splits <= 63 * r.n_trees and r.n_trees <= 100
        assert r.n_splits or r.permuted_mae == r.mae
    assert {r.feature for r in rows if r["rank"] <= 5} & {"run_time", "on_time", "on_time_mems"}
