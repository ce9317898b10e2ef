"""Support vector regression and the comparison of regressors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fuelflow.plans import models, regressors


def test_every_regressor_beats_the_mean(spark):
    folder = data_dir("sf0.01")
    rows = {r.regressor: r for r in regressors.compare_regressors(spark, folder).collect()}
    split = models.split_training(spark, folder)
    mean = split.train.agg(F.avg("quantity")).first()[0]
    n, plain = split.test.agg(F.count("*"), F.avg(F.abs(F.col("quantity") - mean))).first()
    assert {name: r.n_inputs for name, r in rows.items()} == {
        "linear": 59, "tree": 59, "svr": 59, "boosted": 59, "network": 59, "pca_network": regressors.COMPONENTS}
    assert [r.rank for r in sorted(rows.values(), key=lambda r: (r.mae, r.regressor))] == [1, 2, 3, 4, 5, 6]
    for r in rows.values():
        assert r.n_test == n and r.mae <= r.rmse and r.mae <= 0.8 * plain, r
