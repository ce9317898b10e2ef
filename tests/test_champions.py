"""Scoring with the stored production networks: hand-made networks with known answers, and the SQL statements."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql, data_dir
from fuelflow.plans import champions as ch

LAYERS = "path string, layer int, unit int, weights array<double>, bias double, activation string"
SCALERS = "path string, position int, feature string, data_min double, data_max double"
REGISTRY = "model string, version int, mae double, path string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(ch.score_champion, ch.SCORE_CHAMPION_SQL), (ch.score_snapshots, ch.SCORE_SNAPSHOTS_SQL)])
def test_jobs_match_sql(spark, folder, job, sql):
    assert compare_with_sql(spark, data_dir(folder), job, sql)
