"""Shared fixtures: one local Spark session, DuckDB views over the same tables, frame comparison."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["trucks", "cycle_feed", "cycle_history", "snapshots", "snapshot_history", "holdout_scores",
          "epoch_log", "search_trials", "model_registry", "holdout_features", "stored_scalers", "stored_layers"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fuelflow-test-ckpt-"))
    sc.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES + ["lineitem"]:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    res = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in res]


def _key(row):
    def part(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.4e}")
        return (2, str(x))
    return tuple(part(x) for x in row)


def assert_same_rows(left: list[tuple], right: list[tuple], tol: float = 1e-6):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= tol * max(1.0, abs(u), abs(v)), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"


def compare_with_sql(spark, folder: str, job, sql: str):
    df = job(spark, folder)
    cols = df.columns
    left = rows_of_spark(df)
    right = rows_of_duck(duck(folder), sql, cols)
    assert_same_rows(left, right)
    return left
