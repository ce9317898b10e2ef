"""Pearson correlation between training columns, pair rankings and greedy pruning.

The d x d matrix is built by Spark ML's distributed Gramian aggregation over
mean-centred columns (one pass for the means, one for the matrix). Only the
d x d result reaches the driver; d is the number of columns, not of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StringType, StructField, StructType

from fuelflow.functions.scalar import clean

# Correlations are reported to 12 decimals, so that exact ties rank as ties despite rounding noise.
R_DIGITS = 12


def correlation_values(df: DataFrame, columns: list[str]) -> list[list[float | None]]:
    """Pearson r for every pair of ``columns`` over complete rows; None when a column is constant."""
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop("any")
    stats = rows.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    n = stats["_n"]
    d = len(columns)
    if n < 2:
        return [[None] * d for _ in range(d)]
    means = [stats[f"m{i}"] for i in range(d)]
    constant = [not stats[f"s{i}"] for i in range(d)]
    centred = rows.select(*[(F.col(c) - F.lit(means[i])).alias(c) for i, c in enumerate(columns)])
    vec = VectorAssembler(inputCols=columns, outputCol="_v").transform(centred).select("_v")
    matrix = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()
    out: list[list[float | None]] = []
    for i in range(d):
        row = []
        for j in range(d):
            r = float(matrix[i][j])
            if constant[i] or constant[j] or math.isnan(r):
                row.append(None)
            else:
                row.append(round(max(-1.0, min(1.0, r)), R_DIGITS))
        out.append(row)
    return out


PAIR_SCHEMA = StructType([StructField("var1", StringType()), StructField("var2", StringType()),
                          StructField("r", DoubleType())])


def correlation_matrix(spark: SparkSession, df: DataFrame, columns: list[str]) -> DataFrame:
    """Long table (var1, var2, r) over all ordered pairs, diagonal included."""
    values = correlation_values(df, columns)
    rows = [(a, b, values[i][j]) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return spark.createDataFrame(rows, PAIR_SCHEMA)


def correlation_pairs(matrix: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct pairs (var1 before var2 in ``columns``) with non-NULL r, ranked by r descending."""
    pos = {c: i for i, c in enumerate(columns)}
    order_map = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(pos[c]))])
    tagged = matrix.withColumn("_p1", order_map[F.col("var1")]).withColumn("_p2", order_map[F.col("var2")])
    pairs = tagged.where((F.col("_p1") < F.col("_p2")) & F.col("r").isNotNull())
    w = Window.orderBy(F.col("r").desc(), F.col("_p1"), F.col("_p2"))
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).select("var1", "var2", "r", "rank")


def high_correlations(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs with |r| above ``threshold``, negative ones included."""
    return pairs.where(F.abs(F.col("r")) > threshold).select("var1", "var2", "r")


def greedy_prune(columns: list[str], values: list[list[float | None]], threshold: float = 0.5,
                 absolute: bool = False) -> list[tuple[str, int, bool, str | None]]:
    """Walk ``columns`` in order, dropping one when an earlier kept column has r >= threshold.

    ``values`` is the correlation matrix in the same order. Signed by default:
    strong negative correlation does not prune; a None r never prunes.
    """
    kept: list[int] = []
    out = []
    for i, c in enumerate(columns):
        by = None
        for k in kept:
            r = values[i][k]
            if r is None:
                continue
            if (abs(r) if absolute else r) >= threshold:
                by = columns[k]
                break
        if by is None:
            kept.append(i)
        out.append((c, i + 1, by is None, by))
    return out


PRUNE_SCHEMA = StructType([StructField("feature", StringType()), StructField("position", IntegerType()),
                           StructField("kept", BooleanType()), StructField("pruned_by", StringType())])


def prune_correlated(spark: SparkSession, df: DataFrame, columns: list[str], threshold: float = 0.5,
                     absolute: bool = False) -> DataFrame:
    """Greedy correlation pruning of ``columns`` in the given order, as a table."""
    values = correlation_values(df, columns)
    return spark.createDataFrame(greedy_prune(columns, values, threshold, absolute), PRUNE_SCHEMA)


def _pair_sums(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts, sums and ranges of every pair of columns, over this partition's rows that have both values."""
    d = len(columns)
    n, x, xx, xy = (np.zeros((d, d)) for _ in range(4))       # x[i, j]: sum of i where j is present too
    low, high = np.full((d, d), np.inf), np.full((d, d), -np.inf)
    for batch in batches:
        values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns])
        there = ~np.isnan(values)
        known, filled = there.astype(float), np.where(there, values, 0.0)
        n += known.T @ known
        x += filled.T @ known
        xx += (filled**2).T @ known
        xy += filled.T @ filled
        for j in range(d):
            with_j = values[there[:, j]]
            low[:, j] = np.fmin(low[:, j], np.fmin.reduce(with_j, initial=np.inf))
            high[:, j] = np.fmax(high[:, j], np.fmax.reduce(with_j, initial=-np.inf))
    a, b = np.triu_indices(d, 1)
    names = pa.array(columns)
    figures = {"n": n[a, b].astype(np.int64), "x": x[a, b], "y": x[b, a], "xx": xx[a, b], "yy": xx[b, a], "xy": xy[a, b],
               "low_x": low[a, b], "high_x": high[a, b], "low_y": low[b, a], "high_y": high[b, a]}
    yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), *map(pa.array, figures.values())],
                                     names=["var1", "var2", *figures])


def pairwise_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every pair of ``columns`` over the rows that have both values, whatever the other columns lack.

    One row per pair, ``var1`` before ``var2`` alphabetically, with the number ``n`` of its rows. NULL and NaN are
    missing. ``r`` is NULL with fewer than two rows, or where a column has a single value in them. A task hands on one
    row per pair, so the data are read once and never shuffled.
    """
    columns = sorted(columns)
    means = df.agg(*(F.avg(clean(c)).alias(c) for c in columns)).first()      # centred values lose no digits in squares
    centred = df.select(*((clean(c) - F.lit(means[c] or 0.0)).alias(c) for c in columns))
    sums = ["x", "y", "xx", "yy", "xy"]
    parts = centred.mapInArrow(partial(_pair_sums, columns=columns), "var1 string, var2 string, n long, " + ", ".join(
        f"{c} double" for c in [*sums, "low_x", "high_x", "low_y", "high_y"]))
    pairs = parts.groupBy("var1", "var2").agg(*(F.sum(c).alias(c) for c in ["n", *sums]), *(
        f(f"{side}_{c}").alias(f"{side}_{c}") for side, f in (("low", F.min), ("high", F.max)) for c in "xy"))
    spread = F.sqrt(F.expr("(n * xx - x * x) * (n * yy - y * y)"))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.expr("n * xy - x * y"), spread)))
    return pairs.select("var1", "var2", "n", F.when(F.expr("n > 1 and low_x < high_x and low_y < high_y"), r).alias("r"))
