"""Feature preparation: summaries, target profiles, feed subsets, grids, scaling and splits.

Scalers are fitted with one aggregation pass and kept as a one-row table of
parameters; applying them is plain column arithmetic. Splits are functions of
each row's key, so they do not depend on partitioning, order or reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from fuelflow.functions.scalar import feature_grid
from fuelflow.operators.histogram import equal_width_histogram
from fuelflow.operators.windows import chunked_row_number
from fuelflow.schema import FEATURES, TARGET, TRAINING_COLUMNS, feed_subsets, model_name, subset_columns


def with_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global statistic) to every row, as scalar subqueries."""
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def table_summary(tables: dict[str, DataFrame], target: str = TARGET) -> DataFrame:
    """One row per named table: rows, training width and largest target."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"), F.max(target).alias("max_quantity"))
             .select(F.lit(origin).alias("origin"), "n_rows",
                     F.lit(len(TRAINING_COLUMNS)).cast("int").alias("n_columns"), "max_quantity")
             for origin, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def target_histogram(training: DataFrame, bins: int = 20, target: str = TARGET) -> DataFrame:
    """Equal-width histogram of the target with every bin present."""
    return equal_width_histogram(training, target, bins).select("bin", "lo", "hi", "count")


def feature_target_profile(training: DataFrame, features: list[str] = FEATURES, bins: int = 20,
                           target: str = TARGET) -> DataFrame:
    """Per feature and non-empty target bin: rows and the feature's mean, min and max.

    Each row is unpivoted into (feature, value) pairs inside the scan stage and
    combined map-side per (feature, bin), so no wide plan or wide row is built.
    """
    stats = training.agg(F.min(target).alias("_min"), F.max(target).alias("_max"))
    width = (F.col("_max") - F.col("_min")) / F.lit(float(bins))
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                for f in features]))
    long = training.select(F.col(target).alias("_y"), pairs.alias("_p")).select("_y", "_p.feature", "_p.value")
    bin_col = F.when(F.col("_max") == F.col("_min"), F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), F.greatest(F.lit(0), (F.ceil((F.col("_y") - F.col("_min")) / width) - 1)
                                            .cast("int")))).cast("int")
    binned = with_single_row(long, stats).withColumn("bin", bin_col)
    return binned.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def feed_subset_columns(spark: SparkSession, available: list[str]) -> DataFrame:
    """For each of the 15 feed subsets: its ordered model columns and whether each is available."""
    rows = []
    have = set(available)
    for feeds in feed_subsets():
        for pos, c in enumerate(subset_columns(feeds), start=1):
            rows.append((model_name(feeds), pos, c, c in have))
    schema = StructType([StructField("model", StringType()), StructField("position", IntegerType()),
                         StructField("column", StringType()), StructField("available", BooleanType())])
    return spark.createDataFrame(rows, schema)


def feature_grid_reshape(training: DataFrame, key_cols: list[str], rows: int = 9, cols: int = 3,
                         features: list[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """Each row's first ``rows * cols`` features as a row-major grid, with its key and target."""
    return training.select(*key_cols, F.col(target).cast("double").alias(target),
                           feature_grid(features, rows, cols).alias("grid"))


# ---- scaling -------------------------------------------------------------------------------------

def fit_minmax(df: DataFrame, columns: list[str]) -> DataFrame:
    """One-row table of per-column minimum and maximum."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min__{c}"), F.max(F.col(c).cast("double")).alias(f"max__{c}")]
    return df.agg(*aggs)


def fit_standard(df: DataFrame, columns: list[str]) -> DataFrame:
    """One-row table of per-column mean and population standard deviation."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"mean__{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"std__{c}")]
    return df.agg(*aggs)


def scaler_params(params: DataFrame) -> dict[str, float]:
    """The fitted parameters as a small dict (one value per column and statistic)."""
    row = params.first()
    return {k: (None if v is None else float(v)) for k, v in row.asDict().items()}


def minmax_expr(c: str, params: dict[str, float]) -> Column:
    """(x - min) / (max - min) to [0, 1]; a constant column maps to 0."""
    lo, hi = params[f"min__{c}"], params[f"max__{c}"]
    span = (hi - lo) if lo is not None and hi is not None else 0.0
    scale = 1.0 / span if span else 0.0
    return (F.col(c).cast("double") - F.lit(lo if lo is not None else 0.0)) * F.lit(scale)


def minmax_inverse_expr(c: str, params: dict[str, float]) -> Column:
    lo, hi = params[f"min__{c}"], params[f"max__{c}"]
    return F.col(c) * F.lit((hi - lo) if lo is not None else 0.0) + F.lit(lo if lo is not None else 0.0)


def standard_expr(c: str, params: dict[str, float]) -> Column:
    """(x - mean) / std with population std; a constant column is divided by 1."""
    mu, sd = params[f"mean__{c}"], params[f"std__{c}"]
    return (F.col(c).cast("double") - F.lit(mu or 0.0)) / F.lit(sd if sd else 1.0)


def rescale(df: DataFrame, columns: list[str], fitted: dict[str, float], production: dict[str, float]) -> DataFrame:
    """Undo one min-max scaler and apply another: the production model's scaler on new rows."""
    raw = df.withColumns({c: minmax_inverse_expr(c, fitted) for c in columns})
    return raw.withColumns({c: minmax_expr(c, production) for c in columns})


def sort_rows(df: DataFrame, by: list[str], ascending: list[bool] | None = None) -> DataFrame:
    """Global sort on one or more keys with NULLs last (a range-partitioned sort, not a single task)."""
    asc = ascending or [True] * len(by)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, asc)])


def apply_scaler(df: DataFrame, columns: list[str], params: dict[str, float], kind: str = "minmax") -> DataFrame:
    expr = minmax_expr if kind == "minmax" else standard_expr
    return df.withColumns({c: expr(c, params) for c in columns})


# ---- splits --------------------------------------------------------------------------------------

def key_text(c: Column, is_time: bool = False) -> Column:
    """A key part as text; instants as epoch microseconds so that the session zone does not matter."""
    v = F.unix_micros(c) if is_time else c
    return F.coalesce(v.cast("string"), F.lit(""))


def key_uniform(key_parts: list[Column], seed: int) -> Column:
    """A uniform number in [0, 1) from the md5 of the seed and the row key (parts from ``key_text``)."""
    text = F.concat_ws("|", F.lit(str(seed)), *key_parts)
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return head / F.lit(float(16 ** 8))


def key_uniform_sql_text(key_sql: list[str], seed: int) -> str:
    """The same number in DuckDB SQL, for key expressions already rendered as text."""
    parts = " || '|' || ".join([f"'{seed}'"] + [f"coalesce({k}, '')" for k in key_sql])
    return f"(('0x' || substr(md5({parts}), 1, 8))::bigint / {float(16 ** 8)})"


def holdout_split(df: DataFrame, key_parts: list[Column], test_share: float = 0.2, seed: int = 20) -> DataFrame:
    """Tag each row 'test' (with probability ``test_share``) or 'train' by a hash of its key."""
    return df.withColumn("split", F.when(key_uniform(key_parts, seed) < test_share, F.lit("test"))
                         .otherwise(F.lit("train")))


def validation_tail_split(df: DataFrame, order: list[Column], fit_share: float = 0.8) -> DataFrame:
    """Tag the first floor(fit_share * n) rows in ``order`` as 'fit' and the rest 'validation'."""
    ranked = chunked_row_number(df, [], order, name="_pos")
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.lit(fit_share) * F.col("_n"))
    return (with_single_row(ranked, n)
            .withColumn("part", F.when(F.col("_pos") <= cut, F.lit("fit")).otherwise(F.lit("validation")))
            .drop("_pos", "_n"))
