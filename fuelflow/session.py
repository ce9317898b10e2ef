"""Session helpers: building a session, the shared work folder and lineage cuts.

Jobs that write intermediate tables, models or stream checkpoints put them in
the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "fuelflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    tune_for_wide_tables(spark)
    return spark


def tune_for_wide_tables(spark: SparkSession) -> None:
    """Turn off the optimizer's constraint inference for this session.

    The training tables derive 60 columns from a 70-column upsert; inferring
    the implied constraints of such plans grows combinatorially and can exhaust
    the driver's memory. Explicit filters are still pushed down to the scans.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as a URI or path.

    A local session without a checkpoint folder gets a fresh private one; a
    cluster session without it is an error, because a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        path = tempfile.mkdtemp(prefix="fuelflow-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/fuelflow/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def lasting_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The folder under the shared folder where every session finds what earlier runs over ``data_dir`` stored."""
    return f"{shared_dir(spark)}/fuelflow/{purpose}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
