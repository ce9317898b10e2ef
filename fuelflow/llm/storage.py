"""Intermediate tables of multi-step operators.

A step that is read more than once is written as Parquet under the folder that the cluster shares
(``spark.checkpoint.dir``). Later steps read only the columns they need, start from a known size,
and do not depend on any executor staying alive. An operator with many such steps deletes the tables
that its result does not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelflow.session import new_work_dir

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)     # folders of the innermost open block


def store(df: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return the stored table.

    Within a block of :func:`passing_tables` the table goes at the block's end, unless it is ``lasting``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    made = _passing.get()
    if made is not None and not lasting:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that the block stores, also when it fails. What outlives the block must not read them."""
    made: list[str] = []
    before = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(before)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def drop_rows(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id ``verdicts`` (columns ``id`` and ``kept``) has, but never with ``kept``.

    All columns pass unchanged. Rows that share an id stay or go together; rows without an id stay. The join is with
    the ids that go, since a filter drops fewer rows than it keeps.
    """
    gone = store(verdicts.groupBy("id").agg(F.max("kept").alias("kept")).where("not kept").select("id"), "dropped")
    return docs.join(gone, docs[id_col] == gone["id"], "left_anti")


MOST_SLOTS = 2**30      # 128 MB of bits


def likely_rows(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is among ``ids`` (a stored table), and few others, found without moving any row.

    For use before a join of whole texts with a small part of their ids, which would otherwise shuffle all texts. Every
    id sets one of 16 bits or more that there are for it, and all tasks get the bits. They have a fixed greatest size.
    With more ids than that suits, more other rows pass; the join that follows removes them.
    """
    slots = min(MOST_SLOTS, 2 ** max(15, (16 * ids.count()).bit_length()))

    def slot(df: DataFrame) -> DataFrame:
        return df.withColumn("_slot", F.pmod(F.xxhash64("id"), F.lit(slots))).withColumn("_page", F.expr("_slot div 32768"))

    pages = slot(ids.select("id")).groupBy("_page").agg(F.bitmap_construct_agg(F.col("_slot") % 32768).alias("_bits"))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_slot % 32768 div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = slot(rows).join(F.broadcast(pages), "_page")
    return found.where(F.getbit(byte, (F.col("_slot") % 8).cast("int")) == 1).select(rows.columns)
