"""Exact deduplication by merging sorted runs of text digests up a tree.

Each partition reduces its rows to a run: one entry per digest with the identifier to retain. In every
round a fixed number of neighbouring runs meet. They are dealt out by digest, so that each task merges
one share of them in digest order and retains the best identifier of equal entries. Copies disappear at
the first level where they meet: a text repeated a billion times reaches the last merge as a few entries,
and no task ever holds a whole run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelflow.llm.storage import store

FAN_IN = 16    # runs merged at once


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Groups of rows with identical texts, of which the row with the ``keep`` id stays.

    ``keep`` is ``smallest`` or ``largest``. Returns one row per input row: ``id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the UTF-8 text).

    A NULL text equals the empty text. A NULL id is retained only when its group has no other. When the id
    to retain occurs on several rows of a group, one of them stays.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = store(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes")), "exact-dedup")

    best = F.max if keep == "largest" else F.min
    # NULL ids sort last for either choice.
    candidate = F.struct((F.col("id").isNotNull() if keep == "largest" else F.col("id").isNull()).alias("rank"),
                         "id", "row")
    last_row = rows.agg(F.max("row")).first()[0] or 0
    n_runs = (last_row >> 33) + 1      # the high bits of a row number are the partition that numbered it
    runs = rows.select(F.shiftright("row", 33).alias("run"), "digest", "n_bytes", candidate.alias("best"),
                       F.lit(1).cast("long").alias("size"))
    while True:
        # Digest and length must both agree. The minimum of a struct is taken over entries sorted by the keys.
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN)).groupBy("run", "digest", "n_bytes")
                .agg(best("best").alias("best"), F.sum("size").alias("size")))
        n_runs = math.ceil(n_runs / FAN_IN)
        if n_runs <= 1:
            break
    merged = store(runs.select("digest", "n_bytes", "best", "size"), "exact-dedup")
    return rows.join(merged, ["digest", "n_bytes"]).select(
        "id", F.col("best.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text, that with the smallest id, with all its columns. NULL counts as empty."""
    def key(digest: str | Column, row_id: str) -> Column:
        return F.concat_ws(":", digest, F.col(row_id).cast("string")).alias("key")

    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(key("text_sha256", "id"))
    # The row travels packed, so that its columns cannot clash with the key. Rows that repeat id and text leave one,
    # found in the partitioning and order of the join.
    rows = docs.select(key(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256), id_col), F.struct("*").alias("row"))
    return rows.join(store(kept, "exact-dedup"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")
