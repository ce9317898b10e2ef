"""Packing tokenized documents into training sequences of a fixed capacity.

Only the histogram of lengths is planned, never single documents. Lengths are placed longest first, each into
the shortest packs, and equal packs are kept as one pattern with a count. When even the shortest pack has no
room for a length, its head fills the pack and its tail goes back into the histogram, so that all sequences
but the last few tokens are full. Documents then find their places by their rank among equal lengths.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelflow.llm.encoding import encoder, in_blocks
from fuelflow.llm.storage import store

CAPACITY = 2048
BROADCAST_ROWS = 200_000     # a plan up to this many rows (some 15 MB) is sent to every task


class Placement(NamedTuple):
    """``count`` documents of one length, by rank, each with a piece in consecutive sequences."""

    tail: int           # tokens of the document beyond its full sequences
    rank: int           # of the first of the documents
    count: int
    start: int          # of the piece, from the start of the tail
    length: int
    sequence: int       # of the first document's piece
    offset: int         # in the sequence


def plan_packs(histogram: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Placement], int]:
    """Place all documents of a length histogram; returns the placements and the number of sequences."""
    sequences = math.ceil(sum(length * n for length, n in histogram.items()) / capacity)
    packs = [(0, 0, sequences)]      # tokens so far, first sequence, number of equal packs
    waiting: list[list[tuple[int, int, int, int]]] = [[] for _ in range(capacity + 1)]
    for length, n in histogram.items():
        if length:
            waiting[length].append((length, 0, n, 0))
    plan = []
    for length in range(capacity, 0, -1):
        for tail, rank, n, start in waiting[length]:
            while n:
                filled, first, equal = heapq.heappop(packs)
                k, put = min(n, equal), min(length, capacity - filled)
                plan.append(Placement(tail, rank, k, start, put, first, filled))
                if k < equal:
                    heapq.heappush(packs, (filled, first + k, equal - k))
                if filled + put < capacity:
                    heapq.heappush(packs, (filled + put, first, k))
                if put < length:
                    waiting[length - put].append((tail, rank, k, start + put))
                rank, n = rank + k, n - k
    return plan, sequences


def _encode(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tool, at = encoder(path), 0
        end = np.array([end_id], tool.dtype).tobytes()
        for block in in_blocks(batch.column("text")):
            ids = [x + end for x in tool.encode(block)]
            sizes = pa.array([len(x) // len(end) for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).slice(at, len(block)) for c in ("id", "row")), sizes, pa.array(ids, pa.binary())],
                names=["id", "row", "tokens", "ids"])
            at += len(block)


PIECES_SCHEMA = ("id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                 "offset long")


def _cut(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    dtype = encoder(path).dtype
    for batch in batches:
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("id", "tokens", "pieces"))
        for doc, tokens, pieces, ids in zip(*columns, batch.column("ids"), strict=True):
            wide = np.frombuffer(ids.as_buffer(), dtype).astype("<u4")
            for p in pieces:
                start, length = p["start"], p["length"]
                rows.append((doc, start, length, zlib.crc32(wide[start:start + length]), tokens, p["sequence_id"], p["offset"]))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def pack_documents(docs: DataFrame, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack everything into sequences of ``capacity`` tokens.

    Returns one row per piece: ``id``, ``start`` (its document's tokens before it), ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence).
    Each token lies in exactly one piece. All sequences together lack less than ``capacity`` tokens.

    A NULL text is empty: its only token is ``end_id``. Rows with the same id are separate documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"),
                        F.col(text_col).alias("text"))
    encoded = store(texts.mapInArrow(partial(_encode, path=path, end_id=end_id),
                                     "id long, row long, tokens long, ids binary"), "packing")

    lengths = encoded.select("row", F.shiftright("row", 33).alias("part"), (F.col("tokens") % capacity).alias("tail"),
                             F.floor(F.col("tokens") / capacity).alias("full"))
    counted = store(lengths.groupBy("tail", "part").agg(F.count("*").alias("n"), F.sum("full").alias("full")), "packing")
    by_tail = {r.tail: (r.n, r.full) for r in counted.groupBy("tail").agg(
        F.sum("n").alias("n"), F.sum("full").alias("full")).collect()}    # at most ``capacity`` rows
    plan, sequences = plan_packs({tail: n for tail, (n, _) in by_tail.items()}, capacity)
    first_full = {}
    for tail, (_, full) in by_tail.items():
        first_full[tail], sequences = sequences, sequences + full

    # Rank and first full sequence of each document: a count within its input partition plus that of earlier ones.
    earlier = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("tail", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                            F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("full_before"))
    here = Window.partitionBy("tail", "part").orderBy("row")
    ranked = (lengths.withColumns({"at": F.row_number().over(here) - 1,
                                   "full_here": F.sum("full").over(here) - F.col("full")})
              .join(before, ["tail", "part"])
              .select("row", "tail", "full", (F.col("at") + F.col("n_before")).alias("at"),
                      (F.col("full_here") + F.col("full_before")).alias("full_at")))

    spark = docs.sparkSession
    placed = spark.createDataFrame(plan, "tail long, rank long, count long, first long, length long, sequence long, "
                                         "offset long")
    starts = spark.createDataFrame(list(first_full.items()), "tail long, first_full long")
    placed = F.broadcast(placed) if len(plan) <= BROADCAST_ROWS else placed
    tails = ranked.join(placed, "tail").where("at >= rank and at < rank + count").select(
        "row", (F.col("full") * capacity + F.col("first")).alias("start"), "length",
        (F.col("sequence") + F.col("at") - F.col("rank")).alias("sequence_id"), "offset")
    wholes = (ranked.where("full > 0").join(F.broadcast(starts), "tail")
              .select("row", F.expr("explode(sequence(0L, full - 1))").alias("i"), "first_full", "full_at")
              .select("row", (F.col("i") * capacity).alias("start"), F.lit(capacity).cast("long").alias("length"),
                      F.expr("first_full + full_at + i").alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    pieces = store(tails.union(wholes).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces")), "packing")
    return (encoded.join(pieces, "row").select("id", "tokens", "ids", "pieces")
            .mapInArrow(partial(_cut, path=path), PIECES_SCHEMA))
