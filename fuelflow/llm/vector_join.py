"""All pairs of similar vectors, by an epsilon grid order join.

Unit vectors are turned onto their principal axes and sorted by the cells of a grid, with cells as wide as the
search radius, along the leading axes. Consecutive vectors form blocks. Two blocks whose bounding boxes lie
further apart than the radius are never joined. Within a pair of blocks the join halves the longer interval and
tests the boxes again; what remains is compared on the leading axes first and in full after that.

Blocks, not pairs, leave a task: a count of links per vector and a spanning forest of the links found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelflow.llm.components import connected_components
from fuelflow.llm.storage import store

BLOCK_ROWS = 4096
LEAF_ROWS = 512
GRID_AXES = 4       # axes whose cells give the order
LEADING_AXES = 16   # axes compared before the full vectors
_SLACK = 1e-4       # for the first, single-precision comparison


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1, as little-endian doubles; NULL for those that cannot have a direction."""
    for batch in batches:
        units = []
        for vector in batch.column("vector"):
            v = np.array([np.nan if x is None else x for x in vector.as_py()], "<f8") if vector.is_valid else np.zeros(0, "<f8")
            top = np.abs(v).max() if len(v) else 0.0
            if np.isfinite(top) and top > 0:      # NaN and infinity fail the first test
                v = v / top                       # keeps tiny and huge vectors in range
                units.append((v / np.sqrt(v @ v) + 0.0).tobytes())
            else:
                units.append(None)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(units, pa.binary())], names=["id", "unit"])


def _stack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            x = np.hstack([np.ones((batch.num_rows, 1)), _stack(batch.column("unit"))])
            total = x.T @ x if total is None else total + x.T @ x
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["i", "sums"])


def _principal_axes(units: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and principal axes (columns, widest first) of all vectors; d + 1 rows reach the driver."""
    cells = (units.mapInArrow(_moments, "i int, sums array<double>").select("i", F.posexplode("sums").alias("j", "x"))
             .groupBy("i", "j").agg(F.sum("x").alias("x")).collect())
    d = max(r.i for r in cells) + 1
    sums = np.zeros((d, d))
    for i, j, x in cells:
        sums[i, j] = x
    mean = sums[0, 1:] / sums[0, 0]
    _, axes = np.linalg.eigh(sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean))
    return mean, axes[:, ::-1]


def _placed(batches: Iterator[pa.RecordBatch], mean: np.ndarray, axes: np.ndarray, radius: float) -> Iterator[pa.RecordBatch]:
    """Coordinates on the principal axes and the cells of the leading ones."""
    for batch in batches:
        if not batch.num_rows:
            continue
        turned = (_stack(batch.column("unit")) - mean) @ axes
        cells = np.floor(turned[:, :GRID_AXES] / radius).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), batch.column("copies"), batch.column("unit"), pa.array(list(cells), pa.list_(pa.int32())),
             pa.array([t.tobytes() for t in turned[:, :LEADING_AXES].astype("<f4")], pa.binary())],
            names=["node", "copies", "unit", "cells", "lead"])


def _blocks(batches: Iterator[pa.RecordBatch], radius: float) -> Iterator[pa.RecordBatch]:
    """Cut a sorted partition into blocks of consecutive vectors with their bounding boxes."""
    names = ["node", "copies", "unit", "lead"]

    def block(rows: pa.Table) -> pa.RecordBatch:
        lead = np.frombuffer(b"".join(rows["lead"].to_pylist()), "<f4").reshape(rows.num_rows, -1)
        low, high = lead.min(axis=0), lead.max(axis=0)
        span = np.floor([float(low[0]) / radius, float(high[0]) / radius]).astype(int)
        values = [rows["node"][0].as_py(), rows["node"].to_numpy().astype("<i8").tobytes(),
                  rows["copies"].to_numpy().astype("<i8").tobytes(), b"".join(rows["unit"].to_pylist()), lead.tobytes(),
                  low.astype(float).tolist(), high.astype(float).tolist(), list(range(span[0], span[1] + 1))]
        return pa.RecordBatch.from_arrays(
            [pa.array([v]) for v in values], names=["block", "nodes", "copies", "units", "leads", "low", "high", "columns"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch.select(names)])
        waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
        while waiting.num_rows >= 2 * BLOCK_ROWS:
            yield block(waiting.slice(0, BLOCK_ROWS))
            waiting = waiting.slice(BLOCK_ROWS)
    if waiting is not None and waiting.num_rows:
        for at in range(0, waiting.num_rows, BLOCK_ROWS):
            yield block(waiting.slice(at, BLOCK_ROWS))


class _Side:
    """The vectors of one block."""

    def __init__(self, row: dict, side: str):
        self.nodes = np.frombuffer(row[f"nodes_{side}"], "<i8")
        self.copies = np.frombuffer(row[f"copies_{side}"], "<i8")
        self.units = np.frombuffer(row[f"units_{side}"], "<f8").reshape(len(self.nodes), -1)
        self.lead = np.frombuffer(row[f"leads_{side}"], "<f4").reshape(len(self.nodes), -1)
        self.half_square = (self.lead**2).sum(axis=1) / 2
        self.links = np.zeros(len(self.nodes), np.int64)


def _join(a: _Side, b: _Side, x: slice, y: slice, same: bool, cosine: float, forest: list) -> None:
    """Join two intervals of the grid order; ``same`` when both blocks are one."""
    if same and x.start > y.start:
        return
    p, q = a.lead[x], b.lead[y]
    apart = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
    reach = 2 - 2 * cosine + _SLACK
    if float(apart @ apart) > reach:
        return
    if max(len(p), len(q)) > LEAF_ROWS:
        for half in _halves(x if same or len(p) >= len(q) else y):
            if same:
                for other in _halves(y):
                    _join(a, b, half, other, same, cosine, forest)
            elif len(p) >= len(q):
                _join(a, b, half, y, same, cosine, forest)
            else:
                _join(a, b, x, half, same, cosine, forest)
        return
    near = p @ q.T >= a.half_square[x, None] + b.half_square[None, y] - reach / 2
    if same and x.start == y.start:
        near = np.triu(near, 1)
    i, j = np.nonzero(near)
    if not len(i):
        return
    if len(i) > near.size // 50:
        linked = (a.units[x] @ b.units[y].T >= cosine) & near
        i, j = np.nonzero(linked)
    else:
        keep = np.einsum("ij,ij->i", a.units[x][i], b.units[y][j]) >= cosine
        i, j = i[keep], j[keep]
    np.add.at(a.links, i + x.start, b.copies[y][j])
    np.add.at(b.links, j + y.start, a.copies[x][i])
    forest += _spanning(a.nodes[x][i], b.nodes[y][j])


def _halves(s: slice) -> tuple[slice, ...]:
    middle = (s.start + s.stop) // 2
    return (slice(s.start, middle), slice(middle, s.stop)) if s.stop - s.start > 1 else (s,)


def _spanning(u: np.ndarray, v: np.ndarray) -> list[tuple[int, int]]:
    """A link from every linked node to the smallest node of its component."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    i, j = ends[:len(u)], ends[len(u):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return [(int(n), int(nodes[k])) for n, k in zip(nodes, label, strict=True) if n != nodes[k]]
        label = new


def _joined(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Per pair of blocks: (node, links, NULL) for linked nodes and (node, 0, other) for the spanning forest."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {n: batch.column(n)[k].as_py() for n in batch.schema.names}
            same = row["a"] == row["b"]
            a = _Side(row, "a")
            b = a if same else _Side(row, "b")
            forest: list[tuple[int, int]] = []
            _join(a, b, slice(0, len(a.nodes)), slice(0, len(b.nodes)), same, cosine, forest)
            counts = [(n[s.links > 0], s.links[s.links > 0]) for s, n in ((x, x.nodes) for x in ([a] if same else [a, b]))]
            nodes = np.concatenate([n for n, _ in counts] + [np.array([f[0] for f in forest], np.int64)])
            links = np.concatenate([c for _, c in counts] + [np.zeros(len(forest), np.int64)])
            other = pa.array([None] * (len(nodes) - len(forest)) + [f[1] for f in forest], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), other], names=["node", "links", "other"])


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = 0.9) -> DataFrame:
    """Links between all vectors with at least this cosine similarity, in double precision.

    Returns one row per input row: ``id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (the row's id is its component's).

    Vectors that are NULL, empty or zero, or that hold NULL or non-finite components, link with nothing; nor do
    vectors of different lengths. Repeated rows are vectors of their own. Rows without an id have no links.
    """
    units = store(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                  .mapInArrow(_unit_vectors, "id long, unit binary"), "vector-join")
    # Vectors of one direction are one node, so that any number of copies costs one comparison.
    classes = store(units.where("id is not null and unit is not null").groupBy("unit")
                    .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vector-join")
    found = None
    for (size,) in classes.select(F.octet_length("unit")).distinct().collect():
        part = _links_of_length(classes.where(F.octet_length("unit") == size), cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return units.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                            F.lit(True).alias("kept"))
    found = store(found, "vector-join")
    components = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = store(classes.join(links, "node", "left").join(components, "node", "left").select(
        "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component")), "vector-join")
    linked = F.col("id").isNotNull()
    return units.join(nodes, "unit", "left").select(
        "id", F.when(linked, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(linked, F.coalesce("component", "id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def _links_of_length(classes: DataFrame, cosine: float) -> DataFrame:
    radius = float(np.sqrt(2 - 2 * cosine))
    mean, axes = _principal_axes(classes)
    placed = classes.mapInArrow(partial(_placed, mean=mean, axes=axes, radius=radius),
                                "node long, copies long, unit binary, cells array<int>, lead binary")
    blocks = store(placed.repartitionByRange("cells", "node").sortWithinPartitions("cells", "node").mapInArrow(
        partial(_blocks, radius=radius), "block long, nodes binary, copies binary, units binary, leads binary, "
                                         "low array<double>, high array<double>, columns array<long>"), "vector-join")
    boxes = blocks.select("block", "low", "high", F.explode("columns").alias("column"))
    others = boxes.select(F.col("block").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                          F.explode(F.array(*(F.col("column") + i for i in (-1, 0, 1)))).alias("column"))
    gap = F.aggregate(
        F.zip_with(F.arrays_zip("low", "high"), F.arrays_zip("low_b", "high_b"), lambda p, q: F.greatest(
            F.lit(0.0), p["low"] - q["high_b"], q["low_b"] - p["high"])), F.lit(0.0), lambda total, d: total + d * d)
    pairs = store(boxes.join(others, "column").where("block <= b").where(gap <= 2 - 2 * cosine + _SLACK)
                  .select(F.col("block").alias("a"), "b").distinct(), "vector-join")
    sides = [blocks.select(F.col("block").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("nodes", "copies", "units", "leads")))
             for s in ("a", "b")]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(
        partial(_joined, cosine=cosine), "node long, links long, other long")
