"""Packing whole documents into as few training sequences as possible.

Documents are cut only where they exceed a sequence; the remainders are packed whole. The plan is made on the
histogram of lengths, where equal sequences are one filling with a count. Best-fit packing gives a first solution.
If it uses more sequences than a lower bound asks for, a branch-and-bound search completes one sequence after the
other: it takes the longest remaining document, tries the fillings around it that no other filling replaces, and
turns back when the space wasted so far rules out a better solution.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from operator import neg

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelflow.llm.encoding import encoder, in_blocks
from fuelflow.llm.storage import store

CAPACITY = 4096
SEARCH_STEPS = 5_000_000    # lengths that the search for a better solution looks at; some seconds

Filling = tuple[tuple[int, int], ...]       # (length, copies), in the order in which they lie in a sequence
Plan = list[tuple[int, Filling]]            # number of equal sequences, and what each holds


def best_fit(histogram: dict[int, int], capacity: int) -> Plan:
    """Longest documents first, each into the fullest sequence that has room for it."""
    rooms: list[int] = []                   # sorted
    groups: dict[int, Plan] = defaultdict(list)

    def put(room: int, sequences: int, filling: Filling) -> None:
        if sequences:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((sequences, filling))

    for length in sorted(histogram, reverse=True):
        n = histogram[length]
        while n:
            place = bisect_left(rooms, length)
            if place == len(rooms):
                room, filling, sequences = capacity, (), n      # new ones, as many as needed
            else:
                room = rooms[place]
                sequences, filling = groups[room].pop()
                if not groups[room]:
                    del rooms[place]
            copies = min(room // length, n)
            filled = min(sequences, n // copies)
            put(room - copies * length, filled, (*filling, (length, copies)))
            if filling:
                put(room, sequences - filled, filling)
            n -= filled * copies
    return [group for room in groups for group in groups[room]]


def fewest_sequences(histogram: dict[int, int], capacity: int) -> int:
    """A lower bound: long documents cannot share a sequence, and short ones have only the room beside them."""
    count, tokens = np.zeros(capacity + 1, object), np.zeros(capacity + 1, object)
    for length, n in histogram.items():
        count[length], tokens[length] = n, n * length
    count, tokens = np.cumsum(count), np.cumsum(tokens)
    bound, half = 0, capacity // 2
    for least in range(half + 1):
        alone, long = count[-1] - count[capacity - least], count[capacity - least] - count[half]
        room = long * capacity - (tokens[capacity - least] - tokens[half])
        short = tokens[half] - (tokens[least - 1] if least else 0)
        bound = max(bound, alone + long + max(0, -((room - short) // capacity)))
    return bound


class _Search:
    """The remaining documents, and the sequences filled so far."""

    def __init__(self, histogram: dict[int, int], capacity: int, steps: int):
        self.left, self.capacity, self.steps = dict(histogram), capacity, steps
        self.order = sorted(histogram, reverse=True)
        self.tokens = sum(length * n for length, n in histogram.items())

    def improve(self, plan: Plan, goal: int) -> Plan:
        """A plan with fewer sequences, if there is one within reach, else ``plan``."""
        best = sum(n for n, _ in plan)
        taken: list[tuple[int, Filling, int]] = []      # sequences, filling, waste of all sequences so far
        branches = [self._branches(self._spare(best))]
        while branches and best > goal:
            used = taken[-1][2] if taken else 0
            step = next(branches[-1], None)
            if step is None or self.steps <= 0:
                if self.steps <= 0:
                    break
                branches.pop()
                if taken:
                    self._take(*taken.pop()[:2], back=True)
                continue
            sequences, filling, waste = step
            used += sequences * waste
            if used > self._spare(best):
                continue
            self._take(sequences, filling)
            taken.append((sequences, filling, used))
            if any(self.left.values()):
                branches.append(self._branches(self._spare(best) - used))
            else:
                plan = [(n, f) for n, f, _ in taken]
                best = sum(n for n, _ in plan)
                self._take(*taken.pop()[:2], back=True)
        return plan

    def _spare(self, best: int) -> int:
        """The waste that a solution with one sequence less than the best can afford."""
        return (best - 1) * self.capacity - self.tokens

    def _take(self, sequences: int, filling: Filling, back: bool = False) -> None:
        for length, copies in filling:
            self.left[length] += sequences * copies if back else -sequences * copies

    def _branches(self, spare: int) -> Iterator[tuple[int, Filling, int]]:
        """Fillings around the longest document, least waste first, each for as many sequences as it can fill."""
        longest = next(x for x in self.order if self.left[x])
        self.left[longest] -= 1
        self.waiting = sum(1 << length for length in self.order if self.left[length])
        self.steps -= len(self.order)
        found = [(waste, rest) for rest, waste in self._fillings(0, self.capacity - longest, spare, ())
                 if not self._replaceable(rest, waste)]
        self.left[longest] += 1
        for waste, rest in sorted(found):
            copies = Counter({longest: 1})
            copies.update(dict(rest))
            most = min(self.left[length] // n for length, n in copies.items())
            for sequences in range(most, 0, -1):
                yield sequences, tuple(copies.items()), waste

    def _fillings(self, first: int, room: int, spare: int, chosen: Filling) -> Iterator[tuple[Filling, int]]:
        """Ways to fill ``room`` from the lengths after ``first``, wasting ``spare`` tokens at most."""
        for i in range(max(first, bisect_left(self.order, -room, key=neg)), len(self.order)):
            self.steps -= 1
            length = self.order[i]
            most = min(self.left[length], room // length)
            if most and self.steps > 0:
                for copies in range(most, 0, -1):
                    # Where a document stays out though it is there, the waste must be too small for it.
                    limit = spare if copies == self.left[length] else min(spare, length - 1)
                    yield from self._fillings(i + 1, room - copies * length, limit, (*chosen, (length, copies)))
                spare = min(spare, length - 1)
                if length == room:
                    return          # one document fills the room: nothing does better
        if room <= spare:
            yield chosen, room

    def _replaceable(self, filling: Filling, waste: int) -> bool:
        """Whether a remaining document can take the place of some in the filling and leave less waste or more choice."""
        sums, several, waiting = 1, 0, self.waiting     # bit s: some documents (or two at least) have s tokens together
        for length, copies in filling:
            if copies == self.left[length]:
                waiting ^= 1 << length
            for _ in range(copies):
                several |= (several | sums & ~1) << length
                sums |= sums << length
        if several & waiting:
            return True
        reach, width = sums << 1, 1
        while width < waste:
            more = min(width, waste - width)
            reach |= reach << more
            width += more
        return bool(waste and reach & waiting)


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> Plan:
    """Pack ``histogram`` (documents by length, 1 to ``capacity``) into as few sequences as the search finds.

    Every document is packed whatever ``steps`` allows; they only limit the search for a better solution.
    """
    histogram = {length: n for length, n in histogram.items() if n}
    plan, goal = best_fit(histogram, capacity), fewest_sequences(histogram, capacity)
    return plan if sum(n for n, _ in plan) <= goal else _Search(histogram, capacity, steps).improve(plan, goal)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    tool, seen = encoder(path), Counter()       # pieces of this partition so far, by length
    end = np.array([end_id], tool.dtype).tobytes()
    for batch in batches:
        keys = zip(batch.column("id").to_pylist(), batch.column("part").to_pylist(), strict=True)
        for block in in_blocks(batch.column("text")):
            rows = []
            for ids in tool.encode(block):
                wide = np.frombuffer(ids + end, tool.dtype).astype("<u4")
                doc, part = next(keys)
                for number, start in enumerate(range(0, len(wide), capacity)):
                    piece = wide[start:start + capacity]
                    rows.append((doc, part, number, start, len(piece), seen[len(piece)], zlib.crc32(piece), piece.tobytes()))
                    seen[len(piece)] += 1
            columns = zip(zip(*rows, strict=True), PIECE_TYPES.values(), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=list(PIECE_TYPES))


PIECE_TYPES = {"id": pa.int64(), "part": pa.int32(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
               "rank": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.binary()}


def _slots(plan: Plan) -> dict[str, np.ndarray]:
    """For every length and filling, the place of the first document and how the others follow; sorted for lookup."""
    first, sequence, rows = Counter(), 0, []
    for sequences, filling in plan:
        offset = 0
        for length, copies in filling:
            rows.append((length, first[length], copies, sequence, offset))
            first[length] += sequences * copies
            offset += length * copies
        sequence += sequences
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(["length", "rank", "copies", "sequence", "offset"], table.T, strict=True))


def pack_whole_documents(docs: DataFrame, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                         capacity: int = CAPACITY) -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and pack it uncut into sequences of ``capacity`` tokens at most.

    Only longer documents are cut, into pieces of ``capacity`` tokens and a remainder. Returns one row per piece:
    ``id``, ``piece`` (from 0), ``start`` (its document's tokens before it), ``length``, ``ids`` (little-endian 32-bit
    integers), ``ids_crc32``, ``sequence_id`` and ``offset`` (in the sequence). Sequences have no gaps.

    A NULL text is empty: its only token is ``end_id``. Rows with the same id are separate documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.spark_partition_id().alias("part"),
                        F.col(text_col).alias("text"))
    pieces = store(texts.mapInArrow(
        partial(_pieces, path=path, end_id=end_id, capacity=capacity),
        "id long, part int, piece int, start long, length long, rank long, ids_crc32 long, ids binary"), "whole-packing")

    counted = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = counted.groupBy("length").agg(F.sum("n").alias("n")).collect()      # at most ``capacity`` rows
    slots = docs.sparkSession.sparkContext.broadcast(_slots(plan_sequences({r.length: r.n for r in histogram}, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = slots.value
        at = np.searchsorted(table["length"] << 40 | table["rank"], length.to_numpy() << 40 | rank.to_numpy(), "right") - 1
        sequence, copy = np.divmod(rank.to_numpy() - table["rank"][at], table["copies"][at])
        return pd.DataFrame({"sequence_id": table["sequence"][at] + sequence,
                             "offset": table["offset"][at] + copy * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["length", "part"])
            .withColumn("place", place("length", F.col("rank") + F.col("before")))
            .select("id", "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset"))
