"""Periodic stretches of words: boilerplate that repeats itself over and over within a document.

Every stretch of 1, 2, 4, ... words gets a name, equal stretches the same one; a stretch of twice the length is
named by its two halves. Occurrences of a stretch that overlap or touch follow each other at equal distances, and
this distance is a period of the text around them. Neighbouring words that propose the same period are joined.
As a stretch can only repeat where its halves do, most words drop out after the first few lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelflow.llm.shingles import small_batches

MIN_LENGTH = 24
MIN_REPEATS = 3
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(names: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs in a sequence of word names, as rows of start, length and period, by start and then period.

    A run repeats its smallest period ``min_repeats`` times or more and cannot be extended on either side.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")     # of shorter runs some have no stretch that recurs
    size, span = len(names), 1
    at = np.arange(size)
    names = np.asarray(names, np.int64)
    found = [np.zeros((0, 3), np.int64)]
    while len(at):
        order = np.argsort(names, kind="stable")
        names, where = names[order], at[order]
        same = names[1:] == names[:-1]

        # A period between half the span and the span: the next occurrence lies within twice the span, and no
        # shorter stretch of the same run was longer than its period.
        step = np.where(same, np.diff(where), 0)
        near = np.flatnonzero((step > span // 2) & (step <= span))
        near = near[np.argsort(where[near])]
        start, period = where[near], step[near]
        if len(near):
            first = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(period) != 0)))
            last = np.append(first[1:], len(near)) - 1
            length = start[last] - start[first] + span + period[first]
            runs = np.stack([start[first], length, period[first]], axis=1)
            found.append(runs[length >= np.maximum(min_length, min_repeats * period[first])])

        again = np.append(same, False) | np.append(False, same)
        name = np.full(size + span, -1)
        name[where[again]] = np.cumsum(np.append(True, ~same))[again]
        at = np.sort(where[again])
        at = at[name[at + span] >= 0]
        names = name[at] * (size + 1) + name[at + span]
        span *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(size: int, runs: np.ndarray) -> np.ndarray:
    """Marks the words that a run holds after its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _scan(batches: Iterator[pa.RecordBatch], min_length: int, min_repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        # Names are unique to a document, so that all documents of the batch can be searched as one sequence.
        fresh, texts, names = count().__next__, [], []
        for text in batch.column("text"):
            texts.append(bytes(text.as_buffer()).split() if text.is_valid else [])
            known = defaultdict(fresh)
            names.append(np.fromiter(map(known.__getitem__, texts[-1]), np.int64, len(texts[-1])))
        runs = find_runs(np.concatenate(names), min_length, min_repeats)
        sizes = np.array([len(words) for words in texts])
        borders = np.append(0, np.cumsum(sizes))
        repeated = repeated_words(borders[-1], runs)
        collapsed = [b" ".join(compress(words, ~repeated[a:b]) if repeated[a:b].any() else words)
                     for words, a, b in zip(texts, borders, borders[1:])]
        per_text = np.searchsorted(runs[:, 0], borders)
        runs[:, 0] -= np.repeat(borders[:-1], np.diff(per_text))
        listed = pa.ListArray.from_arrays(
            pa.array(per_text, pa.int32()),
            pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], fields=list(RUN_TYPE)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), listed, pa.array(collapsed, pa.binary()).cast(pa.string())],
            names=["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The periodic runs of every text, and the text with each of them collapsed to its first period.

    Words are separated by ASCII white space and compared exactly. A run is a stretch of at least ``min_length``
    words and ``min_repeats`` periods that no neighbouring word extends. Returns one row per input row: ``id``,
    ``n_words``, ``runs`` (structs of ``start``, counted from 0, ``length`` and smallest ``period``, in this order)
    and ``collapsed`` (the remaining words, joined by one space).

    A NULL text is empty. An empty text has no runs and collapses to the empty text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        partial(_scan, min_length=min_length, min_repeats=min_repeats),
        "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The strongest run of every text with fingerprints of all its runs and of its collapsed form.

    The strongest run has the most periods; of equal ones the first, then that with the smaller period. Returns
    ``id``, ``n_runs``, its ``start``, ``length``, ``period`` and ``exponent_milli`` (periods, in thousandths; all
    NULL without a run), ``runs_sha256`` (of a line ``start,length,period`` for each run) and ``collapsed_sha256``.
    """
    def weaker_last(a, b):
        lead = b["length"] * a["period"] - a["length"] * b["period"]      # exact, unlike a quotient
        return F.signum(F.coalesce(F.nullif(lead, F.lit(0)), F.nullif(a["start"] - b["start"], F.lit(0)),
                                   a["period"] - b["period"])).cast("int")

    best = F.get(F.array_sort("runs", weaker_last), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (periodic_runs(docs, id_col, text_col).withColumn("best", best)
            .select("id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
