"""Packing whole documents, against an exhaustive search on small sets of lengths."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from fuelflow.llm.bin_completion import best_fit, fewest_sequences, pack_whole_documents, plan_sequences


def optimum(lengths, capacity):
    """The fewest sequences over all ways to assign documents to them."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def assign(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            at = rooms.index(room)
            rooms[at] -= lengths[i]
            assign(i + 1, rooms)
            rooms[at] += lengths[i]
        assign(i + 1, [*rooms, capacity - lengths[i]])

    assign(0, [])
    return best[0]


def contents(plan, capacity):
    assert all(n > 0 and sum(length * copies for length, copies in filling) <= capacity for n, filling in plan)
    found = Counter()
    for n, filling in plan:
        for length, copies in filling:
            found[length] += n * copies
    return found


def test_plans_are_optimal_on_small_sets():
    rng, improved = random.Random(2), 0
    for _ in range(800):
        capacity = rng.choice([10, 20, 37, 100])
        lengths = [rng.randrange(1, capacity + 1) if rng.random() < 0.3 else
                   rng.randrange(max(1, capacity // 6), capacity // 2) for _ in range(rng.randrange(12))]
        histogram = Counter(lengths)
        plan, first = plan_sequences(histogram, capacity), best_fit(histogram, capacity)
        assert contents(plan, capacity) == contents(first, capacity) == histogram
        fewest, used = optimum(lengths, capacity), sum(n for n, _ in plan)
        assert fewest_sequences(histogram, capacity) <= fewest == used
        improved += sum(n for n, _ in first) > used
    assert improved


def test_large_histograms_are_packed_whole_and_close_to_the_bound():
    rng = random.Random(3)
    histogram = {length: rng.randrange(10**9) for length in range(1, 4097)}
    plan = plan_sequences(histogram, steps=10_000)
    assert contents(plan, 4096) == histogram
    assert sum(n for n, _ in plan) <= 1.01 * fewest_sequences(histogram, 4096)


def test_documents_stay_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(5)
    words = ["tree", "river", "Stone,", "naïve", "漢字", "unbelievable"]      # made-up texts
    texts = [None, "", " ", "one", "word " * 63, "word " * 64, "word " * 500]
    texts += [" ".join(rng.choices(words, k=rng.randrange(90))) for _ in range(300)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, "one", 1), (None, "two", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    pieces = pack_whole_documents(docs, path, end_id=1, capacity=64).collect()

    tool = Tokenizer.from_file(path)
    expected = Counter()
    for i, text, _ in rows:
        ids = [*tool.encode(text or "", add_special_tokens=False).ids, 1]
        for number, start in enumerate(range(0, len(ids), 64)):
            expected[i, number, start, np.array(ids[start:start + 64], "<u4").tobytes()] += 1
    assert Counter((p.id, p.piece, p.start, bytes(p.ids)) for p in pieces) == expected
    sequences = defaultdict(list)
    for p in pieces:
        assert (p.length, p.ids_crc32) == (len(p.ids) // 4, zlib.crc32(p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.02 * fewest_sequences(Counter(p.length for p in pieces), 64)


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_whole_documents(spark.createDataFrame([], "doc_id long, text string"), path, 1).collect() == []
