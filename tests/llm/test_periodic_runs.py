"""Periodic runs against a search over all periods, on random word sequences and small made-up texts."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from fuelflow.llm.periodic_runs import find_runs, periodic_runs, run_digests


def all_runs(words, min_length=24):
    """Every period is tried on the whole sequence."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            end = i
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            size = end - i + q
            if end > i and size >= max(min_length, 3 * q) and not any(
                    words[i:i + size - d] == words[i + d:i + size] for d in range(1, q)):
                found.append((i, size, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(4)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 8])) for _ in range(rng.randrange(100))]
        for _ in range(rng.randrange(3)):
            if words:
                a = rng.randrange(len(words))
                p = 1 + (len(words) - a) // rng.choice([3, 4, 7])
                words[a:] = [words[a + i % p] for i in range(len(words) - a)]
        least = rng.choice([3, 8, 24])
        assert [tuple(r) for r in find_runs(np.array(words, np.int64), least).tolist()] == all_runs(words, least)


def test_two_repeats_are_refused():
    with pytest.raises(ValueError, match="3 or more"):
        find_runs(np.zeros(5, np.int64), min_repeats=2)


TEXTS = {      # made-up texts
    1: None, 2: "", 3: " \n\t", 4: "one two three", 5: "again and " * 12, 6: "x" + " again and" * 12 + "\nbut no more",
    7: "é ü " * 20 + "Z z " * 20, 8: "a b c " * 9 + "d e f g " * 8 + "a b c " * 9, 9: "word\x0bword\x0c" * 5000,
    10: "a b " * 30, 11: "A a " * 11 + "A", 12: " ".join(map(str, range(3000))) + " y" * 30,
}


def test_documents_equal_a_search_over_all_periods(spark):
    rows = [(i, t, "extra") for i, t in TEXTS.items()] + [(5, TEXTS[5], None), (None, TEXTS[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    found, digests = periodic_runs(docs).collect(), run_digests(docs).collect()
    key = lambda r: (r.id is None, r.id or 0)
    assert len(found) == len(digests) == len(rows)
    for r, d in zip(sorted(found, key=key), sorted(digests, key=key)):
        words = (TEXTS[r.id or 5] or "").encode().split()
        runs = [(0, 10_000, 1)] if r.id == 9 else all_runs(words)
        kept = [w.decode() for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (len(words), runs, " ".join(kept))
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *(best or [None] * 3))
        assert d.exponent_milli == (best and 1000 * best[1] // best[2])
        assert d.runs_sha256 == sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == sha256(" ".join(kept).encode()).hexdigest()


def test_no_documents(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
