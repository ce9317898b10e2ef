"""Exact and near duplicates and similar vectors against brute force on small rows."""

from __future__ import annotations

import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelflow.llm import near_dedup
from fuelflow.llm.components import connected_components
from fuelflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from fuelflow.llm.near_dedup import near_duplicates, registers_of
from fuelflow.llm.shingles import shingle_sets
from fuelflow.llm.storage import drop_rows, likely_rows, passing_tables, store
from fuelflow.llm.vector_join import similar_vectors
from fuelflow.session import shared_dir

DOCS = "doc_id long, text string, kept string, row int"      # the last two clash with names used inside


def components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def word_sets(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set())


def corpus(seed):
    """Made-up texts with copies at many distances, chains of near copies, and odd rows."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(rng.choice([3, 12, 60, 150]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = [w if rng.random() > rng.choice([0, 0.02, 0.05, 0.1]) else "x" + str(rng.randrange(99)) for w in base]
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.3 else base
    return texts + [None, "", "  \n", "one", "ONE", "one\x0btwo", "É é", "é é", "a" * 200_000, "long " * 50_000, texts[0], texts[0]]


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(spark, words):
    texts = corpus(words)
    ids = [7 * i + 3 for i in range(len(texts))]
    sets = {i: word_sets(t, words) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = components(ids, links)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], DOCS)
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=words).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in ids}


def test_repeated_rows_hide_no_near_copies(spark, monkeypatch):
    # No centre links anything here, so that the second pass has to find every pair.
    monkeypatch.setattr(near_dedup, "_centre_pairs", lambda live, percent: spark.createDataFrame([], "a long, b long"))
    texts = {}
    for group in range(8):      # made-up sets of 100 words; neighbours overlap by 82 percent, all others by less than 80
        pool = [f"g{group}w{i}" for i in range(120)]
        texts |= {10 * group + k: " ".join(pool[10 * k:10 * k + 100]) for k in range(3)}
    sets = {i: set(t.split()) for i, t in texts.items()}
    links = [(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    rows = [(i, t, "x", 1) for i, t in texts.items() for _ in range(1 + i % 3)]
    got = near_duplicates(spark.createDataFrame(rows, DOCS), words=1).collect()
    assert len(links) == 16 and len(got) == len(rows)
    assert {(r.id, r.component_id) for r in got} == set(components(texts, links).items())


def test_shingles_do_not_depend_on_their_neighbours():
    import pyarrow as pa
    texts = ["a b c", None, "", "b c", "a  B\tc\n", "a"]
    sets = [set(s.tolist()) for s in shingle_sets(pa.array(texts), 2)]
    assert sets[0] == sets[4] and sets[3] < sets[0] and sets[1] == sets[2] == set() and len(sets[5]) == 1


def test_registers_estimate_similarity():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    a, b = registers_of(values[:1200]), registers_of(values[300:])
    assert abs((a == b).mean() - 900 / 1500) < 0.12


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(spark, keep):
    rows = [(5, "a"), (9, "a"), (1, "b"), (None, "b"), (2, None), (3, ""), (4, "a "), (7, "c"), (7, "c"), (None, "d")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).repartition(7)
    got = exact_duplicates(docs, keep=keep).collect()
    best = min if keep == "smallest" else max
    assert len(got) == len(rows) and sum(r.kept for r in got) == len({t or "" for _, t in rows})
    for i, text in rows:
        same = [j for j, t in rows if (t or "") == (text or "")]
        row = next(r for r in got if r.id == i and r.text_sha256 == sha256((text or "").encode()).hexdigest())
        assert (row.keep_id, row.group_size) == (best([j for j in same if j is not None], default=None), len(same))


def test_dropping_duplicates_keeps_whole_rows(spark):
    docs = spark.createDataFrame([(5, "a", "y", 1), (9, "a", "z", 2), (5, "a", "y", 1), (None, "b", None, None)], DOCS)
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect()), key=str) == [(5, "a", "y", 1), (None, "b", None, None)]
    verdicts = spark.createDataFrame([(5, True), (9, False), (None, True)], "id long, kept boolean")
    assert drop_rows(docs, verdicts).count() == 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicates(docs).count() == exact_duplicates(docs).count() == similar_vectors(vectors).count() == 0


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(500, 500 + i) for i in range(1, 80)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == components(nodes, links)


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(40, 8))
    vectors = [(centres[i % 40] + rng.normal(size=8) * 0.25).tolist() for i in range(700)]
    vectors += [vectors[0], [3 * x for x in vectors[1]], vectors[0]]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7]
    ids = list(range(len(vectors) + len(odd)))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = components(ids, [(int(i), int(j)) for i, j in zip(*np.nonzero(near)) if i < j])
    links = near.sum(axis=1).tolist()
    frame = spark.createDataFrame(list(zip(ids, vectors + odd)), "vec_id long, embedding array<double>")
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(frame).collect()}
    assert got == {i: (links[i] - 1 if i < len(vectors) else 0, label[i], label[i] == i) for i in ids}


def test_vectors_of_different_lengths_never_link(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<double>")
    got = similar_vectors(frame.withColumn("unit", F.lit(1))).collect()
    assert {r.id: r.component_id for r in got} == {1: 1, 2: 2, 3: 1}


def test_likely_rows_miss_none(spark):
    rows = spark.range(100_000).selectExpr("id", "id as n").union(spark.createDataFrame([(None, 1)], "id long, n long"))
    ids = spark.range(0, 100_000, 50)
    found = [r.id for r in likely_rows(rows, ids).collect()]
    assert set(range(0, 100_000, 50)) <= set(found) and len(found) < 10_000
    assert likely_rows(rows, ids.limit(0)).count() == 0


def test_near_duplicates_leave_only_small_tables_behind(spark):
    def folders():
        parent = Path(f"{shared_dir(spark)}/fuelflow".removeprefix("file:"))
        return {p for p in parent.glob("*") if p.name.startswith(("near-dedup", "components"))}

    before = folders()
    rows = near_duplicates(spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, None)], "doc_id long, text string"))
    assert len(folders() - before) == 2      # sizes of the sets and their groups
    assert sorted(r.component_id for r in rows.collect()) == [1, 1, 3]


def test_tables_of_a_failed_block_are_deleted_too(spark):
    with pytest.raises(ZeroDivisionError), passing_tables(spark):
        passing, lasting = store(spark.range(3), "block"), store(spark.range(4), "block", lasting=True)
        paths = [Path(t.inputFiles()[0].removeprefix("file://")).parent for t in (passing, lasting)]
        raise ZeroDivisionError
    assert [p.exists() for p in paths] == [False, True]
    assert lasting.count() == 4
