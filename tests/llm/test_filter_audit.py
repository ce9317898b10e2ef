"""The filter audit against applying the filters one document at a time, in every order."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from fuelflow.llm.filter_audit import audit_corpus, shapley_values


def test_shares_equal_the_average_over_all_orders():
    rng = random.Random(1)
    for players in (1, 2, 3, 5):
        worth = [0] + [rng.randrange(-50, 50) for _ in range(2**players - 1)]
        orders, gain = list(permutations(range(players))), [0] * players
        for order in orders:
            before = 0
            for i in order:
                gain[i] += worth[before | 1 << i] - worth[before]
                before |= 1 << i
        assert [x * len(orders) for x in shapley_values(worth)] == gain


def fails(row, firsts):
    text = row[1] or ""
    words = text.encode().split()
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": (text in firsts) and (row[0] is None or firsts[text] < row[0])}


def test_every_order_equals_filtering_one_document_at_a_time(spark):
    rng = random.Random(7)
    many = [f"w{i}" for i in range(400)]      # made-up texts
    texts = [None, "", "SHOUT " * 300, "a b " * 150, "ü\x0bv\x85w " * 250]
    texts += [" ".join(rng.sample(many, rng.choice([150, 199, 200, 300]))) + rng.choice(["", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2])
              for _ in range(25)]
    docs = [(i, rng.choice(texts), rng.choice(["en", "fr", "", None])) for i in range(150)]
    docs += [docs[3], (None, docs[0][1], "en"), (None, "only without an id", "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)] + [(4, 1, 0), (None, 1, 1)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, quality int")
    found = audit_corpus(frame.repartition(3), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))

    firsts = {}
    for i, text, _ in docs:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, bad in labels if bad == 1 and i is not None}
    expected, shares = {}, Counter()
    for part in {d[2] or "" for d in docs}:
        rows = [(d, fails(d, firsts)) for d in docs if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [d for d, failed in left if failed[name]]
                left = [(d, failed) for d, failed in left if not failed[name]]
                failing = sum(failed[name] for _, failed in rows)
                shares[part, name] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), failing - len(gone), sum(f[name] and sum(f.values()) == 1 for _, f in rows),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone))
    rows = found.collect()
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                             "toxic_lost", "shapley"]
    assert {tuple(r[:3]): tuple(r[3:9]) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_corpus(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
