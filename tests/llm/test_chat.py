"""Speaker roles and turns of small made-up conversations."""

from __future__ import annotations

import random
from functools import partial
from itertools import product

import numpy as np

from fuelflow.llm.chat import CHUNK_PARTS, START, _in_chunks, _observed, canonical_turns, moves, viterbi

SCHEMA = "conv_id long, turn long, role string, text string"


def spoken(rows):
    """(role, text) of the canonical turns, in order."""
    return [(r.role, r.rendered.removeprefix(f"<|{r.role}|>\n").removesuffix("\n<|end|>\n")) for r in sorted(rows, key=lambda r: (r.turn, r.part))]


def test_roles(spark):
    # Made-up turns: two roles are missing and one conversation is longer than a chunk.
    rows = [(1, 0, "user", "hi"), (1, 1, None, "hello"), (1, 2, None, "Human: thanks"), (1, 3, "assistant", None), (None, 0, "user", "x"),
            (2, None, "USER", ""), (2, None, "USER", "")]
    rows += [(3, i, None if i % 7 == 3 else ["user", "assistant"][i % 2], f"turn {i}") for i in range(1500)]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = canonical_turns(turns).collect()
    assert len(got) == len(rows)
    assert spoken(r for r in got if r.conv == 1) == [("user", "hi"), ("assistant", "hello"), ("user", "thanks"), ("assistant", "")]
    assert all(r.role == ["user", "assistant"][r.turn % 2] for r in got if r.conv == 3)
    assert canonical_turns(turns.limit(0)).count() == 0


def test_transcripts_are_cut_and_prose_is_not(spark):
    # Made-up turns: transcripts saved as one text, and prose in which a line starts like a marker.
    transcript = "User: hi\nfriend\nAssistant: hello\n\n**User**: bye?"
    long = "".join(f"{'Human' if i % 2 else 'AI'}: line {i}\n" for i in range(1, 1401))
    prose = ["Question: what is it?", "Two notes.\nModel: the old one.\nAnswer: none.", "An agent: that is what I need"]
    rows = [(1, 0, "user", transcript), (2, 0, None, f"\n {transcript}"), (3, 0, None, long)]
    rows += [(4, i, "assistant" if i % 2 else "user", prose[i // 2] if i % 2 else "Tell me") for i in range(6)]
    got = canonical_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    for conv in (1, 2):
        assert spoken(r for r in got if r.conv == conv) == [("user", "hi\nfriend"), ("assistant", "hello"), ("user", "bye?")]
    assert spoken(r for r in got if r.conv == 3) == [("user" if i % 2 else "assistant", f"line {i}") for i in range(1, 1401)]
    assert spoken(r for r in got if r.conv == 4) == [("assistant", prose[i // 2]) if i % 2 else ("user", "Tell me") for i in range(6)]


def test_viterbi_equals_a_search_over_all_sequences():
    rng, numbers = random.Random(3), np.random.default_rng(3)
    for _ in range(40):
        model = tuple(np.log(numbers.dirichlet(np.ones(n), size)) for n, size in ((3, None), (3, 3), (8, 3)))
        parts = [(i == 0 or rng.random() < 0.5, rng.choice([None, 0, 1, 2]), rng.choice([None, 0, 1, 2]), rng.random() < 0.3, rng.randrange(8))
                 for i in range(4)]
        tables = [moves(model, *p) for p in parts]
        score = {path: sum(t[a, b] for t, a, b in zip(tables, (START, *path), path)) for path in product(range(START), repeat=4)}
        assert np.isclose(score[tuple(viterbi(partial(moves, model), parts))], max(score.values()))
        end = rng.randrange(3)
        found = viterbi(partial(moves, model), parts, end=end)
        assert np.isclose(score[tuple(found)], max(s for path, s in score.items() if path[-1] == end))


def test_chunks_are_bounded(spark):
    # Made-up turns: rows without a conversation, rows without a number, and transcripts that share a conversation.
    rows = [(None, i, None if i % 7 == 3 else ["user", "assistant"][i % 2], f"turn {i}") for i in range(1300)]
    rows += [(1, None, "user", "same")] * 1100 + [(2, i % 3, "user", f"text {i}") for i in range(1100)]
    turns = spark.createDataFrame(rows, SCHEMA)
    texts = turns.selectExpr("monotonically_increasing_id() as row", "conv_id as conv", "turn", "role as given", "text")
    chunks_of = _in_chunks(_observed(texts)).groupBy("conv", "chunk").count().collect()
    assert sum(r["count"] for r in chunks_of) == len(rows) and max(r["count"] for r in chunks_of) == CHUNK_PARTS
    got = canonical_turns(turns).collect()
    assert len(got) == len(rows) and {r.role for r in got if r.conv == 1} == {"user"}
    assert sorted(r.turn for r in got if r.conv is None) == list(range(1300))
