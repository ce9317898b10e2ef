"""Personal data, encoding, packing, licences, URLs and quality on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fuelflow.llm import shingles
from fuelflow.llm.encoding import Encoder, chunks, decode_documents, encode_documents, encoding_digests
from fuelflow.llm.packing import pack_documents, plan_packs
from fuelflow.llm.personal_data import find_spans, in_order, mask_personal_data, personal_data, plain_spans
from fuelflow.llm.quality import document_quality, fit_classifier, keep_good
from fuelflow.llm.url_trust import Rule, judge_urls

TEXTS = [None, "", "   ", "Hello, World! it's 12 o'clock", "naïve café\n\n\tx  y", "<|endoftext|> a<|endoftext|>b", "\x1c \x85 \xa0 z",
         "Ünï-cödé 漢字 😀 test " * 300, "same words again " * 4000, "a" * 30_000]


def tokenizer(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_plain_spans_equal_backtracking_patterns():
    rng = random.Random(1)
    # Made-up fragments that combine into addresses and numbers.
    parts = ["a", "@", ".", "1", "2", "0", " ", "-", "+", "_", "(", "é", "11", "a@b.c", "4111 1111 1111 1111", " 1.2.3.4"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        checks = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
                  ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) < 256),
                  ("card", r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
                  ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
        expected = [(*m.span(), kind) for kind, pattern, ok in checks for m in re.finditer(pattern, text) if ok(m)]
        assert plain_spans(text) == in_order(expected), text


@pytest.mark.parametrize(("text", "hidden"), [    # made-up addresses and numbers
    ("mail john (dot) doe [at] example (dot) com now", "john (dot) doe [at] example (dot) com"),
    ("write to ann at example dot org!", "ann at example dot org"),
    ("call plus four one five five five five two six seven one today", "plus four one five five five five two six seven one"),
    ("ask john.doe at example dot com", "john.doe at example dot com"), ("or john dot doe at example dot com", "john dot doe at example dot com"),
    ("phone: plus 420 123 456 789", "plus 420 123 456 789"),
    ("so plus four two zero, one two three, four five six", "plus four two zero, one two three, four five six"),
    ("x ｊohn＠example．com x", "ｊohn＠example．com"), ("host 10 dot 0 dot 0 dot 1.", "10 dot 0 dot 0 dot 1"),
    ("a jo​hn@exa​mple.com", "jo​hn@exa​mple.com"),
])
def test_disguised_identifiers_map_to_source_spans(text, hidden):
    assert hidden in [text[a:b] for a, b, _ in find_spans(text)[1]]


def test_ordinary_prose_has_no_disguises():
    for text in ("We met at noon. One, two, and done.", "Il est à Paris dot le de at.", "at one point (at) last",
                 "60 plus 1 000 000 000 more", "see you at noon dot com is dead", "It was boring at home dot and then some"):
        assert find_spans(text) == ([], [])


def test_personal_data_rows_and_masks(spark):
    rows = [(1, "a@b.co and 1.2.3.4", 5), (2, None, None), (None, "", 1), (1, "1" * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = personal_data(docs).collect()
    assert [(r.id, r.n_email, r.n_ip, r.spans) for r in got] == [
        (1, 1, 1, "email:0:6,ip:11:18"), (2, 0, 0, ""), (None, 0, 0, ""), (1, 0, 0, "")]
    assert got[0].plain_sha256 == sha256(b"email:0:6,ip:11:18").hexdigest()
    assert [r.text for r in mask_personal_data(docs).collect()] == ["[EMAIL] and [IP]", None, "", "1" * 100_000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_tokenizer(spark, name):
    rng = random.Random(2)
    shared = " ".join(rng.choice(["don't", "we", "12", "alpha,", "béta", "\n", " "]) for _ in range(900))
    texts = TEXTS + [shared, "intro " + shared, shared + " 's end", "\n\n".join([shared] * 3)]
    whole = Tokenizer.from_file(tokenizer(name))
    expected = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = encode_documents(docs, tokenizer(name))
    dtype = Encoder(tokenizer(name)).dtype
    got = {r.id: np.frombuffer(r.ids, dtype).tolist() for r in encoded.collect()}
    assert got == dict(enumerate(expected))
    decoded = {r.id: r.text for r in decode_documents(encoded, tokenizer(name)).collect()}
    assert decoded == {i: whole.decode(ids, skip_special_tokens=False) for i, ids in enumerate(expected)}
    for r in encoding_digests(docs, tokenizer(name)).collect():
        assert r.n_tokens == len(expected[r.id])
        assert r.ids_sha256 == sha256(" ".join(map(str, expected[r.id])).encode()).hexdigest()
        assert r.decoded_sha256 == sha256(decoded[r.id].encode()).hexdigest()


def test_chunks_follow_content():
    rng = random.Random(4)
    passage = " ".join(str(rng.random()) for _ in range(2000)).encode()
    a, b = chunks(b"x y " + passage), chunks(b"something else " + passage)
    assert b"".join(a) == b"x y " + passage and len(set(a) & set(b)) >= len(a) - 2 > 5


def test_packing_covers_every_token_once(spark):
    texts = TEXTS + ["word " * n for n in (1, 100, 100, 100, 2046, 2047, 2048, 4095, 9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    pieces = pack_documents(docs, tokenizer(), end_id=1).collect()
    whole = Tokenizer.from_file(tokenizer())
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p for p in pieces if p.id == i), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 2048 and sum(2048 - n for n in sequences.values()) < 2048


def test_plan_is_small_and_full():
    histogram = Counter((np.random.default_rng(1).lognormal(6, 1, 100_000).astype(int) % 2048).tolist())
    plan, sequences = plan_packs(histogram)
    assert len(plan) < 20_000 and 0 <= sequences * 2048 - sum(n * length for length, n in histogram.items()) < 2048


def test_url_rules_and_trust(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "bad.com", "/"), Rule("block", "x.net", "/es/")]
    rows = [(1, "http://A.Com/x?q#f", '<a href="http://friend.org/">'), (2, "https://www.bad.com/", None), (3, "no scheme", None),
            (4, None, None), (5, "http://notbad.com/", ""), (6, "http://com", ""), (7, "http://lure.org/a", '<a href="//WWW.bad.com/q">'),
            (8, "http://friend.org/", ""), (9, "http://x.net/es/1", ""), (9, "http://x.net/es/1", "")]
    got = {r.id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == [
        ("a.com", "/x", "com/", "allow"), ("www.bad.com", "/", "bad.com/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("notbad.com", "/", "com/", "allow"), ("com", "", None, "allow"), ("lure.org", "/a", None, "block"),
        ("friend.org", "/", None, "allow"), ("x.net", "/es/1", "x.net/es/", "block")]
    assert got[8].trust > 0.1 and got[7].distrust > 0.1 and got[8].distrust == got[7].trust == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), rules).count() == 0


def test_links_elsewhere_change_no_verdict(spark):
    rules = [Rule("allow", "good.org", "/"), Rule("block", "bad.org", "/"), Rule("block", "net", "/es/")]
    rows = [(i, f"http://x.net/{'es' if i < 8 else 'en'}/{i}", "") for i in range(10)] + [
        (10, "http://bad.org/", ""), (11, "http://good.org/", ""), (12, "http://plain.org/", "")]
    link = [(20, "http://one.org/", '<a href="http://two.org/">')]
    lures = [(30 + i, f"http://lure{i}.org/", '<a href="http://bad.org/">') for i in range(5)]
    found = [{r.id: r.verdict for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
             for pages in (rows, rows + link, rows + link + lures)]
    assert found[0] == {i: "block" if i < 11 else "allow" for i in range(13)}
    assert found[1] == found[0] | {20: "allow"}
    assert found[2] == found[1] | {30 + i: "block" for i in range(5)}


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    model = fit_classifier(docs, good.where("doc_id % 2 = 0"))
    judged = document_quality(docs, model, F.col("source"), F.col("lang"))
    right = judged.join(good.where("doc_id % 2 = 1"), judged.id == good.doc_id).groupBy("good").agg(
        F.avg((F.col("kept") == F.col("good")).cast("double")).alias("right")).collect()
    assert judged.count() == docs.count()
    assert {r.good: r.right > (0.97 if r.good else 0.85) for r in right} == {True: True, False: True}


def test_site_record_sways_uncertain_documents(spark):
    docs = spark.createDataFrame([(i, "aaaa" if i % 2 or i < 2 else "!!!!", "good" if i % 2 else "bad", None) for i in range(400)] + [
        (900, "a!a!", "good", "x"), (901, "a!a!", "bad", "x"), (902, None, None, None)], "doc_id long, text string, host string, p string")
    labels = spark.createDataFrame([(i, bool(i % 2)) for i in range(400)], "doc_id long, good boolean")
    got = {r.id: r for r in document_quality(docs, fit_classifier(docs, labels), F.col("host"), F.col("p")).collect()}
    assert len(got) == 403 and got[900].score > got[901].score and got[900].text_score == got[901].text_score
    clashing = docs.withColumn("site", F.lit(1)).withColumn("evidence", F.lit(2))
    kept = keep_good(clashing, fit_classifier(docs, labels), F.col("host"), F.col("p"))
    assert kept.columns == clashing.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    nothing = fit_classifier(docs, labels.where("good"))
    assert document_quality(docs.limit(0), nothing, F.col("host"), F.col("p")).count() == 0


def test_pipeline_stages_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("kept", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns and 0 < result.count() <= docs.count()
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 50


def test_small_batches_keep_rows_and_order(monkeypatch):
    monkeypatch.setattr(shingles, "BATCH_BYTES", 10)
    texts = ["abc", None, "", "é" * 30, "defg", "hijk", "lm", "nop", ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(9)), pa.array(texts)], names=["id", "text"])
    parts = list(shingles.small_batches(iter([batch.slice(0, 0), batch.slice(1), batch])))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts[1:] + texts
    assert all(p.num_rows == 1 or sum(len((t or "").encode()) for t in p.column("text").to_pylist()) <= 10 for p in parts)
    sets = [s.tolist() for p in parts for s in shingles.shingle_sets(p.column("text"), 1)]
    assert sets == [s.tolist() for c in (batch.slice(1), batch) for s in shingles.shingle_sets(c.column("text"), 1)]
