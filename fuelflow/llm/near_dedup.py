"""Near-duplicate documents by HyperMinHash sketches.

1. Every document gets one register per hash function: the number of leading zeros of the smallest
   hash value plus the next ten bits, 16 bits in all. Documents with equal shingle sets form one
   class and go on as one row.
2. Bands of registers are the keys of the candidate search. In each bucket all members are compared
   with one centre, the member that shares most buckets, so a group of n copies costs n pairs, not n².
   A second pass looks at buckets whose members are not all connected yet, with an exact filter.
3. The share of equal registers, corrected for chance collisions of the short registers, estimates the
   similarity. Clearly dissimilar pairs stop there; the others are verified on their full shingle sets.
4. Connected components of the verified links are the groups.

With 40 bands of 6 registers a pair at similarity 0.8 is missed with a chance of about 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelflow.llm.components import connected_components
from fuelflow.llm.shingles import mix, shingle_sets, small_batches
from fuelflow.llm.storage import likely_rows, passing_tables, store

BANDS = 40
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
ESTIMATE_MARGIN = 0.16    # six standard errors of the estimate at similarity 0.8

_rng = np.random.default_rng(60_013)
_FACTORS = _rng.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)

SKETCH_SCHEMA = "id long, n_shingles long, set_digest binary, registers binary, bands array<long>"


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers (leading zeros, then mantissa bits) of a non-empty shingle set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for i in range(0, len(values), 512):
        np.minimum(low, (values[i:i + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=low)
    zeros = 32 - np.frexp(low.astype(np.float64))[1]
    mantissa = (low.astype(np.uint64) << (zeros + 1).astype(np.uint64) & np.uint64(2**32 - 1)) >> np.uint64(
        32 - MANTISSA_BITS)
    return (zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def collision_share(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Chance that a register of two disjoint sets of these sizes is equal.

    Two independent minima fall into the same cell of the register grid. A minimum of n values lies in
    the octave with z leading zeros with a chance of about exp(-n / 2^(z+1)) - exp(-n / 2^z), and an
    octave has 2^10 cells.
    """
    z = np.arange(33, dtype=np.float64)[:, None]
    in_octave = [np.exp(-n / 2.0**(z + 1)) - np.exp(-n / 2.0**z) for n in (n_a, n_b)]
    return (in_octave[0] * in_octave[1]).sum(axis=0) / 2**MANTISSA_BITS


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_digest", pa.binary()),
                        ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))])
    weights = mix(np.arange(1, BAND_REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(1000, 1000 + BANDS, dtype=np.uint64))
    for batch in small_batches(batches):
        sizes, digests, registers, bands = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), words):
            sizes.append(len(shingles))
            if len(shingles):
                r = registers_of(shingles)
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                registers.append(r.tobytes())
                keys = (r.reshape(BANDS, BAND_REGISTERS) * weights).sum(axis=1, dtype=np.uint64)
                bands.append(mix(keys + salts).view(np.int64))
            else:
                digests.append(None)
                registers.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(x, t.type) for x, t in
                                   zip((sizes, digests, registers, bands), list(schema)[1:], strict=True))],
            schema=schema)


def _shingle_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _listed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
        digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        listed = pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("component"), pa.array(map(len, sets), pa.int64()),
             pa.array(digests, pa.binary()), pa.array(sets, pa.list_(pa.int64()))],
            names=["id", "component", "n", "set_digest", "shingles"])
        own = [d in known for d, known in zip(digests, batch.column("digests").to_pylist(), strict=True)]
        yield listed.filter(pa.array(own, pa.bool_()))


def _estimated(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for c in ("registers_a", "registers_b"))
        chance = collision_share(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("n_a", "n_b")))
        similarity = ((a == b).mean(axis=1) - chance) / (1 - chance)
        keep = pa.array(similarity >= threshold - ESTIMATE_MARGIN)
        yield batch.select(["a", "b"]).filter(keep)


def _verified(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
            u, v = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            common = len(np.intersect1d(u, v, assume_unique=True))
            keep.append(100 * common >= percent * (len(u) + len(v) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose ``words``-word shingle sets overlap by ``percent`` percent or more.

    Returns one row per input row: ``id``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links, itself included) and ``kept`` (the row's id is its component's).

    Texts without words (NULL included) link with nothing; texts shorter than a shingle count as one
    shingle. Each row is judged by its own text, also when an id repeats; different texts whose groups of
    equal sets have the same smallest id count as linked. A NULL id is never linked and always kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with passing_tables(docs.sparkSession):
        sizes, groups = _grouped(texts, words, percent)
    return (sizes.join(groups, "set_digest", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def _grouped(texts: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The set size and digest of every text, and the component of every digest; both stored to last."""
    sketches = store(texts.mapInArrow(partial(_sketch, words=words), SKETCH_SCHEMA), "near-dedup")
    sizes = store(sketches.select("id", "n_shingles", "set_digest"), "near-dedup", lasting=True)
    classes = store(
        sketches.where("id is not null and n_shingles > 0").groupBy("set_digest")
        .agg(F.min("id").alias("node"), F.min("n_shingles").alias("n"), F.min("registers").alias("registers"),
             F.min("bands").alias("bands")), "near-dedup")

    members = classes.select("node", "n", F.explode("bands").alias("key"))
    crowded = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    live = store(members.join(store(crowded, "near-dedup"), "key"), "near-dedup")

    tested = store(_centre_pairs(live, percent), "near-dedup")
    links = _confirm(tested, classes, texts, words, percent)
    labels = connected_components(links)
    rest = _open_pairs(live, labels, classes, texts, words, percent).join(tested, ["a", "b"], "left_anti")
    more = _confirm(rest, classes, texts, words, percent)
    labels = connected_components(links.union(more))
    return sizes, store(classes.select("set_digest", "node").join(labels, "node", "left")
                        .select("set_digest", F.coalesce("component", "node").alias("component")), "near-dedup", lasting=True)


def _centre_pairs(live: DataFrame, percent: int) -> DataFrame:
    """Every bucket member paired with the bucket's centre: the member with the most company in all buckets."""
    company = store(live.groupBy("node").agg(F.sum("size").alias("company")), "near-dedup")
    centres = (live.join(company, "node").groupBy("key")
               .agg(F.max(F.struct("company", "node", "n")).alias("centre")))
    pairs = live.join(store(centres, "near-dedup"), "key").select(
        F.col("node").alias("x"), F.col("n").alias("n_x"), F.col("centre.node").alias("y"),
        F.col("centre.n").alias("n_y"))
    return _distinct_pairs(pairs, percent)


def _open_pairs(live: DataFrame, labels: DataFrame, classes: DataFrame, texts: DataFrame, words: int,
                percent: int) -> DataFrame:
    """Possible links between documents that share a bucket with a different component.

    The shingles of these documents are ordered by frequency, rarest first. In a linked pair the first common
    shingle stands so early in both that enough others can follow (prefix and positional filter). Copies that
    differ too much start with shingles of their own and meet nobody, however large their group is. Every set is
    listed once, however many rows have it, because repeats would shift the places.
    """
    labelled = store(live.join(labels, live.node == labels.node, "left")
                     .select("key", live.node, "n", F.coalesce("component", live.node).alias("component")),
                     "near-dedup")
    mixed = store(labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high").select("key"), "near-dedup")
    nodes = store(labelled.join(mixed, "key", "left_semi").groupBy(F.col("node").alias("id"))
                  .agg(F.min("component").alias("component")), "near-dedup")
    own = store(classes.join(nodes, classes.node == nodes.id).groupBy("id", "component")
                .agg(F.collect_set("set_digest").alias("digests")), "near-dedup")
    listed = store(likely_rows(texts, own).join(own, "id").select("id", "component", "digests", "text")
                   .mapInArrow(partial(_listed, words=words),
                               "id long, component long, n long, set_digest binary, shingles array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "near-dedup")
    repeated = store(listed.groupBy("set_digest").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
                     .where("rows > 1").select("set_digest", "first"), "near-dedup")
    shingles = (listed.join(repeated, "set_digest", "left").where("first is null or row = first")
                .select("row", "id", "component", "n", F.explode("shingles").alias("shingle")))
    common = store(shingles.groupBy("shingle").agg(F.count("*").alias("documents")), "near-dedup")
    placed = shingles.join(common, "shingle").withColumn(
        "place", F.row_number().over(Window.partitionBy("row").orderBy("documents", "shingle")))
    prefix = store(placed.where(f"documents > 1 and 100 * (n - place + 1) >= {percent} * n")
                   .select("shingle", F.col("id").alias("x"), F.col("n").alias("n_x"), "component", "place"), "near-dedup")
    other = prefix.select("shingle", F.col("x").alias("y"), F.col("n_x").alias("n_y"), F.col("component").alias("other"),
                          F.col("place").alias("place_y"))
    pairs = prefix.join(other, "shingle").where(
        "component <> other and x < y and "
        f"{100 + percent} * (least(n_x - place, n_y - place_y) + 1) >= {percent} * (n_x + n_y)")
    return _distinct_pairs(pairs, percent)


def _distinct_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Each pair once, smaller node first; sets whose sizes alone rule a link out are left away."""
    return (pairs.where(f"x <> y and 100 * least(n_x, n_y) >= {percent} * greatest(n_x, n_y)")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())


def _confirm(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose registers suggest a link and whose full shingle sets prove it."""
    sides = {s: classes.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"),
                               F.col("registers").alias(f"registers_{s}")) for s in ("a", "b")}
    likely = store(pairs.join(sides["a"], "a").join(sides["b"], "b")
                   .mapInArrow(partial(_estimated, threshold=percent / 100), "a long, b long"), "near-dedup")
    nodes = store(likely.select(F.col("a").alias("id")).union(likely.select("b")).distinct(), "near-dedup")
    sets = store(likely_rows(texts, nodes).join(nodes, "id", "left_semi")
                 .mapInArrow(partial(_shingle_rows, words=words), "id long, shingles binary"), "near-dedup")
    sides = {s: sets.select(F.col("id").alias(s), F.col("shingles").alias(f"shingles_{s}")) for s in ("a", "b")}
    return store(likely.join(sides["a"], "a").join(sides["b"], "b")
                 .mapInArrow(partial(_verified, percent=percent), "a long, b long"), "near-dedup")
