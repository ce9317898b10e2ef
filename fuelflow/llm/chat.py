"""Chat transcripts as canonical turns, with roles recovered by a hidden Markov model.

A text may be one turn, or a transcript of several that somebody pasted or a crawler saved as one. Each text is cut into
parts at the lines that start with a speaker marker ("User:", "**Assistant**:"). Hidden is who speaks in a part, and
whether its text is a transcript at all: in *prose*, all parts belong to one speaker and a marker is just a word; in a
*transcript*, each marker starts a turn. What shows is the role given with the text, the marker, and what the part
looks like (its length and whether it asks). How roles follow each other and what their parts look like is counted over
all texts. Viterbi's algorithm then finds the most likely speakers of each conversation, so that a missing or wrong
role is settled by its neighbours, and one "Question:" in an answer does not cut it.

Conversations are decoded in chunks of bounded length. A first pass finds the best score from each state before a
chunk to each state at its end, the chunks' tables are chained, and a second pass decodes every chunk between
known states. So a conversation of any length is spread over many tasks. Texts themselves take no part in this.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fuelflow.llm.storage import store
from fuelflow.operators.windows import chunked_row_number

ROLES = ("system", "user", "assistant")
CHUNK_PARTS = 512
ROLE_TRUST = 0.97               # how often a given role, or a marker in a transcript, is right
TRANSCRIPTS = 0.02              # share of transcripts among texts with a role ...
UNKNOWN_TRANSCRIPTS = 0.5       # ... and among texts without
NAMES_IN_PROSE = 0.05           # how often a part of prose starts with the name of a speaker ...
WORDS_IN_PROSE = 0.5            # ... or with a common word that can also mark one

# Spellings of speaker markers, lower-cased: names, and words that are also common at the start of a line.
SPEAKERS = {
    "system": ["system", "sys", "developer"],
    "user": ["user", "human", "customer", "prompter"],
    "assistant": ["assistant", "ai", "bot", "gpt", "agent", "chatbot"],
}
COMMON_WORDS = {"system": ["instructions"], "user": ["question", "q", "me"], "assistant": ["answer", "a", "model"]}

_SPELLINGS = "|".join(word for table in (SPEAKERS, COMMON_WORDS) for words in table.values() for word in words)
_MARKER = rf"^[ \t]*[*#<\[|]*[ \t]*({_SPELLINGS})[ \t]*[*>\]|]*[ \t]*:[* \t]*"
_SHAPES = 8

# States are the roles in prose, then the roles in a transcript. The last row of a table stands for the start.
_N = len(ROLES)
START = 2 * _N


def _role_of(name: Column) -> Column:
    """The index of the role that a marker names, else NULL."""
    name = F.lower(F.trim(name))
    return F.coalesce(*(F.when(name.isin(SPEAKERS[r] + COMMON_WORDS[r]), i) for i, r in enumerate(ROLES)))


def _parts(text: Column) -> Column:
    return F.split(text, f"(?im)(?={_MARKER})")


def _observed(texts: DataFrame) -> DataFrame:
    """What the model sees of every part of the ``texts``, and what orders them; no whole texts."""
    word = F.lower(F.regexp_extract("piece", f"(?i){_MARKER}", 1))
    common = word.isin([w for words in COMMON_WORDS.values() for w in words])
    shape = F.least(F.floor(F.log2(F.length("piece") + 1) / 3), F.lit(3)) * 2 + F.btrim("piece", F.lit(" \t\r\n")).endswith("?").cast("int")
    return texts.select("conv", "turn", "row", _role_of(F.col("given").cast("string")).alias("told"),
                        F.substring("text", 1, 100).alias("start"), F.xxhash64("text", F.col("given").cast("string")).alias("digest"),
                        F.posexplode(_parts(F.col("text"))).alias("part", "piece")).select(
        "conv", "turn", "row", "part", "start", "digest", "told", _role_of(word).alias("marker"), common.alias("common"),
        shape.cast("int").alias("shape"))


def _in_chunks(observed: DataFrame) -> DataFrame:
    """``observed`` with the ``place`` of every part in its conversation and its ``chunk`` of up to ``CHUNK_PARTS`` parts."""
    # The start of a text and a hash order texts that share a turn number; the row number parts equal ones.
    order = [F.col("turn").asc_nulls_first(), *(F.col(c).asc() for c in ("start", "digest", "row", "part"))]
    placed = chunked_row_number(observed, ["conv"], order, "place")
    return placed.drop("start", "digest", "turn").withColumn("chunk", F.floor((F.col("place") - 1) / CHUNK_PARTS))


Model = tuple[np.ndarray, np.ndarray, np.ndarray]


def _model(seen: DataFrame) -> Model:
    """Log probabilities: of the first role, of the next role given the last, of the shape given the role."""
    known = (seen.where("part = 0 or told is null").withColumn("role", F.coalesce("told", "marker"))
             .where("role is not null").select("conv", "place", "role", "shape"))
    shapes = np.ones((_N, _SHAPES))
    for role, shape, n in known.groupBy("role", "shape").count().collect():        # at most 3 x 8 rows
        shapes[role, shape] += n
    following = known.select(F.col("conv").alias("same"), (F.col("place") + 1).alias("next"), F.col("role").alias("last"))
    steps = (known.join(following, F.col("conv").eqNullSafe(F.col("same")) & (F.col("place") == F.col("next")), "left")
             .where("last is not null or place = 1").groupBy("last", "role").count().collect())      # at most 4 x 3 rows
    first, then = np.ones(_N), np.ones((_N, _N))
    for last, role, n in steps:
        if last is None:
            first[role] += n
        else:
            then[last, role] += n
    return tuple(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (first, then, shapes))


def _hint(role: int | None) -> np.ndarray:
    """Log probability, for each role, that it is called ``role``."""
    if role is None:
        return np.zeros(_N)
    return np.log(np.where(np.arange(_N) == role, ROLE_TRUST, (1 - ROLE_TRUST) / (_N - 1)))


def moves(model: Model, opens: bool, told: int | None, marker: int | None, common: bool, shape: int) -> np.ndarray:
    """Log probability of a part in each state, given the state before it or the start.

    ``opens`` tells whether it is the first part of its text, ``told`` is the role given with the text, ``marker`` the
    role that the part's marker names and ``common`` whether that marker is a common word.
    """
    first, then, shapes = model
    prose, transcript = _hint(told if opens else None), _hint(told if opens and marker is None else marker)
    if marker is not None:
        prose = prose + np.log(WORDS_IN_PROSE if common else NAMES_IN_PROSE)
        if opens and told is not None:      # the role given with a transcript says nothing about its first speaker
            transcript = transcript - np.log(_N)
    if opens:
        share = UNKNOWN_TRANSCRIPTS if told is None else TRANSCRIPTS
        step = np.vstack([then, then, first])
        table = np.hstack([step + np.log(1 - share), step + np.log(share)])
    else:
        table = np.full((START + 1, START), -np.inf)
        table[range(_N), range(_N)] = 0.0
        table[_N:START, _N:] = then
    return table + np.concatenate([prose + shapes[:, shape], transcript + shapes[:, shape]])


Part = tuple[bool, int | None, int | None, bool, int]
Moves = Callable[..., np.ndarray]


def viterbi(table_of: Moves, parts: list[Part], before: int = START, end: int | None = None) -> list[int]:
    """The most likely states of consecutive parts, between the given states. ``table_of`` is ``moves`` with its model."""
    scores, back = table_of(*parts[0])[before], []
    for part in parts[1:]:
        paths = scores[:, None] + table_of(*part)[:START]
        back.append(paths.argmax(axis=0))
        scores = paths.max(axis=0)
    states = [int(scores.argmax()) if end is None else end]
    for best in reversed(back):
        states.append(int(best[states[-1]]))
    return states[::-1]


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Runs of rows with equal keys in a sorted partition, also across batches."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda r: tuple(r[k] for k in keys))


def _part(row: dict) -> Part:
    return row["part"] == 0, row["told"], row["marker"], row["common"], row["shape"]


def _chunk_tables(batches: Iterator[pa.RecordBatch], model: Model, conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Best score of each chunk from each state before it (the start last) to each state of its last part."""
    table_of = cache(partial(moves, model))
    for (conv, chunk), run in _runs(batches, ["conv", "chunk"]):
        table = table_of(*_part(next(run)))
        for row in run:
            table = (table[:, :, None] + table_of(*_part(row))[None, :START]).max(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array([conv], conv_type), pa.array([chunk]), pa.array([table.ravel().tolist()])],
                                         names=["conv", "chunk", "table"])


def _chained(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The states before and at the end of each chunk, from the chunks' tables in order. Keeps six bytes a chunk."""
    for (conv,), run in _runs(batches, ["conv"]):
        scores, back = np.array(next(run)["table"]).reshape(START + 1, START)[START], bytearray()
        for row in run:
            paths = scores[:, None] + np.array(row["table"]).reshape(START + 1, START)[:START]
            back += paths.argmax(axis=0).astype(np.uint8).tobytes()
            scores = paths.max(axis=0)
        ends = np.empty(len(back) // START + 2, np.int64)
        ends[0], ends[-1] = START, scores.argmax()
        for chunk in range(len(ends) - 2, 0, -1):
            ends[chunk] = back[(chunk - 1) * START + ends[chunk + 1]]
        for at in range(0, len(ends) - 1, 10_000):
            chunks = np.arange(at, min(at + 10_000, len(ends) - 1))
            yield pa.RecordBatch.from_arrays([pa.array([conv] * len(chunks), conv_type), pa.array(chunks), pa.array(ends[chunks]),
                                              pa.array(ends[chunks + 1])], names=["conv", "chunk", "before", "end"])


def _decoded(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """The turns: one for each text in prose, one for each part of a transcript."""
    table_of = cache(partial(moves, model))
    for _, run in _runs(batches, ["conv", "chunk"]):
        rows = list(run)        # at most CHUNK_PARTS
        before = START if rows[0]["before"] is None else rows[0]["before"]
        states = viterbi(table_of, [_part(r) for r in rows], before, rows[0]["end"])
        turns = [(r["row"], r["part"], ROLES[s % _N], s >= _N) for r, s in zip(rows, states, strict=True) if s >= _N or r["part"] == 0]
        if turns:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*turns, strict=True), (pa.int64(), pa.int32(), pa.string(), pa.bool_()), strict=True)],
                names=["row", "part", "role", "transcript"])


def canonical_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """Every turn with its recovered role and its canonical form; a transcript within one text gives several rows.

    Returns ``conv``, ``turn``, ``part`` (0, or the number of the turn within a transcript), ``given`` (the role as it came),
    ``role`` and ``rendered`` (``<|role|>``, the text, ``<|end|>``). The rendered turns of a conversation, in order, are its
    transcript. Speaker markers are removed only where they start a turn.

    A NULL text is empty. Turns without a number come first; turns that share one are ordered by the start of their
    text. Turns without a conversation are judged as one conversation.
    """
    texts = store(turns.select(
        F.monotonically_increasing_id().alias("row"), F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.col(role_col).alias("given"), F.btrim(F.coalesce(F.col(text_col), F.lit("")), F.lit(" \t\r\n")).alias("text")), "chat")
    seen = store(_in_chunks(_observed(texts)), "chat")
    model = _model(seen)
    order = ["conv", "chunk", "place"]
    conv_type = seen.schema["conv"].dataType.simpleString()
    arrow_type = to_arrow_type(seen.schema["conv"].dataType)

    # Only conversations of several chunks need their chunks chained.
    long = store(seen.where("chunk > 0").select(F.col("conv").alias("same")).distinct(), "chat")
    tables = (seen.join(long, F.col("conv").eqNullSafe(F.col("same")), "left_semi").repartition("conv", "chunk")
              .sortWithinPartitions(*order)
              .mapInArrow(partial(_chunk_tables, model=model, conv_type=arrow_type), f"conv {conv_type}, chunk long, table array<double>"))
    borders = store(tables.repartition("conv").sortWithinPartitions("conv", "chunk").mapInArrow(
        partial(_chained, conv_type=arrow_type), f"conv {conv_type}, chunk long, before long, end long")
        .withColumnsRenamed({"conv": "same", "chunk": "across"}), "chat")
    decoded = (seen.join(borders, F.col("conv").eqNullSafe(F.col("same")) & (F.col("chunk") == F.col("across")), "left")
               .drop("same", "across").repartition("conv", "chunk").sortWithinPartitions(*order)
               .mapInArrow(partial(_decoded, model=model), "row long, part int, role string, transcript boolean"))

    # The turns of a text are no more than its parts, so they fit where the text does.
    found = decoded.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("part", "role", "transcript"))).alias("found"))
    pieces = F.when(F.col("found")[0]["transcript"], _parts(F.col("text"))).otherwise(F.array("text"))
    spoken = F.zip_with(pieces, "found", lambda piece, turn: F.struct(turn["part"].alias("part"), turn["role"].alias("role"), F.btrim(
        F.when(turn["transcript"], F.regexp_replace(piece, f"(?i){_MARKER}", "")).otherwise(piece), F.lit(" \t\r\n")).alias("said")))
    return (texts.join(found, "row").select("conv", "turn", "given", F.inline(spoken)).select(
        "conv", "turn", "part", "given", "role",
        F.concat(F.lit("<|"), "role", F.lit("|>\n"), "said", F.lit("\n<|end|>\n")).alias("rendered")))
