"""BPE encoding of whole corpora with reuse of content that documents share.

Texts are cut where a rolling hash over the last eight bytes meets a fixed pattern, so that equal
passages yield equal chunks wherever they stand. The chunks that occur in most documents are encoded once
and sent to all tasks as a dictionary of bounded size; a task encodes any other chunk once itself. Joins of
chunks are then checked by re-encoding the words around them. Where the result differs, the two chunks are
encoded again as one, until both sides agree.
"""

from __future__ import annotations

import os
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelflow.llm.storage import store

DICTIONARY_CHUNKS = 20_000      # with chunks of about 64 words, some 20 MB
SHARED_BYTES = 2048             # longer chunks, one in 100, are encoded where they occur
CACHED_WORDS = 600_000          # words a task remembers, and as many older ones
BLOCK_BYTES = 1 << 22           # text that a task encodes at once
_CUT_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CUT_BITS = np.uint64(58)       # one word in 64 ends a chunk
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PUNCTUATION = string.punctuation.encode()
_TAILS = [b".", b",", b"'", b"...", b"?!", b"$$$", b"%)", b"_", b"-"]
_CAPITALS = string.ascii_uppercase.encode()
_PROBES = ["one two", "A  b\n\tC", "it's 12 o'clock, isn't it?  ", "(x) <y> é ñ, ç\r\n- 3.14"]


def chunks(text: bytes) -> list[bytes]:
    """Cut UTF-8 text at content-defined places, always before a run of white space. Joined, they give the text."""
    raw = np.frombuffer(text, np.uint8)
    if len(raw) < 9:
        return [text] if text else []
    space = _SPACES[raw]
    at = np.flatnonzero(space[8:] & ~space[7:-1]) + 8
    window = np.lib.stride_tricks.sliding_window_view(raw, 8)[at - 8].copy().view(np.uint64).ravel()
    cuts = [0, *at[(window * _CUT_FACTOR) >> _CUT_BITS == 0].tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


class _Words(dict):
    """Ids by word, filled on demand. Words not used for long are forgotten."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def trim(self) -> None:
        if len(self) > CACHED_WORDS:
            self._older = dict(self)
            self.clear()


class Encoder:
    """A tokenizer that encodes repeated words or chunks once.

    Token ids travel as bytes, little-endian, two bytes each where the vocabulary allows it and else four.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"    # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        top = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.dtype = np.dtype("<u2" if top < 2**16 else "<u4")
        self._codes = [i.to_bytes(self.dtype.itemsize, "little") for i in range(top + 1)]
        self._words = _Words(self._encode_word)
        # Some tokenizers drop white space and never look across it. Their words can be encoded one by one.
        self.by_word = all(
            b"".join(self.encode_whole(p.encode().split())) == self.encode_whole([p.encode()])[0] for p in _PROBES)
        # Some also part a word from its closing punctuation, or fold capitals.
        self.by_stem = self.by_word and all(
            b"".join(self.encode_whole([b"word", tail])) == self.encode_whole([b"word" + tail])[0] for tail in _TAILS)
        self._fold = self.by_word and self.encode_whole([_CAPITALS]) == self.encode_whole([_CAPITALS.lower()])
        self._direct = self._fold and all(
            [t.id for t in self.tokenizer.model.tokenize(w)] == self.tokenizer.encode(w, add_special_tokens=False).ids
            for w in (_CAPITALS.decode().lower(), "the", "encodes", "zq"))
        self._added = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode_whole(self, texts: Iterable[bytes]) -> list[bytes]:
        """The ids of each text, straight from the tokenizer."""
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The same ids, reusing those of words seen before where the tokenizer allows it."""
        if not self.by_word:
            return self.encode_whole(texts)
        ids = self._words.__getitem__
        out = []
        for text in texts:
            out.append(b"".join(map(ids, self._folded(text).split())))
            self._words.trim()
        return out

    def _folded(self, text: bytes) -> bytes:
        """``text`` in lower case if that makes no difference. Added tokens are matched before any folding."""
        if not self._fold:
            return text
        low = text.lower()
        return text if any(token in low for token in self._added) else low

    def _encode_word(self, word: bytes) -> bytes:
        """The ids of one word. Closing punctuation is looked up apart from the rest if it is encoded apart."""
        if self.by_stem:
            stem = word.rstrip(_PUNCTUATION)
            # Some letters gain a combining mark when normalised, which the tokenizer joins to the punctuation.
            if len(stem) < len(word) and (stem.isalpha() or normalize("NFC", stem.decode()).lower().isalpha()):
                return self._words[stem] + self._words[word[len(stem):]]
        if self._direct and word.isalpha() and word.islower():     # needs no normalising
            return b"".join([self._codes[t.id] for t in self.tokenizer.model.tokenize(word.decode())])
        return self.encode_whole([word])[0]

    def joined(self, texts: list[bytes], known: dict[int, bytes]) -> list[bytes]:
        """The ids of each text, put together from its chunks; ``known`` has ids by chunk hash."""
        parts = [chunks(t) for t in texts]
        own = {x: known.get(xxhash.xxh3_64_intdigest(x)) for x in set().union(*parts)}
        new = [x for x, ids in own.items() if ids is None]
        own.update(zip(new, self.encode(new), strict=True))
        clean = self._clean_joins({(_last_word(a), _first_word(b)) for p in parts for a, b in zip(p, p[1:])})
        out = []
        for part in parts:
            ids, run = [], part[:1]
            for a, b in zip(part, part[1:]):
                if clean[_last_word(a), _first_word(b)]:
                    ids.append(own[run[0]] if len(run) == 1 else self._agreed(run))
                    run = [b]
                else:
                    run.append(b)
            if run:
                ids.append(own[run[0]] if len(run) == 1 else self._agreed(run))
            out.append(b"".join(ids))
        return out

    def _agreed(self, run: list[bytes]) -> bytes:
        """Ids of chunks that influence each other: encoded as one text."""
        return self.encode_whole([b"".join(run)])[0]

    def _clean_joins(self, joins: set[tuple[bytes, bytes]]) -> dict[tuple[bytes, bytes], bool]:
        """Whether two words encode to the same ids together as apart."""
        order = list(joins)
        together = self.encode_whole([a + b for a, b in order])
        sides = list({w for j in order for w in j})
        apart = dict(zip(sides, self.encode(sides), strict=True))
        return {j: ids == apart[j[0]] + apart[j[1]] for j, ids in zip(order, together, strict=True)}

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, self.dtype).tolist(), skip_special_tokens=False)


def _last_word(chunk: bytes) -> bytes:
    return chunk[len(chunk) - len(chunk.rsplit(None, 1)[-1]):] if chunk.strip() else chunk


def _first_word(chunk: bytes) -> bytes:
    """The white space at the start of a chunk and the word after it."""
    rest = chunk.lstrip()
    return chunk[:len(chunk) - len(rest) + len(rest.split(None, 1)[0])] if rest else chunk


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file; its memory of words lasts as long as the worker."""
    return Encoder(path)


def in_blocks(column: pa.Array) -> Iterator[list[bytes]]:
    """The UTF-8 texts of a column in blocks of bounded size. NULL is empty."""
    block, size = [], 0
    for text in column:
        block.append(bytes(text.as_buffer()) if text.is_valid else b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[int] = Counter()
        where: dict[int, int] = {}
        ids = iter(batch.column("row").to_pylist())
        for block in in_blocks(batch.column("text")):
            for text in block:
                row = next(ids)
                for key in {xxhash.xxh3_64_intdigest(x) for x in chunks(text) if len(x) <= SHARED_BYTES}:
                    counts[key] += 1
                    where.setdefault(key, row)
        keys = np.fromiter(counts, np.uint64, len(counts)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(list(counts.values()), pa.int64()), pa.array(list(where.values()), pa.int64())],
            names=["key", "documents", "row"])


def shared_chunks(docs: DataFrame, text_col: str, path: str, size: int = DICTIONARY_CHUNKS) -> dict[int, bytes]:
    """Token ids of the ``size`` chunks that occur in most documents (two at least), by chunk hash.

    All documents are counted. The limit bounds only what is sent to every task: chunks beyond it are encoded
    where they occur, with the same result.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    top = (rows.mapInArrow(_chunk_counts, "key long, documents long, row long").groupBy("key")
           .agg(F.sum("documents").alias("documents"), F.min("row").alias("row")).where("documents > 1")
           .orderBy(F.desc("documents"), "key").limit(size))
    top = store(top, "shared-chunks")
    wanted = {k % 2**64 for (k,) in top.select("key").collect()}
    if not wanted:
        return {}

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {k: x for block in in_blocks(batch.column("text")) for text in block for x in chunks(text)
                     if (k := xxhash.xxh3_64_intdigest(x)) in wanted}
            keys = np.fromiter(found, np.uint64, len(found)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(encoder(path).encode(list(found.values())), pa.binary())], names=["key", "ids"])

    holders = F.broadcast(top.select("row").distinct())    # at most ``size`` row numbers
    found = (rows.join(holders, "row", "left_semi").select("text").mapInArrow(encoded, "key long, ids binary")
             .dropDuplicates(["key"]))
    return {r.key % 2**64: bytes(r.ids) for r in found.toLocalIterator()}


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text as token ids: ``id``, ``n_tokens`` and ``ids`` (little-endian, two or four bytes each).

    No special tokens are added, nothing is truncated. A NULL text is empty and has no tokens.
    """
    known = docs.sparkSession.sparkContext.broadcast(shared_chunks(docs, text_col, path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _encoded_blocks(batches, path, known.value):
            sizes = [len(x) // encoder(path).dtype.itemsize for x in found]
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(found, pa.binary())],
                                             names=["id", "n_tokens", "ids"])

    return _identified(docs, id_col, text_col).mapInArrow(encoded, "id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """The texts behind the ids of :func:`encode_documents`, special tokens included: ``id`` and ``text``."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [encoder(path).decode(x or b"") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    return encoded.select("id", "ids").mapInArrow(decoded, "id long, text string")


def encoding_digests(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of the encoded and the decoded form of every text, for comparing corpora without moving them.

    Returns ``id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by one space) and
    ``decoded_sha256`` (of the decoded text in UTF-8). One pass encodes, decodes and hashes.
    """
    known = docs.sparkSession.sparkContext.broadcast(shared_chunks(docs, text_col, path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(path)
        for ids, found in _encoded_blocks(batches, path, known.value):
            rows = []
            for x in found:
                tokens = np.frombuffer(x, tool.dtype).tolist()
                rows.append((len(tokens), sha256(" ".join(map(str, tokens)).encode()).hexdigest(),
                             sha256(tool.decode(x).encode()).hexdigest()))
            n, of_ids, of_text = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                                             names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _identified(docs, id_col, text_col).mapInArrow(
        digests, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def _encoded_blocks(batches: Iterator[pa.RecordBatch], path: str,
                    known: dict[int, bytes]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Identifiers and token ids of each block of texts."""
    for batch in batches:
        at = 0
        for block in in_blocks(batch.column("text")):
            yield batch.column("id").slice(at, len(block)), encoder(path).joined(block, known)
            at += len(block)
