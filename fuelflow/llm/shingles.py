"""Word shingles of whole Arrow columns, hashed with NumPy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A word's hash is a
polynomial over its bytes, a shingle's hash mixes the hashes of its words; both have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18   # texts are hashed in blocks of about this size, to stay in the CPU's caches
BATCH_BYTES = 1 << 22   # text in the batches that tasks work on and hand back
_PAGE = 4096

_rng = np.random.default_rng(20_011)
_BYTE_CODE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_PAGE - 1, _BASE)]), dtype=np.uint64)
_PAGE_STEP = np.uint64(pow(int(_BASE), _PAGE, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the border of each text in them. NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets


def small_batches(batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``BATCH_BYTES`` of text, or one longer text.

    Spark fills a batch by rows. Cut up, its results need not all wait in a worker's memory.
    """
    for batch in batches:
        offsets, i = text_buffer(batch.column(text_col))[1], 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BATCH_BYTES, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def _word_hashes(raw: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts between ``borders``, and the number of words of each text."""
    inside = _WORD_BYTE[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = borders[:-1][borders[:-1] < len(raw)]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    per_text = np.diff(np.searchsorted(at, borders))
    if not len(at):
        return np.zeros(0, np.uint64), per_text
    kept = np.flatnonzero(inside)
    head = np.searchsorted(kept, at)
    lengths = np.diff(np.append(head, len(kept)))
    place = np.arange(len(kept)) - np.repeat(head, lengths)
    values = _BYTE_CODE[raw[kept]] * _LOW_POWERS[place & (_PAGE - 1)]
    if (pages := int(lengths.max()) // _PAGE + 1) > 1:
        high = np.cumprod(np.concatenate([[np.uint64(1)], np.full(pages - 1, _PAGE_STEP)]), dtype=np.uint64)
        values *= high[place // _PAGE]
    return mix(np.add.reduceat(values, head) + lengths.astype(np.uint64)), per_text


def word_sequences(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the hashes of its words, in order."""
    for hashes, counts in _hashed_blocks(column):
        yield from np.split(hashes, np.cumsum(counts)[:-1])


def _hashed_blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes and words per text, for one block of texts after the other."""
    raw, offsets = text_buffer(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, side="right")) - 1)
        borders = offsets[i:j + 1]
        yield _word_hashes(raw[borders[0]:borders[-1]], borders - borders[0])
        i = j


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``words``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle, a text without words none.
    """
    for hashes, counts in _hashed_blocks(column):
        ends = np.cumsum(counts)
        weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
        rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            rolled += hashes[k:k + len(rolled)] * weights[k]
        rolled = mix(rolled)
        for end, n in zip(ends.tolist(), counts.tolist(), strict=True):
            if n >= words:
                yield np.unique(rolled[end - n:end - words + 1])
            elif n:
                part = (hashes[end - n:end] * weights[:n]).sum(dtype=np.uint64) + np.uint64(n)
                yield mix(np.array([part], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
