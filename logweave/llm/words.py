"""Words of whole Arrow text columns as numpy arrays: positions and 64-bit hashes.

A batch is cut into slices of a few megabytes, so memory follows the longest text and not the
number of rows. Words are found on UTF-8 bytes: every byte of a non-ASCII character counts as
part of a word, which makes the result equal to a search by code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 2 << 20
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C13)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4B)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(max(n, 1 << 16), self.base, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = self.inverse
            self.down = np.cumprod(steps, dtype=np.uint64)
        return self.up, self.down


_BYTES, _WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _spans(values: np.ndarray, powers: _Powers, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each values[start:end], from prefix sums of a polynomial."""
    up, down = powers.to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts. Text i has words first[i] to first[i + 1] and sizes[i] bytes."""

    rows: slice
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    sizes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return _spans(_BYTE_VALUES[self.data], _BYTES, self.start, self.end)


def sequence_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of words start to end."""
    return _spans(hashes, _WORDS, start, end)


def words_of(texts: pa.Array, spaces: bytes = SPACES, lower: bool = False) -> Iterator[Words]:
    """The words of a text column, slice by slice; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    is_space = np.zeros(256, bool)
    is_space[list(spaces)] = True
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        part = data[at[row]:at[to]]
        edges = at[row:to + 1] - at[row]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~is_space[part]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cut = edges[:-1][edges[:-1] < edges[1:]]
        begins[cut] = inside[cut + 1]
        cut = edges[1:][edges[:-1] < edges[1:]] - 1
        ends[cut] = inside[cut + 1]
        start = np.flatnonzero(begins)
        yield Words(slice(row, to), table[part] if lower else part, start, np.flatnonzero(ends) + 1,
                    np.searchsorted(start, edges), np.diff(edges))
        row = to


def word_array(text: Column) -> Column:
    """Words of a text as an array column; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def split_small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches of fewer rows, for work whose memory follows the batch."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def texts_of(documents: DataFrame) -> DataFrame:
    """The (doc_id, text) of documents, ids as long. Rows without an id are left out: no result could name them."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")


def select_documents(documents: DataFrame, ids: DataFrame, listed: bool = True) -> DataFrame:
    """The documents whose doc_id is in ``ids``, or with ``listed`` false those whose is not, with their own columns."""
    ids = ids.select(F.col("doc_id").alias("_listed_id"))
    return documents.join(ids, documents["doc_id"] == ids["_listed_id"], "left_semi" if listed else "left_anti")
