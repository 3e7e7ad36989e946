"""Short codes for embedding vectors: each part of a vector becomes the number of its nearest codebook entry.

Entries are found by equal-average search. They are kept in order of their component sums, and a search
expands outward from the sum of the part in question. The squared gap between two sums, divided by the
number of components, never exceeds the squared distance; so once it exceeds the best distance found,
everything further out is ruled out. Neighbouring parts in this order are searched together.

Training and coding read the table in parallel. Only sums of each entry's parts reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import shared_dir
from logweave.sources.tables import read_table

PARTS = 4
SCALE = 1024
_BLOCK, _STEP = 1024, 32
_LONGEST = (1 << 63) - 1


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each row's nearest entry of ``book`` and its squared distance, ties to the lower index."""
    width = parts.shape[1]
    large = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    # Doubles hold these whole numbers exactly unless components are huge; then Python's integers do.
    kind = np.float64 if 4 * width * int(large) ** 2 < 1 << 53 else object
    parts, book = parts.astype(kind), book.astype(kind)
    order = np.argsort(book.sum(axis=1), kind="stable")
    book = book[order]
    sums, squares = book.sum(axis=1), (book * book).sum(axis=1)
    part_sums = parts.sum(axis=1)
    rows = np.argsort(part_sums, kind="stable")
    index, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), kind)
    for start in range(0, len(rows), _BLOCK):
        block = rows[start:start + _BLOCK]
        x, x_sums = parts[block], part_sums[block]
        x_squares = (x * x).sum(axis=1)
        found, best = np.full(len(block), len(book)), np.full(len(block), np.inf, kind)

        def compare(low: int, high: int) -> None:
            apart = x_squares[:, None] - 2 * (x @ book[low:high].T) + squares[low:high]
            least = apart.min(axis=1)
            first = np.where(apart == least[:, None], order[low:high], len(book)).min(axis=1)
            closer = (least < best) | ((least == best) & (first < found))
            found[closer], best[closer] = first[closer], least[closer]

        low = high = int(np.searchsorted(sums, x_sums[len(block) // 2]))
        below, above = low > 0, high < len(book)
        while below or above:
            if below:
                compare(max(0, low - _STEP), low)
                low = max(0, low - _STEP)
            if above:
                compare(high, min(len(book), high + _STEP))
                high = min(len(book), high + _STEP)
            # A gap counts only on the far side of a part's own sum.
            below = low > 0 and bool((np.maximum(x_sums - sums[low - 1], 0) ** 2 <= width * best).any())
            above = high < len(book) and bool((np.maximum(sums[high] - x_sums, 0) ** 2 <= width * best).any())
        index[block], distance[block] = found, best
    return index, distance


def _parts_of(vectors: pa.Array, length: int) -> np.ndarray:
    """Whole-number parts of a column of equally long vectors, as (parts, vectors, components)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    whole = np.clip(np.floor(values * SCALE), -(1 << 31), (1 << 31) - 1).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -length % PARTS))).reshape(len(whole), PARTS, -1).swapaxes(0, 1)


def _entry_sums(books: np.ndarray, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in batches:
            for part, rows in enumerate(_parts_of(batch.column(0), length)):
                index, _ = nearest_entries(rows, books[part])
                order = np.argsort(index, kind="stable")
                entries, at = np.unique(index[order], return_index=True)
                if len(at):
                    counts[part] += np.bincount(index, minlength=books.shape[1])
                    sums[part, entries] += np.add.reduceat(rows[order], at)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
            pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])
    return run


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    return vectors.filter(F.expr(f"`{column}` is not null and forall(`{column}`, x -> x is not null and abs(x) < double('infinity'))"))


def train_codebooks(vectors: DataFrame, column: str = "embedding", entries: int = 256, rounds: int = 4) -> tuple[np.ndarray, int]:
    """Codebooks as (parts, entries, components), and the vectors' length.

    The parts of the ``entries`` vectors with the smallest vec_id are the first entries. Every round
    moves each entry to the mean of the parts nearest to it, rounded down; an entry without any stays.
    Vectors that are null or hold a null or non-finite component don't count.
    """
    usable = _usable(vectors, column)
    seeds = [r[0] for r in usable.orderBy(F.col("vec_id").asc_nulls_last(), column).select(column).limit(entries).collect()]
    length = len(seeds[0]) if seeds else 0
    books = _parts_of(pa.array([s for s in seeds if len(s) == length], pa.list_(pa.float64())), length) if length else np.zeros((PARTS, 0, 0), np.int64)
    for _ in range(rounds if length else 0):
        sums = (usable.filter(F.size(column) == length).select(column)
                .mapInArrow(_entry_sums(books, length), "part int, entry int, n long, sums array<long>")
                .groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(books.shape[2])]))
        books = books.copy()
        for part, entry, n, *total in sums.collect():
            books[part, entry] = [t // n for t in total]
    return books, length


def _codes(books: np.ndarray, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(rows, book) for rows, book in zip(_parts_of(batch.column(2), length), books)]
            index = np.stack([f[0] for f in found], axis=1).astype(np.uint8 if books.shape[1] <= 256 else ">u2")
            error = [min(int(e), _LONGEST) for e in sum(f[1] for f in found)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([row.tobytes().hex() for row in index], pa.string()),
                                              pa.array(error, pa.int64())], ["vec_id", "label", "code", "error"])
    return run


def encode_vectors(vectors: DataFrame, books: np.ndarray, length: int, column: str = "embedding") -> DataFrame:
    """(vec_id, label, code, error) of every usable vector: its parts' entries in hex and their squared
    distances, added up. Vectors of another length than the codebooks' have no code and are left out, as are
    those that ``train_codebooks`` leaves out. Components beyond 32 bits count as the nearest 32-bit number,
    and an error beyond a long as the largest long."""
    label = vectors.schema["label"].dataType.simpleString()
    return (_usable(vectors, column).filter(F.size(column) == (length or -2)).select(F.col("vec_id").cast("long"), "label", column)
            .mapInArrow(_codes(books, length), f"vec_id long, label {label}, code string, error long"))


def compress_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Codes of all usable vectors by codebooks trained on them: (vec_id, code, error, label_error,
    codebooks_sha256). label_error adds up the errors of a label, null being one label. Repeated rows count and are
    returned as often as they stand there; an empty table gives no rows."""
    shared_dir(vectors.sparkSession)
    books, length = train_codebooks(vectors, column)
    coded = encode_vectors(vectors, books, length, column).checkpoint()
    errors = coded.groupBy(F.col("label").alias("of")).agg(
        F.least(F.sum(F.col("error").cast("decimal(19,0)")), F.lit(_LONGEST)).cast("long").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def vector_codes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code, error and label error of every embedding."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
