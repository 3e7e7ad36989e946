"""Vector codes against a plain k-means over whole numbers."""

import hashlib
import math
import os
import random

import numpy as np
import pytest

from logweave.llm import vector_codes


def _plain(rows, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [math.floor(x * 1024) for x in v]) for i, v, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    ids, vectors = [i for i, _ in kept], np.array([v for _, v in kept], np.int64)
    width, codes, errors, books = vectors.shape[1] // 4, [], 0, []
    for k in range(4):
        part = vectors[:, k * width:(k + 1) * width]
        book = part[:entries].copy()
        for last in [False] * rounds + [True]:
            apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            index = apart.argmin(axis=1)
            if not last:
                for e in set(index.tolist()):
                    mine = part[index == e]
                    book[e] = mine.sum(axis=0) // len(mine)
        codes.append(index)
        books.append(book)
        errors = errors + apart.min(axis=1)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return {i: ("".join(f"{c[n]:02x}" for c in codes), int(errors[n])) for n, i in enumerate(ids)}, digest


def _check(got, rows):
    expected, digest = _plain(rows)
    assert {r.vec_id: (r.code, r.error) for r in got} == expected and len(got) == len(expected)
    assert {r.codebooks_sha256 for r in got} == {digest}
    labels = {i: label for i, _, label in rows}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r.vec_id])


def test_codes_equal_a_full_search(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.0, 0.25, -0.5, rng.gauss(0, 1)]) for _ in range(8)], rng.choice(["a", "b", None])) for i in range(900)]
    rows[7:9] = [(7, None, "a"), (8, [None] * 8, "a")]
    rows[20:24] = [(20, [math.nan] * 8, "a"), (21, [math.inf, *[0.0] * 7], None), (22, rows[30][1], "b"), (23, rows[30][1], "c")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label string, error int").repartition(5)
    _check(vector_codes.compress_vectors(df).collect(), rows)


def test_codes_of_the_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    _check(vector_codes.vector_codes_from_tables(spark, tables).collect(), rows)


@pytest.mark.parametrize("size", [3, 400, 1 << 29])
def test_search_stops_at_the_nearest_entry(size):
    rng = np.random.default_rng(size)
    parts, book = rng.integers(-size, size, (3000, 6)), rng.integers(-size, size, (100, 6))
    index, distance = vector_codes.nearest_entries(parts, book)
    apart = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    assert (index == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_few_large_and_missing_vectors(spark):
    df = spark.createDataFrame([(1, [1e30, 0.0, 0.0, 0.0], 1), (2, [-1e30, 0.0, 0.0, 0.0], 1), (3, [0.0], 1)],
                               "vec_id long, embedding array<double>, label int")
    assert [(r.vec_id, r.code, r.error) for r in vector_codes.compress_vectors(df).orderBy("vec_id").collect()] == [(1, "00000000", 0), (2, "01000000", 0)]
    assert vector_codes.compress_vectors(df.limit(0)).count() == 0
