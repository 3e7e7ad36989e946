"""Fingerprints against sets built word by word."""

import hashlib
import os
import random

import pyarrow as pa
import pytest

from logweave.llm import fingerprints


def _sets(texts):
    names = fingerprints.fingerprint_texts(fingerprints.chain_sets(pa.array(texts, pa.string())))
    return [{n[i:i + 8] for i in range(0, len(n), 8)} for n in names]


def _check(got, rows):
    """Digests, fingerprints and likenesses of (doc_id, text) rows in order."""
    assert len(got) == len(rows)
    rows = sorted((i, t or "") for i, t in rows)
    edited = [t[:len(t) - len(t) // 2] + rows[(n + 1) % len(rows)][1][:len(t) // 2] for n, (_, t) in enumerate(rows)]
    own, changed, got = _sets([t for _, t in rows]), _sets(edited), {r.doc_id: r for r in got}

    def alike(a, b):
        return len(a & b) / len(a | b) if a | b else 1.0

    for n, (i, text) in enumerate(rows):
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited[n].encode()).hexdigest())
        assert r.fingerprint == "".join(sorted(own[n])) and r.edited_fingerprint == "".join(sorted(changed[n]))
        for value, exact in ((r.near_edited, alike(own[n], changed[n])), (r.near_next, alike(own[n], own[(n + 1) % len(rows)]))):
            assert value == pytest.approx(exact) or (value == 0 and exact < fingerprints.LEAST)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_comparison_with_edited_texts(spark, partitions):
    rng = random.Random(4)
    words = "the of and un der les river castle Winter güte stone \U0001F600 x1 bread, light; dark".split()
    rows = [(i * i - 50, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(80)]
    rows += [(-2, None), (10**17, ""), (10**17 + 1, "!?"), (10**17 + 2, "the of"), (7, "one"), (8, "the river stone bread " * 9000)]
    df = spark.createDataFrame([(*r, "x", 1) for r in [*rows, (None, "no id")]], "doc_id long, text string, bucket string, copied int").repartition(5)
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        _check(fingerprints.compare_fingerprints(df).collect(), rows)
        _check(fingerprints.compare_fingerprints(df.filter("doc_id = 7")).collect(), [(7, "one")])
        assert fingerprints.compare_fingerprints(df.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)


def test_repeated_ids_give_a_row_each(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, None), (2, "c")], "doc_id long, text string")
    assert sorted(r.doc_id for r in fingerprints.compare_fingerprints(df).collect()) == [1, 1, 1, 2]


def test_chains_follow_common_words():
    a, b, c, d = _sets(["the old river bends north", "The old, river bends: south", "old river", "old river!"])
    assert a == b and c == d and len(c) == 1 and a != c
    assert _sets(["", None, "?", "!"])[:2] == [set(), set()] and _sets(["?"]) != _sets(["!"])


def test_fingerprints_of_the_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    got = fingerprints.fingerprints_from_tables(spark, tables).collect()
    _check(got, [tuple(r) for r in documents.select("doc_id", "text").collect()])
    stored = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_documents(documents).collect()}
    assert stored == {r.doc_id: r.fingerprint for r in got}
    near = sorted(r.near_edited for r in got if r.n_chars > 200)
    assert near[len(near) // 20] > 0.15
