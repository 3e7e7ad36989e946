"""The corpus pipeline as a whole, and credentials in texts that hold very many."""

import os
import random
import re
import time

from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import secrets


def test_every_stage_works_on_what_the_one_before_kept(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        docs = stage(spark, docs, tables).checkpoint()
        counts.append(docs.count())
        assert docs.select("doc_id").exceptAll(before.select("doc_id").union(before.select("doc_id"))).count() == 0, name
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
    assert counts[0] > counts[1] > counts[2] >= counts[3] and counts[4] == counts[5] > counts[0] / 2
    total = docs.agg(F.sum("n_tokens"), F.max(F.col("start") + F.col("n_tokens"))).first()
    assert total[0] == total[1]


def _plain(text):
    kinds = [("assign", r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, re.I),
             ("access", "AKIA[A-Z0-9]+", 0, 18, 0), ("hex", "[0-9a-f]+", 0, 16, 0)]
    found = [(m.start(), i, m.end(), name) for i, (name, pattern, group, least, flags) in enumerate(kinds)
             for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))


def test_base_credentials_equal_a_plain_search(spark):
    # All credentials are made up.
    rng = random.Random(12)
    parts = ["password", "Token", "api_key", "APIKEY", "=", ": ", "'", '"', " ", "\n", "AKIA", "ABCDEFGHIJ0123", "0123456789abcdef", "deadbeef", "x.y-z/w+v", "\U0001F600"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)] + ["\U0001F600 0123456789abcdef" * 700]
    df = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r.doc_id: r.base_spans for r in secrets.find_secrets(df, F.col("doc_id"), F.col("source")).collect()}
    assert got == {i: _plain(t) for i, t in enumerate(texts)}


def test_very_many_credentials_take_time_in_proportion(spark):
    def seconds(n: int) -> float:
        text = " ".join(f"{i:016x}" for i in range(n))
        df = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
        start = time.perf_counter()
        assert secrets.find_secrets(df, F.col("doc_id"), F.col("source")).first().n_hex == n
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(80_000) < 3 * seconds(40_000) + 2
