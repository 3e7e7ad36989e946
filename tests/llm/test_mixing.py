"""Mixes against plain prefixes of every leaf's seeded order."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.llm import mixing
from logweave.llm.words import word_array


@pytest.mark.parametrize("broadcast_leaves", [mixing.BROADCAST_LEAVES, 0])
def test_mix_equals_plain_prefixes(spark, broadcast_leaves):
    # Made-up documents: one source holds most of them, some have no source or no text, some rows repeat.
    rows = [(i, None if i % 50 == 7 else "w " * (i * i % 23), "big" if i % 5 else [None, "", "a", "b"][i // 5 % 4]) for i in range(600)]
    documents = spark.createDataFrame(rows + rows[:40], "doc_id long, text string, source string")
    levels, words = {"source": F.col("source")}, F.size(word_array(F.col("text")))
    mixed = mixing.mix_sources(documents, levels, words, 0.8, lambda path, n: n ** 0.3, broadcast_leaves=broadcast_leaves)
    got = Counter(map(tuple, mixed.select("row.doc_id", "row.text", "row.source", "mix_epoch", "mix_tokens").collect()))

    placed = (documents.withColumn("epoch", F.explode(F.array(F.lit(0), F.lit(1))))
              .withColumn("place", F.xxhash64(F.lit(42), "epoch", "doc_id", "text")).collect())
    leaves, total = defaultdict(lambda: defaultdict(list)), Counter()
    for r in placed:
        leaves[r.source, r.epoch][r.place].append(r)
        total[(r.source,)] += 0 if r.epoch else len((r.text or "").split())
    budgets = mixing.leaf_budgets(dict(total), sum(total.values()) * 0.8, lambda path, n: n ** 0.3, 2)
    expected = Counter()
    for (source, epoch), places in leaves.items():
        left, is_open = budgets[source,] - epoch * total[source,], epoch == 0 or budgets[source,] > total[source,]
        left = min(left, total[source,])
        for place in sorted(places):
            sizes = [len((r.text or "").split()) for r in places[place]]
            left -= sum(sizes)
            is_open = is_open and left >= 0
            for r, n in zip(places[place], sizes):
                if is_open or (n == 0 and epoch == 0):
                    expected[r.doc_id, r.text, r.source, epoch, n] += 1
    assert got == expected and any(k[3] for k in got)
