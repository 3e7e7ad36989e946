"""Source divergences against exact fractions over plain counts."""

import os
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import pytest

from logweave.llm import divergence


def _plain(rows, least, top=50):
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(counter):
            total = sum(counter[t] for t in kept) + 5 * len(kept)
            return {t: 1 + floor(Fraction(10**9 * (counter[t] + 5), total)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources - {s}]
            terms = [(whole[t] - p[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -v, rank) for rank, (v, _, item) in enumerate(values, 1)}
    return out


def _same(df, rows, least, top=50):
    got = [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, least, top)


@pytest.mark.parametrize("held", [7, 200_000])
def test_divergences_equal_plain_counts(spark, held):
    rng = random.Random(8)
    words = ["Ab", "aB", "ab1cd", "é", "É", "x-y", "\U0001F600", "it's", "ß", *(chr(97 + i) * 2 for i in range(20))]
    rows = [(rng.choice(["l", "m", None]), rng.choice(["s", "t", "u", None]), " ".join(rng.choices(words, k=rng.randrange(30)))) for _ in range(150)]
    rows += [("n", "only", "rare"), ("n", "none", None), ("", "", "ab"), ("o", "alone", ""), ("l", "s", "long " * 40_000), *[("m", "t", "same same\x00words")] * 9]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n int, term string").repartition(3)
    _same(divergence.source_divergences(df, least=8, top=5, held=held), rows, 8, 5)
    assert divergence.source_divergences(df.limit(0)).count() == 0


def test_divergences_of_the_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("lang", "source", "text").collect()]
    _same(divergence.source_divergences_from_tables(spark, tables), rows, 30)


def test_shares_of_large_counts_are_exact():
    import numpy as np
    counts, totals = np.array([10**13 + 7, 3, 10**14]), np.array([10**14 + 1, 10**14 + 3, 10**14])
    assert divergence.shares(counts, totals).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(counts, totals)]
