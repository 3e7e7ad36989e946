"""Keyword jobs against brute force and held-out searches."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.operators.graph import _least_neighbour
from logweave.plans import keywords
from logweave.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("least", [1, 2, 3, 5])
def test_shared_searchers_equal_all_pairs(spark, least):
    rng = random.Random(least)
    rows = {(f"u{u}", f"k{rng.randrange(25)}") for u in range(20) for _ in range(rng.randrange(8))}
    rows |= {(f"busy{u}", f"k{k}") for u in range(3) for k in range(u, 25)}
    users = defaultdict(set)
    for user, keyword in rows:
        users[keyword].add(user)
    expected = {(a, b, len(users[a] & users[b]), len(users[a]), len(users[b]))
                for a in users for b in users if a < b and len(users[a] & users[b]) >= least}
    got = keywords.shared_searchers(spark.createDataFrame(sorted(rows), "user_id string, keyword string"), least).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_a_user_of_very_many_keywords_gives_no_pairs(spark):
    rows = spark.range(60_000).selectExpr("if(id % 3 = 0, 'all', concat('u', id)) as user_id", "concat('k', id div 3) as keyword")
    assert keywords.shared_searchers(rows.union(spark.range(20_000).selectExpr("'other'", "concat('k', id)"))).count() == 0


def test_recommendations_are_new_and_beat_popularity(spark):
    tables = os.path.join(data_root(), "sf0.1")
    searched = keywords.searched_keywords(read_table(spark, tables, "search_log"), read_table(spark, tables, "test_account"))
    known = defaultdict(list)
    for user, keyword in sorted(tuple(r) for r in searched.collect()):
        known[user].append(keyword)
    rng = random.Random(1)
    hidden = {u: k.pop(rng.randrange(len(k))) for u, k in known.items() if len(k) >= 5}
    rest = spark.createDataFrame([(u, k) for u, ks in known.items() for k in ks], "user_id string, keyword string").checkpoint()
    found = defaultdict(list)
    for r in keywords.recommended_keywords(rest).orderBy("user_id", "rank").collect():
        found[r.user_id].append((r.rank, r.keyword, r.score))
    popular = [k for k, _ in Counter(k for ks in known.values() for k in ks).most_common()]
    assert set(found) == set(known)
    for user, rows in found.items():
        assert [r[0] for r in rows] == list(range(1, 11)) and len({r[1] for r in rows} - set(known[user])) == 10
        assert sorted((r[2] for r in rows), reverse=True) == [r[2] for r in rows]
    hits = sum(k in {r[1] for r in found[u]} for u, k in hidden.items())
    plain = sum(k in [p for p in popular[:400] if p not in set(known[u])][:10] for u, k in hidden.items())
    assert len(hidden) > 1000 and hits >= 1.5 * plain


def test_few_keywords_give_fewer_recommendations(spark):
    rows = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "x"), ("c", "z")], "user_id string, keyword string")
    assert Counter(r.user_id for r in keywords.recommended_keywords(rows).collect()) == {"a": 2, "b": 1, "c": 2}
    assert keywords.recommended_keywords(rows.limit(0)).count() == 0


def _neighbours(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[at + 1:] == b[at + 1:] and not set(a[at] + b[at]) & set("0123456789")
    # Among equal characters it doesn't matter which one is deleted.
    return len(b) == len(a) + 1 and a[at:] == b[at + 1:] and b[at] not in "0123456789"


def _check_spelling(got, searches):
    order = lambda k: (-searches[k], k)
    assert {r.keyword: r.searches for r in got} == searches and len(got) == len(searches)
    by_size, correction = defaultdict(list), {}
    for k in searches:
        by_size[len(k)].append(k)
    for k in searches:
        near = min((o for n in (-1, 0, 1) for o in by_size[len(k) + n] if _neighbours(k, o)), key=order, default=k)
        correction[k] = near if order(near) < order(k) else None
    for r in got:
        end = r.keyword
        while correction[end]:
            end = correction[end]
        assert (r.correction, r.group_keyword) == (correction[r.keyword], end), r


def test_spelling_groups_of_made_up_keywords(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("ab1é", k=rng.randrange(1, 6))) for _ in range(300)] + ["x" * 9000, "x" * 8999 + "y", "\U0001F600a", "a\U0001F600", "\U0001F600"]
    df = spark.createDataFrame([*((w,) for w in words), (None,), ("  ",)], "keyword string")
    _check_spelling(keywords.keyword_spelling_groups(df).collect(), dict(Counter(words)))
    assert keywords.keyword_spelling_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_spelling_groups_of_the_tables(spark, scale):
    from logweave.functions.text import normalized_keyword
    tables = os.path.join(data_root(), scale)
    counted = (read_table(spark, tables, "search_log").select(normalized_keyword(F.col("keyword")).alias("k"))
               .filter("k <> ''").groupBy("k").count())
    _check_spelling(keywords.keyword_spelling_groups_from_tables(spark, tables).collect(), {r[0]: r[1] for r in counted.collect()})


def test_neighbours_reach_users_in_one_shuffle(spark):
    searched = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("c", "z")], "user_id string, keyword string")
    nearest = spark.createDataFrame([("x", "y", 0.5), ("y", "x", 0.25), ("x", "w", 0.125), ("y", "w", 0.5), ("w", "x", 0.5)],
                                    "keyword string, related string, share double")
    summed = keywords._summed_shares(searched, nearest)
    assert sorted(map(tuple, summed.collect())) == [("a", "w", 0.625), ("b", "w", 0.125), ("b", "y", 0.5)]
    plan = summed._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_rests_of_keywords_are_not_broadcast(spark):
    rests = spark.createDataFrame([(-1, "ab", (-2, "ab")), (1, "a", (-2, "ab")), (-1, "a", (-1, "a")), (1, "a", (-1, "ac"))],
                                  "place int, rest string, word struct<o:long,keyword:string>")
    found = keywords._first_neighbours(rests)
    assert sorted((r.word.keyword, r.first.keyword) for r in found.collect()) == [("a", "ab"), ("ac", "ab")]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_spelling_groups_broadcast_nothing(spark):
    rows = spark.createDataFrame([("film",)] * 3 + [("flim",), ("films",), ("filmss",)], "keyword string")
    groups = keywords.keyword_spelling_groups(rows)
    assert {r.keyword: r.group_keyword for r in groups.collect()} == {"film": "film", "flim": "flim", "films": "film", "filmss": "film"}
    links = spark.createDataFrame([(2, 1), (3, 2)], "u int, v int")
    for df in (groups, _least_neighbour(links, "u", "v")):
        df.collect()
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
