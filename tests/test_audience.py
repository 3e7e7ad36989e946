"""Stored reach against exact counts, and viewing sequences against a plain search."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.plans import audience, viewing
from logweave.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def rows(request, spark):
    return viewing.flatten_view_log(read_table(spark, os.path.join(data_root(), request.param), "view_log")).cache()


def _exact_reach(rows, days):
    seen, every = defaultdict(set), {r[0] for r in rows.select("log_date").distinct().collect()}
    day = lambda text: dt.datetime.strptime(text, "%Y%m%d")
    for r in viewing.categorized_rows(rows).select("log_date", "category", "contract").distinct().collect():
        for k in range(days):
            end = day(r.log_date) + dt.timedelta(k)
            if end <= day(max(every)):
                seen[f"{end:%Y%m%d}", r.category].add(r.contract)
                seen[f"{end:%Y%m%d}", "All"].add(r.contract)
    return {k: len(v) for k, v in seen.items()}


def test_reach_comes_from_stored_days(spark, rows, scratch):
    path = f"{scratch}/reach-{rows.count()}"
    days = sorted(r[0] for r in rows.select("log_date").distinct().collect())
    for part in (days[::2], days[1::2], days[:3]):
        audience.store_daily_reach(rows.filter(F.col("log_date").isin(part)), path)
    for width in (1, 7):
        exact = _exact_reach(rows, width)
        got = {(r.day, r.category): r.reach_approx for r in audience.trailing_reach(audience.read_daily_reach(spark, path), width).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[k] - n) <= max(1, 0.02 * n) for k, n in exact.items())


def test_days_without_known_apps_count_as_days(spark, scratch):
    rows = spark.createDataFrame([("a", "VOD", "20220401"), ("0", "VOD", "20220403"), ("b", "?", "20220404")], "contract string, app_name string, log_date string")
    audience.store_daily_reach(rows, f"{scratch}/few-reach")
    got = audience.trailing_reach(audience.read_daily_reach(spark, f"{scratch}/few-reach"), 3).filter("category = 'All'").collect()
    assert sorted((r.day, r.reach_approx) for r in got) == [("20220401", 1), ("20220402", 1), ("20220403", 1)]


def _contains(history, pattern):
    days = iter(history)
    return all(c in days for c in pattern)


def test_sequences_equal_a_plain_search(rows):
    histories = defaultdict(list)
    for r in viewing.viewing_summary(rows).orderBy("date").collect():
        if r.most_watch:
            histories[r.contract].append(r.most_watch)
    categories, expected, grown = {c for h in histories.values() for c in h}, {}, [()]
    while grown:
        longer = []
        for pattern in (p + (c,) for p in grown for c in categories):
            n = sum(_contains(h, pattern) for h in histories.values())
            if 10 * n >= len(histories):
                expected[" > ".join(pattern)] = (len(pattern), n)
                longer.append(pattern)
        grown = longer
    got = audience.viewing_sequences(rows).collect()
    assert {r.pattern: (r.length, r.contracts) for r in got} == expected and len(got) == len(expected)
    assert all(r.support == r.contracts / len(histories) for r in got)


def test_sequences_at_the_limit(spark):
    rows = spark.createDataFrame([(f"c{i}", "m", 5, "SPORT" if i < 3 else "VOD", "20220401") for i in range(30)],
                                 "contract string, mac string, total_duration long, app_name string, log_date string")
    assert {r.pattern: r.contracts for r in audience.viewing_sequences(rows).collect()} == {"The Thao": 3, "Phim Bo": 27}
    assert audience.viewing_sequences(rows.limit(0)).count() == 0
