"""Hand-worked cases for the column expressions and operators."""

import datetime as dt
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from logweave.functions.dates import split_mixed_date
from logweave.functions.timeuuid import time_uuid_timestamp, utc_text
from logweave.operators.aggregates import count_distinct_with_null, expand_copies
from logweave.operators.ranking import rank_within_groups
from logweave.operators.setops import subtract_keep_duplicates, union_mixed
from logweave.plans import ads, viewing


def test_time_uuid_examples(spark):
    df = spark.createDataFrame([
        ("13814000-1dd2-11b2-8000-000000000000",), ("C232AB00-9414-11EC-B3C8-9F6BDECED846",),
        ("c232ab00-9414-11ec-b3c8-9f6bdeced846",), (str(uuid.UUID(int=5, version=4)),), ("",), (None,), ("null",),
        ("c232ab00941411ecb3c89f6bdeced846",), ("c232ab00-9414-11ec-b3c8-9f6bdeced8",)], "u string")
    got = [r[0] for r in df.select(utc_text(time_uuid_timestamp(F.col("u")))).collect()]
    assert got == ["1970-01-01 00:00:00", "2022-02-22 19:22:22", "2022-02-22 19:22:22"] + [None] * 6


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=4_102_444_800 * 10**6))
def test_time_uuid_round_trip(spark, micros):
    ticks = micros * 10 + 122192928000000000
    u = uuid.UUID(fields=(ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, ((ticks >> 48) & 0x0FFF) | 0x1000,
                          0x80, 0x00, 0x123456789ABC))
    got = spark.createDataFrame([(str(u),)], "u string").select(
        F.unix_micros(time_uuid_timestamp(F.col("u")))).first()[0]
    assert got == micros


def test_split_mixed_dates(spark):
    cases = [("11/12/2025", ("11", "12", "2025", dt.date(2025, 12, 11))),
             ("27/02.2014", ("27", "02", "2014", dt.date(2014, 2, 27))),
             ("2023.01.09", ("09", "01", "2023", dt.date(2023, 1, 9))),
             ("28-12-2025", ("28", "12", "2025", dt.date(2025, 12, 28))),
             ("31-02-2025", ("31", "02", "2025", None)),
             ("junk", (None, None, None, None)), ("1/2/2025/4", (None, None, None, None)),
             (None, (None, None, None, None)), ("1/x/2025", ("1", "x", "2025", None))]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    got = [tuple(r[0]) for r in df.select(split_mixed_date(F.col("d"))).collect()]
    assert got == [e for _, e in cases]


def view_rows(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, contract string, mac string, total_duration long, "
                                       "app_name string, log_date string")


def test_viewing_summary_hand_cases(spark):
    rows = view_rows(spark, [
        ("1", "A", None, 10, "VOD", "20240101"), ("2", "A", None, 20, "BHD", "20240101"),
        ("3", "A", None, 30, "SPORT", "20240101"), ("4", "A", None, 5, "KPlus", "20240102"),
        ("5", "A", None, 9, "kplus", "20240103"), ("6", "0", None, 7, "VOD", "20240101"),
        ("7", None, None, 7, "VOD", "20240101"), ("8", "B", None, None, "CHILD", "20240101")])
    got = {(r.contract, r.date): r for r in viewing.viewing_summary(rows).collect()}
    assert set(got) == {("A", "20240101"), ("A", "20240102"), ("B", "20240101")}
    a1 = got[("A", "20240101")]
    assert (a1.phim_bo, a1.the_thao, a1.game_show, a1.most_watch, a1.active_days) == (30, 30, None, "Phim Bo", 2)
    assert got[("A", "20240102")].most_watch == "Truyen Hinh"
    b = got[("B", "20240101")]
    assert (b.kenh_thieu_nhi, b.most_watch, b.active_days) == (None, None, 1)


def test_funnel_null_keys_and_outer_join_form(spark):
    def uuid_at(seconds):
        ticks = seconds * 10**7 + 122192928000000000
        return str(uuid.UUID(fields=(ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, ((ticks >> 48) & 0x0FFF) | 0x1000,
                                     0x80, 0, 1)))
    t = 1656633600  # 2022-07-01 00:00:00 UTC
    rows = [(uuid_at(t), 1.0, 1, "click", 1, 1, 1), (uuid_at(t + 1), 2.0, 1, "click", 1, 1, 1),
            (uuid_at(t + 2), None, 1, "click", 1, 1, 1), (uuid_at(t + 3), None, 1, "conversion", 2, 2, 1),
            (uuid_at(t + 4), 1.005, 1, "click", None, 3, 1), (uuid_at(t + 5), None, 1, "conversion", None, 3, 1),
            (uuid_at(t + 6), None, 1, "alive", 1, 4, 1), ("junk", 1.0, 1, "click", 1, 1, 1)]
    df = spark.createDataFrame(rows, "create_time string, bid double, campaign_id long, custom_track string, "
                                     "group_id long, job_id long, publisher_id long")
    funnel = {r.job_id: r for r in ads.hourly_ad_funnel(df).collect()}
    assert (funnel[1].bid_set, funnel[1].spend_hour, funnel[1].clicks, funnel[1].conversion) == (1.5, 3.0, 3, None)
    assert (funnel[2].conversion, funnel[2].clicks, funnel[2].bid_set) == (1, None, None)
    assert (funnel[3].clicks, funnel[3].conversion, funnel[3].bid_set) == (1, 1, 1.01)
    assert 4 not in funnel
    joined = ads.ad_funnel_outer_join(df)
    assert joined.filter("job_id = 3").count() == 2
    literal = ads.funnel_by_kind_joined(df)
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, literal.collect()), key=str)


def test_subtract_keeps_duplicates(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "v string")
    right = spark.createDataFrame([("b",)], "v string")
    assert sorted(r[0] or "" for r in subtract_keep_duplicates(left, right).collect()) == ["", "a", "a"]


def test_union_mixed_and_distinct_with_null(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([(5,)], "value long")
    assert union_mixed([a, b]).count() == 2
    states = spark.createDataFrame([("open",), ("open",), ("closed",), (None,)], "s string")
    assert count_distinct_with_null(states, F.col("s")).first()[0] == 3


def test_rank_within_groups_is_distinct_and_ordered(spark):
    data = [(g, f"k{i % 7}", i % 3) for g in (1, 2) for i in range(50)] + [(1, None, 2)]
    df = spark.createDataFrame(data, "g int, k string, n long").groupBy("g", "k").agg(F.sum("n").alias("n"))
    ranked = rank_within_groups(df.repartition(5), ["g"], [F.col("n").desc(), F.col("k").asc_nulls_last()]).collect()
    for g in (1, 2):
        rows = sorted((r for r in ranked if r.g == g), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-r.n, r.k is None, r.k or "") for r in rows]
        assert keys == sorted(keys)


def test_expand_copies(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 25)], "v string, n long")
    got = expand_copies(df, "n", "copy", chunk=10).groupBy("v").agg(F.count("*"), F.max("copy")).collect()
    assert sorted(map(tuple, got)) == [("a", 3, 3), ("b", 1, 1), ("c", 25, 25)]


def test_small_operators(spark):
    from logweave.operators.aggregates import count_rows, sum_column
    from logweave.operators.relational import first_rows, literal_table, map_pair, sql_over_frames
    nums = literal_table(spark, [(i,) for i in range(1, 11)], "value long", slices=8)
    assert sum_column(nums, "value").first()[0] == 55
    assert count_rows(literal_table(spark, [], "value long")).first()[0] == 0
    assert map_pair(nums, "value").filter("value = 3").first()[1] == 6
    pos = literal_table(spark, [(i, v) for i, v in enumerate([1, 2, 3, 4, 5, 6])], "position int, value long", 3)
    assert [r.value for r in first_rows(pos, ["position"], 2).collect()] == [1, 2]
    assert sql_over_frames("SELECT sum(value) FROM {t}", t=nums).first()[0] == 55
