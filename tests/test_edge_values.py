"""Values at the edges: exact means, trailing newlines, simple lower case, long chains, stable segments."""

import random

import pytest
from pyspark.sql import functions as F

from logweave.functions.dates import split_mixed_date
from logweave.functions.text import simple_lower
from logweave.functions.timeuuid import is_time_uuid
from logweave.operators.clustering import kmeans_segments
from logweave.operators.graph import components_by_shared_key, connected_components
from logweave.plans import activity, ads, audits, search
from tests.conftest import data_root

HOUR = "c232ab00-9414-11ec-b3c8-9f6bdeced846"


@pytest.mark.parametrize(("bids", "mean"), [
    ([1.00499999999999], 1.0), ([1.005], 1.01), ([1e11, 1e11], 1e11), ([1e30, 2.0], 5e29), ([9e19, 9e19, None], 9e19), ([1e20], 1e20), ([0.01, 0.02], 0.02),
    ([-1.005], -1.01), ([1.0, 1.0, 1.01], 1.0), ([None], None), ([0.005, 0.0, 0.0], 0.0)])
def test_mean_bid_is_exact(spark, bids, mean):
    rows = [(HOUR, "click", b, 1, 1, 1, 1) for b in bids]
    log = spark.createDataFrame(rows, "create_time string, custom_track string, bid double, job_id long, campaign_id long, "
                                      "group_id long, publisher_id long")
    got, known = ads.hourly_ad_funnel(log).first(), [b for b in bids if b is not None]
    assert got.bid_set == mean and got.clicks == len(bids)
    assert got.spend_hour == (pytest.approx(sum(known)) if known else None)


def test_a_final_newline_is_no_match(spark):
    df = spark.createDataFrame([(HOUR, "11/12/2025"), (HOUR + "\n", "11/12/2025\n")], "u string, d string")
    got = df.select(is_time_uuid(F.col("u")), split_mixed_date(F.col("d")).valid_date.isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_simple_lower_keeps_length(spark):
    assert spark.range(1).select(simple_lower(F.lit("İΟΔΟΣ Ab"))).first()[0] == "iοδοσ ab"


def test_a_long_chain_is_one_household(spark):
    order = list(range(700))
    random.Random(1).shuffle(order)
    links = [(order[i], f"k{i}") for i in range(700)] + [(order[i + 1], f"k{i}") for i in range(699)]
    df = spark.createDataFrame([*links, (1000, None), (None, "k1"), (1001, "alone")], "node long, k string")
    got = {r.node: r.component for r in components_by_shared_key(df, "node", "k").collect()}
    assert got == {i: 0 for i in range(700)} | {1000: 1000, 1001: 1001}
    assert connected_components(spark.createDataFrame([(1, 1), (2, None)], "a long, b long"), "a", "b").count() == 0


def test_segments_end_at_the_nearest_centre(spark):
    rng = random.Random(2)
    df = spark.createDataFrame([(i, rng.random(), rng.random()) for i in range(300)], "id long, x double, y double")
    rows = df.join(kmeans_segments(df, "id", ["x", "y"], 4), "id").collect()
    centres = {s: tuple(sum(r[c] for r in rows if r.segment == s) / sum(r.segment == s for r in rows) for c in ("x", "y"))
               for s in {r.segment for r in rows}}
    for r in rows:
        near = min((r.x - x) ** 2 + (r.y - y) ** 2 for x, y in centres.values()) ** 0.5
        assert r.distance == pytest.approx(near)


def test_partition_profile_reports_the_partitions_read(spark):
    df = spark.range(90).select(F.struct(F.format_string("%03d", "id").alias("Contract")).alias("_source")).repartition(3)
    got = audits.partition_skew_profile(df).collect()
    assert len(got) == 3 and sum(r.rows for r in got) == 90


def test_null_actors_stay_null(spark):
    tables = f"{data_root()}/odd"
    events = activity.activity_add_actor_field_from_tables(spark, tables)
    source = spark.read.parquet(f"{tables}/activity_event.parquet")
    assert events.filter("actor is null").count() == source.filter("actor is null").count() > 0


def test_sessions_end_after_more_than_the_gap(spark):
    times = ["10:29:59", "10:59:59", "11:29:59.001", "11:29:59.001", "23:50:00", "24:00:00", "x", None]
    rows = [("u", f"2022-06-01 {t}" if t else None, k) for t, k in zip(times, ["a", "a", "", None, "b", "c", "d", "e"])]
    rows += [("u", "2022-06-02 00:20:00.0", "b"), (None, "2022-06-01 10:00:00", "a")]
    got = search.search_sessions(spark.createDataFrame(rows, "user_id string, datetime string, keyword string"))
    assert [(r.duration_seconds, r.searches, r.keywords) for r in got.orderBy("session_start").collect()] == [
        (1800.0, 2, 1), (0.0, 2, 1), (1800.0, 2, 1)]
