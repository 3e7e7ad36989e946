"""Tables on shared storage: partition overwrites, keyed upserts and the jobs that keep state in them."""

import os
import uuid

from pyspark.sql import functions as F

from logweave.plans import ads, viewing
from logweave.sources.tables import ChangelogTable, overwrite_partitions

VIEW_ROWS = "contract string, app_name string, total_duration long, log_date string"
TRACKING = ("create_time string, custom_track string, bid double, job_id long, campaign_id long, "
            "group_id long, publisher_id long")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_partition_gets_few_files(spark, scratch):
    path = f"{scratch}/{uuid.uuid4().hex}"
    rows = spark.range(0, 4000, 1, 16).select("id", (F.col("id") % 4).alias("day"))
    overwrite_partitions(rows, path, ["day"])
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert len(files) == 4
    assert spark.read.parquet(path).count() == 4000


def test_upserts_survive_replay_and_compaction(spark, scratch):
    table = ChangelogTable(spark, f"{scratch}/{uuid.uuid4().hex}", ["k"], compact_every=2)
    assert table.current() is None
    expected = {}
    for batch in range(6):
        new = {None: batch, "all": batch, f"only {batch}": batch}
        frame = spark.createDataFrame(list(new.items()), "k string, v int")
        table.upsert(frame, batch)
        table.upsert(frame, batch)
        expected |= new
        assert dict(rows_of(table.current())) == expected
    assert dict(rows_of(table.current(before=1))) == {None: 0, "all": 0, "only 0": 0}
    # A folded batch is not read any more, whatever its folder holds.
    table.upsert(spark.createDataFrame([("stray", 0)], "k string, v int"), 3)
    assert dict(rows_of(table.current())) == expected


def test_a_partial_reload_keeps_other_contracts(spark, scratch):
    path = f"{scratch}/{uuid.uuid4().hex}"
    first = [("a", "KPLUS", 5, "20220401"), ("b", "KPLUS", 7, "20220401"), ("a", "VOD", 1, "20220402")]
    again = [("a", "KPLUS", 9, "20220401"), ("c", "VOD", 2, "20220401")]
    for rows in (first, again, again, []):
        viewing.merge_viewing_summary(spark, spark.createDataFrame(rows, VIEW_ROWS), "20220401", "20220402", path)
    expected = spark.createDataFrame(again + first[1:], VIEW_ROWS)
    merged = viewing.read_merged_summary(spark, path)
    assert rows_of(merged) == rows_of(viewing.viewing_summary(expected).select(*merged.columns))


def test_late_tracking_rows_update_their_hour(spark, scratch):
    run = f"{scratch}/{uuid.uuid4().hex}"
    hour = "2d3aee00-f8e2-11ec-8a6c-0242ac120002"
    other = "2d3aee00-f9e2-11ec-8a6c-0242ac120002"
    deliveries = [
        [(hour, "click", 1.0, 1, 2, None, 3), (hour, "click", None, 1, 2, None, 3), (other, "click", 4.0, 1, 2, 5, 3)],
        [(hour, "click", 1.01, 1, 2, None, 3), (hour, "qualified", None, 1, 2, None, 3)],
        [("not a time", "click", 1.0, 1, 2, None, 3)],
    ]
    jobs = spark.createDataFrame([(1, 10)], "id long, company_id long")
    for rows in deliveries:
        frame = spark.createDataFrame(rows, TRACKING)
        frame.coalesce(1).write.mode("append").parquet(f"{run}/landing")
        for _ in range(2):
            ads.incremental_ad_fact(spark, f"{run}/landing", frame.schema, f"{run}/state")
    whole = spark.createDataFrame(sum(deliveries, []), TRACKING)
    expected = rows_of(ads.ad_fact_table(ads.hourly_ad_funnel(whole), jobs))
    assert len(expected) == 2
    assert rows_of(ads.read_incremental_ad_fact(spark, f"{run}/state", jobs)) == expected
