"""Alerts for bursts of clicks, raised while the clicks still arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.timeuuid import floor_div
from logweave.plans.ads import funnel_events
from logweave.sources.tables import ChangelogTable
from logweave.streaming.common import file_stream, run_until_caught_up

PLACE = ["publisher_id", "job_id"]


def bursts_of_slots(slots: DataFrame, gap: int, least: int) -> DataFrame:
    """Runs of at least ``least`` clicks without a pause longer than ``gap`` microseconds, from clicks counted by slot."""
    in_order = Window.partitionBy(*PLACE).orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    return (slots.withColumn("start", F.when(starts, F.col("first")))
            .withColumn("start", F.last("start", ignorenulls=True).over(in_order))
            .groupBy(*PLACE, "start").agg(F.max("last").alias("end"), F.sum("clicks").alias("clicks")).filter(F.col("clicks") >= least))


def click_burst_alerts(spark: SparkSession, landing: str, schema, state_path: str, gap_minutes: int = 30, least: int = 3,
                       max_files_per_trigger: int = 1) -> None:
    """Keep the alerts under ``state_path`` current from newly landed tracking files. Read them with ``read_alerts``.

    A burst is a run of at least ``least`` clicks of one publisher on one job, with no pause longer than
    ``gap_minutes``. It is reported as soon as it has so many clicks, and corrected while it grows. A late
    click can lengthen a burst or join two, however late it is: there is no watermark.

    The stream's state drops repeated clicks and counts the others in slots as long as the gap. Clicks of one slot
    are always in one run, so runs are found from a few rows, however many clicks a publisher sends. Each batch
    writes the slots and the alerts it changed under its own number, so a batch that is replayed replaces both.
    """
    gap = gap_minutes * 60_000_000
    slots = ChangelogTable(spark, f"{state_path}/slots", [*PLACE, "slot"])
    alerts = ChangelogTable(spark, f"{state_path}/alerts", PLACE)
    events = funnel_events(file_stream(spark, "parquet", landing, schema, max_files_per_trigger), ["click"])
    clicks = (events.filter("publisher_id is not null and job_id is not null")
              .select(*PLACE, F.lower("create_time").alias("click"), F.col("event_micros").alias("at")).dropDuplicates([*PLACE, "click"]))
    counted = clicks.groupBy(*PLACE, floor_div(F.col("at"), gap).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("clicks"))

    def report(batch: DataFrame, batch_id: int) -> None:
        slots.upsert(batch, batch_id)
        stored = slots.current()
        if stored is None:  # no click so far
            return
        changed = stored.join(slots.written(batch_id).select(*PLACE).distinct(), PLACE, "left_semi")
        # All bursts of a place are one row, so a burst that has merged into another goes with the old row.
        alerts.upsert(bursts_of_slots(changed, gap, least).groupBy(*PLACE).agg(
            F.collect_list(F.struct("start", "end", "clicks")).alias("bursts")), batch_id)

    run_until_caught_up(counted.writeStream.outputMode("update").foreachBatch(report), f"{state_path}/checkpoint")


def read_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """One row per burst: (publisher_id, job_id, burst_start, burst_end, clicks)."""
    stored = ChangelogTable(spark, f"{state_path}/alerts", PLACE).current()
    if stored is None:
        stored = spark.createDataFrame([], "publisher_id long, job_id long, bursts array<struct<start:long,end:long,clicks:long>>")
    return (stored.select(*PLACE, F.explode("bursts").alias("b"))
            .select(*PLACE, F.timestamp_micros("b.start").alias("burst_start"), F.timestamp_micros("b.end").alias("burst_end"), "b.clicks"))
