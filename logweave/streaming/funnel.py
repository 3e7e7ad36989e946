"""The hourly ad funnel kept current from a stream of tracking events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.ads import GRAIN, _finish_funnel, _funnel_aggregates, funnel_events
from logweave.sources.tables import ChangelogTable
from logweave.streaming.common import file_stream, run_until_caught_up, upsert_each_batch


def tracking_funnel_stream(spark: SparkSession, landing: str, schema, checkpoint: str, table: ChangelogTable,
                           max_files_per_trigger: int = 1) -> None:
    """Running funnel aggregates per six-key group in the stream's state; each micro-batch
    upserts the groups it changed (update mode), finished into the funnel's measures.

    A late event simply updates its own hour's group. There is no watermark, so no late event
    is dropped; the state holds one row of running sums per group.
    """
    events = file_stream(spark, "parquet", landing, schema, max_files_per_trigger)
    running = funnel_events(events).groupBy(*GRAIN).agg(*_funnel_aggregates())
    writer = running.writeStream.outputMode("update").foreachBatch(
        upsert_each_batch(table, lambda b: _finish_funnel(b, GRAIN)))
    run_until_caught_up(writer, checkpoint)


def funnel_table(table: ChangelogTable) -> DataFrame | None:
    cur = table.current()
    return None if cur is None else cur.select(*GRAIN, "bid_set", "spend_hour", "clicks", "qualified_application",
                                               "disqualified_application", "conversion")
