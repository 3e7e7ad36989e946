"""Search results kept current as rows arrive: keyword popularity and the interest shift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.search import DEFAULT_PERIODS, interest_shift_of_counts, with_period
from logweave.sources.files import SEARCH_COLUMNS_SCHEMA, day_of_directory, read_search_day_dirs
from logweave.sources.tables import ChangelogTable, overwrite_partitions
from logweave.streaming.common import file_stream, run_until_caught_up, upsert_each_batch


def search_trending_stream(spark: SparkSession, landing: str, schema, checkpoint: str, table: ChangelogTable,
                           periods=DEFAULT_PERIODS, max_files_per_trigger: int = 1) -> None:
    """Counts per (period, keyword) in the stream's state (NULL keyword is one keyword; rows
    outside both periods are ignored); changed counts are upserted each micro-batch."""
    rows = file_stream(spark, "parquet", landing, schema, max_files_per_trigger)
    counts = with_period(rows, periods).groupBy("period", "keyword").agg(F.count(F.lit(1)).alias("search_count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_each_batch(table))
    run_until_caught_up(writer, checkpoint)


def load_search_days(spark: SparkSession, landing: str, state_path: str, test_account: DataFrame,
                     user_label: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Take the daily directories ``<landing>/<yyyyMMdd>/`` that have new files since the last run, and
    bring the stored interest shift up to date. Returns it.

    Searches are stored as counts per day, user and keyword. A day with new files is counted again as a
    whole and replaces its stored counts, so neither a repeated day nor a resumed run counts twice.
    """
    counts_path, shift_path = f"{state_path}/daily_counts", f"{state_path}/interest_shift"
    new_files = file_stream(spark, "parquet", f"{landing}/*", SEARCH_COLUMNS_SCHEMA).select(day_of_directory())

    def count_days(batch: DataFrame, batch_id: int) -> None:
        days = [r.log_day for r in batch.distinct().collect()]
        if days:
            counts = read_search_day_dirs(spark, landing, days).groupBy("log_day", "user_id", "keyword").agg(
                F.count(F.lit(1)).alias("n"))
            overwrite_partitions(counts, counts_path, ["log_day"])

    run_until_caught_up(new_files.writeStream.foreachBatch(count_days), f"{state_path}/checkpoint")
    stored = spark.read.schema("user_id string, keyword string, n bigint, log_day string").parquet(counts_path)
    counts = (with_period(stored.filter("user_id is not null and keyword is not null"), periods)
              .groupBy("user_id", "period", "keyword").agg(F.sum("n").alias("search_count")))
    interest_shift_of_counts(counts, test_account, user_label).write.mode("overwrite").parquet(shift_path)
    return spark.read.parquet(shift_path)
