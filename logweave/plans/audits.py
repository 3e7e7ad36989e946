"""Load audits across the viewing and search logs: coverage by day, row and id counts,
partition skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.aggregates import partition_profile
from logweave.sources.files import day_spine_frame
from logweave.sources.tables import read_table


def daily_row_counts(view_log: DataFrame, search_log: DataFrame) -> DataFrame:
    """Per source and day: rows, distinct ids and repeated rows."""
    def per_day(df: DataFrame, source: str, day: str, key: str) -> DataFrame:
        return (df.groupBy(F.col(day).alias("day"))
                .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_ids"))
                .select(F.lit(source).alias("source"), "day", "row_count", "distinct_ids",
                        (F.col("row_count") - F.col("distinct_ids")).alias("repeated")))
    return per_day(view_log, "view_log", "log_date", "_id").unionByName(
        per_day(search_log, "search_log", "log_day", "event_id"))


def daily_row_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_row_counts(read_table(spark, tables_dir, "view_log"), read_table(spark, tables_dir, "search_log"))


def missing_log_days(spark: SparkSession, view_log: DataFrame, search_log: DataFrame,
                     first_day: str = "20220401", last_day: str = "20220714") -> DataFrame:
    """Every day of the range with its viewing and search row counts; ``missing`` when both
    are zero. Counts are aggregated per day before meeting the (small) day spine."""
    spine = day_spine_frame(spark, first_day, last_day)
    views = (view_log.filter(F.col("log_date").between(first_day, last_day))
             .groupBy(F.col("log_date").alias("day")).agg(F.count(F.lit(1)).alias("view_rows")))
    searches = (search_log.filter(F.col("log_day").between(first_day, last_day))
                .groupBy(F.col("log_day").alias("day")).agg(F.count(F.lit(1)).alias("search_rows")))
    out = spine.join(views, "day", "left").join(searches, "day", "left")
    v = F.coalesce(F.col("view_rows"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("search_rows"), F.lit(0)).cast("bigint")
    return out.select("day", v.alias("view_rows"), s.alias("search_rows"), ((v == 0) & (s == 0)).alias("missing"))


def missing_log_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_log_days(spark, read_table(spark, tables_dir, "view_log"), read_table(spark, tables_dir, "search_log"))


def partition_skew_profile(view_log: DataFrame) -> DataFrame:
    """Rows and contract range of each partition in which Spark reads the viewing log."""
    return partition_profile(view_log.select(F.col("_source.Contract").alias("contract")), "contract")


def partition_skew_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_skew_profile(read_table(spark, tables_dir, "view_log"))
