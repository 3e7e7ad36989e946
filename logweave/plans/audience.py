"""What audiences do over the days: how many contracts a range of days reaches, and which categories
follow one another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.categories import APP_CATEGORIES, app_category
from logweave.functions.dates import day_to_date
from logweave.plans.viewing import SENTINEL_CONTRACT, categorized_rows, daily_category_durations, flatten_view_log
from logweave.session import output_dir
from logweave.sources.tables import overwrite_partitions, read_table

#: log2 of a sketch's registers: at most 64 KB, and a standard error of 0.4 % once sketches are merged.
SKETCH_LG_REGISTERS = 16


def store_daily_reach(rows: DataFrame, path: str) -> None:
    """Store a sketch of each day's and category's contracts in the table at ``path``, by ``log_date``.

    A sketch has a fixed largest size and can be merged with others. A day that is loaded again replaces its sketches.
    Rows that count for no category are kept as an empty sketch without one, so that the table knows their day.
    """
    counted = F.col("contract").isNotNull() & (F.col("contract") != SENTINEL_CONTRACT)
    category = F.when(counted, app_category(F.col("app_name"), APP_CATEGORIES))
    sketches = (rows.select("log_date", category.alias("category"), "contract").groupBy("log_date", "category")
                .agg(F.hll_sketch_agg(F.when(F.col("category").isNotNull(), F.col("contract")), SKETCH_LG_REGISTERS).alias("contracts")))
    overwrite_partitions(sketches, path, ["log_date"])


def read_daily_reach(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("category string, contracts binary, log_date string").parquet(path)


def trailing_reach(stored: DataFrame, days: int = 7) -> DataFrame:
    """Contracts reached in the ``days`` days that end with each day, per category and for all together, from the
    first stored day to the last: (day, category, reach_approx). Reads only the stored sketches."""
    last = stored.agg(F.max(day_to_date(F.col("log_date"))).alias("last"))
    ends = F.sequence(F.col("date"), F.least(F.date_add("date", days - 1), "last"), F.expr("interval 1 day"))
    return (stored.filter("category is not null").withColumn("date", day_to_date(F.col("log_date"))).join(last)
            .select("category", "contracts", F.explode(ends).alias("date"))
            .select("date", "contracts", F.explode(F.array("category", F.lit("All"))).alias("category"))
            .groupBy("date", "category").agg(F.hll_sketch_estimate(F.hll_union_agg("contracts")).alias("reach_approx"))
            .select(F.date_format("date", "yyyyMMdd").alias("day"), "category", "reach_approx"))


def stored_daily_reach_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = output_dir(spark, "daily_reach", tables_dir)
    store_daily_reach(flatten_view_log(read_table(spark, tables_dir, "view_log")), path)
    return trailing_reach(read_daily_reach(spark, path))


def viewing_sequences(rows: DataFrame, least: float = 0.1) -> DataFrame:
    """Orders of favourite categories that a share of ``least`` or more of the contracts go through:
    (pattern, length, contracts, support).

    A contract goes through a pattern if its days' most watched categories contain it in this order, each on a
    day of its own, with or without days between.
    """
    spark = rows.sparkSession
    daily = daily_category_durations(categorized_rows(rows)).filter("most_watch is not null")
    histories = (daily.groupBy("contract").agg(F.sort_array(F.collect_list(F.struct("date", "most_watch"))).alias("days"))
                 .select(F.transform("days", lambda d: F.array(d["most_watch"])).alias("sequence")).cache())
    total, longest = histories.agg(F.count("*"), F.max(F.size("sequence"))).first()
    # The miner rounds its share up to whole contracts, so it gets a little less and the exact limit follows.
    miner = PrefixSpan(minSupport=least * (1 - 1e-9), maxPatternLength=longest or 1)
    found = (miner.findFrequentSequentialPatterns(histories) if total else
             spark.createDataFrame([], "sequence array<array<string>>, freq long"))
    return (found.select(F.array_join(F.flatten("sequence"), " > ").alias("pattern"), F.size("sequence").alias("length"),
                         F.col("freq").alias("contracts"), (F.col("freq") / (total or 1)).alias("support"))
            .filter(F.col("support") >= least))


def viewing_sequences_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return viewing_sequences(flatten_view_log(read_table(spark, tables_dir, "view_log")))
