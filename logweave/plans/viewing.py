"""Viewing-log jobs: daily watch time per contract and content category, and the reports,
audits and segmentations built on the same categorised rows.

The viewing log has one row per exported document. A handful of contracts hold a large
share of rows (one holds about a tenth), so every aggregation here is an ordinary hash
aggregate whose partial step runs before the shuffle: the hot contract reaches the reducer as
one pre-summed row per map task, never as raw rows. Windows run only over already aggregated
rows (at most one per contract and day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.categories import (APP_CATEGORIES, CATEGORY_COLUMNS, CATEGORY_NAMES, app_category,
                                           argmax_label, is_mapped_app)
from logweave.functions.dates import day_to_date
from logweave.operators.aggregates import conditional_sums
from logweave.session import output_dir, shared_dir
from logweave.sources.files import read_view_json_days
from logweave.sources.tables import overwrite_partitions, read_if_exists, read_table

SENTINEL_CONTRACT = "0"  # a box with no known contract


def flatten_view_log(view_log: DataFrame) -> DataFrame:
    """The export documents as flat viewing rows (doc_id, contract, mac, total_duration,
    app_name, log_date). Only these columns are read from the scan."""
    return view_log.select(
        F.col("_id").alias("doc_id"),
        F.col("_source.Contract").alias("contract"),
        F.col("_source.Mac").alias("mac"),
        F.col("_source.TotalDuration").alias("total_duration"),
        F.col("_source.AppName").alias("app_name"),
        F.col("log_date"),
    )


def in_day_range(rows: DataFrame, first_day: str | None, last_day: str | None, column: str = "log_date") -> DataFrame:
    """Rows whose ``yyyyMMdd`` day lies in the inclusive range (no bound: all rows)."""
    if first_day is not None:
        rows = rows.filter(F.col(column) >= first_day)
    if last_day is not None:
        rows = rows.filter(F.col(column) <= last_day)
    return rows


def categorized_rows(rows: DataFrame, mapping=APP_CATEGORIES) -> DataFrame:
    """Viewing rows with a ``category``; rows of unmapped apps and of the unknown ('0') or
    NULL contract are dropped."""
    return (rows.filter(F.col("contract").isNotNull() & (F.col("contract") != SENTINEL_CONTRACT))
            .withColumn("category", app_category(F.col("app_name"), mapping))
            .filter(F.col("category").isNotNull()))


def daily_category_durations(categorized: DataFrame) -> DataFrame:
    """Per contract and day: one duration column per category (NULL when nothing to sum) and
    that day's most-watched category."""
    sums = conditional_sums(categorized, ["contract", "log_date"], F.col("category"), CATEGORY_NAMES,
                            F.col("total_duration"), CATEGORY_COLUMNS)
    return sums.select(
        "contract", F.col("log_date").alias("date"), *CATEGORY_COLUMNS,
        argmax_label([F.col(c) for c in CATEGORY_COLUMNS], CATEGORY_NAMES).alias("most_watch"))


def with_active_days(daily: DataFrame) -> DataFrame:
    """Add active_days: the number of rows (days) of each contract. The window runs over
    aggregated rows, so a partition holds at most one row per day of the range."""
    return daily.withColumn("active_days", F.count(F.lit(1)).over(Window.partitionBy("contract")))


def viewing_summary(rows: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """One row per contract and day: five category durations, the day's top category and the
    contract's active days in the range."""
    selected = categorized_rows(in_day_range(rows, first_day, last_day))
    return with_active_days(daily_category_durations(selected))


def viewing_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return viewing_summary(flatten_view_log(read_table(spark, tables_dir, "view_log")))


def load_viewing_summary(spark: SparkSession, json_root: str, first_day: str, last_day: str,
                         sink=None) -> DataFrame:
    """The daily load: read the range's ``<yyyyMMdd>.json`` files in one scan with an explicit
    schema, summarise, and append the result to the warehouse through ``sink`` (a callable
    taking the DataFrame, e.g. a JDBC append into ``summary_behavior_data``)."""
    rows = read_view_json_days(spark, json_root, first_day, last_day)
    result = viewing_summary(rows, first_day, last_day)
    if sink is not None:
        sink(result)
    return result


def write_flat_view_rows(rows: DataFrame, bad_lines: DataFrame, path: str) -> None:
    """Write ingested viewing rows partitioned by log_date (a rerun replaces the same days) and
    the malformed lines, with their file names, under ``<path>/_quarantine``."""
    overwrite_partitions(rows, path, ["log_date"])
    bad_lines.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_quarantine")


def viewing_daily_category_totals(rows: DataFrame) -> DataFrame:
    """Per day and category: total watch time, rows and distinct contracts."""
    return (categorized_rows(rows).groupBy("log_date", "category")
            .agg(F.sum("total_duration").alias("total_duration"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("contract").alias("contracts")))


def viewing_daily_category_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return viewing_daily_category_totals(flatten_view_log(read_table(spark, tables_dir, "view_log")))


def viewing_contract_profile(rows: DataFrame) -> DataFrame:
    """Per contract over the whole period: category totals, favourite, total, active days and
    devices, from a single aggregate."""
    cat = categorized_rows(rows)
    aggs = [F.sum(F.when(F.col("category") == F.lit(n), F.col("total_duration"))).alias(c)
            for n, c in zip(CATEGORY_NAMES, CATEGORY_COLUMNS)]
    prof = cat.groupBy("contract").agg(*aggs, F.count_distinct("log_date").alias("active_days"),
                                       F.count_distinct("mac").alias("devices"))
    cols = [F.col(c) for c in CATEGORY_COLUMNS]
    total = F.aggregate(F.array(*[F.coalesce(c, F.lit(0)) for c in cols]), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + x)
    any_value = F.coalesce(*cols).isNotNull()
    return prof.select("contract", *CATEGORY_COLUMNS,
                       F.when(any_value, total).alias("total_duration"),
                       argmax_label(cols, CATEGORY_NAMES).alias("favourite"),
                       "active_days", "devices")


def viewing_contract_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return viewing_contract_profile(flatten_view_log(read_table(spark, tables_dir, "view_log")))


def unmapped_app_names(rows: DataFrame, mapping=APP_CATEGORIES) -> DataFrame:
    """Rows whose app name has no category, per app name (NULL is one value)."""
    return (rows.filter(~is_mapped_app(F.col("app_name"), mapping))
            .groupBy("app_name")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("contract").alias("contracts"),
                 F.sum("total_duration").alias("total_duration")))


def unmapped_app_names_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmapped_app_names(flatten_view_log(read_table(spark, tables_dir, "view_log")))


def contract_skew_profile(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Contracts (NULL and '0' included) holding at least ``min_share`` of all rows.

    The total is a scalar subquery, so no join or single-task window is needed for shares.
    """
    total = rows.select(F.count(F.lit(1))).scalar()
    per = rows.groupBy("contract").agg(F.count(F.lit(1)).alias("row_count"),
                                       F.count_distinct("log_date").alias("days"))
    return (per.filter(F.col("row_count") >= F.lit(min_share) * total)
            .select("contract", "row_count", (F.col("row_count") / total).alias("share"), "days"))


def contract_skew_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_skew_profile(flatten_view_log(read_table(spark, tables_dir, "view_log")))


def view_log_dedupe(view_log: DataFrame) -> DataFrame:
    """One row per export document id, columns unchanged."""
    return view_log.dropDuplicates(["_id"])


def write_view_log_dedupe(view_log: DataFrame, path: str) -> None:
    """Write the deduplicated log partitioned by log_date; a rerun replaces the same days."""
    overwrite_partitions(view_log_dedupe(view_log), path, ["log_date"])


def view_log_dedupe_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = output_dir(spark, "view_log_dedupe", tables_dir)
    view_log = read_table(spark, tables_dir, "view_log")
    write_view_log_dedupe(view_log, path)
    return spark.read.schema(view_log.schema).parquet(path).select(*view_log.columns)


def watch_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of watch time per category, with exact row counts.

    ``percentile_approx`` keeps a mergeable sketch per group (partial aggregation), with rank
    error at most 1/accuracy of the group's values.
    """
    vals = categorized_rows(rows).filter(F.col("total_duration").isNotNull())
    q = F.percentile_approx("total_duration", [0.5, 0.9, 0.99], accuracy)
    return (vals.groupBy("category").agg(q.alias("__q"), F.count(F.lit(1)).alias("rows"))
            .select("category", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99"), "rows"))


def watch_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watch_quantiles(flatten_view_log(read_table(spark, tables_dir, "view_log")))


def merge_viewing_summary(spark: SparkSession, rows: DataFrame, first_day: str, last_day: str,
                          table_path: str) -> None:
    """Rerun-safe load of one day range into the warehouse summary at ``table_path``.

    The table holds the daily rows (contract, date, category durations, most_watch), partitioned by
    date. Loaded rows replace those of the same contract and date, and all others stay. Only the
    partitions of loaded days are read and written, so a repeated or resumed load leaves the same rows.
    """
    daily = daily_category_durations(categorized_rows(in_day_range(rows, first_day, last_day)))
    if read_if_exists(spark, table_path) is not None:
        stored = _stored_days(spark, table_path).filter(F.col("date").between(first_day, last_day))
        others = stored.join(daily.select("contract", "date"), ["contract", "date"], "left_anti")
        # A reliable copy, as the write replaces the files that are read here.
        shared_dir(spark)
        daily = daily.unionByName(others.select(*daily.columns)).checkpoint()
    overwrite_partitions(daily, table_path, ["date"])


# stored daily rows; explicit so the date partition is read back as yyyyMMdd text
DAILY_SUMMARY_DDL = ("contract string, " + ", ".join(f"{c} bigint" for c in CATEGORY_COLUMNS)
                     + ", most_watch string, date string")


def _stored_days(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(DAILY_SUMMARY_DDL).parquet(table_path)


def read_merged_summary(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored summary, each contract with its number of days in the table."""
    return with_active_days(_stored_days(spark, table_path)).select(
        "contract", "date", *CATEGORY_COLUMNS, "most_watch", "active_days")


def household_components(rows: DataFrame) -> DataFrame:
    """Contracts grouped into households: connected through shared device addresses (Mac).
    household is the smallest contract of the component; size its number of contracts."""
    from logweave.operators.graph import components_by_shared_key
    valid = rows.filter(F.col("contract").isNotNull() & (F.col("contract") != SENTINEL_CONTRACT))
    pairs = valid.select("contract", "mac")
    comp = components_by_shared_key(pairs, "contract", "mac")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("contract", F.col("component").alias("household"), "size")


def household_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return household_components(flatten_view_log(read_table(spark, tables_dir, "view_log")))


SHARE_COLUMNS = [f"{c}_share" for c in CATEGORY_COLUMNS]


def viewing_taste_shares(profile: DataFrame) -> DataFrame:
    """Per contract with positive total watch time: each category's share of it (NULL as 0)."""
    pos = profile.filter(F.col("total_duration") > 0)
    return pos.select("contract", *[(F.coalesce(F.col(c), F.lit(0)) / F.col("total_duration")).alias(s)
                                    for c, s in zip(CATEGORY_COLUMNS, SHARE_COLUMNS)])


def contract_viewing_segments(rows: DataFrame, k: int = 5) -> DataFrame:
    """Five viewing-taste segments by k-means on category shares, with each contract's distance
    to its segment centroid."""
    from logweave.operators.clustering import kmeans_segments
    shares = viewing_taste_shares(viewing_contract_profile(rows))
    return kmeans_segments(shares, "contract", SHARE_COLUMNS, k)


def contract_viewing_segments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contract_viewing_segments(flatten_view_log(read_table(spark, tables_dir, "view_log")))


def viewing_hot_contract_days(rows: DataFrame) -> DataFrame:
    """Per day: the contract with the most rows (NULL and '0' are contracts too; ties to the smallest,
    NULL last), its rows and its share of the day."""
    per = rows.groupBy("log_date", "contract").agg(F.count(F.lit(1)).alias("n"))
    largest = F.min(F.struct((-F.col("n")).alias("o"), F.col("contract").isNull().alias("missing"), "contract", "n"))
    return (per.groupBy("log_date").agg(largest.alias("top"), F.sum("n").alias("day_rows"))
            .select("log_date", "top.contract", F.col("top.n").alias("row_count"), "day_rows",
                    (F.col("top.n") / F.col("day_rows")).alias("share")))


def viewing_hot_contract_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return viewing_hot_contract_days(flatten_view_log(read_table(spark, tables_dir, "view_log")))


def viewing_retention_cohorts(rows: DataFrame) -> DataFrame:
    """Of the contracts first active on a day, how many are active again so many days later.

    A contract is active on the days of its viewing summary rows. The windows see one row per contract
    and day, then one row per cohort and day.
    """
    days = categorized_rows(rows).select("contract", "log_date").distinct()
    first = F.min("log_date").over(Window.partitionBy("contract"))
    after = F.datediff(day_to_date(F.col("log_date")), day_to_date(F.col("cohort_day")))
    counts = (days.withColumn("cohort_day", first)
              .groupBy("cohort_day", after.alias("days_after")).agg(F.count(F.lit(1)).alias("active")))
    size = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_day", "days_after", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def viewing_retention_cohorts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return viewing_retention_cohorts(flatten_view_log(read_table(spark, tables_dir, "view_log")))
