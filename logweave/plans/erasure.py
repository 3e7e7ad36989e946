"""Erasing users from the stored search log and label lists, with a receipt.

A job may stop at any point, so nothing stored is touched before the rows that stay are written aside
in full. From then on a restart only repeats the replacement. The rows set aside are emptied at
the end, or a later request could not reach them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logweave.sources.tables import overwrite_partitions, read_if_exists


def _bare(user_id: Column) -> Column:
    """An id without the zeros in front, which some systems drop."""
    return F.ltrim(F.trim(user_id), F.lit("0"))


def _listed(ids: DataFrame) -> DataFrame:
    return (ids.filter("user_id is not null").select("user_id").distinct()
            .select("user_id", F.trim("user_id").alias("id"), _bare(F.col("user_id")).alias("bare")))


def without_users(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose user_id is none of ``ids``, spaces around either aside. Rows without one stay."""
    erased = _listed(ids).select("id").distinct()
    return rows.join(erased, F.trim(rows["user_id"]) == erased["id"], "left_anti")


def _matches(search: DataFrame, listed: DataFrame) -> DataFrame:
    """Searches per id and day, of the listed ids and of those that differ from them in leading zeros only."""
    bare = listed.select("bare").distinct()
    return (search.select(F.trim("user_id").alias("id"), "log_day").join(bare, _bare(F.col("id")) == bare["bare"], "left_semi")
            .groupBy("id", "log_day").agg(F.count("*").alias("n")))


def erasure_receipt(search: DataFrame, labels: DataFrame, ids: DataFrame) -> DataFrame:
    """What erasing ``ids`` removes: (user_id, search_rows, label_rows, days, unclear_rows), one row per id.

    ``unclear_rows`` counts searches that stay though their user_id differs in leading zeros only; a person
    must decide on them.
    """
    listed = _listed(ids)
    matches = _matches(search, listed)
    erased = (matches.join(listed.select("id", "user_id"), "id").groupBy("user_id")
              .agg(F.sum("n").alias("search_rows"), F.count_distinct("log_day").alias("days")))
    unclear = (matches.join(listed.select("id"), "id", "left_anti").select("n", _bare(F.col("id")).alias("bare"))
               .join(listed.select("bare", "user_id"), "bare").groupBy("user_id").agg(F.sum("n").alias("unclear_rows")))
    labelled = (labels.groupBy(F.trim("user_id").alias("id")).agg(F.count("*").alias("n"))
                .join(listed.select("id", "user_id"), "id").select("user_id", F.col("n").alias("label_rows")))
    found = listed.select("user_id").join(erased, "user_id", "left").join(labelled, "user_id", "left").join(unclear, "user_id", "left")
    return found.select("user_id", "search_rows", "label_rows", "days", "unclear_rows").fillna(0)


def read_search_days(spark: SparkSession, path: str) -> DataFrame:
    """The search log stored by log_day, days as text."""
    schema = spark.read.parquet(path).schema
    return spark.read.schema(StructType([StructField(f.name, StringType()) if f.name == "log_day" else f for f in schema])).parquet(path)


def erase_users(spark: SparkSession, search_path: str, labels_path: str, ids: DataFrame, request_path: str) -> DataFrame:
    """Delete the users ``ids`` (user_id) from the search log stored by log_day and from the label lists.
    Returns the receipt (see ``erasure_receipt``), which stays stored under ``request_path``.

    Every request needs a ``request_path`` of its own. Running it again continues where it stopped, and once
    it is done changes nothing. Days without a row of these users are not written. Until the request is done, no
    other job may write to the days it changes. A day that loses all its rows stays as an empty one.
    """
    receipt, days_path, done = (f"{request_path}/{name}" for name in ("receipt", "days", "done"))
    kept_search, kept_labels = f"{request_path}/kept_search", f"{request_path}/kept_labels"
    if read_if_exists(spark, days_path) is None:
        search, labels = read_search_days(spark, search_path), spark.read.parquet(labels_path)
        erasure_receipt(search, labels, ids).write.mode("overwrite").parquet(receipt)
        listed = _listed(ids)
        days = [r[0] for r in _matches(search, listed).join(listed, "id", "left_semi").select("log_day").distinct().collect()]
        (without_users(search.filter(F.col("log_day").isin(days)), ids)
         .write.mode("overwrite").partitionBy("log_day").parquet(kept_search))
        without_users(labels, ids).write.mode("overwrite").parquet(kept_labels)
        spark.createDataFrame([(d,) for d in days], "log_day string").coalesce(1).write.mode("overwrite").parquet(days_path)
    if read_if_exists(spark, done) is None:
        days = {r[0] for r in spark.read.parquet(days_path).collect()}
        columns = StructType([f for f in spark.read.parquet(search_path).schema if f.name != "log_day"])
        kept = spark.read.schema(StructType([*columns, StructField("log_day", StringType())])).parquet(kept_search)
        overwrite_partitions(kept, search_path, ["log_day"])
        for day in days - {r[0] for r in kept.select("log_day").distinct().collect()}:
            spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{search_path}/log_day={day}")
        if spark.read.parquet(receipt).filter("label_rows > 0").first():
            spark.read.parquet(kept_labels).write.mode("overwrite").parquet(labels_path)
        spark.range(0, 1, 1, 1).write.mode("overwrite").parquet(done)
    for path in (kept_search, kept_labels):
        spark.createDataFrame([], "user_id string").write.mode("overwrite").parquet(path)
    return spark.read.parquet(receipt)
