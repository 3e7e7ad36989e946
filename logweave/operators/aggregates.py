"""Aggregations: conditional sums, top value per key, distinct counts with NULL, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_sums(df: DataFrame, keys: Sequence[str], pivot: Column, values: Sequence[str],
                     measure: Column, names: Sequence[str]) -> DataFrame:
    """One column per pivot value with the sum of ``measure`` over matching rows.

    Same result as ``groupBy(keys).pivot(pivot, values).sum(measure)`` (a missing cell is NULL)
    but planned as a single hash aggregate: one shuffle, no pivot-value discovery job.
    """
    aggs = [F.sum(F.when(pivot == F.lit(v), measure)).alias(n) for v, n in zip(values, names)]
    return df.groupBy(*keys).agg(*aggs)


def top_value_per_key(counts: DataFrame, keys: Sequence[str], value: str, count: str) -> DataFrame:
    """For each key, the value with the highest count; ties go to the smallest value.

    Written as ``min(struct(-count, value))`` so it is an ordinary aggregate with a partial
    step before the shuffle: no group is ever gathered whole into one task.
    """
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v")))
    return (counts.groupBy(*keys).agg(best.alias("__best"))
            .select(*keys, F.col("__best.v").alias(value), (-F.col("__best.neg")).alias(count)))


def count_distinct_with_null(df: DataFrame, column: Column, name: str = "count") -> DataFrame:
    """Number of distinct values of ``column``, NULL counting as one value (unlike
    ``count_distinct``, which skips NULL)."""
    return df.select(column.alias("__v")).distinct().agg(F.count(F.lit(1)).alias(name))


def partition_profile(df: DataFrame, key: str) -> DataFrame:
    """Rows and key range per physical partition, as a skew report. Empty partitions give
    no row."""
    return (df.select(F.spark_partition_id().alias("partition_id"), F.col(key).alias("__k"))
            .groupBy("partition_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("__k").alias("keyed_rows"),
                 F.count_distinct("__k").alias("distinct_keys"),
                 F.min("__k").alias("min_key"), F.max("__k").alias("max_key")))


def expand_copies(df: DataFrame, count_col: str, copy_col: str = "copy", chunk: int = 10_000) -> DataFrame:
    """Turn each row with a count back into that many rows, numbered 1..count in ``copy_col``.

    Expansion happens in two bounded steps (chunks of at most ``chunk`` copies), so a row
    standing for millions of copies never builds one huge array.
    """
    chunked = df.withColumn("__chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk))))
    start = F.col("__chunk") * chunk + 1
    stop = F.least(F.col(count_col), start + chunk - 1)
    return (chunked.withColumn(copy_col, F.explode(F.sequence(start, stop)))
            .drop("__chunk"))


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_column(df: DataFrame, column: str, name: str = "sum") -> DataFrame:
    """Associative sum, partial per task before one final merge."""
    return df.agg(F.sum(column).alias(name))
