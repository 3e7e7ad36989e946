"""Job-dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.tags import tagged_text
from logweave.sources.tables import read_table


def tag_titles(jobs: DataFrame, seed: int = 42) -> DataFrame:
    """Each job's title with ': ' and a number 0-1000 from a hash of (seed, job id)."""
    return jobs.select("id", tagged_text(F.col("title"), F.col("id"), seed).alias("tagged"))


def tag_titles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_titles(read_table(spark, tables_dir, "jobs"))
