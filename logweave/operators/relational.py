"""Projections and filters over nested and flat tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_nested(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Select dotted paths under new names; a value under a NULL struct is NULL."""
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


def add_struct_field(df: DataFrame, struct_col: str, field: str, value: Column) -> DataFrame:
    """Add a field at the end of a struct. A NULL struct stays NULL (``withField`` would keep it
    NULL too, but rebuilding it with ``struct`` would not)."""
    return df.withColumn(struct_col, F.when(F.col(struct_col).isNotNull(),
                                            F.col(struct_col).withField(field, value)))


def filter_shorter_than(df: DataFrame, column: str, length: int) -> DataFrame:
    return df.filter(F.length(column) < length)


def map_pair(df: DataFrame, column: str, factor: int = 2, name: str = "doubled") -> DataFrame:
    """Each value with ``factor`` times itself, as a pair of columns."""
    return df.select(F.col(column), (F.col(column) * factor).alias(name))


def first_rows(df: DataFrame, order: Sequence[str], n: int = 1) -> DataFrame:
    """The first ``n`` rows by an explicit order (a position column for input order). Each task
    keeps at most ``n`` rows before the final merge."""
    return df.orderBy(*order).limit(n)


def sql_over_frames(query: str, **frames: DataFrame) -> DataFrame:
    """Run aggregate SQL over DataFrames named in the query as ``{name}`` placeholders."""
    spark = next(iter(frames.values())).sparkSession
    return spark.sql(query, **frames)


def literal_table(spark, rows: list, schema: str, slices: int | None = None) -> DataFrame:
    """A small table from literal rows (possibly none) with an explicit schema."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(slices) if slices else df
