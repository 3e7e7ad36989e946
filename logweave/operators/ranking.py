"""Distributed ranking without gathering a group into one task.

``row_number().over(Window.partitionBy(g).orderBy(...))`` sends every row of a group to a single
task. For a group like "all keywords of a period" that is unbounded. Here the rows are sorted
with a range-partitioned global sort, the sorted result is checkpointed to the shared folder so
its partitioning is fixed, and ranks come from per-partition row counts (one row per partition,
a bounded table) plus each row's offset inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                       name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based distinct rank of each row within its group, by ``order``.

    ``order`` must make the ordering total within a group for ranks to be reproducible.
    """
    spark = df.sparkSession
    shared_dir(spark)  # make sure a reliable checkpoint folder exists
    ordered = df.orderBy(*[F.col(g).asc_nulls_first() for g in groups], *order)
    fixed = ordered.checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    indexed = fixed.select("*", F.shiftright(mid, _ROW_BITS).alias("__pid"),
                           F.bitwise_not(F.shiftleft(F.lit(-1).cast("bigint"), _ROW_BITS))
                           .bitwiseAND(mid).alias("__row"))
    # one row per non-empty partition: a table bounded by the partition count
    sizes = indexed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    positioned = (indexed.join(F.broadcast(offsets), "__pid")
                  .withColumn("__pos", F.col("__off") + F.col("__row")))
    firsts = (positioned.groupBy(*groups).agg(F.min("__pos").alias("__first"))
              .select(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)], "__first"))
    cond = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(groups)]
    out = positioned.join(firsts, cond)
    return out.select(*df.columns, (F.col("__pos") - F.col("__first") + 1).alias(name))
