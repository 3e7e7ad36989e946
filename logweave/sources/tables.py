"""Table sinks on shared storage: rerun-safe partition overwrites and keyed upserts.

* ``overwrite_partitions`` replaces only the partitions present in the new data (dynamic
  partition overwrite), so loading a day twice leaves the same table.
* ``ChangelogTable`` is a keyed upsert table: each batch is written under its own batch id
  (a replay overwrites that batch) and readers see the newest version of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the input folder, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Rows are gathered by partition first, large partitions in several tasks, so that a partition
    gets a few large files and not one from every task.
    """
    (df.hint("rebalance", *[F.col(c) for c in partition_by])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def store_counts(rows: DataFrame, column: str, path: str) -> DataFrame:
    """Write the number of rows per value of ``column`` to a table at ``path`` and read it back."""
    rows.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    try:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    except AnalysisException:
        return None


class ChangelogTable:
    """A keyed table on shared storage that takes upserts as whole batches.

    ``upsert(df, batch_id)`` writes the batch's rows under ``batches/batch_id=<id>`` with a dynamic
    partition overwrite, so replaying a batch replaces what an interrupted attempt wrote and
    never doubles it. ``current()`` returns the newest row of each key (NULL key parts match
    NULL). Every ``compact_every`` batches, ``compact`` folds the finished ones into a snapshot, and
    readers leave older files alone. The table deletes none of them; its owner may.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], compact_every: int = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.compact_every == 0:
            self.compact(batch_id)
        overwrite_partitions(df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")),
                             f"{self.path}/batches", ["batch_id"])

    def current(self, before: int | None = None) -> DataFrame | None:
        """The newest row of each key, or as it was before batch ``before``; None without any batch."""
        rows = self._newest(before)
        return None if rows is None else rows.drop("batch_id")

    def written(self, batch_id: int) -> DataFrame:
        """The rows of one batch, as stored."""
        return self.spark.read.parquet(f"{self.path}/batches").filter(F.col("batch_id") == batch_id).drop("batch_id")

    def compact(self, before: int) -> None:
        """Fold all batches earlier than ``before`` into one snapshot. They must be finished: a
        replay of one of them would no longer be seen."""
        rows = self._newest(before)
        if rows is not None and self._last_snapshot(before) != before - 1:
            overwrite_partitions(rows.withColumn("last_batch", F.lit(before - 1).cast("bigint")),
                                 f"{self.path}/snapshots", ["last_batch"])

    def _last_snapshot(self, before: int | None) -> int | None:
        snapshots = read_if_exists(self.spark, f"{self.path}/snapshots")
        if snapshots is None:
            return None
        if before is not None:
            snapshots = snapshots.filter(F.col("last_batch") < before)
        return snapshots.agg(F.max("last_batch")).first()[0]

    def _newest(self, before: int | None) -> DataFrame | None:
        rows = read_if_exists(self.spark, f"{self.path}/batches")
        if rows is None:
            return None
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        last = self._last_snapshot(before)
        if last is not None:
            snapshot = self.spark.read.parquet(f"{self.path}/snapshots").filter(F.col("last_batch") == last)
            rows = rows.filter(F.col("batch_id") > last).unionByName(snapshot.drop("last_batch"))
        newest = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return rows.withColumn("__rn", F.row_number().over(newest)).filter("__rn = 1").drop("__rn")
