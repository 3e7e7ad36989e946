"""The viewing summary kept current as daily viewing files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.viewing import categorized_rows, daily_category_durations, with_active_days
from logweave.sources.tables import ChangelogTable
from logweave.streaming.common import run_until_caught_up

SUMMARY_KEYS = ["contract", "date"]


def _day_rows(lines: DataFrame) -> DataFrame:
    from logweave.sources.files import VIEW_DOC_SCHEMA
    doc = F.from_json("value", VIEW_DOC_SCHEMA)
    parsed = lines.filter(F.trim("value") != "").select("file_name", doc.alias("d")).filter(F.col("d").isNotNull())
    return parsed.select(F.col("d._source.Contract").alias("contract"), F.col("d._source.Mac").alias("mac"),
                         F.col("d._source.TotalDuration").alias("total_duration"),
                         F.col("d._source.AppName").alias("app_name"),
                         F.regexp_extract("file_name", r"(\d{8})\.json$", 1).alias("log_date"))


def viewing_summary_stream(spark: SparkSession, landing: str, checkpoint: str, table: ChangelogTable,
                           files_per_batch: int = 8) -> None:
    """Each newly landed ``<yyyyMMdd>.json`` file is read once (the file source keeps the list of
    processed files in the checkpoint). A micro-batch takes whole files, so each day in it is
    complete and is summarised and upserted by (contract, date)."""
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", str(files_per_batch)).load(landing)
             .select(F.col("_metadata.file_name").alias("file_name"), "value"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        daily = daily_category_durations(categorized_rows(_day_rows(batch)))
        table.upsert(daily, batch_id)

    run_until_caught_up(lines.writeStream.foreachBatch(handle), checkpoint)


def summary_table(table: ChangelogTable) -> DataFrame | None:
    """The summary with active days brought up to date over all stored days."""
    cur = table.current()
    return None if cur is None else with_active_days(cur)
