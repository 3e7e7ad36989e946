"""What is likely to come: contracts about to stop watching, and the clicks of the next hours."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.dates import day_to_date
from logweave.functions.timeuuid import MICROS_PER_HOUR, floor_div
from logweave.plans.ads import funnel_events
from logweave.plans.viewing import categorized_rows, flatten_view_log
from logweave.sources.tables import read_table

WEEK = 168  # hours


def _habits(width: int):
    """Two measures of how a contract watches: the share of days it was active on, and days since the last, both as logarithms."""
    share = F.log((F.col("active") + 0.5) / (width + 1))
    return array_to_vector(F.array(share, F.log1p(F.least("gap", F.lit(width)).cast("double"))))


def churn_risk(rows: DataFrame, horizon: int = 7, history: int = 56) -> DataFrame:
    """How likely each contract is to stay away in the ``horizon`` days after the last log_date: (contract, last_day, risk).

    A contract is active on days with a row in the viewing summary. A logistic regression learns from the
    table itself: what was known ``horizon`` days before its end, and who came back since. Up to
    ``history`` days are looked back. Contracts with the same habits are counted together before the
    regression, so its input does not grow with the contracts. Half a contract that never watched and left, and
    half a one that always watched and stayed, are added, so that every table has both kinds.
    """
    first, last = rows.agg(F.min(day_to_date(F.col("log_date"))), F.max(day_to_date(F.col("log_date")))).first()
    spark = rows.sparkSession
    if last is None:
        return spark.createDataFrame([], "contract string, last_day string, risk double")
    days = categorized_rows(rows).select("contract", day_to_date(F.col("log_date")).alias("day")).distinct()
    before = last - dt.timedelta(horizon)

    def looking_back(end: dt.date) -> tuple[int, list]:
        width = max(1, min(history, (end - first).days + 1))
        known = F.col("day") <= F.lit(end)
        return width, [F.max(F.when(known, F.col("day"))), F.count(F.when(known & (F.col("day") > F.lit(end - dt.timedelta(width))), 1))]

    then_width, then = looking_back(before)
    now_width, now = looking_back(last)
    contracts = days.groupBy("contract").agg(then[0].alias("then_day"), then[1].alias("then_active"),
                                             now[0].alias("last_day"), now[1].alias("active")).cache()
    seen = (contracts.filter("then_day is not null")
            .groupBy(F.col("then_active").alias("active"), F.datediff(F.lit(before), "then_day").alias("gap"),
                     (F.col("last_day") <= F.lit(before)).cast("double").alias("away")).agg(F.count("*").cast("double").alias("weight")))
    extremes = spark.createDataFrame([(0, then_width, 1.0, 0.5), (then_width, 0, 0.0, 0.5)], "active long, gap int, away double, weight double")
    model = (LogisticRegression(labelCol="away", weightCol="weight", featuresCol="habits", regParam=1e-4)
             .fit(seen.unionByName(extremes).withColumn("habits", _habits(then_width))))
    return (model.transform(contracts.withColumn("gap", F.datediff(F.lit(last), "last_day")).withColumn("habits", _habits(now_width)))
            .select("contract", F.date_format("last_day", "yyyyMMdd").alias("last_day"), vector_to_array("probability")[1].alias("risk")))


def churn_risk_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_risk(flatten_view_log(read_table(spark, tables_dir, "view_log")))


def click_forecast(tracking: DataFrame, hours: int = WEEK, weeks: int = 8, trust: float = 10.0) -> DataFrame:
    """Expected clicks of each publisher in each of the ``hours`` hours after the last hour with a click:
    (publisher_id, hour_start, clicks).

    The last ``weeks`` weeks are used. A publisher's mean clicks an hour, times how busy that hour of the week is for
    all publishers, gives what to expect; its own clicks at that hour correct this, and weigh as much
    as the expectation once ``trust`` weeks were seen. A publisher without recent clicks gets zeros.
    """
    clicks = (funnel_events(tracking, ["click"]).filter("publisher_id is not null")
              .select("publisher_id", floor_div(F.col("event_micros"), MICROS_PER_HOUR).alias("hour"))
              .groupBy("publisher_id", "hour").agg(F.count("*").alias("n")).cache())
    first, last = clicks.agg(F.min("hour"), F.max("hour")).first()
    if last is None:
        return tracking.sparkSession.createDataFrame([], "publisher_id long, hour_start timestamp, clicks double")
    length = min(weeks * WEEK, last - first + 1)
    # Slot 0 is the hour of the week that comes next.
    slots = (clicks.withColumn("n", F.when(F.col("hour") > last - length, F.col("n")).otherwise(0))
             .groupBy("publisher_id", F.pmod(F.col("hour") - (last + 1), F.lit(WEEK)).alias("slot")).agg(F.sum("n").alias("n")))
    publishers = slots.groupBy("publisher_id").agg(
        (F.sum("n") / length).alias("level"), F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("own"))
    mean = slots.agg(F.sum("n")).first()[0] / length
    seen = F.floor((F.col("slot") + length) / WEEK)  # how often the history holds the slot
    busy = slots.groupBy("slot").agg(((F.sum("n") + mean) / ((seen + 1) * mean)).alias("busy"))
    expected = F.col("level") * F.coalesce("busy", 1 / (seen + 1))
    return (publishers.select("*", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("ahead"))
            .withColumn("slot", (F.col("ahead") % WEEK).cast("long")).join(busy, "slot", "left")
            .select("publisher_id", F.timestamp_micros((F.col("ahead") + (last + 1)) * MICROS_PER_HOUR).alias("hour_start"),
                    ((F.coalesce(F.col("own")[F.col("slot")], F.lit(0)) + trust * expected) / (seen + trust)).alias("clicks")))


def click_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return click_forecast(read_table(spark, tables_dir, "tracking"))
