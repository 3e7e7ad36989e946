"""Forecasts against the days that they could not see."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.functions.timeuuid import MICROS_PER_HOUR, floor_div
from logweave.plans import ads, forecasts, viewing
from logweave.sources.tables import read_table
from tests.conftest import data_root


def test_risk_finds_contracts_that_stay_away(spark):
    rows = viewing.flatten_view_log(read_table(spark, os.path.join(data_root(), "sf0.1"), "view_log"))
    days = sorted(r[0] for r in rows.select("log_date").distinct().collect())
    known, hidden = rows.filter(F.col("log_date") <= days[-8]), rows.filter(F.col("log_date") > days[-8])
    back = {r[0] for r in viewing.categorized_rows(hidden).select("contract").distinct().collect()}
    got = forecasts.churn_risk(known).collect()
    assert len(got) == viewing.categorized_rows(known).select("contract").distinct().count()
    away = np.array([r.contract not in back for r in got])
    risk = np.array([r.risk for r in got])
    pairs = risk[away][:, None] - risk[~away][None, :]
    assert (pairs > 0).mean() + (pairs == 0).mean() / 2 >= 0.65
    assert abs(risk.mean() - away.mean()) <= away.mean() / 5


@pytest.mark.parametrize("n_days", [1, 5, 20])
def test_risk_on_few_rows(spark, n_days):
    rows = spark.createDataFrame([("a", "VOD", f"202204{d + 1:02d}") for d in range(n_days)] + [("b", "VOD", "20220401"), ("0", "VOD", "20220401"), (None, "?", "20220401")],
                                 "contract string, app_name string, log_date string")
    got = {r.contract: r for r in forecasts.churn_risk(rows).collect()}
    assert set(got) == {"a", "b"} and got["a"].last_day == f"202204{n_days:02d}" and got["b"].last_day == "20220401"
    assert all(0 <= r.risk <= 1 for r in got.values()) and (n_days == 1 or got["b"].risk > got["a"].risk)
    assert forecasts.churn_risk(rows.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, size):
    tracking = read_table(spark, os.path.join(data_root(), size), "tracking")
    hour = floor_div(F.col("event_micros"), MICROS_PER_HOUR)
    clicks = ads.funnel_events(tracking, ["click"]).filter("publisher_id is not null").select("publisher_id", hour.alias("hour"))
    count = {(r[0], r[1]): r[2] for r in clicks.groupBy("publisher_id", "hour").count().collect()}
    last = max(h for _, h in count)
    known = ads.decoded_events(tracking).filter(hour <= last - 168)
    got = {(r.publisher_id, r.hour): r.clicks for r in forecasts.click_forecast(known)
           .select("publisher_id", floor_div(F.unix_micros("hour_start"), MICROS_PER_HOUR).alias("hour"), "clicks").collect()}
    ends = max(h for _, h in count if h <= last - 168)
    assert set(got) == {(p, ends + k) for p in {p for p, h in count if h <= ends} for k in range(1, 169)}
    error = lambda guess: np.sqrt(np.mean([(guess(k) - count.get(k, 0)) ** 2 for k in got]))
    assert min(got.values()) >= 0 and error(got.get) <= 0.9 * error(lambda k: count.get((k[0], k[1] - 168), 0))


def test_forecast_of_a_single_click(spark):
    row = ("13814000-1dd2-11b2-8000-000000000000", "click", 1.0, 1, 1, 1, 7)  # made up: the first hour of 1970
    schema = "create_time string, custom_track string, bid double, job_id long, campaign_id long, group_id long, publisher_id long"
    got = forecasts.click_forecast(spark.createDataFrame([row, row, (*row[:6], None), ("x", *row[1:])], schema), hours=200).collect()
    assert len(got) == 200 and all(r.publisher_id == 7 and 0 <= r.clicks <= 2 for r in got)
    assert forecasts.click_forecast(spark.createDataFrame([], schema)).count() == 0
