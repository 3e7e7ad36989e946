"""Day arithmetic on ``yyyyMMdd`` text and mixed-layout date splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_to_date(day: Column) -> Column:
    """``yyyyMMdd`` text to DATE, NULL when it is not a real day."""
    return F.try_to_date(day, "yyyyMMdd")


def day_spine(first_day: str, last_day: str) -> Column:
    """Array of ``yyyyMMdd`` days from first to last inclusive; empty when reversed.

    ``sequence`` would count down for reversed bounds, so the guard matters.
    """
    lo = F.to_date(F.lit(first_day), "yyyyMMdd")
    hi = F.to_date(F.lit(last_day), "yyyyMMdd")
    days = F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))
    return F.when(lo <= hi, F.transform(days, lambda d: F.date_format(d, "yyyyMMdd"))).otherwise(
        F.array().cast("array<string>"))


def split_mixed_date(text: Column) -> Column:
    """Split a date written with any mix of '/', '.' and '-' into a struct of day, month, year.

    The parts stay unvalidated strings. A first part of four characters is the year, then month,
    then day; otherwise the order is day, month, year. Anything but exactly three parts gives
    NULL parts. ``valid_date`` is the calendar date when all parts are ASCII digits and real.
    """
    parts = F.split(F.translate(text, ".-", "//"), "/", -1)
    three = F.size(parts) == 3
    first, second, third = (F.get(parts, i) for i in range(3))
    year_first = F.length(first) == 4
    day = F.when(three, F.when(year_first, third).otherwise(first))
    month = F.when(three, second)
    year = F.when(three, F.when(year_first, first).otherwise(third))
    digits = day.rlike(r"^[0-9]+\z") & month.rlike(r"^[0-9]+\z") & year.rlike(r"^[0-9]+\z")
    stamp = F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                     F.lit(0), F.lit(0), F.lit(0))
    valid = F.when(digits & (F.length(year) <= 9) & (F.length(month) <= 9) & (F.length(day) <= 9),
                   stamp.cast("date"))
    return F.struct(day.alias("day"), month.alias("month"), year.alias("year"), valid.alias("valid_date"))
