"""Approximate aggregates built on Spark's mergeable sketches.

Each sketch is a partial aggregate: every task folds its rows into a small fixed-size state
and only those states cross the shuffle, so a hot key costs one state per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the theta sketch's nominal entries: exact below 2^14 distinct values, about 0.8%
# relative standard error above
THETA_LG_ENTRIES = 14


def approx_distinct(value: Column, lg_entries: int = THETA_LG_ENTRIES) -> Column:
    """Distinct non-NULL values by theta sketch: exact while the count is below the sketch's
    nominal entries, within a fraction of a percent above."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries)).cast("bigint")
