"""Joins that match NULL keys, or chain many tables. Spark picks how each one runs from the sizes it sees."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def anti_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key matches no row of ``right``, NULL matching NULL.

    Duplicates on the left survive, as RDD subtraction keeps them (``[a,a,b,b] - [b]`` is
    ``[a,a]``), unlike ``DataFrame.subtract`` or ``exceptAll``.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    return left.join(r, cond, "left_anti")


def full_outer_fold(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Chain full outer equi-joins on ``keys``: keys are coalesced and NULL keys never match,
    so a group with a NULL key yields one row per input that has it."""
    return reduce(lambda a, b: a.join(b, on=list(keys), how="full"), frames)
