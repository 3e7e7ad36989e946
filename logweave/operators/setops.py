"""Set operations on whole tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from logweave.operators.joins import anti_join_null_safe


def union_mixed(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables of different shapes; a column missing from one side is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def subtract_keep_duplicates(left: DataFrame, right: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Remove every left row matching some right row; surviving rows keep their duplicates."""
    return anti_join_null_safe(left, right, list(keys or left.columns))
