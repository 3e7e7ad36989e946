"""Reproducible pseudo-random tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_tag(key: Column, seed: int, low: int = 0, high: int = 1000) -> Column:
    """Integer in [low, high] from a hash of the row key and a seed.

    Unlike a clock-seeded generator, the value depends only on key and seed, so retries,
    speculative tasks and repartitioning give the same tags.
    """
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(high - low + 1)) + F.lit(low)


def tagged_text(text: Column, key: Column, seed: int, sep: str = ": ") -> Column:
    return F.concat(text, F.lit(sep), random_tag(key, seed).cast("string"))
