"""Readers of daily files on odd content."""

import gzip

import pytest

from logweave.plans.ads import split_tracking
from logweave.sources.tables import read_table
from tests.conftest import data_root


def test_validation_stores_its_counts(spark, tmp_path):
    tables = f"{data_root()}/odd"
    tracking = read_table(spark, tables, "tracking")
    outputs = [str(tmp_path / name) for name in ("clean", "rejects", "checked", "counts")]
    split_tracking(spark, tracking, read_table(spark, tables, "jobs"), *outputs)
    counts = {r.reason: r.rows for r in spark.read.parquet(outputs[3]).collect()}
    assert sum(counts.values()) == tracking.count() and len(counts) > 1
    assert counts[None] == spark.read.parquet(outputs[0]).count()
