"""Erased users leave the stored tables, and nobody else does, also after a stop."""

import glob
import os
from collections import Counter

import pytest

from logweave.plans import erasure
from logweave.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same, duck, sql_text

# Made-up users: 7 is erased, 07 differs by a zero, and day 20220603 holds nobody else.
SEARCHES = [("7", "a", "20220601"), (" 7 ", "b", "20220601"), ("07", "c", "20220601"), (None, "d", "20220601"), ("8", "e", "20220602"),
            ("8", "e", "20220602"), ("7", "f", "20220603"), ("7", "f", "20220603"), ("77", "g", "20220601")]
LABELS = [("7", 1, "Anime", 1), (" 7", 2, "Horror", 1), ("8", 1, "Anime", 1)]


@pytest.fixture
def stored(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("search", "labels", "request")]
    spark.createDataFrame(SEARCHES, "user_id string, keyword string, log_day string").write.partitionBy("log_day").parquet(paths[0])
    spark.createDataFrame(LABELS, "user_id string, period int, label string, priority int").write.parquet(paths[1])
    return paths


def _check(spark, stored, ids, untouched):
    search, labels, request = stored
    for _ in range(2):  # the second run finds the request done
        receipt = erasure.erase_users(spark, search, labels, ids, request)
        assert sorted(map(tuple, receipt.collect())) == [("7 ", 4, 2, 2, 1), ("9", 0, 0, 0, 0)]
        kept = erasure.read_search_days(spark, search).select("user_id", "keyword", "log_day").collect()
        assert Counter(map(tuple, kept)) == Counter(r for r in SEARCHES if (r[0] or "").strip() != "7")
        assert [tuple(r) for r in spark.read.parquet(labels).collect()] == [("8", 1, "Anime", 1)]
        assert glob.glob(f"{search}/log_day=20220602/*.parquet") == untouched
        assert not spark.read.parquet(f"{request}/kept_search").count() and not spark.read.parquet(f"{request}/kept_labels").count()


def test_users_are_erased_once(spark, stored):
    untouched = glob.glob(f"{stored[0]}/log_day=20220602/*.parquet")
    _check(spark, stored, spark.createDataFrame([("7 ",), ("9",)], "user_id string"), untouched)


@pytest.mark.parametrize("when", ["before", "after"])
def test_a_stopped_request_goes_on(spark, stored, monkeypatch, when):
    replace = erasure.overwrite_partitions

    def stop(*args):
        if when == "after":
            replace(*args)
        raise RuntimeError("stopped")

    untouched = glob.glob(f"{stored[0]}/log_day=20220602/*.parquet")
    ids = spark.createDataFrame([("7 ",), ("9",)], "user_id string")
    monkeypatch.setattr(erasure, "overwrite_partitions", stop)
    with pytest.raises(RuntimeError):
        erasure.erase_users(spark, stored[0], stored[1], ids, stored[2])
    monkeypatch.setattr(erasure, "overwrite_partitions", replace)
    _check(spark, stored, ids, untouched)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_receipt_equals_sql(spark, size):
    tables = os.path.join(data_root(), size)
    receipt = erasure.erasure_receipt(*[read_table(spark, tables, t) for t in ("search_log", "user_label", "test_account")])
    assert_same(receipt, duck(tables), sql_text("user_data_erasure"))


def test_nothing_to_erase(spark, stored):
    before = sorted(os.listdir(stored[0])), sorted(os.listdir(stored[1]))
    nobody = spark.createDataFrame([], "user_id string")
    assert erasure.erase_users(spark, stored[0], stored[1], nobody, stored[2]).count() == 0
    assert erasure.read_search_days(spark, stored[0]).count() == len(SEARCHES)
    assert before[1] == sorted(os.listdir(stored[1]))
