"""Passages of test items in documents against a plain search of every window."""

import os
import re
import string
from collections import defaultdict

import pytest

from logweave.llm.decontamination import find_leaked_items
from logweave.sources.tables import read_table
from tests.conftest import data_root

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(text):
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)))


@pytest.mark.parametrize("size, group_chars", [("odd", 2000), ("sf0.001", 10 ** 6)])
def test_leaks_equal_a_plain_search(spark, size, group_chars):
    documents, items = (read_table(spark, os.path.join(data_root(), size), t) for t in ("documents", "benchmark"))
    windows = defaultdict(set)
    for r in items.collect():
        words = tuple(w.group() for w in _words(r.text))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[words[at:at + 10]].add(r.item_id)
    lengths = {len(w) for w in windows}
    got = {r.doc_id: r for r in find_leaked_items(documents, items, group_chars=group_chars).collect()}
    texts = documents.filter("doc_id is not null").select("doc_id", "text").collect()
    assert len(got) == len({r.doc_id for r in texts})
    for r in texts:
        places = _words(r.text)
        words, hit, found = tuple(w.group() for w in places), set(), set()
        for n in lengths:
            for at in range(len(words) - n + 1):
                if words[at:at + n] in windows:
                    hit |= set(range(at, at + n))
                    found |= windows[words[at:at + n]]
        leak = got[r.doc_id]
        assert (leak.n_words, leak.n_hit, leak["items"]) == (len(words), len(hit), sorted(str(i) for i in found if i is not None))
        inside = {i for s in leak.spans for i, w in enumerate(places) if s.start <= w.start() and w.end() <= s.stop}
        assert inside == hit
    assert any(r.n_hit for r in got.values())


def test_items_of_one_group_take_one_step_in_python(spark):
    documents = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "two three")], "item_id string, text string")
    found = find_leaked_items(documents, items)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {(r.doc_id, r.n_hit) for r in found.collect()} == {(1, 2), (2, 0)}
