"""Finding test passages in training texts with an Aho-Corasick automaton.

The automaton's symbols are the words of the normalised test items, its patterns their windows.
Each text is scanned once, whatever the number of patterns, and hits are mapped back to offsets in
the original text. Texts never shuffle. The test items are read in groups of a bounded size, each
with an automaton of its own, and a text passes through all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import select_documents, split_small, texts_of, words_of
from logweave.sources.tables import read_table

WINDOW = 10
GROUP_CHARS = 1 << 20
_BREAKS = bytes(i for i in range(128) if not chr(i).isalnum())
_NORMAL = bytes(32 if i in _BREAKS else i + 32 if 65 <= i <= 90 else i for i in range(256))
_FOUND = "hits array<struct<start:int,stop:int>>, items array<string>"


def _words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_NORMAL).split()


def _automaton(items: list[tuple[str | None, str]], window: int) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    numbers: dict[bytes, int] = {}
    patterns: dict[tuple[int, ...], set[str | None]] = {}
    for item_id, text in items:
        words = tuple(numbers.setdefault(w, len(numbers) + 1) for w in _words(text))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            patterns.setdefault(words[i:i + window], set()).add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for pattern, ids in patterns.items():
        automaton.add_word(pattern, (len(pattern), ids))
    automaton.make_automaton()
    return numbers, automaton


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(items: list[tuple[str | None, str]], window: int):
    """Add the word runs and items that one group's automaton finds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, automaton = _automaton(items, window)
        number = numbers.get
        for batch in split_small(batches):
            all_hits, all_items = [], []
            for text, hits, ids in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                runs, found = [(h["start"], h["stop"]) for h in hits], set(ids)
                for end, (length, which) in automaton.iter(tuple([number(w, 0) for w in _words(text)])) if numbers else ():
                    runs.append((end - length + 1, end + 1))
                    found |= which
                all_hits.append([{"start": a, "stop": b} for a, b in _merged(runs)])
                all_items.append(sorted(found - {None}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(all_hits, batch.schema.field(2).type),
                 pa.array(all_items, pa.list_(pa.string()))], ["doc_id", "text", "hits", "items"])
    return run


def _offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, and hits as code-point offsets of the original text."""
    for batch in batches:
        for words in words_of(batch.column(1), _BREAKS):
            n = len(words.first) - 1
            part = batch.slice(words.rows.start, n)
            begins, spans, n_hit = np.cumsum(words.sizes) - words.sizes, [], []
            for i, hits in enumerate(part.column(2).to_pylist()):
                at, row = int(words.first[i]), []
                for h in hits:
                    a, b = int(words.start[at + h["start"]]), int(words.end[at + h["stop"] - 1])
                    before = len(words.data[begins[i]:a].tobytes().decode())
                    row.append({"start": before, "stop": before + len(words.data[a:b].tobytes().decode())})
                spans.append(row)
                n_hit.append(sum(h["stop"] - h["start"] for h in hits))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(words.counts, pa.int64()), pa.array(n_hit, pa.int64()), part.column(3),
                 pa.array(spans, part.schema.field(2).type)], ["doc_id", "n_words", "n_hit", "items", "spans"])


def find_leaked_items(documents: DataFrame, items: DataFrame, window: int = WINDOW,
                      group_chars: int = GROUP_CHARS) -> DataFrame:
    """Where texts repeat ``window`` consecutive words of a test item:
    (doc_id, n_words, n_hit, items, spans).

    ``documents`` has an integer doc_id and text, ``items`` an item_id and text; other columns
    and documents without a doc_id are ignored. Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. An item of fewer
    words is one pattern; null and empty texts have no word and no hit. n_hit counts the words inside any
    occurrence, items lists the found item_ids as sorted text (a null item_id marks words only),
    and spans holds the merged occurrences as code-point offsets of the original text. The driver
    reads the items in groups of about ``group_chars`` characters.
    """
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    groups = max(1, -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // group_chars))
    found = texts_of(documents).select("doc_id", "text",
                             F.expr("cast(array() as array<struct<start:int,stop:int>>)").alias("hits"),
                             F.expr("cast(array() as array<string>)").alias("items"))
    for i in range(groups):
        group = [tuple(r) for r in texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == i).collect()]
        scan = _scan(group, window)
        if i < groups - 1:
            found = found.mapInArrow(scan, f"doc_id long, text string, {_FOUND}")
    # Each step in Python takes a worker of its own beside every task, so the last scan also finds the offsets.
    return found.mapInArrow(lambda batches: _offsets(scan(batches)),
                            "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:int,stop:int>>")


def drop_leaked_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that repeat no passage of a test item, with their own columns."""
    return select_documents(documents, find_leaked_items(documents, items).filter("n_hit > 0"), listed=False)


def leaked_items_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many words it shares with test items, in runs of ten or more, and a
    digest of which items."""
    found = find_leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
