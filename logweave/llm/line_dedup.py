"""Removing runs of lines that already occurred earlier in the corpus.

Winnowing selects the smallest line hash of every ``run`` neighbouring lines, so any repeated run of that length
shares a selected line with its first occurrence. Selected lines that occur twice are joined by hash, each with
its neighbours, and the match is extended both ways: every run around a selected line is compared
with the first place of the same run. What was there before goes.

Fewer lines than a run go as well if they hold a long passage or are a whole text. Every such short piece is
its own fingerprint, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import SPACES, Words, sequence_hashes, split_small, texts_of, words_of
from logweave.sources.tables import read_table

RUN = 3
#: Words from which a repeat of fewer lines than a run goes too.
LONG_WORDS = 50


def _words_before(lines: Words) -> np.ndarray:
    """How many words stand in the lines before each line, and in all."""
    is_space = np.zeros(256, bool)
    is_space[list(SPACES)] = True
    inside = ~is_space[lines.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[lines.start] = inside[lines.start]
    before = np.append(0, np.cumsum(begins))
    return np.append(0, np.cumsum(before[lines.end] - before[lines.start]))


def _fingerprints(run_lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lines in words_of(batch.column(1), b"\n"):
                line_hashes, text = lines.hashes(), lines.text_of
                hashes, doc_ids, words = line_hashes.view(np.int64), ids[lines.rows][text], _words_before(lines)
                n = max(0, len(hashes) - run_lines + 1)
                windows = np.stack([hashes[k:n + k] for k in range(run_lines)])
                inside = text[:n] == text[len(text) - n:]
                at = np.unique((windows.argmin(axis=0) + np.arange(n))[inside])
                low = np.maximum(at - run_lines + 1, lines.first[text[at]])
                high = np.minimum(at + run_lines, lines.first[text[at] + 1])
                stops = np.cumsum(high - low)
                around = np.arange(stops[-1] if len(at) else 0) + np.repeat(low - stops + (high - low), high - low)
                yield _prints(doc_ids[at], hashes[at], low - lines.first[text[at]], stops, hashes[around], np.ones(len(at), bool))
                for n_lines in range(1, run_lines):
                    n = max(0, len(hashes) - n_lines + 1)
                    at = np.flatnonzero(text[:n] == text[len(text) - n:])
                    goes = (words[at + n_lines] - words[at] >= LONG_WORDS) | (lines.counts[text[at]] == n_lines)
                    yield _prints(doc_ids[at], sequence_hashes(line_hashes, at, at + n_lines).view(np.int64),
                                  at - lines.first[text[at]], np.arange(1, len(at) + 1) * n_lines,
                                  hashes[at[:, None] + np.arange(n_lines)].ravel(), goes)
    return run


def _prints(doc_ids: np.ndarray, fingerprints: np.ndarray, start: np.ndarray, stops: np.ndarray, around: np.ndarray,
            goes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(doc_ids, pa.int64()), pa.array(fingerprints), pa.array(start.astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.append(0, stops).astype(np.int32)), pa.array(around)), pa.array(goes)],
        ["doc_id", "fingerprint", "start", "around", "goes"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_small(batches):
        texts, counts, removed = [], [], []
        for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            number, kept, gone = 0, [], set(gone or ())
            for line in (text or "").split("\n"):
                if line:
                    number += 1
                if not line or number - 1 not in gone:
                    kept.append(line)
            texts.append(None if text is None else "\n".join(kept))
            counts.append(number)
            removed.append(sum(i < number for i in gone))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_removed", "text"])


def remove_repeated_lines(documents: DataFrame, run: int = RUN) -> DataFrame:
    """Each text without the lines of any run of ``run`` lines that also occurs earlier:
    (doc_id, n_lines, n_removed, text).

    Fewer lines in a row that occur earlier go if they hold ``LONG_WORDS`` words or are all lines of their text;
    other short repeats stay.
    Earlier is a smaller doc_id, or an earlier line of the same document. Lines are compared as they
    are; empty lines neither count nor interrupt a run, and stay. Runs are judged on the given texts. A null text
    stays null with no lines. Rows that share a doc_id lose the lines found in any of them; rows without one
    are left out, and other columns are ignored.
    """
    texts = texts_of(documents)
    prints = texts.mapInArrow(_fingerprints(run), "doc_id long, fingerprint long, start int, around array<long>, goes boolean")
    # Computed keys: the joins shuffle anew, and Spark can split the rows of a very frequent line.
    repeated = (prints.groupBy("fingerprint").agg(F.count("*").alias("n"), F.bool_or("goes").alias("goes")).filter("n > 1 and goes")
                .select(F.expr("fingerprint ^ 0").alias("fingerprint")))
    # Around a selected line there is at least a run; fewer lines are a short piece, compared whole.
    runs = (prints.join(repeated, "fingerprint").withColumn("size", F.least(F.size("around"), F.lit(run)))
            .select("doc_id", "start", "size", "goes", F.posexplode(F.expr(
                "transform(sequence(1, size(around) - size + 1), i -> xxhash64(slice(around, i, size)))")))
            .select(F.col("col").alias("run"), "size", "goes", F.struct("doc_id", (F.col("start") + F.col("pos")).alias("line")).alias("place")))
    first = runs.groupBy("run").agg(F.min("place").alias("first")).select(F.expr("run ^ 0").alias("run"), "first")
    gone = (runs.filter("goes").join(first, "run").filter("place > first").select("place.doc_id", "place.line", "size").distinct()
            .select("doc_id", F.explode(F.sequence("line", F.col("line") + F.col("size") - 1)).alias("line"))
            .groupBy("doc_id").agg(F.collect_set("line").alias("gone")))
    return texts.join(gone, "doc_id", "left").select("doc_id", "text", "gone").mapInArrow(
        _without, "doc_id long, n_lines long, n_removed long, text string")


def repeated_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without runs of three or more lines, long passages and whole texts that occurred before."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
