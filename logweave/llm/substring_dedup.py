"""Removing long word passages that already occur in an earlier document.

The corpus is treated as a compacted De Bruijn graph. Every window of ``window`` words holds
shorter k-mers; the smallest k-mer hash of a window is its anchor, and it is the same wherever the
window occurs. Neighbouring windows with one anchor form an edge path. A path found with a single
content in all documents is nonbranching: it is compared as one row. Where paths with the
same anchor differ, only their windows are compared one by one. So the work shuffled is a small
part of the words, and no passage, however frequent, meets in one task: copies fold into one
row per task first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import Words, sequence_hashes, split_small, texts_of, words_of
from logweave.sources.tables import read_table

WINDOW = 50
KMER = 16
_PATH = "doc_id long, start int, n int, anchor long, content long"
_RUNS = "array<struct<start:int,n:int>>"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _paths(words: Words, hashes: np.ndarray, window: int, kmer: int) -> tuple[np.ndarray, ...]:
    """Edge paths as (text, first window, windows, anchor), windows counted over the whole slice."""
    none = np.zeros(0, np.int64)
    if len(hashes) < window:
        return none, none, none, none.astype(np.uint64)
    at = np.arange(len(hashes) - kmer + 1)
    anchor = _sliding_min(sequence_hashes(hashes, at, at + kmer), window - kmer + 1)
    text = words.text_of
    inside = text[:len(anchor)] == text[window - 1:]
    begins = inside.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (text[1:len(anchor)] != text[:len(anchor) - 1])
    start = np.flatnonzero(begins)
    stops = np.append(np.flatnonzero(begins | ~inside), len(anchor))
    n = stops[np.searchsorted(stops, start, "right")] - start
    return text[start], start, n, anchor[start]


def _graph_edges(window: int, kmer: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in words_of(batch.column(1)):
                hashes = words.hashes()
                text, start, n, anchor = _paths(words, hashes, window, kmer)
                content = sequence_hashes(hashes, start, start + n + window - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[words.rows][text], pa.int64()),
                    pa.array((start - words.first[text]).astype(np.int32)), pa.array(n.astype(np.int32)),
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    ["doc_id", "start", "n", "anchor", "content"])
    return run


def _windows(window: int):
    """The single windows of the paths listed with each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_small(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            runs = batch.column(2)
            for words in words_of(batch.column(1)):
                part = runs.slice(words.rows.start, words.rows.stop - words.rows.start)
                flat = part.flatten()
                start, n = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                text = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
                text = np.repeat(text, n)
                local = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start, n)
                fits = local + window <= words.counts[text]
                text, local = text[fits], local[fits]
                at = local + words.first[text]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[words.rows][text], pa.int64()), pa.array(local.astype(np.int32)),
                    pa.array(sequence_hashes(words.hashes(), at, at + window).view(np.int64))],
                    ["doc_id", "start", "window"])
    return run


def _cut(window: int):
    """Each text without the words of its repeated windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_small(batches):
            n_words, n_removed, kept = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if runs.is_valid and len(runs.values):
                    start, n = (runs.values.field(k).to_numpy() for k in (0, 1))
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, np.minimum(start, len(words)), 1)
                    np.add.at(edges, np.minimum(start + n + window - 1, len(words)), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def repeated_windows(documents: DataFrame, window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """Runs of word windows (doc_id, start, n) that also start in a document with a smaller doc_id.

    ``documents`` has a unique integer doc_id and text. Null and short texts have no window. Equal
    windows are found by 64-bit hashes of their anchor and their whole content together.
    """
    texts = texts_of(documents)
    edges = texts.mapInArrow(_graph_edges(window, kmer), _PATH)
    contents = edges.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    anchors = (contents.groupBy("anchor")
               .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count("*").alias("contents"))
               .filter("first < last").select("anchor", "first", (F.col("contents") > 1).alias("branching")))
    shared = edges.join(anchors, "anchor").select("doc_id", "start", "n", "first", "branching")
    per_text = shared.filter("branching or first < doc_id").groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("branching"), F.struct("start", "n"))).alias("plain"),
        F.collect_list(F.when(F.col("branching"), F.struct("start", "n"))).alias("branching")).checkpoint()
    windows = (texts.join(per_text.filter(F.size("branching") > 0).select("doc_id", "branching"), "doc_id")
               .select("doc_id", "text", "branching")
               .mapInArrow(_windows(window), "doc_id long, start int, window long"))
    firsts = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              # A computed key: the join shuffles anew, and Spark can split the rows of a very frequent window.
              .filter("first < last").select(F.expr("window ^ 0").alias("window"), "first"))
    single = windows.join(firsts, "window").filter("first < doc_id").select("doc_id", "start", F.lit(1).alias("n"))
    return per_text.select("doc_id", F.inline("plain")).unionByName(single)


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, kmer: int = KMER) -> DataFrame:
    """Each document's words without those covered by a window of ``window`` words that also starts
    in a document with a smaller doc_id: (doc_id, n_words, n_removed, kept_text).

    Windows are judged on the given texts, not on what is left. Words are separated by ASCII white
    space and joined by one space. A null or empty text gives no words and an empty kept_text; a
    text shorter than a window stays whole; repeats within one document stay. Rows that share a
    doc_id lose the places found in any of them; rows without one are left out. Other columns are ignored.
    """
    runs = (repeated_windows(documents, window, kmer).groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    texts = texts_of(documents)
    return (texts.join(runs, "doc_id", "left").select("doc_id", "text", F.col("runs").cast(_RUNS).alias("runs"))
            .mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept_text string"))


def passages_removed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document once repeated passages of 50
    words or more are removed."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
