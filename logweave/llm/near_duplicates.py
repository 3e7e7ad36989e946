"""Near-duplicate documents by word shingles: fast similarity sketches, banding, exact checks.

A sketch places hashed shingles into bins, round after round, until every bin holds a value; the
second half of the rounds fills one given bin each, so none can stay empty. Two sketches agree in
a bin with a probability equal to the Jaccard similarity of their sets. Documents that agree in a
whole band of bins share a bucket.

No bucket is expanded into pairs. The documents of all buckets that have the same smallest
document form its star. One task compares a star on the full shingle sets: first a central document with
all others, then only those that stayed apart, each through an inverted index of the star. It
returns a spanning forest, at most one link per document. Large stars are dealt out in blocks, each with a copy of
the star's own document. Only documents that are not joined with it, directly or through others, are compared with the
other blocks too. So a task's size is bounded, no pair of a bucket is left out, and a cluster's texts are not copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import Words, mix, select_documents, sequence_hashes, texts_of, words_of
from logweave.operators.graph import connected_components
from logweave.session import shared_dir
from logweave.sources.tables import read_table

BANDS = 32
BINS_PER_BAND = 6
BLOCK_DOCUMENTS = 1024
BLOCK_BYTES = 16 << 20


def _shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a slice as (text, hash), ordered by both. A text of fewer than
    ``width`` words has its whole sequence as the only one."""
    count = words.counts
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(len(n)), n)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + words.first[text]
    hashes = sequence_hashes(words.hashes(), start, np.minimum(start + width, words.first[text + 1]))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def sketch(text: np.ndarray, hashes: np.ndarray, texts: int, bins: int) -> np.ndarray:
    """Sketches of ``bins`` values for each of ``texts`` sets; a set without elements keeps the
    largest value everywhere."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full((texts, bins), empty)
    seeds = mix(np.arange(1, 2 * bins + 1, dtype=np.uint64))
    for i in range(2 * bins):
        if not len(text):
            break
        values = mix(hashes ^ seeds[i]) >> np.uint64(1)
        to = (values % np.uint64(bins)).astype(np.int64) if i < bins else np.full(len(text), i - bins)
        at = text * bins + to
        free = out.reshape(-1)[at] == empty
        np.minimum.at(out.reshape(-1), at[free], values[free])
        going = (out == empty).any(axis=1)[text]
        text, hashes = text[going], hashes[going]
    return out


def _sketches(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            for words in words_of(batch.column(1), lower=True):
                n = len(words.first) - 1
                text, hashes = _shingles(words, width)
                sums = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                np.add.at(sums[0], text, mix(hashes))
                np.add.at(sums[1], text, mix(hashes + np.uint64(1)))
                bins = sketch(text, hashes, n, bands * rows).reshape(n * bands, rows)
                keys = np.tile(seeds, n)
                for k in range(rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bins[:, k])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.rows.start, n), pa.array(words.sizes),
                    pa.array(np.bincount(text, minlength=n)),
                    pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, n * bands + 1, bands, dtype=np.int32)),
                                             pa.array(keys.view(np.int64)))],
                    ["doc_id", "n_bytes", "n_shingles", "set_a", "set_b", "bands"])
    return run


class _Forest:
    """Union-find over a star's documents."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


def spanning_links(text: np.ndarray, hashes: np.ndarray, n: int, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``n`` sets given as (text, hash): two sets are linked
    when 100 * intersection >= percent * union."""
    size = np.bincount(text, minlength=n)
    _, element, shared = np.unique(hashes, return_inverse=True, return_counts=True)
    alone = np.bincount(text[shared[element] == 1], minlength=n)
    order = np.argsort(element, kind="stable")
    owner, stops = text[order], np.cumsum(shared)
    bounds = np.searchsorted(text, np.arange(n + 1))
    forest, links = _Forest(n), []

    def compare(i: int) -> None:
        mine = element[bounds[i]:bounds[i + 1]]
        mine = mine[shared[mine] > 1]
        if len(mine):
            both = np.bincount(np.concatenate([owner[stops[e] - shared[e]:stops[e]] for e in mine]), minlength=n)
            for j in np.flatnonzero(100 * both >= percent * (size + size[i] - both)):
                if j != i and forest.join(i, int(j)):
                    links.append((i, int(j)))

    # A set whose own elements alone push every union over the limit has no link at all.
    able = np.flatnonzero((100 * (size - alone) >= percent * size) & (size > 0))
    if len(able) > 1:
        central = int(able[np.argmin(alone[able] / size[able])])
        compare(central)
        roots = np.array([forest.root(int(i)) for i in able])
        largest = np.bincount(roots).argmax()
        for i in able[roots != largest]:
            if i != central:
                compare(int(i))
    return links


def _star_links(width: int, percent: int):
    """Links (star, a, b) of a block, and a row without b for each document that is not joined with the star's own
    while the star has other blocks."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        star, blocks = block.column("star")[0].as_py(), block.column("blocks")[0].as_py()
        ids, texts, hashes, base = block.column("doc_id").to_numpy(), [], [], 0
        for words in words_of(block.column("text").combine_chunks(), lower=True):
            text, found = _shingles(words, width)
            texts.append(text + base)
            hashes.append(found)
            base += len(words.first) - 1
        links = spanning_links(np.concatenate(texts), np.concatenate(hashes), len(ids), percent)
        pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
        apart = []
        if blocks > 1:
            forest = _Forest(len(ids))
            for i, j in links:
                forest.join(i, j)
            centre = forest.root(int(np.argmax(ids == star)))
            apart = [i for i in range(len(ids)) if forest.root(i) != centre]
        return pa.table({"star": pa.array([star] * (len(pairs) + len(apart)), pa.int64()),
                         "a": np.concatenate([ids[pairs[:, 0]], ids[np.array(apart, np.int64)]]),
                         "b": pa.array([*ids[pairs[:, 1]].tolist(), *[None] * len(apart)], pa.int64())})
    return run


def _links_of_stars(stars: DataFrame, sketches: DataFrame, texts: DataFrame, width: int, percent: int, block_documents: int) -> DataFrame:
    """Links (a, b) that join all similar documents of each star, from its members (star, doc_id)."""
    def blocks_of(members: DataFrame, name: str) -> DataFrame:
        return (members.join(sketches.select("doc_id", "n_bytes"), "doc_id").groupBy("star")
                .agg(F.greatest(F.ceil(F.count("*") / block_documents), F.ceil(F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias(name))
                .select(F.expr("star ^ 0").alias("star"), name))

    columns, links = ["star", "doc_id", "text", "blocks"], "star long, a long, b long"
    placed = (stars.join(texts, "doc_id").filter("text is not null").join(blocks_of(stars, "blocks"), "star").select(*columns)
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")))
    # Blocks are grouped by one combined key, or all blocks of a star would stay in the task that has the star.
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    found = (placed.withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("star"), every).otherwise(F.array("block"))))
             .groupBy(F.concat_ws(":", "star", "block")).applyInArrow(_star_links(width, percent), links).checkpoint())
    apart = found.filter("b is null").select("star", F.col("a").alias("doc_id"))
    if apart.isEmpty():
        return found.select("a", "b")
    lots = blocks_of(apart, "lots")
    members = placed.join(lots, "star").withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
    strays = (placed.join(apart.withColumnsRenamed({"star": "s", "doc_id": "d"}), F.expr("star = s and doc_id = d")).join(lots, "star")
              .withColumn("lot", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("lots")).cast("int"))
              .withColumn("other", F.explode(every)).filter("other != block").withColumn("block", F.col("other")))
    more = (members.select(*columns, "block", "lot").unionByName(strays.select(*columns, "block", "lot"))
            .groupBy(F.concat_ws(":", "star", "lot", "block")).applyInArrow(_star_links(width, percent), links))
    return found.unionByName(more).filter("b is not null").select("a", "b")


def near_duplicate_components(documents: DataFrame, width: int = 5, percent: int = 80,
                              bands: int = BANDS, bins_per_band: int = BINS_PER_BAND,
                              block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Components of documents linked by similar shingle sets:
    (doc_id, n_shingles, component_id, kept).

    Words are separated by ASCII white space and compared with A-Z in lower case. Two documents are
    linked when their sets of ``width``-word shingles have a Jaccard similarity of ``percent``
    hundredths or more; the component is named by its smallest doc_id, which alone is kept. Null
    and empty texts have no shingle and stay alone. ``documents`` has an integer doc_id and text; rows that
    share a doc_id stand or fall together, rows without one are left out, and other columns are ignored. With the default bands a link at a similarity of 0.85 is missed with a
    probability below one in a million, and of 0.8 below one in ten thousand.
    """
    shared_dir(documents.sparkSession)
    texts = texts_of(documents)
    sketches = texts.mapInArrow(
        _sketches(width, bands, bins_per_band),
        "doc_id long, n_bytes long, n_shingles long, set_a long, set_b long, bands array<long>").checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = sketches.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    members = (sketches.join(classes.select("class_id"), F.col("doc_id") == F.col("class_id"), "left_semi")
               .select("doc_id", F.explode("bands").alias("bucket")))
    buckets = (members.groupBy("bucket").agg(F.min("doc_id").alias("star"), F.max("doc_id").alias("last"))
               .filter("star < last").select(F.expr("bucket ^ 0").alias("bucket"), "star"))
    stars = members.join(buckets, "bucket").select("star", "doc_id").distinct()
    links = _links_of_stars(stars, sketches, texts, width, percent, block_documents)
    components = connected_components(links, "a", "b")
    named = (classes.join(components, F.col("class_id") == F.col("node"), "left")
             .select(*[F.expr(f"{c} ^ 0").alias(c) for c in same_set],
                     F.coalesce("component", "class_id").alias("component_id")))
    return (sketches.drop("bands", "n_bytes").join(named, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component of five-word shingle sets at least 80 % alike, with its own columns."""
    return select_documents(documents, near_duplicate_components(documents).filter("kept"))


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose three-word shingle sets are at least 85 % alike."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"), width=3, percent=85)
