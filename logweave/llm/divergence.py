"""How the sources of a language differ in their words.

Every partition folds whole documents into stripes, one for each language and term: the number of documents
that hold the term and its occurrences by source. Full stripe tables are spilled to the shuffle, which merges
them by language and term. A merged stripe has all that is known of a term, so the terms' differences
between sources come straight from it, a batch of terms at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.words import split_small, words_of
from logweave.session import shared_dir
from logweave.sources.tables import read_table

#: ASCII characters other than letters stand between terms.
NO_LETTERS = bytes(i for i in range(128) if not chr(i).isalpha())
_IS_LETTER = ~np.isin(np.arange(256), list(NO_LETTERS))
#: Entries of all stripes that a task holds before it spills them.
HELD = 1 << 20


def _counts(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Terms of a slice of documents: (lang, source, term, n, documents), each once."""
    groups = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    numbers = {group: i for i, group in enumerate(dict.fromkeys(groups))}
    langs, sources = (pa.array(x, pa.string()) for x in zip(*numbers))
    group_of = np.array([numbers[g] for g in groups])
    for words in words_of(batch.column(2), NO_LETTERS, lower=True):
        stops = np.append(0, np.cumsum(words.end - words.start))
        letters = words.data[_IS_LETTER[words.data]]
        terms = pa.LargeStringArray.from_buffers(len(words.start), pa.py_buffer(stops), pa.py_buffer(letters)).dictionary_encode()
        size = max(1, len(terms.dictionary))
        # First every term of a text, then of all texts of a group.
        found, n = np.unique(words.text_of * size + terms.indices.to_numpy(), return_counts=True)
        key = group_of[words.rows][found // size] * size + found % size
        order = np.argsort(key, kind="stable")
        key, at = np.unique(key[order], return_index=True)
        yield pa.table({"lang": langs.take(pa.array(key // size)), "source": sources.take(pa.array(key // size)),
                        "term": terms.dictionary.take(pa.array(key % size)).cast(pa.string()),
                        "n": np.add.reduceat(n[order], at) if len(at) else at, "documents": np.diff(np.append(at, len(order)))})


def _fold(held: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = [], 0

        def stripes() -> Iterator[pa.RecordBatch]:
            table = pa.concat_tables(counts).group_by(["lang", "term"], use_threads=False).aggregate(
                [("documents", "sum"), ("source", "list"), ("n", "list")])
            return iter(table.rename_columns(["lang", "term", "documents", "sources", "n"]).to_batches(10_000))

        for batch in batches:
            for table in _counts(batch):
                counts.append(table)
                rows += len(table)
                if rows >= held:
                    keys = ["lang", "source", "term"]
                    table = pa.concat_tables(counts).group_by(keys, use_threads=False).aggregate([("n", "sum"), ("documents", "sum")])
                    counts, rows = [table.rename_columns([*keys, "n", "documents"])], len(table)
                    if 2 * rows > held:
                        yield from stripes()
                        counts, rows = [], 0
        if rows:
            yield from stripes()
    return run


def term_stripes(documents: DataFrame, least: int = 30, held: int = HELD) -> DataFrame:
    """(lang, term, sources) of every term that ``least`` documents of a language hold, sources being
    (source, n) pairs of its occurrences. ``documents`` has lang, source and text, none of them null. A task
    spills its stripes when they have more than about ``held`` entries."""
    folded = documents.select("lang", "source", "text").mapInArrow(
        _fold(held), "lang string, term string, documents long, sources array<string>, n array<long>")
    # Dealt out once by language and term; both sums then stay where the rows are.
    pairs = (folded.repartition("lang", "term").select("lang", "term", "documents", "n", F.posexplode("sources").alias("at", "source"))
             .select("lang", "term", "source", F.col("n")[F.col("at")].alias("n"), F.when(F.col("at") == 0, F.col("documents")).otherwise(0).alias("documents")))
    return (pairs.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .filter(F.col("documents") >= least).drop("documents"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / totals), exact for totals up to 10**14: long division in two steps."""
    high, rest = np.divmod(counts * 32_000, totals)
    return 1 + high * 31_250 + rest * 31_250 // totals


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values of all terms and, added up over a batch, of all pairs of sources."""
    for batch in split_small(batches, 2000):
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in dict.fromkeys(langs):
            rows = np.flatnonzero(langs == lang)
            part = batch.take(pa.array(rows))
            totals = part.column(3)[0].as_py()
            sources, n_terms = [t["source"] for t in totals], part.column(4)[0].as_py()
            place = {s: i for i, s in enumerate(sources)}
            pairs = part.column(2).flatten()
            counts = np.zeros((len(sources), len(rows)), np.int64)
            counts[[place[s] for s in pairs.field(0).to_pylist()], np.repeat(np.arange(len(rows)), part.column(2).value_lengths())] = pairs.field(1).to_numpy()
            sums = np.array([t["n"] for t in totals], np.int64)
            p = shares(counts + 5, sums[:, None] + 5 * n_terms)
            q = shares(counts.sum(axis=0) + 5, sums.sum() + 5 * n_terms)
            source, term = np.nonzero((counts > 0) & (p > q))
            yield _values(lang, "term", np.array(sources, object)[source], part.column(1).take(pa.array(term)), (p - q)[source, term])
            for i, name in enumerate(sources):
                others = np.arange(len(sources)) != i
                yield _values(lang, "pair", [name] * (len(sources) - 1), np.array(sources, object)[others], np.abs(p[others] - p[i]).sum(axis=1))


def _values(lang: str, part: str, sources, items, values: np.ndarray) -> pa.RecordBatch:
    n = len(values)
    return pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), pa.array(sources, pa.string()), pa.array([part] * n, pa.string()),
                                       pa.array(items, pa.string()), pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])


def source_divergences(documents: DataFrame, least: int = 30, top: int = 50, held: int = HELD) -> DataFrame:
    """How far each source's words are from those of its language's other sources, and which terms set it apart:
    (lang, source, part, item, value, rank).

    A term's share in a source is 1 + floor(10**9 * (n + 5) / (N + 5 * V)): n of its occurrences, N of all
    terms' and V terms. Terms count that ``least`` documents of the language hold; they are runs of letters,
    A-Z in lower case. Part ``pair`` has every other source of the language with the sum of all differences
    between shares. Part ``term`` has the ``top`` terms whose share exceeds the language's, with the excess. Ranks begin at 1
    in each source and part, equal values by item.

    Null columns count as empty strings, and sources without terms as sources; every row counts, whatever
    its doc_id. Other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = term_stripes(documents, least, held).checkpoint()
    counted = (stripes.select("lang", F.explode("sources").alias("s")).select("lang", "s.source", "s.n")
               .unionByName(documents.select("lang", "source").distinct().withColumn("n", F.lit(0).cast("long")))
               .groupBy("lang", "source").agg(F.sum("n").alias("n")))
    terms = stripes.groupBy("lang").agg(F.count("*").alias("terms"))
    langs = counted.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("totals")).join(terms, "lang", "left").checkpoint()
    # Every pair is listed, also in a language without terms.
    listed = (langs.select("lang", F.explode("totals.source").alias("source"), "totals")
              .select("lang", "source", F.lit("pair").alias("part"), F.explode("totals.source").alias("item"), F.lit(0).cast("long").alias("value"))
              .filter("source != item"))
    values = (stripes.join(langs, "lang").select("lang", "term", "sources", "totals", "terms")
              .mapInArrow(_differences, "lang string, source string, part string, item string, value long"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = (values.filter("part = 'pair'").unionByName(listed).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(order)))
    return pairs.unionByName(values.filter("part = 'term'").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))


def source_divergences_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergences of all sources of the documents table, and the terms that set them apart."""
    return source_divergences(read_table(spark, tables_dir, "documents"))
