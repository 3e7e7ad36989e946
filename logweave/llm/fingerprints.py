"""Fingerprints of documents from what stands around their common words.

Every common word is an anchor. The anchor and the next content words after it form a chain, and the set of a
text's chains is its fingerprint. Navigation, tables and other matter around an article has few common
words and so adds little. Two fingerprints are as alike as their sets (Jaccard). The sets are dealt into
partitions by length; sets more than one partition apart can't be alike, and are not compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import mix, sequence_hashes, split_small, texts_of, words_of
from logweave.sources.tables import read_table

#: The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = ("the a is are was to of and in that for on with "
                "der die das ein und ist zu von mit den auf nicht "
                "le la les un une et est de des du que pour "
                "el los las y en se por es con para del")
CHAIN = 2
#: Likeness that can't be told from none: lengths that rule out more are not compared.
LEAST = 0.05
_SPACES = bytes(i for i in range(128) if not chr(i).isalnum())


def _hashes(texts: pa.Array) -> Iterator[tuple]:
    for words in words_of(texts, _SPACES, lower=True):
        yield words, words.hashes()


_ANCHORS = next(_hashes(pa.array([COMMON_WORDS])))[1]


def chain_sets(texts: pa.Array, chain: int = CHAIN) -> tuple[np.ndarray, np.ndarray]:
    """The chains of a text column as sorted, distinct 32-bit hashes: all of them, and where each text's begin.

    One word in sixteen, chosen by its hash, is an anchor besides the common ones, so that texts in other
    languages have chains too. A text without a chain has one hash, of all its words or else of itself; a null or empty text has none.
    """
    found, base = [], 0
    for words, hashes in _hashes(texts):
        common, text, n = np.isin(hashes, _ANCHORS), words.text_of, len(words.sizes)
        content = np.append(np.flatnonzero(~common), np.full(chain, len(hashes)))
        text_at = np.append(text, -1)
        at = np.flatnonzero(common | (hashes & np.uint64(15) == 0))
        following = np.searchsorted(content[:len(content) - chain], at, "right")
        at, following = (x[text_at[content[following + chain - 1]] == text[at]] for x in (at, following))
        chains = hashes[at]
        for k in range(chain):
            chains = mix(chains + hashes[content[following + k]])
        bare = np.setdiff1d(np.flatnonzero(words.sizes), text[at])
        whole = sequence_hashes(hashes, words.first[bare], words.first[bare + 1])
        for i in np.flatnonzero(words.counts[bare] == 0):
            whole[i] = int.from_bytes(hashlib.sha256(texts[base + int(bare[i])].as_py().encode()).digest()[:8])
        keys = np.concatenate([text[at], bare]).astype(np.uint64) << np.uint64(32) | np.concatenate([chains, whole]) >> np.uint64(32)
        found.append(np.unique(keys) + (np.uint64(base) << np.uint64(32)))
        base += n
    keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
    return keys.astype(np.uint32), np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))


def set_likeness(sets: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray, least: float = LEAST) -> np.ndarray:
    """Jaccard similarity of the sets numbered ``a`` and ``b``, pair by pair; two empty sets are alike.

    Partitions by length grow by 1 / ``least``. Sets with one or more partitions between them are less alike than ``least``
    and score 0 without being compared.
    """
    values, first = sets
    size = np.diff(first)
    partition = np.floor(np.log(np.maximum(size, 1)) / -math.log(least))
    near = np.flatnonzero((np.abs(partition[a] - partition[b]) <= 1) & (size[a] > 0) & (size[b] > 0))

    def members(which: np.ndarray) -> np.ndarray:
        n = size[which[near]]
        stops = np.cumsum(n)
        places = np.arange(n.sum()) + np.repeat(first[which[near]] - stops + n, n)
        return np.repeat(near.astype(np.uint64) << np.uint64(32), n) | values[places]

    shared = np.bincount((np.intersect1d(members(a), members(b), assume_unique=True) >> np.uint64(32)).astype(np.int64), minlength=len(a))
    return np.where(size[a] + size[b] == 0, 1.0, shared / np.maximum(size[a] + size[b] - shared, 1))


def fingerprint_texts(sets: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Fingerprints as text: eight hex digits for each chain, in ascending order."""
    data, first = sets[0].astype(">u4").tobytes().hex(), (sets[1] * 8).tolist()
    return [data[a:b] for a, b in zip(first, first[1:])]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every row with an edited version and with the row after it; a copied row only ends its bucket."""
    last: list[tuple] = []
    for batch in split_small(batches):
        rows = last + list(zip(*(column.to_pylist() for column in batch.columns)))
        last = rows[-1:]
        texts = [text or "" for _, _, text in rows]
        at = np.array([i for i, (copied, _, _) in enumerate(rows[:-1]) if not copied], np.int64)
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in at]
        sets = chain_sets(pa.array(texts + edited, pa.large_string()))
        names, versions = fingerprint_texts(sets), np.arange(len(at)) + len(texts)
        yield pa.RecordBatch.from_arrays([
            pa.array([rows[i][1] for i in at], pa.int64()), pa.array([len(texts[i]) for i in at], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([names[i] for i in at], pa.string()), pa.array([names[i] for i in versions], pa.string()),
            pa.array(set_likeness(sets, at, versions)), pa.array(set_likeness(sets, at, at + 1))], schema=_COMPARED)


_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                       ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_small(batches):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprint_texts(chain_sets(batch.column(1))), pa.string())],
                                         ["doc_id", "fingerprint"])


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document. Equal texts have equal fingerprints, and a null or empty text an empty one."""
    return texts_of(documents).mapInArrow(_fingerprints, "doc_id long, fingerprint string")


def compare_fingerprints(documents: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one: (doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next).

    The edited version of a text has its second half replaced by the beginning of the next document, by ascending
    doc_id; after the last comes the first. near_edited and near_next are the likeness of the text's
    fingerprint to the edited version's and the next document's. Null texts count as empty. Rows that share a doc_id follow each other
    by their texts; rows without one are left out, and other columns are ignored.
    """
    spark = documents.sparkSession
    # As many buckets of neighbouring ids as the session has shuffle partitions. Each ends with a copy of
    # the next bucket's first row, so every row meets the one after it and texts are shuffled once.
    texts = texts_of(documents).withColumn("at", F.col("doc_id").cast("double"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = texts.approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    splits = [-math.inf, *sorted({0.0, *borders}), math.inf]
    texts = Bucketizer(splits=splits, inputCol="at", outputCol="bucket").transform(texts)
    heads = texts.groupBy("bucket").agg(F.min("doc_id")).orderBy("bucket").collect()
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    copies = spark.createDataFrame(list(before.items()), "head long, copy_to double")
    # At most one row a bucket, so it is small enough to broadcast.
    rows = (texts.join(F.broadcast(copies), F.col("doc_id") == F.col("head"), "left")
            .withColumn("to", F.explode(F.array(F.struct("bucket", F.lit(False).alias("copied")),
                                                F.struct(F.col("copy_to").alias("bucket"), F.lit(True).alias("copied")))))
            .filter("to.bucket is not null").select("to.bucket", "to.copied", "doc_id", "text"))
    return (rows.repartitionByRange("bucket").sortWithinPartitions("bucket", "copied", "doc_id", "text")
            .select("copied", "doc_id", "text")
            .mapInArrow(_compare, ", ".join(f"{f.name} {_SQL_TYPES[f.type]}" for f in _COMPARED)))


_SQL_TYPES = {pa.int64(): "long", pa.string(): "string", pa.float64(): "double"}


def fingerprints_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version's and the next document's."""
    return compare_fingerprints(read_table(spark, tables_dir, "documents"))
