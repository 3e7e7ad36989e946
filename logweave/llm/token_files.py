"""Token ids of a corpus in directly addressable blocks, in document order.

A block cuts every id into chunks of eight bits. The low chunks of all ids form the first level; a
bitmap tells which ids go on in the next level, and a directory of set bits before every 512th
entry finds their place there. Any id or range of ids is read without decoding what stands before
it, and frequent small ids take one byte. Blocks are rows of a Parquet table, so Spark's writers commit them and a lost
executor leaves no half-written file.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import split_small, texts_of
from logweave.session import shared_dir
from logweave.sources.tables import read_table

STEP = 512
BLOCK_TOKENS = 1 << 20
END_ID = 2
_MAGIC = b"DAC1"
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def encode_block(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids: magic, number of levels, their lengths, then each level's chunks,
    continuation bitmap and directory."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (STEP // 8)))
        steps = _BITS[bitmap].reshape(-1, STEP // 8).sum(axis=1, dtype=np.uint32)
        before = np.concatenate([np.zeros(1, np.uint32), np.cumsum(steps, dtype=np.uint32)])
        levels.append((len(rest), (rest & 0xFF).astype(np.uint8).tobytes() + bitmap.tobytes() + before.tobytes()))
        rest = rest[more] >> 8
    return (_MAGIC + struct.pack("<I", len(levels)) + struct.pack(f"<{len(levels)}Q", *(n for n, _ in levels))
            + b"".join(data for _, data in levels))


class TokenBlock:
    """Reads ids of an encoded block by position."""

    def __init__(self, data: bytes):
        if data[:4] != _MAGIC:
            raise ValueError("not a token block")
        (levels,) = struct.unpack_from("<I", data, 4)
        at, self.levels = 8 + 8 * levels, []
        for n in struct.unpack_from(f"<{levels}Q", data, 8):
            steps = -(-n // STEP)
            chunks = np.frombuffer(data, np.uint8, n, at)
            bitmap = np.frombuffer(data, np.uint8, steps * STEP // 8, at + n)
            before = np.frombuffer(data, np.uint32, steps + 1, at + n + len(bitmap))
            self.levels.append((chunks, bitmap, before))
            at += n + len(bitmap) + 4 * len(before)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        out = np.zeros(stop - start, np.uint32)
        to = np.arange(stop - start)
        for level, (chunks, bitmap, before) in enumerate(self.levels):
            if not len(to):
                break
            out[to] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            low = start // STEP * STEP
            bits = np.unpackbits(bitmap[low // 8:-(-stop // 8)], bitorder="little")
            more = bits[start - low:stop - low].astype(bool)
            start = int(before[low // STEP]) + int(bits[:start - low].sum())
            to = to[more]
            stop = start + len(to)
        return out


#: Text whose letters, digits and spaces are the same in every version of Unicode: Latin, and general punctuation.
_SETTLED = re.compile("[\0-\u024f\u2010-\u2027\u2030-\u205e]*")
_SPACE, _NUMBER = "\\t-\\r \x85\xa0", "0-9\xb2\xb3\xb9\xbc-\xbe"
#: Where the byte-level pre-tokenizer parts text: English endings, then runs of letters, of digits and of anything else
#: with a space before them, then white space.
_PIECES = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[^\\W_{_NUMBER}]+| ?[{_NUMBER}]+| ?(?:[^\\w{_SPACE}]|_)+"
                     f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class CachedTokenizer(dict):
    """Token ids of whole texts by a byte-level tokenizer of the ``tokenizers`` library, the same as the library's own.

    Most of the library's time goes into parting texts and keeping track of positions. Here a text is parted by a pattern, and
    each distinct piece goes through the library's model once; the dictionary holds their ids. Texts with special
    tokens or rarer characters go through the library as a whole, as do all texts of a tokenizer that prepares them otherwise.
    """

    def __init__(self, path: str, cached: int = 300_000):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library, self.cached = Tokenizer.from_file(path), cached
        about = json.loads(self.library.to_str())
        steps = about["pre_tokenizer"] or {}
        self.plain = not about["normalizer"] and (steps.get("type"), steps.get("use_regex"), steps.get("add_prefix_space")) == ("ByteLevel", True, False)
        self.special = [token["content"] for token in about["added_tokens"]]
        # The vocabulary writes printable bytes as themselves and the others as the characters from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = str.maketrans({**{chr(b): chr(b) for b in shown}, **{chr(b): chr(256 + i) for i, b in enumerate(hidden)}})

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.cached:
            self.clear()
        found = self.library.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
        self[piece] = ids = array("I", [token.id for token in found]).tobytes()
        return ids

    def encode(self, text: str | None) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        text = text or ""
        if self.plain and _SETTLED.fullmatch(text) and not any(special in text for special in self.special):
            return b"".join(map(self.__getitem__, _PIECES.findall(text)))
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> CachedTokenizer:
    return CachedTokenizer(path)


def _blocks(path: str, end_id: int, block_tokens: int):
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, ids, data, size = TaskContext.get().partitionId(), 0, [], [], 0
        tokenizer = _tokenizer(path)

        def block() -> pa.RecordBatch:
            stops = np.cumsum([len(x) // 4 for x in data])
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": at, "doc_ids": ids, "stops": stops.tolist(),
                "block": encode_block(np.frombuffer(b"".join(data), np.uint32))}], schema=_SCHEMA)

        for batch in split_small(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                data.append(tokenizer.encode(text) + end)
                size += len(data[-1]) // 4
                if size >= block_tokens:
                    yield block()
                    at, ids, data, size = at + size, [], [], 0
        if ids:
            yield block()
        # The worker may stay idle beside later stages, so it gives its memory back.
        tokenizer.clear()
        pa.default_memory_pool().release_unused()
    return run


_SCHEMA = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                     ("stops", pa.list_(pa.int64())), ("block", pa.binary())])


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Write every text's ids and ``end_id`` after it to a new table at ``path``, in the order of
    doc_id, which rows may share.

    A null or empty text is its end id alone; rows without a doc_id are left out. A block ends with the document that fills it; a
    document is never split. Other columns are ignored.
    """
    (texts_of(documents)
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_blocks(tokenizer, end_id, block_tokens),
                 "part int, start long, doc_ids array<long>, stops array<long>, block binary")
     .write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            start, doc_ids, stops, data = (batch.column(k)[row].as_py() for k in range(4))
            block = TokenBlock(data)
            starts = [0, *stops[:-1]]
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array([start + a for a in starts], pa.int64()),
                pa.array([b - a for a, b in zip(starts, stops)], pa.int64()),
                pa.array([zlib.crc32(block.read(a, b).tobytes()) for a, b in zip(starts, stops)], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: (doc_id, start, n_tokens, ids_crc32), start counting the ids of
    all documents before it and ids_crc32 the checksum of the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.element_at("stops", -1)).alias("n"))
    # One row for each written file: small enough for one running sum.
    parts = parts.selectExpr("part", "sum(n) over (order by part) - n as before")
    return (blocks.join(F.broadcast(parts), "part")
            .select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "stops", "block")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenize_corpus(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' tokens to a new table in the session's shared folder and read them
    back as ``read_token_documents`` does. ``tokenizer`` is the path of a byte-level tokenizer's JSON file; by
    default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    spark = documents.sparkSession
    path = shared_dir(spark, "tokens", uuid.uuid4().hex)
    write_tokens(documents, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_documents(spark, path)


def token_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the corpus's token files."""
    return tokenize_corpus(read_table(spark, tables_dir, "documents"))
