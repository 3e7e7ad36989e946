"""Word-level language labels by a linear-chain conditional random field.

A word's evidence is its affixes, its character n-grams and a learned lexicon; learned transitions tie
it to its neighbours in the line, so words that several languages share take the language around
them. Forward-backward gives every word's language probabilities, and their mean over the words
gives the text's. Training lines are spliced from pieces of different languages, which teaches
the model how texts switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.words import Words, mix, texts_of, words_of
from logweave.sources.tables import read_table

SAMPLE_TEXTS = 600
PIECE_WORDS = 40
UNKNOWN = "und"
_SLOTS = 1 << 16
_AFFIXES = ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (1, 4))  # from the front or the end, bytes


@dataclass
class Features:
    """Table slots of every word's lexicon entry and affixes, and of every byte's trigram. Bytes
    between words, and one after the last, have an empty slot."""

    word: np.ndarray
    byte: np.ndarray


def features_of(words: Words) -> Features:
    start, end, data = words.start, words.end, words.data
    before, after = np.zeros(len(data), np.uint32), np.zeros(len(data), np.uint32)
    before[1:], after[:-1] = data[:-1], data[1:]
    before[start], after[end - 1] = 0, 0
    byte = (before * np.uint32(0x9E3779B1) + data * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] = 1
    inside[end] -= 1
    byte = np.append(np.where(np.cumsum(inside[:-1]) > 0, byte, _SLOTS), _SLOTS)
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint64)
    columns = [words.hashes()]
    for tail, n in _AFFIXES:
        at = np.maximum(end - n, start) if tail else start
        value = np.full(len(start), len(columns), np.uint64)
        for k in range(n):
            value = value << np.uint64(8) | np.where(at + k < end, padded[at + k], 0).astype(np.uint64)
        columns.append(mix(value))
    word = np.stack([(c >> np.uint64(48)).astype(np.int64) + i * _SLOTS for i, c in enumerate(columns)])
    return Features(word, byte.astype(np.int64))


def lines_of(words: Words) -> np.ndarray:
    """The first word of every line that has one."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    line = np.searchsorted(np.flatnonzero(words.data == 10), words.start)
    text = words.text_of
    return np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (text[1:] != text[:-1])))


class Tagger:
    """Weights by language: word and byte tables, and transitions between neighbours."""

    def __init__(self, languages: list[str]):
        n = len(languages)
        self.languages = languages
        self.word = np.zeros((n, _SLOTS * (1 + len(_AFFIXES))), np.float32)
        self.byte = np.zeros((n, _SLOTS + 1), np.float32)
        self.next = np.zeros((n, n))

    def evidence(self, words: Words, found: Features) -> np.ndarray:
        """Scores (word, language) before neighbours count."""
        out = np.empty((len(words.start), len(self.languages)))
        edges = np.stack([words.start, words.end], axis=1).ravel()
        for k in range(len(self.languages)):
            grams = np.add.reduceat(self.byte[k][found.byte], edges)[::2]
            out[:, k] = grams + sum(self.word[k][row] for row in found.word)
        return out

    def marginals(self, evidence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of every word, and the expected number of transitions, by
        forward-backward over all lines at once."""
        n = len(evidence)
        length = np.diff(np.append(first, n))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        going = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), "right")
        own = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        step = np.exp(self.next - self.next.max())
        ahead, back = own.copy(), np.ones_like(own)
        pairs = np.zeros_like(step)
        ahead[first] /= ahead[first].sum(axis=1, keepdims=True)
        for t, m in enumerate(going[1:], 1):
            at = first[:m] + t
            now = ahead[at - 1] @ step * own[at]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        for t in range(len(going) - 1, 0, -1):
            at = first[:going[t]] + t
            onward = own[at] * back[at]
            before = onward @ step.T
            total = (ahead[at - 1] * before).sum(axis=1, keepdims=True)
            pairs += (ahead[at - 1] / total).T @ onward * step
            back[at - 1] = before / before.sum(axis=1, keepdims=True)
        both = ahead * back
        return both / both.sum(axis=1, keepdims=True), pairs


def train(pieces: list[tuple[str, str]], epochs: int = 6, rate: float = 0.3, seed: int = 7) -> Tagger:
    """Fit a tagger on (language, piece of text) by adaptive gradient steps on spliced lines."""
    tagger = Tagger(sorted({language for language, _ in pieces}))
    number = {language: k for k, language in enumerate(tagger.languages)}
    rng, pieces = np.random.default_rng(seed), sorted(pieces)
    sums = [np.full_like(w, 1e-2) for w in (tagger.word, tagger.byte, tagger.next)]
    for _ in range(epochs):
        order = rng.permutation(len(pieces))
        for group in np.array_split(order, -(-len(order) // 64)):
            lines, labels = [], []
            while len(group):
                take, group = group[:(k := int(rng.integers(1, 4)))], group[k:]
                parts = [pieces[i][1].split() for i in take]
                if len(take) > 1:  # switch within the line
                    parts = [p[:int(rng.integers(1, len(p) + 1))] for p in parts]
                lines.append(" ".join(w for p in parts for w in p))
                labels += [number[pieces[i][0]] for i, p in zip(take, parts) for _ in p]
            for words in words_of(pa.array(lines)):
                _step(tagger, words, np.array(labels), sums, rate)
    return tagger


def _step(tagger: Tagger, words: Words, labels: np.ndarray, sums: list[np.ndarray], rate: float) -> None:
    found, first = features_of(words), lines_of(words)
    likely, pairs = tagger.marginals(tagger.evidence(words, found), first)
    likely[np.arange(len(labels)), labels] -= 1
    follows = np.setdiff1d(np.arange(1, len(labels)), first)
    np.add.at(pairs, (labels[follows - 1], labels[follows]), -1)
    owner = np.repeat(np.arange(len(labels)), words.end - words.start)
    grams = found.byte[found.byte < _SLOTS]
    slopes = [np.zeros_like(tagger.word), np.zeros_like(tagger.byte), pairs]
    for k in range(len(tagger.languages)):
        slopes[0][k] = np.bincount(found.word.ravel(), np.tile(likely[:, k], len(found.word)), slopes[0].shape[1])
        slopes[1][k] = np.bincount(grams, likely[owner, k], slopes[1].shape[1])
    for weights, slope, total in zip((tagger.word, tagger.byte, tagger.next), slopes, sums):
        slope /= len(first)
        total += slope ** 2
        weights -= rate * slope / np.sqrt(total)


def _pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = batch.column(1).to_pylist(), []
            for text in texts:
                words = text.split()
                at = int(mix(np.array([len(text)], np.uint64))[0]) % max(1, len(words) - length + 1)
                kept.append(" ".join(words[at:at + length]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string())], ["lang", "piece"])
    return run


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, piece_words: int = PIECE_WORDS) -> Tagger:
    """Fit a tagger on a bounded sample of rows (doc_id, text, lang): about ``sample_texts`` texts of each language, by a
    hash of doc_id, with up to ``piece_words`` neighbouring words from anywhere in each."""
    usable = labelled.filter("lang is not null and text is not null")
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return Tagger([])
    size = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("lang")]
    sample = usable.filter(F.pmod(F.xxhash64("doc_id"), size) < sample_texts).select("lang", "text")
    rows = sample.mapInArrow(_pieces(piece_words), "lang string, piece string").filter("piece != ''")
    return train([tuple(r) for r in rows.limit(2 * sample_texts * len(counts)).collect()])


def _predictions(tagger: Tagger):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*tagger.languages, UNKNOWN], object)
        for batch in batches:
            for words in words_of(batch.column(1)):
                n = len(words.first) - 1
                mean = np.zeros((n, len(names)))
                if len(words.start) and tagger.languages:
                    likely, _ = tagger.marginals(tagger.evidence(words, features_of(words)), lines_of(words))
                    for k in range(len(tagger.languages)):
                        mean[:, k] = np.bincount(words.text_of, likely[:, k], n) / np.maximum(words.counts, 1)
                letters = np.concatenate([[0], np.cumsum((words.data | 32) - 97 < 26)])
                stops = np.cumsum(words.sizes)
                plain = letters[stops] == letters[stops - words.sizes]
                for i in np.flatnonzero(plain):
                    text = words.data[stops[i] - words.sizes[i]:stops[i]].tobytes().decode()
                    if not any(map(str.isalpha, text)):
                        mean[i] = 0
                best = np.where(mean.any(axis=1), mean.argmax(axis=1), len(names) - 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.rows.start, n), pa.array(names[best], pa.string()),
                    pa.array(np.minimum(mean[np.arange(n), best], 1.0))], ["doc_id", "lang_pred", "score"])
    return run


def predict_languages(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred, score), score the mean probability of
    that language over the words. A text that is null or has no letter is ``und`` with score 0; so is any if
    the tagger knows no language. Rows without a doc_id are left out, and
    columns besides it and text are ignored."""
    return texts_of(documents).mapInArrow(
        _predictions(tagger), "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that has not seen the held-out quarter."""
    documents = read_table(spark, tables_dir, "documents")
    tagger = fit_languages(documents.filter(~held_out(F.col("doc_id"))))
    return predict_languages(documents, tagger).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
