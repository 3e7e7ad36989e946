"""From raw documents to token files: quality rules, near-duplicates, leaked test passages, mixing
to target weights, tokens. Each stage takes what the one before kept and returns whole documents; the
last returns where each document stands in the token files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.decontamination import drop_leaked_documents
from logweave.llm.mixing import mix_corpus
from logweave.llm.near_duplicates import drop_near_duplicates
from logweave.llm.quality_rules import keep_good_documents
from logweave.llm.token_files import tokenize_corpus
from logweave.session import shared_dir
from logweave.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from labels."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of test items."""
    return drop_leaked_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to smoothed weights; a document of a small group may come twice."""
    return mix_corpus(docs).select("row.*")


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in newly written token files."""
    return tokenize_corpus(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("test passages", clean_documents),
    ("mixing", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Each stage's result is written in the session's shared
    folder and read again, so a lost executor never costs more than one stage."""
    docs = read_table(spark, sf_dir, "documents")
    folder = shared_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
