"""The corpus pipeline: raw documents to tokens, one stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
its result to the session's shared folder and reads it again for the next
stage, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm import bpe, mixing, near_duplicates, pii, quality
from reviewlens.llm.common import read_table
from reviewlens.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def pseudonymised_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pii.pseudonymise(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with counts and digests."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER), with_tokens=True)


STAGES = [
    ("quality_rules", good_documents),
    ("near_dedup", distinct_documents),
    ("pseudonyms", pseudonymised_documents),
    ("mixing", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
