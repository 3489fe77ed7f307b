"""From raw documents to token ids for training: filter, de-duplicate, mix and encode.

``run`` applies the stages to the documents table. Each stage works on all that the one before
it kept. Its result is written as Parquet on shared storage and read again, so a
lost executor never replays earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarja.llm import bpe, exact_dedup, mixing, near_duplicates, quality_rules
from tarja.llm.common import staged
from tarja.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept together."""
    return quality_rules.good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics have their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe.encoded(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_distinct),
    ("near duplicates", keep_dissimilar),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
