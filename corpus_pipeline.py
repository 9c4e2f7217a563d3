"""From raw documents to token ids: the cleaning pipeline of a training corpus.

Each stage takes the documents that the one before has kept, and is stored
before the next one starts, so a lost executor or a stopped run costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketpairs.llm import byte_pairs, decontamination, languages, personal_data, shingle_join
from basketpairs.llm.tables import table
from basketpairs.session import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    return languages.with_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.without_near_duplicates(docs)


def no_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not hold passages of the benchmark."""
    return decontamination.without_contamination(docs, table(spark, folder, "benchmark"))


def no_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their personal data masked."""
    return personal_data.sanitised(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, token_ids, decoded``: what is trained on, and its bytes read back."""
    ranks = byte_pairs.read_ranks(spark, byte_pairs.ranks_path())
    return byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", no_test_passages),
    ("personal_data", no_personal_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
