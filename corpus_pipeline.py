"""Preparation of a corpus for training, from raw documents to packed sequences.

Toxic documents go first, then exact copies and near copies; what is left is
mixed to the sources' target weights and packed.  Every stage works on all
documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adspark.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from adspark.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a chain of classifiers, learnt from the folder's labels, does not reject."""
    return toxicity.drop_toxic(docs, queries.labels(spark, folder))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their training time, as often as their source's weight asks for."""
    return mixing.timed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of tokenised documents with their token ids and place in a sequence; sequences follow the training time."""
    return packing.pack_documents(docs, queries.word_tokenizer(), with_ids=True, time="training_time")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the folder's documents; each result is stored before the next stage reads it."""
    docs = queries.documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
