"""Each operator applied to the whole `documents` table of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adspark.llm import (
    exact_dedup,
    language,
    line_quality,
    mixing,
    near_dedup,
    packing,
    passages,
    personal_data,
    secret_scan,
    sharding,
    toxicity,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_dedup.duplicate_groups(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(documents(spark, folder), word_tokenizer())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a chain of classifiers learnt from the folder's labels."""
    return toxicity.toxic_documents(documents(spark, folder), labels(spark, folder))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text and whether it passes the quality rules."""
    return line_quality.quality_report(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.language_report(documents(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return sharding.shard_documents(documents(spark, folder), 8)


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when a mix by source takes every document."""
    return mixing.mix_report(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_dedup.near_duplicates(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 200 bytes that occur elsewhere."""
    return passages.passage_report(documents(spark, folder))


def found_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(documents(spark, folder))
