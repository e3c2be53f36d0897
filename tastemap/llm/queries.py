"""The corpus operators, applied to the tables of a data folder.

Each function takes (spark, data_dir) and works on all rows of ``documents``.
Vocabularies are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tastemap.llm import (byte_pairs, decontamination, fingerprints, infilling, license_scan, near_duplicates, personal_data,
                          quality_model, secret_scan, sharding, source_mixing, token_counts, whitening)
from tastemap.sources.tables import read_table


def vocabulary() -> str:
    """The rank file of the general byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return secret_scan.secrets_report(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return license_scan.license_report(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_model.quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), 16)


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return byte_pairs.round_trip_report(read_table(spark, data_dir, "documents"), vocabulary())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprints.fingerprint_report(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates.similar_documents(read_table(spark, data_dir, "documents"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_counts.section_token_report(read_table(spark, data_dir, "documents"), vocabulary())


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return infilling.infilling_report(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitening.whitening_report(read_table(spark, data_dir, "embeddings"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_mixing.mixing_report(read_table(spark, data_dir, "documents"))
