"""From raw documents to training tokens, stage by stage.

Every stage takes (spark, docs, data_dir). All but the last return documents
with their own columns: rejected documents are gone, and personal data is masked.
``run`` writes each stage's result under the checkpoint folder, so that a failure
later on costs no more than its own stage.

Documents with a null or empty text go through all stages like others. Rows that
repeat an id and a text count as near duplicates, so one of them stays; rows without an id all stay.
Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.llm import byte_pairs, decontamination, near_duplicates, personal_data, quality_model
from tastemap.llm.queries import vocabulary
from tastemap.session import materialize
from tastemap.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality_model.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: doc_id and tokens."""
    return byte_pairs.encode(docs, vocabulary())


STAGES = [("quality", keep_good), ("near duplicates", drop_near_duplicates), ("benchmark passages", decontaminate),
          ("personal data", mask_personal_data), ("tokens", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
