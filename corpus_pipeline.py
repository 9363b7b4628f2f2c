"""Prepares a text corpus for training: filters, removes near copies and packs into sequences.

Each stage takes the session, the documents that the stage before left and the
folder of the other tables.  ``run`` writes every stage's result to the shared
folder, so a later failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adherex.llm import decontamination, jaccard_join, packing, personal_data, toxicity
from adherex.llm.jobs import TOKENIZER, table
from adherex.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a severity model calls toxic."""
    return toxicity.without_toxic(docs, toxicity.fit_severity(docs, table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark_passages(docs, table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal identifiers in the texts by their kind."""
    return personal_data.without_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("redact_personal_data", redact_personal_data),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
