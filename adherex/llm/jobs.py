"""Jobs on text corpora: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adherex.llm import (
    decontamination,
    hard_negatives,
    importance,
    jaccard_join,
    language_model,
    packing,
    page_text,
    personal_data,
    repeated_text,
    topk_search,
    toxicity,
    vector_codes,
)

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good, as large a share as is good among the labelled."""
    labels = table(spark, data_dir, "labels").where("quality is not null")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return importance.resample(table(spark, data_dir, "documents"), labels.where("quality = 1"), share)


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once strings of 100 bytes that occurred before are cut out, as a digest."""
    return repeated_text.without_repeats(table(spark, data_dir, "documents")).drop("kept")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every embedding whose id is divisible by 50."""
    return topk_search.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal identifiers in every document: counts, a digest of those of fixed form, and all spans."""
    found = personal_data.personal_data(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[f"n_{kind}" for kind in personal_data.KINDS],
        F.sha2(F.concat_ws(",", "base"), 256).alias("base_sha256"),
        F.concat_ws(",", "spans").alias("spans"),
    )


def packed_sequences_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack_documents(table(spark, data_dir, "documents"), path)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, by a model fitted on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, table(spark, data_dir, "labels")))


def benchmark_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    return page_text.main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return jaccard_join.similar_documents(table(spark, data_dir, "documents"))


def language_model_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable every document is to a byte model of six sevenths of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(table(spark, data_dir, "documents"), held_out)


def hard_negatives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For one embedding in a hundred and its five nearest of the same label, ten of other labels that come close.

    The labels of every seventh embedding are moved on by one first, so that they disagree with the vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error."""
    return vector_codes.compress(table(spark, data_dir, "embeddings"))
