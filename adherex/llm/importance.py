"""Selects documents that resemble a target collection by importance resampling.

Two generative models give the chance of each hashed word and word pair: one of
the target texts, one of the whole raw corpus.  A document's importance weight
is the ratio of its chances under both.  Adding Gumbel noise to the log weights
and taking the largest sums draws documents without replacement, in proportion
to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adherex.llm import textcodes
from adherex.llm.storage import stored

BUCKETS = 10_000
# Target documents that the target model is made from, at most.
TARGET_DOCUMENTS = 50_000
# Sums are ranked within ranges, so no task sorts more than a range.
RANGES = 512


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed words and word pairs of the texts with their rows, in steps."""
    data, offsets = textcodes.text_buffers(texts)
    for first, last in textcodes.steps(offsets):
        found = textcodes.words(data, offsets[first : last + 1])
        pairs = textcodes.combine(found.codes, 2)
        inside = found.rows[1:] == found.rows[:-1]
        codes = np.concatenate([found.codes, pairs[inside]]) % np.uint64(BUCKETS)
        yield codes.astype(np.int64), np.concatenate([found.rows, found.rows[1:][inside]]) + first


def ngram_model(docs: DataFrame) -> np.ndarray:
    """Log chance of each n-gram bucket in ``docs``, every bucket counted once more than found."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for codes, _ in _ngrams(batch["text"]):
                total += np.bincount(codes, minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.ones(BUCKETS)
    total[found["bucket"].to_numpy()] += found["n"].to_numpy()
    return np.log(total / total.sum())


def importance_weights(docs: DataFrame, target: np.ndarray, raw: np.ndarray, seed: int) -> DataFrame:
    """Log importance weight of each document, and the same with Gumbel noise that depends on doc_id and ``seed``."""
    ratio = docs.sparkSession.sparkContext.broadcast(target - raw)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.zeros(len(batch))
            for codes, rows in _ngrams(batch["text"]):
                weight += np.bincount(rows, ratio.value[codes], minlength=len(batch))
            ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            even = (textcodes.mix(ids * np.uint64(2) + textcodes.mix(np.array([seed], np.uint64))) >> np.uint64(11)) + 0.5
            noisy = weight - np.log(-np.log(even / 2.0**53))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(weight), pa.array(noisy)], names=["doc_id", "log_weight", "noisy_weight"]
            )

    return docs.mapInArrow(run, "doc_id long, log_weight double, noisy_weight double")


def largest(df: DataFrame, column: str, tie: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``column``, ties to the smaller ``tie``, without a global sort."""
    cuts = sorted(set(df.approxQuantile(column, [i / RANGES for i in range(1, RANGES)], 0.25 / RANGES)))
    ranged = df.withColumn("range", F.array_size(F.filter(F.lit(cuts).cast("array<double>"), lambda c: c <= F.col(column))))
    left = n
    for row in sorted(ranged.groupBy("range").count().collect(), key=lambda r: -r["range"]):
        if row["count"] > left:
            order = Window.partitionBy("range").orderBy(F.desc(column), tie)
            edge = ranged.where(F.col("range") == row["range"]).withColumn("place", F.row_number().over(order))
            above = ranged.where(F.col("range") > row["range"])
            return above.select(df.columns).unionByName(edge.where(F.col("place") <= left).select(df.columns))
        left -= row["count"]
    return df


def resample(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the documents by importance for the target.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored, and
    rows without a doc_id are left out.  ``target_ids`` names the target
    documents by ``doc_id``; at most TARGET_DOCUMENTS of them, chosen by a hash,
    make the target model, while the raw model counts every document.  Returns
    the drawn rows' ``doc_id``, ``log_weight`` and ``noisy_weight``.  A null or
    empty text has the log weight 0.  Repeated rows are drawn together.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    chosen = target_ids.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    target = ngram_model(docs.join(F.broadcast(chosen), "doc_id"))
    weights = stored(importance_weights(docs, target, ngram_model(docs), seed), "importance-weights")
    return largest(weights, "noisy_weight", "doc_id", round(share * weights.count()))
