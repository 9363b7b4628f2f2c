"""Exact search for the vectors with the largest inner products, by histogram selection.

Every task scores all its vectors against the queries and counts the scores in
a histogram per query.  The summed histograms tell which bin holds the k-th
largest score; that bin is cut into finer ones until it is one score wide.  A
last pass keeps the scores from there on and breaks ties by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BINS = 256
# Queries that are broadcast for one run of passes over the vectors.
QUERIES_PER_RUN = 4096
# Vectors scored at a time.
TOGETHER = 1024


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of ``floor(SCALE * x)``, in doubles that are exact."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).reshape(len(vectors), -1)


def usable(column: Column) -> Column:
    """True for a vector without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(column.isNotNull() & F.forall(column, finite), F.lit(False))


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """Ids of some vectors and their scores by query; a query's own vector scores minus infinity."""
    for batch in batches:
        own = batch["vec_id"].to_numpy()
        for first in range(0, len(batch), TOGETHER):
            part = own[first : first + TOGETHER]
            scores = queries @ whole_numbers(batch["embedding"].slice(first, TOGETHER)).T
            scores[ids[:, None] == part] = -np.inf
            yield part, scores


def _histograms(shared):
    """Filled bins of each query from the top until they hold as many scores as are asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, low, width, need = shared.value
        counts = np.zeros(len(ids) * BINS, np.int64)
        for _, scores in _scores(batches, ids, queries):
            place = np.floor((scores - low[:, None]) / width)
            query, vector = np.nonzero((place >= 0) & (place < BINS))
            counts += np.bincount(query * BINS + place[query, vector].astype(np.int64), minlength=len(counts))
        counts = counts.reshape(len(ids), BINS)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, place = np.nonzero((counts > 0) & (above < need[:, None]))
        yield pa.record_batch([pa.array(query), pa.array(place), pa.array(counts[query, place])], names=["query", "bin", "n"])

    return run


def _best(shared, k: int):
    """A task's best vectors for each query among those that reach its k-th score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, least = shared.value
        held = [np.empty(0, np.int64)] * 3
        for part, scores in _scores(batches, ids, queries):
            query, vector = np.nonzero(np.isfinite(scores) & (scores >= least[:, None]))
            new = (ids[query], part[vector], scores[query, vector].astype(np.int64))
            query_id, vec_id, score = (np.concatenate(x) for x in zip(held, new))
            order = np.lexsort((vec_id, -score, query_id))
            query_id = query_id[order]
            keep = np.arange(len(order)) - np.searchsorted(query_id, query_id) < k
            held = [query_id[keep], vec_id[order][keep], score[order][keep]]
        yield pa.record_batch([pa.array(x) for x in held], names=["query_id", "vec_id", "score"])

    return run


def _kth_scores(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, reach: float, k: int) -> np.ndarray:
    """The k-th largest score of each query, or a lower bound where there are fewer scores."""
    context = vectors.sparkSession.sparkContext
    low, need = np.full(len(ids), -reach), np.full(len(ids), k)
    # A power of BINS, so that finer bins fill the chosen one exactly.
    width = 1.0
    while width < 2 * reach + 1:
        width *= BINS
    while width > 1:
        width /= BINS
        shared = context.broadcast((ids, queries, low, width, need))
        found = vectors.mapInArrow(_histograms(shared), "query long, bin long, n long")
        found = found.groupBy("query", "bin").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((len(ids), BINS), np.int64)
        counts[found["query"].to_numpy(), found["bin"].to_numpy()] = found["n"].to_numpy()
        reached = np.cumsum(counts[:, ::-1], axis=1) >= need[:, None]
        place = np.where(reached.any(1), BINS - 1 - reached.argmax(1), 0)
        need = np.maximum(1, need - np.where(np.arange(BINS) > place[:, None], counts, 0).sum(1))
        low = low + place * width
    return low


def nearest(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """For each query vector the ``k`` others with the largest inner products.

    Reads ``vec_id`` and ``embedding``; ``queries`` marks the query rows.
    Components count as ``floor(256 * x)``, so scores are whole numbers.  Vectors
    that are null or hold null or non-finite components, and rows without a
    vec_id, take no part; vectors of different lengths do not meet.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller
    vec_id.
    """
    spark = vectors.sparkSession
    vectors = vectors.withColumn("asked", queries).select(F.col("vec_id").cast("long"), "embedding", "asked")
    vectors = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(F.floor(SCALE * x.cast("double")))))
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(
        F.coalesce(F.max(largest), F.lit(0)).alias("largest"), F.sum(F.col("asked").cast("int")).alias("queries")
    )
    best = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for size in sizes.where("queries > 0").collect():
        alike = vectors.where(F.size("embedding") == size["size"]).select("vec_id", "embedding", "asked")
        runs = size["queries"] // QUERIES_PER_RUN + 1
        for number in range(runs):
            held = alike.where(F.col("asked") & (F.pmod(F.xxhash64("vec_id"), F.lit(runs)) == number)).toArrow()
            if not len(held):
                continue
            ids, matrix = held["vec_id"].to_numpy(), whole_numbers(held["embedding"].combine_chunks())
            reach = float(size["size"]) * float(size["largest"]) ** 2
            least = _kth_scores(alike.drop("asked"), ids, matrix, reach, k)
            shared = spark.sparkContext.broadcast((ids, matrix, least))
            best = best.unionByName(alike.drop("asked").mapInArrow(_best(shared, k), best.schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
