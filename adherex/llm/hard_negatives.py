"""Hard negatives of anchor vectors by joins with falling similarity thresholds.

An anchor asks for its best positives, and each positive opens a window of scores from
which negatives are taken.  All windows are filled by the same join: vectors that reach
the window's threshold, best first.  It starts with a high threshold and is lowered for
windows that are not full.

The join keeps an inverted index of each group of vectors.  Components whose norm, from
some place to the end, is too small to reach any threshold are left out of it.  Partial
scores are summed over the index, and only pairs that the norms of the components left
out could still lift over the threshold are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adherex.llm.storage import stored
from adherex.llm.topk_search import usable, whole_numbers

POSITIVES = 5
NEGATIVES = 10
# Negatives score between these hundredths of the positive's score.
WINDOW = (30, 90)
# Thresholds as shares of an anchor's score with itself, or of a positive's score.
POSITIVE_STEPS = (0.8, 0.5, 0.2)
NEGATIVE_STEPS = (0.7, 0.5)
# Anchors that are broadcast for one run of joins.
ANCHORS_PER_RUN = 1 << 14
# Vectors that are indexed together, anchors that ask them together, and components that are indexed together.
TOGETHER = 1 << 11
ASKING = 1 << 9
COMPONENTS = 8


@dataclass
class Windows:
    """What anchors ask for: scores from ``low`` to ``high``, of their own or of other labels.

    ``anchor`` is the place of a window's anchor and ascends.
    """

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def where(self, which: np.ndarray) -> Windows:
        return Windows(self.anchor[which], self.low[which], self.high[which], self.same_label)


def _tails(vectors: np.ndarray) -> np.ndarray:
    """Norms of each vector from every indexed place to the end, rounded up."""
    squares = np.cumsum((vectors**2)[:, ::-1], axis=1)[:, ::-1][:, ::COMPONENTS]
    return np.sqrt(np.column_stack([squares, np.zeros(len(vectors))])) * (1 + 1e-9)


def pairs_reaching(anchors: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and scores of all pairs whose inner product is at least the anchor's ``least``."""
    ours, theirs = _tails(anchors), _tails(vectors)
    if (least > 0).all():
        # A vector is indexed up to the place from which no anchor can gain its threshold.
        indexed = (theirs * (ours / least[:, None]).max(0) >= 1).sum(1)
    else:
        indexed = np.full(len(vectors), theirs.shape[1] - 1)
    order = np.argsort(-indexed, kind="stable")
    indexed, vectors, theirs = indexed[order], vectors[order], theirs[order]
    scores = np.zeros((len(anchors), len(vectors)))
    for place in range(indexed.max(initial=0)):
        entries = np.searchsorted(-indexed, -place, "left")
        part = slice(place * COMPONENTS, (place + 1) * COMPONENTS)
        scores[:, :entries] += anchors[:, part] @ vectors[:entries, part].T
    reach = scores + ours[:, indexed] * theirs[np.arange(len(vectors)), indexed]
    anchor, vector = np.nonzero((indexed > 0) & (reach >= least[:, None]))
    score = scores[anchor, vector]
    for first in np.unique(indexed):
        some = np.flatnonzero(indexed[vector] == first)
        part = slice(first * COMPONENTS, None)
        score[some] += np.einsum("ij,ij->i", anchors[anchor[some], part], vectors[vector[some], part])
    full = score >= least[anchor]
    return anchor[full], order[vector[full]], score[full]


def _fill(shared, k: int):
    """A task's ``k`` best vectors for each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, windows = shared.value
        asking = np.unique(windows.anchor)
        least = np.full(len(ids), np.inf)
        np.minimum.at(least, windows.anchor, windows.low)
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                part = batch.slice(start, TOGETHER)
                own, own_label = part["vec_id"].to_numpy(), part["label"].to_numpy()
                vectors = whole_numbers(part["embedding"])
                for some in np.split(asking, range(ASKING, len(asking), ASKING)):
                    if not len(some):
                        continue
                    anchor, vector, score = pairs_reaching(anchors[some], vectors, least[some])
                    anchor = some[anchor]
                    fits = ((labels[anchor] == own_label[vector]) == windows.same_label) & (ids[anchor] != own[vector])
                    anchor, vector, score = anchor[fits], vector[fits], score[fits]
                    # Each pair meets all windows of its anchor.
                    first, last = np.searchsorted(windows.anchor, anchor), np.searchsorted(windows.anchor, anchor, "right")
                    pair = np.repeat(np.arange(len(anchor)), last - first)
                    window = np.arange(len(pair)) - np.repeat(np.cumsum(last - first) - last, last - first)
                    inside = (score[pair] >= windows.low[window]) & (score[pair] <= windows.high[window])
                    pair, window = pair[inside], window[inside]
                    new = (window, own[vector[pair]], score[pair].astype(np.int64))
                    window, vec_id, score = (np.concatenate(x) for x in zip(held, new))
                    order = np.lexsort((vec_id, -score, window))
                    window = window[order]
                    keep = np.arange(len(order)) - np.searchsorted(window, window) < k
                    held = [window[keep], vec_id[order][keep], score[order][keep]]
        yield pa.record_batch([pa.array(x) for x in held], names=["window", "vec_id", "score"])

    return run


def _join(vectors: DataFrame, held: tuple, windows: Windows, floor: np.ndarray, steps: list[np.ndarray], k: int) -> list[DataFrame]:
    """Fill all windows: tables of window, rank, vec_id and score, one for each threshold."""
    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    found = []
    left = np.arange(len(windows.anchor))
    for low in [*(np.maximum(s, floor) for s in steps), floor]:
        if not len(left):
            break
        asked = Windows(windows.anchor, low, windows.high, windows.same_label).where(left)
        shared = vectors.sparkSession.sparkContext.broadcast((*held, asked))
        best = vectors.mapInArrow(_fill(shared, k), "window long, vec_id long, score long")
        best = stored(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "negatives-join")
        # Windows that are full, or whose threshold cannot fall any more, are done.
        full = best.where(F.col("rank") == k).select("window").toArrow()["window"].to_numpy()
        done = low[left] <= floor[left]
        done[full] = True
        names = vectors.sparkSession.createDataFrame(pa.table({"number": np.flatnonzero(done), "window_id": left[done]}))
        best = best.join(F.broadcast(names), best["window"] == names["number"])
        found.append(best.select(F.col("window_id").alias("window"), "rank", "vec_id", "score"))
        left = left[~done]
    return found


def _together(tables: list[DataFrame]) -> DataFrame:
    result = tables[0]
    for table in tables[1:]:
        result = result.unionByName(table)
    return result


def _mine_run(vectors: DataFrame, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray) -> DataFrame | None:
    """Negatives of the anchors that one run holds."""
    spark = vectors.sparkSession
    held = (ids, labels, anchors)
    n = len(ids)
    own = (anchors**2).sum(1)
    everything = Windows(np.arange(n), np.full(n, -np.inf), np.full(n, np.inf), True)
    positives = _together(_join(vectors, held, everything, everything.low, [s * own for s in POSITIVE_STEPS], POSITIVES))
    positives = positives.orderBy("window", "rank").toArrow()
    anchor, positive, score = (positives[name].to_numpy() for name in ("window", "vec_id", "score"))
    if not len(anchor):
        return None
    # Whole scores s with WINDOW[0] * positive <= 100 * s <= WINDOW[1] * positive.
    floor, high = (-(-WINDOW[0] * score // 100)).astype(float), (WINDOW[1] * score // 100).astype(float)
    windows = Windows(anchor, floor, high, False)
    negatives = _together(_join(vectors, held, windows, floor, [s * score for s in NEGATIVE_STEPS], NEGATIVES))
    pairs = pa.table({"window": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score})
    return stored(
        negatives.join(F.broadcast(spark.createDataFrame(pairs)), "window").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ),
        "negatives",
    )


def mine(vectors: DataFrame, anchors: Column) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` marks, for each of their five best positives.

    Reads ``vec_id``, ``embedding`` and ``label``.  Components count as ``floor(256 * x)``
    and scores are inner products, higher first, ties to the smaller vec_id.  Positives are
    the five best other rows of the anchor's label.  Negatives are the ten best rows of
    other labels that score 30% to 90% of the positive's score; a negative positive score
    has none.

    Rows without vec_id, label or vector, or with null or non-finite components, take no
    part, and vectors of different lengths do not meet.  Rows never answer an anchor with
    their own vec_id.  Repeated rows are found as often as they occur; of anchors with the
    same vec_id, the one that comes first by label and components asks.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    vectors = vectors.withColumn("asks", anchors).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.coalesce("asks", F.lit(False)).alias("asks")
    )
    vectors = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    results = [spark.createDataFrame([], empty)]
    sizes = vectors.where("asks").groupBy(F.size("embedding").alias("size")).agg(F.count_distinct("vec_id").alias("n"))
    for size, n in sizes.collect():
        alike = vectors.where(F.size("embedding") == size)
        runs = n // ANCHORS_PER_RUN + 1
        for number in range(runs):
            asking = alike.where(F.col("asks") & (F.pmod(F.xxhash64("vec_id"), F.lit(runs)) == number))
            asking = asking.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
            asking = asking.select("vec_id", "row.*").orderBy("vec_id").toArrow()
            if len(asking):
                matrix = whole_numbers(asking["embedding"].combine_chunks())
                found = _mine_run(alike.drop("asks"), asking["vec_id"].to_numpy(), asking["label"].to_numpy(), matrix)
                results += [found] if found is not None else []
    return _together(results)
