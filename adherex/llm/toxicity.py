"""Severity of toxic language by cumulative-link ordinal regression.

The chance that a text's grade is above k is ``sigmoid(w . x - threshold_k)``.
One weight per word feature serves all grades; only the ascending thresholds
differ.  The model is fitted on a bounded sample of labelled documents and
scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adherex.llm import textcodes

# Words are hashed into so many features.
FEATURES = 1 << 18
# Labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 8_000
# Features with the clearest difference between graded and clean documents enter the model.
SELECTED = 3_000
# Besides words, their first bytes are features, for inflected and compound forms.
HEADS = (4, 6)
PENALTY = 0.001
STEPS = 300

SCORES = "doc_id long, expected_severity double, toxic int"


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text's words and word beginnings, as ascending rows and their features."""
    data, offsets = textcodes.text_buffers(texts)
    rows, features = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for first, last in textcodes.steps(offsets):
        found = textcodes.words(data, offsets[first : last + 1], textcodes.MARKS)
        parts = [(found.codes, found.rows), *map(found.heads, HEADS)]
        code, row = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(row, kind="stable")
        feature, row = textcodes.distinct(code[order] % np.uint64(FEATURES), row[order])
        rows.append(row + first)
        features.append(feature.astype(np.int64))
    return np.concatenate(rows), np.concatenate(features)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Weights of the word features and one threshold below each grade but the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """Chance that each text's grade is above 0, above 1 and so on."""
        score = np.bincount(rows, self.weights[features], minlength=n)
        return _sigmoid(score[:, None] - self.thresholds)


def telling_features(rows: np.ndarray, features: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Marks the SELECTED features whose shares in graded and clean texts differ most, in standard errors."""
    graded = grades > 0
    n, n_graded = max(1, len(grades)), max(1, graded.sum())
    found = np.bincount(features, minlength=FEATURES)
    in_graded = np.bincount(features[graded[rows]], minlength=FEATURES)
    share = found / n
    apart = np.abs(in_graded / n_graded - share) / np.sqrt((share * (1 - share) + 1 / n) / n_graded)
    chosen = np.zeros(FEATURES, bool)
    chosen[np.argsort(-apart, kind="stable")[:SELECTED]] = True
    return chosen & (found > 0)


def fit(rows: np.ndarray, features: np.ndarray, grades: np.ndarray) -> SeverityModel:
    """Penalised maximum likelihood by full-batch gradient steps with adaptive rates (Adam).

    ``grades`` are whole numbers from 0; each from 0 to the highest should occur.
    """
    n, top = len(grades), max(1, int(grades.max(initial=0)))
    keep = telling_features(rows, features, grades)[features]
    rows, features = rows[keep], features[keep]
    known, at = np.unique(features, return_inverse=True)
    # Clean and graded texts weigh the same in all.
    graded = grades > 0
    weight = np.where(graded, 0.5 / max(1, graded.sum()), 0.5 / max(1, (~graded).sum()))
    # Thresholds are a first value and positive steps, so they stay in order.
    values = np.concatenate([np.zeros(len(known)), [2.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, rest = values[: len(known)], values[len(known) :]
        thresholds = np.cumsum(np.concatenate([rest[:1], np.exp(rest[1:])]))
        score = np.bincount(rows, weights[at], minlength=n)
        above = np.hstack([np.ones((n, 1)), _sigmoid(score[:, None] - thresholds), np.zeros((n, 1))])
        high, low = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        chance = np.maximum(high - low, 1e-12)
        slope_high, slope_low = high * (1 - high) / chance, low * (1 - low) / chance
        by_score = weight * (slope_low - slope_high)
        by_threshold = np.array(
            [(weight * slope_high)[grades == k + 1].sum() - (weight * slope_low)[grades == k].sum() for k in range(top)]
        )
        by_rest = np.cumsum(by_threshold[::-1])[::-1].copy()
        by_rest[1:] *= np.exp(rest[1:])
        slope = np.concatenate([np.bincount(at, by_score[rows], minlength=len(known)) + PENALTY * weights, by_rest])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(FEATURES)
    weights[known] = values[: len(known)]
    rest = values[len(known) :]
    return SeverityModel(weights, np.cumsum(np.concatenate([rest[:1], np.exp(rest[1:])])))


def grade_flags(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from a plain flag: toxic texts with more telling words than most are severe.

    A telling word is ten times as common in toxic texts as in others and is
    found in at least a twentieth of them.
    """
    if not toxic.any() or toxic.all():
        return toxic.astype(np.int64)
    with_toxic = np.bincount(features[toxic[rows]], minlength=FEATURES) / toxic.sum()
    with_clean = np.bincount(features[~toxic[rows]], minlength=FEATURES) / (~toxic).sum()
    telling = (with_toxic >= 0.05) & (with_toxic > 10 * with_clean)
    count = np.bincount(rows, telling[features], minlength=len(toxic))
    return np.where(toxic, 1 + (count > np.median(count[toxic])), 0)


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit on at most TRAINING_DOCUMENTS labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are left out.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .where("doc_id is not null and toxic is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = word_features(batch["text"])
            cuts = np.searchsorted(rows, np.arange(len(batch) + 1))
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found, pa.int32()))
            yield pa.record_batch([batch["toxic"], lists], names=["toxic", "features"])

    held = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "toxic")
        .mapInArrow(features, "toxic int, features array<int>")
        .toArrow()
        .combine_chunks()
    )
    toxic = held["toxic"].to_numpy() > 0
    lists = held["features"].combine_chunks()
    rows = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy(zero_copy_only=False))
    found = lists.flatten().to_numpy().astype(np.int64)
    return fit(rows, found, grade_flags(rows, found, toxic))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected grade of every document, and ``toxic`` = 1 where a grade above 0 is likelier than not.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text gets the score of a text without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = shared.value.above(*word_features(batch["text"]), len(batch))
            yield pa.record_batch(
                [batch["doc_id"], pa.array(above.sum(1)), pa.array((above[:, 0] > 0.5).astype(np.int32))],
                names=["doc_id", "expected_severity", "toxic"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCORES)


def without_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text is likelier clean than toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = shared.value.above(*word_features(batch["text"]), len(batch))
            yield batch.filter(pa.array(above[:, 0] <= 0.5))

    return docs.mapInArrow(run, docs.schema)
