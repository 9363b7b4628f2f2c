"""Short codes of vectors: every part of a vector is replaced by the index of a codebook entry.

The codebooks are fitted by ball k-means.  The parts that an entry stands for form a ball
around it.  Only entries within twice the ball's radius can take parts over, and a part at
distance d from its entry only has to be compared with those within 2 d of that entry: none
in the ball's stable core, a few more from ring to ring.  By the triangle inequality the
result is the one that all comparisons would give.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adherex.llm.storage import replaced
from adherex.llm.topk_search import usable

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Vectors that are assigned at a time.
TOGETHER = 1 << 15


def cut_parts(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as whole numbers by part, vector and component, in exact doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).reshape(len(vectors), PARTS, -1).swapaxes(0, 1)


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (parts**2).sum(1)[:, None] + (entries**2).sum(1) - 2 * parts @ entries.T


def reassign(parts: np.ndarray, entries: np.ndarray, old: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance, given an earlier assignment."""
    between = _squared(entries, entries)
    new, least = old.copy(), ((parts - entries[old]) ** 2).sum(1)
    order = np.argsort(old, kind="stable")
    bounds = np.searchsorted(old[order], np.arange(len(entries) + 1))
    for entry in np.flatnonzero(np.diff(bounds)):
        ball = order[bounds[entry] : bounds[entry + 1]]
        neighbours = np.argsort(between[entry], kind="stable")
        # How many entries, the ball's own included, are within twice a part's distance.
        ring = np.searchsorted(between[entry][neighbours], 4 * least[ball], "right")
        ball, ring = ball[np.argsort(ring)], np.sort(ring)
        first = np.searchsorted(ring, 1, "right")
        while first < len(ball):
            reach = min(2 * ring[first], ring[-1])
            last = np.searchsorted(ring, reach, "right")
            near = np.sort(neighbours[:reach])
            distance = _squared(parts[ball[first:last]], entries[near])
            best = distance.argmin(1)
            new[ball[first:last]] = near[best]
            least[ball[first:last]] = distance[np.arange(last - first), best]
            first = last
    return new, least


def _assign(shared):
    """Vectors with the code and error that the codebooks give them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = shared.value
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                part = batch.slice(start, TOGETHER)
                old = np.frombuffer(b"".join(part["code"].to_pylist()), np.uint8).reshape(-1, PARTS).T
                found = [reassign(*x) for x in zip(cut_parts(part["embedding"]), codebooks, old.astype(np.int64))]
                code = np.stack([new for new, _ in found], 1).astype(np.uint8)
                error = np.sum([least for _, least in found], 0).astype(np.int64)
                columns = [part["vec_id"], part["label"], part["embedding"], pa.array([c.tobytes() for c in code], pa.binary()), error]
                yield pa.record_batch(columns, names=["vec_id", "label", "embedding", "code", "error"])

    return run


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's number of parts and their componentwise sums for each entry in use."""
    total = None
    for batch in batches:
        if not len(batch):
            continue
        code = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, PARTS).T
        parts = cut_parts(batch["embedding"])
        if total is None:
            total = np.zeros((PARTS * ENTRIES, parts.shape[2] + 1))
        for position in range(PARTS):
            place = ENTRIES * position + code[position].astype(np.int64)
            np.add.at(total, place, np.column_stack([np.ones(len(place)), parts[position]]))
    if total is not None:
        used = np.flatnonzero(total[:, 0])
        sums = pa.array(total[used].astype(np.int64).tolist(), pa.list_(pa.int64()))
        yield pa.record_batch([pa.array(used), sums], names=["entry", "sums"])


def _moved(codebooks: np.ndarray, coded: DataFrame) -> np.ndarray:
    """Codebooks with every entry in use replaced by the floor of its parts' mean."""
    width = codebooks.shape[2] + 1
    sums = coded.select("code", "embedding").mapInArrow(_sums, "entry long, sums array<long>")
    sums = sums.groupBy("entry").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    codebooks = codebooks.copy()
    for entry, (count, *total) in sums.collect():
        codebooks[entry // ENTRIES, entry % ENTRIES] = [t // count for t in total]
    return codebooks


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all vectors under codebooks fitted to all of them.

    Reads ``vec_id``, ``embedding`` and ``label``.  Components count as ``floor(1024 * x)``.
    Left out are vectors that are null, empty or hold null or non-finite components, those
    that cannot be cut into four equal parts, and those of another length than the usable
    vector with the smallest vec_id.  The codebooks start as the parts of the 256 smallest
    vec_ids (null last; repeated ids by their components), or of all if there are fewer.
    Repeated rows each count and are returned.

    Returns ``vec_id``, ``code`` (two hex digits a part), ``error`` (squared distances to
    the entries), ``label_error`` (errors summed over equal labels) and
    ``codebooks_sha256``, a digest of the final codebooks.
    """
    spark = vectors.sparkSession
    size = F.size("embedding")
    kept = vectors.select("vec_id", "label", "embedding").where(usable(F.col("embedding")) & (size > 0) & (size % PARTS == 0))
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    first = kept.orderBy(*order).select("embedding").limit(1).collect()
    if not first:
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, code string, error long, label_error long, codebooks_sha256 string")
    kept = kept.where(size == len(first[0][0]))
    start = kept.orderBy(*order).limit(ENTRIES).select("embedding").toArrow()["embedding"].combine_chunks()
    codebooks = cut_parts(start)

    coded = kept.withColumn("code", F.lit(bytes(PARTS))).withColumn("error", F.lit(0).cast("long"))
    schema, written = coded.schema, None
    for number in range(rounds + 1):
        if number:
            codebooks = _moved(codebooks, coded)
        shared = spark.sparkContext.broadcast(codebooks)
        coded, written = replaced(coded.mapInArrow(_assign(shared), schema), "vector-codes", written)

    digest = hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same_label")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
