"""Removes strings that occurred before, anywhere in the corpus.

Every string of a fixed length is compared by way of a sample of suffixes:

1. Each string chooses one place inside it by its content alone, so equal
   strings choose the same place.  The chosen places are the sampled suffixes,
   about one in 35 bytes.
2. A sampled suffix is named by the text around it that its strings span.
   Where names are equal, all strings but those of the first place repeat.
3. First places whose surroundings agree on one side only are left over.  Their
   strings are named one by one and merged in the same way.
4. What repeated strings cover is cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adherex.llm import textcodes
from adherex.llm.storage import stored

LENGTH = 100
# Bytes that decide which place a string chooses, for strings of LENGTH.
SEED = 32
# Strings that are sampled in one go; a place within takes 24 bits.
TOGETHER = 1 << 22

SAMPLE = "seed long, around long, sides long, doc_id long, first long, n int, again boolean, deal long"
RANGES = "doc_id long, first long, n int, settled boolean"


def _least(keys: np.ndarray, size: int) -> np.ndarray:
    """Smallest key in each run of ``size``."""
    span = 1
    while 2 * span <= size:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = size - span
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


class Codes:
    """Codes of any strings of one byte sequence."""

    def __init__(self, text: np.ndarray):
        self.up, self.down = textcodes.powers(len(text))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(textcodes.BYTE_VALUE[text] * self.up[: len(text)], out=self.sums[1:])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return textcodes.mix((self.sums[last] - self.sums[first]) * self.down[first])

    def all_of(self, first: int, last: int, size: int) -> np.ndarray:
        """Codes of the strings of ``size`` bytes that start from ``first`` up to ``last``."""
        sums = self.sums[first : last + size]
        return textcodes.mix((sums[size:] - sums[:-size]) * self.down[first:last])


def sampled(text: np.ndarray, bounds: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Chosen places of all strings of ``length`` within rows that ``bounds`` cut ``text`` into.

    Returns for each place: row, codes of the seed, of its surroundings and of
    both sides, and the first start and number of the strings that chose it.
    """
    codes, found = Codes(text), []
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    half = (length - seed + 1) // 2
    for begin in range(0, len(text) - length + 1, TOGETHER):
        end = min(begin + TOGETHER, len(text) - length + 1)
        grams = codes.all_of(begin, end + length - seed, seed)
        keys = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        place = (_least(keys, length - seed + 1) & np.uint64(0xFFFFFF)).astype(np.int64) + begin
        start = np.arange(begin, end)
        inside = row[start] == row[start + length - 1]
        start, place = start[inside], place[inside]
        if not len(start):
            continue
        cuts = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)]))
        n = np.diff(np.concatenate([cuts, [len(start)]]))
        first, place = start[cuts], place[cuts]
        owner = row[first]
        around = codes.of(first, first + n - 1 + length) ^ textcodes.mix(((place - first) * 4096 + n).astype(np.uint64))
        # A side that the row cuts short gets a code of its own place.
        alone = textcodes.mix(codes.sums[place] ^ place.astype(np.uint64))
        low, high = place - half, place + seed + half
        left = np.where(low >= bounds[owner], codes.of(np.maximum(low, 0), place), alone)
        right = np.where(high <= bounds[owner + 1], codes.of(place + seed, np.minimum(high, len(text))), alone)
        sides = (left & ~np.uint64(0xFFFFFFFF)) | (right >> np.uint64(32))
        found.append((owner, grams[place - begin], around, sides, first, n))
    if not found:
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.uint64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _again(*keys: np.ndarray) -> np.ndarray:
    """Marks the rows that equal the one before them in all keys."""
    same = np.zeros(len(keys[0]), bool)
    same[1:] = np.logical_and.reduce([k[1:] == k[:-1] for k in keys])
    return same


def _sample(length: int, seed: int):
    """All chosen places of the documents.

    ``again`` marks those with an equal earlier one in the same batch, which
    settles them.  ``deal`` spreads them evenly; the others meet by seed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textcodes.text_buffers(batch["text"])
            doc_ids, parts = batch["doc_id"].to_numpy(), []
            for a, b in textcodes.steps(offsets):
                bounds = offsets[a : b + 1] - offsets[a]
                row, gram, around, sides, first, n = sampled(data[offsets[a] : offsets[b]], bounds, length, seed)
                parts.append((*(x.view(np.int64) for x in (gram, around, sides)), doc_ids[row + a], first - bounds[row], n))
            if not parts:
                continue
            gram, around, sides, doc_id, first, n = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((first, doc_id, around, gram))
            again = np.empty(len(order), bool)
            again[order] = _again(gram[order], around[order])
            deal = np.where(again, textcodes.mix((doc_id + first).view(np.uint64)).view(np.int64), gram)
            columns = [pa.array(x) for x in (gram, around, sides, doc_id, first, n.astype(np.int32), again, deal)]
            yield pa.record_batch(columns, names=["seed", "around", "sides", "doc_id", "first", "n", "again", "deal"])

    return run


def _shared(seed: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Marks the rows whose seed and side another row has too."""
    order = np.lexsort((side, seed))
    same = _again(seed[order], side[order])
    out = np.empty(len(seed), bool)
    out[order] = same | np.concatenate([same[1:], [False]])
    return out


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of strings that repeat, and of those left over; all places of a seed are in one partition."""
    held = list(batches)
    if not sum(map(len, held)):
        return
    table = pa.Table.from_batches(held)
    settled = table.filter(table["again"]).select(["doc_id", "first", "n"])
    settled = settled.append_column("settled", pa.array(np.ones(len(settled), bool)))
    yield from settled.to_batches()
    table = table.filter(pc.invert(table["again"]))
    seed, around, sides, doc_id, first, n = (table[c].to_numpy() for c in table.column_names[:6])
    order = np.lexsort((first, doc_id, around, seed))
    seed, around, sides, doc_id, first, n = (x[order] for x in (seed, around, sides, doc_id, first, n))
    repeat = _again(seed, around)
    earliest = np.flatnonzero(~repeat)
    open_ = _shared(seed[earliest], sides[earliest] >> 32) | _shared(seed[earliest], sides[earliest] & 0xFFFFFFFF)
    chosen = np.concatenate([np.flatnonzero(repeat), earliest[open_]])
    settled = np.arange(len(chosen)) < repeat.sum()
    yield pa.record_batch(
        [pa.array(x) for x in (doc_id[chosen], first[chosen], n[chosen], settled)], names=["doc_id", "first", "n", "settled"]
    )


def _left_over(length: int):
    """Codes of the strings that sampling left over."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textcodes.text_buffers(batch["text"])
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                ranges = batch["ranges"][i].values.flatten()
                keep = ~ranges[2].to_numpy(zero_copy_only=False)
                if not keep.any():
                    continue
                first, n = ranges[0].to_numpy()[keep], ranges[1].to_numpy()[keep].astype(np.int64)
                start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                names = Codes(data[offsets[i] : offsets[i + 1]]).of(start, start + length).view(np.int64)
                yield pa.record_batch(
                    [pa.array(names), pa.array(np.full(len(start), doc_id)), pa.array(start)], names=["name", "doc_id", "first"]
                )

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings with an earlier equal; all strings of a name are in one partition."""
    held = list(batches)
    if not sum(map(len, held)):
        return
    table = pa.Table.from_batches(held)
    name, doc_id, first = (table[c].to_numpy() for c in table.column_names)
    order = np.lexsort((first, doc_id, name))
    repeat = order[_again(name[order])]
    repeat = repeat[np.lexsort((first[repeat], doc_id[repeat]))]
    doc_id, first = doc_id[repeat], first[repeat]
    cuts = np.flatnonzero(~(_again(doc_id) & _again(first - np.arange(len(first)))))
    n = np.diff(np.concatenate([cuts, [len(first)]])).astype(np.int32)
    yield pa.record_batch([pa.array(doc_id[cuts]), pa.array(first[cuts]), pa.array(n)], names=["doc_id", "first", "n"])


def kept_bytes(text: bytes, first: np.ndarray, n: np.ndarray, length: int) -> tuple[bytes, int]:
    """``text`` without what the repeated strings cover, and the number of runs taken out."""
    order = np.argsort(first, kind="stable")
    begin, end = first[order], np.maximum.accumulate((first + n - 1 + length)[order])
    new = np.concatenate([[True], begin[1:] > end[:-1]])
    begins, ends = begin[new].tolist(), end[np.concatenate([new[1:], [True]])].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])), len(begins)


def _cut(length: int):
    """What stays of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textcodes.text_buffers(batch["text"])
            out = []
            for i, doc_id in enumerate(batch["doc_id"].to_pylist()):
                text = data[offsets[i] : offsets[i + 1]].tobytes()
                first, n, settled = batch["ranges"][i].values.flatten()
                settled = settled.to_numpy(zero_copy_only=False)
                first, n = first.to_numpy()[settled], n.to_numpy()[settled].astype(np.int64)
                if len(more := batch["merged"][i]):
                    more_first, more_n = more.values.flatten()
                    first = np.concatenate([first, more_first.to_numpy()])
                    n = np.concatenate([n, more_n.to_numpy().astype(np.int64)])
                kept, spans = kept_bytes(text, first, n, length) if len(first) else (text, 0)
                out.append((doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (*[pa.int64()] * 4, pa.string(), pa.binary())
            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names=COLUMNS)

    return run


COLUMNS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def without_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts earlier.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Texts count as
    UTF-8, null as empty.  Earlier means in a document with a smaller doc_id, or
    before in the same one; strings are judged on the input.  Returns per
    document its length ``n_bytes``, ``n_removed``, the number of maximal removed
    runs ``n_spans``, and the remaining bytes as ``kept`` with their SHA-256.
    Rows without a doc_id are left out.  Rows that share one count as documents
    of their own, ordered by text, so of equal rows the first stays whole.
    Strings are told apart by 64-bit codes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.where("doc_id is not null")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _cut_repeats(docs, length, seed)
    # Numbers rise with the order of the rows, and are stored so that they stay.
    rows = stored(docs.orderBy("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "texts-in-order")
    cut = _cut_repeats(rows.select(F.col("row").alias("doc_id"), "text"), length, seed).withColumnRenamed("doc_id", "row")
    return cut.join(rows.select("row", "doc_id"), "row").select(*COLUMNS)


def _cut_repeats(docs: DataFrame, length: int, seed: int) -> DataFrame:
    """``without_repeats`` for texts with unique ids."""
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = docs.mapInArrow(_sample(length, seed), SAMPLE).repartition(n_parts, "deal").mapInArrow(_settle, RANGES)
    per_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n", "settled")).alias("ranges"))
    touched = stored(docs.join(per_doc, "doc_id"), "texts-with-repeats")
    merged = (
        touched.mapInArrow(_left_over(length), "name long, doc_id long, first long")
        .repartition(n_parts, "name")
        .mapInArrow(_merge, "doc_id long, first long, n int")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "n")).alias("merged"))
    )
    none = F.expr("cast(array() as array<struct<first: bigint, n: int>>)")
    cut = touched.join(merged, "doc_id", "left").withColumn("merged", F.coalesce("merged", none)).mapInArrow(_cut(length), RESULT)
    # Digests are taken before the join, so texts without repeats are not shuffled again.
    whole = docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
        F.col("text").cast("binary").alias("kept"),
    ).join(touched.select("doc_id").distinct(), "doc_id", "left_anti")
    return cut.unionByName(whole)
