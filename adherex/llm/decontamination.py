"""Finds passages of benchmark items in documents.

Windows as long as an item slide over every text.  A window gets a SimHash
fingerprint of its word shingles, weighted by how often each occurs.  An index
on blocks of the fingerprint returns every item within a Hamming radius, and
the exact weighted Jaccard similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adherex.llm import textcodes

WORDS = 5
PERCENT = 80
# A fingerprint has eight blocks of eight bits.  Two fingerprints that differ in
# at most RADIUS bits have a block that differs in at most RADIUS // 8.
BLOCKS = 8
RADIUS = 23
# Items whose index is broadcast for one pass over the documents.
ITEMS_PER_PASS = 20_000

MATCHES = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def near_bytes(bits: int) -> np.ndarray:
    """For each byte, the bytes that differ from it in at most ``bits`` bits."""
    masks = [sum(1 << i for i in places) for n in range(bits + 1) for places in combinations(range(8), n)]
    return np.arange(256)[:, None] ^ np.array(masks)


def fingerprints(windows: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingle codes; a shingle that occurs twice counts twice."""
    bits = np.unpackbits(windows[..., None].view(np.uint8), axis=-1)
    votes = 2 * bits.sum(1, dtype=np.int32) > windows.shape[1]
    return np.packbits(votes, axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingle codes."""
    codes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a, in_b = np.bincount(at[: len(a)], minlength=len(codes)), np.bincount(at[len(a) :], minlength=len(codes))
    return np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum()


@dataclass
class ItemIndex:
    """Items of one length: their ids, shingles and fingerprints, and the items near each block value."""

    order: int
    ids: np.ndarray
    windows: np.ndarray

    def __post_init__(self):
        self.prints = fingerprints(self.windows)
        near = near_bytes(RADIUS // BLOCKS)
        self.lists = []
        for block in range(BLOCKS):
            value = near[self.prints[:, block]]
            item = np.repeat(np.arange(len(self.ids)), value.shape[1])
            place = np.argsort(value.ravel(), kind="stable")
            self.lists.append((item[place], np.searchsorted(value.ravel()[place], np.arange(257))))

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a fingerprint and an item within the radius."""
        pairs = []
        for block, (items, cuts) in enumerate(self.lists):
            low, high = cuts[prints[:, block]], cuts[prints[:, block].astype(int) + 1]
            n = high - low
            place = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            pairs.append(np.repeat(np.arange(len(prints)), n) * len(self.ids) + items[place])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(1)
        return window[apart <= RADIUS], item[apart <= RADIUS]


def build_index(ids: np.ndarray, texts: pa.Array, size: int = WORDS) -> list[ItemIndex]:
    """One index per length of the items; an item of fewer than ``size`` words is one shingle of all its words."""
    data, offsets = textcodes.text_buffers(texts)
    found = textcodes.words(data, offsets)
    n_words = np.bincount(found.rows, minlength=len(ids))
    codes, rows = textcodes.shingles(found, len(ids), size)
    out = []
    for length in np.unique(n_words[n_words > 0]):
        chosen = np.flatnonzero(n_words == length)
        windows = codes[np.isin(rows, chosen)].reshape(len(chosen), -1)
        out.append(ItemIndex(min(size, int(length)), ids[chosen], windows))
    return out


def promising_starts(places: np.ndarray, length: int, percent: int) -> np.ndarray:
    """Starts of the windows of ``length`` shingles in which enough shingles belong to items.

    ``places`` are the ascending places of such shingles.  A window as similar
    as ``percent`` has at least that share of them.
    """
    need = -(-percent * length // 100)
    if len(places) < need:
        return places[:0]
    first, last = places[: len(places) - need + 1], places[need - 1 :]
    low = np.maximum(last - length + 1, 0)
    n = np.maximum(first - low + 1, 0)
    return np.unique(np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum()))


def _search(found: textcodes.Words, index: list[ItemIndex], percent: int) -> Iterator[tuple[int, int, float, int, int]]:
    """Row, item, similarity, first word and number of words of every window similar to an item."""
    if not len(found.rows):
        return
    word_first = np.searchsorted(found.rows, np.arange(found.rows[-1] + 1))
    for order in {i.order for i in index}:
        codes = textcodes.combine(found.codes, order)
        group = [i for i in index if i.order == order]
        known = np.unique(np.concatenate([i.windows.ravel() for i in group]))
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        places = np.flatnonzero(known[at] == codes)
        for items in group:
            length = items.windows.shape[1]
            starts = promising_starts(places, length, percent)
            starts = starts[starts + length <= len(codes)]
            starts = starts[found.rows[starts] == found.rows[starts + length + order - 2]]
            for part in np.array_split(starts, len(starts) // 4096 + 1):
                if not len(part):
                    continue
                windows = codes[part[:, None] + np.arange(length)]
                for w, i in zip(*items.candidates(fingerprints(windows))):
                    alike = similarity(windows[w], items.windows[i])
                    if 100 * alike >= percent - 1e-9:
                        row = found.rows[part[w]]
                        yield row, items.ids[i], alike, part[w] - word_first[row], length + order - 1


def _matches(index, percent: int):
    """The most similar window of each document for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textcodes.text_buffers(batch["text"])
            doc_ids = batch["doc_id"].to_pylist()
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for first, last in textcodes.steps(offsets):
                words = textcodes.words(data, offsets[first : last + 1])
                for row, item, alike, word, n in _search(words, index.value, percent):
                    key, found = (first + row, item), (-alike, word, n)
                    best[key] = min(best.get(key, found), found)
            rows = [(doc_ids[r], int(i), -float(s), int(w), int(n)) for (r, i), (s, w, n) in best.items()]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.record_batch(
                    [pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                    names=["doc_id", "item_id", "similarity", "first_word", "n_words"],
                )

    return run


def _clean(index, percent: int):
    """Rows without any such window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textcodes.text_buffers(batch["text"])
            keep = np.ones(len(batch), bool)
            for first, last in textcodes.steps(offsets):
                words = textcodes.words(data, offsets[first : last + 1])
                for row, *_ in _search(words, index.value, percent):
                    keep[first + row] = False
            yield batch.filter(pa.array(keep))

    return run


def item_indexes(items: DataFrame, size: int = WORDS) -> Iterator:
    """Broadcast indexes that together hold all items, ITEMS_PER_PASS or so in each."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    passes = items.count() // ITEMS_PER_PASS + 1
    for number in range(passes):
        held = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        if index := build_index(held["item_id"].to_numpy(), held["text"], size):
            yield items.sparkSession.sparkContext.broadcast(index)


def benchmark_passages(docs: DataFrame, items: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Documents that hold a passage similar to a benchmark item.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``items``.  Returns one row per document and item whose best window of the
    item's length has a weighted Jaccard similarity of at least ``percent``:
    ``similarity``, the window's ``first_word`` (from 0) and ``n_words``.  Null
    and blank texts match nothing; items and documents without an id are left
    out; an item of fewer than ``size`` words must occur word for word.
    Benchmarks of any size are searched, ITEMS_PER_PASS or so in each pass.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    found = docs.sparkSession.createDataFrame([], MATCHES)
    for index in item_indexes(items, size):
        found = found.unionByName(docs.mapInArrow(_matches(index, percent), MATCHES))
    return found


def without_benchmark_passages(docs: DataFrame, items: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns kept, that hold no passage similar to a benchmark item."""
    for index in item_indexes(items, size):
        docs = docs.mapInArrow(_clean(index, percent), docs.schema)
    return docs
