"""Scores of documents by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts.  A byte is predicted by the longest context that
was seen before it; a byte that never followed this context costs an escape, estimated
by the number of different followers, and is then sought in the next shorter context
without the followers already ruled out.

The trie is a table with one row per sequence of ``ORDER`` bytes and the byte after
them.  All shorter contexts are sums of these rows.  Sequences are coded with the byte
next to the predicted one first, so sorting brings contexts with a common ending together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adherex.llm.storage import stored
from adherex.llm.textcodes import BASE, LOWER, SPACE, steps, text_buffers, words

# Bytes of context.  With the predicted byte they must fit in a positive long.
ORDER = 6
# Contexts of up to this many bytes are counted once for all; there are at most 256**2.
SHARED_ORDER = 2
# Ends a text.  No UTF-8 text holds this byte.
END = 255
# Counted codes that a task keeps before it passes them on.
PENDING = 1 << 21
# The most common codes, which every task holds; all others are joined.
COMMON = 1 << 21
# The code of a text's end among the codes of words, which are negative.
END_TOKEN = -1
NO_CODE = 2**63 - 1


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes and rows of all words and ends of text, then of all bytes with their contexts.

    Texts count as their lower-cased words with one space between them and an end.
    """
    n = len(offsets) - 1
    found = words(data, offsets)
    text = LOWER[data[offsets[0] : offsets[-1]]]
    inside = ~SPACE[text]
    between = found.ends[:-1][found.rows[1:] == found.rows[:-1]]
    text[between], inside[between] = 32, True
    kept = np.concatenate([[0], np.cumsum(inside)])[offsets - offsets[0]]
    # Every text starts as if ends of text came before it.
    stream = np.insert(text[inside], np.repeat(kept[:-1], ORDER), END)
    stream = np.append(stream, np.uint8(END)).astype(np.int64)
    codes = stream[ORDER:].copy()
    for back in range(1, ORDER + 1):
        codes |= stream[ORDER - back : -back] << (8 * (ORDER + 1 - back))
    # Of the ends between two texts, only the first is predicted.
    ends = kept[1:] + ORDER * np.arange(n)
    predicted = np.ones(len(codes), bool)
    predicted[(ends[:-1, None] + np.arange(1, ORDER)).ravel()] = False
    rows = np.repeat(np.arange(n), np.diff(kept) + 1)
    tokens = np.concatenate([(found.codes | np.uint64(1 << 63)).view(np.int64), np.full(n, END_TOKEN)])
    return tokens, np.concatenate([found.rows, np.arange(n)]), codes[predicted], rows


def _sums(codes: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct codes in order, and the sums of their values."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
    return [codes[first], *[np.add.reduceat(v[order], first) if len(first) else v for v in values]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes of words and bytes, with how often they occur in training and in other texts."""
    names = ["code", "n", "others"]
    held: list[list[np.ndarray]] = []
    for batch in batches:
        data, offsets = text_buffers(batch["text"])
        other = batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        for first, last in steps(offsets):
            tokens, token_rows, codes, rows = word_codes(data, offsets[first : last + 1])
            codes, rows = np.concatenate([tokens, codes]), np.concatenate([token_rows, rows])
            apart = other[first:last][rows]
            for part, column in ((codes[~apart], 0), (codes[apart], 1)):
                code, n = np.unique(part, return_counts=True)
                held.append([code, n * (column == 0), n * (column == 1)])
            if sum(len(h[0]) for h in held) > PENDING:
                # What occurred once is passed on; the rest is likely to come again.
                sums = _sums(*map(np.concatenate, zip(*held)))
                often = sums[1] + sums[2] > 1
                if often.sum() > PENDING // 2:
                    often[:] = False
                yield pa.record_batch([x[~often] for x in sums], names=names)
                held = [[x[often] for x in sums]]
    if held:
        yield pa.record_batch(_sums(*map(np.concatenate, zip(*held))), names=names)


@dataclass
class Followers:
    """What followed the contexts of one length: ``keys`` hold context and byte, in order."""

    keys: np.ndarray
    n: np.ndarray
    contexts: np.ndarray
    first: np.ndarray
    total: np.ndarray
    kinds: np.ndarray


def followers(codes: np.ndarray, n: np.ndarray, order: int, length: int) -> Followers:
    """Sums over contexts of ``length`` bytes from counts with contexts of ``order`` bytes."""
    codes, n = codes[n > 0], n[n > 0]
    keys, n = _sums(codes >> (8 * (order + 1 - length)) << 8 | codes & 255, n)
    contexts, first = np.unique(keys >> 8, return_index=True)
    total = np.add.reduceat(n, first) if len(first) else n
    return Followers(keys, n, contexts, first, total, np.diff(np.append(first, len(keys))))


def _find(among: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in a sorted array, and whether they are there."""
    if not len(among):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(among, wanted), len(among) - 1)
    return place, among[place] == wanted


def log_probabilities(codes: np.ndarray, n: np.ndarray, short: list[Followers]) -> np.ndarray:
    """Decimal logarithms of the probabilities of the coded bytes after their contexts.

    ``codes`` holds all that is known of the contexts longer than those in ``short``.
    """
    result, sought = np.zeros(len(codes)), np.ones(len(codes), bool)
    longer = None
    for length in range(ORDER, -1, -1):
        table = short[length] if length < len(short) else followers(codes, n, ORDER, length)
        context = codes >> (8 * (ORDER + 1 - length))
        place, known = _find(table.contexts, context)
        total, kinds = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
        total[known], kinds[known] = table.total[place[known]], table.kinds[place[known]]
        if longer is not None and len(longer.keys):
            # Bytes that followed the longer context have been ruled out.
            out, _ = _find(table.keys, longer.keys >> 16 << 8 | longer.keys & 255)
            out = np.add.reduceat(table.n[out], longer.first)
            total[was_known] -= out[was[was_known]]
            kinds[was_known] -= longer.kinds[was[was_known]]
        key, follows = _find(table.keys, context << 8 | codes & 255)
        use = sought & (total > 0)
        hit, miss = use & follows, use & ~follows
        result[hit] += np.log10(table.n[key[hit]] / (total + kinds)[hit])
        result[miss] += np.log10(kinds[miss] / (total + kinds)[miss])
        sought &= ~hit
        longer, was, was_known = table, place, known
    result[sought] -= np.log10(256 - len(table.keys))
    return result


def _whole_branches(batches: Iterator[pa.RecordBatch], shift: int) -> Iterator[pa.Table]:
    """Rows sorted by code in larger parts that never divide codes equal above ``shift`` bits."""
    held, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        branch = batch["code"].to_numpy() >> shift
        if size + len(batch) > PENDING // 4 and held:
            cut = int(np.searchsorted(branch, branch[-1]))
            if cut or held[-1]["code"][-1].as_py() >> shift != branch[0]:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += len(batch)
    if held:
        yield pa.Table.from_batches(held)


def _predict(shared):
    """Log probability of every coded byte; a partition holds whole branches in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n = shared.value
        short = [followers(codes, n, SHARED_ORDER, length) for length in range(SHARED_ORDER + 1)]
        for part in _whole_branches(batches, 8 * (ORDER - SHARED_ORDER)):
            value = log_probabilities(part["code"].to_numpy(), part["n"].to_numpy(), short)
            yield from part.drop_columns("n").append_column("value", pa.array(value)).combine_chunks().to_batches()

    return run


class Lookup:
    """Finds the values of codes in a table of buckets, many at once."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(1, len(codes)).bit_length() - 1)
        bucket = self._bucket(codes)
        order = np.argsort(bucket, kind="stable")
        # One more row, for empty buckets at the end; no text has this code.
        self.codes, self.values = np.append(codes[order], NO_CODE), np.append(values[order], 0.0)
        size = int(np.uint64(2**64 - 1) >> self.shift) + 2
        self.first = np.searchsorted(bucket[order], np.arange(size)).astype(np.int32)

    def _bucket(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(BASE) >> self.shift).view(np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the codes, 0 for unknown ones, and which are unknown."""
        bucket = self._bucket(codes)
        place = self.first[bucket]
        unknown = self.codes[place] != codes
        values = np.where(unknown, 0, self.values[place])
        left = np.flatnonzero(unknown)
        end = self.first[bucket[left] + 1]
        place = place[left] + 1
        while len(left := left[more := place < end]):
            place, end = place[more], end[more]
            hit = self.codes[place] == codes[left]
            values[left[hit]], unknown[left[hit]] = self.values[place[hit]], False
            left, place, end = left[~hit], place[~hit] + 1, end[~hit]
        return values, unknown


def _score(shared):
    """Sums of each text over its common codes, and a list of the codes that are not common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = Lookup(*shared.value)
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            parts = []
            for first, last in steps(offsets):
                sums, rare = [], []
                tokens, token_rows, codes, rows = word_codes(data, offsets[first : last + 1])
                for code, row in ((tokens, token_rows), (codes, rows)):
                    value, unknown = common.find(code)
                    rare.append((row[unknown], code[unknown]))
                    # Sums over no rows come as whole numbers.
                    sums.append(np.bincount(row, value, last - first).astype(float))
                    sums.append(np.bincount(row[value > 0], minlength=last - first))
                row, code = map(np.concatenate, zip(*rare))
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(last - first + 1))
                lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(code[order]))
                parts.append((np.bincount(token_rows, minlength=last - first), sums[0], sums[1].astype(np.int64), sums[2], lists))
            if parts:
                *numbers, lists = zip(*parts)
                columns = [pa.array(np.concatenate(x)) for x in numbers] + [pa.concat_arrays(lists).cast(pa.list_(pa.int64()))]
                names = ["doc_id", "held_out", "n_tokens", "base", "n_known", "score", "rare"]
                yield pa.record_batch([batch["doc_id"], batch["held_out"], *columns], names=names)

    return run


def _commonest(values: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes that occur most often, at most ``most`` of them, and their values."""
    size = F.floor(F.log2("seen") * 16)
    at_least, taken = 0, 0
    for row in values.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        taken += row["count"]
        if taken > most:
            at_least = row["size"] + 1
            break
    held = values.where(size >= at_least).select("code", "value").toArrow()
    return held["code"].to_numpy(), held["value"].to_numpy()


def score_documents(docs: DataFrame, held_out: Column, common: int = COMMON) -> DataFrame:
    """Log probability of every whole text under a model of the texts that are not ``held_out``.

    Reads ``doc_id`` and ``text``.  A text is the sequence of its words, with A-Z
    lower-cased, and an end that counts as a token; a null or empty text is an end
    alone.  Repeated rows are learned from and scored one by one.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    frequencies) and ``score`` (log10 probability by the byte model).
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    counts = texts.select("text", "held_out").mapInArrow(_count, "code long, n long, others long")
    counts = counts.groupBy("code").agg(F.sum("n").alias("n"), F.sum("others").alias("others"))
    counts = stored(counts, "code-counts")
    learned = counts.where("code < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    sequences = counts.where("code >= 0")
    short = F.shiftright("code", 8 * (ORDER + 1 - SHARED_ORDER)) * 256 + F.col("code").bitwiseAND(255)
    short = sequences.where("n > 0").groupBy(short.alias("code")).agg(F.sum("n").alias("n")).toArrow()
    shared = context.broadcast((short["code"].to_numpy(), short["n"].to_numpy()))
    seen = (F.col("n") + F.col("others")).alias("seen")
    branches = sequences.select("code", "n", seen).repartition(F.shiftright("code", 8 * (ORDER - SHARED_ORDER)))
    values = branches.sortWithinPartitions("code").mapInArrow(_predict(shared), "code long, seen long, value double")
    tokens = counts.where("code < 0").select("code", seen, F.log10(F.col("n") + 1).alias("value"))
    values = stored(values.unionByName(tokens), "code-values")

    shared = context.broadcast(_commonest(values, common))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, base double, n_known long, score double, rare array<long>"
    parts = stored(texts.mapInArrow(_score(shared), schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    word = F.col("code") < 0
    rest = (
        parts.select("row", F.explode("rare").alias("code"))
        .join(values, "code")
        .groupBy("row")
        .agg(
            F.sum(F.when(word, F.col("value"))).alias("rest_base"),
            F.count(F.when(word & (F.col("value") > 0), 1)).alias("rest_known"),
            F.sum(F.when(~word, F.col("value"))).alias("rest_score"),
        )
    )
    both = lambda name: F.col(name) + F.coalesce(f"rest_{name}", F.lit(0))
    return parts.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(int(learned[0])).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * float(np.log10(learned[0] + learned[1] + 1))).alias("base_score"),
        both("score").alias("score"),
    )
