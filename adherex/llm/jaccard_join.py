"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join works on a matrix of shingles against groups of documents:

1. Documents with equal sets collapse into one set.
2. All sets order their shingles the same way, common ones last.  Linked sets
   then share several of their first shingles, so only those enter the matrix.
3. Sets whose most widely shared shingle is the same form a group, cut into
   blocks of bounded size; the matrix stores each block's union of shingles.
4. A set's overlap with a block's union bounds its overlap with every member.
   Only blocks whose bound qualifies are opened, and there every similarity is
   computed exactly.

The order of shingles and the grouping affect speed only, never the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adherex.llm import textcodes
from adherex.llm.components import components
from adherex.llm.storage import stored

WORDS = 5
PERCENT = 80
# Sets in a block, and visitors that one task compares with it.
BLOCK = 512
# Shingles held before a task reports those that repeat among its documents.
COUNTED_TOGETHER = 4_000_000
# The most common shingles, at most this many (8 bytes each), are ordered last.
COMMON = 1 << 19
COMMON_FROM = 8

PROFILE = "doc_id long, n_shingles long, set_id long, code long, seen long"
FIRST = "code long, set_id long, n long"


def _least_overlap(n, percent: int):
    """Shingles that a set of ``n`` shares with any set it links to, at least."""
    return -(-percent * n // 100)


def _extra(n):
    """How many of their first shingles two linked sets share, at least (for the smaller set's size)."""
    return 1 + n // 40


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple]:
    """Distinct shingles of the batch's texts: row range, codes, rows, set sizes and set ids."""
    data, offsets = textcodes.text_buffers(batch["text"])
    for first, last in textcodes.steps(offsets):
        n_rows = last - first
        found = textcodes.words(data, offsets[first : last + 1])
        codes, rows = textcodes.distinct(*textcodes.shingles(found, n_rows, size))
        n = np.bincount(rows, minlength=n_rows)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(textcodes.mix(codes))])
        ends = np.cumsum(n)
        ids = textcodes.mix((sums[ends] - sums[ends - n]) ^ n.astype(np.uint64))
        yield first, last, codes, rows, n, ids.view(np.int64)


def _profile(size: int):
    """One row per document, and counts of the shingles that repeat among a task's distinct sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held, seen = [], 0, np.empty(0, np.int64)

        def repeats() -> pa.RecordBatch:
            code, count = np.unique(np.concatenate(held), return_counts=True)
            code, count = code[count > 1].view(np.int64), count[count > 1]
            none = pa.nulls(len(code), pa.int64())
            return pa.record_batch([none, none, none, pa.array(code), pa.array(count)], names=names)

        names = ["doc_id", "n_shingles", "set_id", "code", "seen"]
        for batch in batches:
            for first, last, codes, rows, n, ids in _sets(batch, size):
                none = pa.nulls(last - first, pa.int64())
                yield pa.record_batch(
                    [batch["doc_id"].slice(first, last - first), pa.array(n), pa.array(ids), none, none], names=names
                )
                fresh = np.zeros(last - first, bool)
                fresh[np.unique(ids, return_index=True)[1]] = True
                fresh &= ~np.isin(ids, seen)
                seen = np.concatenate([seen, ids[fresh]])
                held.append(codes[fresh[rows]])
                n_held += len(held[-1])
                if n_held >= COUNTED_TOGETHER:
                    yield repeats()
                    held, n_held, seen = [], 0, seen[:0]
        if held:
            yield repeats()

    return run


def _first_shingles(size: int, percent: int, common):
    """Each distinct set's first shingles in the shared order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_codes, places = common.value
        for batch in batches:
            for first, last, codes, rows, n, ids in _sets(batch, size):
                keep = np.zeros(last - first, bool)
                keep[np.unique(ids, return_index=True)[1]] = True
                keep = keep[rows]
                codes, rows = codes[keep], rows[keep]
                place = np.zeros(len(codes), np.int64)
                if len(last_codes):
                    at = np.minimum(np.searchsorted(last_codes, codes), len(last_codes) - 1)
                    place = np.where(last_codes[at] == codes, places[at], 0)
                    # Codes already ascend within a row; a stable sort moves common ones back.
                    order = np.argsort(rows * (COMMON + 1) + place, kind="stable")
                    codes, rows = codes[order], rows[order]
                start = np.searchsorted(rows, rows, "left")
                taken = n - _least_overlap(n, percent) + _extra(n)
                keep = np.arange(len(rows)) - start < taken[rows]
                codes, rows = codes[keep], rows[keep]
                yield pa.record_batch(
                    [pa.array(codes.view(np.int64)), pa.array(ids[rows]), pa.array(n[rows])], names=["code", "set_id", "n"]
                )

    return run


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the shingles that at least two sets have; all rows of a shingle are in one partition."""
    held = list(batches)
    if not sum(map(len, held)):
        return
    table = pa.Table.from_batches(held)
    code, sets, n = (table[c].to_numpy() for c in ("code", "set_id", "n"))
    order = np.lexsort((sets, code))
    code, sets, n = code[order], sets[order], n[order]
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != code[:-1]) | (sets[1:] != sets[:-1])
    code, sets, n = code[keep], sets[keep], n[keep]
    starts = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    shared = np.repeat(np.diff(np.concatenate([starts, [len(code)]])), np.diff(np.concatenate([starts, [len(code)]])))
    keep = shared > 1
    yield pa.record_batch(
        [pa.array(x[keep]) for x in (code, sets, n, shared)], names=["code", "set_id", "n", "shared"]
    )


def _keyed(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut rows that are sorted by ``key`` into tables of one key each."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for first, last in zip(cuts[:-1], cuts[1:]):
            if held and held[-1][key][-1].as_py() != keys[first]:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(first, last - first))
    if held:
        yield pa.concat_tables(held)


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All 64-bit codes of a binary column, and the number in each row."""
    data, offsets = textcodes.text_buffers(column)
    return np.frombuffer(data[offsets[0] : offsets[-1]].tobytes(), np.uint64), np.diff(offsets) // 8


def _overlaps(visitors: pa.Table, members: pa.Table) -> np.ndarray:
    """Size of the intersection of every visitor with every member of an opened block."""
    code, n = _codes(members["codes"])
    owner = np.repeat(np.arange(len(n)), n)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    out = np.zeros((len(visitors), len(members)), np.int64)
    asked, n = _codes(visitors["codes"])
    ends = np.cumsum(n)
    low, high = np.searchsorted(code, asked, "left"), np.searchsorted(code, asked, "right")
    for i, (first, last) in enumerate(zip(ends - n, ends)):
        count = high[first:last] - low[first:last]
        place = np.repeat(low[first:last] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        out[i] = np.bincount(owner[place], minlength=len(members))
    return out


def _open_blocks(percent: int):
    """Links found in each opened block, as one row per linked set: its label and its number of links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _keyed(batches, "task"):
            visiting = table["visits"].to_numpy()
            visitors, members = table.filter(pa.array(visiting)), table.filter(pa.array(~visiting))
            if not len(visitors) or not len(members):
                continue
            both = _overlaps(visitors, members)
            (v, nv, cv), (m, nm, cm) = ([t[c].to_numpy() for c in ("set_id", "n", "copies")] for t in (visitors, members))
            linked = (100 * both >= percent * (nv[:, None] + nm - both)) & (v[:, None] != m)
            if not linked.any():
                continue
            # Links inside a block are met from both ends, others from the visitor's only.
            abroad = ~visitors["home"].to_numpy()
            links_v, links_m = linked @ cm, (linked & abroad[:, None]).T @ cv
            top = np.iinfo(np.int64).max
            label_v, label_m = v, m
            while True:
                new_v = np.minimum(label_v, np.where(linked, label_m, top).min(1))
                new_m = np.minimum(label_m, np.where(linked, new_v[:, None], top).min(0))
                if (new_v == label_v).all() and (new_m == label_m).all():
                    break
                label_v, label_m = new_v, new_m
            keep_v, keep_m = linked.any(1), linked.any(0)
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([x[keep_v], y[keep_m]]))
                    for x, y in ((v, m), (label_v, label_m), (links_v, links_m))
                ],
                names=["a", "b", "links"],
            )

    return run


def _full_sets(size: int):
    """The shingle codes of documents chosen to stand for their sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, codes, _, n, ids in _sets(batch, size):
                cuts = pa.array(np.concatenate([[0], np.cumsum(8 * n)]).astype(np.int32))
                data = pa.Array.from_buffers(pa.binary(), last - first, [None, cuts.buffers()[1], pa.py_buffer(codes)])
                rest = [batch[c].slice(first, last - first) for c in ("n", "copies")]
                yield pa.record_batch([pa.array(ids), *rest, data], names=["set_id", "n", "copies", "codes"])

    return run


def _linked_sets(docs: DataFrame, sets: DataFrame, common, size: int, percent: int) -> DataFrame:
    """Pairs of a set and a label that it shares with linked sets, with the set's number of links in one block."""
    spark = docs.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = docs.select("text").mapInArrow(_first_shingles(size, percent, common), FIRST)
    shared = stored(
        first.repartition(n_parts, "code").mapInArrow(_shared_only, "code long, set_id long, n long, shared long"),
        "shared-shingles",
    )
    chosen = shared.groupBy("set_id").agg(F.max(F.struct("shared", "code")).alias("most"))
    blocks = shared.groupBy("code").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    grouped = stored(
        chosen.select("set_id", F.col("most.code").alias("code"))
        .join(blocks, "code")
        .select("set_id", F.xxhash64("code", F.pmod(F.xxhash64("set_id"), "blocks")).alias("block")),
        "shingle-groups",
    )
    placed = shared.join(grouped, "set_id")
    matrix = placed.groupBy("code", "block").agg(
        F.count("*").alias("having"), F.min("n").alias("smallest"), F.max("n").alias("largest")
    )
    bound = (
        placed.select("code", "set_id", "n", F.col("block").alias("own"))
        .join(matrix, "code")
        .where("block < own or (block = own and having > 1)")
        .where(f"100 * largest >= {percent} * n and {percent} * smallest <= 100 * n")
        .groupBy("set_id", "n", "block", "own")
        .count()
    )
    visits = stored(
        bound.where(F.col("count") >= 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 40)).select(
            "set_id", "block", (F.col("block") == F.col("own")).alias("home")
        ),
        "qualifying-groups",
    )
    parts = visits.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    members = grouped.join(parts, "block")
    needed = visits.select("set_id").union(members.select("set_id")).distinct()
    texts = needed.join(sets, "set_id").join(docs, "doc_id").select("text", "n", "copies")
    full = texts.mapInArrow(_full_sets(size), "set_id long, n long, copies long, codes binary").dropDuplicates(["set_id"])
    task = F.xxhash64("block", "part").alias("task")
    calls = visits.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
    calls = calls.select("set_id", task, F.lit(True).alias("visits"), "home")
    hosts = members.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    hosts = hosts.select("set_id", task, F.lit(False).alias("visits"), F.lit(False).alias("home"))
    return (
        calls.union(hosts)
        .join(full, "set_id")
        .repartition(n_parts, "task")
        .sortWithinPartitions("task")
        .mapInArrow(_open_blocks(percent), "a long, b long, links long")
    )


def similar_documents(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents whose sets of ``size``-word shingles are similar.

    Reads ``doc_id`` (long) and ``text``; other columns are ignored.  Two
    documents link when 100 times the size of their sets' intersection is at
    least ``percent`` times that of the union.  Returns one row per input row:

    - ``doc_id``
    - ``n_shingles``: size of the document's set
    - ``component_id``: smallest doc_id that links lead to, its own included
    - ``n_links``: number of other documents it links to directly

    A text of fewer than ``size`` words has one shingle, the whole of it.  A
    null, empty or blank text has none and links to nothing.  Rows without a
    doc_id are left out.  Sets are told apart by 64-bit codes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    profile = stored(docs.mapInArrow(_profile(size), PROFILE), "shingle-profile")
    per_doc = profile.where("code is null").select("doc_id", "n_shingles", "set_id")
    sets = (
        per_doc.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"))
    )
    top = (
        profile.where("code is not null")
        .groupBy("code")
        .agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") >= COMMON_FROM)
        .orderBy(F.desc("seen"), "code")
        .limit(COMMON)
        .toArrow()
    )
    codes = top["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    common = spark.sparkContext.broadcast((codes[order], (len(codes) - np.arange(len(codes)))[order]))
    found = stored(_linked_sets(docs, sets, common, size, percent), "set-links")
    component = components(found).withColumnRenamed("node", "set_id")
    links = found.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    per_set = (
        sets.join(component, "set_id", "left")
        .join(links, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    least = per_set.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    per_set = per_set.join(least, "component").select(
        "set_id", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    linked = per_doc.where("n_shingles > 0").join(per_set, "set_id")
    alone = per_doc.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links")
    )
    return linked.select("doc_id", "n_shingles", "component_id", "n_links").unionByName(alone)


def one_of_each_group(docs: DataFrame, size: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns kept, that stand for their group of similar documents.

    The document with the smallest doc_id stays, once.  Rows without a doc_id stay.
    """
    chosen = similar_documents(docs, size, percent).where("doc_id = component_id").select(F.col("doc_id").alias("chosen_id"))
    kept = docs.join(chosen, docs["doc_id"] == chosen["chosen_id"], "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
