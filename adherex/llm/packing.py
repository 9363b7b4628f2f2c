"""Packing of tokenised documents into training sequences of a fixed length.

Best-fit decreasing: pieces go in from the longest to the shortest, each into
the sequence with the least room that still holds it.  Pieces of one length are
alike, so the placement is worked out once per length on the table of how many
pieces each length has.  Its size depends on the sequence length alone, however
large the corpus is.  Ranking the pieces of each length and giving each its
place are distributed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adherex.llm import textcodes
from adherex.llm.storage import stored

SEQUENCE_TOKENS = 2048
END_ID = 0
# Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_200_000
# Ranges into which documents are dealt to rank the pieces of a length.
RANK_RANGES = 1024

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """Token ids (little-endian 32-bit) of white-space separated words, as met.

    Right for lower-casing byte-level tokenizers that split at white space and
    between letters and marks.  So ``word,`` is ``word`` and ``,``, and a word of
    plain Latin letters can go straight to the vocabulary's merges.
    """

    MARKS = frozenset(b",.!|")
    LETTERS = frozenset(range(97, 123))

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.characters = byte_characters()

    def encode(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > 1 and word[-1] in self.MARKS and word[-2] in self.LETTERS:
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode()
            if text.isalpha() and max(text) < "\u0250" and text == text.lower() and is_normalized("NFC", text):
                merged = self.merge(word.decode("latin-1").translate(self.characters))
                ids = np.array([token.id for token in merged], "<u4").tobytes()
            else:
                ids = self.encode(text)
        if len(word) <= 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        # Special tokens such as <|end|> are matched with their case.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


_word_ids: dict[str, WordIds] = {}


def _pieces(tokenizer_path: str, limit: int):
    """Each document's ids cut into pieces of at most ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids.get(tokenizer_path) or _word_ids.setdefault(tokenizer_path, WordIds(tokenizer_path))
        end = np.uint32(END_ID).tobytes()
        for batch in batches:
            data, offsets = textcodes.text_buffers(batch["text"])
            data, out = memoryview(data), []
            for doc, first, last in zip(batch["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                ids = known.of(bytes(data[first:last])) + end
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at : at + 4 * limit]
                    out.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.record_batch(
                [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


class OpenRoom:
    """A segment tree over amounts of room: the least room with open sequences that holds a piece."""

    def __init__(self, limit: int):
        self.size = 1 << limit.bit_length()
        self.open = [0] * (2 * self.size)
        self.groups: list[list[tuple[int, int, int]]] = [[] for _ in range(limit + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += change
            node //= 2

    def push(self, room: int, group: tuple[int, int, int]) -> None:
        self.groups[room].append(group)
        self._count(room, 1)

    def pop(self, room: int) -> tuple[int, int, int]:
        self._count(room, -1)
        return self.groups[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that some open sequence has."""
        node = length + self.size
        while not self.open[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.size


def best_fit_decreasing(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length by best-fit decreasing.

    Sequences filled alike are handled as one group of consecutive numbers, so
    a step places all pieces that go into a group.  Returns runs of ``(length,
    first rank, first sequence, pieces per sequence, offset)``: the piece of
    that length with rank r goes to sequence ``first sequence + (r - first
    rank) // per`` at ``offset + (r - first rank) % per * length``.
    """
    room_of = OpenRoom(limit)
    runs, used = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = room_of.tightest(length)
            if room is None:
                per = limit // length
                room, first, number = limit, used, -(-left // per)
                used += number
            else:
                first, number, _ = room_of.pop(room)
                per = room // length
            runs.append((length, rank, first, per, limit - room))
            full, rest = min(number, left // per), 0
            if full:
                if room - per * length:
                    room_of.push(room - per * length, (first, full, 0))
            if full < number:
                rest = left - full * per
                if rest and room - rest * length:
                    room_of.push(room - rest * length, (first + full, 1, 0))
                untouched = number - full - bool(rest)
                if untouched:
                    room_of.push(room, (first + full + bool(rest), untouched, 0))
            rank += full * per + rest
            left -= full * per + rest
    return runs


PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def _run_key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Orders runs by length and first rank."""
    return (length << 44) | rank


def _place(runs):
    """Sequence and offset of ranked pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, rank, first, per, offset, key = runs.value
        for batch in batches:
            size, r = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(key, _run_key(size, r), "right") - 1
            into = r - rank[at]
            columns = [batch[c] for c in PIECE_COLUMNS]
            columns += [pa.array(first[at] + into // per[at]), pa.array(offset[at] + into % per[at] * size)]
            yield pa.record_batch(columns, names=[*PIECE_COLUMNS, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of at most ``limit`` tokens as best-fit decreasing finds.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A document is its
    token ids followed by END_ID; a null or blank text is END_ID alone.  Only a
    longer document is cut, into pieces of ``limit`` tokens and a last shorter
    one.  Repeated rows are packed one by one.  Returns per piece its place in
    the document (``piece``, ``start``), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` there.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = stored(docs.mapInArrow(_pieces(tokenizer_path, limit), PIECES), "token-pieces")
    dealt = pieces.withColumn("range", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_RANGES)))
    held = dealt.groupBy("length", "range").count()
    earlier = Window.partitionBy("length").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = stored(held.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))), "length-counts")
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(best_fit_decreasing(counts, limit), np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    placed = spark.sparkContext.broadcast((*runs.T.copy(), _run_key(runs[:, 0], runs[:, 1])))
    within = Window.partitionBy("length", "range").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.join(held.select("length", "range", "before"), ["length", "range"]).withColumn(
        "rank", F.col("before") + F.row_number().over(within) - 1
    )
    return ranked.select(*PIECE_COLUMNS, "rank").mapInArrow(_place(placed), f"{PIECES}, sequence_id long, offset long")
