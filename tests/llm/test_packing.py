"""Packing against the tokenizer on whole texts and a piece-by-piece best fit."""

import os
import random
import zlib

import numpy as np
import pytest

from adherex.llm.packing import WordIds, best_fit_decreasing, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD = [
    None, "", " \n ", "word", "Don't IT'S x's ,a", "a <|endoftext|> B <|ENDOFTEXT|>.", "É́ Σας ΣΑΣ a b",
    "\ńa é", "a.b,!! 12.5 x||,.", "ﬁ Å ÅB ßñ İ", "straße, être!! 你好|", "x" * 500,
]


def one_by_one(lengths, limit):
    """Number of sequences that best-fit decreasing opens, by definition."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(limit - length)
    return len(rooms), sorted(rooms)


def test_words_give_the_ids_of_whole_texts():
    known = WordIds(PATH)
    for text in ODD[1:]:
        assert known.of(text.encode()) == known.encode(text), text


@pytest.mark.parametrize("seed", range(30))
def test_grouped_placement_is_best_fit_decreasing(seed):
    rng = random.Random(seed)
    limit = rng.choice([10, 64, 100])
    lengths = [rng.randint(1, limit) for _ in range(rng.choice([1, 50, 600]))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    filled = {}
    for length, rank, first, per, offset in (runs := best_fit_decreasing(counts, limit)):
        until = min([r[1] for r in runs if r[0] == length and r[1] > rank], default=counts[length])
        for r in range(until - rank):
            filled.setdefault(first + r // per, []).append((offset + r % per * length, length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= limit
    rooms = sorted(limit - sum(n for _, n in places) for places in filled.values())
    assert (len(filled), rooms) == one_by_one(lengths, limit)


def test_round_trip(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices(["alpha", "Beta,", "gamma.", "delta!"], k=rng.choice([3, 30, 200]))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(3, "word")]
    df = spark.createDataFrame([(d, t, 5, "x") for d, t in rows], "doc_id long, text string, length int, piece string")
    got = pack_documents(df.repartition(4), PATH, limit=64).collect()
    known = WordIds(PATH)
    expected = []
    for doc, text in rows:
        ids = np.frombuffer(known.encode(text or "") + bytes(4), "<u4")
        expected += [(doc, i, at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes()))
                     for i, at in enumerate(range(0, len(ids), 64))]
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) == one_by_one([e[3] for e in expected], 64)[0]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
