"""Byte model against a definition that walks the contexts one by one."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adherex.llm.language_model import END, ORDER, score_documents

TEXTS = [
    "the cat sat on the mat", "The  cat\tsat on a hat. ", None, "", " \n", "the the the the", "on a mat the cat sat down",
    "straße über 你好 the", "x" * 3000 + " cat", "qzj wvk", "a", "the cat sat on the mat",
]


def plain(text):
    """Tokens and bytes of a text."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall("[^\x20\x09-\x0d]+", lower)
    return found + [None], " ".join(found).encode() + bytes([END])


def probability(seen, context, byte):
    """Longest context first, escapes by the number of different followers, seen followers excluded."""
    p, out = 1.0, set()
    for length in range(ORDER, -1, -1):
        after = {b: n for b, n in seen.get(context[ORDER - length :], {}).items() if b not in out}
        if not after:
            continue
        total = sum(after.values()) + len(after)
        if byte in after:
            return p * after[byte] / total
        p *= len(after) / total
        out |= set(after)
    return p / (256 - len(out))


def expected(texts, held_out):
    counts, seen = Counter(), {}
    for i, text in enumerate(texts):
        if i not in held_out:
            tokens, data = plain(text)
            counts.update(tokens)
            data = bytes([END] * ORDER) + data
            for at in range(ORDER, len(data)):
                for length in range(ORDER + 1):
                    seen.setdefault(data[at - length : at], Counter())[data[at]] += 1
    total = sum(counts.values())
    rows = []
    for i, text in enumerate(texts):
        tokens, data = plain(text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        data = bytes([END] * ORDER) + data
        score = sum(math.log10(probability(seen, data[at - ORDER : at], data[at])) for at in range(ORDER, len(data)))
        rows.append((i, i in held_out, len(tokens), sum(counts[t] > 0 for t in tokens), total, base, score))
    return rows


@pytest.mark.parametrize("held_out, common", [({3, 6, 7, 9}, 1 << 20), ({0, 8, 9}, 20), (set(range(12)), 0)])
def test_equals_definition(spark, held_out, common):
    df = spark.createDataFrame([(i, t, 1.0, 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double, row int")
    got = score_documents(df.repartition(3), F.col("doc_id").isin(list(held_out)), common).orderBy("doc_id").collect()
    for row, want in zip(got, expected(TEXTS, held_out), strict=True):
        assert tuple(row)[:5] == want[:5]
        assert tuple(row)[5:] == pytest.approx(want[5:])


def test_probabilities_of_all_bytes_add_up_to_one():
    seen = {b"": {1: 3, 2: 1}, b"\x01": {1: 2}}
    for context in (b"\x01", b"\x02", b"\x00" * ORDER):
        context = context.rjust(ORDER, b"\x07")
        assert sum(probability(seen, context, b) for b in range(256)) == pytest.approx(1)


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(df, F.lit(False)).collect() == []


def test_held_out_texts_are_told_from_noise(spark):
    # Made up: sentences of a few words, and the same letters in random order.
    words = ["river", "stone", "walks", "under", "bridge", "slowly"]
    texts = [" ".join(words[(i * k) % 6] for k in range(1, 9)) for i in range(40)]
    noise = ["".join(sorted(t, key=lambda c, s=i: hash((c, s)))) for i, t in enumerate(texts[:5])]
    df = spark.createDataFrame(list(enumerate(texts + noise)), "doc_id long, text string")
    rows = {r.doc_id: r.score for r in score_documents(df, F.col("doc_id") >= 30).collect()}
    assert max(rows[i] for i in range(40, 45)) < min(rows[i] for i in range(30, 40))
