"""Revisit resolution against a search through all records."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from adherex.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string, string>, body string, response_id int"


def test_canonical_urls(spark):
    same = ["http://www.Example.org/a/?b=2&a=1#x", "https://example.org:443/a?a=1&utm_source=feed&b=2", " //example.org/a?a=1&b=2 "]
    other = ["http://example.org/A?a=1&b=2", "http://example.org/a", "http://example.org/a/b?a=1&b=2"]
    df = spark.createDataFrame([(u,) for u in same + other], "u string")
    keys = [r[0] for r in df.select(canonical_url(F.col("u"))).collect()]
    assert keys[:3] == ["example.org/a?a=1&b=2"] * 3 and len(set(keys)) == 4


def test_equals_a_search_through_all_records(spark):
    # Made-up captures; one URL has most of them.
    rng = random.Random(8)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(500):
        page = rng.choice([0, 0, 0, 1, 2, 3, 4])
        at = start + timedelta(minutes=rng.randrange(0, 6000))
        status = rng.choice([200, 304, 304, 404])
        headers = {"ETag": rng.choice(['"a"', 'W/"a"', '"b"']), "Date": str(i), "Content-Length": str(i)}
        if rng.random() < 0.3:
            headers = {"Last-Modified": rng.choice("xy"), "X-Only": str(i)}
        rows.append((i, f"http://h.org/{page}?utm_source={i}", at, status, headers, f"body {i}" if status == 200 else None, 1))
    odd = [(900, None, start, 304, None, None, 1), (901, "http://h.org/0", None, 304, {}, None, 1), (902, "http://n.org", start, 304, None, None, 1),
           (903, "http://h.org/1", start, None, None, None, 1)]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows + odd, SCHEMA).repartition(4)).collect()}
    full = [r for r in rows if r[3] == 200]
    low = lambda h: {k.lower(): v for k, v in h.items()}
    for i, url, at, status, headers, _, _ in rows:
        if status != 304:
            assert i not in got
            continue
        before = [r for r in full if r[1].split("?")[0] == url.split("?")[0] and r[2] < at]
        if not before:
            assert (got[i].outcome, got[i].body, got[i].headers) == ("no_response", None, low(headers))
            continue
        old = max(before, key=lambda r: (r[2], r[0]))
        a, b = low(headers), low(old[4])
        agrees = True
        if "etag" in a and "etag" in b:
            agrees = a["etag"].removeprefix("W/") == b["etag"].removeprefix("W/")
        elif "last-modified" in a and "last-modified" in b:
            agrees = a["last-modified"] == b["last-modified"]
        merged = b | {k: v for k, v in a.items() if k != "content-length"} if agrees else a
        assert (got[i].outcome, got[i].response_id) == ("resolved" if agrees else "changed", old[0])
        assert (got[i].body, got[i].headers) == (old[5] if agrees else None, merged)
    assert [got[i].outcome for i in (900, 901, 902)] == ["no_response"] * 3 and 903 not in got


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []
