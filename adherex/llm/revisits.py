"""Resolves "not modified" revisits in web archives to the responses they stand for.

A crawler that gets status 304 stores a revisit without a body.  Its content is
that of the latest earlier full response for the same canonical URL, provided
that the validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adherex.llm.storage import stored

# Query parameters that do not change a page.
TRACKING = "^(utm_[a-z]+|gclid|fbclid|msclkid|sessionid|phpsessid|jsessionid)="
# Headers that describe the stored body; a 304 does not replace them.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]
# Captures of a URL are scanned within such spans, and the spans' last responses across them.
SPAN = "hour"


def canonical_url(url: Column) -> Column:
    """A key that equal pages share: no scheme, ``www.``, default port, fragment, tracking parameters or end slash; host in lower case, parameters in order."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    rest = F.regexp_replace(url, "(?i)^(https?:)?//", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), r"^www\d?\.", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    kept = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))
    query = F.array_join(F.array_sort(kept), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def lower_headers(headers: Column) -> Column:
    """Headers by lower-case name; the last of a repeated name stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = lambda name: F.element_at(F.filter(entries, lambda e: e["key"] == name), -1)["value"]
    empty = F.expr("cast(map() as map<string, string>)")
    return F.coalesce(F.map_from_arrays(names, F.transform(names, last)), empty)


def _validates(etag: Column, modified: Column, old_etag: Column, old_modified: Column) -> Column:
    """Whether a revisit's validators agree with a response's: the tag if both have one, else the date, else nothing speaks against it."""
    plain = lambda tag: F.regexp_replace(tag, "^W/", "")
    return F.coalesce(plain(etag) == plain(old_etag), modified == old_modified, F.lit(True))


def latest_earlier_responses(captures: DataFrame) -> DataFrame:
    """Adds ``response``, the latest response before each capture of the same URL, or null.

    ``captures`` has ``page``, ``captured_at``, ``record_id``, ``full`` (true for
    a response) and the validators.  No window holds more than a span's captures
    of a URL, or one row per span.
    """
    row = F.struct("captured_at", "record_id", "etag", "modified")
    spans = captures.withColumn("span", F.date_trunc(SPAN, "captured_at"))
    # At the same instant a response comes after a revisit, so it never serves it.
    order = Window.partitionBy("page", "span").orderBy("captured_at", "full", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    within = spans.withColumn("within", F.last(F.when(F.col("full"), row), ignorenulls=True).over(order))
    ends = spans.groupBy("page", "span").agg(F.max(F.when(F.col("full"), row)).alias("end"))
    across = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("page", "span", F.last("end", ignorenulls=True).over(across).alias("before"))
    return (
        within.join(ends, ["page", "span"])
        .withColumn("response", F.coalesce("within", "before"))
        .drop("span", "within", "before")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every "not modified" revisit its body and headers.

    Reads ``record_id`` (unique), ``url``, ``captured_at``, ``status``,
    ``headers`` (map) and ``body``; other columns are ignored.  A record of
    status 200 is a full response, one of status 304 a revisit; others take no
    part.  Returns per revisit:

    - ``record_id``, ``url``, ``captured_at``
    - ``outcome``: ``resolved``, ``changed`` if the latest earlier response has
      other validators, or ``no_response`` if there is none (or no URL or time)
    - ``response_id``: the response that was found
    - ``headers``: the response's, updated by the revisit's except for those
      that describe the body; the revisit's own if it is not resolved
    - ``body``: the response's, null if it is not resolved
    """
    records = records.where(F.col("status").isin(200, 304) & F.col("record_id").isNotNull()).select(
        "record_id", "url", "captured_at", (F.col("status") == 200).alias("full"), lower_headers(F.col("headers")).alias("headers"),
        "body",
    )
    captures = records.where("url is not null and captured_at is not null").select(
        "record_id", "captured_at", "full", canonical_url(F.col("url")).alias("page"),
        F.element_at("headers", "etag").alias("etag"), F.element_at("headers", "last-modified").alias("modified"),
    )
    found = latest_earlier_responses(captures).where("not full")
    agrees = _validates(F.col("etag"), F.col("modified"), F.col("response.etag"), F.col("response.modified"))
    outcome = F.when(F.col("response").isNull(), "no_response").when(agrees, "resolved").otherwise("changed")
    found = stored(found.select("record_id", F.col("response.record_id").alias("response_id"), outcome.alias("outcome")), "revisits")
    revisits = records.where("not full").drop("body", "full").join(found, "record_id", "left")
    responses = records.where("full").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("old"), "body", F.lit("resolved").alias("outcome")
    )
    # Joined on the outcome too, so that only resolved revisits get a body.
    joined = revisits.join(responses, ["response_id", "outcome"], "left")
    news = F.map_filter("headers", lambda name, _: ~name.isin(BODY_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.map_contains_key(news, name)), news)
    return joined.select(
        "record_id", "url", "captured_at", F.coalesce("outcome", F.lit("no_response")).alias("outcome"), "response_id",
        F.when(F.col("old").isNotNull(), merged).otherwise(F.col("headers")).alias("headers"), "body",
    )
