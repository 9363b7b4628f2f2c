"""Finds personal identifiers in texts: by fixed forms, and by contexts learned from them.

E-mail and IP addresses, card and phone numbers of valid form are the seeds.
The words and forms around seeds make patterns.  A graph links patterns with the
values that occur in them; scores pass along it in turns, from trusted values to
their patterns and on to further values.  Well-supported patterns then mark
identifiers that no fixed form covers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adherex.llm.storage import stored
from adherex.llm.textcodes import mix, steps, text_buffers, words

KINDS = ("email", "ip", "card", "phone")
TURNS = 4
# A pattern counts when it holds so many seed values and its score reaches the level.
LEAST_SEEDS = 3
LEVEL = 0.6
# The least share of seeds among all that follows two words, for other values to be expected there.
FAIR_SHARE = 0.1
# Size of the bitmap of contexts that tasks hold.
SLOTS = 1 << 24

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# A match can start nowhere inside a run of digits, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Words that may be identifiers of another form: at least four digits among letters, digits and joints.
CANDIDATE = re.compile(r"(?<![^\s\"'(\[=:])[A-Za-z0-9](?:[A-Za-z0-9._/@+-]*[A-Za-z0-9])?")
BEFORE = re.compile(r"(\S*)\s+(\S+)\s*\Z")
AFTER = re.compile(r"\W*(\w*)")
WORD = re.compile(r"\S+")
NINES = str.maketrans("012345678", "9" * 9)
NINE = np.arange(256, dtype=np.uint8)
NINE[48:57] = 57
# The most words that an identifier is written in.
LONGEST = 8

MENTION = "struct<value: string, kind: string, first: int, last: int, patterns: array<string>>"
MENTIONS = f"mentions array<{MENTION}>"
OPTIONS = f"options array<struct<frame: string, fits: boolean, mention: {MENTION}>>"
PAGE = (
    "doc_id long, text_key string, n_email long, n_ip long, n_card long, n_phone long, base array<string>, " + MENTIONS
)
MENTION_LIST = pa.list_(pa.struct(
    [("value", pa.string()), ("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32()), ("patterns", pa.list_(pa.string()))]
))
OPTION_LIST = pa.list_(pa.struct([("frame", pa.string()), ("fits", pa.bool_()), ("mention", MENTION_LIST.value_type)]))
EXPECTED = pa.schema([("doc_id", pa.int64()), ("text_key", pa.string()), ("options", OPTION_LIST)])


def text_key(text: str) -> str:
    return hashlib.blake2b(text.encode(), digest_size=12).hexdigest()


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: a run of name characters, ``@`` and a domain with a dot."""
    free, at = 0, text.find("@")
    while at >= 0:
        first = free + len(text[free:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if first < at else None
        if match:
            yield first, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def fixed_forms(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every identifier of valid form, by start and kind."""
    found = [(first, last, "email") for first, last in emails(text)]
    if DIGIT.search(text):
        for match in IP.finditer(text):
            # Zeros in front may be many, and Python reads only so many digits.
            parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
            if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                found.append((*match.span(), "ip"))
        for match in CARD.finditer(text):
            digits = re.sub("[ -]", "", match[0]) if match.end() - match.start() < 40 else ""
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*match.span(), "card"))
        for match in PHONE.finditer(text):
            if 10 <= len(DIGIT.findall(match[0])) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(value: str) -> str:
    """The form of a value: runs of letters and digits with their lengths, other characters as they are."""
    return re.sub(r"[A-Za-z]+|[0-9]+", lambda m: ("a" if m[0][0].isalpha() else "9") + str(len(m[0])), value[:80])


def patterns(text: str, first: int, value: str) -> list[str]:
    """Contexts of a value: the two words before it, alone and with the word after it, and the word before it with the value's form."""
    before = BEFORE.search(text[max(0, first - 60) : first])
    if not before:
        return []
    far, near = (re.sub("[0-9]", "9", word.lower()) for word in before.groups())
    return [f"words {far} {near}", f"form {near} {shape(value)}", f"frame {far} {near} {word_after(text, first + len(value))}"]


def word_after(text: str, last: int) -> str:
    return AFTER.match(text, last, last + 60)[1].lower().translate(NINES)


def mentions(text: str, base: list[tuple[int, int, str]]) -> list[dict]:
    """All seeds and possible identifiers with their patterns."""
    out = [(first, last, kind) for first, last, kind in base]
    if DIGIT.search(text):
        taken = iter([*sorted((first, last) for first, last, _ in base), (len(text) + 1, len(text) + 1)])
        nearest = next(taken)
        for match in CANDIDATE.finditer(text):
            while nearest[1] <= match.start():
                nearest = next(taken)
            if match.end() <= nearest[0] and len(match[0]) <= 200 and len(DIGIT.findall(match[0])) >= 4:
                out.append((*match.span(), None))
    return [
        {"value": text[a:b], "kind": kind, "first": a, "last": b, "patterns": patterns(text, a, text[a:b])}
        for a, b, kind in out
    ]


def context_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of every word with the word before it, with their rows and the words' places in bytes of the row."""
    data, offsets = text_buffers(texts)
    found = words(NINE[data], offsets)
    first = np.ones(len(found.rows), bool)
    first[1:] = found.rows[1:] != found.rows[:-1]
    before = np.where(first, np.uint64(0), np.roll(found.codes, 1))
    return combine_pairs(before, found.codes), found.rows, found.starts - (offsets[:-1] - offsets[0])[found.rows]


def combine_pairs(before: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return mix(mix(before) ^ codes).view(np.int64)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The code of each frame's two words in front."""
    for batch in batches:
        codes, rows, _ = context_codes(batch["front"])
        last = np.searchsorted(rows, np.arange(len(batch)), "right") - 1
        yield pa.record_batch([batch["pattern"], batch["seeds"], codes[last]], names=["pattern", "seeds", "context"])


def _slots(codes: np.ndarray) -> np.ndarray:
    return codes & (SLOTS - 1)


def _marked(contexts: DataFrame):
    """A bitmap of fixed size that tells tasks which contexts may matter; others are dropped by a join."""
    slots = contexts.select((F.col("context").bitwiseAND(SLOTS - 1)).cast("int").alias("slot")).distinct().toArrow()
    marks = np.zeros(SLOTS, bool)
    marks[slots["slot"].to_numpy()] = True
    return contexts.sparkSession.sparkContext.broadcast(np.packbits(marks))


def _count_contexts(shared):
    """How often the marked contexts occur at all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            _, offsets = text_buffers(batch["text"])
            for first, last in steps(offsets):
                codes = context_codes(batch["text"].slice(first, last - first))[0]
                context, n = np.unique(codes[marks[_slots(codes)]], return_counts=True)
                yield pa.record_batch([context, n], names=["context", "n"])

    return run


def followers(text: str, first: int, held: list[dict]) -> list[dict]:
    """Runs of words from ``first`` on that may be an identifier, shortest first.

    ``fits`` is false for runs that overlap a seed or are known already.
    """
    starts = {m["first"] for m in held}
    seeds = [(m["first"], m["last"]) for m in held if m["kind"]]
    out = []
    for match in islice(WORD.finditer(text, first), LONGEST):
        last = match.start() + len(match[0].rstrip(".,;:!?"))
        if last > match.start():
            value = text[first:last]
            # A number is whole without the words behind it.
            known = first in starts and any(map(str.isalpha, value))
            fits = not known and not any(a < last and first < b for a, b in seeds)
            mention = {"value": value, "kind": None, "first": first, "last": last, "patterns": patterns(text, first, value)}
            if mention["patterns"]:
                out.append({"frame": mention["patterns"][-1], "fits": fits, "mention": mention})
    return out


def _read_expected(shared):
    """What follows the marked contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            _, offsets = text_buffers(batch["text"])
            for start, end in steps(offsets):
                part = batch.slice(start, end - start)
                codes, rows, places = context_codes(part["text"])
                hits = marks[_slots(codes[:-1])] & (rows[1:] == rows[:-1])
                row, place = rows[1:][hits], places[1:][hits]
                out = []
                for i in np.unique(row):
                    text = part["text"][i].as_py()
                    data, key = text.encode(), text_key(text)
                    held = mentions(text, fixed_forms(text))
                    for at in place[row == i]:
                        options = followers(text, len(data[:at].decode()), held)
                        out.append({"doc_id": part["doc_id"][i].as_py(), "text_key": key, "options": options})
                yield pa.RecordBatch.from_pylist(out, schema=EXPECTED)

    return run


def _expected_mentions(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Mentions of any form between words that also stand before and after seeds.

    ``edges`` are those of seeds.  A frame of words expects a value if it holds
    enough seeds and seeds are a fair share of all that follows its two words in
    front, so what it yields grows with the seeds and not with the corpus.
    """
    seeded = edges.where("pattern like 'frame %'").groupBy("pattern").agg(F.count("kind").alias("seeds"))
    front = F.concat_ws(" ", F.split_part("pattern", F.lit(" "), F.lit(2)), F.split_part("pattern", F.lit(" "), F.lit(3)))
    frames = seeded.where(F.col("seeds") >= LEAST_SEEDS).withColumn("front", front)
    frames = stored(frames.mapInArrow(_contexts, "pattern string, seeds long, context long"), "identifier-frames")
    contexts = frames.groupBy("context").agg(F.sum("seeds").alias("seeds"))
    seen = docs.mapInArrow(_count_contexts(_marked(contexts)), "context long, n long").groupBy("context").agg(F.sum("n").alias("n"))
    telling = contexts.join(seen, "context").where(F.col("seeds") >= FAIR_SHARE * F.col("n")).select("context")
    frames = stored(frames.join(telling, "context").select("context", F.col("pattern").alias("frame")), "telling-frames")
    options = stored(docs.mapInArrow(_read_expected(_marked(frames)), "doc_id long, text_key string, " + OPTIONS), "expected-mentions")
    options = options.select("doc_id", "text_key", F.explode("options").alias("o")).select("doc_id", "text_key", "o.*")
    nearest = F.min_by(F.struct("fits", "mention"), "mention.last").alias("o")
    found = options.join(frames.select("frame"), "frame").groupBy("doc_id", "text_key", "mention.first").agg(nearest)
    return found.where("o.fits").select("doc_id", "text_key", F.array("o.mention").alias("mentions"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind_of = pa.schema(
        [("doc_id", pa.int64()), ("text_key", pa.string())]
        + [(f"n_{kind}", pa.int64()) for kind in KINDS]
        + [("base", pa.list_(pa.string()))]
        + [("mentions", MENTION_LIST)]
    )
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py() or ""
            base = fixed_forms(text)
            held = mentions(text, base)
            rows.append(
                {"doc_id": doc_id, "base": [f"{kind}:{a}:{b}" for a, b, kind in base], "mentions": held}
                | {f"n_{kind}": sum(k == kind for _, _, k in base) for kind in KINDS}
                | {"text_key": text_key(text)}
            )
        yield pa.RecordBatch.from_pylist(rows, schema=kind_of)


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """Patterns whose values are mostly identifiers, with the kind that their seeds have most often.

    ``edges`` has one row per ``pattern`` and ``value``, with the value's ``kind``
    if it is a seed.  A pattern's score is the mean score of its values, with
    one worthless value added; a seed value scores 1, another the mean of its
    patterns.  Values that a trusted pattern holds are seeds from the next turn on.
    """
    trusted = (F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= LEVEL)

    def scores(edges: DataFrame) -> DataFrame:
        return edges.groupBy("pattern").agg(
            (F.sum("worth") / (F.count("*") + 1)).alias("score"),
            F.count("kind").alias("seeds"),
            F.mode("kind", True).alias("found_kind"),
        )

    edges = edges.withColumn("worth", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    for _ in range(TURNS):
        scored = edges.select("pattern", "value", "kind").join(scores(edges), "pattern")
        found = F.max(F.when(trusted, F.struct("score", "found_kind")))["found_kind"]
        values = scored.groupBy("value").agg(F.coalesce(F.max("kind"), found).alias("kind"), F.avg("score").alias("mean"))
        values = values.select("value", "kind", F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("mean")).alias("worth"))
        edges = stored(edges.select("pattern", "value").join(values, "value"), "pattern-values")
    return scores(edges).where(trusted)


def _found_by_context(docs: DataFrame, read: DataFrame) -> DataFrame:
    """Spans that trusted patterns mark, for each document and text that has some."""

    def pattern_values(mention: DataFrame) -> DataFrame:
        edges = mention.select("value", "kind", F.explode("patterns").alias("pattern"))
        return edges.groupBy("pattern", "value").agg(F.max("kind").alias("kind"))

    each = lambda rows: rows.select("doc_id", "text_key", F.explode("mentions").alias("m")).select("doc_id", "text_key", "m.*")
    mention = each(read.where(F.size("mentions") > 0))
    more = stored(_expected_mentions(docs, pattern_values(mention.where("kind is not null"))), "expected-mentions")
    mention = mention.unionByName(each(more))
    trusted = trusted_patterns(stored(pattern_values(mention), "pattern-values"))
    return (
        mention.where("kind is null")
        .select("doc_id", "text_key", "first", "last", F.explode("patterns").alias("pattern"))
        .join(trusted, "pattern")
        .groupBy("doc_id", "text_key", "first", "last")
        .agg(F.max_by("found_kind", F.struct("score", "found_kind")).alias("kind"))
        .groupBy("doc_id", "text_key", "first")
        .agg(F.max_by("kind", "last").alias("kind"), F.max("last").alias("last"))
        .groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("k"))
        .agg(F.collect_set(F.concat_ws(":", "kind", "first", "last")).alias("found"))
    )


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal identifiers in every document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns per input
    row its ``doc_id``, the numbers of e-mail and IP addresses, card and phone
    numbers of valid form, ``base`` (their spans as ``kind:start:end`` in code
    points, end exclusive, by start and kind), ``found`` (further spans that
    learned contexts mark) and ``spans`` (both, in the same order).  Null and
    empty texts have none.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    read = stored(docs.mapInArrow(_read, PAGE), "identifier-mentions")
    found = _found_by_context(docs, read)
    place = "array_position(array('email', 'ip', 'card', 'phone'), split_part({0}, ':', 1))"
    start = "int(split_part({0}, ':', 2))"
    by_start = "(a, b) -> case when {0} <> {1} then {0} - {1} else int({2} - {3}) end".format(
        *(form.format(x) for form in (start, place) for x in "ab")
    )
    return (
        read.join(found, (F.col("doc_id") == F.col("d")) & (F.col("text_key") == F.col("k")), "left")
        .withColumn("found", F.coalesce("found", F.expr("cast(array() as array<string>)")))
        .withColumn("spans", F.expr(f"array_sort(concat(base, found), {by_start})"))
        .select("doc_id", *[f"n_{kind}" for kind in KINDS], "base", "found", "spans")
    )


def redact(text: str, spans: list[str]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the outer range by the first's kind."""
    out, free = [], 0
    for first, last, kind in sorted((int(a), int(b), kind) for kind, a, b in (s.split(":") for s in spans)):
        if first >= free:
            out += [text[free:first], f"[{kind.upper()}]"]
        free = max(free, last)
    return "".join(out) + text[free:]


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, with personal identifiers in ``text`` replaced by their kind.

    ``n_chars``, where there is one, is the new length.
    """
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = _found_by_context(plain, stored(plain.mapInArrow(_read, PAGE), "identifier-mentions"))
    found = found.groupBy("d").agg(F.collect_list(F.struct("k", "found")).alias("context_spans"))
    with_found = docs.join(found, docs["doc_id"] == found["d"], "left").select(*[docs[c] for c in docs.columns], "context_spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index("text")
            texts = []
            for text, more in zip(batch["text"].to_pylist(), batch["context_spans"].to_pylist()):
                spans = [f"{kind}:{a}:{b}" for a, b, kind in fixed_forms(text or "")]
                if more:
                    key = text_key(text or "")
                    spans += [span for held in more if held["k"] == key for span in held["found"]]
                texts.append(redact(text, spans) if spans else text)
            columns = [c if i != at else pa.array(texts, batch.schema.types[at]) for i, c in enumerate(batch.columns)]
            yield pa.record_batch(columns[:-1], names=batch.schema.names[:-1])

    clean = with_found.mapInArrow(run, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
