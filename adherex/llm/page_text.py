"""Extracts the main text of web pages by ratios of text to tag paths.

Each block of text lies at the end of a path of tags from the page's root.
Over all pages, content paths hold long blocks with much punctuation, while
menus and notices hold short ones.  A path's ratio is smoothed with that of its
neighbours under the same parent, fused with their punctuation, and compared
with a threshold.  Blocks on the paths that pass are the page's text, and so are
short ones, such as list items, below an element that holds paragraphs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adherex.llm.storage import stored

# A path is content when its fused ratio is this share of the corpus's mean over text.
THRESHOLD = 0.1
# At this share it holds an article's paragraphs, even if an element's name tells otherwise.
RICH = 0.5
PAGE_PATHS = "page string, paths array<struct<path: string, n: long, chars: long, marks: long>>"

# Elements that start and end a block of text.
BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
SKIPPED_TAGS = set(
    "aside audio canvas dialog footer head iframe nav noscript object script select style svg template "
    "textarea title video".split()
)
# Words in a class, id or role that tell the same, unless the element holds the page's article.
SKIPPED_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "discussion feedback footer gdpr guestbook masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promoted reactions related replies respond responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Longer names of places for readers' comments, such as commentlist.
COMMENTS = re.compile(r"\b(?:user|reader)?comments?(?:list|area|form|box|section|thread|wrap|wrapper|container|body|text|s)\b")
# Elements that an opening tag closes if they are still open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WHITE = re.compile(r"\s+")
NAME = re.compile(r"[a-z]+")
# Names such as has-sidebar or no-comments tell what is in an element or missing, not what it is.
HOLDS = re.compile(r"(?<!\S)(?:has|hide|no|with|without)[-_]\S+")
ARTICLE = re.compile(r"(?:^|>)article\b")
PUNCTUATION = re.compile(r"[.,;:!?…。，；：！？]")


class Element:
    """An element: its tag, its step in paths, and whether its tag or its name tells that it holds no article."""

    __slots__ = ("parent", "tag", "step", "skipped", "aside")

    def __init__(self, parent: Element | None, tag: str, step: str, skipped: bool, aside: bool):
        self.parent, self.tag, self.step, self.skipped, self.aside = parent, tag, step, skipped, aside

    def in_aside_line(self) -> bool:
        """Whether an inline element here is no part of the text around it."""
        element = self
        while element and element.tag not in BLOCK_TAGS:
            if element.aside:
                return True
            element = element.parent
        return False

    def in_button(self) -> bool:
        element = self
        while element and element.tag not in BLOCK_TAGS:
            if element.tag == "button":
                return True
            element = element.parent
        return False

    def path(self) -> str:
        """Steps from the root, with ``!`` before those named as no article; other inline elements do not count."""
        steps, element = [], self
        while element:
            if element.aside or element.tag in BLOCK_TAGS:
                steps.append("!" * element.aside + element.step)
            element = element.parent
        return ">".join(reversed(steps))


class Blocks(HTMLParser):
    """Collects a page's text blocks with the paths they lie on."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.parts: list[tuple[Element | None, str]] = []
        self.found: list[list[tuple[Element | None, str]]] = []
        self.articles: set[str] = set()

    def end_block(self) -> None:
        if self.parts:
            self.found.append(self.parts)
        self.parts = []

    def pop_to(self, depth: int) -> None:
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            closes = CLOSED_BY.get(tag, set()) | {"p"}
            for depth in range(len(self.open) - 1, -1, -1):
                name = self.open[depth].tag
                if name in closes:
                    self.pop_to(depth)
                    break
                if name in BLOCK_TAGS and not (tag in ("td", "th", "tr") and name in ("td", "th")):
                    break
        elif tag == "br":
            self.handle_data(" ")
        if tag in EMPTY_TAGS:
            return
        told = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        names = NAME.findall(told)
        inside_article = any(e.tag in ("article", "main") for e in self.open)
        skipped = tag in SKIPPED_TAGS or (tag == "header" and not inside_article) or (bool(self.open) and self.open[-1].skipped)
        itself = HOLDS.sub("", told)
        # A form can be put around a whole page, so it is judged like an element named as no article.
        aside = tag == "form" or not SKIPPED_NAMES.isdisjoint(NAME.findall(itself)) or bool(COMMENTS.search(itself))
        if tag in ("article", "main") and not (skipped or aside or tag in self.articles):
            # What holds the page's article is no menu, whatever its name.
            self.articles.add(tag)
            for element in self.open:
                element.aside = False
        aside &= tag not in ("html", "body", "article", "main")
        self.open.append(Element(self.open[-1] if self.open else None, tag, ".".join([tag, *names]), skipped, aside))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                self.pop_to(depth)
                return
            if tag not in BLOCK_TAGS and self.open[depth].tag in BLOCK_TAGS:
                return

    def handle_data(self, data: str) -> None:
        element = self.open[-1] if self.open else None
        if not (element and element.skipped):
            self.parts.append((element, data))


def text_blocks(html: str) -> list[tuple[str, str]]:
    """Path and text of each block outside of elements whose tag never holds an article."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    blocks = []
    for parts in parser.found:
        parts = [(element, data) for element, data in parts if not (element and element.in_aside_line())]
        # A button belongs to the text only in the middle of it.
        running = [i for i, (element, data) in enumerate(parts) if data.strip() and not (element and element.in_button())]
        parts = parts[running[0] : running[-1] + 1] if running else []
        text = WHITE.sub(" ", "".join(data for _, data in parts)).strip()
        if text:
            blocks.append((parts[0][0].path() if parts[0][0] else "", text))
    return blocks


def asides(path: str) -> int:
    """How many elements on a path are named as no article."""
    return f">{path}".count(">!")


def in_article(path: str) -> bool:
    return bool(ARTICLE.search(path))


def _read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks, characters and punctuation marks on each path of every page, by first place."""
    path = pa.struct([("path", pa.string()), ("n", pa.int64()), ("chars", pa.int64()), ("marks", pa.int64())])
    for batch in batches:
        pages = []
        for html in batch["html"].to_pylist():
            totals: dict[str, list[int]] = {}
            for name, text in text_blocks(html or ""):
                held = totals.setdefault(name, [0, 0, 0])
                held[0] += 1
                held[1] += len(text)
                held[2] += len(PUNCTUATION.findall(text))
            pages.append([{"path": name, "n": n, "chars": chars, "marks": marks} for name, (n, chars, marks) in totals.items()])
        yield pa.record_batch([batch["page"], pa.array(pages, pa.list_(path))], names=["page", "paths"])


def _elements_above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the elements above each path, and those whose text the path's blocks are: its parent and all articles.

    The root, ``html`` and ``body`` are left out, as they hold menus too; so is what lies above an element named as no article.
    """
    for batch in batches:
        above, within = [], []
        for path in batch["path"].to_pylist():
            key, elements, articles = hashlib.blake2b(digest_size=16), [], []
            for step in path.split(">")[:-1]:
                key.update(f"{step}>".encode())
                tag = step.split(".")[0]
                if tag.startswith("!"):
                    elements, articles = [], []
                if tag not in ("html", "body"):
                    elements.append(key.hexdigest())
                    if tag == "article":
                        articles.append(elements[-1])
            above.append(elements)
            within.append(list({*articles, *elements[-1:]}))
        lists = [pa.array(column, pa.list_(pa.string())) for column in (above, within)]
        yield pa.record_batch([*batch.columns, *lists], names=[*batch.schema.names, "above", "within"])


def content_paths(paths: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every ``path`` that holds main text, by its own ratio or an element above it, and whether it is ``rich`` in it.

    ``paths`` has the blocks ``n``, characters ``chars`` and punctuation ``marks`` on each path of each page.
    """
    sums = lambda prefix="": [F.sum(c).alias(prefix + c) for c in ("n", "chars", "marks")]
    paths = stored(paths.groupBy("path").agg(*sums()), "tag-paths")
    paths = paths.withColumn("parent", F.regexp_replace("path", ">?[^>]*$", ""))
    near = paths.groupBy("parent").agg(*sums("near_"))
    mean = lambda c: (F.col(c) / F.col("n") + F.col(f"near_{c}") / F.col("near_n")) / 2
    fused = paths.join(near, "parent").select("path", "chars", F.sqrt(mean("chars") * (1 + mean("marks"))).alias("ratio"))
    columns = "path string, chars long, ratio double, above array<string>, within array<string>"
    fused = stored(fused.mapInArrow(_elements_above, columns), "path-ratios")
    aside = F.col("path").rlike("(^|>)!")
    by_text = F.sum(F.col("ratio") * F.col("chars")) / F.sum("chars")
    average = fused.where(~aside).agg(by_text).first()[0] or fused.agg(by_text).first()[0] or 0.0
    rich = F.col("ratio") >= RICH * average
    own = fused.where(rich | ~aside & (F.col("ratio") >= threshold * average)).select("path", rich.alias("rich"))
    holders = fused.select("chars", "ratio", F.explode("within").alias("element")).groupBy("element").agg(by_text.alias("ratio"))
    below = fused.select("path", F.explode("above").alias("element")).join(holders.where(rich), "element", "left_semi")
    return own.unionByName(below.select("path", F.lit(False).alias("rich"))).groupBy("path").agg(F.max("rich").alias("rich"))


def main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The main text of every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns
    them with ``text`` in place of ``html``: blocks in page order, white space
    within them made single spaces, joined by line feeds.  It is empty for null,
    empty or broken pages without content.  Repeated rows each get their text.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    pages = pages.withColumn("page", F.md5(F.concat_ws(" ", "page_id", "html")))
    read = stored(pages.select("page", "html").mapInArrow(_read_paths, PAGE_PATHS), "page-paths")
    paths = read.select("page", F.posexplode("paths").alias("place", "p")).select("page", "place", "p.*")
    # Paths that most pages have make skewed partitions, which Spark splits in this join.
    content = paths.select("page", "place", "path").join(content_paths(paths, threshold), "path")
    content = content.groupBy("page").agg(F.collect_set(F.struct("place", "rich")).alias("content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, content in zip(batch["html"], batch["content"].to_pylist()):
                blocks = text_blocks(html.as_py()) if content else []
                paths = list(dict.fromkeys(path for path, _ in blocks))
                known = {paths[c["place"]]: c["rich"] for c in content or []}
                # Elements named as no article count only where the page has no paragraphs outside of them.
                depth = min((asides(path) for path, rich in known.items() if rich), default=0)
                blocks = [(path, text) for path, text in blocks if path in known and asides(path) <= depth]
                # Comments follow the article, whatever they are called.
                ends = [i for i, (path, _) in enumerate(blocks) if known[path] and in_article(path)]
                texts.append("\n".join(text for i, (path, text) in enumerate(blocks) if not ends or i <= ends[-1] or in_article(path)))
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    judged = pages.join(content.hint("shuffle_hash"), "page", "left").select("page_id", "url", "html", "content")
    return judged.mapInArrow(run, "page_id long, url string, text string")
