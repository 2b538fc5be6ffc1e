"""Main text of web pages, without the template that their site repeats.

Each page becomes a list of text blocks, each with the element subtrees it lies
in. Spark counts by hash on how many pages of a host every subtree recurs;
subtrees that recur on many of them are template and go with all their blocks.
Elements that say themselves that they are furniture, such as menus and forms,
always go. An ``article`` or ``main`` element is the page's own statement of its
content: nothing in it is template, unless the element as a whole recurs.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.session import new_run_dir

#: A subtree is template if it is on this many pages of its host and on this share of them.
MIN_PAGES, MIN_SHARE = 5, 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?(?=[\s/>]|$)", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_CONTENT = {"article", "main"}
_FURNITURE = set("nav footer aside form head title button select dialog menu".split())
#: Whole classes, ids and roles that mark furniture; ``share-enabled`` or ``no-sidebar`` don't. Those of
#: comments go for all that is inside, the others not for an article or a page's main part.
_COMMENTS = {"comment", "comments"}
_MARKS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies dialog footer login menu modal nav navbar navigation newsletter notice notices popup promo
    related search share sidebar signup social sponsor sponsored subscribe widget""".split())
#: Elements that end when one of the same kind begins.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
#: Blocks that can't stand in a paragraph, and so end one that is open.
_ENDS_PARAGRAPH = _BLOCKS - {"html", "body"}


class _Element:
    __slots__ = ("name", "furniture", "marked", "content", "parent", "hash")

    def __init__(self, name: str, parent: _Element | None, attributes: str = ""):
        self.name, self.parent, self.hash = name, parent, xxhash.xxh64(name)
        self.content = name in _CONTENT or (parent is not None and parent.content)
        self.furniture = ((parent is not None and parent.furniture) or name in _FURNITURE
                          or (name == "header" and not self.content))
        holds_article = name in _CONTENT and not parent.content
        self.marked = parent is not None and parent.marked and not holds_article
        if attributes and name not in ("html", "body"):
            for key, value in _ATTRIBUTE.findall(attributes):
                key, names = key.lower(), set(value.strip("\"'").lower().split())
                self.furniture |= key == "hidden" or (key == "aria-hidden" and "true" in names) or not _COMMENTS.isdisjoint(names)
                self.marked |= not holds_article and not _MARKS.isdisjoint(names)

    @property
    def dropped(self) -> bool:
        return self.furniture or self.marked


def page_blocks(page: str) -> list[tuple[str, bool, list[_Element]]]:
    """The text blocks of a page in order, each with whether it is declared
    content and with the elements around it; furniture is left out."""
    top = _Element("", None)
    at, blocks, words, holder, done = top, [], [], top, 0

    def end_block() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            element = holder
            while element is not None:
                element.hash.update("\n" + text)
                element = element.parent
            if not holder.dropped:
                blocks.append((text, holder.content, holder))

    def add(text: str) -> None:
        nonlocal holder
        if text:
            if at.dropped != holder.dropped:
                end_block()
            if not words:
                holder = at
            words.append(html.unescape(text))

    for token in _TOKEN.finditer(page):
        add(page[done:token.start()])
        done = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            end_block()
        if token[2]:
            element = at
            while element is not top and element.name != name:
                element = element.parent
            if element is not top:
                if element.dropped != element.parent.dropped:
                    end_block()
                at = element.parent
        elif name in _VOID:
            words.append(" ")
        else:
            element = at
            closes = _SIBLINGS.get(name, set()) | ({"p"} if name in _ENDS_PARAGRAPH else set())
            while element is not top and (element.name in closes or element.name not in _BLOCKS):
                if element.name in closes:
                    at = element.parent
                    break
                element = element.parent
            at = _Element(name, at, token[4])
            if name in _BLOCKS:
                holder = at
    add(page[done:])
    end_block()
    found = []
    for text, content, element in blocks:
        around = []
        while element is not None and element.name not in ("", "html", "body"):
            around.append(element)
            element = element.parent
        found.append((text, content, around))
    return found


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different subtrees with text on each page, by their hashes."""
    for batch in batches:
        found = [sorted({x.hash.intdigest() - (1 << 63) for _, _, around in page_blocks(page.as_py() or "") for x in around})
                 for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.list_(pa.int64()))], ["host", "trees"])


def _own_text(page: str, template: set[int]) -> str:
    """Join the blocks that aren't template.

    A page that is template as a whole is a copy of others, and its declared
    content is its text.
    """
    own, declared = [], []
    for text, content, around in page_blocks(page):
        recurs = [x.hash.intdigest() - (1 << 63) in template for x in around] if template else []
        if not any(recurs) or any(x.name in _CONTENT and not again for x, again in zip(around, recurs)):
            own.append(text)
        elif content:
            declared.append(text)
    return "\n\n".join(own or declared)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = [_own_text(page.as_py() or "", set(template.as_py() or ()))
                     for page, template in zip(part.column("html"), part.column("template"))]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page, from its whole ``html``.

    Takes ``page_id, url, html``. Returns a row per input row: ``page_id``,
    ``url``, ``text`` and ``n_chars``. Character references are decoded, white
    space within a block is one space, and blocks are joined by an empty line.

    A null or empty page has an empty text. Pages with a null url count as one
    host; pages that repeat each count. A host has few template subtrees, as each
    is on a good share of its pages.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("host", host)
    trees = pages.select("host", "html").mapInArrow(_subtrees, "host string, trees array<long>")
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    template = (trees.select("host", F.explode("trees").alias("tree")).groupBy("host", "tree").agg(F.count("*").alias("n"))
                .where(F.col("n") >= MIN_PAGES).join(sizes, "host").where(F.col("n") >= MIN_SHARE * F.col("pages"))
                .groupBy("host").agg(F.collect_list("tree").alias("template")))
    # Read back from files, the table has a known size, and pages are only shuffled if it is large.
    folder = new_run_dir(pages.sparkSession, "template")
    template.write.parquet(f"{folder}/subtrees")
    joined = pages.join(pages.sparkSession.read.parquet(f"{folder}/subtrees"), "host", "left")
    return (joined.select("page_id", "url", "html", "template").mapInArrow(_extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
