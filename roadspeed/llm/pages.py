"""Main text of web pages, found through the templates that a site's pages share.

A page's tokens are its elements, told apart by the elements around them, and
its blocks of text. Tokens that occur equally often on each page of a host form
an equivalence class. A class that holds elements and text is a piece of
template: wherever those elements stand, they hold that text. Classes nest as
their elements do on the page, and text inside an element of its own class is
taken out. What is left are the slots that the site fills anew for each page.

Occurrence vectors are compared by sums of hashes, so a host with a third of
all pages is counted by partial sums and never gathered.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.session import run_dir

#: A template shows on at least this many pages of different content.
LEAST_PAGES = 3

TAG = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][a-zA-Z0-9-]*))")
#: What ends a tag, or starts a quoted value in it.
TAG_PART = re.compile(r">|=\s*([\"'])")
#: Elements whose content isn't page text, with their closing tags.
UNREAD = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("script", "style", "noscript", "template", "textarea", "svg")}
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = {"br", "hr"}
BLOCKS = HEADINGS | VOID | {"address", "article", "blockquote", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "header", "hgroup", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
FRAME = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "select", "title"}
FRAME_NAMES = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|nav\w*|newsletter|popup|promo\w*|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Frame outside an article; inside one, only where links make up most of the text.
DOUBTFUL_NAMES = re.compile(r"(?:^|[\s_-])(?:banner|menu|notice|related)(?:$|[\s_-])", re.IGNORECASE)
#: Elements that matter; the others never hold blocks.
FOLLOWED = BLOCKS | FRAME | {"body"}
#: Elements of a page's head; any other opening tag ends it.
METADATA = {"base", "basefont", "bgsound", "link", "meta", "title"}
ROWS, CELLS = {"tbody", "tfoot", "thead", "tr"}, {"td", "th"}
CELL_BOUNDS = CELLS | {"caption", "table"}
ITEM_BOUNDS = FOLLOWED - {"address", "div", "p"}
#: What an opening tag ends although its closing tag is missing, and the elements that shield what is around them.
ENDED = {
    "li": ({"li"}, ITEM_BOUNDS), "dd": ({"dd", "dt"}, ITEM_BOUNDS), "dt": ({"dd", "dt"}, ITEM_BOUNDS),
    "td": (CELLS, {"table"}), "th": (CELLS, {"table"}), "tr": ({"caption", "tr"}, {"table"}),
    **dict.fromkeys(("tbody", "tfoot", "thead"), (ROWS | {"caption"}, {"table"})), **dict.fromkeys(HEADINGS, (HEADINGS, FOLLOWED)),
}
ENDS_P = (BLOCKS | FRAME) - ROWS - CELLS - {"br", "button", "caption", "head", "iframe", "select", "title"}
P_BOUNDS = CELL_BOUNDS | {"button"}
#: What shields outer elements from a closing tag, where it isn't ``CELL_BOUNDS``.
CLOSED = {"li": CELL_BOUNDS | {"ol", "ul"}, "body": set(), "head": set(), **dict.fromkeys(ROWS | CELLS | {"caption", "table"}, {"table"})}


class Element(NamedTuple):
    """An open element; ``before`` is what was read when an element with a doubtful name opened."""

    tag: str = ""
    path: int = 0
    skipped: bool = False
    in_article: bool = False
    before: tuple[int, int, int] | None = None


class Block(NamedTuple):
    text: str
    token: int
    in_article: bool
    is_title: bool
    in_template: bool


def _tag_end(html: str, at: int) -> int:
    """The position after the tag that ``at`` lies in, or -1 if the page ends first."""
    while part := TAG_PART.search(html, at):
        if part[1] is None:
            return part.end()
        # A quote that is never closed is an ordinary character.
        at = html.find(part[1], part.end()) + 1 or part.end()
    return -1


def events(html: str) -> Iterator[tuple[str, str, str]]:
    """Text, opening tags with their attributes, and closing tags in page order, without comments, scripts and styles.

    Each character is read a fixed number of times, also on broken pages.
    """
    at = 0
    while m := TAG.search(html, at):
        if m[1]:
            end = html.find("-->", m.end()) + 3
            end = end if end > 2 else len(html)
        else:
            end = html.find(">", m.end()) + 1 if m[2] else _tag_end(html, m.end())
            if end <= 0:
                break
        if m.start() > at:
            yield "text", html[at : m.start()], ""
        at = end
        tag = (m[4] or "").lower()
        if tag in UNREAD and not m[3]:
            if tag != "svg" or html[end - 2] != "/":
                close = UNREAD[tag].search(html, end)
                at = close.end() if close else len(html)
        elif tag:
            yield ("close" if m[3] else "open"), tag, html[m.end() : end - 1]
    if at < len(html):
        yield "text", html[at:], ""


def token(path: int, label: str) -> int:
    """A 64-bit name for an element or text inside the element ``path``."""
    return int.from_bytes(blake2b(f"{path} {label}".encode(), digest_size=8).digest(), "big", signed=True)


element_token = lru_cache(10_000)(token)


class Page:
    """A page's ``blocks`` of text outside its frame, and how often each of its ``elements`` occurs.

    Elements end where HTML ends them: at their closing tag, at a sibling that
    closes them implicitly, or with their parent. ``classes`` names the
    equivalence class of each token that belongs to the site's template.
    """

    def __init__(self, html: str, classes: dict[int, int] | None = None) -> None:
        self.blocks: list[Block] = []
        self.elements: Counter[int] = Counter()
        self._classes = classes or {}
        self._open_classes: Counter[int | None] = Counter()
        self._stack = [Element()]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._chars = self._linked = 0
        self._in_link = False
        for kind, value, attributes in events(html):
            if kind == "text":
                self._read(value)
            else:
                self._tag(kind, value, attributes)
        self._break()
        self._close(1)

    def _read(self, text: str) -> None:
        if self._stack[-1].tag == "head" and text.strip():
            self._close(len(self._stack) - 1)
        if not self._stack[-1].skipped:
            self._text.append(text)
            self._chars += len(text.strip())
            self._linked += len(text.strip()) if self._in_link else 0

    def _break(self) -> None:
        """End the current block of text."""
        text = " ".join(unescape("".join(self._text)).split())
        self._text.clear()
        if text:
            top = self._stack[-1]
            name = token(top.path, text)
            in_template = name in self._classes and self._open_classes[self._classes[name]] > 0
            self.blocks.append(Block(text, name, top.in_article, top.tag == "h1", in_template))

    def _close(self, at: int) -> None:
        """Close the open elements from place ``at`` of the stack."""
        while len(self._stack) > at:
            element = self._stack.pop()
            self._places[element.tag].pop()
            self._open_classes[self._classes.get(element.path)] -= 1
            if element.before:
                blocks, chars, linked = element.before
                if 2 * (self._linked - linked) > self._chars - chars:
                    del self.blocks[blocks:]

    def _end(self, tags: Iterable[str], bounds: Iterable[str]) -> bool:
        """Close the innermost open element of ``tags`` with all inside it, unless a bound shields it."""
        innermost = lambda names: max((self._places[n][-1] for n in names if self._places[n]), default=0)
        at = innermost(tags)
        if at == 0 or innermost(bounds) > at:
            return False
        self._close(at)
        return True

    def _tag(self, kind: str, tag: str, attributes: str) -> None:
        top = self._stack[-1]
        if tag == "a":
            self._in_link = kind == "open"
        if (tag not in FOLLOWED and top.tag != "head") or (top.tag == "title" and kind == "open" and tag != "body"):
            return
        if tag in BLOCKS and not top.skipped:
            self._break()
        if kind == "close":
            if tag == top.tag:
                self._close(len(self._stack) - 1)
            elif tag in FOLLOWED:
                self._end(HEADINGS if tag in HEADINGS else {tag}, CLOSED.get(tag, CELL_BOUNDS))
            return
        if top.tag in ("head", "title") and tag not in METADATA:
            self._end({"head"}, ())
        if tag in ENDS_P:
            self._end({"p"}, P_BOUNDS)
        if tag in ENDED:
            while self._end(*ENDED[tag]):
                pass
        if tag in FOLLOWED and tag not in VOID:
            self._open(tag, attributes)

    def _open(self, tag: str, attributes: str) -> None:
        top = self._stack[-1]
        found = [(name.lower(), a or b or c) for name, a, b, c in NAMES.findall(attributes)] if attributes else []
        skipped, before = top.skipped, None
        if not skipped and tag != "body":
            names = " ".join(value for _, value in found) if tag in BLOCKS else ""
            skipped = tag in FRAME or (tag == "header" and not top.in_article) or FRAME_NAMES.search(names) is not None
            if not skipped and DOUBTFUL_NAMES.search(names):
                skipped, before = not top.in_article, (len(self.blocks), self._chars, self._linked)
            if skipped:
                self._break()
        # Ids and numbers differ from page to page, so they don't tell elements apart.
        kinds = re.sub(r"\d+", "", " ".join(value for name, value in found if name != "id"))
        path = top.path if skipped else element_token(top.path, f"<{tag} {kinds}>")
        if not skipped:
            self.elements[path] += 1
        self._places[tag].append(len(self._stack))
        self._open_classes[self._classes.get(path)] += 1
        self._stack.append(Element(tag, path, skipped, top.in_article or tag in ("article", "main"), None if skipped else before))


def main_text(html: str, classes: dict[int, int] | None = None) -> str:
    """The text in a page's slots, one line for each block.

    Where articles hold most of it, only they and a title above them count. A
    page that is all template is a copy of its neighbours and stays whole.
    """
    blocks = Page(html, classes).blocks
    slots = [b for b in blocks if not b.in_template] or blocks
    articles = [b for b in slots if b.in_article]
    if 2 * sum(len(b.text) for b in articles) >= sum(len(b.text) for b in slots):
        titled = any(b.is_title for b in articles)
        slots = [b for b in slots if b.in_article or (b.is_title and not titled)]
    return "\n".join(b.text for b in slots)


def _tokens(pages: pa.Array) -> pa.Array:
    """How often each element and each block of text occurs on each page."""
    out = []
    for html in pages:
        page = Page(html.as_py() or "")
        texts = Counter(b.token for b in page.blocks)
        out.append([{"token": t, "times": n, "is_text": is_text} for counts, is_text in ((page.elements, False), (texts, True)) for t, n in counts.items()])
    return pa.array(out, pa.list_(pa.struct({"token": pa.int64(), "times": pa.int32(), "is_text": pa.bool_()})))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1))


def template_tokens(pages: DataFrame) -> DataFrame:
    """For each ``page`` (a hash of its address and content) that holds template text, the ``tokens`` of its template with their classes.

    Copies of an article on one host aren't a template: a class counts if its
    pages differ in their least or greatest text token, of which near copies
    share most. A 64-bit map of these tokens counts at least
    ``LEAST_PAGES`` only where as many differ.
    """
    folder = run_dir(pages.sparkSession, "templates")
    found = F.arrow_udf(_tokens, "array<struct<token:long,times:int,is_text:boolean>>")
    pages.select(F.xxhash64(host_of(F.col("url"))).alias("host"), F.xxhash64("url", "html").alias("page"), found("html").alias("tokens")).write.parquet(f"{folder}/tokens")
    stored = pages.sparkSession.read.parquet(f"{folder}/tokens")

    texts = F.transform(F.filter("tokens", lambda t: t["is_text"]), lambda t: t["token"])
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.coalesce(c, F.lit(0)), F.lit(64)).cast("int"))
    each = stored.select("host", "page", bit(F.array_min(texts)).alias("least"), bit(F.array_max(texts)).alias("greatest"), F.inline("tokens"))
    occurrence = F.xxhash64("page", "times")
    vectors = each.groupBy("host", "token", "is_text").agg(
        # Two sums of 31 bits each: they stay within a long for four billion pages.
        F.sum(F.shiftrightunsigned(occurrence, 33)).alias("high"), F.sum(occurrence.bitwiseAND(0x7FFFFFFF)).alias("low"),
        F.greatest(F.bit_count(F.bit_or("least")), F.bit_count(F.bit_or("greatest"))).alias("differing"),
    )
    # Tokens of one class stand on the same pages, so a class is no larger than a page.
    classes = vectors.where(F.col("differing") >= LEAST_PAGES).groupBy("host", "high", "low").agg(F.collect_list("token").alias("tokens"), F.bool_or("is_text").alias("text"), F.bool_and("is_text").alias("only_text"))
    template = classes.where("text and not only_text").select("host", F.xxhash64("high", "low").alias("class"), F.explode("tokens").alias("token"))
    each.select("host", "page", "token").join(template, ["host", "token"]).groupBy("page").agg(F.collect_set(F.struct("token", "class")).alias("tokens")).write.parquet(f"{folder}/template")
    return pages.sparkSession.read.parquet(f"{folder}/template")


def main_texts(pages: DataFrame) -> DataFrame:
    """Replace the ``text`` column of ``pages`` (``url``, ``html``) by each page's main text.

    Blocks are joined by line breaks, white space inside them becomes one
    space, and character references are decoded. NULL and empty pages give an
    empty text. Pages without a host are treated as one site. On a host with
    fewer than ``LEAST_PAGES`` different pages only names tell the frame.
    """

    def texts(html: pa.Array, template: pa.Array) -> pa.Array:
        classes = ({t["token"]: t["class"] for t in page.as_py() or ()} for page in template)
        return pa.array([main_text(h.as_py() or "", c) for h, c in zip(html, classes, strict=True)], pa.string())

    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != "text"]).alias("row")
    # The templates are written, so Spark knows their size and moves whole pages only if they are large.
    joined = pages.select(row, F.xxhash64("url", "html").alias("page")).join(template_tokens(pages), "page", "left")
    return joined.select("row.*", F.arrow_udf(texts, "string")(F.col("row.html"), "tokens").alias("text"))
