"""Main text of web pages, by wrappers inferred for each host.

Pages of one host mostly come from one template. Their streams of block tags and texts are aligned
one after another, level by level. Where a page departs from what is known so far, the wrapper
grows: a block that some pages lack becomes optional, blocks that recur become a repeated group,
and differing texts become a text slot. The result is a regular expression without
alternatives. What its slots hold over all pages shows where the articles are; each page is then
read through the wrapper of its host.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.session import materialize
from starfold.sources.tables import read_table

DEPTH = 100  # blocks nested deeper are read as text of the last level
KINDS = 40  # different blocks told apart within one block; beyond them, only tags count
STRINGS = 64  # most frequent strings kept for a slot
HOSTS = 500  # wrappers that a task holds at a time
FAN_IN = 64  # wrappers merged by a task
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.8  # a string on so many pages of a host belongs to the template
TEMPLATE_MOST = 0.2  # of an article's text; what recurs beyond that is a copied article
_ROWS = 200  # pages converted at a time

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|template|noscript|textarea|select|button|iframe|object|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)", re.S | re.I)
_LABEL = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output "
             "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
TRANSPARENT = set("html head body meta link base input source track param col embed area".split())
ENDS_EARLIER = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"td", "th", "tr"},
                "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Blocks that are never part of an article, by tag and by the words of their class, id and role.
NOISE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner comment comments disqus "
    "respond replies discussion cookie cookies consent notice alert newsletter subscribe subscription popup modal dialog "
    "sidebar aside complementary nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer contentinfo "
    "social share sharing related recommended search login signup toolbar skip".split())
# Site headers are left out, but an article's own header holds its title.
HEADER_TAGS, HEADER_WORDS = {"header"}, {"header", "masthead", "banner"}
ARTICLE_TAGS, ARTICLE_WORDS = {"article"}, {"articlebody"}


@lru_cache(1 << 14)
def _words(attributes: str) -> tuple[str, ...]:
    values = " ".join("".join(found) for found in _LABEL.findall(attributes))
    return tuple(sorted({w.lower() for w in _WORD.findall(values)} | {v.lower() for v in values.split() if v.isalpha()}))


class Block:
    """A block of a page or of a wrapper: its label, its texts and the blocks within it.

    A page's block keeps ``parts``, its texts and blocks in page order. A wrapper's keeps ``items``, one for
    each kind of inner block, and figures about the texts of all pages.
    """

    __slots__ = ("tag", "words", "parts", "items", "optional", "repeated", "joined", "chars", "linked", "strings", "keep")

    def __init__(self, tag: str, words: tuple[str, ...] = ()):
        self.tag, self.words, self.parts, self.items = tag, words, [], []
        self.optional = self.repeated = self.joined = self.keep = False
        self.chars = self.linked = 0
        self.strings: dict[int, int] = {}

    @property
    def noise(self) -> bool:
        return self.tag in NOISE_TAGS or not NOISE_WORDS.isdisjoint(self.words)

    def opening(self) -> str:
        """The tag of the first inner block."""
        inner = self.items or (p for p in self.parts if not isinstance(p, str))
        return next((i.tag for i in inner), "")

    def is_like(self, other: Block) -> bool:
        if self.tag != other.tag or self.words != other.words:
            return False
        return bool(self.words) or self.tag not in ("div", "section", "td") or self.opening() == other.opening()

    def find(self, block: Block, last: int) -> int:
        """The item that an inner block belongs to: the last one, a later or an earlier one; -1 if none."""
        places = [*range(max(last, 0), len(self.items)), *range(max(last, 0))]
        like = next((i for i in places if self.items[i].is_like(block)), -1)
        if like < 0 and len(self.items) >= KINDS:
            like = next((i for i in places if self.items[i].tag == block.tag and self.items[i].noise == block.noise), -1)
        return like

    def align(self, blocks: list[Block], first: bool) -> None:
        """Fit a stream of wrapper blocks to the items; ``first`` if there was no stream before."""
        last, met = -1, set()
        for block in blocks:
            at = self.find(block, last)
            if at < 0:  # a block not met so far
                at = last + 1
                block.joined |= at < len(self.items) and self.items[at].joined
                block.optional |= not first
                self.items.insert(at, block)
                met = {i + (i >= at) for i in met}
            else:
                if at == last:
                    self.items[at].repeated = True
                for i in range(at + 1, last + 1):  # back to an earlier block: all since then recur together
                    self.items[i].joined = True
                self.items[at].merge(block)
            met.add(at)
            last = at
        for i, item in enumerate(self.items):
            item.optional |= i not in met

    def merge(self, other: Block) -> None:
        for flag in ("optional", "repeated", "joined"):
            setattr(self, flag, getattr(self, flag) or getattr(other, flag))
        self.chars += other.chars
        self.linked += other.linked
        for string, n in other.strings.items():
            self.strings[string] = self.strings.get(string, 0) + n
        if len(self.strings) > STRINGS:  # the usual summary of frequent items: lower all counts alike
            cut = sorted(self.strings.values(), reverse=True)[STRINGS]
            self.strings = {s: n - cut for s, n in self.strings.items() if n > cut}
        self.align(other.items, first=False)

    def expression(self) -> str:
        """The wrapper as text: ``?`` optional, ``+`` repeated, ``#`` a text slot."""
        inner = "#" if self.chars else ""
        for at, item in enumerate(self.items):
            text = item.expression() + ("+" if item.repeated else "") + ("?" if item.optional else "")
            starts = not item.joined and at + 1 < len(self.items) and self.items[at + 1].joined
            ends = item.joined and (at + 1 == len(self.items) or not self.items[at + 1].joined)
            inner += ("(" if starts else "") + text + (")+" if ends else "")
        return f"<{'.'.join((self.tag, *self.words))}>{inner}</>"

    def dump(self) -> list:
        flags = self.optional | self.repeated << 1 | self.joined << 2 | self.keep << 3
        return [self.tag, self.words, flags, self.chars, self.linked, list(self.strings.items()),
                [i.dump() for i in self.items]]

    @classmethod
    def load(cls, data: list) -> Block:
        tag, words, flags, chars, linked, strings, items = data
        block = cls(tag, tuple(words))
        block.optional, block.repeated, block.joined, block.keep = (bool(flags >> i & 1) for i in range(4))
        block.chars, block.linked, block.strings = chars, linked, dict(strings)
        block.items = [cls.load(i) for i in items]
        return block


def parse(html: str) -> Block:
    """The blocks of a page; scripts, styles, controls and comments are left out, unclosed tags are closed."""
    root = Block("page")
    stack, link, deeper = [(root, False)], False, []
    for token in _TOKEN.finditer(html):
        text, tag = token["text"], token["tag"]
        top = stack[-1][0]
        if text is not None:
            top.parts.append(text)
            top.linked += len(text) if link else 0
            continue
        if tag is None:
            continue
        tag, ends = tag.lower(), bool(token["end"])
        if tag in INLINE:
            link = not ends if tag == "a" else link
        elif tag in ("br", "hr") or tag in TRANSPARENT:
            top.parts.append(" ")
        elif ends:
            if tag in deeper:
                del deeper[len(deeper) - 1 - deeper[::-1].index(tag):]
                top.parts.append(" ")
                continue
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0].tag == tag), 0)
            if at:
                link = stack[at][1]
                del stack[at:]
        else:
            while len(stack) > 1 and not deeper and (
                    stack[-1][0].tag == "p" or stack[-1][0].tag in ENDS_EARLIER.get(tag, ())):
                link = stack.pop()[1]
            if len(stack) >= DEPTH:
                deeper.append(tag)
                stack[-1][0].parts.append(" ")
                continue
            block = Block(tag, _words(token["attributes"]) if token["attributes"] else ())
            stack[-1][0].parts.append(block)
            stack.append((block, link))
    return root


def _texts(block: Block) -> Iterator[str | Block]:
    """A page block's inner blocks, and the texts between them with single spaces."""
    run: list[str] = []
    for part in [*block.parts, None]:
        if isinstance(part, str):
            run.append(part)
            continue
        text = " ".join(unescape("".join(run)).split()) if run else ""
        run = []
        if text:
            yield text
        if part is not None:
            yield part


def wrapper_of(page: Block) -> Block:
    """The wrapper of a single page: its own recurring blocks are folded."""
    wrapper = _fold(page)
    blocks = [wrapper]
    for block in blocks:  # grows while it is read
        block.strings = dict.fromkeys(block.strings, 1)  # a string counts once for a page
        blocks.extend(block.items)
    return wrapper


def _fold(block: Block) -> Block:
    folded, inner = Block(block.tag, block.words), []
    for part in _texts(block):
        if isinstance(part, str):
            folded.chars += len(part)
            folded.strings[xxhash.xxh3_64_intdigest(part)] = 1
        else:
            inner.append(_fold(part))
    folded.linked = min(block.linked, folded.chars)
    folded.align(inner, first=True)
    return folded


def _weight(block: Block, inside: bool) -> int:
    """Characters outside links and noise."""
    if _is_noise(block, inside):
        return 0
    return block.chars - block.linked + sum(_weight(i, inside or _is_article(block)) for i in block.items)


def _is_article(block: Block) -> bool:
    return block.tag in ARTICLE_TAGS or not ARTICLE_WORDS.isdisjoint(block.words)


def _is_noise(block: Block, inside: bool) -> bool:
    return block.noise or not inside and (block.tag in HEADER_TAGS or not HEADER_WORDS.isdisjoint(block.words))


def _articles(block: Block) -> Iterator[Block]:
    if not _is_noise(block, False):
        if _is_article(block):
            yield block
        else:
            for item in block.items:
                yield from _articles(item)


def _keep(block: Block, inside: bool, marked: bool) -> None:
    """Mark what belongs to the article. Where no markup names it, lists of links are menus."""
    menu = not marked and block.tag in ("ul", "ol", "li", "table") and 2 * _linked(block)[1] > _linked(block)[0]
    if not _is_noise(block, inside) and not menu:
        block.keep = True
        for item in block.items:
            _keep(item, True, marked)


def _linked(block: Block) -> tuple[int, int]:
    inner = [_linked(i) for i in block.items]
    return block.chars + sum(i[0] for i in inner), block.linked + sum(i[1] for i in inner)


def _has_title(block: Block) -> bool:
    return block.tag == "h1" or any(_has_title(i) for i in block.items if not _is_noise(i, False))


def find_article(wrapper: Block, pages: int) -> Block:
    """Mark the blocks of a wrapper that hold the articles, and leave only the template's strings.

    That is what the markup names as article, if it holds a third of the text. Otherwise it is the smallest block
    with most of the text and the title.
    """
    total = _weight(wrapper, False)
    named = [a for a in _articles(wrapper) if _weight(a, True)]
    marked = bool(named) and 3 * sum(_weight(a, True) for a in named) >= total
    if not marked:
        at = wrapper
        while at.items:
            inner = max(at.items, key=lambda i: _weight(i, False))
            others = [i for i in at.items if i is not inner and not _is_noise(i, False)]
            if not inner.items or 10 * _weight(inner, False) < 7 * _weight(at, False) or any(map(_has_title, others)):
                break
            at = inner
        named = [at]
    for article in named:
        _keep(article, True, marked)

    def leave_template(block: Block) -> None:
        least = max(TEMPLATE_PAGES, TEMPLATE_SHARE * pages)
        block.strings = {} if block.tag in HEADINGS else {s: n for s, n in block.strings.items() if n >= least}
        for item in block.items:
            leave_template(item)

    leave_template(wrapper)
    return wrapper


def read_article(page: Block, wrapper: Block) -> str:
    """The texts of a page that its wrapper marks, in page order, joined by spaces."""
    found: list[tuple[str, bool]] = []

    def read(block: Block, known: Block) -> None:
        last = -1
        for part in _texts(block):
            if isinstance(part, str):
                if known.keep:
                    found.append((part, bool(known.strings) and xxhash.xxh3_64_intdigest(part) in known.strings))
            else:
                at = known.find(part, last)
                if at >= 0:
                    last = at
                    read(part, known.items[at])

    read(page, wrapper)
    recurring = sum(len(text) for text, template in found if template)
    if recurring > TEMPLATE_MOST * sum(len(text) for text, _ in found):
        return " ".join(text for text, _ in found)
    return " ".join(text for text, template in found if not template)


def _host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host: host, pages, wrapper (marked by :func:`find_article`)."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list] = {}
        part = TaskContext.get().partitionId()

        def rows() -> pa.RecordBatch:
            dumps = [json.dumps(w.dump()) for _, w in known.values()]
            return pa.RecordBatch.from_arrays(
                [pa.array(list(known), pa.string()), pa.array([part] * len(known), pa.int64()),
                 pa.array([n for n, _ in known.values()], pa.int64()), pa.array(dumps, pa.string())],
                ["host", "part", "pages", "wrapper"])

        for batch in batches:
            for at in range(batch.num_rows):
                host, wrapper = batch.column(0)[at].as_py(), wrapper_of(parse(batch.column(1)[at].as_py()))
                if host in known:
                    known[host][0] += 1
                    known[host][1].merge(wrapper)
                else:
                    if len(known) >= HOSTS:
                        yield rows()
                        known.clear()
                    known[host] = [1, wrapper]
        if known:
            yield rows()

    def merge(group: pa.Table) -> pa.Table:
        rows = sorted(group.select(["part", "pages", "wrapper"]).to_pylist(), key=lambda r: (r["part"], r["wrapper"]))
        whole = Block.load(json.loads(rows[0]["wrapper"]))
        for row in rows[1:]:
            whole.merge(Block.load(json.loads(row["wrapper"])))
        return pa.table({"host": [group["host"][0].as_py()], "part": pa.array([rows[0]["part"] // FAN_IN], pa.int64()),
                         "pages": pa.array([sum(r["pages"] for r in rows)], pa.int64()),
                         "wrapper": [json.dumps(whole.dump())]})

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = [json.dumps(find_article(Block.load(json.loads(w)), n).dump())
                      for n, w in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(marked, pa.string())], batch.schema.names)

    fields = "host string, part long, pages long, wrapper string"
    found = materialize(pages.select("host", "html").mapInArrow(infer, fields), "page-wrappers")
    parts = (found.agg(F.max("part")).first()[0] or 0) + 1
    while True:  # each round merges up to FAN_IN neighbouring tasks' wrappers of a host
        found = found.groupBy("host", F.expr(f"part div {FAN_IN}").alias("_group")).applyInArrow(
            lambda key, group: merge(group), fields)
        if parts <= FAN_IN:
            break
        parts = -(-parts // FAN_IN)
    return materialize(found.select("host", "pages", "wrapper").mapInArrow(
        mark, "host string, pages long, wrapper string"), "host-wrappers")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: page_id, url and ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left out. Character references
    are decoded; white space within a block becomes one space, and blocks are joined by one space.
    A page without an article, with null or empty html, gives an empty text. Pages without a url are taken for one
    host. A page that its host's wrapper finds nothing in is read on its own. Repeated
    rows give repeated results; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    wrappers = _host_wrappers(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = lru_cache(64)(lambda wrapper: Block.load(json.loads(wrapper)))
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part, texts = batch.slice(at, _ROWS), []
                for html, wrapper in zip(part.column(2), part.column(3)):
                    page = parse(html.as_py())
                    texts.append(read_article(page, load(wrapper.as_py()))
                                 or read_article(page, find_article(wrapper_of(page), 1)))
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    # Few hosts' wrappers are broadcast, by the size of their file; many are joined by host, with skewed hosts split.
    joined = pages.join(wrappers.drop("pages"), "host").select("page_id", "url", "html", "wrapper")
    schema = joined.select("page_id", "url", F.lit("").alias("text")).schema
    return joined.mapInArrow(run, schema)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
