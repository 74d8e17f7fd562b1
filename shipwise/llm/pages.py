"""Main text of web pages.

Markup that names its role goes first: navigation, notices, adverts, forms and
the like.  What stays is compared with the other pages of the host:

* Where an article or main element marks the text, blocks that nearly all of
  the host's articles repeat are notices without a name, and go as a whole.
* Elsewhere, the suffixes of the word streams are grouped by their first words.
  Runs that several distinct pages repeat are boilerplate, and what no run
  covers is the page's text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.llm.frames import small_side
from shipwise.session import cut_lineage

# Elements that don't end the block of text around them.
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big button canvas cite code data datalist del dfn em embed font i iframe img input ins "
    "kbd label link map mark meta meter noscript object output picture progress q rp rt ruby s samp script select small "
    "source span strike strong style sub sup svg template textarea time track tt u var video wbr".split()
)
# Start tags that end an open element whose end tag may be left out.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "caption"),
    "option": ("option",), "optgroup": ("optgroup", "option"), "a": ("a",), "button": ("button",),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ("tbody", "thead", "tfoot", "tr", "caption")),
}
# Elements that a tag inside them can't end an element around them from.
BOUNDS = ("caption", "object", "table", "td", "template", "th")
LIST_BOUNDS = (*BOUNDS, "article", "aside", "blockquote", "dl", "main", "menu", "nav", "ol", "section", "ul")
BOUNDS_OF = {
    "table": (), **dict.fromkeys(("caption", "tbody", "td", "tfoot", "th", "thead", "tr"), ("table",)),
    **dict.fromkeys(("dd", "dt", "li"), LIST_BOUNDS), "p": (*BOUNDS, "button", "noscript", "select", "svg"),
}
# What may stand in the head; anything else ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
# Elements that have no content and no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no article text.
REMOVED = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe map menu nav noscript object select script style "
    "svg template textarea title video".split()
)
# Names in class, id or role of parts around an article.
REMOVED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo "
    "promotion related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
# Words that such names are extended with, as in "site-footer" or "comment-list".
# With any other word a name says something else: "has-sidebar", "category-social".
NAME_PARTS = frozenset(
    "area bar block bottom box button buttons container content form global header icons inner item items left link links "
    "list main page panel post posts primary right secondary section signup site slot top unit wrap wrapper".split()
)

# Runs of this many words on this many distinct pages of a host are boilerplate.
RUN_WORDS, RUN_PAGES = 8, 3
# Blocks of an article are notices if this share of the host's distinct articles
# repeats them, and this many at least.  Quotes and copied passages are rarer.
NOTICE_SHARE, NOTICE_PAGES = 0.9, 10


def _is_named(names: list[set[str]], listed: frozenset[str]) -> bool:
    """Whether a whole name, given by its words, is one of those listed."""
    return any(words & listed and words <= listed | REMOVED_NAMES | NAME_PARTS for words in names)


@dataclass
class _Article:
    """An article element that stands in no other one."""

    holder: _Element  # the element it stands in
    number: int
    removed: bool
    comment: bool
    heading: bool = False  # holds the page's first main heading
    size: int = 0


class _Element(NamedTuple):
    tag: str
    removed: bool
    place: str
    holder: _Element | None = None
    number: int = 0
    removed_by_tag: bool = False
    comment: bool = False
    article: _Article | None = None


class _Reader(HTMLParser):
    """Collects the blocks of a page, apart by where they stand.

    Elements whose numbers are in ``spared`` aren't removed for their names.
    """

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.spared, self.number, self.headings = spared, 0, 0
        self.articles: list[_Article] = []
        self.open = [_Element("", False, "page")]
        self.levels: defaultdict[str, list[int]] = defaultdict(list)  # of open elements, by tag
        self.block_levels = [0]
        self.blocks: dict[str, list[str]] = {"page": []}
        self.parts: list[str] = []
        self.place = "page"  # where the parts stand

    def flush(self) -> None:
        """End the current block."""
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks[self.place].append(text)
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD:
            self._close(self._level("head"))
        if tag == "br":
            if not self.open[-1].removed:
                self.parts.append(" ")
            return
        for ended in ENDS.get(tag, ()) if tag in INLINE else (*ENDS.get(tag, ()), "p"):
            if level := self._level(ended):
                self._close(level)
        if tag not in INLINE and not self.open[-1].removed:
            self.flush()
        if tag in VOID:
            return
        self.number += 1
        holder = self.open[-1]
        _, removed, place, _, _, by_tag, comment, article = holder
        names = [set(re.findall("[a-z]+", w)) for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()]
        by_tag = by_tag or tag in REMOVED or tag == "header" and place == "page"
        if names and tag not in ("html", "body", "main"):
            comment = comment or _is_named(names, COMMENT_NAMES)
            around = REMOVED_NAMES | {"header"} if place == "page" else REMOVED_NAMES
            removed = removed or self.number not in self.spared and _is_named(names, around)
        removed = removed or by_tag
        if tag == "article" and not article and not by_tag:
            article = _Article(holder, self.number, removed, comment)
            self.articles.append(article)
        if tag == "h1" and not by_tag:
            self.headings += 1
            if article and self.headings == 1:
                article.heading = True
        if not removed and (tag == "article" or tag == "main" and place == "page"):
            place = tag
            self.blocks.setdefault(tag, [])
        self.levels[tag].append(len(self.open))
        if tag not in INLINE:
            self.block_levels.append(len(self.open))
        self.open.append(_Element(tag, removed, place, holder, self.number, by_tag, comment, article))

    def handle_endtag(self, tag: str) -> None:
        if level := self._level(tag):
            self._close(level)
        elif tag not in INLINE and not self.open[-1].removed:
            self.flush()

    def _level(self, tag: str) -> int:
        """Level of the open element that a tag ends here; 0 if there is none.

        Inline elements don't end the blocks inside them.
        """
        level = self.levels[tag][-1] if self.levels[tag] else 0
        if tag in INLINE and tag not in REMOVED:
            return level if level > self.block_levels[-1] else 0
        bounds = (self.levels[b][-1] for b in BOUNDS_OF.get(tag, BOUNDS) if b != tag and self.levels[b])
        return level if level > max(bounds, default=0) else 0

    def _close(self, level: int) -> None:
        """End an element and all that is open inside it."""
        ends_block = self.open[level].tag not in INLINE
        while len(self.open) > level:
            self.levels[self.open.pop().tag].pop()
        while self.block_levels[-1] >= level:
            self.block_levels.pop()
        if ends_block and not self.open[-1].removed:
            self.flush()

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close(self._level("head"))
        element = self.open[-1]
        if element.article and not element.removed_by_tag:
            element.article.size += len(data.strip())
        if not element.removed:
            self.parts.append(data)
            self.place = element.place

    def text_blocks(self) -> list[str]:
        return next(self.blocks[place] for place in ("article", "main", "page") if place in self.blocks)

    def lost_article(self) -> frozenset[int]:
        """The page's main article and the elements around it, if a name has
        removed it: the article with the main heading, or else the longest
        one that is no reader's comment, if it is longer than what stays."""
        able = [a for a in self.articles if a.heading or not a.comment]
        main = max(able, key=lambda a: (a.heading, a.size), default=None)
        if main and main.removed and (main.heading or main.size > sum(map(len, self.text_blocks()))):
            around, element = {main.number}, main.holder
            while element:
                around.add(element.number)
                element = element.holder
            return frozenset(around)
        return frozenset()


def _read(html: str, spared: frozenset[int] = frozenset()) -> _Reader:
    reader = _Reader(spared)
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader


def page_blocks(html: str) -> list[str]:
    """Blocks of text in page order: of the article, else of the main
    element, else of the whole page."""
    last = html.rfind("<")
    if last >= 0 and ">" not in html[last:] and re.match(r"<[A-Za-z/!?]", html[last:]):
        html = html[:last]  # the page was cut off inside a tag
    reader = _read(html)
    if spared := reader.lost_article():
        reader = _read(html, spared)
    return reader.text_blocks()


def block_key(block: str) -> int | None:
    """A hash of a whole block.  Blocks of fewer words than a run, such as the
    headings that a host's articles share, have none."""
    return xxhash.xxh3_64_intdigest(block) - 2**63 if block.count(" ") >= RUN_WORDS - 1 else None


@F.arrow_udf(T.ArrayType(T.LongType()))
def block_keys(html: pa.Array) -> pa.Array:
    pages = ({block_key(block): None for block in page_blocks(page or "")} for page in html.to_pylist())
    return pa.array([[key for key in page if key is not None] for page in pages], pa.list_(pa.int64()))


def without_notices(blocks: list[str], notices: set[int]) -> list[str]:
    """The blocks that are no notices.  Where notices would be the larger part,
    the host's pages are versions of one article, and all blocks stay."""
    kept = [block for block in blocks if block_key(block) not in notices]
    return kept if 2 * sum(map(len, kept)) >= sum(map(len, blocks)) else blocks


@F.arrow_udf(T.StringType())
def article_text(html: pa.Array, notices: pa.Array) -> pa.Array:
    return pa.array([
        "\n".join(without_notices(page_blocks(page or ""), set(keys or ())))
        for page, keys in zip(html.to_pylist(), notices.to_pylist())
    ], pa.string())


def run_keys(block: str) -> list[int]:
    """A hash of the first words of every suffix of a block; a block of fewer
    words than a run is one run."""
    words = block.split()
    return [
        xxhash.xxh3_64_intdigest(" ".join(words[i:i + RUN_WORDS])) - 2**63
        for i in range(max(1, len(words) - RUN_WORDS + 1))
    ]


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [page_blocks(page or "") for page in batch.column("html").to_pylist()]
        keys = [sorted({key for block in page for key in run_keys(block)}) for page in blocks]
        content = [xxhash.xxh3_64_intdigest("\n".join(page)) - 2**63 for page in blocks]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("row_id", "page_id", "url")), pa.array(blocks, pa.list_(pa.string())),
             pa.array(keys, pa.list_(pa.int64())), pa.array(content, pa.int64())],
            ["row_id", "page_id", "url", "blocks", "keys", "content"],
        )


@F.arrow_udf(T.StringType())
def unique_text(blocks: pa.Array, repeated: pa.Array) -> pa.Array:
    return pa.array([
        "\n".join(filter(None, (unique_runs(block, set(keys or ())) for block in page)))
        for page, keys in zip(blocks.to_pylist(), repeated.to_pylist())
    ], pa.string())


def unique_runs(block: str, repeated: set[int]) -> str:
    """The words of a block that no repeated run covers."""
    words = block.split()
    keep = np.ones(len(words), bool)
    for i, key in enumerate(run_keys(block)):
        if key in repeated:
            keep[i:i + RUN_WORDS] = False
    return " ".join(word for word, kept in zip(words, keep) if kept)


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def host_notices(pages: DataFrame) -> DataFrame:
    """Keys of the notices in each host's articles: ``host, notices`` (an array).

    Articles with the same blocks count as one.  At most (blocks per article) /
    ``NOTICE_SHARE`` blocks of a host can be notices, so the arrays stay short
    however many pages a host has.
    """
    articles = cut_lineage(pages.select(_host().alias("host"), block_keys("html").alias("keys")).distinct())
    totals = articles.groupBy("host").agg(F.count(F.lit(1)).alias("total")).where(F.col("total") >= NOTICE_PAGES)
    repeated = (
        articles.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= NOTICE_PAGES)
    )
    notices = repeated.join(totals, "host").where(F.col("n") >= F.col("total") * NOTICE_SHARE)
    return notices.groupBy("host").agg(F.collect_list("key").alias("notices"))


def article_by_comparison(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of pages that mark their article."""
    notices = small_side(host_notices(pages))
    read = pages.select("page_id", "url", "html", _host().alias("host")).join(notices, "host", "left")
    return read.select("page_id", "url", article_text("html", "notices").alias("text"))


def text_by_comparison(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of pages that don't mark their article.

    Suffixes are dealt over tasks by host and first words, so that a large
    host is no larger a task than others.  Pages with the same text count as
    one, so that copies of a page don't make its text boilerplate.
    """
    schema = (
        f"row_id bigint, page_id {pages.schema['page_id'].dataType.simpleString()}, url string, "
        "blocks array<string>, keys array<bigint>, content bigint"
    )
    read = cut_lineage(
        pages.select(F.monotonically_increasing_id().alias("row_id"), "page_id", "url", "html").mapInArrow(_read_blocks, schema)
    )
    suffixes = read.select("row_id", _host().alias("host"), "content", F.explode("keys").alias("key"))
    repeated = (
        suffixes.select("host", "key", "content").distinct().groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= RUN_PAGES).drop("n")
    )
    covered = suffixes.join(repeated, ["host", "key"], "left_semi").groupBy("row_id").agg(F.collect_set("key").alias("repeated"))
    return read.join(covered, "row_id", "left").select("page_id", "url", unique_text("blocks", "repeated").alias("text"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Blocks are joined by line breaks, white space inside them is one space,
    and character references are decoded.  Null and empty pages have an empty
    text; rows are kept as they are, repeated ones too.
    """
    marked = F.coalesce(F.col("html").rlike(r"(?i)<(article|main)[\s>]"), F.lit(True))
    texts = article_by_comparison(pages.where(marked)).unionByName(text_by_comparison(pages.where(~marked)))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
