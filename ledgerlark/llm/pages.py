"""Main text of web pages.

Scripts, menus, forms, adverts, comments and the like go by their markup. Every
page is then compared with the page of the nearest URL on its host: the lines
that both have in common, aligned by a longest common subsequence, are the site's
frame, and what is left is the page's own. A marked article that holds most of
the page's text, or most of its own text, is the story and stays whole, with the
lines that it shares by chance. On all other pages, those whose marked article is
a mere teaser included, the own lines are the text. Pages of one path (fetched
again, or with another query) are versions of one page and not compared with each
other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from ledgerlark.llm.tables import read_table, text_or_empty
from ledgerlark.session import shared_folder

#: Elements without text of the article.
SKIPPED = set(
    "head title script style noscript template iframe object svg canvas audio video map"
    " nav aside footer form fieldset button select textarea dialog menu".split()
)
#: Whole class, id and role names of site furniture, adverts and notices.
FURNITURE = set(
    "ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-unit ad-wrapper"
    " sponsor sponsored promo promotion banner cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice"
    " consent gdpr notice newsletter newsletter-signup subscribe signup popup modal overlay alert"
    " sidebar aside complementary widget widget-area related related-articles related-links related-posts recommended"
    " share share-buttons share-links sharing social social-links social-share"
    " menu main-menu nav main-nav site-nav navbar navigation main-navigation breadcrumb breadcrumbs pagination toolbar"
    " search search-box search-form footer page-footer site-footer contentinfo".split()
)
#: The same for reader comments, which are often marked as articles of their own.
COMMENTS = set(
    "comment comments comment-form comment-list comments-area comments-section disqus disqus-thread respond reply replies".split()
)
#: The same for what heads a page; inside an article it holds the article's title.
HEADS = {"header", "masthead", "banner", "page-header", "site-header"}
#: Their ids are made from their text.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE = {"article", "main"}
#: Elements that stand inside a line; all others but void ones start a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var".split()
)
#: Elements that never have an end tag; of these, only some separate words. So do cells.
VOID = set("area base br col embed img input link meta param source track wbr".split())
SPACES = {"br", "hr", "input"}
CELLS = {"td", "th"}
#: An unclosed one of these ends where the next one starts.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

LINES = ArrayType(StringType())


class PageReader(HTMLParser):
    """Collects the blocks of a page, each with whether a marked article holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # element, why it is skipped, in an article
        self.blocks: list[tuple[str, bool]] = []
        self.block: list[str] = []

    def state(self) -> tuple[str, bool]:
        return self.open[-1][1:] if self.open else ("", False)

    def end_block(self) -> None:
        _, inside = self.state()
        if line := " ".join("".join(self.block).split()):
            self.blocks.append((line, inside))
        self.block = []

    def why_skipped(self, tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> str:
        """What rules an element out: its "markup", or a name of "furniture" or "comments"; else nothing."""
        if tag in SKIPPED or (tag in HEADS and not inside):
            return "markup"
        given = dict(attrs)
        style = (given.get("style") or "").replace(" ", "").lower()
        if "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in style:
            return "markup"
        if tag in ARTICLE:
            return ""
        named = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        names = set(" ".join(given.get(a) or "" for a in named).lower().replace("_", "-").split())
        if names & COMMENTS:
            return "comments"
        return "furniture" if names & FURNITURE or (names & HEADS and not inside) else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in SPACES:
                self.block.append(" ")
            return
        if tag in CELLS:
            self.block.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag == "body":
            self.open = []
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self.open.pop()
        skipped, inside = self.state()
        if tag in INLINE and not attrs:
            return
        # A name tells nothing of an article inside the element, unless that is a reader's comment.
        if (skipped == "furniture" and tag in ARTICLE) or (skipped == "comments" and tag == "main"):
            skipped = ""
        if not skipped and tag not in ("html", "body"):
            skipped = self.why_skipped(tag, attrs, inside)
        if tag in INLINE and not skipped:
            return
        self.open.append((tag, skipped, inside or (tag in ARTICLE and not skipped)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in CELLS:
            self.end_block()
        at = len(self.open) - 1
        while at >= 0 and self.open[at][0] != tag:
            if tag in SELF_CLOSING or tag in INLINE:
                return  # a stray end tag ends nothing around it
            at -= 1
        if at >= 0:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.state()[0]:
            self.block.append(data)


def page_blocks(html: str) -> tuple[list[str], list[bool]]:
    """The blocks of a page, and for each whether a marked article holds it."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return [line for line, _ in reader.blocks], [inside for _, inside in reader.blocks]


def story_lines(lines: list[str], inside: list[bool], own: Iterable[int]) -> tuple[list[str], bool]:
    """The lines of a page's article and true, or those at its ``own`` places and false.

    An article that holds less than half of the page's text, and less than half
    of the text that is the page's own, is a teaser.
    """
    own = list(own)
    for places in (range(len(lines)), own):
        held = sum(len(lines[at]) for at in places if inside[at])
        if held and 2 * held >= sum(len(lines[at]) for at in places):
            return [line for line, is_in in zip(lines, inside) if is_in], True
    return [lines[at] for at in own], False


def page_lines(html: str) -> tuple[list[str], bool]:
    """:func:`story_lines` of a page that is compared with no other."""
    lines, inside = page_blocks(html)
    return story_lines(lines, inside, range(len(lines)))


def own_lines(lines: list[int], other: list[int]) -> list[int]:
    """Places of the lines, given as hashes, that a longest common subsequence with another page leaves.

    The n-th copy of a line is matched with the n-th copy on the other page, so
    each line has one partner and the alignment is a longest increasing run. A
    page that is wholly in the other one is its copy and keeps all lines.
    """

    def numbered(page: list[int]) -> list[tuple[int, int]]:
        seen: Counter[int] = Counter()
        return [(line, seen.update([line]) or seen[line]) for line in page]

    there = {line: at for at, line in enumerate(numbered(other))}
    ends: list[int] = []  # smallest end of an increasing run, by its length
    last: list[int] = []  # the line at that end
    before: dict[int, int] = {}
    for at, line in enumerate(numbered(lines)):
        if (partner := there.get(line)) is None:
            continue
        length = bisect_left(ends, partner)
        before[at] = last[length - 1] if length else -1
        ends[length : length + 1], last[length : length + 1] = [partner], [at]
    shared, at = set(), last[-1] if last else -1
    while at >= 0:
        shared.add(at)
        at = before[at]
    return [at for at in range(len(lines)) if at not in shared] or list(range(len(lines)))


@F.arrow_udf(StructType([StructField("lines", LINES), StructField("inside", ArrayType(BooleanType()))]))
def read_blocks(pages: pa.Array) -> pa.Array:
    kind = pa.struct([("lines", pa.list_(pa.string())), ("inside", pa.list_(pa.bool_()))])
    read = (page_blocks(x.as_py()) for x in pages)
    return pa.array(({"lines": lines, "inside": inside} for lines, inside in read), kind)


@F.arrow_udf(LINES)
def lines_of_single_pages(pages: pa.Array) -> pa.Array:
    return pa.array((page_lines(x.as_py())[0] for x in pages), pa.list_(pa.string()))


def unshared_with_nearest(path: str, lines: list[str], codes: list[int], sides: list[dict]) -> list[int]:
    """Places of lines not shared with the side whose path has the longest start in common.

    A side that leaves under half the text another one does is a near copy of
    the page, whose article it would take away, and gives way to that one.
    """
    near = sorted(sides, key=lambda side: -len(commonprefix([path, side["path"]])))
    left = [own_lines(codes, side["codes"]) for side in near if side["codes"] != codes]
    best = left[0] if left else list(range(len(lines)))
    for other in left[1:]:
        if sum(len(lines[at]) for at in other) > 2 * sum(len(lines[at]) for at in best):
            best = other
    return best


@F.arrow_udf(LINES)
def lines_of_compared_pages(path: pa.Array, lines: pa.Array, inside: pa.Array, codes: pa.Array, sides: pa.Array) -> pa.Array:
    found = []
    for at, page, marks, hashes, others in zip(*(x.to_pylist() for x in (path, lines, inside, codes, sides)), strict=True):
        found.append(story_lines(page, marks, unshared_with_nearest(at, page, hashes, others))[0])
    return pa.array(found, pa.list_(pa.string()))


def nearest_pages(pages: DataFrame) -> DataFrame:
    """(host, path, sides): the neighbours of each path among ``pages`` (page_id, host, path, codes).

    One page stands for each path. They are sorted by host and path over many
    tasks, so a large host needs no single one. The first and last of each task
    also visit its neighbours, which makes the result independent of where the
    cuts fall.
    """
    place = ["host", "path"]
    paths = pages.groupBy(*place).agg(F.min_by("codes", F.struct("page_id", "codes")).alias("codes"))
    cut = paths.repartitionByRange(*place).withColumn("part", F.spark_partition_id()).checkpoint()
    page = F.struct(*place, "codes")
    edges = cut.groupBy("part").agg(
        F.max_by(page, F.struct(*place)).alias("last"), F.min_by(page, F.struct(*place)).alias("first")
    )
    guests = edges.selectExpr("inline(array(struct(part + 1 as part, last as p), struct(part - 1 as part, first as p)))")
    both = cut.select("part", *place, "codes", F.lit(False).alias("guest")).union(
        guests.select("part", *(f"p.{c}" for c in place), "p.codes", F.lit(True))
    )
    order = Window.partitionBy("part").orderBy(*place)
    near = both.select(
        *place, "guest", F.array(F.lag(page).over(order), F.lead(page).over(order)).alias("sides")
    ).where("not guest")
    return near.select(*place, F.expr("filter(sides, s -> s.host = host)").alias("sides"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page, from its whole html.

    A null or empty page has an empty text. Pages without a readable host are
    not compared with others. Rows are judged one by one, also when they repeat;
    other columns are ignored.
    """
    shared_folder(pages.sparkSession)
    placed = pages.select(
        "page_id",
        "url",
        F.expr("try_parse_url(url, 'HOST')").alias("host"),
        F.expr("coalesce(try_parse_url(url, 'PATH'), '')").alias("path"),
        text_or_empty("html").alias("html"),
    )
    # Only hashes of lines are sorted and stored; the texts are read again to meet their neighbours'.
    read = placed.where("host is not null").select("page_id", "url", "host", "path", read_blocks("html").alias("read"))
    read = read.selectExpr("page_id", "url", "host", "path", "read.*", "transform(read.lines, x -> xxhash64(x)) as codes")
    near = nearest_pages(read.select("page_id", "host", "path", "codes"))
    compared = read.join(near, ["host", "path"]).select(
        "page_id", "url", lines_of_compared_pages("path", "lines", "inside", "codes", "sides").alias("lines")
    )
    single = placed.where("host is null").select("page_id", "url", lines_of_single_pages("html").alias("lines"))
    text = F.array_join("lines", "\n")
    return single.union(compared).select("page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, tables, "pages"))
