"""Main text of web pages, with a style tree for each site.

Pages of one host are merged into a tree of presentation styles: a node is the
chain of elements, with their classes, that leads to a block of text.  A node
whose text varies from page to page carries content; one that repeats the same
few texts carries menus and notices.  The node's importance is the normalised
entropy of its texts, and branches of low importance are cut from every page of
the host, as are elements that say themselves what they are (navigation,
adverts, forms).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from velodock.llm.tables import small_side, stored

#: Elements without text of their own, elements that never hold the article, and elements within a line.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOISE = frozenset("script style head title noscript template nav footer aside form button select textarea iframe object svg dialog menu".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr br img".split())
#: Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Words in a class, id or role that name something other than the article.
NOISE_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[-_\s])",
    re.I,
)


#: Beginnings of class names that tell the state of a layout, as in ``has-sidebar``.
STATE_NAMES = re.compile(r"(?:has|have|is|no|not|with|without|show|shows|hide|hides)[-_]", re.I)

#: How sure it is that an element holds no article: a form may wrap a whole page, and a class may name its layout.
CLEAN, FORM, NAMED, NEVER = range(4)
#: What an article survives around it.  Comments and teasers are often marked as articles too, but not as the main part.
SURVIVES = {"article": FORM, "main": NAMED}
#: Characters of a style path beyond which its beginning is replaced by a hash.
LONGEST_PATH = 1000


@dataclass(slots=True)
class _Element:
    tag: str
    path: str
    noise: int
    in_article: bool


class _Blocks(HTMLParser):
    """Collects (style path, text) for every block of text outside noise elements.

    Every open element knows what follows from those around it, and the places
    of each tag are kept, so a page takes time in proportion to its length
    even if it closes nothing.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", "", CLEAN, False)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.blocks = [0]
        self.found: list[tuple[str, str]] = []
        self.parts: list[str] = []

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.found.append((self.open[-1].path, text))
            self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag in ENDS_PARAGRAPH and self.places["p"]:
            self._close("p")
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in ("li", "option", "tr", "td", "th", "dt", "dd") and self.open[-1].tag == tag:
            self._close(tag)
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.blocks.append(len(self.open))
        self.open.append(self._element(tag, attrs))

    def _element(self, tag: str, attrs: list[tuple[str, str | None]]) -> _Element:
        around = self.open[-1]
        names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.split() if not STATE_NAMES.match(name)]
        noise = CLEAN if around.noise <= SURVIVES.get(tag, CLEAN) else around.noise
        if tag == "form":
            noise = max(noise, FORM)
        elif tag in NOISE or (tag == "header" and not around.in_article):
            noise = NEVER
        elif tag not in ("html", "body", "article", "main") and NOISE_NAMES.search(" ".join(names)):
            noise = max(noise, NAMED)
        in_article = around.in_article or tag in SURVIVES
        if tag in INLINE:
            return _Element(tag, around.path, noise, in_article)
        style = next((v for k, v in attrs if k == "class" and v), "")
        path = around.path
        if len(path) > LONGEST_PATH:
            path = f"{'article' if around.in_article else 'deep'}/{xxhash.xxh64_hexdigest(path)}"
        name = f"{tag}.{'.'.join(style.split())}" if style else tag
        return _Element(tag, f"{path}/{name}" if path else name, noise, in_article)

    def _close(self, tag: str) -> None:
        if not self.places[tag]:
            return
        if tag not in INLINE:
            self.end_block()
        first = self.places[tag][-1]
        for element in reversed(self.open[first:]):
            self.places[element.tag].pop()
        del self.open[first:]
        while self.blocks[-1] >= first:
            self.blocks.pop()

    def handle_endtag(self, tag: str) -> None:
        # The end of a word's style does not end the block around it.
        if tag not in VOID and not (tag in INLINE and self.places[tag] and self.blocks[-1] > self.places[tag][-1]):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].noise:
            self.parts.append(data)


def text_blocks(html: str | None) -> list[tuple[str, str]]:
    """(style path, text) of a page's blocks in page order; white space is one space."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the style nodes of each distinct page of a host hold each text; a page may return in another batch."""
    for batch in batches:
        pages = {(host, _digest(html)): html for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()) if html}
        seen: Counter[tuple[str, int, str, int]] = Counter()
        for (host, page), html in pages.items():
            seen.update((host, page, path, _digest(text)) for path, text in text_blocks(html))
        hosts, digests, paths, texts = zip(*seen) if seen else ((), (), (), ())
        columns = [pa.array(hosts, pa.string()), pa.array(digests, pa.int64()), pa.array(paths, pa.string()), pa.array(texts, pa.int64()), pa.array(list(seen.values()), pa.int64())]
        yield pa.record_batch(columns, names=["host", "page", "path", "content", "n"])


def style_importance(pages: DataFrame, strength: float = 20.0) -> DataFrame:
    """(host, path, importance) of every style node; ``pages`` has host and html.

    Importance runs from 0 (one text everywhere) to 1 (no text twice).  A
    node with few blocks says little by itself, so the mean of the same path
    over all hosts counts like ``strength`` further blocks.  Copies of a page
    on one host count once, so that an article stored often is no menu.
    """
    seen = pages.select("host", "html").mapInArrow(_styles, "host string, page long, path string, content long, n long")
    seen = seen.groupBy("host", "page", "path", "content").agg(F.first("n").alias("n"))
    contents = seen.groupBy("host", "path", "content").agg(F.sum("n").alias("n"))
    sums = contents.groupBy("host", "path").agg(F.sum("n").alias("blocks"), F.sum(F.col("n") * F.log("n")).alias("same"))
    varied = F.when(F.col("blocks") > 1, 1 - F.col("same") / (F.col("blocks") * F.log("blocks"))).otherwise(1.0)
    nodes = stored(sums.select("host", "path", "blocks", varied.alias("varied")), "style-nodes")
    everywhere = nodes.groupBy("path").agg((F.sum(F.col("blocks") * F.col("varied")) / F.sum("blocks")).alias("usual"))
    shrunk = (F.col("blocks") * F.col("varied") + strength * F.col("usual")) / (F.col("blocks") + strength)
    return nodes.join(everywhere, "path").select("host", "path", shrunk.alias("importance"))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def main_text(pages: DataFrame, least_importance: float = 0.3, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """Every row of ``pages`` as (row, text): its article, one line per block.

    ``row`` holds the columns of ``pages`` unchanged.  Character references
    are decoded and nothing of the article is cut.  Null, empty and
    text-free pages give an empty text; pages without a host share one tree.
    """
    host, html = host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html")
    # What a site itself marks as its article needs no guess, however often the site repeats it.
    marked = F.col("path").rlike(r"(^|/)(article|main)([./]|$)")
    low = style_importance(pages.select(host, html)).where((F.col("importance") < least_importance) & ~marked)
    cut = stored(low.groupBy(F.col("host").alias("of")).agg(F.collect_set("path").alias("cut")), "cut-branches")

    @arrow_udf("string")
    def article(pages: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for html, paths in zip(pages, cuts):
            paths = set(paths.as_py() or ())
            out.append("\n".join(text for path, text in text_blocks(html.as_py()) if path not in paths))
        return pa.array(out, pa.string())

    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), host, html)
    joined = rows.join(small_side(cut, cut.count()), F.col("host") == F.col("of"), "left")
    return joined.select("row", article("html", "cut").alias("text"))
