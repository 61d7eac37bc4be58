"""Main text of web pages by the distribution of line blocks.

Markup is stripped so that every block of a page (paragraph, heading, list
item, ...) becomes a line. Text lengths are summed over sliding windows of
lines. Where a sum rises from zero the text surges, where it falls back to
zero it dives; the lines between are kept. Lines of links only count as empty.
Lines inside elements whose tag, role, class or id names page furniture are cut.
If the page marks its article, the lengths of its lines are those of their whole texts, links
included, and all other lines count as empty: the sums then surge where the article begins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.common import map_batches, read_table, texts

WINDOW = 3
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
# Comments, and elements whose content isn't markup or isn't shown; whichever begins first ends first.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|object|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
                    r".*?(?:</\1\s*>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav footer aside form button menu dialog head".split())
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
# Words that name readers' comments, and other page furniture.
COMMENTS = frozenset("comment comments reply replies respond disqus".split())
NAMED = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice alert "
                  "popup modal newsletter subscribe nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead topbar related "
                  "recommended share sharing social widget toolbar complementary contentinfo".split())
# Words that may stand beside those in a name ("site-footer", "cookie-bar") without changing what it names.
BESIDE = frozenset("site page top bottom left right main primary secondary global box bar block section area wrapper container inner list link "
                   "links button buttons post posts article articles stories item items form signup thread text content".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr blockquote pre figcaption".split())
ARTICLE = re.compile(r"""\bitemprop\s*=\s*["']?articleBody|\brole\s*=\s*["']?main\b""", re.I)
CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())


def named_as(attributes: str) -> tuple[bool, bool, bool]:
    """Whether a class, id or role names readers' comments, other furniture or a page header. Every part of
    the name counts: "has-sidebar" and "share-price" name neither."""
    found = [False, False, False]
    for values in NAMES.findall(attributes):
        for name in "".join(values).split():
            words = {word.lower() for word in PARTS.findall(name)}
            for i, kind in enumerate((COMMENTS, NAMED | COMMENTS, {"header"})):
                found[i] |= bool(words & kind) and words <= kind | BESIDE
    return found[0], found[1], found[2]


def page_lines(html: str) -> Iterator[tuple[str, int, bool, int]]:
    """Blocks of a page in order: text, characters outside links, whether it
    is page furniture, and whether it lies in the marked article (1) or the marked main part (2)."""
    html = HIDDEN.sub(" ", html)
    open_tags: list[tuple[str, int, int]] = []  # name, furniture (2: by more than a name), article; both inherited
    parts: list[str] = []
    plain, in_link, at = 0, False, 0

    def line() -> tuple[str, int, bool, int] | None:
        text = " ".join(unescape("".join(parts)).split())
        _, furniture, article = open_tags[-1] if open_tags else ("", 0, 0)
        return (text, plain, furniture > 0, article) if text else None

    for token in TOKEN.finditer(html):
        if token.start() > at:
            piece = html[at:token.start()]
            parts.append(piece)
            plain += 0 if in_link else len(piece.strip())
        at = token.end()
        name = (token[2] or "").lower()
        if name in INLINE or not name:
            in_link = (in_link and name != "a") or (name == "a" and not token[1])
            if name in ("br", "img"):
                parts.append(" ")
            continue
        if found := line():
            yield found
        parts, plain, in_link = [], 0, False
        if token[1]:
            if any(name == tag for tag, _, _ in open_tags):
                while open_tags.pop()[0] != name:
                    pass
        elif name not in VOID:
            while open_tags and open_tags[-1][0] in CLOSED_BY_BLOCK:
                open_tags.pop()
            _, furniture, article = open_tags[-1] if open_tags else ("", 0, 0)
            marked = 2 if name == "main" else 1 if name == "article" or ARTICLE.search(token[3]) else 0
            if marked and furniture < 2:
                furniture = 0  # an outer element's name doesn't cut an article
            article = max(article, marked)
            comments, named, header = named_as(token[3])
            if comments or name in FURNITURE or (name == "header" and not article):
                furniture = 2
            elif name not in TEXT_BLOCKS and name not in ("html", "body") and not marked and (named or (header and not article)):
                furniture = max(furniture, 1)
            open_tags.append((name, furniture, article))
    parts.append(html[at:])
    plain += len(html[at:].strip())
    if found := line():
        yield found


def text_blocks(lengths: np.ndarray) -> np.ndarray:
    """Which lines belong to the text, by their characters outside links.

    Every stretch from surge to dive does. Lines without text between two
    stretches do too if both or ones further out are large (a tenth of the largest
    at least): a list of links inside an article, not a menu beside it."""
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))  # window ending at each line, and beyond the last
    full = np.concatenate([[False], sums > 0, [False]])
    surges = np.flatnonzero(~full[:-1] & full[1:])
    dives = np.flatnonzero(full[:-1] & ~full[1:]) - WINDOW + 1
    totals = np.array([lengths[start:end].sum() for start, end in zip(surges, dives)])
    large = np.flatnonzero(10 * totals >= totals.max())
    kept = np.zeros(len(lengths), bool)
    for start, end in [*zip(surges, dives), (surges[large[0]], dives[large[-1]])]:
        kept[start:end] = True
    return kept


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, two line feeds between them.

    Furniture is cut first, so it doesn't part the text around it. Of the rest no text is
    dropped, however short; only runs of links before, after or beside the
    article are. In a marked article links count as text, outside it nothing does. A page
    without article text gives an empty string."""
    lines = [(text, plain, article) for text, plain, furniture, article in page_lines(html) if not furniture]
    if not lines:
        return ""
    mark = max(article for _, _, article in lines)
    lengths = np.array([plain if not mark else len(text) if article == mark else 0 for text, plain, article in lines])
    if not lengths.any():
        lengths = np.array([len(text) for text, _, _ in lines])
    # Lines between two marked articles belong to neither.
    return "\n\n".join(text for (text, _, article), kept in zip(lines, text_blocks(lengths)) if kept and article == mark)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``; a null page has an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(html.decode("utf-8", "replace")) for html in texts(batch, "html")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.select("page_id", "url", F.col("html").cast("binary").alias("html")), run,
                       f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    return extract_text(read_table(spark, source_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
