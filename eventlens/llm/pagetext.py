"""Main text of web pages from flat text blocks and a decision tree.

A page becomes a list of text blocks. Each block is described by its own and
its neighbours' word counts and link densities, and by what kind of element
holds it. A small tree, trained on the labelled examples below, keeps or
drops a block.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.setup import prepare

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|math|iframe|object|select|textarea|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|\Z)", re.S | re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
SIDE_TAGS = frozenset("head nav footer aside form menu dialog".split())
MAIN_TAGS = frozenset("article main".split())
OPEN_ENDED = frozenset("p br hr li dt dd td th tr img input meta link option h1 h2 h3 h4 h5 h6 html body".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Whole names of elements beside the article, alone or with the words that pages add to them.
SIDE_NAME = re.compile(
    r"(?:(?:site|page|top|main|post|article|social|user|reader|google|text)[-_])?"
    r"(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notice|alert|popup|modal|newsletter|subscri\w*|share|sharing|social|related"
    r"|recommend\w*|sidebar|widget|menu|nav\w*|breadcrumbs?|masthead|site-header|page-header|footer|contentinfo|complementary|comments?"
    r"|repl(?:y|ies)|discussion|disclaimer|legal|login|signup)"
    r"(?:[-_](?:area|banner|bar|block|body|bottom|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|menu|note|notice|posts?"
    r"|right|section|slot|text|thread|top|unit|widget|wrapper|wrap|\d+))*", re.I)

# Labelled blocks: words, link density, then both for the block before and the
# block after; block in a side element; block in an article or main element;
# page has such an element; keep.
EXAMPLES = """
1 1.0 0 0.0 1 1.0 1 0 1 0
1 1.0 1 1.0 1 1.0 1 0 1 0
1 1.0 1 1.0 12 0.0 1 0 1 0
9 0.0 1 1.0 8 0.0 1 0 1 0
14 0.0 60 0.0 0 0.0 1 0 1 0
40 0.0 90 0.0 5 0.0 1 0 1 0
25 0.1 30 0.0 20 0.0 1 1 1 0
60 0.0 80 0.0 45 0.0 1 1 1 0
3 0.0 120 0.0 30 0.0 1 1 1 0
6 0.5 70 0.0 4 0.5 1 1 1 0
8 0.0 9 0.0 70 0.0 0 1 1 1
1 0.0 60 0.0 80 0.0 0 1 1 1
2 0.0 3 0.0 2 0.0 0 1 1 1
55 0.0 8 0.0 70 0.1 0 1 1 1
150 0.0 55 0.0 60 0.0 0 1 1 1
35 0.2 90 0.0 14 0.0 0 1 1 1
12 1.0 50 0.0 40 0.0 0 1 1 1
4 0.0 0 0.0 30 0.0 0 1 1 1
1 0.0 12 1.0 1 0.0 0 1 1 1
2 0.0 1 1.0 6 1.0 0 1 1 1
3 0.0 25 0.5 2 0.3 0 1 1 1
5 0.0 2 0.0 1 1.0 0 1 1 1
9 0.1 4 0.8 15 0.0 0 1 1 1
20 0.0 1 0.0 3 0.9 0 1 1 1
28 0.0 2 0.6 2 0.6 0 1 1 1
60 0.0 5 1.0 1 0.0 0 1 1 1
90 0.3 0 0.0 4 1.0 0 1 1 1
200 0.0 3 0.0 0 0.0 0 1 1 1
10 0.8 200 0.0 90 0.4 0 1 1 1
4 0.5 18 0.7 33 0.6 0 1 1 1
6 0.0 12 1.0 8 0.0 0 0 1 0
1 0.0 2 0.0 3 0.0 0 0 1 0
3 0.0 80 0.0 70 0.0 0 0 1 0
9 0.0 1 0.0 28 0.0 0 0 1 0
22 0.0 35 0.0 2 1.0 0 0 1 0
50 0.0 4 0.9 50 0.0 0 0 1 0
90 0.0 70 0.2 1 0.0 0 0 1 0
150 0.1 20 0.0 90 0.0 0 0 1 0
5 1.0 150 0.0 5 0.5 0 0 1 0
16 0.6 9 0.6 12 0.0 0 0 1 0
30 0.0 6 0.0 60 0.0 0 0 1 0
12 0.3 90 0.0 0 0.0 0 0 1 0
70 0.0 10 0.5 20 0.0 0 0 1 0
2 1.0 1 1.0 3 1.0 0 0 0 0
5 0.8 2 1.0 4 1.0 0 0 0 0
3 0.0 2 1.0 2 1.0 0 0 0 0
12 0.9 5 0.8 40 0.0 0 0 0 0
30 0.7 12 0.9 25 0.8 0 0 0 0
4 0.0 3 1.0 3 0.5 0 0 0 0
5 0.0 60 0.0 2 1.0 0 0 0 0
7 0.0 3 1.0 60 0.0 0 0 0 1
60 0.0 7 0.0 80 0.0 0 0 0 1
80 0.1 60 0.0 45 0.0 0 0 0 1
45 0.0 80 0.1 5 0.5 0 0 0 1
6 0.0 80 0.0 70 0.0 0 0 0 1
25 0.0 3 1.0 3 1.0 0 0 0 1
18 0.0 45 0.0 0 0.0 0 0 0 1
35 0.0 0 0.0 0 0.0 0 0 0 1
50 0.0 60 0.0 3 0.0 1 0 0 0
8 0.0 2 1.0 50 0.0 1 0 0 0
2 1.0 2 1.0 2 1.0 1 0 0 0
2 0.0 60 0.0 50 0.0 0 0 0 1
2 0.0 45 0.0 40 0.1 0 0 0 1
4 0.0 30 0.0 80 0.0 0 0 0 1
2 0.0 1 1.0 60 0.0 0 0 0 1
3 0.0 2 1.0 45 0.0 0 0 0 1
2 1.0 40 0.0 3 1.0 0 1 1 0
3 1.0 2 1.0 3 1.0 0 1 1 0
5 1.0 3 1.0 4 1.0 0 1 1 0
3 1.0 4 1.0 0 0.0 0 1 1 0
3 1.0 60 0.0 50 0.0 0 1 1 1
3 1.0 5 0.0 6 0.0 0 1 1 1
6 1.0 3 0.0 1 0.0 0 1 1 1
4 1.0 30 0.0 4 0.0 0 1 1 1
2 1.0 3 0.0 12 0.2 0 1 1 1
2 1.0 8 0.0 30 0.0 0 1 1 1
"""


def _beside(attributes: str | None) -> bool:
    """Whether a class, id or role names something beside the article."""
    return bool(attributes) and any(
        SIDE_NAME.fullmatch(name) for value in NAMED.findall(attributes) for name in value.strip("\"'").split())


def grow(rows: np.ndarray, keep: np.ndarray, depth: int = 6):
    """A decision tree as nested (feature, limit, at most, above), with True or False at the leaves."""
    if not depth or keep.all() or not keep.any():
        return bool(2 * keep.sum() > len(keep))
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            mixed = sum(side.sum() * (1 - side.mean()) for side in (keep[low], keep[~low]))
            if mixed < best[0] - 1e-9:
                best = (mixed, feature, float(limit))
    if best[0] == np.inf:
        return bool(2 * keep.sum() > len(keep))
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow(rows[low], keep[low], depth - 1), grow(rows[~low], keep[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree():
    """The tree for the labelled examples; features that say more come first at equal gain."""
    table = np.array([line.split() for line in EXAMPLES.split("\n") if line], float)
    return grow(table[:, [6, 7, 8, 0, 1, 2, 3, 4, 5]], table[:, 9] > 0)


def text_blocks(page: str) -> list[tuple[str, float, bool, bool]]:
    """(text, link density, in a side element, in a main element) of each block, in page order."""
    blocks, parts, linked = [], [], []
    open_tags: list[tuple[str, bool, bool]] = []  # name, side, main
    side = main = in_link = False
    hidden: list[str] = []  # inline elements open inside one beside the article
    around = last = 0  # elements open around that one; where the last tag ended

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            links = len(html.unescape(" ".join(linked)).split())
            blocks.append((text, min(links / len(text.split()), 1.0), side, main))
        parts.clear()
        linked.clear()

    for token in TOKENS.finditer(page):
        between = page[last:token.start()] if not hidden else ""
        last = token.end()
        parts.append(between)
        if in_link:
            linked.append(between)
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if not token[2] and (hidden or _beside(token[4])) and name != "wbr" and not token[4].endswith("/"):
                around = around if hidden else len(open_tags)
                hidden.append(name)
            elif token[2] and name in hidden:
                while hidden.pop() != name:
                    pass
            in_link = not token[2] if name == "a" else in_link
            continue
        if name == "br":
            parts.append(" ")
            continue
        close()
        in_link = False
        if name in OPEN_ENDED and not _beside(token[4]):
            if name == "p":
                hidden.clear()  # an inline element ends with its paragraph
            continue
        if token[2]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    side, main = open_tags[i][1:]
                    del open_tags[i:]
                    if len(open_tags) < around:
                        hidden.clear()
                    break
        elif not token[4].endswith("/") and name not in OPEN_ENDED:
            open_tags.append((name, side, main))
            main = main or name in MAIN_TAGS
            side = side or name in SIDE_TAGS or name == "header" and not main or _beside(token[4])
    parts.append(page[last:] if not hidden else "")
    close()
    return blocks


def main_text(page: str | None) -> str:
    """The kept blocks of a page, joined by one space."""
    blocks = text_blocks(page) if page else []
    has_main = any(block[3] for block in blocks)
    sizes = [(0, 0.0), *((len(text.split()), links) for text, links, _, _ in blocks), (0, 0.0)]
    kept = []
    for i, (text, _, side, main) in enumerate(blocks):
        node = block_tree()
        facts = (side, main, has_main, *sizes[i + 1], *sizes[i], *sizes[i + 2])
        while isinstance(node, tuple):
            node = node[2] if facts[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return " ".join(kept)


def _extractor(batches):
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            part = batch.slice(low, 256)
            texts = [main_text(page.as_py()) for page in part.column("\thtml")]
            rest = [c for c in part.schema.names if c != "\thtml"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(texts, pa.string())], [*rest, "text"])


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the HTML column by ``text``, the page's article.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. Character references are decoded
    and white space inside a block becomes one space. Null and empty pages,
    and pages without an article, give an empty text. Other columns stay; a
    column named ``text`` is replaced.
    """
    prepare(pages.sparkSession)
    pages = pages.withColumn("\thtml", F.col(html_column)).drop(html_column, "text")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name != "\thtml")
    return pages.mapInArrow(_extractor, f"{schema}text string")
