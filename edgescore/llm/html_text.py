"""Main text of web pages from shallow features of flat text blocks.

A page is cut into blocks at block-level tags.  A decision tree tells article
text from the rest by word counts and link densities of a block and its
neighbours, and by the kind of element that it stands in.  The tree is trained
on the labelled blocks of ``PAGES``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgescore.sources.tables import read_table

#: An attribute: name, and value in double, single or no quotes.  A quote that never closes is part of the value.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)", re.S)
_ATTRIBUTES = re.compile(_ATTRIBUTE)
#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style noscript template svg iframe object canvas video audio select textarea "
                   "button title datalist annotation annotation-xml".split())
#: Elements that stay inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr "
                   "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace "
                   "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next one of their kind ends, and those that hold them.
ITEMS = frozenset("li dt dd tr td th".split())
ITEM_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
             "th": ("td", "th")}
LISTS = frozenset("ul ol menu dl table".split())
MAIN_TAGS = frozenset(["article", "main"])
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
#: A form, or an element that only its name marks, is the page itself if it holds this share of the words.
PAGE_SHARE = 0.8
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|"
    r"subscribe|signup|login|sidebar|widget|menu|nav\w*|breadcrumbs?|footer|masthead|share|sharing|social|"
    r"related|recommend\w*|comments?|disqus|replies|respond|toolbar|pagination|pager|copyright|legal)(?:$|[\s_-])",
    re.I)
_HEADER_NAME = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

FEATURES = ("words", "link density", "words before", "link density before", "words after", "link density after",
            "in a side element", "in an article")


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    linked: int
    aside: bool
    main: bool


@dataclass(eq=False)
class Element:
    """An element, whether it is a side element or an article, and the words inside."""

    tag: str
    parent: Element | None = None
    aside: bool = False
    main: bool = False
    words: int = 0

    def __post_init__(self) -> None:
        around = self.parent
        #: Whether it is an article or inside one.
        self.in_main: bool = self.main or (around is not None and around.in_main)
        #: The innermost list item or table cell that is open here, itself included.
        self.item: Element | None = (self if self.tag in ITEMS else
                                     None if around is None or self.tag in LISTS else around.item)


def attributes(markup: str) -> dict[str, str]:
    """Names, in lower case, and values of the attributes of a tag; the first of a name counts."""
    found: dict[str, str] = {}
    for attribute in _ATTRIBUTES.findall(markup):
        name, _, value = attribute.partition("=")
        value = value.strip()
        if value[:1] in ("'", '"') and value[-1] == value[0]:
            value = value[1:-1]
        found.setdefault(name.strip().lower(), value)
    return found


def is_side_element(tag: str, markup: str, in_main: bool) -> bool:
    """Whether an element is apart from the article, by its tag, its names or because it is hidden."""
    given = attributes(markup)
    named = " ".join(given.get(name, "") for name in ("class", "id", "role"))
    # A header inside an article holds its title.
    header = not in_main and (tag == "header" or _HEADER_NAME.search(named))
    hidden = ("hidden" in given or given.get("aria-hidden", "").lower() == "true"
              or _NOT_SHOWN.search(given.get("style", "")))
    return tag not in MAIN_TAGS and bool(header or tag in ASIDE_TAGS - {"header"} or _ASIDE_NAME.search(named) or hidden)


def unmark_wrappers(elements: list[Element], words: int) -> None:
    """Clear the side marks of forms and named elements that hold the content of the page.

    These are the ones around the article that has the fewest of them, so
    teasers and comments that are articles too stay side elements.  Without an
    article, they are those with most of the page's ``words``.  Elements come in
    the order of their start tags.
    """
    def may_wrap(element: Element) -> bool:
        return element.tag == "form" or element.tag not in ASIDE_TAGS

    # Number of side elements around and including each element; none if one of them cannot be a wrapper.
    sides: dict[Element | None, int | None] = {None: 0}
    articles = []
    for element in elements:
        around = sides.get(element.parent, 0)
        if element.main and element.words and not element.parent.in_main and around is not None:
            articles.append((around, -element.words, len(articles), element))
        sides[element] = (around if not element.aside else
                          None if around is None or not may_wrap(element) else around + 1)
    if articles:
        wrapper = min(articles)[3].parent
        while wrapper is not None:
            wrapper.aside, wrapper = False, wrapper.parent
        return
    for element in elements:
        if element.aside and may_wrap(element) and element.words >= PAGE_SHARE * words:
            element.aside = False


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with references decoded and white space made single.

    The time is linear in the length of the page, however deep its elements nest.
    """
    found: list[tuple[str, int, Element]] = []
    parts: list[tuple[str, bool]] = []
    top = root = Element("")
    elements: list[Element] = []
    opened: Counter[str] = Counter()
    link, at, size = False, 0, len(page)

    def close_block() -> None:
        text = " ".join("".join(t for t, _ in parts).split())
        if text:
            found.append((text, sum(len(t.split()) for t, in_link in parts if in_link), top))
            top.words += text.count(" ") + 1
        parts.clear()

    def leave(last: Element) -> Element:
        """The element around ``last``, after closing all up to it."""
        element = top
        while element is not last.parent:
            opened[element.tag] -= 1
            element = element.parent
        return element

    while at < size:
        tag = _MARKUP.search(page, at)
        text = page[at:tag.start() if tag else size]
        if text:
            parts.append((html.unescape(text), link))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name == "a":
            link = not closing
        if name in UNSEEN:
            # Only drawings can end in their own start tag; elsewhere the slash means nothing.
            if not closing and not (name == "svg" and _ATTRIBUTES.sub("", tag[3]).endswith("/")):
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
                at = end.end() if end else size
            if name not in INLINE:
                close_block()
            continue
        if name in INLINE:
            continue
        close_block()
        if name in EMPTY or name in ("html", "body"):
            continue
        if closing:
            link = False
            if opened[name]:
                last = top
                while last.tag != name:
                    last = last.parent
                top = leave(last)
            continue
        # A paragraph ends at the next block, and a list item or cell at the next one of its list or table.
        if top.tag == "p":
            top = leave(top)
        while top.item and top.item.tag in ITEM_ENDS.get(name, ()):
            top = leave(top.item)
        top = Element(name, top, is_side_element(name, tag[3], top.in_main), name in MAIN_TAGS)
        opened[name] += 1
        elements.append(top)
    close_block()

    for element in reversed(elements):
        element.parent.words += element.words
    unmark_wrappers(elements, root.words)
    apart = {root: False}
    for element in elements:
        apart[element] = element.aside or apart[element.parent]
    return [Block(text, linked, apart[inside], inside.in_main) for text, linked, inside in found]


def block_features(blocks: list[Block]) -> np.ndarray:
    """``FEATURES`` of every block; a missing neighbour has no words."""
    words = np.array([0, *(b.text.count(" ") + 1 for b in blocks), 0], float)
    density = np.array([0, *(b.linked for b in blocks), 0]) / np.maximum(words, 1)
    return np.column_stack([words[1:-1], density[1:-1], words[:-2], density[:-2], words[2:], density[2:],
                            [b.aside for b in blocks], [b.main for b in blocks]])


#: Made-up training pages.  Each line is one block: its label (1 for article text) and its HTML.
PAGES = (
    """0 <nav><a href=/>Home</a> <a href=/n>News</a></nav>
0 <div class="ad">Buy two lamps today and get the third one for free, only while our stock lasts in all shops.</div>
1 <article><h1>River floods the old town</h1>
1 <p>The river rose by two metres during the night and flooded the streets of the old town before dawn.</p>
1 <p>Nobody was hurt.</p>
1 <p>Read the <a href=/r>full report</a> of the water board for the levels of the last ten years.</p></article>
0 <footer>&copy; 2020 Example Press. All rights reserved. Reproduction only with written permission.</footer>""",
    """0 <header><a href=/>The Daily Example</a></header>
0 <div class="cookie-notice">We use cookies to improve this site. By reading on you accept our rules on privacy.</div>
1 <main><h2>Soup</h2>
1 <p>Chop the onions and fry them slowly in butter until they are soft and golden, which takes a while.</p>
1 <p>Serve hot.</p>
0 <aside>More soups that our readers liked this week, with pictures and notes from the kitchen.</aside>
0 <div class="comments"><p>I made this soup yesterday and my whole family loved it, thank you for the recipe!</p></div></main>
0 <form>Your name and address for our weekly letter</form>""",
    """0 <div><a href=/a>Sports</a> <a href=/b>Weather</a> <a href=/c>Travel</a></div>
0 <div><a href=/d>Older entries</a></div>
1 <div>We walked for six hours along the ridge and saw only two other people, both on their way down to the lake.</div>
1 <div>The hut at the end of the path was closed, so we slept in the tent and cooked on the small stove instead.</div>
1 <div>It rained all night, but the morning was clear and we could see the sea from the top of the last hill.</div>
0 <div><a href=/e>Next</a> <a href=/f>Previous</a></div>
0 <div class="sidebar">About me: I walk, write and take pictures of mountains whenever there is time for it.</div>""",
    """0 <div>Log in</div>
0 <div><a href=/x>Register</a></div>
0 <div><a href=/y>Help</a></div>
1 <article><p>Short note.</p>
1 <p><a href=/z>The minutes of the meeting</a></p>
1 <p>See you all there.</p></article>
0 <div class="related"><a href=/q>Ten more notes</a></div>""",
    """1 <h1>Keeping bees</h1>
1 <p>A hive needs shade in the summer, shelter from the wind and flowers that bloom until the autumn.</p>
1 <p>Start small.</p>""",
    """1 <article><p><a href=/m>All letters</a></p>
1 <p>The letters were found in a box under the stairs.</p></article>""",
    """1 <article><p>Closed for repairs.</p></article>""",
    """1 <p>Closed on Monday.</p>
0 <footer>Example Museum</footer>""",
    """0 <form action=/page><div class="menu"><a href=/>Start</a> <a href=/o>Offices</a></div>
1 <main><h1>Winter opening hours</h1>
1 <p>From November the office opens at nine and closes at four, except on the last Friday of the month.</p></main>
0 <div class="footer">Town of Example, all rights reserved</div></form>""",
    """0 <header>Example Garden</header>
1 <div class="content-sidebar-wrap"><article><p>Plant bulbs before the first frost, twice as deep as they are high.</p>
1 <p>Water them once.</p></article>
0 <div class="sidebar"><article>Ten plants for a dark and narrow balcony that need hardly any care</article></div></div>""",
    """0 <div>Example Weekly</div>
0 <div>Sections</div>
0 <div>Archive</div>
1 <div>The ferry is back</div>
1 <div>The ferry to the island runs again from Monday, after its engine was replaced during the long winter break.</div>
1 <div>Bring a coat.</div>
1 <div>Tickets cost the same as last year, and children under the age of six travel free on all days of the week.</div>
0 <div>Print this</div>
0 <div>Share</div>
0 <div><a href=/w>What our readers wrote last week</a> <a href=/k>Ten islands for a short trip</a></div>
0 <div><a href=/j>Jobs on the island</a></div>
0 <div>Contact</div>""",
    """0 <div><a href=/>Walks and talks for all ages</a></div>
1 <div>The talk on owls is on Friday evening, and everyone who comes can hold one of the young birds afterwards.</div>
1 <div>Tea is free.</div>
0 <div><a href=/t>All talks of this year</a> <a href=/u>Past talks</a></div>""",
    """1 <div>The path along the canal is open again after the storm, but the lower bridge stays closed until the spring.</div>
0 <div><a href=/p>Back to the list of all paths</a></div>""",
)


def training_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of all blocks of ``PAGES``."""
    features, labels = [], []
    for page in PAGES:
        lines = [line.split(" ", 1) for line in page.split("\n")]
        features.append(block_features(text_blocks("".join(markup for _, markup in lines))))
        labels += [int(label) for label, _ in lines]
    return np.concatenate(features), np.array(labels)


#: A leaf is a label; a branch is a feature, a threshold and the trees at most and above it.
Tree = int | tuple[int, float, "Tree", "Tree"]


def fit_tree(features: np.ndarray, labels: np.ndarray, depth: int = 7) -> Tree:
    """A classification tree that lowers the Gini impurity most at every split."""
    majority = int(2 * labels.sum() >= len(labels))
    if not depth or labels.min() == labels.max():
        return majority

    def impurity(part: np.ndarray) -> float:
        share = part.mean()
        return len(part) * share * (1 - share)

    splits = []
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= threshold
            splits.append((impurity(labels[low]) + impurity(labels[~low]), feature, float(threshold)))
    if not splits:
        return majority
    _, feature, threshold = min(splits)
    low = features[:, feature] <= threshold
    return (feature, threshold, fit_tree(features[low], labels[low], depth - 1),
            fit_tree(features[~low], labels[~low], depth - 1))


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    """The tree's label for every row."""
    if isinstance(tree, int):
        return np.full(len(features), tree)
    feature, threshold, below, above = tree
    return np.where(features[:, feature] <= threshold, classify(below, features), classify(above, features))


def main_text(page: str | None, tree: Tree) -> str:
    """The article text of one page, its blocks joined by a space; empty if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    return " ".join(b.text for b, keep in zip(blocks, classify(tree, block_features(blocks))) if keep)


def main_text_column(markup: Column) -> Column:
    """The article text of an HTML column; null pages count as empty."""
    tree = fit_tree(*training_blocks())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p, tree) for p in pages.to_pylist()], pa.string())

    return extract(markup)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text and its length for all pages of the folder, read once and without a shuffle."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
