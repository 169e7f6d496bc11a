"""Main text of web pages by shallow text features.

A page is read as a flat list of text blocks. A decision tree decides for each
block whether it belongs to the article, from its number of words and link
density, those of its neighbours and the kind of element around it. The tree is
trained on a small table of labelled blocks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Elements that begin and end a text block.
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.
HIDDEN = set("script style head template noscript textarea iframe svg canvas object audio video math".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold what surrounds an article.
AROUND = set("nav footer aside button select option menu dialog fieldset".split())
#: Words in a class, id or role that name what surrounds an article.
AROUND_NAME = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|"
    r"nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|site-?header|skip|"
    r"social|sponsor\w*|subscribe|tags|toolbar|widget|complementary|contentinfo|navigation|search|alert)(?:$|[\s_-])",
    re.I,
)
#: Those of them that name what readers wrote, which can be longer than the article.
COMMENT_NAME = re.compile(r"(?:^|[\s_-])(comments?|commentlist|disqus|replies|reply|respond)(?:$|[\s_-])", re.I)
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?:!|\?)[^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*(?:\"|$)|'[^']*(?:'|$))|[^>])*+)(?:>|$)", re.S
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Block:
    text: str
    linked: int
    around: bool
    article: bool
    heading: bool
    wrapper: int = 0
    home: int = 0


@dataclass
class _Open:
    """An open element; ``wrapper`` and ``home`` number the innermost wrapper and the outermost article it is in, or are 0."""

    name: str = ""
    around: bool = False
    article: bool = False
    wrapper: int = 0
    home: int = 0
    link: bool = False


@dataclass
class _Wrapper:
    """A form or an element whose name says that it surrounds an article."""

    above: int = 0
    home: int = 0
    form: bool = False
    comments: bool = False


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    open: list[_Open] = field(default_factory=list)
    parts: list[tuple[str, bool]] = field(default_factory=list)
    heading: bool = False
    #: Where the open elements of each name stand in ``open``, and under "" those that are blocks.
    places: dict[str, list[int]] = field(default_factory=lambda: defaultdict(list))
    wrappers: list[_Wrapper] = field(default_factory=lambda: [_Wrapper()])
    #: Of each outermost article: the wrapper it is in.
    homes: list[int] = field(default_factory=lambda: [0])

    def mark_wrapped(self) -> None:
        """Mark the blocks in forms and named elements, save those that wrap the article itself.

        Such a wrapper holds the page's longest article or, where there is none, most of
        its text. A form with most of the text is one too, and so is an element inside an
        article that holds most of it, unless readers wrote that.
        """
        words, lengths, whole = [0] * len(self.wrappers), [0] * len(self.homes), [0] * len(self.homes)
        for block in self.blocks:
            n = len(block.text.split())
            words[block.wrapper] += n
            whole[block.home] += n
            lengths[block.home] += 0 if block.around else n
        for i in range(len(words) - 1, 0, -1):
            words[self.wrappers[i].above] += words[i]
        longest = max(range(1, len(lengths)), key=lengths.__getitem__, default=0)
        harmless = {0} | {
            i for i, w in enumerate(self.wrappers)
            if ((w.form or not longest) and 2 * words[i] > words[0]) or (w.home and not w.comments and 2 * words[i] > whole[w.home])
        }
        at = self.homes[longest]
        while at:
            harmless.add(at)
            at = self.wrappers[at].above
        for block in self.blocks:
            block.around = block.around or block.wrapper not in harmless

    def end_block(self) -> None:
        text = " ".join("".join(x for x, _ in self.parts).split())
        if text:
            linked = sum(len(x.split()) for x, link in self.parts if link)
            inside = self.open[-1] if self.open else _Open()
            self.blocks.append(Block(text, linked, inside.around, inside.article, self.heading, inside.wrapper, inside.home))
        self.parts = []

    def close(self, place: int) -> None:
        """Close the open elements from ``place`` on."""
        while len(self.open) > place:
            name = self.open.pop().name
            self.places[name].pop()
            if name in BLOCKS:
                self.places[""].pop()

    def start(self, name: str, attributes: str) -> None:
        if name == "a":
            self.end(name)
        if name in BLOCKS:
            self.end_block()
            # A paragraph, item or cell ends where its next sibling begins.
            if self.open and self.open[-1].name == name and name in {"p", "li", "td", "th", "tr", "dd", "dt", "option"}:
                self.close(len(self.open) - 1)
        if name in VOID:
            if name == "br":
                self.parts.append((" ", False))
            return
        above = self.open[-1] if self.open else _Open()
        names = [" ".join(m) for m in NAMES.findall(attributes)] if name not in {"html", "body", "article", "main"} else []
        page_header = name == "header" and not above.article
        wrapper, home, article = above.wrapper, above.home, name in {"article", "main"}
        if article and not home:
            self.homes.append(wrapper)
            home = len(self.homes) - 1
        if name == "form" or any(map(AROUND_NAME.search, names)):
            comments = self.wrappers[wrapper].comments or any(map(COMMENT_NAME.search, names))
            self.wrappers.append(_Wrapper(wrapper, home, name == "form", comments))
            wrapper = len(self.wrappers) - 1
        self.places[name].append(len(self.open))
        if name in BLOCKS:
            self.places[""].append(len(self.open))
        around = above.around or name in AROUND or page_header
        self.open.append(_Open(name, around, above.article or article, wrapper, home, above.link or name == "a"))
        self.heading = name in {"h1", "h2", "h3", "h4", "h5", "h6"} or (self.heading and name not in BLOCKS)

    def end(self, name: str) -> None:
        if name in BLOCKS:
            self.end_block()
            self.heading = False
        place, block = (x[-1] if x else -1 for x in (self.places[name], self.places[""]))
        # An inline element that began outside the current block stays open.
        if place >= 0 and (name in BLOCKS or place > block):
            self.close(place)


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, white space joined and character references decoded."""
    reader, at = _Reader(), 0
    while at < len(html):
        token = TOKEN.search(html, at)
        text = html[at : token.start() if token else len(html)]
        if text:
            reader.parts.append((unescape(text), bool(reader.open) and reader.open[-1].link))
        if not token:
            break
        at = token.end()
        closing, name = token[1], (token[2] or "").lower()
        if name in HIDDEN and not closing:
            close = re.compile(rf"</{name}\s*>|{'<body' if name == 'head' else '$(?!.)'}", re.I).search(html, at)
            if not (token[3] or "").endswith("/"):
                at = len(html) if close is None else close.start() if name == "head" else close.end()
        elif name:
            reader.end(name) if closing else reader.start(name, token[3] or "")
    reader.end_block()
    reader.mark_wrapped()
    return reader.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Words and link density of each block and its neighbours, then what is around it."""
    words = np.array([0, *[len(b.text.split()) for b in blocks], 0], float)
    density = np.array([0, *[b.linked for b in blocks], 0]) / np.maximum(words, 1)
    flags = np.array([[b.around, b.article, b.heading] for b in blocks], float).reshape(-1, 3)
    shifts = [x[i : len(x) - 2 + i] for x in (words, density) for i in range(3)]
    return np.column_stack([*shifts, flags])


@dataclass
class Tree:
    """A binary decision tree; a leaf has no column."""

    share: float
    column: int = -1
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, depth: int = 6, least: int = 4) -> Tree:
        """Split where the Gini impurity falls most, down to pure, small or deep leaves."""
        node, best = cls(float(y.mean())), 1e-9
        if depth and len(y) >= 2 * least:
            for column in range(x.shape[1]):
                values = np.unique(x[:, column])
                for limit in (values[1:] + values[:-1]) / 2:
                    low = x[:, column] <= limit
                    n = low.sum()
                    if least <= n <= len(y) - least:
                        spread = sum(y[side].var() * side.mean() for side in (low, ~low))
                        if y.var() - spread > best:
                            best, node.column, node.limit = y.var() - spread, column, float(limit)
        if node.column >= 0:
            low = x[:, node.column] <= node.limit
            node.low, node.high = (cls.fit(x[side], y[side], depth - 1, least) for side in (low, ~low))
        return node

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.column < 0:
            return np.full(len(x), self.share)
        return np.where(x[:, self.column] <= self.limit, self.low.predict(x), self.high.predict(x))


#: Where labelled blocks stand: markup before and after them, and whether they belong to the article.
LABELLED_PLACES = [
    ("<article><p>", "</p></article>", 1),
    ("<article><h1>", "</h1></article>", 1),
    ("<article><ul><li>", "</li></ul></article>", 1),
    ("<article><blockquote>", "</blockquote></article>", 1),
    ("<main><p>", "</p></main>", 1),
    ("<main><div class='text'><p>", "</p></div></main>", 1),
    ("<nav><ul><li>", "</li></ul></nav>", 0),
    ("<footer>", "</footer>", 0),
    ("<header>", "</header>", 0),
    ("<aside><p>", "</p></aside>", 0),
    ("<div class='ad'>", "</div>", 0),
    ("<div class='cookie-notice'>", "</div>", 0),
    ("<form>", "</form>", 0),
    ("<article><div class='comments'><p>", "</p></div></article>", 0),
    ("<article><aside>", "</aside></article>", 0),
    ("<article><nav>", "</nav></article>", 0),
]


def plain_page(draw: np.random.Generator) -> list[tuple[str, int, bool, int]]:
    """A made-up page without an article element: element, words, whether linked, and label of each block in order.

    Links and short blocks next to them surround an article of headings, long
    paragraphs and short ones next to long text. Either side may be missing.
    """
    some = lambda low, high: int(draw.integers(low, high + 1))
    links = lambda: [("li", some(1, 9), True, 0) for _ in range(some(1, 5))]
    page = ([("div", some(1, 6), False, 0)] * some(0, 1) + links()) * some(0, 1) + [("h1", some(1, 12), False, 1)] * some(0, 1)
    for _ in range(some(0, 5)):
        page.append(("p", some(12, 90), False, 1))
        page += [[], [("h2", some(1, 8), False, 1)], [("p", some(1, 11), False, 1)], [("h2", some(1, 5), False, 1), ("p", some(1, 11), False, 1)]][some(0, 3)]
    page.append(("p", some(12, 90), False, 1))
    after = [("h3", some(1, 4), False, 0)] * some(0, 1) + links() + [("div", some(1, 7), False, 0)] * some(0, 1)
    return page + (after + [("p", some(20, 60), True, 0)] * some(0, 1)) * some(0, 1)


def labelled_blocks(seed: int = 3, pages: int = 240) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of blocks on made-up pages: mixes of labelled places, and whole pages without an article element."""
    draw = np.random.default_rng(seed)
    features, labels = [], []
    for page in range(pages):
        if page % 2:
            places = [LABELLED_PLACES[draw.integers(len(LABELLED_PLACES))] for _ in range(10)]
            blocks = [(*place[:2], int(draw.choice([1, 3, 8, 20, 60])), bool(draw.integers(2)), place[2]) for place in places]
        else:
            blocks = [(f"<div><{name}>", f"</{name}></div>", n, link, label) for name, n, link, label in plain_page(draw)]
        html = ""
        for before, after, n, link, label in blocks:
            words = " ".join(["word"] * n)
            html += before + (f"<a href='/'>{words}</a>" if link else words) + after
            labels.append(label)
        features.append(block_features(read_blocks(html)))
    return np.concatenate(features), np.array(labels, float)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """``page_id``, ``url``, the article's ``text``, ``n_chars`` and ``n_blocks`` of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. White space inside a
    block becomes one space, and blocks are joined by line feeds in page order.
    A null or empty page and one without an article have an empty text; broken
    and cut off markup is read as far as it goes; repeated rows come back as
    often as they came, and an empty table gives an empty result.
    """
    tree = tree or Tree.fit(*labelled_blocks())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, counts = [], []
            for html in batch["html"]:
                blocks = read_blocks(html or "")
                keep = tree.predict(block_features(blocks)) >= 0.5 if blocks else []
                chosen = [b.text for b, k in zip(blocks, keep, strict=True) if k]
                texts.append("\n".join(chosen))
                counts.append(len(chosen))
            yield pd.DataFrame({
                "page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts], "n_blocks": counts
            })

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long, n_blocks long")
