"""Main text of web pages, by a graphical model over the tree of elements.

Each element is main content or not. How likely depends on its own tag, class words, text
and links, and on its parent: potentials on the edges make a child tend to be what its
parent is. One pass of messages from the leaves up and one down (sum-product) give every
element's exact marginal probability. All weights are learned from labelled pages by
maximum likelihood, with the same message passing.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.llm.labelled_pages import labelled_pages
from crowdscore.llm.tables import table

# Elements that stand within a line of text and do not begin a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not page text.
HIDDEN = frozenset("head iframe noscript object script select style svg template textarea title".split())
# An inline element's end tag does not reach beyond these.
BLOCKS_ENDING_INLINE = ("article", "aside", "blockquote", "body", "div", "footer", "header", "li", "main", "nav", "p", "section", "td", "th")
# Elements that end when another of their own kind begins.
CLOSED_BY_NEXT = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*+(?:>|\Z)|[^<]++|<""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARK = re.compile(r"""\bdata-main\s*=\s*"?([01])""")


@dataclass
class Page:
    """The elements of a page in page order, and its text blocks.

    Blocks and named inline elements are elements of their own; other inline elements belong
    to what they stand in. A text block is a list of pieces, each with its element.
    """

    tags: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    inline: list[bool] = field(default_factory=list)
    text: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    blocks: list[list[tuple[int, str]]] = field(default_factory=list)

    def add(self, tag: str, names: str, parent: int, inline: bool = False) -> int:
        for column, value in zip((self.tags, self.names, self.parents, self.inline, self.text, self.linked), (tag, names, parent, inline, 0, 0)):
            column.append(value)
        return len(self.tags) - 1


class _Open:
    """The elements that are open, each with its place in the page; any is found without a walk through all."""

    def __init__(self, root: int):
        self.stack = [(root, "#page")]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def push(self, element: int, tag: str) -> None:
        self.places[tag].append(len(self.stack))
        self.stack.append((element, tag))

    def close(self, tags: tuple[str, ...], stop: tuple[str, ...] = ()) -> None:
        """End the innermost of the tags and all in it, unless one of `stop` stands between."""
        at = max((self.places[t][-1] for t in tags if self.places[t]), default=0)
        if at > max((self.places[t][-1] for t in stop if self.places[t]), default=0):
            while len(self.stack) > at:
                self.places[self.stack.pop()[1]].pop()


def parse(source: str) -> Page:
    """Read a page, well formed or not; a truncated one as far as it goes."""
    page = Page()
    inside = _Open(page.add("#page", "", -1))
    run: list[tuple[int, str]] = []
    links = at = 0
    formula = False

    def end_block() -> None:
        if any(piece.strip() for _, piece in run):
            page.blocks.append(run.copy())
        run.clear()

    while m := _TOKEN.match(source, at):
        at = m.end()
        tag = m[2]
        element = inside.stack[-1][0]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                piece = html.unescape(m[0])
                run.append((element, piece))
                size = len(piece.strip())
                page.text[element] += size
                if links:
                    page.linked[element] += size
            continue
        tag = tag.lower()
        if tag == "math":
            formula = not m[1]
        if formula or tag == "math":
            continue
        if tag == "a":
            links = 0 if m[1] else 1
        if tag in INLINE:
            if tag == "br":
                run.append((element, " "))
            elif m[1]:
                inside.close((tag,), BLOCKS_ENDING_INLINE)
            elif tag not in VOID:
                inside.push(page.add(tag, m[3], element, True) if _NAMES.search(m[3]) else element, tag)
            continue
        end_block()
        if m[1]:
            inside.close((tag,), ("td", "th", "table") if tag in ("p", "li") else ())
        elif tag in HIDDEN:
            if tag != "head" and not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(source, at)
                at = end.end() if end else len(source)
        elif tag not in VOID:
            links = 0
            inside.close(("p",), ("td", "th", "button", "object"))
            if tag in CLOSED_BY_NEXT:
                inside.close(CLOSED_BY_NEXT[tag], ("ul", "ol", "dl", "table", "select"))
            inside.push(page.add(tag, m[3], inside.stack[-1][0]), tag)
    end_block()
    return page


def features(page: Page) -> list[tuple[str, ...]]:
    """What is known of each element by itself: tag, words of its names, length and links of its text.

    Of an inline element only the names count: how long it is says nothing.
    """
    found = []
    for tag, names, inline, text, linked in zip(page.tags, page.names, page.inline, page.text, page.linked, strict=True):
        own = ["inline"] if inline else ["any", "<" + tag]
        if names:
            for m in _NAMES.finditer(names):
                own += {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", m[1] or m[2] or m[3] or "")}
        if text and not inline:
            own.append(f"text {min(3, len(str(text)))}")
            own.append("links" if 2 * linked > text else "no links")
        found.append(tuple(own))
    return found


def marginals(parents: list[int], own: np.ndarray | list[float], edge: tuple[float, float]) -> tuple[list[float], list[float]]:
    """Probability of content per element, and of agreeing with the parent, by sum-product.

    own: log odds of each element by itself. edge: log potentials of "both content" and
    "both not content"; a pair that differs has potential 1. Parents stand before children.
    """
    n = len(parents)
    both, neither = math.exp(edge[0]), math.exp(edge[1])
    yes = [math.exp(max(-30.0, min(30.0, x))) for x in own]
    no = [1.0] * n
    up: list[tuple[float, float]] = [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        a, b = yes[i] * both + no[i], yes[i] + no[i] * neither
        a, b = a / (a + b), b / (a + b)
        up[i] = a, b
        p = parents[i]
        yes[p] *= a
        no[p] *= b
        s = yes[p] + no[p]
        yes[p] /= s
        no[p] /= s
    content, agree = [0.0] * n, [0.0] * n
    content[0] = yes[0] / (yes[0] + no[0])
    for i in range(1, n):
        p, (a, b) = parents[i], up[i]
        # The parent's belief without what this child said, times each joint state.
        py, pn = content[p] / a, (1 - content[p]) / b
        yy, ny, yn, nn = py * yes[i] * both, pn * yes[i], py * no[i], pn * no[i] * neither
        total = yy + ny + yn + nn
        content[i], agree[i] = (yy + ny) / total, yy / total
    return content, agree


@dataclass
class TreeModel:
    weights: dict[str, float]
    edge: tuple[float, float]

    def main_text(self, source: str) -> str:
        """The page's main text: its content blocks in page order, one to a line."""
        page = parse(source)
        if not page.blocks:
            return ""
        get = self.weights.get
        own = [sum(get(f, 0.0) for f in fs) for fs in features(page)]
        content, _ = marginals(page.parents, own, self.edge)
        kept = ("".join(piece for node, piece in block if content[node] >= 0.5) for block in page.blocks)
        return "\n".join(text for block in kept if (text := " ".join(block.split())))


def train(pages: list[str], passes: int = 80, rate: float = 0.6, decay: float = 0.0005) -> TreeModel:
    """Fit to pages whose elements carry data-main="1" or "0"; others are like their parent.

    The gradient of the likelihood is the observed count of each feature less its expected
    count under the current marginals. Each weight's steps shrink with its past gradients,
    so that rare names are learned as fully as common tags.
    """
    known = []
    for source in pages:
        page = parse(source)
        truth = [0] * len(page.tags)
        for i in range(1, len(truth)):
            mark = _MARK.search(page.names[i])
            truth[i] = int(mark[1]) if mark else truth[page.parents[i]]
        known.append((page.parents, features(page), truth))
    weights: dict[str, float] = {}
    past: dict[str, float] = {}
    edge = [0.0, 0.0]
    for _ in range(passes):
        grad: dict[str, float] = {}
        g = [0.0, 0.0]
        for parents, feats, truth in known:
            own = [sum(weights.get(f, 0.0) for f in fs) for fs in feats]
            content, both = marginals(parents, own, (edge[0], edge[1]))
            for i, fs in enumerate(feats):
                for f in fs:
                    grad[f] = grad.get(f, 0.0) + truth[i] - content[i]
                if i:
                    p = parents[i]
                    g[0] += truth[i] * truth[p] - both[i]
                    g[1] += (1 - truth[i]) * (1 - truth[p]) - (1 - content[i] - content[p] + both[i])
        for f, x in grad.items():
            past[f] = past.get(f, 1e-9) + x * x
            weights[f] = weights.get(f, 0.0) * (1 - decay) + rate * x / math.sqrt(past[f])
        edge = [e + rate * x / len(known) / 8 for e, x in zip(edge, g, strict=True)]
    return TreeModel(weights, (edge[0], edge[1]))


def extract_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    The whole html is read; null reads as empty. A page without content has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(x) if (x := cell.as_py()) else "" for cell in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the folder's pages."""
    return extract_text(table(spark, folder, "pages"), train(labelled_pages()))
