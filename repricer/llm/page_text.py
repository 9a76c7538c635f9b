"""The main text of web pages, by a tree-structured graphical model.

A page's block elements and text runs form a tree in which each node is
content or not. Features of a node (tag, class words, length, links) speak for
one or the other; potentials between parent and child make content keep
together. Messages passed up and down the tree give exact marginals. Weights
are trained on pages whose markup names their parts (article, nav, footer...),
re-dressed in other common layouts so that the model doesn't depend on one.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 200

# Elements whose text is never shown as text.
HIDDEN = frozenset("script style noscript template textarea select button svg iframe object title".split())
# Those whose content is raw text: without an end tag they run to the end of the page.
RAW = frozenset("script style textarea iframe title".split())
ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN}
# What can stand in a head; anything else ends it.
IN_HEAD = frozenset("base link meta".split()) | {"html"}
# A quote only counts right after an equals sign; elsewhere (title=it's) it is an ordinary character.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>""",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr input picture source map area audio video canvas".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of these kinds.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MAIN = frozenset("article main content post entry story body text".split())
ASIDE = frozenset(
    "nav header footer aside form ad ads advert advertisement banner sidebar side comment comments reply cookie consent "
    "notice alert menu breadcrumb share social related promo sponsored subscribe newsletter widget popup modal".split()
)


@dataclass
class Node:
    """A block element or, with ``text``, a run of text inside one."""

    parent: int
    features: list[str]
    text: str | None = None
    names: frozenset[str] = field(default_factory=frozenset)


def page_tree(page: str) -> list[Node]:
    """The page's blocks and text runs in page order, parents first."""
    nodes = [Node(-1, ["root"])]
    stack: list[tuple[str, int]] = [("", 0)]
    parts: list[str] = []
    linked = depth = at = 0
    in_head = False
    unclosed: set[str] = set()  # hidden elements without an end tag from here on

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            n, share = len(text), linked / max(1, len(text))
            features = ["run", f"length:{min(8, n.bit_length())}", f"links:{min(3, int(share * 4))}"]
            if text[-1] in ".!?:;\"'":
                features.append("sentence")
            nodes.append(Node(stack[-1][1], features, text))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(html.unescape(text))
            linked += len(text) if depth else 0

    while token := TOKEN.search(page, at):
        add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in HIDDEN and not token["end"] and tag not in unclosed:
            if tag == "svg" and token["attributes"].endswith("/"):
                continue
            if end := ENDS[tag].search(page, at):
                at = end.end()
                continue
            if tag in RAW:
                at = len(page)
                break
            unclosed.add(tag)
        if tag == "head":
            in_head = not token["end"]
            continue
        if in_head and tag in IN_HEAD:
            continue
        in_head = False
        if tag == "a":
            depth = 0 if token["end"] else 1
        if tag == "br":
            parts.append(" ")
        if tag in INLINE or tag == "br":
            continue
        flush()
        if token["end"]:
            found = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if found:
                del stack[found:]
            continue
        while stack[-1][0] in CLOSES.get(tag, {"p"}):
            stack.pop()
        words = {w.lower() for m in NAMES.finditer(token["attributes"]) for w in re.findall(r"[A-Za-z]+", m[0].split("=", 1)[1])}
        names = frozenset(words | {tag})
        nodes.append(Node(stack[-1][1], ["block", f"tag:{tag}", *(f"name:{w}" for w in sorted(names))], None, names))
        if tag not in VOID:
            stack.append((tag, len(nodes) - 1))
    add(page[at:])
    flush()
    return nodes


def softplus(x: float) -> float:
    return x + math.log1p(math.exp(-x)) if x > 0 else math.log1p(math.exp(x))


def logistic(x: float) -> float:
    return 1 / (1 + math.exp(-x)) if x > -500 else 0.0


@dataclass
class PageModel:
    """Log-odds of content per feature, and potentials between parent and child.

    ``pairs[kind]`` holds the log potentials of (parent, child) being (not,
    content), (content, not) and (content, content); (not, not) is 0.
    """

    weights: dict[str, float]
    pairs: dict[str, list[float]]

    def marginals(self, nodes: list[Node]) -> tuple[list[float], list[list[float]]]:
        """P(content) of each node; for each child the pair probabilities as in ``pairs``."""
        own = [sum(self.weights.get(f, 0.0) for f in n.features) for n in nodes]
        up = [0.0] * len(nodes)  # log-odds message from each node to its parent
        inside = own[:]
        for k in range(len(nodes) - 1, 0, -1):
            a, b, c = self.pairs[nodes[k].features[0]]
            up[k] = b + softplus(inside[k] + c - b) - softplus(inside[k] + a)
            inside[nodes[k].parent] += up[k]
        belief = inside[:]
        both = [[0.0] * 3 for _ in nodes]
        for k in range(1, len(nodes)):
            a, b, c = self.pairs[nodes[k].features[0]]
            outer = belief[nodes[k].parent] - up[k]
            belief[k] = inside[k] + (a + softplus(outer + c - a) - softplus(outer + b))
            scores = (0.0, a + inside[k], b + outer, c + inside[k] + outer)
            top = max(scores)
            total = sum(math.exp(s - top) for s in scores)
            both[k] = [math.exp(s - top) / total for s in scores[1:]]
        return [logistic(x) for x in belief], both


def untrained() -> PageModel:
    """What the words of HTML itself say, before any page is seen."""
    weights = {f"name:{w}": 2.0 for w in MAIN} | {f"name:{w}": -3.0 for w in ASIDE} | {"links:3": -1.0}
    return PageModel(defaultdict(float, weights), {"block": [-2.0, -0.5, 2.0], "run": [-3.0, -1.0, 3.0]})


def marked_content(nodes: list[Node]) -> list[bool]:
    """Labels from markup that names its parts: inside an article or main part, outside all asides."""
    labels: list[bool] = []
    barred: list[bool] = []
    for node in nodes:
        above = (labels[node.parent], barred[node.parent]) if node.parent >= 0 else (False, False)
        barred.append(above[1] or bool(node.names & ASIDE))
        labels.append(not barred[-1] and (above[0] or bool(node.names & MAIN - {"body", "text"})))
    return labels


LAYOUTS = [("<article>", "</article>"), ("<main>", "</main>"), ('<div class="post-content">', "</div>"),
           ('<div id="main"><div class="entry">', "</div></div>"), ('<section class="story">', "</section>")]


# What paragraphs of an article can stand in.
HOLDERS = [("<ul><li>", "</li></ul>"), ("<ol><li>", "</li></ol>"), ("<div>", "</div>"), ("<div><div><p>", "</p></div></div>"),
           ("<table><tr><td>", "</td></tr></table>"), ("<blockquote><p>", "</p></blockquote>")]


def reheld(page: str, rng: random.Random) -> str:
    """The page with some paragraphs of its article in lists, tables and nested blocks, short ones among them."""

    def paragraph(found: re.Match) -> str:
        if rng.random() < 0.5:
            return found[0]
        start, end = rng.choice(HOLDERS)
        text = found[1]
        if "li" in start and "<" not in text:
            text = "</li><li>".join(re.split(r"(?<=[.,]) ", text))
        return start + text + end

    return re.sub(
        r"<article\b.*?</article>", lambda whole: re.sub(r"<p>(.*?)</p>", paragraph, whole[0], flags=re.S), page, flags=re.S
    )


def redressed(page: str, rng: random.Random) -> str:
    """The page with its article in another layout, beside other parts that hold its own sentences."""
    start, end = rng.choice(LAYOUTS)
    texts = re.findall(r"<p>([^<]{20,400})", page) or ["More."]
    block = lambda: (lambda tag: f"<{tag}>{rng.choice(texts)}</{tag}>")(rng.choice(["p", "h1", "h2", "li"]))
    inner = [f'<div class="{w}">{block()}</div>' for w in rng.sample(sorted(ASIDE), 3)]
    outer = [f"<{t}>{block()}</{t}>" for t in rng.sample(["aside", "header", "form", "footer", "nav"], 2)]
    page = re.sub(r"<article\b[^>]*>", lambda _: outer[0] + start, reheld(page, rng))
    return page.replace("</article>", rng.choice(inner) + end + "".join(inner[:2]) + outer[1])


def fit_pages(pages: list[str], rounds: int = 6, rate: float = 0.1, seed: int = 7) -> PageModel:
    """Trains on labelled pages by gradient steps on their likelihood."""
    rng, model = random.Random(seed), untrained()
    trees = [page_tree(p) for page in pages for p in (page, redressed(page, rng))]
    known = [(t, y) for t in trees if any(y := marked_content(t))]
    for _ in range(rounds):
        rng.shuffle(known)
        for nodes, labels in known:
            belief, both = model.marginals(nodes)
            for k, node in enumerate(nodes):
                off = rate * (labels[k] - belief[k])
                if abs(off) > 1e-4:
                    for f in node.features:
                        model.weights[f] += off
                if k:
                    seen = (labels[node.parent], labels[k])
                    pair = model.pairs[node.features[0]]
                    for s, state in enumerate(((False, True), (True, False), (True, True))):
                        pair[s] += rate * ((seen == state) - both[k][s]) / len(nodes)
    return PageModel(dict(model.weights), model.pairs)


def main_text(page: str | None, model: PageModel) -> str:
    """The page's content blocks, one per line."""
    nodes = page_tree(page or "")
    belief, _ = model.marginals(nodes)
    return "\n".join(n.text for n, p in zip(nodes, belief, strict=True) if n.text and p > 0.5)


def train_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", rows: int = TRAINING_PAGES) -> PageModel:
    """Trains on at most ``rows`` pages that have an article element."""
    known = pages.where(F.col(html_col).contains("<article") & (F.length(html_col) < 50_000))
    placed = known.select(F.xxhash64(id_col).alias("place"), F.col(html_col).alias("page"))
    # First only the places, so that each task sends numbers and not pages.
    places = [r["place"] for r in placed.select("place").orderBy("place").limit(rows).collect()]
    chosen = placed.where(F.col("place") <= max(places, default=0)).orderBy("place", "page").limit(rows)
    return fit_pages([r["page"] for r in chosen.collect()])


def extract_main_text(pages: DataFrame, model: PageModel, html_col: str = "html") -> DataFrame:
    """All rows with page_id, url, ``text`` (empty if there is none) and ``n_chars``.

    A null page has no text. Rows are independent; repeated ids stay.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), shared.value) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col(html_col))
    return rows.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")
