"""Extract a page's main text with a tree-structured graphical model of its elements.

Block elements and the text runs between them form a tree. Every node is content or
not. Its own features (tag, class and id words, text and links) give a local
potential; a potential on each edge says how far a child agrees with its parent. One
pass up and one down the tree (sum-product) give each node's exact marginal, so that a
paragraph counts as content more easily inside an article than in a side column.

Both potentials are learned from labelled pages: small ones made up for this purpose in
the layouts of blogs, news sites, shops and forums.
"""

from __future__ import annotations

import functools
import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedframe.llm.labelled_sample import adam, sigmoid
from feedframe.llm.words import pieces

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>?", re.S)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
WORD = re.compile(r"[a-z]+")
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
figure footer form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section
select summary table tbody td tfoot th thead tr ul""".split())
#: Their text is never shown as text of the page.
SKIPPED = frozenset("script style template noscript iframe svg textarea title head select button object audio video canvas".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open element ends where one of these begins.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}
#: Words in class, id and role that tell what an element is for.
PURPOSE = {
    "main": "article main content post entry story body text prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toc toolbar",
    "edge": "header footer masthead banner copyright legal foot top bottom",
    "side": "sidebar side aside widget related recommended popular trending more teaser share social tags",
    "advert": "ad ads adv advert advertisement sponsor sponsored promo promotion outbrain taboola",
    "notice": "cookie consent notice alert popup modal newsletter subscribe signup login gdpr overlay hidden",
    "comment": "comment comments reply replies respond discussion disqus reactions",
}
TAGS = ["article", "main", "nav", "header", "footer", "aside", "form", "p", "li", "ul", "div", "section", "h", "td", "#text", "blockquote", "pre", "figure"]
FEATURES = [*TAGS, *PURPOSE, "links", "long", "short", "none"]


@dataclass
class Node:
    tag: str
    parent: int
    purpose: str = ""
    text: list[str] = field(default_factory=list)
    linked: int = 0
    labelled: bool = False


def parse(page: str) -> list[Node]:
    """Block elements and text runs in page order; a node's parent comes before it."""
    nodes, stack, at, links = [Node("html", 0)], [("html", 0)], 0, 0
    run: Node | None = None
    size = len(page)
    while at < size:
        token = TOKEN.search(page, at)
        begin = token.start() if token else size
        if begin > at:
            text = html.unescape(page[at:begin])
            if run is None:
                run = Node("#text", stack[-1][1])
                nodes.append(run)
            run.text.append(text)
            run.linked += len(text) if links else 0
        if not token:
            break
        at, name = token.end(), (token[2] or "").lower()
        if not name:
            continue
        if name == "br":
            if run:
                run.text.append(" ")
        elif name == "a":
            links = 0 if token[1] else 1
        elif token[1]:
            if name in BLOCKS:
                run, links = None, 0
                if any(tag == name for tag, _ in stack[1:]):
                    while stack.pop()[0] != name:
                        pass
        elif name in SKIPPED:
            run = None if name in ("select", "button") else run
            if name == "head":
                continue
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else (size if name in ("script", "style", "textarea", "title") else at)
        elif name in BLOCKS:
            run, links = None, 0
            while len(stack) > 1 and name in ENDS.get(stack[-1][0], ()):
                stack.pop()
            given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(token[3])} if token[3] else {}
            hidden = "hidden" in given or "display:none" in given.get("style", "").replace(" ", "")
            node = Node(name, stack[-1][1], " ".join([given.get("class", ""), given.get("id", ""), given.get("role", ""), "hidden" * hidden]).lower())
            node.labelled = "labelled-main" in node.purpose or (nodes[node.parent].labelled and "labelled-other" not in node.purpose)
            nodes.append(node)
            if name not in VOID:
                stack.append((name, len(nodes) - 1))
    for node in nodes:
        if node.tag == "#text":
            node.labelled = nodes[node.parent].labelled
    return nodes


@functools.cache
def own_features(tag: str, purpose: str) -> np.ndarray:
    """Features of an element without its text."""
    row = np.zeros(len(FEATURES))
    tag = "h" if re.fullmatch("h[1-6]", tag) else tag
    if tag in TAGS:
        row[TAGS.index(tag)] = 1
    words = set(WORD.findall(purpose.replace("labelled-main", "").replace("labelled-other", "")))
    for i, listed in enumerate(PURPOSE.values()):
        row[len(TAGS) + i] = bool(words & set(listed.split()))
    return row


def features(nodes: list[Node]) -> np.ndarray:
    """Features of each node, and those that any element around it has."""
    rows = np.array([own_features(n.tag, n.purpose) for n in nodes])
    around = np.zeros_like(rows)
    for i, n in enumerate(nodes[1:], 1):
        np.maximum(around[n.parent], rows[n.parent], out=around[i])
    for row, n in zip(rows, nodes):
        if n.tag == "#text":
            size = sum(map(len, n.text))
            row[-4:] = n.linked / max(1, size), size > 80, size < 20, size == 0
    return np.hstack([rows, around])


def marginals(local: np.ndarray, parents: list[int], agree: np.ndarray) -> np.ndarray:
    """Each node's probability of being content.

    ``local`` has the log-odds of each node, ``agree`` the edge potentials by parent and
    child state. Messages are sums over a child's two states, kept as log-odds.
    """
    a, b = agree[1, 1] / agree[1].sum(), agree[0, 1] / agree[0].sum()
    up, sent = local.tolist(), [0.0] * len(parents)

    def message(x: float, one: tuple[float, float], zero: tuple[float, float]) -> float:
        e = np.exp(min(40.0, max(-40.0, x)))
        return float(np.log((one[1] * e + one[0]) / (zero[1] * e + zero[0])))

    for i in range(len(parents) - 1, 0, -1):
        sent[i] = message(up[i], (1 - a, a), (1 - b, b))
        up[parents[i]] += sent[i]
    total = up[:]
    for i in range(1, len(parents)):  # what the parent knows without this child
        total[i] += message(total[parents[i]] - sent[i], (b, a), (1 - b, 1 - a))
    return sigmoid(np.array(total))


@functools.cache
def learned() -> tuple[np.ndarray, np.ndarray]:
    """Weights of the local potential, and the edge potentials, from the labelled pages."""
    pages = [parse(p) for p in labelled_pages()]
    x = np.concatenate([features(p) for p in pages])
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.array([n.labelled for p in pages for n in p], float)
    agree = np.ones((2, 2))
    for p in pages:
        for n in p[1:]:
            agree[int(p[n.parent].labelled), int(n.labelled)] += 1
    fit = adam({"w": np.zeros(x.shape[1])}, lambda p: {"w": x.T @ (sigmoid(x @ p["w"]) - y) / len(y) + 1e-5 * p["w"]}, 1500, 0.05)
    fit["w"][-1] -= np.log(y.mean() / (1 - y.mean()))  # the edges already say how common content is
    return fit["w"], agree


def main_text(page: str) -> str:
    """The text of all runs that are content, one per line."""
    nodes = parse(page)
    weights, agree = learned()
    content = marginals(features(nodes) @ weights[:-1] + weights[-1], [n.parent for n in nodes], agree) > 0.5
    blocks = (" ".join("".join(n.text).split()) for n, c in zip(nodes, content) if c and n.tag == "#text")
    return "\n".join(b for b in blocks if b)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``.

    Character references are decoded, white space inside a block is one space, and blocks
    are joined by line breaks. Null and empty pages, and pages without an article, have
    an empty text. Repeated rows come back as often as they occur; other columns are
    ignored.
    """
    def extract(batches):
        for batch, texts in pieces(batches, "html"):
            found = [main_text(t.decode()) for t in texts]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                                   pa.array([len(t) for t in found], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def labelled_pages() -> list[str]:
    """Pages made up for training: ``labelled-main`` marks the article, ``labelled-other`` what isn't part of it."""
    long = "This paragraph stands for the running text of an article, with several sentences. It goes on for a while, as such text does."
    links = "<ul>" + "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "World", "Science", "About us")) + "</ul>"
    p = f"<p>{long}</p>"
    inside = [f"<h1>A headline</h1>{p}{p}<p>Short.</p>", f"<h2>Title</h2><p><b>Lead in bold.</b><br></p>{p}<ul><li>First point</li><li>{long}</li></ul>{p}",
              f"<p>Brief note.</p><blockquote>{p}</blockquote><h3>Part</h3>{p}<pre>x = 1</pre>", f"<h1>One</h1><p>Two words</p><p>{long} <a href='#'>link</a></p>",
              f"{p}<table><tr><td>Year</td><td>1990</td></tr></table><figure><figcaption>A picture of it</figcaption></figure>{long}", "<h1>Only a title</h1><p>Word.</p>"]
    mains = ["<article class='labelled-main'>{}</article>", "<article class='story labelled-main'>{}</article>", "<main><article class='post labelled-main'>{}</article></main>",
             "<div id='content' class='labelled-main'>{}</div>", "<div class='entry-content labelled-main'>{}</div>",
             "<main class='labelled-main'><section>{}</section></main>", "<div class='page'><article class='labelled-main'><div class='body'>{}</div></article></div>"]
    other = ["<div class='ad'>" + long + "</div>", f"<aside class='sidebar'><h3>Related</h3>{links}<p>{long}</p></aside>",
             f"<div class='cookie-notice'><p>{long}</p></div>", f"<section class='comments' id='comments'><h3>Comments</h3><div class='comment'><p>{long}</p></div><p>Agreed!</p></section>",
             "<form class='newsletter'><p>Subscribe to our letter.</p></form>", f"<div class='sponsored'><p>{long}</p></div>", f"<div id='related'><h4>More stories</h4>{links}</div>",
             "<div class='share'>Share this</div>", f"<div role='alert'>{long}</div>", f"<section id='comments'><h2>Comments</h2><p>{long}</p><p>{long}</p></section>",
             f"<section class='related'><h2>More</h2><p>{long}</p></section>", f"<div class='comment-list'><ul><li>{long}</li><li>Thanks</li></ul></div>", f"<aside>{p}{p}</aside>", f"<form><p>{long}</p></form>", "<form><p>Sign in</p><label>Name</label></form>"]
    pages = []
    for i in range(420):
        main, text, a, b = mains[i % 7], inside[(i + i // 6) % 6], other[i % len(other)], other[(5 * i + 3 + i // len(other)) % len(other)]
        nested = (b.replace("class='", "class='labelled-other ", 1) if "class='" in b.split(">")[0]
                  else re.sub(r"^<(\w+)", r"<\1 class='labelled-other'", b))
        head = ["<nav>" + links + "</nav>", f"<header><p>Site name</p><nav>{links}</nav></header>", f"<div class='header'>Site name</div><div class='menu'>{links}</div>",
                f"<header><h2>Site name</h2><p>{long}</p></header>"][i % 4]
        foot = ["<footer>&copy; The site &middot; " + long + "</footer>", f"<div id='footer'><p>{long}</p></div>", f"<footer>{links}<p>Imprint</p></footer>"][i // 3 % 3]
        pages.append(f"<body>{head}{a if i % 2 else ''}{main.format(text + (nested if i % 4 else ''))}{'' if i % 2 else a}{b}{foot}</body>")
    return pages
