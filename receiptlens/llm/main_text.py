"""Main text of web pages: a minimum cut separates the article from what surrounds it.

A page is read as blocks of text, one for each stretch without a block-level
tag. Every block gets costs for being called content or boilerplate. They come
from the containers around it, whose tags and names often state their role, and
from a small classifier of the text's form, which learns from the blocks
whose containers do state it. The costs are capacities to the two ends of a flow
network. Blocks that follow each other or share a parent are joined by further edges, so a
short line between paragraphs goes with them. The cheapest cut labels all blocks at once.

A null or empty page has no text. Malformed markup is read as far as possible.
Every row gives one result, repeated and missing page ids included.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.text import bounded_sample, raw_texts, read_table

#: Pages from which the form of content and boilerplate is learned.
LEARN_FROM = 4_000
#: Weight of a container's stated role. It outweighs form and neighbours together.
STATED = 6.0
#: Most that the form of a text counts.
FORM = 2.0
#: Capacity between neighbouring blocks with the same parent, and between siblings with others between them.
NEXT, SIBLING = 0.8, 0.4

# Tags that never hold readable text, and those without an end tag.
SILENT = {"script", "style", "title", "noscript", "template", "iframe", "svg", "textarea", "select", "button", "object"}
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
# Tags within a line of text; all others begin a new block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr", "img", "br",
}
# Tags whose start ends an open element of the same kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {"div", "ul", "ol", "table", "article", "section", "nav", "aside", "footer", "header", "main", "form",
                  "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "dl", "hr", "p"}

CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
# Words in classes, ids and roles that tell what a container is for.
CONTENT_NAMES = {"article", "articlebody", "content", "main", "post", "entry", "story"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "banner", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "header",
    "masthead", "footer", "contentinfo", "sidebar", "complementary", "widget", "related", "recommended", "share",
    "sharing", "social", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay",
    "newsletter", "subscribe", "subscription", "signup", "login", "search", "comment", "comments", "commentlist",
    "respond", "reply", "replies", "disqus",
}
NAME = re.compile(r"[a-z]+")


def stated_role(tag: str, attributes: list[tuple[str, str | None]], around: float) -> float:
    """The role of what an element holds: ``STATED`` for content, its negative for boilerplate, 0 if unknown.

    Boilerplate holds nothing but boilerplate. A header within an article belongs to it.
    """
    if around < 0 or tag in ("html", "body"):
        return around
    if tag in BOILERPLATE_TAGS or tag == "header" and around == 0:
        return -STATED
    hints = 0
    for name, value in attributes:
        if name in ("class", "id", "role") and value:
            for part in value.lower().split():
                words = NAME.findall(part)
                # Names like has-sidebar or no-comments tell the state of a page, not a role.
                if words and words[0] not in ("has", "with", "no", "is"):
                    hints += any(word in CONTENT_NAMES for word in words) - any(word in BOILERPLATE_NAMES for word in words)
    if hints < 0:
        return -STATED
    return STATED if hints > 0 or tag in CONTENT_TAGS else around


class PageBlocks(HTMLParser):
    """Blocks of a page in order: (text, share of it in links, parent element, depth, stated role, heading)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, int, int, float, bool]] = []
        self.open: list[tuple[str, int, float]] = [("", 0, 0.0)]
        self.counts: dict[str, int] = {}
        self.elements = self.links = self.silent = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, parent, role = self.open[-1]
            heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            # A paragraph's parent is what holds it, so paragraphs in a row are siblings.
            if len(self.open) > 1 and tag != "div":
                parent = self.open[-2][1]
            share = min(1.0, self.linked / len(text))
            self.blocks.append((text, share, parent, len(self.open), role, heading))
        self.parts, self.linked = [], 0

    def leave(self, tags: set[str]) -> None:
        """Close the innermost element if it is one of the tags."""
        while self.open[-1][0] in tags:
            self.counts[self.open.pop()[0]] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            self.silent += 1
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        if tag in INLINE or tag in SILENT:
            return
        self.end_block()
        if tag in ENDS_PARAGRAPH:
            self.leave({"p"})
        self.leave(SELF_CLOSING.get(tag, set()))
        if tag not in VOID:
            self.elements += 1
            self.counts[tag] = self.counts.get(tag, 0) + 1
            self.open.append((tag, self.elements, stated_role(tag, attrs, self.open[-1][2])))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash at the end means nothing in HTML, but scripts and the like are then taken as empty.
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT:
            self.silent = max(0, self.silent - 1)
        elif tag == "a":
            self.links = 0
        if tag in INLINE or tag in SILENT:
            return
        self.end_block()
        if self.counts.get(tag):
            while True:
                closed = self.open.pop()[0]
                self.counts[closed] -= 1
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += self.links * len(data)


def page_blocks(html: str) -> list[tuple[str, float, int, int, float, bool]]:
    page = PageBlocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page.blocks


def form_of(text: str, linked: float, heading: bool) -> list[str]:
    """What the classifier sees of a block: never its words, only their number, links and punctuation."""
    words = text.count(" ") + 1
    return [
        f"words {min(8, words.bit_length())}",
        f"links {math.ceil(linked * 2)}",
        f"sentence {text[-1] in '.!?…。'}",
        f"heading {heading}",
    ]


def learn_forms(pages: DataFrame, most: int = LEARN_FROM) -> dict[str, float]:
    """Log odds of content for every form, from blocks whose containers state their role.

    Learns from about ``most`` pages, picked by a hash of their id. The result has a few dozen entries.
    """

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, bool], int] = {}
            for raw in raw_texts(batch["html"]):
                for text, linked, _, _, role, heading in page_blocks(raw.decode("utf-8", "replace")):
                    if role:
                        for form in form_of(text, linked, heading):
                            counts[form, role > 0] = counts.get((form, role > 0), 0) + 1
            rows = [{"form": form, "content": content, "blocks": n} for (form, content), n in counts.items()]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema({"form": pa.string(), "content": pa.bool_(), "blocks": pa.int64()})
            )

    sample = bounded_sample(pages, "page_id", most).select("html")
    found = sample.mapInArrow(forms, "form string, content boolean, blocks long")
    content, other = F.sum(F.when(F.col("content"), F.col("blocks"))), F.sum(F.when(~F.col("content"), F.col("blocks")))
    rows = found.groupBy("form").agg(F.coalesce(content, F.lit(0)), F.coalesce(other, F.lit(0))).collect()
    totals = [sum(row[i] for row in rows if row[0].startswith("heading ")) for i in (1, 2)]
    if not all(totals):
        return {}
    return {form: math.log((yes + 1) / (totals[0] + 1)) - math.log((no + 1) / (totals[1] + 1)) for form, yes, no in rows}


def smoothness_edges(blocks: list[tuple[str, float, int, int, float, bool]]) -> list[tuple[int, int, float]]:
    """(block, later block, capacity): neighbours, the more the closer in the tree, and siblings apart."""
    edges, last = [], {}
    for here, (_, _, parent, depth, _, _) in enumerate(blocks):
        if here:
            _, _, before, depth_before, _, _ = blocks[here - 1]
            apart = 0 if parent == before else 1 + abs(depth - depth_before)
            edges.append((here - 1, here, NEXT / (1 + apart)))
        if last.get(parent, here) < here - 1:
            edges.append((last[parent], here, SIBLING))
        last[parent] = here
    return edges


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labels of least cost: a node that is not True pays its gain, if positive, else a True one pays its negative.

    An edge costs its capacity if its ends differ. Of equally cheap labellings, the one with most True nodes.
    Nodes with a gain above all their edges are decided at once; blocking flows settle the rest.
    """
    gains = list(gains)
    near: list[dict[int, float]] = [{} for _ in gains]
    for one, other, capacity in edges:
        near[one][other] = near[one].get(other, 0.0) + capacity
        near[other][one] = near[other].get(one, 0.0) + capacity
    labels: list[bool | None] = [None] * len(gains)
    waiting = deque(range(len(gains)))
    while waiting:
        node = waiting.popleft()
        if labels[node] is None and abs(gains[node]) > sum(near[node].values()):
            labels[node] = gains[node] > 0
            for other, capacity in near[node].items():
                del near[other][node]
                gains[other] += capacity if labels[node] else -capacity
                waiting.append(other)
            near[node] = {}
    rest = [node for node, label in enumerate(labels) if label is None]
    if rest:
        lost = push_flow(rest, gains, near)
        for node in rest:
            labels[node] = node not in lost
    return labels


def push_flow(nodes: list[int], gains: list[float], near: list[dict[int, float]]) -> set[int]:
    """Send the most flow from nodes with a gain to those with a loss; returns the nodes that could still send some.

    ``gains`` and ``near`` become what is left of the capacities.
    """
    tiny = 1e-9
    while True:
        # Steps from every node to the nearest one that can still take flow.
        steps = {node: 0 for node in nodes if gains[node] < -tiny}
        waiting = deque(steps)
        while waiting:
            node = waiting.popleft()
            for other in near[node]:
                if other not in steps and near[other][node] > tiny:
                    steps[other] = steps[node] + 1
                    waiting.append(other)
        starts = [node for node in nodes if gains[node] > tiny and node in steps]
        if not starts:
            return set(steps)
        arcs = {node: iter(near[node]) for node in steps}
        for start in starts:
            path = [start]
            while path and gains[start] > tiny:
                node = path[-1]
                if gains[node] < -tiny:
                    pairs = list(zip(path, path[1:]))
                    flow = min([gains[start], -gains[node]] + [near[one][other] for one, other in pairs])
                    gains[start] -= flow
                    gains[node] += flow
                    for one, other in pairs:
                        near[one][other] -= flow
                        near[other][one] += flow
                    path, arcs[start] = [start], iter(near[start])
                    continue
                for other in arcs[node]:
                    if near[node][other] > tiny and steps.get(other, -1) == steps[node] - 1:
                        path.append(other)
                        break
                else:
                    path.pop()


def main_text(html: str, forms: dict[str, float]) -> str:
    """The page's content blocks, joined by one space."""
    blocks = page_blocks(html)
    gains = []
    for text, linked, _, _, role, heading in blocks:
        odds = sum(forms.get(form, 0.0) for form in form_of(text, linked, heading))
        gains.append(role + max(-FORM, min(FORM, odds)))
    labels = minimum_cut(gains, smoothness_edges(blocks))
    return " ".join(block[0] for block, kept in zip(blocks, labels) if kept)


def extract_main_text(pages: DataFrame, forms: dict[str, float] | None = None) -> DataFrame:
    """page_id, url and the main text of every page; ``forms`` are learned from the pages if not given."""
    forms = learn_forms(pages) if forms is None else forms

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(raw.decode("utf-8", "replace"), forms) for raw in raw_texts(batch["html"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
