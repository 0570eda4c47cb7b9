"""Extracts the main text of web pages by consensus on where each host puts it.

A page is read into text blocks, each with the path of the containers around it (tags and classes,
digits generalised). Menus, headers, footers, sidebars, notices, adverts, forms, comments by
readers, scripts and styles are left out. What marks them, a tag or a word in a class, id or role, is only
evidence: an element that holds nearly all text of its page stays, whatever it is called. Every page scores its containers by the running text in
them and names the best path; votes are counted per host in Spark, and every page is extracted anew
from the host's winning path that it has. Where none is present, the page's own best path holds.
From there the text is widened to the outermost container that adds headings or running text, so that
a headline beside sections, or paragraphs around a table, stay with the article.

Null or empty html gives an empty text. Hosts are compared in lower case; a null url belongs to a
host of its own. Repeated rows each vote and are extracted each. An empty table gives no rows. Each element of a page
is summed up once, so long and deeply nested pages take time in proportion. Input columns may have any name but
``_host`` and ``_won``; a column ``text`` is replaced.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasift.session import materialize, run_folder

# A path wins on its host with this share of the votes; so there are at most ten a host.
WINNING_SHARE = 0.1
# What a container's score keeps of text that lies one container deeper.
DEPTH_FACTOR = 0.8

RAW = ("script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "object", "math")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("body div section article main table tbody tr td center".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address details summary thead tfoot th caption hr html head header footer nav aside form fieldset".split())
NEVER_TEXT = frozenset("button select dialog menu head".split())
LEFT_OUT = frozenset("nav header footer aside form".split())
# Words in a class, id or role that mark what isn't the article.
OTHER_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side-?nav|nav\w*|menu\w*|breadcrumbs?|masthead|header|footer|contentinfo|complementary|"
    r"comments?|respond|replies|disqus\w*|cookies?|consent|notice|notification|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|"
    r"social|share|sharing|related|recommended|pagination|pager|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# An element marked as another part stays with this share of the page's text outside links.
NEARLY_ALL = 0.8
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A block of so many characters outside links is running text, unless it is a legal notice.
RUNNING_TEXT = 40
LEGAL_NOTICE = re.compile(r"©|copyright|all rights reserved", re.I)
TOKENS = re.compile(
    rf"<!--.*?(?:-->|$)|<({'|'.join(RAW)})\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|"
    # Quotes enclose a value only after an equals sign. A tag without its end is text.
    r"<(/?)([a-z][^\s/<>]*)((?:[^<>=]++|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)>|([^<]+|<)",
    re.I | re.S,
)
ATTRIBUTES = re.compile(r"([^\s/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']\S*)))?")


@lru_cache(1 << 13)
def opened(tag: str, attributes: str) -> tuple[str | None, bool, bool]:
    """A new element's name in paths, if it is a container; whether it never holds text; whether it may be another part."""
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTES.finditer(attributes)} if attributes.strip(" /") else {}
    names = " ".join(values.get(k, "") for k in ("class", "id", "role"))
    hidden = "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", values.get("style", "")) is not None
    name = None
    if tag in CONTAINERS:
        classes = ".".join(sorted(re.sub(r"\d+", "0", values.get("class", "")).replace("/", "-").lower().split()))
        name = f"{tag}.{classes}" if classes else tag
    return name, hidden or tag in NEVER_TEXT, tag in LEFT_OUT or (tag not in ("html", "body") and OTHER_PARTS.search(names) is not None)


class Tree:
    """Nodes with values that are summed up over all nodes below, each parent being older than its children."""

    def __init__(self) -> None:
        self.parents, self.names = [0], [""]
        self.children: dict[tuple[int, str], int] = {}

    def child(self, parent: int, name: str) -> int:
        """The child of that name, new or known."""
        node = self.children.setdefault((parent, name), len(self.parents))
        if node == len(self.parents):
            self.parents.append(parent)
            self.names.append(name)
        return node

    def sums(self, values: Iterable[tuple[int, float]], factor: float = 1.0) -> list[float]:
        totals = [0.0] * len(self.parents)
        for node, value in values:
            totals[node] += value
        for node in range(len(totals) - 1, 0, -1):
            totals[self.parents[node]] += factor * totals[node]
        return totals

    def path(self, node: int) -> str:
        names = []
        while node:
            names.append(self.names[node])
            node = self.parents[node]
        return "".join(f"/{name}" for name in reversed(names))

    def find(self, path: str) -> int | None:
        node: int | None = 0
        for name in path.split("/")[1:]:
            node = self.children.get((node, name))
            if node is None:
                return None
        return node


class Block(NamedTuple):
    container: int
    part: int  # the innermost element around it that may be another part
    text: str
    linked: int  # characters in links
    plain: int  # characters outside links, less those in links; none in a legal notice
    heading: bool


class Page:
    """A page's containers and the text blocks that may belong to its article, in page order."""

    def __init__(self, page: str | None):
        self.containers, self.parts = Tree(), Tree()
        self.blocks: list[Block] = []
        self.read(page or "")
        self.leave_out_other_parts()

    def read(self, page: str) -> None:
        # Of each open element: tag, container, part, whether it never holds text.
        stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
        depth: dict[str, int] = defaultdict(int)
        text_parts: list[str] = []
        linked = 0

        def close_block() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(text_parts)).split())
            if text:
                plain = 0 if LEGAL_NOTICE.search(text) else max(len(text) - 2 * linked, 0)
                self.blocks.append(Block(stack[-1][1], stack[-1][2], text, linked, plain, depth["h"] > 0))
            text_parts.clear()
            linked = 0

        def close_from(at: int) -> None:
            for tag, *_ in stack[at:]:
                depth[tag] -= 1
                depth["h"] -= tag in HEADINGS
            del stack[at:]

        for token in TOKENS.finditer(page):
            _, slash, tag, attributes, text = token.groups()
            if text is not None:
                if not stack[-1][3]:
                    text_parts.append(text)
                    linked += len(text) * (depth["a"] > 0)
                continue
            if tag is None:
                continue
            tag = tag.lower()
            if tag in BLOCKS:
                close_block()
            elif tag == "br":
                text_parts.append(" ")
            if slash:
                if depth[tag]:
                    close_from(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            elif tag not in VOID and not attributes.endswith("/"):
                if tag in BLOCKS:  # a paragraph ends with the next block, a list item or cell with the next of its kind
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] == "p" or stack[i][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th"):
                            close_from(i)
                            break
                        if stack[i][0] in BLOCKS:
                            break
                _, container, part, never = stack[-1]
                name, no_text, other = opened(tag, attributes)
                container = self.containers.child(container, name) if name else container
                part = self.parts.child(part, str(len(self.parts.parents))) if other else part
                stack.append((tag, container, part, never or no_text))
                depth[tag] += 1
                depth["h"] += tag in HEADINGS  # any heading
        close_block()

    def leave_out_other_parts(self) -> None:
        """Drops the blocks in other parts, but for elements that hold nearly all text outside links."""
        plain = self.parts.sums((b.part, b.plain) for b in self.blocks)
        out = [False]
        for part in range(1, len(plain)):
            out.append(out[self.parts.parents[part]] or plain[part] < max(NEARLY_ALL * plain[0], 1))
        self.blocks = [b for b in self.blocks if not out[b.part]]

    def best_container(self) -> int | None:
        """The container with the most running text, near its own level; the outermost on a tie."""
        if not self.blocks:
            return None
        scores = self.containers.sums(((b.container, len(b.text) - 2 * min(b.linked, len(b.text))) for b in self.blocks), DEPTH_FACTOR)
        return max(range(len(scores)), key=scores.__getitem__)

    def widened(self, container: int) -> int:
        """The outermost container around it whose further blocks hold more article than links."""
        article = self.containers.sums((b.container, len(b.text)) for b in self.blocks if b.plain >= (1 if b.heading else RUNNING_TEXT))
        links = self.containers.sums((b.container, b.linked) for b in self.blocks)
        outer = container
        while outer:
            outer = self.containers.parents[outer]
            if article[outer] - article[container] > links[outer] - links[container]:
                container = outer
        return container

    def text_in(self, container: int) -> str:
        inside = [container == 0]
        for node in range(1, len(self.containers.parents)):
            inside.append(node == container or inside[self.containers.parents[node]])
        return "\n\n".join(b.text for b in self.blocks if inside[b.container])

    def has_text(self) -> list[float]:
        return self.containers.sums((b.container, 1) for b in self.blocks)


def best_path(page: str | None) -> str | None:
    """The path of the container that a page votes for."""
    read = Page(page)
    best = read.best_container()
    return None if best is None else read.containers.path(best)


def main_text(page: str | None, winners: list[str]) -> str:
    """The blocks around the first of the winning paths that the page has, else around its own best."""
    read = Page(page)
    filled = read.has_text()
    container = next((n for n in map(read.containers.find, winners) if n is not None and filled[n]), read.best_container())
    return "" if container is None else read.text_in(read.widened(container))


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (with url and html) with the main ``text`` in place of the html."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))

    @F.arrow_udf("string")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([best_path(p.as_py()) for p in batch], pa.string())

    @F.arrow_udf("string")
    def text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, winners in batches:
            yield pa.array([main_text(p.as_py(), w.as_py() or []) for p, w in zip(batch, winners, strict=True)], pa.string())

    votes = pages.select(host.alias("_host"), vote("html").alias("path")).where("path is not null").groupBy("_host", "path").count()
    votes = materialize(votes, run_folder(pages.sparkSession, "container-votes"))
    totals = votes.groupBy("_host").agg(F.sum("count").alias("total"))
    winning = votes.join(totals, "_host").where(F.col("count") >= WINNING_SHARE * F.col("total"))
    winners = winning.groupBy("_host").agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("votes"), "path"))).alias("_won"))
    # Written, so that it is broadcast when small, and the pages of a very large host are dealt out over tasks otherwise.
    winners = materialize(winners, run_folder(pages.sparkSession, "winning-paths"))
    joined = pages.withColumn("_host", host).join(winners, "_host", "left")
    kept = [c for c in pages.columns if c not in ("html", "text")]
    return joined.select(*kept, text("html", F.col("_won.path")).alias("text"))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
