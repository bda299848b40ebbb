"""The main text of web pages, from a graphical model over the DOM tree.

Each block element is a node that is either part of the main text or not.  What
it looks like (tag, words of its class, id and role, length, links, punctuation)
speaks for one or the other, and so do its parent and its children.  Messages
passed up from the leaves and down from the root (sum-product) give each node's
probability given the whole page.  All probabilities are counted on labelled
pages, which ``labelled_pages`` lays out from common ways to mark up a page.

Every page is read whole, in the task that holds it.  A null or empty page has an
empty text, and so has one without main text.  Damaged markup is read as
browsers do: missing end tags are implied, unknown ones ignored.  Repeated rows
are read each; other columns are passed on.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Elements whose content is never text of the page.  Of the first kind all is content up
#: to the end tag or the end of the page; the second kind may lack its end tag, and then
#: only its start tag is ignored.  It ends before another of its kind or an article.
_RAW, _SOFT = "script|style|title|iframe|textarea", "noscript|template|svg|object|select|button|canvas|audio|video|annotation"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{_RAW})\b[^>]*+>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<soft>{_SOFT})\b[^>]*+>(?:[^<]++|<(?!/?(?P=soft)\b|/?(?:article|main|body)\b))*+</(?P=soft)\s*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)|(?P<text>[^<]++|<)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that are part of the line they stand in, and those without content.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr br img input link meta source track area base col embed param"
    # formulas
    " math semantics mrow mi mn mo ms mtext mspace mstyle mfrac msqrt mroot msub msup msubsup munder mover munderover"
    " mmultiscripts mpadded menclose mtable mtr mtd".split()
)
#: Tags that make no element: the head has no text but its title.
_IGNORED = frozenset(["head", *_SOFT.split("|")])
_VOID = frozenset("br img input link meta source track area base col embed param wbr hr".split())
#: Start tags that end an open element of these kinds.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = {"ul", "ol", "dl", "table"}
#: Elements that hold a region of a page; the others hold text of their region.
_REGIONS = frozenset("body div section article main aside header footer nav form table tbody tr td ol center fieldset details".split())


@dataclass
class Node:
    tag: str
    parent: int
    looks: list[str]
    main: bool | None = None
    letters: int = 0
    linked: int = 0
    marks: int = 0
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The block elements of a page, and its runs of text with their elements."""
    nodes, stack, runs, line, links = [Node("root", -1, ["tag root"])], [0], [], [], 0
    still_open = Counter()

    def end_line() -> None:
        if text := " ".join("".join(line).split()):
            runs.append((stack[-1], text))
        line.clear()

    def leave(depth: int) -> None:
        still_open.subtract(nodes[i].tag for i in stack[depth:])
        del stack[depth:]

    def close(tags) -> None:
        if not any(still_open[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[depth]].tag
            if tag in tags:
                leave(depth)
                return
            if tag in _LISTS:
                return

    for token in _TOKEN.finditer(page):
        if (text := token["text"]) is not None:
            text = html.unescape(text)
            line.append(text)
            node = nodes[stack[-1]]
            size = len(text)
            node.letters += size
            node.linked += size * (links > 0)
            node.marks += text.count(". ") + text.count(", ") + text.endswith((".", "!", "?"))
            continue
        if token["tag"] is None:
            if token["hidden"] or token["soft"]:
                line.append(" ")
            continue
        tag, ends = token["tag"].lower(), bool(token["end"])
        if tag in _IGNORED:
            continue
        if tag in _INLINE:
            if tag == "a":
                links = max(0, links - 1) if ends else 1
            elif tag in ("br", "img"):
                line.append(" ")
            continue
        end_line()
        links = 0
        if ends:
            if still_open[tag] > 0:
                depth = len(stack) - 1
                while nodes[stack[depth]].tag != tag:
                    depth -= 1
                leave(depth)
            continue
        if nodes[stack[-1]].tag == "p":
            leave(len(stack) - 1)
        if tag in _CLOSES:
            close(_CLOSES[tag])
        if tag in _VOID:
            continue
        looks, main = [f"tag {tag}"], nodes[stack[-1]].main
        for name, *values in _ATTRIBUTE.findall(token["rest"]):
            value = "".join(values)
            if name.lower() == "data-main":
                main = value == "yes"
            else:
                looks += {f"word {word.lower()}" for word in _WORD.findall(value)}
        nodes[stack[-1]].children.append(len(nodes))
        nodes.append(Node(tag, stack[-1], looks, main))
        stack.append(len(nodes) - 1)
        still_open[tag] += 1
    end_line()
    return nodes, runs


def _looks(node: Node) -> list[str]:
    size = 0 if node.letters < 2 else min(int(math.log2(node.letters)) // 2 + 1, 5)
    shape = [f"size {size}"]
    if size:
        shape += [f"links {round(2 * node.linked / node.letters)}", f"marks {min(node.marks, 2)}"]
    return node.looks + shape


@dataclass(frozen=True)
class PageModel:
    """Log-odds of looks for the main text, and chances of a node's state by its
    parent's, for elements of text and for regions."""

    looks: dict[str, float]
    given: tuple[tuple[tuple[float, float], ...], ...]

    def main_nodes(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being part of the main text."""
        own = [math.exp(max(-30.0, min(30.0, sum(self.looks.get(x, 0.0) for x in _looks(n))))) for n in nodes]
        up = [(1.0, 1.0)] * len(nodes)  # from a node to its parent in either state
        inside = [(1.0, x) for x in own]
        for i in range(len(nodes) - 1, 0, -1):
            (no_no, no_yes), (yes_no, yes_yes) = self.given[nodes[i].tag in _REGIONS]
            no, yes = inside[i]
            a, b = no_no * no + no_yes * yes, yes_no * no + yes_yes * yes
            up[i] = (a / (a + b), b / (a + b))
            parent = nodes[i].parent
            no, yes = inside[parent][0] * up[i][0], inside[parent][1] * up[i][1]
            inside[parent] = (no / (no + yes), yes / (no + yes))
        whole = [(0.5, 0.5)] * len(nodes)
        no, yes = inside[0][0] * 0.9, inside[0][1] * 0.1
        whole[0] = (no / (no + yes), yes / (no + yes))
        for i in range(1, len(nodes)):
            (no_no, no_yes), (yes_no, yes_yes) = self.given[nodes[i].tag in _REGIONS]
            above = whole[nodes[i].parent]
            a, b = above[0] / max(up[i][0], 1e-300), above[1] / max(up[i][1], 1e-300)
            no, yes = inside[i][0] * (a * no_no + b * yes_no), inside[i][1] * (a * no_yes + b * yes_yes)
            whole[i] = (no / (no + yes), yes / (no + yes))
        return [yes for _, yes in whole]


def labelled_pages() -> Iterator[str]:
    """Pages whose ``data-main`` attributes tell the main text from the rest."""
    prose = "<p>A long line of plain prose, with commas, that tells what happened. It goes on for a while, and then it ends.</p>"
    short = "<p>So it was.</p>"
    links = "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(5))
    mains = [
        "article", "main", "article class='post'", "div class='content'", "div id='content'", "div class='article-body'",
        "div class='post-content'", "div class='entry-content'", "section class='story text'", "div id='main' role='main'",
        "div class='blog-post'", "td class='text'", "div itemprop='articleBody' class='body copy'", "div class='page'", "div",
    ]
    around = {
        "nav": f"<ul>{links}</ul>", "div class='menu navigation navbar'": f"<ul>{links}</ul>", "header": "<h1>The Daily Site</h1><p>News for all.</p>",
        "div class='header banner top' id='masthead'": "<p>The Daily Site</p>", "aside": f"<h3>More</h3><ul>{links}</ul>{short}",
        "div class='sidebar side widget' id='secondary'": f"<h3>Popular</h3>{prose}", "div class='ad'": "Buy this now, it is cheap.", "div class='ads advert advertisement sponsored promo'": prose,
        "div class='cookie notice consent banner'": "<p>We use cookies. By reading on you agree, as the law asks.</p>", "div class='alert popup modal newsletter subscribe'": prose,
        "form class='search login signup'": "<div>Your name</div><p>Send us your address, please.</p>", "footer": "&copy; The Daily Site, all rights reserved.",
        "div class='footer copyright bottom' id='footer'": f"<p>All rights reserved.</p><ul>{links}</ul>", "div class='related recommended share social'": f"<ul>{links}</ul>",
        "div class='breadcrumb breadcrumbs tags pagination'": "<a href='/'>Home</a> <a href='/a'>News</a>",
    }
    comments = ["section class='comments' id='comments'", "div class='comment-list replies discussion'", "ol class='commentlist responses'"]
    regions = list(around.items())
    for number, (main, extra) in enumerate(product(mains, range(12))):
        before = [regions[(number + k * 4) % len(regions)] for k in range(3)]
        after = [regions[(number * 7 + k * 5 + 2) % len(regions)] for k in range(3)]
        part = lambda items: "".join(f"<{tag} data-main='no'>{inner}</{tag.split()[0]}>" for tag, inner in items)
        body = f"<h1>What happened today</h1>{prose}{short * (extra % 3)}<h2>Then</h2>{prose * (1 + extra % 6)}"
        if extra % 2:
            body += f"<ul><li>One thing, at last.</li><li>Another</li></ul><blockquote>{short}</blockquote><figure><figcaption>A view.</figcaption></figure>"
        if extra % 3 == 1:
            body += part([before[0]])
        said = comments[number % 3]
        talk = f"<{said} data-main='no'><h3>Comments</h3><div class='comment'><p>I think so too, and I say it.</p></div>{prose}</{said.split()[0]}>"
        inside = extra % 4 > 1
        yield (
            f"<html><body data-main='no'><div class='wrapper container'>{part(before)}<{main} data-main='yes'>{body}{talk * inside}</{main.split()[0]}>"
            f"{talk * (not inside)}{part(after)}</div></body></html>"
        )
    for text in (prose, prose * 4, "Plain text, with no markup at all. It is long enough to read, and that is all there is."):
        yield f"<body data-main='yes'>{text}"


def train_page_model(pages: Iterator[str]) -> PageModel:
    """Count looks and parent-child states on pages with ``data-main`` labels."""
    looks, states, pairs = (Counter(), Counter()), [0, 0], Counter()
    for page in pages:
        nodes, _ = parse(page)
        for node in nodes[1:]:
            state = bool(node.main)
            states[state] += 1
            looks[state].update(_looks(node))
            pairs[node.tag in _REGIONS, bool(nodes[node.parent].main), state] += 1
    odds = {
        x: math.log((looks[1][x] + 0.5) / (states[1] + 1)) - math.log((looks[0][x] + 0.5) / (states[0] + 1))
        for x in looks[0] | looks[1]
    }
    given = tuple(
        tuple(
            tuple((pairs[kind, above, state] + 1) / (pairs[kind, above, False] + pairs[kind, above, True] + 2) for state in (False, True))
            for above in (False, True)
        )
        for kind in (False, True)
    )
    return PageModel(odds, given)


def main_text(page: str, model: PageModel) -> str:
    """Blocks of the main text, joined by an empty line."""
    nodes, runs = parse(page)
    chance = model.main_nodes(nodes)
    return "\n\n".join(text for node, text in runs if chance[node] > 0.5)


def with_main_text(df: DataFrame, page: str, model: PageModel) -> DataFrame:
    """``df`` with ``text``, the main text of column ``page``; an old ``text`` is replaced."""
    df = df.drop("text") if page != "text" else df.withColumnRenamed("text", page := "page")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "", model) for x in batch.column(page)]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return df.mapInArrow(run, StructType(df.schema.fields + [StructField("text", StringType())]))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    found = with_main_text(pages, "html", train_page_model(labelled_pages()))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
