"""The main text of web pages, found by the ratio of text to tag paths.

Text nodes are grouped by their root-to-leaf tag path. A path whose nodes are long and punctuated
on average is content; the averages are smoothed over the order of the page and compared with
their spread. The elements that hold the chosen text are the article; everything in them belongs
to it, short paragraphs and headings included, except for the parts that their tags, classes or
roles mark as page furniture, and for lists of links around the text.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from statistics import pstdev
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
UNSEEN = frozenset("head title script style template noscript iframe object svg canvas math audio video".split())
FURNITURE = frozenset("nav footer aside form button select textarea menu dialog fieldset option label".split())
#: Words in class, id or role that mark furniture.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|side-?bar|complementary|nav\w*|menu\w*|"
    r"breadcrumbs?|footer|contentinfo|site-?header|page-?header|masthead|comments?|respond|replies|disqus\w*|"
    r"newsletter|subscribe|signup|login|popup|modal|overlay|pagination|pager|toolbar|skip-?link)(?:$|[\s_-])"
    # words that also name topics count alone or with what such furniture is made of
    r"|(?:^|\s)(?:share|sharing|social|related|search)(?:[_-](?:links?|posts?|articles?|stories|items?|news|content|topics|reading|pages|"
    r"box|bar|block|form|field|buttons?|icons?|list|widget|media|share|sharing|this))*(?:$|\s)",
    re.IGNORECASE,
)
#: Of these, the words for text that isn't the page's own; such text can be longer than the article.
FOREIGN = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notices?|comments?|respond|replies|disqus\w*|newsletter)(?:$|[\s_-])"
    r"|(?:^|\s)related(?:$|[\s_-])",
    re.IGNORECASE,
)
PUNCTUATION = ".,;:!?。，；：！？、"
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>
    |<[a-z/!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: A block closes an open paragraph; these also close an open element of their own kind.
PARAGRAPH = frozenset({"p"})
CLOSED_BY = {
    tag: frozenset(f"p {ends}".split())
    for tag, ends in {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th"}.items()
}
NO_SCOPES: frozenset[str] = frozenset()
SCOPES = frozenset("article section div main td th li table ul ol body aside nav footer header form blockquote".split())
UNMARKED = frozenset("html body article main".split())
#: Elements nested deeper than this become siblings, as in browsers.
DEEPEST = 512
HEADING = re.compile("/h[1-6]/")
SPREAD = 0.5


class _Element(NamedTuple):
    name: str
    hidden: bool
    path: str
    inside: tuple[int, ...]


class _Text(NamedTuple):
    """A text node, or, without a path, a boundary between blocks."""

    text: str
    path: str = ""
    inside: tuple[int, ...] = ()


def _hidden(tag: str, attributes: dict[str, str], open_tags: list[_Element]) -> bool:
    if tag in UNSEEN or tag in FURNITURE and tag != "form":
        return True
    if tag == "header":  # an article's own header holds its title
        return not any(element.name in ("article", "main") for element in open_tags)
    return "hidden" in attributes and tag not in UNMARKED


def _marks(tag: str, attributes: dict[str, str]) -> str:
    """The names that mark an element as furniture, unless it turns out to hold the article."""
    if tag == "form":
        return tag
    return "" if tag in UNMARKED else " ".join(v for k, v in attributes.items() if k in ("class", "id", "role") and MARKS.search(v))


def _close(open_tags: list[_Element], ends: frozenset[str] | set[str], scopes: frozenset[str]) -> None:
    """Close the innermost open element named in ``ends``, unless one in ``scopes`` stands before it."""
    for i in range(len(open_tags) - 1, 0, -1):
        if open_tags[i].name in ends:
            del open_tags[i:]
            return
        if open_tags[i].name in scopes:
            return


def text_nodes(html: str) -> tuple[list[_Text], dict[int, str], dict[int, str]]:
    """The visible text nodes of a page in order, with block boundaries, the names of its elements,
    and the marks of those that may be furniture."""
    nodes: list[_Text] = []
    names: dict[int, str] = {}
    marked: dict[int, str] = {}
    open_tags = [_Element("", False, "/", ())]
    at = 0
    for found in TOKEN.finditer(html):
        here = open_tags[-1]
        if found.start() > at and not here.hidden:
            nodes.append(_Text(unescape(html[at : found.start()]), here.path, here.inside))
        at = found.end()
        end, tag = found["end"], found["tag"]
        if not tag:
            continue
        tag = tag.lower()
        inline = tag in INLINE
        if not inline:
            nodes.append(_Text("\n"))
        if end:
            _close(open_tags, {tag}, SCOPES if inline else NO_SCOPES)
            continue
        if not inline and tag != "br":
            _close(open_tags, CLOSED_BY.get(tag, PARAGRAPH), SCOPES - CLOSED_BY.get(tag, PARAGRAPH))
        if tag not in VOID:
            parent, number = open_tags[-1], len(names)
            names[number] = tag
            attributes = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(found["attributes"] or "")}
            hidden = parent.hidden or _hidden(tag, attributes, open_tags)
            if not hidden and (marks := _marks(tag, attributes)):
                marked[number] = marks
            deep = len(open_tags) > DEEPEST
            path = parent.path if inline or deep else f"{parent.path}{tag}/"
            if deep:
                open_tags.pop()
            open_tags.append(_Element(tag, hidden, path, (*parent.inside[: DEEPEST - 1], number)))
    if at < len(html) and not open_tags[-1].hidden:
        nodes.append(_Text(unescape(html[at:]), open_tags[-1].path, open_tags[-1].inside))
    return nodes, names, marked


def _furniture(texts: list[_Text], names: dict[int, str], marked: dict[int, str]) -> set[int]:
    """The marked elements without those around the article: they hold a main element or most of the
    content, a form any article. Names for foreign text count unless nearly all text is in the element."""
    chosen = content_paths(texts)
    content: dict[int, int] = defaultdict(int)
    whole: dict[int, int] = defaultdict(int)
    around: set[int] = set()
    for node in texts:
        for i, element in enumerate(node.inside):
            whole[element] += len(node.text)
            content[element] += len(node.text) if node.path in chosen else 0
            if names[element] == "main":
                around.update(node.inside[:i])
            elif names[element] == "article":
                around.update(e for e in node.inside[:i] if names[e] == "form")
    total = sum(len(node.text) for node in texts if node.path in chosen)
    size = sum(len(node.text) for node in texts)
    for element, marks in marked.items():
        if 2 * content[element] > total and (whole[element] >= 0.9 * size or not FOREIGN.search(marks)):
            around.add(element)
    return marked.keys() - around


def main_text(html: str) -> str:
    """The article of one page: white space inside a block is one space, blocks are joined by one."""
    nodes, names, marked = text_nodes(html)
    texts = [node for node in nodes if node.path and not node.text.isspace()]
    if marked and texts:
        furniture = _furniture(texts, names, marked)
        nodes = [node for node in nodes if furniture.isdisjoint(node.inside)]
        texts = [node for node in texts if furniture.isdisjoint(node.inside)]
    if not texts:
        return ""
    paths = content_paths(texts)
    chosen = [node for node in texts if node.path in paths]
    roots = _articles(chosen, names)
    links: set[int] = set()
    if not roots:
        roots, links = _container(texts, chosen, names)
    kept = [node.text for node in nodes if not node.path or (not roots or not roots.isdisjoint(node.inside)) and links.isdisjoint(node.inside)]
    return " ".join("".join(kept).split())


def _sizes(texts: list[_Text]) -> dict[int, int]:
    """The length of text in each element."""
    sizes: dict[int, int] = defaultdict(int)
    for node in texts:
        for element in node.inside:
            sizes[element] += len(node.text)
    return sizes


def _articles(chosen: list[_Text], names: dict[int, str]) -> set[int]:
    """If one article element has most of the chosen text, all articles with chosen text, and the main
    element too if it has more of it; else likewise the main elements; else none."""
    sizes, total = _sizes(chosen), sum(len(node.text) for node in chosen)
    mains = {element for element in sizes if names[element] == "main"}
    articles = {element for element in sizes if names[element] == "article"}
    if any(2 * sizes[element] > total for element in articles):
        more = [node.inside for node in chosen if articles.isdisjoint(node.inside)]
        return articles | {element for inside in more for element in mains.intersection(inside)}
    return mains if any(2 * sizes[element] > total for element in mains) else set()


def _container(texts: list[_Text], chosen: list[_Text], names: dict[int, str]) -> tuple[set[int], set[int]]:
    """The container of all chosen text, and lists of links in it to leave out; no container: the whole page.

    Containers around it count too if a heading or sentence stands directly in them: a title, a lead
    or a last paragraph can be too short to be chosen. Within the innermost container of nearly all
    chosen text, links belong to the article.
    """
    sizes, total = _sizes(chosen), sum(len(node.text) for node in chosen)
    core = max((element for element, size in sizes.items() if names[element] in SCOPES and size >= 0.9 * total), default=None)
    if core is None:
        return set(), set()
    holders = {element for element, size in sizes.items() if names[element] in SCOPES and size == total}
    linked = [node for node in texts if not HEADING.search(node.path) and any(names[element] == "a" for element in node.inside)]
    found = {max(holders, default=-1)}
    for node in texts:
        if HEADING.search(node.path) or any(mark in node.text for mark in PUNCTUATION) and all(names[element] != "a" for element in node.inside):
            found.add(next((element for element in reversed(node.inside) if names[element] in SCOPES), -1))
    root = min(found & (holders | {-1}))
    whole, in_links = _sizes(texts), _sizes(linked)
    links = {e for e, size in in_links.items() if names[e] in SCOPES and e not in sizes and 2 * size >= whole[e]}
    links -= {element for node in texts if core in node.inside for element in node.inside}
    return set() if root < 0 else {root}, links


def content_paths(texts: list[_Text]) -> set[str]:
    """Paths whose text and punctuation ratios, smoothed over the page and multiplied, reach the threshold."""
    groups: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for node in texts:
        group = groups[node.path]
        group[0] += 1
        group[1] += len(node.text)
        group[2] += sum(map(node.text.count, PUNCTUATION))
    ratios = {path: (length / count) * (1 + marks / count) for path, (count, length, marks) in groups.items()}
    line = [ratios[node.path] for node in texts]
    fused: dict[str, float] = defaultdict(float)
    for node, before, own, after in zip(texts, line[:1] + line, line, line[1:] + line[-1:]):
        fused[node.path] += (before + 2 * own + after) / 4 * own / groups[node.path][0]
    limit = min(SPREAD * pstdev(fused.values()), max(fused.values()))
    return {path for path, value in fused.items() if value >= limit}


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; empty for a null, empty or textless page.

    A column named text is replaced; all others pass through, whatever their names and values.
    """
    pages = pages.drop("text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(html.as_py() or "") for html in batch.column("html")], pa.string())
            yield pa.record_batch([*batch.columns, found], [*batch.schema.names, "text"])

    return pages.mapInArrow(extract, pages.withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
