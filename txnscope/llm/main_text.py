"""The main text of web pages, found by the ratios of their tag paths.

Every text node adds its length and punctuation to its root-to-leaf path. Paths that
carry much of both score high, those of menus and notices low. The scores, smoothed in
page order, vote for the element that holds the article; its text comes out whole, less
the parts that markup declares to be something else.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A tag whose quoted attributes may hold ">", or else up to the next ">".
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
                 r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)>")
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?",
                       re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?。，、؟]")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea iframe svg title".split())
# Elements whose start and end part blocks of text.
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu
    nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
CONTAINERS = set("html body main article section div td center".split())
SCOPES = CONTAINERS | {"ul", "ol", "table"}
# Elements that never hold an article's text, and words in class, id or role that say so,
# unless the scores show that the element holds the article all the same.
OTHER_TAGS = set("nav footer aside form head button select menu dialog object canvas".split())
OTHER_WORDS = set("""ad ads advert adverts advertisement sponsor sponsored promo banner cookie
    cookies consent notice popup modal newsletter subscribe subscription menu nav navbar
    navigation breadcrumb breadcrumbs sidebar footer comment comments disqus respond related
    share sharing social widget toolbar complementary contentinfo search alert hidden""".split())
# An article may have a header with its title; a page's header is none of its text.
HEADER_WORDS = {"header", "masthead"}
DESCEND_SHARE = 0.8
# The share of the scored text that an element must hold for its names not to count: one
# that is called just "sidebar", and one whose name has the word in it, as "has-sidebar".
WRAPPER_SHARES = {"called": 0.8, "named": 0.5}


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    path: int  # the same for all elements under the same tags
    other: bool
    in_article: bool
    label: str  # a key of WRAPPER_SHARES, or empty
    votes: float = 0.0
    children: list[Element] = field(default_factory=list)


def attribute_names(attributes: str) -> set[str]:
    """The classes, id and role of an element, and "hidden" for one that is not shown."""
    names = set()
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            names.add("hidden")
        elif name in ("class", "id", "role"):
            names.update(value.split())
    return names


def opened(tag: str, attributes: str, parent: Element, paths: dict) -> Element:
    names = attribute_names(attributes) if attributes.strip() else set()
    words = {word for name in names for word in re.split(r"[^a-z]+", name)}
    header = tag == "header" or bool(words & HEADER_WORDS)
    other = parent.other or tag in OTHER_TAGS or header and not parent.in_article
    label = ""
    if tag not in ("html", "body", "article", "main"):
        label = "called" if names & OTHER_WORDS else "named" if words & OTHER_WORDS - {"hidden"} else ""
    path = paths.setdefault((parent.path, tag), len(paths) + 1)
    element = Element(tag, parent, path, other, parent.in_article or tag == "article", label)
    parent.children.append(element)
    return element


def closed(element: Element, tag: str) -> Element:
    """The open element after an end tag; one that was never opened changes nothing."""
    at = element
    while at.parent is not None:
        if at.tag == tag:
            return at.parent
        at = at.parent
    return element


def text_nodes(html: str) -> tuple[Element, list[tuple[Element, int, str]]]:
    """(root, text nodes in page order as their element, number of their block, text)."""
    root = Element("", None, 0, False, False, "")
    nodes, here, block, at, paths = [], root, 0, 0, {}
    last = html.rfind(">")
    while at < len(html):
        mark = html.find("<", at)
        mark = len(html) if mark < 0 or mark > last else mark
        if mark > at:
            nodes.append((here, block, unescape(html[at:mark])))
        if html.startswith("<!--", mark):
            end = html.find("-->", mark + 4)
            at = len(html) if end < 0 else end + 3
            continue
        if html.startswith(("<!", "<?"), mark):
            end = html.find(">", mark)
            at = len(html) if end < 0 else end + 1
            continue
        found = TAG.match(html, mark)
        if not found:
            nodes.append((here, block, html[mark:mark + 1]))
            at = mark + 1
            continue
        at = found.end()
        slash, tag, attributes = found.groups()[:3] if found[2] else found.groups()[3:]
        tag = tag.lower()
        if not slash and tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            at = len(html) if not end else html.find(">", end.end()) + 1 or len(html)
            continue
        if tag == "br":
            nodes.append((here, block, " "))
        if tag in BLOCKS:
            block += 1
            if not slash:
                same = tag if tag in ("li", "td", "th", "tr", "dd", "dt", "option") else "p"
                inner = here  # a new block ends an open paragraph, list item or cell
                while inner.parent is not None and inner.tag != same and inner.tag not in SCOPES:
                    inner = inner.parent
                here = inner.parent if inner.tag == same else here
        if slash:
            here = closed(here, tag)
        elif tag not in VOID and not attributes.endswith("/"):
            here = opened(tag, attributes, here, paths)
    return root, nodes


def path_scores(nodes: list[tuple[Element, int, str]]) -> np.ndarray:
    """For each node the smoothed score of its path: length by punctuation, both per node."""
    totals = defaultdict(lambda: np.zeros(3))
    for element, _, text in nodes:
        totals[element.path] += (len(text.strip()), len(PUNCTUATION.findall(text)), 1)
    ratio = {path: length / n * np.log1p(1 + marks / n) for path, (length, marks, n) in totals.items()}
    scores = np.array([ratio[element.path] for element, _, _ in nodes])
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2)
    return np.convolve(scores, kernel / kernel.sum(), "same") if len(scores) > 5 else scores


def descendants(element: Element) -> list[Element]:
    """All elements below this one, parents before their children."""
    found = list(element.children)
    for each in found:
        found += each.children
    return found


def count_votes(root: Element, nodes: list[tuple[Element, int, str]]) -> None:
    """Gives every element the score of the nodes in it that are above the threshold."""
    scores = path_scores(nodes)
    votes = np.where(scores >= scores.std(), scores, 0.0)
    every = descendants(root)
    for element in (root, *every):
        element.votes = 0.0
    for (element, _, text), vote in zip(nodes, votes):
        element.votes += vote * len(text)
    for element in reversed(every):
        element.parent.votes += element.votes


def without_others(root: Element, nodes: list[tuple[Element, int, str]]) -> list[tuple[Element, int, str]]:
    """The nodes outside of elements that are something else by tag, or by name and score.

    A page with a single ``article`` says itself where its text is, however short; names
    then count for everything around it.
    """
    every, labelled = descendants(root), set()
    for element in every:
        if element.label or element.parent in labelled:
            labelled.add(element)
    articles = [element for element in every if element.tag == "article" and not element.other
                and not element.parent.in_article and element not in labelled]
    if len(articles) == 1:
        for element in every:
            element.other |= element.parent.other or bool(element.label) and not element.in_article
    nodes = [node for node in nodes if not node[0].other]
    for label, share in WRAPPER_SHARES.items():
        if nodes and any(element.label == label and not element.other for element in every):
            count_votes(root, nodes)
            for element in every:
                small = element.votes <= share * root.votes
                element.other |= element.parent.other or element.label == label and small
            nodes = [node for node in nodes if not node[0].other]
    return nodes


def content_root(root: Element, nodes: list[tuple[Element, int, str]]) -> Element:
    """The innermost container that holds most of the score of the nodes above the threshold."""
    count_votes(root, nodes)
    here = found = root
    while here.children:
        largest = max(here.children, key=lambda child: child.votes)
        if not largest.votes or largest.votes < DESCEND_SHARE * here.votes:
            break
        here = largest
        if here.tag in CONTAINERS:
            found = here
        if here.tag == "article":
            break
    return found


def extract(html: str) -> str:
    """The article's blocks in page order, one line each; empty if there are none."""
    root, every = text_nodes(html)
    nodes = without_others(root, every)
    if not nodes:
        return ""
    content = content_root(root, nodes)
    inside = {content, *descendants(content)}
    blocks = defaultdict(list)
    for element, block, text in nodes:
        if element in inside:
            blocks[block].append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole ``html`` in column ``name``.

    Null and empty pages give an empty text. A page needs only its own row: no shuffle. An
    existing column of that name is replaced.
    """
    @F.pandas_udf("string")
    def extracted(batch: pd.Series) -> pd.Series:
        return batch.map(extract)

    return pages.withColumn(name, extracted(F.coalesce(F.col(html), F.lit(""))))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page, without menus, notices, adverts and comments."""
    pages = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
