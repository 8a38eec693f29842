"""Main text of web pages by consensus of each host's pages.

Pages of a host share a template, so its article sits in the same place on
most of them. On every page the deepest container that holds the whole article
votes for its generalised path (tags with classes, without
numbers). Spark counts the votes per host, and every page is read again at the
host's winning path, or at its own best container where that path is missing.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import md5
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.text import sent_if_small

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that hold no children, and elements that lie inside a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr del img".split())
#: Elements that never belong to an article.
BOILERPLATE_TAGS = frozenset("nav footer aside form button dialog menu head".split())
#: Elements whose names say nothing about being part of the article.
NEVER_SKIPPED = frozenset("html body main article header h1 h2 h3 h4 h5 h6".split())
#: Parts of class, id and role names that mark menus, notices, adverts and comments.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|\s)(?:side|(?:site|page|top|main|global)?[_-]?header)(?:$|\s)|(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|commentlist|respond|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|alert|pagination|pager|popup|promo\w*|related|recommend\w*|share|sharing|sidebar|skip|social|"
    r"sponsor\w*|subscribe|tags|toolbar|topbar|widget|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
#: Names of adverts, which also stand within a line.
ADVERT = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*)(?:$|[\s_-])", re.I)
#: Names that only say what stands beside an element, and styles that hide it.
BESIDE = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+", re.I)
UNSEEN = re.compile(r"display\s*:\s*none", re.I)
#: A new one of these ends an open one of the same group.
SELF_CLOSING = {"p": "p", "li": "li", "dt": "d", "dd": "d", "tr": "tr", "td": "t", "th": "t", "option": "option"}
CONTAINERS = frozenset("article main section div td body html".split())
#: Elements that mark an article, and those whose text is never a stray line.
ARTICLE = ("article", "main")
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
SPACE = re.compile(r"\s+")
DIGITS = re.compile(r"\d+")


def _names(attributes: str) -> str:
    """Class, id and role names of an element."""
    return " ".join(a or b or c for a, b, c in NAMED.findall(attributes))


def blocks_of(html: str | None) -> tuple[list[str], list[int], list[str], list[int], list[bool], list[str]]:
    """Text blocks of a page, and where they lie.

    Returns the blocks' text, the container of each (a position in the third
    list), every container's generalised path, every container's parent, whether
    each block is a heading or paragraph, and every container's tag. A path is a
    hash of the tags and classes on it, so deep pages stay small. Blocks inside
    boilerplate elements are left out.
    """
    blocks: list[str] = []
    inside: list[int] = []
    prose: list[bool] = []
    paths, parents, tags = [""], [-1], [""]
    opened: Counter[str] = Counter()
    stack: list[tuple[str, int, bool]] = []  # tag, container, boilerplate
    text: list[str] = []
    container, hidden = 0, False

    def flush() -> None:
        line = SPACE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if line:
            blocks.append(line)
            inside.append(container)
            prose.append(bool(stack) and stack[-1][0] in PROSE)

    html, end = html or "", 0
    for m in MARKUP.finditer(html):
        if not hidden and m.start() > end:
            text.append(html[end : m.start()])
        end = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            # Within a line only adverts are left out, with all that they enclose.
            if m["close"]:
                if opened[tag]:
                    while stack[-1][0] != tag:
                        opened[stack.pop()[0]] -= 1
                    stack.pop()
                    opened[tag] -= 1
                    hidden = bool(stack) and stack[-1][2]
            elif tag not in VOID and (opened[tag] or m["attributes"] and ADVERT.search(_names(m["attributes"]))):
                stack.append((tag, container, True))
                opened[tag] += 1
                hidden = True
            continue
        if tag in VOID:
            if not hidden:
                text.append(" ")
            continue
        flush()
        if m["close"]:
            if not opened[tag]:
                continue
            while True:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
        else:
            if tag in SELF_CLOSING or tag in CONTAINERS or tag[0] == "h":
                group = SELF_CLOSING.get(tag, "p")
                if stack and SELF_CLOSING.get(stack[-1][0]) in (group, "p"):
                    opened[stack.pop()[0]] -= 1
            top = stack[-1] if stack else ("", 0, False)
            attributes = m["attributes"]
            names = _names(attributes) if attributes else ""
            # A header inside an article holds its title; elsewhere it is the page's.
            page_header = tag == "header" and not (opened["article"] or opened["main"])
            named = bool(names) and tag not in NEVER_SKIPPED and bool(BOILERPLATE_NAMES.search(BESIDE.sub(" ", names)))
            skipped = top[2] or tag in BOILERPLATE_TAGS or page_header or named or bool(attributes and UNSEEN.search(attributes))
            own = top[1]
            if tag in CONTAINERS:
                paths.append(md5(f"{paths[own]}/{tag}.{DIGITS.sub('0', names.strip())}".encode("utf-8", "replace")).hexdigest())
                parents.append(own)
                tags.append(tag)
                own = len(paths) - 1
            stack.append((tag, own, skipped))
            opened[tag] += 1
        _, container, hidden = stack[-1] if stack else ("", 0, False)
    if not hidden:
        text.append(html[end:])
    flush()
    return blocks, inside, paths, parents, prose, tags


def _best_container(blocks: list[str], inside: list[int], tags: list[str], parents: list[int], prose: list[bool]) -> int:
    """The deepest container that holds the whole article.

    Where article or main elements hold most of the text, that is the outermost of
    them, or what encloses them all. On other pages a container is left for one
    inside it only if no heading or paragraph and just a few stray characters lie outside.
    """
    marked = [False] * len(tags)
    for k in range(1, len(tags)):
        marked[k] = marked[parents[k]] or tags[k] in ARTICLE
    only_marked = 2 * sum(len(b) for b, k in zip(blocks, inside) if marked[k]) > sum(map(len, blocks))
    held, parts = [0] * len(tags), [0] * len(tags)
    for block, k, p in zip(blocks, inside, prose):
        if marked[k] or not only_marked:
            held[k] += len(block)
            parts[k] += p
    for k in range(len(tags) - 1, 0, -1):
        held[parents[k]] += held[k]
        parts[parents[k]] += parts[k]
    best = 0
    for k in range(1, len(tags)):
        if parents[k] == best and not (only_marked and marked[best]) and parts[k] == parts[0] and held[k] >= 0.95 * held[0]:
            best = k
    return best


def _below(tops: set[int], parents: list[int]) -> list[bool]:
    """For each container, whether it is one of ``tops`` or lies inside one."""
    found = [k in tops for k in range(len(parents))]
    for k in range(1, len(parents)):
        found[k] = found[k] or found[parents[k]]
    return found


def vote(html: str | None) -> str | None:
    """Generalised path of the page's best container; NULL for a page without text."""
    blocks, inside, paths, parents, prose, tags = blocks_of(html)
    return paths[_best_container(blocks, inside, tags, parents, prose)] if blocks else None


def main_text(html: str | None, path: str | None) -> str:
    """Text blocks of all containers at ``path``, joined by line breaks.

    The page's own best container is taken where that path is missing, or holds
    less than half of the headings' and paragraphs' text that the other does.
    """
    blocks, inside, paths, parents, prose, tags = blocks_of(html)
    if not blocks:
        return ""

    def held(wanted: list[bool]) -> int:
        return sum(len(b) for b, k, p in zip(blocks, inside, prose) if p and wanted[k])

    wanted = _below({k for k, p in enumerate(paths) if p == path}, parents)
    own = _below({_best_container(blocks, inside, tags, parents, prose)}, parents)
    if not any(wanted[k] for k in inside) or 2 * held(wanted) < held(own):
        wanted = own
    return "\n".join(b for b, k in zip(blocks, inside) if wanted[k])


def host_of(url: str = "url"):
    """Lower-case host of an address; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that most pages of the host vote for, ties by the smaller path."""

    @F.pandas_udf("string")
    def votes(html: pd.Series) -> pd.Series:
        return html.map(vote, na_action=None)

    cast = pages.select(host_of().alias("host"), votes("html").alias("path")).where("path IS NOT NULL")
    counted = cast.groupBy("host", "path").agg(F.count("*").alias("votes"))
    return counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars (code points).

    NULL, empty and text-free pages give an empty text. Repeated rows are all
    kept, pages without a host vote together, and columns other than page_id, url
    and html are not read.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(html, path)])

    winners = sent_if_small(host_paths(pages), "host-paths")
    placed = pages.select("page_id", "url", "html", host_of().alias("host")).join(winners, "host", "left")
    return placed.select("page_id", "url", extract("html", "path").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
