"""Main text of web pages, found by a vote of all pages of a host.

One page can mislead: a short article beside a long list looks like the smaller part. The pages
of a host share their templates, though. So every page names the container that holds most of
its running text, as a path of tags and classes without numbers; the hosts' votes are counted in
Spark; and each page is then extracted from the containers on its host's winning path.

Names of classes are only hints. Text under one that sounds like a menu, a notice or a widget is kept
with a mark, and left out only if what it holds is slight or mostly links.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.storage import read_rows, small_side, stored

# Possessive repeats keep the scan linear on broken markup.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: Elements whose content is markup or data, up to their end tag.
_RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "noembed", "noframes", "xmp"}
#: Elements without a reader's text in them.
_NOT_TEXT = {"nav", "footer", "aside", "form", "button", "select", "template", "svg", "math", "canvas",
             "object", "audio", "video", "dialog", "menu", "head", "fieldset", "datalist"}
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "header", "table", "td", "center",
               "blockquote", "ul", "ol", "dl", "figure", "details"} | _NOT_TEXT
_BLOCKS = _CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "th", "pre", "hr",
                         "caption", "figcaption", "summary", "address", "hgroup", "thead", "tbody", "tfoot",
                         "option", "legend", "search", "frameset"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in a class or id of adverts, comments and cookie notices, which can be long.
_STRONG = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "cookie", "cookies",
           "consent", "gdpr", "comment", "comments", "disqus"}
#: Words of menus, notices and the like, which layouts and topics of articles use too.
_WEAK = {"sponsor", "sponsored", "promo", "promotion", "banner", "notice", "nav", "navbar", "navigation", "menu",
         "breadcrumb", "breadcrumbs", "sidebar", "footer", "masthead", "reply", "replies", "respond", "share",
         "sharing", "social", "related", "recommended", "newsletter", "subscribe", "signup", "login", "popup",
         "modal", "overlay", "widget", "toolbar", "pagination", "pager", "hidden"}
#: Beside these, such words describe the layout: "with-sidebar", "overflow-hidden".
_LAYOUT = {"with", "has", "no", "overflow"}
_NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert",
                "menu", "menubar"}

#: The smallest container with this share of a page's running text gets the page's vote.
MAIN_SHARE = 0.7

#: Marked elements of one kind with less of a page's running text than this are left out.
SLIGHT_SHARE = 0.1


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(text)} if text.strip(" /") else {}


def _is_noise(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in _NOT_TEXT or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    return attributes.get("role", "").lower() in _NOISE_ROLES or "hidden" in attributes \
        or attributes.get("aria-hidden", "").lower() == "true" \
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()


def _mark(tag: str, attributes: dict[str, str]) -> bool | None:
    """Whether a class or id has a strong (True) or only a weak word (False) of noise; None without any."""
    if not attributes or tag in ("html", "body", "main"):
        return None
    found = None
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = {p.lower() for p in _NAME_PART.findall(name)}
        if not _LAYOUT & parts:
            if _STRONG & parts:
                return True
            if _WEAK & parts:
                found = False
    return found


def _step(tag: str, attributes: dict[str, str]) -> str:
    classes = sorted({re.sub(r"\d+", "0", c.lower()) for c in attributes.get("class", "").split()})
    return ".".join([tag, *classes[:3]])


def _kept_marks(marks: list[tuple[int, str, bool | None]], blocks) -> list[bool]:
    """Which marked elements hold text of the article; marks: (outer mark, kind, strong), first the page."""
    size = len(marks)
    running, linked, headline = [0] * size, [0] * size, [False] * size
    for _, tag, pieces in blocks:
        for mark, text, in_link in pieces:
            n = len(text.strip())
            (linked if in_link else running)[mark] += n
            headline[mark] |= tag == "h1" and n > 0

    kept = [True] * size
    for strong in (True, False):
        # What an element holds, without the elements in it that were left out before.
        inner, links, title = running.copy(), linked.copy(), headline.copy()
        for k in range(size - 1, 0, -1):
            if kept[k]:
                outer = marks[k][0]
                inner[outer] += inner[k]
                links[outer] += links[k]
                title[outer] |= title[k]
        kinds: dict[str, int] = {}
        for k in range(1, size):
            kinds[marks[k][1]] = kinds.get(marks[k][1], 0) + inner[k]
        for k in range(1, size):
            if marks[k][2] == strong:
                kept[k] = (inner[k] > links[k] and kinds[marks[k][1]] >= SLIGHT_SHARE * inner[0]
                           and (title[k] or not strong))
    for k in range(1, size):
        kept[k] &= kept[marks[k][0]]
    return kept


def _path(outer: str, step: str) -> str:
    """A name of fixed length for a path, so that deep nesting takes no more memory."""
    return blake2b(f"{outer}>{step}".encode(errors="replace"), digest_size=12).hexdigest()


def read_page(html: str) -> tuple[list[tuple[str, int, str]], list[tuple[int, str, float, str]]]:
    """Containers as (path, parent, tag) and text blocks as (container, text, share outside links, tag)."""
    containers, blocks = [("", -1, "")], []
    # Open elements: tag, container, whether to skip, whether inside an article, mark.
    stack = [("", 0, False, False, 0)]
    marks: list[tuple[int, str, bool | None]] = [(0, "", None)]
    pieces: list[tuple[int, str, bool]] = []
    at = 0
    in_link = False
    block_tag = ""

    def end_block():
        nonlocal pieces
        if pieces:
            blocks.append((stack[-1][1], block_tag, pieces))
            pieces = []

    def take(end):
        if end > at and not stack[-1][2]:
            pieces.append((stack[-1][4], html[at:end], in_link))

    while match := _TAG.search(html, at):
        take(match.start())
        at = match.end()
        closing, tag, rest = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _RAW and not closing:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag == "a":
            in_link = not closing
        if tag == "br":
            pieces.append((stack[-1][4], " ", False))
        if tag in _BLOCKS:
            end_block()
            block_tag = "" if closing else tag
            if stack[-1][0] == "p" and not closing:  # a block ends an open paragraph
                stack.pop()
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    if stack[k][2]:
                        pieces.append((0, " ", False))
                    del stack[k:]
                    break
                if stack[k][0] in ("td", "article", "body") and tag not in ("table", "article", "main", "body", "html"):
                    break
        elif tag not in _VOID and not rest.endswith("/") or tag in _CONTAINERS:
            attributes = _attributes(rest)
            _, parent, skip, in_article, mark = stack[-1]
            skip = skip or _is_noise(tag, attributes, in_article)
            if not skip and (strong := _mark(tag, attributes)) is not None:
                marks.append((mark, _step(tag, attributes), strong))
                mark = len(marks) - 1
            if tag in _CONTAINERS:
                containers.append((_path(containers[parent][0], _step(tag, attributes)), parent, tag))
                stack.append((tag, len(containers) - 1, skip, in_article or tag in ("article", "main"), mark))
            elif skip and not stack[-1][2] or mark != stack[-1][4]:
                stack.append((tag, parent, skip, in_article, mark))
    take(len(html))
    end_block()

    kept = _kept_marks(marks, blocks) if len(marks) > 1 else [True]
    found = []
    for container, tag, parts in blocks:
        joined = " ".join(unescape("".join([text if kept[mark] else " " for mark, text, _ in parts])).split())
        if joined:
            linked = sum(len(text) for mark, text, in_link in parts if in_link and kept[mark])
            found.append((container, joined, max(0.0, 1 - linked / len(joined)), tag))
    return containers, found


def main_path(containers, blocks) -> str | None:
    """Path of the smallest container with most of the running text; None without any text."""
    weights = [0.0] * len(containers)
    for at, text, share, _ in blocks:
        weights[at] += len(text) * share
    for k in range(len(containers) - 1, 0, -1):
        weights[containers[k][1]] += weights[k]
    if not weights[0]:
        return None
    return containers[max(k for k, w in enumerate(weights) if w >= MAIN_SHARE * weights[0])][0]


def _whole_article(containers, blocks, at: int) -> tuple[int, set[int]]:
    """The container of the whole article around container ``at``, and containers in it to leave out.

    That is the enclosing article element, or main if the headline stands beside the article there.
    Without either, it is the smallest container with all running text; lists of links in it are left out.
    """
    around = [at]
    while containers[around[-1]][1] >= 0:
        around.append(containers[around[-1]][1])
    articles, mains = ([k for k in around if containers[k][2] == tag] for tag in ("article", "main"))
    if articles or mains:
        titles = [container for container, _, _, tag in blocks if tag == "h1"]
        if not articles or mains and not any(_within(containers, k, articles[-1]) for k in titles) \
                and any(_within(containers, k, mains[-1]) for k in titles):
            return mains[-1], set()
        return articles[-1], set()
    running, letters = [0.0] * len(containers), [0] * len(containers)
    for container, text, share, _ in blocks:
        running[container] += len(text) * share
        letters[container] += len(text)
    for k in range(len(containers) - 1, 0, -1):
        running[containers[k][1]] += running[k]
        letters[containers[k][1]] += letters[k]
    links = {k for k in range(1, len(containers)) if 2 * running[k] < letters[k]} - set(around)
    in_links, held = [False] * len(containers), [0] * len(containers)
    for k in range(1, len(containers)):
        in_links[k] = k in links or in_links[containers[k][1]]
    for container, _, share, _ in blocks:
        held[container] += share >= 0.5 and not in_links[container]
    for k in range(len(containers) - 1, 0, -1):
        held[containers[k][1]] += held[k]
    return next(k for k in around if held[k] == held[0]), links


def _within(containers, inner: int, outer: int) -> bool:
    while inner > outer:  # containers come after those around them
        inner = containers[inner][1]
    return inner == outer


def text_at(containers, blocks, path: str | None) -> str | None:
    """The text of the articles around a path, one line per block; None if nothing is on the path."""
    on_path = [False] * len(containers)
    for k, (own, parent, _) in enumerate(containers):
        on_path[k] = own == path or parent >= 0 and on_path[parent]
    if not any(on_path[at] for at, *_ in blocks):
        return None
    chosen, left_out = set(), set()
    for k, (own, _, _) in enumerate(containers):
        if own == path and not any(_within(containers, k, c) for c in chosen):
            article, links = _whole_article(containers, blocks, k)
            chosen.add(article)
            left_out |= links
    inside = on_path.copy()
    for k, (_, parent, _) in enumerate(containers):
        inside[k] = on_path[k] or k in chosen or parent >= 0 and inside[parent] and k not in left_out
    return "\n".join(text for at, text, *_ in blocks if inside[at]) or None


def _vote(html: pd.Series) -> pd.Series:
    return html.map(lambda page: main_path(*read_page(page)), na_action="ignore")


def _extract(html: pd.Series, path: pd.Series) -> pd.Series:
    def one(page, winner):
        parts = read_page(page)
        return text_at(*parts, winner) or text_at(*parts, main_path(*parts)) or ""
    return pd.Series([one(*x) for x in zip(html, path)], dtype=object)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add ``text`` (main text) to ``pages`` (page_id, url, html); returns page_id, url, text.

    White space within a block becomes one space, and blocks are joined by a line break. A
    page without anything on its host's path, or without a host in its url, uses its own best
    container. A null, empty or textless html gives an empty text. Repeated rows stay, and
    each of them votes. Other columns are ignored.
    """
    vote = F.pandas_udf(_vote, "string")
    extract = F.pandas_udf(_extract, "string")
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html"), F.lit("")).alias("html"),
                         F.lower(F.nullif(F.regexp_extract(F.col("url").cast("string"), r"^\w+://([^/?#:]+)", 1),
                                          F.lit(""))).alias("host"))
    votes = (pages.where("host is not null").select("host", vote("html").alias("path"))
             .where("path is not null").groupBy("host", "path").count())
    winners = stored(votes.groupBy("host").agg(F.max(F.struct("count", "path")).alias("best"))
                     .select("host", F.col("best.path").alias("path")), "host_paths")
    return (pages.join(small_side(winners, 100_000), "host", "left")
            .select("page_id", "url", extract("html", "path").alias("text")))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return (extract_pages(read_rows(spark, folder, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
