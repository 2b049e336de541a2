"""Main text of web pages, with containers agreed on by all pages of a host.

Each page is cut into containers (``article``, ``div``, ...), known by their path of
tags and classes without digits. A container scores by the text that stands in
it outside of links. The best one is widened to those around it that add text of
the page, such as its heading. The pages of a host vote for the paths found so,
and the text of each page is then taken from the path that won on its host, or
from its own best container if it has none there.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unistats.llm.rows import map_columns
from unistats.session import work_dir

#: Comments, elements whose content is no markup, tags, and what a cut-off page ends with.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)(?![^\s/>])[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
CONTAINERS = frozenset(
    "html body main article section div header footer nav aside form ul ol dl table tbody tr td th blockquote figure details dialog".split()
)
#: Small blocks of text. They hold others only if marked, and end where the next one of their kind begins.
SMALL_BLOCKS = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 pre figcaption caption summary address center".split())
#: Elements that stand apart from the text around them; all others, unknown ones too, run on within a word.
BLOCKS = CONTAINERS | SMALL_BLOCKS | frozenset("br hr button fieldset legend menu search hgroup thead tfoot optgroup option dir frameset video audio canvas object".split())
UNWANTED_TAGS = frozenset("nav footer aside form dialog button menu".split())
#: Words of a class, id or role that mark what is not the page's own text.
UNWANTED_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies
    consent gdpr notice notices alert navigation nav navbar menu breadcrumb breadcrumbs sidebar widget widgets footer
    masthead comment comments disqus reply replies respond share sharing social related recommended newsletter subscribe
    signup login popup modal overlay toolbar pagination pager copyright complementary contentinfo search""".split()
)
#: Those of them whose containers can hold more text than the page's own.
LENGTHY_WORDS = frozenset("comment comments disqus reply replies respond cookie cookies consent gdpr".split())
_WORD = re.compile(r"[a-z]+")


@dataclass
class Container:
    """An element that can hold text: its path, what speaks against it, and whether its text counts."""

    path: str
    tag: str
    parent: Container | None
    #: By its tag or that of a container around it; this is final.
    barred: bool = False
    #: By its words, or as a form; not final, for it may wrap the whole page.
    marked: bool = False
    lengthy: bool = False
    wanted: bool = True
    #: Characters outside of links, and main headings and main elements.
    chars: int = 0
    heads: int = 0
    #: Small blocks open in it that are no containers, by tag.
    small: Counter[str] = field(default_factory=Counter)

    def within(self, path: str) -> bool:
        """Whether this container or one around it has ``path``."""
        return self.path == path or self.path.startswith(path + "/")


def _opened(tag: str, rest: str, parent: Container) -> Container:
    names = " ".join("".join(groups[1:]) for groups in _NAMES.findall(rest)).lower()
    words = set(_WORD.findall(names))
    path = f"{parent.path}/{'.'.join([tag, *sorted(words)])}"
    if tag in ("html", "body"):
        return Container(path, tag, parent, parent.barred)
    in_text = _in_text(parent)
    barred = parent.barred or tag in UNWANTED_TAGS - {"form"} or (tag == "header" and not in_text)
    marked = tag == "form" or bool(words & UNWANTED_WORDS) or ("header" in words and not in_text)
    return Container(path, tag, parent, barred, marked, bool(words & LENGTHY_WORDS), heads=int(tag == "main"))


def _closed(tag: str, here: Container) -> Container:
    """Where a page goes on after the end tag ``tag`` in ``here``; a stray end tag changes nothing."""
    found = here
    while found.parent:
        if found.tag == tag:
            return found.parent
        if found.small[tag]:
            found.small[tag] -= 1
            return found
        found = found.parent
    found.small[tag] -= found.small[tag] > 0
    return here


def _in_text(container: Container) -> bool:
    return "/article" in container.path or "/main" in container.path


def _held(containers: list[Container], out: list[bool]) -> list[int]:
    """Characters in each container and those in it, without those that are ``out``."""
    at = {id(container): i for i, container in enumerate(containers)}
    held = [0 if gone else container.chars for container, gone in zip(containers, out, strict=True)]
    for i in range(len(containers) - 1, 0, -1):
        held[at[id(containers[i].parent)]] += held[i]
    return held


def _judge(containers: list[Container]) -> None:
    """Decide which containers are wanted; each comes after the one around it.

    A marked container that holds most of the page's text outside of links wraps
    the page, and is wanted. Comments and requests for consent can be longer than
    the page's own text. They are no part of it, unless they hold all its main
    headings or nothing else has text. Where an article or main element has text,
    marks outside of it stay.
    """
    top = containers[0]
    for container in reversed(containers[1:]):
        if not container.barred:
            container.parent.heads += container.heads

    def spread(own: Callable[[Container], bool]) -> list[bool]:
        """Whether ``own`` holds for each container or one around it."""
        found: dict[int, bool] = {}
        for container in containers:
            found[id(container)] = own(container) or bool(container.parent and found[id(container.parent)])
        return list(found.values())

    out = spread(lambda c: c.barred or (c.lengthy and not 0 < c.heads == top.heads))
    held = _held(containers, out)
    if not held[0]:
        out = spread(lambda c: c.barred)
        held = _held(containers, out)
    unmarked = spread(lambda c: c.barred or c.marked)
    has_article = any(c.chars and not no and _in_text(c) for c, no in zip(containers, unmarked, strict=True))
    for container, gone, chars in zip(containers, out, held, strict=True):
        wraps = 2 * chars > held[0] and (_in_text(container) or not has_article)
        around = container.parent is None or container.parent.wanted
        container.wanted = around and not gone and (wraps or not container.marked)


def page_pieces(page: str) -> list[tuple[Container, str, bool]]:
    """(container, text, in a link) of a page in order; a space stands where a block begins or ends."""
    here = Container("", "", None)
    containers, pieces = [here], []
    at, in_link = 0, False

    def add(text: str) -> None:
        pieces.append((here, text, in_link))
        if not in_link:
            here.chars += len(text.strip())

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            add(html.unescape(page[at : match.start()]))
        at = match.end()
        if not (tag := (match["tag"] or "").lower()):
            continue
        if tag == "a":
            in_link = not match["close"]
        elif tag in BLOCKS:
            add(" ")
        if tag == "h1" and not match["close"]:
            here.heads += 1
        if tag not in CONTAINERS and tag not in SMALL_BLOCKS:
            continue
        if match["close"]:
            here = _closed(tag, here)
            continue
        if here.tag == "p" or (here.tag == tag and tag in SMALL_BLOCKS):
            here = here.parent
        here.small["p"] = 0
        opened = _opened(tag, match["rest"], here)
        if tag in CONTAINERS or opened.marked:
            here = opened
            containers.append(here)
        else:
            here.small[tag] += 1
    if at < len(page):
        add(html.unescape(page[at:]))
    _judge(containers)
    return pieces


def _widened(best: str, pieces: list[tuple[Container, str, bool]]) -> str:
    """The outermost path around ``best`` up to which each step adds no wanted text, or mostly text outside of links."""
    plain: dict[str, int] = defaultdict(int)
    linked: dict[str, int] = defaultdict(int)
    for where, text, in_link in pieces:
        if where.wanted and (n := len(text.strip())) and not where.within(best):
            shared = where.path
            while not (best + "/").startswith(shared + "/"):
                shared = shared.rpartition("/")[0]
            (linked if in_link else plain)[shared] += n
    widest = best
    while best:
        best = best.rpartition("/")[0]
        if linked[best] and linked[best] >= plain[best]:
            break
        if plain[best]:
            widest = best
    return widest


def _own_best(pieces: list[tuple[Container, str, bool]]) -> tuple[str, float]:
    """Path and score of a page's best container.

    An article or main element around it takes its place, or else the containers
    around it that add a heading, a lead or other text of the page.
    """
    scores: dict[str, float] = defaultdict(float)
    for where, text, in_link in pieces:
        n = len(text.strip())
        share = 0.0 if in_link or not where.wanted else 1.0
        while n and share >= 0.25 and where.parent:
            scores[where.path] += share * n
            where, share = where.parent, share / 2
    if not scores:
        return "", 0.0
    best = min(scores, key=lambda path: (-scores[path], path))
    parts = best.split("/")
    tops = [i for i, part in enumerate(parts) if part.split(".")[0] in ("article", "main")]
    return "/".join(parts[: tops[0] + 1]) if tops else _widened(best, pieces), scores[best]


def best_container(page: str) -> tuple[str, float]:
    """(path, score) of the container that holds a page's main text; an empty path is the whole page, and 0 no text."""
    return _own_best(page_pieces(page))


def main_text(page: str, path: str | None) -> str:
    """Text of the containers at ``path``, or of the page's own best one, with single spaces."""
    pieces = list(page_pieces(page))
    for root in (path, None):
        if root is None:
            root = _own_best(pieces)[0]
        text = "".join(text for where, text, _ in pieces if where.wanted and where.within(root))
        if found := " ".join(text.split()):
            return found
    return ""


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path with the most text over all pages of each host."""

    def votes(rows: Iterator[tuple]) -> Iterable[tuple]:
        for host, page in rows:
            path, score = best_container(page or "")
            if score:
                yield host, path, score

    cast = map_columns(pages.select(host_of(F.col("url")).alias("host"), "html"), votes, "host string, path string, score double")
    totals = cast.groupBy("host", "path").agg(F.sum("score").alias("score"))
    order = Window.partitionBy("host").orderBy(F.desc("score"), "path")
    return totals.withColumn("place", F.row_number().over(order)).where("place = 1").select("host", "path")


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out. Character references are decoded, and all white space
    becomes single spaces. A null or textless page has an empty text. Pages
    without a host vote together.
    """
    folder = work_dir(pages.sparkSession, "host_paths")
    host_paths(pages).write.parquet(folder)
    paths = pages.sparkSession.read.parquet(folder)

    def texts(rows: Iterator[tuple]) -> Iterable[tuple]:
        return ((page_id, url, main_text(page or "", path)) for page_id, url, page, path in rows)

    known = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(paths, "host", "left")
    return map_columns(known.select("page_id", "url", "html", "path"), texts, "page_id long, url string, text string")
