"""Main text of web pages, found through the template that pages of one host share.

Every element of a page has a role: its chain of tags and class names. Over the pages of
a host, a role has an occurrence vector, its count on each page. Roles with equal vectors
form an equivalence class, since one piece of the template produced them (Arasu and
Garcia-Molina 2003). Vectors are compared by a checksum that Spark adds up, so a host may
have any number of pages. Classes on half of the host's pages or more are its template;
those on at most one place of a page are its frame, and the others repeat, such as the
entries of a menu. Roles are chains, so classes nest as their elements do.

The content is the slot of the frame that is an ``article`` or ``main`` element and holds
most text. On hosts without one, it is all slots that are left without the template's menus
and notices: members whose text is mostly links, or the same on every page. Elements that say by tag
or name that they are one, an advert, a form or a comment are left out everywhere. Text of the
article is never left out for being repeated, as articles quote each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import xxhash
from beatflow.session import shared_dir
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many hosts (some 30 bytes each) are sent to all tasks.
BROADCAST_HOSTS = 1_000_000

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = set("aside button footer form head iframe nav noscript object script select style svg template textarea title".split())
# Starting the first closes an open one of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table"}
NAMES = "ads?|advert(?:s|isement|ising)?|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|menu|modal|nav(?:bar|igation)?|newsletter|notices?|popup|promo|related|search|share|sidebar|social|sponsor(?:ed)?"
WHOLE_NAME = re.compile(NAMES, re.I)
NAME = re.compile(rf"(?:.*[-_])?(?:{NAMES})(?:[-_].*)?", re.I)


@lru_cache(maxsize=10_000)
def _kind(tag: str, names: tuple) -> tuple[str, bool, bool]:
    """What the tag and names of an element say: its part of the role, whether it is left
    out, and whether it starts an article."""
    classes, *_, role = names
    main = tag in ("main", "article") or role == "main"
    unfit = (WHOLE_NAME if tag in ("html", "body", "main", "article") else NAME).fullmatch
    return re.sub(r"\d+", "", f"{tag}.{classes}") + "!" * main, tag in LEFT_OUT or any(map(unfit, " ".join(names).split())), main


class Page(HTMLParser):
    """The elements of a page and its texts, each with the element that holds it. A
    text of None separates blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [0]
        self.tags, self.parents, self.roles, self.left_out, self.main, self.linked = [""], [0], [0], [False], [False], [False]
        self.texts: list[tuple[int, str | None]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.texts.append((self.open[-1], None))
            self._close_last({"p"}, LISTS)
        if tag in CLOSES:
            self._close_last(CLOSES[tag], LISTS)
        if tag in VOID:
            if tag == "br":
                self.texts.append((self.open[-1], "\n"))
            return
        above, named = self.open[-1], dict(attrs)
        part, left_out, main = _kind(tag, tuple(named.get(name) or "" for name in ("class", "id", "role")))
        self.tags.append(tag)
        self.parents.append(above)
        self.roles.append(xxhash.xxh64_intdigest(part, self.roles[above]) >> 1)
        self.left_out.append(self.left_out[above] or left_out or "hidden" in named or (tag == "header" and not self.main[above]))
        self.main.append(self.main[above] or main)
        self.linked.append(self.linked[above] or tag == "a")
        self.open.append(len(self.tags) - 1)

    def _close_last(self, tags: set, within: set) -> None:
        """Close the innermost open element of ``tags``, but none around ``within``."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[at]]
            if tag in tags:
                del self.open[at:]
                return
            if tag in within or tag not in INLINE and tag not in ("td", "th"):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append((self.open[-1], None))
        for at in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[at]] == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.tags[self.open[at]] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def blocks(self, content: int | None, template: frozenset) -> str:
        """The text of the elements with role ``content``, or of the whole page where
        there is none, but for roles of the ``template``."""
        inside, out = [content is None], [False]
        for i in range(1, len(self.tags)):
            above = self.parents[i]
            inside.append(inside[above] or self.roles[i] == content)
            out.append(out[above] or self.left_out[i] or (not self.main[i] and self.roles[i] in template))
        found, block = [], []
        for element, text in [*self.texts, (0, None)]:
            if text is None:
                if words := "".join(block).split():
                    found.append(" ".join(words))
                block = []
            elif inside[element] and not out[element]:
                block.append(text)
        return "\n".join(found)

    def own_content(self) -> int | None:
        return next((r for r, main, out in zip(self.roles, self.main, self.left_out) if main and not out), None)


def _page_roles(html: str) -> dict[int, list]:
    """By role: its number of elements, depth, whether it starts an article, and how much
    text it holds, linked text, and a checksum of its text."""
    page = Page(html)
    size = len(page.tags)
    letters, linked, digest, depth = [0] * size, [0] * size, [0] * size, [0] * size
    for element, text in page.texts:
        if text and not page.left_out[element]:
            n = len(text) - text.count(" ")
            letters[element] += n
            linked[element] += n * page.linked[element]
            digest[element] = xxhash.xxh64_intdigest(text, digest[element])
    for i in range(1, size):
        depth[i] = depth[page.parents[i]] + 1
    found: dict[int, list] = {}
    for i in range(size - 1, 0, -1):
        above = page.parents[i]
        letters[above] += letters[i]
        linked[above] += linked[i]
        digest[above] = (31 * digest[above] + digest[i]) & (1 << 64) - 1
        if not page.left_out[i]:
            row = found.setdefault(page.roles[i], [0, depth[i], page.main[i] and not page.main[above], 0, 0, 0])
            row[0] += 1
            row[3] += letters[i]
            row[4] += linked[i]
            row[5] ^= digest[i] >> 1
    return found


def _roles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pages = zip(batch["host"], batch["page"], batch["html"])
        rows = [(host, page, role, *row) for host, page, html in pages for role, row in _page_roles(html).items()]
        yield pd.DataFrame(rows, columns=["host", "page", "role", "n", "depth", "main", "letters", "linked", "text"])


def templates(pages: DataFrame) -> DataFrame:
    """``(host, content, template)``: the role of each host's content slot, and the roles
    outside articles that hold menus and fixed text. ``pages``: ``host, page, html``."""
    roles = pages.mapInPandas(_roles, "host string, page long, role long, n long, depth int, main boolean, letters long, linked long, text long")
    n_pages = pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    vectors = roles.groupBy("host", "role").agg(
        F.count("*").alias("pages"),
        F.max("n").alias("most"),
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
        F.max("main").alias("main"),
        F.max("depth").alias("depth"),
        F.sum("letters").alias("letters"),
        F.sum("linked").alias("linked"),
        (F.min("text") == F.max("text")).alias("fixed"),
    )
    valid = vectors.join(n_pages, "host").where(2 * F.col("pages") >= F.col("n_pages"))
    members = F.collect_list(F.struct("main", "letters", "linked", "depth", "role", "fixed")).alias("members")
    classes = valid.groupBy("host", "vector", "pages", "most").agg(members)
    hosts = classes.groupBy("host").agg(
        F.flatten(F.collect_list(F.when(F.col("most") == 1, F.col("members")))).alias("frame"),
        F.flatten(F.collect_list("members")).alias("all"),
        F.max("pages").alias("pages"),
    )
    articles = F.filter("frame", lambda m: m["main"] & (m["letters"] > 0))
    article = F.array_max(F.transform(articles, lambda m: F.struct(m["letters"], -m["depth"], m["role"].alias("role"))))["role"]
    # Text that makes up half of a host or more means copies of a page, not a notice.
    whole = F.array_max(F.transform("all", lambda m: m["letters"]))
    notice = lambda m: m["fixed"] & (F.col("pages") >= 3) & (2 * m["letters"] < whole)
    template = F.transform(F.filter("all", lambda m: (2 * m["linked"] > m["letters"]) | notice(m)), lambda m: m["role"])
    return hosts.select("host", article.alias("content"), F.when(article.isNull(), template).alias("template"))


def _texts(html: pd.Series, content: pd.Series, template: pd.Series) -> pd.Series:
    return pd.Series([_extract(*page) for page in zip(html, content, template)], dtype=object)


def _extract(html: str, content: str | None, template) -> str:
    page = Page(html)
    content = content and int(content)
    if content not in page.roles:
        content = page.own_content()
    return page.blocks(content, frozenset() if template is None else frozenset(template))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``: the article, its blocks joined by newlines.

    Character references are decoded, and white space inside a block becomes one space.
    Null and empty pages have an empty text, as have pages that are all menu. Repeated rows
    stay. A page that lacks its host's content slot is read by its own article
    element, or as a whole. Columns other than ``url`` and ``html`` pass through; one called
    ``text`` is replaced."""
    shared_dir(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/?#]*//([^/?#]*)", 1))
    found = templates(pages.select(host.alias("host"), F.xxhash64("url", "html").alias("page"), html.alias("html"))).checkpoint()
    found = F.broadcast(found) if found.count() <= BROADCAST_HOSTS else found
    text = F.pandas_udf(_texts, "string")(html, found["content"].cast("string"), found["template"]).alias("text")
    return pages.join(found, host == found["host"], "left").select(*[pages[c] for c in pages.columns if c != "text"], text)
