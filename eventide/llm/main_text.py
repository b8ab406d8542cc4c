"""The main text of web pages, found by deducing the template of each site.

1. Every page is read as a tree of block elements. An element is known by its path, so the
   same place of the template has the same name on all pages of a host.
2. Elements that occur equally often on each page of a host share an occurrence vector and form
   an equivalence class. Classes that are large and frequent make up the host's template. Their
   elements nest, since an element never occurs without those around it.
3. The template's elements bound its slots. Slots of menus, notices and the like go, by their
   names, their links and their fixed text. What remains is the article, and every page gives
   the text that it has there.

Pages of hosts with few pages are read by the same rules, each as its own template.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import written

#: A host needs so many pages for a template of its own, and its elements half of them.
LEAST_PAGES = 5
#: Classes with fewer elements are no template, as they may be paragraphs of equal number.
LEAST_ELEMENTS = 2
#: Templates of up to so many bytes go to every task; beyond, pages are joined with theirs.
BROADCAST_BYTES = 64 << 20

_MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
#: The rest of a tag, whose quotes may hold ">".
_REST = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no text of the page.
_UNREAD = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "button", "title", "math"}
_END = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in _UNREAD}
_BLOCKS = set("""html head body main article section nav aside header footer form div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody
tfoot tr td th blockquote pre figure figcaption address hr fieldset legend details summary dialog center menu hgroup search""".split())
#: Open elements that a new one ends.
_ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Open elements that cannot be ended from within another.
_SHIELDED = {"ul": {"li"}, "ol": {"li"}, "menu": {"li"}, "dl": {"dt", "dd"}, "tr": {"td", "th"}, "td": {"p"}, "th": {"p"}, "table": _BLOCKS}
#: Tags, and words of class, id and role, that name something beside the article.
_BESIDE = set("""nav navbar navigation menu header masthead footer contentinfo aside sidebar complementary widget ad ads advert adverts advertisement
banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices popup modal newsletter subscribe signup login form search share sharing
social breadcrumb breadcrumbs pagination pager related recommended comment comments disqus respond replies copyright toolbar dialog hidden""".split())
_ARTICLE = {"article", "main"}
#: Beside these words, or within an article, a header is the article's own.
_OWN = {"article", "post", "entry", "story"}


class Element(NamedTuple):
    path: int
    parent: int
    #: 1: an article, -1: something beside it, 0: neither.
    role: int
    heading: bool


ROOT = Element(0, -1, 0, False)


@lru_cache(100_000)
def _element(parent: int, in_article: bool, tag: str, attributes: str) -> Element:
    found = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
    named = {w.lower() for w in _WORD.findall(names)}
    # Long numbers tell pages apart, not places of the template.
    place = f"{parent} {tag} {re.sub('[0-9]{3,}', '', names)}"
    path = int.from_bytes(blake2b(place.encode(errors="replace"), digest_size=8).digest(), "little", signed=True) or 1
    beside = _BESIDE & {tag, *named, *(["hidden"] if "hidden" in found else [])}
    if beside <= {"header"} and (in_article or _OWN & named) or tag in ("html", "body"):
        beside = set()
    role = -1 if beside else int(tag in _ARTICLE or found.get("role") == "main" or found.get("itemprop") == "articleBody")
    return Element(path, parent, role, tag in ("h1", "h2"))


@lru_cache(100_000)
def _endable(around: frozenset, tag: str) -> frozenset:
    return (around - _SHIELDED.get(tag, set())) | {tag}


class Block(NamedTuple):
    text: str
    #: How much of the text is in links.
    linked: int
    #: The path of the innermost element around it.
    path: int


def blocks(html: str) -> tuple[list[Block], Counter]:
    """A page's blocks of text in order, and how often each block element occurs, outer ones first."""
    out, elements, parts = [], Counter({ROOT: 1}), []
    # Of every open element: itself, its tag, whether it is in an article, and the tags that can be ended here.
    stack = [(ROOT, "", False, frozenset())]
    at, linked, in_link = 0, 0, False

    def flush():
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append(Block(text, min(linked, len(text)), stack[-1][0].path))
        parts.clear()

    def close(names):
        if names & stack[-1][3]:
            while stack.pop()[1] not in names:
                pass

    while at < len(html):
        found = _MARKUP.search(html, at)
        text = html[at:found.start() if found else len(html)]
        parts.append(text)
        linked += len(text) * in_link
        if not found:
            break
        tag, ends = (found[2] or "").lower(), bool(found[1])
        rest = tag and _REST.match(html, found.end())
        if rest:
            at = rest.end()
        else:  # a comment, a declaration, or a tag with an open quote; without an end it takes all that follows
            mark = "-->" if found[0] == "<!--" else ">"
            # "<!-->" is a whole comment.
            end = html.find(mark, found.end() - (2 if mark == "-->" else 0))
            at = end + len(mark) if end >= 0 else len(html)
        if tag in _UNREAD and not ends:
            end = _END[tag].search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not ends
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            flush()
            linked = 0
            if ends:
                close({tag})
                continue
            close({"p"})
            close(_ENDED.get(tag, set()))
            parent, _, in_article, around = stack[-1]
            element = _element(parent.path, in_article, tag, rest[1] if rest else "")
            elements[element] += 1
            if tag != "hr":
                stack.append((element, tag, in_article or element.role > 0, _endable(around, tag)))
    flush()
    return out, elements


class Slot(NamedTuple):
    element: Element
    #: Characters of text in the element and in all below it, and those in links.
    chars: int
    linked: int
    #: Whether its text is the same on all pages.
    fixed: bool = False


def article_slots(slots: list[Slot], whole_host: bool) -> dict[int, bool]:
    """Tell for each element's path whether text there belongs to the article."""
    by_path = {s.element.path: s for s in slots}
    below = defaultdict(list)
    for s in by_path.values():
        below[s.element.parent if s.element.parent in by_path else None].append(s)
    order = below[None]
    for s in order:  # grows while it is read: outer elements come before those in them
        order.extend(below[s.element.path])
    holds_article = set()
    for s in reversed(order):
        if s.element.role > 0 or s.element.path in holds_article:
            holds_article.add(s.element.parent)
    total = max((s.chars for s in order if s.element.path == 0), default=0)
    beside, inside = set(), set()
    for s in order:
        path, parent, role, _ = s.element
        wraps = path in holds_article or whole_host and s.chars > 0.7 * total
        within = parent in inside or role > 0
        menu = s.linked > 0.6 * s.chars and not wraps
        if parent in beside or role < 0 and not wraps or not within and (menu or s.fixed and not wraps):
            beside.add(path)
        elif within:
            inside.add(path)
    if any(by_path[p].chars for p in inside):
        return {p: p in inside for p in by_path}
    # Without an article element it is the innermost element that holds most of what is left, and headings.
    left = {s.element.path: s.chars for s in order}
    for s in reversed(order):
        path, parent = s.element[:2]
        if path in beside:
            left[path] = 0
        if parent in left:
            left[parent] -= s.chars - left[path]
    main = 0
    for s in order:
        if s.element.path not in beside and s.element.parent == main and left[s.element.path] > 0.7 * left.get(0, 0):
            main = s.element.path
    kept = {main}
    for s in order:
        if s.element.path not in beside and (s.element.parent in kept or s.element.heading):
            kept.add(s.element.path)
    return {p: p in kept for p in by_path}


def _sizes(found: list[Block], elements: Counter) -> dict[int, list[int]]:
    """Characters, linked characters and a hash of the text in and below every element."""
    sizes = {e.path: [0, 0, 0] for e in elements}
    for text, linked, path in found:
        value = int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=7).digest(), "little")
        _add(sizes[path], (len(text), linked, value))
    for element in reversed(elements):
        if element.parent in sizes:
            _add(sizes[element.parent], sizes[element.path])
    return sizes


def _add(size: list[int], more) -> None:
    size[0] += more[0]
    size[1] += more[1]
    size[2] ^= more[2]


def main_text(html: str, template: dict[int, bool] | None) -> str:
    """The page's text in the template's article slots."""
    found, elements = blocks(html)
    if template is None:
        sizes = _sizes(found, elements)
        template = article_slots([Slot(e, *sizes[e.path][:2]) for e in elements], False)
    # An element outside the template is as the one around it, unless its name says otherwise.
    kept = {}
    for element in elements:
        kept[element.path] = template.get(element.path, kept.get(element.parent, False) and element.role >= 0)
    return "\n".join(text for text, _, path in found if kept[path])


_STATS = "host string, page long, path long, parent long, role int, heading boolean, times long, chars long, linked long, content long"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of every page, with how often they occur and what text they hold."""
    for batch in batches:
        rows = []
        for host, page, html in zip(*(batch[c].to_pylist() for c in ("host", "page", "html"))):
            found, elements = blocks(html or "")
            sizes = _sizes(found, elements)
            rows += [(host, page, *e, times, *sizes[e.path]) for e, times in elements.items()]
        columns = list(zip(*rows)) or [()] * 10
        types = [pa.string(), *[pa.int64()] * 3, pa.int32(), pa.bool_(), *[pa.int64()] * 4]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in _STATS.split(", ")])


def _template(elements: pd.DataFrame) -> pd.DataFrame:
    """One host's template: the slots bounded by its valid classes, split into article and others."""
    size = elements.groupby("vector")["path"].transform("size")
    valid = elements[(size >= LEAST_ELEMENTS) | (elements["path"] == 0)]
    slots = [Slot(Element(r.path, r.parent, r.role, r.heading), r.chars, r.linked, r.fixed) for r in valid.itertuples()]
    kept = article_slots(slots, True)
    return pd.DataFrame({"host": [elements["host"].iloc[0]], "article": [[p for p, k in kept.items() if k]], "others": [[p for p, k in kept.items() if not k]]})


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, article, others): paths of template elements inside and outside the article.

    ``pages`` has ``host``, ``page`` (a key of the page) and ``html``.
    """
    stats = pages.filter("host IS NOT NULL").mapInArrow(_describe, _STATS)
    # Equal vectors of (page, times) have equal hashes; of repeated rows, an even number cancels out for all elements alike.
    elements = written(stats.groupBy("host", "path", "parent", "role", "heading").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"),
        ((F.min("content") == F.max("content")) & (F.sum("chars") > 0)).alias("fixed")))
    hosts = elements.filter(f"path = 0 AND pages >= {LEAST_PAGES}").select("host", F.col("pages").alias("all"))
    # An element of the template is on half of the pages, so a template is at most twice as large as a page.
    frequent = elements.join(hosts, "host").filter("2 * pages >= all").drop("all", "pages")
    return written(frequent.groupBy("host").applyInPandas(_template, "host string, article array<long>, others array<long>"))


def _extract(columns: list[str]):
    def run(batches):
        for batch in batches:
            texts, templates = [], {}
            for html, host, article, others in zip(*(batch[c].to_pylist() if c == "html" else batch[c] for c in ("html", "host", "article", "others"))):
                key = host.as_py()
                if key not in templates:
                    templates[key] = dict.fromkeys(article.as_py(), True) | dict.fromkeys(others.as_py(), False) if article.is_valid else None
                texts.append(main_text(html or "", templates[key]))
            yield pa.record_batch([*(batch[c] for c in columns), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                  names=[*columns, "text", "n_chars"])

    return run


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page of (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by line feeds. A null page counts as empty, and an empty one has an empty text.
    Pages without a host have no template but their own. Repeated rows stay; other columns are
    ignored.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[^/?#]*://([^/?#]*)", 1)), F.lit(""))
    keyed = pages.withColumn("host", host)
    templates = site_templates(keyed.withColumn("page", F.xxhash64("page_id", "url")))
    size = templates.agg(F.sum(F.octet_length("host") + 8 * (F.size("article") + F.size("others")) + 64)).first()[0] or 0
    found = keyed.join(F.broadcast(templates) if size <= BROADCAST_BYTES else templates, "host", "left")
    kinds = dict(pages.dtypes)
    return found.mapInArrow(_extract(["page_id", "url"]), f"page_id {kinds['page_id']}, url string, text string, n_chars long")


def main_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
