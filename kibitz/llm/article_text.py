"""The article of a web page, found by how text is spread over the page's lines.

Markup is stripped first, so that every block of text is one line; menus, forms, adverts,
comments and the like go with it. Blank lines stand where a container begins or ends outside
the article. The lengths of neighbouring lines are then added up in a sliding window: where
the sum surges from nothing a stretch of text begins, and where it dives to nothing it ends.
The article lies between the surge of the first large stretch and the dive of the last.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Lines added up at each place, and blank lines for each border of a container. Where one
#: container ends and the next begins, a window fits between their texts.
WINDOW = 3
BORDER = 2
#: A stretch counts as large from this share of the longest one's text.
LARGE = 0.2

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output progress q "
             "s samp small span strike strong sub sup time tt u var wbr br ruby rt rp".split())
CONTAINERS = set("div section main article table ul ol dl body td center header footer".split())
#: Elements whose content is text without markup of its own.
RAW = ("script", "style", "textarea", "title", "xmp", "noembed", "noframes")
#: Elements that never hold text of the article.
ASIDE = set("head nav footer aside form button select dialog menu template noscript iframe object svg canvas audio video map "
            "datalist fieldset".split()) | set(RAW)
ASIDE_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar status".split())
#: Tags that end an open element of the first kind, if none of the second lies between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}

#: Words of class names and ids that mark other parts of a page.
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|ad(?:box|unit|slot|container)|advert\w*|adsense|sponsor\w*|promo\w*|cookie\w*|consent|gdpr|notices?|"
    r"alert|privacy|menu\w*|\w*nav|navbar|navigation|breadcrumbs?|side|sidebar\w*|rail|foot|footer|masthead|comments?|commentlist|"
    r"repl(?:y|ies)|responses?|respond|discussion|disqus\w*|related|recommended|trending|shar(?:e|ing)|social|search\w*|subscribe|"
    r"subscription|newsletter|signup|login|popup|modal|overlay|widgets?|toolbar|pagination|pager|skip|copyright|disclaimer|banner)"
    r"(?=$|[\s_-]|\d)", re.I)
#: Names that say what a wrapper has beside the article, not what it is.
HAS_NAME = re.compile(r"\b(?:has|with|no|without|show|hide)[_-][\w-]+", re.I)
HEADER_NAME = re.compile(r"(?:^|[\s_-])(?:header|topbar)(?=$|[\s_-]|\d)", re.I)

TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|(?<=\s)(hidden)\b", re.I)
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}


def _is_aside(name: str, attributes: str, in_article: bool, by_name: bool) -> bool:
    """Whether an element holds something other than the article."""
    if name in ASIDE and (by_name or name != "form") or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    found = {(a[0] or a[4]).lower(): html.unescape(a[1] or a[2] or a[3]) for a in ATTRIBUTE.findall(attributes)}
    if "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")):
        return True
    if not by_name:
        return False
    label = HAS_NAME.sub("", f"{found.get('class', '')} {found.get('id', '')}")
    return (found.get("role", "").lower() in ASIDE_ROLES or bool(ASIDE_NAME.search(label))
            or not in_article and bool(HEADER_NAME.search(label)))


def page_lines(page: str, by_name: bool = True) -> tuple[list[str], list[bool], list[bool]]:
    """The page's blocks of text as lines, whether each lies in an article element, and whether
    it is mostly links. Empty lines mark borders of containers outside articles."""
    lines, inside, links = [], [], []
    buffer, open_, counts = [], [], {}
    aside = article = None  # places in ``open_`` of the elements that hold them
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(buffer)).split())
        buffer.clear()
        if text:
            lines.append(text)
            inside.append(article is not None)
            links.append(2 * linked > len(text))
        linked = 0

    def border() -> None:
        if article is None:
            lines.extend([""] * BORDER)
            inside.extend([False] * BORDER)
            links.extend([False] * BORDER)

    def last(names: set[str], scope: set[str] = frozenset()) -> int | None:
        """Place of the innermost open element of ``names`` that lies in none of ``scope``."""
        if any(counts.get(n) for n in names):
            for k in range(len(open_) - 1, -1, -1):
                if open_[k] in names:
                    return k
                if open_[k] in scope:
                    return None
        return None

    def close(to: int | None) -> None:
        nonlocal aside, article
        while to is not None and len(open_) > to:
            name = open_.pop()
            counts[name] -= 1
            if aside is not None:
                if len(open_) == aside:
                    aside = None
                    border()
                continue
            if name not in INLINE:
                flush()
            if len(open_) == article:
                article = None
            if name in CONTAINERS:
                border()

    at, end = 0, len(page)
    while at < end:
        token = TOKEN.search(page, at)
        text = page[at:token.start() if token else end]
        if text and aside is None:
            buffer.append(text)
            if counts.get("a"):
                linked += len(text)
        if token is None:
            break
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if token["end"]:
            close(last({name}))
            continue
        if name in VOID:
            if aside is None:
                buffer.append(" ") if name in INLINE else flush()
            continue
        if name not in INLINE:
            close(last({"p"}))
        if name in ENDS:
            close(last(*ENDS[name]))
        if aside is None:
            if name not in INLINE:
                flush()
            if _is_aside(name, token["attributes"], article is not None, by_name):
                aside = len(open_)
            else:
                if name in CONTAINERS:
                    border()
                if article is None and (name in ("article", "main") or 'role="main"' in token["attributes"]):
                    article = len(open_)
        open_.append(name)
        counts[name] = counts.get(name, 0) + 1
        if name in RAW:
            stop = RAW_END[name].search(page, at)
            at = stop.start() if stop else end
    if aside is None:
        flush()
    return lines, inside, links


def stretches(lengths: np.ndarray) -> list[tuple[int, int]]:
    """First and last line of every stretch of text: from where the window's sum surges from
    nothing to where it dives to nothing again."""
    total = np.cumsum(np.concatenate([np.zeros(WINDOW, np.int64), lengths, np.zeros(WINDOW, np.int64)]))
    some = np.concatenate([[0], total[WINDOW:] - total[:-WINDOW] > 0, [0]]).astype(np.int8)
    surges, dives = np.flatnonzero(np.diff(some) == 1), np.flatnonzero(np.diff(some) == -1)
    return [(int(surge), int(dive) - WINDOW) for surge, dive in zip(surges, dives)]


def article_text(page: str | None) -> str:
    """The main text of a page, one line for each block."""
    for by_name in (True, False):  # a page that consists of asides alone is read by its elements only
        lines, inside, links = page_lines(page or "", by_name)
        lengths = np.array([len(line) for line in lines], dtype=np.int64)
        within, menu = np.array(inside, dtype=bool), np.array(links, dtype=bool)
        if 2 * lengths[within].sum() >= lengths[~within & ~menu].sum() and within.any():
            lengths[~within] = 0
        else:
            lengths[menu & ~within] = 0
        found = stretches(lengths)
        if not found:
            continue
        sizes = [lengths[first:last + 1].sum() for first, last in found]
        large = [s for s, size in zip(found, sizes) if size >= LARGE * max(sizes)]
        return "\n".join(lines[k] for k in range(large[0][0], large[-1][1] + 1) if lengths[k])
    return ""


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every row of ``pages``, which also has html.

    White space within a block becomes one space, and character references are decoded. A page
    without text, or without html, gets an empty text. Repeated rows give repeated rows, other
    columns are ignored, and a page of any length is read whole.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
