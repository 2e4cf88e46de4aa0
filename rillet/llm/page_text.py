"""Main text of HTML pages by the distribution of text over blocks of lines.

Markup is stripped line by line: every block element starts a new line. The text lengths of each window of
consecutive lines are added up; text lies where the sums rise above nothing, and it is the article's if they
surge before they dive to nothing again. Lines of elements that never hold an article count as empty.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines whose text lengths are added up, and the sum that counts as a surge.
WINDOW, SURGE = 3, 80
#: How many times a line's length counts: outside main and article elements, in main, in an article.
WEIGHTS = (1, 2, 4)

#: Elements whose content is never text of the page.
_UNSEEN = "script|style|template|noscript|head|svg|math|iframe|object|canvas|audio|video|select|textarea|button"
#: A quote counts only behind an equals sign; elsewhere it is part of a name.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z](?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+(?:>|\Z)""", re.S)
_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in _UNSEEN.split("|")}
_NAME = re.compile(r"</?([a-zA-Z][\w:-]*)")
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_SPACE = re.compile(r"\s+")

#: Elements that stand inside a line; all others start a new one.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr o:p output picture progress q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around an article that aren't part of it. A form is one unless it holds most of the page's text.
_ASIDE = frozenset("nav header footer aside menu dialog fieldset".split())
#: Names of such elements: classes, ids and roles that are one of these words or begin or end with one.
_ASIDE_WORDS = (
    "ads? advert\\w* banner breadcrumbs? comments? commentlist complementary contentinfo cookies? consent copyright disqus footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice notification overlay pager pagination popup promo\\w* related replies reply respond search share sharing "
    "sidebar signup skip social sponsor\\w* subscribe toolbar widget").replace(" ", "|")
#: Words that are plain enough to count at the end of a name without a mark between.
_GLUED = "comments?|commentlist|sidebar|footer|newsletter|navigation|breadcrumbs?"
_ASIDE_NAME = re.compile(rf"(?:{_ASIDE_WORDS})(?:[_-].*)?|.*[_-](?:{_ASIDE_WORDS})|\w*(?:{_GLUED})", re.I)
#: Names such as has-sidebar and no-comments tell what an element holds or lacks, not what it is.
_STATE_NAME = re.compile(r"(?:has|have|is|no|not|with|without|hide|show)[_-]", re.I)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_ROOT = frozenset("html body main article".split())
_HEADINGS = frozenset("h1 h2 h3".split())


def _is_aside(name: str, tag: str, in_article: bool) -> bool:
    if name in _ROOT:
        return False
    if name in _ASIDE and not (name == "header" and in_article):
        return True
    for key, value in _ATTRIBUTE.findall(tag[len(name) + 1 :].rstrip("/>")) if "=" in tag or "hidden" in tag else ():
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "style" and _HIDDEN.search(value):
            return True
        if key in ("class", "id", "role") and any(_ASIDE_NAME.fullmatch(one) and not _STATE_NAME.match(one) for one in value.split()):
            return True
    return False


def lines_of(page: str) -> list[tuple[str, int | None]]:
    """The page's lines of text and how surely each is the article's: 2 in an article element, 1 in main, else 0.

    Lines of surrounding elements are empty. Those outside the two that hold nothing but links are None.
    """
    lines: list[tuple[str, int | None]] = []
    forms: list[tuple[int, int]] = []
    form = 0
    text: list[str] = []
    open_tags: list[tuple[str, bool]] = []
    n_open: Counter[str] = Counter()
    within = {"article": 0, "main": 0, "a": 0, "aside": 0, "h": 0}
    plain = False

    def count(name: str, aside: bool, by: int) -> None:
        n_open[name] += by
        within["aside"] += by * aside
        name = "h" if name in _HEADINGS else name
        if name in within:
            within[name] += by

    def close_line() -> None:
        nonlocal plain
        line = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        surely = 0 if within["aside"] else 2 if within["article"] else 1 if within["main"] else 0
        if line or within["aside"]:
            lines.append((line, surely if plain or surely or within["h"] or not line else None))
        text.clear()
        plain = False

    at = 0
    while at < len(page):
        tag = _TOKEN.search(page, at)
        part = page[at : tag.start() if tag else len(page)]
        if not within["aside"]:
            text.append(part)
            plain = plain or not within["a"] and bool(part.strip())
        if tag is None:
            break
        at, raw = tag.end(), tag.group()
        found = _NAME.match(raw)
        if found is None:
            continue
        name = found.group(1).lower()
        if name in _END and raw[1] != "/":
            end = _END[name].search(page, at)
            at = end.end() if end else at if name == "head" else len(page)
        elif raw[1] != "/":
            aside = name not in _VOID and _is_aside(name, raw, within["article"] > 0)
            if name not in _INLINE or aside:
                close_line()
            if name == "form":
                form = len(lines)
            if name in _VOID or name in _INLINE and name not in ("a", "span") or raw.endswith("/>"):
                continue
            if name in ("p", "li", "a") and open_tags and open_tags[-1][0] == name:
                count(*open_tags.pop(), -1)
            open_tags.append((name, aside))
            count(name, aside, 1)
        elif n_open[name]:
            if name not in _INLINE or open_tags[-1][1]:
                close_line()
            while True:
                last = open_tags.pop()
                count(*last, -1)
                if last[0] == name:
                    break
            if name == "form":
                forms.append((form, len(lines)))
    close_line()
    size = sum(len(text) for text, _ in lines)
    for first, end in forms:
        if 2 * sum(len(text) for text, _ in lines[first:end]) < size:
            lines[first:end] = [("", 0)] * (end - first)
    return lines


def main_text(page: str | None) -> str:
    """The article of a page: its lines in page order, joined by an empty line.

    Lines of links count as empty, but stay where they stand between two lines of the article with nothing else between.
    """
    lines = lines_of(page or "")
    lengths = [0 if surely is None else WEIGHTS[surely] * len(text) for text, surely in lines]
    if not any(lengths):
        return ""
    sums = np.convolve(lengths, np.ones(WINDOW, int))
    filled = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    surge = min(SURGE, int(sums.max()))
    kept = [i for rise, dive in zip(filled[::2], filled[1::2]) if sums[rise:dive].max() >= surge for i in range(rise, min(dive, len(lines))) if lengths[i]]
    between = [i for a, b in zip(kept, kept[1:]) if all(surely is None for _, surely in lines[a + 1 : b]) for i in range(a + 1, b)]
    return "\n\n".join(lines[i][0] for i in sorted(kept + between))


def extract_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Replace the HTML column by the page's main text and its number of characters, ``n_chars``.

    Character references are decoded and white space inside a line becomes one space. A null or empty page, or
    one without text, gives an empty text. All other columns and repeated rows stay; columns already named like
    the new ones are replaced.
    """

    @F.pandas_udf("string")
    def extract(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            yield column.map(main_text, na_action=None)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (page, text, "n_chars")]
    return pages.select(*others, extract(F.col(f"`{page}`").cast("string")).alias(text)).withColumn("n_chars", F.char_length(text).cast("long"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Articles of all crawled pages, without what surrounds them, as raw text for a corpus."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"))
