"""Find the licences that texts state, in identifier tags and in notices.

One Aho-Corasick automaton over the words of a text finds all notice phrases and identifier tags. The expression after a
tag, such as ``(MIT OR GPL-2.0-only) AND CC-BY-4.0``, is put in postfix order by the shunting-yard algorithm and
evaluated: AND joins the terms of both sides, OR leaves the user the freer side, WITH eases a licence by an exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a licence in every text that holds them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: More phrases of notices, with the label that each adds.
NOTICES = {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: Words of a tag that an expression follows.
TAG = "spdx license identifier"
#: How strongly a licence binds those who use a text, from 0 (not at all) to 1 (no use), by the start of its name.
BINDING = {
    "0bsd": 0.0, "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0,
    "apache": 0.2, "bsd": 0.2, "bsl": 0.2, "isc": 0.2, "mit": 0.2, "zlib": 0.2,
    "cc-by": 0.3,
    "epl": 0.5, "lgpl": 0.5, "mpl": 0.5,
    "cc-by-sa": 0.7, "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9, "cc-by-nd": 0.9,
    "all-rights-reserved": 1.0,
}
#: Of licences without an entry; and the share that an exception leaves.
UNKNOWN, EASED = 0.6, 0.7

#: Letters, digits and all bytes of non-ASCII characters belong to words; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_EXPRESSION = re.compile(r"spdx[\s_-]*license[\s_-]*identifier\W*?[ \t]*[:=][ \t\"']*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.:+-]*)")
_RANK = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """What a text may be used under: how strongly it binds, and the licences that apply."""

    binding: float
    labels: frozenset[str]


def binding(label: str) -> float:
    """How strongly a licence binds, by the longest known start of its name."""
    known = [name for name in BINDING if label == name or label.startswith(f"{name}-")]
    return BINDING[max(known, key=len)] if known else UNKNOWN


def postfix(text: str) -> list[str]:
    """The lower-case tokens of the licence expression at the start of a text, in postfix order.

    Reading ends where the text can't go on as an expression. An operator without a right side, and parentheses
    without a partner, count for nothing.
    """
    out: list[str] = []
    waiting: list[str] = []
    at, operand_next = 0, True
    while match := _TOKEN.match(text, at):
        token = match[1].lower()
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif token in _RANK and not operand_next:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif operand_next and token not in _RANK and token not in "()":
            out.append(token.rstrip(".:-"))
            operand_next = False
        else:
            break
        at = match.end()
    if operand_next:
        while waiting and waiting[-1] == "(":
            waiting.pop()
        waiting = waiting[:-1]
    return out + [token for token in reversed(waiting) if token != "("]


def evaluate(tokens: list[str]) -> Terms | None:
    """The terms that an expression in postfix order leaves; of equally binding sides of OR, the first. None if empty."""
    stack: list[Terms] = []
    for token in tokens:
        if token not in _RANK:
            stack.append(Terms(binding(token), frozenset([token])))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(Terms(left.binding * EASED, left.labels))
        elif token == "and":
            stack.append(Terms(max(left.binding, right.binding), left.labels | right.labels))
        else:
            stack.append(min(left, right, key=lambda side: side.binding))
    return stack[0] if stack else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, *NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one UTF-8 text."""
    words = text.translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, score, tagged = [], set(), 0.0, False
    for end, phrase in automaton.iter(line):
        if phrase in PHRASES:
            base.append((end - len(phrase) - 1, PHRASES[phrase]))
        elif phrase in NOTICES:
            labels.add(NOTICES[phrase])
        else:
            tagged = True
    base_labels = {label for _, label in base}
    labels |= base_labels
    score = max(map(binding, labels), default=0.0)
    for expression in _EXPRESSION.findall(text.decode("utf-8", "replace")) if tagged else ():
        terms = evaluate(postfix(expression))
        if terms:
            labels |= terms.labels
            score = max(score, terms.binding)
    first, last = (line.count(" ", 0, pick(base)[0]) for pick in (min, max)) if base else (None, None)
    return len(words), len(base), first, last, ",".join(sorted(base_labels)), ",".join(sorted(labels)), score


def find_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per text with the licences that it states.

    ``n_base`` places hold one of the basic phrases, from ``first_word`` to ``last_word`` (from 0; null if none), with
    ``base_labels``. ``labels`` adds those of further notices and of identifier tags; both are sorted and joined by
    commas. ``score`` tells how strongly the strictest of them binds, 0 where there is none. Words are runs of letters,
    digits and non-ASCII characters, without regard to the case of A-Z. Null and empty texts state nothing; repeated
    rows are scanned each.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            if len(batch):
                columns = zip(*(scan(text.as_py() or b"", automaton) for text in batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names=["key", *names])

    found = rows.mapInArrow(run, f"key {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    return found.select(F.col("key").alias(key), *names)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that the documents state."""
    return find_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
