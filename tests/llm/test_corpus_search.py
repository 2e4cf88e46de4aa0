"""Lexical search, the comparison of sources and the licence scan against brute force; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from rillet.llm import lexical_search, source_audit
from rillet.llm.lexical_search import search_texts
from rillet.llm.licenses import BINDING, evaluate, find_licenses, postfix
from rillet.llm.source_audit import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, item long, key string, score string, word int, rank int"


def _docs() -> list[tuple]:
    """Skewed words, copies, odd and long texts, missing values, and columns named like those of the results."""
    rng = random.Random(11)
    words = [f"{rng.choice('abcdeéß日XY')}{i % 7}{'q' * (i % 3)}" for i in range(200)] + ["Straße", "a", "THE", "the"]
    rows = [(None, "the a b", "en", "s0"), (1, None, None, None), (2, "", "en", ""), (3, " -- ", "xx", "s1"), (4, "the " * 300_000 + "a1q", "de", "s1")]
    for i in range(5, 300):
        text = rng.choice(" ,.-_7'\n").join(words[min(int(rng.expovariate(0.03)), 203)] for _ in range(rng.randrange(1, 80)))
        rows.append((i, text, rng.choice(["en", "en", "de", "fr"]), rng.choice(["s0", "s0", "s0", "s1", "s2", "ß", None])))
    rows += [(1000 + i, "copied a1q text the", "en", "s0") for i in range(80)] + [(1000, "copied a1q text the", "en", "s0")]
    return [(*row, 1, "k", "s", 2, 3) for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_docs(), SCHEMA).repartition(3)


def _ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _best_texts(queries: list[tuple], top: int) -> set[tuple]:
    texts = [(key, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _ascii_lower(text or "")))) for key, text, *_ in _docs()]
    texts = [(key, terms) for key, terms in texts if terms]
    n_texts, n_terms = len(texts), sum(terms.total() for _, terms in texts)
    holding = Counter(term for _, terms in texts for term in terms)
    rows = set()
    for item, query in queries:
        scored = []
        for key, terms in texts:
            m = 100 - 50 + 50 * terms.total() * n_texts // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 20 * m))
                        for t in set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _ascii_lower(query or ""))) if t in terms)
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        rows |= {(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored)[:top], 1)}
    return rows


def test_search_equals_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 300)
    rng = random.Random(5)
    sample = [text or "" for _, text, *_ in _docs() if len(text or "") < 1000]
    queries = [(i, " ".join(rng.choice(sample).split()[:20])) for i in range(25)] + [(100, "copied"), (101, None), (102, "nowhere 123"), (None, "the a"), (103, "the THE the")]
    asked = spark.createDataFrame(queries + queries[:3], "item_id long, text string")
    for top in (50, 7):
        got = search_texts(docs, asked, top=top).collect()
        assert {tuple(r) for r in got} == _best_texts(queries, top)
        assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_small_buckets_leave_nothing_out(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET", 8)
    monkeypatch.setattr(lexical_search, "FOCUS", 2)
    queries = [(i, text[:200]) for i, (_, text, *_) in enumerate(_docs()) if text and i % 9 == 0]
    got = search_texts(docs, spark.createDataFrame(queries, "item_id long, text string"), top=5)
    assert {tuple(r) for r in got.collect()} == _best_texts(queries, 5)


def test_search_of_empty_tables(spark, docs):
    queries = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search_texts(docs.limit(0), queries).count() == 0
    assert search_texts(docs, queries.limit(0)).count() == 0


def _audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _ascii_lower(text or ""))
        counts[lang or "", source or ""].update(words)
        holding[lang or ""].update(set(words))
    want = set()
    for lang in holding:
        kept = sorted(w for w, n in holding[lang].items() if n >= least)
        groups = {source: count for (of, source), count in counts.items() if of == lang}
        whole = sum(groups.values(), Counter())

        def shares(count):
            n = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 5) // (n + 5 * len(kept)) for w in kept}
        p, q = {source: shares(count) for source, count in groups.items()}, shares(whole)
        for source in groups:
            pairs = [(-sum(abs(p[source][w] - p[other][w]) for w in kept), other.encode(), other) for other in groups if other != source]
            terms = [(q[w] - p[source][w], w.encode(), w) for w in kept if groups[source][w] and p[source][w] > q[w]]
            want |= {(lang, source, "pair", row[2], -row[0], rank) for rank, row in enumerate(sorted(pairs), 1)}
            want |= {(lang, source, "term", row[2], -row[0], rank) for rank, row in enumerate(sorted(terms)[:top], 1)}
    return want


@pytest.mark.parametrize("cells, gathered", [(1_000_000, 400_000), (20, 50)])
def test_audit_equals_brute_force(docs, monkeypatch, cells, gathered):
    monkeypatch.setattr(source_audit, "PART_CELLS", cells)
    monkeypatch.setattr(source_audit, "GATHERED", gathered)
    got = audit_sources(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    want = _audit(_docs(), 30, 50)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {r.part for r in got} == {"pair", "term"}


def test_audit_of_an_empty_table(docs):
    assert audit_sources(docs.limit(0)).count() == 0


def test_licenses_equal_brute_force(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rng = random.Random(2)
    pool = "GNU General Public License Apache MIT cc CC BY by license é x1".split()
    texts = [(i, rng.choice(" -\n,").join(rng.choice(pool) for _ in range(rng.randrange(60)))) for i in range(200)]
    texts += [(500, None), (501, ""), (502, "x " * 500_000 + "mit_license"), (None, "cc by cc by"), (7, "CC-BY"), (7, "CC-BY")]
    got = sorted(map(str, find_licenses(spark.createDataFrame([(*t, "l", 1) for t in texts], "doc_id long, text string, labels string, key int"))
                     .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()))
    want = []
    for key, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text or ""))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        want.append((key, len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))))
    names = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == sorted(f"Row({', '.join(f'{n}={v!r}' for n, v in zip(names, row))})" for row in want)


@pytest.mark.parametrize("expression, labels, strictest", [
    ("MIT", {"mit"}, "mit"),
    ("GPL-2.0-only OR MIT AND Apache-2.0", {"mit", "apache-2.0"}, "mit"),
    ("(GPL-2.0-only OR MIT) AND CC-BY-4.0 */", {"mit", "cc-by-4.0"}, "cc-by"),
    ("MIT and (Apache-2.0 or", {"mit", "apache-2.0"}, "mit"),
    ("MIT This file is free", {"mit"}, "mit"),
    ("AGPL-3.0) OR MIT", {"agpl-3.0"}, "agpl"),
])
def test_licence_expressions(expression, labels, strictest):
    terms = evaluate(postfix(expression))
    assert terms.labels == labels and terms.binding == BINDING[strictest]


def test_exceptions_ease_and_empty_expressions_say_nothing():
    assert evaluate(postfix("GPL-2.0-only WITH Classpath-exception-2.0")).binding < BINDING["gpl"]
    assert evaluate(postfix("")) is evaluate(postfix("OR )")) is None


def test_tags_and_notices_add_labels(spark):
    texts = [(1, "// SPDX-License-Identifier: MIT OR GPL-3.0-only\nint x;"), (2, "Under the BSD License. CC BY-NC 4.0"), (3, "No words on terms")]
    got = {r.doc_id: (r.base_labels, r.labels, r.score) for r in find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: ("", "mit", BINDING["mit"]), 2: ("cc-by", "bsd,cc-by,cc-by-nc", BINDING["cc-by-nc"]), 3: ("", "", 0.0)}
