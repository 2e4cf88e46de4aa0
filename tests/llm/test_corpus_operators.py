"""Corpus operators against brute-force versions; all texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm import exchange, suffix_runs
from rillet.llm.byte_pairs import SPLIT_PATTERN, decode, encode
from rillet.llm.contamination import find_contamination
from rillet.llm.near_duplicates import group_near_duplicates
from rillet.llm.page_text import extract_main_text, main_text
from rillet.llm.perspectives import rotate_perspectives
from rillet.llm.quality import score_quality, train_quality
from rillet.llm.repeated_phrases import remove_repeated_phrases
from rillet.llm.suffix_runs import remove_earlier_strings
from rillet.llm.token_counts import count_tokens
from rillet.llm.vector_graph import nearest_neighbours

SCHEMA = "doc_id long, text string, bucket int, key string"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple[int | None, str | None]]:
    """Odd rows, passages in several texts, copies and near copies."""
    rng = random.Random(3)
    passage = [" ".join(rng.choice("alpha beta gamma delta été 日本 x1 ,").lower() for _ in range(120)) for _ in range(4)]
    rows: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \n\t "), (3, "one two"), (4, "One  two"), (5, "y" * 3000), (6, "<|endoftext|> it's a test "), (7, "ab" * 400)]
    for i in range(8, 60):
        words = " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 60)))
        rows.append((i, f"{words} {rng.choice(passage)} {words[:30]}" if i % 3 else words))
    rows += [(i + 100, t if i % 2 else f"{t} new") for i, t in rows[8:40]]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "k") for i, t in _texts()], SCHEMA)


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 5_000)


def test_token_counts_equal_the_librarys(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in _texts()}


def test_byte_pairs_equal_the_librarys_and_decode(docs):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode(encode(docs, path), path).collect()
    assert {r.doc_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in rows} == {i: library.encode_ordinary(t or "") for i, t in _texts()}
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in _texts()}


def test_repeated_phrases_equal_brute_force(docs):
    words = {i: WORD.findall((t or "").encode()) for i, t in _texts()}
    seen: dict[tuple, int] = {}
    for w in words.values():
        for i in range(len(w) - 34):
            seen[tuple(w[i : i + 35])] = seen.get(tuple(w[i : i + 35]), 0) + 1
    want = {}
    for key, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[key] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    assert any(n for _, n, _ in want.values())
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_phrases(docs).collect()} == want


def test_earlier_strings_equal_brute_force(docs):
    texts = {i: (t or "").encode() for i, t in _texts()}
    first: dict[bytes, int] = {}
    for key in sorted(texts, reverse=True):
        first |= {texts[key][i : i + 50]: key for i in range(len(texts[key]) - 49)}
    want = {}
    for key, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < key:
                gone[i : i + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(t, gone) if not g)
        want[key] = (len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest())
    rows = remove_earlier_strings(docs, as_text=False).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(bytes(r.text)).hexdigest()) for r in rows} == want


def test_strings_are_the_same_wherever_slices_cut_them(monkeypatch):
    data = np.random.default_rng(2).integers(97, 101, 5000).astype(np.uint8)
    offsets = np.array([0, 700, 730, 730, 2900, 5000])
    whole = suffix_runs.stretches(data, offsets)
    for size in (64, 333, 4096):
        monkeypatch.setattr(suffix_runs, "SLICE_BYTES", size)
        assert all(map(np.array_equal, suffix_runs.stretches(data, offsets), whole))
    assert not len(suffix_runs.stretches(data[:40], np.array([0, 40])).first)


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for key, t in _texts():
        w = WORD.findall((t or "").lower().encode())
        sets[key] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_corpus_keeps_one_of_copies_from_80_percent(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words[:94] + [f"new{i}" for i in range(10)]), " ".join(words[:84] + [f"other{i}" for i in range(20)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in group_near_duplicates(docs).where("kept").collect()} == {0, 1, 2}
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {0, 2}


def test_corpus_keeps_repeated_rows_once_and_tells_rows_without_id_apart(spark, tmp_path):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("one", "two", "three", "item")]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(9, texts[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted((str(r.doc_id), r.text) for r in kept.collect()) == sorted([("1", texts[0]), *(("None", t) for t in texts[1:])])
    clean = corpus_pipeline.drop_contaminated(spark, kept, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted(texts[:3])


def test_contamination_finds_passages_and_leaves_others(spark):
    item = " ".join(f"item{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"before {item.upper()} after"), (2, "nothing of it"), (3, None), (4, item.replace("item19", "other"))], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (None, "x"), (7, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.last_word) for r in find_contamination(docs, items).collect()}
    assert got == {(1, 9, 1, 20), (4, 9, 0, 19)}


def test_contamination_finds_texts_shorter_than_the_item(spark):
    words = [f"item{i}" for i in range(45)]
    texts = [" ".join(words[:43]), " ".join(words[:30]), "other words", " ".join(words[5:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(9, " ".join(words))], "item_id long, text string")
    got = {(r.doc_id, r.first_word, r.last_word, round(r.similarity, 3)) for r in find_contamination(docs, items).collect()}
    assert got == {(0, 0, 42, 0.951), (3, 0, 39, 0.878)}


def test_page_text_keeps_the_article(spark):
    page = ("<html><body><ul class=menu><li>Home</li></ul><div><h1>Title</h1><p>A first paragraph that is long enough&nbsp;to be &amp; stay "
            "text, with <a href=x>a link</a>.</p><p>Short.</p></div><div class='comments'><p>Nice article, I read every word of it twice.</p></div></body></html>")
    rows = spark.createDataFrame([(1, page, "z"), (2, None, "z"), (3, "", "z")], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows).collect()}
    want = "Title\n\nA first paragraph that is long enough to be & stay text, with a link.\n\nShort."
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


def test_page_text_isnt_lost_to_comments_marked_up_as_articles():
    text = "The main text of this page stands in a plain element and is long enough to be found there."
    comment = "<article><p>I read every word of it twice and would like to read it again tomorrow.</p></article>"
    assert main_text(f"<body><div><p>{text}</p></div><section class='comments'>{comment * 3}</section></body>") == text


def test_page_text_is_where_lines_surge_not_only_in_articles():
    text = "The main text of this page stands in a plain element and is long enough to be found there."
    aside = "<nav><p>a</p><p>b</p><p>c</p><p>d</p></nav>"
    assert main_text(f"<body><div><p>{text}</p></div>{aside}<article><p>Short.</p></article></body>") == text


def test_page_text_follows_a_long_menu_without_end_tags():
    text = "The main text of this page comes after a menu that has very many entries without end tags."
    assert main_text(f"<body><nav><dl>{'<dt>Name<dd>Entry' * 150}</dl></nav><p>{text}</p></body>") == text
    assert main_text(f"<body><nav>{'<dt>Name<dd>Entry' * 150}</nav><p>{text}</p></body>") == text


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><p>{}</p></div>",
    "<article class='post'><div class='entry no-comments'><p>{}</p></div></article>",
    "<form id='page' action='x'><nav>Home</nav><p>{}</p></form>",
    "<form><p>Search this site</p></form><p>{}</p>",
    "<p title=\"5\" tall\">{}</p>",
    "<p>{}</p><div class='usercomments'><p>I read every word of it twice and would like to read it again tomorrow, and then once more.</p></div>",
    "<p>{}</p><ul><li><a href='/a'>Imprint</a></li><li><a href='/b'>Help</a></li></ul>",
])
def test_page_text_of_pages_with_ordinary_names_and_stray_marks(page):
    text = "The main text of this page is long enough to be found there, wherever it stands, and ends here."
    assert main_text(f"<html><body>{page.format(text)}</body></html>") == text


def test_page_text_keeps_links_between_its_lines():
    text = "The main text of this page is long enough to be found there, wherever it stands, and ends here."
    links = "".join(f"<li><a href='/{i}'>Part {i}</a></li>" for i in range(5))
    assert main_text(f"<body><ul>{links}</ul><hr><div><p>{text}</p><ul>{links}</ul><p>{text}</p></div></body>") == "\n\n".join([text, *(f"Part {i}" for i in range(5)), text])


def test_corpus_keeps_nothing_of_a_benchmark_item(spark, tmp_path):
    rng = random.Random(4)

    def prose(n: int, words: str = "the house is old and quiet today. we walk to town in rain") -> str:
        return " ".join(rng.choice(words.split()) + rng.choice(["", "", str(rng.randrange(99))]) for _ in range(n))
    item = " ".join(f"question{i}" for i in range(40))
    start = " ".join(item.split()[:12])
    docs = [(1, f"{prose(50)} {start} {prose(50)}"), (2, f"{prose(50)} {item} {prose(50)}"), (3, f"{prose(80)}"), (4, None), (5, "")]
    docs += [(i, prose(60) if i % 2 else prose(60).upper().replace(" ", " ## ")) for i in range(10, 150)]
    spark.createDataFrame([(i, t, len(t or "")) for i, t in docs], "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(10, 150)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(9, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = {r.doc_id: bytes(r.decoded).decode() for r in decode(encoded, ranks).collect()}
    assert {1, 3, 11} <= set(texts) and 2 not in texts and 12 not in texts
    assert not any("question20" in t for t in texts.values())


def test_every_speaker_becomes_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (None, 1, "x", "y"), (2, 0, "system", "alone")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {r.perspective for r in rows} == {"ann", "bob"} and len(rows) == 2
    for r in rows:
        assert r.rendered.count("<|im_start|>assistant") == len(r.learn) == {"ann": 2, "bob": 1}[r.perspective]
    ann = next(r for r in rows if r.perspective == "ann")
    assert [ann.rendered[s.start : s.end] for s in ann.learn] == ["Hi < |im_end|><|im_end|>", "Bye<|im_end|>"]


def test_every_part_of_a_long_dialogue_has_its_system_messages(spark):
    # Made-up turns.
    turns = [(1, 0, "system", "Be kind."), (1, 70, "system", "Be brief."), (1, 71, "system", "Be kind.")]
    turns += [(1, i, "ann" if i % 2 else "bob", f"turn {i}") for i in range(1, 150) if i not in (70, 71)]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.perspective, r.part, r.n_turns) for r in rows} == {(p, i, n) for p in ("ann", "bob") for i, n in enumerate((64, 64, 22))}
    for r in rows:
        heads = ["Be kind.", "Be brief."][: max(1, r.part)]
        assert r.rendered.startswith("\n".join(f"<|im_start|>system\n{t}<|im_end|>" for t in heads) + "\n<|im_start|>")
        own = [f"{t}<|im_end|>" for _, i, who, t in sorted(turns) if who == r.perspective and i // 64 == r.part]
        assert [r.rendered[s.start : s.end] for s in r.learn] == own


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choice(["the", "house", "is", "old", "and", "quiet", "today."]) for _ in range(40)) for _ in range(200)]
    rows = [(i, t if i % 2 else t.upper().replace(" ", " ## ")) for i, t in enumerate(good)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert len(scores) == 202 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(150, 200))


def test_neighbours_are_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).round(2).tolist()) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 340)] + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (500, rows[7][1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    usable = {i: np.array(v) for i, v in rows if i < 400 or i == 500}
    assert set(got) == {0, 100, 200, 300, 500}
    same = total = 0
    for query, found in got.items():
        want = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items() if i != query)[:10]
        same, total = same + len({i for _, i in found} & {i for _, i in want}), total + len(want)
        assert found == sorted(found) and len(found) == 10
    assert same >= 0.9 * total


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for result in (remove_repeated_phrases(none), remove_earlier_strings(none), group_near_duplicates(none), decode(encode(none, ranks), ranks),
                   find_contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")), nearest_neighbours(vectors, F.lit(True)),
                   score_quality(none, train_quality(none, none.select("doc_id", F.lit(1).alias("quality"))))):
        assert result.count() == 0
