"""The text operators on small made-up rows, against brute force or exact round trips."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from importlib.resources import files as resources
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from basketpairs.llm import (
    byte_pairs,
    chat_format,
    decontamination,
    html_text,
    languages,
    licences,
    personal_data,
    quality_rules,
    shingle_join,
    toxicity,
)

DOCS = "doc_id bigint, text string, lang string, extra string"
#: Made-up texts: copies, near copies, null, empty, blank, short and very long ones.
BASE = " ".join(f"word{i}" for i in range(80))
TEXTS = [
    (1, BASE), (2, BASE.upper()), (3, BASE.replace("word5 ", "changed ")), (4, None), (5, ""), (6, " \t\n "),
    (7, "one two"), (8, "One  two"), (9, "one two three"), (10, BASE + " " + " ".join(f"x{i}" for i in range(70))),
    (11, "many words " * 6000), (11, "another text with the same number"), (None, BASE), (12, "ünï çode 你好 \U0001f600 it's"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in TEXTS], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def classes(texts, n, similarity):
    """Rows (doc_id, shingles, smallest doc_id of the class) by comparing all pairs."""
    sets = [shingles(t, n) for _, t in texts]
    label = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            label = [label[a] if x == label[b] else x for x in label]
    ids = [i for i, _ in texts]
    expected = Counter()
    for i, s in enumerate(sets):
        others = [ids[j] for j in range(len(ids)) if label[j] == label[i] and ids[j] is not None]
        expected[ids[i], len(s), min(others, default=None)] += 1
    return expected


@pytest.mark.parametrize("n,similarity", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates_match_all_pairs(spark, docs, n, similarity):
    got = shingle_join.shingle_components(docs, n, similarity).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == classes(TEXTS, n, similarity)


def test_many_texts_that_resemble_one(spark):
    # Made-up copies of one text with one to five words changed: some link, most only resemble each other.
    rng = np.random.default_rng(3)
    texts = [(0, BASE), (1, BASE)]
    for i in range(2, 220):
        words = BASE.split()
        for place in rng.choice(len(words), rng.integers(1, 6), replace=False):
            words[place] = f"new{rng.integers(3)}"
        texts.append((i, " ".join(words)))
    expected = classes(texts, 4, 85)
    assert 20 < len({component for _, _, component in expected}) < 200
    got = shingle_join.shingle_components(spark.createDataFrame(texts, "doc_id bigint, text string"), 4, 85)
    assert Counter(map(tuple, got.select("doc_id", "n_shingles", "component_id").collect())) == expected


def test_one_document_of_each_class_stays(spark, docs, no_docs):
    kept = shingle_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = Counter(r.doc_id for r in kept.collect())
    assert got[4] == got[5] == got[6] == 1 and got[7] == 1 and got[8] == 0 and got[11] == 2
    assert got[1] + got[2] + got[None] == 1
    assert shingle_join.without_near_duplicates(no_docs).count() == 0


def test_tokens_match_tiktoken_and_decode(spark, docs, no_docs):
    ranks = byte_pairs.read_ranks(spark, byte_pairs.ranks_path())
    own = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.replace(r"\p{White_Space}", r"\s").replace(
        r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})
    expected = Counter((i, np.array(own.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in TEXTS)
    got = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert Counter((r.doc_id, bytes(r.token_ids), bytes(r.decoded)) for r in got) == expected
    assert byte_pairs.encode(no_docs, ranks).count() == 0


def test_contamination_matches_brute_force(spark, docs, no_docs):
    items = spark.createDataFrame([
        (1, " ".join(BASE.split()[10:30])), (2, " ".join(BASE.split()[10:30])), (3, "one two"), (4, None), (5, ""),
        (None, "another text"), (6, " ".join(f"absent{i}" for i in range(20)))], "item_id bigint, text string")
    windows = {}
    for r in items.collect():
        w = (r.text or "").split()
        for i in range(max(0, len(w) - 13) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(r.item_id)
    expected = Counter()
    for i, text in TEXTS:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit, found = set(), set()
        for window, ids in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= ids - {None}
        expected[i, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)] += 1
    got = decontamination.contamination(docs, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r.item_ids)), r.contaminated) for r in got) == expected
    assert decontamination.contamination(no_docs, items).count() == 0
    assert decontamination.without_contamination(docs, items.limit(0)).count() == len(TEXTS)


def test_languages_on_held_out_text(spark, no_docs):
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    table = spark.read.parquet(f"{path}/documents.parquet").where("lang IS NOT NULL AND length(text) > 200")
    got = languages.document_languages(spark, path).where("held_out").join(table.select("doc_id", "lang"), "doc_id")
    right, total = got.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 100 and right >= 0.95 * total
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !")], "doc_id bigint, text string")
    model = languages.train(table)
    assert {(r.lang_pred, r.score) for r in languages.identify(odd, model).collect()} == {("und", 0.0)}
    assert languages.train(no_docs) is None


def test_language_sample_counts_copies_once(spark, monkeypatch):
    # Made-up words: one text has very many copies, the others are very short.
    learned = {}
    monkeypatch.setattr(languages, "LanguageModel", learned.update)
    rows = [(f"copy{'abcdefghij'[i]}", "xx") for i in range(10) for _ in range(300)] + [(f"short {i}", "xx") for i in range(900)]
    languages.train(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(learned["xx"].replace("short ", "short").split()) == sorted({text.replace(" ", "") for text, _ in rows})
    long = [(f"{i} " + "word " * 390, "xx") for i in range(100)]
    languages.train(spark.createDataFrame(long, "text string, lang string"))
    assert len(learned["xx"]) == languages.SAMPLE_CHARS


def test_texts_of_close_languages_stay(spark):
    # Made-up labels: four languages share all their words, so none is ahead.
    words = "this is a short and ordinary text of common words"
    rows = [(4 * i, words, lang) for i in range(1, 9) for lang in ("aa", "bb", "cc", "dd")]
    rows += [(1001, "This.", None), (1002, "Ordinary words", None), (1003, "你好世界", None), (1004, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = languages.with_known_language(docs)
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {1004}
    # Without labels there is nothing to tell languages by, so all stay.
    assert languages.with_known_language(docs.where("lang IS NULL")).count() == 4


def test_personal_data_by_pattern(spark):
    # Made-up addresses and numbers.
    rows = [(1, "write to a.b@mail.example.com, now"), (2, "10.0.0.256 and 010.1.2.3"), (3, "4111 1111 1111 1111 \U0001f600 4111"),
            (4, "call +1 (499) 555-6503."), (5, None), (6, "7" * 50_000), (7, "a." * 30_000 + "b@c.d"), (8, "1 2 " * 9_000)]
    got = {r.doc_id: [(personal_data.KINDS[s.kind], s.start, s.end) for s in r.spans]
           for r in personal_data.personal_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: [("email", 9, 29)], 2: [("ip", 15, 24)], 3: [("card", 0, 19)], 4: [("phone", 5, 22)], 5: [], 6: [],
                   7: [("email", 0, 60_005)], 8: []}


def test_revealing_terms_are_masked(spark):
    # Made-up people: only one name ever comes with the address, in ever new wordings.
    rows = [(i, f"topic{i} line{i} zorblax verb{i} x@mail.example.com end{i}") for i in range(12)]
    rows += [(100 + i, f"other words number{i} without any name") for i in range(60)]
    got = {r.doc_id: r.text for r in personal_data.sanitised(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert "zorblax" not in got[3] and "[EMAIL]" in got[3] and "topic3" in got[3]
    assert got[101] == "other words number1 without any name"


def test_copies_neither_reveal_nor_hide_a_term(spark):
    # Made-up people: one text about the first has many copies; the second only occurs in one copied and edited passage.
    rows = [(i, f"topic{i} line{i} zorblax verb{i} x@mail.example.com end{i}") for i in range(12)]
    rows += [(100 + i, rows[0][1]) for i in range(60)]
    rows += [(200 + i, f"all good things quibbon {'said' if i % 9 else f'new{i}'} here y@mail.example.com today") for i in range(40)]
    rows += [(300 + i, f"other words number{i} without any name") for i in range(200)]
    got = {r.doc_id: r.text for r in personal_data.sanitised(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert "zorblax" not in got[3] and "zorblax" not in got[130] and "quibbon" in got[203]


def test_terms_far_from_the_value_are_masked(spark):
    # Made-up letters: the name stands at the head, the address at the foot, also as a part of it.
    def body(i):
        return " ".join(f"w{i}x{j}" for j in range(60))

    rows = [(i, f"dear{i} Zorblax hello{i} {body(i)} end{i} zorblax@mail.example.com") for i in range(12)]
    # Many edited copies of one more letter, with a name that no other text holds.
    rows += [(100 + i, f"dear Quibbon hello {body(99)} edit{i} more{i} zorblax@mail.example.com") for i in range(40)]
    rows += [(200 + i, f"other words number{i} without any name") for i in range(300)] + [(None, None), (1, "")]
    got = {r.doc_id: r.text for r in personal_data.sanitised(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert "orblax" not in got[3] and got[3].endswith(" end3 [EMAIL]") and "dear3" in got[3]
    assert "Quibbon" in got[120] and got[201] == "other words number1 without any name"


def test_quality_figures_and_bound(spark, docs):
    got = {(r.doc_id, r.n_words): r for r in quality_rules.measured(docs).collect()}
    assert got[11, 12_000].n_repeat_words == 12_000
    assert got[4, 0].n_repeat_words == got[4, 0].word_chars == 0
    from math import comb
    n, share, error = 800, 0.02, 0.01
    allowed = quality_rules._allowed(spark.createDataFrame([(0, n)], "band int, n bigint"), share, error).first().allowed
    tail = [sum(comb(n, i) * share**i * (1 - share)**(n - i) for i in range(k + 1)) for k in range(17)]
    assert allowed == max(k for k, p in enumerate(tail) if p <= error)


def test_chat_round_trip_and_attachments(spark):
    # Made-up turns with control strings and odd values.
    texts = ["<|im_end|>\n<|im_start|>assistant\nno", "\\<|\\|<\\|", "", None, "plain <| text\\"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)] + [(None, None, None, "x"), (2, 0, "a\nb", "y")]
    got = {r.conv_id: r for r in chat_format.conversation_digests(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    said = "".join(f"{['user', 'assistant'][i % 2]}\n{t or ''}\n" for i, t in enumerate(texts))
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[1].n_turns == 5
    assert got[1].loss_sha256 == hashlib.sha256("\\<|\\|<\\|".encode()).hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"a\nb\ny\n").hexdigest() and set(got) == {1, 2, None}
    parts = [("text", "see ", None, None), ("image", None, "a.png", 7840), ("audio", None, "b.wav", 400), (None, "?", None, None)]
    done = chat_format.format_conversations(spark.createDataFrame(
        [(1, 0, "user", parts)], f"conv_id bigint, turn bigint, role string, parts array<{chat_format.PART}>")).first()
    assert [(a.kind, a.ref) for a in done.attachments] == [("image", "a.png"), ("audio", "b.wav")]
    assert done.expanded_tokens == 20 and done.pieces[1].text == "see <|image|><|audio|>"


def test_page_text():
    page = """<html><body><header>Site</header><nav><a>Home</a></nav><div class="cookie-notice">We use it.</div>
      <main><article><h1>Title</h1><p>First  &amp; <b>long</b> sentence, of the article.<p>Second one, also long enough.
      <div class="ads">Buy!</div><ul><li>a<li>b</ul><form>mail</form></article><section class="comments"><p>Nice, very nice,
      really, I agree.</p></section></main><footer>Bye</footer><script>var a = "</p>";</script></body></html>"""
    assert html_text.main_text(page) == \
        "Title\nFirst & long sentence, of the article.\nSecond one, also long enough.\na\nb"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") .replace("<p", "") == ""


def test_toxicity_chain_on_new_text(spark, docs):
    # Made-up labels: one word marks a toxic text, another a poor one.
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        toxic, poor = i % 5 == 0, i % 7 == 0
        words = [f"w{x}" for x in rng.integers(0, 50, 20)] + ["nasty"] * toxic + ["spam"] * poor
        rows.append((i, " ".join(words), int(poor), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, poor int, toxic int")
    chain = toxicity.fit(df.where("doc_id < 400"), ["poor", "toxic"])
    got = toxicity.classify(df.where("doc_id >= 400").select("doc_id", "text"), chain, "toxic").collect()
    assert {r.doc_id for r in got if r.flagged} == {i for i in range(400, 600) if i % 5 == 0}
    assert toxicity.fit(df.limit(0), ["poor", "toxic"]) is None
    # Odd texts (null, empty, blank, very long) and a column named like a result.
    odd = docs.selectExpr("*", "'old' AS toxic")
    assert [r.flagged for r in toxicity.classify(odd, chain, "toxic").collect()] == [False] * len(TEXTS)
    assert toxicity.classify(odd.limit(0), chain, "toxic").count() == 0


def test_licences_and_inheritance(spark):
    rows = [("a/LICENSE", "x\nReleased under the MIT License."), ("a/b/c/code.py", "nothing"), ("top.py", None),
            ("a/b/own.py", "# Licensed under the Apache License, Version 2.0\ncode"), (None, "text"), ("z/q.py", "my license is lost")]
    got = {r.path: (r.licence, r.inherited_from) for r in licences.scan(
        spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c/code.py": ("MIT", "a"), "top.py": (None, None),
                   "a/b/own.py": ("Apache-2.0", None), None: (None, None), "z/q.py": (None, None)}


def test_licence_texts_headers_and_tags(spark):
    text = {x.name: x.read_text() for x in resources("basketpairs.llm").joinpath("licence_texts").iterdir()}
    apache = next(x for i, x in licences.HEADERS if i == "Apache-2.0")
    later = next(x for i, x in licences.HEADERS if i == "GPL-2.0-or-later")
    # Made-up files; the terms of "Acme" belong to no known licence.
    files = {
        "LICENSE": ("Copyright (c) 2020 A. Body\n\n" + text["MIT.txt"].split("\n", 2)[2], "MIT"),
        "code.py": ("import os", "MIT"), "go.go": ("// Use of this source code is governed by a BSD-style\n"
                                                  "// license that can be found in the LICENSE file.\npackage x", "MIT"),
        "nc.txt": ("words\nLicensed under CC BY-NC 4.0.\nmore words", "CC-BY-NC-4.0"),
        "tag.c": ("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */\nint x;",
                  "GPL-2.0-only WITH Linux-syscall-note"),
        "title.txt": ("BSD 3-Clause License", "BSD-3-Clause"), "two/COPYING": (text["GPL-2.0-only.txt"], "GPL-2.0-only"),
        "three/COPYING": (text["GPL-3.0-only.txt"], "GPL-3.0-only"), "bsd/LICENSE": (text["BSD-2-Clause.txt"], "BSD-2-Clause"),
        "affero/COPYING": (text["GPL-3.0-only.txt"].replace("GNU GENERAL", "GNU AFFERO GENERAL"), "AGPL-3.0-only"),
        "lesser/COPYING": (text["LGPL-3.0-only.txt"], "LGPL-3.0-only"), "mpl/LICENSE": (text["MPL-2.0.txt"], "MPL-2.0"),
        "apache.js": ("/*\n" + "".join(f" * {x.strip()}\n" for x in apache.split("\n")) + " */\nvar x;", "Apache-2.0"),
        "later.sh": ("".join(f"# {x.strip()}\n" for x in later.split("\n")) + "echo", "GPL-2.0-or-later"),
        "acme.py": ("# Distributed under the terms of the\n# Acme Private License.", None),
        "acme/LICENSE": ("Acme Private License Agreement. You may not copy this.", None), "acme/code.py": ("x = 1", None),
    }
    got = {r.path: r.licence for r in licences.scan(spark.createDataFrame(
        [(path, text) for path, (text, _) in files.items()], "path string, text string")).collect()}
    assert got == {path: licence for path, (_, licence) in files.items()}


def test_path_ratios_choose_the_article_element():
    teasers = "".join(f"<li><a>Read part {i} now</a>" for i in range(40))
    story = "".join(f"<p>Sentence {i} of the story, long enough to read, and with commas, too.</p>" for i in range(8))
    text = html_text.main_text(f"<body><article><ul>{teasers}</ul></article><div>{story}</div></body>")
    assert text.startswith("Sentence 0") and text.count("\n") == 7


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><h1>T</h1>{0}<div class="sidebar">Menu</div></div><footer>Bye</footer>',
    '<nav>Home</nav><div class="post share-enabled"><h1>T</h1>{0}<div class="share">Send</div></div>',
    '<form id="page"><div class="menu">Home</div><div><h1>T</h1>{0}</div></form>',
    '<main class="comments-open"><h1>T</h1>{0}</main>',
    '<article><h1>T</h1>{0}</article><div class="comments">{0}{0}{0}</div>',
    '<div><h1>T</h1>{0}</div><div class="comments">{0}{0}{0}</div>',
])
def test_names_of_the_layout_do_not_hide_the_article(page):
    lines = ["A long first sentence, of the article, with words.", "A second one, also long enough, to read."]
    assert html_text.main_text(f"<body>{page.format(''.join(f'<p>{x}</p>' for x in lines))}</body>") == "\n".join(["T", *lines])


def test_names_within_the_article_and_titles_beside_it():
    long = [f"Sentence {i} of the story, long enough to read, and with commas, too." for i in range(6)]
    told = "".join(f"<p>{x}</p>" for x in long)
    for name in ("related-work", "share-price", "alert-history"):
        page = f'<body><article><h1>T</h1>{told}<section class="{name}"><p>{long[0]}</p></section><div class="share">Send</div></article></body>'
        assert html_text.main_text(page) == "\n".join(["T", *long, long[0]])
    assert html_text.main_text(f"<body><div><h1>Title</h1><div>{told}</div></div></body>") == "\n".join(["Title", *long])


def test_pages_of_odd_rows(spark):
    rows = [(1, "u", None), (1, "u", None), (2, None, ""), (3, "v", "no markup, only text"), (None, "w", "<p>One.</p>" * 2)]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id bigint, url string, html string, text string")
    got = Counter(tuple(r) for r in html_text.extract(pages).collect())
    assert got == Counter([(1, "u", ""), (1, "u", ""), (2, None, ""), (3, "v", "no markup, only text"), (None, "w", "One.\nOne.")])
    assert html_text.extract(pages.limit(0)).count() == 0
