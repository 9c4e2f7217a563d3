"""Source divergence, the trie of openings and repeated passages, against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from importlib.resources import files as resources

import duckdb
import numpy as np
import pandas as pd
import pytest
from conftest import assert_same_rows

from basketpairs.llm import divergence, prefix_trie, repeated_passages


def test_divergence_matches_sql(spark, data_dir):
    query = resources("basketpairs.llm").joinpath("divergence.sql").read_text()
    expected = duckdb.sql(query.replace("FROM documents", f"FROM '{data_dir}/sf0.01/documents.parquet'")).df()
    assert_same_rows(divergence.document_source_divergence(spark, f"{data_dir}/sf0.01").toPandas(), expected)


def test_divergence_of_odd_rows(spark, monkeypatch):
    # Made-up sources: one without terms, one without a name, one language with a single source.
    rows = [("en", "a", "Red red BLUE ünï", 1), ("en", "b", "blue green", 2), ("en", "c", "12 !", 3), ("en", None, None, 4),
            (None, "a", "red", 5), ("en", "a", "green " * 30, 6), ("en", "a", "green " * 30, 6)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, value int")
    frame = pd.DataFrame(rows, columns=["lang", "source", "text", "value"])
    query = resources("basketpairs.llm").joinpath("divergence.sql").read_text().replace(">= 30", ">= 1")
    con = duckdb.connect()
    con.register("documents", frame)
    expected = con.execute(query).df()
    monkeypatch.setattr(divergence, "SLICE_ENTRIES", 2)
    monkeypatch.setattr(divergence, "PIECE_BYTES", 10)
    assert_same_rows(divergence.source_divergence(docs, least_documents=1).toPandas(), expected)
    nothing_kept = divergence.source_divergence(docs).toPandas()
    assert set(nothing_kept["part"]) == {"pair"} and set(nothing_kept["value"]) == {0}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def trie(conversations):
    """Rows of the trie by listing every opening of every conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)

    def below(opening):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", opening[-1][1])) if opening else 0
        found = [below(x) for x in children[opening]]
        return (sum(x[0] for x in found) or 1, (len(members[opening]) - 1) * words + sum(x[1] for x in found))

    rows = Counter()
    for opening, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(opening))
        rows[min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids), len(children[opening]),
             *below(opening), hashlib.sha256(ends.encode()).hexdigest()] += 1
    return rows


@pytest.mark.parametrize("shard_turns", [5, 50, 20_000])
def test_trie_matches_every_opening(spark, monkeypatch, shard_turns):
    # Made-up turns: few different ones, so that openings are shared; copies over several ranges of ids.
    rng = np.random.default_rng(5)
    monkeypatch.setattr(prefix_trie, "ID_BITS", 3)
    said = [("user", "good day"), ("user", ""), ("assistant", "yes  indeed it is"), ("", "good day"), ("user", "good")]
    conversations = {i - 3: [said[x] for x in rng.integers(0, 5, rng.integers(0, 7))] for i in range(150)}
    conversations |= {i: [said[0], said[2]] for i in range(200, 260)}
    rows = [(i, turn or None, role or None, text or None, 1) for i, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)] + [(None, 1, "user", "no id", 1)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = prefix_trie.prefix_trie(turns, ids, shard_turns)
    assert Counter(map(tuple, got.collect())) == trie(conversations)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def stripped(texts):
    """Rows of the removal by looking every passage up."""
    size = repeated_passages.LENGTH
    raw = [(i, (text or "").encode()) for i, text in texts]
    counts = Counter(text[k:k + size] for _, text in raw for k in range(len(text) - size + 1))
    rows = Counter()
    for i, text in raw:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - size + 1):
            if counts[text[k:k + size]] > 1:
                gone[k:k + size] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        rows[i, len(text), len(text) - len(kept), int((gone[:-1] & ~gone[1:]).sum()), kept] += 1
    return rows


@pytest.mark.parametrize("anchor_pieces", [2, 20_000])
def test_repeats_match_every_passage(spark, monkeypatch, anchor_pieces):
    # Made-up texts around shared passages, with periodic, very long, short and missing ones.
    monkeypatch.setattr(repeated_passages, "ANCHOR_PIECES", anchor_pieces)
    rng = np.random.default_rng(7)
    word = lambda n: " ".join(rng.choice(["ein", "zwölf", "drei", "vier", "\U0001f600", "sechs"], n))
    shared = [word(n) for n in (30, 45, 60, 200)]
    texts = [(i, word(rng.integers(0, 60)) + shared[i % 4] + word(rng.integers(0, 60))) for i in range(60)]
    texts += [(90, "ab" * 400), (91, "=" * 199), (92, "=" * 200), (93, "=" * 201), (94, None), (95, ""), (96, word(9000)),
              (97, texts[5][1]), (97, texts[5][1]), (None, texts[6][1]), (98, shared[3] + shared[3])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id bigint, text string, spans int")
    got = repeated_passages.without_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == stripped(texts)
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_passages_across_slices(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 300)
    passage = "".join(chr(97 + x) for x in np.random.default_rng(1).integers(0, 26, 900))
    texts = pytest.importorskip("pyarrow").array([passage, passage[:100] + passage[100:].upper(), None, "x" * 250])
    slices = list(repeated_passages._slices(texts))
    seen = [(row, at, len(raw)) for raw, _, row, at in slices]
    assert seen[:3] == [(0, 0, 499), (0, 300, 499), (0, 600, 300)]
    assert sum(len(bounds) - 1 for _, bounds, _, _ in slices) == 3 + 3 + 1 + 1
