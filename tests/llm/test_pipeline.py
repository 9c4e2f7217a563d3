"""All stages of the corpus pipeline on odd rows, and columns that are named like the library's own."""

from __future__ import annotations

import pytest

import corpus_pipeline
from basketpairs.llm import decontamination, languages, personal_data, quality_rules, shingle_join

PROSE = "the quiet river carries small boats past the old mill while people on the bank talk about the weather and the harvest"
PASSAGE = "which of these seven metals melts at the lowest temperature when it is heated slowly in a closed vessel"
CLASHING = ["score", "lang_pred", "spans", "words", "lines", "runs", "row_key", "key", "_key", "row"]


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up documents: a near copy, a test passage, an address, a null, an empty and a repeated row.
    rows = [(4, PROSE, "en"), (5, PROSE + " today", "en"), (8, PASSAGE, "en"), (9, "Write to a.b@mail.example.com, please.", "en"),
            (12, None, "en"), (13, "", None), (16, "12 34", None), (17, "Le vieux moulin est au bord de l'eau.", "fr"),
            (17, "Le vieux moulin est au bord de l'eau.", "fr"), (20, "word " * 30_000, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return df.selectExpr("*", *(f"concat('own ', doc_id) AS {c}" for c in CLASHING))


def test_all_stages(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: bytes(r.decoded).decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == {4: PROSE, 9: "Write to [EMAIL], please.", 17: "Le vieux moulin est au bord de l'eau.", 20: "word " * 30_000}
    documents.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    items.write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_columns_with_the_librarys_names_stay(spark, documents):
    items = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    for kept in (languages.with_known_language(documents), shingle_join.without_near_duplicates(documents),
                 decontamination.without_contamination(documents, items), personal_data.sanitised(documents)):
        assert kept.columns == documents.columns
        rows = kept.collect()
        assert rows and all(r[c] == f"own {r.doc_id}" for r in rows for c in CLASHING)
    figures = quality_rules.measured(documents).collect()
    assert len(figures) == 10 and all(r[c] == f"own {r.doc_id}" for r in figures for c in CLASHING)
