"""Stages of the corpus pipeline on invented documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_documents_stay_if_none_has_a_language(spark):
    rows = [(1, "Some words", None), (2, "é", ""), (3, None, None), (4, "12 $%", None), (5, "", None)]
    found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, found.collect())) == rows[:2]


def test_a_language_that_the_text_contradicts_is_corrected(spark):
    texts = {"en": "the weather was fine and they went for a walk with the dog ", "de": "das Wetter war schön und sie gingen mit dem Hund spazieren "}
    rows = [(i, f"{texts[lang] * 5}{i}", lang) for i, lang in enumerate(["en", "de"] * 10)]
    wrong = [(50, texts["de"] * 4, "en"), (51, texts["en"] * 4, None), (52, texts["en"] * 4, ""), (53, "a", "de")]
    found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows + wrong, SCHEMA), "")
    assert {r.doc_id: r.lang for r in found.collect()} == {i: lang for i, _, lang in rows} | {50: "de", 51: "en", 52: "en", 53: "de"}


def test_repeated_ids_leave_one_row_for_each_text(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    rows = [(1, a, "en"), (4, f"{a} more", "en"), (4, b, "en"), (5, c, "en"), (5, c, "en"), (6, None, "en"), (6, None, "en"), (None, "x", "en")]
    found = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[5], rows[7]], key=str)
