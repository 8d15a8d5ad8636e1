"""Stages of the corpus pipeline on rows that lack labels or identifiers.

All texts are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

RAW = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    texts = ["plain words", "été", "12 !", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], RAW)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1]


def test_mix_gives_each_row_its_own_copies(spark):
    ids = [None, None, 7, 7, 7, 8]
    rows = [(i, d, f"text number {i}", "en", "s", 1) for i, d in enumerate(ids)]
    docs = spark.createDataFrame(rows, "row_id bigint, " + RAW)
    mixed = corpus_pipeline.mix_by_weight(spark, docs, "").collect()
    assert Counter(r["text"] for r in mixed) == {r[2]: 1 for r in rows}


def test_near_duplicates_are_told_apart_by_row(spark):
    one, other = "the same text in several rows of a table", "quite another text under an identifier used before"
    rows = [(0, None, one, "en", "s", 1), (1, 9, one, "en", "s", 1), (2, 5, one, "en", "s", 1),
            (3, 5, one, "en", "s", 1), (4, 9, other, "en", "s", 1)]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "row_id bigint, " + RAW), "")
    assert sorted(r["row_id"] for r in kept.collect()) == [2, 4]


def test_lines_are_dropped_from_rows_without_an_identifier_too(spark):
    rows = [(0, None, "one line\nanother", "en", "s", 1), (1, None, "another\nthird", "en", "s", 1), (2, 4, "one line", "en", "s", 1)]
    left = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "row_id bigint, " + RAW), "").collect()
    assert sorted((r["row_id"], r["doc_id"], r["text"], r["n_chars"]) for r in left) == [
        (0, None, "one line\nanother", 16), (1, None, "third", 5)]
