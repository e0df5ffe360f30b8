"""Text operators on repeated rows, clashing columns, missing labels and nested headers; all texts are made up."""

from __future__ import annotations

import base64

import pytest

from ritma.llm import line_quality, near_duplicates, repeats, secrets

LONG = " ".join(f"w{i * i % 97}" for i in range(120))


def test_repeated_rows_are_one_document(spark):
    words = LONG.split()
    half = " ".join([*words[:70], *(f"v{i}" for i in range(50))])
    rows = [(1, LONG), (1, LONG), (1, LONG), (2, half), (2, half), (3, LONG), (None, LONG), (None, LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {1: 1, 2: 2, 3: 1}


def test_different_texts_of_one_document(spark):
    rows = [(1, LONG), (2, "short"), (2, LONG), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in repeats.without_repeats(docs).collect()}
    assert kept == {1: (120, 0), 2: (1, 0)}


@pytest.mark.parametrize("rows", [[], [(1, "a line", 5)]])
def test_quality_without_labels(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(7, 1)], "doc_id long, quality int")
    model = line_quality.train(docs, labels)
    assert [r["score"] for r in line_quality.score_documents(docs, model).collect()] == [0.5] * len(rows)
    assert line_quality.keep_good(docs, model).count() == len(rows)


def test_clashing_quality_column(spark):
    docs = spark.createDataFrame([(1, "good words here", 9), (2, "### $$$ |||", 9)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in line_quality.score_documents(docs, line_quality.train(docs, labels)).collect()}
    assert scores[1] > scores[2]


def test_deeply_nested_header_is_no_token():
    header = base64.urlsafe_b64encode(b'{"a":' + b"[" * 100_000).rstrip(b"=")
    assert secrets.find_secrets(header + b".e30.c2ln") == []
