"""Fixtures for the corpus operators: a local session and small made-up tables."""

from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def workers_find_the_library(monkeypatch):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    monkeypatch.syspath_prepend(root)


@pytest.fixture
def documents(spark):
    """Made-up documents with nulls, blanks, repeated rows, a long text and clashing columns."""
    text = "The quick brown fox jumps over the lazy dog, and then it sleeps for a while in the warm sun."
    rows = [(1, text, "en", "a", 0), (2, text, "en", "a", 0), (3, None, None, None, None), (4, "", "en", "b", 0),
            (5, " \n\t ", "de", "b", 0), (6, "Der schnelle braune Fuchs springt über den faulen Hund.", "de", None, 0),
            (7, "A.", "en", "c", 0), (8, "word " * 60_000, "en", "c", 0), (9, "Größe\x1cétat, 東京 “x”", "de", "c", 0),
            (9, "Größe\x1cétat, 東京 “x”", "de", "c", 0), (None, text + " Yes.", "en", "a", 0)]
    names = ("part", "place", "size", "fingerprint", "ids", "match", "key", "rank", "copies2")
    df = spark.createDataFrame(rows, DOCUMENT)
    return df.selectExpr("*", *[f"'x' AS {n}" for n in names])
