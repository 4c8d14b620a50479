"""Toxicity scores of texts whose labels were not learned from."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from colsift.llm import queries, toxicity


def area_under_roc(scores, labels):
    pairs = [(a > b) + (a == b) / 2 for a, x in zip(scores, labels) if x for b, y in zip(scores, labels) if not y]
    return sum(pairs) / len(pairs)


def made_up_texts(n):
    """Invented texts of random syllables; every fourth is toxic and holds the invented insults."""
    rng = np.random.default_rng(6)
    syllables = ["ka", "lo", "mi", "ter", "san", "vu", "pel", "dor", "in", "es"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    for k in range(n):
        words = [word() for _ in range(60)]
        if k % 4 == 0:
            for at in rng.integers(0, 60, 4):
                words[at] = rng.choice(["grobnix", "schwurk", "plonker"]) + rng.choice(["", "s", "ish"])
        yield k, " ".join(words), int(k % 4 == 0)


def test_toxic_texts_are_told_from_ordinary_ones(spark):
    rows = list(made_up_texts(800))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("score", F.lit("x"))
    got = {r.doc_id: r.score for r in toxicity.toxicity(df, df.where("doc_id < 600")).collect()}
    assert len(got) == 800 and all(0 <= s <= 1 for s in got.values())
    held_out = [(got[k], y) for k, _, y in rows if k >= 600]
    assert area_under_roc(*zip(*held_out)) > 0.97
    assert np.mean([(s >= 0.5) == y for s, y in held_out]) > 0.93


def test_held_out_labels_are_predicted(spark, data_root):
    found = queries.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    rows = found.join(labels, "doc_id").where("held_out").collect()
    assert area_under_roc([r.score for r in rows], [r.toxic for r in rows]) > 0.85
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.03


def test_windows_cover_whole_texts():
    for text in ("", None, " \n ", "Ab c" * 999, "x" * 1000, "日本" * 100, "a\x00b " * 50):
        found = toxicity.windows(text)
        assert b"".join(b"".join(found).split()) == b"".join((text or "").lower().encode().split())
        assert all(0 < len(w) <= toxicity.WINDOW_BYTES for w in found)


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, 0), (2, None), (77, 1)], 0.0)])
def test_labels_of_one_kind_give_their_share(spark, documents, labels, score):
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.toxicity(documents, known).collect()
    assert len(got) == 11 and {r.score for r in got} == {score}


def test_few_labels_and_odd_rows_are_enough(spark, documents):
    known = spark.createDataFrame([(1, 0), (6, 1), (3, 0), (8, 0), (9, 1)], "doc_id long, toxic int")
    got = toxicity.toxicity(documents, known).collect()
    assert len(got) == 11 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (3, 4, 5)}) == 1
    assert toxicity.toxicity(documents.limit(0), known).count() == 0
