"""Fill-in-the-middle texts against plain string slicing, and back."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from colsift.llm import infilling

MARKS = tuple(s.encode() for s in infilling.SENTINELS)


def expected(doc_id, text, percent=90, suffix_first=20):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, rare, kind = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    a, b = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if not text or any(s in text for s in infilling.SENTINELS) or rare % 100 >= percent:
        return "plain", None, None, text
    if kind % 100 < suffix_first:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_documents_are_rearranged_and_restored(spark, documents):
    # Made-up texts next to the shared ones: sentinels, parts of sentinels, characters of one to four bytes.
    odd = ["a<S>b", "<<P", "é<", "日本語 🙂 text <M", "x"] * 12
    rows = documents.select("doc_id", "text", F.lit(0).alias("n"), F.lit("x").alias("form")).unionByName(
        spark.createDataFrame([(100 + k, t, 1, "y") for k, t in enumerate(odd)], "doc_id long, text string, n int, form string"))
    made = infilling.fill_in_middle(rows)
    back = made.withColumn("back", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    assert len(back) == rows.count() and {r.form for r in back} == {"plain", "psm", "spm"}
    for r in back:
        text = texts[r.doc_id]
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)
        assert r.n == len(text) and r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert (r.back.text, r.back.sha256) == (text, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_cut_of_a_text_can_be_undone(form):
    text = "a<é🙂P>"
    for a in range(len(text) + 1):
        for b in range(a, len(text) + 1):
            made = bytes(infilling.fill_in(text.encode(), form, a, b - a, MARKS))
            assert bytes(infilling.taken_apart(made, form, MARKS)) == text.encode()


def test_pieces_are_cut_and_permuted_without_copies():
    buffer = b"one two three"
    table = infilling.PieceTable.of(buffer).cut(8).cut(4)
    assert all(piece[0] is buffer for piece in table.arranged((2, 0, 1)).pieces)
    assert bytes(table.arranged((2, 0, 1))) == b"threeone two "
    assert table.arranged((2, 0, 1)).restored((2, 0, 1)) == table
    with pytest.raises(ValueError):
        table.cut(99)


def test_ambiguous_sentinels_are_refused_and_no_rows_give_none(documents):
    for sentinels in (("<P>", "<S>"), ("<P>", "<P>", "<M>"), ("<P>", "<S<", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            infilling.fill_in_middle(documents, sentinels=sentinels)
    assert infilling.fill_in_middle(documents.limit(0)).count() == 0
    assert {r.form for r in infilling.fill_in_middle(documents, percent=0).collect()} == {"plain"}
