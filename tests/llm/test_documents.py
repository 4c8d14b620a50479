"""Operators on documents against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from colsift.llm import class_model, decontamination, language_id, merkle, mixing, queries, simhash, token_files
from colsift.llm.components import connected_components

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)


def plain_ids(text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


def test_token_files_give_back_every_id_in_order(spark, documents):
    # Document 9 has a control character that parts words and is a token too.
    rows = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    path = token_files.write_token_files(rows, VOCABULARY, 2)
    got = {r.doc_id: r for r in token_files.token_index(spark, path).collect()}
    start = 0
    for row in sorted(rows.collect(), key=lambda r: r.doc_id):
        ids = [*plain_ids(row.text), 2]
        found = got[row.doc_id]
        assert (found.start, found.n_tokens) == (start, len(ids))
        assert found.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert token_files.read_token_files(spark, path).where("doc_id = 7").first().ids == [*plain_ids("A."), 2]


def test_remembered_words_are_encoded_like_whole_texts():
    encoder = token_files.WordEncoder(VOCABULARY, remembered=6)
    for text in ("It's the CAFÉ, état... don't!! 42 Straße ΟΔΟΣ İstanbul", "a_b x,y. the the,", "ﬁn 東京.,",
                 "ab\x1ccd \x1d e\x1f\x1e\n\x1c", "TÜRKİYE BELEDİYESİ. TARİHİ, 2020", "क\u095c, \u095c. ব\u09dc,."):
        for _ in range(2):
            assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == plain_ids(text)


def test_texts_are_encoded_together_with_one_lookup_for_each_word():
    class Counting(token_files.WordEncoder):
        looked_up = Counter()

        def __getitem__(self, word):
            self.looked_up[word] += 1
            return super().__getitem__(word)

    texts = [" the cat the CAT&&& ", None, "", "the été, the", "\t", "cat İ. the"]
    encoder = Counting(VOCABULARY)
    got = encoder.encode_all(pa.array(texts), np.array([2], dtype="<u4").tobytes())
    assert got.to_pylist() == [[*plain_ids(t), 2] for t in texts]
    assert encoder.looked_up["the"] == 1


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_its_definition_also_over_several_steps():
    for text in (None, "", "One two", "a b c a b c A B", "x y z w " * 70_000):
        assert simhash.simhash(text) == plain_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("bucket", [0, 128])
def test_close_fingerprints_connect_exactly_the_close_ones(spark, monkeypatch, distance, bucket):
    monkeypatch.setattr(simhash, "PAIRWISE_BUCKET", bucket)
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = {int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in rng.integers(0, 64, (12, 2))}
    signed = {x: x - (1 << 64) if x >> 63 else x for x in prints}
    df = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    got = {r.node: r.root for r in connected_components(simhash.close_fingerprints(df, distance)).collect()}
    group = {x: x for x in prints}
    for x in prints:
        for y in prints:
            if (x ^ y).bit_count() <= distance and group[x] != group[y]:
                old, new = group[x], group[y]
                group = {k: new if g == old else g for k, g in group.items()}
    sizes = Counter(group.values())
    assert set(got) == {signed[x] for x in prints if sizes[group[x]] > 1}
    for x in prints:
        for y in prints:
            if sizes[group[x]] > 1 and sizes[group[y]] > 1:
                assert (got[signed[x]] == got[signed[y]]) == (group[x] == group[y])


def test_near_duplicates_keep_one_row_of_each_group(spark, documents):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents).collect()}
    assert found[1] == found[2] == 1 and found[3] == found[4] == found[5] == 3
    kept = simhash.one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 7, 8, 9]


def test_languages_are_found_in_texts_not_learned_from(spark, sf001):
    found = queries.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_a_page_copied_often_does_not_crowd_out_its_language(spark):
    # Made-up texts: one has 20,000 copies.
    rows = [(f"Text {'abcdefghijklmnopqrst'[k]} of a few words", "en") for k in range(20)]
    copies = spark.range(20_000).selectExpr("'The same page again' AS text", "'en' AS lang")
    labelled = copies.union(spark.createDataFrame([*rows, ("Ein Satz", "de")], "text string, lang string"))
    filters = language_id.learn_languages(labelled, sample_texts=30)
    assert filters.languages == ["de", "en"] and filters.predict("Text of a few words")[0] == "en"


def test_texts_without_letters_have_no_language(documents):
    filters = language_id.learn_languages(documents)
    assert filters.languages == ["de", "en"]
    for text in (None, "", "12 !?"):
        assert filters.predict(text) == ("und", 0.0)
    assert filters.predict("A.")[0] in filters.languages and filters.predict("東京")[0] in filters.languages
    rows = documents.select(language_id.language_udf(documents, filters)("text").alias("l")).collect()
    assert all(0 <= r.l.score <= 1 for r in rows) and len(rows) == 11


def test_benchmark_items_are_found_exact_and_edited(spark):
    # Made-up items and documents.
    words = [f"w{k}" for k in range(40)]
    item, other, short = " ".join(words), "one two", "alpha beta gamma delta epsilon"
    edited = " ".join("new" if k % 9 == 4 else w for k, w in enumerate(words))
    far = " ".join("new" if k % 3 == 1 else w for k, w in enumerate(words))
    docs = spark.createDataFrame([(1, f"Before. {item.upper()}! After"), (2, f"x y {edited} z"), (3, far), (4, None),
                                  (5, ""), (6, "w1 w2 w3 " * 30), (7, other), (8, "So: alpha, beta, new delta epsilon."),
                                  (9, item), (9, item), (None, "pad " * 100_000 + item)],
                                 "doc_id int, text string").withColumn("words", F.lit("x")).withColumn("item", F.lit("y"))
    bench = spark.createDataFrame([(10, item), (11, other), (12, None), (13, item), (14, short)], "item_id int, text string")
    matches = decontamination.benchmark_matches(docs, bench)
    found = docs.join(matches, F.md5("text") == F.col("text_md5")).collect()
    got = {(r.doc_id, r.item_id): (r.similarity, r.first_word, r.n_words) for r in found}
    assert got == {(1, 10): (1.0, 1, 40), (2, 10): (0.9, 2, 40), (8, 14): (0.8, 1, 5), (9, 10): (1.0, 0, 40),
                   (None, 10): (1.0, 100_000, 40)} and len(found) == 6
    kept = decontamination.without_matches(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7]
    assert 7 not in {r.doc_id for r in decontamination.without_matches(docs, bench, least_words=1).collect()}
    assert decontamination.without_matches(docs, bench.limit(0)).count() == 11
    assert decontamination.without_matches(docs.limit(0), bench).count() == 0


def plain_alignment(wanted, window):
    """Score, matched words, added words and ends of the best local alignments, cell by cell."""
    cells = {}
    for i in range(len(wanted) + 1):
        for j in range(len(window) + 1):
            ways = [(0, 0, 0, j)]
            if i and j:
                score, matched, added, first = cells[i - 1, j - 1]
                same = wanted[i - 1] == window[j - 1]
                ways.append((score + (1 if same else -1), matched + same, added, first))
            if i:
                score, matched, added, first = cells[i - 1, j]
                ways.append((score - 1, matched, added, first))
            if j:
                score, matched, added, first = cells[i, j - 1]
                ways.append((score - 1, matched, added + 1, first))
            cells[i, j] = max(ways, key=lambda way: way[0])
    return max(cell[0] for cell in cells.values())


def test_alignments_have_the_best_score_and_describe_their_passage():
    random = np.random.default_rng(3)
    for _ in range(200):
        wanted, window = random.integers(0, 5, random.integers(1, 12)), random.integers(0, 5, random.integers(1, 20))
        share, first, size = decontamination.align(wanted, window)
        passage = window[first:first + size]
        assert len(passage) == size and 0 <= share <= 1
        assert plain_alignment(wanted, passage) == plain_alignment(wanted, window)
    assert decontamination.align(np.array([1, 2, 3, 4]), np.array([9, 1, 2, 7, 3, 4, 9])) == (0.8, 1, 5)


def test_every_similar_passage_keeps_a_seed():
    random = np.random.default_rng(5)
    for size in [*range(1, 30), 57, 400]:
        length, needed = decontamination.seed_plan(size, 0.8)
        assert length == 3 or size < 6
        item = np.arange(size)
        for _ in range(200):
            changed = int(random.integers(0, size // 5 + 1))
            added = int((size - changed) / 0.8 + 1e-9) - size
            text = item.copy()
            text[random.choice(size, changed, replace=False)] = -1
            text = np.insert(text, np.sort(random.integers(0, size + 1, added)), -2)
            kept = np.isin(decontamination.run_codes(item, length), decontamination.run_codes(text, length)).sum()
            assert kept > size - length + 1 - needed


def test_a_mix_meets_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(k, "big" if k % 3 else [None, "a", "b", "c"][k % 4], int(n)) for k, n in enumerate(rng.integers(0, 200, 3000))]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mixed(df, "size").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mixed(df.repartition(5), "size").collect()))
    sizes = Counter()
    for _, source, n in rows:
        sizes[source] += n
    order = [*sorted(s for s in sizes if s), None]
    weight = dict(zip(order, [5, 2, 1, 5, 2]))
    target, free, left = {}, set(order), sum(sizes.values())
    while over := [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 3 * sizes[s]]:
        for s in over:
            target[s] = 3 * sizes[s]
        free -= set(over)
        left = sum(sizes.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    for s in order:
        own = [r for r in got if r.source == s]
        assert math.isclose(own[0].target, target[s], rel_tol=1e-9) and own[0].source_size == sizes[s]
        assert abs(sum(r.copies * r.size for r in own) - target[s]) <= 400 and max(r.copies for r in own) <= 3


def test_fingerprints_locate_edits(spark):
    one = merkle.fingerprint("First line here.\nSecond line, quite a bit longer than that.\n\nA new section.")
    other = merkle.fingerprint("First line here.\nSecond line, quite a bit SHORTER than that.\n\nA new section.")
    assert merkle.edited_paragraphs(one, other) == [1] and 0.3 < merkle.likeness(one, other) < 1
    assert merkle.likeness(one, one) == 1 and merkle.fingerprint(None) == merkle.fingerprint("")
    rows = [(k, t) for k, t in enumerate(["abcdefgh" * 9, None, "", "x", "Größe 東京 " * 20, "abcdefgh" * 9])]
    got = {r.doc_id: r for r in merkle.compare_with_edits(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for k, text in rows:
        text, following = text or "", rows[(k + 1) % len(rows)][1] or ""
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert got[k].n_chars == len(text) and got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[5].fingerprint and got[5].near_next == 1


def test_long_unrelated_texts_are_not_alike():
    # Made-up texts of random characters, of so many kinds that even short leaves differ.
    rng = np.random.default_rng(4)
    one, other = (merkle.fingerprint("".join(map(chr, rng.integers(0x4E00, 0x9F00, 500_000)))) for _ in range(2))
    assert merkle.likeness(one, other) < 0.01


def test_class_model_counts_exactly_and_beats_word_frequencies(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out"))
    got = class_model.score_texts(docs).collect()
    tokens = {r.doc_id: [*class_model.words_of(r.text), b"\n"] for r in docs.collect()}
    counts = Counter(w for k, words in tokens.items() if k % 5 for w in words)
    total = sum(counts.values())
    for r in got:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.train_tokens) == (len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words) and math.isclose(r.base_score, base, rel_tol=1e-9)
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)


def test_exchange_finds_planted_classes():
    pairs = np.zeros((9, 9))
    pairs[1:5, 5:] = pairs[5:, 1:5] = 10
    found = class_model.exchange_classes(pairs, classes=3)
    assert len(set(found[1:5])) == len(set(found[5:])) == 1 and found[1] != found[5]


def test_every_word_is_clustered_by_its_neighbours(spark, monkeypatch):
    # Made-up texts in which words of two kinds alternate. Their endings say nothing of the kind.
    monkeypatch.setattr(class_model, "HELD_WORDS", 50)
    monkeypatch.setattr(class_model, "FIRST_WORDS", 20)
    monkeypatch.setattr(class_model, "CLASSES", 3)
    rng = np.random.default_rng(3)
    pick = lambda kind: f"{kind}{int(300 * rng.random() ** 2)}same"
    texts = [(" ".join(pick("ab"[k % 2]) for k in range(40)),) for _ in range(200)]
    words = class_model.number_words(spark.createDataFrame(texts, "text string"))
    docs = spark.createDataFrame(texts, "text string").selectExpr("1L AS doc_id", "false AS held_out", "text")
    classes, _ = class_model.cluster_words(class_model.Neighbours(class_model.number_texts(docs, words), words))
    number = {r.word: r.number for r in words.table.collect()} | {w.decode(): k for w, k in words.held.items()}
    kinds = {kind: {int(classes[k]) for w, k in number.items() if w[0] == kind} for kind in "ab"}
    assert len(number) > 500 and len(kinds["a"]) == len(kinds["b"]) == 1 and kinds["a"] != kinds["b"]


def test_empty_tables_and_odd_rows_do_no_harm(spark, documents):
    for docs in (documents, documents.limit(0)):
        n = docs.count()
        assert simhash.near_duplicates(docs).count() == n
        assert merkle.compare_with_edits(docs).count() == n
        assert mixing.mixed(docs.withColumn("words", mixing.word_count(F.col("text"))), "words").count() == n
        assert token_files.token_index(spark, token_files.write_token_files(docs, VOCABULARY, 2)).count() == n
        assert class_model.score_texts(docs.select("doc_id", "text", F.lit(n > 3).alias("held_out"))).count() == n
        assert docs.select(language_id.language_udf(docs, language_id.learn_languages(docs))("text")).count() == n
