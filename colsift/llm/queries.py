"""Each operator applied to a whole table: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from colsift.llm import (class_model, decontamination, infilling, language_id, merkle, mixing, perspectives,
                         simhash, token_files, toxicity, url_rules, whitening, wrappers)
from colsift.llm.ordering import broadcast_if_small
from colsift.llm.staging import read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def _vocabulary(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _crc_of_id(parts: int):
    """A fixed pseudo-random part number for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into ORC files and list each document's place and checksum."""
    path = token_files.write_token_files(read_table(spark, data_dir, "documents"), _vocabulary(), END_ID)
    return token_files.token_index(spark, path)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_articles(read_table(spark, data_dir, "pages"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of all documents, held against edited copies and their successors."""
    return merkle.compare_with_edits(read_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"))


def rotated_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text from each speaker's side."""
    return perspectives.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based model learned from six sevenths of them."""
    return class_model.score_texts(read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (_crc_of_id(7) == 2).alias("held_out")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, exact or edited, and where."""
    docs = read_table(spark, data_dir, "documents")
    found = decontamination.benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return (docs.select("doc_id", F.md5("text").alias("text_md5")).join(broadcast_if_small(found), "text_md5")
            .select("doc_id", "item_id", "similarity", "first_word", "n_words"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at target weights takes from each document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mixed(docs, "size").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", simhash.hex_fingerprint(F.col("fingerprint")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _crc_of_id(4) == 2
    filters = language_id.learn_languages(docs.where(~held_out))
    language = language_id.language_udf(docs, filters)
    return docs.select("doc_id", held_out.alias("held_out"), language("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def filled_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and restored from the result."""
    made = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = infilling.restored_text(F.col("output"), F.col("form"))
    return made.withColumn("restored", restored).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.col("restored.sha256").alias("restored_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents' toxicity, learning from four fifths of the labels."""
    held_out = _crc_of_id(5) == 0
    scores = toxicity.toxicity(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four main components, whitened."""
    return whitening.whitened(read_table(spark, data_dir, "embeddings"))
