"""From raw documents to tokenized training files, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before it kept, and returns a DataFrame that is written as Parquet before
the next stage reads it. A restarted job can go on from the last written stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from colsift.llm import decontamination, language_id, mixing, simhash, token_files
from colsift.llm.queries import END_ID, VOCABULARY
from colsift.llm.staging import Staged, read_table

#: Workers that also served the earlier stages have less memory left for words.
REMEMBERED_WORDS = 160_000
#: A text of which its language accounts for less than this share of the n-grams is no prose.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit none of the labelled languages."""
    filters = language_id.learn_languages(docs)
    found = language_id.language_udf(docs, filters)("text")
    return docs.where((found["lang"] != language_id.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash fingerprints."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, exact or edited."""
    return decontamination.without_matches(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    # Documents travel whole in one column, so their columns can have any names.
    rows = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    plan = mixing.mixed(rows, "size").where("copies > 0")
    return plan.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix into ORC files and return their index."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_files.token_index(spark, token_files.write_token_files(
        docs, vocabulary, END_ID, remembered=REMEMBERED_WORDS))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the index of the token files."""
    docs, before = read_table(spark, data_dir, "documents"), None
    for _, stage in STAGES[:-1]:
        kept = Staged(stage(spark, docs, data_dir), "pipeline")
        if before:
            before.delete()
        docs, before = kept.table, kept
    index = STAGES[-1][1](spark, docs, data_dir)
    before.delete()
    return index
