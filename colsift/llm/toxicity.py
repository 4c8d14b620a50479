"""Toxicity by compression: which dictionary makes a text's windows shorter.

One zstandard dictionary is trained on ordinary texts. Toxic text is mostly
ordinary too, so the other dictionary continues the first with what was trained on the words
that toxic texts prefer. A window that the second one compresses better holds such
words, or new ones built like them. How many windows do, and by how many bytes, is
turned into a probability by thresholds calibrated on all labelled texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from colsift.llm.ordering import broadcast_if_small
from colsift.llm.staging import staged

#: Bytes in a window, which ends between words where it can.
WINDOW_BYTES = 64
WINDOW = re.compile(rb"\S(?:.{0,%d}(?=\s|\Z)|\S{0,%d})" % (WINDOW_BYTES - 1, WINDOW_BYTES - 1), re.DOTALL)
#: Saved bytes from which a window counts, one measure for each.
THRESHOLDS = range(1, 7)
#: Lengths of the word beginnings that are compared between toxic and ordinary texts.
BEGINNINGS = range(3, 9)
LEVEL = 3


def windows(text: str | None) -> list[bytes]:
    """A whole text, lower-cased, in windows of up to 64 bytes."""
    return WINDOW.findall((text or "").lower().encode())


def train(samples: list[bytes], size: int, segment: int) -> bytes:
    """Train a zstandard dictionary of up to ``size`` bytes; too few samples are one as they are."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=8 if segment > 16 else 6).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@cache
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)


def measures(text: str | None, ordinary: bytes, toxic: bytes) -> list[float]:
    """How much better the toxic dictionary compresses a text's windows.

    For each threshold the share of windows that it shortens by so many bytes and
    the logarithm of their number, then the mean difference. All 0 without windows.
    """
    plain, marked = _compressor(ordinary).compress, _compressor(toxic).compress
    saved = np.array([len(plain(w)) - len(marked(w)) for w in windows(text)] or [0])
    over = np.array([np.count_nonzero(saved >= t) for t in THRESHOLDS])
    return [*(over / len(saved)), *np.log1p(over), float(saved.mean())]


def telling_words(texts: DataFrame, words: int = 2000, times: float = 8.0, least: int = 5) -> list[tuple[str, int]]:
    """Words of toxic texts whose beginning is ``times`` as frequent there as in ordinary texts.

    ``texts`` has ``text`` and a 0/1 ``toxic``. Counts cover all of it, each word once a text.
    Returns at most ``words`` words, the most frequent ones, and in how many toxic texts each is.
    """
    each = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+")))
    counts = texts.select("toxic", each.alias("word")).where("word <> ''").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    counts = staged(counts, "words")
    toxic, ordinary = (n or 0 for n in counts.agg(F.sum("toxic"), F.sum("ordinary")).first())
    if not toxic or not ordinary:
        return []
    begun = F.explode(F.transform(F.sequence(F.lit(BEGINNINGS[0]), F.least(F.length("word"), F.lit(BEGINNINGS[-1]))),
                                  lambda n: F.substring("word", F.lit(1), n)))
    long_enough = counts.where(F.length("word") >= BEGINNINGS[0])
    preferred = long_enough.select(begun.alias("begin"), "toxic", "ordinary").groupBy("begin").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).where(
        (F.col("toxic") >= least) & (F.col("toxic") / toxic > times * (F.col("ordinary") + 1) / ordinary))
    found = (long_enough.where("toxic > 0").select("word", "toxic", begun.alias("begin"))
             .join(preferred.select("begin"), "begin", "left_semi").select("word", "toxic").distinct())
    return [tuple(row) for row in found.orderBy(F.desc("toxic"), "word").limit(words).collect()]


def sampled_windows(texts: DataFrame, wanted: int = 100_000) -> list[bytes]:
    """About ``wanted`` different windows, drawn from all texts by their own checksums."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = int(min(1.0, wanted * WINDOW_BYTES / max(1, size)) * (1 << 32))

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {w for text in batch.column(0).to_pylist() for w in windows(text) if zlib.crc32(w) < share}
            yield pa.RecordBatch.from_arrays([pa.array(found, type=pa.binary())], ["window"])

    rows = texts.select("text").mapInArrow(drawn, "window binary").distinct().limit(2 * wanted).collect()
    return sorted((bytes(r["window"]) for r in rows), key=lambda w: (zlib.crc32(w), w))


def learn_dictionaries(texts: DataFrame, ordinary_bytes: int = 65536, toxic_bytes: int = 2048) -> tuple[bytes, bytes]:
    """The ordinary dictionary, and the toxic one that continues it, from labelled texts."""
    ordinary = train(sampled_windows(texts.where("toxic = 0")), ordinary_bytes, segment=64)
    samples = [f" {word} ".encode() for word, n in telling_words(texts) for _ in range(n.bit_length())]
    return ordinary, ordinary + train(samples, toxic_bytes, segment=16)


def toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
             toxic: str = "toxic") -> DataFrame:
    """Score every document's toxicity, learning from those that ``labels`` marks 0 or 1.

    Returns one row per document: ``doc_id`` and ``score``, the probability of label 1.
    Only the text counts. Copies of a text are learned from once, with the label
    that most of them have. Labels of documents that are missing or null, and other columns,
    are passed over. With labels of one kind only, or none, every score is the share of 1.

    Null and blank texts have no windows and share one score. Rows that share an id
    are scored each. A text of any length is read whole; its windows are held by one task.
    No documents give no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marks = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("double").alias("toxic")).where("toxic in (0, 1)")
    keys = [F.xxhash64(F.lit(k), F.col("text")).alias(f"key{k}") for k in (1, 2)]
    different = staged(rows.select("doc_id", *keys).join(marks, "doc_id").groupBy("key1", "key2").agg(
        F.min("doc_id").alias("doc_id"), F.round(F.avg("toxic")).cast("int").alias("toxic")), "labelled")
    share, kinds = different.agg(F.avg("toxic"), F.count_distinct("toxic")).first()
    if kinds < 2:
        return rows.select("doc_id", F.lit(float(share or 0.0)).alias("score"))
    known = broadcast_if_small(different.select("doc_id", "toxic"))
    dictionaries = learn_dictionaries(staged(rows.join(known, "doc_id").select("text", "toxic"), "labelled-texts"))
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t, *shared.value) for t in texts.to_pylist()], type=pa.list_(pa.float64()))

    found = staged(rows.select("doc_id", measured("text").alias("measures")), "measured")
    found = found.select("doc_id", array_to_vector("measures").alias("measures"))
    model = LogisticRegression(featuresCol="measures", labelCol="toxic", regParam=0.001).fit(found.join(known, "doc_id"))
    return model.transform(found).select("doc_id", vector_to_array("probability")[1].alias("score"))
