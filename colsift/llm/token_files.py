"""Tokenized documents in ORC files, and what is read back from them.

The files hold one row per document, sorted by id over all files. ORC stores
the token ids run-length encoded in independent stripes, which Spark reads in
parallel, and keeps row indexes and a Bloom filter of the document ids, so a
lookup by id skips all other stripes by their metadata.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from colsift.llm.ordering import broadcast_if_small
from colsift.llm.staging import staged_path

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
SCHEMA = "doc_id long, part int, earlier long, n_tokens long, ids array<int>"
#: Words whose ids a worker remembers, which takes about 200 MB.
REMEMBERED = 1_000_000
#: Characters at which Python parts words, but which have tokens of their own.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORDS = re.compile(rf"[\S{SEPARATORS}]+")
#: Bytes of text encoded at once, which bounds the memory for words and token ids; a longer text is encoded alone.
BYTES = 2 << 20


class WordEncoder(dict):
    """Remembers the token ids of words, as bytes of little-endian 32-bit integers.

    For a vocabulary that drops white space, a text's ids are those of its
    words in a row. A word of letters alone is one unit for the tokenizer's
    model, which is asked directly; everything else goes through the whole
    tokenizer.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.normal = self.tokenizer.normalizer.normalize_str
        # The vocabulary has a letter for each byte of UTF-8; these characters hold every byte there is.
        every = "".join(map(chr, [*range(0x800), *range(0x800, 0x10000, 0x800), *range(0x10000, 0x110000, 0x10000)]
                            )).encode(errors="ignore").decode()
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = dict(zip(every.encode(), as_bytes(every)[0][0], strict=True))
        self.model = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if word in self.older:
            self[word] = self.older.pop(word)
            return self[word]
        bare = word.rstrip(punctuation)
        # Some letters become a letter and a mark, which the tokenizer may join to what follows.
        if bare != word and bare.isalpha() and (bare.isascii() or self.lower(bare).isalpha()):
            ids = self[bare] + self[word[len(bare):]]
        elif word.isalpha() and (low := self.lower(word)).isalpha():
            unit = low if low.isascii() else low.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.model(unit)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def lower(self, word: str) -> str:
        """The word as the tokenizer normalizes it, which below the first combining mark is plain lower case."""
        return word.lower() if word.isascii() or max(word) < "\u0300" else self.normal(word)

    def encode(self, text: str) -> bytes:
        """The ids of one whole text."""
        return np.asarray(self.encode_all(pa.array([text])).values).tobytes()

    def encode_all(self, texts: pa.Array, end: bytes = b"") -> pa.ListArray:
        """The ids of whole texts, each with those of ``end`` after it; a null is an empty text.

        A word is looked up once, however often the texts repeat it. Of the
        words remembered, the half not met for longest goes first.
        """
        if len(self) > self.remembered // 2:
            self.older = dict(self)
            self.clear()
        texts = pc.fill_null(texts, "")
        if pc.any(pc.match_substring_regex(texts, f"[{SEPARATORS}]")).as_py():
            split = pa.array(map(WORDS.findall, texts.to_pylist()), pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = [*map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), end]
        each = pa.ListArray.from_arrays(
            pa.array((np.cumsum([0, *map(len, ids)]) // 4).astype(np.int32)),
            pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
        stops = np.cumsum(pc.list_value_length(split).to_numpy())
        row = each.take(pa.array(np.insert(words.indices.to_numpy(), stops, len(ids) - 1)))
        stops += np.arange(1, len(stops) + 1)
        return pa.ListArray.from_arrays(pa.array(np.asarray(row.offsets)[[0, *stops]]), row.values)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in turn, cut where their texts fill another ``BYTES``."""
    filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)) // BYTES
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


_encoders: dict[tuple[str, int], WordEncoder] = {}


def _encoder(path: str, remembered: int) -> WordEncoder:
    """The worker's encoder for a vocabulary file, kept for its next tasks."""
    if (path, remembered) not in _encoders:
        _encoders[path, remembered] = WordEncoder(path, remembered)
    return _encoders[path, remembered]


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, path: str | None = None,
                      text: str = "text", doc_id: str = "doc_id", remembered: int = REMEMBERED) -> str:
    """Encode every text, add ``end_id`` after it and write all ids as ORC; returns the folder.

    Rows are sorted by id over all files, null ids first; rows that share an id
    are all written. Null and empty texts hold ``end_id`` alone. No documents
    give a folder without rows. ``remembered`` trades a worker's memory for speed.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, earlier = _encoder(vocabulary, remembered), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for rows in _pieces(batch):
                ids = encoder.encode_all(rows.column(1), end)
                sizes = np.diff(ids.offsets).astype(np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part, dtype=np.int32)),
                     pa.array(earlier + ends - sizes), pa.array(sizes), ids],
                    ["doc_id", "part", "earlier", "n_tokens", "ids"])
                earlier += int(ends[-1])

    path = path or staged_path(docs.sparkSession, "tokens")
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encoded, SCHEMA).write.options(**ORC_OPTIONS).orc(path))
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: ``doc_id``, ``n_tokens``, ``ids`` and where they lie (``part``, ``earlier``)."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values, ends = np.asarray(lists.values), np.asarray(lists.offsets)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(sums, type=pa.int64())], ["doc_id", "part", "earlier", "n_tokens", "ids_crc32"])

    files = read_token_files(spark, path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("part"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    rows = files.select("doc_id", "part", "earlier", "ids").mapInArrow(
        checked, "doc_id long, part int, earlier long, n_tokens long, ids_crc32 long")
    return rows.join(broadcast_if_small(starts), "part").select(
        "doc_id", (F.col("base") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")
