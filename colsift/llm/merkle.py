"""Document fingerprints as Merkle trees over sections and paragraphs."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest, xxh3_128_hexdigest

#: Mean length of a leaf, in characters.
LEAF_CHARS = 20
#: Odd factors that mix four neighbouring characters into one number.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)
FIRST_ID = -(1 << 63)


def fingerprint(text: str | None) -> str:
    """The text's Merkle tree, written from the root down.

    A line is a paragraph, and a blank line ends a section. Paragraphs are cut
    into leaves of about 20 characters where the characters themselves say so:
    an edit changes only the leaves that it touches. A node's hash is that of
    its children's hashes. The result is the root's hash (32 hexadecimal digits),
    ``:``, and the leaves' hashes (16 digits each), with ``.`` after a paragraph
    and ``/`` after a section. Equal texts have equal roots. Null is as empty.
    """
    if not text:
        return f"{xxh3_128_hexdigest(b'')}:"
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    breaks = codes == 10
    mixed = np.zeros(max(0, len(codes) - 3), dtype=np.uint32)
    for k, factor in enumerate(MIX):
        mixed += codes[k:len(codes) - 3 + k] * factor if len(mixed) else 0
    cut = breaks.copy()
    cut[3:] |= (mixed ^ mixed >> 15) * MIX[0] < np.uint32((1 << 32) // LEAF_CHARS)
    cut[-1] = True
    ends = np.flatnonzero(cut) + 1
    starts = np.concatenate([[0], ends[:-1]])
    leaves = np.fromiter(map(xxh3_64_intdigest, map(text.__getitem__, map(slice, starts.tolist(), ends.tolist()))),
                         dtype="<u8", count=len(ends))
    whole, digits = leaves.tobytes(), leaves.astype(">u8").tobytes().hex()
    closes = np.flatnonzero(breaks[ends - 1]).tolist()
    if not closes or closes[-1] != len(ends) - 1:
        closes.append(len(ends) - 1)
    shown, sections, paragraphs, at = [], [], [], 0
    for end in closes:
        paragraphs.append(xxh3_128_digest(whole[at * 8:end * 8 + 8]))
        shown += [digits[at * 16:end * 16 + 16], "."]
        if text[starts[at]:ends[end]].isspace():
            sections.append(xxh3_128_digest(b"".join(paragraphs)))
            shown[-1], paragraphs = "/", []
        at = end + 1
    sections.append(xxh3_128_digest(b"".join(paragraphs)))
    return f"{xxh3_128_hexdigest(b''.join(sections))}:{''.join(shown)}"


def _leaves(tree: str) -> Counter:
    leaves = tree.partition(":")[2].replace(".", "").replace("/", "")
    return Counter(map("".join, zip(*[iter(leaves)] * 16)))


def likeness(one: str, other: str) -> float:
    """The share of leaves that two fingerprints have in common, from 0 to 1."""
    if one[:32] == other[:32]:
        return 1.0
    a, b = _leaves(one), _leaves(other)
    return 2 * (a & b).total() / max(1, a.total() + b.total())


def edited_paragraphs(one: str, other: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of ``other`` whose branch ``one`` lacks."""
    if one[:32] == other[:32]:
        return []
    split = lambda tree: tree.partition(":")[2].replace("/", ".").split(".")[:-1]
    known = set(split(one))
    return [k for k, branch in enumerate(split(other)) if branch not in known]


def edited_text(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    size = len(text) // 4
    return text[:len(text) - size] + following[:size]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, first_edited_paragraph int")


def compare_with_edits(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edited copy ends in the beginning of the next document by id; the last
    document is followed by the first. Returns ``doc_id``, ``n_chars``, the
    edited copy's SHA-256, both fingerprints, ``near_edited`` and ``near_next``
    (the fingerprint's likeness to the copy's and to the next document's), and
    the first paragraph in which the copy differs (null if none does).

    Null texts are empty, rows that share an id are ordered by text, null ids
    come first, and a single document follows itself. No documents, no rows.

    Ids are cut into ranges, and the first document of each range is also sent
    to the range before it. So each task meets every document's successor by
    reading on, and no text is moved or held more than once.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(FIRST_ID)).alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [k / parts for k in range(1, parts)]
    least, inner = rows.agg(F.min("key"), F.percentile_approx("key", cuts or [0.5], 20 * parts)).first()
    if least is None:
        return spark.createDataFrame([], RESULT)
    starts = sorted({least, *(inner if cuts else [])})
    part = F.size(F.filter(F.lit(starts), lambda start: start <= F.col("key"))) - 1
    before = F.pmod(F.col("part") - 1, F.lit(len(starts)))
    ranged = (rows.withColumn("part", part)
              .withColumn("sent", F.when(F.col("key").isin(starts), F.array(
                  F.struct(F.col("part").alias("part"), F.lit(False).alias("extra")),
                  F.struct(before.alias("part"), F.lit(True).alias("extra"))))
                  .otherwise(F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("extra")))))
              .select("key", "text", F.explode("sent").alias("sent")).select("sent.*", "key", "text"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, done = None, []
        for batch in batches:
            for part, extra, key, words in zip(*(c.to_pylist() for c in batch.columns)):
                if last and last[0] != part:
                    last = None
                tree = fingerprint(words)
                if last and not last[1]:
                    _, _, of, own, own_tree = last
                    edited = edited_text(own, words)
                    edited_tree = fingerprint(edited)
                    changed = edited_paragraphs(own_tree, edited_tree)
                    done.append((None if of == FIRST_ID else of, len(own), hashlib.sha256(edited.encode()).hexdigest(),
                                 own_tree, edited_tree, likeness(own_tree, edited_tree), likeness(own_tree, tree),
                                 changed[0] if changed else None))
                last = (part, extra, key, words, tree)
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, type=kind) for column, kind in zip(zip(*done), kinds)], names=names)
                done = []

    names = [c.split()[0] for c in RESULT.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32()]
    return (ranged.repartitionById(len(starts), F.col("part")).sortWithinPartitions("part", "extra", "key", "text")
            .mapInArrow(compared, RESULT))
