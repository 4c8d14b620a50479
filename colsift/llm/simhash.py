"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from colsift.llm.components import connected_components
from colsift.llm.staging import staged

SEED = 42
#: One bit in each byte of a 64-bit word.
LANES = np.uint64(0x0101010101010101)
#: So many one-bit lanes can be added up before a byte overflows.
LANE_ROWS = 255
#: Shingles hashed at once, which bounds the memory a very long text takes.
STEP = 255 * 512
#: A bucket of more fingerprints than this is linked through midpoints, which
#: costs 65 rows for each of them, and no longer pair by pair.
PAIRWISE_BUCKET = 128


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of a text.

    A bit is 1 if it is set in over half the XXH64 hashes of the text's word
    shingles, repeats included. Words are split at ASCII white space and A-Z
    lower-cased; a text with fewer words than a shingle is one shingle, and one
    without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    total = len(words) - width + 1
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, total, STEP):
        upto = min(at + STEP, total)
        spans = map(slice, starts[at:upto], [e - 1 for e in ends[at + width - 1:upto + width - 1]])
        hashes = np.fromiter(map(xxh64_intdigest, map(line.__getitem__, spans), repeat(SEED)),
                             dtype=np.uint64, count=upto - at)
        rows = np.arange(0, len(hashes), LANE_ROWS)
        for bit in range(8):
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, rows)
            counts[bit::8] += lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(sum(1 << bit for bit in np.flatnonzero(counts * 2 > total).tolist()))


@lru_cache
def fingerprint_udf(shingle_words: int):
    """A column function giving :func:`simhash` as a signed long."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))
    return fingerprint


def hex_fingerprint(fingerprint: Column) -> Column:
    """A long as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def close_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints ``max_distance`` or fewer bits apart.

    ``prints`` has distinct longs in ``fingerprint``. The 64 bits are cut into
    ``max_distance + 2`` blocks: a close pair differs in at most
    ``max_distance`` of them, so it shares some two whole blocks. Rows are
    joined on each two blocks and every pair's distance is verified.

    Within a bucket of many fingerprints the pairs would grow with its square.
    There, two fingerprints are within two bits exactly if both are within one
    bit of some value between them. Each emits its 65 such values, and those
    that meet at a value are linked to the smallest: the same components from a
    number of rows that grows with the bucket.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    blocks = max_distance + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    block_masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = [F.struct(F.lit(k).alias("pair"),
                     F.col("fingerprint").bitwiseAND(F.lit(signed(one | two))).alias("bits"))
            for k, (one, two) in enumerate(combinations(block_masks, 2))]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("pair", "bits").count().where("count > 1")
    keyed = keyed.join(shared, ["pair", "bits"]).checkpoint()

    few = keyed.where(F.col("count") <= PAIRWISE_BUCKET)
    one, two = few.select("pair", "bits", F.col("fingerprint").alias("a")), few.select("pair", "bits", F.col("fingerprint").alias("b"))
    pairs = (one.join(two, ["pair", "bits"])
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))

    many = keyed.where(F.col("count") > PAIRWISE_BUCKET).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << bit)) for bit in range(64)])
    between = many.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    # At most 65 fingerprints are within one bit of a value, so these sets are small.
    met = between.groupBy("middle").agg(F.collect_set("fingerprint").alias("around")).where(F.size("around") > 1)
    if max_distance == 2:
        hub = F.array_min("around")
    else:
        met, hub = met.where(F.array_contains("around", F.col("middle"))), F.col("middle")
    stars = met.select(hub.alias("a"), F.explode("around").alias("b")).where("a <> b")
    return pairs.union(stars.where(F.lit(max_distance > 0)))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id in the group. Null and blank texts share
    fingerprint 0 and are linked like any others. A row without an id is
    returned and can link others; a group without any id has a null
    ``component_id``. Repeated rows are returned as often as they occur. No
    documents give no rows.
    """
    rows = staged(docs.select(F.col(doc_id).alias("doc_id"),
                              fingerprint_udf(shingle_words)(F.col(text)).alias("fingerprint")), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    labels = connected_components(close_fingerprints(prints.select("fingerprint"), max_distance))
    labels = prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    firsts = labels.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = labels.join(firsts, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    All columns are kept. Rows that share an id are one document and give one
    row. Rows without an id cannot be told from each other's group and all stay.
    """
    found = near_duplicates(docs, text, doc_id, shingle_words, max_distance)
    key = "the kept id"
    kept = found.select(F.col("component_id").alias(key)).where(F.col(key).isNotNull()).distinct()
    named = docs.join(kept, docs[doc_id] == kept[key], "left_semi").dropDuplicates([doc_id])
    return named.unionByName(docs.where(F.col(doc_id).isNull()))
