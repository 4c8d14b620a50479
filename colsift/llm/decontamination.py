"""Training documents that contain benchmark items, exact or edited.

Rare runs of benchmark words are joined with the runs of the documents. Where one
occurs, a Smith-Waterman alignment of the item with the words around decides.
"""

from __future__ import annotations

from math import floor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from colsift.llm.ordering import broadcast_if_small
from colsift.llm.staging import Staged, staged

#: Words in a seed; very short items have shorter ones.
SEED_WORDS = 3
#: The filter of seeds has 2 to this power bits (16 MB), whatever the benchmark's size.
FILTER_BITS = 27
MATCH = "struct<similarity:double,first_word:long,n_words:long>"


def words_of(text: Column) -> Column:
    """Hashes of a text's lower-cased words: runs of letters, marks, digits and underscores."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(?U)(\w+)"))
    return F.transform(words, lambda w: F.xxhash64(w))


def run_codes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit code for every run of ``length`` words."""
    runs = max(0, len(words) - length + 1)
    codes = np.full(runs, length, dtype=np.uint64)
    for k in range(length):
        codes = (codes ^ words[k:k + runs].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(32)
    return codes.view(np.int64)


def seed_plan(size: int, similarity: float) -> tuple[int, int]:
    """How long an item's seeds are, and how many of its runs must be indexed.

    Each changed word breaks as many runs as a run has words, and each added one
    breaks one less. If more runs are indexed than the allowed edits can break,
    every passage that is similar enough keeps one of them.
    """
    for length in range(SEED_WORDS, 0, -1):
        broken = floor((1 - similarity) * size * max(length, (length - 1) / similarity) + 1e-9)
        if size - length + 1 > broken:
            return length, broken + 1
    return 1, size


def _slack(size: Column, similarity: float) -> Column:
    """By how many words a passage may be longer than its item, or out of step with it."""
    return F.floor(size * F.lit((1 - similarity) / similarity) + F.lit(1e-9)) + 1


def align(wanted: np.ndarray, window: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman alignment of two sequences: 1 for a match, -1 for a change or gap.

    Returns the matched share of ``wanted`` and of what the passage adds within
    it, the passage's first position in ``window``, and its length. Each cell carries
    what its path has matched and added and where it began, so memory grows
    with the window only, and time with both lengths multiplied.
    """
    place = np.arange(len(window) + 1)
    score, matched, added, first = np.zeros_like(place), np.zeros_like(place), np.zeros_like(place), place
    best = (0, 0, 0, 0, 0)
    for word in wanted:
        same = np.concatenate(([False], window == word))
        before = np.concatenate(([0], score[:-1])) + np.where(same, 1, -1)
        before[0] = -1
        above = score - 1
        step, up = before >= np.maximum(above, 1), above > np.maximum(before, 0)
        back = np.maximum(place - 1, 0)
        row = np.where(step, before, np.where(up, above, 0))
        matched = np.where(step, matched[back] + same, np.where(up, matched, 0))
        added = np.where(step, added[back], np.where(up, added, 0))
        first = np.where(step, first[back], np.where(up, first, place))
        # A word that only the passage has: the best cell to the left, one less for each step.
        level = row + place
        top = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == top, place, 0))
        score = top - place
        matched, first = matched[source], first[source]
        added = added[source] + place - source
        end = int(score.argmax())
        if score[end] > best[0]:
            best = int(score[end]), int(matched[end]), int(added[end]), int(first[end]), end
    _, matches, extra, start, end = best
    return matches / (len(wanted) + extra), start, end - start


def _seeds(items: DataFrame, similarity: float) -> DataFrame:
    """The rarest runs of every item, as many as its length asks for: ``code, item, offset, size``."""
    @F.pandas_udf("struct<needed:long,length:int,codes:array<long>>")
    def runs(words: pd.Series) -> pd.DataFrame:
        plans = [seed_plan(len(w), similarity) for w in words]
        return pd.DataFrame({"needed": [n for _, n in plans], "length": [length for length, _ in plans],
                             "codes": [run_codes(np.array(w), length) for w, (length, _) in zip(words, plans)]})

    own = items.select("item", F.size("words").alias("size"), runs.asNondeterministic()("words").alias("runs"))
    own = own.select("item", "size", "runs.needed", "runs.length", F.posexplode("runs.codes").alias("offset", "code"))
    shared = own.groupBy("code").agg(F.count("*").alias("shared"))
    rarest = Window.partitionBy("item").orderBy("shared", "offset")
    return (own.join(shared, "code").withColumn("rank", F.row_number().over(rarest))
            .where("rank <= needed").select("code", "item", "offset", "size", "length"))


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """One bit for each value of a code's first ``FILTER_BITS`` bits, set where a seed has it."""
    slot = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    found = (seeds.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(bit).alias("bits")).toPandas())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return bits


def _likely_seeds(docs: DataFrame, seeds: DataFrame):
    """A column function: the runs of a text's words that pass the filter of seeds."""
    lengths = [r[0] for r in seeds.select("length").distinct().collect()]
    bits = docs.sparkSession.sparkContext.broadcast(_seed_filter(seeds))

    @F.arrow_udf("array<struct<at:int,code:long>>")
    def likely(texts: pa.Array) -> pa.Array:
        words, ends = texts.flatten().to_numpy(zero_copy_only=False), np.cumsum(texts.value_lengths().to_numpy())
        places, codes = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
        for length in lengths:
            own = run_codes(words, length)
            slot = own.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            at = np.flatnonzero((bits.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
            # All texts lie end to end: leave out the runs that reach into the next one.
            at = at[at + length <= ends[np.searchsorted(ends, at, side="right")]]
            places.append(at)
            codes.append(own[at])
        at, code = np.concatenate(places), np.concatenate(codes)
        order = np.argsort(at, kind="stable")
        at, code = at[order], code[order]
        text = np.searchsorted(ends, at, side="right")
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        hits = pa.StructArray.from_arrays(
            [pa.array((at - starts[text]).astype(np.int32)), pa.array(code)], ["at", "code"])
        return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(ends) + 1)).astype(np.int32), hits)
    return likely.asNondeterministic()


def _aligned(similarity: float):
    """A column function: how a passage matches an item, null if it does not."""
    @F.pandas_udf(MATCH)
    def aligned(wanted: pd.Series, passages: pd.Series, begins: pd.Series) -> pd.DataFrame:
        rows = []
        for item, passage, begin in zip(wanted, passages, begins):
            share, first, size = 0.0, 0, 0
            if np.isin(item, passage).sum() >= similarity * len(item) - 1e-9:
                share, first, size = align(item, passage)
            rows.append((share, begin + first, size))
        return pd.DataFrame(rows, columns=["similarity", "first_word", "n_words"])
    return aligned.asNondeterministic()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", similarity: float = 0.8, least_words: int = 3) -> DataFrame:
    """Every benchmark item that a text of ``docs`` contains: one row per different text and item.

    Returns ``text_md5`` (the text's MD5, to join documents by), ``item_id``, ``similarity`` (the
    matched share of the item's words and of those the passage adds), ``first_word`` and ``n_words`` of
    the best passage. Case and punctuation do not count. Items of equal words are one item,
    under their smallest id. Items of fewer than ``least_words`` words are too short to tell from
    chance and left out. Null and empty texts match nothing.

    The benchmark may be of any size: its seeds are joined with the documents' runs of words, of which
    a filter of fixed size first removes nearly all others. Very long texts are searched whole.
    """
    texts = docs.select(F.md5(F.col(text)).alias("text_md5"), F.col(text).alias("text"))
    items = (benchmark.select(F.col(item_id).alias("item_id"), words_of(F.col(item_text)).alias("words"))
             .where(F.size("words") >= max(1, least_words))
             .groupBy("words").agg(F.min("item_id").alias("item_id"))
             .withColumn("item", F.monotonically_increasing_id()))
    items = Staged(items, "benchmark-items")
    seeds = Staged(_seeds(items.table, similarity), "benchmark-seeds")

    likely = _likely_seeds(docs, seeds.table)
    hits = texts.select("text_md5", F.explode(likely(words_of(F.col("text")))).alias("hit")).select("text_md5", "hit.*")
    # Hits that put the item's first word into one block belong to one passage.
    slack = _slack(F.col("size"), similarity)
    block = F.floor((F.col("at") - F.col("offset")) / slack)
    passages = (hits.join(broadcast_if_small(seeds.table), "code")
                .select("text_md5", "item", ((block - 1) * slack).alias("begin"), (3 * slack + F.col("size")).alias("length"))
                .distinct())
    passages = Staged(passages.groupBy("text_md5").agg(F.collect_list(F.struct("item", "begin", "length")).alias("passages")),
                      "benchmark-passages")

    begin = F.greatest("passage.begin", F.lit(0))
    length = F.col("passage.begin") + F.col("passage.length") - begin
    found = (texts.join(broadcast_if_small(passages.table), "text_md5")
             .select("text_md5", words_of(F.col("text")).alias("read"), "passages")
             .select("text_md5", "read", F.explode("passages").alias("passage"))
             .select("text_md5", "passage.item", begin.alias("begin"),
                     F.slice("read", (begin + 1).cast("int"), length.cast("int")).alias("near")))
    match = _aligned(similarity)("words", "near", "begin")
    # Written before it is grouped, so that a text with very many copies can be spread over tasks.
    found = staged(found.join(broadcast_if_small(items.table), "item").select("text_md5", "item_id", match.alias("match"))
                   .where(F.col("match.similarity") >= similarity - 1e-9), "benchmark-matches")
    for table in (items, seeds, passages):
        table.delete()
    best = F.max_by("match", F.struct("match.similarity", -F.col("match.first_word"), "match.n_words"))
    return found.groupBy("text_md5", "item_id").agg(best.alias("match")).select("text_md5", "item_id", "match.*")


def without_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item. ``settings`` are those of :func:`benchmark_matches`."""
    found = benchmark_matches(docs, benchmark, text, **settings).select(F.col("text_md5").alias("found_md5")).distinct()
    return docs.join(broadcast_if_small(found), F.md5(docs[text]) == F.col("found_md5"), "left_anti")
