"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from colsift.llm.ordering import broadcast_if_small, ranked

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   max_repeats: float = 3.0) -> DataFrame:
    """Share the total size out to the sources by weight.

    ``sizes`` has one row per source: ``source``, ``source_size``. In order of
    their names, null last, the sources take the ``weights`` in turn, again and
    again. No target exceeds ``max_repeats`` times its source's size; what is
    over goes to the other sources by weight, until none is above. Adds
    ``target``. Sources without any size get 0.
    """
    named = ranked(sizes.withColumn("is_null", F.col("source").isNull()), None, ["is_null", "source"], "nth")
    turn = F.pmod("nth", F.lit(len(weights))).cast("int") + 1
    named = named.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"),
                         (F.col("source_size") * F.lit(float(max_repeats))).alias("most")).checkpoint()
    total, weight = named.agg(F.sum("source_size").cast("double"), F.sum("weight")).first()
    level, capped = (total or 0.0) / (weight or 1.0), 0
    while total:
        over = F.col("most") <= F.col("weight") * F.lit(level)
        n, taken, free = named.agg(F.count_if(over), F.sum(F.when(over, F.col("most"))),
                                   F.sum(F.when(~over, F.col("weight")))).first()
        if n == capped or not free:
            break
        level, capped = (total - taken) / free, n
    return named.select("source", "source_size",
                        F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def mixed(docs: DataFrame, size: str, source: str = "source", doc_id: str = "doc_id",
          weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: float = 3.0, seed: int = 0) -> DataFrame:
    """Decide how often a mix takes each document.

    Every document of a source is expected ``target / source_size`` times. The
    expected copies are summed up in order of size, a random offset per source
    is added, and a document is taken once for each integer that its share
    crosses. Going by size keeps the words taken within about one longest
    document of the target. Adds ``source_size``, ``target`` and ``copies`` to
    the columns of ``docs``, which must not have them yet.

    Null sources form one source, null sizes count as 0, and repeated rows are
    documents of their own. Reruns with one ``seed`` agree, except that rows
    with equal source, size and id may trade places. No documents give no rows.
    """
    docs = docs.withColumn(size, F.coalesce(F.col(size), F.lit(0)))
    placed = ranked(docs, source, [size, doc_id], "nth")
    sizes = placed.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    plan = source_targets(sizes, weights, max_repeats).select(
        F.col("source").alias("of_source"), "source_size", "target", offset.alias("offset"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"))
    crossed = lambda n: F.floor(n * F.col("expected") + F.col("offset"))
    copies = F.least(crossed(F.col("nth") + 1) - crossed(F.col("nth")), F.ceil("expected"))
    return (placed.join(broadcast_if_small(plan), placed[source].eqNullSafe(F.col("of_source")))
            .withColumn("copies", copies).drop("of_source", "offset", "expected", "nth"))
