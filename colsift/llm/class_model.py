"""Brown class-based n-gram language model that learns from and scores whole corpora.

The probability of a word is that of its class after the class before it, times
that of the word in its class (Brown et al., "Class-based n-gram models of natural
language", 1992). Classes come from exchange clustering: words move to the class
that raises the likelihood of the training text most. The most frequent words do
so one after another; then all words of the training texts do, in parallel rounds.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from colsift.llm.staging import Staged, staged

#: The end of a text, a token like any other. No word has white space.
END = "\n"
#: The most frequent words, whose numbers and counts every task holds. The others' are joined.
HELD_WORDS = 100_000
#: The most frequent words, whose classes all others start from.
FIRST_WORDS = 2048
#: Groups of last letters, by which words that were never seen in training get a class.
ENDINGS = 512
CLASSES = 64
ROUNDS = 6
#: Different words that a task counts before it passes them on.
MOST_COUNTED = 500_000
#: Tokens whose neighbours a task sums up before it passes them on.
MOST_TOKENS = 1 << 21
#: Most tokens and most words, on average, in one part of the table of neighbours.
PART_TOKENS = 4_000_000
PART_WORDS = 50_000
#: Stands in an encoded text for a word whose number is joined.
MISSING = (1 << 32) - 1


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased."""
    return (text or "").encode().lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``n`` over all rows of ``texts`` (one column), with :data:`END` once a text."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > MOST_COUNTED:
                    yield packed(counts)
                    counts = Counter()
            counts[END.encode()] += batch.num_rows
        yield packed(counts)

    def packed(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts, type=pa.binary()).cast(pa.string()), pa.array(counts.values(), type=pa.int64())],
            ["word", "n"])

    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """Cluster units by the exchange algorithm; returns each unit's class.

    ``pairs[a, b]`` counts how often ``b`` follows ``a``. Unit 0 has class 0 for
    itself. Each other unit in turn leaves its class and joins the one in which
    the class model gives the text the highest likelihood, until none moves or
    all rounds are over.
    """
    units = len(pairs)
    own = np.where(np.arange(units) > 0, np.arange(units) % max(1, classes - 1) + 1, 0)
    member = np.zeros((units, classes))
    member[np.arange(units), own] = 1
    between = member.T @ pairs @ member
    size = pairs.sum(axis=0).astype(float)
    sizes = member.T @ size
    log = lambda x: x * np.log(np.maximum(x, 1))
    diagonal = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for unit in range(1, units):
            if not size[unit]:
                continue
            old, itself = own[unit], float(pairs[unit, unit])
            after = np.bincount(own, weights=pairs[unit], minlength=classes)
            before = np.bincount(own, weights=pairs[:, unit], minlength=classes)
            between[old] -= after
            between[:, old] -= before
            between[old, old] += itself
            after[old] -= itself
            before[old] -= itself
            sizes[old] -= size[unit]
            rows, columns = between + after, between + before[:, None]
            now = log(between)
            gain = (log(rows) - now).sum(axis=1) + (log(columns) - now).sum(axis=0)
            ends = between[diagonal, diagonal]
            gain += (log(ends + after + before + itself) + log(ends)
                     - log(ends + after) - log(ends + before))
            gain -= 2 * (log(sizes + size[unit]) - log(sizes))
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            own[unit] = new
            between[new] += after
            between[:, new] += before
            between[new, new] += itself
            sizes[new] += size[unit]
            moved += new != old
        if not moved:
            break
    return own


@dataclass
class Words:
    """The training texts' words, each with a number.

    Frequent words are numbered by rank from 0, which is :data:`END`. The others
    follow from :data:`HELD_WORDS` on. ``size`` is above every number; from there on
    are the groups of unknown words by their last letters.
    """

    table: DataFrame  # word, n, number; all words
    held: dict[bytes, int]
    held_counts: np.ndarray
    total: int
    different: int

    @property
    def size(self) -> int:
        return HELD_WORDS + self.different


def ending(word) -> Column:
    """The group of a word's last three letters."""
    return F.crc32(F.right(word, F.lit(3)).cast("binary")) % ENDINGS


def number_words(texts: DataFrame) -> Words:
    """Count and number the words of ``texts`` (one column)."""
    counts = staged(count_words(texts).withColumn("row", F.monotonically_increasing_id()), "words")
    part = F.shiftright("row", 33)
    sizes = {r["part"]: r for r in counts.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.sum("n").alias("all"))
             .collect()}
    starts = np.cumsum([HELD_WORDS, *(sizes[k]["n"] if k in sizes else 0 for k in range(max(sizes, default=0) + 1))])
    table = counts.select("word", "n", (F.lit(starts.tolist())[part.cast("int")]
                                        + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))).alias("number"))
    frequent = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(HELD_WORDS - 1).toArrow()
    ends = counts.where(F.col("word") == END).first()
    held = {END.encode(): 0} | {w.encode(): k for k, w in enumerate(frequent["word"].to_pylist(), 1)}
    return Words(table, held, np.concatenate([[ends["n"] if ends else 0], frequent["n"].to_numpy()]).astype(np.int64),
                 sum(r["all"] for r in sizes.values()), sum(r["n"] for r in sizes.values()))


NUMBERED = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, numbers binary"


def number_texts(docs: DataFrame, words: Words) -> DataFrame:
    """Every text as the numbers of its words and its end, with the sum of their log counts."""
    shared = docs.sparkSession.sparkContext.broadcast((words.held, words.held_counts))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (held, _), key = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                numbers, others = [], []
                for text in rows.column(2).to_pylist():
                    own = words_of(text)
                    found = np.fromiter(map(held.get, own, repeat(MISSING)), dtype="<u4", count=len(own))
                    others.append([own[k].decode() for k in np.flatnonzero(found == MISSING).tolist()])
                    numbers.append(found.tobytes() + bytes(4))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(key, key + len(numbers)), type=pa.int64()), rows.column(0), rows.column(1),
                     pa.array(numbers, type=pa.binary()), pa.array(others, type=pa.list_(pa.string()))],
                    ["key", "doc_id", "held_out", "numbers", "others"])
                key += len(numbers)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, held_counts = shared.value
        for batch in batches:
            for rows in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                texts = rows.column(2).to_pylist()
                line = np.frombuffer(b"".join(texts), dtype="<u4").copy()
                joined, missing = rows.column(3).flatten(), line == MISSING
                counts = np.zeros(len(line), dtype=np.int64)
                counts[~missing] = held_counts[line[~missing]]
                line[missing] = joined.field("number").to_numpy(zero_copy_only=False)
                counts[missing] = joined.field("n").to_numpy(zero_copy_only=False)
                ends = np.cumsum([len(t) // 4 for t in texts])
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(ends - starts),
                     pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat(np.log10(counts + 1.0), starts)),
                     pa.array([line[a:b].tobytes() for a, b in zip(starts, ends)], type=pa.binary())],
                    [c.split()[0] for c in NUMBERED.split(", ")])

    written = Staged(docs.select("doc_id", "held_out", "text").mapInArrow(
        encoded, "key long, doc_id long, held_out boolean, numbers binary, others array<string>"), "encoded")
    texts = written.table
    number = F.coalesce("number", F.lit(words.size) + ending("word"))
    others = (texts.select("key", F.posexplode("others").alias("place", "word")).join(words.table, "word", "left")
              .groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
                  "place", number.alias("number"), F.coalesce("n", F.lit(0)).alias("n")))).alias("joined")))
    numbered = staged(texts.drop("others").join(others, "key", "left").select("doc_id", "held_out", "numbers", "joined")
                      .mapInArrow(filled, NUMBERED), "numbered")
    written.delete()
    return numbered


def _pack(codes: np.ndarray, times: np.ndarray) -> bytes:
    """Sorted codes and their counts, byte by byte, which compresses well."""
    planes = [np.diff(codes, prepend=0).astype("<u8").view(np.uint8).reshape(-1, 8).T,
              times.astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return len(codes).to_bytes(8, "little") + pa.compress(b"".join(p.tobytes() for p in planes), "zstd", asbytes=True)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 12 * size, "zstd", asbytes=True), dtype=np.uint8).reshape(12, size)
    return (np.cumsum(np.ascontiguousarray(planes[:8].T).view("<u8").ravel().astype(np.int64)),
            np.ascontiguousarray(planes[8:].T).view("<u4").ravel())


def _summed(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    codes, times = codes[order], times[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(times, first, dtype=np.int64)


class Neighbours:
    """How often each word stands before and after each other one in the training texts.

    The table has one row for each part of the words; word ``w`` is number
    ``w // parts`` of part ``w % parts``. A code holds that number, whether the
    neighbour follows (1 bit), and the neighbour (32 bits).
    """

    def __init__(self, numbered: DataFrame, words: Words):
        self.parts = parts = max(words.total // PART_TOKENS, words.size // PART_WORDS) + 1
        self.words = words.size
        self.context = numbered.sparkSession.sparkContext

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lines, held = [], 0
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    lines.append(text)
                    held += len(text) // 4
                    if held >= MOST_TOKENS:
                        yield packed(lines)
                        lines, held = [], 0
            if lines:
                yield packed(lines)

        def packed(lines: list[bytes]) -> pa.RecordBatch:
            line = np.frombuffer(bytes(4) + b"".join(lines), dtype="<u4").astype(np.int64)
            one, two = line[:-1], line[1:]
            words, others = np.concatenate([one, two]), np.concatenate([two, one])
            others[:len(one)] |= 1 << 32
            order = np.argsort((words % parts).astype(np.uint32), kind="stable")
            cuts = np.searchsorted((words % parts)[order], np.arange(parts + 1))
            codes = (words // parts << 33 | others)[order]
            found = [(k, _pack(*np.unique(codes[a:b], return_counts=True)))
                     for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), ["part", "pairs"])

        def merged(rows: pa.Table) -> pa.Table:
            codes, times = zip(*(_unpack(p.as_py()) for p in rows["pairs"]))
            whole = _pack(*_summed(np.concatenate(codes), np.concatenate(times)))
            return pa.table({"part": rows["part"][:1], "pairs": pa.array([whole], type=pa.binary())})

        schema = "part long, pairs binary"
        self.table = staged(numbered.where("not held_out").select("numbers").mapInArrow(counted, schema)
                            .groupBy("part").applyInArrow(merged, schema), "neighbours")

    def _each(self, work, shared) -> list[tuple[int, bytes]]:
        """``work(part, codes, times, shared)`` for every part."""
        sent = self.context.broadcast(shared)

        def done(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, pairs in zip(*batch.columns):
                    result = work(part.as_py(), *_unpack(pairs.as_py()), sent.value)
                    yield pa.RecordBatch.from_arrays([pa.array([part.as_py()]), pa.array([result])], ["part", "result"])

        found = self.table.mapInArrow(done, "part long, result binary").toArrow()
        sent.destroy()
        return list(zip(found["part"].to_pylist(), found["result"].to_pylist()))

    def among_first(self) -> np.ndarray:
        """The matrix of how often each of the most frequent words follows each other one."""
        parts, first = self.parts, FIRST_WORDS

        def few(part, codes, times, _):
            words, others = (codes >> 33) * parts + part, codes & MISSING
            kept = (codes >> 32 & 1 > 0) & (words < first) & (others < first)
            return np.stack([words[kept] * first + others[kept], times[kept]]).astype("<i8").tobytes()

        pairs = np.zeros(first * first)
        for _, found in self._each(few, None):
            places, times = np.frombuffer(found, dtype="<i8").reshape(2, -1)
            pairs[places] += times
        return pairs.reshape(first, first)

    def between(self, classes: np.ndarray) -> np.ndarray:
        """How often each class follows each other one."""
        parts, width = self.parts, CLASSES + 1

        def totals(part, codes, times, classes):
            after = codes >> 32 & 1 > 0
            codes, times = codes[after], times[after]
            steps = classes[(codes >> 33) * parts + part].astype(np.int64) * width + classes[codes & MISSING]
            return np.bincount(steps, weights=times, minlength=width * width).tobytes()

        found = sum((np.frombuffer(t) for _, t in self._each(totals, classes)), np.zeros(width * width))
        return found.reshape(width, width)[:CLASSES, :CLASSES]

    def choose(self, classes: np.ndarray, follow: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """For every word the class in which the model gives its places in the texts the highest likelihood."""
        parts, width = self.parts, CLASSES + 1

        def chosen(part, codes, times, shared):
            classes, gains, spread = shared
            places = (codes >> 32) * width + classes[codes & MISSING]
            around = np.bincount(places, weights=times, minlength=(int(codes[-1] >> 33) + 1) * 2 * width)
            around = around.reshape(-1, 2, width)
            gain = around[:, :, :CLASSES].reshape(-1, 2 * CLASSES) @ gains
            gain -= around[:, 0].sum(axis=1)[:, None] * spread
            gain[:, 0] = -np.inf
            best = gain.argmax(axis=1).astype(np.uint8)
            best[around[:, 0].sum(axis=1) == 0] = CLASSES
            return best.tobytes()

        new = np.full_like(classes, CLASSES)
        for part, best in self._each(chosen, (classes, np.concatenate([follow, follow.T]), spread)):
            best = np.frombuffer(best, dtype=np.uint8)
            new[part:part + len(best) * parts:parts] = best
        new[0] = 0
        return new


def class_steps(between: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of a class after another, and what a class's words share theirs among."""
    kinds = np.bincount(classes, minlength=CLASSES + 1)[:CLASSES]
    return (np.log10((between + 0.1) / (between.sum(axis=1, keepdims=True) + 0.1 * CLASSES)),
            np.log10(between.sum(axis=0) + kinds + 1))


def cluster_words(near: Neighbours, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The class of every word of the training texts, and how often classes follow each other.

    The most frequent words are clustered by themselves. From then on, in each
    round every word chooses its class by the classes around all its places,
    until the likelihood of the texts no longer rises or all rounds are over.
    The driver and each worker hold one byte for each different word.
    """
    def likelihood(between: np.ndarray) -> float:
        log = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
        return log(between) - log(between.sum(axis=0)) - log(between.sum(axis=1))

    classes = np.full(near.words, CLASSES, dtype=np.uint8)
    first = near.among_first()
    seen = np.flatnonzero(first.sum(axis=0) + first.sum(axis=1))
    seen = seen[seen < near.words]
    classes[seen] = exchange_classes(first, CLASSES)[seen]
    between, best = near.between(classes), -np.inf
    for _ in range(rounds):
        new = near.choose(classes, *class_steps(between, classes))
        moved = near.between(new)
        if likelihood(moved) <= best:
            break
        classes, between, best = new, moved, likelihood(moved)
    return classes, between


def classes_of_endings(words: Words, classes: np.ndarray) -> np.ndarray:
    """For each group of last letters the class that most of its words have."""
    shared = words.table.sparkSession.sparkContext.broadcast(classes)

    @F.pandas_udf("int")
    def class_of(numbers: pd.Series) -> pd.Series:
        return pd.Series(shared.value[numbers.to_numpy()].astype(np.int32))

    found = np.zeros((ENDINGS, CLASSES + 1), dtype=np.int64)
    for row in words.table.groupBy(ending("word").alias("ending"), class_of("number").alias("class")).count().collect():
        found[row["ending"], row["class"]] = row["count"]
    for word, number in words.held.items():  # which the table has under other numbers
        found[zlib.crc32(word.decode()[-3:].encode()) % ENDINGS, classes[number]] += 1
    found = found[:, 1:CLASSES]
    return np.where(found.any(axis=1), found.argmax(axis=1), found.sum(axis=0).argmax()).astype(np.uint8) + 1


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the texts that are not held out and score all.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``. Returns for each row
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by add-one word
    frequencies), ``score`` (by the class model) and ``perplexity``.

    In a class, a word has the probability (count + 1) / (tokens + words + 1),
    where the last 1 is for unknown words. These have the class of most words
    that end alike. Null texts hold their end alone. Without training texts all
    words are unknown. No documents, no rows.
    """
    words = number_words(docs.where("not held_out").select("text"))
    numbered = number_texts(docs, words)
    classes, between = cluster_words(Neighbours(numbered, words))
    follow, spread = class_steps(between, classes)
    steps = docs.sparkSession.sparkContext.broadcast(
        (np.concatenate([classes, classes_of_endings(words, classes)]), follow - spread))

    @F.pandas_udf("double")
    def class_score(texts: pd.Series) -> pd.Series:
        classes, step = steps.value
        lines = (classes[np.frombuffer(bytes(4) + numbers, dtype="<u4")] for numbers in texts)
        return pd.Series([step[line[:-1], line[1:]].sum() for line in lines], dtype=float)

    return (numbered
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"),
                    (F.col("log_counts") - F.col("n_tokens") * F.lit(float(np.log10(words.total + words.different + 1))))
                    .alias("base_score"),
                    (class_score("numbers") + F.col("log_counts")).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
