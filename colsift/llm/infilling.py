"""Fill-in-the-middle training texts, made by moving pieces instead of text.

A document becomes a piece table: a row of descriptors, each a range of a buffer
that never changes. Cutting splits a descriptor, arranging permutes them, and
the inverse permutation brings the document back. Text is copied only once, when
a finished table is written out; hashes read the buffers piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Where the pieces prefix, middle, suffix and the three sentinels (0 to 5) go in each form.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
PLAIN = "plain"


@dataclass(frozen=True)
class PieceTable:
    """Pieces ``(buffer, start, end)`` of byte buffers; their ranges in a row are the text."""
    pieces: tuple[tuple[bytes, int, int], ...]

    @classmethod
    def of(cls, *buffers: bytes) -> PieceTable:
        """One piece for each whole buffer."""
        return cls(tuple((b, 0, len(b)) for b in buffers))

    def cut(self, at: int) -> PieceTable:
        """Split the piece that holds byte ``at`` in two, one of them empty if it lies at an end."""
        for k, (buffer, start, end) in enumerate(self.pieces):
            if at <= end - start:
                halves = (buffer, start, start + at), (buffer, start + at, end)
                return PieceTable(self.pieces[:k] + halves + self.pieces[k + 1:])
            at -= end - start
        raise ValueError("the cut lies behind the text")

    def arranged(self, order: Sequence[int]) -> PieceTable:
        """The pieces numbered ``order``, in that order."""
        return PieceTable(tuple(self.pieces[k] for k in order))

    def restored(self, order: Sequence[int]) -> PieceTable:
        """Undo ``arranged(order)``."""
        return self.arranged(np.argsort(order))

    def __add__(self, other: PieceTable) -> PieceTable:
        return PieceTable(self.pieces + other.pieces)

    def _ranges(self) -> Iterator[memoryview]:
        return (memoryview(buffer)[start:end] for buffer, start, end in self.pieces)

    def __bytes__(self) -> bytes:
        return b"".join(self._ranges())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self._ranges():
            digest.update(part)
        return digest.hexdigest()


def byte_offset(text: bytes, characters: int) -> int:
    """Where in UTF-8 text its first ``characters`` code points end."""
    if text.isascii():
        return characters
    starts = np.flatnonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)
    return int(starts[characters]) if characters < len(starts) else len(text)


def fill_in(text: bytes, form: str, prefix: int, middle: int, sentinels: Sequence[bytes]) -> PieceTable:
    """Cut a text after ``prefix`` and ``middle`` more code points, and arrange it as ``form`` says."""
    table = PieceTable.of(text)
    if form == PLAIN:
        return table
    table = table.cut(byte_offset(text, prefix + middle)).cut(byte_offset(text, prefix))
    return (table + PieceTable.of(*sentinels)).arranged(ORDERS[form])


def taken_apart(output: bytes, form: str, sentinels: Sequence[bytes]) -> PieceTable:
    """The original text, as pieces of what ``fill_in`` made of it."""
    table = PieceTable.of(output)
    if form == PLAIN:
        return table
    order, at, cuts = ORDERS[form], 0, []
    for k in order:
        if k >= 3:
            found = output.index(sentinels[k - 3], at)
            at = found + len(sentinels[k - 3])
            cuts += [found, at]
    for cut in reversed(cuts[1:]):
        table = table.cut(cut)
    return PieceTable(table.restored(order).pieces[:3])


def _written(tables: list[PieceTable]) -> pa.StructArray:
    """The tables' texts and their hashes as a column."""
    texts = pa.array(map(bytes, tables), type=pa.binary()).view(pa.string())
    return pa.StructArray.from_arrays([texts, pa.array([t.sha256() for t in tables], type=pa.string())],
                                      ["text", "sha256"])


def _check(sentinels: Sequence[str]) -> list[bytes]:
    """Sentinels whose first character is nowhere else in them can be found again in any text without them."""
    if len(sentinels) != 3 or len(set(sentinels)) != 3 or any(
            not s or one[0] in s[1:] for one in sentinels for s in sentinels):
        raise ValueError("three different sentinels are needed, whose first characters do not recur in them")
    return [s.encode() for s in sentinels]


def restored_text(output: Column, form: Column, sentinels: Sequence[str] = SENTINELS) -> Column:
    """``struct<text, sha256>`` of the document behind an output of ``fill_in_middle``."""
    marks = _check(sentinels)

    @F.arrow_udf("text string, sha256 string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return _written([taken_apart(o, f, marks) for o, f in zip(outputs.to_pylist(), forms.to_pylist())])
    return restore(output.cast("binary"), form)


def fill_in_middle(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 90,
                   suffix_first_percent: int = 20, seed: int = 1,
                   sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Rearrange documents so that a model learns to fill in their middle.

    A text is cut at two places into prefix, middle and suffix. About ``percent``
    of the texts are rearranged: ``suffix_first_percent`` of those with the suffix first
    (form ``spm``), the others with the prefix first (``psm``); each part follows its
    sentinel. The rest stay ``plain``, as do empty texts and those that hold a
    sentinel. All choices follow from the seed and the id alone, so reruns agree.

    Returns one row per document: ``doc_id``, ``n`` (code points), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), ``output`` and
    ``output_sha256``. Null texts are empty. Repeated rows come out alike, and all
    documents without an id are cut by the same draw. Other columns are ignored.
    A text is held whole by one task, about three times.
    """
    marks = _check(sentinels)

    @F.arrow_udf("text string, sha256 string")
    def rearrange(texts: pa.Array, forms: pa.Array, prefixes: pa.Array, middles: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (texts, forms, prefixes, middles)))
        return _written([fill_in(*row, marks) for row in rows])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       *[draw(k).alias(f"draw{k}") for k in range(4)]).withColumn("n", F.length("text").cast("long"))
    has_sentinel = F.greatest(*[F.contains("text", F.lit(s)) for s in sentinels])
    one, other = (F.col(f"draw{k}") % (F.col("n") + 1) for k in range(2))
    form = (F.when((F.col("n") == 0) | has_sentinel | (F.col("draw2") % 100 >= percent), PLAIN)
            .when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(one, other).alias("first"),
                       F.greatest(one, other).alias("second"))
    cut = F.col("form") != PLAIN
    rows = rows.select("doc_id", "text", "n", "form", F.when(cut, F.col("first")).alias("prefix_chars"),
                       F.when(cut, F.col("second") - F.col("first")).alias("middle_chars"))
    made = rearrange(F.col("text").cast("binary"), "form", "prefix_chars", "middle_chars")
    return rows.withColumn("made", made).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("made.text").alias("output"),
        F.col("made.sha256").alias("output_sha256"))
