"""Language identification with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Lengths of the n-grams, in characters.
LENGTHS = (3, 4)
#: Characters handled at once, which bounds the memory a very long text takes.
STEP = 1 << 20
UNDETERMINED = "und"

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter; made once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def gram_hashes(text: str):
    """Yield 64-bit hashes of the text's n-grams, in pieces.

    Letters are lower-cased and everything else counts as one blank, so grams
    show where words start and end. Grams of over two blanks are left out.
    """
    low = f" {text.lower()} "
    for at in range(0, len(low), STEP):
        codes = np.frombuffer(low[at:at + STEP + max(LENGTHS) - 1].encode("utf-32-le"), dtype=np.uint32)
        letter = _is_letter()[codes]
        codes = np.where(letter, codes, np.uint32(32)).astype(np.uint64)
        for n in LENGTHS:
            count = min(STEP, len(codes) - n + 1)
            if count <= 0:
                continue
            mixed = np.full(count, n, dtype=np.uint64)
            blanks = np.zeros(count, dtype=np.uint8)
            for k in range(n):
                mixed = (mixed ^ codes[k:k + count]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
                blanks += ~letter[k:k + count]
            yield mixed[blanks <= min(2, n - 1)]


@dataclass
class LanguageFilters:
    """One Bloom filter per language, stored bit by bit side by side.

    ``cells[h]`` has a bit for every language whose filter has bit ``h`` set,
    so the AND of an n-gram's cells names all languages that contain it.
    """

    languages: list[str]
    cells: np.ndarray  # (size, words of up to 64 languages)
    false_rate: np.ndarray  # per language, the chance that an unknown n-gram seems contained

    def slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.cells) - 1)
        return hashes & mask, (hashes >> np.uint64(40)) & mask

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of the text's n-grams that it accounts for.

        ``und`` and 0 for null and for texts without a letter. If no language
        knows any n-gram, the first learned language with score 0.
        """
        total, hits = 0, np.zeros(len(self.languages))
        for hashes in gram_hashes(text or ""):
            one, two = self.slots(hashes)
            found = self.cells[one] & self.cells[two]
            width = found.dtype.itemsize * 8
            total += len(hashes)
            hits += [np.count_nonzero(found[:, k // width] & found.dtype.type(1 << k % width))
                     for k in range(len(self.languages))]
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        share = np.clip((hits / total - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def build_filters(samples: dict[str, list[str]], typical: float = 0.25) -> LanguageFilters:
    """Filters from sample texts per language.

    A language's filter gets the n-grams that it uses at least ``typical``
    times as often as the language that uses them most. Languages are ordered
    by name, so equal samples give equal filters.
    """
    languages = sorted(samples)
    rates = []
    for language in languages:
        counts: Counter = Counter()
        for text in samples[language]:
            for hashes in gram_hashes(text):
                values, times = np.unique(hashes, return_counts=True)
                counts.update(dict(zip(values.tolist(), times.tolist())))
        total = max(1, sum(counts.values()))
        rates.append({gram: n / total for gram, n in counts.items()})
    best: dict[int, float] = {}
    for known in rates:
        for gram, rate in known.items():
            best[gram] = max(rate, best.get(gram, 0.0))
    size = 1 << max(16, (16 * max(map(len, rates), default=1)).bit_length())
    kind = next((t for t in (np.uint8, np.uint16, np.uint32) if len(languages) <= t(0).itemsize * 8), np.uint64)
    width = kind(0).itemsize * 8
    filters = LanguageFilters(languages, np.zeros((size, max(1, -(-len(languages) // width))), dtype=kind),
                              np.zeros(len(languages)))
    for k, known in enumerate(rates):
        grams = np.array([g for g, rate in known.items() if rate >= typical * best[g]], dtype=np.uint64)
        for slots in filters.slots(grams):
            filters.cells[slots, k // width] |= kind(1 << k % width)
        filled = np.count_nonzero(filters.cells[:, k // width] & kind(1 << k % width)) / size
        filters.false_rate[k] = filled ** 2
    return filters


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    sample_texts: int = 500) -> LanguageFilters:
    """Fit the filters on a bounded random sample of labelled texts.

    At most about ``sample_texts`` different texts per language are used, whole;
    which ones depends only on the texts, so reruns agree. Copies count once. Rows without a text or a
    language are passed over. No labelled rows give filters that know no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    different = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n"))
    counts = {r["lang"]: max(1, r["n"]) for r in different.collect()}
    if not counts:
        return build_filters({})
    odds = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample_texts / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    samples: dict[str, list[str]] = {}
    for row in rows.where(draw < odds[F.col("lang")]).distinct().collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return build_filters(samples)


def language_udf(docs: DataFrame, filters: LanguageFilters):
    """A column function from a text to ``struct<lang, score>``."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])
    return language
