"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of bit masks holds a Bloom filter per language: bit ``l`` of every mask is the
filter of language ``l``. Looking an n-gram up in a few slots and combining the masks with
AND returns all languages that contain it at once. A text's n-grams are counted per
language (a popcount of each bit slice), the expected false positives are taken off, and
the language with the most n-grams left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM_LENGTHS = (3, 4)
#: Characters handled at once; longer texts are read in slices of this size.
SLICE = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PROBES = tuple(np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint32, 0x110000)


def text_slices(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as letter codes, about ``SLICE`` at a time: (rows, start of each, codes).

    Other characters are 0, and a 0 stands before each text and after the last.
    """
    rows, parts, size = [], [], 0

    def joined():
        codes = _letters()[np.frombuffer("\0".join(["", *parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
        starts = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
        return np.array(rows), starts, codes

    for row, text in enumerate(texts):
        text = (text or "").lower()
        for at in range(0, len(text), SLICE):
            part = text[at : at + SLICE + max(GRAM_LENGTHS) - 1]
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= SLICE:
                yield joined()
                rows, parts, size = [], [], 0
    if rows:
        yield joined()


def gram_hashes(codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n-gram starting at each position, and which positions hold one.

    An n-gram may begin or end with a word's edge but does not reach over it.
    """
    size = len(codes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    wide = codes.astype(np.uint64)
    hashes = np.full(size, n, np.uint64)
    for j in range(n):
        hashes = (hashes ^ wide[j : j + size]) * _MIX
        hashes ^= hashes >> np.uint64(29)
    inside = np.ones(size, bool)
    for j in range(1, n - 1):
        inside &= codes[j : j + size] != 0
    return hashes, inside


@dataclass
class LanguageFilters:
    """Languages and their bit-sliced filters, ``masks[word, slot]`` for 64 languages a word."""

    languages: list[str]
    masks: np.ndarray
    false_positive: np.ndarray
    fallback: str | None

    @classmethod
    def build(cls, languages: list[str], hashes: np.ndarray, language: np.ndarray, fallback: str | None) -> LanguageFilters:
        bits = max(10, int(np.ceil(np.log2(8 * len(hashes) + 1))))
        masks = np.zeros((max(1, -(-len(languages) // 64)), 1 << bits), np.uint64)
        bit = np.uint64(1) << (language % 64).astype(np.uint64)
        for probe in _PROBES:
            np.bitwise_or.at(masks, (language // 64, (hashes * probe) >> np.uint64(64 - bits)), bit)
        filled = np.array([np.mean(masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))])
        return cls(languages, masks, filled ** len(_PROBES), fallback)

    def containing(self, hashes: np.ndarray, word: int) -> np.ndarray:
        """For each n-gram, the mask of languages that contain it."""
        table = self.masks[word]
        shift = np.uint64(64 - int(np.log2(len(table))))
        found = table[(hashes * _PROBES[0]) >> shift]
        for probe in _PROBES[1:]:
            found &= table[(hashes * probe) >> shift]
        return found

    def decide(self, texts: list[str | None]) -> tuple[list[str | None], np.ndarray]:
        """Best language of each text and the share of its n-grams that the language contains."""
        hits = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for rows, starts, codes in text_slices(texts):
            for n in GRAM_LENGTHS:
                hashes, inside = gram_hashes(codes, n)
                if not len(hashes):
                    continue
                firsts = np.minimum(starts, len(hashes) - 1)
                np.add.at(total, rows, np.add.reduceat(inside, firsts, dtype=np.int64))
                for word in range(len(self.masks)):
                    found = self.containing(hashes, word)
                    found[~inside] = 0
                    for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                        there = (found >> np.uint64(i % 64)).astype(np.uint8) & 1
                        np.add.at(hits[:, i], rows, np.add.reduceat(there, firsts, dtype=np.int64))
        true = np.maximum(0, hits - total[:, None] * self.false_positive) / (1 - self.false_positive + 1e-12)
        if not self.languages:
            return [self.fallback] * len(texts), np.zeros(len(texts))
        best = true.argmax(1)
        score = np.minimum(1, true.max(1) / np.maximum(1, total))
        return [self.languages[b] if s > 0 else self.fallback for b, s in zip(best, score)], score


def fit_language_filters(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 4000,
    min_count: int = 3,
    min_rate: float = 0.3,
    id_col: str = "doc_id",
) -> LanguageFilters:
    """Learn the filters from labelled texts.

    At most about ``rows_per_language`` texts of each language are read, chosen by a hash of
    id and text, so that copies of a text are not all in or all out; rows without a language or text are left out. A language contains an n-gram
    that it shows at least ``min_count`` times and at ``min_rate`` or more of the rate of the
    language that uses it most, so passages in another language do no harm.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilters.build([], np.zeros(0, np.uint64), np.zeros(0, np.int64), None)
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, rows_per_language / counts[l]))])
    number = F.create_map(*[F.lit(x) for i, l in enumerate(languages) for x in (l, i)])
    sample = known.filter(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.asarray(batch.column(1))
            texts = batch.column(0).to_pylist()
            for language in np.unique(lang):
                for _, _, codes in text_slices([texts[i] for i in np.flatnonzero(lang == language)]):
                    for n in GRAM_LENGTHS:
                        hashes, inside = gram_hashes(codes, n)
                        gram, count = np.unique(hashes[inside], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(gram), language, np.int32)), pa.array(gram.view(np.int64)), pa.array(count)],
                            names=["language", "gram", "n"],
                        )

    found = (
        sample.select("text", number[F.col("lang")].cast("int").alias("language"))
        .mapInArrow(grams, "language int, gram bigint, n bigint")
        .groupBy("gram", "language")
        .agg(F.sum("n").alias("n"))
    )
    # Bounded by the sample: one row per n-gram and language in it that occurs often enough.
    table: pd.DataFrame = found.filter(F.col("n") >= min_count).toPandas()
    rate = table["n"] / table.groupby("language")["n"].transform("sum")
    table = table[rate >= min_rate * rate.groupby(table["gram"]).transform("max")]
    return LanguageFilters.build(
        languages,
        table["gram"].to_numpy(np.int64).view(np.uint64),
        table["language"].to_numpy(np.int64),
        max(languages, key=lambda l: counts[l]),
    )


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text", undetermined: str = "und"
) -> DataFrame:
    """``docs`` with two more columns, ``lang_pred`` and ``score`` (0 to 1).

    The score is the share of the text's n-grams that the language contains. A null text or
    one without any letter is ``und`` with score 0; a text with letters but no known n-gram
    takes the most frequent language with score 0. Columns of ``docs`` that have these two
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def decide(texts: pd.Series) -> pd.DataFrame:
        lang, score = shared.value.decide(texts.tolist())
        return pd.DataFrame({"lang": lang, "score": score})

    has_letter: Column = F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False))
    keep = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    guessed = docs.select(
        F.struct("*").alias("row"), has_letter.alias("has_letter"), decide(F.col(text_col).cast("string")).alias("guess")
    )
    return guessed.select(
        *keep,
        F.when(F.col("has_letter"), F.coalesce("guess.lang", F.lit(undetermined))).otherwise(undetermined).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("guess.score")).otherwise(0.0).alias("score"),
    )
