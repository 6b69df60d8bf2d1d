"""Tell the language of a text with Bloom filters over n-grams that hold one bit per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderline.sources.workspace import ensure_checkpoint_dir

SLOTS = 1 << 19  # of the filter, a power of two; each holds one bit per language
PROBES = 3  # slots that an n-gram sets and asks
MIN_RATE = 0.002  # of a language's documents must hold an n-gram of its filter, which bounds the number of such n-grams
MIN_SHARE = 0.3  # of the rate in the language that uses an n-gram most
WORD_BITS = 62  # languages per number of the filter
BLOCK = 1 << 20  # letters looked at a time
UNKNOWN = "und"

_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)  # odd numbers that spread n-grams over the slots, one per probe


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """All runs of three letters in a text's words, with the space before and after a word, as numbers, block by block.

    Case is ignored, and whatever is no letter is a space.  A text without a
    letter has none.
    """
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 32)
    codes = codes[np.append((codes[1:] != 32) | (codes[:-1] != 32), True)].astype(np.uint64)
    for at in range(0, len(codes) - 2, BLOCK):
        first, middle, last = (codes[at + k : at + k + min(BLOCK, len(codes) - 2 - at)] for k in range(3))
        yield (first | middle << np.uint64(21) | last << np.uint64(42))[middle != 32]


def slots_of(grams: np.ndarray, slots: int) -> list[np.ndarray]:
    """The slots that each n-gram sets, one array per probe."""
    return [(grams * np.uint64(f)) >> np.uint64(65 - slots.bit_length()) for f in _FACTORS[:PROBES]]


@dataclass
class LanguageFilter:
    """``bits[word, slot]``: bit ``l % WORD_BITS`` of word ``l // WORD_BITS`` is set where language ``l`` may hold an n-gram of the slot."""

    languages: list[str]
    bits: np.ndarray

    def __post_init__(self):
        fill = np.array([((self.bits[w] >> b) & 1).mean() for w, b in map(self._place, range(len(self.languages)))])
        self.false_rate = fill**PROBES

    @staticmethod
    def _place(language: int) -> tuple[int, int]:
        return divmod(language, WORD_BITS)

    def shares(self, text: str | None) -> np.ndarray | None:
        """Per language the share of the text's n-grams that it holds, less what chance alone would find; None without a letter."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            total += len(grams)
            probes = slots_of(grams, self.bits.shape[1])
            for word, row in enumerate(self.bits):
                held = row[probes[0]]
                for slot in probes[1:]:
                    held = held & row[slot]
                for language in range(word * WORD_BITS, min((word + 1) * WORD_BITS, len(self.languages))):
                    hits[language] += np.count_nonzero(held & (1 << (language % WORD_BITS)))
        if not total:
            return None
        return np.divide(np.maximum(hits / total - self.false_rate, 0), 1 - self.false_rate, out=np.zeros(len(hits)), where=self.false_rate < 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language with the largest share, the more common one at a tie, and its part of all shares."""
        shares = self.shares(text)
        if shares is None or not len(shares):
            return UNKNOWN, 0.0
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / shares.sum()) if shares[best] else 0.0


def _gram_counts(docs: DataFrame) -> DataFrame:
    """``(lang, gram, docs)``: how many of ``docs(lang, text)`` hold each n-gram (very long ones count once per block), added up within each batch before anything is shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang").text:
                distinct = [np.unique(grams) for text in texts for grams in ngrams(text)]
                if distinct:
                    grams, n = np.unique(np.concatenate(distinct), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "docs": n})

    return docs.select("lang", "text").mapInPandas(count, "lang string, gram long, docs long").groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))


def learn_languages(docs: DataFrame, slots: int = SLOTS) -> LanguageFilter:
    """Filter of the languages of ``docs(lang, text)``; rows without either teach nothing.

    An n-gram belongs to every language in which it is frequent, both by
    itself and beside the language that uses it most.  The driver gets one
    number per slot and ``WORD_BITS`` languages, whatever the corpus.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).orderBy(F.desc("size"), "lang").toPandas()
    names = list(sizes.lang)
    if not names:
        return LanguageFilter([], np.zeros((1, slots), np.int64))
    number = docs.sparkSession.createDataFrame([(n, i, int(s)) for i, (n, s) in enumerate(zip(names, sizes["size"]))], "lang string, number int, size long")
    rate = F.col("docs") / F.col("size")
    frequent = _gram_counts(known).join(F.broadcast(number), "lang").where(rate >= MIN_RATE).select("gram", "number", rate.alias("rate"))
    by_gram = frequent.groupBy("gram").agg(F.max("rate").alias("most"), F.collect_list(F.struct("number", "rate")).alias("held"))
    member = by_gram.select("gram", F.explode(F.filter("held", lambda h: h["rate"] >= F.col("most") * MIN_SHARE)).alias("h"))

    @F.pandas_udf("array<long>")
    def places(gram: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(slots_of(gram.to_numpy(np.int64).view(np.uint64), slots), axis=1).astype(np.int64)))

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("h.number") % WORD_BITS)
    word = F.floor(F.col("h.number") / WORD_BITS).cast("int")
    filled = member.select(F.explode(places("gram")).alias("slot"), word.alias("word"), bit.alias("bit")).groupBy("word", "slot").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros((-(-len(names) // WORD_BITS), slots), np.int64)
    bits[filled.word.to_numpy(int), filled.slot.to_numpy(int)] = filled.bits
    return LanguageFilter(names, bits)


def language_of(text: Column, languages: LanguageFilter) -> Column:
    """``(lang, score)`` of a text column."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([languages.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``(doc_id, lang_pred, score)`` per row of ``docs``; ``und`` with score 0 where a text has no letter, or nothing was learned.

    The score is the language's part of what all languages hold of the text:
    1 where no other holds any of its n-grams.  A text none of whose n-grams
    is known gets the most common language with score 0.
    """
    return docs.select("doc_id", language_of(F.col("text"), languages).alias("found")).select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")
