"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text."""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderline.llm.text import words_of
from orderline.sources.workspace import ensure_checkpoint_dir

SAMPLE_ROWS = 20_000  # labelled documents that the lexicon is learned from, at most
MIN_DOCS = 3  # labelled documents that an entry must occur in
MIN_LOG_ODDS = 2.0
MIN_EVIDENCE = 16.0  # log-likelihood by which an entry must beat chance; chance alone reaches it once in ten million entries
MIN_CLEAN_ODDS = 1.0  # log of how many times as often clean texts as toxic ones must use a harmless phrase
STEM_LETTERS = range(4, 9)

#: Characters drawn like Latin letters, and digits and signs used in their place.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}


def _folding() -> dict[int, str]:
    """Letters without their accents, full-width ones as plain; every other sign of the Latin blocks is a space.  ``l`` and ``i`` are one, as 1 stands for both."""
    table = {}
    for code in [*range(0x250), *range(0xFF01, 0xFF5F)]:
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        base = LOOKALIKES.get(base, base)
        table[code] = base if base.isalpha() else " "
    table |= {ord(k): v for k, v in LOOKALIKES.items()} | {ord(k.upper()): v for k, v in LOOKALIKES.items()}
    table |= dict.fromkeys([0x200B, 0x200C, 0x200D, 0xFEFF, 0xAD], "")  # invisible characters inside words
    return {k: "l" if v == "i" else v for k, v in table.items()}


FOLDING = _folding()


def fold(text: str | None) -> str:
    """Text as the lexicon sees it, a space at either end."""
    return f" {text.translate(FOLDING)} " if text else " "


@dataclass
class Lexicon:
    """Weighted entries (`` stem`` or `` word ``, folded), phrases in which an entry is harmless, and how weight per length and in all become a score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    slopes: tuple[float, float] = (0.0, 0.0)
    offset: float = -4.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        found.make_automaton()
        return found


def weigh(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight of the entries in a text, per hundred words and in all.

    A word counts once, with its heaviest entry, and not at all inside an
    exception phrase.
    """
    folded, words = fold(text), {}
    if not len(automaton):
        return 0.0, 0.0
    harmless = []
    for end, (n, weight) in automaton.iter(folded):
        at = end - n + 1
        if weight:
            words[at] = max(weight, words.get(at, 0.0))
        else:
            harmless.append((at, end))
    for start, end in harmless:
        for at in range(start, end):
            words.pop(at, None)
    total = sum(words.values())
    return (100 * total / len(folded.split()), total) if total else (0.0, 0.0)


def folded_words(text: Column) -> Column:
    """Distinct words of each text, folded."""

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(fold(t).split())) for t in texts], dtype=object)

    return words(text)


def sketch(text: Column) -> Column:
    """Smallest hash of a text's word triples, which near copies mostly share."""

    @F.pandas_udf("long")
    def smallest(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> int:
            words = words_of(text)
            codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
            mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:] if len(codes) > 2 else codes
            return int(mixed.min() >> np.uint64(1)) if len(mixed) else 0

        return pd.Series([of(t) for t in texts], dtype="int64")

    return smallest(text)


def choose_entries(counts: pd.DataFrame, toxic_docs: int, clean_docs: int) -> dict[str, float]:
    """Entries with their log-odds from ``counts(entry, toxic, clean)``.

    Where a longer entry is found in nearly as many toxic documents as a
    shorter one it begins with, the longer one is kept, as it says more.
    """
    odds = np.log((counts.toxic + 0.5) / (toxic_docs + 1)) - np.log((counts.clean + 0.5) / (clean_docs + 1))
    seen, base = counts.toxic + counts.clean, toxic_docs / (toxic_docs + clean_docs)
    evidence = counts.toxic * np.log(counts.toxic / seen / base) + counts.clean * np.log(np.maximum(counts.clean, 1) / seen / (1 - base))
    strong = counts.assign(odds=odds)[(odds >= MIN_LOG_ODDS) & (evidence >= MIN_EVIDENCE)]
    by = dict(zip(strong.entry, strong.toxic))
    longer = Counter()
    for entry, n in by.items():
        for k in range(1, len(entry)):
            longer[entry[:k]] = max(longer[entry[:k]], n)
    kept = strong[np.array([longer[e] < 0.9 * n for e, n in zip(strong.entry, strong.toxic)], bool)]
    return dict(zip(kept.entry, kept.odds.round(4)))


def fit_score(density: np.ndarray, total: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Slopes and offset of a ridge logistic regression on the logarithms of both weights."""
    x = np.column_stack([np.log1p(density), np.log1p(total), np.ones(len(density))])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.05 * np.eye(3), x.T @ (toxic - p) - 0.05 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, beta))


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Lexicon from the texts that ``labels(doc_id, toxic)`` marks, ``sample_rows`` of them at most, drawn by a hash of the id; near copies count once.

    Without both toxic and clean texts the lexicon is empty and every score low.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", (F.col("toxic") == 1).alias("toxic"), sketch(F.col("text")).alias("sketch")).dropDuplicates(["sketch"]).checkpoint()
    n_toxic, n_clean = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n_toxic or not n_clean:
        return Lexicon()
    tally = [F.sum(F.col("toxic").cast("long")).alias("toxic"), F.sum((~F.col("toxic")).cast("long")).alias("clean")]
    words = texts.select("toxic", F.explode(folded_words(F.col("text"))).alias("word")).groupBy("word").agg(*tally)
    stems = [F.when(F.length("word") > k, F.concat(F.lit(" "), F.substring("word", 1, k))) for k in STEM_LETTERS]
    entry = F.explode(F.array_compact(F.array(F.concat(F.lit(" "), "word", F.lit(" ")), *stems))).alias("entry")
    entries = words.select(entry, "toxic", "clean").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= MIN_DOCS)
    seen, base = F.col("toxic") + F.col("clean"), n_toxic / (n_toxic + n_clean)
    evidence = F.col("toxic") * F.log(F.col("toxic") / seen / base) + F.col("clean") * F.log(F.greatest("clean", F.lit(1)) / seen / (1 - base))
    top = entries.where(evidence >= MIN_EVIDENCE).orderBy("entry").toPandas()  # few words of a bounded sample can have such evidence
    lexicon = Lexicon(choose_entries(top, n_toxic, n_clean))
    lexicon.exceptions = learn_exceptions(texts, lexicon, n_toxic, n_clean)
    rated = texts.select("toxic", toxic_weight(F.col("text"), lexicon).alias("w")).select("toxic", "w.*").toPandas()
    *slopes, lexicon.offset = fit_score(rated.density.to_numpy(), rated.total.to_numpy(), rated.toxic.to_numpy(float))
    lexicon.slopes = tuple(slopes)
    return lexicon


def learn_exceptions(texts: DataFrame, lexicon: Lexicon, toxic_docs: int, clean_docs: int) -> list[str]:
    """Pairs of words, one of them an entry, that several clean ``texts(text, toxic)`` use, and clean ones clearly more often than toxic ones."""
    found = lexicon.automaton()

    @F.pandas_udf("array<string>")
    def phrases(texts: pd.Series) -> pd.Series:
        def of(text: str) -> list[str]:
            folded = fold(text)
            pairs = set()
            for end, (n, _) in found.iter(folded) if len(found) else ():
                at = end - n + 1
                pairs.add(" ".join(folded[at:].split(maxsplit=2)[:2]))
                pairs.add(" ".join([*folded[:at].rsplit(maxsplit=1)[-1:], *folded[at:].split(maxsplit=1)[:1]]))
            return sorted(p for p in pairs if " " in p)

        return pd.Series([of(t) for t in texts], dtype=object)

    counts = texts.select("toxic", F.explode(phrases("text")).alias("phrase")).groupBy("phrase").agg(F.count_if(~F.col("toxic")).alias("clean"), F.count_if("toxic").alias("toxic"))
    odds = F.log((F.col("clean") + 0.5) / F.lit(clean_docs + 1)) - F.log((F.col("toxic") + 0.5) / F.lit(toxic_docs + 1))
    harmless = counts.where((F.col("clean") >= MIN_DOCS) & (odds >= MIN_CLEAN_ODDS))
    return [r.phrase for r in harmless.orderBy(F.desc("clean"), "phrase").collect()]


def toxic_weight(text: Column, lexicon: Lexicon) -> Column:
    """``weigh`` of a text column, as a struct."""

    @F.pandas_udf("density double, total double")
    def weights(texts: pd.Series) -> pd.DataFrame:
        found = lexicon.automaton()
        return pd.DataFrame([weigh(t, found) for t in texts], columns=["density", "total"], dtype=float)

    return weights(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, density, total, score)`` per row; null and empty texts weigh 0."""
    rated = docs.select("doc_id", toxic_weight(F.col("text"), lexicon).alias("w")).select("doc_id", "w.density", "w.total")
    by_density, by_total = map(F.lit, lexicon.slopes)
    return rated.withColumn("score", 1 / (1 + F.exp(-(by_density * F.log1p("density") + by_total * F.log1p("total") + F.lit(lexicon.offset)))))
