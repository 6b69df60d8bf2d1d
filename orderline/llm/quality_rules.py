"""Document quality rules whose cutoffs carry a guarantee on how many good documents they reject."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderline.llm.text import with_identity, words_of
from orderline.sources.workspace import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 8  # words in a window that counts as repeated when it comes again
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_upper long, n_marks long"

#: What each rule measures, as a share from 0 to 1; more is worse.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_upper / word_chars",
    "marks": "n_marks / word_chars",
}
FEW_STRATA = 10_000
STEPS = 50  # cutoffs tried per rule: 1, 0.98 ... 0.02

_UPPER = re.compile("[A-Z]")


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of eight that occurs twice or more in the text, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    rank = codes  # equal numbers for equal runs of 1, 2, 4, then 8 words: exact, as no hash is involved
    for step in (1, 2, 4):
        pairs = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1]
    again = np.bincount(rank)[rank] > 1
    if not again.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(again), 1)
    np.add.at(edges, np.flatnonzero(again) + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``FEATURES`` for one text; all 0 for null."""
    text = text or ""
    words = words_of(text)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(_UPPER.findall(text)),
        text.count("!") + text.count("?"),
    )


def measures(text: Column) -> Column:
    """``measure`` of a text column as a struct."""

    @F.pandas_udf(FEATURES)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[x.split()[0] for x in FEATURES.split(", ")], dtype="int64")

    return counts(text)


def binomial_tail(failures: int, n: int, rate: float) -> float:
    """Probability of at most ``failures`` failures in ``n`` trials that fail with ``rate``."""
    if failures >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(rate) + (n - k) * math.log1p(-rate) for k in range(failures + 1)]
    return min(1.0, sum(map(math.exp, logs)))


def choose_cutoff(levels: pd.DataFrame) -> tuple[float, int, int] | None:
    """Cutoff of one rule in one stratum, and the good and bad documents that it rejects, from ``levels(level, good, bad)``.

    Documents are counted by the most lenient step that rejects them.  The
    step that rejects most bad documents net of five times the good ones is
    taken, the more lenient at a tie; none when no bad document would go.
    """
    caught = levels.groupby("level")[["good", "bad"]].sum().reindex(range(STEPS), fill_value=0).cumsum()
    gain = caught.bad - 5 * caught.good
    best = int(gain.to_numpy().argmax())
    return (1 - best / STEPS, int(caught.good[best]), int(caught.bad[best])) if gain[best] > 0 else None


def certified(failures: list[int], total: int, max_rejected: float, error: float) -> int:
    """How many rules can act together so that, with probability ``1 - error``, they reject at most ``max_rejected`` of good documents.

    ``failures[i]`` of ``total`` held-out good documents fail rule ``i`` and
    none before it.  The rules join one by one, and an exact binomial test
    judges the verdict of all so far.  The first failure ends the sequence, so
    that one error budget covers all its tests.
    """
    rejected = 0
    for i, more in enumerate(failures):
        rejected += more
        if not total or binomial_tail(rejected, total, max_rejected) > error:
            return i
    return len(failures)


def _beside(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join the rules of each stratum, which are sent to every task where they are few."""
    return rows.join(F.broadcast(rules) if rules.count() <= FEW_STRATA else rules, "stratum", "left")


def _failed(rules: Column) -> Column:
    """Names of the ``rules`` that a measured text fails, in their order."""
    share = F.create_map(*[part for rule, ratio in RULES.items() for part in (F.lit(rule), F.expr(f"case when n_words > 0 then {ratio} end"))])
    return F.transform(F.filter(rules, lambda r: F.coalesce(F.element_at(share, r["rule"]) >= r["cutoff"], F.lit(False))), lambda r: r["rule"])


def learn_cutoffs(measured: DataFrame, labels: DataFrame, max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """``(stratum, rules array<(rule, cutoff)>)`` from labelled rows.

    One half of them chooses a cutoff per rule and puts the rules in order,
    those that spare good documents first.  The other half certifies, for each
    stratum, the verdict of as many rules as it can; ``error`` is shared by
    all strata (Bonferroni).
    """
    rated = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = measured.join(rated, "doc_id").where("n_words > 0 and not base_failed").withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).withColumn("ok", F.col("quality") == 1).checkpoint()
    level = lambda rule: (F.lit(STEPS) - F.floor(F.expr(RULES[rule]) * STEPS)).cast("int")  # 0: rejected by the most lenient cutoff already
    by_rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.greatest(F.lit(0), level(r)).alias("level")) for r in RULES])).alias("r")
    counts = known.where("not held").select("stratum", "ok", by_rule).groupBy("stratum", "r.rule", "r.level").agg(F.count_if("ok").alias("good"), F.count_if(~F.col("ok")).alias("bad"))

    def select(group: pd.DataFrame) -> pd.DataFrame:
        found = {rule: choose_cutoff(levels) for rule, levels in group.groupby("rule")}
        order = sorted((good, -bad, rule) for rule, (_, good, bad) in ((r, f) for r, f in found.items() if f))
        rows = [(group.stratum.iloc[0], place, rule, found[rule][0]) for place, (*_, rule) in enumerate(order)]
        return pd.DataFrame(rows, columns=["stratum", "place", "rule", "cutoff"], dtype=object)

    chosen = counts.groupBy("stratum").applyInPandas(select, "stratum string, place int, rule string, cutoff double").checkpoint()
    rules = chosen.groupBy("stratum").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "rule", "cutoff"))), lambda r: F.struct(r["rule"].alias("rule"), r["cutoff"].alias("cutoff"))).alias("rules"))
    first = F.get(_failed(F.col("rules")), F.lit(0)).alias("rule")
    tested = _beside(known.where("held and ok"), rules).where("rules is not null").select("stratum", "rules", first).groupBy("stratum", "rules", "rule").agg(F.count(F.lit(1)).alias("n"))
    strata = rules.count()

    @F.pandas_udf("int")
    def accepted(names: pd.Series, failures: pd.Series) -> pd.Series:
        rejected = [{f["rule"]: f["n"] for f in found} for found in failures]
        return pd.Series([certified([r.get(n, 0) for n in rule], sum(r.values()), max_rejected, error / max(strata, 1)) for rule, r in zip(names, rejected)], dtype="int32")

    judged = tested.groupBy("stratum", "rules").agg(F.collect_list(F.struct("rule", "n")).alias("failures"))
    names = F.transform("rules", lambda r: r["rule"])
    return judged.select("stratum", F.slice("rules", F.lit(1), accepted(names, "failures")).alias("rules")).checkpoint()


def assess_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, identity, counts, ``base_failed``, the ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts under twenty words or with over 30 % of their
    words repeated in long windows.  The others are kept unless they reach a
    learned cutoff of their stratum; all its rules together reject at most
    ``max_rejected`` of good documents.  Strata with too few labelled documents
    to certify a cutoff, or with none, reject nothing more.  Null texts have
    no words and fail.  A null stratum is one of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = (
        with_identity(docs, "doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), measures(F.col("text")).alias("m"))
        .select("_id", "_hash", "doc_id", "stratum", "m.*")
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"))
        .checkpoint()
    )
    judged = _beside(measured, learn_cutoffs(measured, labels, max_rejected, error)).withColumn("failed_rules", F.coalesce(_failed(F.col("rules")), F.array().cast("array<string>")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("rules")


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that are rejected; of several texts under one id, or none, each is judged by itself."""
    gone = assess_quality(docs, labels, **options).where("not kept").select("_id", "_hash").distinct()
    rows = with_identity(docs, F.struct(*docs.columns).alias("_row"))
    return rows.join(gone, ["_id", "_hash"], "left_anti").select("_row.*")
