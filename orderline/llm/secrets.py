"""Credentials in texts: fixed formats, and strings that look random to character Markov models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderline.llm.spans import SPANS, clear_of, masked, matches, of_kind

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
MIN_VALUE = 8

#: Unbroken strings long enough to hold a key; the models judge them.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}+"
#: Ordinary identifiers and words, from which the models learn how names are spelled.
IDENTIFIER = r"[A-Za-z0-9+/_=-]{12,}+"
#: Strings of letters and digits: any may be a key of unknown format, so they teach neither model.
UNLABELLED = r"[A-Za-z][^A-Za-z0-9]*[0-9]|[0-9][^A-Za-z0-9]*[A-Za-z]"
FIRST_CODE, CODES = 43, 80  # '+' to 'z', the characters of the two patterns

MASK = "[SECRET]"


def known_secrets(text: Column) -> dict[str, Column]:
    """Spans of the fixed formats by kind; the value is the secret itself."""
    assigned = F.filter(matches(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= MIN_VALUE)
    return {"assign": assigned, "access": matches(text, ACCESS), "hex": matches(text, HEX)}


def labelled_samples(docs: DataFrame) -> DataFrame:
    """``(token, random, n)`` with every string of ``docs`` known to be a secret, and every other long identifier that can't be a key."""
    text = F.coalesce(F.col("text"), F.lit(""))
    known = docs.select(text.alias("text"), F.concat(*known_secrets(text).values()).alias("known"))
    values = F.transform("known", lambda s: F.struct(s["value"].alias("token"), F.lit(True).alias("random")))
    strings = F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))
    names = F.transform(F.filter(strings, lambda t: ~t.rlike(UNLABELLED) & ~F.exists("known", lambda s: s["value"].contains(t) | t.contains(s["value"]))), lambda t: F.struct(t.alias("token"), F.lit(False).alias("random")))
    return known.select(F.explode(F.concat(values, names)).alias("s")).groupBy("s.token", "s.random").agg(F.count(F.lit(1)).alias("n"))


def train_markov(samples: DataFrame) -> list[float] | None:
    """Log-likelihood ratio, random over ordinary, of each pair of following characters.

    ``samples(token, random, n)`` are distinct strings; how often one occurs
    does not count, so that copies do not shape a model.  The result has one
    number per pair of the ``CODES`` characters, whatever the corpus.  None
    where either kind has no sample.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, F.lit(2)))
    rows = samples.where(F.length("token") > 1).select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {True: {}, False: {}}
    for r in rows:
        a, b = (ord(c) - FIRST_CODE for c in r.pair)
        if 0 <= a < CODES and 0 <= b < CODES:
            counts[r.random][a, b] = r.n
    if not counts[True] or not counts[False]:
        return None
    logs = {}
    for kind, seen in counts.items():
        starts = [0] * CODES
        for (a, _), n in seen.items():
            starts[a] += n
        logs[kind] = lambda a, b, seen=seen, starts=starts: math.log((seen.get((a, b), 0) + 0.5) / (starts[a] + 0.5 * CODES))
    return [round(logs[True](a, b) - logs[False](a, b), 4) for a in range(CODES) for b in range(CODES)]


def likelihood_ratio(token: Column, model: list[float]) -> Column:
    """Sum of the model's ratios over the pairs of a token."""
    table = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")
    codes = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.ascii(c) - FIRST_CODE)
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(0))), F.slice(codes, F.lit(2), F.greatest(F.size(codes) - 1, F.lit(0))), lambda a, b: F.get(table, a * CODES + b))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)


def random_strings(text: Column, known: Column, model: list[float] | None, min_ratio: float) -> Column:
    """Spans of strings outside ``known`` spans whose log-likelihood ratio reaches ``min_ratio``."""
    if model is None:
        return F.array().cast(SPANS)
    return F.filter(clear_of(matches(text, CANDIDATE), known), lambda s: likelihood_ratio(s["value"], model) >= min_ratio)


def scan_secrets(docs: DataFrame, min_ratio: float = 12.0) -> DataFrame:
    """Columns of ``docs`` in a struct ``row``, and the secrets of each text.

    ``known`` maps nothing but the fixed formats, ``spans`` adds the strings
    that the models, trained on this table, take for random; both are sorted
    ``(start, kind, end)``.  Null texts have none.  Everything runs in column
    functions on the row itself, so neither long texts nor frequent ones
    gather anywhere.
    """
    model = train_markov(labelled_samples(docs))
    ranked = [of_kind(spans, i) for i, spans in enumerate(known_secrets(F.col("_text")).values())]
    found = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("text"), F.lit("")).alias("_text")).withColumn("known", F.array_sort(F.concat(*ranked)))
    added = of_kind(random_strings(F.col("_text"), F.col("known"), model, min_ratio), len(ranked))
    return found.select("row", "known", F.array_sort(F.concat("known", added)).alias("spans"))


def mask_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every secret replaced; ``n_chars``, where it is there, follows the new text."""
    found = scan_secrets(docs, **options)
    text = F.when(F.size("spans") > 0, masked(F.col("row.text"), F.col("spans"), MASK)).otherwise(F.col("row.text"))
    clean = found.select("row", text.alias("new"))
    changed = {"text": F.col("new"), "n_chars": F.when(F.col("new").eqNullSafe(F.col("row.text")), F.col("row.n_chars")).otherwise(F.length("new")) if "n_chars" in docs.columns else None}
    return clean.select(*[(changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns])
