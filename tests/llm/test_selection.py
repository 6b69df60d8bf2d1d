"""Quality rules, toxicity, mixing, resampling and URL lists."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from orderline.llm import mixing, packing, quality_rules, toxicity
from orderline.llm.queries import word_tokenizer_path
from orderline.llm.url_filters import judge_captures


def repeated(words: list[bytes]) -> int:
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    return len({j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)})


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(3)
    for n in (0, 7, 8, 9, 16, 200):
        for letters in ("a", "ab", "abc"):
            words = [rng.choice(letters).encode() for _ in range(n)]
            assert quality_rules.repeated_words(words) == repeated(words)


def test_binomial_tail_is_exact():
    assert quality_rules.binomial_tail(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality_rules.binomial_tail(2, 3, 0.5) == pytest.approx(7 / 8)


def test_exception_phrases_do_not_count():
    lexicon = toxicity.Lexicon({" clown ": 3.0}, ["clown flsh"])
    found = lexicon.automaton()
    assert toxicity.weigh("a clown fish", found) == (0.0, 0.0)
    assert toxicity.weigh("you C1OWN", found)[1] == 3.0
    assert toxicity.weigh(None, found) == (0.0, 0.0)


def test_rounding_keeps_the_weighted_sum():
    rng = np.random.default_rng(1)
    size, part = rng.integers(1, 50, 400).astype(float), rng.random(400)
    rounded = mixing._pivot(size, part, 3)
    assert ((rounded > 0) & (rounded < 1)).sum() <= 1
    assert (size * rounded).sum() == pytest.approx((size * part).sum())


def test_captures_meet_the_entries_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    entries = [("Bad.example", "block", day(5)), ("bad.example", "remove", day(10)), ("bad.example/ok", "allow", day(1)), ("x.org", "block", None), (None, "block", day(1))]
    captures = [(1, "http://a.bad.example/p", day(4)), (2, "http://a.bad.example/p", day(5)), (3, "http://A.BAD.example:80/p?q", day(9)), (4, "http://bad.example/", day(10)),
                (5, "http://bad.example/ok/1", day(6)), (6, "http://notbad.example/", day(6)), (7, None, day(6)), (8, "junk", day(6)), (9, "http://a.bad.example/p", None), (2, "http://a.bad.example/p", day(5))]
    found = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at date"), spark.createDataFrame(entries, "list_key string, action string, listed_at date")).collect()
    assert len(found) == len(captures)
    assert {r.page_id for r in found if not r.kept} == {2, 3}
    assert {r.page_id: r.action for r in found}[5] == "allow"


def test_folders_of_entries_keep_their_case(spark):
    day = dt.date(2024, 1, 1)
    entries = spark.createDataFrame([("Example.com/Ads", "block", day)], "list_key string, action string, listed_at date")
    urls = ["http://example.com/Ads/x", "http://EXAMPLE.com/Ads", "http://example.com/ads/x"]
    found = judge_captures(spark.createDataFrame([(i, u, day) for i, u in enumerate(urls)], "page_id long, url string, fetched_at date"), entries)
    assert {r.page_id: r.list_key for r in found.collect()} == {0: "example.com/Ads", 1: "example.com/Ads", 2: None}


def test_rules_are_certified_together():
    assert quality_rules.certified([0, 0, 0], 1_000, 0.02, 0.05) == 3
    assert quality_rules.certified([6, 6, 0], 1_000, 0.02, 0.05) == 3  # 12 of 1,000 are certain to stay under 2 %
    assert quality_rules.certified([6, 9, 0], 1_000, 0.02, 0.05) == 1  # 15 are not, though each rule by itself would pass
    assert quality_rules.certified([0], 100, 0.02, 0.05) == 0 == quality_rules.certified([0], 0, 0.02, 0.05)


def test_ids_stay_exact_beside_missing_ones(spark):
    ids = [2**60 + 1, 2**60 + 3, None, -(2**62) - 1]
    table = spark.createDataFrame([(i, "some words here", "a") for i in ids], "doc_id long, text string, source string")
    assert {r.doc_id for r in mixing.mix_sources(table).collect()} == set(ids)
    pieces = packing.pack_documents(table, word_tokenizer_path())
    assert {r.doc_id for r in pieces.collect()} == set(ids)
