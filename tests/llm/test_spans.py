"""Secrets and personal data against plain regular expressions in Python."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from orderline.llm import personal_data, secrets
from orderline.llm.spans import SPANS, clear_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def secrets_of(text: str) -> list[str]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)]


def passes_luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def personal_of(text: str) -> set[str]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)] if "@" in text else []
    found += [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [f"card:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [f"phone:{m.start()}:{m.end()}" for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return set(found)


def test_models_find_random_strings_and_leave_names(spark):
    # invented keys: the models learn from those after a known word, and are tried on bare ones of other values
    rng = random.Random(12)
    key = lambda size: "".join(rng.choices("0123456789abcdef", k=size))
    names = ["international_organisation_of_measurement", "understandingtogether", "quarterly-report-2024-final-version"]
    texts = [f"password={key(40)} the {' and '.join(names)}" for _ in range(300)]
    bare = [key(rng.randint(20, 31)) for _ in range(100)]
    texts += [f"bare {k} next to an internationalorganisationofmeasurement" for k in bare]
    found = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.select("row.*", F.array_except("spans", "known").alias("added")).orderBy("doc_id").collect()
    assert [[r.text[s.start : s.end] for s in r.added] for r in rows] == [[]] * 300 + [[k] for k in bare]


def test_models_find_short_keys_beside_long_words(spark):
    # invented keys of 16 to 19 letters and digits; the models learn from others after a known word
    rng = random.Random(13)
    key = lambda size: "".join(rng.choices("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=size))
    word = lambda: "".join(rng.choices("con ter na tion al ment re pre dis in ver sal ly ing er able ous ful ness ship com mu ni ca".split(), k=7))
    names = lambda: [word(), word().title(), f"{word()}_{word()}".upper(), f"{rng.randint(2000, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}/{rng.randint(1000, 9999)}"]
    texts = [f"password={key(40)} the {' and '.join(names())}" for _ in range(300)]
    bare = [key(rng.randint(16, 19)) for _ in range(100)]
    texts += [f"bare {k} next to {' or '.join(names())}" for k in bare]
    found = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.select("row.*", F.array_except("spans", "known").alias("added")).orderBy("doc_id").collect()
    added = [[r.text[s.start : s.end] for s in r.added] for r in rows]
    assert added[:300] == [[]] * 300 and all(a in ([], [k]) for a, k in zip(added[300:], bare))
    assert sum(map(len, added)) >= 95


def test_trees_add_what_no_fixed_format_confirms(spark):
    # invented people: the trees learn from the first 300 rows, and are tried on formats that only the others have
    rng = random.Random(14)
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    name = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))
    other = lambda: rng.choice([f"on {rng.randint(2000, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", f"order {rng.randint(10**7, 10**9)}", f"value {rng.randint(1, 99)}.{rng.randint(10**6, 10**7)}"])
    texts = [f"please call +1 {number()} or write to {name()}.{name()}@{name()}.example.com, {other()} and {other()} it was" for _ in range(300)]
    tried = [rng.choice([number(), f"1 {number()}", f"{name()} (at) {name()}.example.org", f"{name()}[at]{name()}[dot]example[dot]org"]) for _ in range(600)]
    texts += [f"please call {value} now, {other()} and {other()} it was" for value in tried]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.select("row.*", F.array_except("spans", "known").alias("added")).orderBy("doc_id").collect()
    added = [[r.text[s.start : s.end] for s in r.added] for r in rows]
    right = sum(value in spans for value, spans in zip(tried, added[300:]))
    assert right >= 570 and sum(map(len, added)) - right <= 6


def test_cutoff_keeps_precision():
    held = [(i / 100, i >= 40) for i in range(200)]
    assert 0.3 < personal_data.calibrated_cutoff(held, 0.95) < 0.41
    assert personal_data.calibrated_cutoff([(1.0, False)], 0.5) == float("inf")
    assert personal_data.calibrated_cutoff([(2.0, True)] * 200 + [(1.0, False)] * 50, 0.95) == 2.0
    assert personal_data.calibrated_cutoff([(2.0, True), (1.0, False)], 0.95, [200, 50]) == 2.0


def test_spans_are_compared_in_one_sweep(spark):
    rng = random.Random(15)
    rows = []
    for i in range(200):
        make = lambda n: [(a, a + rng.randint(1, 9), "v") for a in (rng.randint(0, 60 * n) for _ in range(n))]
        rows.append((i, make(rng.choice([0, 1, 5, 300])), make(rng.choice([0, 1, 4, 290]))))
    found = spark.createDataFrame(rows, f"id int, own {SPANS}, others {SPANS}").select("id", clear_of(F.col("own"), F.col("others")).alias("free")).collect()
    for r in found:
        _, own, others = rows[r.id]
        assert sorted((s.start, s.end) for s in r.free) == sorted((a, b) for a, b, _ in own if not any(c < b and a < d for c, d, _ in others))


def test_time_grows_with_the_length_of_a_text(spark):
    """A made-up megabyte with 10,000 keys and addresses takes seconds, and is masked whole."""
    rng = random.Random(16)
    line = lambda i: f"é password={i:05d}{rng.getrandbits(80):020x} mail me{i}@shop.example.org, call +1 264 555 {i % 10_000:04d} or {rng.getrandbits(90):023x} now"
    text = " ".join(line(i) for i in range(10_000))
    table = spark.createDataFrame([(1, text), (2, text[:2_000])], "doc_id long, text string")
    begun = time.monotonic()
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(table).collect()}
    assert masked[1].count(secrets.MASK) >= 10_000 and "password" not in masked[1] and masked[1].count("é") == 10_000
    hidden = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert hidden[1].count("[PERSONAL]") >= 20_000 and "example" not in hidden[1]
    assert time.monotonic() - begun < 120
