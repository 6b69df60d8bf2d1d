"""Conversation repair against a plain shortest path, whitening against numpy, language filters on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderline.llm import conversations, languages, whitening

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
AFTER_NEW = {0: 2, 1: 2, 2: 3, 3: 2}


def plain_audit(turns: str) -> tuple[int, str]:
    """Cheapest edits by relaxing every place in turn, from the first to the last."""
    best = [{0: (0, "")}] + [{} for _ in range(len(turns) // 2)]

    def offer(at, state, cost, audit):
        best[at][state] = min(best[at].get(state, (cost, audit)), (cost, audit))

    for at in range(len(best)):
        for _ in range(4):
            for state, (cost, audit) in list(best[at].items()):
                offer(at, AFTER_NEW[state], cost + 3, audit + "I")
        if at + 1 == len(best):
            break
        initial, fault = turns[2 * at : 2 * at + 2]
        for state, (cost, audit) in best[at].items():
            offer(at + 1, state, cost + 4, audit + "D")
            if fault != "d":
                cut = 3 * (fault == "t")
                offer(at + 1, AFTER_NEW[state], cost + 3 + cut, audit + "R")
                if (state, initial) in NEXT:
                    offer(at + 1, NEXT[state, initial], cost + cut, audit + "K")
    return min(best[-1][state] for state in (0, 3) if state in best[-1])


def test_searches_from_both_ends_equal_a_plain_one():
    rng = random.Random(1)
    for _ in range(3_000):
        turns = "".join(rng.choice("suuaaao") + rng.choice("....td") for _ in range(rng.randint(0, 12)))
        assert conversations.cheapest_audit(turns, 0, conversations.ENDS) == plain_audit(turns)
        size = 2 * rng.randint(1, 4)
        cut = [turns[i : i + size] for i in range(0, len(turns), size)] or [""]
        cost, _, audits = conversations.join_routes([conversations.routes(piece, i == 0, i == len(cut) - 1) for i, piece in enumerate(cut)])
        assert (cost, "".join(audits)) == plain_audit(turns)


TURNS = "conv_id long, turn long, role string, text string, piece string, key long"  # the last two clash with names used inside


def test_odd_conversations(spark):
    # made-up turns: blank, repeated, cut off, without role, text, number or id
    rows = [
        (1, None, "user", "Early?"), (1, 0, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (1, 3, None, None),
        (2, 1, "assistant", "Alone"), (None, 5, "user", "Who?"), (None, 5, "assistant", "Me!"),
    ]
    summary, repaired = conversations.repair_conversations(spark.createDataFrame([(*r, "x", 9) for r in rows], TURNS))
    assert {tuple(r) for r in summary.collect()} == {(1, 2, 1, 1, 0, 2, 8, "KKDD"), (2, 0, 0, 0, 1, 0, 4, "D"), (None, 0, 0, 0, 0, 0, 6, "IKKI")}
    kept = {}
    for r in repaired.orderBy("position").collect():
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    assert kept[1] == [("user", "Early?"), ("assistant", "Yes.")] and 2 not in kept
    nothing = spark.createDataFrame([], TURNS)
    assert [df.count() for df in conversations.repair_conversations(nothing)] == [0, 0]


def test_long_conversation_is_repaired_in_pieces(spark):
    rng = random.Random(2)
    rows = [(7, i, rng.choice(["system", "user", "assistant", "assistant"]), f"Made-up line {i}{rng.choice(['.', '.', ''])}") for i in range(3_000)]
    summary, repaired = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    letters = "".join(r[2][0] + (".t"[not r[3].endswith(".")]) for r in rows)
    found = summary.first()
    assert (found.cost, found.audit) == plain_audit(letters)
    turns = repaired.orderBy("position").collect()
    state = 0
    for t in turns:
        state = NEXT[state, t.role[0]]
    assert state == 3 and len(turns) == len(found.audit) - found.audit.count("D")
    old = iter(r[3] for r, edit in zip(rows, found.audit.replace("I", "")) if edit != "D")
    assert [t.text for t in turns] == ["" if t.edit == "I" else next(old) for t in turns]
    assert conversations.conversation_hashes(repaired).count() == 1


VECTORS = "vec_id long, embedding array<float>, x string"


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) + 3).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)] + [(0, data[0].tolist(), None)] * 50  # copies must not count
    rows += [(900, None, None), (901, [1.0, None] + [0.0] * 4, None), (902, [float("nan")] * 6, None), (903, [float("inf")] * 6, None)]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS)).toPandas()
    x = np.floor(256 * data.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert set(found.n) == {len(fit)} and len(found) == 4 * 450 and found.identity_error.max() < 1e-9
    for k in range(4):
        part = found[found.component == k + 1].drop_duplicates("vec_id").set_index("vec_id").sort_index()
        expected = (x - fit.mean(axis=0)) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(np.abs(part.whitened), np.abs(expected), atol=1e-9)
        assert np.allclose(part.explained, values[-1 - k] / values.sum())
        assert [int(d) for d in part.deviation] == [int(((len(fit) * v - fit.sum(axis=0)) ** 2).sum()) for v in x]


def test_whitening_of_odd_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0], None) for i in range(3)], VECTORS)).collect()
    assert len(same) == 6 and all((r.n, r.deviation, r.whitened, r.explained) == (1, 0, 0.0, 0.0) for r in same)
    mixed = whitening.whiten(spark.createDataFrame([(1, [1.0], None), (2, [1.0, 0.0], None), (3, [3.0, 5.0], None)], VECTORS)).collect()
    assert {r.n for r in mixed} == {2}  # a short vector ends in zeros
    huge = whitening.whiten(spark.createDataFrame([(1, [1e12, 0.0], None), (2, [-1e12, 1.0], None), (3, [5e11, 7.0], None)], VECTORS)).toPandas()
    x = [[int(np.floor(256 * np.float64(np.float32(c)))) for c in v] for v in ([1e12, 0], [-1e12, 1], [5e11, 7])]
    sums = [sum(c) for c in zip(*x)]
    assert [int(d) for d in huge[huge.component == 1].sort_values("vec_id").deviation] == [sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for v in x]


@pytest.fixture(scope="module")
def invented():
    """Words of three invented languages that share some of their syllables."""
    common = ["an", "er", "la"]
    own = {"aa": ["tho", "ing", "sh", "wha"], "bb": ["eux", "oui", "que", "é"], "cc": ["sch", "ung", "keit", "ö"]}
    rng = random.Random(5)

    def text(lang: str, words: int) -> str:
        return " ".join("".join(rng.choices(common + own[lang], k=rng.randint(2, 4))) for _ in range(words)).capitalize() + "."

    return text


def test_languages_of_held_out_texts(spark, invented):
    rng = random.Random(6)
    rows = [(i, lang, invented(lang, rng.randint(8, 60))) for i, lang in enumerate(rng.choices(["aa", "aa", "aa", "bb", "cc"], k=900))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    found = languages.identify_languages(docs.where("doc_id >= 600"), languages.learn_languages(docs.where("doc_id < 600"))).collect()
    truth = {r[0]: r[1] for r in rows}
    assert len(found) == 300 and sum(truth[r.doc_id] == r.lang_pred for r in found) >= 298
    assert all(0 <= r.score <= 1 for r in found)


def test_many_languages_and_false_hits():
    names = [f"l{i}" for i in range(130)]
    bits = np.zeros((3, 1 << 12), np.int64)
    for i in range(130):
        grams = np.concatenate(list(languages.ngrams(chr(0x4E00 + i) * 5)))
        for slot in languages.slots_of(grams, 1 << 12):
            bits[i // languages.WORD_BITS, slot] |= 1 << (i % languages.WORD_BITS)
    learned = languages.LanguageFilter(names, bits)
    assert [learned.predict(chr(0x4E00 + i) * 9)[0] for i in range(130)] == names
    full = languages.LanguageFilter(["a", "b"], np.where(np.arange(1 << 12) % 2 == 0, 1, 3)[None, :])  # language a holds everything
    assert full.shares("any words")[0] == 0
