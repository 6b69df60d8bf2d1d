"""Fingerprints and groups against all pairs; components against union-find."""

from __future__ import annotations

import random

import xxhash

from orderline.llm.components import connected_components
from orderline.llm.simhash import drop_near_duplicates, links_within, near_duplicates


def groups_of(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def fingerprint_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_links_reach_every_close_pair(spark):
    rng = random.Random(2)
    start = rng.getrandbits(64)
    values = {start}
    while len(values) < 150:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)) ^ (rng.randrange(2) << rng.randrange(64)))
    values = sorted(values)
    nodes = spark.createDataFrame([(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)], "node long, fingerprint long")
    for bits in (1, 2, 3):
        close = [(a, b) for a in range(150) for b in range(a) if (values[a] ^ values[b]).bit_count() <= bits]
        found = [(r.a, r.b) for r in links_within(nodes, bits).collect()]
        assert all((values[a] ^ values[b]).bit_count() <= bits for a, b in found)
        assert groups_of(range(150), found) == groups_of(range(150), close)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, n) for n in range(1, 50)] + [(500, 500), (7, 1)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == groups_of({n for link in links for n in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_different_texts_under_one_id_or_none_all_stay(spark):
    texts = ["one two three four", "five six seven eight nine", "ten eleven twelve thirteen"]
    table = spark.createDataFrame([(3, texts[0]), (5, texts[0]), (5, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2])], "doc_id long, text string")
    kept = {tuple(r) for r in drop_near_duplicates(table).collect()}
    assert kept == {(3, texts[0]), (5, texts[1]), (None, texts[2])}
    alone = spark.createDataFrame([(5, texts[0]), (5, texts[1])], table.schema)
    assert {tuple(r) for r in drop_near_duplicates(alone).collect()} == {(5, texts[0]), (5, texts[1])}
    assert {r.component_id for r in near_duplicates(alone).collect()} == {5}


def test_near_copies_without_ids_are_one_group(spark):
    texts = [" ".join(f"w{j}" for j in range(n)) for n in range(100, 400)]
    close = next(pair for pair in zip(texts, texts[1:]) if 0 < (fingerprint_of(pair[0]) ^ fingerprint_of(pair[1])).bit_count() <= 2)
    table = spark.createDataFrame([(None, t) for t in close], "doc_id long, text string")
    assert drop_near_duplicates(table).count() == 1
