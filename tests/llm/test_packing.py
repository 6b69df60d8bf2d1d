"""Packing as an exact round trip, and nearest neighbours against all distances."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderline.llm.neighbours import nearest_neighbours
from orderline.llm.packing import WordTokenizer, pack_documents, plan_best_fit


def test_names_of_added_tokens_get_their_own_ids():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    words = WordTokenizer(tokenizer.to_str())
    for text in ("foo <|endoftext|> bar", "Don't<|startoftext|><|endoftext|>é", "<|ENDOFTEXT|> <|endoftext| >", "ÀÉ<|endoftext|>\n7"):
        assert np.frombuffer(words.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plan_equals_best_fit_piece_by_piece():
    rng = random.Random(7)
    for _ in range(30):
        counts = {n: rng.randint(1, 9) for n in rng.sample(range(1, 65), 12)}
        rooms: list[int] = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fitting = [r for r in rooms if r >= length]
                if fitting:
                    rooms.remove(min(fitting))
                rooms.append((min(fitting) if fitting else 64) - length)
        plan = plan_best_fit(counts, 64)
        used = defaultdict(int)
        for run in plan.itertuples():
            for i in range(run.pieces):
                assert run.offset + i % run.each * run.length == used[run.sequence + i // run.each]
                used[run.sequence + i // run.each] += run.length
        assert plan.groupby("length").pieces.sum().to_dict() == counts
        assert sorted(64 - u for u in used.values()) == sorted(rooms)


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1200, 32))
    vectors[600:700] = vectors[600] + 0.01 * rng.standard_normal((100, 32))
    vectors[10] = vectors[0]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None, 1.0]), (5004, []), (5100, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 1200, 100))
    hits = 0
    for q, near in found.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        assert len(near) == 10 and near == sorted(near, key=lambda x: (x[1], x[0]))
        assert all(score == pytest.approx(distance[i], rel=1e-12) for i, score in near)
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(1200), distance))[:10]))
    assert hits >= 0.9 * 120 and found[0][0] == (10, 0.0)
    few = nearest_neighbours(table.where("vec_id < 4"), table.where("vec_id = 0"))
    assert few.count() == 3 and nearest_neighbours(table.limit(0), table).count() == 0


def test_repeated_vectors_cost_no_neighbour(spark):
    """Made-up points on a line: the query's row and its nearest neighbours come many times, and one id has two places."""
    points = [(i, [1.0 + i, 1.0]) for i in range(40)]
    rows = points + [points[0]] * 3 + [points[1]] * 30 + [(39, [1.5, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(39, 0.5)] + [(i, float(i)) for i in range(1, 10)]
