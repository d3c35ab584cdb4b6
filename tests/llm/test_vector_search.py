"""Exact vector search against a full comparison of made-up vectors."""

from __future__ import annotations

import random

import numpy as np

from receiptlens.llm import vector_search


def test_search_matches_full_comparison(spark):
    chance = random.Random(3)
    rows = [(i, [chance.gauss(0, 1) for _ in range(40)]) for i in range(600)]
    rows[7] = (7, rows[6][1])
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [1.0]), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    found = vector_search.search(vectors, vectors.where("id % 50 = 0")).orderBy("query_id", "rank").collect()
    numbers = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(np.float64)).astype(np.int64)
    expected = []
    for query in range(0, 600, 50):
        scores = numbers @ numbers[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:10]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [tuple(row) for row in found] == expected


def test_repeated_ids_take_one_place_each(spark):
    chance = random.Random(4)
    rows = [(i, [chance.gauss(0, 1) for _ in range(40)]) for i in range(60)]
    once = spark.createDataFrame(rows, "id long, vector array<float>")
    queries = once.where("id < 5")
    expected = vector_search.search(once, queries).orderBy("query_id", "rank").collect()
    assert len(expected) == 50
    many = spark.createDataFrame(rows * 12, once.schema).coalesce(1)
    assert vector_search.search(many, queries).orderBy("query_id", "rank").collect() == expected
    # Weaker vectors of the same ids change nothing where the best one counts.
    zeros = spark.createDataFrame([(i, [0.0] * 40) for i, _ in rows], once.schema)
    mixed = vector_search.search(once.unionByName(zeros).coalesce(1), queries).orderBy("query_id", "rank").collect()
    assert mixed == expected
