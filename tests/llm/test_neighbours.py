from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_tables_equal
from tests.llm.helpers import to_multiset, run_sql
from wickline.llm import neighbours, queries, queries_sql
from wickline.llm.neighbours import build_index, nearest_neighbours, recall

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> Counter:
    expected = Counter()
    for query_id in query_ids:
        scores = [
            (np.cumsum(np.multiply(vectors[query_id], vectors[vec_id]))[-1], vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        expected.update(
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )
    return expected


@pytest.mark.parametrize("kind", ["uneven_norms", "many_ties"])
def test_search_without_relaxation_is_exact_across_shards_and_blocks(spark, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 4)) * rng.uniform(0.5, 2, (4000, 1))
    if kind == "many_ties":
        vectors = np.round(2 * vectors) + 0.5
        vectors[::3] = vectors[0]
    vectors_by_id = dict(enumerate(vectors.tolist()))
    df = spark.createDataFrame(vectors_by_id.items(), SCHEMA)
    index = build_index(df, shard_rows=900)
    query_df = df.where("vec_id % 80 = 0")
    assert index.entries.selectExpr("sum(size(ids))").first()[0] == len(vectors_by_id)
    exact_df = nearest_neighbours(
        index, query_df, neighbours=7, relaxation=1, block_rows=20
    )
    assert to_multiset(exact_df) == brute_force_neighbours(
        vectors_by_id, list(vectors_by_id)[::80], 7
    )
    assert recall(nearest_neighbours(index, query_df, neighbours=7), exact_df) >= 0.9


def test_relaxation_trades_recall_for_pruning(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(30_000, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    tree = neighbours._build_tree(
        pa.table({"shard": ids * 0, "vector": list(vectors), "ids": list(ids[:, None])})
    )
    original_offer = neighbours._TopK.offer
    comparisons = Counter()
    results = {}

    def offer_spy(self, query_indices, start, end):
        comparisons[relaxation] += len(query_indices) * (end - start)
        original_offer(self, query_indices, start, end)

    monkeypatch.setattr(neighbours._TopK, "offer", offer_spy)
    for relaxation in (1, 1.5, 50):
        hits = neighbours._search_tree(
            tree,
            pa.table({"id": ids[:200], "vector": list(vectors[:200])}),
            20,
            relaxation,
        )
        results[relaxation] = set(
            zip(hits["query_id"].to_pylist(), hits["neighbour_id"].to_pylist())
        )
    assert (
        comparisons[50] < comparisons[1.5] < comparisons[1] < 0.1 * 200 * len(vectors)
    )
    assert (
        len(results[50] & results[1])
        < len(results[1.5] & results[1])
        > 0.9 * len(results[1])
    )


@pytest.mark.parametrize(
    ("scaled", "factor"), [([1], 1e6), ([0], 1e200), (range(0, 6000, 200), 1e-200)]
)
def test_extreme_vector_norms_do_not_reduce_recall(spark, scaled, factor):
    vectors = np.random.default_rng(2).normal(size=(6000, 8))
    vectors[list(scaled)] *= factor
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    result_df = nearest_neighbours(
        build_index(df), df.where("vec_id % 100 = 0"), relaxation=50
    )
    expected = Counter()
    for query_id in range(0, len(vectors), 100):
        candidate_ids = np.delete(np.arange(len(vectors)), query_id)
        nearest_ids = candidate_ids[
            np.argsort(-(vectors[candidate_ids] @ vectors[query_id]))[:18]
        ]
        expected.update(
            (query_id, rank, vec_id)
            for rank, vec_id in enumerate(nearest_ids.tolist(), 1)
        )
    assert (
        to_multiset(result_df.where("rank <= 18"), "query_id", "rank", "neighbour_id")
        == expected
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, [9.0, 9.0]),
        (2, [-2.0]),
        (3, [3.0, 1.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 10)], SCHEMA
    ).selectExpr("*", "0 AS shard", "0 AS id")
    expected = [
        (1, 1, 3, 3),
        (1, 2, 2, -2),
        (2, 1, 1, -2),
        (2, 2, 3, -6),
        (3, 1, 1, 3),
        (3, 2, 2, -6),
    ]
    assert to_multiset(nearest_neighbours(build_index(df), df)) == Counter(expected)
    assert nearest_neighbours(build_index(df.limit(0)), df).count() == 0
    assert nearest_neighbours(build_index(df), df.limit(0)).count() == 0


def test_nearest_vectors_query_meets_recall_target_with_exact_scores(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    join_keys = ["query_id", "vec_id"]
    actual = queries.nearest_vectors(spark, sf_dir).toArrow()
    exact = run_sql(queries_sql.EXACT_NEAREST_VECTORS, sf_dir)
    assert actual.schema.types == exact.schema.types and len(actual) == len(exact)
    hits = actual.join(exact, join_keys, join_type="left semi")
    assert len(hits) >= 0.9 * len(exact)
    assert_tables_equal(
        hits.drop("rank"),
        exact.join(actual, join_keys, join_type="left semi").drop("rank"),
        tolerance=1e-12,
    )
