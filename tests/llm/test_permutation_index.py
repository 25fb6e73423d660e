"""Test the permutation index against brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import sample_dir, read_sample_rows, table
from wakeline.llm.permutation_index import PermutationIndex
from wakeline.llm.queries import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def recall(hits, vectors, k):
    """Return mean recall@k, also asserting that ranks and scores are correct. Row n of ``vectors`` has ID n."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        query_hits = sorted(
            (hit for hit in hits if hit.query_id == query_id),
            key=lambda hit: (-hit.score, hit.vec_id),
        )
        assert [hit.rank for hit in query_hits] == list(range(1, k + 1))
        assert [hit.score for hit in query_hits] == pytest.approx(
            [scores[hit.vec_id] for hit in query_hits], rel=1e-12
        )
        recalls.append(
            np.isin(np.argsort(-scores)[:k], [hit.vec_id for hit in query_hits]).mean()
        )
    return np.mean(recalls)


def test_sample_meets_recall_target(spark):
    rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    hits = nearest_neighbours(spark, sample_dir("sf0.1")).collect()
    assert recall(hits, np.array([row["embedding"] for row in rows]), 20) >= 0.95


def test_unnormalized_vectors_meet_recall_target_with_small_candidate_fraction_across_shards(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 12)) * rng.uniform(0.5, 2, (6000, 1))
    vectors_df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = PermutationIndex.build(vectors_df, pivot_count=512, shard_rows=1500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    fraction = index.share_for_recall(queries_df, 5, sample_size=100)
    assert (
        fraction < 0.25
        and recall(index.search(queries_df, 5, fraction).collect(), vectors, 5) >= 0.9
    )


def test_handles_invalid_vectors_ties_duplicates_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0]),
        (5, [3.0, 0.0, 9.0]),
    ]
    vectors_df = table(
        spark,
        [
            *rows,
            (None, [9.0, 9.0]),
            *((20 * n, v) for n, v in enumerate(invalid_vectors, 1)),
        ],
        SCHEMA,
    )
    index = PermutationIndex.build(vectors_df, shard_rows=2)
    empty_df = table(spark, [], SCHEMA)
    hits = index.search(vectors_df.filter("vec_id % 20 = 0"), 20, 0.01).collect()
    assert sorted(map(tuple, hits)) == [
        (0, 1, 5, 3.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
        (0, 4, 4, -1.0),
    ]
    assert index.search(empty_df, 20, index.share_for_recall(empty_df, 20)).isEmpty()
    assert PermutationIndex.build(empty_df).search(vectors_df, 20, 1.0).isEmpty()


def test_breaks_ties_by_smallest_id_when_duplicates_exceed_rerank_limit(spark):
    vectors_df = table(
        spark,
        [(n, [1.0, 2.0] if n % 2 else [-1.0, n / 1000]) for n in range(400)],
        SCHEMA,
    )
    hits = (
        PermutationIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 3"), 3, 0.01)
        .orderBy("rank")
        .collect()
    )
    assert [hit.vec_id for hit in hits] == [1, 5, 7]
