"""Approximate maximum inner product search (MIPS) with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots and is added, with the rank, to each of their posting
lists. Nearby vectors have similar pivot rankings. A query scans the posting lists of its nearest pivots, accumulates
Spearman's footrule distance, and reranks only the top fraction of candidates by exact inner product.

The index is hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Every query
block is searched against every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    bounded_slices,
    from_lists,
    lengths_to_offsets,
    ranges,
    to_lists,
)
from wakeline.operators.sizing import apply_join_hint
from wakeline.workspace import materialize

QUERY_BLOCK_SIZE = 2048

_SHARD_SCHEMA = "ids array<long>, vectors binary, file_sizes array<int>, posted_rows binary, posted_ranks binary"
_MAX_MATRIX_CELLS = 2_000_000

# Minimum number of candidates to rerank per requested neighbour, even for a small shard or rerank fraction.
_MIN_CANDIDATES = 10


class Pivots(NamedTuple):
    """Pivot points on the unit sphere, and the number of pivots used per indexed vector and per query.

    Indexed vectors are divided by ``radius`` and augmented with one coordinate that gives them unit norm; queries use
    0 for that coordinate. This reduces maximum inner product search to nearest-neighbour search on the sphere.
    """

    points: np.ndarray
    radius: float
    posted: int
    probed: int

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        count = min(count, len(self.points))
        rankings = np.empty((len(points), count), np.int32)
        for chunk in bounded_slices(
            np.full(len(points), len(self.points)), _MAX_MATRIX_CELLS
        ):
            distances = -points[chunk] @ self.points.T
            top_k = np.argpartition(distances, count - 1, axis=1)[:, :count]
            rankings[chunk] = np.take_along_axis(
                top_k, np.argsort(np.take_along_axis(distances, top_k, 1), axis=1), 1
            )
        return rankings


class PermutationIndex(NamedTuple):
    pivots: Pivots
    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        pivot_count: int = 2048,
        posted: int = 64,
        probed: int = 128,
        shard_rows: int = 8192,
    ) -> PermutationIndex:
        """Index all valid vectors, sampling the ``pivot_count`` vectors with the lowest hash as pivots.

        Null vectors, zero vectors, vectors with a null or non-finite component, and rows with a null id are dropped.
        Shorter vectors are zero-padded. For duplicate ids, the lexicographically greatest vector is kept.
        """
        valid_df = _prepare_vectors(vectors, id_column, vector_column)
        squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
        row_count, dim, radius = valid_df.agg(
            F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(squared_norm))
        ).first()
        sample = (
            valid_df.select("vector")
            .distinct()
            .orderBy(F.xxhash64("vector"))
            .limit(pivot_count)
            .toArrow()
        )
        pivots = Pivots(
            _project_to_unit_sphere(
                _to_matrix(sample["vector"], dim or 0), radius or 1.0
            ),
            radius or 1.0,
            posted,
            probed,
        )
        shard_count = max(1, math.ceil(row_count / shard_rows))
        shard_id = F.pmod(F.xxhash64("id"), F.lit(shard_count))
        sharded_df = valid_df.withColumn("shard", shard_id).repartition(
            shard_count, "shard"
        )
        return cls(
            pivots,
            materialize(
                sharded_df.groupBy("shard").applyInArrow(
                    lambda rows: _build_shard(rows, pivots), _SHARD_SCHEMA
                )
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each valid query's top ``k`` hits: ``query_id``, ``rank`` (1-based), ``vec_id`` and exact ``score``.

        The row with the query's own id is excluded, and ties are broken by smallest id. ``rerank_share`` is the
        fraction of each shard that is scored exactly; 1 makes the search exhaustive.
        """
        return self._best(
            _prepare_vectors(queries, id_column, vector_column), k, rerank_share
        ).drop("depth")

    def share_for_recall(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        sample_size: int = 200,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> float:
        """Estimate the rerank fraction needed for ``recall`` from a brute-force search of ``sample_size`` queries."""
        sample = (
            _prepare_vectors(queries, id_column, vector_column)
            .orderBy(F.xxhash64("id"))
            .limit(sample_size)
        )
        return (
            self._best(sample, k, 1.0).agg(F.percentile("depth", recall)).first()[0]
            or 1.0
        )

    def _best(self, queries: DataFrame, k: int, share: float) -> DataFrame:
        """Return each query's top ``k`` hits with ``depth``, the hit's footrule rank divided by its shard's size."""
        query_count, cell_count = queries.agg(
            F.count("*"), F.sum(F.size("vector") + 4)
        ).first()
        block_count = max(1, math.ceil(query_count / QUERY_BLOCK_SIZE))
        query_blocks = queries.groupBy(
            F.pmod(F.hash("id"), F.lit(block_count)).alias("block")
        ).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        replicated_shards = self.shards.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
        )
        hits = replicated_shards.join(
            apply_join_hint(query_blocks, 8 * (cell_count or 0)), "block"
        ).mapInArrow(
            partial(_search_shards, self.pivots, k, share),
            "query_id long, vec_id long, score double, depth double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return hits.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "depth"
        ).filter(F.col("rank") <= k)


def _prepare_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    df = df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return materialize(df.groupBy("id").agg(F.max("vector").alias("vector")))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim``. Truncated values would only be multiplied by zero."""
    values, lengths = from_lists(vectors)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[ranges(0, lengths) < dim]
    return matrix


def _project_to_unit_sphere(
    vectors: np.ndarray, radius: float | np.ndarray
) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    ).astype(np.float32)


def _build_shard(rows: pa.Table, pivots: Pivots) -> pa.Table:
    """Build a shard containing the vectors sorted by id and a posting list of (row, rank) entries for each pivot."""
    rows = rows.sort_by("id")
    vectors = _to_matrix(rows["vector"], pivots.points.shape[1] - 1)
    rankings = pivots.nearest(
        _project_to_unit_sphere(vectors, pivots.radius), pivots.posted
    )
    posting_rows, posting_ranks = np.divmod(
        np.argsort(rankings.ravel(), kind="stable"), rankings.shape[1]
    )
    posting_counts = np.bincount(rankings.ravel(), minlength=len(pivots.points)).astype(
        np.int32
    )
    return pa.table(
        {
            "ids": to_lists(rows["id"].to_numpy(), [len(rows)]),
            "vectors": [vectors.astype("<f8").tobytes()],
            "file_sizes": to_lists(posting_counts, [len(posting_counts)]),
            "posted_rows": [posting_rows.astype("<i4").tobytes()],
            "posted_ranks": [posting_ranks.astype("<i2").tobytes()],
        }
    )


def _search_shards(
    pivots: Pivots, k: int, share: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_values in zip(*batch.columns):
            hits = _search_shard(
                dict(zip(batch.schema.names, row_values)), pivots, k, share
            )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*hits))),
                names=["query_id", "vec_id", "score", "depth"],
            )


def _search_shard(
    row: dict[str, pa.Scalar], pivots: Pivots, k: int, share: float
) -> Iterator[tuple[np.ndarray, ...]]:
    ids = row["ids"].values.to_numpy()
    posting_counts = row["file_sizes"].values.to_numpy()
    vectors = np.frombuffer(row["vectors"].as_py(), "<f8").reshape(len(ids), -1)
    posting_rows = np.frombuffer(row["posted_rows"].as_py(), "<i4")
    posting_ranks = np.frombuffer(row["posted_ranks"].as_py(), "<i2")
    posting_offsets = lengths_to_offsets(posting_counts)

    queries = _to_matrix(row["queries"].values.field("vector"), vectors.shape[1])
    norms = np.maximum(
        np.linalg.norm(queries, axis=1, keepdims=True), np.finfo(float).tiny
    )
    rankings = pivots.nearest(_project_to_unit_sphere(queries, norms), pivots.probed)
    ranks = np.arange(rankings.shape[1], dtype=np.int16)
    rerank_count = min(len(ids), max(math.ceil(share * len(ids)), _MIN_CANDIDATES * k))
    tie_breaker = np.arange(len(ids)) / len(ids)

    for query_id, query, pivot_ids in zip(
        row["queries"].values.field("id").to_numpy(), queries, rankings
    ):
        # A pivot missing from a ranking is treated as ranked just after the probed pivots. The footrule distance is
        # then a constant minus twice the sum of (probed - max(query rank, vector rank)) over pivots in both rankings.
        postings = ranges(posting_offsets[pivot_ids], posting_counts[pivot_ids])
        rank_weights = len(ranks) - np.maximum(
            posting_ranks[postings], np.repeat(ranks, posting_counts[pivot_ids])
        )
        footrule = tie_breaker - 2 * np.bincount(
            posting_rows[postings], rank_weights, len(ids)
        )
        candidates = np.argpartition(footrule, rerank_count - 1)[:rerank_count]
        candidates = candidates[np.argsort(footrule[candidates])]
        scores = (vectors[candidates] * query).sum(axis=1)
        best = np.lexsort((candidates, -scores))
        best = best[ids[candidates[best]] != query_id][:k]
        yield np.full(len(best), query_id), ids[candidates[best]], scores[best], (
            best + 1
        ) / len(ids)
