"""Set similarity join using the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

A set's tokens are its MinHash values. All sets start in one bucket. A bucket samples 1 / threshold token positions on
average and partitions its sets by the token at each. Two sets at the similarity threshold therefore share one child
bucket on average, while less similar sets are quickly separated. Small buckets are compared by brute force and large
ones are split recursively. A single run may miss a pair, so runs are repeated until the target recall is reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    bounded_slices,
    from_lists,
    splitmix64_mix,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    count_by_key,
)
from wakeline.llm.components import EDGE_SCHEMA, build_spanning_edges
from wakeline.llm.shingles import SKETCH_SIZE
from wakeline.llm.words import to_utf8_bytes
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

MAX_DEPTH = 12

# Global bucket sizes are only known after a shuffle. The recursion descends this many levels between shuffles.
_LEVELS_PER_SHUFFLE = 3
_PAIR_BATCH_SIZE = 50_000


def plan_runs(threshold: float, recall: float) -> tuple[int, int]:
    """Return the number of runs and the minimum number of matching tokens required in a brute-force comparison.

    Together they find a pair at exactly the threshold with probability ``recall``, even if its buckets stay large
    down to the maximum depth. Recall is much higher for more similar pairs and for pairs in smaller buckets.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    match_counts = np.arange(SKETCH_SIZE + 1)
    binomial_coeffs = np.array(
        [math.comb(SKETCH_SIZE, count) for count in range(SKETCH_SIZE + 1)], float
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SKETCH_SIZE - match_counts)
    )
    min_equal = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 100, "right"))
    if min_equal == 0:
        raise ValueError(
            f"sketches of {SKETCH_SIZE} tokens cannot reach this recall at so low a threshold"
        )

    # Compute the extinction probability of the branching process within MAX_DEPTH levels.
    extra_branch_prob, branch_count = math.modf(1 / threshold)
    extinction_prob = np.zeros(SKETCH_SIZE + 1)
    for _ in range(MAX_DEPTH):
        child_extinction_prob = 1 - match_counts / SKETCH_SIZE * (1 - extinction_prob)
        extinction_prob = child_extinction_prob**branch_count * (
            1 - extra_branch_prob + extra_branch_prob * child_extinction_prob
        )
    run_count = 1
    while (
        match_pmf[min_equal:] @ (1 - extinction_prob[min_equal:] ** run_count) < recall
    ):
        run_count += 1
    return run_count, min_equal


def find_candidate_edges(
    sets_df: DataFrame,
    threshold: float,
    recall: float,
    bucket_size: int,
    max_sets_per_task: int,
) -> DataFrame:
    """Return edges that connect similar sets in ``sets_df`` (``node``, ``sketch``), directly or transitively.

    Buckets are split across the cluster down to ``max_sets_per_task`` sets, then within a task down to
    ``bucket_size``. A bucket emits about one edge per member, not one per pair. If a bucket is still oversized at the
    maximum depth, its sets match on a dozen sampled tokens; splitting will not separate them, so all are connected.
    """
    run_count, min_equal = plan_runs(threshold, recall)
    sketches_df = sets_df.select("node", "sketch").hint("merge")
    pending_df = sets_df.select(
        "node",
        "sketch",
        F.lit(list(range(run_count))).cast("array<long>").alias("paths"),
    )
    task_sized_dfs = []
    for depth in range(_LEVELS_PER_SHUFFLE, MAX_DEPTH + 1, _LEVELS_PER_SHUFFLE):
        assignments_df = pending_df.mapInArrow(
            partial(_extend_paths, threshold), "path long, node long"
        )
        bucket_sizes_df = assignments_df.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("root")
        )
        oversized_buckets_df = prepare_lookup_side(
            bucket_sizes_df.filter(F.col("size") > max_sets_per_task).drop("size")
        )
        task_sized_dfs.append(
            assignments_df.join(oversized_buckets_df, "path", "left_anti").withColumn(
                "depth", F.lit(depth)
            )
        )
        oversized_members_df = assignments_df.join(oversized_buckets_df, "path")
        if oversized_buckets_df.count() == 0:
            oversized_members_df = oversized_members_df.limit(0)
            break
        pending_df = materialize(
            oversized_members_df.groupBy("node")
            .agg(F.collect_list("path").alias("paths"))
            .join(sketches_df, "node")
        )

    # Most runs produce the same small buckets. Deduplicate them by a hash of their members to compare each only once.
    nodes = F.col("nodes")
    bucket_key = F.when(F.size(nodes) <= bucket_size, F.xxhash64(nodes)).otherwise(
        F.col("path")
    )
    bucket_edges_df = (
        reduce(DataFrame.union, task_sized_dfs)
        .groupBy("path", "depth")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .filter(F.size(nodes) > 1)
        .select(bucket_key.alias("path"), "depth", F.explode(nodes).alias("node"))
        .distinct()
        .join(sketches_df, "node")
        .groupBy("path", "depth")
        .agg(F.collect_list(F.struct("node", "sketch")).alias("members"))
        .select(
            "path",
            "depth",
            F.col("members.node").alias("nodes"),
            F.col("members.sketch").alias("sketches"),
        )
        .mapInArrow(
            partial(_find_bucket_edges, threshold, min_equal, bucket_size), EDGE_SCHEMA
        )
    )
    return bucket_edges_df.union(oversized_members_df.select("node", "root"))


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(to_utf8_bytes(sketches)[0], "<u2").reshape(-1, SKETCH_SIZE)


def _split_buckets(
    paths: np.ndarray, rows: np.ndarray, tokens: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Split buckets by one level. Sampling is seeded by the path, so all sets in a bucket use the same positions."""
    seeds = splitmix64_mix(~paths)
    branch_counts = (1 / threshold + (seeds >> 32) / 2**32).astype(np.int64)
    child_seeds = splitmix64_mix(
        np.repeat(seeds, branch_counts) + ranges(1, branch_counts).astype(np.uint64)
    )
    rows = np.repeat(rows, branch_counts)
    return splitmix64_mix(child_seeds + tokens[rows, child_seeds % SKETCH_SIZE]), rows


def _extend_paths(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (paths, path_counts), tokens = from_lists(batch["paths"]), _decode_sketches(
            batch["sketch"]
        )
        paths = paths.view(np.uint64)
        rows = list_parent_indices(path_counts)
        for _ in range(_LEVELS_PER_SHUFFLE):
            paths, rows = _split_buckets(paths, rows, tokens, threshold)
        yield pa.record_batch(
            {"path": paths.view(np.int64), "node": batch["node"].take(rows)}
        )


def _find_bucket_edges(
    threshold: float,
    min_equal: int,
    bucket_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (nodes, sizes), tokens = from_lists(batch["nodes"]), _decode_sketches(
            batch["sketches"].flatten()
        )
        paths = np.repeat(batch["path"].to_numpy().view(np.uint64), sizes)
        rows = np.arange(len(nodes))
        depths = np.repeat(batch["depth"].to_numpy(), sizes)
        while len(rows):
            order = np.argsort(paths)
            paths, rows, sizes = paths[order], rows[order], count_by_key(paths)[1]
            bucket_starts = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
            is_small = np.repeat(sizes <= bucket_size, sizes)
            pair_counts = ranges(0, sizes) * is_small
            for chunk in bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
                left = np.repeat(rows[chunk], pair_counts[chunk])
                right = rows[ranges(bucket_starts[chunk], pair_counts[chunk])]
                is_similar = (
                    np.count_nonzero(tokens[left] == tokens[right], axis=1) >= min_equal
                )
                yield build_spanning_edges(
                    nodes[left[is_similar]], nodes[right[is_similar]]
                )
            at_max_depth = ~is_small & (depths[rows] >= MAX_DEPTH)
            yield build_spanning_edges(
                nodes[rows[at_max_depth]], nodes[rows[bucket_starts[at_max_depth]]]
            )
            needs_split = ~is_small & ~at_max_depth
            (paths, rows), depths = (
                _split_buckets(
                    paths[needs_split], rows[needs_split], tokens, threshold
                ),
                depths + 1,
            )
