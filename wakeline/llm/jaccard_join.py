"""Self-join a corpus on the Jaccard similarity of word n-grams and cluster the near-duplicates.

1. Deduplicate documents with identical shingle sets into one *node*, so exact duplicates add no further work.
2. Cluster the nodes into *candidate groups* with the Chosen Path algorithm, using only their sketches.
3. Verify links within each group on the full shingle sets. Links are counted in place; pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import from_lists, to_lists
from wakeline.llm.chosen_paths import find_candidate_edges
from wakeline.llm.components import connected_components, find_local_roots
from wakeline.llm.shingles import (
    compute_fingerprints,
    compute_intersection_sizes,
    build_shingle_sets,
    sketches,
)
from wakeline.llm.words import split_text_batches, sanitize_text
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

# Fixed overhead added to each set's shingle count when sizing blocks, so the number of sets per block is bounded too.
_SET_WEIGHT = 1000
_SLICE_BYTES = 1024 * 1024

# Prevents floating-point error from flipping a comparison when the similarity is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def jaccard_join(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    bucket_size: int = 64,
    task_sets: int = 4096,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Return one row per document with its integer id, ``class_id``, ``n_links`` and ``n_rows``.

    Two documents are linked if their similarity is at least ``threshold``. Every link is verified exactly, and each is
    found with probability at least ``recall``. ``n_links`` counts the other documents linked to this one, including
    exact duplicates, and ``class_id`` is the smallest id in the document's connected component.

    Null texts and texts without words have no links. Rows with a null id are dropped. The ``n_rows`` rows sharing an id
    are treated as one document; if their texts differ, one is chosen deterministically by content. The last three
    parameters bound per-task memory and do not affect these guarantees.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), sanitize_text(text_column)
    ).dropna(subset="id")
    sketched = materialize(
        texts.mapInArrow(
            partial(_sketch, shingle_words),
            "id long, fingerprint binary, sketch binary",
        )
        .groupBy("id")
        .agg(
            F.max(F.struct("fingerprint", "sketch")).alias("set"),
            F.count("*").alias("n_rows"),
        )
        .select("id", "n_rows", "set.*")
    )
    distinct_sets = materialize(
        sketched.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
    )
    nodes = distinct_sets.drop("sketch")

    components = connected_components(
        find_candidate_edges(distinct_sets, threshold, recall, bucket_size, task_sets)
    )
    groups = components.union(components.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    candidates = texts.withColumnRenamed("id", "node").join(
        prepare_lookup_side(groups.join(nodes, "node")), "node"
    )
    members = candidates.mapInArrow(
        partial(_shingle, shingle_words),
        "node long, group long, copies long, shingles array<long>",
    )
    links = materialize(
        _verify_links(members.dropDuplicates(["node"]), threshold, block_shingles)
    )

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        nodes.join(degrees, "node", "left")
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
        .filter(F.col("n_links") > 0)
        .join(connected_components(links), "node", "left")
        .select("fingerprint", F.coalesce("root", "node").alias("class_id"), "n_links")
    )
    return sketched.join(
        prepare_lookup_side(linked_nodes), "fingerprint", "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("class_id", "id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        "n_rows",
    )


def deduplicate_by_class(
    documents: DataFrame, classes: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Keep one row per :func:`jaccard_join` class, choosing the smallest id. Rows with a null id are dropped."""
    is_canonical = F.col(id_column) == F.col("class_id")
    has_duplicate_id = F.col("n_rows") > 1
    excluded_ids = prepare_lookup_side(
        classes.filter(~is_canonical | has_duplicate_id).select(id_column)
    )
    duplicate_ids = prepare_lookup_side(
        classes.filter(is_canonical & has_duplicate_id).select(id_column)
    )
    unique_docs = documents.dropna(subset=id_column).join(
        excluded_ids, id_column, "left_anti"
    )
    return unique_docs.union(
        documents.join(duplicate_ids, id_column, "left_semi").dropDuplicates(
            [id_column]
        )
    )


def _sketch(width: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        sets = build_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "fingerprint": compute_fingerprints(sets),
                "sketch": sketches(sets),
            }
        )


def _shingle(width: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        sets = build_shingle_sets(batch["text"], width)
        shingles = to_lists(
            np.concatenate(sets), [len(shingle_set) for shingle_set in sets]
        )
        rows = batch.select(["node", "group", "copies"]).append_column(
            "shingles", shingles
        )
        yield rows.filter(pc.equal(compute_fingerprints(sets), batch["fingerprint"]))


def _verify_links(
    members: DataFrame, threshold: float, block_shingles: int
) -> DataFrame:
    """Return rows of ``node``, a connected ``root`` and a partial count of its ``links`` to other nodes' documents.

    A group's *core* is the sets within half the maximum Jaccard distance of its first set. By the triangle inequality,
    core sets are all linked to each other and need no pairwise comparison. The remaining sets are split into blocks,
    and each of those is compared with every block in the group. Each block pair forms a *tile* of bounded size.
    """
    members = materialize(members)
    centres = members.filter(F.col("node") == F.col("group")).select(
        "group", F.col("shingles").alias("centre")
    )
    overlap = F.size(F.array_intersect("shingles", "centre"))
    in_core = overlap / (F.size("shingles") + F.size("centre") - overlap) >= min(
        1.0, (1 + threshold) / 2 + _ROUNDING_TOLERANCE
    )
    members = materialize(
        members.join(centres.hint("merge"), "group")
        .withColumn("in_core", in_core)
        .drop("centre")
    )

    is_core = F.col("in_core")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    weight = F.least(F.size("shingles") + _SET_WEIGHT, F.lit(block_shingles))
    group_stats = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_core, 0).otherwise(weight)) / block_shingles).alias(
            "outer_blocks"
        ),
        F.ceil(F.sum(F.when(is_core, weight)) / block_shingles).alias("core_blocks"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
    )
    members = members.join(prepare_lookup_side(group_stats), "group")
    core_links = members.filter(is_core).select(
        "node", "group", F.col("core_copies") - F.col("copies")
    )

    node_hash = F.xxhash64("node")
    block = F.when(is_core, outer_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), outer_blocks + F.when(is_core, 0).otherwise(core_blocks) - 1
    )
    tiles = (
        members.filter(outer_blocks > 0)
        .select(
            "group",
            "node",
            "copies",
            "shingles",
            block.alias("block"),
            F.explode(paired_blocks).alias("other"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy("group", "low", "high")
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _compute_tile_links(tile, threshold),
        "node long, root long, links long",
    )
    return tile_links.union(core_links)


def _compute_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    left, right = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    left_sets = from_lists(left["shingles"])
    right_sets = from_lists(right["shingles"])
    left_nodes = left["node"].to_numpy()
    right_nodes = right["node"].to_numpy()
    overlap = compute_intersection_sizes(left_sets, right_sets)
    adjacency = (
        overlap
        >= threshold * (left_sets[1][:, None] + right_sets[1] - overlap)
        - _ROUNDING_TOLERANCE
    )
    if tile["low"][0] == tile["high"][0]:
        adjacency &= left_nodes[:, None] < right_nodes

    left_indices, right_indices = np.nonzero(adjacency)
    nodes, roots = find_local_roots(
        left_nodes[left_indices], right_nodes[right_indices]
    )
    link_counts = np.zeros(len(nodes), np.int64)
    left_counts = adjacency @ right["copies"].to_numpy()
    right_counts = left["copies"].to_numpy() @ adjacency
    for side_nodes, counts in ((left_nodes, left_counts), (right_nodes, right_counts)):
        link_counts[np.searchsorted(nodes, side_nodes[counts > 0])] += counts[
            counts > 0
        ]
    return pa.table({"node": nodes, "root": roots, "links": link_counts})
