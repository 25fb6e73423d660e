"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    generate_text,
    sample_dir,
    read_sample_rows,
    table,
)
from wakeline.llm.chosen_paths import plan_runs
from wakeline.llm.components import connected_components
from wakeline.llm.jaccard_join import jaccard_join, deduplicate_by_class
from wakeline.llm.queries import near_duplicates
from wakeline.llm.shingles import compute_intersection_sizes


def brute_force_jaccard_join(documents):
    """Return each document's class ID and number of near-duplicate neighbors."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in documents:
        words = text.lower().split()
        shingle_sets[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    neighbors, classes = {}, {}
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != doc_id
        )
        neighbors[doc_id] = [
            other
            for other, n in overlaps.items()
            if 5 * n >= 4 * (len(shingles) + len(shingle_sets[other]) - n)
        ]
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in classes:
                classes[doc_id] = root
                stack += neighbors[doc_id]
    return {
        doc_id: (classes[doc_id], len(neighbors[doc_id])) for doc_id in shingle_sets
    }


def collect_classes_and_links(result_df):
    return {
        doc_id: (row.class_id, row.n_links)
        for doc_id, row in collect_by_id(result_df).items()
    }


def test_matches_brute_force_on_sample_data(spark):
    expected = brute_force_jaccard_join(
        [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    )
    assert collect_classes_and_links(near_duplicates(spark, sample_dir())) == expected


def test_matches_brute_force_on_dense_clusters_chains_and_threshold_pairs(spark):
    rng = random.Random(0)
    base_words = generate_text(0, 200).split()
    chain_words = generate_text(1, 600).split()

    def mutate_words(count):
        positions = rng.sample(range(len(base_words)), count)
        return " ".join(
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    texts = [mutate_words(0)] * 5 + [
        mutate_words(rng.randint(1, 5)) for _ in range(150)
    ] * 2
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 8)]
    texts += [
        f"{' '.join(base_words[:100])} {generate_text(seed, 80)}"
        for seed in range(10, 50)
    ]
    texts += [
        generate_text(seed, word_count)
        for seed in range(100, 130)
        for word_count in (54, 44 - seed % 2)
    ]
    documents = list(enumerate(texts))
    result_df = jaccard_join(
        table(spark, documents), bucket_size=8, task_sets=40, block_shingles=40_000
    )
    assert collect_classes_and_links(result_df) == brute_force_jaccard_join(documents)


def test_handles_nulls_duplicates_short_and_long_texts(spark):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Öne two"),
        (5, "öne\nTWO"),
        (6, "öne"),
        (7, "x y"),
        (7, "x y"),
    ]
    rows += [
        (None, "x y"),
        (8, long_text),
        (9, f"start {long_text}"),
        (10, f"{long_text[:1_000_000]} {generate_text(1, 100_000)}"),
    ]
    documents_df = table(spark, rows)
    classes_df = jaccard_join(documents_df)
    singletons = {doc_id: (doc_id, 0) for doc_id in (1, 2, 3, 6, 7, 10)}
    assert collect_classes_and_links(classes_df) == singletons | {
        4: (4, 1),
        5: (4, 1),
        8: (8, 1),
        9: (8, 1),
    }
    deduplicated_df = deduplicate_by_class(documents_df, classes_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
    ]
    assert deduplicated_df.columns == documents_df.columns
    assert jaccard_join(table(spark, [])).isEmpty()


def test_higher_recall_requires_more_runs():
    assert (
        plan_runs(1.0, 0.999)[0]
        == 1
        < plan_runs(0.8, 0.9)[0]
        < plan_runs(0.8, 0.999)[0]
    )
    with pytest.raises(ValueError, match="recall"):
        plan_runs(0.8, 1.0)


def test_intersection_sizes_include_common_and_rare_shingles():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.2, 60)) for _ in range(130)]
    left, right = (
        (np.concatenate(side), np.array([len(s) for s in side]))
        for side in (sets[:70], sets[70:])
    )
    assert compute_intersection_sizes(left, right).tolist() == [
        [len({*a} & {*b}) for b in sets[70:]] for a in sets[:70]
    ]


def test_connected_components_resolves_chains_spanning_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(120), 120)
    chains = nodes[:80], nodes[80:]
    edges_df = table(
        spark,
        [pair for chain in chains for pair in zip(chain, chain[1:])],
        "node long, root long",
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        actual = sorted(map(tuple, connected_components(edges_df).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
