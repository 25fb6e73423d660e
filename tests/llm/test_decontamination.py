"""Test phrase and proximity search against a brute-force scan of every position."""

from __future__ import annotations

import random

import duckdb
import pytest

from tests.llm.support import collect_by_id, generate_text, sample_dir, table
from wakeline.llm.decontamination import measure_contamination
from wakeline.llm.phrase_index import PhraseIndex
from wakeline.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap

ITEM_SCHEMA = "item_id long, text string"


def find_matches_brute_force(words, items, width, slop):
    """Try every window at every position and return (word count, matched word count, matched item IDs)."""
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in items:
        item = item.split()
        for window in (
            item[start : start + width]
            for start in range(max(len(item) - width + 1, bool(item)))
        ):
            for start in (
                position for position, word in enumerate(words) if word == window[0]
            ):
                remaining = list(window)
                for position in range(
                    start, min(len(words), start + len(window) + slop)
                ):
                    remaining = (
                        remaining[1:] if words[position] == remaining[0] else remaining
                    )
                    if not remaining:
                        matched_positions |= set(range(start, position + 1))
                        matched_item_ids.add(item_id)
                        break
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(("width", "slop"), [(5, 0), (6, 2)])
def test_search_matches_brute_force(spark, width, slop):
    rng = random.Random(width)

    def generate_rows(count, lengths):
        return [
            (n, " ".join(rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.choice(lengths))))
            for n in range(count)
        ]

    documents = generate_rows(150, range(40))
    items = generate_rows(14, [0, 4, 5, 6, 9, 12])
    index = PhraseIndex.build(table(spark, documents), segment_bytes=2000)
    actual = collect_by_id(
        measure_contamination(
            index, table(spark, items, ITEM_SCHEMA), window=width, slop=slop
        )
    )
    expected = {
        doc_id: find_matches_brute_force(text.split(), items, width, slop)
        for doc_id, text in documents
    }
    assert {
        doc_id: (row.n_words, row.n_hit, row.item_ids) for doc_id, row in actual.items()
    } == expected
    assert 10 < sum(row.contaminated for row in actual.values()) < 140

    block_matches = index.search(
        table(spark, items, ITEM_SCHEMA), window=width, slop=slop, block_bytes=150
    ).collect()
    spans = [(doc_id, *span) for doc_id, row in actual.items() for span in row.spans]
    assert sorted(
        (row.doc_id, row.start, row.stop, row.item_id) for row in block_matches
    ) == sorted(spans)


def test_handles_nulls_duplicates_and_long_texts(spark):
    passage = generate_text(1, 12)
    long_text = f"{generate_text(2, 900_000)}, {passage.upper()}!"
    documents = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, passage),
        (4, passage),
        (None, passage),
        (5, "only-this one"),
    ]
    items = [(7, passage), (7, passage), (8, None), (9, "..."), (None, "Only this")]
    index = PhraseIndex.build(table(spark, documents))
    rows = measure_contamination(index, table(spark, items, ITEM_SCHEMA)).collect()
    assert sorted(
        (row.doc_id or 0, row.n_words, row.n_hit, row.item_ids) for row in rows
    ) == [
        (0, 12, 12, [7]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 900_012, 12, [7]),
        (4, 12, 12, [7]),
        (4, 12, 12, [7]),
        (5, 3, 2, []),
    ]
    assert [
        row.contaminated
        for row in measure_contamination(index, table(spark, [], ITEM_SCHEMA)).collect()
    ] == [False] * 7
    assert not any(
        row.contaminated
        for row in measure_contamination(
            index, table(spark, items[2:4], ITEM_SCHEMA)
        ).collect()
    )
    assert measure_contamination(
        PhraseIndex.build(table(spark, [])), table(spark, items, ITEM_SCHEMA)
    ).isEmpty()


def test_query_matches_reference_sql(spark):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sample_dir()}/{name}.parquet')"
        )
    expected = sorted(connection.execute(BENCHMARK_OVERLAP_SQL).fetchall())
    assert (
        sorted(map(tuple, benchmark_overlap(spark, sample_dir()).collect())) == expected
    )
    assert any(row[-1] for row in expected)
