"""Build a positional inverted index over a corpus and run phrase and proximity queries against it.

The index is partitioned by document, as in a search engine: each row is a self-contained *segment* holding the sorted
positions of every term in a few megabytes of text. This spreads frequent terms across all segments, and neither
indexing nor searching shuffles postings. The index is persisted, so each new test set only requires a search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    list_parent_indices,
    compress_integers,
    ranges,
    to_lists,
    decompress_integers,
)
from wakeline.llm.words import (
    LETTERS_AND_DIGITS,
    split_words,
    split_text_batches,
    sanitize_text,
)
from wakeline.operators.sizing import apply_join_hint
from wakeline.workspace import resolve_output_location

SEGMENT_BYTES = 4 * 1024 * 1024
QUERY_BLOCK_BYTES = 2 * 1024 * 1024

# Maximum number of candidate positions a task holds in memory at once.
_MAX_CANDIDATES = 1_000_000

# Each segment is a large row, so the writer must check its buffer size after every row and keep row groups small.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


class PhraseIndex:
    """A persisted index. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""

    def __init__(self, spark: SparkSession, path: str):
        self.segments = spark.read.parquet(path)

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        output: str | None = None,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PhraseIndex:
        """Index every word of every document and write the result to a new directory. IDs must be integers.

        Null text has no words. Each row is a separate document, identified by ``segment`` and ``slot``, so IDs may
        be null or duplicated.
        """
        path = resolve_output_location(
            documents.sparkSession, output, "phrase-index"
        ).path
        schema = "doc_ids array<long>, doc_words array<long>, terms array<string>, counts array<int>, postings binary"
        texts = documents.select(
            F.col(id_column).cast("long").alias("doc_id"), sanitize_text(text_column)
        )
        segments = texts.mapInArrow(partial(_build_segments, segment_bytes), schema)
        segments.withColumn("segment", F.monotonically_increasing_id()).write.options(
            **_LARGE_ROW_WRITE_OPTIONS
        ).parquet(path)
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``slot``, ``doc_id`` and ``n_words`` for each document without reading postings."""
        slots = self.segments.select(
            "segment",
            F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("slot", "doc"),
        )
        return slots.select(
            "segment",
            "slot",
            F.col("doc.doc_ids").alias("doc_id"),
            F.col("doc.doc_words").alias("n_words"),
        )

    def search(
        self,
        items: DataFrame,
        *,
        window: int = 10,
        slop: int = 0,
        id_column: str = "item_id",
        text_column: str = "text",
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find the document spans that match ``window`` consecutive words of an item.

        A shorter item forms a single window, and an item with no words matches nothing. ``slop`` is the total number
        of extra words allowed between the window's words, which must stay in order. Overlapping or adjacent matches
        of the same item are merged. Returns ``segment``, ``slot``, ``doc_id``, ``item_id``, and the word positions
        ``start`` (zero-based) and ``stop`` (exclusive). Items are deduplicated.

        Items are hash-partitioned into blocks of about ``block_bytes``, and each block is joined to every segment.
        """
        items = items.select(
            F.col(id_column).alias("item_id"), sanitize_text(text_column)
        ).distinct()
        estimated_bytes = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
        block_count = max(1, math.ceil(estimated_bytes / block_bytes))
        blocks = items.groupBy(
            F.pmod(F.hash("item_id", "text"), F.lit(block_count)).alias("block")
        ).agg(F.sort_array(F.collect_list(F.struct("item_id", "text"))).alias("items"))
        segment_block_pairs = self.segments.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
        )
        item_type = items.schema["item_id"].dataType.simpleString()
        return segment_block_pairs.join(
            apply_join_hint(blocks, estimated_bytes), "block"
        ).mapInArrow(
            partial(_search_segments, window, slop),
            f"segment long, slot int, doc_id long, item_id {item_type}, start long, stop long",
        )


def _build_segments(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, segment_bytes):
        terms, term_ids, lengths = split_words(batch["text"], LETTERS_AND_DIGITS)
        sorted_postings = np.sort(
            term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
        )
        yield pa.record_batch(
            {
                "doc_ids": to_lists(batch["doc_id"], [len(batch)]),
                "doc_words": to_lists(lengths, [len(batch)]),
                "terms": to_lists(terms, [len(terms)]),
                "counts": to_lists(
                    np.bincount(term_ids).astype(np.int32), [len(terms)]
                ),
                "postings": [compress_integers(sorted_postings % (1 << 32))],
            }
        )


class _QueryWindows(NamedTuple):
    """The vocabulary of a block of items, plus each sliding window's item index and term IDs, padded with -1."""

    terms: pa.Array
    item_ids: pa.Array
    items: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, items: pa.StructArray, width: int) -> _QueryWindows:
        terms, term_ids, lengths = split_words(items.field("text"), LETTERS_AND_DIGITS)
        window_counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        item_idx = list_parent_indices(window_counts)
        positions = ranges(lengths_to_offsets(lengths)[:-1], window_counts)[
            :, None
        ] + np.arange(width)
        words = np.where(
            np.arange(width) < lengths[item_idx, None],
            term_ids.take(positions, mode="clip"),
            -1,
        )
        return cls(terms, items.field("item_id"), item_idx, words)


class _Segment:
    """A segment's postings as one sorted array of ``term << 32 | position``. Positions do not reset per document."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.terms = row["terms"].values
        self.counts = row["counts"].values.to_numpy().astype(np.int64)
        self.list_starts = lengths_to_offsets(self.counts)
        self.doc_starts = lengths_to_offsets(row["doc_words"].values.to_numpy())
        self.positions = decompress_integers(row["postings"].as_py())
        self.postings = np.append(
            list_parent_indices(self.counts) << 32 | self.positions, 1 << 62
        )

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past the segment if there is none."""
        return self.postings[
            np.searchsorted(self.postings, (term_ids << 32) + positions)
        ] - (term_ids << 32)

    def matches(
        self, windows: _QueryWindows, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the item index, first position and last position of every window match, in bounded chunks."""
        segment_term_ids = (
            pc.index_in(windows.terms, self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        is_word = windows.words >= 0
        term_ids = segment_term_ids[windows.words]
        candidate_windows = np.flatnonzero(((term_ids >= 0) | ~is_word).all(axis=1))
        is_word = is_word[candidate_windows]
        term_ids = term_ids[candidate_windows]
        frequencies = np.where(is_word, self.counts[term_ids], len(self.postings))
        rarest_first = np.argsort(frequencies, axis=1)
        for chunk in bounded_slices(
            frequencies.min(axis=1) * (slop + 1), _MAX_CANDIDATES
        ):
            lengths = is_word[chunk].sum(axis=1)
            window, first = self._intersect(
                term_ids[chunk], lengths, rarest_first[chunk], slop
            )
            last = (
                self._last_positions(term_ids[chunk], lengths, window, first)
                if slop
                else first + lengths[window] - 1
            )
            doc_stops = self.doc_starts[
                np.searchsorted(self.doc_starts, first, "right")
            ]
            is_match = (last < first + lengths[window] + slop) & (last < doc_stops)
            yield windows.items[candidate_windows[chunk]][window[is_match]], first[
                is_match
            ], last[is_match]

    def _intersect(
        self,
        term_ids: np.ndarray,
        lengths: np.ndarray,
        rarest_first: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Derive candidate starts from the rarest term's postings, then intersect with the other posting lists."""
        anchors = term_ids[np.arange(len(term_ids)), rarest_first[:, 0]]
        window = list_parent_indices(self.counts[anchors])
        first = (
            self.positions[ranges(self.list_starts[anchors], self.counts[anchors])]
            - rarest_first[window, 0]
        )
        window = np.repeat(window, slop + 1)
        first = (first[:, None] - np.arange(slop + 1)).ravel()
        window = window[first >= 0]
        first = first[first >= 0]
        for rank in range(term_ids.shape[1]):
            offset = rarest_first[window, np.minimum(rank, lengths[window] - 1)]
            gap = (
                self.next_position(term_ids[window, offset], first + offset)
                - first
                - offset
            )
            within_slop = gap <= np.where(offset == 0, 0, slop)
            window = window[within_slop]
            first = first[within_slop]
        return window, first

    def _last_positions(
        self,
        term_ids: np.ndarray,
        lengths: np.ndarray,
        window: np.ndarray,
        first: np.ndarray,
    ) -> np.ndarray:
        """Return each window's last position by greedily matching every word to its next occurrence."""
        last = first.copy()
        for offset in range(1, term_ids.shape[1]):
            is_active = (offset < lengths[window]) & (last < len(self.positions))
            last[is_active] = self.next_position(
                term_ids[window[is_active], offset], last[is_active] + 1
            )
        return last

    def stretches(self, windows: _QueryWindows, slop: int) -> tuple[np.ndarray, ...]:
        """Merge matches into spans and return each span's item index, document slot, start and stop."""
        # Pad each document by one position so that matches in adjacent documents are not merged.
        padded_doc_starts = self.doc_starts + np.arange(len(self.doc_starts))
        starts = stops = np.zeros(0, np.int64)
        for item_idx, first, last in self.matches(windows, slop):
            shift = (
                (item_idx << 32) + np.searchsorted(self.doc_starts, first, "right") - 1
            )
            starts, stops = _merge_intervals(
                np.append(starts, first + shift), np.append(stops, last + shift + 1)
            )
        slot = np.searchsorted(padded_doc_starts, starts % (1 << 32), "right") - 1
        start = starts % (1 << 32) - padded_doc_starts[slot]
        return starts >> 32, slot, start, start + stops - starts


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[has_gap[:-1]], stops[has_gap[1:]]


def _search_segments(
    width: int, slop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_block = windows = None
    for batch in batches:
        for values in zip(*batch.columns):
            row = dict(zip(batch.schema.names, values))
            if row["block"].as_py() != current_block:
                current_block = row["block"].as_py()
                windows = _QueryWindows.of(row["items"].values, width)
            item_idx, slot, start, stop = _Segment(row).stretches(windows, slop)
            yield pa.record_batch(
                {
                    "segment": pa.repeat(row["segment"], len(slot)),
                    "slot": slot.astype(np.int32),
                    "doc_id": row["doc_ids"].values.take(slot),
                    "item_id": windows.item_ids.take(item_idx),
                    "start": start,
                    "stop": stop,
                }
            )
