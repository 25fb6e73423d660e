"""Merge the captures of many web archives into one index, sorted by URL key and timestamp.

This is a distributed external merge sort. Each task sorts its captures, as CDXJ lines, into runs and range-partitions
them using shared splitters. The chunks of each key range are shuffled to one task, which merges them with a loser tree.
Splitters are whole lines, so the captures of a hot URL can span several ranges, which avoids skew.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from io import BytesIO
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.web import url_key
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

# Caps the number of splitters each task holds. Beyond this limit, the ranges grow in size instead.
MAX_RANGES = 65_536

_SAMPLES_PER_RANGE = 16
_BATCH_LINES = 10_000


def build_capture_histories(
    captures_df: DataFrame,
    *,
    run_captures: int = 200_000,
    range_captures: int = 500_000,
) -> DataFrame:
    """Sort ``captures_df`` (``url``, ``date`` and any other columns) by URL key, timestamp, then the remaining values.

    Adds ``url_key``, ``timestamp`` (14 digits), the index ``line``, ``position`` (0-based across the index) and
    ``capture_no`` (1-based per URL key); input columns with those names are replaced. Rows are sorted within each
    ``key_range``, and the ranges are ordered too. A null url or date is treated as empty and sorts first.
    Duplicate rows are preserved.
    """
    added_columns = [
        "key_range",
        "position",
        "url_key",
        "timestamp",
        "capture_no",
        "line",
    ]
    payload_df = captures_df.drop(*added_columns)
    key = F.regexp_replace(url_key(F.coalesce("url", F.lit(""))), r"[\x00-\x20]", "%20")
    timestamp = F.rpad(
        F.regexp_replace(
            F.coalesce(F.col("date").cast("string"), F.lit("")), r"\D", ""
        ),
        14,
        "0",
    )
    lines_df = materialize(
        payload_df.select(
            F.concat_ws(" ", key, timestamp, F.to_json(F.struct("*")))
            .cast("binary")
            .alias("line")
        )
    )

    parallelism = captures_df.sparkSession.sparkContext.defaultParallelism
    range_count = min(
        MAX_RANGES, max(parallelism, math.ceil(lines_df.count() / range_captures))
    )
    sample = (
        lines_df.orderBy(F.xxhash64("line"))
        .limit(range_count * _SAMPLES_PER_RANGE)
        .toArrow()["line"]
        .to_pylist()
    )
    splitters = sorted(sample)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    merged_df = materialize(
        lines_df.mapInArrow(
            partial(_generate_sorted_runs, splitters, run_captures),
            "key_range int, piece binary",
        )
        .repartition(range_count, "key_range")
        .sortWithinPartitions("key_range")
        .mapInArrow(
            _merge_ranges,
            "key_range int, place long, url_key string, capture_no long, line string",
        )
    )

    fields = F.split("line", " ", 3)
    is_boundary_key = F.col("url_key") == F.col("open_key")
    return merged_df.join(
        prepare_lookup_side(_compute_range_offsets(merged_df)), "key_range"
    ).select(
        "key_range",
        (F.col("lines_before") + F.col("place")).alias("position"),
        "url_key",
        fields[1].alias("timestamp"),
        (
            F.col("capture_no")
            + F.when(is_boundary_key, F.col("open_captures")).otherwise(0)
        ).alias("capture_no"),
        "line",
        F.inline(F.array(F.from_json(fields[2], payload_df.schema))),
    )


def merge_runs(runs: Sequence[Iterator[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs with a loser tree, using one comparison per level for each line (Knuth, TAOCP 5.4.1)."""
    run_count = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(first: int, second: int) -> bool:
        return heads[first] is not None and (
            heads[second] is None or heads[first] < heads[second]
        )

    # Node n has children 2n and 2n + 1, and run r is the leaf at index run_count + r.
    losers = [0] * run_count
    winners = [0] * run_count + list(range(run_count))
    for node in range(run_count - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if run_count else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (run_count + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _generate_sorted_runs(
    splitters: list[bytes], run_captures: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for run in batched(
        (line for batch in batches for line in batch["line"].to_pylist()), run_captures
    ):
        lines_by_range = groupby(sorted(run), partial(bisect_right, splitters))
        chunks = {
            key_range: zlib.compress(b"\n".join(lines) + b"\n", 1)
            for key_range, lines in lines_by_range
        }
        yield pa.record_batch(
            {
                "key_range": pa.array(list(chunks), pa.int32()),
                "piece": list(chunks.values()),
            }
        )


def _merge_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted chunks of each key range, streaming the output instead of collecting it in memory."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["key_range"].to_pylist(), batch["piece"])
    )
    for key_range, chunks in groupby(rows, itemgetter(0)):
        merged_lines = merge_runs(
            [BytesIO(zlib.decompress(chunk.as_py())) for _, chunk in chunks]
        )
        histories = groupby(merged_lines, lambda line: line[: line.index(b" ")])
        numbered_rows = (
            (key, capture_no, line[:-1])
            for key, history in histories
            for capture_no, line in enumerate(history, 1)
        )
        for batch_index, batch_rows in enumerate(batched(numbered_rows, _BATCH_LINES)):
            keys, capture_numbers, lines = zip(*batch_rows)
            yield pa.record_batch(
                {
                    "key_range": pa.repeat(
                        pa.scalar(key_range, pa.int32()), len(batch_rows)
                    ),
                    "place": pa.array(
                        range(
                            batch_index * _BATCH_LINES,
                            batch_index * _BATCH_LINES + len(batch_rows),
                        ),
                        pa.int64(),
                    ),
                    "url_key": pa.array(keys, pa.string()),
                    "capture_no": pa.array(capture_numbers, pa.int64()),
                    "line": pa.array(lines, pa.string()),
                }
            )


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Compute each range's line offset, the previous range's last URL key, and that key's running capture count.

    The window functions process one row per range, so at most ``MAX_RANGES`` rows.
    """
    last_row = F.max(F.struct("place", "url_key", "capture_no"))
    range_ends_df = (
        merged_df.groupBy("key_range")
        .agg(last_row.alias("last"))
        .select("key_range", "last.*")
    )
    range_ends_df = range_ends_df.withColumn(
        "captures",
        F.sum("capture_no").over(Window.partitionBy("url_key").orderBy("key_range")),
    )
    range_window = Window.orderBy("key_range")
    range_size = F.col("place") + 1
    return range_ends_df.select(
        "key_range",
        (F.sum(range_size).over(range_window) - range_size).alias("lines_before"),
        F.lag("url_key").over(range_window).alias("open_key"),
        F.lag("captures").over(range_window).alias("open_captures"),
    )
