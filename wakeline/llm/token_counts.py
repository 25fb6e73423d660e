"""Count the tokens in each document of flat, unindexed token files.

Each file contains only fixed-width token IDs, with an end-of-document ID after each document. Files of any size are
split into blocks and scanned in parallel. A prefix scan over one summary row per block then gives each block the number
of preceding separators and the position of the last one, so documents can span any number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.llm.arrays import to_lists
from wakeline.llm.task_files import open_file
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

BLOCK_TOKENS = 2 * 1024 * 1024

_BLOCKS_PER_TASK = 32
_BLOCKS_PER_SECTION = 1024


def compute_document_lengths(
    files: DataFrame,
    separator_id: int,
    *,
    dtype: str = "<u2",
    header_bytes: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in ``files``, which lists each file's ``path`` and ``length`` in bytes.

    Output columns: ``path``, ``doc_no`` (zero-based per file), ``start`` (token offset), ``n_tokens`` (excluding the
    separator) and ``terminated``. Consecutive separators delimit an empty document. Tokens after a file's last
    separator form an unterminated document. Empty files have no documents, and a truncated trailing ID is ignored.
    Rows containing nulls are skipped, and duplicate paths are deduplicated, keeping the greatest length.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    token_count = F.col("tokens")
    file_sizes = files.groupBy("path").agg(
        F.floor((F.max("length") - header_bytes) / bytes_per_token).alias("tokens")
    )
    file_sizes = materialize(
        file_sizes.filter(F.col("path").isNotNull() & (token_count > 0))
    )
    block_count = (
        file_sizes.agg(F.sum(F.ceil(token_count / block_tokens))).first()[0] or 1
    )
    partition_count = max(
        block_count // _BLOCKS_PER_TASK,
        min(block_count, files.sparkSession.sparkContext.defaultParallelism),
    )
    blocks = file_sizes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.ceil(token_count / block_tokens) - 1))
    )

    scan_blocks = partial(
        _find_separators, separator_id, dtype, header_bytes, block_tokens
    )
    separators = materialize(
        blocks.repartition(partition_count, "path", "block").mapInArrow(
            scan_blocks, "path string, tokens long, block long, ends array<long>"
        )
    )
    last_end = F.try_element_at("ends", F.lit(-1))
    summaries = separators.select(
        "path", "block", F.size("ends").alias("count"), last_end.alias("last")
    )
    with_offsets = separators.join(
        prepare_lookup_side(_compute_block_offsets(summaries)), ["path", "block"]
    )

    # Treat end of file as the end of an unterminated final document.
    is_unterminated = ((F.col("block") + 1) * block_tokens >= token_count) & (
        F.coalesce(last_end, "last_before") < token_count - 1
    )
    with_offsets = with_offsets.withColumn(
        "ends",
        F.when(is_unterminated, F.array_append("ends", token_count)).otherwise(
            F.col("ends")
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("last_before")), 1, F.size("ends")
    )
    bounds = F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("end"))
    return with_offsets.select(
        "path", "tokens", "count_before", F.posexplode(bounds).alias("place", "doc")
    ).select(
        "path",
        (F.col("count_before") + F.col("place")).alias("doc_no"),
        (F.col("doc.previous") + 1).alias("start"),
        (F.col("doc.end") - F.col("doc.previous") - 1).alias("n_tokens"),
        (F.col("doc.end") < token_count).alias("terminated"),
    )


def _find_separators(
    separator_id: int,
    dtype: str,
    header_bytes: int,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bytes_per_token = np.dtype(dtype).itemsize
    for batch in batches:
        for index, block in enumerate(batch.to_pylist()):
            start = block["block"] * block_tokens
            count = min(block_tokens, block["tokens"] - start)
            with open_file(block["path"]) as file:
                ids = np.frombuffer(
                    file.read_at(
                        count * bytes_per_token, header_bytes + start * bytes_per_token
                    ),
                    dtype,
                    count,
                )
            ends = start + np.flatnonzero(ids == separator_id)
            yield batch[index : index + 1].append_column(
                "ends", to_lists(ends, [len(ends)])
            )


def _compute_block_offsets(summaries: DataFrame) -> DataFrame:
    """Return, for each block, the count of preceding separators in its file and the last one's position (-1 if none).

    Uses a two-level prefix scan, within and across sections, so no single task processes every block of a large file.
    """

    def build_prefix_aggregates(window: WindowSpec, level: str) -> list[Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return [
            F.sum("count").over(preceding).alias(f"{level}_count"),
            F.max("last").over(preceding).alias(f"{level}_last"),
        ]

    summaries = summaries.withColumn(
        "section", F.floor(F.col("block") / _BLOCKS_PER_SECTION)
    )
    sections = summaries.groupBy("path", "section").agg(
        F.sum("count").alias("count"), F.max("last").alias("last")
    )
    section_offsets = sections.select(
        "path",
        "section",
        *build_prefix_aggregates(
            Window.partitionBy("path").orderBy("section"), "outer"
        ),
    )
    local_offsets = summaries.select(
        "path",
        "section",
        "block",
        *build_prefix_aggregates(
            Window.partitionBy("path", "section").orderBy("block"), "inner"
        ),
    )
    return local_offsets.join(section_offsets, ["path", "section"]).select(
        "path",
        "block",
        (F.zeroifnull("outer_count") + F.zeroifnull("inner_count")).alias(
            "count_before"
        ),
        F.coalesce("inner_last", "outer_last", F.lit(-1)).alias("last_before"),
    )
