"""Group row changes into load batches, and render batches as bulk-load requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.json_values import json_array
from wakeline.functions.temporal import floor_div, floor_time
from wakeline.operators.envelopes import merge_type
from wakeline.operators.ordered import get_latest_by_key, with_running_aggregates, total
from wakeline.operators.typed_changes import get_distinct_writes
from wakeline.workspace import materialize

# The target's bulk-load endpoint, and the headers that declare the body as a JSON array of rows.
LOAD_PATH = "/api/%s/%s/_stream_load"
LOAD_HEADERS = {"format": "json", "strip_outer_array": "true"}

BATCH_KEY = ("merge_type", "db", "tbl")
MAX_BATCH_BYTES = 65_536


def to_load_rows(
    changes: DataFrame, window: Column, *extra_columns: Column
) -> DataFrame:
    """Project row changes to the columns a load needs: ``window``, ``BATCH_KEY``, ``seq`` and the ``image`` JSON."""
    merge_type_col = merge_type(F.col("op")).alias("merge_type")
    return changes.select(
        window,
        merge_type_col,
        "db",
        "tbl",
        "seq",
        F.col("image_json").alias("image"),
        *extra_columns,
    )


def group_into_batches(rows: DataFrame, window: str) -> DataFrame:
    """Collect load rows into a ``rows`` array per window and ``BATCH_KEY``, deduplicated and sorted by ``seq``.

    A batch is a single value, so the window must be short enough for one table's changes to fit in memory.
    Use :func:`chunk_by_size` to split a backlog.
    """
    return rows.groupBy(window, *BATCH_KEY).agg(
        F.sort_array(F.collect_set(F.struct("seq", "image"))).alias("rows")
    )


def load_label(*id_columns: Column | str) -> Column:
    """Build an idempotency key from a load's contents, so that the target can detect a resent load."""
    return F.sha2(F.to_json(F.struct(*id_columns)), 256)


def with_load_request(
    batches: DataFrame, json_rows: Column, label: Column
) -> DataFrame:
    """Add the ``path``, ``load_label``, ``headers`` and ``body`` of each batch's bulk-load request."""
    static_headers = (F.lit(text) for header in LOAD_HEADERS.items() for text in header)
    headers = F.create_map(
        F.lit("label"), "load_label", F.lit("merge_type"), "merge_type", *static_headers
    )
    request = {
        "path": F.format_string(LOAD_PATH, "db", "tbl"),
        "headers": headers,
        "body": json_array(json_rows),
    }
    return batches.withColumn("load_label", label).withColumns(request)


def window_requests(rows: DataFrame) -> DataFrame:
    """Build one request per ``window_start`` and ``BATCH_KEY`` from the given load rows."""
    seqs = F.col("rows.seq")
    stats = {
        "row_count": F.size(seqs).cast("bigint"),
        "first_seq": F.array_min(seqs),
        "last_seq": F.array_max(seqs),
    }
    batches = group_into_batches(rows, "window_start").withColumns(stats)
    return with_load_request(
        batches, F.col("rows.image"), load_label("window_start", *BATCH_KEY, *stats)
    ).drop("rows")


def compacted_batches(changes: DataFrame, key: str) -> DataFrame:
    """Group typed changes into one-second batches, keeping only the latest write per key.

    Batching by merge type alone would separate a delete from a re-insert of the same key. After compaction each key
    is in only one batch per window, so a window's batches can be loaded in any order.
    """
    merge_type_col = (
        F.when(F.col("is_delete"), "DELETE")
        .otherwise(merge_type(F.col("op")))
        .alias("merge_type")
    )
    window = floor_time(F.col("committed_at")).alias("window_start")
    writes = get_distinct_writes(changes, key).select(
        window, "db", key, "seq", merge_type_col, "row"
    )
    latest_writes = get_latest_by_key(
        writes, ["window_start", "db", key], "seq", folded=F.count("*") - 1
    )
    return latest_writes.groupBy("window_start", "db", "merge_type").agg(
        F.count("*").alias("row_count"),
        F.sort_array(F.collect_list(F.struct(key, "seq", "row"))).alias("rows"),
        F.max("seq").alias("last_seq"),
        F.sum("folded").alias("folded_writes"),
    )


def chunk_by_size(rows: DataFrame, keys: Sequence[str], max_bytes: int) -> DataFrame:
    """Deduplicate by ``seq`` and add a ``chunk_no`` that increments every ``max_bytes`` of ``size`` per key group.

    A row is never split, so a chunk can exceed the limit by less than the size of its last row.
    """
    if max_bytes < 1:
        raise ValueError(f"the size limit must be at least 1 byte, got {max_bytes}")
    with_offsets = with_running_aggregates(
        materialize(rows.dropDuplicates(["seq"])),
        keys,
        "seq",
        before={"offset": total(F.col("size"))},
    )
    return with_offsets.withColumn(
        "chunk_no", floor_div(F.col("offset"), max_bytes)
    ).drop("offset")


def aggregate_with_seq_range(
    rows: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate the named measures per group, followed by ``first_seq`` and ``last_seq``."""
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return rows.groupBy(*keys).agg(
        *agg_exprs, F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
