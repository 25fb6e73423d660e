"""Split a source table into chunks and key ranges, and verify a replica against it.

A snapshot has ``db``, the primary ``key``, ``read_seq`` (the log position at which the row was read) and
value columns. A chunk may have been read again later, so a key can have several rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.json_values import json_record
from wakeline.functions.temporal import floor_div
from wakeline.operators.ordered import get_latest_by_key, with_running_aggregates, total
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.operators.typed_changes import live, to_typed_writes
from wakeline.workspace import materialize


def _require_positive(name: str, value: int) -> None:
    if value < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")


def _get_value_columns(snapshot: DataFrame, key: str) -> list[str]:
    return [name for name in snapshot.columns if name not in ("db", key, "read_seq")]


def latest_reads(snapshot: DataFrame, key: str) -> DataFrame:
    return get_latest_by_key(snapshot, ["db", key], "read_seq")


def to_snapshot_events(
    snapshot: DataFrame, table: str, key: str, chunk_size: int
) -> DataFrame:
    """Convert each key's latest read to an ``r`` event, assigned to a key-ordered chunk within its database.

    Every event carries the position at which the snapshot began, from which the log must be replayed.
    """
    _require_positive("the chunk size", chunk_size)
    ranked = with_running_aggregates(
        materialize(latest_reads(snapshot, key)),
        ["db"],
        key,
        before={"rank": total(F.lit(1))},
    )
    return ranked.select(
        "db",
        key,
        F.lit(table).alias("tbl"),
        F.lit("r").alias("op"),
        snapshot.agg(F.min("read_seq")).scalar().alias("seq"),
        floor_div(F.col("rank"), chunk_size).alias("chunk_no"),
        *_get_value_columns(snapshot, key),
    )


def compute_split_points(snapshot: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return the keys that split each database's table into ranges with equal row counts.

    Uses exact ranks, because a quantile sketch works in doubles and returns nonexistent keys above 2**53.
    """
    _require_positive("the number of ranges", num_ranges)
    running_count = total(F.lit(1))
    ranked = with_running_aggregates(
        materialize(snapshot.select("db", key).distinct()),
        ["db"],
        key,
        {"below": running_count},
        {"above": running_count},
    )
    keys_below = F.col("below")
    key_count = F.col("below") + F.col("above") + 1
    first_split = F.call_function("div", keys_below * num_ranges, key_count) + 1
    last_split = F.least(
        F.call_function("div", (keys_below + 1) * num_ranges, key_count),
        F.lit(num_ranges - 1),
    )
    return ranked.filter(first_split <= last_split).select(
        "db",
        F.explode(F.sequence(first_split.cast("int"), last_split.cast("int"))).alias(
            "split_no"
        ),
        key_count.alias("key_count"),
        F.col(key).alias("split_id"),
    )


def diff_snapshot(
    snapshot: DataFrame, replica: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return the keys where replica and snapshot differ, and whether a write between their positions explains it.

    ``seq`` and ``source_row`` are included so that :func:`repairs` does not have to reread the source.
    """
    value_columns = _get_value_columns(snapshot, key)
    source_df = latest_reads(snapshot, key).select(
        "db", key, "read_seq", F.struct(*value_columns).alias("source_row")
    )
    replica_df = replica.select(
        "db",
        key,
        "last_seq",
        F.when(~F.col("is_deleted"), F.struct(*value_columns)).alias("stored_row"),
    )
    source_row = F.col("source_row")
    stored_row = F.col("stored_row")
    mismatches = source_df.join(replica_df, ["db", key], "full").filter(
        ~source_row.eqNullSafe(stored_row)
    )
    mismatches = materialize(mismatches)

    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(~source_row[name].eqNullSafe(stored_row[name]), name)
            for name in value_columns
        ),
    )
    mismatch_type = (
        F.when(stored_row.isNull(), "missing")
        .when(source_row.isNull(), "extra")
        .otherwise("different")
    )
    return mismatches.join(
        _find_timing_mismatches(mismatches, changes, key), ["db", key], "left"
    ).select(
        "db",
        key,
        mismatch_type.alias("problem"),
        F.when(
            source_row.isNotNull() & stored_row.isNotNull(), differing_columns
        ).alias("differing_columns"),
        F.col("explained").isNotNull().alias("timing_explains"),
        F.greatest("read_seq", "last_seq").alias("seq"),
        "source_row",
    )


def _find_timing_mismatches(
    mismatches: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    seq = F.col("seq")
    read_seq = F.col("read_seq")
    last_seq = F.col("last_seq")
    is_between_positions = (
        F.when(read_seq.isNull(), seq > last_seq)
        .when(last_seq.isNull(), seq <= read_seq)
        .otherwise(
            (seq > F.least(read_seq, last_seq))
            & (seq <= F.greatest(read_seq, last_seq))
        )
    )
    positions = prepare_lookup_side(
        mismatches.select("db", key, "read_seq", "last_seq")
    )
    intervening_writes = (
        to_typed_writes(changes, key)
        .join(positions, ["db", key])
        .filter(is_between_positions)
    )
    # Grouping by a new column decouples the join from this step's partitioning, so skewed keys can still be split.
    return (
        intervening_writes.select(F.struct("db", key).alias("hit"))
        .distinct()
        .select("hit.*", F.lit(True).alias("explained"))
    )


def repairs(mismatches: DataFrame, key: str) -> DataFrame:
    """Build upserts and deletes, as state rows, to fix the :func:`diff_snapshot` mismatches not explained by timing."""
    metadata_columns = (
        F.col("seq").alias("last_seq"),
        F.col("source_row").isNull().alias("is_deleted"),
    )
    return mismatches.filter(~F.col("timing_explains")).select(
        "db", key, *metadata_columns, "source_row.*"
    )


def _build_row_hashes(columns: Sequence[str]) -> list[Column]:
    """Build two 64-bit hashes of a row's JSON form, which distinguishes nulls, empty strings and field boundaries."""
    row_json = json_record(F.struct(*columns))
    return [
        F.xxhash64(F.lit(salt), row_json).cast("decimal(20,0)").alias(f"digest_{salt}")
        for salt in (1, 2)
    ]


def compare_range_checksums(
    snapshot: DataFrame, replica: DataFrame, key: str, range_width: int
) -> DataFrame:
    """Compare snapshot and replica by key range. Checksums sum the row hashes, which allows map-side aggregation."""
    _require_positive("the range width", range_width)
    digests = _build_row_hashes([key, *_get_value_columns(snapshot, key)])

    def compute_checksums(rows: DataFrame, side: str) -> DataFrame:
        hashed = rows.select(
            "db", floor_div(F.col(key), range_width).alias("range_no"), *digests
        )
        checksum = F.md5(
            F.concat_ws(":", F.count("*"), F.sum("digest_1"), F.sum("digest_2"))
        )
        ranges = hashed.groupBy("db", "range_no")
        return ranges.agg(
            F.count("*").alias(f"{side}_rows"), checksum.alias(f"{side}_checksum")
        )

    source_checksums = compute_checksums(latest_reads(snapshot, key), "source")
    replica_checksums = compute_checksums(live(replica), "replica")
    defaults = {
        "source_rows": 0,
        "replica_rows": 0,
        "source_checksum": "empty",
        "replica_checksum": "empty",
    }
    joined = source_checksums.join(
        replica_checksums, ["db", "range_no"], "full"
    ).fillna(defaults)
    return joined.select(
        "db",
        "range_no",
        "source_rows",
        "replica_rows",
        (F.col("source_checksum") == F.col("replica_checksum")).alias("in_sync"),
        "source_checksum",
        "replica_checksum",
    )
