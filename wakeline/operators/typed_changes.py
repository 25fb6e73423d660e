"""Merge a table's typed change log into its snapshots and replicas.

A typed change has ``seq``, ``db``, ``op``, ``committed_at``, ``received_at`` and the structs ``before_row``
and ``after_row``. ``key`` names the field that is the primary key within a database; all other fields are
*value columns*. A *state* has one row per key: ``last_seq``, ``is_deleted`` and the value columns, which
are null in a tombstone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import built_once
from wakeline.operators.envelopes import OPS
from wakeline.operators.ordered import get_latest_by_key
from wakeline.operators.sizing import prepare_lookup_side


def get_value_columns(changes: DataFrame, key: str) -> list[str]:
    return [name for name in changes.schema["after_row"].dataType.names if name != key]


def _select_image() -> Column:
    return F.when(F.col("op") == "d", F.col("before_row")).otherwise(F.col("after_row"))


@built_once
def _get_rejection_reason(key: str) -> Column:
    op = F.col("op")
    return (
        F.when(op.isNull() | ~op.isin(*OPS), "bad_op")
        .when(_select_image().isNull(), "no_image")
        .when(_select_image()[key].isNull(), "no_key")
    )


def find_invalid_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return invalid changes with their rejection ``reason``, deduplicated by ``seq``."""
    return (
        changes.withColumn("reason", _get_rejection_reason(key))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["seq"])
    )


@built_once
def _build_write_columns(
    key: str, *value_names: str
) -> tuple[Column, tuple[Column | str, ...]]:
    """Return the array of ``of_old_key`` flags to explode per change, and the columns to select for each write."""
    op, before, after, is_old_key = map(
        F.col, ("op", "before_row", "after_row", "of_old_key")
    )
    is_key_change = F.coalesce((op == "u") & (before[key] != after[key]), F.lit(False))
    is_delete = is_old_key | (op == "d")

    def build_value_struct(image: Column) -> Column:
        return F.struct(*(image[name].alias(name) for name in value_names))

    old_key_flags = F.when(is_key_change, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return old_key_flags, (
        "db",
        F.when(is_delete, before[key]).otherwise(after[key]).alias(key),
        "seq",
        "op",
        "committed_at",
        "received_at",
        is_delete.alias("is_delete"),
        is_key_change.alias("is_key_change"),
        before[key].alias("prior_key"),
        F.when(~is_delete, build_value_struct(after)).alias("row"),
        build_value_struct(before).alias("prior_row"),
    )


def to_typed_writes(changes: DataFrame, key: str) -> DataFrame:
    """Convert valid changes to upserts and deletes, without deduplicating.

    An update that changes the key produces two writes: an upsert of the new key and a delete of the old one. Besides
    the change's metadata columns, a write has ``key``, ``is_delete``, ``is_key_change``, ``prior_key`` (the key in
    ``before_row``), and the value columns as the structs ``row`` (null for a delete) and ``prior_row``.
    """
    old_key_flags, columns = _build_write_columns(key, *get_value_columns(changes, key))
    return (
        changes.filter(_get_rejection_reason(key).isNull())
        .withColumn("of_old_key", F.explode(old_key_flags))
        .select(*columns)
    )


def get_distinct_writes(changes: DataFrame, key: str) -> DataFrame:
    """Return deduplicated writes. Only the columns used downstream are shuffled."""
    return to_typed_writes(changes, key).dropDuplicates(["seq", "is_delete"])


def to_state(writes: DataFrame, key: str) -> DataFrame:
    """Project writes to the state schema, without deduplicating by key."""
    return writes.select(
        "db",
        key,
        F.col("seq").alias("last_seq"),
        F.col("is_delete").alias("is_deleted"),
        "row.*",
    )


def fold_state(rows: DataFrame, key: str) -> DataFrame:
    """Keep the latest row per key by ``last_seq``. If ``origin`` is present, ties prefer the log over the snapshot."""
    order_by = (
        F.struct("last_seq", F.col("origin") == "log")
        if "origin" in rows.columns
        else "last_seq"
    )
    return get_latest_by_key(rows, ["db", key], order_by)


def live(state: DataFrame) -> DataFrame:
    return state.filter(~F.col("is_deleted")).drop("is_deleted")


def snapshot_to_state(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to upserts at their read position, with ``origin`` set to ``snapshot``."""
    metadata_columns = {"is_deleted": F.lit(False), "origin": F.lit("snapshot")}
    return snapshot.withColumnRenamed("read_seq", "last_seq").withColumns(
        metadata_columns
    )


def log_to_state(writes: DataFrame, key: str) -> DataFrame:
    """Project writes to the schema of :func:`snapshot_to_state`, with ``origin`` set to ``log``."""
    return to_state(writes, key).withColumn("origin", F.lit("log"))


def merge_snapshot_and_writes(
    snapshot: DataFrame, writes: DataFrame, key: str
) -> DataFrame:
    """Merge a snapshot and writes into the latest state per key. Images are full rows, so overlap is safe."""
    return fold_state(
        log_to_state(writes, key).unionByName(snapshot_to_state(snapshot)), key
    ).drop("origin")


def restore(
    snapshot: DataFrame, changes: DataFrame, key: str, restore_time: Column
) -> DataFrame:
    """Return live rows as of the last log position committed before ``restore_time``, or no rows if there is none."""
    restore_seq = (
        changes.filter(F.col("committed_at") < restore_time).agg(F.max("seq")).scalar()
    )
    writes = to_typed_writes(changes.filter(F.col("seq") <= restore_seq), key)
    return live(
        merge_snapshot_and_writes(
            snapshot.filter(F.col("read_seq") <= restore_seq), writes, key
        )
    )


def backfill(
    databases: DataFrame, snapshot: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Build the state of each given database from its snapshot and the writes after that snapshot began."""
    snapshot_rows = snapshot.join(databases, "db", "left_semi")
    start_seqs = databases.join(
        snapshot_rows.groupBy("db").agg(F.min("read_seq").alias("start")), "db", "left"
    )
    writes = to_typed_writes(changes, key).join(prepare_lookup_side(start_seqs), "db")
    return merge_snapshot_and_writes(
        snapshot_rows,
        writes.filter(F.col("start").isNull() | (F.col("seq") > F.col("start"))),
        key,
    )


def get_latest_writes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest state per key, using only the change log."""
    return fold_state(to_state(to_typed_writes(changes, key), key), key)


def clear_tombstone_values(outcome: DataFrame, key: str) -> DataFrame:
    value_names = outcome.drop(
        "db", key, "last_seq", "is_deleted", "merge_action"
    ).columns
    return outcome.withColumns(
        {name: F.when(~F.col("is_deleted"), F.col(name)) for name in value_names}
    )


def compute_merge_outcome(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the merged row and its ``merge_action`` for each key in the ``incoming`` state.

    The action is kept, inserted, updated or deleted. A stored row is replaced only by a strictly higher ``last_seq``,
    so the merge is idempotent.
    """
    value_names = incoming.drop("db", key, "last_seq", "is_deleted").columns
    version = F.struct("last_seq", "is_deleted", *value_names)
    old = F.col("old")
    new = F.col("new")
    version_pairs = incoming.select("db", key, version.alias("new"))
    version_pairs = version_pairs.join(
        stored.select("db", key, version.alias("old")), ["db", key], "left"
    )
    is_stale = old.isNotNull() & (new["last_seq"] <= old["last_seq"])
    action = (
        F.when(is_stale, "kept")
        .when(new["is_deleted"], "deleted")
        .when(~old["is_deleted"], "updated")
        .otherwise("inserted")
    )
    merged = version_pairs.select(
        "db",
        key,
        F.when(is_stale, old).otherwise(new).alias("winner"),
        action.alias("merge_action"),
    )
    value_columns = (F.col("winner")[name].alias(name) for name in value_names)
    return clear_tombstone_values(
        merged.select(
            "db",
            key,
            "winner.last_seq",
            "winner.is_deleted",
            "merge_action",
            *value_columns,
        ),
        key,
    )


def with_purge_flag(
    replica: DataFrame, changes: DataFrame, key: str, cutoff: Column
) -> DataFrame:
    """Flag tombstones applied before ``cutoff`` as ``is_purged``, unless a late upsert would then resurrect the row."""
    late_upserts = to_typed_writes(
        changes.filter(F.col("received_at") >= cutoff), key
    ).filter(~F.col("is_delete"))
    joined = replica.join(
        late_upserts.groupBy("db", key).agg(F.min("seq").alias("oldest_late")),
        ["db", key],
        "left",
    )
    has_stale_upsert = F.coalesce(
        F.col("oldest_late") <= F.col("last_seq"), F.lit(False)
    )
    is_purged = F.col("is_deleted") & (F.col("applied_at") < cutoff) & ~has_stale_upsert
    return joined.withColumn("is_purged", is_purged).drop("oldest_late")


def summarize_purge(flagged: DataFrame) -> DataFrame:
    """Summarize retained and purged rows per database from the output of :func:`with_purge_flag`."""
    is_deleted = F.col("is_deleted")
    is_purged = F.col("is_purged")
    return flagged.groupBy("db").agg(
        F.count_if(~is_deleted).alias("live_rows"),
        F.count_if(is_deleted & ~is_purged).alias("kept_tombstones"),
        F.count_if(is_purged).alias("purged_tombstones"),
        F.max(F.when(is_purged, F.col("last_seq"))).alias("purged_through_seq"),
    )
