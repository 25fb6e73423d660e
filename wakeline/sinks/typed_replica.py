"""Batch maintenance of one typed unique-key table."""

from __future__ import annotations

from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.location import Location
from wakeline.operators import typed_changes
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.keyed import DEFAULT_BUCKETS, KeyedTable, build_hash_layout
from wakeline.workspace import materialize


def _with_applied_at(state_df: DataFrame) -> DataFrame:
    return state_df.withColumn(
        "applied_at", F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    )


class TypedReplica:
    """A replica hash-bucketed by (``db``, ``key``), with ``last_seq``, ``is_deleted`` and ``applied_at`` per row.

    Every operation commits atomically, so the previous state stays readable if one is interrupted.
    """

    def __init__(self, location: Location, key: str, buckets: int = DEFAULT_BUCKETS):
        reduce_by_key = partial(typed_changes.fold_state, key=key)
        self.table = KeyedTable(
            location / "rows", reduce_by_key, build_hash_layout(["db", key], buckets)
        )
        self.quarantine = BatchFolder(location / "quarantine")
        self._key = key

    def _replace(self, df: DataFrame) -> None:
        reordered_df = df.select("db", self._key, *df.drop("db", self._key).columns)
        self.table.replace(reordered_df, self.table.next_batch_id())

    def _add(self, state_df: DataFrame) -> None:
        if not state_df.isEmpty():
            self.table.merge(_with_applied_at(state_df), self.table.next_batch_id())

    def create_from(self, df: DataFrame) -> Self:
        """Create the replica from ``df`` if it does not already exist."""
        if self.table.last_batch_id() is None:
            self._replace(df)
        return self

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Apply typed changes and return every key's state with its ``merge_action``.

        Only the parts that the changes map to are compared, and only those with an applied change are rewritten.
        """
        self.quarantine.publish_if_changed(
            typed_changes.find_invalid_changes(changes_df, self._key)
        )
        join_keys = ["db", self._key]
        existing_df = self.table.read()
        incoming_df = materialize(
            typed_changes.get_latest_writes(changes_df, self._key)
        )
        outcome_df = materialize(
            typed_changes.compute_merge_outcome(
                self.table.read_parts_of(incoming_df), incoming_df, self._key
            )
        )
        self._add(
            outcome_df.filter(F.col("merge_action") != "kept").drop("merge_action")
        )
        unchanged_df = existing_df.join(incoming_df, join_keys, "left_anti").withColumn(
            "merge_action", F.lit("kept")
        )
        return outcome_df.unionByName(
            typed_changes.clear_tombstone_values(
                unchanged_df.select(*outcome_df.columns), self._key
            )
        )

    def backfill(
        self, databases_df: DataFrame, snapshot_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Backfill the given databases that have no rows or tombstones in the replica, and return their state."""
        existing_dbs_df = self.table.read().select("db").distinct()
        new_dbs_df = prepare_lookup_side(
            databases_df.select("db").exceptAll(existing_dbs_df)
        )
        backfilled_df = materialize(
            typed_changes.backfill(new_dbs_df, snapshot_df, changes_df, self._key)
        )
        self._add(backfilled_df)
        return backfilled_df

    def repair(self, fixes_df: DataFrame) -> None:
        """Upsert the state rows in ``fixes_df``. Unlike changes, fixes apply regardless of log position."""
        join_keys = ["db", self._key]
        self._replace(
            self.table.read()
            .join(fixes_df, join_keys, "left_anti")
            .unionByName(_with_applied_at(fixes_df))
        )

    def compact(
        self, df: DataFrame, changes_df: DataFrame, cutoff: Column
    ) -> DataFrame:
        """Overwrite the replica with ``df``, purging tombstones older than ``cutoff`` that no change still needs.

        Returns a per-database summary of retained and purged rows.
        """
        flagged_df = materialize(
            typed_changes.with_purge_flag(df, changes_df, self._key, cutoff)
        )
        self._replace(flagged_df.filter(~F.col("is_purged")).drop("is_purged"))
        return typed_changes.summarize_purge(flagged_df)
