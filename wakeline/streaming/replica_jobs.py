"""Jobs that maintain a replica or aggregates of a single table from its typed change log."""

from __future__ import annotations

from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.location import Location
from wakeline.operators.history import count_stale_writes
from wakeline.operators.typed_changes import (
    to_state,
    fold_state,
    live,
    log_to_state,
    snapshot_to_state,
    to_typed_writes,
    find_invalid_changes,
)
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.keyed import KeyedTable, PartitionLayout, build_database_layout
from wakeline.streaming.job import StreamJob

_SNAPSHOT_BATCH = -1


class ReplicaJob(StreamJob):
    """Merges the change stream into a replica that starts empty or is bootstrapped from a snapshot."""

    def __init__(self, key: str, output: Location, progress: Location | None = None):
        super().__init__(output, progress)
        self.replica = KeyedTable(
            output / "replica",
            partial(fold_state, key=key),
            PartitionLayout(["db", key]),
        )
        self.quarantine = BatchFolder(output / "quarantine")
        self._key = key

    def load_snapshot(self, snapshot_df: DataFrame) -> Self:
        """Load the snapshot as the initial state, unless the replica already exists.

        Log processing starts from the position where the snapshot began. Changes made during the snapshot
        are reapplied idempotently, so none are missed.
        """
        if self.replica.last_batch_id() is None:
            if self.progress.read_note("hand_over") is None:
                self.progress.write_note(
                    "hand_over",
                    {"after_seq": snapshot_df.agg(F.min("read_seq")).first()[0]},
                )
            self.replica.merge(snapshot_to_state(snapshot_df), _SNAPSHOT_BATCH)
        return self

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        after_seq = (self.progress.read_note("hand_over") or {}).get("after_seq")
        return (
            stream_df
            if after_seq is None
            else stream_df.filter(F.col("seq") > after_seq)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(find_invalid_changes(batch_df, self._key), batch_id)
        self.replica.merge(
            log_to_state(to_typed_writes(batch_df, self._key), self._key), batch_id
        )


class LateChangeJob(StreamJob):
    """Maintains a replica and records arrival metadata for counting stale, late-arriving writes."""

    def __init__(self, key: str, output: Location, progress: Location | None = None):
        super().__init__(output, progress)
        self.replica = KeyedTable(
            output / "replica",
            partial(fold_state, key=key),
            PartitionLayout(["db", key]),
        )
        self._arrivals = BatchFolder(output / "arrivals")
        self._key = key

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_typed_writes(stream_df, self._key).select(
            "db", self._key, "seq", "received_at", "is_delete", "row"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrivals.write(
            batch_df.select("db", self._key, "seq", "received_at"), batch_id
        )
        self.replica.merge(to_state(batch_df, self._key), batch_id)

    def replica_with_stale_writes(self) -> DataFrame:
        return self.replica.read().join(
            count_stale_writes(self._arrivals.read(), self._key), ["db", self._key]
        )


class LiveTotalsJob(StreamJob):
    """Maintains the count, sum and maximum of ``amount`` over non-deleted rows, per database and ``group_col``.

    Totals are stored per partition of the row store, and each batch re-aggregates only the partitions it rewrote.
    This retracts old row versions, including from the maximum, without relying on ``before`` images, which would
    not match the aggregated values if a change were lost.
    """

    def __init__(
        self,
        key: str,
        group_col: str,
        amount: str,
        output: Location,
        progress: Location | None = None,
    ):
        super().__init__(output, progress)
        self.rows = KeyedTable(
            output / "rows", partial(fold_state, key=key), build_database_layout(key)
        )
        self._totals = BatchFolder(output / "totals")
        self._key = key
        self._group = group_col
        self._amount = amount

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        state_df = to_state(to_typed_writes(stream_df, self._key), self._key)
        return state_df.select(
            "db", self._key, "last_seq", "is_deleted", self._group, self._amount
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.merge(batch_df, batch_id)
        totals = (
            live(self.rows.read_rewritten(batch_id - 1, batch_id))
            .groupBy("part", "db", self._group)
            .agg(
                F.count("*").alias("rows"),
                F.sum(self._amount).alias("sum"),
                F.max(self._amount).alias("max"),
            )
        )
        if batch_id > 0:
            current_paths = {
                version.path for version in self.rows.parts(batch_id).values()
            }
            replaced_partitions = [
                partition
                for partition, version in self.rows.parts(batch_id - 1).items()
                if version.path not in current_paths
            ]
            totals = totals.union(
                self._totals.read([batch_id - 1]).filter(
                    ~F.col("part").isin(replaced_partitions)
                )
            )
        self._totals.write(totals, batch_id)

    def totals(self) -> DataFrame:
        """Return ``rows``, ``sum`` and ``max`` per ``db`` and group. Sum and max are null if all amounts are null."""
        partition_totals = self._totals.latest()
        total = F.sum("sum").cast(partition_totals.schema["sum"].dataType).alias("sum")
        return partition_totals.groupBy("db", self._group).agg(
            F.sum("rows").alias("rows"), total, F.max("max").alias("max")
        )
