"""Preserve log order for row changes and schema changes that arrive out of order."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import is_among
from wakeline.location import Location
from wakeline.operators.as_of import lookup_as_of
from wakeline.operators.capture import create_database_lookup, filter_listed_databases
from wakeline.operators.envelopes import ROW, SCHEMA
from wakeline.operators.schema_events import filter_table_changes, schema_entries
from wakeline.sinks.folders import (
    BatchFolder,
    collect_distinct_names,
    safe_folder_name,
    build_folder_filter,
)
from wakeline.sinks.journal import Journal, SeqRange
from wakeline.workspace import materialize

LINE_COLUMNS = ("seq", "shape", "db", "tbl", "op", "payload")


class PendingChanges(NamedTuple):
    """The row changes to apply (``lines``) and the databases whose state must be cleared first (``discard``)."""

    lines: DataFrame
    discard: list[str]

    def lines_of(self, databases: list[str]) -> DataFrame:
        """Return the lines for the given databases, pruning the partitions of other databases."""
        pruned_lines = self.lines.filter(build_folder_filter("database", databases))
        return filter_listed_databases(
            pruned_lines, create_database_lookup(pruned_lines.sparkSession, databases)
        )


def _with_journal_columns(lines: DataFrame, read_key: Column) -> DataFrame:
    database = F.when(F.col("shape") == ROW, safe_folder_name(F.col("db"))).otherwise(
        "any"
    )
    return lines.select(
        *LINE_COLUMNS,
        read_key.cast("string").alias("read_key"),
        database.alias("database"),
    )


def _build_row_change_filter(databases: DataFrame) -> Column:
    """Build a partition filter for the row changes of each given ``db``, so other partitions are not scanned."""
    return (F.col("shape") == ROW) & is_among(
        "database", collect_distinct_names(databases, safe_folder_name(F.col("db")))
    )


class OrderedLog:
    """A journal of decoded lines, partitioned by database, that finds row changes to replay after late schema events.

    A row change is interpreted using its table name's *binding* as of its log position, such as the key
    columns. Most late schema events leave bindings unchanged. A late CREATE or RENAME typically provides a
    binding for previously unbound rows, which can then be applied directly. A database is rebuilt from the
    journal only if rows were already applied with an incorrect binding.
    """

    def __init__(self, location: Location):
        # Snapshot lines share one log position, so their keys are needed to distribute a large database across tasks.
        self._lines = Journal(
            location / "lines",
            ["shape", "database"],
            dealt_by=["seq", "read_key"],
            small_files=True,
        )
        self._entries = BatchFolder(location / "schema_entries")

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Store a batch's new lines and their schema entries. ``lines`` must contain ``LINE_COLUMNS``."""
        new_lines = self._lines.add_and_measure(
            _with_journal_columns(lines, F.lit(None)), batch_id
        )
        if (
            self._lines.batch(batch_id) / f"shape={SCHEMA}"
        ).exists() or not self._entries.batch_ids():
            self._entries.write(
                schema_entries(new_lines.filter(F.col("shape") == SCHEMA)), batch_id
            )

    def add_snapshot(
        self, read_events: DataFrame, entries: DataFrame, batch_id: int
    ) -> None:
        """Store snapshot read events and schema entries. The events share a log position; each has a ``read_key``."""
        self._lines.write(
            _with_journal_columns(read_events, F.col("read_key")), batch_id
        )
        self._entries.write(entries, batch_id)

    def lines(self, batch_id: int) -> DataFrame:
        return self._lines.read([batch_id])

    def entries(self, batch_id: int) -> DataFrame | None:
        """Return a batch's schema entries, or None if it has none and is not the first batch."""
        return self._entries.read([batch_id]) if self._entries.has(batch_id) else None

    def all_entries(self, max_batch_id: int) -> DataFrame:
        """Return the schema entries up to and including ``max_batch_id``."""
        return self._entries.read(
            [
                batch_id
                for batch_id in self._entries.batch_ids()
                if batch_id <= max_batch_id
            ]
        )

    def table_changes(self, max_batch_id: int) -> DataFrame:
        return filter_table_changes(self.all_entries(max_batch_id))

    def due(
        self,
        batch_id: int,
        old_bindings: DataFrame | None = None,
        bindings: DataFrame | None = None,
        spoiled: Iterable[str] = (),
    ) -> PendingChanges:
        """Return the batch's new row changes, plus earlier ones whose binding was changed by its schema events.

        ``spoiled`` lists additional databases that the caller knows must be rebuilt.
        """
        lines = self.lines(batch_id).filter(F.col("shape") == ROW)
        spoiled = set(spoiled)
        candidates = None if old_bindings is None else self._overtaken(batch_id)
        if candidates is not None:
            old_binding = F.col("was")
            new_binding = F.col("binding")
            bound_df = lookup_as_of(
                candidates,
                old_bindings.withColumnRenamed("binding", "was"),
                ["db", "tbl"],
                "was",
            )
            rebound_df = materialize(
                lookup_as_of(bound_df, bindings, ["db", "tbl"], "binding").filter(
                    ~old_binding.eqNullSafe(new_binding)
                )
            )
            lines = lines.unionByName(rebound_df.drop("was", "binding"))
            spoiled.update(
                collect_distinct_names(rebound_df.filter(old_binding.isNotNull()), "db")
            )
        if spoiled:
            needs_replay = _build_row_change_filter(
                create_database_lookup(lines.sparkSession, spoiled)
            )
            replay_lines = self._lines.read(
                [*self._lines.ids_before(batch_id), batch_id]
            ).filter(needs_replay)
            lines = lines.filter(~needs_replay).unionByName(replay_lines)
        return PendingChanges(lines, sorted(spoiled))

    def _overtaken(self, batch_id: int) -> DataFrame | None:
        """Find earlier batches' row changes with a higher ``seq`` than a new table change in the same database."""
        if not self._entries.has(batch_id):
            return None
        table_changes = filter_table_changes(self.entries(batch_id))
        seq_range = SeqRange.of(table_changes)
        recent_lines = (
            None
            if seq_range.low > seq_range.high
            else self._lines.stored_before(batch_id, SeqRange(seq_range.low))
        )
        if recent_lines is None:
            return None
        earliest_changes = table_changes.groupBy("db").agg(
            F.min("seq").alias("changed_at")
        )
        candidates = recent_lines.filter(_build_row_change_filter(table_changes)).join(
            earliest_changes, "db"
        )
        out_of_order_rows = materialize(
            candidates.filter(F.col("seq") > F.col("changed_at")).drop("changed_at")
        )
        return None if out_of_order_rows.isEmpty() else out_of_order_rows
