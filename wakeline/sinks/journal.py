"""Append-only logs that store each position exactly once, even with duplicate or late deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.binding import is_among
from wakeline.location import Location
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.sinks.folders import (
    TABLE_PARTITION_COLUMNS,
    BatchFolder,
    with_table_partitions,
)
from wakeline.workspace import materialize


class SeqRange(NamedTuple):
    """An inclusive range of log positions from ``low`` to ``high``; empty if ``low > high``."""

    low: int
    high: int = 2**63 - 1

    @classmethod
    def of(cls, df: DataFrame) -> SeqRange:
        min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
        return cls(0, -1) if min_seq is None else cls(min_seq, max_seq)

    def overlaps(self, other: SeqRange) -> bool:
        return max(self.low, other.low) <= min(self.high, other.high)


class Journal(BatchFolder):
    """Batches of rows with a ``seq`` column, deduplicated on the ``identity`` columns.

    A streaming ``dropDuplicates`` must either keep unbounded state or drop late rows. The journal instead
    deduplicates against stored rows, scanning only batches whose ``seq`` range overlaps the incoming batch, so
    cost scales with how late rows arrive rather than with the length of the log.
    """

    def __init__(
        self,
        location: Location,
        partition_by: Sequence[str] = (),
        identity: Sequence[str] = ("seq",),
        dealt_by: str | Sequence[str] = (),
        small_files: bool = False,
    ):
        super().__init__(
            location, partition_by, dealt_by=dealt_by, small_files=small_files
        )
        self._identity = list(identity)
        self._spans: dict[int, SeqRange] = {}
        self._delivered: dict[int, SeqRange] = {}

    def span(self, batch_id: int) -> SeqRange:
        """Return a ``seq`` range covering a stored batch, scanning the batch only if no range was recorded."""
        if batch_id not in self._spans:
            bounds = self.batch(batch_id).read_note("span")
            if bounds is None:
                bounds = self._delivered.pop(batch_id, None) or SeqRange.of(
                    self.read([batch_id])
                )
                self.batch(batch_id).write_note("span", bounds)
            self._spans[batch_id] = SeqRange(*bounds)
        return self._spans[batch_id]

    def ids_before(self, batch_id: int) -> list[int]:
        return [stored_id for stored_id in self.batch_ids() if stored_id < batch_id]

    def stored_before(self, batch_id: int, seq_range: SeqRange) -> DataFrame | None:
        """Return rows within ``seq_range`` from earlier batches, or None if no earlier batch overlaps it."""
        overlapping_ids = [
            stored_id
            for stored_id in self.ids_before(batch_id)
            if self.span(stored_id).overlaps(seq_range)
        ]
        return (
            self.read(overlapping_ids).filter(F.col("seq").between(*seq_range))
            if overlapping_ids
            else None
        )

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``df`` and drop rows already stored in earlier batches."""
        df = df.dropDuplicates(self._identity)
        if not self.ids_before(batch_id):
            return df
        df = materialize(df)
        partition_aggs = (
            F.collect_set(F.col(column).cast("string")) for column in self._partition_by
        )
        min_seq, max_seq, *partition_values = df.agg(
            F.min("seq"), F.max("seq"), *partition_aggs
        ).first()
        self._delivered[batch_id] = (
            SeqRange(0, -1) if min_seq is None else SeqRange(min_seq, max_seq)
        )
        existing_df = self.stored_before(batch_id, self._delivered[batch_id])
        if existing_df is None:
            return df
        # A duplicate has the same partition values as its original, so other partitions can be pruned.
        for column, values in zip(self._partition_by, partition_values):
            existing_df = existing_df.filter(is_among(column, values))
        # Match on the deduplication key alone, so full rows are reshuffled only if there are very many duplicates.
        duplicate_keys_df = df.select(*self._identity).join(
            existing_df, self._identity, "left_semi"
        )
        return df.join(
            prepare_lookup_side(duplicate_keys_df), self._identity, "left_anti"
        ).select(*df.columns)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows not already stored. Retrying a batch returns the same rows."""
        if not self.has(batch_id):
            self.write(self.unseen(df, batch_id), batch_id)
        return self.read([batch_id])

    def add_and_measure(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`add`, but record the ``seq`` range eagerly so later batches need not scan all partitions for it.

        The first batch skips the duplicate lookup that computes the range, so its range is observed during the write.
        """
        is_first_batch = not self.batch_ids()
        observation = Observation()
        if is_first_batch:
            df = df.observe(observation, F.min("seq"), F.max("seq"))
        new_rows_df = self.add(df, batch_id)
        # Spark may drop the observation from the plan of an empty batch.
        if is_first_batch and self.batch(batch_id).subfolders(1):
            min_seq, max_seq = observation.get.values()
            self._delivered[batch_id] = (
                SeqRange(0, -1) if min_seq is None else SeqRange(min_seq, max_seq)
            )
        self.span(batch_id)
        return new_rows_df


class TableLogs:
    """Append-only logs partitioned by database and table, deduplicated on ``seq`` across all partitions."""

    def __init__(self, location: Location):
        self._tables = location / "tables"
        self._attempts = location / "attempts"
        self._positions = Journal(location / "positions")

    def add(self, df: DataFrame, batch_id: int) -> None:
        if self._positions.has(batch_id):
            return
        new_rows_df = materialize(self._positions.unseen(df, batch_id))
        if self._tables.read_note("schema") is None:
            self._tables.write_note(
                "schema", with_table_partitions(new_rows_df, "seq").schema.jsonValue()
            )
        if self._attempts.read_note(str(batch_id)):
            # Appending to multiple partitions is not atomic, so a failed attempt may have left a partial write.
            existing_df = self.read().filter(
                F.col("seq").between(*SeqRange.of(new_rows_df))
            )
            missing_df = new_rows_df.join(existing_df, "seq", "left_anti")
        else:
            self._attempts.write_note(str(batch_id), True)
            missing_df = new_rows_df
        with_table_partitions(missing_df, "seq").write.mode("append").partitionBy(
            *TABLE_PARTITION_COLUMNS
        ).parquet(self._tables.path)
        self._positions.write(new_rows_df.select("seq"), batch_id)

    def read(self) -> DataFrame:
        schema = StructType.fromJson(self._tables.read_note("schema"))
        return self._tables.spark.read.schema(schema).parquet(self._tables.path)
