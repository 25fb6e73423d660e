"""Storage for a set of table replicas and their catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import is_among
from wakeline.location import Location
from wakeline.operators.catalog import get_catalog_tables, find_altered_tables
from wakeline.operators.replication import (
    conform_rows,
    fold_rows,
    explode_replica_cells,
    summarize_replica_contents,
    compute_replica_counts,
    get_visible_cell,
)
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.sinks.folders import BatchFolder, build_table_partition_columns
from wakeline.sinks.keyed import KeyedTable, PartitionLayout
from wakeline.workspace import materialize


class ReplicaSet:
    """One unique-key replica per database and table, each in its own partition folder.

    A batch rewrites the table parts it touches. That same batch moves renamed tables to the folders for their new
    names and removes the values of dropped columns.
    """

    def __init__(self, location: Location):
        self.rows = KeyedTable(
            location / "rows",
            fold_rows,
            PartitionLayout(["row_key"], build_table_partition_columns()),
        )
        self._catalog = BatchFolder(location / "catalog")
        self._names: tuple[int, DataFrame] | None = None

    def catalog_version(self, as_of: int) -> int | None:
        """Return the ID of the last batch at or before ``as_of`` that changed the catalog."""
        return max(
            (batch_id for batch_id in self._catalog.batch_ids() if batch_id <= as_of),
            default=None,
        )

    def history(self, as_of: int) -> DataFrame | None:
        """Return the catalog history as of batch ``as_of``, or None if none had been written by then."""
        version = self.catalog_version(as_of)
        return None if version is None else self._catalog.read([version])

    def store_history(self, history_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's catalog history and read it back. Readers see it once the batch's rows are committed."""
        self._catalog.write(history_df, batch_id)
        return self._catalog.read([batch_id])

    def next_batch_id(self) -> int:
        return max(self._catalog.next_batch_id(), self.rows.next_batch_id())

    def _conform(self, df: DataFrame, batch_id: int) -> DataFrame:
        version = self.catalog_version(batch_id)
        if self._names is None or self._names[0] != version:
            self._names = version, prepare_lookup_side(
                get_catalog_tables(self.history(version)).drop("db", "columns")
            )
        return conform_rows(df.drop("tbl"), self._names[1])

    def merge(
        self, writes_df: DataFrame, batch_id: int, discard_dbs: Sequence[str] = ()
    ) -> None:
        """Apply a batch's writes and catalog changes, first deleting the existing rows of ``discard_dbs``.

        ``writes_df`` is read more than once, so materialize it first if it is expensive to compute.
        """
        writes_df = self._conform(writes_df, batch_id)
        is_discarded = is_among("db", discard_dbs)
        prev_history_df = (
            self.history(batch_id - 1)
            if discard_dbs or self._catalog.has(batch_id)
            else None
        )
        if prev_history_df is None:
            self.rows.merge(writes_df, batch_id, rereadable=True)
            return
        affected_df = find_altered_tables(
            prev_history_df, self.history(batch_id)
        ).union(get_catalog_tables(prev_history_df).filter(is_discarded))
        self.rows.merge(
            writes_df,
            batch_id,
            lambda df: self._conform(df.filter(~is_discarded), batch_id),
            affected_df,
            rereadable=True,
        )

    def replace(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite all replicas with ``df``, which must have one row per key, and return the rows as written.

        The rows are materialized first because range partitioning would otherwise recompute them for sampling.
        """
        df = materialize(self._conform(df, batch_id))
        self.rows.replace(df, batch_id)
        return df

    def tables(self) -> DataFrame:
        return get_catalog_tables(self.history(self.rows.last_batch_id()))

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return all replica rows, including tombstones, and the catalog tables as of the same batch."""
        batch_id = self.rows.last_batch_id()
        return self.rows.read(batch_id), get_catalog_tables(self.history(batch_id))

    def table(self, db: str, tbl: str) -> DataFrame:
        """Return the live rows of one replica with every column as a string. Scans only that table's folder."""
        batch_id = self.rows.last_batch_id()
        entry_df = get_catalog_tables(self.history(batch_id)).filter(
            (F.col("db") == db) & (F.col("tbl") == tbl)
        )
        entry = entry_df.first()
        if entry is None:
            raise LookupError(f"there is no replica of {db}.{tbl}")
        cells = (
            get_visible_cell(column.name, column.types[0].seq).alias(column.name)
            for column in entry.columns
        )
        return (
            self.rows.read_folders_of(entry_df, batch_id)
            .filter(~F.col("is_delete"))
            .select(*cells)
        )

    def cells(self) -> DataFrame:
        return explode_replica_cells(*self.read())

    def counts(self) -> DataFrame:
        return compute_replica_counts(*self.read())

    def contents(self) -> DataFrame:
        return summarize_replica_contents(*self.read())
