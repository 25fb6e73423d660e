"""Jobs that store all or part of the raw change log, deduplicated by log position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.location import Location
from wakeline.operators.capture import (
    get_listed_databases,
    filter_listed_databases,
    with_listed_flag,
)
from wakeline.operators.envelopes import merge_type, row_changes
from wakeline.operators.schema_events import (
    route_lines,
    schema_entries,
    build_target_statements,
    find_untranslatable_entries,
)
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.journal import Journal, TableLogs
from wakeline.sinks.target import ConnectionFactory, run_statements
from wakeline.streaming.job import StreamJob
from wakeline.workspace import materialize


class RouteJob(StreamJob):
    """Writes every log line with its original payload, partitioned by route."""

    def __init__(self, output: Location, progress: Location | None = None):
        super().__init__(output, progress)
        self.routes = Journal(output / "routes", partition_by=["route"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return route_lines(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.routes.add(batch_df, batch_id)


class FanoutJob(StreamJob):
    """Appends row changes from listed databases to a separate directory per database and table."""

    def __init__(
        self, control: DataFrame, output: Location, progress: Location | None = None
    ):
        super().__init__(output, progress)
        self.tables = TableLogs(output)
        self._listed = get_listed_databases(control)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        output_cols = (
            merge_type(F.col("op")).alias("merge_type"),
            F.col("image_json").alias("image"),
        )
        return row_changes(stream_df).select("seq", "db", "tbl", *output_cols)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables.add(filter_listed_databases(batch_df, self._listed), batch_id)


class DedupeJob(StreamJob):
    """Deduplicates an at-least-once stream and records the number of duplicates dropped per log position."""

    def __init__(self, output: Location, progress: Location | None = None):
        super().__init__(output, progress)
        self.log = Journal(output / "log")
        self.copies = BatchFolder(output / "copies")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.log.add(batch_df, batch_id)
        delivered_df = batch_df.select("seq", "stream_key", F.lit(1).alias("dropped"))
        count_deltas = delivered_df.union(
            stored_df.select("seq", "stream_key", F.lit(-1))
        )
        duplicate_counts = count_deltas.groupBy("seq", "stream_key").agg(
            F.sum("dropped").alias("dropped")
        )
        self.copies.write(duplicate_counts.filter(F.col("dropped") > 0), batch_id)

    def redeliveries(self) -> DataFrame:
        """Count delivered, stored and dropped rows, and redelivered log positions, per ``stream_key``."""
        duplicate_counts = (
            self.copies.read()
            .groupBy("seq", "stream_key")
            .agg(F.sum("dropped").alias("dropped"))
        )
        combined_df = (
            self.log.read()
            .select("stream_key")
            .unionByName(duplicate_counts, allowMissingColumns=True)
        )
        stored_count = F.count_if(F.col("dropped").isNull())
        dropped_count = F.zeroifnull(F.sum("dropped"))
        return combined_df.groupBy("stream_key").agg(
            (stored_count + dropped_count).alias("delivered"),
            stored_count.alias("stored"),
            dropped_count.alias("dropped_copies"),
            F.count("dropped").alias("repeated_positions"),
        )


class StatementJob(StreamJob):
    """Journals the target DDL for each schema change in a listed database and quarantines untranslatable entries.

    If ``connect`` is set, the statements are also executed on the target and the results are stored in ``outcomes``.
    A batch that fails before its results are stored re-executes its statements on retry.
    """

    def __init__(
        self,
        control: DataFrame,
        output: Location,
        progress: Location | None = None,
        connect: ConnectionFactory | None = None,
    ):
        super().__init__(output, progress)
        self.statements = Journal(output / "statements", identity=("seq", "entry_no"))
        self.quarantine = Journal(output / "quarantine", identity=("seq", "entry_no"))
        self.outcomes = BatchFolder(output / "outcomes")
        self._listed = get_listed_databases(control)
        self._connect = connect

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = with_listed_flag(schema_entries(batch_df), self._listed)
        entries = materialize(entries.filter(F.col("is_listed") | F.col("db").isNull()))
        self.quarantine.add(find_untranslatable_entries(entries), batch_id)
        new_statements = self.statements.add(build_target_statements(entries), batch_id)
        if self._connect is not None and not self.outcomes.has(batch_id):
            self.outcomes.write(run_statements(new_statements, self._connect), batch_id)

    def in_order(self) -> DataFrame:
        """Return the journaled statements in log order, regardless of arrival order."""
        return self.statements.read().orderBy("seq", "entry_no")
