"""Sync job that replicates every table in the listed databases from a single raw change log."""

from __future__ import annotations

from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.location import Location
from wakeline.operators.as_of import AsOfLookup, prepare_as_of
from wakeline.operators.capture import (
    create_database_lookup,
    filter_listed_databases,
    with_listed_flag,
)
from wakeline.operators.catalog import (
    build_catalog_history,
    get_name_bindings,
    get_skipped_changes,
    find_reverted_column_drops,
)
from wakeline.operators.envelopes import ROW, decode_lines, is_malformed
from wakeline.operators.images import parse_stored_images
from wakeline.operators.initial_load import (
    build_create_table_entries,
    to_snapshot_read_lines,
)
from wakeline.operators.messages import build_notification_records
from wakeline.operators.replication import (
    BINDING_INPUT_COLUMNS,
    key_changes,
    to_replica_writes,
)
from wakeline.operators.schema_events import (
    filter_table_changes,
    find_untranslatable_entries,
)
from wakeline.sinks.folders import BatchFolder, collect_distinct_names
from wakeline.sinks.replicas import ReplicaSet
from wakeline.sinks.topics import Broker
from wakeline.streaming.job import StreamJob
from wakeline.streaming.ordered_log import LINE_COLUMNS, PendingChanges, OrderedLog
from wakeline.streaming.steps import Step, StepLog
from wakeline.workspace import materialize


class SyncJob(StreamJob):
    """Applies row and schema changes in log order, quarantines unapplied changes, and publishes load notifications.

    ``control`` is read when the job is created and may change between runs. Replicas of a database that is no longer
    listed are left unchanged. A new or re-added database is backfilled from the journal, which is why the journal also
    stores rows of unlisted databases. If ``retain_unlisted`` is false, those rows are not stored and no database can
    be added later.

    Notifications are stored in ``notices`` and forwarded to ``broker``. ``quarantine`` is a per-step audit log: a row
    quarantined as no_table is still applied in a later step if the missing schema event eventually arrives.
    """

    def __init__(
        self,
        control: DataFrame,
        output: Location,
        progress: Location | None = None,
        broker: Broker | None = None,
        retain_unlisted: bool = True,
    ):
        super().__init__(output, progress)
        self.replicas = ReplicaSet(output / "replicas")
        self.quarantine = BatchFolder(output / "quarantine")
        self.notices = BatchFolder(output / "notices")
        self.listed = collect_distinct_names(control, "member_id")
        self._broker = broker
        self._retain_unlisted = retain_unlisted
        self._log = OrderedLog(output / "journal")
        self._steps = StepLog(output / "steps")
        self._bindings: tuple[int, AsOfLookup] | None = None

    def load_snapshot(self, tables: DataFrame, rows: DataFrame, position: int) -> Self:
        """Load an initial snapshot taken at a log position, unless already loaded. Earlier log lines are skipped.

        See :mod:`wakeline.operators.initial_load` for the schemas of ``tables`` and ``rows``.
        """
        last_step = self._steps.last()
        if self.hand_over() is None:
            if last_step is not None:
                raise ValueError(
                    "the sync has begun without a snapshot and cannot take one now"
                )
            self.progress.write_note("hand_over", position)
        if last_step is None:
            if position != self.hand_over():
                raise ValueError(
                    f"the snapshot at position {self.hand_over()} is partly loaded; give that one again"
                )
            self._log.add_snapshot(
                to_snapshot_read_lines(rows, position),
                build_create_table_entries(tables, position),
                0,
            )
            self._steps.begin(None, self.listed)
        self._follow_control()
        return self

    def hand_over(self) -> int | None:
        """Return the log position of the initial snapshot, if any."""
        return self.progress.read_note("hand_over")

    def prepare(self, stream: DataFrame) -> DataFrame:
        position = self.hand_over()
        return decode_lines(
            stream if position is None else stream.filter(F.col("seq") > position)
        ).select(*LINE_COLUMNS)

    def resume(self) -> None:
        """Reject databases that cannot be backfilled, and finish an interrupted step unless the stream replays it."""
        last_step = self._steps.last()
        if last_step is None:
            return
        added_dbs = sorted(set(self.listed) - set(last_step.listed))
        if added_dbs and self.output.read_note("listed_only"):
            raise ValueError(
                f"the journal does not hold the history of {added_dbs[0]}; start a sync of its own for it"
            )
        if last_step.batch_id is None:
            self._take(last_step)

    def flush(self) -> None:
        self._follow_control()

    def _follow_control(self) -> None:
        """Apply a control table change in a separate step, unless a new batch has already applied it.

        Databases added during a batch's step are written once, which avoids rereading them to merge that batch.
        """
        self.resume()
        last_step = self._steps.last()
        if (
            last_step is not None
            and self._steps.has_ended(last_step)
            and last_step.listed != self.listed
        ):
            self._take(self._steps.begin(None, self.listed))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        step = self._steps.of_batch(batch_id) or self._steps.begin(
            batch_id, self.listed
        )
        if not self._retain_unlisted:
            if not self.output.read_note("listed_only"):
                self.output.write_note("listed_only", True)
            flagged = with_listed_flag(batch, self._table(step.listed))
            batch = flagged.filter(F.col("is_listed") | (F.col("shape") != ROW))
        self._log.add(batch, step.number)
        self._take(step)
        self._follow_control()

    def _table(self, databases: list[str] | set[str]) -> DataFrame:
        return create_database_lookup(self.output.spark, databases)

    def _take(self, step: Step) -> None:
        """Apply a step's log lines. Any lines it has must already be in the journal."""
        if self._steps.has_ended(step):
            return
        if step.batch_id is None and step.number > 0:
            self._log.add(self._log.lines(step.number - 1).limit(0), step.number)
        pending = self._advance_catalog(step)
        extra_cols = self._carried(step)
        changes = parse_stored_images(pending.lines_of(step.listed)).withColumns(
            extra_cols
        )
        keyed_changes = key_changes(
            self._bind(
                changes.select(*BINDING_INPUT_COLUMNS, "read_key", *extra_cols), step
            ),
            F.col("read_key"),
        )
        is_applied = F.col("unapplied").isNull()
        keyed_changes = materialize(self._trimmed(keyed_changes))

        self.replicas.merge(
            to_replica_writes(keyed_changes, *extra_cols), step.number, pending.discard
        )
        self.quarantine.write(self._set_aside(step, keyed_changes), step.number)
        self._loaded(
            keyed_changes.filter(is_applied).select("db", "tbl").distinct(), step.number
        )
        self._steps.end(step, pending.discard)

    def _carried(self, step: Step) -> dict[str, Column]:
        """Return extra columns to store alongside the cell values of each write."""
        return {}

    def _trimmed(self, keyed_changes: DataFrame) -> DataFrame:
        """Null out payloads that are not read downstream."""
        return keyed_changes.withColumn(
            "payload", F.when(F.col("unapplied").isNotNull(), F.col("payload"))
        )

    def _loaded(self, tables: DataFrame, step_no: int) -> None:
        self._announce(tables, step_no)

    def _announce(self, tables: DataFrame, step_no: int) -> None:
        self.notices.write(build_notification_records(tables), step_no)
        if self._broker is not None:
            self._broker.write(self.notices.read([step_no]), step_no)

    def _bind(self, changes: DataFrame, step: Step) -> DataFrame:
        """Resolve the table for each change. The lookup is cached until the catalog version changes."""
        version = self.replicas.catalog_version(step.number)
        if self._bindings is None or self._bindings[0] != version:
            self._bindings = version, prepare_as_of(
                get_name_bindings(self.replicas.history(version)),
                ["db", "tbl"],
                "binding",
            )
        return self._bindings[1](changes)

    def _advance_catalog(self, step: Step) -> PendingChanges:
        """Rebuild the catalog for listed databases that are new or have new table changes; return the pending rows."""
        step_no = step.number
        entries = self._log.entries(step.number)
        added_dbs = self._steps.joining(step)

        def rebuild_history(databases: DataFrame) -> DataFrame:
            return build_catalog_history(
                filter_listed_databases(self._log.table_changes(step_no), databases)
            )

        if step_no == 0:
            self.replicas.store_history(
                rebuild_history(self._table(step.listed)), step_no
            )
            return self._log.due(step_no)
        altered_dbs = (
            set()
            if entries is None
            else set(collect_distinct_names(filter_table_changes(entries), "db"))
        )
        if not added_dbs and altered_dbs.isdisjoint(step.listed):
            return self._log.due(step_no)
        changed_dbs = self._table(added_dbs | altered_dbs.intersection(step.listed))
        prev_history = self.replicas.history(step_no - 1)
        history = self.replicas.store_history(
            rebuild_history(changed_dbs).unionByName(
                prev_history.join(changed_dbs, "db", "left_anti")
            ),
            step_no,
        )
        dbs_to_rebuild = added_dbs.union(
            collect_distinct_names(
                find_reverted_column_drops(prev_history, history), "db"
            )
        )
        return self._log.due(
            step_no,
            get_name_bindings(prev_history),
            get_name_bindings(history),
            dbs_to_rebuild,
        )

    def _set_aside(self, step: Step, keyed_changes: DataFrame) -> DataFrame:
        """Return the step's malformed lines and unapplied row and schema changes, with reasons and payloads."""
        quarantine_dfs = [
            self._log.lines(step.number)
            .filter(is_malformed())
            .withColumnRenamed("shape", "reason"),
            keyed_changes.filter(F.col("unapplied").isNotNull()).withColumnRenamed(
                "unapplied", "reason"
            ),
        ]
        entries = self._log.entries(step.number)
        if added_dbs := self._steps.joining(step):
            backfill_entries = filter_listed_databases(
                self._log.all_entries(step.number - 1), self._table(added_dbs)
            )
            entries = (
                backfill_entries if entries is None else entries.union(backfill_entries)
            )
        if entries is not None:
            rejected = with_listed_flag(
                find_untranslatable_entries(entries), self._table(step.listed)
            )
            skipped = get_skipped_changes(self.replicas.history(step.number)).filter(
                F.col("reason") != "not_translated"
            )
            quarantine_dfs.append(
                rejected.filter(F.col("is_listed") | F.col("db").isNull())
            )
            quarantine_dfs.append(
                skipped.join(
                    entries.select("seq", "entry_no", "payload"), ["seq", "entry_no"]
                )
            )
        return reduce(
            DataFrame.union,
            (
                df.select("seq", "db", "tbl", "reason", "payload")
                for df in quarantine_dfs
            ),
        )
