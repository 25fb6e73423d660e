"""Sync a target database from a single raw change log, with shared progress tracking for DDL statements and rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.location import Location
from wakeline.operators import deliveries
from wakeline.operators.batching import MAX_BATCH_BYTES
from wakeline.operators.capture import filter_listed_databases
from wakeline.operators.catalog import get_catalog_tables
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.sinks.folders import BatchFolder, collect_distinct_names
from wakeline.sinks.target import (
    ConnectionFactory,
    RequestSender,
    run_statements,
    send_requests,
)
from wakeline.sinks.topics import Broker
from wakeline.streaming.steps import Step
from wakeline.streaming.sync import SyncJob
from wakeline.workspace import materialize

_CHANGE = ["db", "seq", "entry_no"]


class TargetSyncJob(SyncJob):
    """A sync job that propagates every replica change to a target (see :mod:`wakeline.operators.deliveries`).

    The replicas track the latest write per key, so stale or duplicate changes are never sent, and a key update deletes
    the old key. All output is staged in ``statements`` and ``requests``, then sent to the target if ``connect`` and
    ``send`` are provided. After a restart, only unconfirmed output is resent, and requests keep their original labels.

    A statement cannot be applied in order if a later one for the same table has already run on the target. Nor can
    rows be retracted when a late rename shows they were loaded into the wrong table. In both cases, that database's
    tables are dropped on the target and fully reloaded. The same applies to a database re-added to the control table.
    """

    def __init__(
        self,
        control: DataFrame,
        output: Location,
        progress: Location | None = None,
        broker: Broker | None = None,
        retain_unlisted: bool = True,
        max_bytes: int = MAX_BATCH_BYTES,
        connect: ConnectionFactory | None = None,
        send: RequestSender | None = None,
    ):
        if max_bytes < 1:
            raise ValueError(f"the size limit must be at least 1 byte, got {max_bytes}")
        super().__init__(control, output, progress, broker, retain_unlisted)
        self.statements = BatchFolder(
            output / "target" / "statements", file_format="json"
        )
        self.requests = BatchFolder(output / "target" / "requests", file_format="json")
        self.outcomes = BatchFolder(output / "outcomes")
        self._max_bytes = max_bytes
        self._connect = connect
        self._send = send

    def _carried(self, step: Step) -> dict[str, Column]:
        source_change = F.struct(
            "tbl",
            "op",
            F.col("image_json").alias("image"),
            F.col("old_json").alias("old_image"),
        )
        return {"logged": source_change, "written_in": F.lit(step.number)}

    def _trimmed(self, keyed_changes: DataFrame) -> DataFrame:
        """Keep an update's before image only when it is needed to delete the old key."""
        old_image = F.when(F.col("old_row_key").isNotNull(), F.col("logged.old_image"))
        return (
            super()
            ._trimmed(keyed_changes)
            .withColumn("logged", F.col("logged").withField("old_image", old_image))
        )

    def _loaded(self, tables: DataFrame, step_no: int) -> None:
        """Do nothing: notifications are published when rows reach the target, not when they reach the replicas."""

    def flush(self) -> None:
        """Finish any interrupted delivery, then send all subsequent steps as a single delivery."""
        super().flush()
        last_step = self._steps.last()
        loaded_tables = None
        while last_step is not None:
            last_staged = max(self.requests.batch_ids(), default=-1)
            if last_staged >= 0:
                self._hand_over_to_target(last_staged, loaded_tables)
            if last_staged == last_step.number:
                return
            last_started = max(self.statements.batch_ids(), default=-1)
            loaded_tables = self._prepare_delivery(
                last_staged,
                last_started if last_started > last_staged else last_step.number,
            )

    def _followed(self, as_of: int) -> DataFrame:
        """Return the table changes recorded in the catalog as of the given step."""
        return self._log.table_changes(as_of).join(
            self.replicas.history(as_of), _CHANGE, "left_semi"
        )

    def _prepare_delivery(self, after_step: int, step_no: int) -> DataFrame:
        """Stage a delivery's statements and requests, and return the tables it loads."""
        history = self.replicas.history(step_no)
        changes = self._followed(step_no)
        tables = get_catalog_tables(history)
        rows = self.replicas.rows.read_rewritten(after_step, step_no).drop("part")
        rows = rows.filter(F.col("written_in") > after_step)
        tables_to_drop = tables.limit(0)
        rebuilt_dbs = {
            db
            for step in range(after_step + 1, step_no + 1)
            for db in self._steps.rebuilt_in(step)
        }
        if after_step >= 0 and self.replicas.catalog_version(step_no) > after_step:
            delivered = self._followed(after_step)
            new_changes = materialize(changes.join(delivered, _CHANGE, "left_anti"))
            dbs_to_reload = self._table(
                rebuilt_dbs.union(
                    collect_distinct_names(
                        deliveries.find_out_of_order_changes(delivered, new_changes),
                        "db",
                    )
                )
            )
            changes = new_changes.unionByName(
                filter_listed_databases(delivered, dbs_to_reload)
            )
            tables_to_drop = filter_listed_databases(
                get_catalog_tables(self.replicas.history(after_step)), dbs_to_reload
            )

            # Backfill late-added columns by resending the rows that were delivered without them.
            added_columns = (
                history.filter(F.col("kind") == "add")
                .join(new_changes, _CHANGE, "left_semi")
                .select("table_id", "seq")
            )
            resend_from = added_columns.union(
                filter_listed_databases(tables, dbs_to_reload).select(
                    "table_id", F.lit(-(2**63))
                )
            )
            resend_from = materialize(
                resend_from.groupBy("table_id")
                .agg(F.min("seq").alias("since"))
                .join(tables, "table_id")
            )
            older_rows = self.replicas.rows.read_folders_of(
                resend_from, step_no
            ).filter(F.col("written_in") <= after_step)
            resend_candidates = older_rows.join(
                prepare_lookup_side(resend_from.select("table_id", "since")), "table_id"
            )
            rows = rows.unionByName(
                resend_candidates.filter(F.col("seq") > F.col("since")).drop("since")
            )
        self.statements.write(
            deliveries.build_statement_steps(changes, tables_to_drop, step_no), step_no
        )
        loads = deliveries.build_load_requests(rows, tables, step_no, self._max_bytes)
        self.requests.write(loads.requests, step_no)
        return loads.tables

    def _hand_over_to_target(
        self, step_no: int, loaded_tables: DataFrame | None
    ) -> None:
        """Send a staged delivery. After a restart ``loaded_tables`` is None, so tables come from stored requests."""
        if self.requests.batch(step_no).read_note("delivered"):
            return
        requests = self.requests.read([step_no])
        if self._connect is not None and not self.outcomes.has(step_no):
            self.outcomes.write(
                run_statements(self.statements.read([step_no]), self._connect), step_no
            )
        if self._send is not None and not self.notices.has(step_no):
            send_requests(requests, self._send)
        self._announce(
            (
                requests.select("db", "tbl").distinct()
                if loaded_tables is None
                else loaded_tables
            ),
            step_no,
        )
        self.requests.batch(step_no).write_note("delivered", True)

    def standing(self) -> DataFrame:
        """Return one row per statement and per key, read from the delivered output."""
        return deliveries.get_effective_deliveries(
            self.statements.read(), self.requests.read()
        )
