"""Expected results for the sync jobs."""

import json

from tests.expected.schemas import (
    TargetDatabase,
    converted,
    build_create_statement,
    replica_type,
    target_type,
)
from tests.expected.terms import MERGE_TYPES, RowChange, canonical, group_by


def sync_job(data):
    for (db, tbl), table in TargetDatabase(data).tables.items():
        for key, row in table.rows.items():
            yield from (
                (db, tbl, key, name, row.cells.get(name), row.seq)
                for name in table.columns
            )


def sync_job_restart(data):
    for (db, tbl), table in TargetDatabase(data).tables.items():
        upserts = sum(is_upsert for _, is_upsert in table.writes)
        last_seq = max((seq for seq, _ in table.writes), default=None)
        yield db, tbl, len(table.rows), upserts, len(table.writes) - upserts, last_seq


def arrival_batches(data):
    def batch_key(change):
        return (
            change.received_at.replace(microsecond=0),
            MERGE_TYPES[change.op],
            change.db,
            change.tbl,
        )

    return group_by(data.listed_changes, batch_key)


def sync_row_loads(data):
    for key, changes in arrival_batches(data).items():
        request = (
            f"/api/{key[2]}/{key[3]}/_stream_load",
            canonical([change.image for change in changes]),
        )
        yield *key, len(changes), changes[0].seq, changes[-1].seq, *request


def _build_ddl_statement(change):
    if change.kind == "create":
        return build_create_statement(change)
    if change.kind == "rename":
        return f"ALTER TABLE {change.subject} RENAME {change.tbl}"
    if change.kind == "drop":
        return change.ddl.replace("\r\n", " ")
    column_definition = (
        f"{change.subject} {target_type(change.columns[change.subject])}"
    )
    return f"ALTER TABLE {change.db}.{change.tbl} {change.kind.upper()} COLUMN {column_definition}"


def sync_schema_statements(data):
    for c in data.table_changes:
        if c.db in data.listed and c.kind not in ("change", "other"):
            yield c.seq, c.entry_no, c.db, c.tbl, c.kind, _build_ddl_statement(c)


def sync_notifications(data):
    loads = group_by(
        data.listed_changes,
        lambda c: (c.received_at.replace(microsecond=0), c.db, c.tbl),
    )
    for (batch_time, db, tbl), changes in loads.items():
        message = json.dumps(
            {"db": db, "table": tbl}, separators=(",", ":"), ensure_ascii=False
        )
        yield batch_time, db, tbl, "sync_table", message, changes[-1].seq


def sync_rebuild_from_files(data):
    target = TargetDatabase(data)
    for row, line in data.lines:
        if not isinstance(line, RowChange):
            yield row.seq, "schema" if line == "schema" else "malformed", None
        elif line.db not in data.listed:
            yield row.seq, "unlisted", None
        elif (table := target.written_to[row.seq]) is None:
            yield row.seq, "no_table", None
        elif line.row_key is None:
            yield row.seq, "no_key", None
        else:
            is_current = (
                line.row_key in table.rows and table.rows[line.row_key].seq == row.seq
            )
            yield row.seq, "current" if is_current else "spent", table.tbl


def sync_typed_replicas(data):
    for (db, tbl), table in TargetDatabase(data, converted).tables.items():
        rows = table.rows.values()
        for ordinal, (name, column) in enumerate(table.columns.items(), 1):
            counts = (
                sum(row.cells.get(name) is not None for row in rows),
                sum(name in row.lost for row in rows),
            )
            yield db, tbl, ordinal, name, replica_type(column), len(rows), *counts
