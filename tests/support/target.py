"""An in-memory target database with last-write-wins semantics per key."""

from __future__ import annotations

import json
from decimal import Decimal
from types import SimpleNamespace

from tests.expected import sync
from tests.expected.schemas import TargetDatabase
from tests.expected.terms import MERGE_TYPES, group_by, parse_json_object


def _load(request, write, action, image):
    tbl = request.path.removeprefix(f"/api/{request.db}/").removesuffix("/_stream_load")
    writes = [(write.row_key, None if action == "DELETE" else image)]
    return SimpleNamespace(db=request.db, tbl=tbl, seq=write.seq, writes=writes)


def _assert_replay_matches_replicas(steps, data):
    events = [event for _, event in sorted(steps, key=lambda step: step[0])]
    cells = sync.sync_job(SimpleNamespace(events=events, listed=data.listed))
    assert sorted(cells, key=repr) == sorted(sync.sync_job(data), key=repr)


def check_deliveries(rows, data, max_bytes=65_536):
    """Assert that current deliveries match the log's DDL and latest writes, and reproduce the replicas on replay."""
    statements = [row for row in rows if row.entry_no]
    loads = [row for row in rows if not row.entry_no]
    delivered = sorted(
        (row.seq, row.entry_no, row.db, row.tbl, row.action, row.target_sql)
        for row in statements
    )
    assert delivered == sorted(sync.sync_schema_statements(data))

    tables = TargetDatabase(data).written_to
    latest_writes = {}
    for change in (change for change in data.listed_changes if tables[change.seq]):
        for key, image in change.writes:
            action = "DELETE" if image is None else MERGE_TYPES[change.op]
            latest_writes[id(tables[change.seq]), key] = (
                change.seq,
                key,
                change.db,
                change.tbl,
                action,
            )
    assert sorted(
        (row.seq, row.row_key, row.db, row.tbl, row.action) for row in loads
    ) == sorted(latest_writes.values())

    changes_by_seq = {change.seq: change for change in data.changes}
    assert all(
        changes_by_seq[row.seq].key_of(parse_json_object(row.row_json)) == row.row_key
        for row in loads
    )
    for step_rows in group_by(rows, lambda row: (row.db, row.step_no)).values():
        assert len(step_rows) == 1 or not any(row.entry_no for row in step_rows)
    for request_rows in group_by(loads, lambda row: row.load_label).values():
        assert len({(row.step_no, row.path, row.action) for row in request_rows}) == 1
        assert (
            sum(sorted(len(row.row_json.encode()) for row in request_rows)[:-1])
            <= max_bytes
        )

    table_changes = {
        (change.seq, change.entry_no): change for change in data.table_changes
    }
    steps = [(row.step_no, table_changes[row.seq, row.entry_no]) for row in statements]
    steps += [
        (row.step_no, _load(row, row, row.action, parse_json_object(row.row_json)))
        for row in loads
    ]
    _assert_replay_matches_replicas(steps, data)


def check_delivery_replay(job, data):
    """Assert that replaying all of a job's deliveries in order reproduces the replicas and that labels are unique."""
    table_changes, steps, labels = (
        {(change.seq, change.entry_no): change for change in data.table_changes},
        [],
        [],
    )
    for batch_id in job.requests.batch_ids():
        for row in job.statements.read([batch_id]).orderBy("step_no").collect():
            if row.kind == "reset":
                steps = [step for step in steps if step[1].db != row.db]
            else:
                steps.append((batch_id, table_changes[row.seq, row.entry_no]))
        for request in job.requests.read([batch_id]).collect():
            images = json.loads(request.body, parse_float=Decimal)
            action = request.headers["merge_type"]
            for write, image in zip(request.writes, images, strict=True):
                steps.append((batch_id, _load(request, write, action, image)))
            labels.append(request.headers["label"])
    assert len(set(labels)) == len(labels)
    _assert_replay_matches_replicas(steps, data)
