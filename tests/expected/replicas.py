"""Expected results for the typed invoice replica."""

from datetime import datetime

from tests.expected.members import sum_or_none
from tests.expected.snapshots import replica_reconcile
from tests.expected.terms import NULL_VALUES, group_by, extract_values


def _get_latest_live_rows(data, snapshot, write_filter):
    """Merge the snapshot with writes matching ``write_filter`` and return (key, seq, origin, values) per live row."""
    entries = [
        ((row.db, row.invoice_id), row.read_seq, "snapshot", extract_values(row))
        for row in snapshot
    ]
    for key, writes in data.invoice_writes.items():
        entries += [
            (key, write.seq, "log", write.values)
            for write in writes
            if write_filter(write)
        ]
    latest_by_key = {
        entry[0]: entry
        for entry in sorted(entries, key=lambda entry: (entry[1], entry[2] == "log"))
    }
    return [entry for entry in latest_by_key.values() if entry[3] is not None]


def _start(snapshot):
    return min((row.read_seq for row in snapshot), default=float("-inf"))


def snapshot_then_tail(data):
    snapshot = data.rows("invoice_snapshot")
    start_seq = _start(snapshot)
    for key, seq, origin, values in _get_latest_live_rows(
        data, snapshot, lambda write: write.seq > start_seq
    ):
        yield *key, seq, origin, *values


def new_table_backfill(data):
    new_dbs = data.listed - {db for db, _ in data.stored}
    snapshot = [row for row in data.rows("invoice_snapshot") if row.db in new_dbs]
    start_seqs = {
        db: _start([row for row in snapshot if row.db == db]) for db in new_dbs
    }
    for key, seq, _, values in _get_latest_live_rows(
        data, snapshot, lambda w: w.db in new_dbs and w.seq > start_seqs[w.db]
    ):
        yield *key, seq, *values


def point_in_time_restore(data):
    committed_seqs = [
        row.seq
        for row in data.rows("invoice_changes")
        if row.committed_at < datetime(2024, 3, 11)
    ]
    restore_seq = max(committed_seqs, default=float("-inf"))
    snapshot = [
        row for row in data.rows("invoice_snapshot") if row.read_seq <= restore_seq
    ]
    for key, seq, _, values in _get_latest_live_rows(
        data, snapshot, lambda write: write.seq <= restore_seq
    ):
        yield *key, seq, *values


def replica_apply(data):
    for key in {*data.stored, *data.invoice_writes}:
        stored = data.stored.get(key)
        write = data.invoice_writes.get(key, [None])[-1]
        if write is None or (stored and write.seq <= stored.last_seq):
            values = NULL_VALUES if stored.is_deleted else extract_values(stored)
            yield *key, stored.last_seq, stored.is_deleted, "kept", *values
        elif write.values is None:
            yield *key, write.seq, True, "deleted", *NULL_VALUES
        else:
            yield *key, write.seq, False, (
                "updated" if stored and not stored.is_deleted else "inserted"
            ), *write.values


def replica_repair(data):
    rows = {
        key: (row.last_seq, *extract_values(row))
        for key, row in data.stored.items()
        if not row.is_deleted
    }
    for key in (
        mismatch[:2] for mismatch in replica_reconcile(data) if not mismatch[-1]
    ):
        read = data.latest_reads.get(key)
        stored = data.stored.get(key)
        rows[key] = read and (
            max(read.read_seq, stored.last_seq) if stored else read.read_seq,
            *extract_values(read),
        )
    return [(*key, *row) for key, row in rows.items() if row]


def replica_compaction(data):
    cutoff = datetime(2024, 3, 8)

    def should_purge(row):
        writes = data.invoice_writes.get((row.db, row.invoice_id), [])
        needs_tombstone = any(
            w.values is not None and w.seq <= row.last_seq and w.received_at >= cutoff
            for w in writes
        )
        return row.is_deleted and row.applied_at < cutoff and not needs_tombstone

    for db, rows in group_by(data.stored.values(), lambda row: row.db).items():
        purged = [row.last_seq for row in rows if should_purge(row)]
        live_count = sum(not row.is_deleted for row in rows)
        yield db, live_count, len(rows) - live_count - len(purged), len(purged), max(
            purged, default=None
        )


def late_changes(data):
    for key, writes in data.invoice_writes.items():
        n_stale = sum(
            any(later.received_at < w.received_at for later in writes[i + 1 :])
            for i, w in enumerate(writes)
        )
        yield *key, writes[-1].seq, writes[-1].values is None, n_stale, *(
            writes[-1].values or NULL_VALUES
        )


def live_status_totals(data):
    live_rows = (
        writes[-1]
        for writes in data.invoice_writes.values()
        if writes[-1].values is not None
    )
    for group, rows in group_by(
        live_rows, lambda write: (write.db, write.image["pay_status"])
    ).items():
        amounts = [
            row.image["amount"] for row in rows if row.image["amount"] is not None
        ]
        yield *group, len(rows), sum_or_none(amounts), max(amounts, default=None)
