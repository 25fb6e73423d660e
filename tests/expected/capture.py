"""Expected results for change capture, routing and decoding."""

import string
from collections import Counter
from fnmatch import fnmatchcase

from tests.expected.terms import (
    MERGE_TYPES,
    RowChange,
    as_decimal,
    as_integer,
    as_object,
    canonical,
    distinct_by,
    group_by,
    parse_json_object,
    to_epoch_millis,
    text,
)


def capture_lists(data):
    members = sorted(
        row.member_id for row in data.rows("sync_config") if row.member_id is not None
    )
    yield ",".join(members), ",".join(f"{member}.*" for member in members), len(
        members
    ), len(set(members))


def capture_filter(data):
    for c in data.listed_changes:
        if any(
            fnmatchcase(c.tbl, pattern) for pattern in ("purchase", "wallet*", "stock*")
        ):
            yield c.seq, c.db, c.tbl, c.op, c.payload


def schema_event_capture(data):
    yield from ((c.seq, c.db, c.tbl, "row", c.payload) for c in data.listed_changes)
    for row in (row for row, parsed in data.lines if parsed == "schema"):
        source = as_object(parse_json_object(row.payload).get("source")) or {}
        db, tbl = (
            name if isinstance(name, str) else None
            for name in (source.get("db"), source.get("table"))
        )
        if data.listed & (
            {change.db for change in data.schema_events[row.seq].changes} or {db}
        ):
            yield row.seq, db, tbl, "schema", row.payload


def capture_coverage(data):
    def normalize_name(name):
        return name.strip(" ").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    config_counts = Counter(row.member_id for row in data.rows("sync_config"))
    changes = group_by(data.changes, lambda change: change.db)
    for db in data.listed | set(changes):
        if db in data.listed:
            status = "captured" if changes[db] else "idle"
        else:
            status = (
                "misspelt"
                if normalize_name(db) in map(normalize_name, data.listed)
                else "unlisted"
            )
        yield db, config_counts[db], len(changes[db]), len(
            {change.tbl for change in changes[db]}
        ), status


def route_events(data):
    for row, parsed in data.lines:
        if parsed == "schema":
            is_excluded = any(
                change.kind == "change"
                for change in data.schema_events[row.seq].changes
            )
            yield row.seq, "excluded" if is_excluded else "schema", None
        else:
            yield (
                (row.seq, "rows", None)
                if isinstance(parsed, RowChange)
                else (row.seq, "rejected", parsed)
            )


def decode_row_changes(data):
    for c in data.changes:
        header = (c.seq, c.db, c.tbl, c.op, c.ts_ms, MERGE_TYPES[c.op], c.op != "d")
        yield *header, c.row_key, c.old_row_key, len(c.image), canonical(c.image)


def typed_table_extract(data):
    for c in (change for change in data.changes if change.tbl == "wallet"):
        get = c.image.get
        amounts = (
            as_decimal(get("balance"), 26, 6),
            as_decimal(get("rate"), 12, 8),
            as_decimal(get("credit"), 12, 2),
        )
        yield c.seq, c.db, c.op, as_integer(get("id")), *amounts, text(
            get("reserve")
        ), text(get("badge"))


def multi_table_fanout(data):
    for table, changes in group_by(
        data.listed_changes, lambda change: (change.db, change.tbl)
    ).items():
        counts = Counter(MERGE_TYPES[change.op] for change in changes)
        yield *table, counts["APPEND"], counts["MERGE"], counts["DELETE"], changes[
            0
        ].seq, changes[-1].seq


def dedupe_change_stream(data):
    for stream_key, rows in group_by(
        data.rows("change_log"), lambda row: row.stream_key
    ).items():
        counts = Counter(row.seq for row in rows)
        yield stream_key, len(rows), len(counts), len(rows) - len(counts), sum(
            count > 1 for count in counts.values()
        )


def encode_envelopes(data):
    for row in distinct_by(data.rows("invoice_changes"), "seq"):
        ts_ms = to_epoch_millis(row.committed_at)
        source = {"db": row.db, "table": "invoice", "pos": row.seq}
        envelope = {
            "op": row.op,
            "ts_ms": ts_ms,
            "before": row.before_row,
            "after": row.after_row,
            "source": source,
        }
        before = row.before_row or {}
        after = row.after_row or {}
        decoded_values = (
            before.get("amount"),
            after.get("amount"),
            after.get("memo"),
            after.get("settled_ns"),
        )
        yield row.seq, canonical(envelope), row.op, ts_ms, *decoded_values
