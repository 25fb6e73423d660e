"""Shared change log models and parsers: log lines, table changes, row keys and writes."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, DefaultContext, getcontext
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

getcontext().prec = DefaultContext.prec = 2000

EPOCH = datetime(1970, 1, 1)
OPS = ("c", "r", "u", "d")
MERGE_TYPES = {"c": "APPEND", "r": "APPEND", "u": "MERGE", "d": "DELETE"}
VALUE_COLUMNS = (
    "buyer_id",
    "pay_status",
    "amount",
    "memo",
    "due_day",
    "created_ms",
    "updated_us",
    "settled_ns",
)
NULL_VALUES = (None,) * len(VALUE_COLUMNS)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def distinct_by(rows, name):
    return sorted(
        {getattr(row, name): row for row in rows}.values(),
        key=lambda row: getattr(row, name),
    )


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def _reject_duplicate_keys(pairs):
    if len(dict(pairs)) != len(pairs):
        raise ValueError("a name occurs twice")
    return dict(pairs)


def _reject_json_constant(name):
    raise ValueError(f"{name} is not JSON")


def parse_json_object(source):
    """Parse a JSON object strictly, returning None if the input is invalid or not an object."""
    try:
        value = json.loads(
            source,
            parse_float=Decimal,
            parse_constant=_reject_json_constant,
            object_pairs_hook=_reject_duplicate_keys,
        )
    except (TypeError, ValueError):
        return None
    return as_object(value)


def as_object(value):
    return value if isinstance(value, dict) else None


def is_number(value):
    return isinstance(value, (int, Decimal)) and not isinstance(value, bool)


def text(value):
    if isinstance(value, bool):
        return str(value).lower()
    if is_number(value):
        return format(Decimal(value).normalize(), "f") if value else "0"
    return value if isinstance(value, str) else None


def as_decimal(value, precision, scale):
    if not is_number(value):
        return None
    rounded = Decimal(value).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return rounded if abs(rounded) < Decimal(10) ** (precision - scale) else None


def as_integer(value, bits=64):
    rounded = as_decimal(value, 100, 0)
    return (
        int(rounded)
        if rounded is not None and -(2 ** (bits - 1)) <= rounded < 2 ** (bits - 1)
        else None
    )


def canonical(value):
    """Canonicalize a JSON value, ignoring formatting and key order but preserving types and numeric precision."""
    if isinstance(value, dict):
        return "object", tuple(
            sorted((name, canonical(member)) for name, member in value.items())
        )
    if isinstance(value, list):
        return "array", tuple(map(canonical, value))
    return type(value).__name__, str(value)


def canonical_text(source):
    return (
        None if source is None else canonical(json.loads(source, parse_float=Decimal))
    )


@dataclass
class Column:
    name: str
    type_name: str | None
    stated_length: int | None
    stated_scale: int | None

    @property
    def length(self):
        return 1 if self.stated_length is None else self.stated_length

    @property
    def scale(self):
        return 2 if self.stated_scale is None else self.stated_scale

    @property
    def signature(self):
        parts = (self.type_name, self.stated_length, self.stated_scale)
        return ":".join("" if part is None else str(part) for part in parts)


@dataclass
class TableChange:
    seq: int
    entry_no: int
    db: str
    tbl: str
    change_type: str | None
    ddl: str | None
    keys: list[str]
    columns: dict[str, Column]
    kind: str = "other"
    subject: str | None = None

    @property
    def has_usable_key(self):
        return bool(self.keys) and all(key in self.columns for key in self.keys)


@dataclass
class RowChange:
    db: str
    tbl: str
    op: str
    ts_ms: int | None
    image: dict
    before: dict | None
    pos: object
    seq: int = 0
    received_at: datetime = EPOCH
    payload: str = ""
    definition: TableChange | None = None

    def key_of(self, image):
        parts = (
            [text((image or {}).get(name)) for name in self.definition.keys]
            if self.definition
            else []
        )
        if not parts or None in parts:
            return None
        return "|".join(
            part.replace("\\", "\\\\").replace("|", "\\|") for part in parts
        )

    @cached_property
    def row_key(self):
        return self.key_of(self.image)

    @cached_property
    def old_row_key(self):
        old_key = (
            self.key_of(self.before)
            if self.op == "u" and self.row_key is not None
            else None
        )
        return None if old_key == self.row_key else old_key

    @property
    def writes(self):
        """Return a (row key, image) pair for each write. The image is None for a delete."""
        if self.row_key is None:
            return []
        old_key_deletes = [] if self.old_row_key is None else [(self.old_row_key, None)]
        return [
            *old_key_deletes,
            (self.row_key, None if self.op == "d" else self.image),
        ]


def parse_log_line(payload):
    """Return a ``RowChange``, ``"schema"`` for a schema event, or a rejection reason for a malformed line."""
    line = parse_json_object(payload)
    if line is None:
        return "not_object"
    if line.get("historyRecord") is not None:
        return "schema"
    source = as_object(line.get("source")) or {}
    op = line.get("op")
    ts_ms = line.get("ts_ms")
    if not isinstance(source.get("db"), str) or not isinstance(
        source.get("table"), str
    ):
        return "no_source"
    if op not in OPS:
        return "bad_op"
    image = as_object(line.get("before" if op == "d" else "after"))
    if image is None:
        return "no_image"
    ts_ms = ts_ms if type(ts_ms) is int and -(2**63) <= ts_ms < 2**63 else None
    return RowChange(
        source["db"],
        source["table"],
        op,
        ts_ms,
        image,
        as_object(line.get("before")),
        source.get("pos"),
    )


def _has_top_level_comma(ddl):
    depth, in_quotes = 0, False
    for character in ddl:
        if character == "'":
            in_quotes = not in_quotes
        elif not in_quotes:
            depth = max(0, depth + (character == "(") - (character == ")"))
            if character == "," and depth == 0:
                return True
    return False


def _classify(change):
    statement = (change.ddl or "").replace("`", "").strip().removesuffix(";")
    tokens = statement.split()
    upper_tokens = [token.upper() for token in tokens]
    if change.change_type == "CREATE" and change.has_usable_key:
        change.kind = "create"
    elif change.change_type != "ALTER" or _has_top_level_comma(statement):
        return
    elif (
        len(tokens) == 5
        and upper_tokens[:2] == ["RENAME", "TABLE"]
        and upper_tokens[3] == "TO"
    ):
        change.kind, change.subject = "rename", tokens[2].split(".", 1)[-1]
    elif (
        len(tokens) > 5
        and upper_tokens[:2] == ["ALTER", "TABLE"]
        and upper_tokens[4] == "COLUMN"
    ):
        if upper_tokens[3] in ("DROP", "CHANGE") or (
            upper_tokens[3] in ("ADD", "MODIFY") and tokens[5] in change.columns
        ):
            change.kind, change.subject = upper_tokens[3].lower(), tokens[5]


def parse_schema_event(seq, payload):
    record = parse_json_object(payload)["historyRecord"]
    history = parse_json_object(record) if isinstance(record, str) else None
    ddl, changes = (history or {}).get("ddl"), []
    for entry_no, entry in enumerate((history or {}).get("tableChanges") or [], 1):
        id_match = re.fullmatch(
            r'"([^"]*)"\."([^"]*)"', (as_object(entry) or {}).get("id") or ""
        )
        if id_match:
            table, columns = entry.get("table") or {}, {}
            for spec in table.get("columns") or []:
                if spec and spec.get("name") is not None:
                    column = Column(
                        spec["name"],
                        spec.get("typeName"),
                        spec.get("length"),
                        spec.get("scale"),
                    )
                    columns.setdefault(column.name, column)
            keys = table.get("primaryKeyColumnNames") or []
            changes.append(
                TableChange(
                    seq,
                    entry_no,
                    *id_match.groups(),
                    entry.get("type"),
                    ddl,
                    keys,
                    columns,
                )
            )
            _classify(changes[-1])
    return SimpleNamespace(
        seq=seq, is_readable=history is not None, ddl=ddl, changes=changes
    )


def extract_values(row):
    fields = row if isinstance(row, dict) else vars(row)
    return tuple(fields[name] for name in VALUE_COLUMNS)


class Dataset:
    """Lazily loaded tables from one data directory, with cached views derived from them."""

    def __init__(self, path):
        self.path = str(path)
        self._tables = {}

    def rows(self, table):
        if table not in self._tables:
            records = pq.read_table(f"{self.path}/{table}.parquet").to_pylist()
            self._tables[table] = [SimpleNamespace(**row) for row in records]
        return self._tables[table]

    @cached_property
    def listed(self):
        return {row.member_id for row in self.rows("sync_config")} - {None}

    @cached_property
    def lines(self):
        """Return a (log row, parsed line) pair for each distinct ``seq``, in log order."""
        return [
            (row, parse_log_line(row.payload))
            for row in distinct_by(self.rows("change_log"), "seq")
        ]

    @cached_property
    def schema_events(self):
        return {
            row.seq: parse_schema_event(row.seq, row.payload)
            for row, line in self.lines
            if line == "schema"
        }

    @cached_property
    def events(self):
        """Return table changes and row changes in log order."""
        events, definitions = [], {}
        for row, line in self.lines:
            if line == "schema":
                events += self.schema_events[row.seq].changes
                definitions |= {
                    (c.db, c.tbl): c
                    for c in self.schema_events[row.seq].changes
                    if c.columns
                }
            elif isinstance(line, RowChange):
                line.seq, line.received_at, line.payload = (
                    row.seq,
                    row.received_at,
                    row.payload,
                )
                line.definition = definitions.get((line.db, line.tbl))
                events.append(line)
        return events

    @cached_property
    def table_changes(self):
        return [event for event in self.events if isinstance(event, TableChange)]

    @cached_property
    def changes(self):
        return [event for event in self.events if isinstance(event, RowChange)]

    @cached_property
    def listed_changes(self):
        return [change for change in self.changes if change.db in self.listed]

    @cached_property
    def writes(self):
        """Return writes grouped by (db, tbl, row key), in log order."""
        writes = (
            SimpleNamespace(
                key=(c.db, c.tbl, key),
                seq=c.seq,
                image=image,
                received_at=c.received_at,
            )
            for c in self.changes
            for key, image in c.writes
        )
        return dict(group_by(writes, lambda write: write.key))

    def live(self, tbl):
        """Return the latest write for each (db, row key) of a table, excluding deleted rows."""
        latest_writes = {
            (db, key): writes[-1]
            for (db, name, key), writes in self.writes.items()
            if name == tbl
        }
        return {
            key: write
            for key, write in latest_writes.items()
            if write.image is not None
        }

    @cached_property
    def current_tables(self):
        tables = {}
        for change in self.table_changes:
            if change.kind == "rename":
                tables.pop((change.db, change.subject), None)
            tables[change.db, change.tbl] = change
        return {name: change for name, change in tables.items() if change.columns}

    @cached_property
    def invoice_changes(self):
        """Return valid invoice changes in log order, adding ``image``, ``before_id`` and ``is_key_change``."""
        valid_changes = []
        for row in distinct_by(self.rows("invoice_changes"), "seq"):
            image = row.before_row if row.op == "d" else row.after_row
            if row.op in OPS and image and image["invoice_id"] is not None:
                before_id = (row.before_row or {}).get("invoice_id")
                is_key_change = row.op == "u" and before_id not in (
                    None,
                    image["invoice_id"],
                )
                valid_changes.append(
                    SimpleNamespace(
                        **vars(row),
                        image=image,
                        before_id=before_id,
                        is_key_change=is_key_change,
                    )
                )
        return valid_changes

    @cached_property
    def invoice_writes(self):
        """Return writes grouped by (db, invoice id), in log order. ``values`` is None for a delete."""
        writes = defaultdict(list)
        for change in self.invoice_changes:
            if change.is_key_change:
                writes[change.db, change.before_id].append(
                    SimpleNamespace(**vars(change), values=None)
                )
            values = None if change.op == "d" else extract_values(change.image)
            writes[change.db, change.image["invoice_id"]].append(
                SimpleNamespace(**vars(change), values=values)
            )
        return dict(writes)

    @cached_property
    def latest_reads(self):
        sorted_reads = sorted(
            self.rows("invoice_snapshot"), key=lambda row: row.read_seq
        )
        return {(row.db, row.invoice_id): row for row in sorted_reads}

    @cached_property
    def stored(self):
        return {(row.db, row.invoice_id): row for row in self.rows("invoice_replica")}
