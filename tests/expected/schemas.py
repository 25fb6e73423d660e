"""Expected results for schema evolution and validation."""

import re
from collections import Counter, defaultdict
from decimal import Decimal
from types import SimpleNamespace

from tests.expected.terms import (
    TableChange,
    as_decimal,
    as_integer,
    group_by,
    is_number,
    text,
)

INTEGER_BITS = {
    "TINYINT": 8,
    "SMALLINT": 16,
    "MEDIUMINT": 32,
    "INT": 32,
    "INT UNSIGNED": 64,
    "BIGINT": 64,
}


def target_type(column):
    name = column.type_name
    if name in ("TINYINT", "INT", "INT UNSIGNED", "BIGINT"):
        return f"{name.split()[0]}({column.length})"
    if name == "VARCHAR":
        return f"VARCHAR({3 * column.length})"
    if name == "DECIMAL":
        return f"DECIMAL({column.length},{column.scale})"
    return {
        "TINYTEXT": name,
        "SMALLINT": name,
        "ENUM": "TINYINT",
        "MEDIUMINT": "INT",
    }.get(name, "STRING")


def replica_type(column):
    if (
        column.type_name == "DECIMAL"
        and 1 <= column.length <= 38
        and 0 <= column.scale <= column.length
    ):
        return f"decimal({column.length},{column.scale})"
    return {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint", None: "string"}[
        INTEGER_BITS.get(column.type_name)
    ]


def converted(old_text, column):
    if old_text is None:
        return None
    trimmed = old_text.strip(" ")
    if column.type_name in INTEGER_BITS:
        number = int(trimmed) if re.fullmatch("[+-]?[0-9]+", trimmed) else None
        return text(as_integer(number, INTEGER_BITS[column.type_name]))
    if column.type_name == "DECIMAL" and column.scale <= column.length <= 38:
        number = (
            Decimal(trimmed)
            if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", trimmed)
            else None
        )
        return text(as_decimal(number, column.length, column.scale))
    return old_text


def order_keys_first(change):
    names = dict.fromkeys(
        [key for key in change.keys if key in change.columns] + list(change.columns)
    )
    return [change.columns[name] for name in names]


def build_create_statement(change):
    columns = ",".join(f"{c.name} {target_type(c)}" for c in order_keys_first(change))
    keys = ",".join(change.keys)
    return (
        f"CREATE TABLE IF NOT EXISTS {change.db}.{change.tbl} ({columns}) UNIQUE KEY({keys}) "
        f'DISTRIBUTED BY HASH({keys}) BUCKETS 10 PROPERTIES ("replication_allocation" = "tag.location.default: 1")'
    )


class TargetDatabase:
    """In-memory target database that applies events from the configured source databases in order."""

    def __init__(self, data, convert=lambda value, column: value):
        self.tables = {}
        self.written_to = {}
        self._convert = convert
        for event in data.events:
            if event.db in data.listed:
                (self._alter if isinstance(event, TableChange) else self._write)(event)

    def _alter(self, change):
        name = (change.db, change.tbl)
        table = self.tables.get((change.db, change.tbl))
        if table is None:
            if change.kind == "create":
                columns = {column.name: column for column in order_keys_first(change)}
                self.tables[name] = SimpleNamespace(
                    tbl=change.tbl,
                    columns=columns,
                    keys=change.keys,
                    rows={},
                    writes=[],
                    source_names={},
                )
            elif change.kind == "rename" and (change.db, change.subject) in self.tables:
                self.tables[name] = self.tables.pop((change.db, change.subject))
                self.tables[name].tbl = change.tbl
        elif change.kind == "add":
            table.columns.setdefault(change.subject, change.columns[change.subject])
        elif change.kind == "modify" and change.subject in table.columns:
            table.columns[change.subject] = change.columns[change.subject]
            for row in table.rows.values():
                self._store(
                    row, table.columns[change.subject], row.cells.get(change.subject)
                )
        elif change.kind == "change":
            new_name = change.ddl.replace("`", "").replace(";", "").split()[6:7]
            for name in table.columns:
                if table.source_names.get(name, name) == change.subject:
                    table.source_names[name] = "".join(new_name)
        elif change.kind == "drop" and change.subject not in table.keys:
            table.source_names.pop(change.subject, None)
            table.columns.pop(change.subject, None)
            for row in table.rows.values():
                row.cells.pop(change.subject, None)
                row.lost.pop(change.subject, None)

    def _store(self, row, column, value):
        row.cells[column.name] = self._convert(value, column)
        if value is not None and row.cells[column.name] is None:
            row.lost[column.name] = value

    def _write(self, change):
        table = self.written_to[change.seq] = self.tables.get((change.db, change.tbl))
        for key, image in change.writes if table else ():
            table.writes.append((change.seq, image is not None))
            table.rows.pop(key, None)
            if image is not None:
                table.rows[key] = SimpleNamespace(seq=change.seq, cells={}, lost={})
                for column in table.columns.values():
                    self._store(table.rows[key], column, text(image.get(column.name)))


def decode_schema_events(data):
    for c in data.table_changes:
        ddl = c.ddl and c.ddl.replace("\r\n", " ")
        yield c.seq, c.entry_no, c.db, c.tbl, c.change_type, c.kind, c.subject, ",".join(
            c.keys
        ), len(
            c.columns
        ), ddl


def map_column_types(data):
    for c in data.table_changes:
        for ordinal, column in enumerate(c.columns.values(), 1):
            mapped = (
                column.name in c.keys,
                order_keys_first(c).index(column) + 1,
                target_type(column),
                replica_type(column),
            )
            yield c.seq, c.entry_no, ordinal, c.db, c.tbl, column.name, *mapped


def create_current_tables(data):
    for (db, tbl), change in data.current_tables.items():
        if db in data.listed and change.has_usable_key:
            yield db, tbl, change.seq, build_create_statement(change)


def ddl_rejects(data):
    reasons = {"CREATE": "no_key", "ALTER": "unsupported_alter"}
    for event in data.schema_events.values():
        if not event.changes:
            yield event.seq, 0, None, None, (
                "no_changes" if event.is_readable else "unreadable"
            ), event.ddl
        for c in event.changes:
            if c.kind in ("change", "other"):
                reason = (
                    "change_column"
                    if c.kind == "change"
                    else reasons.get(c.change_type, "unsupported_type")
                )
                yield c.seq, c.entry_no, c.db, c.tbl, reason, c.ddl


def schema_apply(data):
    for (db, tbl), table in TargetDatabase(data).tables.items():
        for ordinal, column in enumerate(table.columns.values(), 1):
            yield db, tbl, ordinal, column.name, column.name in table.keys, target_type(
                column
            )


def modify_column_casts(data):
    tables = defaultdict(dict)
    for event in data.events:
        rows = tables[event.db, event.tbl]
        if not isinstance(event, TableChange):
            rows.update(event.writes)
        elif event.kind == "modify":
            for key, image in rows.items():
                if image is not None:
                    old = text(image.get(event.subject))
                    new = converted(old, event.columns[event.subject])
                    cast_failed = old is not None and new is None
                    yield event.seq, event.entry_no, key, event.db, event.tbl, event.subject, old, new, cast_failed


def column_history(data):
    latest_schemas = {}
    for c in (change for change in data.table_changes if change.columns):
        old = latest_schemas.get((c.db, c.subject if c.kind == "rename" else c.tbl), {})
        new = latest_schemas[c.db, c.tbl] = {
            name: column.signature for name, column in c.columns.items()
        }
        for name in {*old, *new}:
            if old.get(name) != new.get(name):
                change_type = (
                    "added"
                    if name not in old
                    else "dropped" if name not in new else "retyped"
                )
                yield c.seq, c.entry_no, name, c.db, c.tbl, change_type, old.get(
                    name
                ), new.get(name)


def table_rename_lineage(data):
    renames = group_by(
        (c for c in data.table_changes if c.kind == "rename"), lambda c: c.db
    )

    def resolve_renames(change):
        name, rename_count = change.tbl, 0
        for rename in renames[change.db]:
            if rename.seq > change.seq and rename.subject == name:
                name, rename_count = rename.tbl, rename_count + 1
        return change.db, change.tbl, name, rename_count

    for key, changes in group_by(data.changes, resolve_renames).items():
        yield *key, len(changes), changes[0].seq, changes[-1].seq


def member_schema_drift(data):
    for tbl, peers in group_by(
        data.current_tables.values(), lambda change: change.tbl
    ).items():
        for name in {name for peer in peers for name in peer.columns}:
            signatures = {
                peer.db: (
                    peer.columns[name].signature if name in peer.columns else "absent"
                )
                for peer in peers
            }
            mode, count = min(
                Counter(signatures.values()).items(),
                key=lambda item: (-item[1], item[0]),
            )
            yield from (
                (db, tbl, name, sig, mode, count, len(peers))
                for db, sig in signatures.items()
                if sig != mode
            )


def unsynced_columns(data):
    source = {
        name: change.columns
        for name, change in data.current_tables.items()
        if name[0] in data.listed
    }
    target = {
        name: table.columns for name, table in TargetDatabase(data).tables.items()
    }
    for side, tables, other_tables in (
        ("source", source, target),
        ("target", target, source),
    ):
        for table, columns in tables.items():
            for name in set(columns) - set(other_tables.get(table, ())):
                yield *table, name, side, table not in other_tables


def _build_repair_statements(change, table):
    if table is None:
        return (
            [("create", None, build_create_statement(change))]
            if change.has_usable_key
            else []
        )
    alter = f"ALTER TABLE {change.db}.{change.tbl}"
    steps = []
    target_columns = dict(table.columns)
    for name in table.columns:
        new_name = table.source_names.get(name)
        if (
            name not in change.columns
            and new_name in change.columns
            and new_name not in target_columns
        ):
            target_columns[new_name] = target_columns.pop(name)
            steps.append(
                ("rename", new_name, f"{alter} RENAME COLUMN {name} {new_name}")
            )
    for name, column in change.columns.items():
        if name not in target_columns:
            steps.append(
                ("add", name, f"{alter} ADD COLUMN {name} {target_type(column)}")
            )
        elif target_type(column) != target_type(target_columns[name]):
            steps.append(
                ("modify", name, f"{alter} MODIFY COLUMN {name} {target_type(column)}")
            )
    columns_to_drop = [
        name
        for name in target_columns
        if name not in change.columns and name not in table.keys
    ]
    return steps + [
        ("drop", name, f"{alter} DROP COLUMN {name}") for name in columns_to_drop
    ]


def schema_repair_statements(data):
    target = TargetDatabase(data)
    for name, change in data.current_tables.items():
        if change.db in data.listed:
            for step_no, step in enumerate(
                _build_repair_statements(change, target.tables.get(name)), 1
            ):
                yield *name, step_no, *step


def row_schema_conformance(data):
    violations = defaultdict(list)
    for c in data.changes:
        problems = [("no_definition", "")]
        if c.definition:
            problems = [
                ("unknown_field", name)
                for name in c.image
                if name not in c.definition.columns
            ]
            problems += [
                ("missing_field", name)
                for name in c.definition.columns
                if name not in c.image
            ]
        for problem in problems:
            violations[c.db, c.tbl, *problem].append(c.seq)
    return [(*key, len(seqs), seqs[0], seqs[-1]) for key, seqs in violations.items()]


def _overflows(value, column):
    if text(value) is None:
        return False
    if column.type_name == "VARCHAR":
        return len(text(value).encode()) > 3 * column.length
    if column.type_name in ("INT", "INT UNSIGNED", "MEDIUMINT"):
        return is_number(value) and not -(2**31) <= value <= 2**31 - 1
    if column.type_name in ("TINYINT", "ENUM"):
        return not (is_number(value) and -128 <= value <= 127)
    if column.type_name == "DECIMAL":
        return is_number(value) and abs(value) >= Decimal(10) ** (
            column.length - column.scale
        )
    return False


def target_type_overflow(data):
    overflows = defaultdict(list)
    for c in data.changes:
        for name, column in c.definition.columns.items() if c.definition else ():
            if _overflows(c.image.get(name), column):
                overflows[c.db, c.tbl, name, column.type_name].append(
                    (c.seq, text(c.image[name]))
                )
    return [
        (*key, len(occurrences), *occurrences[0])
        for key, occurrences in overflows.items()
    ]
