"""Replay table changes in Python after Spark has partitioned and sorted them.

This module is pickled by value for the executors and must not import the rest of the package.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

_TEXT, _LONG = pa.string(), pa.int64()
_CHANGE_FIELDS = {
    "db": _TEXT,
    "seq": _LONG,
    "entry_no": pa.int32(),
    "tbl": _TEXT,
    "kind": _TEXT,
    "subject": _TEXT,
}
_TYPE_STRUCT = pa.struct(
    {"seq": _LONG, "type_name": _TEXT, "length": _LONG, "scale": _LONG}
)
_COLUMN_STRUCT = pa.struct(
    {"name": _TEXT, "is_key": pa.bool_(), "types": pa.list_(_TYPE_STRUCT)}
)
_HISTORY_ARROW_SCHEMA = pa.schema(
    {
        **_CHANGE_FIELDS,
        "skipped": _TEXT,
        "key_columns": pa.list_(_TEXT),
        "table_id": _TEXT,
        "columns": pa.list_(_COLUMN_STRUCT),
        "dropped_at": pa.map_(_TEXT, _LONG),
    }
)
_ROWS_PER_BATCH = 4096

PASSTHROUGH_COLUMNS = list(_CHANGE_FIELDS)
GROUP_KEY = ("db", "lone_name")
HISTORY_SCHEMA = from_arrow_schema(_HISTORY_ARROW_SCHEMA)


def apply_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert changes to history rows. The input must be sorted by ``GROUP_KEY`` and log position."""
    changes = (change for batch in batches for change in batch.to_pylist())
    history = (
        row
        for _, group in groupby(changes, itemgetter(*GROUP_KEY))
        for row in _replay_changes(group)
    )
    for rows in batched(history, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, _HISTORY_ARROW_SCHEMA)


def _replay_changes(changes: Iterable[dict]) -> Iterator[dict]:
    """Yield each change with the resulting table id and key columns for its table name, then the final tables."""
    tables, key_columns = {}, {}
    for change in changes:
        name = change["tbl"]
        if change["key_columns"] is not None:
            key_columns[name] = change["key_columns"]
        result = {
            "skipped": _apply_change(tables, change),
            "key_columns": key_columns.get(name),
            "columns": None,
        }
        yield change | result | {"table_id": tables.get(name, {}).get("table_id")}
    for name, table in tables.items():
        yield table | {"tbl": name, "columns": list(table["columns"].values())}


def _apply_change(tables: dict[str, dict], change: dict) -> str | None:
    """Apply one change in place to ``tables``, keyed by name. Return the skip reason if it has no effect."""
    kind, name = change["kind"], change["tbl"]
    if kind in ("change", "other"):
        return "not_translated"
    if kind in ("create", "rename") and name in tables:
        return "table_exists"
    if kind == "create":
        tables[name] = _build_table(change)
        return None
    source_name = change["subject"] if kind == "rename" else name
    if source_name not in tables:
        return "no_table"
    if kind == "rename":
        tables[name] = tables.pop(source_name)
        return None
    return _alter(tables[name], change)


def _build_table(change: dict) -> dict:
    columns = (
        _build_column(spec, change, spec["name"] in change["key_columns"])
        for spec in change["columns"]
    )
    return {
        "db": change["db"],
        "table_id": f"{change['seq']}:{change['entry_no']}:{change['db']}",
        "columns": {column["name"]: column for column in columns},
        "dropped_at": {},
    }


def _alter(table: dict, change: dict) -> str | None:
    kind = change["kind"]
    name = change["subject"]
    columns = table["columns"]
    if kind == "add":
        if name in columns:
            return "column_exists"
        columns[name] = _build_column(change["columns"][0], change)
    elif name not in columns:
        return "no_column"
    elif kind == "modify":
        columns[name]["types"] += _build_column(change["columns"][0], change)["types"]
    elif columns[name]["is_key"]:
        return "key_column"
    else:
        del columns[name]
        table["dropped_at"][name] = change["seq"]
    return None


def _build_column(listed: dict, change: dict, is_key: bool = False) -> dict:
    return {
        "name": listed["name"],
        "is_key": is_key,
        "types": [listed | {"seq": change["seq"]}],
    }
