"""Parse schema events into table changes, and translate or reject them.

A *table change* is one entry of an event's ``tableChanges``. It is identified by ``seq`` and
``entry_no``, and lists the table's key columns and columns as they are after the change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import ddl
from wakeline.functions.binding import built_once, let, with_pushdown_barrier
from wakeline.functions.column_types import replica_type, target_type
from wakeline.functions.json_tokens import extract_raw_members, unquoted
from wakeline.functions.json_values import (
    preserves_strings,
    may_contain_string,
    get_field,
    string_at,
    with_document,
)
from wakeline.operators.envelopes import ROW, SCHEMA, decode_lines, is_malformed

_ENTRIES_SCHEMA = """array<struct<type: string, id: string, `table`: struct<
    primaryKeyColumnNames: array<string>,
    columns: array<struct<name: string, typeName: string, length: bigint, scale: bigint>>>>>"""
COLUMNS_TYPE = (
    "array<struct<name: string, type_name: string, length: bigint, scale: bigint>>"
)
_TABLE_ID_PATTERN = r'\A"([^"]*)"\."([^"]*)"\z'


def _filter_valid_columns(columns: Column) -> Column:
    """Drop unnamed columns and deduplicate by name, keeping the first occurrence."""
    valid_columns = F.filter(
        columns,
        lambda column, index: F.array_position(columns["name"], column["name"])
        == index + 1,
    )
    return F.coalesce(valid_columns.cast(COLUMNS_TYPE), F.array())


def _parse_table_change(entry: Column, index: Column) -> Column:
    change = F.struct(
        (index + 1).alias("entry_no"),
        F.regexp_extract(entry["id"], _TABLE_ID_PATTERN, 1).alias("db"),
        F.regexp_extract(entry["id"], _TABLE_ID_PATTERN, 2).alias("tbl"),
        entry["type"].alias("change_type"),
        F.coalesce(entry["table"]["primaryKeyColumnNames"], F.array()).alias(
            "key_columns"
        ),
        _filter_valid_columns(entry["table"]["columns"]).alias("columns"),
    )
    return F.when(entry["id"].rlike(_TABLE_ID_PATTERN), change)


@built_once
def _extract_history_record() -> Column:
    """Extract a schema event's history record, using the raw payload if the record is too long for the parser."""
    envelope = F.col("envelope")
    parsed = string_at(envelope, "$.historyRecord")
    fallback = let(extract_raw_members(F.col("payload"))["historyRecord"], unquoted)
    return F.when(
        F.col("shape") == SCHEMA,
        F.when(preserves_strings(envelope), parsed).when(parsed.isNotNull(), fallback),
    )


@built_once
def _build_history_columns() -> dict[str, Column]:
    history = F.col("history")
    changes = F.array_compact(
        F.transform(
            get_field(history, "$.tableChanges", _ENTRIES_SCHEMA), _parse_table_change
        )
    )
    return {
        "is_readable": history.isNotNull(),
        "ddl": string_at(history, "$.ddl"),
        "changes": changes,
    }


@built_once
def _classify_ddl() -> Column:
    return ddl.classify(*map(F.col, ("change_type", "ddl", "columns", "key_columns")))


def _with_history(lines: DataFrame) -> DataFrame:
    """Add ``is_readable``, ``ddl`` and the array ``changes`` from the history record of each decoded line."""
    return with_pushdown_barrier(
        with_document(lines, "history", _extract_history_record()),
        **_build_history_columns(),
    ).drop("history")


def explode_affected_tables(lines: DataFrame) -> DataFrame:
    """Return one row per decoded line and affected table (``concerned``), defaulting to the line's source table."""
    changed_tables = F.transform(
        "changes",
        lambda change: F.struct(change["db"].alias("db"), change["tbl"].alias("tbl")),
    )
    tables = F.when(F.size("changes") > 0, changed_tables).otherwise(
        F.array(F.struct("db", "tbl"))
    )
    return _with_history(lines).select(
        *lines.columns, F.explode(tables).alias("concerned")
    )


def schema_entries(log: DataFrame) -> DataFrame:
    """Return one row per distinct table change, and one with ``entry_no`` 0 for each schema event that has none."""
    candidates = log.filter(may_contain_string(F.col("payload"), "historyRecord"))
    events = _with_history(decode_lines(candidates).filter(F.col("shape") == SCHEMA))
    entries = events.select(
        "seq", "payload", "is_readable", "ddl", F.inline_outer("changes")
    )
    entries = entries.withColumn("entry_no", F.zeroifnull("entry_no")).withColumn(
        "action", _classify_ddl()
    )
    return (
        entries.select("*", "action.*")
        .drop("action")
        .dropDuplicates(["seq", "entry_no"])
    )


def filter_table_changes(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("entry_no") > 0).drop("payload", "is_readable")


def table_changes(log: DataFrame) -> DataFrame:
    """Return the distinct table changes, each with its ``kind`` and ``subject`` from ``ddl.classify``."""
    return filter_table_changes(schema_entries(log))


def filter_table_definitions(changes: DataFrame) -> DataFrame:
    """Keep the table changes that have a non-empty column list, regardless of kind."""
    return changes.filter(F.size("columns") > 0)


def get_referenced_table_names() -> Column:
    """Return an array of the change's table name, followed by the old name if the change is a rename."""
    return F.when(F.col("kind") == "rename", F.array("tbl", "subject")).otherwise(
        F.array("tbl")
    )


def route_lines(log: DataFrame) -> DataFrame:
    """Assign each line a ``route``: rows, schema, excluded (a column rename) or rejected, with a ``reason``."""

    def is_column_rename(change: Column) -> Column:
        action = ddl.classify(
            change["change_type"],
            F.col("ddl"),
            change["columns"],
            change["key_columns"],
        )
        return action["kind"] == "change"

    shape = F.col("shape")
    route = (
        F.when(shape == ROW, "rows")
        .when((shape == SCHEMA) & F.exists("changes", is_column_rename), "excluded")
        .when(shape == SCHEMA, "schema")
        .otherwise("rejected")
    )
    lines = _with_history(decode_lines(log))
    return lines.select(
        *log.columns,
        route.alias("route"),
        F.when(is_malformed(), shape).alias("reason"),
    )


def build_target_statements(changes: DataFrame) -> DataFrame:
    """Build the ``target_sql`` for each table change that can be translated for the target."""
    db, tbl, kind, subject, columns = map(
        F.col, ("db", "tbl", "kind", "subject", "columns")
    )
    statement = (
        F.when(
            kind == "create",
            ddl.build_create_statement(db, tbl, columns, F.col("key_columns")),
        )
        .when(kind == "rename", ddl.build_rename_statement(subject, tbl))
        .when(kind == "drop", ddl.to_single_line(F.col("ddl")))
        .otherwise(
            let(
                ddl.find_column(columns, subject),
                lambda column: ddl.build_alter_column_statement(db, tbl, kind, column),
            )
        )
    )
    translatable = changes.filter(kind.isin(*ddl.TRANSLATED_KINDS))
    return translatable.select(
        "seq", "entry_no", "db", "tbl", "kind", statement.alias("target_sql")
    )


def find_untranslatable_entries(entries: DataFrame) -> DataFrame:
    """Return the schema entries that have no target statement, each with a ``reason`` and its payload."""
    change_type = F.col("change_type")
    reason = (
        F.when(~F.col("is_readable"), "unreadable")
        .when(F.col("entry_no") == 0, "no_changes")
        .when(F.col("kind") == "change", "change_column")
        .when(change_type == "CREATE", "no_key")
        .when(change_type == "ALTER", "unsupported_alter")
        .otherwise("unsupported_type")
    )
    rejected = entries.filter(
        F.col("kind").isNull() | ~F.col("kind").isin(*ddl.TRANSLATED_KINDS)
    )
    return rejected.select(
        "seq", "entry_no", "db", "tbl", reason.alias("reason"), "ddl", "payload"
    )


def build_column_mappings(changes: DataFrame) -> DataFrame:
    """Map each column of each table definition to its target position (keys first), target type and replica type."""
    column = F.col("column")
    key_columns = F.col("key_columns")
    ordered = filter_table_definitions(changes).withColumn(
        "target_order", ddl.order_keys_first(F.col("columns"), key_columns)["name"]
    )
    return ordered.select("*", F.posexplode("columns").alias("index", "column")).select(
        "seq",
        "entry_no",
        (F.col("index") + 1).alias("column_no"),
        "db",
        "tbl",
        column["name"].alias("column_name"),
        (F.array_position(key_columns, column["name"]) > 0).alias("is_key"),
        F.array_position("target_order", column["name"]).cast("int").alias("target_no"),
        target_type(column).alias("target_type"),
        replica_type(column).alias("replica_type"),
    )
