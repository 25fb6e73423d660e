"""Parse source DDL and generate target DDL. Column lists come from the event, not from the SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.binding import let
from wakeline.functions.column_types import target_type

TRANSLATED_KINDS = ("create", "rename", "drop", "add", "modify")

# DDL templates for the target database.
CREATE_TABLE = (
    "CREATE TABLE IF NOT EXISTS %1$s.%2$s (%3$s) UNIQUE KEY(%4$s) DISTRIBUTED BY HASH(%4$s) BUCKETS 10 "
    'PROPERTIES ("replication_allocation" = "tag.location.default: 1")'
)
RENAME_TABLE = "ALTER TABLE %s RENAME %s"
ALTER_COLUMN = "ALTER TABLE %s.%s %s COLUMN %s %s"
DROP_COLUMN = "ALTER TABLE %s.%s DROP COLUMN %s"
RENAME_COLUMN = "ALTER TABLE %s.%s RENAME COLUMN %s %s"
DROP_TABLE = "DROP TABLE IF EXISTS %s.%s"

_RENAME = r"(?i)\A\s*RENAME\s+TABLE\s+(?:[^\s.]*\.)?(\S+)\s+TO\s+\S+\s*\z"
_ALTER = r"(?i)\A\s*ALTER\s+TABLE\s+\S+\s+(DROP|ADD|MODIFY|CHANGE)\s+COLUMN\s+(\S+)"
_QUOTED_OR_PLAIN_TEXT = r"(?s)'(?:[^'\\]++|\\.)*+'?|[^'(),]++"


def find_column(columns: Column, name: Column) -> Column:
    """Return the column descriptor whose name matches exactly, or null."""
    return F.get(F.filter(columns, lambda column: column["name"] == name), 0)


def has_usable_key(columns: Column, key_columns: Column) -> Column:
    """Return whether ``key_columns`` is non-empty and every key column exists in ``columns``."""
    return (F.size(key_columns) > 0) & (
        F.size(F.array_except(key_columns, columns["name"])) == 0
    )


def order_keys_first(columns: Column, key_columns: Column) -> Column:
    """Return the column descriptors with key columns first, in key order, as a unique-key table requires."""
    keys = F.array_compact(
        F.transform(key_columns, lambda name: find_column(columns, name))
    )
    return F.array_union(keys, columns)


def to_single_line(ddl: Column) -> Column:
    return F.replace(ddl, F.lit("\r\n"), F.lit(" "))


def _has_one_clause(ddl: Column) -> Column:
    """Return whether every comma is inside parentheses or quotes. The depth stays at -1 after a top-level comma."""
    delimiters = F.split(F.regexp_replace(ddl, _QUOTED_OR_PLAIN_TEXT, ""), "")

    def update_depth(depth: Column, delimiter: Column) -> Column:
        return (
            F.when((depth < 0) | ((depth == 0) & (delimiter == ",")), -1)
            .when(delimiter == "(", depth + 1)
            .when((delimiter == ")") & (depth > 0), depth - 1)
            .otherwise(depth)
        )

    return F.aggregate(delimiters, F.lit(0), update_depth) >= 0


def classify(
    change_type: Column, ddl: Column, columns: Column, key_columns: Column
) -> Column:
    """Classify DDL into a struct of ``kind`` and ``subject`` (a renamed table's old name or the altered column).

    ``kind`` is one of ``TRANSLATED_KINDS``, ``change`` for a column rename, or ``other``.
    """

    def build_result(kind: Column, subject: Column) -> Column:
        return F.struct(kind.alias("kind"), subject.alias("subject"))

    def classify_alter(text: Column) -> Column:
        action = F.lower(F.regexp_extract(text, _ALTER, 1))
        name = F.regexp_extract(text, _ALTER, 2)
        has_column_type = action.isin("add", "modify") & F.array_contains(
            columns["name"], name
        )
        return (
            F.when(~_has_one_clause(text), None)
            .when(
                text.rlike(_RENAME),
                build_result(F.lit("rename"), F.regexp_extract(text, _RENAME, 1)),
            )
            .when(
                action.isin("drop", "change") | has_column_type,
                build_result(action, name),
            )
        )

    null_subject = F.lit(None).cast("string")
    classification = F.when(
        (change_type == "CREATE") & has_usable_key(columns, key_columns),
        build_result(F.lit("create"), null_subject),
    ).when(
        change_type == "ALTER",
        let(F.regexp_replace(ddl, r"`|;\s*\z", ""), classify_alter),
    )
    return F.coalesce(classification, build_result(F.lit("other"), null_subject))


def new_column_name(ddl: Column) -> Column:
    """The name that a CHANGE COLUMN statement gives its column."""
    return F.regexp_extract(F.translate(ddl, "`", ""), rf"{_ALTER}\s+([^\s;]+)", 3)


def build_create_statement(
    db: Column, tbl: Column, columns: Column, key_columns: Column
) -> Column:
    column_defs = F.transform(
        order_keys_first(columns, key_columns),
        lambda column: F.concat_ws(" ", column["name"], target_type(column)),
    )
    return F.format_string(
        CREATE_TABLE,
        db,
        tbl,
        F.array_join(column_defs, ","),
        F.array_join(key_columns, ","),
    )


def build_rename_statement(old_tbl: Column, new_tbl: Column) -> Column:
    return F.format_string(RENAME_TABLE, old_tbl, new_tbl)


def build_alter_column_statement(
    db: Column, tbl: Column, kind: Column, column: Column
) -> Column:
    """ADD or MODIFY COLUMN with the mapped type. Defaults, comments and positions are not carried over."""
    return F.format_string(
        ALTER_COLUMN, db, tbl, F.upper(kind), column["name"], target_type(column)
    )


def build_drop_column_statement(db: Column, tbl: Column, name: Column) -> Column:
    return F.format_string(DROP_COLUMN, db, tbl, name)
