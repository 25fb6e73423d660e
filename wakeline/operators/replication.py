"""Apply row changes to the tables of a catalog. The streaming sync and the batch rebuild share these steps.

All tables share one row schema, so a single shuffle merges any number of them: ``table_id``, ``row_key``,
the ``seq`` of the last write, ``is_delete``, the row image as a map of ``cells``, and write counts. A value is
visible only if its column existed when the row was written and has not been dropped since. This is equivalent
to applying schema changes in log order, regardless of the order in which row and schema changes arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.column_types import convert_text
from wakeline.operators.as_of import lookup_as_of
from wakeline.operators.envelopes import SCHEMA, is_malformed
from wakeline.operators.ordered import get_latest_by_key
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.operators.writes import to_writes, with_row_keys

REPLICA_KEY = ("table_id", "row_key")
BINDING_INPUT_COLUMNS = ("seq", "db", "tbl", "op", "payload", "cells", "old_cells")


def bind_changes(changes: DataFrame, bindings: DataFrame) -> DataFrame:
    """Resolve each change's ``table_id`` and row keys, keeping ``cells`` only for upserts.

    ``unapplied`` is no_table or no_key for a change that produces no write, and null otherwise.
    """
    return key_changes(lookup_as_of(changes, bindings, ["db", "tbl"], "binding"))


def key_changes(changes: DataFrame, key_override: Column | None = None) -> DataFrame:
    """Like :func:`bind_changes`, for changes that have a ``binding``. ``key_override`` replaces the image's key."""
    binding = F.col("binding")
    keyed = with_row_keys(changes, "binding.key_columns")
    if key_override is not None:
        keyed = keyed.withColumn(
            "row_key", F.coalesce(F.when(binding.isNotNull(), key_override), "row_key")
        )
    bound_columns = {
        "table_id": binding["table_id"],
        "cells": F.when(
            F.col("row_key").isNotNull() & (F.col("op") != "d"), F.col("cells")
        ),
        "unapplied": F.when(binding.isNull(), "no_table").when(
            F.col("row_key").isNull(), "no_key"
        ),
    }
    return keyed.withColumns(bound_columns).drop(
        "binding", "image", "image_json", "old_json", "old_cells"
    )


def bind_lines(lines: DataFrame, bindings: DataFrame) -> DataFrame:
    """Like :func:`bind_changes`, for decoded lines of any shape that have images and ``is_listed``.

    ``unapplied`` can also be malformed, schema or unlisted. Only lines that need investigation keep their payload.
    """
    shape = F.col("shape")
    skip_reason = (
        F.when(is_malformed(), "malformed")
        .when(shape == SCHEMA, "schema")
        .when(~F.col("is_listed"), "unlisted")
    )
    bound_lines = bind_changes(
        lines.select(*BINDING_INPUT_COLUMNS, skip_reason.alias("passed_over")), bindings
    )
    unapplied = F.coalesce("passed_over", "unapplied")
    output_columns = {
        "unapplied": unapplied,
        "row_key": F.when(unapplied.isNull(), F.col("row_key")),
        "payload": F.when(~unapplied.isin("schema", "unlisted"), F.col("payload")),
    }
    return bound_lines.withColumns(output_columns).drop("passed_over")


def classify_line_outcomes(
    bound_lines: DataFrame, rows: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return each bound line's outcome: its ``unapplied`` reason, current if its write is a live row, or else spent."""
    current_writes = rows.filter(~F.col("is_delete")).select(
        "seq", F.lit("current").alias("standing")
    )
    table_names = prepare_lookup_side(
        tables.select("table_id", F.col("tbl").alias("replica_tbl"))
    )
    target_table_id = F.when(F.col("unapplied").isNull(), F.col("table_id")).alias(
        "table_id"
    )
    lines = (
        bound_lines.select("seq", "unapplied", target_table_id)
        .join(table_names, "table_id", "left")
        .join(current_writes, "seq", "left")
    )
    return lines.select(
        "seq",
        F.coalesce("unapplied", "standing", F.lit("spent")).alias("fate"),
        "replica_tbl",
    )


def to_replica_writes(bound_changes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert deduplicated bound changes to replica rows that :func:`fold_rows` can merge."""
    is_delete = F.col("is_delete")
    return to_writes(bound_changes, "table_id", "cells", *passthrough_columns).select(
        *REPLICA_KEY,
        *passthrough_columns,
        "db",
        "seq",
        "is_delete",
        F.when(~is_delete, F.col("cells")).alias("cells"),
        (~is_delete).cast("bigint").alias("upserts"),
        is_delete.cast("bigint").alias("deletes"),
    )


def fold_rows(rows: DataFrame) -> DataFrame:
    """Keep the latest write per key and sum the write counts. Deletes are retained as tombstones."""
    return get_latest_by_key(
        rows, REPLICA_KEY, "seq", upserts=F.sum("upserts"), deletes=F.sum("deletes")
    )


def conform_rows(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Add the current table name to each row, and remove the values of columns dropped after it was written.

    ``tables`` must have ``table_id``, ``tbl`` and ``dropped_at``, and already be prepared for the join.
    """
    joined = rows.join(tables, "table_id")

    def is_retained(name: Column, _: Column) -> Column:
        return F.coalesce(F.col("dropped_at")[name] < F.col("seq"), F.lit(True))

    return joined.withColumn("cells", F.map_filter("cells", is_retained)).drop(
        "dropped_at"
    )


def get_visible_cell(name: Column | str, added_at: Column | int) -> Column:
    """Return a row's value for a column, or null if the column was added after the row was written."""
    return F.when(F.col("seq") > added_at, F.col("cells")[name])


def _get_column_cell(column: Column) -> Column:
    return get_visible_cell(column["name"], column["types"][0]["seq"])


def get_live_rows_with_schema(
    rows: DataFrame, tables: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join each live row to its table's ``db``, ``tbl``, ``columns`` and any ``extra_columns``."""
    live_rows = rows.filter(~F.col("is_delete")).select(*REPLICA_KEY, "seq", "cells")
    return live_rows.join(
        prepare_lookup_side(
            tables.select("table_id", "db", "tbl", "columns", *extra_columns)
        ),
        "table_id",
    )


def explode_replica_cells(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Return one row per live row and current column."""
    column = F.col("column")
    cells = get_live_rows_with_schema(rows, tables).withColumn(
        "column", F.explode("columns")
    )
    return cells.select(
        "db",
        "tbl",
        "row_key",
        column["name"].alias("column_name"),
        _get_column_cell(column).alias("cell"),
        F.col("seq").alias("last_seq"),
    )


def compute_replica_counts(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the live row count, write counts and last log position of every table, including empty tables."""
    counts = rows.groupBy("table_id").agg(
        F.count_if(~F.col("is_delete")).alias("live_rows"),
        F.sum("upserts").alias("upserts"),
        F.sum("deletes").alias("deletes"),
        F.max("seq").alias("last_seq"),
    )
    table_counts = tables.select("table_id", "db", "tbl").join(
        counts, "table_id", "left"
    )
    return table_counts.drop("table_id").fillna(0, ["live_rows", "upserts", "deletes"])


def summarize_replica_contents(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each table's column names, live row count, and the count and byte size of its non-null values."""
    values = F.array_compact(F.transform("columns", _get_column_cell)).alias("values")
    metrics = (
        get_live_rows_with_schema(rows, tables)
        .select("table_id", "seq", values)
        .groupBy("table_id")
        .agg(
            F.count("*").alias("live_rows"),
            F.sum(F.size("values")).alias("value_count"),
            F.sum(F.octet_length(F.array_join("values", ""))).alias("text_bytes"),
            F.max("seq").alias("last_seq"),
        )
    )
    table_metadata = tables.select(
        "table_id",
        "db",
        "tbl",
        F.array_join(F.sort_array("columns.name"), ",").alias("column_names"),
    )
    summary = table_metadata.join(metrics, "table_id", "left").drop("table_id")
    return summary.fillna(0, ["live_rows", "value_count", "text_bytes"])


def converted_cell(column: Column) -> Column:
    """Convert a row's value to the column's type at write time, then to each later type in order.

    Returns a struct of the converted ``text`` and, if a conversion nulled the value, the ``failure`` details.
    """
    types = column["types"]
    applicable_types = F.filter(
        types,
        lambda _, index: F.coalesce(
            F.get(types, index + 1)["seq"] > F.col("seq"), F.lit(True)
        ),
    )

    def build_state(text: Column, failure: Column) -> Column:
        return F.struct(text.alias("text"), failure.alias("failure"))

    def apply_conversion(acc: Column, new_type: Column) -> Column:
        text = convert_text(acc["text"], new_type)
        failure = F.struct(
            new_type["seq"].alias("type_seq"),
            new_type["type_name"],
            acc["text"].alias("lost_text"),
        )
        return build_state(
            text, F.when(acc["text"].isNotNull(), failure).otherwise(acc["failure"])
        )

    def finalize(acc: Column) -> Column:
        return build_state(acc["text"], F.when(acc["text"].isNull(), acc["failure"]))

    no_failure = F.lit(None).cast(
        "struct<type_seq: bigint, type_name: string, lost_text: string>"
    )
    return F.aggregate(
        applicable_types,
        build_state(_get_column_cell(column), no_failure),
        apply_conversion,
        finalize,
    )
