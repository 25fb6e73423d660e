"""Track the target's catalog: the effect of each table change, and the table a name resolves to at each log position.

A table is identified by a ``table_id`` derived from the position of its CREATE. Rows are keyed by that id, so they
stay with the table across renames, and a reused name resolves to a different table.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import ddl
from wakeline.functions.column_types import target_type
from wakeline.operators import catalog_steps
from wakeline.operators.schema_events import get_referenced_table_names

# Pickle the module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(catalog_steps)


def build_catalog_history(changes: DataFrame) -> DataFrame:
    """Apply distinct table changes in order. Return a row per change, plus one per final table with a null ``seq``.

    ``skipped`` holds the reason a change had no effect, or null if it was applied. That depends on earlier
    changes to the same table name and, through renames, to other names. Each name not involved in a rename is
    therefore replayed as its own sorted group, and a database's remaining names share one. Spark handles sorting
    and spilling; a task reads one Arrow batch at a time and keeps state only for one group's current tables.
    """
    kind, columns = F.col("kind"), F.col("columns")
    affected_columns = F.when(
        kind == "create", ddl.order_keys_first(columns, F.col("key_columns"))
    ).otherwise(F.filter(columns, lambda column: column["name"] == F.col("subject")))
    table_refs = changes.select(
        *catalog_steps.PASSTHROUGH_COLUMNS,
        affected_columns.alias("columns"),
        F.when(F.size(columns) > 0, F.col("key_columns")).alias("key_columns"),
        F.posexplode(get_referenced_table_names()).alias("role", "name"),
    )
    is_renamed = F.bool_or(kind == "rename").over(Window.partitionBy("db", "name"))
    steps = table_refs.withColumn(
        "lone_name", F.when(~is_renamed, F.col("name"))
    ).filter(F.col("role") == 0)
    ordered = steps.repartition(*catalog_steps.GROUP_KEY).sortWithinPartitions(
        *catalog_steps.GROUP_KEY, "seq", "entry_no"
    )
    return ordered.drop("role", "name").mapInArrow(
        catalog_steps.apply_in_order, catalog_steps.HISTORY_SCHEMA
    )


def get_catalog_tables(history: DataFrame) -> DataFrame:
    """Return each table's final state. ``types`` is a column's type history; ``dropped_at`` is keyed by column name."""
    return history.filter(F.col("seq").isNull()).select(
        "table_id", "db", "tbl", "columns", "dropped_at"
    )


def get_catalog_columns(history: DataFrame) -> DataFrame:
    """Return one row per column of the final tables, with its ordinal position and target type."""
    column = F.col("column")
    columns = get_catalog_tables(history).select(
        "db", "tbl", F.posexplode("columns").alias("index", "column")
    )
    return columns.select(
        "db",
        "tbl",
        (F.col("index") + 1).alias("column_no"),
        column["name"].alias("column_name"),
        column["is_key"].alias("is_key"),
        target_type(F.element_at(column["types"], -1)).alias("target_type"),
    )


def get_skipped_changes(history: DataFrame) -> DataFrame:
    """Return the table changes that had no effect, with the ``reason``."""
    skipped = history.filter(F.col("skipped").isNotNull())
    return skipped.select(
        "seq",
        "entry_no",
        "db",
        "tbl",
        "kind",
        "subject",
        F.col("skipped").alias("reason"),
    )


def find_reverted_column_drops(old_history: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``db`` of each column drop applied in ``old_history`` that a late-arriving change has reverted."""
    current_tables = get_catalog_tables(history).select("table_id", "dropped_at")
    drops = get_catalog_tables(old_history).select(
        "table_id", "db", F.explode("dropped_at").alias("name", "seq")
    )
    drop_still_applies = F.coalesce(
        F.col("dropped_at")[F.col("name")] >= F.col("seq"), F.lit(False)
    )
    return (
        drops.join(current_tables, "table_id").filter(~drop_still_applies).select("db")
    )


def find_altered_tables(old_history: DataFrame, history: DataFrame) -> DataFrame:
    """Return the tables in ``old_history`` that have since been renamed or had a column dropped."""
    signature = F.struct(
        "table_id", "tbl", F.sort_array(F.map_entries("dropped_at"))
    ).alias("shape")
    old_tables = get_catalog_tables(old_history)
    return (
        old_tables.select("*", signature)
        .join(get_catalog_tables(history).select(signature), "shape", "left_anti")
        .drop("shape")
    )


def get_name_bindings(history: DataFrame) -> DataFrame:
    """Return each table name's ``binding`` (table id and key columns, or null), effective from each log position."""
    is_new_name = F.col("role") == 0
    binding = F.when(
        is_new_name & F.col("table_id").isNotNull(), F.struct("table_id", "key_columns")
    )
    changes = history.filter(F.col("seq").isNotNull())
    table_refs = changes.select(
        "*", F.posexplode(get_referenced_table_names()).alias("role", "name")
    )
    affected_refs = table_refs.filter(is_new_name | F.col("skipped").isNull())
    return affected_refs.select(
        "db", F.col("name").alias("tbl"), "seq", "entry_no", binding.alias("binding")
    )
