"""Convert the row changes in a raw log to writes by primary key.

The log does not mark key columns; they come from the table definition in effect at each log position. A *write*
is an upsert or a delete of one key, and an update that changes the key produces one of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import built_once, with_pushdown_barrier
from wakeline.operators.as_of import lookup_as_of
from wakeline.operators.envelopes import row_changes
from wakeline.operators.ordered import get_latest_by_key
from wakeline.operators.schema_events import filter_table_definitions, table_changes
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

WRITE_KEY = ("db", "tbl", "row_key")


@built_once
def _build_row_key(cells: str, key_columns: str) -> Column:
    r"""Concatenate the key values with ``|``, escaping ``\`` and ``|``. The result is null if any value is missing."""

    def append_key_part(acc: Column, name: Column) -> Column:
        value = F.col(cells)[name]
        for char in "\\|":
            value = F.replace(value, F.lit(char), F.lit(f"\\{char}"))
        return F.concat(acc, F.lit("|"), value)

    return F.when(
        F.size(key_columns) > 0,
        F.substr(F.aggregate(key_columns, F.lit(""), append_key_part), F.lit(2)),
    )


def with_row_keys(changes: DataFrame, key_columns: str) -> DataFrame:
    """Add ``row_key``, and ``old_row_key`` for updates that change the primary key.

    ``key_columns`` is the column that holds the names of each change's key fields.
    """
    new_key = _build_row_key("cells", key_columns)
    old_key = _build_row_key("old_cells", key_columns)
    keyed_changes = with_pushdown_barrier(changes, row_key=new_key, old_row_key=old_key)
    return keyed_changes.withColumn(
        "old_row_key",
        F.when(F.col("old_row_key") != F.col("row_key"), F.col("old_row_key")),
    )


def with_keys_from_definitions(
    changes: DataFrame, schema_changes: DataFrame
) -> DataFrame:
    """Add row keys to each change, using the latest preceding definition of its table."""
    enriched = lookup_as_of(
        changes, filter_table_definitions(schema_changes), ["db", "tbl"], "key_columns"
    )
    return with_row_keys(enriched, "key_columns").drop("key_columns")


def get_keyed_changes(log: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """Return row changes with images and row keys, optionally filtered to ``tables``. Duplicates are kept."""
    schema_changes = table_changes(log)
    if tables is not None:
        schema_changes = schema_changes.filter(F.col("tbl").isin(*tables))
    return with_keys_from_definitions(row_changes(log, tables), schema_changes)


def to_writes(
    changes: DataFrame, *extra_columns: Column | str, distinct: bool = False
) -> DataFrame:
    """Convert keyed changes to writes with ``WRITE_KEY``, ``seq``, ``is_delete`` and ``extra_columns``.

    The extra columns are projected first to avoid shuffling full row images. Duplicates do not affect the
    latest write per key, but they inflate counts, so pass ``distinct=True`` when counting writes.
    """
    valid_changes = changes.filter(F.col("row_key").isNotNull()).select(
        *WRITE_KEY, "old_row_key", "op", "seq", *extra_columns
    )
    if distinct:
        valid_changes = valid_changes.dropDuplicates(["seq"])
    old_key = F.col("old_row_key")
    is_old_key = F.col("of_old_key")
    old_key_flags = F.when(old_key.isNull(), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    write_columns = {
        "row_key": F.when(is_old_key, old_key).otherwise(F.col("row_key")),
        "is_delete": is_old_key | (F.col("op") == "d"),
    }
    return (
        valid_changes.withColumn("of_old_key", F.explode(old_key_flags))
        .withColumns(write_columns)
        .drop("old_row_key", "of_old_key", "op")
    )


def get_latest_writes_with_counts(writes: DataFrame) -> DataFrame:
    """Return the latest write per key, with the number of distinct writes as ``write_count``.

    Deduplication shuffles only keys and log positions. The count rows are then unioned with the writes with a null
    ``seq``, so the wide rows are shuffled only once, after partial aggregation to one row per key and task.
    """
    writes = materialize(writes)
    counts = (
        writes.select(*WRITE_KEY, "seq")
        .distinct()
        .select(*WRITE_KEY, F.lit(1).alias("write_count"))
    )
    writes_and_counts = writes.unionByName(counts, allowMissingColumns=True)
    return get_latest_by_key(
        writes_and_counts, WRITE_KEY, "seq", write_count=F.count("write_count")
    )


def live_rows(writes: DataFrame) -> DataFrame:
    """Return the latest write per key, excluding deleted keys."""
    return (
        get_latest_by_key(writes, WRITE_KEY, "seq")
        .filter(~F.col("is_delete"))
        .drop("is_delete")
    )


def find_rows_without_definition(log: DataFrame) -> DataFrame:
    """Find rows missing from a replica because their table had no definition when they were written.

    Key columns come from the table's first later definition, falling back to the most common initial key among member
    tables with the same name. A row is returned only if its upsert is still the latest write to its key.
    """
    definitions = materialize(
        filter_table_definitions(table_changes(log)).select(
            "db", "tbl", "seq", "entry_no", "key_columns"
        )
    )
    initial_keys = definitions.groupBy("db", "tbl").agg(
        F.min_by("key_columns", F.struct("seq", "entry_no")).alias("own_keys")
    )
    key_counts = initial_keys.groupBy("tbl", "own_keys").count()
    most_common_keys = key_counts.groupBy("tbl").agg(
        F.min_by("own_keys", F.struct(-F.col("count"), "own_keys")).alias("usual_keys")
    )
    changes = (
        row_changes(log)
        .join(prepare_lookup_side(most_common_keys), "tbl")
        .join(prepare_lookup_side(initial_keys), ["db", "tbl"], "left")
    )
    recovery_columns = {
        "image": F.when(F.col("key_columns").isNull(), F.col("image_json")),
        "key_columns": F.coalesce("key_columns", "own_keys", "usual_keys"),
    }
    changes = lookup_as_of(
        changes, definitions, ["db", "tbl"], "key_columns"
    ).withColumns(recovery_columns)
    return live_rows(to_writes(with_row_keys(changes, "key_columns"), "image")).filter(
        F.col("image").isNotNull()
    )
