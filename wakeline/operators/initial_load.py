"""Convert a multi-table snapshot into the initial load events of a sync.

A snapshot consists of two DataFrames. ``tables`` has ``db``, ``tbl``, ``key_columns`` and ``columns`` (each with a
name, type name, length and scale). ``rows`` has ``db``, ``tbl``, the ``image`` as a JSON object, and a ``row_key``,
which is derived from the image when null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.json_values import json_record
from wakeline.operators.envelopes import ROW
from wakeline.operators.schema_events import COLUMNS_TYPE


def to_snapshot_rows(source_table: DataFrame, db: str, tbl: str) -> DataFrame:
    """Convert a source table with any schema, such as one read over JDBC, to snapshot ``rows``."""
    table_id_cols = F.lit(db).alias("db"), F.lit(tbl).alias("tbl")
    return source_table.select(
        *table_id_cols,
        json_record(F.struct("*")).alias("image"),
        F.lit(None).cast("string").alias("row_key"),
    )


def to_snapshot_read_lines(rows: DataFrame, position: int) -> DataFrame:
    """Convert each row to a decoded snapshot-read line at ``position``."""
    source_json = F.to_json(
        F.struct("db", F.col("tbl").alias("table"), F.lit(position).alias("pos"))
    )
    return rows.select(
        F.lit(position).cast("bigint").alias("seq"),
        F.lit(ROW).alias("shape"),
        "db",
        "tbl",
        F.lit("r").alias("op"),
        F.format_string(
            '{"op":"r","before":null,"after":%s,"source":%s}', "image", source_json
        ).alias("payload"),
        F.col("row_key").alias("read_key"),
    )


def build_create_table_entries(tables: DataFrame, position: int) -> DataFrame:
    """Build a CREATE schema entry for each table, positioned just before the snapshot reads."""
    null_string = F.lit(None).cast("string")
    return tables.select(
        F.lit(position - 1).cast("bigint").alias("seq"),
        null_string.alias("payload"),
        F.lit(True).alias("is_readable"),
        null_string.alias("ddl"),
        F.row_number().over(Window.partitionBy("db").orderBy("tbl")).alias("entry_no"),
        "db",
        "tbl",
        F.lit("CREATE").alias("change_type"),
        "key_columns",
        F.col("columns").cast(COLUMNS_TYPE).alias("columns"),
        F.lit("create").alias("kind"),
        null_string.alias("subject"),
    )
