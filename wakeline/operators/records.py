"""Self-describing change records: ``record_fields`` is the schema for ``before_values`` and ``after_values``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import built_once
from wakeline.operators.envelopes import OPS
from wakeline.operators.normalize import render_record_json


def _select_image() -> Column:
    return F.when(F.col("op") == "d", F.col("before_values")).otherwise(
        F.col("after_values")
    )


@built_once
def record_defect() -> Column:
    """Return a record's validation error (bad_op, bad_fields, no_image or wrong_width), or null if it is valid."""
    op = F.col("op")
    field_names = F.col("record_fields.field_name")
    return (
        F.when(op.isNull() | ~op.isin(*OPS), "bad_op")
        .when(
            field_names.isNull()
            | (
                F.size(F.array_distinct(F.array_compact(field_names)))
                != F.size(field_names)
            ),
            "bad_fields",
        )
        .when(_select_image().isNull(), "no_image")
        .when(F.size(_select_image()) != F.size(field_names), "wrong_width")
    )


@built_once
def _build_row_json(zone_offset: int) -> Column:
    return render_record_json(F.col("record_fields"), _select_image(), zone_offset)


def to_upsert_stream(
    records: DataFrame, zone_offset: int, id_field: str = "id"
) -> DataFrame:
    """Convert valid records to ``is_upsert``, ``row_id`` and ``row_json``. Updates do not emit retractions."""
    id_position = F.array_position("record_fields.field_name", id_field).cast("int")
    return records.filter(record_defect().isNull()).select(
        "seq",
        "tbl",
        (F.col("op") != "d").alias("is_upsert"),
        F.get(_select_image(), id_position - 1).alias("row_id"),
        _build_row_json(zone_offset).alias("row_json"),
    )
