"""Format epoch values as ISO strings in typed tables and self-describing change records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import let, look_up
from wakeline.functions.json_values import NUMBER_PATTERN, json_string
from wakeline.functions.temporal import (
    COUNTS_PER_SECOND,
    DATE,
    TEMPORAL_TYPES,
    iso_date,
    iso_text,
    iso_timestamp,
)

LOGICAL_TYPE = "logical_type"


def declare_logical_types(df: DataFrame, logical_types: Mapping[str, str]) -> DataFrame:
    """Store logical types in column metadata, which survives a Parquet round trip."""
    for name, logical_type in logical_types.items():
        df = df.withMetadata(
            name, {**df.schema[name].metadata, LOGICAL_TYPE: logical_type}
        )
    return df


def normalize_columns(df: DataFrame, zone_offset: int) -> DataFrame:
    """Format columns with a temporal logical type as ISO strings, leaving other columns unchanged."""
    declared_types = {
        column.name: column.metadata.get(LOGICAL_TYPE) for column in df.schema
    }
    temporal_cols = {
        name: logical_type
        for name, logical_type in declared_types.items()
        if logical_type in TEMPORAL_TYPES
    }
    return df.withColumns(
        {
            name: iso_text(df[name], logical_type, zone_offset)
            for name, logical_type in temporal_cols.items()
        }
    )


def render_record_json(
    record_fields: Column, values: Column, zone_offset: int
) -> Column:
    """Serialize a record's string values as a JSON object, formatting each according to its embedded field schema."""

    def render_member(field_schema: Column, value: Column) -> Column:
        return F.concat(
            json_string(field_schema["field_name"]),
            F.lit(":"),
            _render_json_value(field_schema, value, zone_offset),
        )

    return F.concat(
        F.lit("{"),
        F.array_join(F.zip_with(record_fields, values, render_member), ","),
        F.lit("}"),
    )


def _render_json_value(field_schema: Column, value: Column, zone_offset: int) -> Column:
    logical_type = field_schema[LOGICAL_TYPE]
    is_literal = ~field_schema["field_type"].eqNullSafe("string") & value.rlike(
        rf"\A(?:{NUMBER_PATTERN}|true|false)\z"
    )
    quoted_iso = F.concat(
        F.lit('"'), _numeric_text_to_iso(value, logical_type, zone_offset), F.lit('"')
    )
    return (
        F.when(
            logical_type.isin(*TEMPORAL_TYPES), F.coalesce(quoted_iso, F.lit("null"))
        )
        .when(is_literal, value)
        .otherwise(json_string(value))
    )


def _numeric_text_to_iso(
    value: Column, logical_type: Column, zone_offset: int
) -> Column:
    units_per_second = look_up(COUNTS_PER_SECOND, logical_type)

    def format_epoch(epoch_value: Column) -> Column:
        # Nanosecond timestamps outside the years 1677 to 2262 overflow 64 bits and need slower decimal arithmetic.
        return (
            F.when(logical_type == DATE, iso_date(epoch_value))
            .when(
                epoch_value.isNotNull(),
                iso_timestamp(epoch_value, units_per_second, zone_offset),
            )
            .otherwise(
                iso_timestamp(
                    value.try_cast("decimal(21,0)"), units_per_second, zone_offset
                )
            )
        )

    return F.when(
        value.rlike(r"\A[+-]?\d+\z"), let(value.try_cast("bigint"), format_epoch)
    )
