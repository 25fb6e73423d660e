"""Map source column types to target database types and Spark replica types.

Each function takes a column descriptor: a struct with ``type_name``, ``length`` and ``scale``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.binding import let, look_up
from wakeline.functions.numbers import (
    is_out_of_range,
    order_of_magnitude,
    round_to_scale,
)

DEFAULT_LENGTH = 1
DEFAULT_SCALE = 2
MAX_PRECISION = 38

# VARCHAR length is measured in characters in the source and in bytes in the target.
BYTES_PER_CHARACTER = 3

# Target type by source type: %1$d is the length, %2$d the scale, %3$d the length in bytes.
# Every other type, such as TEXT, MEDIUMTEXT, LONGTEXT, VARBINARY or TIMESTAMP, maps to STRING.
TARGET_TYPES = {
    "TINYINT": "TINYINT(%1$d)",
    "SMALLINT": "SMALLINT",
    "MEDIUMINT": "INT",
    "INT": "INT(%1$d)",
    "INT UNSIGNED": "INT(%1$d)",
    "BIGINT": "BIGINT(%1$d)",
    "DECIMAL": "DECIMAL(%1$d,%2$d)",
    "VARCHAR": "VARCHAR(%3$d)",
    "TINYTEXT": "TINYTEXT",
    "ENUM": "TINYINT",
}
_TARGET_INTS = ("MEDIUMINT", "INT", "INT UNSIGNED")
_TARGET_TINYINTS = ("TINYINT", "ENUM")

# Spark type by source integer type, and the maximum value of each Spark type.
REPLICA_INTEGERS = {
    "TINYINT": "tinyint",
    "SMALLINT": "smallint",
    "MEDIUMINT": "int",
    "INT": "int",
    "INT UNSIGNED": "bigint",
    "BIGINT": "bigint",
}
_INTEGER_MAX_VALUES = {
    "tinyint": 2**7 - 1,
    "smallint": 2**15 - 1,
    "int": 2**31 - 1,
    "bigint": 2**63 - 1,
}


def _length(column: Column) -> Column:
    return F.coalesce(column["length"], F.lit(DEFAULT_LENGTH))


def _scale(column: Column) -> Column:
    return F.coalesce(column["scale"], F.lit(DEFAULT_SCALE))


def _is_spark_decimal(column: Column) -> Column:
    length = _length(column)
    return (
        (column["type_name"] == "DECIMAL")
        & (length <= MAX_PRECISION)
        & (_scale(column) <= length)
    )


def target_type(column: Column) -> Column:
    """Return the target DDL type, such as ``VARCHAR(60)`` for a source ``VARCHAR(20)``."""
    template = F.coalesce(look_up(TARGET_TYPES, column["type_name"]), F.lit("STRING"))
    length = _length(column)
    return F.printf(
        template,
        length,
        _scale(column),
        F.try_multiply(length, F.lit(BYTES_PER_CHARACTER)),
    )


def replica_type(column: Column) -> Column:
    """Return the Spark numeric type that holds every value of the source type, falling back to ``string``."""
    length, scale = _length(column), _scale(column)
    is_decimal = _is_spark_decimal(column) & (length >= 1) & (scale >= 0)
    decimal_type = F.when(is_decimal, F.format_string("decimal(%d,%d)", length, scale))
    return F.coalesce(
        look_up(REPLICA_INTEGERS, column["type_name"]), decimal_type, F.lit("string")
    )


def signature(column: Column) -> Column:
    """Return the declared type as a string for comparison, such as ``VARCHAR:20:`` or ``DECIMAL:12:2``."""
    parts = (column[field].cast("string") for field in ("type_name", "length", "scale"))
    return F.array_join(F.array(*parts), ":", "")


def convert_text(text: Column, column: Column) -> Column:
    """Convert a stored string to this type's text form: plain notation for numbers, null if invalid or out of range."""
    max_value = look_up(
        {name: _INTEGER_MAX_VALUES[dtype] for name, dtype in REPLICA_INTEGERS.items()},
        column["type_name"],
    )

    def convert(trimmed: Column) -> Column:
        integer = F.when(trimmed.rlike(r"\A[+-]?\d+\z"), trimmed.try_cast("bigint"))
        as_integer = F.when(
            integer.between(-max_value - 1, max_value), integer.cast("string")
        )
        rounded = round_to_scale(
            trimmed, _length(column), _scale(column).try_cast("smallint").cast("int")
        )
        as_decimal = F.when(trimmed.rlike(r"\A[+-]?\d+(\.\d+)?\z"), rounded)
        return (
            F.when(max_value.isNotNull(), as_integer)
            .when(_is_spark_decimal(column), as_decimal)
            .otherwise(text)
        )

    return let(F.trim(text), convert)


def can_overflow(column: Column) -> Column:
    """Return whether :func:`overflows_target` checks this type."""
    return column["type_name"].isin(
        "VARCHAR", "DECIMAL", *_TARGET_INTS, *_TARGET_TINYINTS
    )


def overflows_target(text: Column, is_number: Column, column: Column) -> Column:
    """Return whether the target type would reject or truncate the value in ``text``."""
    type_name = column["type_name"]
    overflows = (
        F.when(text.isNull(), False)
        .when(
            type_name == "VARCHAR",
            F.octet_length(text) / BYTES_PER_CHARACTER > _length(column),
        )
        .when(
            type_name.isin(*_TARGET_INTS),
            _overflows_integer_type(text, "int") & is_number,
        )
        .when(
            type_name.isin(*_TARGET_TINYINTS),
            _overflows_integer_type(text, "tinyint") | ~is_number,
        )
        .when(
            type_name == "DECIMAL",
            (order_of_magnitude(text) >= _length(column) - _scale(column)) & is_number,
        )
    )
    return F.coalesce(overflows, F.lit(False))


def _overflows_integer_type(number_text: Column, integer_type: str) -> Column:
    max_value = _INTEGER_MAX_VALUES[integer_type]
    return is_out_of_range(number_text, -max_value - 1, max_value)
