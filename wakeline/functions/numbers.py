"""Exact arithmetic on numeric strings, which may exceed the precision of any Spark type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.binding import let

# Beyond this exponent, the expanded number does not fit in a Spark row.
_MAX_EXPONENT = 500_000_000

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def plain_digits(number: Column) -> Column:
    """Format a number without an exponent, leading zeros or trailing fractional zeros: 1.50E+2 becomes 150.

    A number that would need more digits than a row can hold, such as 1E999999999, fails the job.
    """
    expanded = F.when(
        F.upper(number).contains("E"), _expand_exponent(number)
    ).otherwise(number)
    return let(expanded, _strip_trailing_zeros)


def _expand_exponent(number: Column) -> Column:
    mantissa = F.regexp_extract(number, r"[\d.]+", 0)
    digits = F.translate(mantissa, ".", "")

    def shift_decimal_point(exponent: Column) -> Column:
        point_pos = F.length(F.substring_index(mantissa, ".", 1)) + exponent
        zero = F.lit("0")
        padded = F.concat(
            F.repeat(zero, 1 - point_pos),
            digits,
            F.repeat(zero, point_pos - F.length(digits)),
        )
        unsigned = F.overlay(padded, F.lit("."), F.greatest(point_pos, F.lit(1)) + 1, 0)
        signed = F.concat(
            F.regexp_extract(number, "^-?", 0),
            F.regexp_replace(unsigned, r"^0+(?=\d)", ""),
        )
        overflow_error = F.raise_error(
            F.concat(
                F.lit("too many digits to write out: "), F.right(number, F.lit(60))
            )
        )
        is_in_range = exponent.between(-_MAX_EXPONENT, _MAX_EXPONENT)
        return (
            F.when(~digits.rlike("[1-9]"), zero)
            .when(is_in_range, signed)
            .otherwise(overflow_error)
        )

    return let(
        F.regexp_extract(number, "[eE](.+)", 1).try_cast("int"), shift_decimal_point
    )


def _strip_trailing_zeros(number: Column) -> Column:
    trimmed = F.rtrim(F.rtrim(number, F.lit("0")), F.lit("."))
    normalized = F.when(number.contains("."), trimmed).otherwise(number)
    return F.when(normalized == "-0", "0").otherwise(normalized)


def round_to_type(digits: Column, data_type: str) -> Column:
    """Cast a plain decimal string to a numeric type, rounding half away from zero; null on overflow."""
    if data_type in _INTEGER_TYPES:
        digits = digits.try_cast("decimal(20,0)")
    return digits.try_cast(data_type)


def round_to_scale(number: Column, precision: Column, scale: Column) -> Column:
    """Round half away from zero to a per-row precision and scale; null on overflow.

    ``number`` is a signed digit string with an optional fractional part. The result is a plain decimal string.
    """
    zero = F.lit("0")
    integer_part = F.concat(
        zero, F.repeat(zero, -scale), F.regexp_extract(number, r"\d+", 0)
    )
    digits = F.concat(
        integer_part,
        F.regexp_extract(number, r"\.(\d+)", 1),
        F.repeat(zero, scale),
        zero,
    )
    truncated_length = F.length(integer_part) + scale
    carry = (F.substring(digits, truncated_length + 1, 1) >= "5").cast("int")
    sign = F.regexp_extract(number, "^-?", 0)

    def rescale(unscaled: Column) -> Column:
        fits_precision = F.length(F.ltrim(unscaled, zero)) <= precision
        return F.when(
            fits_precision,
            let(
                F.concat(sign, unscaled, F.lit("E"), (-scale).cast("string")),
                plain_digits,
            ),
        )

    return let(
        F.try_add(
            F.left(digits, truncated_length).try_cast("decimal(38,0)"), carry
        ).cast("string"),
        rescale,
    )


def _integer_part(digits: Column) -> Column:
    return F.substring_index(F.substring_index(digits, ".", 1), "-", -1)


def is_out_of_range(digits: Column, low: int, high: int) -> Column:
    """Check, without rounding, whether a plain decimal string is outside a range. The range must include zero."""
    limit = F.when(digits.startswith("-"), -low).otherwise(high)
    integer_part = _integer_part(digits).try_cast("bigint")
    exceeds_limit = (
        integer_part.isNull()
        | (integer_part > limit)
        | ((integer_part == limit) & digits.contains("."))
    )
    return F.when(digits.isNotNull(), exceeds_limit)


def order_of_magnitude(digits: Column) -> Column:
    """Return the base-10 exponent of the first non-zero digit: 2 for 345, -2 for 0.07 and null for zero."""
    integer_part = _integer_part(digits)
    fraction_zeros = F.length(F.regexp_extract(digits, r"\.(0*)", 1))
    return F.when(integer_part != "0", F.length(integer_part) - 1).when(
        digits != "0", -fraction_zeros - 1
    )
