"""Epoch arithmetic and ISO 8601 formatting, independent of the session time zone.

``date_trunc``, ``date_format`` and ``unix_micros`` all convert to a timezone-aware timestamp, which shifts
wall-clock times that fall into a daylight-saving gap. Interval arithmetic on TIMESTAMP_NTZ does not.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch units per second for each logical timestamp type used in change records.
COUNTS_PER_SECOND = {
    "Timestamp": 10**3,
    "MicroTimestamp": 10**6,
    "NanoTimestamp": 10**9,
}
DATE = "Date"
TEMPORAL_TYPES = (*COUNTS_PER_SECOND, DATE)

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400
_MIN_EPOCH_DAY = (date.min - date(1970, 1, 1)).days
_MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days


def moment(value: datetime | str) -> Column:
    """Create a TIMESTAMP_NTZ literal from a naive datetime or ISO string."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    if parsed.tzinfo is not None:
        raise ValueError(f"expected a time without zone, got {value}")
    return F.lit(parsed.isoformat()).cast("timestamp_ntz")


def floor_div(number: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "bigint"
    )


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round down to a multiple of ``step``; null if the result is below the 64-bit range."""
    return F.try_subtract(number, F.pmod(number, F.lit(step)))


def epoch_micros(timestamp: Column) -> Column:
    seconds = (timestamp - moment("1970-01-01")).cast("decimal(19,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def epoch_millis(timestamp: Column) -> Column:
    return floor_div(epoch_micros(timestamp), 1000)


def from_epoch_seconds(seconds: Column) -> Column:
    return moment("1970-01-01") + seconds.cast("interval second")


def floor_time(timestamp: Column, seconds: int = 1) -> Column:
    """Return the start of the tumbling window of length ``seconds`` that contains ``timestamp``."""
    return from_epoch_seconds(
        floor_div(epoch_micros(timestamp), seconds * MICROS_PER_SECOND) * seconds
    )


def format_zone_offset(hours: int) -> str:
    """Format a whole-hour UTC offset as an ISO string, such as ``+08:00`` or ``Z``."""
    if not isinstance(hours, int) or not -18 <= hours <= 18:
        raise ValueError(
            f"the zone offset must be whole hours from -18 to 18, got {hours!r}"
        )
    return f"{hours:+03d}:00" if hours else "Z"


def iso_date(days: Column) -> Column:
    """Format epoch days as ``yyyy-MM-dd``; null outside years 1 to 9999."""
    return F.when(
        days.between(_MIN_EPOCH_DAY, _MAX_EPOCH_DAY),
        F.date_from_unix_date(days.cast("int")).cast("string"),
    )


def iso_timestamp(
    epoch_value: Column, units_per_second: Column | int, zone_offset: int
) -> Column:
    """Format an epoch value with the given resolution as an ISO string; null outside years 1 to 9999.

    Sources store naive wall-clock time as if it were UTC, so the offset is appended without shifting the
    time. Fractional seconds come directly from the epoch value, as Spark timestamps only have microsecond precision.
    """
    seconds = floor_div(epoch_value, units_per_second)
    local_datetime = F.replace(
        from_epoch_seconds(seconds).cast("string"), F.lit(" "), F.lit("T")
    )
    # Adding one second zero-pads the fraction after a leading 1, which is then replaced by the decimal point.
    padded = (F.pmod(epoch_value, F.lit(units_per_second)) + units_per_second).cast(
        "string"
    )
    fraction = F.rtrim(F.overlay(padded, F.lit("."), 1), F.lit(".0"))
    is_in_range = seconds.between(
        _MIN_EPOCH_DAY * _SECONDS_PER_DAY, (_MAX_EPOCH_DAY + 1) * _SECONDS_PER_DAY - 1
    )
    return F.when(
        is_in_range,
        F.concat(local_datetime, fraction, F.lit(format_zone_offset(zone_offset))),
    )


def iso_text(epoch_value: Column, logical_type: str, zone_offset: int) -> Column:
    """Format an epoch value according to its logical type, one of ``TEMPORAL_TYPES``."""
    if logical_type == DATE:
        return iso_date(epoch_value)
    return iso_timestamp(epoch_value, COUNTS_PER_SECOND[logical_type], zone_offset)
