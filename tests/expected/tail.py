"""Expected results for the tail jobs, including date and timestamp formatting."""

import json
import re
from datetime import datetime, timedelta

from tests.expected.terms import EPOCH, OPS, distinct_by

FRACTION_DIGITS = {"Timestamp": 3, "MicroTimestamp": 6, "NanoTimestamp": 9}


def iso_text(count, logical_type):
    if count is None:
        return None
    try:
        if logical_type == "Date":
            return (EPOCH + timedelta(days=count)).date().isoformat()
        seconds, fraction = divmod(count, 10 ** FRACTION_DIGITS[logical_type])
        fraction_text = (
            f".{fraction:0{FRACTION_DIGITS[logical_type]}}".rstrip("0")
            if fraction
            else ""
        )
        return (
            f"{(EPOCH + timedelta(seconds=seconds)).isoformat()}{fraction_text}+08:00"
        )
    except OverflowError:
        return None


def _quote_json_string(value):
    def upper_case_hex(escape):
        return escape[0][:2] + escape[0][2:].upper()

    return re.sub(
        r"\\u[0-9a-f]{4}|\\.", upper_case_hex, json.dumps(value, ensure_ascii=False)
    )


def _json_value(field, value):
    if value is None:
        return "null"
    if field["logical_type"] in (*FRACTION_DIGITS, "Date"):
        return _quote_json_string(
            iso_text(
                int(value) if re.fullmatch("[+-]?[0-9]+", value) else None,
                field["logical_type"],
            )
        )
    is_literal = re.fullmatch(
        r"true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    )
    return (
        value
        if is_literal and field["field_type"] != "string"
        else _quote_json_string(value)
    )


def _iter_valid_records(data):
    for row in distinct_by(data.rows("tail_records"), "seq"):
        image = row.before_values if row.op == "d" else row.after_values
        names = [field and field["field_name"] for field in row.record_fields]
        if (
            row.op in OPS
            and image is not None
            and len(set(names) - {None}) == len(names) == len(image)
        ):
            yield row, dict(zip(names, image))


def _delivered(data):
    seqs_before_start = [
        row.seq
        for row in data.rows("tail_records")
        if row.received_at < datetime(2024, 3, 8)
    ]
    start_seq = max(seqs_before_start, default=float("-inf"))
    for row, image in _iter_valid_records(data):
        if (
            row.db == "campus"
            and row.tbl in ("source", "student")
            and row.seq > start_seq
        ):
            yield row, image


def _serialize_row(row, image):
    members = (
        f"{_quote_json_string(f['field_name'])}:{_json_value(f, image[f['field_name']])}"
        for f in row.record_fields
    )
    return "{" + ",".join(members) + "}"


def tail_job(data):
    for row, image in _delivered(data):
        yield row.seq, row.tbl, row.op != "d", _serialize_row(row, image)


def console_sink(data):
    for row, image in _iter_valid_records(data):
        yield row.seq, f"------> ({str(row.op != 'd').lower()},{_serialize_row(row, image)})"


def tail_job_restart(data):
    for row, image in _delivered(data):
        yield row.seq, row.tbl, row.op != "d", image.get("id"), (
            1 if row.received_at < datetime(2024, 3, 10) else 2
        )
