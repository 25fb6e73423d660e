"""Tests that valid JSON exceeding Spark's parser limits is processed without data loss. All inputs are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.tables import (
    START,
    control_rows,
    make_log_rows,
    row_line,
    schema_line,
    write_dataset,
)
from wakeline.functions.json_values import is_json_object
from wakeline.functions.numbers import plain_digits
from wakeline.operators.schema_events import table_changes
from wakeline.plans import capture, loads, sync
from wakeline.sources.tables import read_log


def make_nested_json(inner_json, levels=1100):
    return '[{"a":' * levels + inner_json + "},1]" * levels


# Maps each raw JSON value to its expected string value.
VALUES = {
    json.dumps("é\n" + "x" * 21_000_000): "é\n" + "x" * 21_000_000,
    "7" * 1001: "7" * 1001,
    make_nested_json('"]"'): None,
    "0E-100001": "0",
    "0E99999999999": "0",
    "1E-100001": f"0.{'0' * 100_000}1",
    r'"\u0000#\u0000abc"': "\0#\0abc",
}
IMAGES = [
    f'{{"id":{key},"badge":{value},"credit":1E-100001}}'
    for key, value in enumerate(VALUES)
]
IMAGES.append(f'{{"id":7,"badge":"{"y" * 21_000_000}"}}')
TEXTS = [*VALUES.values(), "y" * 21_000_000]


def is_same(df, expected):
    """Compare rows outside the assert statement so that pytest does not diff multi-megabyte values."""
    return sorted(collect_rows(df)) == expected


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    lines = [
        row_line("c", "wallet", "IMAGE").replace('"IMAGE"', image) for image in IMAGES
    ]
    create_line = schema_line(
        "CREATE TABLE wallet", "wallet", {"id": "INT", "badge": "LONGTEXT"}
    )
    batch = {
        "window_start": START,
        "merge_type": "APPEND",
        "db": "shop",
        "tbl": "wallet",
    }
    return write_dataset(
        tmp_path_factory.mktemp("large"),
        sync_config=control_rows("shop"),
        change_log=make_log_rows({-1: create_line, **dict(enumerate(lines))}),
        load_spool=[
            batch | {"batch_id": batch_id, "row_data": image}
            for batch_id, image in enumerate(IMAGES)
        ],
    ).path


def test_large_events_are_routed_and_unbatched_rows_are_valid(spark, large):
    assert is_same(
        capture.route_events(spark, large).select("route"),
        [("rows",)] * len(IMAGES) + [("schema",)],
    )
    assert is_same(
        loads.unbatch_rows(spark, large).select("is_valid"), [(True,)] * len(IMAGES)
    )


def test_row_images_and_typed_fields_are_exact(spark, large):
    assert is_same(
        capture.decode_row_changes(spark, large).select("seq", "image"),
        list(enumerate(IMAGES)),
    )
    expected = [
        (key, text, Decimal("0.00") if key < 7 else None)
        for key, text in enumerate(TEXTS)
    ]
    assert is_same(
        capture.extract_typed_table(spark, large).select("seq", "badge", "credit"),
        expected,
    )


def test_sync_replicates_large_values(spark, large):
    cells = sync.sync_job(spark, large).filter("column_name = 'badge'")
    assert is_same(cells.select("last_seq", "cell"), list(enumerate(TEXTS)))


def test_reads_history_record_exceeding_parser_limit(spark, tmp_path):
    event = json.loads(schema_line("CREATE TABLE wallet", "wallet", {"id": "INT"}))
    record = json.loads(event["historyRecord"]) | {"position": "p" * 21_000_000}
    data = write_dataset(
        tmp_path,
        change_log=make_log_rows(
            [json.dumps(event | {"historyRecord": json.dumps(record)})]
        ),
    )
    changes = table_changes(read_log(spark, data.path)).select("tbl", "kind", "ddl")
    assert is_same(changes, [("wallet", "create", "CREATE TABLE wallet")])


def test_json_validation_stays_strict_for_large_inputs(spark):
    long_name = f'"{"n" * 60_000}"'
    valid = [
        f'{{{long_name}:1,{long_name[:-1]}x":2}}',
        f'{{"a":-0.{"1" * 2000}e{"1" * 2000}}}',
    ]
    invalid = [
        f"{{{long_name}:1,{long_name}:2}}",
        f'{{{long_name[:-1]}\\x":1}}',
        f'{{"a":0{"1" * 2000}}}',
        f'{{"a":{make_nested_json("""{"b":1,"b":2}""")}}}',
        f'{{"a":{make_nested_json("[1,]")}}}',
        f'{{"a":{make_nested_json("[}")}}}',
        f'{{"a":{make_nested_json("[")}}}',
        f'{{"a":{make_nested_json("1")}}},{{}}',
    ]
    df = spark.createDataFrame(enumerate(valid + invalid), "number int, text string")
    assert sorted(
        collect_rows(df.filter(is_json_object(F.col("text"))).select("number"))
    ) == [(0,), (1,)]


def test_plain_digits_raises_on_number_too_large_to_expand(spark):
    with pytest.raises(SparkRuntimeException, match="too many digits"):
        spark.range(1).select(plain_digits(F.lit("1E99999999999"))).collect()
