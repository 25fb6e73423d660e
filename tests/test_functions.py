"""Tests that compare column functions with Python's JSON parsing and decimal and date arithmetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.expected import tail as expected_tail
from tests.expected.terms import (
    as_decimal,
    canonical,
    canonical_text,
    parse_json_object,
    text,
)
from tests.support.awkward import RawJson, to_json
from wakeline.functions import ddl
from wakeline.functions.column_types import replica_type, target_type
from wakeline.functions.json_values import is_json_object, json_string
from wakeline.functions.numbers import round_to_scale
from wakeline.functions.temporal import (
    TEMPORAL_TYPES,
    iso_text,
    moment,
    format_zone_offset,
)
from wakeline.operators.capture import matches_any
from wakeline.operators.envelopes import row_changes
from wakeline.operators.images import field

# Each example is a whole table, so that a few Spark jobs cover many values.
hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)

NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,44})(\.[0-9]{1,44})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
).map(RawJson)
STRINGS = st.text(st.sampled_from('{}[],:"\\ a1eE.<é😀\n'), max_size=6)
SCALARS = st.none() | st.booleans() | NUMBERS | STRINGS
VALUES = (
    SCALARS | st.lists(SCALARS, max_size=1) | st.fixed_dictionaries({"after": SCALARS})
)
IMAGES = st.dictionaries(
    st.sampled_from(["x", "after", "source", "DOUBLE", 'a"}']), VALUES, max_size=3
)


def evaluate(spark, column, schema, rows):
    """Evaluate a column expression on each row and return the results in input order."""
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(IMAGES, IMAGES, st.sampled_from("cud"), st.sampled_from(["", " "])),
        min_size=25,
    )
)
def test_row_image_representations_preserve_numeric_precision(spark, changes):
    source = {"db": "shop", "table": "t"}
    lines = [
        to_json(
            {"op": op, "before": before, "after": after, "source": source},
            gap=whitespace,
        )
        for before, after, op, whitespace in changes
    ]
    decoded = row_changes(
        spark.createDataFrame([(line,) for line in lines], "payload string")
    )
    rows = decoded.select(
        "payload", "op", "image_json", "cells", field("x"), field("x", "decimal(30,4)")
    ).collect()
    assert len(rows) == len(lines)
    for payload, op, image_json, cells, x_text, x_number in rows:
        image = parse_json_object(payload)["before" if op == "d" else "after"]
        assert canonical_text(image_json) == canonical(image)
        assert cells == {name: text(value) for name, value in image.items()}
        assert (x_text, x_number) == (
            text(image.get("x")),
            as_decimal(image.get("x"), 30, 4),
        )


@pytest.mark.parametrize("number", ["10.50", "1E-8"])
def test_parses_wide_row_image_with_long_escaped_string(spark, number):
    image = {f"c{index}": index for index in range(4000)} | {
        "memo": '"\\\n' * 200_000,
        "x": RawJson(number),
    }
    line = to_json(
        {
            "op": "c",
            "before": None,
            "after": image,
            "source": {"db": "shop", "table": "t"},
        }
    )
    row = (
        row_changes(spark.createDataFrame([(line,)], "payload string"))
        .select("cells", "image_json")
        .first()
    )
    expected = parse_json_object(line)["after"]
    assert row.cells == {name: text(value) for name, value in expected.items()}
    assert canonical_text(row.image_json) == canonical(expected)


def test_is_json_object_accepts_only_a_single_strictly_valid_object(spark):
    # Most of these inputs are deliberately malformed.
    valid = ["{}", ' {"a":[1,{"a":2}]}\r\n']
    invalid = [
        None,
        "",
        "[]",
        "1",
        "{",
        "{} {}",
        "{},0]",
        "{}]",
        '{"a":1,}',
        '{"a":NaN}',
        "{'a':1}",
        '{"a":1,"a":1}',
    ]
    results = evaluate(
        spark,
        is_json_object(F.col("text")),
        "text string",
        [(value,) for value in valid + invalid],
    )
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_json_string_round_trips_with_minimal_escaping(spark):
    values = ["", "é😀/\x7f", '"', "\\", "[a]", "[\n]", "\x1f", None]
    encoded = evaluate(
        spark, json_string(F.col("text")), "text string", [(value,) for value in values]
    )
    assert [json.loads(value) for value in encoded] == values
    assert encoded[1] == '"é😀/\x7f"' and encoded[-2] == '"\\u001F"'


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.from_regex(r"-?[059]{1,9}(\.[459]{1,9})?", fullmatch=True),
            st.integers(4, 12),
            st.integers(0, 4),
        ),
        min_size=50,
    )
)
def test_round_to_scale_supports_per_row_scale(spark, rows):
    rounded = round_to_scale(F.col("number"), F.col("precision"), F.col("scale"))
    expected = [
        text(as_decimal(Decimal(number), precision, scale))
        for number, precision, scale in rows
    ]
    assert (
        evaluate(spark, rounded, "number string, precision int, scale int", rows)
        == expected
    )


@pytest.mark.parametrize(
    ("logical_type", "count", "offset", "expected"),
    [
        ("Timestamp", 0, 8, "1970-01-01T00:00:00+08:00"),
        ("Timestamp", 0, 0, "1970-01-01T00:00:00Z"),
        ("Timestamp", 1700000000120, 8, "2023-11-14T22:13:20.12+08:00"),
        ("Timestamp", 1710037800000, -5, "2024-03-10T02:30:00-05:00"),
        ("MicroTimestamp", 1700000000000010, 8, "2023-11-14T22:13:20.00001+08:00"),
        (
            "NanoTimestamp",
            1700000000123456789,
            8,
            "2023-11-14T22:13:20.123456789+08:00",
        ),
        ("NanoTimestamp", -1, 8, "1969-12-31T23:59:59.999999999+08:00"),
        ("Date", 19000, 8, "2022-01-08"),
        ("Date", -1, 8, "1969-12-31"),
    ],
)
def test_iso_text_appends_offset_without_shifting_time(
    spark, logical_type, count, offset, expected
):
    assert (
        spark.range(count, count + 1)
        .select(iso_text(F.col("id"), logical_type, offset))
        .first()[0]
        == expected
    )


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.integers(-(2**63), 2**63 - 1) | st.integers(-(10**15), 10**15),
        min_size=100,
    )
)
def test_iso_text_matches_reference_for_any_epoch_value(spark, values):
    formatted = F.array(
        *(iso_text(F.col("count"), logical_type, 8) for logical_type in TEMPORAL_TYPES)
    )
    expected = [
        [expected_tail.iso_text(value, logical_type) for logical_type in TEMPORAL_TYPES]
        for value in values
    ]
    assert (
        evaluate(spark, formatted, "count bigint", [(value,) for value in values])
        == expected
    )


@pytest.mark.parametrize("hours", [19, -19, 5.5, "8"])
def test_format_zone_offset_rejects_invalid_hours(hours):
    with pytest.raises(ValueError, match="whole hours"):
        format_zone_offset(hours)


def test_moment_rejects_timezone_aware_timestamp():
    with pytest.raises(ValueError, match="without zone"):
        moment("2024-03-08T00:00+01:00")


def test_type_mapping(spark):
    cases = {
        ("TINYINT", None, None): ["TINYINT(1)", "tinyint"],
        ("SMALLINT", 6, None): ["SMALLINT", "smallint"],
        ("MEDIUMINT", 9, None): ["INT", "int"],
        ("INT", 11, None): ["INT(11)", "int"],
        ("INT UNSIGNED", 10, None): ["INT(10)", "bigint"],
        ("BIGINT", 20, None): ["BIGINT(20)", "bigint"],
        ("DECIMAL", 10, None): ["DECIMAL(10,2)", "decimal(10,2)"],
        ("DECIMAL", 65, 30): ["DECIMAL(65,30)", "string"],
        ("VARCHAR", 20, None): ["VARCHAR(60)", "string"],
        ("TINYTEXT", None, None): ["TINYTEXT", "string"],
        ("ENUM", 1, None): ["TINYINT", "string"],
        ("TIMESTAMP", None, None): ["STRING", "string"],
        (None, None, None): ["STRING", "string"],
    }
    column = F.struct("type_name", "length", "scale")
    types = F.array(target_type(column), replica_type(column))
    assert evaluate(
        spark, types, "type_name string, length long, scale long", list(cases)
    ) == list(cases.values())


def test_ddl_classification_uses_keywords_and_ignores_comments(spark):
    cases = {
        "alter  table `t`\r\nadd column `Fee` DECIMAL(9,2) COMMENT 'was, DROP COLUMN x';": (
            "add",
            "Fee",
        ),
        "ALTER TABLE t MODIFY COLUMN Fee ENUM('a','b')": ("modify", "Fee"),
        "ALTER TABLE t DROP COLUMN gone;": ("drop", "gone"),
        "ALTER TABLE t CHANGE COLUMN old Fee TEXT": ("change", "old"),
        "RENAME TABLE `shop`.`old` TO `shop`.`t`": ("rename", "old"),
        "ALTER TABLE t ADD COLUMN fee INT": ("other", None),
        "ALTER TABLE t ADD COLUMN Fee INT, DROP COLUMN x": ("other", None),
        "ALTER TABLE t ADD INDEX ix (Fee)": ("other", None),
    }
    columns = F.array(F.struct(F.lit("Fee").alias("name")))
    classified = ddl.classify(F.lit("ALTER"), F.col("ddl"), columns, F.lit(["id"]))
    assert evaluate(
        spark, classified, "ddl string", [(statement,) for statement in cases]
    ) == list(cases.values())


def test_asterisk_is_the_only_wildcard_in_table_patterns(spark):
    cases = {
        "a_b": True,
        "axb": False,
        "a_b2": False,
        "A_B": False,
        "5%": True,
        "5%x": True,
        "50": False,
    }
    matched = matches_any(F.col("name"), ["a_b", "5%*"])
    assert evaluate(spark, matched, "name string", [(name,) for name in cases]) == list(
        cases.values()
    )
