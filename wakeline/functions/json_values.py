"""Strict JSON parsing without loss of numeric precision.

Spark's VARIANT parser rejects duplicate keys and distinguishes ``5`` from ``"5"``, but it has three limitations:

* It ignores trailing content after the first value. A *document* is therefore parsed as ``[text, checksum]``,
  where the checksum is the second element only if the text is exactly one value.
* It rejects very long strings and numbers and very deep nesting. Such input is parsed from its outline,
  which has the same structure and types but omits those values.
* It converts ``1E-8`` and long numbers to doubles.

Values are therefore read from a document only for objects that match ``PLAIN_OBJECT_PATTERN``. All others are
read from the raw text by :func:`json_to_text_map`.

A value's *text* is a string's content, ``true``, ``false`` or a number in plain decimal notation, and otherwise null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import built_once, let, with_pushdown_barrier
from wakeline.functions.json_tokens import (
    MIN_REJECTED_LENGTH,
    STRING_PATTERN,
    build_outline,
    extract_raw_members,
    unquoted,
)
from wakeline.functions.numbers import plain_digits

NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Given valid JSON, matches an object with no nested objects, arrays, exponents or numbers of more than 38 digits.
PLAIN_OBJECT_PATTERN = rf'\{{(?:"[^"\\]*+": ?+(?:[-.0-9]{{1,38}}+|{STRING_PATTERN}|[a-z]{{4,5}}+)[, ]*+)*+\}}'

# A variant is limited to 128 MB, which an outline of this size might exceed once parsed.
_MAX_OUTLINE_SIZE = 32 * 1024 * 1024


def parse_document_unchecked(text: Column) -> Column:
    """Parse ``text`` into a document, assuming it is exactly one JSON object."""

    def try_parse_array(elements: Column) -> Column:
        return F.try_parse_json(F.concat(F.lit("["), elements, F.lit("]")))

    def parse_with_size_check(elements: Column) -> Column:
        size_error = F.raise_error(
            "a JSON text has too many values for Spark to tell whether it is valid"
        )
        return F.coalesce(
            try_parse_array(elements),
            F.when(F.octet_length(elements) > _MAX_OUTLINE_SIZE, size_error),
        )

    checksum_suffix = F.concat(F.lit(","), F.xxhash64(text).cast("string"))
    parsed_outline = let(
        build_outline(text, F.concat(checksum_suffix, F.lit(",0"))),
        parse_with_size_check,
    )
    return F.coalesce(
        try_parse_array(F.concat(text, checksum_suffix)),
        F.when(F.octet_length(text) > MIN_REJECTED_LENGTH, parsed_outline),
    )


@built_once
def document_of(column: str) -> Column:
    """Apply :func:`parse_document_unchecked` to the named column."""
    return parse_document_unchecked(F.col(column))


def preserves_strings(document: Column) -> Column:
    """Check whether a document was parsed from the raw text. Outlines have extra elements after the checksum."""
    return F.try_variant_get(document, "$[2]", "int").isNull()


def _is_single_object(document: Column, text: Column) -> Column:
    checksum_matches = F.try_variant_get(document, "$[1]", "bigint").eqNullSafe(
        F.xxhash64(text)
    )
    return checksum_matches & is_object(document, "$")


def with_document(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` once into the document column ``name``; null unless it is exactly one JSON object."""
    document = F.col("_sealed")
    parsed_df = with_pushdown_barrier(
        df.withColumn("_text", text), _sealed=document_of("_text")
    )
    valid_document = F.when(_is_single_object(document, F.col("_text")), document)
    return with_pushdown_barrier(parsed_df, **{name: valid_document}).drop(
        "_text", "_sealed"
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, ignoring surrounding whitespace."""
    return let(
        parse_document_unchecked(text),
        lambda document: _is_single_object(document, text),
    )


def may_contain_string(text: Column, *strings: str) -> Column:
    """Build a cheap prefilter, with no false negatives, for raw JSON containing any of these keys or strings."""
    if not all(re.fullmatch(r"\w+", string, re.ASCII) for string in strings):
        return F.lit(True)
    condition = text.contains("\\u00")
    for string in strings:
        condition = text.contains(f'"{string}"') | condition
    return condition


def get_field(document: Column, path: str, data_type: str = "variant") -> Column:
    """Extract the value at a path such as ``$.source.db`` and cast it to ``data_type``; null on failure."""
    return F.try_variant_get(document, f"$[0]{path.removeprefix('$')}", data_type)


def is_object(document: Column, path: str) -> Column:
    return get_field(document, path, "struct<>").isNotNull()


def string_at(document: Column, path: str) -> Column:
    """Return the content of the JSON string at ``path``; null for any other type."""
    # Strings are the only JSON values that can be cast to binary.
    return get_field(document, path, "binary").cast("string")


def integer_at(document: Column, path: str) -> Column:
    """Return the 64-bit JSON integer at ``path``; null for any other value, including ``1.0`` and ``"1"``."""
    return F.when(
        F.schema_of_variant(get_field(document, path)) == "BIGINT",
        get_field(document, path, "bigint"),
    )


def is_number(value: Column) -> Column:
    """Check whether a variant is a JSON number. Quoted numbers do not count."""
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def json_value_to_text(value: Column) -> Column:
    """Convert one valid JSON value to text; null for objects, arrays and JSON null."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(first_char == '"', unquoted(value))
        .when(first_char.isin("t", "f"), value)
        .when(~first_char.isin("n", "{", "["), plain_digits(value))
    )


def variant_to_text_map(value: Column) -> Column:
    """Convert a variant parsed from a plain object to a map of keys to text values."""
    return F.try_variant_get(value, "$", "map<string,string>")


def json_to_text_map(text: Column) -> Column:
    """Convert arbitrary valid JSON ``text`` to a map of keys to text values; null unless it is an object."""
    return F.transform_values(
        extract_raw_members(text), lambda _, value: json_value_to_text(value)
    )


def json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string with only the required escaping; SQL null becomes ``null``."""
    quoted = F.concat(F.lit('"'), text, F.lit('"'))
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    return (
        F.when(text.isNull(), "null")
        .when(text.rlike(r'\A[^"\\\x00-\x1f]*+\z'), quoted)
        .otherwise(escaped)
    )


def json_array(elements: Column) -> Column:
    """Concatenate an array of serialized JSON values into one serialized JSON array."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))


def json_record(record: Column) -> Column:
    """Serialize a struct as a JSON object, preserving field order and nulls and writing decimals as numbers."""
    return F.to_json(record, {"ignoreNullFields": "false"})
