"""Tokenize JSON that Spark's parser would reject or parse with a loss of precision.

These expressions put no limit on string length, number length or nesting depth. They are several times more expensive
than a regular parse, so callers use them only for the lines that need them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.binding import let

# Spark's parser limits are 50,000 characters per key, 20,000,000 per string, 1,000 digits and 1,000 nesting levels.
MIN_REJECTED_LENGTH = 1000
_LONGEST_NAME = 50_000
_LONGEST_STRING = 20_000_000
_KEPT_DIGITS = 100
_LEVELS_PER_LAYER = 500

STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRICT_STRING = (
    r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"(?:[ \t\r\n]*+:)?\z'
)
_UNQUOTED_TEXT = r'[^"\[\]{}]++'

# Matches a string (with its colon if it is an object key), a run of numbers, literals and commas, or a bracket.
_TOKEN = rf"(?s){STRING_PATTERN}?+(?:\s*+:)?|{_UNQUOTED_TEXT}|."
_FLAT_CONTAINER = rf"[\[{{](?:{_UNQUOTED_TEXT}|{STRING_PATTERN})*+[\]}}]"

# Valid JSON never contains these control characters unescaped, so they are safe to use as delimiters.
_BEFORE_NAME, _AFTER_NAME = "\x01", "\x02"
_WHITE_SPACE = " \t\r\n"


def _compute_nesting_depths(tokens: Column) -> Column:
    """Return the nesting depth after each token, computed as a prefix sum with doubling strides."""
    deltas = F.transform(
        tokens,
        lambda token: F.when(token.isin("{", "["), 1)
        .when(token.isin("}", "]"), -1)
        .otherwise(0),
    )

    def add_shifted_sums(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, index: x + F.coalesce(F.get(acc, index - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(tokens) + 1).cast("int")),
        deltas,
        add_shifted_sums,
    )


def unquoted(string: Column) -> Column:
    """Decode a valid JSON string literal, removing its quotes and resolving escape sequences."""
    as_array = F.from_json(
        F.concat(F.lit("["), string, F.lit("]")),
        "array<string>",
        {"maxStringLen": str(2**31 - 1)},
    )
    return F.when(string.contains("\\"), as_array[0]).otherwise(
        F.substring(string, 2, F.length(string) - 2)
    )


def extract_raw_members(text: Column) -> Column:
    """Map each top-level key of valid JSON to its value's raw JSON text. Return null if the input is not an object."""

    def delimit_key(token: Column, depth: Column) -> Column:
        delimited = F.concat(
            F.lit(_BEFORE_NAME),
            F.rtrim(token, F.lit(f"{_WHITE_SPACE}:")),
            F.lit(_AFTER_NAME),
        )
        return F.when((depth == 0) & token.endswith(":"), delimited).when(
            depth >= 0, token
        )

    def to_map_entry(member: Column) -> Column:
        key, value = (F.substring_index(member, _AFTER_NAME, side) for side in (1, -1))
        return F.struct(unquoted(key), F.btrim(value, F.lit(f"{_WHITE_SPACE},")))

    def parse_object(json_text: Column) -> Column:
        body = F.substr(json_text, F.instr(json_text, "{") + 1)
        tokens = F.regexp_extract_all(body, F.lit(f"{_FLAT_CONTAINER}|{_TOKEN}"), 0)
        delimited = F.array_join(
            let(
                tokens,
                lambda bound: F.zip_with(
                    bound, _compute_nesting_depths(bound), delimit_key
                ),
            ),
            "",
        )
        members = F.slice(F.split(delimited, _BEFORE_NAME), 2, 2**30)
        return F.when(
            json_text.rlike(r"\A\s*+\{"),
            F.map_from_entries(F.transform(members, to_map_entry)),
        )

    return let(text, parse_object)


def build_outline(text: Column, sentinel: Column) -> Column:
    """Build a list of JSON values that fits the parser's limits and is valid if and only if ``text`` is.

    The first value is ``text`` with oversized strings replaced by hashes, oversized numbers truncated and deeply nested
    containers replaced by placeholders. It is followed by ``sentinel`` and the extracted containers.
    """
    max_length = F.when(
        F.octet_length(text) > _LONGEST_STRING, _LONGEST_NAME
    ).otherwise(_LONGEST_STRING)

    def shorten_token(token: Column) -> Column:
        colon = F.when(token.endswith(":"), ":").otherwise("")
        too_long = F.octet_length(token) > F.when(
            token.endswith(":"), _LONGEST_NAME
        ).otherwise(max_length)
        return (
            F.when(
                ~token.startswith('"'),
                F.regexp_replace(token, rf"(\d{{{_KEPT_DIGITS}}})\d++", "$1"),
            )
            .when(
                too_long & token.rlike(_STRICT_STRING),
                F.concat(F.lit('"'), F.sha2(token, 256), F.lit('"'), colon),
            )
            .otherwise(token)
        )

    def make_part(layer: Column, index: Column, content: Column) -> Column:
        return F.struct(
            layer.cast("int").alias("layer"),
            index.alias("index"),
            content.alias("content"),
        )

    def split_into_layers(tokens: Column, depths: Column) -> Column:
        def to_parts(token: Column, index: Column) -> Column:
            level = F.greatest(
                depths[index] - (~token.isin("}", "]")).cast("int"), F.lit(0)
            )
            layer = F.floor(level / _LEVELS_PER_LAYER)
            opens_layer = (
                token.isin("{", "[") & (level > 0) & (level % _LEVELS_PER_LAYER == 0)
            )
            boundary = F.array(
                make_part(layer - 1, index, F.lit(" 0 ")),
                make_part(layer, index, F.concat(F.lit(","), token)),
            )
            return F.when(opens_layer, boundary).otherwise(
                F.array(make_part(layer, index, shorten_token(token)))
            )

        parts = F.array_append(
            F.flatten(F.transform(tokens, to_parts)),
            make_part(F.lit(0), F.size(tokens), sentinel),
        )
        return F.array_join(F.sort_array(parts)["content"], "")

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return let(
        tokens,
        lambda bound: let(
            _compute_nesting_depths(bound),
            lambda depths: split_into_layers(bound, depths),
        ),
    )
