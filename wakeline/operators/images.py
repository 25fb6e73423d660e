"""Extract row images from decoded log lines, independently of the table schema.

Each image is exposed in several representations, and Spark computes only those that a job uses:

* ``cells``: a map of field name to text value.
* ``image_json``: the original JSON text.
* ``old_cells`` and ``old_json``: the same for the ``before`` image of an update.
* ``image``: a variant, which distinguishes numbers from strings but may not preserve their exact digits.

Nearly all lines have flat images in the standard position. A fast path matches these with one anchored regex and
extracts the image verbatim; only the remaining lines fall back to the slower, exact parsing functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import built_once, with_pushdown_barrier
from wakeline.functions.json_tokens import MIN_REJECTED_LENGTH, extract_raw_members
from wakeline.functions.json_values import (
    PLAIN_OBJECT_PATTERN,
    document_of,
    json_to_text_map,
    is_number,
    preserves_strings,
    get_field,
    variant_to_text_map,
    with_document,
)
from wakeline.functions.numbers import round_to_type

# No nested object opens ahead of ``before``, so in valid JSON both capture groups match top-level images.
_PLAIN_IMAGE_PATTERN = f"(null|{PLAIN_OBJECT_PATTERN})"
_PLAIN_LINE_PATTERN = rf'\A\{{(?:[^{{]*, ?)?"before": ?{_PLAIN_IMAGE_PATTERN}, ?"after": ?{_PLAIN_IMAGE_PATTERN}'


@built_once
def _plain_image() -> Column:
    """Return a line's image text if both its images qualify for the fast path, otherwise an empty string."""
    group_index = F.when(F.col("op") == "d", 1).otherwise(2)
    image = F.call_function(
        "regexp_extract", F.col("payload"), F.lit(_PLAIN_LINE_PATTERN), group_index
    )
    # Short lines skip the check: they are never parsed from an outline, and looking up a missing variant field is slow.
    is_short = F.octet_length("payload") <= MIN_REJECTED_LENGTH
    return F.when(is_short | preserves_strings(F.col("envelope")), image).otherwise("")


@built_once
def _members() -> Column:
    """Extract the raw JSON members of a line that does not qualify for the fast path."""
    return extract_raw_members(
        F.when(
            (F.col("_plain_image") == "") & F.col("envelope").isNotNull(),
            F.col("payload"),
        )
    )


@built_once
def _build_image_columns() -> dict[str, Column]:
    envelope, members, op, plain_image = map(
        F.col, ("envelope", "_members", "op", "_plain_image")
    )
    is_plain = plain_image != ""
    before_image = get_field(envelope, "$.before")
    image = F.when(op == "d", before_image).otherwise(get_field(envelope, "$.after"))
    raw_image = members[F.when(op == "d", "before").otherwise("after")]
    old_cells = F.when(is_plain, variant_to_text_map(before_image)).otherwise(
        json_to_text_map(members["before"])
    )
    old_json = F.when(
        is_plain, F.regexp_extract("payload", _PLAIN_LINE_PATTERN, 1)
    ).otherwise(members["before"])
    return {
        "image": image,
        "image_json": F.when(is_plain, plain_image).otherwise(raw_image),
        "cells": F.when(is_plain, variant_to_text_map(image)).otherwise(
            json_to_text_map(raw_image)
        ),
        "old_json": F.when(op == "u", old_json),
        "old_cells": F.when(op == "u", old_cells),
    }


def with_images(lines: DataFrame) -> DataFrame:
    """Add the image columns to lines that have ``payload``, ``envelope`` and ``op``."""
    extracted = with_pushdown_barrier(lines, _plain_image=_plain_image()).withColumn(
        "_members", _members()
    )
    return extracted.withColumns(_build_image_columns()).drop(
        "_plain_image", "_members"
    )


def parse_stored_images(changes: DataFrame) -> DataFrame:
    """Apply :func:`with_images` to stored row changes, which have no ``envelope`` but are already validated."""
    return with_images(
        with_pushdown_barrier(changes, envelope=document_of("payload"))
    ).drop("envelope")


def with_unwrapped_image(df: DataFrame, image_json: Column) -> DataFrame:
    """Add ``image`` and ``cells`` from an image with no envelope. Both are null if the text is not a JSON object."""
    document = F.col("_document")
    image = get_field(document, "$")
    is_plain = preserves_strings(document) & image_json.rlike(
        rf"\A{PLAIN_OBJECT_PATTERN}"
    )
    cells = F.when(
        document.isNotNull(),
        F.when(is_plain, variant_to_text_map(image)).otherwise(
            json_to_text_map(image_json)
        ),
    )
    return with_pushdown_barrier(
        with_document(df, "_document", image_json), image=image, cells=cells
    ).drop("_document")


def is_numeric_field(name: Column | str) -> Column:
    """Check whether the named image field is a JSON number."""
    if isinstance(name, str) and name.isidentifier():
        return is_number(F.try_variant_get("image", f"$.{name}", "variant"))
    return is_number(F.try_variant_get("image", "$", "map<string,variant>")[name])


def field(name: str, data_type: str = "string") -> Column:
    """Extract an image field as text for ``string``, otherwise as a JSON number rounded to ``data_type``.

    Rounding is half away from zero. Quoted or out-of-range numbers return null.
    """
    text = F.col("cells")[name]
    return (
        text
        if data_type == "string"
        else F.when(is_numeric_field(name), round_to_type(text, data_type))
    )


def extract_typed_fields(field_types: Mapping[str, str]) -> list[Column]:
    """Return one column per entry of ``field_types``, a mapping of field name to Spark type."""
    return [
        field(name, data_type).alias(name) for name, data_type in field_types.items()
    ]
