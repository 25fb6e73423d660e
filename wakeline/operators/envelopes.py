"""Decode the JSON envelopes of a raw change log, and encode typed changes in the same format.

A line is a *schema event* if it has a ``historyRecord``, and a *row change* if it has a source
database and table, a known ``op`` and a row *image*: ``before`` for a delete, otherwise ``after``.
Classification depends only on the JSON structure, never on keywords that appear inside a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from wakeline.functions.binding import built_once, with_pushdown_barrier
from wakeline.functions.json_values import (
    integer_at,
    json_record,
    may_contain_string,
    get_field,
    with_document,
)
from wakeline.functions.temporal import epoch_millis
from wakeline.operators.images import with_images

# Insert, snapshot read, update and delete.
OPS = ("c", "r", "u", "d")
MERGE_TYPES = ("APPEND", "MERGE", "DELETE")

# The ``shape`` values of valid lines. Any other value is the reason a line is malformed.
ROW = "row"
SCHEMA = "schema"

# The fields that determine a line's shape. Only strings can be cast to binary, and only objects to structs.
_HEADER_SCHEMA = """struct<op: binary, source: struct<db: binary, `table`: binary>,
    before: struct<>, after: struct<>, historyRecord: string>"""


def merge_type(op: Column) -> Column:
    """Map a change's ``op`` to the bulk loader's merge type."""
    return F.when(op == "u", "MERGE").when(op == "d", "DELETE").otherwise("APPEND")


@built_once
def _build_header_columns() -> dict[str, Column]:
    header = F.col("_header")
    db, tbl, op = (
        F.col(f"_header.{path}").cast("string")
        for path in ("source.db", "source.table", "op")
    )
    has_image = F.when(op == "d", header["before"].isNotNull()).otherwise(
        header["after"].isNotNull()
    )
    shape = (
        F.when(header.isNull(), "not_object")
        .when(header["historyRecord"].isNotNull(), SCHEMA)
        .when(db.isNull() | tbl.isNull(), "no_source")
        .when(op.isNull() | ~op.isin(*OPS), "bad_op")
        .when(has_image, ROW)
        .otherwise("no_image")
    )
    return {
        "db": db,
        "tbl": tbl,
        "op": op,
        "ts_ms": integer_at(F.col("envelope"), "$.ts_ms"),
        "shape": shape,
    }


def decode_lines(log: DataFrame) -> DataFrame:
    """Parse each ``payload`` once, and add its ``envelope``, ``db``, ``tbl``, ``op``, ``ts_ms`` and ``shape``.

    The shape is ``ROW``, ``SCHEMA``, or the first validation error: not_object, no_source, bad_op or no_image.
    """
    parsed = with_document(log, "envelope", F.col("payload"))
    header = get_field(F.col("envelope"), "$", _HEADER_SCHEMA)
    return (
        with_pushdown_barrier(parsed, _header=header)
        .withColumns(_build_header_columns())
        .drop("_header")
    )


def is_malformed() -> Column:
    return ~F.col("shape").isin(ROW, SCHEMA)


def extract_change_headers(log: DataFrame) -> DataFrame:
    """Return row changes without their images, for jobs that only count or route them. Does not deduplicate."""
    return decode_lines(log).filter(F.col("shape") == ROW).drop("shape", "envelope")


def row_changes(log: DataFrame, tables: Sequence[str] | None = None) -> DataFrame:
    """Return row changes with their images, optionally filtered to ``tables``. Does not deduplicate."""
    predicate = F.col("shape") == ROW
    if tables is not None:
        log = log.filter(may_contain_string(F.col("payload"), *tables))
        predicate = F.col("tbl").isin(*tables) & predicate
    return with_images(decode_lines(log).filter(predicate)).drop("shape", "envelope")


def encode_envelope(table: str) -> Column:
    """Encode a typed change (``seq``, ``db``, ``op``, ``committed_at``, ``before_row``, ``after_row``) as a JSON line."""
    source = F.struct("db", F.lit(table).alias("table"), F.col("seq").alias("pos"))
    return json_record(
        F.struct(
            "op",
            epoch_millis(F.col("committed_at")).alias("ts_ms"),
            F.col("before_row").alias("before"),
            F.col("after_row").alias("after"),
            source.alias("source"),
        )
    )


def parse_typed_envelope(line: Column, row_type: DataType) -> Column:
    """Parse the envelope of a table with a known row type. Decimals keep full precision."""
    source_schema = (
        StructType()
        .add("db", StringType())
        .add("table", StringType())
        .add("pos", LongType())
    )
    schema = (
        StructType()
        .add("op", StringType())
        .add("ts_ms", LongType())
        .add("before", row_type)
        .add("after", row_type)
        .add("source", source_schema)
    )
    return F.from_json(line, schema, {"mode": "FAILFAST"})
