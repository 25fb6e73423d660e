"""Readers and explicit schemas for the input tables, each stored as ``NAME.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wakeline.location import Location

_INVOICE_VALUES = (
    "buyer_id bigint, pay_status string, amount decimal(26,6), memo string, "
    "due_day int, created_ms bigint, updated_us bigint, settled_ns bigint"
)
_INVOICE_ROW = f"struct<invoice_id bigint, {_INVOICE_VALUES}>"

SCHEMAS = {
    "sync_config": "member_id string, sync_table string",
    "change_log": "seq bigint, received_at timestamp_ntz, stream_key string, payload string",
    "tail_records": (
        "seq bigint, received_at timestamp_ntz, db string, tbl string, op string, "
        "record_fields array<struct<field_name string, field_type string, logical_type string>>, "
        "before_values array<string>, after_values array<string>"
    ),
    "invoice_changes": (
        "seq bigint, db string, op string, committed_at timestamp_ntz, received_at timestamp_ntz, "
        f"before_row {_INVOICE_ROW}, after_row {_INVOICE_ROW}"
    ),
    "invoice_snapshot": f"invoice_id bigint, db string, read_seq bigint, {_INVOICE_VALUES}",
    "invoice_replica": (
        "invoice_id bigint, db string, last_seq bigint, is_deleted boolean, "
        f"applied_at timestamp_ntz, {_INVOICE_VALUES}"
    ),
    "load_spool": (
        "batch_id bigint, window_start timestamp_ntz, merge_type string, db string, tbl string, row_data string"
    ),
    "load_attempts": (
        "attempt_id bigint, batch_id bigint, load_label string, started_at timestamp_ntz, "
        "outcome string, load_ms bigint"
    ),
    "topic_messages": (
        "topic string, partition_no int, msg_offset bigint, msg_time timestamp_ntz, msg_key binary, msg_value binary"
    ),
    "consumer_offsets": "group_id string, topic string, partition_no int, next_offset bigint",
}

# The primary key of the invoice table within one database.
INVOICE_KEY = "invoice_id"

# Config key for the maximum input size of a micro-batch, in bytes.
BATCH_BYTES_SETTING = "spark.wakeline.batchBytes"

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a file stream reader with a batch size limit, so a failure retries one batch, not the whole backlog."""
    default_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(default_batch_bytes))
    # By default, Spark skips files that arrive more than a week after they were written.
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def stream_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream a Parquet file or a growing Parquet directory using the schema of table ``name``."""
    reader = create_stream_reader(spark, SCHEMAS[name])
    if not Location(spark, path).is_file():
        return reader.parquet(path)
    # The file source only accepts directories and globs, so use a glob that matches just this file.
    directory, _, file_name = path.rpartition("/")
    return reader.parquet(f"{directory or '.'}/{{{file_name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), name)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log")


def stream_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "change_log")
