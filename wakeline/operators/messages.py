"""Process topic messages: ``topic``, ``partition_no``, ``msg_offset``, ``msg_time``, ``msg_key`` and ``msg_value``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.json_tokens import extract_raw_members
from wakeline.functions.json_values import (
    json_to_text_map,
    integer_at,
    is_number,
    get_field,
    string_at,
    with_document,
)
from wakeline.functions.numbers import round_to_type
from wakeline.functions.temporal import MICROS_PER_SECOND, epoch_micros, floor_time
from wakeline.operators.envelopes import ROW, decode_lines
from wakeline.operators.images import with_images
from wakeline.operators.sizing import prepare_lookup_side

# The fallback topic used when none is specified, and the topic for load notifications.
DEFAULT_TOPIC = "CDC_DEFAULT_TOPIC"
NOTIFICATION_TOPIC = "sync_table"

PARTITION_KEY = ["topic", "partition_no"]


def content() -> Column:
    """Return the message value as a string, or null if it is missing or not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def build_record_columns(
    topic: Column, value: Column, key: Column | None = None
) -> list[Column]:
    """Build the ``topic``, ``msg_key`` and ``msg_value`` of a producer record, encoding strings as UTF-8 bytes."""
    key = F.lit(None) if key is None else key
    return [
        topic.alias("topic"),
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    ]


def decode_changes(messages: DataFrame) -> DataFrame:
    """Decode messages as change envelopes, adding ``pos`` (source log order) and a ``reason`` for invalid ones.

    Null values are tombstones, which follow deletes in a compacted topic, and are dropped.
    """
    non_tombstones = messages.filter(F.col("msg_value").isNotNull()).withColumn(
        "payload", content()
    )
    envelope, payload, shape = map(F.col, ("envelope", "payload", "shape"))
    pos_text = F.when(
        is_number(get_field(envelope, "$.source.pos")),
        json_to_text_map(extract_raw_members(payload)["source"])["pos"],
    )
    decoded_cols = {
        "pos": F.coalesce(
            integer_at(envelope, "$.source.pos"), round_to_type(pos_text, "bigint")
        ),
        "reason": F.when(payload.isNull(), "bad_encoding").when(shape != ROW, shape),
    }
    return (
        with_images(decode_lines(non_tombstones))
        .withColumns(decoded_cols)
        .drop("envelope", "payload", "shape")
    )


def to_raw_log(messages: DataFrame) -> DataFrame:
    """Convert messages containing log lines to raw log rows, using ``source.pos`` as ``seq``.

    A line with no source position gets a negative one derived from its offset. It then sorts before any table is
    created, so it is quarantined instead of being applied at a guessed position.
    """
    parsed = with_document(
        messages.filter(F.col("msg_value").isNotNull()), "envelope", content()
    )
    fallback_seq = F.bitwise_not(F.shiftleft("msg_offset", 16) + F.col("partition_no"))
    return parsed.select(
        F.coalesce(integer_at(F.col("envelope"), "$.source.pos"), fallback_seq).alias(
            "seq"
        ),
        F.col("msg_time").alias("received_at"),
        F.col("msg_key").cast("string").alias("stream_key"),
        content().alias("payload"),
    )


def filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's ``next_offset``. Partitions with no offset are kept in full."""
    next_offset = F.col("next_offset")
    joined = messages.join(prepare_lookup_side(offsets), PARTITION_KEY, "left")
    return joined.filter(
        next_offset.isNull() | (F.col("msg_offset") >= next_offset)
    ).select(*messages.columns)


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset`` after these messages are consumed."""
    return messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def compute_consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of its subscribed topics.

    Offsets have gaps, so lag requires counting messages. They are counted once per range between adjacent committed
    offsets, and each group sums its unconsumed ranges, which avoids duplicating messages per group.
    """
    committed_offsets = prepare_lookup_side(
        offsets.groupBy(*PARTITION_KEY).agg(F.collect_set("next_offset").alias("saved"))
    )
    range_start = F.array_max(
        F.filter("saved", lambda offset: offset <= F.col("msg_offset"))
    ).alias("reached")
    joined = messages.join(committed_offsets, PARTITION_KEY, "left")
    offset_ranges = joined.groupBy(*PARTITION_KEY, range_start).agg(
        F.count("*").alias("messages"),
        F.sum(F.length("msg_value")).alias("bytes"),
        F.min("msg_time").alias("oldest"),
    )
    subscribed_ranges = (
        offsets.select("group_id", "topic").distinct().join(offset_ranges, "topic")
    )
    is_pending = F.col("next_offset").isNull() | (
        F.col("reached") >= F.col("next_offset")
    )
    return (
        subscribed_ranges.join(offsets, ["group_id", *PARTITION_KEY], "full")
        .groupBy("group_id", *PARTITION_KEY, "next_offset")
        .agg(
            F.zeroifnull(F.sum(F.when(is_pending, F.col("messages")))).alias(
                "pending_messages"
            ),
            F.zeroifnull(F.sum(F.when(is_pending, F.col("bytes")))).alias(
                "pending_bytes"
            ),
            F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_pending_at"),
        )
    )


def build_notification_records(loads: DataFrame) -> DataFrame:
    """Build a table-change record on ``NOTIFICATION_TOPIC`` from each row's ``db`` and ``tbl``."""
    notification = F.to_json(F.struct("db", F.col("tbl").alias("table")))
    return loads.select(
        *build_record_columns(F.lit(NOTIFICATION_TOPIC), notification), "*"
    )


def to_notification_slots(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Bucket valid notifications for :func:`fold_slots`. Slots are ``gap_seconds`` long, so none spans two bursts."""
    notifications = with_document(
        messages.filter(F.col("topic") == NOTIFICATION_TOPIC), "notice", content()
    )
    notification = F.col("notice")
    msg_time = F.col("msg_time")
    return notifications.select(
        string_at(notification, "$.db").alias("db"),
        string_at(notification, "$.table").alias("tbl"),
        floor_time(msg_time, gap_seconds).alias("slot"),
        msg_time.alias("first_notice_at"),
        msg_time.alias("last_notice_at"),
        F.lit(1).cast("bigint").alias("notices"),
    ).dropna(subset=["db", "tbl"])


def fold_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("db", "tbl", "slot").agg(
        F.min("first_notice_at").alias("first_notice_at"),
        F.max("last_notice_at").alias("last_notice_at"),
        F.sum("notices").alias("notices"),
    )


def bursts(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize aggregated time slots into bursts, which end after more than ``gap_seconds`` of inactivity.

    A table's window partition holds at most one row per time slot, regardless of notification volume.
    """
    slot_window = Window.partitionBy("db", "tbl").orderBy("slot")
    idle_micros = epoch_micros(F.col("first_notice_at")) - epoch_micros(
        F.lag("last_notice_at").over(slot_window)
    )
    flagged_slots = slots.withColumn(
        "opens", F.coalesce(idle_micros > gap_seconds * MICROS_PER_SECOND, F.lit(True))
    )
    return fold_slots(
        flagged_slots.withColumn("slot", F.count_if("opens").over(slot_window))
    ).drop("slot")
