"""Expected results for topic sources, sinks and consumers."""

from collections import defaultdict
from datetime import datetime, timedelta

from tests.expected.terms import (
    RowChange,
    as_decimal,
    as_integer,
    canonical,
    group_by,
    parse_json_object,
    parse_log_line,
    text,
)


def _decode_message_value(message):
    try:
        return None if message.msg_value is None else message.msg_value.decode()
    except UnicodeDecodeError:
        return None


def _get_topic_messages(data, topic):
    return [
        message for message in data.rows("topic_messages") if message.topic == topic
    ]


def _get_committed_offsets(data):
    return {
        (row.group_id, row.topic, row.partition_no): row.next_offset
        for row in data.rows("consumer_offsets")
    }


def _decode_price_changes(data):
    decoded = (
        (message, parse_log_line(_decode_message_value(message)))
        for message in _get_topic_messages(data, "price_changes")
    )
    return [
        (message, change)
        for message, change in decoded
        if isinstance(change, RowChange)
    ]


def _extract_title_and_price(change):
    return text(change.image.get("title")), as_decimal(change.image.get("price"), 12, 2)


def topic_string_source(data):
    committed_offsets = _get_committed_offsets(data)
    for m in _get_topic_messages(data, "price_changes"):
        if m.msg_offset >= committed_offsets.get(
            ("sync", m.topic, m.partition_no), m.msg_offset
        ):
            yield m.partition_no, m.msg_offset, m.msg_time, _decode_message_value(
                m
            ), m.msg_value is not None and _decode_message_value(m) is None


def topic_json_table(data):
    backlog = (
        m
        for m in _get_topic_messages(data, "price_changes")
        if m.msg_time < datetime(2024, 3, 8)
    )
    backlog_by_partition = group_by(backlog, lambda m: m.partition_no)
    for m, c in _decode_price_changes(data):
        if all(
            m.msg_offset > other.msg_offset
            for other in backlog_by_partition[m.partition_no]
        ):
            values = (text(c.image.get("sku")), *_extract_title_and_price(c))
            yield m.partition_no, m.msg_offset, c.op, c.db, as_integer(c.pos), *values


def topic_to_replica(data):
    versions = defaultdict(dict)
    for m, c in _decode_price_changes(data):
        sku = text(c.image.get("sku"))
        pos = as_integer(c.pos)
        if c.tbl == "price" and None not in (sku, pos):
            versions[c.db, sku][pos, m.partition_no, m.msg_offset] = c
    for key, changes in versions.items():
        if (latest_change := changes[max(changes)]).op != "d":
            yield *key, as_integer(latest_change.pos), *_extract_title_and_price(
                latest_change
            )


def topic_string_sink(data):
    for row in (row for row in data.rows("change_log") if row.payload is not None):
        yield row.seq, "CDC_DEFAULT_TOPIC", None, row.payload.encode()


def topic_keyed_sink(data):
    for (db, invoice_id), writes in data.invoice_writes.items():
        key = f"{db}|{invoice_id}"
        topic = f"invoice_{db}" if db in data.listed else "CDC_DEFAULT_TOPIC"
        for w in writes:
            yield f"{w.seq}:{key}", topic, key, w.values is None, (
                None if w.values is None else canonical(w.image)
            )


def notification_refresh_runs(data):
    runs_by_table = defaultdict(list)
    for message in sorted(
        _get_topic_messages(data, "sync_table"), key=lambda message: message.msg_time
    ):
        notification = parse_json_object(_decode_message_value(message)) or {}
        if isinstance(notification.get("db"), str) and isinstance(
            notification.get("table"), str
        ):
            runs = runs_by_table[notification["db"], notification["table"]]
            if not runs or message.msg_time - runs[-1][-1] > timedelta(seconds=60):
                runs.append([])
            runs[-1].append(message.msg_time)
    return [
        (*table, times[0], times[-1], len(times))
        for table, runs in runs_by_table.items()
        for times in runs
    ]


def topic_consumer_lag(data):
    committed_offsets = _get_committed_offsets(data)
    for group, topic in {key[:2] for key in committed_offsets}:
        partitions = group_by(
            _get_topic_messages(data, topic), lambda message: message.partition_no
        )
        for partition_no in set(partitions) | {
            key[2] for key in committed_offsets if key[:2] == (group, topic)
        }:
            offset = committed_offsets.get((group, topic, partition_no))
            pending = [
                m
                for m in partitions[partition_no]
                if offset is None or m.msg_offset >= offset
            ]
            oldest_time = min((m.msg_time for m in pending), default=None)
            yield group, topic, partition_no, offset, len(pending), sum(
                len(m.msg_value or b"") for m in pending
            ), oldest_time
