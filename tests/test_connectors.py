"""Tests for source and sink connectors that need no external services."""

from __future__ import annotations

import io
import json
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.streams import FileStreamSource
from tests.support.tables import row_line, schema_line
from wakeline.operators.messages import to_raw_log
from wakeline.operators.snapshots import compute_split_points
from wakeline.sinks.console import print_upserts
from wakeline.sinks.outbox import BulkLoader
from wakeline.sinks.table_files import check_reachable
from wakeline.sinks.target import run_statements
from wakeline.sinks.topics import KafkaBroker, to_kafka_records
from wakeline.sources.control import read_control_table
from wakeline.sources.jdbc import (
    build_range_predicates,
    read_in_ranges,
    build_scan_options,
)
from wakeline.sources.kafka import (
    to_topic_messages,
    build_consumer_options,
    parse_topic_uri,
)
from wakeline.sources.tables import read_table
from wakeline.streaming.sync import SyncJob

# Derby ships with Spark and runs in memory in the test JVM.
EMBEDDED_DATABASE = "jdbc:derby:memory:source;create=true"


def test_reads_control_table_over_jdbc(spark):
    members = spark.createDataFrame(
        [(7, "purchase", "unused")], "MEMBER_ID int, SYNC_TABLE string, NOTE string"
    )
    members.write.jdbc(EMBEDDED_DATABASE, "members")
    control = read_control_table(
        spark, source_format="jdbc", **build_scan_options(EMBEDDED_DATABASE, "members")
    )
    assert control.columns == ["member_id", "sync_table"]
    assert collect_rows(control) == [("7", "purchase")]


def test_rejects_control_table_with_missing_columns(spark, folder):
    spark.range(1).toDF("member_id").write.parquet(folder.path)
    with pytest.raises(ValueError, match="lacks sync_table"):
        read_control_table(spark, folder.path)


def test_split_points_balance_partitions_for_sparse_keys(spark):
    keys = spark.range(40, numPartitions=1).select(
        F.pow(2, "id").cast("bigint").alias("ID")
    )
    keys.write.jdbc(EMBEDDED_DATABASE, "invoices")
    points = [
        row.split_id
        for row in compute_split_points(
            keys.withColumn("db", F.lit("shop")), "ID", 4
        ).collect()
    ]
    df = read_in_ranges(
        spark, build_scan_options(EMBEDDED_DATABASE, "invoices"), "ID", points
    )
    assert_same_rows(
        df.groupBy(F.spark_partition_id()).count(),
        [(partition_id, 10) for partition_id in range(4)],
    )


def test_range_predicates_reject_sql_injection_in_key_name():
    with pytest.raises(ValueError, match="plain column name"):
        build_range_predicates("id OR 1=1", [5])


def test_records_round_trip_through_kafka_schema(spark):
    schema = "topic string, msg_key binary, msg_value binary, event_id string"
    records = to_kafka_records(
        spark.createDataFrame([("prices", b"k", None, "7:k")], schema)
    )
    assert collect_rows(records.select(F.inline("headers"))) == [("event_id", b"7:k")]
    consumed = records.selectExpr(
        "*", "2 AS partition", "9 AS offset", "timestamp_micros(1) AS timestamp"
    )
    assert collect_rows(to_topic_messages(consumed)) == [
        ("prices", 2, 9, datetime(1970, 1, 1, 0, 0, 0, 1), b"k", None)
    ]


def test_builds_consumer_options_from_topic_uri():
    assert parse_topic_uri("/data/log") is None
    assert build_consumer_options(
        *parse_topic_uri("kafka://a:9092,b:9092/changes?group=sync")
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "kafka.group.id": "sync",
        "kafka.isolation.level": "read_committed",
        "subscribe": "changes",
        "startingOffsets": "earliest",
    }
    assert KafkaBroker("a:9092").options["kafka.enable.idempotence"] == "true"
    with pytest.raises(ValueError, match="expected kafka://"):
        parse_topic_uri("kafka://a:9092")


def test_sync_reads_change_log_from_topic(spark, folder, tmp_path):
    def encode_with_position(position, line):
        return line.replace('"source": {', f'"source": {{"pos": {position}, ').encode()

    values = [
        encode_with_position(30, row_line("u", "t", {"id": 1, "fee": "new"})),
        encode_with_position(
            10, schema_line("CREATE TABLE t", "t", {"id": "INT", "fee": "TEXT"})
        ),
        encode_with_position(20, row_line("c", "t", {"id": 1, "fee": "old"})),
        row_line("c", "t", {"id": 2}).encode(),
        b"\xff",
        None,
    ]
    messages = [
        {"topic": "log", "partition_no": 0, "msg_offset": n, "msg_value": value}
        for n, value in enumerate(values)
    ]
    stream = to_raw_log(
        FileStreamSource(spark, tmp_path / "topic", "topic_messages").deliver(messages)
    )
    job = SyncJob(spark.createDataFrame([("shop",)], "member_id string"), folder).run(
        stream
    )
    assert_same_rows(job.replicas.table("shop", "t"), [("1", "new")])
    assert_same_rows(
        job.quarantine.read().select("reason"), [("no_table",), ("not_object",)]
    )


def test_typed_tables_reject_unsupported_filesystem():
    with pytest.raises(ValueError, match="cannot reach"):
        check_reachable("madeup://bucket/tables")


def test_bulk_loader_sends_requests_in_order_per_table(spark, sample, folder, tmp_path):
    def send(path, headers, body):
        with open(tmp_path / path.replace("/", "-"), "a") as request_log:
            print(json.dumps([headers["label"], body.decode()]), file=request_log)

    spool, attempts = (
        read_table(spark, sample.path, name) for name in ("load_spool", "load_attempts")
    )
    requests = (
        BulkLoader(folder, send)
        .run(spool, attempts)
        .orderBy("window_start", "batch_id")
        .collect()
    )
    assert requests
    for path in {request.path for request in requests}:
        received = map(
            json.loads, (tmp_path / path.replace("/", "-")).read_text().splitlines()
        )
        assert list(received) == [
            [request.load_label, request.body]
            for request in requests
            if request.path == path
        ]


def test_run_statements_reports_failure_and_continues(spark, tmp_path):
    def record(call):
        if call == "bad":
            raise RuntimeError("refused")
        with open(tmp_path / "calls", "a") as call_log:
            print(call, file=call_log)

    def connect():
        cursor = SimpleNamespace(execute=record, close=lambda: None)
        methods = {
            "commit": lambda: record("commit"),
            "rollback": lambda: record("rollback"),
            "close": lambda: None,
        }
        return SimpleNamespace(cursor=lambda: cursor, **methods)

    rows = [
        (seq, 1, "shop", "t", sql)
        for seq, sql in ((3, "last"), (1, "first"), (2, "bad"))
    ]
    statements = spark.createDataFrame(
        rows, "seq bigint, entry_no int, db string, tbl string, target_sql string"
    )
    assert_same_rows(
        run_statements(statements, connect).select("seq", "error"),
        [(1, None), (2, "refused"), (3, None)],
    )
    calls = [
        call
        for call in (tmp_path / "calls").read_text().splitlines()
        if call != "USE `shop`"
    ]
    assert calls == ["first", "commit", "rollback", "last", "commit"]


def test_console_prints_upsert_flag_and_row_in_log_order(spark):
    upserts = spark.createDataFrame(
        [(2, False, "{}"), (1, True, '{"id":1}')], ["seq", "is_upsert", "row_json"]
    )
    output = io.StringIO()
    print_upserts(upserts, stream=output)
    assert output.getvalue().splitlines() == [
        '------> (true,{"id":1})',
        "------> (false,{})",
    ]
