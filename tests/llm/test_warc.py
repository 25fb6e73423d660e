"""Test WARC write/read round trips and the sort order of the merged capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import generate_text, sample_dir, read_sample_rows, table
from wakeline.llm.capture_index import build_capture_histories, merge_runs
from wakeline.llm.queries import archived_pages
from wakeline.llm.warc import read_captures, write_archives
from wakeline.llm.web import url_key

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_sample_round_trips_in_index_order(spark):
    first_id_by_payload, expected = {}, []
    for page in sorted(read_sample_rows("pages"), key=lambda page: page["page_id"]):
        payload = page["html"].encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
        expected.append((page["page_id"], len(payload), digest(payload), *type_and_ref))
    rows = archived_pages(spark, sample_dir()).orderBy("position").collect()
    assert sorted(row[:5] for row in rows) == expected
    assert [row.url_key for row in rows] == sorted(row.url_key for row in rows)


def test_handles_revisits_nulls_duplicates_and_long_pages(spark, tmp_path):
    # The payload and URL that mimic WARC syntax are synthetic test data.
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\r\n"
    long_text = generate_text(0, 900_000)
    rows = [
        (3, "http://a/3", warc_like_text),
        (1, "http://a/1\r\nWARC-Type: x", warc_like_text),
        (4, None, None),
        (5, "", ""),
    ]
    rows += [
        (6, "http://a/6", long_text),
        (7, "http://a/7", "x"),
        (7, "http://a/7", "x"),
        (None, "http://a/0", "x"),
    ]
    captured_at = F.lit("2024-03-10 02:30:00")
    files_df = write_archives(
        table(spark, rows, PAGE_SCHEMA),
        str(tmp_path / "out"),
        captured_at=captured_at,
        max_file_bytes=500,
    )
    captures = read_captures(files_df, with_payloads=True).collect()
    assert sorted(
        (c.page_id or 0, c.record_type, c.refers_to, c.payload_bytes, c.payload)
        for c in captures
    ) == [
        (0, "response", None, 1, b"x"),
        (1, "response", None, 18, warc_like_text.encode()),
        (3, "revisit", 1, 18, None),
        (4, "response", None, 0, b""),
        (5, "revisit", 4, 0, None),
        (6, "response", None, len(long_text), long_text.encode()),
        (7, "response", None, 1, b"x"),
        (7, "response", None, 1, b"x"),
    ]
    assert {capture.date for capture in captures} == {
        "2024-03-10T02:30:00Z"
    } and files_df.count() > 3

    def read_header(page_id, name):
        capture = next(capture for capture in captures if capture.page_id == page_id)
        compressed_record = Path(capture.path.removeprefix("file:")).read_bytes()[
            capture.offset :
        ][: capture.length]
        return re.search(
            f"\r\n{name}: (.*?)\r\n", gzip.decompress(compressed_record).decode()
        )[1]

    assert (
        read_header(3, "WARC-Refers-To")
        == read_header(1, "WARC-Record-ID")
        != read_header(3, "WARC-Record-ID")
    )
    assert (
        read_header(3, "WARC-Payload-Digest")
        == f"sha1:{digest(warc_like_text.encode())}"
    )
    assert (
        read_header(3, "WARC-Refers-To-Target-URI") == "http://a/1%0D%0AWARC-Type:%20x"
    )


def test_respects_min_revisit_bytes_and_raises_on_truncated_archive(spark):
    files_df = write_archives(
        table(spark, [(1, "a", "x"), (2, "b", "x")], PAGE_SCHEMA), min_revisit_bytes=2
    )
    assert [capture.record_type for capture in read_captures(files_df).collect()] == [
        "response"
    ] * 2
    # Deliberately truncate the archive.
    archive = Path(files_df.first().path.removeprefix("file:"))
    archive.write_bytes(archive.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside the record"):
        read_captures(files_df).collect()


def test_empty_input_produces_empty_index(spark):
    assert build_capture_histories(
        read_captures(write_archives(table(spark, [], PAGE_SCHEMA)))
    ).isEmpty()


def test_hot_url_capture_numbers_are_consecutive_across_runs_and_ranges(spark):
    rng = random.Random(0)
    urls = ["http://www.hot.example/", "https://HOT.example:443#top"] * 20 + [
        f"http://e{n}.example" for n in range(40)
    ]
    dates = [
        f"{datetime(2020, 1, 1 + n % 28, n % 24).isoformat()}Z" for n in range(100)
    ]
    rows = [
        (rng.choice([*urls, None, "a b\n"]), rng.choice([*dates, None]), n % 300)
        for n in range(900)
    ]
    rows += rows[:50]
    index_df = build_capture_histories(
        table(spark, rows, "url string, date string, size int"),
        run_captures=40,
        range_captures=60,
    )
    actual = index_df.orderBy("position").collect()
    assert Counter((row.url, row.date, row.size) for row in actual) == Counter(rows)
    assert [row.position for row in actual] == list(range(950))
    assert [(row.url_key, row.date or "") for row in actual] == sorted(
        (row.url_key, row.date or "") for row in actual
    )
    capture_counts = Counter()
    for row in actual:
        capture_counts[row.url_key] += 1
        assert row.capture_no == capture_counts[row.url_key]
    assert len({row.key_range for row in actual if row.url_key == "example,hot)/"}) > 3


def test_capture_numbers_are_consecutive_across_output_batches(spark):
    count = 15_000 * spark.sparkContext.defaultParallelism
    index_df = build_capture_histories(
        spark.range(count).selectExpr(
            "'http://hot.example' AS url", "'2020' AS date", "id"
        )
    )
    totals_df = index_df.filter("capture_no = position + 1").selectExpr(
        "count(DISTINCT position)", "max(capture_no)"
    )
    assert tuple(totals_df.first()) == (count, count)


@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs([iter(run) for run in runs])) == sorted(
        line for run in runs for line in run
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Blog.Example.org:443/A/b?z=1&a=2#top": "org,example,blog)/a/b?a=2&z=1",
        "example.org:8080": "org,example:8080)/",
        "": ")/",
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys
