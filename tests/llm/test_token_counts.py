"""Test that the separator scan recovers document boundaries regardless of block size."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import table
from wakeline.llm.task_files import list_files
from wakeline.llm.token_counts import compute_document_lengths

SEPARATOR = 0x0101


def flat(lengths, dtype="<u2"):
    """Serialize documents of the given lengths, using token IDs that match the separator only on a misaligned read."""
    ids = [
        token
        for length in lengths
        for token in [*([0x0100, 0x0001] * length)[:length], SEPARATOR]
    ]
    return np.array(ids, dtype).tobytes()


def collect_documents(documents_df):
    return sorted(
        (row.path.rpartition("/")[2], *row[1:]) for row in documents_df.collect()
    )


@pytest.mark.parametrize(
    ("block_tokens", "dtype"), [(1, "<u2"), (7, "<u4"), (1 << 20, "<u2")]
)
def test_reassembles_documents_across_blocks_and_sections(
    spark, tmp_path, block_tokens, dtype
):
    lengths_by_file = {
        "a b%.bin": [0, 3, 0, 0, 2500, 6, 7, 1],
        "c.bin": [13, 13],
        "d.bin": [0],
    }
    expected = []
    for name, lengths in lengths_by_file.items():
        (tmp_path / name).write_bytes(flat(lengths, dtype))
        expected += [
            (name, n, sum(lengths[:n]) + n, length, True)
            for n, length in enumerate(lengths)
        ]
    documents_df = compute_document_lengths(
        list_files(spark, str(tmp_path)),
        SEPARATOR,
        dtype=dtype,
        block_tokens=block_tokens,
    )
    assert [row[1:] for row in collect_documents(documents_df)] == [
        row[1:] for row in expected
    ]


def test_handles_truncated_files_headers_nulls_and_duplicates(spark, tmp_path):
    contents = {"cut": flat([4, 9])[:-3], "endless": flat([10])[:-2], "empty": b""}
    rows = [(None, 10), (str(tmp_path / "unknown"), None)]
    for name, content in contents.items():
        (tmp_path / name).write_bytes(b"\x01\x01\x01" + content)
        rows += [(str(tmp_path / name), 3 + len(content))] * 2
    documents_df = compute_document_lengths(
        table(spark, rows, "path string, length long"),
        SEPARATOR,
        header_bytes=3,
        block_tokens=5,
    )
    assert collect_documents(documents_df) == [
        ("cut", 0, 0, 4, True),
        ("cut", 1, 5, 8, False),
        ("endless", 0, 0, 10, False),
    ]


def test_empty_file_list_returns_no_documents(spark):
    assert compute_document_lengths(
        table(spark, [], "path string, length long"), SEPARATOR
    ).isEmpty()
