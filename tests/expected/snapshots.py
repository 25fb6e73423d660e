"""Expected results for invoice snapshot scans, normalization and replica reconciliation."""

from tests.expected.tail import iso_text
from tests.expected.terms import VALUE_COLUMNS, group_by, extract_values


def _sorted_keys(data):
    return group_by(sorted(data.latest_reads), lambda key: key[0])


def _get_source_and_replica_rows(data):
    source = {key: extract_values(row) for key, row in data.latest_reads.items()}
    return source, {
        key: extract_values(row)
        for key, row in data.stored.items()
        if not row.is_deleted
    }


def snapshot_scan(data, chunk_size=100):
    start_seq = min(
        (row.read_seq for row in data.rows("invoice_snapshot")), default=None
    )
    for keys in _sorted_keys(data).values():
        for rank, key in enumerate(keys):
            yield *key, "invoice", "r", start_seq, rank // chunk_size, *extract_values(
                data.latest_reads[key]
            )


def snapshot_split_points(data):
    for db, keys in _sorted_keys(data).items():
        for split_no in range(1, 10):
            split_id = next(
                key[1]
                for rank, key in enumerate(keys, 1)
                if 10 * rank >= split_no * len(keys)
            )
            yield db, split_no, len(keys), split_id


def normalize_table(data):
    logical_types = ("Date", "Timestamp", "MicroTimestamp", "NanoTimestamp")
    for row in {
        (row.db, row.invoice_id, row.read_seq, *extract_values(row))
        for row in data.rows("invoice_snapshot")
    }:
        yield *row[:-4], *map(iso_text, row[-4:], logical_types)


def replica_reconcile(data):
    source, replica = _get_source_and_replica_rows(data)
    for key in (
        key for key in {*source, *replica} if source.get(key) != replica.get(key)
    ):
        read = data.latest_reads.get(key)
        stored = data.stored.get(key)
        low, high = sorted(
            (
                stored.last_seq if stored else float("-inf"),
                read.read_seq if read else float("inf"),
            )
        )
        is_explained = any(
            low < write.seq <= high for write in data.invoice_writes.get(key, [])
        )
        if key in source and key in replica:
            diff_columns = [
                name
                for name, left, right in zip(VALUE_COLUMNS, source[key], replica[key])
                if left != right
            ]
            yield *key, "different", ",".join(diff_columns), is_explained
        else:
            yield *key, "missing" if key in source else "extra", None, is_explained


def replica_range_checksums(data):
    source, replica = (
        group_by(side.items(), lambda row: (row[0][0], row[0][1] // 20))
        for side in _get_source_and_replica_rows(data)
    )
    for key in {*source, *replica}:
        yield *key, len(source[key]), len(replica[key]), set(source[key]) == set(
            replica[key]
        )
