"""Expected results for building, replaying and auditing load batches."""

from collections import defaultdict
from datetime import datetime
from math import sqrt
from statistics import fmean, linear_regression

from tests.expected.terms import (
    MERGE_TYPES,
    as_decimal,
    canonical,
    distinct_by,
    group_by,
    parse_json_object,
    text,
)


def _batches(data):
    return distinct_by(data.rows("load_spool"), "batch_id")


def _pieces(batch):
    return [] if batch.row_data is None else batch.row_data.split("=-=-=")


def _group_successful_attempts(data):
    return group_by(
        (row for row in data.rows("load_attempts") if row.outcome == "success"),
        lambda row: row.batch_id,
    )


def tumbling_batches(data):
    events = (change for change in data.changes if change.ts_ms is not None)
    for key, changes in group_by(
        events, lambda c: (c.ts_ms // 1000 * 1000, MERGE_TYPES[c.op], c.db, c.tbl)
    ).items():
        yield *key, len(changes), ",".join(str(c.seq) for c in changes), tuple(
            canonical(c.image) for c in changes
        )


def compacted_load_batches(data):
    batches = defaultdict(list)
    for (db, invoice_id), all_writes in sorted(data.invoice_writes.items()):
        for second, writes in group_by(
            all_writes, lambda write: write.committed_at.replace(microsecond=0)
        ).items():
            merge_type = (
                "DELETE" if writes[-1].values is None else MERGE_TYPES[writes[-1].op]
            )
            batches[second, db, merge_type].append(
                (str(invoice_id), writes[-1].seq, len(writes) - 1)
            )
    for key, compacted_rows in batches.items():
        ids, seqs, superseded_counts = zip(*compacted_rows)
        yield *key, len(compacted_rows), ",".join(ids), max(seqs), sum(
            superseded_counts
        )


def size_bounded_batches(data, max_bytes=65536):
    offsets = defaultdict(int)
    chunks = defaultdict(list)
    for c in data.changes:
        chunks[c.db, c.tbl, offsets[c.db, c.tbl] // max_bytes].append(c)
        offsets[c.db, c.tbl] += len(c.payload.encode())
    for key, changes in chunks.items():
        yield *key, len(changes), sum(
            len(c.payload.encode()) for c in changes
        ), changes[0].seq, changes[-1].seq


def bulk_load_job(data):
    loaded = _group_successful_attempts(data)
    for batch in (batch for batch in _batches(data) if batch.batch_id not in loaded):
        valid_records = [
            record for record in _pieces(batch) if parse_json_object(record) is not None
        ]
        path = f"/api/{batch.db}/{batch.tbl}/_stream_load"
        skipped_count = len(_pieces(batch)) - len(valid_records)
        yield batch.batch_id, path, batch.merge_type, len(
            valid_records
        ), skipped_count, f"[{','.join(valid_records)}]"


def unbatch_rows(data):
    for batch in _batches(data):
        for row_no, record in enumerate(_pieces(batch), 1):
            yield batch.batch_id, row_no, batch.merge_type, batch.db, batch.tbl, record, parse_json_object(
                record
            ) is not None


def spool_replay(data):
    rows = {}
    for batch in sorted(
        _batches(data), key=lambda batch: (batch.window_start, batch.batch_id)
    ):
        if batch.tbl == "purchase" and batch.merge_type in MERGE_TYPES.values():
            images = (parse_json_object(record) or {} for record in _pieces(batch))
            rows |= {
                (batch.db, text(image.get("id"))): (batch, image) for image in images
            }
    for (db, row_id), (batch, image) in rows.items():
        if row_id is not None and batch.merge_type != "DELETE":
            values = (
                text(image.get("state")),
                text(image.get("remark")),
                as_decimal(image.get("total"), 14, 4),
            )
            yield db, row_id, batch.batch_id, *values


def load_label_audit(data):
    spooled = {batch.batch_id for batch in _batches(data)}
    successes = _group_successful_attempts(data)
    attempts = group_by(data.rows("load_attempts"), lambda row: row.batch_id)
    for batch_id in spooled | set(attempts):
        label_count = len({row.load_label for row in successes[batch_id]})
        status = (
            ("unfinished", "loaded_once", "loaded_again")[min(label_count, 2)]
            if attempts[batch_id]
            else "unsent"
        )
        first_success_at = min(
            (row.started_at for row in successes[batch_id]), default=None
        )
        yield batch_id, batch_id in spooled, len(
            attempts[batch_id]
        ), label_count, first_success_at, status


def load_order_violations(data):
    loads = {
        batch_id: [row.started_at for row in rows]
        for batch_id, rows in _group_successful_attempts(data).items()
    }
    for table, batches in group_by(
        (b for b in _batches(data) if b.batch_id in loads), lambda b: (b.db, b.tbl)
    ).items():
        for batch in batches:
            last_load_at = max(loads[batch.batch_id])
            newer_loads = [
                min(loads[other.batch_id])
                for other in batches
                if other.window_start > batch.window_start
            ]
            if newer_loads and min(newer_loads) < last_load_at:
                yield batch.batch_id, *table, batch.window_start, last_load_at, min(
                    newer_loads
                )


def load_watermarks(data):
    loaded = set(_group_successful_attempts(data))
    for table, batches in group_by(
        _batches(data), lambda batch: (batch.db, batch.tbl)
    ).items():
        pending = [
            batch.window_start for batch in batches if batch.batch_id not in loaded
        ]
        complete = [
            batch.window_start
            for batch in batches
            if all(batch.window_start < start for start in pending)
        ]
        loaded_past_watermark = len(batches) - len(pending) - len(complete)
        yield *table, max(complete, default=None), min(pending, default=None), len(
            pending
        ), loaded_past_watermark


def load_time_model(data):
    successes = _group_successful_attempts(data)
    examples = defaultdict(lambda: ([], []))
    for batch in _batches(data):
        for row in (
            row for row in successes[batch.batch_id] if row.load_ms is not None
        ):
            example = (len((batch.row_data or "").encode()) / 1024, row.load_ms)
            examples[batch.merge_type][row.started_at >= datetime(2024, 3, 12)].append(
                example
            )
    for merge_type, (train, test) in examples.items():
        slope = intercept = rmse = None
        if len({size for size, _ in train}) > 1:
            slope, intercept = linear_regression(*zip(*train))
            rmse = (
                sqrt(
                    fmean(
                        (intercept + slope * size - load_ms) ** 2
                        for size, load_ms in test
                    )
                )
                if test
                else None
            )
        yield merge_type, len(train), len(test), intercept, slope, rmse
