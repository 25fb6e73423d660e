"""Expected results for the invoice change history queries."""

from collections import defaultdict
from datetime import datetime
from itertools import pairwise

from tests.expected.terms import NULL_VALUES, group_by, extract_values


def row_history(data):
    for key, writes in data.invoice_writes.items():
        upserts = [
            (write, next_write)
            for write, next_write in pairwise([*writes, None])
            if write.values is not None
        ]
        for version, (write, end) in enumerate(upserts, 1):
            ended_by = end and ("delete" if end.values is None else "upsert")
            validity = (
                write.seq,
                end and end.seq,
                write.committed_at,
                end and end.committed_at,
            )
            yield *key, *validity, version, ended_by, *write.values


def daily_net_changes(data):
    for key, all_writes in data.invoice_writes.items():
        for day, writes in group_by(
            all_writes, lambda write: write.committed_at.date()
        ).items():
            first, last = writes[0], writes[-1]
            existed = first.values is None or not (
                first.op in ("c", "r") or first.is_key_change
            )
            if existed or last.values is not None:
                net_op = (
                    "insert"
                    if not existed
                    else "delete" if last.values is None else "update"
                )
                yield day, *key, net_op, len(writes), last.seq, *(
                    last.values or NULL_VALUES
                )


def daily_closing_totals(data):
    closing_amounts = defaultdict(list)
    for day in {change.committed_at.date() for change in data.invoice_changes}:
        for (db, _), writes in data.invoice_writes.items():
            state = [write for write in writes if write.committed_at.date() <= day][-1:]
            closing_amounts[db, day] += [
                write.image["amount"] or 0
                for write in state
                if write.values is not None
            ]
    return [
        (*key, len(amounts), sum(amounts)) for key, amounts in closing_amounts.items()
    ]


def _get_previous_write(data, change, invoice_id):
    return next(
        (
            w
            for w in reversed(data.invoice_writes.get((change.db, invoice_id), []))
            if w.seq < change.seq
        ),
        None,
    )


def key_change_lineage(data):
    for key, writes in data.invoice_writes.items():
        write, key_changes, origin = writes[-1], 0, None
        while write and write.values is not None:
            origin = (
                write.before_id if write.is_key_change else write.image["invoice_id"],
                write.seq,
            )
            key_changes += write.is_key_change
            write = (
                _get_previous_write(data, write, origin[0]) if write.op == "u" else None
            )
        if origin:
            yield *key, *origin, key_changes


def lost_change_detection(data):
    for change in (change for change in data.invoice_changes if change.op != "r"):
        invoice_id = (
            change.image["invoice_id"] if change.op == "c" else change.before_id
        )
        previous = _get_previous_write(data, change, invoice_id)
        if previous is None:
            continue
        if change.op == "c":
            problem = previous.values is not None and "double_insert"
        elif previous.values is None:
            problem = "missing_insert"
        else:
            problem = (
                extract_values(change.before_row) != previous.values and "stale_before"
            )
        if problem:
            yield change.seq, change.db, invoice_id, previous.seq, problem


def retraction_stream(data):
    for key, writes in data.invoice_writes.items():
        for previous, write in pairwise([None, *writes]):
            for sign, values in ((-1, previous and previous.values), (1, write.values)):
                if values is not None:
                    yield write.seq, *key, sign, *values


def undo_changes(data):
    seqs_since_cutoff = [
        row.seq
        for row in data.rows("invoice_changes")
        if row.committed_at >= datetime(2024, 3, 11)
    ]
    rollback_seq = min(seqs_since_cutoff, default=float("inf"))
    for key, all_writes in data.invoice_writes.items():
        prior_writes = [write for write in all_writes if write.seq < rollback_seq]
        reverted_writes = all_writes[len(prior_writes) :]
        for first in reverted_writes[:1]:
            if prior_writes or first.op == "r":
                restored = prior_writes[-1].values if prior_writes else first.values
                action = "delete" if restored is None else "upsert"
            else:
                is_new = first.values is not None and (
                    first.op == "c" or first.is_key_change
                )
                action = (
                    "delete"
                    if is_new
                    else "manual" if first.before_id is None else "upsert"
                )
                restored = (
                    extract_values(first.before_row) if action == "upsert" else None
                )
            yield *key, action, first.seq, len(reverted_writes), *(
                restored or NULL_VALUES
            )
