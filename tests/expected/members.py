"""Expected results for member tables rebuilt by replaying the raw change log."""

from collections import Counter, defaultdict
from dataclasses import replace

from tests.expected.terms import as_decimal, as_integer, canonical, group_by, text


def sum_or_none(amounts):
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null else None


def replica_totals(data):
    for db, rows in group_by(
        data.live("purchase").values(), lambda write: write.key[0]
    ).items():
        yield db, len(rows), sum_or_none(
            as_decimal(row.image.get("total"), 14, 4) for row in rows
        )


def latest_per_key(data):
    for key, writes in data.writes.items():
        image = writes[-1].image
        yield *key, writes[-1].seq, image is None, len(writes), (
            None if image is None else canonical(image)
        )


def merge_member_tables(data):
    for (db, key), write in data.live("purchase").items():
        get = write.image.get
        if db in data.listed:
            numbers = (
                as_integer(get("buyer_id")),
                as_decimal(get("total"), 14, 4),
                as_integer(get("placed_at")),
            )
            yield db, key, write.seq, *numbers, *(
                text(get(name)) for name in ("state", "remark", "coupon", "channel")
            )


def orphan_rows(data):
    for child, fk_column, parent in (
        ("purchase_line", "purchase_id", "purchase"),
        ("purchase", "buyer_id", "buyer"),
    ):
        for (db, key), write in data.live(child).items():
            parent_key = text(write.image.get(fk_column))
            last_parent_write = data.writes.get((db, parent, parent_key), [None])[-1]
            if parent_key is not None and (
                last_parent_write is None or last_parent_write.image is None
            ):
                yield db, child, key, parent_key, last_parent_write and last_parent_write.seq


def _line_amount(line):
    quantity = as_integer(line.get("qty"), 32)
    price = as_decimal(line.get("price"), 10, 2)
    return None if None in (quantity, price) else quantity * price


def purchase_wide_view(data):
    buyers = {key: write.image for key, write in data.live("buyer").items()}
    lines = group_by(
        data.live("purchase_line").values(),
        lambda w: (w.key[0], text(w.image.get("purchase_id"))),
    )
    for (db, key), write in data.live("purchase").items():
        buyer = buyers.get((db, text(write.image.get("buyer_id"))), {})
        totals = (
            len(lines[db, key]),
            sum_or_none(_line_amount(line.image) for line in lines[db, key]),
        )
        yield db, key, text(write.image.get("state")), text(buyer.get("name")), text(
            buyer.get("tier")
        ), *totals


def purchase_buyer_as_of(data):
    for c in (
        change
        for change in data.changes
        if (change.tbl, change.op) == ("purchase", "c")
    ):
        buyer_key = text(c.image.get("buyer_id"))
        prior_writes = [
            write
            for write in data.writes.get((c.db, "buyer", buyer_key), [])
            if write.seq < c.seq
        ]
        if prior_writes and (buyer := prior_writes[-1].image) is not None:
            yield c.seq, c.db, buyer_key, prior_writes[-1].seq, text(
                buyer.get("name")
            ), text(buyer.get("tier"))
        else:
            yield c.seq, c.db, buyer_key, None, None, None


def column_change_audit(data):
    for c in (
        change
        for change in data.changes
        if change.op == "u" and change.before is not None
    ):
        for name in {*c.before, *c.image}:
            old = text(c.before.get(name))
            new = text(c.image.get(name))
            if old != new:
                yield c.seq, name, c.db, c.tbl, old, new


def column_profile(data):
    columns = defaultdict(list)
    for change in data.changes:
        for name, value in change.image.items():
            columns[change.tbl, name].append(text(value))
    for key, values in columns.items():
        distinct_values = set(values) - {None}
        max_bytes = max(
            (len(value.encode()) for value in distinct_values), default=None
        )
        yield *key, len(values), values.count(None), max_bytes, len(distinct_values)


def recover_undefined_rows(data):
    earliest = {
        (change.db, change.tbl): change
        for change in reversed(data.table_changes)
        if change.columns
    }
    key_counts = Counter((change.tbl, *change.keys) for change in earliest.values())
    ranked = sorted(
        earliest.values(),
        key=lambda change: (-key_counts[change.tbl, *change.keys], change.keys),
    )
    fallback = {change.tbl: change for change in reversed(ranked)}
    rows = {}
    for c in data.changes:
        for key, image in replace(
            c,
            definition=c.definition
            or earliest.get((c.db, c.tbl))
            or fallback.get(c.tbl),
        ).writes:
            rows[c.db, c.tbl, key] = (
                (c.seq, canonical(image))
                if c.definition is None and image is not None
                else None
            )
    return [(*key, *row) for key, row in rows.items() if row]
