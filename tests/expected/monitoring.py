"""Expected results for the monitoring queries."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

from tests.expected.terms import EPOCH, group_by, to_epoch_millis


def _get_timestamped_changes(data):
    return [change for change in data.changes if change.ts_ms is not None]


def compute_replication_lags(data):
    """Return sorted replication lags in milliseconds for each (db, arrival date)."""
    groups = group_by(
        _get_timestamped_changes(data),
        lambda change: (change.db, change.received_at.date()),
    )
    return {
        key: sorted(to_epoch_millis(c.received_at) - c.ts_ms for c in changes)
        for key, changes in groups.items()
    }


def hourly_volume(data):
    """Count inserts, updates and deletes by (db, epoch hour of commit)."""
    return Counter(
        (change.db, change.ts_ms // 3_600_000)
        for change in _get_timestamped_changes(data)
        if change.op != "r"
    )


def capture_backlog(data):
    committed = Counter(
        c.ts_ms // 60_000 * 60_000 for c in _get_timestamped_changes(data)
    )
    received = Counter(
        max(c.ts_ms, to_epoch_millis(c.received_at)) // 60_000 * 60_000
        for c in _get_timestamped_changes(data)
    )
    backlog = 0
    for minute in sorted({*committed, *received}):
        backlog += committed[minute] - received[minute]
        yield minute, committed[minute], received[minute], backlog


def distinct_changed_keys(data):
    keys_by_period = defaultdict(list)
    for key, writes in data.writes.items():
        for write in writes:
            keys_by_period[key[1], write.received_at.date().isoformat()].append(key)
            keys_by_period[key[1], "all"].append(key)
    return [
        (*period, len(keys), len(set(keys))) for period, keys in keys_by_period.items()
    ]


def hot_row_keys(data):
    for keys in group_by(data.writes, lambda key: key[0]).values():
        total = sum(len(data.writes[key]) for key in keys)
        yield from (
            (*key, total, len(data.writes[key]))
            for key in keys
            if 100 * len(data.writes[key]) >= total
        )


def change_rate_windows(data):
    slide = timedelta(minutes=15)
    windows = defaultdict(list)
    for change in data.changes:
        for offset in range(4):
            windows[
                change.db,
                EPOCH + ((change.received_at - EPOCH) // slide - offset) * slide,
            ].append(change)
    for key, changes in windows.items():
        ops = Counter(change.op for change in changes)
        yield *key, ops["r"], ops["c"], ops["u"], ops["d"], sum(
            len(change.payload.encode()) for change in changes
        )


def table_freshness(data):
    as_of = max((row.received_at for row in data.rows("change_log")), default=None)
    for table, changes in group_by(
        data.listed_changes, lambda change: (change.db, change.tbl)
    ).items():
        last_received = max(change.received_at for change in changes)
        yield *table, changes[-1].seq, changes[-1].ts_ms, last_received, (
            as_of - last_received
        ) // timedelta(seconds=1)


def arrival_disorder(data):
    delays, min_arrivals = defaultdict(list), {}
    for row, _ in reversed(data.lines):
        earliest = min_arrivals[row.stream_key] = min(
            min_arrivals.get(row.stream_key, datetime.max), row.received_at
        )
        delay = (
            to_epoch_millis(row.received_at) - to_epoch_millis(earliest)
            if earliest < row.received_at
            else None
        )
        delays[row.stream_key, row.received_at.date()].append(delay)
    for key, group_delays in delays.items():
        late_delays = [delay for delay in group_delays if delay is not None]
        yield *key, len(group_delays), len(late_delays), max(late_delays, default=None)
