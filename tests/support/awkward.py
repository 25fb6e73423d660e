"""Generate small random tables with a high rate of edge cases.

All data is synthetic, and much of it is deliberately malformed.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

from tests.support.tables import START, control_rows


class RawJson(str):
    """JSON text that is serialized verbatim."""


DATABASES = (
    ["shop_1"] * 8
    + ["shop_2"] * 3
    + ["shop_10", "SHOP_1 ", "", "a/b=c%20", "商店", "007"]
)
MEMBERS = [
    "shop_1",
    "shop_1",
    "shop_2",
    "",
    "",
    "a/b=c%20",
    "商店",
    "007",
    None,
    "Shop_10 ",
    "idle",
    "😀",
    "￮",
]
KEYS = {
    "purchase": ["id"],
    "buyer": ["id"],
    "purchase_line": ["purchase_id", "id"],
    "wallet": ["id"],
    "wallet_v2": ["id"],
    "stock": ["id", "name"],
    "Purchase": ["id"],
}
FIELDS = {
    "purchase": ["buyer_id", "state", "total", "remark", "placed_at", "channel"],
    "buyer": ["name", "tier", "id_card", "a.b"],
    "purchase_line": ["qty", "price"],
    "wallet": ["balance", "rate", "credit", "reserve", "badge"],
}
TYPES = [
    *(
        "TINYINT",
        "SMALLINT",
        "MEDIUMINT",
        "INT",
        "INT UNSIGNED",
        "BIGINT",
        "DECIMAL",
        "DECIMAL",
        "DECIMAL",
    ),
    *("VARCHAR", "VARCHAR", "TINYTEXT", "TEXT", "ENUM", "int", None),
]
NUMBERS = (
    "0 -0 -0.0 0E-8 0e50 1E-8 1.50E+2 -2.5 2.5 0.005 -0.00005 10.50 100 1e2 127 127.0 127.5 128 -128 -129 9.995 "
    "2147483647.0000000000000000000000000000000000000001 -2147483649 4294967295 9223372036854775807 "
    "9223372036854775807.5 -9223372036854775808 12345678901234567890.123456 1.2345678901234567890123456E+19 "
    "99999999.995 123456789012345678901234567890123456789012345 1E+45 7e-45 99999999999999999999999999999999999999"
).split()
TEXTS = [
    *(
        "",
        " ",
        "paid",
        "Paid",
        "00417",
        " +12 ",
        "-007.50",
        "1.",
        ".5",
        "1e3",
        "12\n",
        "99.995",
        "-0.004",
    ),
    *("١٢", "true", "},", '},"source":{'),
    *(
        '{"a":1}',
        "[1]",
        "a|b",
        "a\\",
        'q"1.50"',
        "x=-=-=y",
        "historyRecord",
        "CHANGE COLUMN",
        "é😀 \x1f\x7f/",
    ),
]
EPOCH_EDGES = "-62135596800000 -62135596800001 253402300799999999999 253402300800000000 2932896 -719163".split()
OTHER_JSON_VALUES = [
    None,
    None,
    True,
    False,
    {"after": {"id": RawJson("1.10")}},
    [RawJson("1E2"), "x"],
    {},
]
IDS = [
    1,
    1,
    1,
    2,
    2,
    3,
    4,
    "1",
    RawJson("1.0"),
    RawJson("2E0"),
    "a|b",
    "a\\",
    "A",
    "a",
    "",
    True,
    None,
    {},
]
STATEMENTS = [
    *["ALTER TABLE {t} ADD COLUMN {c} DECIMAL(9,2) COMMENT 'new, (see DROP COLUMN x'"]
    * 3,
    *["ALTER TABLE {t} DROP COLUMN {c}"] * 3,
    *["ALTER TABLE {t} MODIFY COLUMN {c} ENUM('a','b')"] * 4,
    *["RENAME TABLE {old} TO {t}"] * 5,
    "ALTER TABLE {t} CHANGE COLUMN {c} other TEXT",
    "ALTER TABLE {t} ADD COLUMN {c} INT CHECK ({c} IN (1,2)), DROP COLUMN x",
    "ALTER TABLE {t} ADD {c} INT",
    "RENAME TABLE {old} TO {t}, x TO y",
]


def to_json(value, ascii_only=False, gap=""):
    if isinstance(value, dict):
        members = (
            f"{gap}:{gap}".join(to_json(part, ascii_only, gap) for part in pair)
            for pair in value.items()
        )
        return "{" + f",{gap}".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(to_json(item, ascii_only, gap) for item in value) + "]"
    return (
        str(value)
        if isinstance(value, RawJson)
        else json.dumps(value, ensure_ascii=ascii_only)
    )


class EdgeCaseTableGenerator(random.Random):
    """Seeded random generator for all input tables."""

    def chance(self, probability):
        return self.random() < probability

    def mostly(self, default, *alternatives):
        return self.choice(alternatives) if self.chance(0.08) else default

    def moment(self):
        """Return a random timestamp in the log's week, often on a boundary or in New York's DST gap."""
        anchor = self.choice(
            [
                datetime(2024, 3, 10, 2, 30),
                *(START + timedelta(days=day) for day in range(8)),
            ]
        )
        offset = self.choice(
            [0, 0, -1, 999_999, 60_000_000, 120_000_001, self.randrange(86_400_000_000)]
        )
        return anchor + timedelta(microseconds=offset)

    def value(self):
        return self.choice(
            [
                *map(RawJson, self.choices(NUMBERS, k=2)),
                self.choice(TEXTS),
                self.choice(OTHER_JSON_VALUES),
            ]
        )

    def with_copies(self, rows):
        rows = rows + [
            row
            for row in rows
            for _ in range(self.choice([1, 1, 3]))
            if self.chance(0.08)
        ]
        self.shuffle(rows)
        return rows

    def positions(self, count):
        return sorted(self.sample(range(-50, 5 * count), count))

    def damaged(self, line):
        """Return the line, occasionally truncated, padded, escaped or replaced with malformed JSON."""
        return self.mostly(
            line,
            *(
                None,
                "",
                "null",
                "7",
                f"[{line}]",
                line[:-3],
                line.replace("{", "{1.5:2,", 1),
            ),
            *(f"{line} x", f"{line},1", f"{line}]", line + line, f" {line}\n"),
            *(
                line.replace('"op"', '"op":1,"op"'),
                line.replace('"', "'"),
                line.replace("null", "NaN", 1),
            ),
            line.replace("wallet", "w\\u0061llet").replace(
                '"history', '"\\u0068istory'
            ),
        )

    def image(self, tbl):
        image = {
            name: self.value()
            for name in FIELDS.get(tbl, ["total"])
            if self.chance(0.9)
        }
        key_columns = [*KEYS[tbl], *(["buyer_id"] if tbl == "purchase" else [])]
        return image | {
            name: self.choice(IDS) for name in key_columns if self.chance(0.97)
        }

    def envelope(self, db, tbl, before, after, pos):
        commit_ms = int(
            (self.moment() - datetime(1970, 1, 1)) / timedelta(milliseconds=1)
        )
        source = {"db": db, "table": tbl, "pos": pos}
        event = {
            "op": self.mostly(self.choice("ccruuuud"), "C", "t", None, 1, ["c"]),
            "ts_ms": self.mostly(
                commit_ms,
                None,
                str(commit_ms),
                RawJson(f"{commit_ms}.0"),
                RawJson("1E3"),
                2**63,
                -1,
                999,
            ),
            "before": self.mostly(before, None, "{}"),
            "after": self.mostly(after, None, "{}", [], {}),
            "source": self.mostly(
                source, None, source | {"db": 1}, source | {"table": RawJson("1.5")}
            ),
        }
        event |= {"historyRecord": None} if self.chance(0.05) else {}
        shuffled = dict(self.sample(list(event.items()), len(event)))
        return to_json(
            self.choice([event, shuffled]),
            self.chance(0.5),
            self.mostly("", " ", "\r\n\t"),
        )

    def row_line(self, seq):
        tbl = self.choice([*KEYS, "purchase", "purchase", "buyer", "purchase_line"])
        after = self.image(tbl)
        before = (
            self.image(tbl) if self.chance(0.3) else after | {"total": self.value()}
        )
        return self.envelope(self.choice(DATABASES), tbl, before, after, seq)

    def table_entry(self, db, tbl, change_type):
        column_names = [
            name
            for name in [*FIELDS.get(tbl, ["total"]), *KEYS[tbl]]
            if self.chance(0.95)
        ]
        columns = [
            {
                "name": name,
                "typeName": self.choice(TYPES),
                "length": self.choice([None, 0, 2, 4, 10, 38, 39]),
                "scale": self.choice([None, 0, 2, 4, -1]),
            }
            for name in column_names + self.mostly([], [None], column_names[:1])
        ]
        primary_keys = self.mostly(
            KEYS[tbl], [], ["gone"], None, column_names[:1], KEYS[tbl][::-1]
        )
        table = self.mostly(
            {"primaryKeyColumnNames": primary_keys, "columns": columns}, None, {}
        )
        entry = {
            "type": self.mostly(change_type, "DROP", "alter", None),
            "id": f'"{db}"."{tbl}"',
            "table": table,
        }
        return self.mostly(entry, entry, entry | {"id": f"{db}.{tbl}"}, None, 3)

    def schema_line(self, is_create):
        db = self.choice(DATABASES)
        tbl = self.choice(list(KEYS))
        quote = self.choice(["", "`"])
        identifiers = {
            "t": f"{quote}{tbl}{quote}",
            "old": f"{self.choice(['', 'shop.', '`shop`.'])}{quote}{self.choice(list(KEYS))}{quote}",
            "c": f"{quote}{self.choice([*FIELDS.get(tbl, ['total'])[:3], 'id'])}{quote}",
        }
        template = (
            "CREATE TABLE {t} (id INT, x INT)" if is_create else self.choice(STATEMENTS)
        )
        template = self.choice([template, template.lower()]).replace(
            " ", self.choice([" ", " ", "\r\n", "\t "])
        )
        tables = [
            tbl,
            *(self.choice([tbl, *KEYS]) for _ in range(self.choice([0, 0, 0, 1, 2]))),
        ]
        entries = [
            self.table_entry(db, name, "CREATE" if is_create else "ALTER")
            for name in tables
        ]
        ddl = template.format(**identifiers)
        history = {
            "ddl": self.mostly(ddl + self.choice(["", ";", " ; "]), None, f" {ddl}"),
            "tableChanges": self.mostly(entries, [], None),
        }
        record = json.dumps(history)
        record = self.mostly(
            record, record[:-2], f"{record}}}", history, "[]", 0, False, ""
        )
        return json.dumps({"source": {"db": db, "table": tbl}, "historyRecord": record})

    def change_log(self):
        rows = []
        for index, seq in enumerate(self.positions(1500)):
            is_schema_change = self.chance(0.7 if index < 60 else 0.2)
            line = (
                self.schema_line(index < 60 or self.chance(0.15))
                if is_schema_change
                else self.row_line(seq)
            )
            stream_key = self.choice([None, *DATABASES])
            payload = self.damaged(line)
            rows.append(
                {
                    "seq": seq,
                    "received_at": self.moment(),
                    "stream_key": stream_key,
                    "payload": payload,
                }
            )
        return self.with_copies(rows)

    def tail_record(self, seq):
        logical_types = [
            None,
            None,
            "Date",
            "Timestamp",
            "MicroTimestamp",
            "NanoTimestamp",
            "Year",
        ]
        field_types = ["string", "int64", "boolean", None]
        fields = [
            {
                "field_name": name,
                "field_type": self.choice(field_types),
                "logical_type": self.choice(logical_types),
            }
            for name in self.mostly(
                ["id", 'a"b', "é"], [], ["id", "id"], ["id", None], ["ID"]
            )
        ]

        def generate_values():
            choices = [
                None,
                "-1",
                "false",
                *EPOCH_EDGES,
                self.choice(NUMBERS),
                *self.sample(TEXTS, 4),
            ]
            values = self.choices(choices, k=len(fields))
            return self.mostly(values, None, [*values, "extra"])

        received_at = (
            self.moment() if seq < 200 else max(self.moment(), datetime(2024, 3, 8))
        )
        source = {
            "db": self.mostly("campus", "Campus"),
            "tbl": self.choice(["source", "student", "student_bak"]),
        }
        images = {
            "record_fields": fields,
            "before_values": generate_values(),
            "after_values": generate_values(),
        }
        return {
            "seq": seq,
            "received_at": received_at,
            "op": self.choice("cruudx"),
            **source,
            **images,
        }

    def invoice_id(self):
        return self.choice(
            [
                1,
                1,
                1,
                2,
                3,
                4,
                5,
                19,
                20,
                -1,
                -20,
                -21,
                2**62 + 1,
                2**62 + 2,
                self.randrange(40),
            ]
        )

    def invoice_values(self):
        return {
            "buyer_id": self.mostly(7, None),
            "pay_status": self.choice(["paid", "paid", "paid", "Paid", None]),
            "amount": self.choice(
                [
                    None,
                    *map(
                        Decimal, ["1", "1", "-0.000001", "99999999999999999999.999999"]
                    ),
                ]
            ),
            "memo": self.mostly(None, *TEXTS),
            "due_day": self.mostly(-1, None, -719162, -719163, 2932896, 2**31 - 1),
            "created_ms": self.mostly(
                1710037800000, None, -62135596800000, 253402300800000, -(2**63)
            ),
            "updated_us": self.mostly(
                1700000000120000, -1, 2**63 - 1, -12219292800000001
            ),
            "settled_ns": self.mostly(None, -1, 0, -(2**63), 2**63 - 1),
        }

    def invoice_row(self, key):
        return self.mostly(
            {"invoice_id": self.mostly(key, None), **self.invoice_values()}, None
        )

    def invoice_change(self, seq):
        new_id = self.invoice_id()
        committed_at = self.mostly(
            self.moment(), datetime(1969, 12, 31, 23, 59, 59, 999_500)
        )
        return {
            "seq": seq,
            "db": self.choice(DATABASES),
            "op": self.choice("cruuuuuuuudU"),
            "committed_at": (
                max(committed_at, datetime(2024, 3, 11)) if seq > 3000 else committed_at
            ),
            "received_at": self.moment(),
            "before_row": self.invoice_row(
                self.invoice_id() if self.chance(0.4) else new_id
            ),
            "after_row": self.invoice_row(new_id),
        }

    def invoice_snapshot(self):
        reads = {
            (self.choice(DATABASES[:-1]), self.invoice_id(), self.randrange(1000, 4000))
            for _ in range(200)
        }
        snapshot_keys = [
            dict(zip(("db", "invoice_id", "read_seq"), read)) for read in sorted(reads)
        ]
        return self.with_copies([key | self.invoice_values() for key in snapshot_keys])

    def invoice_replica(self):
        keys = {
            (self.choice(["shop_1", "shop_10", ""]), self.invoice_id())
            for _ in range(150)
        }
        return [
            {
                "db": db,
                "invoice_id": key,
                "last_seq": self.randrange(4000),
                "is_deleted": self.chance(0.4),
                "applied_at": self.moment() - timedelta(days=3),
                **self.invoice_values(),
            }
            for db, key in sorted(keys)
        ]

    def spooled_batch(self, batch_id):
        records = (
            self.damaged(to_json(self.image("purchase"))) or ""
            for _ in range(self.choice([1, 1, 2, 9]))
        )
        return {
            "batch_id": batch_id,
            "window_start": self.moment(),
            "merge_type": self.mostly(
                self.choice(["APPEND", "MERGE", "DELETE"]), "append", f"rare {batch_id}"
            ),
            "db": self.choice(DATABASES),
            "tbl": self.mostly("purchase", "Purchase"),
            "row_data": self.mostly(
                "=-=-=".join(records), None, "", "=-=-=-=-={}=-=-="
            ),
        }

    def load_attempt(self, attempt_id):
        return {
            "attempt_id": attempt_id,
            "batch_id": self.randrange(170),
            "load_label": self.choice("ab"),
            "started_at": self.moment(),
            "outcome": self.choice(["success", "success", "Success", "failed", None]),
            "load_ms": self.mostly(self.randrange(900), None),
        }

    def message(self, offset):
        topic = self.choice(["price_changes", "price_changes", "sync_table", "other"])
        db = self.choice(DATABASES)
        if topic == "sync_table":
            line = json.dumps(
                {
                    "db": self.mostly(db, None, 1),
                    "table": self.mostly("stock", "Stock", 1.5),
                }
            )
        else:
            image = {
                "sku": self.choice(IDS),
                "title": self.value(),
                "price": self.value(),
            }
            pos = self.mostly(self.randrange(9), "3", None, RawJson("8.5"))
            line = self.envelope(db, self.mostly("price", "prices"), image, image, pos)
        payload = self.damaged(line)
        value = self.mostly(
            payload and payload.encode(),
            b"",
            b"\xff" + line.encode(),
            b"\xed\xa0\x80",
            b"\xc0\x80",
        )
        return {
            "topic": topic,
            "partition_no": self.randrange(3),
            "msg_offset": offset,
            "msg_time": (
                self.moment()
                if offset < 500
                else max(self.moment(), datetime(2024, 3, 8))
            ),
            "msg_value": self.mostly(value or None, b""),
        }

    def consumer_offsets(self):
        return [
            {
                "group_id": group,
                "topic": topic,
                "partition_no": partition,
                "next_offset": self.randrange(3000),
            }
            for group, topic, partition in product(
                ("sync", "reports"), ("price_changes", "gone"), (0, 1, 5)
            )
        ]

    def tables(self):
        return {
            "sync_config": control_rows(*MEMBERS),
            "change_log": self.change_log(),
            "tail_records": self.with_copies(
                [self.tail_record(seq) for seq in self.positions(400)]
            ),
            "invoice_changes": self.with_copies(
                [self.invoice_change(seq) for seq in self.positions(800)]
            ),
            "invoice_snapshot": self.invoice_snapshot(),
            "invoice_replica": self.invoice_replica(),
            "load_spool": self.with_copies(
                [self.spooled_batch(batch_id) for batch_id in range(150)]
            ),
            "load_attempts": [
                self.load_attempt(attempt_id) for attempt_id in range(300)
            ],
            "topic_messages": [self.message(offset) for offset in self.positions(500)],
            "consumer_offsets": self.consumer_offsets(),
        }
