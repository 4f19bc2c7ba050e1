"""A small dataset of edge cases that still conform to the schemas.

All data is synthetic, including the passwords and corrupted payloads. Values are sampled from small pools to produce
ties, duplicates and boundary values; offsets straddle slice boundaries, and ranges overlap freely.
"""

import json
import math
import random
from datetime import datetime

import pyarrow.parquet as pq

from millrace.schemas import EMPLOYEE_FIELDS
from millrace.sources.tables import SCHEMAS
from tests.support import make_arrow_table, at, message

EVENT_SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"

FIRST_OFFSETS = {
    ("employees", 0): 2**32 - 90,
    ("employees", 1): 0,
    ("employees", 2): 2**14 - 40,
    ("employees", 7): 2**20 - 20,
    ("Badge.scans", 0): 5,
    ("Badge.scans", 1): 64,
    ("debug", 0): 1000,
}
PARTITIONS = [*FIRST_OFFSETS, ("employees", 99)]
IDS = [77] * 6 + [0, -5, 1, 2, 3, 10, 15, 2**40, 2**63 - 1]
TEXTS = [
    None,
    "",
    " ",
    "ann",
    "Ann ",
    "ANN",
    "bo",
    "é",
    "é",
    "技术部",
    "😀",
    'q"\\/\n\t\x01',
    "null",
]
SALARIES = [None, 0, -100, 100, 5000, 5100, 30000, 2**31 - 1, -(2**31)]
KEYS = [None] * 5 + [b'{"id":77}'] * 3 + [b"", b"12", b"plain", b"\xff", b"null"]
BAD_VALUES = [
    None,
    None,
    b"",
    b" ",
    b'{"id":1',
    b'{"id":1}}',
    b'{"id":1} {"id":2}',
    b'{"id":1,}',
    b"{'id':1}",
    b'{"x":NaN}',
    b'{"age":31.5,"salary":""}',
    b'{"age":2147483648}',
    b'{"id":"1 2"}',
    b'{"salary":true}',
    b"null",
    b"17",
    b"false",
    b'"{\\"id\\":4}"',
    b'[{"id":5},null,"{\\"id\\":6}",{"age":"x"},[{}],{}]',
    '{"name":"技术部"}'.encode("gbk"),
    b"\x00\xff\xfe",
]
UNUSUAL_VALUES = [
    b"{}",
    b" {\n}\t",
    b'{"id":"0031","age":"-7","password":12345}',
    b'{"id":"x","id":3,"name":"a","name":null}',
    b'{"ID":1,"Salary":"x","\\u006eame":"\\u00e9"}',
    b'{"name":{"a":[1,true,null]},"department":false}',
    b'{"id":2,"a/b":1,"a":{"b":[[{"c":0.5}],[]]},"":{}}',
    json.dumps({"id": 77, "note": "n" * 5000}).encode(),
    json.dumps({"id": 1, "note": "n" * 1500}).encode(),
]
SINK_COLUMNS = [
    ("employees", "id", 1, "BIGINT", None),
    ("employees", "name", 2, "VARCHAR", 2),
    ("employees", "salary", 3, "INTEGER", 1),
    ("employees", "Salary", 3, "TEXT", None),
    ("employees", "a/b", 4, "INTEGER", None),
    ("Badge.scans", "id", 1, "INTEGER", None),
    ("Badge.scans", "log_offset", 2, "VARCHAR", 0),
    ("Badge.scans", "it's `odd`.x", 3, "VARCHAR", None),
    ("silent", "id", 1, "BIGINT", None),
]


def build(seed=1):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    metadata_rng = random.Random(seed + 1)

    def sample_seconds():
        return rng.choice(
            [
                rng.randrange(-150, 150, 5),
                rng.randrange(-150_000, 150_000) / 1000,
                2.5,
                2.5,
                4,
            ]
        )

    def make_employee(ids=IDS):
        if rng.random() < 0.3:
            return 77, "ann", "pw", 30, 5000, "技术部"
        texts = [rng.choice(TEXTS) for _ in range(2)]
        return (
            rng.choice(ids),
            texts[0],
            "pw",
            rng.choice([30, 30, -1, 999]),
            rng.choice(SALARIES),
            texts[1],
        )

    def make_payload():
        if (roll := rng.random()) < 0.35:
            return rng.choice(BAD_VALUES if roll < 0.12 else UNUSUAL_VALUES)
        return dict(zip(EMPLOYEE_FIELDS, make_employee([*IDS, None])))

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    offsets = {partition: [50] for partition in PARTITIONS}
    for partition, offset in FIRST_OFFSETS.items():
        steps = rng.choices(
            [1, 2, 70, 40_000],
            [85, 8, 5, 2],
            k=200 if partition == PARTITIONS[0] else 60,
        )
        offsets[partition] = [
            offset + sum(steps[:count]) for count in range(len(steps))
        ]

    def sample_offset(partition):
        return max(
            0,
            rng.choice(offsets[partition]) + rng.choice([0, 0, 0, 1, -1, -100, 10**6]),
        )

    def make_log_row(topic, partition, offset):
        seconds = sample_seconds() - rng.choices([0, 700, 90_000], [96, 2, 2])[0]
        return message(
            offset, make_payload(), partition, seconds, rng.choice(KEYS), topic
        )

    def make_batch_range(batch, partition):
        start = sample_offset(partition)
        length = rng.choices([0, 3, 20, 150, 2**19, 2**50], [2, 10, 10, 3, 1, 0.3])[0]
        return *batch, *partition, start, start + length, at(rng.randrange(3))

    def make_txn_event(attempt):
        phase = rng.choice(
            [
                "begin",
                "begin",
                "write",
                "write",
                "precommit",
                "precommit",
                "commit",
                "abort",
                "Commit",
            ]
        )
        return (
            *attempt,
            phase,
            at(sample_seconds()),
            rng.choice([None, 0, 7, 40]),
            rng.choice([None, None, "a\nb"]),
        )

    def make_envelope():
        payload = make_payload()
        text = (
            payload.decode(errors="replace")
            if isinstance(payload, bytes)
            else json.dumps(payload)
        )
        metadata = {
            "topic": metadata_rng.choice(["employees"] * 5 + ["debug"]),
            "partition": metadata_rng.choice([0, 0, 1, 1, "1"]),
        }
        metadata["offset"] = metadata_rng.choice([*range(20), "7", 7.0, None])
        envelope = f'{{"value":{text},"metadata":{json.dumps(metadata_rng.choice([metadata] * 6 + [json.dumps(metadata), None]))}}}'
        return rng.choice(
            [None, '{"key":1}', "[]", '{"value":{},"value":"{}"}', *[envelope] * 12]
        )

    def make_event(index):
        timestamp = rng.choice(
            [
                None,
                datetime(2024, 3, 10, 2, 30, 0, 1),
                datetime(1969, 12, 31, 23, 59, 59, 999_999),
            ]
        )
        amount = rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.1, 1e300, 5e-324, 12345678.9]
        )
        props = rng.choice(['{"k": 1.50}', *TEXTS])
        return (
            index % 20,
            timestamp,
            rng.choice([None, 1]),
            rng.choice(TEXTS),
            amount,
            props,
        )

    batches = [
        (query, batch_id)
        for query in ("a", "B", "é")
        for batch_id in rng.sample(range(30), 14)
    ]
    attempts = [
        (*batch, attempt_number)
        for batch in batches
        for attempt_number in rng.sample(range(1, 5), rng.randint(1, 3))
    ]
    group_partitions = [
        (group, *partition)
        for group in ("employee_loader", "audit")
        for partition in rng.sample(PARTITIONS, 7)
    ]
    feed_ids = [*IDS, *range(100, 140)]
    return {
        "message_log": add_duplicates(
            [
                make_log_row(*key, offset)
                for key in FIRST_OFFSETS
                for offset in offsets[key]
            ]
        ),
        "employee_feed": add_duplicates([make_employee(feed_ids) for _ in range(70)]),
        "employee_target": add_duplicates(
            [make_employee([*feed_ids, None, None]) for _ in range(120)] + [(None,) * 6]
        ),
        "group_offsets": add_duplicates(
            [
                (
                    *key,
                    rng.choice([None, *[sample_offset(key[1:])] * 9]),
                    at(sample_seconds()),
                )
                for key in group_partitions
                for _ in range(14)
            ]
        ),
        "batch_ranges": [
            make_batch_range(batch, partition)
            for batch in batches
            for partition in rng.sample(PARTITIONS, 3)
        ],
        "load_ledger": [
            (*batch, rng.randrange(12), at(sample_seconds()))
            for batch in [*rng.sample(batches, 20), ("hand", 0)]
        ],
        "txn_events": add_duplicates(
            [
                make_txn_event(attempt)
                for attempt in attempts
                for _ in range(rng.randint(1, 7))
            ]
        ),
        "staged_rows": add_duplicates(
            [
                (*attempt, "employees", 0, offset, *make_employee())
                for attempt in attempts
                for offset in rng.sample(range(25), 2)
            ]
        ),
        "spooled_windows": [
            (
                index,
                at(index % 3 * 5),
                rng.choice([None, [], *[[make_envelope() for _ in range(12)]] * 6]),
            )
            for index in range(25)
        ],
        "sink_columns": SINK_COLUMNS,
        "events": add_duplicates([make_event(index) for index in range(50)]),
    }


def write(folder, tables):
    """Write each table as a Parquet file in `folder` and return the folder's path."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS.get(name, EVENT_SCHEMA)),
            folder / f"{name}.parquet",
            row_group_size=100,
        )
    return str(folder)
