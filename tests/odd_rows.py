"""Synthetic edge-case rows that still satisfy the raw tables' constraints.

Each column is sampled from a small set of values to produce duplicate keys, ties and boundary cases.
"""

import json
import math
import random
import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.raw import SCHEMAS, raw_path

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "\uffff",
    "😀",
    'q"u,o\\te',
    "two\r\nlines",
    "null",
]
FLOATS = [None, 0.0, 0.5, 1.5, 2.5, 10.0, 10.5, 15.0, 20.0, 20.25, -3.0]
IDS = [None, -(2**63), -1, 0, 1, 9, 10, 2**53 + 1, 2**63 - 1]
MIDNIGHTS = [
    datetime.fromisoformat(day)
    for day in (
        "2022-12-10 2022-12-20 2023-01-01 2023-01-04 2023-02-28 2023-03-01 2023-03-04"
        " 2023-03-11 2023-03-12 2023-03-25 2023-04-01 2023-04-06"
    ).split()
]
TIME_OFFSETS = [timedelta(microseconds=-1), timedelta(), timedelta(hours=2, minutes=30)]
TIMES = [
    None,
    *(midnight + offset for midnight in MIDNIGHTS for offset in TIME_OFFSETS),
]
INSTANTS = [
    datetime(2016, 1, day, tzinfo=UTC) + offset
    for day in (1, 2)
    for offset in TIME_OFFSETS
]

ADDRESSES = [
    *(
        None,
        "",
        "0.0.0.0",
        "0.0.0.9",
        "0.0.16.0",
        "000.0.015.255",
        "0.64.0.0",
        "255.255.255.255",
    ),
    *("256.0.0.1", "1.2.3", "0.0.0.9\n", " 0.0.0.9", "0000.0.0.1", "٠.0.0.1", "::1"),
]
EVENT_TIMES = [
    *(
        f"2023-03-30T12:{time}Z"
        for time in ("00:00.000", "04:59.999", "05:00.000", "05:15.000")
    ),
    *(
        f"2023-03-30T12:{time}Z"
        for time in ("10:15.000", "15:15.001", "00:60.000", "00:00.0000")
    ),
    *(
        "1969-12-31T23:57:00.000Z",
        "1500-01-01T00:00:00.000Z",
        "2023-02-29T00:00:00.000Z",
    ),
    *(
        "2023-03-30T12:00:00.000Z\n",
        "2023-03-30T24:00:00.000Z",
        "2023-3-30T12:00:00.000Z",
        None,
    ),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '[{"ip": "x"}]',
    '{"ip": "x"} x',
    "{}{}",
    "{'a': 1}",
]

VALUES_BY_TYPE = {
    pa.string(): TEXTS,
    pa.float32(): FLOATS,
    pa.int32(): [None, 0, 1, 7],
    pa.int64(): IDS,
    pa.bool_(): [None, True, False],
    pa.date32(): [None, date(2010, 1, 1), date(2010, 1, 2)],
    pa.timestamp("us"): TIMES,
    pa.timestamp("us", "UTC"): [None, *INSTANTS],
}
VALUES_BY_COLUMN = {
    "url": ["/tasks", "/signup", "/api/v1/user", "/Tasks", "/", "", None],
    "referrer": [*TEXTS, "hobbyist.chat/seekwell", "wrkl.t.ch", "WORKLYNK", "txch"],
    "browser_type": [*TEXTS, "unknown", "(overall)", "straße", "iı"],
    "season": [None, 1995, 1996, 1997, 2000, 2020, 2021, 2022, 2023],
    "film_year": [None, 1960, 2019, 2020, 2021, 2022],
    "rating": [None, 6.0, 7.0, 8.0, 8.5],
    "comment_text": [None, "", "DNP", "dnp", "NWT - DND"],
    "min_played": [
        None,
        "",
        "12",
        "12:30",
        "1.5:30.5",
        "12:",
        ":30",
        "1:2:3",
        "12\n",
        "-1",
        "1e1",
    ],
    "plus_minus": [None, math.nan, math.inf, 3e9, -0.5, -1.5],
    "medal_name": [None, "Killing Spree", "killing spree"],
    "event_type": [None, "purchase", "Purchase"],
    "value": [None, math.nan, math.inf, -math.inf, -2.5, 40.0],
    "ip_from": [-5, 0, 4, 9, 4095, 4096, 2**22 - 1, 2**32 - 9, 2**40],
    "ip_to": [-1, 8, 9, 4095, 4096, 2**22, 2**24],
    "message_id": [*range(-800, 0), *range(2**62, 2**62 + 200)],
}
NON_NULL_COLUMNS = {
    "traffic_messages": ("message_id", "received_at"),
    "player_seasons": ("player_name", "season"),
    "games": ("game_id",),
}
KEYS = {
    "traffic_messages": ("message_id",),
    "ip_ranges": ("ip_from",),
    "teams": ("load_seq",),
    "actor_films": ("actorid", "filmid"),
    "matches": ("match_id",),
    "match_details": ("match_id", "player_gamertag"),
    "match_medals": ("match_id", "player_gamertag", "medal_id"),
}
ROW_COUNTS = {
    "devices": 25,
    "games": 14,
    "matches": 9,
    "player_seasons": 70,
    "actor_films": 50,
}


def _generate_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_PAYLOADS)
    pools = {
        "ip": ADDRESSES,
        "host": TEXTS[:3],
        "referrer": TEXTS,
        "event_time": EVENT_TIMES,
    }
    record = {
        name: rng.choice(pool) for name, pool in pools.items() if rng.random() < 0.9
    }
    return f" {json.dumps(record | {'nested': {'host': 'inner'}})}\n"


def generate_edge_case_rows(
    table_name: str, source_table: pa.Table, seed: int
) -> pa.Table:
    """Generate edge-case rows that can be appended to ``source_table`` without violating its constraints."""
    rng = random.Random(f"{table_name} {seed}")
    key_columns = KEYS.get(table_name, ())
    required = {*key_columns, *NON_NULL_COLUMNS.get(table_name, ())}
    seen_keys = set(
        zip(*(source_table[column].to_pylist() for column in key_columns), strict=True)
    )

    def sample_value(field: pa.Field):
        if field.name == "payload":
            return _generate_payload(rng)
        pool = VALUES_BY_COLUMN.get(field.name) or VALUES_BY_TYPE[field.type]
        return rng.choice(
            [v for v in pool if v is not None or field.name not in required]
        )

    rows = []
    for _ in range(ROW_COUNTS.get(table_name, 300)):
        row = {field.name: sample_value(field) for field in source_table.schema}
        row_key = tuple(row[column] for column in key_columns)
        if not key_columns or row_key not in seen_keys:
            seen_keys.add(row_key)
            rows.append(row)
    return pa.Table.from_pylist(rows, source_table.schema)


def write_with_edge_case_rows(source_dir: str, target_dir: Path, seed: int = 0) -> None:
    """Copy each raw table into its own directory and add a Parquet file of edge-case rows."""
    for table_name in SCHEMAS:
        table_dir = Path(raw_path(str(target_dir), table_name))
        table_dir.mkdir()
        copied_path = shutil.copyfile(
            raw_path(source_dir, table_name), table_dir / "given.parquet"
        )
        edge_case_rows = generate_edge_case_rows(
            table_name, pq.read_table(copied_path), seed
        )
        pq.write_table(
            edge_case_rows, table_dir / "odd.parquet", write_statistics=False
        )
