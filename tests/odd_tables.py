"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us")
STORE_VALUE_COLUMNS = (
    "station_id",
    "year",
    "year_month",
    "average_temperature",
    "temperature_range",
    "median_temperature",
    "mode_temperature",
)
_STORE_SCHEMA = {
    "file_name": pa.string(),
    **dict.fromkeys(STORE_VALUE_COLUMNS, pa.string()),
    "written_at": TIMESTAMP_TYPE,
}
_WIDE_STATION_COLUMNS = {
    f"st_{station_id}": pa.float64() for station_id in (164, 17, 9, 1000, 52, 3)
}
TABLE_SCHEMAS = {
    "readings": {
        "reading_id": pa.int64(),
        "station_id": pa.int64(),
        "measured_at": TIMESTAMP_TYPE,
        "temperature": pa.float32(),
        "arrived_at": TIMESTAMP_TYPE,
    },
    "topic_messages": {
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "appended_at": TIMESTAMP_TYPE,
        "payload": pa.binary(),
    },
    "saved_offsets": {
        "partition_id": pa.int64(),
        "next_offset": pa.int64(),
        "saved_at": TIMESTAMP_TYPE,
    },
    "offset_files": {
        "save_id": pa.int64(),
        "consumer_id": pa.int64(),
        "saved_at": TIMESTAMP_TYPE,
        "body": pa.string(),
    },
    "csv_lines": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "wide_readings": {"mess_datum": pa.string(), **_WIDE_STATION_COLUMNS},
    "stored_months": _STORE_SCHEMA,
    "backup_months": _STORE_SCHEMA,
}
TABLE_SCHEMAS["live_messages"] = TABLE_SCHEMAS["topic_messages"]

# This local time falls in a DST gap in São Paulo, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2016, 10, 16, 0, 30)
LOG_START = datetime(2018, 11, 3, 23, 50)
ONE_MICROSECOND = timedelta(microseconds=1)


def write(folder: Path, empty: bool = False, seed: int = 0) -> str:
    """Write all tables with shuffled rows and return the data folder path."""
    rng = random.Random(seed)
    stored = _generate_store_rows(rng)
    tables = {
        "readings": _generate_readings(rng),
        "topic_messages": _generate_messages(rng),
        "saved_offsets": _generate_offset_commits(rng),
        "offset_files": _generate_progress_files(rng),
        "csv_lines": _generate_csv_lines(rng),
        "wide_readings": _generate_wide_rows(rng),
        "stored_months": stored,
        "backup_months": _generate_backup_rows(stored),
        "live_messages": _generate_live_messages(random.Random(seed)),
    }
    for table_name, rows in tables.items():
        write_table(folder, table_name, [] if empty else rng.sample(rows, len(rows)))
    return str(folder)


def write_table(folder: Path, table_name: str, rows: list[tuple]) -> str:
    """Write one table as Parquet and return the data folder path."""
    pq.write_table(to_arrow_table(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's schema."""
    schema = pa.schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _generate_readings(rng):
    hour, day = timedelta(hours=1), timedelta(days=1)
    values = [0.0, -0.0, 1.5, 1.5, 25.0, 30.0, -12.5, 60.0, -90.0, 99.9, -999.0]
    values += [None, math.nan, math.inf, -math.inf]
    intervals = [
        0 * hour,
        ONE_MICROSECOND,
        hour / 7,
        hour,
        hour,
        hour,
        3 * hour,
        3 * hour + ONE_MICROSECOND,
        day,
    ]
    intervals += [day + ONE_MICROSECOND, 2 * day, 2 * day + ONE_MICROSECOND, 70 * day]
    rows = []
    for station_id, timestamp in [
        (164, DST_GAP_TIMESTAMP),
        (7, DST_GAP_TIMESTAMP),
        (-3, datetime(1969, 6, 1)),
    ]:
        for _ in range(400):
            rows.append((station_id, timestamp, rng.choice(values)))
            timestamp += rng.choice(intervals)

    # Long seasonal series. The third has a level shift in 2015, as if moved to a warmer site.
    for station_id, baseline in [(11, 4), (12, 9), (2**40, 6), (14, 12), (15, -2)]:
        for i in range(0, 365 * 7, 9):
            timestamp = datetime(2012, 1, 1, 12) + i * day
            shift = 3 if station_id == 2**40 and timestamp.year >= 2015 else 0
            value = baseline + shift - 9 * math.cos(i / 58.1) + rng.gauss(0, 1)
            rows.append((station_id, timestamp, round(value, 1)))

    # A stuck sensor with short and very long runs, including warm days across a year boundary.
    timestamp = datetime(2016, 12, 29, 6)
    for run_length, value in [
        (6, 31),
        (5, 2),
        (1, 3),
        (20, 2),
        (2, 4),
        (70, 2),
        (3, 0.0),
        (3, -0.0),
    ]:
        rows += [(20, timestamp + i * day, value) for i in range(run_length)]
        timestamp += run_length * day

    # A chain of renumbered stations, plus a pair one shared reading below the match threshold.
    for month, pair in enumerate(
        [(35, 31), (31, 38), (38, 33), (33, 36), (36, 30), (40, 41)], 1
    ):
        series = [
            (datetime(2010, month, d), rng.randint(-1, 1) * 0.5) for d in range(1, 21)
        ]
        series = series[: 19 if month == 6 else 20]
        rows += [
            (pair[0], timestamp, value) for timestamp, value in series + series[:2]
        ]
        rows += [(pair[1], timestamp, value or -0.0) for timestamp, value in series]

    rows += [
        (None, DST_GAP_TIMESTAMP, 1.0),
        (164, None, 2.0),
        (None, None, None),
        (50, LOG_START, 5.0),
    ]
    delays = [
        0 * day,
        0 * day,
        ONE_MICROSECOND,
        -hour,
        90 * day,
        2 * day,
        timedelta(seconds=1.048576),
    ]
    readings = [
        (
            reading_id,
            station_id,
            timestamp,
            value,
            (timestamp or LOG_START) + rng.choice(delays),
        )
        for reading_id, (station_id, timestamp, value) in enumerate(rows, 1)
    ]
    month_close_time = datetime(2011, 2, 3)
    return readings + [
        (-1, 60, datetime(2011, 1, 31), 1.0, month_close_time - ONE_MICROSECOND),
        (2**62, 60, datetime(2011, 1, 31), 2.0, month_close_time),
    ]


def _generate_messages(rng):
    timestamps = [
        str(DST_GAP_TIMESTAMP),
        "2016-10-16T00:30:00Z",
        "2016-10-16T02:00:00+01:30",
        "2016-10-16",
    ]
    timestamps += [
        "2016-12-31 23:30:00-01:00",
        "2017-01-05 06:00:00.25",
        "2016-02-30 00:00:00",
    ]
    timestamps += [
        "1969-12-31 23:59:59",
        "2016101600",
        "",
        1476577800,
        -1,
        1.5,
        None,
        True,
    ]
    station_ids = [
        164,
        164,
        164,
        7,
        20,
        20,
        -3,
        0,
        2**31 - 1,
        2**31,
        "7",
        7.0,
        None,
        [7],
    ]
    values = [
        0.0,
        -0.0,
        1.5,
        1.5,
        2,
        31,
        75.0,
        -999,
        1e-3,
        0.35,
        "1.5",
        None,
        math.nan,
        {"c": 1},
    ]
    extra_keys = ["Temperature", "größe", "a.b", ""]
    malformed_payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"12",
        b"[]",
        b"{}",
        b'[{"station_id": 1}]',
        b"\xff\xfe",
    ]
    malformed_payloads += [
        b'{"station_id": 164, "temperature": 1.',
        b'{"station_id": 7, "note": "\xc3"}',
    ]
    interval_seconds = [0, 0, 0.5, 1, 1, 4, 10] * 8 + [
        119.999999,
        120,
        120.000001,
        86_400,
    ]
    offsets = {0: 0, 1: 1000, 2: 2**40 + 2**20 - 40, 5: 60}
    rows, sent_at = [], LOG_START
    for _ in range(1200):
        fields = [
            ("timestamp", rng.choice(timestamps)),
            ("station_id", rng.choice(station_ids)),
            ("temperature", rng.choice(values)),
            (rng.choice(extra_keys), rng.choice([False, "NaN", [], 1e300])),
        ]
        message = json.dumps(
            dict(rng.sample(fields, rng.choice([3, 4, 4, 4]))), ensure_ascii=False
        )
        partition = rng.choice([0, 0, 0, 1, 2, 5])
        payload = (
            rng.choice(malformed_payloads) if rng.random() < 0.08 else message.encode()
        )
        # Simulate clock skew, so timestamps do not always increase with offsets.
        appended_at = sent_at - timedelta(seconds=rng.choice([0] * 30 + [3]))
        rows.append((partition, offsets[partition], appended_at, payload))
        offsets[partition] += rng.choice([1] * 150 + [2, 2, 64, 65, 2**21])
        sent_at += timedelta(seconds=rng.choice(interval_seconds))
    return rows


def _generate_offset_commits(rng):
    offsets_by_partition = {0: [0, 40, 25], 1: [10, 990], 2: [2**41], 9: [3]}
    commit_times = [
        LOG_START + timedelta(seconds=s) for s in (-5, 0, 1, 60, 600, 90_000, 10**8)
    ]
    return [
        (partition, rng.choice(offsets), rng.choice(commit_times))
        for partition, offsets in offsets_by_partition.items()
        for _ in range(12)
    ]


def _generate_progress_files(rng):
    offset_values = [
        0,
        5,
        5,
        70,
        1023,
        1024,
        1500,
        2**40,
        2**63 - 1,
        2**63,
        -2,
        5.0,
        "9",
        None,
        True,
    ]
    partition_keys = ["0", "1", "2", "5", "9", "007", " 1", "-1", "all", "1234567890"]
    malformed_bodies = [
        None,
        "",
        "[]",
        '{"temperature": 4}',
        '{"temperature": {"0": 1}',
    ]
    malformed_bodies += ['{"other": {"0": 1}}']
    malformed_bodies += [
        '{"temperature": {"0": 1}} 7}}',
        '{"temperature": [1]}',
        '{"temperature": {}}',
    ]
    rows = []
    for i in range(120):
        entries = {
            key: rng.choice(offset_values) for key in rng.sample(partition_keys, 5)
        }
        body = json.dumps({"temperature": entries}, indent=rng.choice([None, 2]))
        body = rng.choice(malformed_bodies) if rng.random() < 0.3 else body
        rows.append((i * 50_000, rng.randint(1, 6), LOG_START, body))
    return rows


def _generate_csv_lines(rng):
    headers = {
        1: "MESS_DATUM,164,7",
        2: " 7 ,MESS_DATUM ,00164,164,note,,MESS_DATUM",
        3: "mess_datum,164",
        5: "MESS_DATUM",
        8: "MESS_DATUM,1234567890,١٢,-4,999999999",
        -2: "MESS_DATUM,7,164",
        2**40: None,
    }
    timestamps = [str(DST_GAP_TIMESTAMP), " 2016-10-16 01:00:00", "2016-11-01 00:00:00"]
    timestamps += ["1969-01-01 00:00:00"]
    timestamps = timestamps * 3 + [
        "",
        "2016-02-30 00:00:00",
        "2016-10-16",
        "2016-10-16T00:30:00",
        'a"\\b',
    ]
    cells = ["0.25", "0.35", "-0.0", "0", " 4.2 ", "-999", "007.50", "1.5", "1.5"] * 2
    cells += [
        "",
        " ",
        "NA",
        "NaN",
        "nan",
        "+1",
        "1.",
        ".5",
        "1e3",
        "4.2°C",
        "1234567890",
        "\t1",
    ]
    rows = [(6, 1, "MESS_DATUM,164"), (1, 2**33, "0216-10-16 01:00:00,1.5,2.5\r")]
    correction_lines = [
        "MESS_DATUM,164",
        "0216-10-16 01:00:00,2.5",
        f"{DST_GAP_TIMESTAMP},7.5",
    ]
    rows += [(2**41, line_no, text) for line_no, text in enumerate(correction_lines, 1)]
    for file_id, header in headers.items():
        columns = (header or "MESS_DATUM,164").split(",")
        lines = [header or "MESS_DATUM,164"] * 2 + [""]
        for _ in range(40):
            fields = [
                rng.choice(timestamps if "DATUM" in column else cells)
                for column in columns
            ]
            lines.append(
                ",".join(
                    (fields + ["1.0"])[: len(fields) + rng.choice([0] * 6 + [-1, 1])]
                )
            )
        rows += [
            (file_id, line_no, text)
            for line_no, text in enumerate(lines, 1 if header else 2)
        ]
    return rows


def _generate_wide_rows(rng):
    rows = []
    for i in range(300):
        timestamp, baseline = DST_GAP_TIMESTAMP + timedelta(
            hours=7 * (i // 2)
        ), rng.gauss(8, 5)
        correlated_values = [round(baseline + rng.gauss(0, 1), 1) for _ in range(2)]
        negated_or_invalid = rng.choice(
            [-baseline, -baseline, None, math.nan, -999.0, math.inf]
        )
        rows.append(
            (
                str(timestamp),
                *correlated_values,
                20.1,
                negated_or_invalid,
                None,
                3.0 if i == 5 else None,
            )
        )
    for timestamp_text in [
        None,
        "",
        " ",
        "2016101600",
        "2016-02-30 00:00:00",
        "2016-10-16 00:30:00\n",
    ]:
        rows.append((timestamp_text, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0))
    return rows + [("2001-01-01 00:00:00", *[None] * 6)]


def _generate_live_messages(rng):
    """Generate readings with abrupt jumps across a year boundary, most corrected several times."""
    rows = []
    for offset in range(600):
        timestamp = datetime(2016, 12, 20) + timedelta(hours=12 * rng.randrange(50))
        value = rng.choice([0.0, -0.0, 10.0, 10.5, 21.0, -999])
        fields = {
            "timestamp": str(timestamp),
            "station_id": rng.choice([164, 164, offset % 5]),
        }
        payload = json.dumps(fields | {"temperature": value}).encode()
        rows.append(
            (
                offset % 3,
                offset,
                LOG_START + rng.randrange(40) * ONE_MICROSECOND,
                payload,
            )
        )
    return rows


def _generate_store_rows(rng):
    keys = [
        (s, m[:4], m)
        for s in ("164", "0164", "7")
        for m in ("2016-10", "2016-12", "2019-01")
    ]
    keys = keys * 4 + [
        ("164", "2015", "2016-10"),
        ("164\n", "2016", "2016-10"),
        (None, None, None),
    ]
    keys += [
        (" 7", "2016", "2016-10"),
        ("7", "2016", "2016-13"),
        ("", "", ""),
        STORE_VALUE_COLUMNS[:3],
    ]
    cells = [
        "0.25",
        "0.35",
        "-0.25",
        "2.675",
        "4.5E-4",
        "+1.45",
        "17",
        "-3.1",
        "8.05",
    ] * 2
    cells += [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        " 1.5",
        "1.5\n",
        "1d",
        ".5",
        'a,"b"',
        "#",
    ]

    def make_file_rows(file_name, day, rows):
        return [(file_name, *row, datetime(2023, 1, day)) for row in rows]

    file_contents = [
        [rng.choice(keys) + tuple(rng.choices(cells, k=4)) for _ in range(30)]
        for _ in range(3)
    ]
    full_year_rows = [
        ("9", "2017", f"2017-{month:02d}", "1", "2", "3", "4") for month in range(1, 13)
    ]
    return [
        *make_file_rows("first.csv", 1, file_contents[0]),
        *make_file_rows("a replay.csv", 2, file_contents[0]),
        *make_file_rows("Twin.csv", 3, file_contents[1]),
        *make_file_rows("twin.csv", 3, file_contents[1]),
        *make_file_rows("doubled.csv", 3, file_contents[1] * 2),
        *make_file_rows("größe/=.csv", 4, file_contents[2] + full_year_rows),
        *make_file_rows(
            "null.csv", 5, [("5", "2020", "2020-01", None, "", None, None)]
        ),
        *make_file_rows("", 5, [("5", "2020", "2020-01", "", None, None, None)]),
    ]


def _generate_backup_rows(stored):
    copied_rows = [
        row for row in stored if row[0] in ("first.csv", "twin.csv", "doubled.csv")
    ][:-3]
    lost_file_rows = [("lost.csv", *row[1:]) for row in stored[:40]]
    backup_only_rows = [
        ("lost.csv", "77", "2001", "2001-01", "1", "1", "1", "1", LOG_START)
    ] * 2
    corrupted_rows = [
        ("null.csv", "5", "2020", "2020-01", "", "", None, None, LOG_START)
    ]
    return copied_rows + lost_file_rows + backup_only_rows + corrupted_rows
