"""Generator for a small edge-case snapshot. All data is synthetic, including the corrupted text.

Values are sampled from short lists so that ties, duplicates and boundary values are common.
"""

import datetime
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barovane.schemas import CSV_FIELDS, CSV_HEADER
from barovane.sources.snapshot import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Near the Unix epoch, the European spring DST transition, and the hot-tier retention boundary.
START_TIMES = [
    "1969-12-31T21:00",
    "2025-03-30T00:30",
    "2025-05-08T19:00",
    "2025-05-31T20:00",
]
STEPS_S = [
    0,
    0.000001,
    0.5,
    60,
    300,
    600,
    600,
    600.000001,
    3600,
    3600.000001,
    7 * 3600,
    8 * 3600,
]
SERIES = [
    (113, "BME280"),
    (113, "DHT22"),
    (0, "BME280"),
    (-5, "BME280"),
    (2**31 - 1, "007"),
    (9, "1e5"),
    (10, "null"),
]
POSITIONS = [(48.5, 9.25)] * 6 + [
    (48.51, 9.26),
    (-0.1, -0.1),
    (90.0, 10.0),
    (10.0, 180.0),
    (10.0, -179.99),
    (0.0, 0.0),
    (91.0, 9.0),
    (None, 9.0),
]
TEMPERATURES = [
    20.0,
    20.5,
    21.0,
    19.25,
    30.0,
    30.25,
    -0.0,
    0.0,
    85.0,
    None,
    math.nan,
    math.inf,
]
# Maps the suffix after the date in an edge-case timestamp to the hour it is stored under.
EDGE_CASE_TIME_TO_HOUR = {
    "": 0,
    "T10:00:00Z": 10,
    "T23:59:59+02:00": 23,
    "T24:00:00": 24,
    "T-1:10:00": -1,
    "T171859": 171859,
    "T 5:00:00": 0,
    "T10:61:00": 10,
    "T10:00:60": 10,
    "T10:00:00.1234567": 10,
    "T10:00:00\u2028": 10,
    "T+7T3": 7,
    "T99999999999": 0,
}
UNROUTABLE_OVERRIDES = [
    {"sensor_type": ""},
    {"sensor_type": "BME-280"},
    {"sensor_type": "\u212aELVIN"},
    {"sensor_type": "BME280\u0085x"},
    {"timestamp": "2025-02-29T10:00:00"},
    {"timestamp": "2025-6-1T10:00:00"},
    {"timestamp": "2025-06-01 10:00:00"},
    {"timestamp": ""},
    {"sensor_id": 2**31},
    {"sensor_id": -(2**63)},
]
FIELD_TEXTS = [
    "",
    " ",
    "none",
    "NaN",
    "-inf",
    "18,4",
    "4e40",
    "1e-50",
    ".7",
    "48.",
    "+1.5",
    "1.5f",
]
FIELD_TEXTS += ["0x1p2", "\u00a021\u2003", "\u0661\u0662", '"3"', "+113", "00113"]
FIELD_TEXTS += ["9" * 25, "1e", "-", "7\x1f"]
HEADERS = [CSV_HEADER] * 3 + [
    "\ufeff" + CSV_HEADER.upper(),
    " sensor_id ;sensor_type;location;lat;lon;timestamp;P1;p1;",
    "sensor_id;sensor_type;location;lat;lon;timestamp",
    "sensor_id;sensor_type",
    "",
]
INVALID_MESSAGE_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b"[]",
    b"[{}]",
    b"{'sensor_id':1}",
    b'{"sensor_id"',
]
INVALID_MESSAGE_VALUES += [
    b'{"sensor_id":"1"}',
    b'{"sensor_id":1.0}',
    b'{"sensor_id":9223372036854775808}',
]
INVALID_MESSAGE_VALUES += [
    b'{"lat":NaN}',
    b'{"lat":"NaN"}',
    b'{"lat":""}',
    b'{"lat":-1e39}',
    b'{"lat":[1]}',
]
INVALID_MESSAGE_VALUES += [b"{}"]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the schema of snapshot table ``table_name``."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_edge_case_snapshot(snapshot_dir: Path, seed: int = 1) -> None:
    """Generate all snapshot tables and write them to ``snapshot_dir``."""
    rng = random.Random(seed)
    hot_rows = _generate_stored_readings(rng)
    incoming_rows = [
        _mutate_row(rng, row)
        for row in rng.choices(hot_rows, k=300) + _generate_stored_readings(rng)[::4]
    ]
    old_rows = [row for row in hot_rows if row["day"] < "2025-06"]
    tables = {
        "measurements": [row for row in hot_rows if rng.random() < 0.95],
        "cold_measurements": [
            row | {"humidity": rng.choice([50.0, row["humidity"]])}
            for row in old_rows[::2]
        ],
        "tier_marks": _generate_tier_marks(rng, old_rows),
        "pending_inserts": _add_duplicates(
            rng,
            [
                row | {"write_id": write_id}
                for write_id, row in enumerate(incoming_rows, -9)
            ],
        ),
        "archive_files": _generate_file_records(rng),
        "archive_lines": _lines(rng, incoming_rows),
        "topic_messages": _add_duplicates(
            rng, _generate_messages(rng, incoming_rows + hot_rows[:300])
        ),
        "ingest_log": _add_duplicates(rng, _generate_ingest_log(rng)),
        "tenants": [
            {"tenant_id": 1, "keyspace": "north"},
            {"tenant_id": 2, "keyspace": "007"},
        ],
        "sensor_subsets": [
            {
                "tenant_id": rng.choice([1, 2]),
                "subset_name": name,
                "sensor_id": sensor_id,
            }
            for name in ("roof", "Roof", "roof ", "", "dach/süd")
            for sensor_id in rng.choices([113, 113, 0, -5, 9, 404, None], k=6)
        ],
        "sensor_reviews": [
            row | {"review_id": review_id, "faulty": rng.choice([True, False, None])}
            for review_id, row in enumerate(rng.choices(hot_rows, k=60))
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(snapshot_dir / f"{name}.parquet", name, rows)


def _generate_stored_readings(rng: random.Random) -> list[dict]:
    rows_by_key = {}
    for start in START_TIMES:
        for sensor_id, sensor_type in SERIES:
            event_time = datetime.datetime.fromisoformat(start)
            row = {"temperature": 20.0}
            for step in range(45):
                event_time += datetime.timedelta(
                    seconds=rng.choice(STEPS_S[: 8 if step % 3 else None])
                )
                if step == 0 or rng.random() < 0.1:
                    row["lat"], row["lon"] = rng.choice(POSITIONS)
                    row["location"] = rng.choice([7.0, 7.0, 7.0, 8.5, None])
                if rng.random() < 0.2:
                    row["temperature"] = rng.choice(TEMPERATURES)
                day = event_time.date().isoformat()
                hour = event_time.hour
                timestamp = event_time.isoformat(
                    timespec=rng.choice(["auto", "auto", "microseconds"])
                )
                if rng.random() < 0.08:
                    time_suffix, hour = rng.choice(list(EDGE_CASE_TIME_TO_HOUR.items()))
                    timestamp = day + time_suffix
                rows_by_key[sensor_id, sensor_type, timestamp] = row | {
                    "sensor_id": sensor_id,
                    "sensor_type": rng.choice([sensor_type, sensor_type.lower()]),
                    "day": day,
                    "hour": hour,
                    "timestamp": timestamp,
                    "pressure": rng.choice([None, 1013.25, 101325.0, -math.inf]),
                    "humidity": rng.choice([99.9] * 12 + [None, 40.0]),
                }
    return list(rows_by_key.values())


def _mutate_row(rng: random.Random, row: dict) -> dict:
    overrides = [
        {},
        {},
        {"temperature": rng.choice(TEMPERATURES)},
        rng.choice(UNROUTABLE_OVERRIDES),
    ]
    return row | rng.choice(overrides)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_tier_marks(rng: random.Random, rows: list[dict]) -> list[dict]:
    datasets = sorted({(row["sensor_type"].lower(), row["day"]) for row in rows})
    datasets += [("BME280", "2025-06-01"), ("ghost", "soon")]
    return [
        {
            "mark_id": 3 * index,
            "type_key": type_key,
            "day": day,
            "state": rng.choice(
                ["cold", "cold", "in_transit", "COLD", "on hold, a/b", ""]
            ),
            "marked_at": datetime.datetime(2025, 6, rng.randint(1, 7)),
        }
        for index, (type_key, day) in enumerate(
            rng.choices(datasets, k=80) + datasets[-2:]
        )
    ]


def _generate_file_records(rng: random.Random) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "tenant_id": rng.choice([1, 1, 2, 2, 3, None]),
            "file_name": "export.csv",
            "source_url": rng.choice([None, f"https://example.invalid/{file_id}"]),
            "size_bytes": rng.choice([None, 1000 + file_id]),
            "downloaded_at": rng.choice(
                [None, datetime.datetime(2025, 6, 2, 8, abs(file_id))]
            ),
        }
        for file_id in range(-1, 25)
    ]


def _lines(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows = []
    for file_id in range(-2, 22):
        sampled_readings = rng.choices(readings, k=rng.choice([0, 30, 60]))
        csv_lines = [_generate_csv_line(rng, reading) for reading in sampled_readings]
        line_ending = rng.choice(["", "", "\r"])
        for line_no, text in enumerate(
            [HEADERS[file_id % len(HEADERS)], *csv_lines], 1
        ):
            rows.append(
                {"file_id": file_id, "line_no": line_no, "line": text + line_ending}
            )
    return rows


def _generate_csv_line(rng: random.Random, reading: dict) -> str:
    fields = [str(reading.get(name)) for name in CSV_FIELDS]
    if rng.random() < 0.4:
        fields[rng.choice([0, 2, 6, 7, 9, 10])] = rng.choice(FIELD_TEXTS)
    csv_line = ";".join(fields)
    corrupted_lines = [
        "",
        "  ",
        "\r",
        CSV_HEADER,
        ";".join(fields[: rng.randint(1, 10)]),
        "\t; \u3000".join(fields),
        f'{csv_line};"a\rb\x00\x01\\',
        f"#{csv_line}",
        f"\ufeff{csv_line}\r",
        f"{csv_line};{' ' * 30_000}x",
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.25 else csv_line


def _generate_messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows, offsets = [], dict.fromkeys([0, 1, 11], -3)
    for reading in readings:
        partition_no = rng.choice(list(offsets))
        offsets[partition_no] += rng.choice([1] * 30 + [70_000])
        fields = {
            name: value
            for name, value in reading.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        sent_at = datetime.datetime.fromisoformat(reading["day"]) + datetime.timedelta(
            hours=reading["hour"] % 24, seconds=rng.choice([-3600, 0, 0.25, 3600, 7200])
        )
        payload = json.dumps(
            fields | {"day": "1999-01-01", "_malformed": {"a": ["é"]}}
        ).encode()
        rows.append(
            {
                "partition_no": partition_no,
                "msg_offset": offsets[partition_no],
                "msg_key": rng.choice(
                    [b"%d" % reading["sensor_id"], None, b"", "é".encode()]
                ),
                "msg_value": (
                    rng.choice(INVALID_MESSAGE_VALUES)
                    if rng.random() < 0.12
                    else payload
                ),
                "sent_at": sent_at,
            }
        )
    isolated_message = {
        "partition_no": 5,
        "msg_offset": 2**62,
        "sent_at": datetime.datetime(2025, 6, 1),
    }
    return [*rows, isolated_message]


def _generate_ingest_log(rng: random.Random) -> list[dict]:
    rows = []
    for log_id in range(400):
        run_id = rng.choice([1, 1, 1, 2, 3, 4, rng.randint(5, 30)])
        start = datetime.datetime.fromisoformat(START_TIMES[run_id % len(START_TIMES)])
        counters = {
            f"records_{name}": rng.choice([None, 0, 25, 25, 7, -25])
            for name in ("read", "written", "rejected")
        }
        elapsed_s = sum(rng.choices(STEPS_S, k=2)) - 0.5
        rows.append(
            {
                "log_id": log_id,
                "run_id": run_id,
                "worker": rng.choice(["w", "W", "w "]),
                "worker_kind": rng.choice(
                    ["producer", "consumer", "consumer", "Consumer"]
                ),
                "logged_at": start + datetime.timedelta(seconds=elapsed_s),
                **counters,
            }
        )
    return rows
