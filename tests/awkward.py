"""Small synthetic test tables with deliberately corrupted values and files."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa

from stopcast.schema import KEY, LOAD, ROW_ID, TARGET, VISIT_COLUMNS, VISIT_TYPES
from tests.support import append_part_file

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
_EXTRA_COLUMNS = ("operator_note", "export_version", "vehicle_code")

PAST_SCHEMA = pa.schema(
    {ROW_ID: pa.int64(), **{n: _ARROW_TYPES[dtype] for n, dtype in VISIT_TYPES.items()}}
)
PENDING_SCHEMA = pa.schema(
    [*(f for f in PAST_SCHEMA if f.name != TARGET), ("reported_at", _TIMESTAMP_TYPE)]
)
RAW_SCHEMA = pa.schema(
    {ROW_ID: pa.int64(), **dict.fromkeys(VISIT_COLUMNS + _EXTRA_COLUMNS, pa.string())}
)
COUNTS_SCHEMA = pa.schema(
    {
        "count_id": pa.int64(),
        ROW_ID: pa.int64(),
        TARGET: pa.int64(),
        "counted_at": _TIMESTAMP_TYPE,
    }
)
FILES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "delivered_at": _TIMESTAMP_TYPE,
        "stated_encoding": pa.string(),
        "file_bytes": pa.binary(),
    }
)

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "a ",
        "A",
        "01",
        " 1",
        "NA",
        "#",
        "a,b",
        'say "hi"',
        "back\\slash",
        '\\"',
    ],
    *["two\nlines", "two\r\nlines", "é", "é", "～", "\U0001f68c", "a.b", "`", "x^2"],
]
EDGE_CASE_TIMES = [
    *[
        "7:15:00",
        "07:15",
        " 0:00 ",
        "23:59:59",
        "24:10:00",
        "07:61:00",
        "12:30:75",
        "8h15",
        "",
    ],
    *["007:15", "7:5", "07:15:00\n", "\t07:15", "٧:15", "07:15:00.5"],
]
EDGE_CASE_CELLS = [
    *[
        None,
        "",
        " ",
        "NA",
        " NA",
        "N/A",
        "#N/A",
        "NaN",
        "nan",
        "NULL",
        "null",
        "None",
        "inf",
        "?",
    ],
    *[
        " 1.5 ",
        "+2",
        "2.",
        ".5",
        "12e1",
        "1.2E+01",
        "-0",
        "1e999",
        "1e-999",
        "1d",
        "2f",
        "1_000",
    ],
    *["1,5", "0x2", ".", "1e", "3\n", "\t3", "٣", " TRUE ", "fAlSe", "yes", "07:15:00"],
]


def _generate_visit(rng, index):
    trip_id = 100 + index // 12
    stop_index = index % 12 + 1
    load = rng.randrange(80) / 3
    is_estimated = rng.random() < 0.25
    arrival_time = (
        f"{rng.randrange(5, 24):02}:{rng.randrange(60):02}:{rng.randrange(60):02}"
    )
    return {
        "trip_id": trip_id,
        "part": "ab"[trip_id % 2],
        KEY: f"{trip_id}a{stop_index}",
        "trip_id_unique": f"{trip_id}a",
        "line_id": rng.choice([2, 2, 2, 10, 10, -7, 33, 2**53, 2**53 + 1]),
        "direction": trip_id % 2 + 1,
        "alternative": rng.choice("#01"),
        "cluster": rng.choice(["צפון", "מרכז", "דרום"]),
        "station_index": stop_index,
        "station_id": rng.randrange(5, 30),
        "station_name": f"תחנה {stop_index}",
        "arrival_time": arrival_time,
        "door_closing_time": arrival_time,
        "arrival_is_estimated": is_estimated,
        "latitude": 32 + rng.randrange(200) / 1000,
        "longitude": 34.8 + rng.randrange(200) / 1000,
        TARGET: int(load / (6 if is_estimated else 2)) + rng.randrange(-1, 2),
        "mekadem_nipuach_luz": 1 + rng.randrange(9) / 7,
        LOAD: load,
    }


def _corrupt_visit(rng, visit):
    for name in rng.sample(VISIT_COLUMNS, rng.choice([0, 0, 1, 1, 3])):
        choices = {
            "string": [
                None,
                *(EDGE_CASE_TIMES if name.endswith("_time") else EDGE_CASE_TEXTS),
            ],
            "double": [None, math.nan, math.inf, -math.inf],
        }
        visit[name] = rng.choice(choices.get(VISIT_TYPES[name], [None]))
    return visit


def visits(count, seed):
    """Generate visits, some corrupted, duplicated or updated. One hot key fills a third of the rows."""
    rng = random.Random(seed)
    rows = [_corrupt_visit(rng, _generate_visit(rng, index)) for index in range(count)]
    rows += [
        {**_generate_visit(rng, count), KEY: text, "alternative": text}
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        {**_generate_visit(rng, count), "arrival_time": text}
        for text in EDGE_CASE_TIMES
    ]
    rows += [{**rows[0], "latitude": value} for value in (None, math.nan, math.inf)]
    rows += [{**row, LOAD: 1.25, TARGET: 40} for row in rng.sample(rows, count // 10)]
    rows += [
        {**_generate_visit(rng, count), "line_id": 99, LOAD: 0.1} for _ in range(5)
    ]
    rows += [*rng.sample(rows, count // 10), dict.fromkeys(VISIT_COLUMNS)]
    rows += [_generate_visit(rng, count + 1)] * (len(rows) // 2)
    row_ids = rng.sample(range(-50, 5 * len(rows)), len(rows))
    return [{ROW_ID: row_id, **row} for row_id, row in zip(row_ids, rows, strict=True)]


def to_raw_record(rng, visit):
    """Convert a visit to strings, as in a spreadsheet export, sometimes injecting a dirty value."""
    cells = {
        name: None if visit[name] is None else str(visit[name])
        for name in VISIT_COLUMNS
    }
    if rng.random() < 0.4:
        dirty_value = rng.choice(EDGE_CASE_CELLS)
        cells[rng.choice(["direction", "station_id", "alternative", "longitude"])] = (
            dirty_value
        )
    return {
        **cells,
        "operator_note": None,
        "export_version": "0.1",
        "vehicle_code": "NA",
    }


def _random_timestamp(rng):
    return (
        None
        if rng.random() < 0.1
        else _START_TIME + timedelta(hours=7 * rng.randrange(12))
    )


def _generate_counts(rng, row_ids):
    counted_row_ids = [
        *rng.choices(row_ids, k=len(row_ids)),
        None,
        None,
        10**9,
        *[row_ids[0]] * 150,
    ]
    rows = [
        {
            "count_id": count_id,
            ROW_ID: row_id,
            TARGET: rng.choice([None, -1, *range(12)]),
            "counted_at": _random_timestamp(rng),
        }
        for count_id, row_id in enumerate(counted_row_ids)
    ]
    return rows + rng.choices(rows, k=40)


def to_csv_text(header, records, line_terminator="\n"):
    """Serialize dict records to CSV text with a header row."""
    lines = []
    for cells in [
        header,
        *([record.get(name) for name in header] for record in records),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(cells)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return line_terminator.join([*lines, ""])


def _generate_files(rng):
    records = [to_raw_record(rng, visit) for visit in visits(60, seed=4)]

    def sample_csv(header=VISIT_COLUMNS, line_terminator="\n"):
        return to_csv_text(header, rng.sample(records, 25), line_terminator)

    ragged_csv = sample_csv() + "\n" + "1," * 19 + "1\n\n" + '7,"a\n\nb"'
    contents = [
        ("cp1255", sample_csv().encode("cp1255", "replace")),
        ("cp1252", sample_csv(line_terminator="\r\n").encode("cp1255", "replace")),
        ("cp1255", (sample_csv() + "1,Café ÿ\n").encode("cp1252", "replace")),
        ("CP1255", sample_csv(VISIT_COLUMNS[::-1]).encode("ascii", "replace")),
        ("cp1255", sample_csv(VISIT_COLUMNS + _EXTRA_COLUMNS).encode("utf-8-sig")),
        (None, sample_csv(("Line_ID", "a.b", "a.b", *VISIT_COLUMNS[5:])).encode()),
        (None, b"\xff\xfe" + sample_csv().encode("utf-16-le")),
        (None, b"\xfe\xff" + sample_csv(line_terminator="\r\n").encode("utf-16-be")),
        ("cp1255", ragged_csv.encode("cp1255", "replace")),
        ("cp1252", b"\n" + to_csv_text(VISIT_COLUMNS, []).encode()),
        ("cp1252", b""),
        (None, None),
    ]
    files = [
        (f"sender/{index}.csv", *content) for index, content in enumerate(contents)
    ]
    redelivered = [
        files[0],
        files[0],
        files[-1],
        ("other.csv", *contents[0]),
        (files[0][0], *contents[1]),
    ]
    return [
        dict(
            zip(
                FILES_SCHEMA.names,
                (7 * file_id, name, _START_TIME, stated_encoding, data),
                strict=True,
            )
        )
        for file_id, (name, stated_encoding, data) in enumerate(files + redelivered)
    ]


def build_tables() -> dict[str, pa.Table]:
    """Build all five tables, keyed by name, with their rows in random order."""
    rng = random.Random(0)
    pending = [
        {**visit, "reported_at": _random_timestamp(rng)}
        for visit in visits(150, seed=2)
    ]
    pending[1].update(line_id=404, cluster="new", station_id=404)
    raw = [
        {ROW_ID: visit[ROW_ID], **to_raw_record(rng, visit)}
        for visit in visits(200, seed=3)
    ]
    for row, cell in zip(
        raw, [*EDGE_CASE_CELLS, "9223372036854775808", "16777217"], strict=False
    ):
        row["operator_note"] = cell
    table_specs = {
        "stop_visits": (visits(300, seed=1), PAST_SCHEMA),
        "pending_visits": (pending, PENDING_SCHEMA),
        "raw_visits": (raw, RAW_SCHEMA),
        "boarding_counts": (
            _generate_counts(rng, [visit[ROW_ID] for visit in pending]),
            COUNTS_SCHEMA,
        ),
        "schedule_files": (_generate_files(rng), FILES_SCHEMA),
    }
    return {
        name: pa.Table.from_pylist(rng.sample(rows, len(rows)), schema)
        for name, (rows, schema) in table_specs.items()
    }


def split_table(table: pa.Table, n_parts: int) -> list[pa.Table]:
    """Split a table round-robin into `n_parts` parts."""
    return [
        table.take(pa.array(range(offset, len(table), n_parts), pa.int64()))
        for offset in range(n_parts)
    ]


def write_tables(output_dir):
    """Write each table as three part files, so that partial results have to be merged."""
    for name, table in build_tables().items():
        for part in split_table(table, 3):
            append_part_file(output_dir, name, part)
