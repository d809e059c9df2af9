"""Tests for reading CSV deliveries from a table and from disk. All files are synthetic."""

import csv
import io
import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from stopcast.plans.ingestion import (
    csv_scan_codepage,
    csv_scan_detected,
    validate_files,
)
from stopcast.schema import VISIT_COLUMNS
from stopcast.sources import csv_folder, deliveries
from stopcast.sources.csv_folder import read_csv_files
from stopcast.sources.deliveries import read_records
from stopcast.sources.inputs import delivered_name, load_files, load_visits
from stopcast.validation import InputError
from tests import awkward, plain_csv
from tests.support import (
    append_part_file,
    assert_rows_equal,
    read_arrow,
    collect_rows,
    settings,
)


def read_schedule_files(folder):
    return read_arrow(folder, "schedule_files").to_pylist()


def write_schedule_files(folder, *contents):
    rows = [
        {"file_id": file_id, "file_bytes": data}
        for file_id, data in enumerate(contents)
    ]
    append_part_file(
        folder, "schedule_files", pa.Table.from_pylist(rows, awkward.FILES_SCHEMA)
    )
    return str(folder)


def test_codepage_scan_uses_declared_encoding_even_if_wrong(spark, any_tables):
    expected = [
        (file["file_id"], *record)
        for file in read_schedule_files(any_tables)
        if file["stated_encoding"] in ("cp1255", "cp1252") and file["file_bytes"]
        for record in plain_csv.parse_text_records(
            file["file_bytes"].decode(file["stated_encoding"], "replace")
        )
    ]
    assert_rows_equal(csv_scan_codepage(spark, any_tables), expected)


def test_detected_scan_casts_types_and_quarantines_records_with_extra_fields(
    spark, any_tables, tmp_path
):
    csv_scan_detected(
        spark,
        write_schedule_files(tmp_path / "earlier", b"line_id\n1\n2,3\n"),
        tmp_path,
    )
    result = csv_scan_detected(spark, any_tables, tmp_path)
    files = read_schedule_files(any_tables)
    expected_visits = [
        (f["file_id"], *visit)
        for f in files
        for visit in plain_csv.parse_typed_records(f["file_bytes"])
    ]
    expected_quarantined = [
        (file["file_id"], file["file_name"], *record)
        for file in files
        for record in plain_csv.find_records_with_extra_fields(file["file_bytes"])
    ]
    assert expected_quarantined
    assert_rows_equal(result, expected_visits)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "visits")), expected_visits)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")), expected_quarantined
    )


def test_validation_reports_status_for_every_file(spark, any_tables):
    expected = []
    for file in read_schedule_files(any_tables):
        header, records = plain_csv.split(plain_csv.decode(file["file_bytes"]))
        n_short = sum(len(cells) < len(header) for cells in records)
        n_long = sum(len(cells) > len(header) for cells in records)
        missing = sorted({*VISIT_COLUMNS} - {*header})
        extra = sorted({*header} - {*VISIT_COLUMNS})
        checks = {
            "empty": not records,
            "missing_columns": missing,
            "ragged": n_short + n_long,
        }
        status = next((name for name, failed in checks.items() if failed), "ok")
        expected.append(
            (file["file_id"], status, len(records), n_short, n_long, missing, extra)
        )
    assert_rows_equal(validate_files(spark, any_tables), expected)


def test_validation_tolerates_malformed_files(spark, tmp_path):
    malformed_files = [
        b'a,b\n"never closed,1\n2,3',
        b"\xff\xfe\x00\xd8a",
        random.Random(0).randbytes(5_000),
    ]
    assert validate_files(
        spark, write_schedule_files(tmp_path, *malformed_files)
    ).count() == len(malformed_files)


def test_validation_fails_if_no_file_has_a_record(spark, tmp_path):
    with pytest.raises(InputError, match="no delivered file holds a data record"):
        validate_files(
            spark, write_schedule_files(tmp_path, None, b"", b"line_id\r\n\r\n")
        )


def test_long_fields_and_files_are_not_truncated(spark, tmp_path):
    name = "x," * 200_000
    folder = write_schedule_files(
        tmp_path, f'station_name\n"{name}"'.encode(), b"line_id\n" + b"7\n" * 12_001
    )
    result = csv_scan_detected(spark, folder)
    summary = result.selectExpr(
        "max(station_name)", "count(line_id)", "sum(record_no)"
    ).first()
    assert summary == (name, 12_001, 1 + sum(range(12_002)))


def test_folder_source_is_parsed_like_table_source(spark, awkward_tables, tmp_path):
    contents = [
        file["file_bytes"]
        for file in read_schedule_files(awkward_tables)
        if file["file_bytes"]
    ]
    (tmp_path / "in" / "a b").mkdir(parents=True)
    (tmp_path / "in" / "notes.txt").write_text("not\na delivery")
    for index, data in enumerate(contents):
        (tmp_path / "in" / "a b" / f"{index:02}.CSV").write_bytes(data)

    numbered_files = list(enumerate(contents, 1))
    expected = [
        (file_id, *record)
        for file_id, data in numbered_files
        for record in plain_csv.parse_typed_records(data)
    ]
    assert_rows_equal(csv_scan_detected(spark, tmp_path / "in"), expected)


def test_single_file_is_decoded_with_specified_code_page(spark, tmp_path):
    path = tmp_path / "visits.txt"
    path.write_bytes("station_name\nשוק".encode("cp1255") + b"\xff")
    assert csv_scan_codepage(spark, path, "cp1255").first().station_name == "שוק�"
    assert csv_scan_codepage(spark, path, "cp1252").first().station_name == "ùå÷ÿ"
    with pytest.raises(InputError, match="state no code page"):
        csv_scan_codepage(spark, path)


def test_visits_from_csv_have_every_column_and_ascending_row_ids(spark, tmp_path):
    (tmp_path / "1.csv").write_text(",a,row_id\n0,x,5\n1,NA,5\n")
    (tmp_path / "2.csv").write_text("b.c,a,A\ny,z,other\n")
    visits = (
        load_visits(spark, tmp_path, "stop_visits").orderBy("row_id").drop("row_id")
    )
    assert list(map(delivered_name, visits.columns)) == ["", "b.c", "a", "A", "row_id"]
    assert visits.collect() == [
        ("0", None, "x", None, "5"),
        ("1", None, None, None, "5"),
        (None, "y", "z", "other", None),
    ]


@pytest.mark.parametrize(
    ("name", "message"), [("", "no CSV records"), ("absent", "nothing at")]
)
def test_empty_or_missing_source_raises(spark, tmp_path, name, message):
    with pytest.raises(InputError, match=message):
        load_visits(spark, tmp_path / name, "stop_visits")


def generate_large_csv(rng):
    """Generate CSV text with multiline quoted fields, stray quotes and blank lines."""
    cells = ["plain", "", '5" disk', '"a,b"']
    cells += ['"\n"', '"x\n\n\ny""\n,z"', '"""\n"""', '",\r\n"', '"\n\n,"']
    lines = [
        ",".join(rng.choices(cells, k=rng.choice([0, 1, 2, 2, 2]))) for _ in range(400)
    ]
    records = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    return "\n" + '"a\nb",c\r\n' + records + "שלום,end"


def test_large_files_are_split_at_record_boundaries(spark, tmp_path):
    rng, expected = random.Random(0), []
    contents = [
        (generate_large_csv(rng), encoding)
        for encoding in ("cp1255", "utf-8-sig", "utf-16")
    ]
    for file_id, (text, encoding) in enumerate(
        [*contents, ('"a\nb",c\n1,é', "cp1252")], 1
    ):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode(encoding))
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (file_id, n, *[*cells, None][:2]) for n, cells in enumerate(records, 1)
        ]

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, small_split_conf):
        files = read_csv_files(spark, tmp_path, whole_file_bytes=100)
    chunk_counts = dict(files.groupBy("file_id").count().collect())
    assert min(chunk_counts[1], chunk_counts[2], chunk_counts[3]) > 50
    assert_rows_equal(read_records(files, ["a\nb", "c"]), expected)


@pytest.mark.parametrize("given", [None, "UTF-16BE"])
def test_large_utf16_files_are_split_only_at_real_newlines(spark, tmp_path, given):
    # In UTF-16, line feed bytes appear both within these characters and across adjacent ones.
    false_newline_chars = "\u4e0a\u0a05\u4e00\u0a05\u0a0a\U0001f60a"
    rng, expected = random.Random(2), []
    cases = product(
        ["utf-16-be"] if given else ["utf-16-le", "utf-16-be"], ["", "\n", "\u4e00"]
    )
    for file_id, (codec, ending) in enumerate(cases, 1):
        text = generate_large_csv(rng).replace("plain", false_newline_chars) + ending
        (tmp_path / f"{file_id}.csv").write_bytes(
            ("\ufeff" * (not given) + text).encode(codec)
        )
        _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (file_id, n, *[*cells, None][:2]) for n, cells in enumerate(records, 1)
        ]

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "5001",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with settings(spark, small_split_conf):
        files = read_csv_files(spark, tmp_path, given, whole_file_bytes=100)
    assert min(row["count"] for row in files.groupBy("file_id").count().collect()) > 50
    assert_rows_equal(read_records(files, ["a\nb", "c"]), expected)


def test_columnar_parser_matches_row_based_parser():
    rng, n_regular = random.Random(3), 0
    fragments = [
        "a",
        "é",
        " ",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "NA",
        "\\",
        "\ufeff",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        if columns := deliveries.regular_cells(text):
            records = filter(None, csv.reader(io.StringIO(text, newline="\n")))
            assert list(zip(*(column.to_pylist() for column in columns))) == list(
                map(tuple, records)
            )
            n_regular += 1
    assert n_regular > 2_000
    assert not any(
        map(deliveries.regular_cells, ["", "\n", "a,b\n1\n", "a\n1,2\n", "a\n1\r2\n"])
    )


def test_unclosed_quote_raises_when_chunk_exceeds_size_limit(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "broken.csv").write_text(
        'a,b\n1,2\n"never closed,3\n' + "4,5\n" * 2_000
    )
    monkeypatch.setattr(csv_folder, "MAX_PIECE_BYTES", 4_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        with pytest.raises(InputError, match="broken.csv.*closing quote"):
            read_csv_files(spark, tmp_path, whole_file_bytes=100)


def test_large_deliveries_are_split_across_partitions(
    spark, awkward_tables, tmp_path, monkeypatch
):
    large_csv = generate_large_csv(random.Random(1)).encode("utf-16")
    folder = write_schedule_files(
        tmp_path,
        large_csv,
        *(file["file_bytes"] for file in read_schedule_files(awkward_tables)),
    )
    files = load_files(spark, folder)
    columns = ["a\nb", "c", *VISIT_COLUMNS]
    expected = collect_rows(read_records(files, columns))

    monkeypatch.setattr(deliveries, "LARGE_FILE_BYTES", 100)
    monkeypatch.setattr(deliveries, "RECORDS_PER_PIECE", 7)
    chunked_df = read_records(files, columns)
    assert_rows_equal(chunked_df, expected)
    assert (
        chunked_df.filter("file_id = 0").select(spark_partition_id()).distinct().count()
        > 1
    )
