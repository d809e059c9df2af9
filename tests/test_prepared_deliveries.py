"""Tests for building matrices from synthetic CSV files, and for headers that collide in Spark."""

from stopcast.plans.export import prepare_deliveries
from stopcast.plans.features import prepare_train
from stopcast.schema import KEY, TARGET, VISIT_COLUMNS
from stopcast.sources.inputs import read_all_records, delivered_name, load_files
from tests.support import assert_rows_equal, read_csv_output

BASE_VISIT = dict.fromkeys(VISIT_COLUMNS, "1") | {
    "arrival_time": "7:15",
    "arrival_is_estimated": "TRUE",
}
ONE_HOT_COLUMNS = [
    "part_1",
    "line_id_1",
    "alternative_1",
    "station_id_1",
    "station_index_1",
    "cluster_1",
]


def write_visits(path, row_overrides):
    records = [
        VISIT_COLUMNS,
        *({**BASE_VISIT, **override}.values() for override in row_overrides),
    ]
    path.write_text("".join(",".join(record) + "\n" for record in records))
    return str(path)


def with_line_levels(*levels):
    return [ONE_HOT_COLUMNS[0], *levels, *ONE_HOT_COLUMNS[2:]]


def test_assigns_first_matching_role_to_each_record(spark, tmp_path):
    cases = [
        ({}, "train", 7, ONE_HOT_COLUMNS),
        ({}, "repeated", 7, None),
        ({"line_id": "1.0"}, "train", 7, with_line_levels("line_id_1.0")),
        ({"arrival_time": " 2024-02-29T23:59:59 "}, "train", 23, ONE_HOT_COLUMNS),
        ({"arrival_time": "2025-02-29 8:00", "line_id": "10"}, "bad_time", None, None),
        ({"latitude": "1e999", "line_id": "5"}, "incomplete", 7, None),
        (
            {TARGET: "?", "line_id": "5", "arrival_time": "24:00"},
            "test",
            None,
            with_line_levels(),
        ),
        ({TARGET: "NA", "line_id": "10"}, "test", 7, with_line_levels("line_id_10")),
        ({"line_id": "9"}, "train", 7, with_line_levels("line_id_9")),
    ]
    source = write_visits(
        tmp_path / "in.csv", [case[0] for case in cases] + [{"part": "a,b"}]
    )
    result = prepare_deliveries(spark, source, tmp_path / "out")
    assert_rows_equal(
        result, [(1, row_no, *case[1:]) for row_no, case in enumerate(cases, 1)]
    )

    (header, train), (test_header, test) = (
        read_csv_output(tmp_path / "out" / split) for split in ("train", "test")
    )
    assert [KEY, *header] == [*test_header, TARGET] and (len(train), len(test)) == (
        4,
        2,
    )
    assert header[8:12] == ["line_id_1", "line_id_1.0", "line_id_9", "line_id_10"]
    assert [*"111111111000", *"1111", "23", "529", "12167", "1"] in train


def test_prepare_train_reads_csv(spark, tmp_path):
    source = write_visits(tmp_path / "in.csv", [{}, {}, {"part": ""}, {TARGET: "3.0"}])
    train_df = prepare_train(spark, source)
    assert_rows_equal(
        train_df.select("indicators", TARGET),
        [(ONE_HOT_COLUMNS, 1), (ONE_HOT_COLUMNS, 3)],
    )


def test_no_column_value_or_file_is_silently_dropped(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_bytes(b"speed,row_id\r\n1,lone\rreturn\r\n2,\n")
    (tmp_path / "b.csv").write_bytes(b"Speed\n3\n")
    (tmp_path / "c.txt").write_bytes(b"speed\n4\n")
    records_df = read_all_records(load_files(spark, str(tmp_path)))
    assert list(map(delivered_name, records_df.columns[2:])) == [
        "Speed",
        "speed",
        "row_id",
    ]
    expected = [
        (1, 1, None, "1", "lone\rreturn"),
        (1, 2, None, "2", None),
        (2, 1, "3", None, None),
    ]
    assert_rows_equal(records_df, expected)
    assert "c.txt" in caplog.text
