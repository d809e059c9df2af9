"""Tests for running jobs from the command line."""

import pytest

from stopcast.cli import jobs, main
from stopcast.plans.splits import nested_split
from tests.support import assert_rows_equal, read_csv_output, collect_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert {
        "predict_boardings",
        "score_with_saved_forest",
        "merge_late_counts",
    } < jobs().keys()
    assert all(name in help_text for name in jobs())


def test_passes_options_to_job_and_writes_result(spark, small_tables, tmp_path):
    main(
        [
            "nested_split",
            small_tables,
            "--seed",
            "7",
            "--result",
            str(tmp_path / "sides"),
        ]
    )
    expected = collect_rows(nested_split(spark, small_tables, seed=7))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "sides")), expected)


def test_prints_result_when_result_path_is_omitted(
    spark, small_tables, tmp_path, capsys
):
    main(
        [
            "csv_sink_by_run",
            small_tables,
            "--output-dir",
            str(tmp_path),
            "--runs",
            "Train Mean",
        ]
    )
    assert "train_mean" in capsys.readouterr().out
    assert [path.name for path in tmp_path.iterdir()] == [
        "predicted_passengers_up_train_mean"
    ]


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["predict_boardings", str(tmp_path / "absent")])
    assert "there is nothing at" in capsys.readouterr().err


def test_seed_none_generates_random_seed(spark, small_tables, tmp_path):
    main(
        ["holdout_split", small_tables, "--seed", "none", "--output-dir", str(tmp_path)]
    )
    _, [[seed]] = read_csv_output(tmp_path / "split_seed.csv")
    assert 0 <= int(seed) <= 9999
