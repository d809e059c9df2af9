"""Tests for job output contents, locations and overwrite behaviour on reruns."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stopcast.plans import cleaning, conversion, forecasts, scaling, selection
from stopcast.schema import KEY, PREDICTION, ROW_ID, TARGET, VISIT_COLUMNS
from stopcast.sources import storage
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.tables import create_local_table
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, read_arrow, read_csv_output


def test_keys_round_trip_through_spark_and_external_csv_reader(spark, tmp_path):
    keys = [*EDGE_CASE_TEXTS, None, "\r", '"', "\\", "﻿a", "a\x00b", KEY]
    rows = [(key, index) for index, key in enumerate(keys)]
    output = OutputFolder(spark, tmp_path)
    output.write_predictions(
        create_local_table(spark, rows, f"{KEY} string, {PREDICTION} long")
    )

    assert_rows_equal(
        output.read_predictions(), [(key or None, index) for key, index in rows]
    )
    header, records = read_csv_output(tmp_path / "predicted_passengers_up")
    assert header == [KEY, TARGET]
    assert sorted(records) == sorted([key or "", str(index)] for key, index in rows)


def test_rerun_overwrites_only_its_own_output(spark, awkward_tables, tmp_path):
    def list_part_files(run):
        return set((tmp_path / f"predicted_passengers_up_{run}").glob("*.csv"))

    forecasts.csv_sink_by_run(spark, awkward_tables, tmp_path)
    (tmp_path / "predicted_passengers_up_load_line" / "left-by-a-stop.csv").write_text(
        "a,b\nx,1\n"
    )
    before = {
        run: list_part_files(run) for run in ("train_mean", "load_line", "six_features")
    }
    rerun_df = forecasts.csv_sink_by_run(
        spark, awkward_tables, tmp_path, runs=["Load Line"]
    )

    assert rerun_df.count() == len(read_arrow(awkward_tables, "pending_visits"))
    assert list_part_files("load_line").isdisjoint(before.pop("load_line"))
    assert all(files and list_part_files(run) == files for run, files in before.items())


@pytest.mark.parametrize("name", ["", ".", "..", "../elsewhere"])
def test_output_path_rejects_root_and_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="cannot name an output"):
        OutputFolder(spark, tmp_path).path(name)


def test_deduplication_is_idempotent(spark, awkward_tables, tmp_path):
    distinct_rows = cleaning.drop_duplicate_rows(
        spark, awkward_tables, tmp_path
    ).collect()
    output_path = str(tmp_path / "distinct_visits")
    assert spark.read.parquet(output_path).columns == [
        ROW_ID,
        *VISIT_COLUMNS,
        "n_copies",
    ]
    assert_rows_equal(
        cleaning.drop_duplicate_rows(spark, output_path),
        [(*row[:-1], 1) for row in distinct_rows],
    )


def test_pruned_table_stores_retained_columns_as_doubles(
    spark, awkward_tables, tmp_path
):
    report_df = conversion.drop_empty_columns(spark, awkward_tables, tmp_path).filter(
        "kept"
    )
    numeric_cols = [
        TARGET,
        *(row.column_name for row in report_df.orderBy("feature_index").collect()),
    ]
    pruned_df = spark.read.parquet(str(tmp_path / "pruned_visits"))
    assert pruned_df.dtypes == [
        (ROW_ID, "bigint"),
        (KEY, "string"),
        *((c, "double") for c in numeric_cols),
    ]
    assert pruned_df.count() == len(read_arrow(awkward_tables, "raw_visits"))


def test_casting_to_inferred_types_adds_no_nulls(spark, any_tables):
    profile = {
        row.column_name: row
        for row in conversion.infer_types(spark, any_tables).collect()
    }
    result = conversion.cast_to_inferred_types(spark, any_tables).drop(ROW_ID)
    arrow_table = result.toArrow()
    for name, dtype in result.dtypes:
        assert (dtype, arrow_table[name].null_count) == (
            profile[name].inferred_type,
            profile[name].n_missing,
        )


def test_feature_selection_writes_selected_features(spark, awkward_tables, tmp_path):
    report_df = selection.select_by_correlation(spark, awkward_tables, tmp_path).filter(
        "selected"
    )
    selected_features = [
        row.feature for row in report_df.orderBy("feature_index").collect()
    ]
    selected_df = spark.read.parquet(str(tmp_path / "selected_visits"))
    assert selected_df.columns == [ROW_ID, KEY, *selected_features, TARGET]
    assert selected_df.count() == len(read_arrow(awkward_tables, "stop_visits"))


def test_exported_matrix_matches_returned_scores(spark, awkward_tables, tmp_path):
    result = scaling.numeric_feature_matrix(spark, awkward_tables, tmp_path)
    (id_col, *feature_names), records = read_csv_output(tmp_path / "numeric_features")
    assert id_col == ROW_ID
    written_rows = [
        (int(row_id), name, float(score))
        for row_id, *scores in records
        for name, score in zip(feature_names, scores, strict=True)
    ]
    assert_rows_equal(result, written_rows)


def test_intermediate_tables_and_default_outputs_use_shared_directory(spark):
    shared_dir = spark.conf.get(
        storage.CHECKPOINT_SETTING, None
    ) or storage.shared_folder(spark)
    uris = [*storage.materialize(spark.range(3)).inputFiles(), OutputFolder(spark).root]
    assert len(uris) > 1
    assert all(
        Path(urlparse(uri).path).is_relative_to(urlparse(shared_dir).path)
        for uri in uris
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
