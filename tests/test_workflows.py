"""End-to-end tests with production settings: row counts, accuracy, output files and errors."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from stopcast.models.forest import RandomForest
from stopcast.models.linear import LeastSquares
from stopcast.plans import features, workflows
from stopcast.plans.conversion import coerce_float32
from stopcast.plans.conversion_sql import VISITS_AS_DOUBLES
from stopcast.plans.export import export_training_set
from stopcast.plans.features_sql import TRAINING_TABLE
from stopcast.schema import (
    CATEGORY_COLUMNS,
    KEY,
    LOAD,
    PREDICTION,
    PRODUCTS,
    ROW_ID,
    TARGET,
    TEXT_COLUMNS,
    VISIT_COLUMNS,
)
from stopcast.validation import InputError
from tests import awkward, plain_csv
from tests.support import (
    append_part_file,
    assert_beats_median_baseline,
    assert_predictions_written,
    to_pandas_by_row_id,
    mean_absolute_error,
    read_arrow,
    read_csv_output,
    read_pandas,
    run_sql,
    with_column,
)

SMALL_FOREST = RandomForest(n_trees=5, depth=6)


def read_visits_as_doubles(tables_dir):
    return (
        run_sql(tables_dir, VISITS_AS_DOUBLES)
        .to_pandas()
        .set_index(ROW_ID)
        .sort_index()
    )


def assert_holdout_is_predicted(result, visits, column=PREDICTION):
    assert result[KEY].equals(visits[KEY])
    assert result.held_out.sum() == math.ceil(len(visits) / 5)
    assert result[column].notna().equals(result.held_out)
    assert result[column].min() >= 0
    assert_beats_median_baseline(result[column], visits[TARGET])


def assert_load_is_top_feature(path):
    importances = pd.read_csv(path)
    assert importances.feature[0] == LOAD
    assert set(PRODUCTS) < set(importances.feature)
    assert importances.importance.is_monotonic_decreasing
    assert importances.importance.sum() == pytest.approx(1)


def test_predict_boardings(spark, tables, tmp_path):
    result = to_pandas_by_row_id(workflows.predict_boardings(spark, tables, tmp_path))
    visits = (
        read_pandas(tables, "stop_visits")
        .dropna(subset=TARGET)
        .set_index(ROW_ID)
        .sort_index()
    )
    assert_holdout_is_predicted(result, visits)
    assert_predictions_written(tmp_path / "predicted_passengers_up", result)

    errors = (result[PREDICTION] - visits[TARGET]).dropna()
    metrics = pd.read_csv(tmp_path / "metrics.csv").iloc[0]
    assert (metrics.mae, metrics.rmse) == pytest.approx(
        (errors.abs().mean(), (errors**2).mean() ** 0.5)
    )


def test_holdout_targets_do_not_leak_into_training(spark, awkward_tables, tmp_path):
    visits = read_arrow(awkward_tables, "stop_visits")
    append_part_file(tmp_path / "true", "stop_visits", visits)
    before = to_pandas_by_row_id(workflows.predict_boardings(spark, tmp_path / "true"))
    holdout_mask = pc.is_in(visits[ROW_ID], pa.array(before.index[before.held_out]))
    altered = with_column(visits, TARGET, pc.if_else(holdout_mask, 500, visits[TARGET]))
    append_part_file(tmp_path / "altered", "stop_visits", altered)
    assert to_pandas_by_row_id(
        workflows.predict_boardings(spark, tmp_path / "altered")
    ).equals(before)


def test_predict_all_numeric(spark, any_tables, tmp_path):
    ids = ["file_id", "record_no"]
    result = (
        workflows.predict_all_numeric(spark, any_tables, tmp_path).toArrow().to_pandas()
    )
    records = [
        (file["file_id"], *record)
        for file in read_arrow(any_tables, "schedule_files").to_pylist()
        for record in plain_csv.parse_typed_records(file["file_bytes"])
    ]
    visits = pd.DataFrame(records, columns=[*ids, *VISIT_COLUMNS])
    assert_holdout_is_predicted(
        *(table.set_index(ids).sort_index() for table in (result, visits))
    )
    assert_predictions_written(
        tmp_path / "predicted_passengers_up_random_forest", result
    )
    assert_load_is_top_feature(tmp_path / "importances.csv")


def test_predict_tuned(spark, tables, tmp_path):
    result = to_pandas_by_row_id(
        workflows.predict_tuned(spark, tables, tmp_path, seed=7)
    )
    assert set(result.split_seed) == {7}
    assert_holdout_is_predicted(result, read_visits_as_doubles(tables))
    assert_predictions_written(
        tmp_path / "predicted_passengers_up_best_random_forest", result
    )
    assert_load_is_top_feature(tmp_path / "importances.csv")


def test_random_split_is_reproducible_from_reported_seed(spark, awkward_tables):
    result = to_pandas_by_row_id(workflows.predict_tuned(spark, awkward_tables))
    (seed,) = result.split_seed.unique().tolist()
    assert 0 <= seed <= 9999
    assert to_pandas_by_row_id(
        workflows.predict_tuned(spark, awkward_tables, seed=seed)
    ).equals(result)


def test_id_columns_and_unlabelled_visits_can_be_excluded(
    spark, awkward_tables, tmp_path
):
    options = {"exclude": ["trip_id"], "missing_target": "drop", "forest": SMALL_FOREST}
    result = to_pandas_by_row_id(
        workflows.predict_tuned(spark, awkward_tables, tmp_path, **options)
    )
    assert result.index.equals(
        read_visits_as_doubles(awkward_tables).dropna(subset=TARGET).index
    )
    features_used = set(pd.read_csv(tmp_path / "importances.csv").feature)
    assert features_used & {"trip_id", "line_id"} == {"line_id"}
    with pytest.raises(InputError, match="must be mean or drop"):
        workflows.predict_tuned(spark, awkward_tables, missing_target="median")


def test_compare_models(spark, tables, tmp_path):
    result = to_pandas_by_row_id(workflows.compare_models(spark, tables, tmp_path))
    numeric_visits = read_visits_as_doubles(tables)
    correlations = numeric_visits.drop(columns=KEY).corr()[TARGET].drop(TARGET)
    assert set(result.features) == {
        ",".join(correlations.index[correlations.abs() > 0.1])
    }

    y_true = numeric_visits[TARGET].fillna(numeric_visits[TARGET].mean())
    maes = {
        name: mean_absolute_error(result[name], y_true)
        for name in workflows.CANDIDATE_MODELS
    }
    best_model = min(maes, key=maes.get)
    assert set(result.best_model) == {best_model}
    for name in maes:
        assert_holdout_is_predicted(result, numeric_visits, name)
    metrics = pd.read_csv(tmp_path / "metrics.csv", index_col="model")
    assert metrics.mae.to_dict() == pytest.approx(maes)
    assert_predictions_written(
        tmp_path / f"predicted_passengers_up_{best_model}", result, best_model
    )
    assert len(read_csv_output(tmp_path / "correlations.csv")[1]) == 22 * 22


def test_rerun_clears_previous_best_model_predictions(spark, awkward_tables, tmp_path):
    for names in (["first", "second"], ["second", "first"]):
        learners = dict.fromkeys(names, LeastSquares())
        workflows.compare_models(spark, awkward_tables, tmp_path, learners=learners)
    assert read_csv_output(tmp_path / "predicted_passengers_up_second")[1]
    assert not read_csv_output(tmp_path / "predicted_passengers_up_first")[1]


def test_compare_models_rejects_empty_selection_or_constant_target(
    spark, awkward_tables, tmp_path
):
    with pytest.raises(InputError, match="no feature is selected"):
        workflows.compare_models(spark, awkward_tables, threshold=1.5)
    raw = read_arrow(awkward_tables, "raw_visits")
    append_part_file(
        tmp_path, "raw_visits", with_column(raw, TARGET, pa.array(["3"] * len(raw)))
    )
    with pytest.raises(InputError, match="passengers_up is constant"):
        workflows.compare_models(spark, tmp_path)


def test_learning_curve(spark, tables, tmp_path):
    curve = workflows.learning_curve(
        spark, tables, tmp_path, split_seeds=[4, 3, 2, 1]
    ).collect()
    assert [row[:4] for row in curve] == [
        (5, 200, 40, 4),
        (20, 800, 160, 3),
        (50, 2000, 400, 2),
        (75, 3000, 600, 1),
    ]
    for row in curve:
        feature_names, importances = zip(*row.importances, strict=True)
        assert {*PRODUCTS, "export_version"} < set(feature_names)
        assert set(feature_names).isdisjoint(
            [*TEXT_COLUMNS, "vehicle_code", TARGET, ROW_ID]
        )
        assert list(importances) == sorted(importances, reverse=True)
        assert sum(importances) == pytest.approx(1)
        assert row.output_name == f"predicted_passengers_up_random_forest_{row.percent}"
        assert len(read_csv_output(tmp_path / row.output_name)[1]) == row.test_rows
    y_true = read_visits_as_doubles(tables)[TARGET]
    assert curve[-1].mae <= 0.8 * (y_true - y_true.median()).abs().mean()


def test_export_training_set(spark, any_tables, tmp_path):
    result = to_pandas_by_row_id(export_training_set(spark, any_tables, tmp_path))
    visits = read_arrow(any_tables, "stop_visits")
    role_counts = result.role.value_counts()
    n_sampled = len(visits) // 20
    assert len(result) == len(visits)
    assert (role_counts.unsampled, role_counts.test) == (
        len(visits) - n_sampled,
        n_sampled - 3 * n_sampled // 4,
    )

    train_ids = pa.array(result.index[result.role.isin(["exported", "dropped"])])
    train = visits.filter(pc.is_in(visits[ROW_ID], train_ids))
    append_part_file(tmp_path / "train", "stop_visits", train)
    expected = (
        run_sql(tmp_path / "train", TRAINING_TABLE)
        .to_pandas()
        .set_index(ROW_ID)
        .sort_index()
    )
    assert (
        result.indicators.dropna().map(list).to_dict()
        == expected.indicators.map(list).to_dict()
    )
    assert result.arrival_hour.dropna().to_dict() == expected.arrival_hour.to_dict()
    assert result.index[result.role == "exported"].equals(expected.index)

    complete_rows = (
        train.drop_null().to_pandas().replace([np.inf, -np.inf], np.nan).dropna()
    )
    levels = [
        f"{name}_{level}"
        for name in CATEGORY_COLUMNS
        for level in sorted(set(complete_rows[name]))
    ]
    base_cols = list(expected.columns[:7])
    hour_cols = ["arrival_hour", "arrival_hour^2", "arrival_hour^3"]
    header, records = read_csv_output(tmp_path / "train_X")
    assert header == [*base_cols, *levels, *hour_cols]
    assert set(result.export_width) == {len(header)}
    expected_matrix = [
        [*row[:7], *(int(level in set(row.indicators)) for level in levels), *row[8:11]]
        for row in expected.itertuples(index=False)
    ]
    assert sorted(records) == sorted(
        list(map(str, values)) for values in expected_matrix
    )
    test_header, test_records = read_csv_output(tmp_path / "test_X")
    assert (test_header, len(test_records)) == (header, role_counts.test)


@pytest.mark.parametrize(
    ("job", "encoding", "options"),
    [
        (workflows.predict_boardings, "cp1255", {"learner": SMALL_FOREST}),
        (workflows.predict_all_numeric, "utf-16", {"forest": SMALL_FOREST}),
        (workflows.predict_tuned, "cp1255", {"forest": SMALL_FOREST}),
        (workflows.compare_models, "utf-8-sig", {"learners": {"forest": SMALL_FOREST}}),
        (workflows.learning_curve, "utf-8", {"forest": SMALL_FOREST}),
        (export_training_set, "cp1252", {}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_accepts_csv_input_and_preserves_non_ascii_text(
    spark, tmp_path, job, encoding, options
):
    word = "Café" if encoding == "cp1252" else "תחנה"
    rng = random.Random(0)
    visits = [
        {**awkward.to_raw_record(rng, v), KEY: word, "cluster": word}
        for v in awkward.visits(200, 5)
    ]
    (tmp_path / "visits.csv").write_bytes(
        awkward.to_csv_text(VISIT_COLUMNS, visits).encode(encoding, "replace")
    )
    assert job(spark, tmp_path / "visits.csv", tmp_path / "out", **options).count()
    assert any(
        word in part.read_text("utf-8") for part in (tmp_path / "out").glob("*/*.csv")
    )


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (workflows.predict_boardings, "stop_visits", "latitude"),
        (workflows.predict_boardings, "stop_visits", TARGET),
        (workflows.predict_tuned, "raw_visits", "station_index"),
        (workflows.compare_models, "raw_visits", KEY),
        (workflows.learning_curve, "raw_visits", "cluster"),
        (export_training_set, "stop_visits", "trip_id"),
        (features.prepare_features, "stop_visits", "station_name"),
        (features.prepare_features, "stop_visits", "line_id"),
        (features.prepare_train, "stop_visits", "door_closing_time"),
        (coerce_float32, "raw_visits", "part"),
    ],
)
def test_missing_column_raises_input_error(
    spark, awkward_tables, tmp_path, job, table, column
):
    append_part_file(
        tmp_path, table, read_arrow(awkward_tables, table).drop_columns(column)
    )
    with pytest.raises(InputError, match=f"lacks these columns: {column}"):
        job(spark, tmp_path)
