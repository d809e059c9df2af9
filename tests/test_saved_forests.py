"""Tests for scoring and explanations using a hand-built node table with deliberate defects."""

import math
from dataclasses import replace

import pytest

from stopcast.models.node_forest import NodeForest
from stopcast.plans.forests import explain_predictions, score_with_saved_forest
from stopcast.schema import KEY, MODEL_FEATURES, ROW_ID
from stopcast.sources.tables import read_table, create_local_table
from stopcast.validation import InputError
from tests.support import (
    append_part_file,
    assert_rows_equal,
    to_pandas_by_row_id,
    read_csv_output,
)

NODE_SCHEMA = (
    "node_id long, forest_id long, tree_no long, depth long, feature string, fill_value double, "
    "threshold double, left_id long, right_id long, node_value double"
)
LEAF = (None,) * 5
NODES = [
    (0, 1, 0, 0, *LEAF, 100.0),
    (1, 2, 0, 0, "latitude", 9.0, 5.0, 2, 3, 4.0),
    (2, 2, 0, 1, "Latitude", 0.0, 0.0, 4, 4, -4.0),
    (3, 2, 0, 1, "arrival_is_estimated", 0.0, 0.5, 4, 5, 6.0),
    (4, 2, 0, 2, *LEAF, 8.0),
    (5, 2, 0, 2, *LEAF, math.nan),
    (6, 2, 1, 0, "direction", 1.0, 1.0, 7, 3, 2.0),
    (7, 2, 1, 1, "direction", 1.0, 9.0, 6, 6, 1.0),
]
VISITS = [
    (1, "a", 5.0, 0, 1, 0, 0, 0),
    (2, "b", math.inf, 0, 1, 0, 0, 0),
    (3, "c", 6.0, 0, 2, 1, 0, 0),
]
EXPECTED_CONTRIBUTIONS = [
    (1, 3.0, -4.0, 0.0, -0.5, 0.0, 0.0, 0.0, -1.5),
    (2, 3.0, 1.0, 0.0, -0.5, 1.0, 0.0, 0.0, 4.5),
    (3, 3.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4.0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("saved")
    schema = f"{ROW_ID} long, {KEY} string, " + ", ".join(
        f"{name} double" for name in MODEL_FEATURES
    )
    append_part_file(
        folder, "forest_nodes", create_local_table(spark, NODES, NODE_SCHEMA).toArrow()
    )
    append_part_file(
        folder, "pending_visits", create_local_table(spark, VISITS, schema).toArrow()
    )
    return str(folder)


def test_traversal_attributes_contributions_and_stops_at_invalid_nodes(spark, folder):
    assert_rows_equal(explain_predictions(spark, folder), EXPECTED_CONTRIBUTIONS)


def test_forest_above_broadcast_limit_gives_same_contributions(spark, folder):
    forest = NodeForest.latest(read_table(spark, folder, "forest_nodes"))
    visits_df = read_table(spark, folder, "pending_visits")
    explained_df = replace(forest, max_broadcast_nodes=0).explain(visits_df)
    assert_rows_equal(
        explained_df.select(ROW_ID, "explanation.*"), EXPECTED_CONTRIBUTIONS
    )
    forest_without_roots = replace(forest, nodes=forest.nodes.where("depth > 0"))
    assert_rows_equal(
        forest_without_roots.transform(visits_df).select("raw_prediction"),
        [(None,)] * 3,
    )


def test_scores_visits_from_table_or_csv(spark, folder, tmp_path):
    expected = [(1, "a", 2, -1.5, 0), (2, "b", 2, 4.5, 4), (3, "c", 2, 4.0, 4)]
    assert_rows_equal(score_with_saved_forest(spark, folder), expected)

    path = tmp_path / "new.csv"
    path.write_text(f"{KEY},{','.join(MODEL_FEATURES)}\nאבג,6,,2,TRUE,,\n", "cp1255")
    score_with_saved_forest(spark, str(path), folder, tmp_path / "out")
    assert read_csv_output(tmp_path / "out" / "predicted_passengers_up")[1] == [
        ["אבג", "4"]
    ]
    path.write_text(f"{KEY},latitude\na,1\n")
    with pytest.raises(InputError, match="lacks these columns: longitude"):
        score_with_saved_forest(spark, str(path), folder)


def test_contributions_sum_to_predictions_on_realistic_data(spark, small_tables):
    explained = to_pandas_by_row_id(explain_predictions(spark, small_tables))
    scored = to_pandas_by_row_id(score_with_saved_forest(spark, small_tables))
    assert explained.pop("raw_prediction").equals(scored.raw_prediction)
    assert explained.sum(axis=1).tolist() == pytest.approx(
        scored.raw_prediction.tolist()
    )
