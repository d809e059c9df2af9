"""Tests for vocabulary ordering and one-hot encoding new data with a fitted vocabulary."""

import pytest
from pyspark.sql.functions import lit

from stopcast.operators import one_hot
from stopcast.operators.one_hot import Vocabulary
from stopcast.plans import features, features_sql
from stopcast.schema import TARGET
from stopcast.sources import matrices
from stopcast.sources.tables import create_local_table
from tests.support import (
    append_part_file,
    assert_matches_sql,
    assert_rows_equal,
    read_arrow,
    read_csv_output,
)

SCHEMA = "id int, n long, text string, empty string"


@pytest.fixture(scope="module")
def vocabulary(spark):
    train_df = create_local_table(
        spark, [(1, 10, "10", None), (2, 2, "2", None), (3, 2, "a.`b", None)], SCHEMA
    )
    return Vocabulary.fit(train_df, ["n", "empty", "text"])


@pytest.fixture
def new_rows(spark):
    return create_local_table(
        spark, [(1, 2, "a.`b", "x"), (2, 7, "10", None), (3, None, None, None)], SCHEMA
    )


def test_vocabulary_sorts_numbers_numerically_and_strings_by_code_point(vocabulary):
    assert vocabulary.feature_names == ["n_2", "n_10", "text_10", "text_2", "text_a.`b"]


def test_distributed_indexing_assigns_same_level_indices(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(one_hot, "BROADCAST_BYTES", 0)
    result = features.one_hot_vocabulary(spark, awkward_tables)
    assert_matches_sql(result, awkward_tables, features_sql.VOCABULARY)


def test_number_matches_only_its_exact_string_representation(spark):
    string_vocab = Vocabulary.fit(
        create_local_table(spark, [("01",), ("1",), ("x",)], "n string"), ["n"]
    )
    encoded_df = string_vocab.encode(create_local_table(spark, [(1,), (2,)], "n int"))
    assert_rows_equal(encoded_df, [(1, ["n_1"], [1]), (2, [], [])])


@pytest.mark.parametrize(
    "broadcast_bytes", [one_hot.BROADCAST_BYTES, 0], ids=["small", "large"]
)
def test_null_and_unseen_set_no_indicators(
    vocabulary, new_rows, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(one_hot, "BROADCAST_BYTES", broadcast_bytes)
    encoded_df = vocabulary.encode(new_rows)
    assert encoded_df.columns == [*new_rows.columns, "indicators", "active"]
    assert_rows_equal(
        encoded_df.select("id", "indicators", "active"),
        [(1, ["n_2", "text_a.`b"], [0, 4]), (2, ["text_10"], [2]), (3, [], [])],
    )


def test_dense_matrix_has_one_column_per_level(
    vocabulary, new_rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(matrices, "_PART_BYTES", 1)
    encoded_df = (
        vocabulary.encode(new_rows).select("id", "indicators", "active").coalesce(1)
    )
    matrices.write_matrix(encoded_df, vocabulary.feature_names, str(tmp_path))
    header, records = read_csv_output(tmp_path)
    assert header == ["id", *vocabulary.feature_names]
    assert sorted(map("".join, records)) == ["110001", "200100", "300000"]


def test_export_handles_high_cardinality_and_special_characters(spark, tmp_path):
    special_text = '${spark.app.name}, "a"\n'
    levels_df = spark.range(60_000).select("id", lit(special_text).alias("text"))
    vocabulary = Vocabulary.fit(levels_df, ["id", "text"])
    encoded_df = vocabulary.encode(levels_df.filter("id = 59998")).select(
        "indicators", "active", "text"
    )
    assert (
        matrices.write_matrix(encoded_df, vocabulary.feature_names, str(tmp_path))
        == 60_002
    )
    header, (record,) = read_csv_output(tmp_path)
    nonzero = {
        name: cell for name, cell in zip(header, record, strict=True) if cell != "0"
    }
    assert nonzero == {
        "id_59998": "1",
        f"text_{special_text}": "1",
        "text": special_text,
    }


def test_saved_vocabulary_encodes_new_visits_without_training_data(
    spark, awkward_tables, tmp_path
):
    train_df = features.prepare_train(spark, awkward_tables, tmp_path / "out")
    append_part_file(
        tmp_path / "new", "pending_visits", read_arrow(awkward_tables, "pending_visits")
    )
    test_df = features.prepare_test(
        spark, tmp_path / "new", str(tmp_path / "out" / "vocabulary")
    )
    assert test_df.dtypes == train_df.drop(TARGET).dtypes
    assert_matches_sql(test_df, awkward_tables, features_sql.TEST_TABLE)
