"""Tests that samples and splits are exactly sized, unbiased, and determined by row IDs and seed."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, desc

from stopcast.operators import sampling
from stopcast.operators.sampling import RandomOrder, with_holdout, with_nested_samples
from stopcast.plans.scaling import holdout_train_scaled
from stopcast.plans.splits import holdout_split, nested_split, sample_fractions
from stopcast.schema import KEY, MODEL_FEATURES, ROW_ID, TARGET
from stopcast.sources.tables import create_local_table
from tests.support import to_pandas_by_row_id, impute_mean, read_csv_output, read_pandas


def make_row_ids_df(spark, n_rows):
    return spark.range(n_rows).toDF(ROW_ID)


def get_holdout_ids(df, seed):
    return {row[ROW_ID] for row in with_holdout(df, seed).where("held_out").collect()}


@settings(max_examples=8, deadline=None, database=None)
@given(
    ids=st.sets(st.integers(-(2**63), 2**63 - 1), max_size=40),
    seed=st.integers(0, 9999),
)
def test_samples_are_exactly_sized_and_nested(spark, ids, seed):
    df = create_local_table(spark, [(row_id,) for row_id in ids], "row_id long")
    sizes = range(len(ids) + 1)
    flags = df.select(array(*RandomOrder(df, seed, "test").first(*sizes))).collect()
    assert sorted(row[0] for row in flags) == sorted(
        [size > rank for size in sizes] for rank in sizes[:-1]
    )


def test_oversized_hash_buckets_are_subdivided(spark, monkeypatch):
    df = make_row_ids_df(spark, 20_000)
    expected = get_holdout_ids(df, seed=1)
    monkeypatch.setattr(sampling, "_BITS_PER_SCAN", 3)
    monkeypatch.setattr(sampling, "_LISTED_TICKETS", 10)
    assert len(expected) == 4_000
    assert get_holdout_ids(df, seed=1) == expected


def test_duplicate_ids_are_assigned_to_same_split(spark):
    df = create_local_table(spark, [(7,)] * 10, "row_id long")
    assert with_holdout(df).where("held_out").count() == 10


@pytest.mark.parametrize(("n_rows", "n_test"), [(0, 0), (1, 1), (5, 1), (11, 3)])
def test_holdout_size_is_rounded_up(spark, n_rows, n_test):
    assert len(get_holdout_ids(make_row_ids_df(spark, n_rows), seed=42)) == n_test


def test_sample_sizes_round_half_to_even(spark):
    min_percents = [
        row[1]
        for row in with_nested_samples(
            make_row_ids_df(spark, 10), [75, 5, 25]
        ).collect()
    ]
    assert [min_percents.count(percent) for percent in (5, 25, 75, None)] == [
        0,
        2,
        6,
        2,
    ]


def test_holdout_depends_on_seed_but_not_order_or_partitioning(spark):
    df = make_row_ids_df(spark, 10_000)
    holdout_ids = get_holdout_ids(df, seed=1)
    assert (
        get_holdout_ids(df.repartition(13).sortWithinPartitions(desc(ROW_ID)), seed=1)
        == holdout_ids
    )
    assert len(holdout_ids & get_holdout_ids(df, seed=2)) == pytest.approx(400, abs=80)
    for get_bucket in (lambda row_id: row_id // 1000, lambda row_id: row_id % 10):
        assert np.bincount(list(map(get_bucket, holdout_ids))) == pytest.approx(
            [200] * 10, abs=55
        )


def test_split_jobs_assign_every_visit(spark, small_tables):
    keys = read_pandas(small_tables, "stop_visits").set_index(ROW_ID).sort_index()[KEY]
    expected = {
        holdout_split: {"train": 800, "test": 200},
        nested_split: {"train": 37, "test": 13, "unsampled": 950},
        sample_fractions: {5: 50, 20: 150, 50: 300, 75: 250},
    }
    for job, sizes in expected.items():
        result = to_pandas_by_row_id(job(spark, small_tables))
        assert result[KEY].equals(keys)
        assert result.iloc[:, -1].value_counts().to_dict() == sizes


def test_generated_seed_is_saved_and_reproduces_split(spark, awkward_tables, tmp_path):
    original_split = to_pandas_by_row_id(
        holdout_split(spark, awkward_tables, tmp_path, seed=None)
    )
    _, [[seed]] = read_csv_output(tmp_path / "split_seed.csv")
    assert 0 <= int(seed) <= 9999
    assert to_pandas_by_row_id(
        holdout_split(spark, awkward_tables, seed=int(seed))
    ).equals(original_split)


def test_both_splits_are_scaled_with_training_statistics(spark, any_tables):
    result = to_pandas_by_row_id(holdout_train_scaled(spark, any_tables))
    visits = (
        read_pandas(any_tables, "stop_visits")
        .dropna(subset=TARGET)
        .set_index(ROW_ID)
        .sort_index()
    )
    assert result.index.equals(visits.index)
    assert (result.side == "test").sum() == -(-len(visits) // 5)

    train = impute_mean(visits[result.side == "train"])
    z_scores = (visits[list(MODEL_FEATURES)].astype(float) - train.mean()) / train.std(
        ddof=0
    )
    expected = z_scores.where(np.isfinite(z_scores), 0)
    np.testing.assert_allclose(result[list(MODEL_FEATURES)], expected, atol=1e-9)
