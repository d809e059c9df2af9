"""Physical plan tests for column pruning, predicate pushdown and shuffles."""

import re
from pathlib import Path

import pytest

from stopcast.operators.cleaning import count_copies
from stopcast.operators.labels import current_reports, winning_counts
from stopcast.plans import conversion, evaluation, features, linear, scaling, splits
from stopcast.schema import KEY, ROW_ID, TARGET
from stopcast.sources import tables as table_source
from stopcast.sources.storage import input_size
from stopcast.sources.tables import (
    COUNTS,
    PAST_VISITS,
    PENDING_VISITS,
    read_table,
    spread,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(monkeypatch):
    """Treat every table as large enough for full parallelism without repartitioning."""
    monkeypatch.setattr(table_source, "_ROW_GROUP_BYTES", 0)


@pytest.mark.parametrize(
    "job",
    [
        conversion.coerce_numeric,
        features.prepare_features,
        features.prepare_test,
        features.one_hot_sparse,
        scaling.standardize,
        splits.holdout_split,
        splits.sample_fractions,
    ],
    ids=lambda job: job.__name__,
)
def test_job_uses_only_native_narrow_transforms(
    spark, small_tables, as_if_large, plan_of, job
):
    plan = plan_of(job(spark, small_tables))
    assert not re.search(
        r"\b(Exchange|Sort|Window)\b|Python|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (splits.holdout_split, {ROW_ID, KEY}),
        (linear.hour_curve_by_cluster, {"cluster", "arrival_time", TARGET}),
        (
            features.arrival_hour_features,
            {ROW_ID, "arrival_time", "arrival_is_estimated"},
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, small_tables, plan_of, job, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(job(spark, small_tables))
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_null_label_filter_is_pushed_down(spark, small_tables, plan_of):
    plan = plan_of(evaluation.worst_stations(spark, small_tables))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert f"IsNotNull({TARGET})" in pushed_filters
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (count_copies, PAST_VISITS),
        (winning_counts, COUNTS),
        (current_reports, PENDING_VISITS),
    ],
)
def test_partial_aggregation_runs_before_shuffle(
    spark, small_tables, plan_of, operator, table
):
    plan = plan_of(operator(read_table(spark, small_tables, table)), "simple")
    (exchange_child,) = re.findall(r"Exchange .*\n(.*)", plan)
    assert "partial_" in exchange_child


def test_only_small_tables_are_repartitioned(spark, small_tables, monkeypatch):
    visits_df = read_table(spark, small_tables, PAST_VISITS)
    n_files, n_bytes = input_size(visits_df.select(ROW_ID))
    assert (n_files, n_bytes) == (
        1,
        Path(small_tables, f"{PAST_VISITS}.parquet").stat().st_size,
    )
    assert (
        spread(visits_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )

    monkeypatch.setattr(table_source, "_ROW_GROUP_BYTES", 1)
    assert spread(visits_df) is visits_df
