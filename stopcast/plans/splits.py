"""Jobs that create reproducible samples and train/test splits of exact sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast.operators.sampling import (
    DEFAULT_SEED,
    generate_seeds,
    holdout_side,
    with_holdout,
    with_nested_samples,
    with_sampled_split,
)
from stopcast.schema import KEY, ROW_ID
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.tables import PAST_VISITS, read_table

SAMPLE_PERCENTS = (5, 20, 50, 75)
EXPERIMENT_SEED = 30


def with_experiment_split(visits: DataFrame, seed: int = EXPERIMENT_SEED) -> DataFrame:
    """Add a ``side`` column that splits a 5 percent sample 75/25 for quick experiments."""
    return with_sampled_split(visits, seed, sample_percent=5, train_percent=75)


def sample_fractions(
    spark: SparkSession, tables: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw nested samples of exactly 5, 20, 50 and 75 percent of the visits.

    Each sample is a subset of the next, so comparisons reflect sample size rather than sampling
    noise. ``smallest_percent`` is the smallest sample containing the visit, or null if unsampled.
    """
    visits = read_table(spark, tables, PAST_VISITS).select(ROW_ID, KEY)
    return with_nested_samples(visits, SAMPLE_PERCENTS, seed)


def holdout_split(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    seed: int | None = DEFAULT_SEED,
) -> DataFrame:
    """Split the visits into exactly 80 percent for training and 20 percent for testing.

    Returns one row per visit with ``side`` as ``train`` or ``test``. The test size is rounded up.

    If ``seed`` is ``None``, a random seed is generated, logged and written to ``split_seed.csv``.
    """
    if seed is None:
        (seed,) = generate_seeds(1)
        OutputFolder(spark, output_dir).report("split_seed", ["split_seed"], [[seed]])
    visits = read_table(spark, tables, PAST_VISITS)
    return with_holdout(visits, seed).select(ROW_ID, KEY, holdout_side())


def nested_split(
    spark: SparkSession, tables: str, seed: int = EXPERIMENT_SEED
) -> DataFrame:
    """Sample exactly 5 percent of the visits for quick experiments and split the sample 75/25.

    Returns one row per visit with ``side`` as ``train``, ``test`` or ``unsampled``. The assignment
    matches ``export_training_set`` for the same seed.
    """
    return with_experiment_split(
        read_table(spark, tables, PAST_VISITS).select(ROW_ID, KEY), seed
    )
