"""Decision stumps: exact search for each feature's best threshold over all its distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct

from stopcast.functions.sql_text import double
from stopcast.operators.columns import cells
from stopcast.operators.labels import filter_labelled
from stopcast.operators.ordering import with_running_totals
from stopcast.operators.scaling import Scaler
from stopcast.schema import TARGET

# Gains within this relative tolerance of the best are ties, resolved by the lowest threshold.
_TIE_TOLERANCE = 1e-9


def find_best_thresholds(
    df: DataFrame, features: Sequence[str], learning_rate: float, l2: float
) -> DataFrame:
    """Return the first split that gradient boosting would make on each mean-imputed feature alone.

    Constant features are omitted. Distinct values are sorted and summed across partitions,
    so there is no limit on a feature's cardinality.
    """
    df = filter_labelled(df)
    scaler = Scaler.fit(df, [*features, TARGET])
    n_rows = scaler.stats[TARGET].n_rows
    mean = double(scaler.stats[TARGET].mean or 0)
    value_stats = (
        cells(scaler.fill(df), features, keep=[TARGET])
        .groupBy(col("column_name").alias("feature"), col("value").alias("threshold"))
        .agg(count("*").alias("n_rows"), F.sum(TARGET).alias("total"))
    )
    left_totals = {"n_left": col("n_rows"), "left_total": col("total")}
    # Residuals sum to zero, so the right sum is the negated left sum and the parent's score is 0.
    residual = f"(left_total - n_left * {mean})"
    left_step = f"try_divide({residual}, n_left + {double(l2)})"
    right_step = f"try_divide({residual}, n_right + {double(l2)})"
    candidates = (
        with_running_totals(value_stats, ["threshold"], left_totals, per=["feature"])
        .withColumn("n_right", n_rows - col("n_left"))
        .filter("n_right > 0")
        .selectExpr(
            "feature",
            "threshold",
            f"{residual} * ({left_step} + {right_step}) AS gain",
            "n_left",
            "n_right",
            f"{mean} + {double(learning_rate)} * {left_step} AS left_value",
            f"{mean} - {double(learning_rate)} * {right_step} AS right_value",
        )
    )
    best_gains = candidates.groupBy("feature").agg(F.max("gain").alias("best_gain"))
    return (
        candidates.join(broadcast(best_gains), "feature")
        .filter(col("gain") >= col("best_gain") * (1 - _TIE_TOLERANCE))
        .groupBy("feature")
        .agg(F.min(struct(*candidates.columns[1:])).alias("lowest"))
        .select("feature", "lowest.*")
    )
