"""Append-only streaming jobs for file ingestion, visit cleaning and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, zeroifnull
from pyspark.sql.types import StructType

from stopcast.functions.times import clock_hour
from stopcast.models.base import score
from stopcast.models.forest import RandomForest
from stopcast.models.forest_model import is_saved, load_forest
from stopcast.models.presets import DEPTH10_FOREST
from stopcast.operators.cleaning import drop_incomplete
from stopcast.operators.columns import keep_columns
from stopcast.operators.features import drop_invalid_times
from stopcast.plans.training import fit_on_past_visits
from stopcast.schema import KEY, PREDICTION, ROW_ID, TARGET, UNLABELLED_COLUMNS
from stopcast.sources import deliveries
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.tables import DELIVERIES, PENDING_VISITS
from stopcast.streaming.distinct import deduplicate_stream, deduplicate_deliveries
from stopcast.streaming.runner import (
    append_batch,
    run_foreach_batch,
    quarantine_batch,
    read_output_table,
    stream_table,
)

_FILE_COLUMNS = ("file_id", "file_name")


def stream_ingest_files(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each delivered file once and return a summary of the loaded data per bus line.

    A delivery with the same name and content as an earlier one is skipped, however late it arrives.

    Typed records are written to the ``visits`` table, and those with extra fields to ``quarantine``.
    """
    output = OutputFolder(spark, output_dir)
    files_df = deliveries.with_encoding(
        deduplicate_deliveries(stream_table(spark, tables, DELIVERIES))
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with deliveries.visits_and_rejects(batch_df, _FILE_COLUMNS) as (
            visits_df,
            rejected_df,
        ):
            quarantine_batch(rejected_df, output, batch_id)
            append_batch(visits_df, output, "visits", batch_id)

    run_foreach_batch(files_df, output, ingest_batch)
    read_schema = StructType.fromDDL(f"file_id bigint, line_id bigint, {TARGET} bigint")
    return (
        read_output_table(output, "visits", read_schema)
        .groupBy("line_id")
        .agg(
            count_distinct("file_id").alias("n_files"),
            count("*").alias("n_records"),
            count(TARGET).alias("n_labelled"),
            zeroifnull(F.sum(TARGET)).alias("boardings"),
        )
    )


def stream_clean_visits(
    spark: SparkSession, tables: str, output_dir: str | None = None
) -> DataFrame:
    """Append complete, deduplicated visits with valid times to the ``clean_visits`` table.

    A report that matches an earlier one in every visit column is dropped, however late it arrives.
    A revision differs in at least one value, so it is kept alongside the original.
    """
    output = OutputFolder(spark, output_dir)
    visits_df = keep_columns(
        stream_table(spark, tables, PENDING_VISITS), UNLABELLED_COLUMNS
    )
    clean_df = deduplicate_stream(drop_invalid_times(drop_incomplete(visits_df)))
    clean_df = clean_df.withColumn("arrival_hour", clock_hour("arrival_time"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, output, "clean_visits", batch_id)

    run_foreach_batch(clean_df, output, write_batch, mode="update")
    return read_output_table(output, "clean_visits", clean_df.schema)


def stream_score_visits(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    forest: RandomForest = DEPTH10_FOREST,
) -> DataFrame:
    """Append a prediction for every reported visit to the ``predictions`` table.

    Late and duplicate reports are also scored.

    The first run trains the forest and saves it as ``model``; later runs reuse it.
    """
    output = OutputFolder(spark, output_dir)
    if not is_saved(spark, output.path("model")):
        fit_on_past_visits(spark, tables, forest).save(spark, output.path("model"))
    model = load_forest(spark, output.path("model"))
    visits_df = stream_table(spark, tables, PENDING_VISITS, spread_by=ROW_ID)
    schema = StructType(list(visits_df.select(ROW_ID, KEY).schema)).add(
        PREDICTION, "long"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            score(model, batch_df).select(schema.names), output, "predictions", batch_id
        )

    run_foreach_batch(visits_df, output, score_batch)
    return read_output_table(output, "predictions", schema)
