"""Streaming jobs that upsert into an output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from stopcast.cluster import cached
from stopcast.models.base import score
from stopcast.operators.joins import join_lookup
from stopcast.operators.labels import COUNT_ORDER, current_reports, winning_counts
from stopcast.schema import KEY, PREDICTION, ROW_ID, TARGET
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.segmented import SEGMENT
from stopcast.sources.tables import COUNTS, PENDING_VISITS, read_table
from stopcast.streaming.distinct import deduplicate_stream
from stopcast.streaming.fitted import load_or_fit_baseline
from stopcast.streaming.merging import MergedTable, SegmentPartitioner
from stopcast.streaming.runner import run_foreach_batch, quarantine_batch, stream_table

_COUNT_COLUMNS = (*COUNT_ORDER, TARGET)


def upsert_predictions(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    segments: SegmentPartitioner = SegmentPartitioner(),
) -> DataFrame:
    """Upsert the baseline prediction for each visit key's latest report into ``predictions``.

    A late-arriving older report never overwrites a newer one, so the result does not depend on
    arrival order.

    Only segments whose key range overlaps the batch's are scanned, so old segments are pruned as
    long as keys increase over time.

    Reports with a null key are written to the ``quarantine`` table.
    """
    output = OutputFolder(spark, output_dir)
    scored_df = score(
        load_or_fit_baseline(tables, output),
        stream_table(spark, tables, PENDING_VISITS),
    )
    columns = [KEY, ROW_ID, "reported_at", PREDICTION]
    table = MergedTable(output, "predictions", scored_df.select(columns).schema, KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_batch(batch_df.filter(col(KEY).isNull()), output, batch_id)
        reports_df = current_reports(batch_df.select(columns))
        # A key stays in the segment it was first written to. The semi join lets Spark look up the
        # keys of a small batch without shuffling the existing keys.
        existing_df = table.read(table.segments_for(batch_df)).select(KEY, SEGMENT)
        segment_lookup_df = existing_df.join(reports_df, KEY, "left_semi")
        updates_df = reports_df.join(segment_lookup_df, KEY, "left").withColumn(
            SEGMENT, coalesce(SEGMENT, segments.of_row())
        )
        with cached(updates_df):
            table.merge(
                batch_id,
                updates_df,
                lambda old, new: current_reports(old.unionByName(new)),
            )

    run_foreach_batch(scored_df, output, upsert_batch)
    return table.read().select(columns)


def _merge_latest_counts(visits: DataFrame, winners: DataFrame) -> DataFrame:
    """Keep the later of each visit's existing and incoming counts, and increment ``n_counts``."""
    incoming_df = winners.select(
        ROW_ID, struct(*_COUNT_COLUMNS).alias("offered"), "n_new"
    )
    latest_count = greatest(struct(*_COUNT_COLUMNS), "offered")
    return visits.join(incoming_df, ROW_ID, "left").withColumns(
        {
            **{name: latest_count[name] for name in _COUNT_COLUMNS},
            "n_counts": col("n_counts") + zeroifnull("n_new"),
        }
    )


def _find_invalid_counts(counts_df: DataFrame, visits: DataFrame) -> DataFrame:
    """Return counts with a null target or no matching visit, with a ``reason`` column."""
    joined_df = join_lookup(
        counts_df, visits.select(ROW_ID, lit(True).alias("known")), ROW_ID, "left"
    )
    reason = when(col(TARGET).isNull(), "no_figure").when(
        col("known").isNull(), "no_visit"
    )
    return joined_df.select(*counts_df.columns, reason.alias("reason")).dropna(
        subset=["reason"]
    )


def merge_late_counts(
    spark: SparkSession,
    tables: str,
    output_dir: str | None = None,
    segments: SegmentPartitioner = SegmentPartitioner(),
) -> DataFrame:
    """Merge late and revised counts into the ``visits`` table to produce labelled training data.

    Each visit keeps its latest count, regardless of arrival order. ``n_counts`` is the number of
    distinct count records received for the visit.

    The first run initializes the table from the pending visits. Counts with a null target or no
    matching visit are written to the ``quarantine`` table.
    """
    output = OutputFolder(spark, output_dir)
    counts_df = deduplicate_stream(stream_table(spark, tables, COUNTS))
    null_cols = {
        name: lit(None).cast(counts_df.schema[name].dataType) for name in _COUNT_COLUMNS
    }
    visits_df = read_table(spark, tables, PENDING_VISITS).withColumns(
        {**null_cols, "n_counts": lit(0).cast("long")}
    )
    table = MergedTable(output, "visits", visits_df.schema)
    table.create_once(visits_df.withColumn(SEGMENT, segments.of_row()))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            latest_counts_df = winning_counts(batch_df, count("*").alias("n_new"))
            updates_df = latest_counts_df.withColumn(SEGMENT, segments.of_row())
            merged_df = table.merge(batch_id, updates_df, _merge_latest_counts)
            quarantine_batch(
                _find_invalid_counts(batch_df, merged_df), output, batch_id
            )

    run_foreach_batch(counts_df, output, merge_batch, mode="update")
    return table.read().select(
        ROW_ID, KEY, TARGET, "count_id", "counted_at", "n_counts"
    )
