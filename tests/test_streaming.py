"""Tests that streaming output is unaffected by micro-batch boundaries, failures and restarts."""

import os
from collections import defaultdict
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from stopcast.models.base import score
from stopcast.models.forest_model import ForestLimits, load_forest
from stopcast.models.presets import DEPTH10_FOREST
from stopcast.schema import (
    KEY,
    PREDICTION,
    ROW_ID,
    TARGET,
    UNLABELLED_COLUMNS,
    VISIT_COLUMNS,
)
from stopcast.sources import storage
from stopcast.sources.inputs import load_visits
from stopcast.sources.outputs import OutputFolder
from stopcast.sources.segmented import SEGMENT, Manifest, read_segmented, side_path
from stopcast.sources.tables import (
    COUNTS,
    DELIVERIES,
    PAST_VISITS,
    PENDING_VISITS,
    read_table,
)
from stopcast.streaming import (
    feeds,
    feeds_sql,
    merging,
    monitoring,
    monitoring_sql,
    runner,
    upserts,
    upserts_sql,
)
from tests import awkward, plain_csv
from tests.support import (
    append_part_file,
    assert_beats_median_baseline,
    assert_matches_sql,
    assert_rows_equal,
    to_pandas_by_row_id,
    latest_counts,
    read_arrow,
    collect_rows,
    run_sql,
)

SEGMENTS = merging.SegmentPartitioner(span=400, count=4)
upsert_predictions = partial(upserts.upsert_predictions, segments=SEGMENTS)
merge_late_counts = partial(upserts.merge_late_counts, segments=SEGMENTS)
stream_daily_errors = partial(monitoring.stream_daily_errors, segments=SEGMENTS)

# Each entry is (job, reference SQL, source tables in part-file arrival order).
MERGES = {
    "predictions": (
        upsert_predictions,
        upserts_sql.CURRENT_PREDICTIONS,
        [PENDING_VISITS] * 2,
    ),
    "visits": (merge_late_counts, upserts_sql.COUNTED_VISITS, [COUNTS] * 2),
    "matches": (
        stream_daily_errors,
        monitoring_sql.DAILY_ERRORS,
        [COUNTS, PENDING_VISITS, COUNTS],
    ),
}
STREAMS = {
    **MERGES,
    "clean": (
        feeds.stream_clean_visits,
        feeds_sql.CLEAN_NEW_VISITS,
        [PENDING_VISITS] * 2,
    ),
    "shift": (
        monitoring.stream_feature_shift,
        monitoring_sql.FEATURE_SHIFT,
        [PENDING_VISITS] * 2,
    ),
}


def simulate_file_arrivals(input_dir, arrival_order):
    """Write the edge-case tables, yielding after each part file listed in ``arrival_order``."""
    parts = {}
    for name, table in awkward.build_tables().items():
        parts[name] = awkward.split_table(table, arrival_order.count(name))
        append_part_file(
            input_dir, name, table.slice(0, 0) if name in arrival_order else table
        )
    for name in arrival_order:
        append_part_file(input_dir, name, parts[name].pop())
        yield


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just before the batch committed."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_after_restart_and_replay(spark, tmp_path, name):
    job, sql, arrival_order = STREAMS[name]
    for _ in simulate_file_arrivals(tmp_path / "in", arrival_order):
        job(spark, tmp_path / "in", tmp_path / "out")
        delete_last_commit(tmp_path / "out")
    assert_matches_sql(
        job(spark, tmp_path / "in", tmp_path / "out"), tmp_path / "in", sql
    )


@pytest.mark.parametrize("name", STREAMS)
def test_backlog_is_processed_in_multiple_batches(
    spark, awkward_tables, tmp_path, monkeypatch, name
):
    job, sql, _ = STREAMS[name]
    monkeypatch.setattr(runner, "_BATCH_BYTES_PER_SLOT", 1)
    assert_matches_sql(job(spark, awkward_tables, tmp_path), awkward_tables, sql)
    assert (tmp_path / "checkpoint" / "commits" / "2").exists()


@pytest.mark.parametrize("table", MERGES)
def test_interrupted_merge_completes_on_restart(spark, tmp_path, monkeypatch, table):
    job, sql, arrival_order = MERGES[table]
    arrivals = simulate_file_arrivals(tmp_path / "in", arrival_order)
    next(arrivals)
    job(spark, tmp_path / "in", tmp_path / "out")
    hashes_before = collect_rows(
        read_segmented(spark, tmp_path / "out" / table).selectExpr("hash(*)")
    )
    list(arrivals)

    def delete_segment_and_fail(manifest, _, path):
        for part in Path(side_path(path, 1, manifest.sides[1])).glob("*.parquet"):
            part.unlink()
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(Manifest, "publish", delete_segment_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(spark, tmp_path / "in", tmp_path / "out")
    assert_rows_equal(
        read_segmented(spark, tmp_path / "out" / table).selectExpr("hash(*)"),
        hashes_before,
    )
    assert_matches_sql(
        job(spark, tmp_path / "in", tmp_path / "out"), tmp_path / "in", sql
    )


def test_late_file_is_processed_regardless_of_modification_time(spark, tmp_path):
    job, sql, arrival_order = STREAMS["shift"]
    arrivals = simulate_file_arrivals(tmp_path / "in", arrival_order)
    next(arrivals)
    job(spark, tmp_path / "in", tmp_path / "out")
    next(arrivals)
    os.utime(max((tmp_path / "in" / f"{PENDING_VISITS}.parquet").iterdir()), (1e9, 1e9))
    assert_matches_sql(
        job(spark, tmp_path / "in", tmp_path / "out"), tmp_path / "in", sql
    )


def test_batch_can_span_many_segments(spark, awkward_tables, tmp_path):
    result = merge_late_counts(
        spark, awkward_tables, tmp_path, segments=merging.SegmentPartitioner(100, 9)
    )
    assert_matches_sql(result, awkward_tables, upserts_sql.COUNTED_VISITS)
    assert len(list((tmp_path / "visits").rglob("segment=*"))) == 9


def test_merge_rewrites_only_affected_segments(spark, tmp_path):
    tables = awkward.build_tables()
    is_recent = pc.field(ROW_ID).isin(range(400, 800))
    append_part_file(tmp_path / "in", PENDING_VISITS, tables[PENDING_VISITS])
    files_per_run = []
    for predicate in (~is_recent, is_recent):
        append_part_file(tmp_path / "in", COUNTS, tables[COUNTS].filter(predicate))
        merge_late_counts(spark, tmp_path / "in", tmp_path / "out")
        files_per_run.append(set((tmp_path / "out" / "visits").rglob("*.parquet")))
    assert {file.parents[1].name for file in files_per_run[0] ^ files_per_run[1]} == {
        "segment=1"
    }


def test_inserting_new_keys_does_not_read_or_rewrite_existing_segments(spark, tmp_path):
    def make_reports_df(start_id):
        df = spark.range(start_id, start_id + 400).selectExpr(
            f"id AS {ROW_ID}", f"string(id) AS {KEY}"
        )
        return df.withColumn(SEGMENT, merging.SegmentPartitioner(span=400).of_row())

    schema = make_reports_df(0).drop(SEGMENT).schema
    for batch_id, start_id in enumerate([2000, 2400, 2800]):
        table = merging.MergedTable(
            OutputFolder(spark, tmp_path), "reports", schema, KEY
        )
        assert table.segments_for(make_reports_df(start_id)) == []
        table.merge(
            batch_id,
            make_reports_df(start_id),
            lambda target, source: target.unionByName(source),
        )
    assert table.segments_for(make_reports_df(2700)) == [6, 7]
    assert table.segments_for(make_reports_df(0).limit(0)) == []
    all_files_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert all_files_df.count() == table.read().count() == 1200


def test_merge_preserves_features_and_quarantines_invalid_counts(
    spark, awkward_tables, tmp_path
):
    merge_late_counts(spark, awkward_tables, tmp_path)
    merged_df = load_visits(spark, tmp_path / "visits", PAST_VISITS).select(
        ROW_ID, *UNLABELLED_COLUMNS, "reported_at"
    )
    assert (
        read_table(spark, awkward_tables, PENDING_VISITS).exceptAll(merged_df).isEmpty()
    )
    invalid_sql = """SELECT DISTINCT count_id
                  FROM boarding_counts c LEFT JOIN pending_visits v USING (row_id)
                  WHERE passengers_up IS NULL OR v.row_id IS NULL"""
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(
        quarantine_df.select("count_id"),
        collect_rows(run_sql(awkward_tables, invalid_sql)),
    )


def test_reports_with_null_key_are_quarantined(spark, awkward_tables, tmp_path):
    upsert_predictions(spark, awkward_tables, tmp_path)
    null_key_rows = collect_rows(
        run_sql(
            awkward_tables, f"SELECT row_id FROM pending_visits WHERE {KEY} IS NULL"
        )
    )
    assert null_key_rows
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).select(ROW_ID), null_key_rows
    )


def assert_files_are_loaded_once(spark, summary_df, input_dir, output_dir):
    files = set(
        collect_rows(
            read_arrow(input_dir, DELIVERIES).select(["file_name", "file_bytes"])
        )
    )
    records, visits_by_line = [], defaultdict(list)
    for file_index, (name, data) in enumerate(files):
        for record_no, *fields in plain_csv.parse_typed_records(data):
            visit = dict(zip(VISIT_COLUMNS, fields, strict=True))
            records.append((name, record_no, *fields))
            visits_by_line[visit["line_id"]].append((file_index, visit[TARGET]))
    malformed = [
        (name, *record)
        for name, data in files
        for record in plain_csv.find_records_with_extra_fields(data)
    ]
    for table, expected in {"visits": records, "quarantine": malformed}.items():
        assert_rows_equal(
            spark.read.parquet(str(output_dir / table)).drop("file_id", "batch"),
            expected,
        )

    expected = []
    for line_id, visits in visits_by_line.items():
        targets = [target for _, target in visits if target is not None]
        expected.append(
            (line_id, len(dict(visits)), len(visits), len(targets), sum(targets))
        )
    assert_rows_equal(summary_df, expected)


def test_delivered_files_are_ingested_once(spark, tables, tmp_path):
    assert_files_are_loaded_once(
        spark, feeds.stream_ingest_files(spark, tables, tmp_path), tables, tmp_path
    )


def test_redelivered_files_are_deduplicated_across_batches(spark, tmp_path):
    for _ in simulate_file_arrivals(tmp_path / "in", [DELIVERIES] * 3):
        summary_df = feeds.stream_ingest_files(spark, tmp_path / "in", tmp_path / "out")
        delete_last_commit(tmp_path / "out")
    assert_files_are_loaded_once(spark, summary_df, tmp_path / "in", tmp_path / "out")


def test_streamed_predictions_are_accurate(spark, tables):
    result = to_pandas_by_row_id(feeds.stream_score_visits(spark, tables))
    assert len(result) == len(read_arrow(tables, PENDING_VISITS))
    assert_beats_median_baseline(result[PREDICTION], latest_counts(tables))


@pytest.mark.parametrize(
    "limits", [ForestLimits(), ForestLimits(compact_nodes=0)], ids=["compact", "stored"]
)
def test_restarted_stream_reuses_original_model(spark, small_tables, tmp_path, limits):
    forest = replace(DEPTH10_FOREST, limits=limits)
    for _ in simulate_file_arrivals(tmp_path / "in", [PENDING_VISITS] * 2):
        result = feeds.stream_score_visits(
            spark, tmp_path / "in", tmp_path / "out", forest
        )
        delete_last_commit(tmp_path / "out")
        append_part_file(
            tmp_path / "in", PAST_VISITS, read_arrow(small_tables, PAST_VISITS)
        )
    model = load_forest(spark, str(tmp_path / "out" / "model"))
    batch_scored_df = score(model, read_table(spark, tmp_path / "in", PENDING_VISITS))
    assert_rows_equal(result, collect_rows(batch_scored_df.select(result.columns)))


def test_temporary_tables_are_cleaned_up_after_batch(spark, small_tables, tmp_path):
    files = []
    stream = runner.stream_table(spark, small_tables, PENDING_VISITS)
    runner.run_foreach_batch(
        stream,
        OutputFolder(spark, tmp_path),
        lambda batch_df, _: files.extend(storage.materialize(batch_df).inputFiles()),
    )
    assert files and not any(storage.exists(spark, file) for file in files)


@pytest.mark.parametrize("name", ["predictions", "matches", "shift"])
def test_restarted_stream_does_not_refit(
    spark, awkward_tables, small_tables, tmp_path, name
):
    job, sql, _ = STREAMS[name]
    for _ in simulate_file_arrivals(tmp_path / "in", [PENDING_VISITS] * 2):
        result = job(spark, tmp_path / "in", tmp_path / "out")
        append_part_file(
            tmp_path / "in", PAST_VISITS, read_arrow(small_tables, PAST_VISITS)
        )
    assert_matches_sql(result, awkward_tables, sql)
