"""Results are unchanged when tasks fail after processing their partition and are retried."""

from functools import partial

import pytest
from pyspark import RDD, TaskContext

from stopcast.models.boosting import GradientBoosting
from stopcast.models.forest import RandomForest
from stopcast.models.forest_model import ForestLimits
from stopcast.plans.ingestion import csv_scan_detected
from stopcast.plans.workflows import predict_boardings
from stopcast.streaming.feeds import stream_ingest_files
from tests.support import assert_rows_equal, collect_rows

STORED_FOREST = RandomForest(n_trees=3, limits=ForestLimits(compact_nodes=0))
JOBS = {
    "forest": partial(predict_boardings, learner=STORED_FOREST),
    "booster": partial(predict_boardings, learner=GradientBoosting(n_trees=10)),
    "files": csv_scan_detected,
    "stream": stream_ingest_files,
}


@pytest.mark.parametrize("name", JOBS)
def test_task_retries_do_not_change_results(
    spark, awkward_tables, tmp_path, monkeypatch, name
):
    expected = collect_rows(JOBS[name](spark, awkward_tables))
    df_class = type(spark.range(0))
    failure_marker = tmp_path / "a task was lost"
    map_in_arrow = df_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def run_and_fail_once(batches):
            yield from func(batches)
            if (
                TaskContext.get().partitionId()
                == TaskContext.get().attemptNumber()
                == 0
            ):
                failure_marker.touch()
                raise OSError("lost for the test")

        return map_in_arrow(df, run_and_fail_once, schema)

    monkeypatch.setattr(df_class, "mapInArrow", flaky_map_in_arrow)
    assert_rows_equal(JOBS[name](spark, awkward_tables), expected)
    assert failure_marker.exists()


def test_task_retries_in_every_boosting_pass_do_not_change_results(
    spark, awkward_tables, tmp_path, monkeypatch
):
    expected = collect_rows(JOBS["booster"](spark, awkward_tables))
    map_partitions = RDD.mapPartitions
    failure_marker = tmp_path / "a task was lost"

    def flaky_map_partitions(rdd, func, *args, **kwargs):
        def run_and_fail_once(rows):
            yield from func(rows)
            if (
                TaskContext.get().partitionId()
                == TaskContext.get().attemptNumber()
                == 0
            ):
                failure_marker.touch()
                raise OSError("lost for the test")

        return map_partitions(rdd, run_and_fail_once, *args, **kwargs)

    monkeypatch.setattr(RDD, "mapPartitions", flaky_map_partitions)
    assert_rows_equal(JOBS["booster"](spark, awkward_tables), expected)
    assert failure_marker.exists()
