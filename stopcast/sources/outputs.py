"""Write a job's tables, CSV files and reports to its output folder."""

from __future__ import annotations

import csv
import io
import json
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopcast.schema import KEY, PREDICTION, TARGET
from stopcast.sources import storage

log = logging.getLogger(__name__)

# Cap the part file size, because multiline CSV is not splittable and is read by a single task.
_RECORDS_PER_CSV_PART = 5_000_000
_MAX_LOGGED_LINES = 25


def run_label(run_name: str) -> str:
    """Normalize a run name for paths: lowercase it and replace spaces with underscores."""
    return run_name.lower().replace(" ", "_")


def predictions_name(run_name: str | None = None) -> str:
    """Return the name of a run's prediction output."""
    return f"predicted_{TARGET}" + (f"_{run_label(run_name)}" if run_name else "")


class OutputFolder:
    """Reads and writes named outputs under a root folder.

    Writing to an existing name overwrites only that output, so a job can be rerun into the same
    folder, even after an interruption. If ``root`` is omitted, a new folder is created in the
    cluster's shared folder and its path is logged.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else storage.new_folder(spark, "output")
        log.info("Writing outputs to %s", self.root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} cannot name an output")
        return storage.join(self.root, name)

    def has(self, name: str) -> bool:
        """Return whether the named output exists."""
        return storage.exists(self.spark, self.path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write UTF-8 CSV part files with headers, doubling quotes and preserving whitespace."""
        df.write.option("maxRecordsPerFile", _RECORDS_PER_CSV_PART).csv(
            self.path(name),
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def write_predictions(
        self,
        scored: DataFrame,
        run_name: str | None = None,
        prediction: str = PREDICTION,
    ) -> None:
        """Write each visit's key and predicted boardings in the submission format."""
        self.write_csv(
            predictions_name(run_name),
            scored.select(KEY, col(prediction).alias(TARGET)),
        )

    def read_predictions(self, run_name: str | None = None) -> DataFrame:
        """Read a run's predictions. Empty keys are read as null."""
        return self.spark.read.csv(
            self.path(predictions_name(run_name)),
            schema=f"{KEY} string, {TARGET} bigint",
            header=True,
            escape='"',
            multiLine=True,
        )

    def write_json(self, name: str, content: dict) -> str:
        """Write a small set of fitted values to ``<name>.json`` and return its path."""
        path = self.path(f"{name}.json")
        storage.write_text(self.spark, path, json.dumps(content, indent=2))
        return path

    def json_of_first_run(self, name: str, compute: Callable[[], dict]) -> dict:
        """Load ``<name>.json``, computing and saving it first if it does not exist."""
        path = self.path(f"{name}.json")
        if not storage.exists(self.spark, path):
            storage.write_marker(self.spark, path, json.dumps(compute(), indent=2))
        return storage.read_json(self.spark, path)

    def report(
        self, name: str, header: Sequence[str], rows: Iterable[Sequence]
    ) -> None:
        """Write summary rows, in order, to a single ``<name>.csv`` file and log the first lines."""
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
        log.info(
            "%s.csv\n%s",
            name,
            "\n".join(buffer.getvalue().splitlines()[:_MAX_LOGGED_LINES]),
        )
        storage.write_text(self.spark, self.path(f"{name}.csv"), buffer.getvalue())
