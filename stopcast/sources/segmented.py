"""Parquet tables whose segments are replaced atomically by publishing a manifest.

Each segment is double-buffered across two folders, its *sides*. New rows are written to the
inactive side and become visible once a manifest references it. Readers never see a partial update,
and an open snapshot stays valid until the same segment has been rewritten twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stopcast.sources import storage
from stopcast.sources.tables import create_local_table
from stopcast.validation import InputError

SEGMENT = "segment"
SIDE = "side"
# The underscore hides the data from plain Parquet readers, which would load both sides.
ROWS_FOLDER = "_rows"
_MANIFESTS_FOLDER = "_manifests"


def side_path(path: str, segment: int, side: int) -> str:
    """Return the partition folder for a segment and side of the table at ``path``."""
    return storage.join(path, ROWS_FOLDER, f"{SEGMENT}={segment}", f"{SIDE}={side}")


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version, including the batch that wrote it and the changed segments.

    ``sides`` maps each segment to its active side, and ``key_ranges`` to its min and max key.
    """

    schema: dict
    version: int = 0
    batch_id: int | None = None
    changed: list[int] = field(default_factory=list)
    sides: dict[int, int] = field(default_factory=dict)
    key_ranges: dict[int, list] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> Manifest | None:
        """Load the latest manifest of the table at ``path``, or return None if there is none."""
        folder = storage.join(path, _MANIFESTS_FOLDER)
        versions = [
            name for name in storage.list_names(spark, folder) if name.isdigit()
        ]
        if not versions:
            return None
        metadata = storage.read_json(
            spark, storage.join(folder, max(versions, key=int))
        )
        for name in ("sides", "key_ranges"):
            metadata[name] = {
                int(segment): value for segment, value in metadata[name].items()
            }
        return cls(**metadata)

    def publish(self, spark: SparkSession, path: str) -> None:
        """Commit this manifest as the current table version."""
        manifest_path = storage.join(path, _MANIFESTS_FOLDER, str(self.version))
        storage.write_marker(spark, manifest_path, json.dumps(asdict(self)))

    def read(
        self, spark: SparkSession, path: str, segments: Iterable[int]
    ) -> DataFrame:
        """Read ``segments``, skipping any that do not exist. Other segments are never listed."""
        schema = StructType.fromJson(self.schema)
        folders = [
            side_path(path, seg, self.sides[seg])
            for seg in segments
            if seg in self.sides
        ]
        if not folders:
            return create_local_table(spark, [], schema)
        reader = spark.read.schema(schema).option(
            "basePath", storage.join(path, ROWS_FOLDER)
        )
        return reader.parquet(*folders).select(schema.names)


def is_segmented(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a segmented table maintained by a streaming merge."""
    return storage.exists(spark, storage.join(path, _MANIFESTS_FOLDER))


def read_segmented(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a segmented table. Safe while the streaming merge is running."""
    manifest = Manifest.latest(spark, path)
    if manifest is None:
        raise InputError(f"there is no merged table at {path}")
    return manifest.read(spark, path, manifest.sides).drop(SEGMENT)
