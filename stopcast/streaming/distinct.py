"""Stream deduplication with no limit on the lateness or number of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, pmod, sha2, xxhash64

_SALT_BUCKETS = 256


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row in the first batch that contains it. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. In a stream,
    ``current_timestamp`` is the batch timestamp, which stays the same when the batch is replayed.
    """
    grouped = df.withColumn("_batch", current_timestamp()).groupBy(*df.columns)
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return grouped.agg(is_new).filter("_is_new").drop("_is_new")


def deduplicate_deliveries(files_df: DataFrame) -> DataFrame:
    """Deduplicate deliveries by file name and content. State stores hashes, not file contents.

    Duplicates are first dropped within salt buckets to avoid skew: otherwise every copy of a
    frequently redelivered file would be shuffled to the same task.
    """
    dedup_keys = ["file_name", "_digest"]
    temp_cols = {
        "_digest": sha2("file_bytes", 256),
        "_lane": pmod(xxhash64("file_id"), _SALT_BUCKETS),
    }
    partially_deduped_df = files_df.withColumns(temp_cols).dropDuplicates(
        [*dedup_keys, "_lane"]
    )
    return partially_deduped_df.dropDuplicates(dedup_keys).drop(*temp_cols)
