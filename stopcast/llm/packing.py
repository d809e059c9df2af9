"""Best-fit-decreasing bin packing of documents into training sequences of several allowed lengths.

Only documents that exceed the maximum sequence length are split. Chunks are placed from longest to
shortest, each into the open sequence it fits most tightly, regardless of that sequence's length.
If none has space, a new sequence is opened at the length with the lowest cost per token. Finally,
every sequence is downsized to the cheapest length that fits its contents.

Documents are hash-partitioned into *pools* that are packed independently. Only ids and token counts
are shuffled, and a pool is large enough for its short chunks to fill the gaps left by long ones.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stopcast.llm.arrays import concat_ranges
from stopcast.llm.frames import DOC_ID, TEXT, map_groups
from stopcast.llm.tokenizer import Tokenizer
from stopcast.sources.storage import materialize

_PLAN_SCHEMA = (
    "doc_id long, text_hash long, piece long, token_start long, n_tokens long, "
    "sequence_id long, position long, capacity long, sequence_tokens long"
)


def estimate_transformer_costs(
    lengths: Sequence[int], hidden_size: int = 4096
) -> dict[int, float]:
    """Estimate each sequence length's cost in tokens, including fixed overhead and attention."""
    return {length: 128 + length + length**2 / (6 * hidden_size) for length in lengths}


STANDARD_COSTS = estimate_transformer_costs([512, 1024, 2048, 4096, 8192])


def _find_cheapest_lengths(costs: Mapping[int, float], sizes: np.ndarray) -> np.ndarray:
    """Return the cheapest length that fits each size, preferring the shorter on a tie."""
    lengths = sorted(costs)
    cheapest = np.array([min(lengths[i:], key=costs.get) for i in range(len(lengths))])
    return cheapest[np.searchsorted(lengths, sizes)]


def pack_best_fit(
    sizes: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Return each chunk's bin and position within it, and each bin's load and final capacity."""
    initial_capacities = _find_cheapest_lengths(
        {length: cost / length for length, cost in costs.items()}, sizes
    ).tolist()
    bins, positions = np.empty((2, len(sizes)), np.int64)
    loads = []
    free_spaces = []
    bins_by_free_space = {}
    for chunk in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[chunk])
        best_fit = bisect_left(free_spaces, size)
        if best_fit == len(free_spaces):
            free_space = initial_capacities[chunk]
            bin_id = len(loads)
            loads.append(0)
        else:
            free_space = free_spaces[best_fit]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit], bins_by_free_space[free_space]
        bins[chunk], positions[chunk] = bin_id, loads[bin_id]
        loads[bin_id] += size
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    loads = np.array(loads, np.int64)
    return bins, positions, loads, _find_cheapest_lengths(costs, loads)


def _pack_pool(costs: Mapping[int, float], n_pools: int, pool: pa.Table) -> list:
    pool = pool.sort_by([("text_hash", "ascending"), (DOC_ID, "ascending")])
    lengths = pool["n_tokens"].to_numpy()
    max_length = max(costs)
    n_chunks = -(-lengths // max_length)
    rows = np.repeat(np.arange(len(pool)), n_chunks)
    chunk_indices = concat_ranges(0, n_chunks)
    sizes = np.minimum(lengths[rows] - chunk_indices * max_length, max_length)
    bins, positions, loads, capacities = pack_best_fit(sizes, costs)
    doc_columns = pool.select([DOC_ID, "text_hash"]).take(rows).columns
    sequence_columns = (
        bins * n_pools + pool["pool"][0].as_py(),
        positions,
        capacities[bins],
        loads[bins],
    )
    return [
        *doc_columns,
        chunk_indices,
        chunk_indices * max_length,
        sizes,
        *sequence_columns,
    ]


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = STANDARD_COSTS,
    pool_documents: int = 10_000,
) -> DataFrame:
    """Build a packing plan. ``costs`` maps each allowed length to its cost per sequence.

    The plan has one row per document chunk (``piece``): ``n_tokens`` tokens starting at
    ``token_start`` are placed at ``position`` in sequence ``sequence_id``, which uses
    ``sequence_tokens`` of its ``capacity``. ``text_hash`` distinguishes texts sharing a ``doc_id``.

    Every input row is packed once, including duplicates and rows with a null id. A null or empty
    text is a single EOS token. If ids are unique, the plan is independent of input partitioning.
    """
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    lengths = materialize(
        documents.select(
            col(DOC_ID).cast("long").alias(DOC_ID),
            xxhash64(TEXT).alias("text_hash"),
            tokenizer.count(TEXT).alias("n_tokens"),
        ).withColumn("row", monotonically_increasing_id())
    )
    n_pools = lengths.count() // pool_documents + 1
    duplicate_ids = materialize(lengths.groupBy(DOC_ID).count().filter("count > 1"))
    has_unique_id = col(DOC_ID).isNotNull() & col("count").isNull()
    pool_hash = xxhash64(when(has_unique_id, col(DOC_ID)).otherwise(col("row")))
    pools = lengths.join(duplicate_ids, DOC_ID, "left").select(
        DOC_ID, "text_hash", "n_tokens", pmod(pool_hash, lit(n_pools)).alias("pool")
    )
    return map_groups(
        pools.groupBy("pool"), partial(_pack_pool, dict(costs), n_pools), _PLAN_SCHEMA
    )


def build_sequences(
    documents: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build one row per ``sequence_id`` from a :func:`pack_documents` plan.

    ``token_ids`` is padded to ``capacity`` with EOS tokens. ``doc_ids`` and ``lengths`` list the
    chunks in order, so that a trainer can build its attention mask.
    """
    texts = documents.select(col(DOC_ID).cast("long").alias("id"), TEXT)
    texts = texts.groupBy("id", xxhash64(TEXT).alias("hash")).agg(
        first(TEXT).alias(TEXT)
    )
    encoded = texts.select("id", "hash", tokenizer.encode(TEXT).alias("ids"))
    join_condition = col(DOC_ID).eqNullSafe(col("id")) & (
        col("text_hash") == col("hash")
    )
    token_ids = F.slice(
        "ids", col("token_start").cast("int") + 1, col("n_tokens").cast("int")
    )
    chunk = struct("position", DOC_ID, "n_tokens", token_ids.alias("ids"))
    sequences = plan.join(encoded, join_condition).groupBy(
        "sequence_id", "capacity", "sequence_tokens"
    )
    n_padding = (col("capacity") - col("sequence_tokens")).cast("int")
    padding = array_repeat(lit(tokenizer.end_id), n_padding)
    return sequences.agg(sort_array(collect_list(chunk)).alias("pieces")).select(
        "sequence_id",
        "capacity",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.n_tokens").alias("lengths"),
        concat(flatten("pieces.ids"), padding).alias("token_ids"),
    )
