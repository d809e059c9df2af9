"""A blocked Bloom filter, and a lookup join that uses it to shuffle only candidate rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    transform,
    xxhash64,
)

from stopcast.llm.arrays import to_list_array, unpack
from stopcast.llm.frames import temp_column_name

MAX_FILTER_BYTES = 64 << 20

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 32


def _probe(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    key_blocks = blocks[hashes % len(blocks)]
    present = np.ones(len(hashes), np.int64)
    for word in range(_BLOCK_WORDS):
        present &= key_blocks[:, word] >> (hashes >> 6 * word & 63)
    return present.astype(bool)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set with no false negatives and a false positive rate of about 0.1%."""

    blocks: Broadcast

    @classmethod
    def of(cls, df: DataFrame, key_col: str, max_bytes: int = MAX_FILTER_BYTES):
        """Build and broadcast a Bloom filter over a column, using two bytes per row.

        The size is capped at ``max_bytes``; additional keys only raise the false positive rate.
        """
        n_blocks = min(df.count() // _KEYS_PER_BLOCK, max(max_bytes // 64 - 1, 0)) | 1
        key_hash = xxhash64(key_col)
        word_aggs = (
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit.cast("int")))
            for bit in (
                shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BLOCK_WORDS)
            )
        )
        populated_blocks = (
            df.groupBy(pmod(key_hash, lit(n_blocks))).agg(*word_aggs).toArrow()
        )
        blocks = np.zeros((n_blocks, _BLOCK_WORDS), np.int64)
        for word in range(_BLOCK_WORDS):
            blocks[populated_blocks[0].to_numpy(), word] = populated_blocks[
                word + 1
            ].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(blocks))

    def may_hold(self, key: Column) -> Column:
        """Test whether the filter might contain the key. Its type must match the source column."""
        blocks = self.blocks

        def probe(hashes: pa.Array) -> pa.Array:
            return pa.array(_probe(blocks.value, hashes.to_numpy()))

        return arrow_udf(probe, "boolean")(xxhash64(key))

    def sift(self, keys: Column) -> Column:
        """Filter an array of string keys to those the Bloom filter might contain."""
        blocks = self.blocks

        def probe(key_lists: pa.Array, hashes: pa.Array) -> pa.Array:
            values, offsets = unpack(key_lists)
            hit_indices = np.flatnonzero(
                _probe(blocks.value, hashes.flatten().to_numpy())
            )
            return to_list_array(
                values.take(hit_indices), np.searchsorted(hit_indices, offsets)
            )

        key_hashes = transform(keys, lambda key: xxhash64(key))
        return arrow_udf(probe, "array<string>")(keys, key_hashes)


def bloom_lookup_join(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Left join a materialized lookup table on ``key``, adding its ``value`` as ``output_col``.

    Intended for wide rows with a low match rate: rows rejected by the lookup table's Bloom filter
    skip the shuffle. Adaptive query execution handles skewed keys among the remaining rows.
    """
    is_candidate = BlockedBloomFilter.of(lookup, "key").may_hold(key)
    lookup_key = temp_column_name()
    values = lookup.select(col("key").alias(lookup_key), col("value").alias(output_col))
    joined = (
        df.filter(is_candidate)
        .join(values, key == col(lookup_key), "left")
        .drop(lookup_key)
    )
    null_value = lit(None).cast(lookup.schema["value"].dataType)
    return joined.union(df.filter(~is_candidate).withColumn(output_col, null_value))
