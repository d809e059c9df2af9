"""Detect benchmark contamination in training documents and remove the affected spans or documents.

The benchmark's word windows (n-grams) are hashed into a broadcast index. Every document window is
looked up in the index, and each match is verified word by word. Documents are not shuffled.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from stopcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    is_run_start,
    distinct,
    get_parent_indices,
    concat_ranges,
    unpack,
    whole,
)
from stopcast.llm.bloom import bloom_lookup_join
from stopcast.llm.frames import TEXT, make_text_udf, temp_column_name, expand_struct
from stopcast.llm.words import ALPHANUMERIC, TokenizedTexts
from stopcast.sources.storage import Scratch, materialize

WINDOW_WORDS = 13
MIN_PERCENT = 5
MAX_INDEX_BYTES = 8 << 20

_SPANS_SCHEMA = "array<struct<first_word: long, n_words: long, start: long, end: long>>"
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_SCHEMA}"
)


def _windows_equal(
    words, starts, other_words, other_starts, sizes: np.ndarray
) -> np.ndarray:
    """Compare pairs of windows word by word, given their start positions and ``sizes``."""
    all_equal = np.ones(len(sizes), bool)
    for i in range(sizes.max(initial=0)):
        offsets = np.minimum(i, sizes - 1)
        is_equal = pc.equal(
            words.take(starts + offsets), other_words.take(other_starts + offsets)
        )
        all_equal &= is_equal.to_numpy(zero_copy_only=False)
    return all_equal


class WindowIndex:
    """An inverted hash index from distinct word windows to the benchmark items containing them."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts.of(items[TEXT], ALPHANUMERIC)
        starts, hashes, offsets = words.shingles(window_words)
        order = np.argsort(hashes)
        starts = starts[order]
        hashes = hashes[order]
        rows = get_parent_indices(offsets)[order]
        sizes = np.minimum(words.counts(), window_words)[rows]
        self.words = words.strings()

        is_new = is_run_start(hashes) | is_run_start(sizes)
        repeat_idx = np.flatnonzero(~is_new)
        is_new[repeat_idx] = ~_windows_equal(
            self.words,
            starts[repeat_idx],
            self.words,
            starts[repeat_idx - 1],
            sizes[repeat_idx],
        )
        self.hashes = hashes[is_new]
        self.firsts = starts[is_new].astype(np.int32)
        self.sizes = sizes[is_new].astype(np.int32)
        self.window_sizes = set(distinct(self.sizes).tolist())
        self.item_bounds = np.append(np.flatnonzero(is_new), len(is_new)).astype(
            np.int32
        )
        self.item_ids = pc.unique(whole(items["item_id"])).drop_null()
        self.items = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()[rows]
        )

        # Prefilter on the leading hash bits, which rejects most lookups before the binary search.
        self.shift = 64 - max(len(self.hashes).bit_length() + 3, 20)
        self.occupied = np.zeros(1 << 64 - self.shift, bool)
        self.occupied[self.hashes >> self.shift] = True

    def _occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and window index of every verified match."""
        positions = [np.zeros(0, np.int64)]
        windows = [np.zeros(0, np.int64)]
        for size, starts, hashes in words.windows(self.window_sizes):
            is_candidate = self.occupied[(hashes >> self.shift).view(np.int64)]
            low = np.searchsorted(self.hashes, hashes[is_candidate])
            n_hits = (
                np.searchsorted(self.hashes, hashes[is_candidate], side="right") - low
            )
            hit_idx = concat_ranges(low, n_hits)
            positions.append(
                np.repeat(starts[is_candidate], n_hits)[self.sizes[hit_idx] == size]
            )
            windows.append(hit_idx[self.sizes[hit_idx] == size])
        positions = np.concatenate(positions)
        windows = np.concatenate(windows)
        if not len(positions):
            return positions, windows
        is_match = _windows_equal(
            words.strings(),
            positions,
            self.words,
            self.firsts[windows],
            self.sizes[windows],
        )
        return positions[is_match], windows[is_match]

    def _items(
        self, text_idx: np.ndarray, windows: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return, for each text, the ids of the benchmark items containing its matched windows."""
        text_idx, windows = np.divmod(distinct(text_idx << 32 | windows), 1 << 32)
        starts = self.item_bounds[windows]
        n_items = self.item_bounds[windows + 1] - starts
        text_idx = np.repeat(text_idx, n_items)
        item_idx = self.items[concat_ranges(starts, n_items)]
        text_idx, item_idx = np.divmod(
            distinct((text_idx << 32 | item_idx)[item_idx >= 0]), 1 << 32
        )
        return to_list_array(
            self.item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(n_texts + 1)),
        )

    def scan(self, texts: pa.Array, prior_spans: pa.Array) -> pa.Array:
        """Compute each text's overlap with the indexed items, merged with its ``prior_spans``."""
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        starts, windows = self._occurrences(words)
        item_ids = self._items(words.text_of(starts), windows, len(texts))

        prior, offsets = unpack(prior_spans)
        prior_starts = (
            prior.field("first_word").to_numpy()
            + words.bounds[get_parent_indices(offsets)]
        )
        starts = np.concatenate([starts, prior_starts])
        sizes = np.concatenate([self.sizes[windows], prior.field("n_words").to_numpy()])
        order = np.argsort(starts)
        starts, max_ends = starts[order], np.maximum.accumulate((starts + sizes)[order])
        is_span_start = is_run_start(words.text_of(starts)) | (
            starts > np.roll(max_ends, 1)
        )
        starts = starts[is_span_start]
        ends = max_ends[np.roll(is_span_start, -1)]

        text_idx = words.text_of(starts)
        spans = to_struct_array(
            first_word=starts - words.bounds[text_idx],
            n_words=ends - starts,
            start=words.code_points(words.starts[starts], text_idx),
            end=words.code_points(words.ends[ends - 1], text_idx),
        )
        return to_struct_array(
            n_words=words.counts(),
            n_hit=np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
            item_ids=item_ids,
            spans=to_list_array(
                spans, np.searchsorted(text_idx, np.arange(len(texts) + 1))
            ),
        )


def _scan_with_index(index: Broadcast, prior_spans: Column) -> Column:
    return make_text_udf(lambda *columns: index.value.scan(*columns), _OVERLAP_SCHEMA)(
        TEXT, prior_spans
    )


def _add_overlap_column(
    documents: DataFrame, benchmark: DataFrame, window_words: int, max_index_bytes: int
) -> tuple[DataFrame, str]:
    """Add a temporary overlap struct column, returning the DataFrame and the column name."""
    spark = documents.sparkSession
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), TEXT
    ).distinct()
    (n_bytes,) = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", TEXT)))).first()
    n_shards = (n_bytes or 0) // max_index_bytes + 1

    def broadcast_index(shard: int) -> Broadcast:
        shard_items = items.filter(
            pmod(xxhash64("item_id", TEXT), lit(n_shards)) == shard
        )
        return spark.sparkContext.broadcast(
            WindowIndex(shard_items.toArrow(), window_words)
        )

    overlap_col = temp_column_name()
    null_spans = lit(None).cast(_SPANS_SCHEMA)
    if n_shards == 1:
        return (
            documents.withColumn(
                overlap_col, _scan_with_index(broadcast_index(0), null_spans)
            ),
            overlap_col,
        )

    join_key, shard_hits = sha2(TEXT, 256), []
    with Scratch(spark) as scratch:
        for index in map(broadcast_index, range(1, n_shards)):
            overlap = _scan_with_index(index, null_spans)
            hits = F.filter(array(overlap), lambda x: x["n_hit"] > 0)
            shard_hits.append(
                scratch.keep(documents.select(join_key.alias("key"), inline(hits)))
            )
            index.destroy()
        list_aggs = (
            flatten(collect_list(field)).alias(field) for field in ("spans", "item_ids")
        )
        hits_by_key = reduce(DataFrame.union, shard_hits).distinct().groupBy("key")
        prior_hits = materialize(hits_by_key.agg(struct(*list_aggs).alias("value")))

    overlap = _scan_with_index(broadcast_index(0), col(overlap_col)["spans"])
    item_ids = array_union(
        overlap["item_ids"], coalesce(col(overlap_col)["item_ids"], array())
    )
    overlap = overlap.withField("item_ids", item_ids)
    return (
        bloom_lookup_join(documents, join_key, prior_hits, overlap_col).withColumn(
            overlap_col, overlap
        ),
        overlap_col,
    )


def _is_contaminated(overlap: Column, min_percent: int) -> Column:
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= min_percent * overlap["n_words"]
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap against a benchmark of ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. The added
    columns are ``n_words``; ``n_hit``, the number of words covered by matched windows; the sorted
    matching ``item_ids``; the merged ``spans``, as zero-based word and code point offsets; and
    ``contaminated``, true if ``n_hit`` is positive and at least ``min_percent`` percent of words.

    Null document and benchmark texts have no words. Items with a null id can match but are omitted
    from ``item_ids``, and duplicate items count once. Each index covers about ``max_index_bytes``
    of the benchmark; larger benchmarks are scanned in shards, with the same result.
    """
    annotated, overlap_col = _add_overlap_column(
        documents, benchmark, window_words, max_index_bytes
    )
    overlap = col(overlap_col).withField(
        "item_ids", sort_array(col(overlap_col)["item_ids"])
    )
    overlap = overlap.withField(
        "contaminated", _is_contaminated(col(overlap_col), min_percent)
    )
    return expand_struct(annotated, overlap).drop(overlap_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated."""
    annotated, overlap_col = _add_overlap_column(
        documents, benchmark, window_words, max_index_bytes
    )
    return annotated.filter(~_is_contaminated(col(overlap_col), min_percent)).drop(
        overlap_col
    )


def cut_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each text, keeping every row."""
    annotated, overlap_col = _add_overlap_column(
        documents, benchmark, window_words, max_index_bytes
    )
    spans = col(overlap_col)["spans"]
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(TEXT).cast("long"))
    segments = zip_with(
        starts, ends, lambda start, end: substring(TEXT, start + 1, end - start)
    )
    cleaned_text = when(F.size(spans) > 0, array_join(segments, "")).otherwise(
        col(TEXT)
    )
    return annotated.withColumn(TEXT, cleaned_text).drop(overlap_col)
