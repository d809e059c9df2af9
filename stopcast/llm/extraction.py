"""Main text extraction from web pages using gradient-boosted trees and DOM-constrained decoding.

The model predicts the log-odds that each node contains main content. Independent predictions can
be inconsistent, such as a paragraph kept inside a dropped sidebar. Decoding instead finds the most
likely selection in which every kept node has a kept parent and every kept element has kept text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, xxhash64

from stopcast.cluster import get_task_slots
from stopcast.llm.arrays import to_struct_array
from stopcast.llm.boosted_trees import BoostedTrees
from stopcast.llm.dom import BlockTrees
from stopcast.llm.dom_features import compute_node_features
from stopcast.llm.frames import (
    TEXT,
    in_sample,
    map_slices,
    make_text_udf,
    expand_struct,
)
from stopcast.llm.layouts import generate_labelled_page
from stopcast.validation import InputError

HTML = "html"

_MAX_PROSE_PARAGRAPHS = 1000
_PROSE_LENGTH_RANGE = range(20, 3000)
# Fallback text for the synthetic layouts in case the input pages contain no prose.
_PLACEHOLDER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor. "
)


def decode(trees: BlockTrees, log_odds: np.ndarray) -> np.ndarray:
    """Find the consistent node mask that maximises total log-odds, using dynamic programming."""
    parents = trees.parents.tolist()
    is_text = (trees.chars > 0).tolist()
    gains = log_odds.tolist()
    best_child_gain = [-np.inf] * len(trees)
    for node in reversed(range(len(trees))):
        if not is_text[node]:
            gains[node] += min(best_child_gain[node], 0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            best_child_gain[parent] = max(best_child_gain[parent], gains[node])
    gains = np.array(gains)
    is_child = trees.roots != np.arange(len(trees))
    is_candidate = (gains > 0) | (
        is_child & (gains == np.array(best_child_gain)[trees.parents])
    )
    return trees.above(~is_candidate) == 0


def _extract_main_blocks(model: BoostedTrees, pages: pa.Array) -> pa.Array:
    trees = BlockTrees(pages.to_pylist())
    is_main_text = (
        decode(trees, model.log_odds(compute_node_features(trees))) & (trees.chars > 0)
    ).tolist()
    blocks = [
        list(compress(trees.texts[start:stop], is_main_text[start:stop]))
        for start, stop in pairwise(trees.bounds)
    ]
    return pa.array(blocks, pa.list_(pa.string()))


def _extract_paragraphs(batch: pa.RecordBatch) -> Iterator[list]:
    trees = BlockTrees(batch[TEXT].to_pylist())
    texts_without_links = compress(trees.texts, trees.link_chars == 0)
    yield [[text for text in texts_without_links if len(text) in _PROSE_LENGTH_RANGE]]


def _build_training_examples(pages: pa.Array) -> pa.Array:
    trees = BlockTrees(pages.to_pylist())
    features = compute_node_features(trees).T
    labels = trees.below(trees.marks) > 0
    pages = list(pairwise(trees.bounds))
    return to_struct_array(
        features=pa.array(
            [features[start:stop].tobytes() for start, stop in pages], pa.binary()
        ),
        labels=pa.array(
            [labels[start:stop].tobytes() for start, stop in pages], pa.binary()
        ),
    )


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    sample_df = pages.select(col(HTML).alias(TEXT)).filter(
        in_sample(col(TEXT), sample_size, pages.count())
    )
    return sample_df.distinct()


def generate_training_pages(
    pages: DataFrame, n_layouts: int = 1000, sample_pages: int = 500
) -> DataFrame:
    """Generate labelled pages in random layouts, using prose from about ``sample_pages`` pages."""
    spark = pages.sparkSession
    paragraphs = map_slices(
        _sample_pages(pages, sample_pages), _extract_paragraphs, "text string"
    ).distinct()
    prose = [
        text
        for (text,) in paragraphs.orderBy(xxhash64(TEXT)).take(_MAX_PROSE_PARAGRAPHS)
    ]
    prose += [_PLACEHOLDER_TEXT * n_repeats for n_repeats in range(1, 9)]

    def generate_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [generate_labelled_page(prose, seed) for seed in seeds.to_pylist()],
            pa.string(),
        )

    seeds = spark.range(n_layouts, numPartitions=min(get_task_slots(spark), 16))
    return seeds.select(arrow_udf(generate_pages, "string")("id").alias(HTML))


def fit_extractor(labelled_pages: DataFrame, sample_pages: int = 2000) -> BoostedTrees:
    """Train the extractor on up to roughly ``sample_pages`` pages with labelled ``html``.

    ``data-main-content="1"`` labels an element and its descendants as main content, and ``"0"``
    excludes a nested subtree. Label pages by hand or use :func:`generate_training_pages`.
    """
    examples_udf = make_text_udf(
        _build_training_examples, "features binary, labels binary"
    )
    sample_df = expand_struct(
        _sample_pages(labelled_pages, sample_pages), examples_udf(TEXT)
    )
    table = sample_df.withColumn(TEXT, xxhash64(TEXT)).toArrow().sort_by(TEXT)
    labels = np.frombuffer(b"".join(table["labels"].to_pylist()), bool)
    if not labels.any():
        raise InputError("no page has marked content to learn from")
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32)
    return BoostedTrees.fit(features.reshape(len(labels), -1).T.copy(), labels)


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, separator: str = "\n"
) -> DataFrame:
    """Add a ``text`` column with the main blocks of ``html``, joined in order by ``separator``.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Malformed markup is parsed on a best-effort basis. Null pages and pages without main content
    produce an empty string. No shuffle is required.
    """
    blocks_udf = make_text_udf(
        partial(_extract_main_blocks, model), "array<string>", max_bytes=1 << 20
    )
    return pages.withColumn(TEXT, array_join(blocks_udf(HTML), separator))
