"""Test sketches, connected components and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from stopcast.llm import components, set_sketch
from stopcast.llm.arrays import lengths_to_offsets
from stopcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from stopcast.llm.similarity import SimilarityConfig
from stopcast.sources.storage import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows_equal, settings


def build_sketches(*sets, n_registers=256):
    elements = np.concatenate([np.array(values, np.uint64) for values in sets])
    return set_sketch.compute_sketches(
        elements, lengths_to_offsets(list(map(len, sets))), n_registers
    )


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def reference_duplicate_groups(texts, shingle_size):
    shingle_sets = []
    for words in map(words_of, texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, singleton, empty = build_sketches(
        range(700), range(500, 5000), range(5000), [3], []
    )
    assert (set_sketch.merge(left, right) == union).all()
    assert (set_sketch.merge(left, singleton) == left).all()
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    "other", [range(1000), range(100, 1100), range(800), range(600, 3000)]
)
def test_estimate_maximizes_likelihood_and_approximates_jaccard(other):
    registers = build_sketches(range(1000), other, n_registers=2048)
    joint = set_sketch.JointLikelihood(
        registers[:1], registers[1:], np.array([1000]), len(other)
    )
    exact_jaccard = len({*range(1000)} & {*other}) / len({*range(1000), *other})
    assert joint.estimate()[0] == pytest.approx(exact_jaccard, abs=0.03)
    grid = np.linspace(0, min(1000 / len(other), len(other) / 1000), 2001)
    assert joint.estimate()[0] == pytest.approx(
        grid[joint.log_likelihood(grid).argmax()], abs=2e-3
    )
    assert joint.may_reach(0.8)[0] == (exact_jaccard >= 0.8)


@pytest.mark.parametrize("one_link_per_block", [False, True])
def test_connected_components_of_chain_star_and_self_loop(
    spark, monkeypatch, one_link_per_block
):
    if one_link_per_block:
        monkeypatch.setattr(components, "_as_stars", lambda batches: batches)
    edges = [(n, n + 1) for n in range(12)] + [(900, n) for n in range(100, 400)]
    expected = reference_connected_components(
        {*range(13), *range(100, 400), 900}, edges
    )
    with Scratch(spark) as scratch:
        edges_df = table(spark, [*edges, (-5, -5)], "a long, b long")
        assert_rows_equal(
            components.connected_components(edges_df, scratch), expected.items()
        )


@pytest.mark.parametrize("block_documents", [128, 6])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_documents):
    base = prose(1, 120)
    passage = prose(2, 90)
    edited_text = prose(3, 100)
    texts = [replace_random_words(base, seed, seed % 7) for seed in range(70)]
    texts += [f"{passage} {prose(seed, seed % 40)}" for seed in range(100, 160)]
    for seed in range(12):
        texts.append(edited_text := replace_random_words(edited_text, seed, 2))
    texts += [
        base.upper(),
        base.replace(" ", "\n"),
        prose(4, 30_000),
        prose(4, 29_000),
        *EDGE_CASE_TEXTS,
    ]
    # The first pair (80 and 100 shingles) is exactly at the Jaccard threshold; the second is below it.
    texts += [prose(5, 83), prose(5, 103), prose(6, 82), prose(6, 103)]
    random.Random(0).shuffle(texts)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_near_duplicates(
            documents(spark, texts), SimilarityConfig(4), block_documents
        )
    assert_rows_equal(result_df, reference_duplicate_groups(texts, 4))


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [
        (5, text),
        (5, text),
        (7, replace_random_words(text, 1, 1)),
        (None, text),
        (None, text),
    ]
    rows += [
        (8, None),
        (9, None),
        (10, ""),
        (11, other_text),
        (12, other_text),
        (12, other_text),
    ]
    input_df = with_conflicting_columns(table(spark, rows, "doc_id int, text string"))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:9]])


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
