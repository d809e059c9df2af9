"""Test Merkle tree fingerprints: root hash equality, similarity and diff round trips."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, length, when

from stopcast.llm.fingerprints import (
    diff_trees,
    fingerprint_documents,
    tree_similarity,
    build_merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

LINES = [f"{prose(n, 5)}. É{prose(-n, 4)}! {prose(n + 500, 3)}" for n in range(200)]


def compare_pairs(spark, pairs):
    trees_df = table(spark, pairs, "one string, other string").withColumns(
        {"a": build_merkle_tree("one"), "b": build_merkle_tree("other")}
    )
    result_cols = (
        expr("a.root = b.root"),
        tree_similarity("a", "b"),
        diff_trees("a", "b"),
    )
    return trees_df.select("one", "other", *result_cols).collect()


def test_diff_reconstructs_target_and_root_hash_detects_equality(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a\n", "a", "a\n\nb", "a\nb", "b\na", "a. b"]
    pairs = list(product(texts, repeat=2))
    for _ in range(40):
        lines = LINES.copy()
        for i in rng.sample(range(180), 3):
            inserted = rng.sample([*LINES, "", "new"], rng.randint(0, 2))
            lines[i : i + rng.randint(0, 3)] = inserted
        pairs.append(("\n".join(LINES), "\n".join(lines)))

    for source, target, same_root, similarity, edits in compare_pairs(spark, pairs):
        source, target = source or "", target or ""
        assert same_root == (source == target) == (not edits)
        assert 0 <= similarity <= 1 and (similarity == 1 or source != target)
        for start, end, target_start, target_end in reversed(edits):
            source = source[:start] + target[target_start:target_end] + source[end:]
        assert source == target


def test_diff_isolates_changed_sentence(spark):
    text = "\n".join(LINES)
    sentence = f"É{prose(-77, 4)}! "
    ((*_, similarity, edits),) = compare_pairs(
        spark, [(text, text.replace(sentence, "Changed! "))]
    )
    start = text.index(sentence)
    assert edits == [(start, start + len(sentence), start, start + 9)]
    assert 0.99 < similarity < 1


def test_similarity_weights_sentences_by_length_and_counts_duplicates(spark):
    results = compare_pairs(spark, [("aa. aa. b", "aa. ccccc"), ("x", "y")])
    assert [row[3] for row in results] == pytest.approx([0.4, 0])


def test_preserves_input_columns_and_propagates_null_trees(spark):
    input_df = with_conflicting_columns(documents(spark, ["a", "a", None]))
    result_df = fingerprint_documents(input_df)
    assert result_df.columns == [*input_df.columns, "fingerprint"]
    nullable_tree = when(col("doc_id") == 1, col("tree"))
    result_cols = (
        length("fingerprint"),
        tree_similarity("tree", nullable_tree),
        diff_trees(nullable_tree, "tree"),
    )
    assert result_df.select(*result_cols).collect() == [
        (64, None, None),
        (64, 1.0, []),
        (64, None, None),
    ]
    assert fingerprint_documents(documents(spark, [])).collect() == []
