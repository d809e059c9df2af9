"""Test the deleted interpolation language model against a dictionary-based reference."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from stopcast.llm import language_model
from stopcast.llm.frames import map_groups
from stopcast.llm.language_model import score_documents
from stopcast.sources import storage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.llm.corpus import words_of as words
from tests.support import assert_rows_equal

TEXTS = [
    f"{prose(n, 40, ['a', 'b', 'c'])} so it goes" for n in range(120)
] + EDGE_CASE_TEXTS


class ReferenceModel:
    def __init__(self, texts):
        self.grams = Counter(
            gram for text in texts for grams in self.events(text) for gram in grams
        )
        self.contexts = Counter(gram[:-1] for gram in self.grams.elements())
        self.n_words = sum(len(gram) == 1 for gram in self.grams)

    @staticmethod
    def events(text):
        tokens = [" start", " start", *words(text), " end"]
        return [
            [tuple(tokens[i - n : i + 1]) for n in range(3)]
            for i in range(2, len(tokens))
        ]

    def estimates(self, text, vocab_size):
        for grams in self.events(text):
            context_counts = [self.contexts[gram[:-1]] for gram in grams]
            max_order = np.count_nonzero(context_counts)
            probs = (
                self.grams[gram] / max(n, 1)
                for gram, n in zip(grams, context_counts, strict=True)
            )
            yield (max_order, context_counts[max_order - 1].bit_length()), [
                1 / (vocab_size + 1),
                *probs,
            ]


def assert_scores_match_reference(scored, rows, training_texts):
    model = ReferenceModel(training_texts)

    def score(text):
        estimates = model.estimates(text, model.n_words)
        return sum(
            math.log10(scored.weights[bucket] @ probs) for bucket, probs in estimates
        )

    assert_rows_equal(
        scored.scores.select("doc_id", "score"),
        [(doc_id, score(text)) for doc_id, text in rows],
    )


@pytest.fixture(scope="module")
def scored(spark):
    input_df = with_conflicting_columns(documents(spark, TEXTS))
    return score_documents(
        input_df, col("doc_id") % 5 > 0, deleted_percent=30, chunk_bytes=3000
    )


def test_scores_match_reference_interpolation(scored):
    model = ReferenceModel(text for doc_id, text in enumerate(TEXTS) if doc_id % 5)
    for doc_id, row in collect_by_id(scored.scores).items():
        estimates = list(model.estimates(TEXTS[doc_id], model.n_words))
        expected = sum(
            math.log10(scored.weights[bucket] @ probs) for bucket, probs in estimates
        )
        assert (row.held_out, row.n_tokens) == (doc_id % 5 == 0, len(estimates))
        assert row.score == pytest.approx(expected, rel=1e-9)
    assert scored.scores.count() == len(TEXTS)


def test_weights_sum_to_one_and_exclude_unseen_contexts(scored):
    assert scored.weights.sum(axis=2) == pytest.approx(1)
    assert not any(
        scored.weights[max_order, :, max_order + 1 :].any() for max_order in range(4)
    )


def test_weights_nearly_maximize_deleted_split_likelihood(spark, scored):
    training_df = documents(spark, TEXTS).filter("doc_id % 5 > 0")
    rows = training_df.selectExpr("text", "pmod(xxhash64(text), 100) < 30").collect()
    model = ReferenceModel(text for text, deleted in rows if not deleted)
    estimates_by_bucket = defaultdict(list)
    vocab_size = ReferenceModel(text for text, _ in rows).n_words
    for text in (text for text, deleted in rows if deleted):
        for bucket, probs in model.estimates(text, vocab_size):
            estimates_by_bucket[bucket].append(probs)

    learned_loglik = uniform_loglik = optimal_loglik = 0
    for bucket, estimates in estimates_by_bucket.items():
        estimates = np.array(estimates)
        weights = (np.arange(4) <= bucket[0]) / (bucket[0] + 1)
        uniform_loglik += np.log(estimates @ weights).sum()
        for _ in range(300):
            weights = weights * (estimates / (estimates @ weights)[:, None]).mean(
                axis=0
            )
        optimal_loglik += np.log(estimates @ weights).sum()
        learned_loglik += np.log(estimates @ scored.weights[bucket]).sum()
    assert learned_loglik - uniform_loglik > 0.9 * (optimal_loglik - uniform_loglik) > 0


def test_weights_are_independent_of_chunk_and_shard_size(spark, scored):
    input_df = documents(spark, TEXTS).repartition(3)
    rescored = score_documents(
        input_df, col("doc_id") % 5 > 0, deleted_percent=30, shard_tokens=15
    )
    assert rescored.weights == pytest.approx(scored.weights, abs=1e-6)


def test_empty_training_set_yields_zero_scores(spark):
    input_df = table(
        spark, [(None, "a b"), (1, None), (1, None)], "doc_id long, text string"
    )
    expected = [(None, True, 3, 0, 0, 0.0, 0.0)] + [(1, True, 1, 0, 0, 0.0, 0.0)] * 2
    assert_rows_equal(score_documents(input_df, lit(None)).scores, expected)


@pytest.mark.parametrize(
    ("texts", "n_sent"),
    [
        # Of each text's trigrams, only those ending in "a" and "b" are shuffled.
        (["a b c d e", "a b x y z"], [12, 12, 4]),
        (["a b c", "x y z"], [8, 8, 0]),
    ],
)
def test_chunk_local_ngrams_are_not_shuffled(spark, monkeypatch, texts, n_sent):
    shuffled_counts = []

    def spy_map_groups(*args):
        counts_df = map_groups(*args)
        shuffled_counts.append(counts_df.select(explode("counts")).count())
        return counts_df

    monkeypatch.setattr(language_model, "map_groups", spy_map_groups)
    scored = score_documents(documents(spark, texts), col("doc_id") == 0, chunk_bytes=1)
    assert shuffled_counts == n_sent
    assert_scores_match_reference(scored, list(enumerate(texts)), texts[:1])


def test_equal_counts_are_contiguous_within_each_shard():
    grams = np.arange(8, dtype=np.uint64)
    counts = np.array([1, 300, 2, 1, 1, 300, 2, 1])
    shards, sort_order = language_model._assign_shards(grams, counts, n_shards=2)
    assert shards[sort_order].tolist() == [0, 0, 0, 0, 1, 1, 1, 1]
    assert counts[sort_order].tolist() == [1, 1, 2, 2, 1, 1, 300, 300]


def test_edge_case_rows_in_separate_chunks_use_global_counts(spark):
    training = [
        (1, "a b c a b c"),
        (1, "p q r"),
        (1, "p q r"),
        (2, None),
        (3, ""),
        (4, "b c d e"),
    ]
    held_out = [
        (None, "c d e"),
        (None, "u v w"),
        (-1, "u v w"),
        (-1, None),
        (-2, "a b c d"),
    ]
    input_df = table(spark, training + held_out, "doc_id long, text string")
    scored = score_documents(
        input_df, col("doc_id") > 0, deleted_percent=50, chunk_bytes=1
    )
    assert_scores_match_reference(
        scored, training + held_out, [text for _, text in training]
    )


def test_cogroups_chunks_with_counts_without_shuffle(spark, monkeypatch, capsys):
    def explain_and_materialize(scores_df):
        scores_df.explain()
        return storage.materialize(scores_df)

    monkeypatch.setattr(language_model, "materialize", explain_and_materialize)
    score_documents(documents(spark, TEXTS[:9]), lit(True), max_steps=0)
    plan = capsys.readouterr().out
    assert "FlatMapCoGroups" in plan and "Exchange" not in plan


def test_failed_run_cleans_up_tables_and_files(spark, monkeypatch, tmp_path):
    def fail(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(language_model, "_learn_weights", fail)
    monkeypatch.setattr(storage, "shared_folder", lambda _: os.path.relpath(tmp_path))
    tables_before = spark.catalog.listTables()
    with pytest.raises(RuntimeError, match="stopped"):
        score_documents(documents(spark, TEXTS[:9]), lit(True), order=1)
    assert spark.catalog.listTables() == tables_before
    assert list((tmp_path / "stopcast").iterdir()) == []
