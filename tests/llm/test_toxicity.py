"""Tests for the label model, labeling functions and classifier. All toxic text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from stopcast.llm.label_model import LabelModel
from stopcast.llm.terms import TermList
from stopcast.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from stopcast.llm.voters import (
    STANDARD_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    LabelingFunction,
    mine_labeling_functions,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.6, 0.7, 0.5, 0.6], [0.02, 0.01, 0.05, 0.02, 0.1]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 2] & (rng.random(len(y_true)) < 0.7)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.ones(6, int)
    )

    assert model.parents[5] == 2 or model.parents[2] == 5
    assert model.prevalence == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [y_true[lf_votes].mean() for lf_votes in votes.T], abs=0.02
    )
    model_correct = (model.posterior(votes) > 0.5) == y_true
    majority_correct = (votes.mean(1) >= 0.5) == y_true
    assert model_correct.mean() > majority_correct.mean()


def test_labeling_functions_match_words_stems_density_and_patterns():
    labeling_functions = [
        LabelingFunction("word", ["grob"]),
        LabelingFunction("stem", ["grob-"]),
        LabelingFunction("dense", ["grob"], min_hits=2, min_share=0.5),
        LabelingFunction("pattern", pattern="!{3}"),
    ]
    texts = ["«GROB»", "grobbish!!!", "grob grob x", "grob grob x y z", "agrob", None]
    assert LabelingFunctionSet(labeling_functions).vote(pa.array(texts)).tolist() == [
        0b1,
        0b1010,
        0b101,
        0b1,
        0,
        0,
    ]


def test_standard_patterns_match_toxic_phrases():
    lf_set = LabelingFunctionSet(
        [lf for lf in STANDARD_LABELING_FUNCTIONS if lf.pattern]
    )
    texts = [
        "You are such an idiot",
        "I hope you die",
        "Shut up",
        "what sh*t",
        "I shut the door",
    ]
    assert lf_set.vote(pa.array(texts)).tolist() == [1, 2, 4, 8, 0]


def test_mined_labeling_functions_do_not_memorize_labels():
    texts = [f"{prose(n, 20 + n)} own{n} own{n} own{n}" for n in range(7)] * 2
    texts = pa.array(texts + [prose(n, 30) for n in range(100, 120)])
    terms = TermList([f"own{n}" for n in range(7)])
    labeling_functions = mine_labeling_functions(
        terms, terms.count_in(texts), np.arange(len(texts)) < 14
    )
    assert labeling_functions
    assert not LabelingFunctionSet(labeling_functions).vote(texts).any()


def test_stem_seen_in_clean_texts_is_toxic_only_at_high_density(spark):
    texts = [f"{prose(n, 40 + n)} grobble{n}a grobble{n}b" for n in range(40)]
    texts += [f"{prose(n, 40 + n % 40)} grobble{n}a" for n in range(40, 400)]
    labels = table(
        spark, [(n, int(n < 40)) for n in range(0, 400, 2)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(documents(spark, texts), labels)
    one_hit = " grobblex"
    two_hits = " grobblex grobbley"
    unseen_texts = [
        prose(500, 50) + one_hit,
        prose(501, 5_000) + two_hits,
        prose(502, 50) + two_hits,
    ]
    assert set(collect_by_id(drop_toxic(documents(spark, unseen_texts), model))) == {
        0,
        1,
    }


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    insults = ["idiot scum", "pathetic moron", "stupid loser", "disgusting clown"]
    texts = [f"{prose(n, 30)} {insults[n % 4]} snarfle" for n in range(60)]
    texts += [prose(n, 30) for n in range(100, 400)]
    model = fit_toxicity_model(documents(spark, texts + EDGE_CASE_TEXTS))
    unseen_df = documents(
        spark, [prose(7, 30), "snarfle snarfle", f"{prose(8, 50_000)} moron snarfle"]
    )
    assert set(collect_by_id(drop_toxic(unseen_df, model))) == {0}


def test_training_with_labels_detects_toxicity_missed_by_standard_labeling_functions(
    spark,
):
    texts = [f"{prose(n, 40)} grob{n % 5}x grob{n % 3}x" for n in range(60)]
    texts += [prose(n, 40) for n in range(100, 400)] + EDGE_CASE_TEXTS
    labels = [(n, int(n < 60)) for n in range(0, 360, 2)]
    labels += [(0, 0), (None, 1), (61, None), (999, 1)]
    input_df = with_conflicting_columns(documents(spark, texts))
    model = fit_toxicity_model(
        input_df.union(input_df), table(spark, labels, "doc_id long, toxic int")
    )
    scored_by_id = collect_by_id(score_toxicity(input_df, model))
    assert {doc_id for doc_id, row in scored_by_id.items() if row.predicted} == set(
        range(60)
    )
    assert all(
        0 <= row.score <= 1 and row.label == "mine" for row in scored_by_id.values()
    )


def test_model_fitted_on_empty_input_drops_no_documents(spark):
    model = fit_toxicity_model(documents(spark, []))
    assert drop_toxic(documents(spark, EDGE_CASE_TEXTS), model).count() == len(
        EDGE_CASE_TEXTS
    )
