"""Toxicity scoring with weak supervision.

Labeling functions vote on every training text. A label model estimates their accuracies and
correlations from their agreement, and assigns each text a probability of being toxic. A linear
classifier is trained on those soft labels, so it also learns terms that no labeling function lists.
Ground-truth labels are optional: they supply additional word lists and anchor the label model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from stopcast.llm.frames import DOC_ID, TEXT, in_sample, make_text_udf, expand_struct
from stopcast.llm.label_model import LabelModel
from stopcast.llm.terms import (
    SLICE_BYTES,
    TermList,
    TermMatrix,
    collect_term_matrix,
    select_predictive_terms,
)
from stopcast.llm.voters import (
    STANDARD_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    LabelingFunction,
    mine_labeling_functions,
)
from stopcast.sources.storage import Scratch

DEFAULT_THRESHOLD = 0.3

_TYPICAL_WORDS = 200
_GRADIENT_DESCENT_STEPS = 300
_L1_PENALTY, _L2_PENALTY = 0.5, 0.05


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_design_matrix(
    matrix: TermMatrix, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as COO rows, columns and values.

    The features are each term's log count, that value again where the term is dense, the text's
    log length, and a constant 1 for the intercept.
    """
    text_indices = np.arange(len(matrix.n_words))
    dense = matrix.is_dense()
    log_counts = np.log2(1 + matrix.counts)
    log_lengths = np.log((matrix.n_words + 1) / _TYPICAL_WORDS)
    non_term_columns = np.repeat([2 * n_terms, 2 * n_terms + 1], len(text_indices))
    return (
        np.concatenate([matrix.rows, matrix.rows[dense], text_indices, text_indices]),
        np.concatenate(
            [matrix.columns, n_terms + matrix.columns[dense], non_term_columns]
        ),
        np.concatenate(
            [
                log_counts,
                log_counts[dense],
                log_lengths.clip(0),
                np.ones(len(text_indices)),
            ]
        ),
    )


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression with two weights per term, a text length weight and an intercept."""

    terms: TermList
    weights: np.ndarray

    @classmethod
    def fit(
        cls, terms: TermList, matrix: TermMatrix, targets: np.ndarray
    ) -> LinearClassifier:
        """Minimize regularized cross-entropy against soft targets using projected Adam.

        Term weights are non-negative, so harmless words cannot be used to hide abuse. The intercept
        gets one non-toxic pseudo-observation, so the model predicts non-toxic when it has no data.
        """
        rows, columns, values = _build_design_matrix(matrix, len(terms))
        is_term = np.arange(2 * len(terms) + 2) < 2 * len(terms)
        weights, momentum, second_moment = np.zeros((3, len(is_term)))
        weights[-1] = -3.0
        for step in range(_GRADIENT_DESCENT_STEPS):
            errors = (
                _sigmoid(np.bincount(rows, values * weights[columns], len(targets)))
                - targets
            )
            gradient = np.bincount(columns, values * errors[rows], len(weights))
            gradient = gradient + is_term * (_L1_PENALTY + _L2_PENALTY * weights)
            gradient[-2:] += weights[-2], _sigmoid(weights[-1])
            momentum = 0.8 * momentum + 0.2 * gradient
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            weights -= (
                0.3
                * (1 - step / _GRADIENT_DESCENT_STEPS)
                * momentum
                / (np.sqrt(second_moment) + 1e-6)
            )
            weights[is_term] = weights[is_term].clip(0)
        term_weights = weights[is_term].reshape(2, len(terms))
        nonzero_ids = np.flatnonzero(term_weights.any(axis=0))
        selected_terms = TermList([terms.terms[term_id] for term_id in nonzero_ids])
        return cls(
            selected_terms, np.append(term_weights[:, nonzero_ids], weights[-2:])
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of being toxic."""
        rows, columns, values = _build_design_matrix(
            self.terms.count_in(texts), len(self.terms)
        )
        return pa.array(_sigmoid(np.bincount(rows, values * self.weights[columns])))


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, their fitted label model, and the classifier used for scoring."""

    voters: Sequence[LabelingFunction]
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self) -> Column:
        """Return the probability that the ``text`` column is toxic."""
        return make_text_udf(self.classifier.predict, "double", max_bytes=SLICE_BYTES)(
            TEXT
        )


def _fit_label_model(lf_set: LabelingFunctionSet, votes: DataFrame) -> LabelModel:
    """Fit the label model on all rows, collecting one row per distinct vote pattern and label."""
    patterns = votes.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    return LabelModel.fit(
        lf_set.unpack(patterns["votes"].to_numpy()),
        patterns["count"].to_numpy(),
        patterns["label"].fill_null(np.nan).to_numpy(),
        np.array([lf.label for lf in lf_set.voters], int),
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: Sequence[LabelingFunction] = STANDARD_LABELING_FUNCTIONS,
    sample_documents: int = 40_000,
    max_terms: int = 8192,
) -> ToxicityModel:
    """Fit on ``documents`` (``doc_id``, ``text``) and optional ``labels`` (``doc_id``, ``toxic``).

    The label model is fitted on the votes of all documents. A sample of about ``sample_documents``
    distinct texts is used to mine word lists and to train the classifier on up to ``max_terms``
    terms. Null labels are ignored, and conflicting labels resolve to toxic.
    """
    texts = documents.select(DOC_ID, TEXT)
    with Scratch(documents.sparkSession) as scratch:
        if labels is None:
            labels = texts.select(DOC_ID, lit(0).alias("toxic")).limit(0)
        label = F.max((col("toxic").cast("double") > 0).cast("double")).alias("label")
        known_labels = scratch.keep(labels.groupBy(DOC_ID).agg(label))

        sampled_texts = texts.filter(
            in_sample(col(TEXT), sample_documents, texts.count())
        )
        sampled_texts = sampled_texts.join(known_labels, DOC_ID, "left").groupBy(TEXT)
        sample = scratch.keep(sampled_texts.agg(F.max("label").alias("target")))
        labelled = sample.dropna(subset="target")
        candidates = select_predictive_terms(labelled, max_terms)
        lf_set = LabelingFunctionSet(
            [
                *labeling_functions,
                *mine_labeling_functions(
                    candidates, *collect_term_matrix(labelled, candidates)
                ),
            ]
        )

        votes_udf = make_text_udf(
            lambda batch: pa.array(lf_set.vote(batch)), "long", max_bytes=SLICE_BYTES
        )
        votes = texts.select(DOC_ID, votes_udf(TEXT).alias("votes")).join(
            known_labels, DOC_ID, "left"
        )
        label_model = _fit_label_model(lf_set, votes)

        posterior_udf = make_text_udf(
            lambda batch: pa.array(
                label_model.posterior(lf_set.unpack(lf_set.vote(batch)))
            ),
            "double",
            max_bytes=SLICE_BYTES,
        )
        training_data = scratch.keep(
            sample.withColumn("target", coalesce("target", posterior_udf(TEXT)))
        )
        terms = select_predictive_terms(training_data, max_terms)
        classifier = LinearClassifier.fit(
            terms, *collect_term_matrix(training_data, terms)
        )
    return ToxicityModel(lf_set.voters, label_model, classifier)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the columns ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text. A null or empty text scores the same as any short text with
    no predictive terms.
    """
    score = model.score()
    predicted = (score >= threshold).cast("int")
    return expand_struct(
        documents, struct(score.alias("score"), predicted.alias("predicted"))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the documents that score below ``threshold``."""
    return documents.filter(model.score() < threshold)
