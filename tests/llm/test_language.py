"""Test language identification on synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from stopcast.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    keep_known_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

# Ten languages, so each filter slot needs two bytes. Adjacent languages share some consonants.
SYLLABLES = {
    f"l{n}": [c + v for c in "bcdfghjklmnpqrstvwxzçñ"[2 * n : 2 * n + 4] for v in "aeo"]
    for n in range(10)
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, prose(n, 300, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(8)
    ]
    quotation = prose(0, 30, SYLLABLES["l0"])
    rows += [(lang, quotation) for lang in SYLLABLES] + [
        (None, "words"),
        ("l3", None),
    ] * 2
    return fit_language_filters(table(spark, rows, "lang string, text string"))


def test_identifies_unseen_texts_case_insensitively(spark, filters):
    texts = [prose(99, 12, syllables).title() for syllables in SYLLABLES.values()]
    rows_by_id = collect_by_id(identify_languages(documents(spark, texts), filters))
    assert [rows_by_id[doc_id].lang_pred for doc_id in range(10)] == list(SYLLABLES)
    assert min(row.score for row in rows_by_id.values()) > 0.8


def test_prediction_uses_full_text(filters):
    text = prose(1, 2000, SYLLABLES["l1"]) + " " + prose(2, 60_000, SYLLABLES["l9"])
    assert filters.identify(pa.array([text]))[0]["lang_pred"].as_py() == "l9"


def test_score_corrects_for_false_positives_in_saturated_filter():
    ngram_hashes = np.random.default_rng(0).integers(0, 2**32, 60_000, np.uint32)
    filters = LanguageFilters.of(
        {"full": ngram_hashes, "sparse": ngram_hashes[:10]}, max_bytes=1 << 16
    )
    assert filters.planes.nbytes <= 1 << 16 and filters.false_positive_rates[0] > 0.6
    letters = [chr(code_point) for code_point in range(0x4E00, 0x5000)]
    assert (
        filters.identify(pa.array([prose(0, 20_000, letters)]))[0]["score"].as_py()
        < 0.03
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark, filters):
    input_df = with_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, "́"]))
    rows_by_id = collect_by_id(identify_languages(input_df, filters))
    assert {doc_id for doc_id, row in rows_by_id.items() if row.lang_pred == "und"} == {
        0,
        1,
        2,
        3,
        10,
    }
    assert all(
        0 <= row.score <= 1 and row["a.b"] == "mine" for row in rows_by_id.values()
    )


def test_keeps_known_or_requested_languages(spark, filters):
    texts = [
        prose(5, 40, SYLLABLES["l2"]),
        prose(5, 40, SYLLABLES["l7"]),
        "日本語の文章",
        "42",
        None,
    ]
    input_df = documents(spark, texts)
    assert set(collect_by_id(keep_known_languages(input_df, filters))) == {0, 1}
    assert set(
        collect_by_id(keep_known_languages(input_df, filters, wanted=["l7"]))
    ) == {1}


def test_empty_training_set_predicts_undetermined(spark):
    filters = fit_language_filters(table(spark, [], "lang string, text string"))
    input_df = documents(spark, ["words", "42"])
    assert {row[2:] for row in identify_languages(input_df, filters).collect()} == {
        ("und", 0.0)
    }
    assert set(collect_by_id(keep_known_languages(input_df, filters))) == {0}
