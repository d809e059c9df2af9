"""Test license detection on verbatim and deliberately altered license text."""

import pytest

from stopcast.llm.license_templates import NOTICES, LicenseTemplate
from stopcast.llm.licenses import scan_licenses
from tests.llm.corpus import (
    ALPHANUMERIC,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.corpus import words_of as words

NOTICE = words(NOTICES[0].text, ALPHANUMERIC)

CASES = {
    "MIT license, mit-LICENSE": [("mit", 0, 2, 1.0), ("mit", 2, 2, 1.0)],
    "the Lesser General\nPublic License": [("lgpl", 1, 4, 1.0), ("gpl", 2, 3, 1.0)],
    "submit license, general public, public license, apache licenses, ends with mit": [],
    "license starts here; general public and public license": [],
    f"{prose(1, 50_000)} CC BY-NC 4.0": [("cc-by-nc", 50_000, 3, 1.0)],
    " ".join(["a", "b", *NOTICE, "c"]): [("mit", 2, 29, 1.0)],
    # In the next two texts, no single alignment diagonal reaches the vote threshold.
    " ".join([*NOTICE[:10], "x", *NOTICE[10:20], "y", *NOTICE[20:]]): [
        ("mit", 0, 31, 29 / 31)
    ],
    " ".join([*NOTICE[1:9], *NOTICE[10:19], *NOTICE[20:]]): [("mit", 0, 26, 26 / 29)],
    " ".join(NOTICE[:20]): [],
    " ".join(NOTICE[15:] + NOTICE[:15]): [],
    " ".join(NOTICE * 2): [("mit", 0, 29, 1.0), ("mit", 29, 29, 1.0)],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


def test_returns_expected_match_spans(spark):
    input_df = with_conflicting_columns(documents(spark, list(CASES)))
    results = scan_licenses(
        input_df.unionByName(input_df.drop("doc_id"), True).union(input_df)
    ).collect()
    assert len(results) == 3 * len(CASES)
    for row in results:
        assert [match[1:] for match in row.matches] == CASES[row.text]
        assert (row.n_words, row.key) == (len(words(row.text, ALPHANUMERIC)), "mine")


def test_accepts_single_word_templates_and_rejects_empty_ones(spark):
    input_df = documents(spark, ["Strictly Confidential, not for release"])
    templates = [
        LicenseTemplate("secret", "confidential"),
        LicenseTemplate("held", "not for release"),
    ]
    matches = scan_licenses(input_df, templates).first().matches
    assert [match[:3] for match in matches] == [(0, "secret", 1), (1, "held", 2)]
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(input_df, [LicenseTemplate("none", "...")])
