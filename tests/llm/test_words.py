"""Tests for word tokenization, hashing and batch slicing."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopcast.llm import words
from stopcast.llm.frames import iter_slices
from tests.llm import corpus

ALPHABETS = [
    (words.NON_WHITESPACE, corpus.UNSPACED),
    (words.ALPHANUMERIC, corpus.ALPHANUMERIC),
]
TEXTS = st.lists(st.none() | st.text("aAbZ \t\n\x00.,_é😀", max_size=60), max_size=6)


@pytest.mark.parametrize(
    "alphabet, pattern", ALPHABETS, ids=["unspaced", "alphanumeric"]
)
@settings(deadline=None)
@given(texts=TEXTS, size=st.integers(1, 5))
def test_words_and_shingles_match_regex_reference(alphabet, pattern, texts, size):
    tokenized = words.TokenizedTexts.of(
        pa.array(["skipped", *texts], pa.string())[1:], alphabet
    )
    expected = [corpus.words_of(text, pattern) for text in texts]
    assert tokenized.counts().tolist() == list(map(len, expected))
    assert tokenized.strings().to_pylist() == sum(expected, [])

    shingles = [
        tuple(tokens[start : start + size])
        for tokens in filter(None, expected)
        for start in range(max(len(tokens) - size + 1, 1))
    ]
    hashes = tokenized.shingles(size)[1].tolist()
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_length_and_every_character():
    texts = ["a" * n for n in range(1, 40)] + [
        "a" * n + "b" + "a" * (39 - n) for n in range(40)
    ]
    assert len(
        set(words.TokenizedTexts.of(pa.array(texts), words.NON_WHITESPACE).hashes())
    ) == len(texts)


def test_slices_respect_byte_and_row_limits_and_isolate_oversized_text():
    texts = pa.array(["aaaa", "bbbb", "c" * 50, None, "", "", "", "dd"])
    bounds = [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in iter_slices(texts, max_bytes=10, max_rows=3)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 6), (6, 8)]
