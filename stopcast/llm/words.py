"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopcast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    whole,
)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


# Words are delimited by ASCII whitespace, or by any non-alphanumeric ASCII character.
NON_WHITESPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def concat_utf8(texts: pa.Array, terminator: str) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the UTF-8 bytes and offsets.

    Null texts are treated as empty.
    """
    terminated = pc.binary_join_element_wise(
        whole(texts).cast(pa.string()).fill_null(""), "", terminator
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if len(terminated) else b""
    ), offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Tokenize texts into words, lowercasing A-Z. Null texts produce no words."""
        raw, byte_offsets = concat_utf8(texts, " ")
        data = np.frombuffer(
            b"".join([b" ", raw.translate(translation_table), b" " * 8]), np.uint8
        )
        in_word = data != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, byte_offsets + 1),
            byte_offsets + 1,
        )

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def strings(self) -> pa.StringArray:
        """Return all words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.StringArray.from_buffers(
            2 * len(self),
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def code_points(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_starts[text_indices]
        n_skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - n_skipped

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, read in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        first_chunks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunks + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        offsets = 8 * concat_ranges(1, n_chunks)
        chunks = uint64_view[self.starts[word_indices] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        salted = mix64(chunks + mix64(hashes[word_indices] + offsets.view(np.uint64)))
        hashes[long_words] = np.add.reduceat(salted, lengths_to_offsets(n_chunks)[:-1])
        return hashes

    def running_hashes(self, max_size: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n-gram size up to ``max_size`` with the rolling hash starting at each word.

        N-grams that cross a text boundary are included, but their hashes are meaningless.
        """
        word_hashes = ngram_hashes = self.hashes()
        yield 1, ngram_hashes
        for size in range(2, max_size + 1):
            ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA
            ngram_hashes += word_hashes[size - 1 :]
            yield size, ngram_hashes

    def windows(
        self, sizes: Collection[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each size with the start word indices and hashes of its n-grams within a text."""
        words_remaining = np.repeat(self.bounds[1:], self.counts()) - np.arange(
            len(self)
        )
        for size, ngram_hashes in self.running_hashes(max(sizes, default=0)):
            if size in sizes:
                start_indices = np.flatnonzero(words_remaining >= size)
                yield size, start_indices, ngram_hashes[start_indices]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word indices, hashes and per-text offsets of all ``size``-word shingles.

        A text with at least one word but fewer than ``size`` produces a single shingle.
        """
        counts = self.counts()
        n_shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        start_indices = concat_ranges(self.bounds[:-1], n_shingles)
        offsets = lengths_to_offsets(n_shingles)
        hashes = np.empty(len(start_indices), np.uint64)
        for length, ngram_hashes in self.running_hashes(size):
            if length < size:
                selected = offsets[:-1][counts == length]
            else:
                selected = np.repeat(counts >= size, n_shingles)
            hashes[selected] = ngram_hashes[start_indices[selected]]
        return start_indices, hashes, offsets
