"""Term-based text features.

A term is a lowercased word, or a stem such as ``idiot-``, which matches all longer words with that
prefix. A term is *dense* in a text if it repeats too often, relative to the text's length, to be
incidental. Many terms are a weak signal when they occur once and a strong one when they are dense.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, desc, sqrt, xxhash64

from stopcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    factorize,
    get_parent_indices,
    unpack,
)
from stopcast.llm.frames import TEXT, map_slices, make_text_udf, expand_struct
from stopcast.llm.words import ALPHANUMERIC, TokenizedTexts

STEM_MARKER = "-"
STEM_LENGTHS = (4, 5, 6, 7)
SLICE_BYTES = 1 << 21
DENSE_HITS, DENSE_SHARE = 2, 0.004

_UNICODE_PUNCTUATION = "‘’‚“”„«»‹›…–—¡¿·• "


class _Vocabulary:
    """Dictionary encoding of a batch of texts: the distinct words and a code per occurrence."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts.of(texts, ALPHANUMERIC)
        encoded = self.words.strings().dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.entries = pc.utf8_trim(
            pc.utf8_lower(encoded.dictionary), _UNICODE_PUNCTUATION
        )
        self.lengths = pc.utf8_length(self.entries).to_numpy()

    def cut_to(self, length: int) -> pa.Array:
        return (
            pc.utf8_slice_codeunits(self.entries, 0, length) if length else self.entries
        )


@dataclass(frozen=True)
class TermMatrix:
    """COO document-term matrix: term ``columns[i]`` occurs ``counts[i]`` times in ``rows[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    def is_dense(self) -> np.ndarray:
        """Return a mask of the entries whose term is dense in their text."""
        return (
            self.counts >= np.maximum(DENSE_HITS, DENSE_SHARE * self.n_words)[self.rows]
        )


class TermList:
    """Distinct terms to match in texts."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        by_length = {}
        for term_id, term in enumerate(terms):
            length = len(term) - 1 if term.endswith(STEM_MARKER) else 0
            by_length.setdefault(length, {})[term.removesuffix(STEM_MARKER)] = term_id
        self._lookups = [
            (length, pa.array(list(term_to_id)), np.array([*term_to_id.values(), -1]))
            for length, term_to_id in by_length.items()
        ]

    def __len__(self) -> int:
        return len(self.terms)

    def count_in(self, texts: pa.Array) -> TermMatrix:
        """Count the occurrences of each term in each text."""
        vocabulary = _Vocabulary(texts)
        cells = [np.zeros(0, np.int64)]
        matches = []
        for length, lookup_terms, term_ids in self._lookups:
            indices = (
                pc.index_in(vocabulary.cut_to(length), lookup_terms)
                .fill_null(-1)
                .to_numpy()
            )
            matches.append(np.where(vocabulary.lengths > length, term_ids[indices], -1))
        if matches:
            positions = np.flatnonzero((np.max(matches, axis=0) >= 0)[vocabulary.codes])
            rows = vocabulary.words.text_of(positions)
            for code_to_term_id in matches:
                columns = code_to_term_id[vocabulary.codes[positions]]
                cells.append((rows << 32 | columns)[columns >= 0])
        cells, counts = np.unique(np.concatenate(cells), return_counts=True)
        return TermMatrix(
            cells >> 32, cells & 0xFFFFFFFF, counts, vocabulary.words.counts()
        )


def _compute_term_stats(batch: pa.RecordBatch) -> Iterator[list]:
    """Yield each term in a batch with its document frequency and the sum of those texts' targets.

    A second row counts only the texts in which the term is dense.
    """
    vocabulary = _Vocabulary(batch[TEXT])
    targets = batch["target"].to_numpy()
    cells = get_parent_indices(vocabulary.words.bounds) << 32 | vocabulary.codes
    cells, counts = np.unique(cells, return_counts=True)
    texts = cells >> 32
    word_codes = cells & 0xFFFFFFFF
    n_words = vocabulary.words.counts()
    for length in (0, *STEM_LENGTHS):
        is_longer = (vocabulary.lengths > length)[word_codes]
        texts = texts[is_longer]
        word_codes = word_codes[is_longer]
        counts = counts[is_longer]
        encoded = vocabulary.cut_to(length).dictionary_encode()
        cells, codes = factorize(texts << 32 | encoded.indices.to_numpy()[word_codes])
        matrix = TermMatrix(
            cells >> 32, cells & 0xFFFFFFFF, np.bincount(codes, counts), n_words
        )
        suffix = STEM_MARKER if length else ""
        for dense, selection in ((False, slice(None)), (True, matrix.is_dense())):
            rows = matrix.rows[selection]
            columns = matrix.columns[selection]
            doc_freqs = np.bincount(columns)
            target_sums = np.bincount(columns, targets[rows])
            term_ids = np.flatnonzero(doc_freqs)
            terms = pc.binary_join_element_wise(
                encoded.dictionary.take(term_ids), suffix, ""
            )
            yield [
                terms,
                np.full(len(term_ids), dense),
                doc_freqs[term_ids],
                target_sums[term_ids],
            ]


def select_predictive_terms(sample: DataFrame, max_terms: int) -> TermList:
    """Select the terms most significantly associated with a high ``target`` (between 0 and 1).

    A term must occur, or be dense, in at least two texts, and their mean target must be more than
    a third of the way from the overall mean to 1.
    """
    mean = sample.agg(avg("target")).first()[0] or 0.0
    schema = "term string, dense boolean, texts long, targets double"
    partial_stats = map_slices(
        sample, _compute_term_stats, schema, max_bytes=SLICE_BYTES
    )
    totals = partial_stats.groupBy("term", "dense").sum().toDF(*partial_stats.columns)
    lift = F.round(col("targets") / col("texts") - mean, 9)
    predictive = totals.filter((col("texts") > 1) & (lift > (1 - mean) / 3))
    top_terms = predictive.orderBy(desc(lift * sqrt("texts")), "term").limit(max_terms)
    # Aggregating after the limit makes a single task merge the top terms of each partition.
    return TermList(sorted(top_terms.agg(collect_set("term")).first()[0]))


def collect_term_matrix(
    sample: DataFrame, terms: TermList
) -> tuple[TermMatrix, np.ndarray]:
    """Collect a bounded sample's term counts and targets to the driver, ordered by text hash."""

    def count_terms(texts: pa.Array) -> pa.Array:
        batch_matrix = terms.count_in(texts)
        offsets = np.searchsorted(batch_matrix.rows, np.arange(len(texts) + 1))
        cells = to_struct_array(
            term=batch_matrix.columns.astype(np.int32),
            n=batch_matrix.counts.astype(np.int32),
        )
        return to_struct_array(
            cells=to_list_array(cells, offsets), n_words=batch_matrix.n_words
        )

    count_terms_udf = make_text_udf(
        count_terms,
        "cells array<struct<term: int, n: int>>, n_words long",
        max_bytes=SLICE_BYTES,
    )
    table = expand_struct(sample, count_terms_udf(TEXT)).withColumn(
        TEXT, xxhash64(TEXT)
    )
    table = table.toArrow().sort_by(TEXT)
    cells, offsets = unpack(table["cells"])
    columns, counts = (field.to_numpy() for field in cells.flatten())
    matrix = TermMatrix(
        get_parent_indices(offsets), columns, counts, table["n_words"].to_numpy()
    )
    return matrix, table["target"].to_numpy()
