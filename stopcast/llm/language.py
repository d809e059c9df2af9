"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters use the same hash functions
and are stored side by side, one bit per language in every slot. ANDing an n-gram's slots thus
gives the mask of all languages that contain it. A text's masks are counted per language, the
counts are corrected for each filter's false positives, and the top-scoring language is predicted.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, desc

from stopcast.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from stopcast.llm.frames import (
    TEXT,
    in_sample,
    map_slices,
    make_text_udf,
    expand_struct,
)
from stopcast.sources.storage import Scratch
from stopcast.sources.tables import create_local_table
from stopcast.validation import InputError

UNDETERMINED = "und"
NGRAM_SIZES = (2, 4, 5)
MAX_LANGUAGES = 4096

_ROLLING_HASH_MULTIPLIER = np.uint32(0x01000193)
_PROBE_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B], np.uint32)
_SLOTS_PER_NGRAM = 12
_SLICE_BYTES = 1 << 17
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class _CharacterHashes:
    """Texts as hashes of lowercased letters and marks; each run of other characters is one 0."""

    def __init__(self, texts: pa.Array):
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        char_counts = np.bincount(code_points)
        symbol_table = np.zeros(len(char_counts), np.uint32)
        for code_point in np.flatnonzero(char_counts).tolist():
            category = unicodedata.category(chr(code_point))[0]
            if category in "LM":
                # The lowest bit distinguishes letters from marks.
                symbol_table[code_point] = zlib.crc32(
                    chr(code_point).lower().encode()
                ) & ~1 | (category == "L")
        symbols = symbol_table.take(code_points)
        starts = lengths_to_offsets(list(map(len, padded)))[:-1]

        keep_mask = symbols != 0
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[starts] = True
        positions = np.flatnonzero(keep_mask)
        self.symbols = symbols.take(positions)
        self.bounds = np.append(np.searchsorted(positions, starts), len(positions))
        self.has_letter = np.bitwise_or.reduceat(symbols, starts) & 1 == 1

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per size, all n-gram hashes and the positions of those that overrun their text."""
        padded = np.append(self.symbols, np.zeros(max(NGRAM_SIZES), np.uint32))
        hashes = np.zeros(len(self.symbols), np.uint32)
        for size in range(1, max(NGRAM_SIZES) + 1):
            hashes = (hashes ^ hashes >> 15) * _ROLLING_HASH_MULTIPLIER + padded[
                size - 1 :
            ][: len(hashes)]
            hashes += np.uint32(size)
            if size in NGRAM_SIZES:
                n_invalid = np.minimum(np.diff(self.bounds), size - 1)
                yield hashes, concat_ranges(self.bounds[1:] - n_invalid, n_invalid)


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    shift = 33 - n_slots.bit_length()
    return (
        (hashes * multiplier >> shift).astype(np.intp)
        for multiplier in _PROBE_MULTIPLIERS
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters; ``languages[l]`` uses bit ``l % 8`` of ``planes[l // 8]``."""

    languages: Sequence[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls, ngrams_by_lang: dict[str, np.ndarray], max_bytes: int
    ) -> LanguageFilters:
        """Build filters from each language's n-gram hashes, using at most ``max_bytes``."""
        n_planes = -(-len(ngrams_by_lang) // 8)
        target_slots = (
            2 * _SLOTS_PER_NGRAM * max(map(len, ngrams_by_lang.values()), default=0)
        )
        n_slots = 1 << max(
            min(target_slots, max_bytes // max(n_planes, 1)).bit_length() - 1, 1
        )
        planes = np.zeros((n_planes, n_slots), np.uint8)
        fp_rates = np.zeros(len(ngrams_by_lang))
        for lang_id, hashes in enumerate(ngrams_by_lang.values()):
            plane = planes[lang_id // 8]
            bit = np.uint8(1 << lang_id % 8)
            for slots in _hash_to_slots(hashes, n_slots):
                plane[slots] |= bit
            fp_rates[lang_id] = (np.count_nonzero(plane & bit) / n_slots) ** len(
                _PROBE_MULTIPLIERS
            )
        return cls(list(ngrams_by_lang), planes, fp_rates)

    def _coverage(self, characters: _CharacterHashes) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains."""
        text_indices = get_parent_indices(characters.bounds)
        n_texts = len(characters.has_letter)
        offsets = text_indices * 256
        hits = np.zeros((n_texts, len(self.planes), 8))
        ngram_counts = np.zeros(n_texts)
        for hashes, invalid in characters.grams():
            ngram_counts += np.diff(characters.bounds) - np.bincount(
                text_indices[invalid], minlength=n_texts
            )
            probes = list(_hash_to_slots(hashes, self.planes.shape[1]))
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slots) for slots in probes])
                masks[invalid] = 0
                mask_counts = np.bincount(offsets + masks, minlength=n_texts * 256)
                hits[:, plane_index] += (
                    mask_counts.reshape(n_texts, 256) @ _BYTE_TO_BITS
                )
        hit_rates = (
            hits.reshape(n_texts, -1)[:, : len(self.languages)]
            / ngram_counts.clip(1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        ).clip(1e-9)

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        characters = _CharacterHashes(texts)
        lang_ids = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            coverage = self._coverage(characters)[characters.has_letter]
            lang_ids[characters.has_letter] = coverage.argmax(axis=1)
            score[characters.has_letter] = coverage.max(axis=1).clip(0, 1)
        names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=names.take(lang_ids), score=score)

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column that applies :meth:`identify` to the ``text`` column."""
        broadcast_filters = spark.sparkContext.broadcast(self)
        return make_text_udf(
            lambda texts: broadcast_filters.value.identify(texts),
            "lang_pred string, score double",
            max_bytes=_SLICE_BYTES,
        )(TEXT)


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[list]:
    languages = batch["language"].to_numpy()
    for language in set(languages.tolist()):
        characters = _CharacterHashes(batch[TEXT].filter(languages == language))
        valid_hashes = np.concatenate(
            [np.delete(hashes, invalid) for hashes, invalid in characters.grams()]
        )
        ngrams, counts = np.unique(valid_hashes, return_counts=True)
        yield [np.full(len(ngrams), language), ngrams.view(np.int32), counts]


def fit_language_filters(
    labelled_df: DataFrame,
    documents_per_language: int = 5000,
    min_frequency: float = 1e-6,
    min_frequency_ratio: float = 0.3,
    max_bytes: int = 64 << 20,
) -> LanguageFilters:
    """Fit the filters on ``text`` and ``lang``, ignoring rows where either is null.

    Each language is fitted on a sample of about ``documents_per_language`` distinct texts. Its
    filter holds the n-grams with a relative frequency of at least ``min_frequency``, so at most
    ``1 / min_frequency`` of them. That frequency must also reach ``min_frequency_ratio`` times the
    n-gram's highest in any language, which excludes foreign-language quotations and boilerplate.
    """
    spark = labelled_df.sparkSession
    labelled_df = labelled_df.select(
        col("lang").cast("string").alias("lang"), TEXT
    ).dropna()
    lang_counts = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    lang_counts = lang_counts.take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise InputError(
            f"lang has more than {MAX_LANGUAGES} values, so it names no languages"
        )
    lang_rows = [(*row, lang_id) for lang_id, row in enumerate(lang_counts)]
    languages_df = create_local_table(
        spark, lang_rows, "lang string, n_rows long, language int"
    )
    is_sampled = in_sample(col(TEXT), documents_per_language, col("n_rows"))
    sample_df = (
        labelled_df.join(broadcast(languages_df), "lang")
        .filter(is_sampled)
        .select("language", TEXT)
    )

    partial_counts_df = map_slices(
        sample_df.distinct(),
        _count_ngrams,
        "language int, gram int, n long",
        max_bytes=1 << 21,
    )
    with Scratch(spark) as scratch:
        counts_df = scratch.keep(
            partial_counts_df.groupBy("language", "gram").agg(F.sum("n").alias("n"))
        )
        totals_df = counts_df.groupBy("language").agg(F.sum("n").alias("total"))
        frequency = col("n") / col("total")
        frequent_df = counts_df.join(broadcast(totals_df), "language").filter(
            frequency >= min_frequency
        )
        with_max_df = frequent_df.withColumn(
            "top", F.max(frequency).over(Window.partitionBy("gram"))
        )
        selected_df = with_max_df.filter(frequency >= min_frequency_ratio * col("top"))
        ngram_table = (
            selected_df.groupBy("language").agg(collect_list("gram")).toArrow()
        )

    ngrams_by_lang = {row["lang"]: np.zeros(0, np.uint32) for row in lang_counts}
    for lang_id, ngrams in zip(*ngram_table.columns, strict=True):
        ngrams_by_lang[lang_counts[lang_id.as_py()]["lang"]] = (
            ngrams.values.to_numpy().view(np.uint32)
        )
    return LanguageFilters.of(ngrams_by_lang, max_bytes)


def identify_languages(documents_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if no
    language was fitted. Ties go to the language with more training rows, then to the first by name.
    """
    return expand_struct(documents_df, filters.prediction(documents_df.sparkSession))


def keep_known_languages(
    documents_df: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.2,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents whose predicted language reaches ``min_score`` and is in ``wanted``, if given.

    This drops texts without letters, gibberish and writing not seen in training. If no language
    was fitted, texts cannot be scored, so every text that contains a letter is kept.
    """
    if not filters.languages:
        return documents_df.filter(col(TEXT).rlike(r"\p{L}"))
    prediction = filters.prediction(documents_df.sparkSession)
    allowed_languages = set(filters.languages if wanted is None else wanted) - {
        UNDETERMINED
    }
    is_allowed = prediction["lang_pred"].isin(sorted(allowed_languages))
    return documents_df.filter(is_allowed & (prediction["score"] >= min_score))
