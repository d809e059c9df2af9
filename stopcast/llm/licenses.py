"""Licence detection in documents by diagonal voting.

The hashes of all word n-grams of a document are joined to the n-grams of the templates. A match
votes for its *diagonal*: its position in the document minus that in the template, which is where
the template would start. Insertions and deletions shift the rest of a match to a nearby diagonal,
so votes are summed over neighbouring diagonals. Spans with enough votes are aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    lag,
    posexplode,
    struct,
    xxhash64,
)

from stopcast.llm.arrays import to_list_array, to_struct_array
from stopcast.llm.bloom import bloom_lookup_join
from stopcast.llm.frames import (
    TEXT,
    map_slices,
    make_text_udf,
    temp_column_name,
    expand_struct,
)
from stopcast.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from stopcast.llm.words import ALPHANUMERIC, TokenizedTexts
from stopcast.sources.storage import materialize
from stopcast.sources.tables import create_local_table

MAX_BROADCAST_NGRAMS = 500_000

_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = (
    "n_words long, matches array<struct<"
    "template: int, label: string, first_word: long, n_words: long, score: double>>"
)


class _TemplateIndex:
    """Tokenised templates and the n-gram size used to index each one."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], ngram_size: int, min_percent: int
    ):
        self.labels = [template.label for template in templates]
        self.words = TokenizedTexts.of(
            pa.array([t.text for t in templates], pa.string()), ALPHANUMERIC
        )
        self.strings = self.words.strings()
        self.lengths = self.words.counts()
        if not self.lengths.all():
            raise ValueError("every template needs at least one word")
        min_length = self.lengths.min(initial=ngram_size)
        self.gram_sizes = np.where(self.lengths >= ngram_size, ngram_size, min_length)
        self.min_percent = min_percent

    def grams(self, spark: SparkSession) -> DataFrame:
        """Return every template n-gram with its offset and its template's match thresholds.

        ``slack`` is the number of words that may differ. Each mismatch removes at most n votes.
        """
        slack = self.lengths * (100 - self.min_percent) // 100
        min_votes = np.maximum(self.lengths - self.gram_sizes * (slack + 1) + 1, 1)
        rows = []
        for size, starts, hashes in self.words.windows(set(self.gram_sizes.tolist())):
            template_ids = self.words.text_of(starts)
            offsets = starts - self.words.bounds[template_ids]
            columns = [
                hashes.view(np.int64),
                template_ids,
                offsets,
                slack[template_ids],
                min_votes[template_ids],
            ]
            rows += np.column_stack(columns)[
                self.gram_sizes[template_ids] == size
            ].tolist()
        schema = "gram long, template int, offset int, slack int, min_votes int"
        ngrams_df = create_local_table(spark, rows, schema)
        return broadcast(ngrams_df) if len(rows) <= MAX_BROADCAST_NGRAMS else ngrams_df

    def document_grams(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Yield every text's n-gram hashes in order, once for each n-gram size in use."""
        words = TokenizedTexts.of(batch[TEXT], ALPHANUMERIC)
        for _, starts, hashes in words.windows(set(self.gram_sizes.tolist())):
            offsets = np.searchsorted(starts, words.bounds)
            yield [batch["key"], to_list_array(hashes.view(np.int64), offsets)]

    def _align(
        self, words: pa.Array, template: int, low: int, high: int
    ) -> tuple | None:
        """Align a template between two diagonals; return the match, or None if it scores too low."""
        template_words = self.strings[
            self.words.bounds[template] : self.words.bounds[template + 1]
        ]
        start = max(low, 0)
        template_words, span_words = (
            template_words.to_pylist(),
            words[start : high + len(template_words)].to_pylist(),
        )
        blocks = SequenceMatcher(
            None, span_words, template_words, autojunk=False
        ).get_matching_blocks()[:-1]
        if not blocks:
            return None
        n_words = blocks[-1].a + blocks[-1].size - blocks[0].a
        n_matched = sum(block.size for block in blocks)
        max_length = max(n_words, len(template_words))
        if 100 * n_matched < self.min_percent * max_length:
            return None
        return (
            template,
            self.labels[template],
            start + blocks[0].a,
            n_words,
            n_matched / max_length,
        )

    def verify(self, texts: pa.Array, candidates: pa.Array) -> pa.Array:
        """Return each text's word count and the verified matches among its candidate spans."""
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        strings = words.strings() if candidates.null_count < len(texts) else None
        matches = []
        for row, spans in enumerate(candidates.to_pylist()):
            text_words = (
                strings[words.bounds[row] : words.bounds[row + 1]] if spans else None
            )
            aligned = {self._align(text_words, **span) for span in spans or ()} - {None}
            matches.append(sorted(aligned, key=lambda match: (match[2], match)))
        return to_struct_array(
            n_words=words.counts(), matches=pa.array(matches, pa.list_(_MATCH_TYPE))
        )


def _find_candidate_spans(votes_df: DataFrame) -> DataFrame:
    """Group nearby diagonals into bands and collect each text's bands that reach ``min_votes``."""
    group_cols = ["key", "template", "slack", "min_votes"]
    diagonals_df = votes_df.groupBy(*group_cols, "diagonal").count().repartition("key")
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("slack")
    with_band_df = diagonals_df.withColumn("band", count_if(is_new_band).over(window))
    bands_df = with_band_df.groupBy(*group_cols, "band").agg(
        F.min("diagonal").alias("low"),
        F.max("diagonal").alias("high"),
        F.sum("count").alias("n"),
    )
    spans = collect_list(struct("template", "low", "high")).alias("value")
    return bands_df.filter("n >= min_votes").groupBy("key").agg(spans)


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    ngram_size: int = 4,
    min_percent: int = 85,
) -> DataFrame:
    """Add ``n_words`` and the template ``matches``, ordered by position in the text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match has a
    ``template`` index, ``label``, zero-based ``first_word``, ``n_words`` and ``score``: the
    fraction of matching words, at least ``min_percent / 100``. Short names must therefore match
    exactly, and every exact occurrence is reported.

    A null or empty text has no words and no matches. Votes from duplicate texts are aggregated
    together, and only texts with a candidate span are shuffled.
    """
    spark = documents_df.sparkSession
    index = _TemplateIndex(templates, ngram_size, min_percent)
    join_key = xxhash64(TEXT)
    hashed_df = map_slices(
        documents_df.select(join_key.alias("key"), TEXT),
        index.document_grams,
        "key long, grams array<long>",
    )
    ngrams_df = hashed_df.select("key", posexplode("grams").alias("position", "gram"))
    votes_df = ngrams_df.join(index.grams(spark), "gram")
    spans_df = _find_candidate_spans(
        votes_df.withColumn("diagonal", col("position") - col("offset"))
    )

    spans_col = temp_column_name()
    with_spans_df = bloom_lookup_join(
        documents_df, join_key, materialize(spans_df), spans_col
    )
    return expand_struct(
        with_spans_df, make_text_udf(index.verify, _RESULT_SCHEMA)(TEXT, spans_col)
    ).drop(spans_col)
