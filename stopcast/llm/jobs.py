"""Jobs that run the operators on a directory of Parquet tables with production settings.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Jobs that train a model hold out one fold of the
documents and flag it in the output, so that the results also show how well the model generalises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from stopcast.llm.decontamination import find_contamination
from stopcast.llm.extraction import (
    extract_main_text,
    fit_extractor,
    generate_training_pages,
)
from stopcast.llm.frames import DOC_ID, TEXT
from stopcast.llm.language import fit_language_filters, identify_languages
from stopcast.llm.language_model import score_documents
from stopcast.llm.license_templates import COMMON_NAMES, STANDARD_TEMPLATES
from stopcast.llm.licenses import scan_licenses
from stopcast.llm.near_duplicates import find_near_duplicates
from stopcast.llm.packing import pack_documents
from stopcast.llm.similarity import SimilarityConfig
from stopcast.llm.tokenizer import Tokenizer
from stopcast.llm.toxicity import fit_toxicity_model, score_toxicity
from stopcast.sources.tables import read_table, spread


def held_out(n_folds: int) -> Column:
    """Return a predicate for the holdout set: the third of ``n_folds`` folds by CRC32 of the id."""
    return coalesce(crc32(col(DOC_ID).cast("string")) % n_folds == 2, lit(False))


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spread(read_table(spark, tables, "documents"), DOC_ID)


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main text as one line, without menus, adverts, comments or markup."""
    pages = read_table(spark, tables, "pages")
    model = fit_extractor(generate_training_pages(pages))
    extracted_df = extract_main_text(spread(pages, "page_id"), model, separator=" ")
    return extracted_df.select(
        "page_id", "url", TEXT, length(TEXT).cast("long").alias("n_chars")
    )


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language from its text, to validate or fill in the declared one."""
    documents = _read_documents(spark, tables).withColumn("held_out", held_out(4))
    filters = fit_language_filters(documents.filter("NOT held_out"))
    return identify_languages(documents, filters).select(
        DOC_ID, "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group near-duplicates by four-word shingles and flag the first of each group as ``kept``."""
    groups = find_near_duplicates(
        _read_documents(spark, tables), SimilarityConfig(shingle_words=4)
    )
    return groups.withColumn("kept", col(DOC_ID) == col("component_id"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's toxicity probability and whether it meets the rejection threshold."""
    documents = _read_documents(spark, tables).withColumn("held_out", held_out(4))
    labels = read_table(spark, tables, "labels").filter(~held_out(4))
    model = fit_toxicity_model(documents.filter("NOT held_out"), labels)
    return score_toxicity(documents, model).select(
        DOC_ID, "held_out", "score", "predicted"
    )


def license_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Detect licences in each document. The ``base`` columns cover the three most common names."""

    def concat_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    matches = col("matches")
    common_template_ids = list(map(STANDARD_TEMPLATES.index, COMMON_NAMES))
    base_matches = F.filter(
        matches, lambda match: match["template"].isin(common_template_ids)
    )
    return scan_licenses(_read_documents(spark, tables).select(DOC_ID, TEXT)).select(
        DOC_ID,
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        concat_labels(base_matches).alias("base_labels"),
        concat_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score documents with a trigram model of the corpus. High perplexity suggests low quality."""
    scores = score_documents(_read_documents(spark, tables), trains=~held_out(7)).scores
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def packing_plan(
    spark: SparkSession, tables: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in training sequences of 512 to 8,192 tokens."""
    return pack_documents(_read_documents(spark, tables), Tokenizer.load(vocabulary))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item ids."""
    benchmark = read_table(spark, tables, "benchmark")
    return find_contamination(_read_documents(spark, tables), benchmark).select(
        DOC_ID,
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
