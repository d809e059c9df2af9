"""Corpus pipeline: filter, deduplicate, decontaminate and pack documents into training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. Every
stage except packing is a filter that returns the retained rows unchanged, with all their columns.
An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopcast.llm.decontamination import drop_contaminated
from stopcast.llm.frames import DOC_ID
from stopcast.llm.jobs import held_out
from stopcast.llm.language import fit_language_filters, keep_known_languages
from stopcast.llm.near_duplicates import drop_near_duplicates
from stopcast.llm.packing import pack_documents
from stopcast.llm.tokenizer import Tokenizer
from stopcast.llm.toxicity import drop_toxic, fit_toxicity_model
from stopcast.sources.storage import Scratch, materialize
from stopcast.sources.tables import read_table, spread


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The ``lang`` label is only used for training, so it may be missing for a document.
    """
    return keep_known_languages(docs, fit_language_filters(docs.filter(~held_out(4))))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is classified as toxic. Null and empty texts are not toxic."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(4))
    return drop_toxic(docs, fit_toxicity_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Rows with no id or no words are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text yields one end token."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("language", filter_language),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = spread(read_table(spark, sf_dir, "documents"), DOC_ID)
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
