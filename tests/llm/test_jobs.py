"""Test the jobs and the pipeline on realistic, empty and edge-case tables."""

import re
import zlib
from html import unescape

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from stopcast.llm import jobs, jobs_sql
from stopcast.sources.storage import materialize
from stopcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    table,
    with_conflicting_columns,
)
from tests.support import append_part_file, assert_matches_sql, read_arrow, read_pandas


def in_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


def join_with_source(result_df, data_dir, table_name, join_key="doc_id"):
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(read_pandas(data_dir, table_name), on=join_key, validate="1:1")
    )


def test_near_duplicates(spark, tables):
    assert_matches_sql(
        jobs.near_duplicates(spark, tables), tables, jobs_sql.NEAR_DUPLICATE_GROUPS
    )


def test_benchmark_overlap(spark, tables):
    assert_matches_sql(
        jobs.benchmark_overlap(spark, tables), tables, jobs_sql.BENCHMARK_OVERLAP
    )


def test_license_mentions(spark, tables):
    result_df = jobs.license_mentions(spark, tables)
    assert_matches_sql(
        result_df.drop("labels", "score"), tables, jobs_sql.COMMON_LICENSE_NAMES
    )
    distinct_rows = set(result_df.select("base_labels", "labels", "score").collect())
    assert {("", "", 0.0), ("mit", "mit", 1.0), ("", "cc-by-nc", 1.0)} <= distinct_rows


def test_language_model_scores(spark, tables):
    result_df = jobs.language_model_scores(spark, tables)
    doc_ids = read_arrow(tables, "documents")["doc_id"].to_pylist()
    sql = jobs_sql.build_unigram_scores_sql(
        [doc_id for doc_id in doc_ids if in_fold(doc_id, 7)]
    )
    assert_matches_sql(result_df.drop("score", "perplexity"), tables, sql)
    assert (
        result_df.where("held_out").selectExpr("sum(score - base_score)").first()[0] > 0
    )


def test_language_accuracy_on_held_out_documents(spark, tables):
    result_pdf = join_with_source(jobs.languages(spark, tables), tables, "documents")
    assert result_pdf.held_out.tolist() == [
        in_fold(doc_id, 4) for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.98


def test_toxicity_precision_and_recall_on_held_out_documents(spark, tables):
    result_pdf = join_with_source(jobs.toxicity_scores(spark, tables), tables, "labels")
    assert (result_pdf.predicted == (result_pdf.score >= 0.3)).all()
    result_pdf = result_pdf[result_pdf.held_out]
    assert result_pdf.toxic[result_pdf.predicted == 1].mean() > 0.85
    assert result_pdf.predicted[result_pdf.toxic == 1].mean() > 0.6


def test_main_texts_match_article_content(spark, tables):
    result_pdf = join_with_source(
        jobs.main_texts(spark, tables), tables, "pages", "page_id"
    )
    articles = (
        re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        for html in result_pdf.html
    )
    expected = [
        " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert result_pdf.text.tolist() == expected
    assert result_pdf.n_chars.tolist() == list(map(len, expected))


def test_packing_plan_has_high_utilization(spark, tables):
    plan_pdf = join_with_source(
        jobs.packing_plan(spark, tables).where("piece = 0"), tables, "documents"
    )
    assert len(plan_pdf) == len(read_arrow(tables, "documents"))
    sequences_pdf = plan_pdf.drop_duplicates("sequence_id")
    assert sequences_pdf.sequence_tokens.sum() > 0.98 * sequences_pdf.capacity.sum()


@pytest.mark.parametrize(
    "job",
    [
        jobs.main_texts,
        jobs.license_mentions,
        jobs.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, small_tables, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "pages"):
        append_part_file(tmp_path, name, read_arrow(small_tables, name)[:0])
    assert job(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_drops_expected_documents(spark, tables):
    corpus_df = read_table(spark, tables, "documents")
    clean_ids_df = (
        read_table(spark, tables, "labels")
        .where("toxic = 0 AND quality = 1")
        .select("doc_id")
    )
    long_clean_df = corpus_df.join(clean_ids_df, "doc_id").where("n_chars > 3000")
    words = long_clean_df.orderBy("doc_id").first().text.split()
    text = " ".join(reversed(words))
    benchmark_text = read_arrow(tables, "benchmark")["text"][0].as_py()
    # The toxic text in document -2 is synthetic test data.
    injected_rows = [
        (-1, "12345"),
        (-2, " ".join(words[:40]) + " stupid idiot, pathetic scum"),
    ]
    injected_rows += [
        (-3, replace_random_words(text, 0, 2)),
        (-4, f"{' '.join(sorted(words)[::5])} {benchmark_text}"),
    ]
    injected_rows += [
        (-5, text),
        (-5, text),
        (None, text),
        *enumerate(EDGE_CASE_TEXTS, 10**6),
    ]
    injected_df = table(spark, injected_rows, "doc_id long, text string")
    docs_df = with_conflicting_columns(
        corpus_df.unionByName(injected_df, allowMissingColumns=True)
    )
    expected_dtypes = docs_df.dtypes
    dropped_ids_by_stage = []

    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, tables))
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.count() > 0.8 * previous_df.count()
        )
        dropped_df = (
            previous_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .where("doc_id < 0")
        )
        dropped_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in dropped_df.collect())
        )
    assert dropped_ids_by_stage == [[-1], [-2], [-5, -3], [-4]]

    plan_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables).where(
        col("piece") == 0
    )
    assert plan_df.count() == docs_df.count()
    assert plan_df.select("doc_id").exceptAll(docs_df.select("doc_id")).isEmpty()
