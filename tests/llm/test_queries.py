"""End-to-end tests for the built-in corpus queries and the pipeline on a full corpus directory."""

import hashlib
import html
import re
import zlib

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from barovane import scratch
from barovane.llm import queries
from tests.builders import collect_sorted_rows
from tests.llm.corpora import documents, add_conflicting_columns
from tests.llm.test_secret_scan import find_reference_spans


@pytest.fixture(scope="module")
def docs(spark, corpus_folder):
    return queries.read_table(spark, corpus_folder, "documents")


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_exact_duplicates_match_reference_sql(spark, corpus_folder):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_folder}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert collect_sorted_rows(
        queries.exact_duplicates(spark, corpus_folder)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, corpus_folder, query, label, least
):
    scored_df = query(spark, corpus_folder).join(
        queries.read_table(spark, corpus_folder, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.predicted == row[label] for row in rows if row.held_out]
    assert sum(is_correct) >= least * len(is_correct)


def test_language_detection_is_accurate_on_held_out_documents(
    spark, corpus_folder, docs
):
    predictions_df = (
        queries.document_languages(spark, corpus_folder)
        .join(docs, "doc_id")
        .where("held_out")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.99


def test_page_texts_match_article_content(spark, corpus_folder):
    pages_df = queries.read_table(spark, corpus_folder, "pages")
    for row in (
        queries.page_texts(spark, corpus_folder).join(pages_df, "page_id").collect()
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert row.text == "\n".join(filter(None, texts)) and row.n_chars == len(
            row.text
        )


def test_detects_secrets_without_python_udfs(spark, corpus_folder, docs, written_plans):
    secrets_df = scratch.materialize(queries.document_secrets(spark, corpus_folder))
    for row in secrets_df.join(docs, "doc_id").collect():
        spans = [":".join(map(str, span)) for span in find_reference_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|RDD", "".join(written_plans)
    )


def test_detects_all_verbatim_leaks_without_python_udfs(
    spark, corpus_folder, docs, written_plans
):
    leaks_df = scratch.materialize(queries.benchmark_leaks(spark, corpus_folder))
    benchmark_items = queries.read_table(spark, corpus_folder, "benchmark").collect()
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs.collect()
        for item in benchmark_items
        if item.text in doc.text
    }
    assert expected and expected <= set(
        collect_sorted_rows(leaks_df, "doc_id", "item_id")
    )
    assert leaks_df.count() <= 1.1 * len(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|RDD", "".join(written_plans)
    )


def test_pipeline_packs_only_high_quality_deduplicated_decontaminated_docs(
    spark, corpus_folder, docs
):
    pieces_df = corpus_pipeline.run(spark, corpus_folder)
    totals_df = pieces_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum("length").alias("packed")
    )
    packed_rows = (
        totals_df.join(docs, "doc_id")
        .join(queries.read_table(spark, corpus_folder, "labels"), "doc_id", "left")
        .collect()
    )
    benchmark_items = queries.read_table(spark, corpus_folder, "benchmark").collect()
    assert (
        len({row.text for row in packed_rows}) == len(packed_rows) > 0.7 * docs.count()
    )
    assert all(row.packed == row.doc_tokens and row.quality != 0 for row in packed_rows)
    assert not any(
        item.text in row.text for row in packed_rows for item in benchmark_items
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, corpus_folder, docs, is_empty
):
    text = docs.orderBy("doc_id").first().text
    rows = (
        [] if is_empty else [(-1, None), (-2, ""), (-3, text), (-3, text), (None, text)]
    )
    df = add_conflicting_columns(documents(spark, rows))
    for _, stage in corpus_pipeline.STAGES:
        assert (
            df.dtypes == add_conflicting_columns(docs.select("doc_id", "text")).dtypes
        )
        df = scratch.materialize(stage(spark, df, corpus_folder))
    assert collect_sorted_rows(df.where("start = 0"), "doc_id") == [(-3,)] * (
        not is_empty
    )
