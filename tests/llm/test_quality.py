"""Tests for the quality classifier. All low-quality samples are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from barovane.llm import quality
from barovane.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, table, words

LABELS_SCHEMA = "doc_id bigint, label int"


def example(number: int) -> str:
    word_count = 30 + number * 7 % 300
    low_quality_texts = {
        0: " ".join(word.upper() + "!!" for word in words(word_count, number)),
        4: " | ".join(words(word_count, number)),
        8: " ".join(words(3, number) * word_count),
    }
    return low_quality_texts.get(number % 12) or generate_text(word_count, number)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(doc_id, example(doc_id)) for doc_id in range(360)])


@pytest.fixture(scope="module")
def model(spark, docs):
    return fit_quality_model(
        docs, table(spark, [(n, int(n % 4 > 0)) for n in range(240)], LABELS_SCHEMA)
    )


def test_filter_keeps_only_high_quality_held_out_documents(docs, model):
    filtered_df = filter_by_quality(docs.filter("doc_id >= 240"), model, 0.7)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n in range(240, 360) if n % 4
    ]


def test_log_density_matches_direct_computation(model):
    features = quality.compute_text_features(pa.array(map(example, range(240))))
    positive_features = features[np.arange(240) % 4 > 0]
    shrinkage_target = np.diag(np.maximum(features.var(axis=0), 0.01))
    covariance = 0.9 * np.cov(positive_features.T, bias=True) + 0.1 * shrinkage_target
    centered = features - positive_features.mean(axis=0)
    squared_distances = (centered * np.linalg.solve(covariance, centered.T).T).sum(
        axis=1
    )
    expected = np.log(0.75) - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
    assert model.good.log_density(features) == pytest.approx(expected)


def test_low_quality_suffix_lowers_score_of_long_text(spark, model):
    text = generate_text(300, 0) + " ".join(word + "###" for word in words(3000, 1))
    assert score_quality(documents(spark, [(1, text)]), model).first().score < 0.01


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    scores = collect_sorted_rows(score_quality(odd_docs, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores[1:4] == [(1, 0), (2, 0), (3, 0)] and scores[4] == scores[5]
    assert collect_sorted_rows(
        filter_by_quality(odd_docs, model, 0.0)
    ) == collect_sorted_rows(odd_docs)
    assert score_quality(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(1, 1)], 1), ([(1, 0), (2, None)], 0)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, docs, labels, score):
    model = fit_quality_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert {round(row.score) for row in score_quality(docs, model).collect()} == {score}
