"""Tests for language identification, using synthetic languages."""

import pyarrow as pa
import pytest

from barovane.llm.language import fit_language_model, identify_languages
from tests.builders import collect_sorted_rows
from tests.llm.corpora import SYLLABLES, documents, generate_text, table

LANGUAGES = list(SYLLABLES)
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def make_labelled_examples(doc_ids: range) -> list[tuple]:
    return [
        (n, generate_text(20 + n % 80, n, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "xx"),
        (901, "123", "yy"),
        (902, generate_text(50, 0), None),
    ]
    return fit_language_model(
        table(spark, make_labelled_examples(range(450)) + invalid_rows, LABELLED_SCHEMA)
    )


def test_identifies_held_out_texts_with_high_confidence(spark, model):
    assert model.languages == tuple(sorted(LANGUAGES))
    predictions = identify_languages(
        table(spark, make_labelled_examples(range(1000, 1090)), LABELLED_SCHEMA), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and row.score > 0.9 and not row.rejected
        for row in predictions
    )


def test_prediction_uses_full_text(spark, model):
    text = generate_text(2000, 0, "de") + generate_text(9000, 1, "es")
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "es"
    )


def test_rejects_unknown_script(model):
    (prediction,) = model.predict(
        pa.array(["совсем другой язык и другое письмо"])
    ).to_pylist()
    assert prediction["rejected"] and prediction["lang_pred"] in LANGUAGES


def test_rejects_indistinguishable_languages(spark):
    rows = [
        (n, text, f"en-{n % 2}" if lang == "en" else lang)
        for n, text, lang in make_labelled_examples(range(900))
    ]
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    predictions = model.predict(
        pa.array([generate_text(300, 5000, "en"), generate_text(300, 5000, "de")])
    )
    assert predictions.field("rejected").to_pylist() == [True, False]


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    predictions = collect_sorted_rows(
        identify_languages(odd_docs, model), "doc_id", "lang_pred", "score"
    )
    assert [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ] == [(1, 0), (2, 0), (3, 0), (7, 0)]
    assert (
        len(predictions) == odd_docs.count()
        and identify_languages(no_docs, model).isEmpty()
    )


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0, "rejected": True}
    ]
