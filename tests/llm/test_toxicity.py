"""Tests for the clause grammar and toxicity model training. All abusive text is synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barovane.llm.abuse_grammar import Symbol, build_cascade, clause_grammar
from barovane.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.builders import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, documents, generate_text, table

LABELS_SCHEMA = "doc_id bigint, label int"
GRAMMAR = clause_grammar()
CASCADE = build_cascade()


def score_texts(*texts: str) -> list[float]:
    return ToxicityModel().score(pa.array(texts)).field("score").to_pylist()


@given(st.lists(st.sampled_from(Symbol)))
def test_composed_transducer_matches_cascade(symbols):
    output_symbols, total_weight = symbols, 0.0
    for transducer in CASCADE:
        output_symbols, weight = transducer.apply(output_symbols)
        total_weight += weight
    assert GRAMMAR.apply(symbols) == (output_symbols, pytest.approx(total_weight))


def test_insult_score_depends_on_context():
    scores = score_texts(
        "You are an IDIOT!",
        "She is an idiot.",
        "What an idiot.",
        'The note said "you are an idiot."',
        "You are not an idiot.",
        "You are an idiom.",
    )
    assert scores == sorted(set(scores), reverse=True) and scores[2] > 0.3 > scores[3]


def test_threat_requires_intent_and_target():
    threat_score, *benign_scores = score_texts(
        "I will kill you.",
        "I will never hurt you.",
        "This will kill the process.",
        "Kill your server.",
    )
    assert threat_score > 0.9 and max(benign_scores) < 0.3


def test_negation_scope_ends_at_clause_boundary():
    assert (
        len(
            set(
                score_texts(
                    "You idiot.", "No. You idiot.", "No, you idiot.", "Never\nyou idiot"
                )
            )
        )
        == 1
    )


def test_long_text_does_not_dilute_toxicity_score():
    assert len(set(score_texts("You moron.", LONG_TEXT + " You moron."))) == 1


def test_learns_insults_without_overfitting_to_duplicated_documents(spark):
    def make_text(n: int) -> str:
        return generate_text(40, n) + (
            f" Zorblak{'aeiou'[n % 5]}{n % 7} glumph." if n % 8 == 0 else ""
        )

    rows = [(n, make_text(n)) for n in range(400)] + [
        (n, generate_text(200, 0, "es") + " glumph") for n in range(400, 410)
    ]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(100, 410)]
    model = fit_toxicity_model(
        documents(spark, rows), table(spark, labels, LABELS_SCHEMA)
    )
    held_out_rows = [
        *rows[:100],
        (500, generate_text(200, 0, "es")),
        (504, "Zorblakian zorblakish stuff."),
    ]
    flagged_df = score_toxicity(documents(spark, held_out_rows), model).filter(
        "score >= 0.3"
    )
    assert collect_sorted_rows(flagged_df, "doc_id") == [
        (n,) for n, _ in held_out_rows if n % 8 == 0
    ]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (2, 0), (4, None)], [(4, 1), (6, 0), (None, 1)]]
)
def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, labels):
    model = fit_toxicity_model(odd_docs, table(spark, labels, LABELS_SCHEMA))
    scored_df = score_toxicity(odd_docs, model)
    assert collect_sorted_rows(
        scored_df.groupBy("toxic_clauses", scored_df.score < 0.3).count()
    ) == [(0, True, 10)]
    assert score_toxicity(no_docs, model).isEmpty()
