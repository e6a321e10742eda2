"""Toxicity scoring based on a weighted finite-state clause grammar.

A lexicon maps words to classes, and the composed transducers of :mod:`abuse_grammar` assign a
weight to each clause. A document's score is a logistic function of its total and maximum clause
weight, so a long text cannot dilute an abusive clause.

Labels are used to fit the logistic coefficients and to extend the lexicon with corpus-specific
insults. A *term* (a word or a word prefix) is added if the documents containing it are mostly
toxic and are not already explained by terms with higher support.

Neither training nor scoring shuffles any text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    desc,
    expr,
    lit,
    log,
    struct,
    try_divide,
    zeroifnull,
)

from barovane.llm import arrays
from barovane.llm.abuse_grammar import SEED_WORDS, TRIGGERS, Symbol, clause_grammar
from barovane.llm.arrays import Words
from barovane.llm.tables import (
    clean_binary_labels,
    bounded_sample,
    uniform,
    sanitize_text,
    written,
    materialize_with_metrics,
)
from barovane.llm.transducers import Transducer
from barovane.llm.workers import map_batches, map_texts, slice_by_bytes

STEM_LENGTHS = (5, 7)
# Minimum fraction of a term's occurrences that must be in toxic documents to assign each class.
INSULT_PRECISION = 0.97
SLIGHT_PRECISION = 0.7
# Minimum mean attribution a term must receive across the toxic documents that contain it.
MIN_ATTRIBUTION = 0.03

_SEED_LEXICON = {
    word: symbol for symbol, words in SEED_WORDS.items() for word in words.split()
}
# Untrained model: intercept, then the coefficients of the log total and log maximum clause weight.
_DEFAULT_COEFFICIENTS = (-4.0, 3.0, 3.0)
_SCORE_SCHEMA = (
    "score double, toxic_clauses int, total_weight double, top_weight double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A term-to-class lexicon, logistic regression coefficients and a clause grammar."""

    lexicon: dict[str, Symbol] = field(default_factory=_SEED_LEXICON.copy)
    curve: tuple[float, ...] = _DEFAULT_COEFFICIENTS
    grammar: Transducer = field(default_factory=clause_grammar)

    def clause_weights(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and weight of each clause that contains a trigger symbol."""
        tokens = _tokenize(texts)
        classes = np.array([*self.lexicon.values(), Symbol.OTHER], np.uint8)
        classes_by_form = [
            classes[_lookup_indices(form, list(self.lexicon))]
            for form in _term_forms(tokens.vocabulary)
        ]
        symbols = np.select(
            [matched != Symbol.OTHER for matched in classes_by_form], classes_by_form
        )[tokens.ids]
        boundaries = np.union1d(
            np.flatnonzero(symbols == Symbol.BOUNDARY), tokens.offsets
        )
        clause_indices = np.unique(
            boundaries.searchsorted(np.flatnonzero(np.isin(symbols, TRIGGERS)), "right")
        )
        starts = boundaries[clause_indices - 1]
        stops = boundaries[clause_indices]
        weights = [
            self.grammar.apply(symbols[start:stop].tolist())[1]
            for start, stop in zip(starts, stops)
        ]
        return tokens.offsets.searchsorted(starts, "right") - 1, np.round(weights, 6)

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Compute the columns that :func:`score_toxicity` adds, as a struct array."""
        text_indices, weights = self.clause_weights(texts)
        total_weight, top_weight = np.zeros((2, len(texts)))
        np.add.at(total_weight, text_indices, weights)
        np.maximum.at(top_weight, text_indices, weights)
        clause_counts = np.bincount(
            text_indices[weights > 0], minlength=len(texts)
        ).astype(np.int32)
        columns = [
            arrays.sigmoid(_build_features(total_weight, top_weight) @ self.curve),
            clause_counts,
            total_weight,
            top_weight,
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "toxic_clauses", "total_weight", "top_weight"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 500_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``label`` in ``labels`` (1 = toxic, 0 = clean).

    Samples at most ``max_examples`` labels and adds at most the ``max_terms`` terms with the
    highest support to the lexicon. Null and conflicting labels are ignored. Returns the untrained
    model unless both classes are present.
    """
    sampled_labels = written(
        bounded_sample(clean_binary_labels(labels), uniform("doc_id"), max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples, metrics = materialize_with_metrics(
        labelled_docs.select("label", sanitize_text().alias("text")), rate=avg("label")
    )
    if metrics["rate"] in (None, 0, 1):
        return ToxicityModel()
    model = ToxicityModel(_learn_lexicon(examples, max_terms))
    label_counts = (
        score_toxicity(examples, model)
        .groupBy("total_weight", "top_weight", "label")
        .count()
    )
    total_weight, top_weight, label, count = np.array(
        sorted(label_counts.collect()), float
    ).T
    return replace(
        model,
        curve=_fit_logistic_regression(
            _build_features(total_weight, top_weight), label, count
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the ``toxic_clauses`` count, and their ``total_weight`` and ``top_weight``.

    Rows are scored independently. A null or empty text has no clauses and gets the lowest score.
    """
    scores = map_texts(docs.sparkSession, model.score, _SCORE_SCHEMA, sanitize_text())
    unscored_docs = docs.drop("score", "toxic_clauses", "total_weight", "top_weight")
    return unscored_docs.select(
        struct("*").alias("row"), scores.alias("scored")
    ).select("row.*", "scored.*")


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words and punctuation marks, treating newlines as full stops."""
    words = Words.of(pc.replace_substring(texts, "\n", " . "))
    normalized = pc.replace_substring(pc.utf8_lower(words.vocabulary), "’", "'")
    # Move a closing quotation mark before the terminator so that it stays in the clause it ends.
    normalized = pc.replace_substring_regex(normalized, r'([.!?])(["”»])', r"\2\1")
    subtokens = Words.of(
        pc.replace_substring_regex(normalized, r"^'|'$|[^\pL\pM\pN']", r" \0 ")
    )
    return Words(subtokens.vocabulary, *words.expand(subtokens.ids, subtokens.offsets))


def _term_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words, then their stems, longest first. A stem is null if the word is too short."""
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_replace_slice(vocabulary, length, 2**31, "*"),
            None,
        )
        for length in reversed(STEM_LENGTHS)
    ]
    return [vocabulary, *stems]


def _lookup_indices(values: pa.Array, known_values: list[str]) -> np.ndarray:
    """Return the index of each value in ``known_values``, or -1 if it is not found."""
    return (
        pc.index_in(values, pa.array(known_values, values.type))
        .fill_null(-1)
        .to_numpy()
    )


def _term_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each term form, yield its terms and the text index and term id of every occurrence.

    A term counts as one occurrence for each distinct word in the text that maps to it.
    """
    tokens = _tokenize(texts)
    text_indices, word_ids = _distinct_pairs(tokens.owners, tokens.ids)
    for form in _term_forms(tokens.vocabulary):
        encoded = form.dictionary_encode()
        term_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids]
        yield encoded.dictionary, text_indices[term_ids >= 0], term_ids[term_ids >= 0]


def _distinct_pairs(
    text_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_term_occurrences(batch: pa.RecordBatch) -> Iterator[dict]:
    for row_slice in slice_by_bytes(batch["text"]):
        is_toxic = batch["label"][row_slice].to_numpy() == 1
        for terms, text_indices, term_ids in _term_occurrences(
            batch["text"][row_slice]
        ):
            toxic_occurrences = (
                text_indices[is_toxic[text_indices]],
                term_ids[is_toxic[text_indices]],
            )
            yield {
                "term": terms,
                "uses": np.bincount(term_ids, minlength=len(terms)),
                "toxic": np.bincount(toxic_occurrences[1], minlength=len(terms)),
                "support": np.bincount(
                    _distinct_pairs(*toxic_occurrences)[1], minlength=len(terms)
                ),
            }


def _learn_lexicon(examples: DataFrame, max_terms: int) -> dict[str, Symbol]:
    sums = {name: F.sum(name) for name in ("uses", "toxic", "support")}
    partial_counts = map_batches(
        examples,
        _count_term_occurrences,
        "term string, uses long, toxic long, support long",
    )
    term_counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("term").agg(
            *(total.alias(name) for name, total in sums.items())
        ),
        rate=try_divide(sums["toxic"], sums["uses"]),
        terms=count_if(col("toxic") > 0),
    )
    # Log-likelihood ratio test against the null hypothesis that a term is no more toxic than the
    # corpus. The threshold grows with the number of terms to correct for multiple comparisons.
    precision = try_divide("toxic", "uses")
    base_rate = lit(metrics["rate"])
    toxic_llr = col("toxic") * log(try_divide(precision, base_rate))
    clean_llr = expr("uses - toxic") * log(try_divide(1 - precision, 1 - base_rate))
    is_significant = toxic_llr + zeroifnull(clean_llr) > np.log1p(metrics["terms"])
    significant_terms = term_counts.filter(
        (precision >= SLIGHT_PRECISION) & is_significant
    )
    candidates = (
        significant_terms.orderBy(desc("support"), "term").limit(max_terms).collect()
    )
    attribution = _attribute_toxicity(
        examples.filter("label = 1"), {row.term: row.support for row in candidates}
    )
    learned_lexicon = {
        row.term: (
            Symbol.INSULT if row.toxic >= INSULT_PRECISION * row.uses else Symbol.SLIGHT
        )
        for row in candidates
        if attribution[row.term] >= MIN_ATTRIBUTION * row.support
        and _SEED_LEXICON.get(row.term, Symbol.SLIGHT) == Symbol.SLIGHT
    }
    return _SEED_LEXICON | learned_lexicon


def _attribute_toxicity(
    toxic_examples: DataFrame, support: dict[str, int]
) -> dict[str, float]:
    """Return each candidate term's total attribution across the toxic documents.

    For each term form, a document is attributed to its candidate terms in proportion to their
    support, the number of toxic documents containing the term. Rare words in a heavily duplicated
    toxic document therefore get little attribution, even though they occur only in toxic documents.
    """
    candidate_terms = list(support)
    candidate_weights = np.array([*support.values(), 0], float)

    def attribute_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for row_slice in slice_by_bytes(batch["text"]):
            for terms, *occurrences in _term_occurrences(batch["text"][row_slice]):
                text_indices, term_ids = _distinct_pairs(*occurrences)
                weights = candidate_weights[_lookup_indices(terms, candidate_terms)][
                    term_ids
                ]
                is_candidate = weights > 0
                text_totals = np.bincount(text_indices, weights)
                attribution = (
                    weights[is_candidate] / text_totals[text_indices[is_candidate]]
                )
                yield {"term": terms.take(term_ids[is_candidate]), "blame": attribution}

    attributions = map_batches(
        toxic_examples, attribute_batch, "term string, blame double"
    )
    return dict(attributions.groupBy("term").agg(F.round(F.sum("blame"), 6)).collect())


def _build_features(total_weight: np.ndarray, top_weight: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(total_weight)), np.log1p(total_weight), np.log1p(top_weight)]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients by damped Newton steps, with a unit Gaussian prior around the defaults."""
    coefficients = np.zeros(len(_DEFAULT_COEFFICIENTS))
    for _ in range(200):
        predicted = arrays.sigmoid(features @ coefficients)
        gradient = (
            features.T @ (counts * (predicted - labels))
            + coefficients
            - _DEFAULT_COEFFICIENTS
        )
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(coefficients))
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient)
    return tuple(coefficients.tolist())
