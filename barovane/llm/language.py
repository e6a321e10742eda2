"""Language identification using averaged hashed subword embeddings and a softmax classifier.

A text is represented by the mean embedding of its words' character n-grams, which are hashed into a
fixed-size table (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). The
embeddings and classifier are trained jointly by stochastic gradient descent on a bounded sample of
passages.

A holdout set is used to calibrate the temperature, a confidence discount for texts with few
subwords, and the score threshold below which predictions are rejected.

Prediction uses the full text of each row and requires no shuffle.
"""

import itertools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, struct, substring, xxhash64

from barovane import scratch
from barovane.llm import arrays
from barovane.llm.arrays import Words
from barovane.llm.tables import uniform, sanitize_text
from barovane.llm.workers import map_texts

UNDETERMINED = "und"
NUM_BUCKETS = 2**17
EMBEDDING_DIM = 16
NGRAM_LENGTHS = (1, 2, 3, 4)
# Passages range from 8 to 512 characters so that the model is also trained on short texts.
PASSAGE_LOG2_LENGTHS = (3, 9)

_CALIBRATION_STRIDE = 5
_MIN_UPDATES = 20_000
_LEARNING_RATE = 1.0
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier over hashed subword embeddings.

    ``embeddings`` has one row per dimension and ``weights`` has one column per language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    half_evidence: float = 0.0
    reject_below: float = 0.5

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count of each text."""
        words = Words.of(texts)
        bucket_ids, offsets = _subword_buckets(words.vocabulary)
        sums = [
            words.totals(arrays.segment_sums(row[bucket_ids], offsets, np.float32))
            for row in self.embeddings
        ]
        counts = words.totals(np.diff(offsets))
        return (
            np.column_stack(sums) / np.maximum(counts, 1)[:, None] @ self.weights,
            counts,
        )

    def calibrate(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Convert logits to calibrated probabilities.

        Mean pooling discards text length, so logits are scaled down for short texts.
        """
        length_factor = counts / np.maximum(counts + self.half_evidence, 1)
        return _softmax(logits * length_factor[:, None] / self.temperature)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each text."""
        logits, counts = self.logits(texts)
        probabilities = self.calibrate(logits, counts)
        top_languages = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        languages = np.where(counts > 0, top_languages, UNDETERMINED)
        scores = np.where(languages == UNDETERMINED, 0.0, probabilities.max(axis=1))
        columns = [pa.array(languages, pa.string()), scores, scores < self.reject_below]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 12_000,
    epochs: int = 5,
    precision: float = 0.99,
) -> LanguageModel:
    """Train on rows with a non-null ``lang``, using one ``text`` passage per sampled document.

    At most ``max_examples`` documents are sampled, balanced across languages. The rejection
    threshold is the score at which the holdout set reaches ``precision``. If no labelled passage
    contains a letter, the model predicts ``und`` for every text.
    """
    sample = _sample_passages(docs, max_examples).toArrow()
    passages = sample["passage"].combine_chunks()
    words = Words.of(passages)
    bucket_ids, offsets = words.expand(*_subword_buckets(words.vocabulary))
    valid_rows = np.flatnonzero(np.diff(offsets))
    if not len(valid_rows):
        zero_embeddings = np.zeros((EMBEDDING_DIM, NUM_BUCKETS), np.float32)
        return LanguageModel(
            (UNDETERMINED,), zero_embeddings, np.zeros((EMBEDDING_DIM, 1))
        )
    languages, labels = np.unique(
        sample["lang"].to_numpy()[valid_rows], return_inverse=True
    )
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        label_indices = np.flatnonzero(labels == label)
        is_holdout[label_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    subword_bags = [
        bucket_ids[offsets[row] : offsets[row + 1]] for row in valid_rows[~is_holdout]
    ]
    model = LanguageModel(
        tuple(languages), *_train_sgd(subword_bags, labels[~is_holdout], epochs)
    )
    if not is_holdout.any():
        return model
    return _calibrate(
        model, passages.take(valid_rows[is_holdout]), labels[is_holdout], precision
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` to every row.

    Rejected rows retain their top prediction. Null texts and texts without letters are labelled
    ``und`` with score 0 and are rejected.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
        sanitize_text(),
    )
    input_df = docs.drop("lang_pred", "score", "rejected")
    with_predictions = input_df.select(
        struct("*").alias("row"), prediction.alias("prediction")
    )
    return with_predictions.select("row.*", "prediction.*")


def _sample_passages(docs: DataFrame, max_examples: int) -> DataFrame:
    labelled = docs.select("doc_id", "lang", sanitize_text().alias("text")).filter(
        "lang IS NOT NULL"
    )
    lang_counts, metrics = scratch.materialize_lookup_with_metrics(
        labelled.groupBy("lang").count(), languages=F.count("*")
    )
    expected_rank = uniform("doc_id") * col("count")
    sampled = labelled.join(lang_counts, "lang").filter(
        expected_rank * metrics["languages"] < max_examples
    )
    min_log2, max_log2 = PASSAGE_LOG2_LENGTHS
    length = F.pow(
        2, min_log2 + (max_log2 - min_log2) * sqrt(uniform("doc_id", lit(1)))
    ).cast("int")
    start = (
        greatest(F.length("text") - length, lit(0)) * uniform("doc_id", lit(2))
    ).cast("int")
    passages = sampled.select(
        "lang", substring("text", start + 1, length).alias("passage")
    )
    return passages.orderBy(xxhash64("passage"), "lang").limit(max_examples)


def _subword_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's n-gram hash buckets as a ragged array. Non-letters are word boundaries."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(vocabulary.cast(pa.string())), "", " "
    )
    code_points, offsets = arrays.to_code_points(padded)
    is_letter = arrays.classify_code_points(code_points, str.isalpha)
    code_points = np.where(is_letter, code_points, ord(" "))
    letters_before = arrays.sizes_to_offsets(is_letter)
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )
    buckets = np.zeros((len(code_points), len(NGRAM_LENGTHS)), np.int32)
    is_valid = np.zeros(buckets.shape, bool)
    for column, length in enumerate(NGRAM_LENGTHS):
        hashes = arrays.ngram_hashes(code_points, length)
        count = len(hashes)
        buckets[:count, column] = hashes & np.uint64(NUM_BUCKETS - 1)
        has_letter = letters_before[length:] > letters_before[:count]
        is_valid[:count, column] = has_letter & (remaining_chars[:count] >= length)
    return (
        buckets[is_valid].astype(np.intp),
        arrays.sizes_to_offsets(is_valid.sum(axis=1))[offsets],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_sgd(
    subword_bags: list[np.ndarray], labels: np.ndarray, epochs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(0)
    embeddings = (
        rng.uniform(-1, 1, (NUM_BUCKETS, EMBEDDING_DIM)) / EMBEDDING_DIM
    ).astype(np.float32)
    weights = np.zeros((EMBEDDING_DIM, labels.max() + 1), np.float32)
    bucket_counts = (np.unique(bag, return_counts=True) for bag in subword_bags)
    examples = [
        (bucket_ids, (counts / counts.sum()).astype(np.float32))
        for bucket_ids, counts in bucket_counts
    ]
    num_updates = max(epochs * len(subword_bags), _MIN_UPDATES)
    for step, example_idx in enumerate(
        rng.permutation(num_updates) % len(subword_bags)
    ):
        bucket_ids, frequencies = examples[example_idx]
        vectors = embeddings.take(bucket_ids, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights)
        error[labels[example_idx]] -= 1
        error *= _LEARNING_RATE * (1 - step / num_updates)
        embeddings[bucket_ids] = vectors - frequencies[:, None] * (weights @ error)
        weights -= mean_embedding[:, None] * error
    return np.ascontiguousarray(embeddings.T), weights


def _calibrate(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray, precision: float
) -> LanguageModel:
    logits, counts = model.logits(passages)
    # Label smoothing keeps the temperature from collapsing when all holdout predictions are correct.
    language_count = len(model.languages)
    targets = (np.eye(language_count)[labels] * len(labels) + 1) / (
        len(labels) + language_count
    )

    def loss(candidate: LanguageModel) -> float:
        return -(targets * np.log(candidate.calibrate(logits, counts) + 1e-300)).sum()

    grid = itertools.product(np.geomspace(1 / 8, 8, 25), (0, 4, 16, 64, 256))
    model = min(
        (replace(model, temperature=t, half_evidence=h) for t, h in grid), key=loss
    )
    probabilities = model.calibrate(logits, counts)
    order = np.argsort(-probabilities.max(axis=1))
    cumulative_correct = np.cumsum(probabilities.argmax(axis=1)[order] == labels[order])
    meets_precision = cumulative_correct >= precision * np.arange(1, len(order) + 1)
    # Keep the default threshold if the whole holdout set meets the target precision, since its
    # lowest score does not indicate where errors begin.
    if meets_precision[-1]:
        return model
    threshold = (
        probabilities[order[meets_precision][-1]].max()
        if meets_precision.any()
        else 1.0
    )
    return replace(model, reject_below=max(threshold, model.reject_below))
