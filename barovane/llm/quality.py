"""Quality classifier using regularised quadratic discriminant analysis (QDA) on text features.

Each class is a Gaussian over transformed text features, with its own covariance shrunk towards the
overall feature variances. High-quality prose forms a tight cluster surrounded by widely scattered
low-quality text, so a quadratic decision boundary separates the classes where a linear one cannot.

Texts are read once and never shuffled. Spark aggregates the moments over all labelled documents,
and only one small matrix per class is collected to the driver.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, posexplode

from barovane.llm import arrays
from barovane.llm.arrays import Words
from barovane.llm.tables import clean_binary_labels, sanitize_text
from barovane.llm.workers import map_texts

# Sizes are log-transformed. Ratios use the variance-stabilising arcsine square root transform.
SIZE_FEATURES = ("words", "word_length")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "letterless_words",
    "short_words",
    "sentence_ends",
    "top_word",
    "stutter",
    "repeated_trigrams",
    "line_breaks",
    "repeated_lines",
)
FEATURE_NAMES = SIZE_FEATURES + RATIO_FEATURES

_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(5)
# Punctuation expected in ordinary prose.
_PROSE_PUNCTUATION = ".,;:?'\"()-’“”«»¿。、，"
_SHORT_WORD_LETTERS = 3
_MIN_VARIANCE = 1e-2
# Smooth features with this many pseudo-words of typical prose, so that a single address or repeated
# line does not dominate a short text's score. Features not listed have a prior of 0.
_PRIOR_WORDS = 20
_PROSE_PRIORS = {"word_length": 5.0, "short_words": 0.4, "sentence_ends": 0.08}


@dataclass(frozen=True)
class ClassDensity:
    """A prior-weighted class-conditional Gaussian with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        """Build the density, factorising the covariance once for reuse during scoring."""
        cholesky_factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky_factor),
            np.log(prior) - np.log(cholesky_factor.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log weight minus half the squared Mahalanobis distance for each row."""
        whitened = (features - self.mean) @ self.whitener.T
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Class densities for low-quality (label 0) and high-quality (label 1) documents."""

    bad: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of being high quality, or 0 if the text has no words."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return arrays.sigmoid(log_odds) * (
            features[:, FEATURE_NAMES.index("words")] > 0
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the model on documents with a ``label`` in ``labels``: 1 for high quality, 0 for low.

    Null and conflicting labels are ignored, and duplicate documents count once per occurrence. If
    either class is missing, the result is a constant model that predicts low quality when only
    label 0 is present, and high quality otherwise.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError("shrinkage must be above 0 and at most 1")
    features = map_texts(
        docs.sparkSession, _compute_feature_lists, "array<double>", sanitize_text()
    )
    examples = docs.select("doc_id", features.alias("x")).join(
        clean_binary_labels(labels), "doc_id"
    )
    moments = _class_moments(examples)
    counts = moments[:, 0, 0]
    if not counts.all():
        num_features = len(FEATURE_NAMES)
        positive_prior = 1e-9 if counts[0] else 1 - 1e-9
        constant_densities = (
            ClassDensity(
                np.zeros(num_features),
                np.zeros((num_features, num_features)),
                np.log(p),
            )
            for p in (1 - positive_prior, positive_prior)
        )
        return QualityModel(*constant_densities)
    _, overall_covariance = _mean_and_covariance(moments.sum(axis=0))
    shrinkage_target = np.diag(np.maximum(overall_covariance.diagonal(), _MIN_VARIANCE))
    densities = []
    for class_moments, count in zip(moments, counts):
        mean, covariance = _mean_and_covariance(class_moments)
        # Apply stronger shrinkage to classes with few examples per feature.
        weight = max(shrinkage, len(FEATURE_NAMES) / (len(FEATURE_NAMES) + count))
        shrunk_covariance = (1 - weight) * covariance + weight * shrinkage_target
        densities.append(ClassDensity.of(mean, shrunk_covariance, count / counts.sum()))
    return QualityModel(*densities)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with each document's probability of being high quality.

    Null or blank text scores 0. Duplicate rows get the same score.
    """
    return docs.withColumn("score", _score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, without adding columns."""
    return docs.filter(_score_column(docs, model) >= threshold)


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of transformed :data:`FEATURE_NAMES` values per text. No word list is needed."""
    words, line_features = _deduplicate_lines(texts)
    features = line_features | _spelling_features(words) | _repetition_features(words)
    sizes = [np.log1p(features[name]) for name in SIZE_FEATURES]
    ratios = [
        np.arcsin(np.sqrt(np.clip(features[name], 0, 1))) for name in RATIO_FEATURES
    ]
    return np.column_stack(sizes + ratios)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(compute_text_features(texts)))

    return map_texts(docs.sparkSession, score_batch, "double", sanitize_text())


def _compute_feature_lists(texts: pa.Array) -> pa.Array:
    rows = pa.FixedSizeListArray.from_arrays(
        compute_text_features(texts).ravel(), len(FEATURE_NAMES)
    )
    return rows.cast(pa.list_(pa.float64()))


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, x)`` per class, giving the count, sums and second moments."""
    augmented = examples.select("label", array_prepend("x", 1.0).alias("x"))
    rows = augmented.select("label", "x", posexplode("x").alias("i", "left"))
    cells = rows.select("label", "i", "left", posexplode("x").alias("j", "right"))
    sums = cells.groupBy("label", "i", "j").agg(F.sum(col("left") * col("right")))
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for label, i, j, total in sums.collect():
        moments[label, i, j] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _smoothed_rate(
    total: np.ndarray, word_counts: np.ndarray, prior: float = 0.0
) -> np.ndarray:
    return (total + prior * _PRIOR_WORDS) / (word_counts + _PRIOR_WORDS)


def _spelling_features(words: Words) -> dict[str, np.ndarray]:
    code_points, offsets = arrays.to_code_points(words.vocabulary)
    char_classes = arrays.classify_code_points(code_points, _classify_character)
    lowercase, uppercase, digits, symbols = (
        arrays.segment_sums(char_classes == char_class, offsets)
        for char_class in (_LETTER, _CAPITAL, _DIGIT, _SYMBOL)
    )
    letters = lowercase + uppercase
    lengths = np.maximum(np.diff(offsets), 1)
    # Average over words so that a single long key or address has the same weight as any other word.
    word_features = {
        "word_length": lengths,
        "capitals": uppercase / lengths,
        "digits": digits / lengths,
        "symbols": symbols / lengths,
        "letterless_words": letters == 0,
        "short_words": (letters > 0) & (letters <= _SHORT_WORD_LETTERS),
        "sentence_ends": pc.ends_with(words.vocabulary, ".").to_numpy(
            zero_copy_only=False
        ),
    }
    means = {
        name: _smoothed_rate(
            words.totals(value), words.counts, _PROSE_PRIORS.get(name, 0.0)
        )
        for name, value in word_features.items()
    }
    return means | {"words": words.counts}


def _repetition_features(words: Words) -> dict[str, np.ndarray]:
    text_indices = words.owners
    num_texts = len(words.counts)
    text_word_keys = text_indices << 32 | words.ids
    unique_keys, key_counts = np.unique(text_word_keys, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, key_counts - 1)
    hashes = (arrays.ngram_hashes(words.ids, 3) >> np.uint64(24)).astype(np.int64)
    trigrams = np.sort(
        (text_indices[2:] << 40 | hashes)[text_indices[2:] == text_indices[:-2]]
    )
    repeated_trigrams = trigrams[1:][trigrams[1:] == trigrams[:-1]]
    counts = {
        "top_word": max_repeats,
        "stutter": np.bincount(
            text_indices[1:][text_word_keys[1:] == text_word_keys[:-1]],
            minlength=num_texts,
        ),
        "repeated_trigrams": np.bincount(repeated_trigrams >> 40, minlength=num_texts),
    }
    return {name: _smoothed_rate(count, words.counts) for name, count in counts.items()}


def _deduplicate_lines(texts: pa.Array) -> tuple[Words, dict[str, np.ndarray]]:
    """Return the words of each text's distinct lines, along with line-level features.

    Deduplicating first ensures that a repeated line affects only the ``repeated_lines`` feature.
    """
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    line_words = Words.of(lines.vocabulary)
    first_indices = np.sort(
        np.unique(lines.owners << 32 | lines.ids, return_index=True)[1]
    )
    distinct_lines = Words(
        lines.vocabulary,
        lines.ids[first_indices],
        first_indices.searchsorted(lines.offsets),
    )
    words = Words(
        line_words.vocabulary,
        *distinct_lines.expand(line_words.ids, line_words.offsets)
    )
    total_words = lines.totals(line_words.counts)
    return words, {
        "line_breaks": _smoothed_rate(distinct_lines.counts - 1, words.counts),
        # Squared because high-quality pages also repeat a few lines.
        "repeated_lines": _smoothed_rate(total_words - words.counts, total_words) ** 2,
    }
