"""Score document quality with regularized quadratic discriminant analysis over text statistics.

Each class is a Gaussian with its own covariance. This suits the task because high-quality text
forms a tight cluster while low-quality text deviates from it in many directions, so the classes
are not linearly separable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinelake.llm import arrays
from kinelake.llm.frames import (
    Columns,
    binary_labels,
    select_id_and_text,
    map_chunks,
    make_arrow_converter,
)
from kinelake.llm.words import Words, is_alphanumeric, is_between, is_non_whitespace

# To stabilize variance, sizes are log-transformed and ratios use the arcsine square root transform.
SIZE_STATISTICS = ("n_words", "bytes_per_word", "words_per_line", "words_per_sentence")
RATIO_STATISTICS = (
    "upper_case",
    "digits",
    "sentence_marks",
    "other_symbols",
    "short_words",
    "echoed_words",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
)
N_STATISTICS = len(SIZE_STATISTICS) + len(RATIO_STATISTICS)

# Added to each ratio's denominator so that very short texts don't produce extreme values.
_SMOOTHING = 10
# Keeps the covariance matrix invertible when a statistic is constant.
_MIN_VARIANCE = 1e-4


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the transformed ``statistics`` for each row.

    Null and empty texts produce all zeros, long texts are not truncated, and duplicate rows are
    preserved. Rows with a null id and extra columns are ignored. Empty input produces no rows.
    """
    return map_chunks(
        select_id_and_text(docs),
        _compute_statistics,
        "doc_id long, statistics array<double>",
    )


@dataclass(frozen=True)
class Gaussian:
    """A class's log prior, its mean, and the Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of prior times density, up to a constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for row, factors in enumerate(self.cholesky):
            whitened[row] -= (factors[:row, None] * whitened[:row]).sum(axis=0)
            whitened[row] /= factors[row]
        mahalanobis = np.square(whitened).sum(axis=0)
        return self.log_prior - np.log(self.cholesky.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional Gaussians for poor (label 0) and good (label 1) documents."""

    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of statistics."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each ``text_statistics`` row, keeping duplicates."""
        schema = "doc_id long, score double"
        to_arrow = make_arrow_converter(statistics.sparkSession, schema)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = self.probability(_statistics_matrix(batch))
                yield from to_arrow(
                    {"doc_id": batch["doc_id"], "score": scores}
                ).to_batches()

        return statistics.select("doc_id", "statistics").mapInArrow(
            score_batches, schema
        )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit on the ``text_statistics`` rows that have a label in ``labels`` (``doc_id``, ``label``).

    As in Friedman's regularized discriminant analysis, each class covariance is shrunk towards the
    pooled covariance by ``pooling`` (more for a small class), and then towards its own diagonal by
    ``shrinkage``. A class with no examples falls back to the other class's Gaussian, so every score
    equals the smoothed prior of label 1, which is 0.5 if there are no labels at all.
    """
    moments = _class_moments(statistics.join(binary_labels(labels), "doc_id"))
    counts = moments[:, 0, 0].copy()
    moments[counts == 0] = moments.sum(axis=0)
    class_sizes = np.maximum(moments[:, 0, 0], 1)
    means = moments[:, 0, 1:] / class_sizes[:, None]
    scatter_matrices = moments[:, 1:, 1:] - means[:, :, None] * moments[:, None, 0, 1:]
    pooled_cov = scatter_matrices.sum(axis=0) / class_sizes.sum()

    def fit_gaussian(label: int) -> Gaussian:
        weight = max(pooling, N_STATISTICS / (N_STATISTICS + class_sizes[label]))
        blended_cov = (1 - weight) * scatter_matrices[label] / class_sizes[
            label
        ] + weight * pooled_cov
        diagonal = np.diag(shrinkage * blended_cov.diagonal() + _MIN_VARIANCE)
        cholesky = np.linalg.cholesky((1 - shrinkage) * blended_cov + diagonal)
        return Gaussian(
            np.log((counts[label] + 1) / (counts.sum() + 2)), means[label], cholesky
        )

    return QualityModel(fit_gaussian(0), fit_gaussian(1))


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of ``(1, *statistics)`` with itself over the rows of each label."""
    shape = (2, N_STATISTICS + 1, N_STATISTICS + 1)
    schema = "cell int, total double"
    to_arrow = make_arrow_converter(examples.sparkSession, schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = np.insert(_statistics_matrix(batch), 0, 1, axis=1)
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield from to_arrow(
            {"cell": np.arange(sums.size), "total": sums.ravel()}
        ).to_batches()

    partial_sums = examples.select("label", "statistics").mapInArrow(
        aggregate_partition, schema
    )
    moments = np.zeros(shape)
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return moments


def _statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return arrays.flatten_list(batch["statistics"])[0].reshape(-1, N_STATISTICS)


def _compute_statistics(chunk: pa.RecordBatch) -> Columns:
    data, bounds = arrays.flatten_binary(chunk["text"])
    is_alnum = is_alphanumeric(data)
    is_sentence_end = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_symbol = is_non_whitespace(data) & ~(
        is_alnum | is_sentence_end | (data == ord(","))
    )
    words = Words(data, bounds, is_alnum)
    n_bytes, n_words = np.diff(bounds), words.counts

    def count_per_row(mask: np.ndarray, row_bounds: np.ndarray = bounds) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), row_bounds))

    is_consecutive_repeat = np.zeros(len(words.hashes) + 1, bool)
    is_consecutive_repeat[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_consecutive_repeat[words.bounds] = False
    _, frequencies, vocabulary_bounds = arrays.value_counts_per_row(*words.shingles(1))
    max_frequency = np.maximum.reduceat(frequencies, vocabulary_bounds[:-1])
    trigrams, trigram_bounds = words.shingles(3)
    n_distinct_trigrams = np.diff(
        arrays.value_counts_per_row(trigrams, trigram_bounds)[2]
    )
    sizes = {
        "n_words": n_words,
        "bytes_per_word": n_bytes / (n_words + 1),
        "words_per_line": n_words / (count_per_row(data == ord("\n")) + 1),
        "words_per_sentence": n_words / (count_per_row(is_sentence_end) + 1),
    }
    ratio_terms = {
        "upper_case": (count_per_row(is_between(data, "A", "Z")), n_bytes),
        "digits": (count_per_row(is_between(data, "0", "9")), n_bytes),
        "sentence_marks": (count_per_row(is_sentence_end), n_bytes),
        "other_symbols": (count_per_row(is_symbol), n_bytes),
        "short_words": (count_per_row(words.sizes <= 3, words.bounds), n_words),
        "echoed_words": (count_per_row(is_consecutive_repeat, words.bounds), n_words),
        "repeated_words": (
            np.maximum(n_words - np.diff(vocabulary_bounds), 0),
            n_words,
        ),
        "commonest_word": (max_frequency - 1, n_words),
        "repeated_trigrams": (np.diff(trigram_bounds) - n_distinct_trigrams, n_words),
    }
    ratios = [
        count / (total + _SMOOTHING)
        for count, total in map(ratio_terms.get, RATIO_STATISTICS)
    ]
    features = np.vstack(
        (
            np.log1p([sizes[name] for name in SIZE_STATISTICS]),
            np.arcsin(np.sqrt(ratios)),
        )
    )
    statistics = arrays.to_list_array(
        features.T.ravel(), np.arange(len(chunk) + 1) * N_STATISTICS
    )
    return {"doc_id": chunk["doc_id"], "statistics": statistics}
