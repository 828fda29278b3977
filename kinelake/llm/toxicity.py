"""Train a sentence-level toxicity classifier from document labels (multiple-instance learning).

Each sentence is scored by logistic regression over its words and word stems. A document is toxic
if any of its sentences is (noisy-OR). Fitting this to document labels concentrates the weight on
the few sentences that explain them, so the model can also locate the toxic sentences.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    log,
    octet_length,
    try_divide,
    xxhash64,
)

from kinelake.llm import arrays
from kinelake.llm.frames import (
    Columns,
    binary_labels,
    select_id_and_text,
    map_chunks,
    staged,
)
from kinelake.llm.words import Words, is_alphanumeric, is_non_whitespace

# Minimum score at which a document is classified as toxic.
TOXICITY_THRESHOLD = 0.7

# Stems are fixed-length word prefixes. They let the model generalise to unseen inflections.
_STEM_BYTES = (4, 5)
_SCORES_SCHEMA = "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>"
_BAGS_SCHEMA = "doc_id long, label int, n_sentences long, sentences array<int>, features array<int>"


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the training sample, and training hyperparameters.

    ``min_evidence`` is the minimum log-likelihood ratio of a feature's association with toxic
    documents. ``penalty`` is the L1 coefficient, relative to the loss summed over all examples.
    Each step drops a fraction ``dropout`` of the sentences and scales their score by
    ``hidden_credit``. Without dropout, a few words would explain all toxic examples, and words that
    only co-occur with them would never be learned.
    """

    max_examples: int = 30_000
    max_bytes: int = 128 << 20
    max_features: int = 5_000
    min_evidence: float = 3.0
    penalty: float = 0.05
    dropout: float = 0.5
    hidden_credit: float = 0.6
    n_steps: int = 400
    step_size: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias (log-odds of a featureless sentence)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, ``score``, and ``sentences`` at or above the threshold.

        Each sentence has its own score and the code point offsets (``start``, and ``end``
        exclusive) from its first word to its last. A text without words scores 0. Duplicate rows
        are scored separately.

        Long texts are not truncated, and a null text has no sentences. Rows with a null id and
        extra columns are ignored. Empty input produces an empty result.
        """
        return map_chunks(
            select_id_and_text(docs),
            partial(self._score, sentence_threshold),
            _SCORES_SCHEMA,
        )

    def _score(self, threshold: float, chunk: pa.RecordBatch) -> Columns:
        sentences = _Sentences(chunk["text"])
        sentence_ids, feature_ids = sentences.holding(self.features)
        log_odds = self.bias + np.bincount(
            sentence_ids, self.weights[feature_ids], sentences.bounds[-1]
        )
        hazards = np.logaddexp(0, log_odds)
        scores = -np.expm1(-hazards)
        toxic_indices = np.flatnonzero(scores >= threshold)
        fields = [*sentences.code_points(toxic_indices), scores[toxic_indices]]
        toxic_spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return {
            "doc_id": chunk["doc_id"],
            "score": -np.expm1(-arrays.row_sums(hazards, sentences.bounds)),
            "sentences": arrays.to_list_array(
                toxic_spans, np.searchsorted(toxic_indices, sentences.bounds)
            ),
        }


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit on a bounded pseudo-random sample of the documents in ``labels`` (``doc_id``, ``label``).

    Identical texts are deduplicated. Feature selection and extraction run in Spark, and only the
    feature hits are collected to the driver. Training requires examples of both classes; otherwise
    the returned model scores everything 0.
    """
    examples = _sample_examples(docs, labels, config)
    features = _select_features(examples, config)
    if not len(features):
        return ToxicityModel(features, np.empty(0), -np.inf)
    bags = (
        map_chunks(examples, partial(_to_feature_bags, features), _BAGS_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )
    weights, bias = _descend(bags, len(features), config)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


class _Sentences:
    """Texts split into sentences, which end at a newline or at ``.!?`` followed by whitespace."""

    def __init__(self, texts: pa.Array):
        data, self._text_bounds = arrays.flatten_binary(pc.utf8_lower(texts))
        self.words = words = Words(data, self._text_bounds, is_alphanumeric(data))
        is_end = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_end[:-1] &= ~is_non_whitespace(data[1:])
        is_start = np.zeros(len(words.starts) + 1, bool)
        is_start[
            np.searchsorted(words.starts, np.flatnonzero(is_end | (data == ord("\n"))))
        ] = True
        is_start[words.bounds] = True
        self._word_bounds = np.flatnonzero(is_start)
        self.bounds = np.searchsorted(self._word_bounds, words.bounds)

    def features(self) -> np.ndarray:
        """Return one row per word, containing the hashes of the word and its stems."""
        words = self.words
        stem_hashes = (
            arrays.hash_spans(words.data, words.starts, np.minimum(words.sizes, size))
            + size
            for size in _STEM_BYTES
        )
        return np.column_stack((words.hashes, *stem_hashes))

    def holding(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, index in ``wanted``) pairs of feature hits."""
        features = self.features()
        positions, feature_ids = arrays.find_sorted(wanted, features.ravel())
        sentence_ids = (
            np.searchsorted(self._word_bounds, positions // features.shape[1], "right")
            - 1
        )
        return np.divmod(
            np.unique(sentence_ids * len(wanted) + feature_ids), max(len(wanted), 1)
        )

    def code_points(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given sentences within their texts."""
        first_words = self._word_bounds[sentence_ids]
        last_words = self._word_bounds[sentence_ids + 1] - 1
        text_starts = self._text_bounds[
            np.searchsorted(self.bounds, sentence_ids, "right") - 1
        ]
        ends = self.words.starts[last_words] + self.words.sizes[last_words]
        offsets = np.array([text_starts, self.words.starts[first_words], ends])
        offsets -= np.searchsorted(
            np.flatnonzero(self.words.data >> 6 == 0b10), offsets
        )
        return offsets[1] - offsets[0], offsets[2] - offsets[0]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct labelled texts, capped at ``max_examples`` texts and ``max_bytes`` in total."""
    texts = select_id_and_text(docs)
    sort_key = xxhash64("doc_id")
    matched_labels = binary_labels(labels).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = texts.join(
        broadcast(matched_labels.orderBy(sort_key).limit(config.max_examples)), "doc_id"
    )
    deduplicated = sampled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    examples = staged(deduplicated.withColumn("size", octet_length("text")), "examples")
    sizes = examples.groupBy("doc_id").agg(F.sum("size").alias("size"))
    sizes = sizes.filter(col("size") <= config.max_bytes)
    ranked = sizes.orderBy(sort_key).limit(config.max_examples)
    running_totals = ranked.withColumn(
        "total", F.sum("size").over(Window.orderBy(sort_key))
    )
    ids_within_budget = running_totals.filter(col("total") <= config.max_bytes).select(
        "doc_id"
    )
    return examples.join(
        broadcast(staged(ids_within_budget, "sample")), "doc_id", "left_semi"
    )


def _select_features(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with the toxic label."""
    schema = "feature long, n_toxic long, n_all long"
    counts = map_chunks(examples, _count_features, schema, 4 << 20).groupBy("feature")
    counts = counts.agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_all").alias("n_all")
    )
    # Document frequency scales with bytes for rare features, and with documents for common ones.
    byte_weighted_rate = try_divide(F.sum(col("size") * col("label")), F.sum("size"))
    base_rate = examples.agg(greatest(byte_weighted_rate, avg("label"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.uint64)
    toxic_rate = col("n_toxic") / col("n_all")
    non_toxic_term = coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    log_likelihood_ratio = col("n_all") * (
        toxic_rate * log(toxic_rate / base_rate) + non_toxic_term
    )
    doubled_odds_rate = 2 * base_rate / (1 + base_rate)
    candidates = counts.filter(
        (toxic_rate >= doubled_odds_rate)
        & (log_likelihood_ratio >= config.min_evidence)
    )
    top_features = candidates.orderBy(log_likelihood_ratio.desc(), "feature").limit(
        config.max_features
    )
    return np.sort(
        np.array([row.feature for row in top_features.collect()], np.int64).view(
            np.uint64
        )
    )


def _count_features(chunk: pa.RecordBatch) -> Columns:
    sentences = _Sentences(chunk["text"])
    word_features = sentences.features()
    text_bounds = sentences.words.bounds * word_features.shape[1]
    doc_features, _, bounds = arrays.value_counts_per_row(
        word_features.ravel(), text_bounds
    )
    features, n_all = np.unique(doc_features, return_counts=True)
    toxic_features = np.sort(
        doc_features[np.repeat(chunk["label"].to_numpy() == 1, np.diff(bounds))]
    )
    n_toxic = np.bincount(
        np.searchsorted(features, toxic_features), minlength=len(features)
    )
    return {"feature": features.view(np.int64), "n_toxic": n_toxic, "n_all": n_all}


def _to_feature_bags(wanted: np.ndarray, chunk: pa.RecordBatch) -> Columns:
    sentences = _Sentences(chunk["text"])
    sentence_ids, feature_ids = sentences.holding(wanted)
    bounds = np.searchsorted(sentence_ids, sentences.bounds)
    return {
        "doc_id": chunk["doc_id"],
        "label": chunk["label"],
        "n_sentences": np.diff(sentences.bounds),
        "sentences": arrays.to_list_array(sentence_ids, bounds),
        "features": arrays.to_list_array(feature_ids, bounds),
    }


def _descend(
    bags: pa.Table, n_features: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the noisy-OR log loss with Adam. Weights are kept non-negative so benign words
    cannot lower a sentence's score. Featureless sentences all score the same and are only counted.
    """
    feature_ids, bounds = arrays.flatten_list(bags["features"])
    hit_docs = arrays.element_row_indices(np.diff(bounds))
    sentence_bounds = arrays.run_bounds(
        hit_docs, arrays.flatten_list(bags["sentences"])[0]
    )
    sentence_ids = arrays.element_row_indices(np.diff(sentence_bounds))
    sentence_docs = hit_docs[sentence_bounds[:-1]]
    n_sentences = bags["n_sentences"].to_numpy()
    is_toxic = bags["label"].to_numpy() == 1
    n_featureless = n_sentences - np.bincount(sentence_docs, minlength=len(bags))
    rng = np.random.default_rng(0)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        keep_mask = rng.random(len(sentence_docs)) >= config.dropout
        hazards = np.logaddexp(
            0, bias + np.bincount(sentence_ids, weights[feature_ids])
        )
        base_hazard = np.logaddexp(0, bias)
        doc_hazards = (
            np.bincount(sentence_docs, hazards * keep_mask, len(bags))
            + n_featureless * base_hazard
        )
        # Give dropped sentences partial credit, or the label would be attributed to benign ones.
        dropped_scores = -np.expm1(
            -np.bincount(sentence_docs, hazards * ~keep_mask, len(bags))
        )
        doc_hazards -= np.log1p(-config.hidden_credit * dropped_scores)
        grad_doc = np.where(is_toxic, -1 / np.expm1(doc_hazards.clip(1e-12, 50)), 1)
        grad_sentence = grad_doc[sentence_docs] * -np.expm1(-hazards) * keep_mask
        grad_bias = grad_sentence.sum() + (grad_doc * n_featureless).sum() * -np.expm1(
            -base_hazard
        )
        grad_weights = (
            np.bincount(feature_ids, grad_sentence[sentence_ids], n_features)
            + config.penalty
        )
        return np.append(grad_weights, grad_bias)

    params = np.append(np.zeros(n_features), np.log(is_toxic.sum() / n_sentences.sum()))
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, config.n_steps + 1):
        grad = compute_gradient(params[:-1], params[-1])
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.1 * (grad * grad - second_moment)
        learning_rate = config.step_size * min(1, 2 - 2 * step / config.n_steps)
        params -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        )
        params[:-1] = params[:-1].clip(min=0)
    return params[:-1], float(params[-1])
