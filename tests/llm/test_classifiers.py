"""Test the quality and toxicity classifiers on held-out data. Junk text and insults are synthetic."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from kinelake.llm import queries
from kinelake.llm.quality import fit_quality_model, text_statistics
from kinelake.llm.toxicity import TOXICITY_THRESHOLD, TrainingConfig, fit_toxicity_model
from tests.builders import to_sorted_tuples
from tests.llm.corpus import (
    documents,
    normalize_rows,
    labels,
    generate_words,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)

INSULTS = ["grobnak", "wuzzlefink", "drœtch"]


def make_low_quality_text(doc_id):
    words = generate_words(40 + doc_id % 90, doc_id)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 30)][
        doc_id % 3
    ]


def make_toxic_text(doc_id):
    return f"Mé {INSULTS[doc_id % 3]} zö 😀 {generate_words(1, doc_id)[0]}"


@pytest.fixture(scope="module")
def graded(spark):
    """Return text statistics, the first 300 labels and the rows. One in four is low quality."""
    rows = [
        (i, generate_prose(40 + i % 90, i) if i % 4 else make_low_quality_text(i))
        for i in range(400)
    ]
    rows = with_edge_case_rows([*rows, (1001, generate_prose(300_000, 0))])
    label_rows = [(i, int(i % 4 > 0)) for i in range(300)]
    label_rows += [(1, 0), (350, None), (None, 1), (351, 7)]
    return (
        text_statistics(documents(spark, rows)).cache(),
        labels(spark, label_rows),
        rows,
    )


@pytest.fixture(scope="module")
def moderated(spark):
    """Return documents, the first 400 labels and texts by ID. One in five has a toxic sentence."""
    rows = [
        (
            i,
            f"{generate_prose(60, i)} {make_toxic_text(i) if i % 5 == 0 else 'Ka lo'}! {generate_prose(i % 90, -i)}",
        )
        for i in range(500)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (900_000, 1),
        (450, None),
        (None, 1),
    ]
    return (
        documents(spark, with_edge_case_rows(rows)),
        labels(spark, label_rows),
        dict(rows),
    )


def test_quality_model_generalizes_to_unseen_documents(graded):
    stats_df, labels_df, rows = graded
    scores = to_sorted_tuples(fit_quality_model(stats_df, labels_df).score(stats_df))
    assert [doc_id for doc_id, _ in scores] == sorted(
        doc_id for doc_id, _ in normalize_rows(rows)
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        sum(
            (score > 0.5) == (doc_id % 4 > 0)
            for doc_id, score in scores
            if 300 <= doc_id < 400
        )
        >= 99
    )


def test_quality_model_matches_reference_discriminant_analysis(graded):
    stats_df, labels_df, _ = graded
    rows = [row for row in to_sorted_tuples(stats_df) if row[0] < 300]
    class_samples = [
        np.array([x for doc_id, x in rows if (doc_id % 4 > 0) == label])
        for label in (0, 1)
    ]
    pooled_cov = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in class_samples
    ) / len(rows)
    model = fit_quality_model(stats_df, labels_df, pooling=0.5, shrinkage=0.2)
    for samples, gaussian in zip(class_samples, (model.poor, model.good)):
        blended_cov = (np.cov(samples.T, bias=True) + pooled_cov) / 2
        covariance = 0.8 * blended_cov + np.diag(0.2 * blended_cov.diagonal() + 1e-4)
        centred = class_samples[0] - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_prior = math.log((len(samples) + 1) / (len(rows) + 2))
        expected = log_prior - (np.linalg.slogdet(covariance)[1] + distances) / 2
        np.testing.assert_allclose(
            gaussian.log_density(class_samples[0]), expected, rtol=1e-6
        )


@pytest.mark.parametrize(("known", "share"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_quality_score_is_smoothed_prior_when_a_class_is_missing(
    spark, graded, known, share
):
    stats_df, _, _ = graded
    model = fit_quality_model(stats_df, labels(spark, known))
    assert {round(row.score, 6) for row in model.score(stats_df).collect()} == {share}


def test_locates_toxic_sentences_from_document_labels(spark, moderated):
    docs_df, labels_df, texts = moderated
    model = fit_toxicity_model(docs_df, labels_df)
    texts = {
        **texts,
        1000: f"{generate_prose(100_000, 0)} {make_toxic_text(1000)}",
        1001: generate_prose(100_000, 0),
    }
    scored_rows = model.score(documents(spark, texts.items())).collect()
    assert len(scored_rows) == len(texts)
    for doc_id, score, sentences in scored_rows:
        flagged_texts = [texts[doc_id][start:end] for start, end, _ in sentences]
        assert flagged_texts == ([make_toxic_text(doc_id)] if doc_id % 5 == 0 else [])
        assert (score >= TOXICITY_THRESHOLD) == bool(flagged_texts)

    rows = with_edge_case_rows([(1, "Ka grobnaks lo. Nu pa?\nTi 2.5 tu")])
    scored_rows = to_sorted_tuples(
        model.score(documents(spark, rows), sentence_threshold=0)
    )
    assert [len(sentences) for _, _, sentences in scored_rows] == [
        3,
        3,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    for _, score, sentences in scored_rows:
        assert score == pytest.approx(
            1 - math.prod(1 - sentence.score for sentence in sentences)
        )


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(dropout=0)], ids=["dropout", "none"]
)
def test_dropout_learns_insult_that_only_cooccurs_with_another(spark, training):
    suffixes = {0: " Ka grobnak.", 5: " Ka grobnak. Lo wuzzlefink."}
    rows = [(i, generate_prose(60, i) + suffixes.get(i % 10, "")) for i in range(600)]
    labels_df = labels(spark, [(i, int(i % 5 == 0)) for i in range(600)])
    model = fit_toxicity_model(documents(spark, rows), labels_df, training)
    scored_row = model.score(
        documents(spark, [(1, f"{generate_prose(60, -1)} Lo wuzzlefink.")])
    ).first()
    assert (scored_row.score >= TOXICITY_THRESHOLD) == bool(training.dropout)


@pytest.mark.parametrize("bounds", [{"max_examples": 1}, {"max_bytes": 100}], ids=str)
def test_toxicity_scores_are_zero_when_training_sample_is_too_small(moderated, bounds):
    docs_df, labels_df, _ = moderated
    assert set(
        to_sorted_tuples(
            fit_toxicity_model(docs_df, labels_df, TrainingConfig(**bounds)).score(
                docs_df
            ),
            "score",
        )
    ) == {(0,)}


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    labels_df = labels(spark, [(1, 1), (2, 0)])
    assert fit_toxicity_model(docs_df, labels_df).score(docs_df).isEmpty()
    assert (
        fit_quality_model(text_statistics(docs_df), labels_df)
        .score(text_statistics(docs_df))
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "threshold", "accuracy"),
    [
        (queries.quality_scores, "quality", (5, 0), 0.3, 0.95),
        (queries.toxicity_scores, "toxic", (3, 1), 0.7, 0.9),
    ],
)
def test_queries_meet_target_accuracy_on_held_out_rows(
    spark, sample_dir, query, label, fold, threshold, accuracy
):
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", label))
    rows = query(spark, sample_dir).collect()
    assert len(rows) == len(read_sample_rows(sample_dir, "documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        assert row.predicted == (row.score >= threshold)
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out])
        >= accuracy
    )
