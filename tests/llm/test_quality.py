"""Tests for positive-unlabelled learning on known mixtures and held-out labels. Low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stocktally.llm.positive_unlabelled import (
    estimate_prior,
    fit_non_negative_pu,
    non_negative_slopes,
)
from stocktally.llm.quality import fit_quality_model, filter_by_quality
from stocktally.llm.queries import quality_scores
from stocktally.llm.text_statistics import NUM_STATISTICS, compute_text_statistics
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def corpus():
    """Return 300 clean texts followed by 100 corrupted ones."""
    rng = random.Random(1)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ### "),
        lambda text: f"{text.split()[1]} " * 80,
    ]
    return [prose(rng) for _ in range(300)] + [
        rng.choice(corruptions)(prose(rng)) for _ in range(100)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs = documents(spark, corpus)
    return fit_quality_model(docs, docs.where("doc_id < 150"))


def non_negative_pu_risk(positive_logits, unlabelled_logits, prior):
    negative_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, positive_logits).mean()
    )
    return (
        prior * np.logaddexp(0, -positive_logits).mean() + negative_risk
        if negative_risk >= 0
        else -negative_risk
    )


@pytest.mark.parametrize("positive_lead", [0, 9])
def test_non_negative_pu_gradients_match_finite_differences(positive_lead):
    logits = np.random.default_rng(0).normal(size=10) + np.repeat([positive_lead, 0], 5)
    risk_plus, risk_minus = (
        [
            non_negative_pu_risk(*np.split(logits + step, 2), 0.6)
            for step in eps * np.eye(10)
        ]
        for eps in (1e-6, -1e-6)
    )
    gradients = np.concatenate(non_negative_slopes(*np.split(logits, 2), 0.6))
    np.testing.assert_allclose(
        gradients, np.subtract(risk_plus, risk_minus) / 2e-6, atol=1e-7
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_mixture_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(2)
    is_positive = rng.random(4000) < prior
    positives = rng.normal(size=(2000, 4))
    unlabelled = rng.normal(size=(4000, 4)) + 2.5 * ~is_positive[:, None]
    estimate = estimate_prior(positives, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.04)
    assert (
        (fit_non_negative_pu(positives, unlabelled, estimate).logits(unlabelled) >= 0)
        == is_positive
    ).mean() > 0.97


def test_text_statistics_are_independent_of_batching(corpus, model):
    texts = [*EDGE_CASE_TEXTS, "a a", "a b\na b\n", *corpus[-5:]]
    batch_stats = compute_text_statistics(pa.array(texts, pa.string()), model.lexicon)
    per_text_stats = [
        compute_text_statistics(pa.array([text], pa.string()), model.lexicon)
        for text in texts
    ]
    np.testing.assert_array_equal(batch_stats, np.vstack(per_text_stats))
    assert batch_stats.shape == (len(texts), NUM_STATISTICS)
    assert np.isfinite(batch_stats).all()
    assert not batch_stats[:2].any()


def test_filter_keeps_only_high_quality_rows_including_duplicates(spark, corpus, model):
    docs = documents(spark, corpus)
    docs = docs.union(docs.where("doc_id IN (200, 399)"))
    assert model.prior == pytest.approx(0.75, abs=0.08)
    assert_same_rows(filter_by_quality(docs, model), docs.where("doc_id < 300"))


@pytest.mark.parametrize(
    ("trusted", "good"),
    [("doc_id < 250", "doc_id < 450"), ("doc_id >= 520", "doc_id >= 450")],
)
def test_separates_similar_texts_by_vocabulary_for_either_trusted_class(
    spark, trusted, good
):
    rng = random.Random(2)
    docs = documents(
        spark,
        [
            f"{prose(rng)} {'jackpot ' * (doc_id >= 450)}{prose(rng)}"
            for doc_id in range(600)
        ],
    )
    assert_same_rows(
        filter_by_quality(docs, fit_quality_model(docs, docs.where(trusted))),
        docs.where(good),
    )


def test_score_uses_full_text_and_handles_edge_cases(spark, corpus, model):
    texts = [*EDGE_CASE_TEXTS, corpus[0] + " ###" * 20_000]
    scores = [
        row[0] for row in documents(spark, texts).select(model.score("text")).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores[-1] < 0.5


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_keeps_all_rows_without_trusted_documents(spark, texts):
    docs = documents(spark, texts)
    assert_same_rows(
        filter_by_quality(docs, fit_quality_model(docs, docs.limit(0))), docs
    )


def test_predicts_held_out_labels(spark, sample_dir):
    scores = quality_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        run_sql(sample_dir, "FROM labels").to_pandas()
    )
    assert sorted(scores.doc_id) == sorted(
        run_sql(sample_dir, "FROM documents")["doc_id"].to_pylist()
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
