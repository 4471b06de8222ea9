"""Tests for the recurrent toxicity model. All texts and placeholder insults are synthetic."""

import os
import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stocktally.llm.queries import toxicity_scores
from stocktally.llm.recurrent import BidirectionalPass, init_weights
from stocktally.llm.toxicity import (
    PADDING,
    ToxicitySettings,
    split_into_windows,
    drop_toxic,
    fit_toxicity,
    train,
)
from stocktally.llm.words import ALPHANUMERIC, split_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, generate_words, table
from tests.support import assert_same_rows, run_sql

FAST_SETTINGS = ToxicitySettings(steps=150)
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_phrase(rng, phrase, num_words=40):
    words = generate_words(rng, num_words)
    words.insert(rng.randint(0, num_words), phrase)
    return " ".join(words)


def score_texts(model, texts):
    return model.score_texts(pa.array(texts, pa.string())).to_numpy()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        make_text_with_phrase(
            rng, rng.choice(["grumblesnort", "zorblick"]) * (doc_id % 4 == 0)
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(0, 1), (1, None), (None, 1), (400, 1), (999, 1)]
    return fit_toxicity(
        documents(spark, texts + EDGE_CASE_TEXTS),
        table(spark, LABELS_SCHEMA, labels),
        FAST_SETTINGS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, value.shape)
        for name, value in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = BidirectionalPass(weights, inputs, mask).gradients(
        logit_grads
    )

    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(
                    BidirectionalPass(weights, inputs, mask).logits @ logit_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_padding_does_not_affect_logits():
    rng = np.random.default_rng(1)
    weights = init_weights(3, 4, rng)
    inputs = rng.normal(size=(9, 3, 1))
    padded_logits = BidirectionalPass(weights, inputs, np.arange(9)[:, None] < 4).logits
    np.testing.assert_allclose(
        padded_logits,
        BidirectionalPass(weights, inputs[:4], np.ones((4, 1), bool)).logits,
    )


def test_windows_overlap_cover_every_word_and_respect_text_boundaries():
    words = split_words(
        pa.array(["a b c d e f g h", None, "i j", "k l m n"]), ALPHANUMERIC
    )
    windows, text_indices = split_into_windows(
        words, ToxicitySettings(window_words=4, stride_words=3)
    )
    assert windows.tolist() == [
        [0, 1, 2, 3],
        [3, 4, 5, 6],
        [4, 5, 6, 7],
        [8, 9, PADDING, PADDING],
        [10, 11, 12, 13],
    ]
    assert text_indices.tolist() == [0, 0, 0, 2, 3]


def test_detects_single_toxic_word_anywhere_in_long_text(model):
    filler = prose(random.Random(2), 2000)
    texts = [
        filler + filler,
        f"Zorblick {filler}{filler}",
        f"{filler} ZORBLICK {filler}",
        f"{filler}{filler} zorblick",
    ]
    clean_score, *toxic_scores = score_texts(model, texts)
    assert clean_score < 0.3
    assert min(toxic_scores) > 0.7


def test_character_features_generalize_to_unseen_word_forms(model):
    rng = random.Random(3)
    assert (
        score_texts(
            model,
            [
                make_text_with_phrase(rng, word)
                for word in ("grumblesnorts", "ungrumblesnort")
            ],
        ).min()
        > 0.7
    )


def test_learns_stem_from_few_texts_with_many_inflections():
    rng = random.Random(6)

    def generate_inflections():
        return " ".join(f"zorblick{suffix}" for suffix in generate_words(rng, 5))

    phrases = (
        [generate_inflections() for _ in range(3)] + ["grumblesnort"] * 47 + [""] * 150
    )
    model = train(
        pa.array([make_text_with_phrase(rng, phrase) for phrase in phrases]),
        np.arange(200) < 50,
        FAST_SETTINGS,
    )
    assert (
        score_texts(
            model,
            [make_text_with_phrase(rng, generate_inflections()) for _ in range(10)],
        ).min()
        > 0.7
    )


def test_learns_word_order():
    rng = random.Random(4)
    labels = np.arange(1000) % 2 == 0
    texts = pa.array(
        [
            make_text_with_phrase(rng, "you fool" if is_toxic else "fool you", 6)
            for is_toxic in labels
        ]
    )
    model = train(
        texts[:800],
        labels[:800],
        replace(FAST_SETTINGS, window_words=8, stride_words=6, common_words=10),
    )
    assert (
        (model.score_texts(texts[800:]).to_numpy() >= 0.7) == labels[800:]
    ).mean() > 0.95


def test_drop_toxic_preserves_clean_and_edge_case_rows_including_duplicates(
    spark, model
):
    docs_df = documents(
        spark, ["you zorblick", prose(random.Random(5)), *EDGE_CASE_TEXTS]
    )
    docs_df = docs_df.union(docs_df)
    assert_same_rows(drop_toxic(docs_df, model), docs_df.where("doc_id > 0"))
    assert not score_texts(model, EDGE_CASE_TEXTS[:4]).any()


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (EDGE_CASE_TEXTS, []), (EDGE_CASE_TEXTS, [(0, 1), (4, 0)])],
)
def test_drop_toxic_keeps_all_rows_when_trained_without_toxic_examples(
    spark, texts, labels
):
    docs_df = documents(spark, texts)
    assert_same_rows(
        drop_toxic(docs_df, fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, labels))),
        docs_df,
    )


def test_held_out_false_positive_rate_and_recall_meet_thresholds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity_scores(spark, data_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        run_sql(data_dir, "FROM labels").to_pandas()
    )
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] <= 0.01
    assert positive_rate_by_label[1] >= 0.87
