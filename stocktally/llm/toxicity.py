"""A toxicity classifier that reads every part of a text with a bidirectional recurrent network.

A text is cut into overlapping windows of words and is as toxic as its worst window, so one insult in a
long page is not averaged away. A window is about a paragraph long, which lets several doubtful words add up.
Labels are per document, so training too learns from each document's worst window. The model is fitted on a
bounded sample; scoring is one pass over the corpus without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from stocktally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
    chunk_texts,
    make_text_udf,
)
from stocktally.llm.learning import Adam, Weights, sigmoid
from stocktally.llm.recurrent import BidirectionalPass, init_weights
from stocktally.llm.sampling import sample_doc_ids, join_document_text
from stocktally.llm.subwords import (
    FEATURE_TYPES,
    Features,
    lookup_known_features,
    select_features,
    extract_word_features,
)
from stocktally.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from stocktally.sources.scratch import Workspace

TOXICITY_THRESHOLD = 0.7
# The windows that are read at once: enough to hide NumPy's overhead, few enough for the processor's cache.
WINDOW_BATCH_SIZE = 512
DOCUMENT_BATCH_SIZE = 48
# The toxic share of a batch is fixed, so that scores mean the same however many labels of each kind there are.
TOXIC_FRACTION = 1 / 3
PADDING = -1
# The length at which the embedding of a word that only toxic texts have starts.
INIT_SCALE = 6.0
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ToxicitySettings:
    """A window of ``window_words`` words starts every ``stride_words`` words.

    Training reads at most ``toxic_documents`` and ``clean_documents`` whole texts, of ``sample_bytes`` in all.
    The ``common_words`` and up to ``telling_features`` of each input kind get ``embedding_size`` numbers each.
    """

    window_words: int = 96
    stride_words: int = 80
    embedding_size: int = 6
    hidden_units: int = 8
    common_words: int = 200
    telling_features: int = 20_000
    toxic_documents: int = 2_500
    clean_documents: int = 5_000
    sample_bytes: int = 24 << 20
    steps: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError("windows must advance and leave no word out")


@dataclass(frozen=True)
class ToxicityModel:
    """The ``known`` features of each input kind, and the ``weights`` of their embeddings and of the network."""

    settings: ToxicitySettings
    known: dict[str, np.ndarray]
    weights: Weights

    def score(self, text: Column | str) -> Column:
        """The probability that a text is toxic. It is 0 for null and for a text without words."""
        return make_text_udf(self.score_texts, "double")(text)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Score texts within one process."""
        words = split_words(texts, ALPHANUMERIC)
        windows, text = split_into_windows(words, self.settings)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            text,
            sigmoid(self.logits(self.embed(self.inputs_of(words)), windows)),
        )
        return pa.array(scores)

    def inputs_of(self, words: TokenizedTexts) -> dict[str, Features]:
        """The known features of each different word, as rows of the embeddings."""
        return lookup_known_features(words.vocabulary, self.known)

    def embed(self, inputs: dict[str, Features]) -> np.ndarray:
        """A row per word: its own embedding beside the sum of those of its n-grams. The last row is for padding."""
        halves = [
            sum_segments(self.weights[kind][found.values], found.counts)
            for kind, found in inputs.items()
        ]
        return np.pad(np.hstack(halves), ((0, 1), (0, 0)))

    def read(self, embedded: np.ndarray, windows: np.ndarray) -> BidirectionalPass:
        """Run the network over some windows."""
        return BidirectionalPass(
            self.weights,
            embedded.take(windows.T, axis=0).transpose(0, 2, 1),
            windows.T != PADDING,
        )

    def logits(self, embedded: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """The log-odds of any number of windows."""
        groups = np.array_split(windows, len(windows) // WINDOW_BATCH_SIZE + 1)
        return np.concatenate(
            [self.read(embedded, group).logits for group in groups]
        ).astype(np.float64)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings | None = None
) -> ToxicityModel:
    """Learn from a sample of the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null labels and texts are passed over. Without a toxic example the model finds nothing toxic.
    """
    settings = settings or ToxicitySettings()
    model = train(*_sample_labelled_texts(docs, labels, settings), settings)
    pa.default_memory_pool().release_unused()
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """The rows, unchanged and with their repeats, whose ``text`` scores less than ``threshold``."""
    return docs.filter(model.score("text") < threshold)


def split_into_windows(
    words: TokenizedTexts, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """A row of word codes per window, and the text of each. A text's last window ends with its last word."""
    beyond = np.maximum(words.counts - settings.window_words, 0)
    counts = -(-beyond // settings.stride_words) + (words.counts > 0)
    text = lengths_to_segment_ids(counts)
    offsets = lengths_to_offsets(words.counts)
    starts = offsets[text] + np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * settings.stride_words,
        beyond[text],
    )
    positions = starts[:, None] + np.arange(settings.window_words)
    return (
        np.where(
            positions < offsets[text + 1, None],
            words.codes.take(positions, mode="clip"),
            PADDING,
        ),
        text,
    )


def train(
    texts: pa.Array, toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit a model to labelled texts within one process."""
    words, toxic = _deduplicate_examples(texts, toxic)
    random = np.random.default_rng(settings.seed)
    weights = init_weights(
        len(FEATURE_TYPES) * settings.embedding_size, settings.hidden_units, random
    )
    known = {}
    for kind, found in extract_word_features(words.vocabulary).items():
        common = settings.common_words * (kind == "word")
        known[kind], leanings = select_features(
            found, words, toxic, common, settings.telling_features
        )
        # Only a text's worst window is trained on, so from a blank start one insult would hide the others.
        weights[kind] = np.zeros((len(leanings), settings.embedding_size), np.float32)
        weights[kind][:, 0] = (
            INIT_SCALE * leanings * len(found.counts) / max(len(found.values), 1)
        )
    model = ToxicityModel(settings, known, weights)
    if not toxic.any():
        weights["output_bias"][:] = -np.inf
        return model

    inputs = model.inputs_of(words)
    optimiser = Adam(weights, rate=LEARNING_RATE, steps=settings.steps, decay=1e-4)
    chances = np.where(toxic, TOXIC_FRACTION, 1 - TOXIC_FRACTION) / np.where(
        toxic, toxic.sum(), (~toxic).sum()
    )
    for batch in random.choice(
        len(toxic), (settings.steps, DOCUMENT_BATCH_SIZE), p=chances / chances.sum()
    ):
        optimiser.step(
            _compute_batch_gradients(model, inputs, words.take(batch), toxic[batch])
        )
    return model


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[pa.Array, np.ndarray]:
    toxic, clean = (
        sample_doc_ids(
            labels.filter(col("toxic") == label), limit, settings.seed
        ).withColumn("toxic", lit(bool(label)))
        for label, limit in (
            (1, settings.toxic_documents),
            (0, settings.clean_documents),
        )
    )
    with Workspace(docs.sparkSession) as work:
        sample = _limit_to_byte_budget(
            work.store(join_document_text(docs, toxic.unionByName(clean))),
            settings.sample_bytes,
        ).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(bool)


def _limit_to_byte_budget(sample: DataFrame, budget: int) -> DataFrame:
    """As many whole texts of a stored sample as fit a budget. The window sees only their lengths."""
    sizes = sample.select("doc_id", "toxic", octet_length("text").alias("size")).filter(
        col("size") <= budget
    )
    so_far = F.sum("size").over(
        Window.orderBy(xxhash64(lit("budget"), "doc_id"), "doc_id", "toxic")
    )
    affordable = sizes.withColumn("size", so_far).filter(col("size") <= budget)
    return sample.join(broadcast(affordable), ["doc_id", "toxic"], "left_semi")


def _deduplicate_examples(
    texts: pa.Array, toxic: np.ndarray
) -> tuple[TokenizedTexts, np.ndarray]:
    """One text with words per label and least shingle hash, so that a much-copied text counts about once."""
    parts = [
        split_words(texts[chunk], ALPHANUMERIC)
        for chunk in (slice(0), *chunk_texts(texts))
    ]
    shingles = (part.shingles(5) for part in parts)
    least = [
        np.minimum.reduceat(hashes, lengths_to_offsets(counts)[np.flatnonzero(counts)])
        for hashes, counts in shingles
    ]
    words = TokenizedTexts.joined(parts)
    filled = np.flatnonzero(words.counts)
    chosen = filled[
        np.unique(np.concatenate(least) ^ toxic[filled], return_index=True)[1]
    ]
    return words.take(chosen), toxic[chosen]


def _compute_batch_gradients(
    model: ToxicityModel,
    inputs: dict[str, Features],
    words: TokenizedTexts,
    toxic: np.ndarray,
) -> Weights:
    """The gradient of the mean logistic loss of each text's worst window."""
    used, codes = np.unique(words.codes, return_inverse=True)
    inputs = {kind: found.take(used) for kind, found in inputs.items()}
    embedded = model.embed(inputs)
    windows, text = split_into_windows(
        TokenizedTexts(words.vocabulary.take(used), codes, words.counts), model.settings
    )
    worst = windows[
        np.lexsort((model.logits(embedded, windows), text))[
            np.cumsum(np.bincount(text)) - 1
        ]
    ]

    reading = model.read(embedded, worst)
    gradients, by_input = reading.gradients(
        (sigmoid(reading.logits) - toxic) / len(toxic)
    )
    by_word = np.zeros_like(embedded)
    np.add.at(by_word, worst.T, by_input.transpose(0, 2, 1))
    for (kind, found), by_half in zip(
        inputs.items(), np.hsplit(by_word[:-1], len(inputs)), strict=True
    ):
        gradients[kind] = np.zeros_like(model.weights[kind])
        np.add.at(
            gradients[kind], found.values, np.repeat(by_half, found.counts, axis=0)
        )
    return gradients
