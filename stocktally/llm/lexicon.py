"""Text features based on words that are over- or under-represented in trusted documents relative to the corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
)

from stocktally.llm.arrays import to_list_array, sum_segments, make_text_udf
from stocktally.llm.words import NON_WHITESPACE, TokenizedTexts, split_words

LEXICON_SIZE = 20_000
NUM_LEXICON_FEATURES = 4
# Log-likelihood ratio threshold; about one word in a million reaches it by chance.
MIN_EVIDENCE = 12


@dataclass(frozen=True)
class Lexicon:
    """Word ``hashes`` and the log ratios of their document frequency in trusted documents versus the corpus."""

    hashes: np.ndarray
    log_ratios: np.ndarray

    def statistics(self, words: TokenizedTexts) -> list[np.ndarray]:
        """Return each text's positive and negative log-ratio scores, as log-scaled totals and per-word means."""
        lexicon_indices = (
            pc.index_in(
                _get_vocabulary_hashes(words), pa.array(self.hashes, pa.int64())
            )
            .fill_null(-1)
            .to_numpy()
        )
        ratios = np.append(self.log_ratios, 0)[lexicon_indices][words.codes]
        totals = [
            sum_segments(np.maximum(sign * ratios, 0), words.counts) for sign in (1, -1)
        ]
        return [
            *map(np.log1p, totals),
            *(total / np.maximum(words.counts, 1) for total in totals),
        ]


def fit_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> Lexicon:
    """Select up to ``size`` words whose frequency differs significantly between trusted and corpus documents.

    ``sample`` must be materialised and have ``text`` and ``trusted`` columns.
    """
    count_exprs = [
        count_if("trusted").alias("in_trusted"),
        count_if(~col("trusted")).alias("in_corpus"),
    ]
    num_trusted, num_corpus = (count + 1 for count in sample.agg(*count_exprs).first())
    word_hashes = explode(
        array_distinct(make_text_udf(_hash_words, "array<long>")("text"))
    )
    counts = (
        sample.select("trusted", word_hashes.alias("hash"))
        .groupBy("hash")
        .agg(*count_exprs)
    )

    def log_likelihood_term(count_col: str, num_docs: int) -> Column:
        expected = (
            (col("in_trusted") + col("in_corpus"))
            * num_docs
            / (num_trusted + num_corpus)
        )
        return coalesce(col(count_col) * log(col(count_col) / expected), lit(0))

    log_likelihood_ratio = log_likelihood_term(
        "in_trusted", num_trusted
    ) + log_likelihood_term("in_corpus", num_corpus)
    log_ratio = log((col("in_trusted") + 1) / num_trusted) - log(
        (col("in_corpus") + 1) / num_corpus
    )
    top_words = (
        counts.filter(log_likelihood_ratio > MIN_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "hash")
        .limit(size)
    )
    return Lexicon(
        *(
            column.to_numpy()
            for column in top_words.select("hash", log_ratio).toArrow().columns
        )
    )


def _get_vocabulary_hashes(words: TokenizedTexts) -> np.ndarray:
    return words.vocabulary_hashes.view(np.int64)


def _hash_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts, NON_WHITESPACE)
    return to_list_array(_get_vocabulary_hashes(words)[words.codes], words.counts)
