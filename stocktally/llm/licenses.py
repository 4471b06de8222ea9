"""Detect licence notices with a paragraph classifier built entirely from column expressions.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts a licence family or
``unknown``. A prediction is confirmed if the paragraph also contains most bigrams of one of the family's
templates. The model is embedded in the query plan as literals, so texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exp,
    flatten,
    get,
    greatest,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from stocktally.functions.literals import array_literal
from stocktally.operators.columns import with_computed_columns

UNKNOWN = "unknown"
MIN_TEMPLATE_SIMILARITY = 0.8
# Matches a blank line, or a line break at the end of a sentence. Other line breaks are treated as line wrapping.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"


def split_paragraphs(text: Column | str) -> Column:
    """Split text into paragraphs. Null or empty text yields a single empty paragraph."""
    return split(coalesce(text, lit("")), PARAGRAPH_BREAK)


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, normalising "licence" to "license"."""
    return regexp_extract_all(
        replace(lower(text), lit("licence"), lit("license")), lit(r"[\p{L}\d]+"), 0
    )


def distinct_bigrams(words: Column) -> Column:
    """Return the distinct bigrams of a word array."""
    num_bigrams = greatest(size(words) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda a, b: concat(a, lit(" "), b),
    )
    return array_distinct(bigrams)


def template_similarity(ngrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams found in ``ngrams``, or 0 if there are no templates."""
    scores = transform(
        templates,
        lambda bigrams: try_divide(
            size(array_intersect(ngrams, bigrams)), size(bigrams)
        ),
    )
    return coalesce(array_max(scores), lit(0.0))


@dataclass(frozen=True)
class LicenseModel:
    """Licence classifier parameters: n-gram ``weights``, ``intercepts`` and template bigrams, all indexed by class.

    The first entry of ``classes`` is the unknown class. N-grams with all-zero weights are omitted.
    """

    classes: list[str]
    weights: dict[str, np.ndarray]
    intercepts: np.ndarray
    template_pairs: list[list[list[str]]]

    def known_grams(self, words: Column) -> Column:
        """Return distinct candidate unigrams and bigrams, built only at words that can start a weighted n-gram."""
        first_words = sorted({ngram.split()[0] for ngram in self.weights})

        def build_ngrams_at(word: Column, position: Column) -> Column:
            return when(
                word.isin(first_words),
                array(word, concat_ws(" ", word, get(words, position + 1))),
            )

        return array_distinct(flatten(array_compact(transform(words, build_ngrams_at))))

    def logits(self, ngrams: Column) -> Column:
        """Compute the per-class logits from a paragraph's distinct n-grams."""
        entries = (
            {"gram": ngram, "weights": weights.tolist()}
            for ngram, weights in self.weights.items()
        )
        weight_map = map_from_entries(
            array_literal(entries, "struct<gram: string, weights: array<double>>")
        )
        known_ngrams = F.filter(ngrams, lambda ngram: ngram.isin(list(self.weights)))
        intercepts = array_literal(self.intercepts.tolist(), "double")
        return aggregate(
            known_ngrams,
            intercepts,
            lambda acc, ngram: zip_with(acc, weight_map[ngram], lambda a, b: a + b),
        )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = MIN_TEMPLATE_SIMILARITY,
) -> DataFrame:
    """Return one row per ``doc_id`` and 0-based ``paragraph`` with the predicted ``family`` and its ``probability``.

    ``similarity`` scores the paragraph against that family's templates, and ``confirmed`` is true if it
    reaches ``min_similarity``. Ties resolve to the first class, so ``unknown`` takes precedence over any family.
    """
    paragraphs = docs.select(
        "doc_id", posexplode(split_paragraphs("text")).alias("paragraph", "text")
    )
    paragraphs = with_computed_columns(paragraphs, {"words": tokenize_words("text")})
    paragraphs = with_computed_columns(
        paragraphs, {"logits": model.logits(model.known_grams(col("words")))}
    )
    paragraphs = with_computed_columns(
        paragraphs,
        {"label": array_position("logits", array_max("logits")).cast("int") - 1},
    )

    label = col("label")
    templates = array_literal(model.template_pairs, "array<array<string>>")
    softmax_denominator = aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - col("logits")[label])
    )
    similarity = when(
        label > 0, template_similarity(distinct_bigrams(col("words")), templates[label])
    ).otherwise(0.0)
    return paragraphs.select(
        "doc_id",
        "paragraph",
        "text",
        array_literal(model.classes, "string")[label].alias("family"),
        (1 / softmax_denominator).alias("probability"),
        similarity.alias("similarity"),
    ).withColumn(
        "confirmed", (col("family") != UNKNOWN) & (col("similarity") >= min_similarity)
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = MIN_TEMPLATE_SIMILARITY,
) -> DataFrame:
    """Return one row per ``doc_id`` with the sorted licence ``families`` confirmed in its paragraphs.

    ``family``, ``probability`` and ``paragraph`` describe the highest-probability confirmed notice, with ties
    going to the earliest paragraph. If there is none, as for null and empty texts, they are ``unknown``, null
    and null. ``n_notices`` counts confirmed paragraphs and ``n_unconfirmed`` counts predicted notices that
    failed the template check. Rows with the same id, including null, are aggregated together. Other columns
    are ignored.
    """
    is_confirmed = col("confirmed")
    is_predicted = col("family") != UNKNOWN
    # Always keep the first paragraph so that documents without a notice still produce a row.
    candidates = classify_paragraphs(docs, model, min_similarity).filter(
        is_predicted | (col("paragraph") == 0)
    )
    notice = struct(
        (-col("probability")).alias("rank"), "paragraph", "family", "probability"
    )
    return (
        candidates.groupBy("doc_id")
        .agg(
            F.min(when(is_confirmed, notice)).alias("surest"),
            sort_array(collect_set(when(is_confirmed, col("family")))).alias(
                "families"
            ),
            count_if(is_confirmed).alias("n_notices"),
            count_if(is_predicted & ~is_confirmed).alias("n_unconfirmed"),
        )
        .select(
            "doc_id",
            coalesce("surest.family", lit(UNKNOWN)).alias("family"),
            "surest.probability",
            "surest.paragraph",
            "families",
            "n_notices",
            "n_unconfirmed",
        )
    )
