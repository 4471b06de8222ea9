"""Train and calibrate the paragraph-level licence classifier using only DataFrames and MLlib.

No labelled data is needed. Examples for each family are its templates, embedded in standard notice formats and
in corpus paragraphs. Examples for the unknown class are corpus paragraphs that resemble no template.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    array_union,
    avg,
    coalesce,
    col,
    exp,
    explode,
    inline,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from stocktally.functions.literals import array_literal
from stocktally.llm.license_texts import NOTICE_FORMATS, HARD_NEGATIVES, TEMPLATES
from stocktally.llm.licenses import (
    UNKNOWN,
    LicenseModel,
    split_paragraphs,
    template_similarity,
    distinct_bigrams,
    tokenize_words,
)
from stocktally.llm.sampling import sample_doc_ids, join_document_text
from stocktally.operators.columns import with_computed_columns
from stocktally.operators.joins import union_all
from stocktally.sources.scratch import Workspace

SAMPLE_PARAGRAPHS = 3000
# Each formatted notice is used on its own and combined with this many corpus paragraphs.
CONTEXTS_PER_NOTICE = 2
# Corpus paragraphs above this template similarity may be real notices, so they are excluded.
SUSPECTED_NOTICE_SIMILARITY = 0.6
# N-grams in more than this fraction of background paragraphs are not features, which lets scoring skip most text.
COMMON_NGRAM_SHARE = 0.02
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
UNKNOWN_LOGIT_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
) -> LicenseModel:
    """Fit a model on ``templates`` (two or more words each) and up to ``sample_paragraphs`` paragraphs of ``docs``.

    A fifth of the examples is held out for probability calibration. An empty corpus still yields a model,
    with the unknown class trained on the built-in hard negatives.
    """
    classes = [UNKNOWN, *templates]
    labelled_templates = [
        {"label": classes.index(family), "text": text}
        for family in templates
        for text in templates[family]
    ]
    single_row = docs.sparkSession.range(1, numPartitions=1)
    notices = single_row.select(
        inline(array_literal(labelled_templates, "struct<label: int, text: string>"))
    )
    tokenized = notices.withColumns(
        {
            "words": tokenize_words("text"),
            "pairs": distinct_bigrams(tokenize_words("text")),
        }
    ).collect()
    bigrams_by_class = [
        [row.pairs for row in tokenized if row.label == label]
        for label in range(len(classes))
    ]
    candidates = sorted({ngram for row in tokenized for ngram in row.words + row.pairs})

    with Workspace(docs.sparkSession) as workspace:
        background = workspace.store(
            _sample_background_paragraphs(
                docs, [row.pairs for row in tokenized], sample_paragraphs
            )
        )
        vocabulary = sorted(
            set(candidates) - _find_common_ngrams(background, candidates)
        )
        examples = workspace.store(
            _build_training_examples(notices, background, vocabulary)
        )
        model = _fit_weights(
            examples.filter(~col("held_out")), classes, vocabulary, bigrams_by_class
        )
        return _calibrate_model(model, examples.filter("held_out"))


def _with_ngrams(df: DataFrame) -> DataFrame:
    df = with_computed_columns(df, {"words": tokenize_words("text")})
    return with_computed_columns(
        df, {"grams": array_union("words", distinct_bigrams(col("words")))}
    ).drop("text", "words")


def _sample_background_paragraphs(
    docs: DataFrame, template_bigrams: list[list[str]], limit: int
) -> DataFrame:
    """Sample one paragraph each from up to ``limit`` documents, returning its n-grams and a 0-based ``number``."""
    hashed_paragraphs = transform(
        split_paragraphs("text"),
        lambda text: struct(xxhash64("doc_id", text), text.alias("text")),
    )
    sampled_docs = join_document_text(docs, sample_doc_ids(docs, limit, seed=0))
    sample = _with_ngrams(
        sampled_docs.withColumn("text", array_min(hashed_paragraphs)["text"])
    )
    similarity = template_similarity(
        col("grams"), array_literal(template_bigrams, "array<string>")
    )
    background = sample.filter(similarity <= SUSPECTED_NOTICE_SIMILARITY)
    return background.select(
        (row_number().over(Window.orderBy("doc_id")) - 1).alias("number"), "grams"
    )


def _find_common_ngrams(background: DataFrame, candidates: list[str]) -> set[str]:
    matches = background.select(
        explode(array_intersect(array_literal(candidates, "string"), "grams")).alias(
            "gram"
        )
    )
    counts = matches.groupBy("gram").count()
    # The constant offset prevents every n-gram in a tiny corpus from counting as common.
    return {
        row.gram
        for row in counts.filter(
            col("count") > 5 + COMMON_NGRAM_SHARE * background.count()
        ).collect()
    }


def _build_training_examples(
    notices: DataFrame, background: DataFrame, vocabulary: list[str]
) -> DataFrame:
    """Build examples with a ``label``, in-vocabulary ``grams`` and a ``held_out`` flag."""
    negative_text = explode(array_literal(["", *HARD_NEGATIVES], "string"))
    hard_negatives = notices.limit(1).select(
        lit(0).alias("label"), negative_text.alias("text")
    )
    formatted = notices.unionByName(hard_negatives).withColumn(
        "carrier", explode(array_literal(NOTICE_FORMATS, "string"))
    )
    formatted = formatted.select(
        "label", F.replace("carrier", lit("{}"), "text").alias("text")
    )
    standalone = _with_ngrams(formatted.withColumn("key", xxhash64("text")))

    context_keys = transform(
        sequence(lit(1), lit(CONTEXTS_PER_NOTICE)), lambda i: xxhash64("key", i)
    )
    paragraph_index = pmod("key", lit(max(background.count(), 1)))
    replicated = standalone.withColumn("key", explode(context_keys)).withColumn(
        "number", paragraph_index
    )
    augmented = replicated.join(
        background.withColumnRenamed("grams", "around"), "number", "left"
    )
    augmented = augmented.select(
        "label", "key", array_union("grams", coalesce("around", "grams")).alias("grams")
    )
    negatives = background.select(
        lit(0).alias("label"), xxhash64("number").alias("key"), "grams"
    )
    examples = union_all([standalone, augmented, negatives]).select(
        "label",
        "key",
        array_intersect(array_literal(vocabulary, "string"), "grams").alias("grams"),
        (pmod("key", lit(5)) == 0).alias("held_out"),
    )
    # The dataset is small, so use one sorted partition to make gradient summation deterministic across runs.
    return examples.repartition(1).sortWithinPartitions("key", "label")


def _fit_weights(
    examples: DataFrame,
    classes: list[str],
    vocabulary: list[str],
    bigrams_by_class: list,
) -> LicenseModel:
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=40,
    )
    lr_model = estimator.fit(vectorizer.transform(examples))
    coefficients = zip(vocabulary, lr_model.coefficientMatrix.toArray().T, strict=True)
    nonzero_weights = {
        ngram: weights for ngram, weights in coefficients if weights.any()
    }
    return LicenseModel(
        classes, nonzero_weights, lr_model.interceptVector.toArray(), bigrams_by_class
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Calibrate the model with the temperature and unknown-class logit shift that minimise held-out log loss."""
    grid = [
        {"temperature": temperature, "shift": shift}
        for temperature in TEMPERATURES
        for shift in UNKNOWN_LOGIT_SHIFTS
    ]
    trials = with_computed_columns(held_out, {"logits": model.logits(col("grams"))})
    trials = trials.select(
        "label",
        "logits",
        inline(array_literal(grid, "struct<temperature: double, shift: double>")),
    )

    def adjusted_odds(logit: Column, label: Column) -> Column:
        return exp(
            logit / col("temperature") + when(label == 0, col("shift")).otherwise(0)
        )

    odds = transform("logits", adjusted_odds)
    loss = log(aggregate(odds, lit(0.0), lambda acc, x: acc + x) / odds[col("label")])
    losses = trials.groupBy("temperature", "shift").agg(avg(loss).alias("loss"))
    temperature, shift, _ = losses.orderBy("loss", "temperature", "shift").first()
    return replace(
        model,
        weights={
            ngram: weights / temperature for ngram, weights in model.weights.items()
        },
        intercepts=model.intercepts / temperature
        + shift * (np.arange(len(model.classes)) == 0),
    )
