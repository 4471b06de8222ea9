"""A text quality classifier trained only on trusted high-quality examples and the unlabelled corpus.

Executors compute a few structural and lexical features from each full text. The model is trained on a bounded
sample of those features with positive-unlabelled learning. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from stocktally.llm.arrays import flat_values, to_list_array, make_text_udf
from stocktally.llm.learning import sigmoid
from stocktally.llm.lexicon import Lexicon, fit_lexicon
from stocktally.llm.positive_unlabelled import (
    Network,
    estimate_prior,
    fit_non_negative_pu,
)
from stocktally.llm.sampling import sample_doc_ids, join_document_text
from stocktally.llm.text_statistics import NUM_STATISTICS, compute_text_statistics
from stocktally.sources.scratch import Workspace

QUALITY_THRESHOLD = 0.5
SAMPLE_DOCUMENTS = 10_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier.

    ``network`` is None if there was no training data. ``prior`` is the fraction of high-quality text.
    """

    network: Network | None
    prior: float
    lexicon: Lexicon

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality.

        Null is treated as an empty string. Without a network, every text is scored with the prior.
        """
        if self.network is None:
            return lit(self.prior)

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    self.network.logits(compute_text_statistics(texts, self.lexicon))
                )
            )

        return make_text_udf(predict_proba, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model using documents whose ``doc_id`` is in ``trusted_ids`` as positives and all documents as unlabelled.

    At most ``sample_size`` documents are sampled from each set, and their feature vectors are deduplicated
    before training. ``prior`` is estimated if not given. With no trusted documents, every text scores 0.5.
    """
    sampled_ids = sample_doc_ids(trusted_ids, sample_size, seed=1).withColumn(
        "trusted", lit(True)
    )
    sampled_ids = sampled_ids.unionByName(
        sample_doc_ids(docs, sample_size, seed=2).withColumn("trusted", lit(False))
    )
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.store(join_document_text(docs, sampled_ids))
        lexicon = fit_lexicon(texts)
        features_col = make_text_udf(
            lambda batch: _compute_text_features(batch, lexicon), "array<double>"
        )("text")
        sample = texts.select("trusted", features_col.alias("value")).toArrow()
    features = flat_values(sample["value"])[0].reshape(-1, NUM_STATISTICS)
    is_trusted = sample["trusted"].to_numpy()
    positives, unlabelled = (
        np.unique(features[is_trusted == label], axis=0) for label in (True, False)
    )
    if not len(positives) or not len(unlabelled):
        return QualityModel(None, 0.5, lexicon)
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    return QualityModel(
        fit_non_negative_pu(positives, unlabelled, prior), prior, lexicon
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, unchanged and including duplicates."""
    return docs.filter(model.score("text") >= threshold)


def _compute_text_features(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    return to_list_array(
        compute_text_statistics(texts, lexicon).ravel(),
        np.full(len(texts), NUM_STATISTICS),
    )
