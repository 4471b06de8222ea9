"""Train, apply and evaluate the three regression models."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    signum,
    sqrt,
    struct,
    var_pop,
    when,
)

from stocktally.functions.arithmetic import finite, coalesce_zero

LABEL = "total_sales_dollars"
# Use only values known before any sale to avoid target leakage; the other summary columns are derived from sales.
FEATURES = (
    "purchase_price",
    "actual_price",
    "volume",
    "total_purchase_quantity",
    "total_purchase_dollars",
    "freight_cost",
)
EXAMPLE_COLUMNS = ("vendor_number", "brand", *FEATURES, LABEL)
HOLDOUT_MODULUS = 5
ROWS_PER_TASK = 250_000
MIN_TASKS = 4
SEED = 20_240_101

LINEAR = "linear"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"
# Sales are long-tailed, and the default 32 bins per feature are too coarse to resolve the tail.
ESTIMATORS: dict[str, Callable[[], Estimator]] = {
    LINEAR: lambda: LinearRegression(solver="normal", maxIter=1000, tol=1e-14),
    RANDOM_FOREST: lambda: RandomForestRegressor(
        numTrees=20,
        maxDepth=7,
        maxBins=128,
        minInstancesPerNode=3,
        featureSubsetStrategy="4",
        seed=SEED,
    ),
    BOOSTED_TREES: lambda: GBTRegressor(
        maxIter=10,
        maxDepth=4,
        maxBins=128,
        minInstancesPerNode=5,
        stepSize=0.3,
        seed=SEED,
    ),
}


def is_held_out() -> Column:
    """Return whether a row is in the test set. Splitting by brand keeps rows that share sales totals in the same set."""
    return col("brand") % HOLDOUT_MODULUS == 0


def with_finite_features(summary_df: DataFrame) -> DataFrame:
    """Replace null and non-finite volumes with zero. Volume is the only feature that can be infinite (e.g. "1e999")."""
    return summary_df.withColumn("volume", coalesce_zero(finite("volume")))


@dataclass(frozen=True)
class TrainTestSplit:
    """A stored summary split into training and held-out test sets."""

    training: DataFrame
    held_out: DataFrame
    training_rows: int
    label_range: tuple[float | None, float | None]

    @classmethod
    def of(cls, summary_df: DataFrame) -> TrainTestSplit:
        """Split a stored summary into training and test sets.

        MLlib sampling depends on partitioning and row order. The training rows are therefore partitioned and
        sorted by value, which makes a model reproducible across file sizes, input orders and clusters.
        """
        summary_df = with_finite_features(summary_df)
        train_df = summary_df.filter(~is_held_out()).select(*FEATURES, LABEL)
        label = col(LABEL).cast("double")
        row_count, min_label, max_label = train_df.agg(
            count("*"), F.min(label), F.max(label)
        ).first()
        partitioned_df = train_df.repartition(
            max(math.ceil(row_count / ROWS_PER_TASK), MIN_TASKS), *train_df.columns
        )
        partitioned_df = partitioned_df.sortWithinPartitions(*train_df.columns)
        return cls(
            partitioned_df,
            summary_df.filter(is_held_out()),
            row_count,
            (min_label, max_label),
        )


def train(split: TrainTestSplit, model_name: str) -> PipelineModel:
    """Fit one of ``ESTIMATORS`` on the training set, which must not be empty.

    The returned pipeline adds a ``prediction`` column in dollars to summary rows. Tree models are fitted on the
    signed square root of sales, because with raw dollars a few outliers would dominate their splits.
    Their predictions are clipped to the range of the training labels.
    """
    label = col(LABEL).cast("double")
    estimator = ESTIMATORS[model_name]()
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        estimator,
    ]
    if model_name != LINEAR:
        label = signum(label) * sqrt(F.abs(label))
        estimator.setPredictionCol("root")
        inverse_transform_sql = (
            "least(greatest(round(root * abs(root), 2), {!r}D), {!r}D)".format(
                *split.label_range
            )
        )
        stages.append(
            SQLTransformer(
                statement=f"SELECT *, {inverse_transform_sql} AS prediction FROM __THIS__"
            )
        )
    return Pipeline(stages=stages).fit(split.training.withColumn("label", label))


def with_prediction(
    df: DataFrame, model: PipelineModel | None, column: str = "prediction"
) -> DataFrame:
    """Add a column of predicted sales dollars to summary rows; it is null if ``model`` is None."""
    if model is None:
        return df.withColumn(column, lit(None).cast("double"))
    return model.transform(df).select(*df.columns, col("prediction").alias(column))


def evaluate(
    split: TrainTestSplit, models: Mapping[str, PipelineModel | None]
) -> DataFrame:
    """Compute MAE, RMSE and R-squared for every model in a single pass over the test set."""
    scored_df = split.held_out
    for model_name, model in models.items():
        scored_df = with_prediction(scored_df, model, model_name)
    label = col(LABEL).cast("double")

    def build_metrics_struct(model_name: str) -> Column:
        error = col(model_name) - label
        mse = avg(error * error)
        return struct(
            lit(model_name).alias("model_name"),
            lit(split.training_rows).cast("long").alias("train_rows"),
            count("*").alias("test_rows"),
            avg(F.abs(error)).alias("mae"),
            sqrt(mse).alias("rmse"),
            when(F.min(label) < F.max(label), 1 - mse / var_pop(label)).alias("r2"),
        )

    return scored_df.agg(
        array(*map(build_metrics_struct, models)).alias("models")
    ).select(inline("models"))
