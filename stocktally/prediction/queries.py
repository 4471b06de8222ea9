"""Sales prediction and model evaluation queries over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktally.plans.training import store_predictions, train_and_compare
from stocktally.prediction import regression
from stocktally.prediction.expectations import aggregate_product_totals
from stocktally.sources.scratch import materialize
from stocktally.sources.warehouse import Warehouse
from stocktally.summary.build import summary_of


def predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales dollars for the test set with ordinary least squares."""
    return _predict_test_set(spark, data_dir, regression.LINEAR)


def predict_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales dollars for the test set with a random forest."""
    return _predict_test_set(spark, data_dir, regression.RANDOM_FOREST)


def predict_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales dollars for the test set with gradient-boosted trees."""
    return _predict_test_set(spark, data_dir, regression.BOOSTED_TREES)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three models, and compare them by MAE, RMSE and R-squared."""
    return train_and_compare(
        _load_examples(spark, data_dir), Warehouse.temporary(spark)
    )


def predicted_vendor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's actual sales and the best saved model's prediction from its purchasing features."""
    examples_df = materialize(aggregate_product_totals(summary_of(spark, data_dir)))
    warehouse = Warehouse.temporary(spark)
    train_and_compare(examples_df, warehouse)
    return store_predictions(examples_df, warehouse, warehouse)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(summary_of(spark, data_dir).select(*regression.EXAMPLE_COLUMNS))


def _predict_test_set(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    split = regression.TrainTestSplit.of(_load_examples(spark, data_dir))
    if split.training_rows:
        predictions_df = regression.with_prediction(
            split.held_out, regression.train(split, model_name)
        )
    else:
        predictions_df = regression.with_prediction(split.held_out.limit(0), None)
    return predictions_df.select(
        "vendor_number",
        "brand",
        "total_purchase_dollars",
        regression.LABEL,
        "prediction",
    )
