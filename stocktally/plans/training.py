"""Jobs that train, save and compare the sales models, and score a summary with a saved model."""

from __future__ import annotations

import logging
from functools import partial

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stocktally.prediction.expectations import (
    predict_product_sales,
    aggregate_vendor_predictions,
)
from stocktally.prediction.regression import ESTIMATORS, TrainTestSplit, evaluate, train
from stocktally.session import run_concurrently
from stocktally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

METRICS_TABLE = "regression_metrics"
PRODUCT_PREDICTIONS_TABLE = "predicted_product_sales"
VENDOR_PREDICTIONS_TABLE = "predicted_vendor_sales"


def get_model_path(warehouse: Warehouse, model_name: str) -> str:
    """Return the path of a saved model, for use with ``PipelineModel.load``."""
    return warehouse.folder(f"models/{model_name}")


def train_and_compare(summary_df: DataFrame, destination: Warehouse) -> DataFrame:
    """Train all models concurrently on one train/test split of a stored summary, and overwrite the metrics table.

    Metrics are computed on the reloaded models, so they reflect what downstream jobs will use.
    """
    split = TrainTestSplit.of(summary_df)

    def train_save_and_load(model_name: str) -> PipelineModel | None:
        if not split.training_rows:
            return None
        train(split, model_name).write().overwrite().save(
            get_model_path(destination, model_name)
        )
        return PipelineModel.load(get_model_path(destination, model_name))

    training_jobs = {name: partial(train_save_and_load, name) for name in ESTIMATORS}
    # Persist to avoid a scan and shuffle per fit. Unlike writing a table, this preserves TrainTestSplit's partitioning and order.
    split.training.persist(StorageLevel.DISK_ONLY)
    try:
        models = run_concurrently(destination.spark, training_jobs)
    finally:
        split.training.unpersist()
    return destination.replace(METRICS_TABLE, evaluate(split, models))


def store_predictions(
    summary_df: DataFrame,
    model_warehouse: Warehouse,
    destination: Warehouse,
    model_name: str | None = None,
) -> DataFrame:
    """Score a summary with a model from ``model_warehouse``; write product and vendor predictions, and return the latter.

    Defaults to the model with the lowest test RMSE, since a vendor's total depends most on its largest
    products. If the latest training run had no rows, the predictions are null: stale models from earlier
    runs are not used.
    """
    candidates_df = model_warehouse.read(METRICS_TABLE).filter(col("train_rows") > 0)
    if model_name is not None:
        if model_name not in ESTIMATORS:
            raise ValueError(
                f"model_name must be one of {list(ESTIMATORS)}, not {model_name!r}"
            )
        candidates_df = candidates_df.filter(col("model_name") == model_name)
    if best := candidates_df.orderBy("rmse", "model_name").first():
        model_name, model = best.model_name, PipelineModel.load(
            get_model_path(model_warehouse, best.model_name)
        )
    else:
        log.warning(
            "the last training in %s had no rows, so all predictions are null",
            model_warehouse.root,
        )
        model_name, model = None, None

    def write_predictions(table: str, df: DataFrame) -> DataFrame:
        return destination.replace(
            table, df.withColumn("model_name", lit(model_name).cast("string"))
        )

    product_predictions_df = write_predictions(
        PRODUCT_PREDICTIONS_TABLE, predict_product_sales(summary_df, model)
    )
    return write_predictions(
        VENDOR_PREDICTIONS_TABLE, aggregate_vendor_predictions(product_predictions_df)
    )
