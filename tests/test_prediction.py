"""Tests for the sales models: agreement with NumPy least squares and accuracy on the holdout set."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, udf, when

from stocktally.plans.training import (
    METRICS_TABLE,
    PRODUCT_PREDICTIONS_TABLE,
    get_model_path,
    store_predictions,
    train_and_compare,
)
from stocktally.prediction import queries
from stocktally.prediction.expectations import aggregate_product_totals
from stocktally.prediction.regression import (
    BOOSTED_TREES,
    FEATURES,
    LABEL,
    LINEAR,
    RANDOM_FOREST,
    TrainTestSplit,
    train,
    with_prediction,
)
from stocktally.sources.scratch import materialize
from stocktally.sources.warehouse import Warehouse
from stocktally.summary.build import (
    PRODUCT_KEY,
    SUMMARY_TABLE,
    summary_of,
    build_vendor_summary,
)
from tests.support import assert_same_rows, run_sql_definition, make_sources

QUERIES = {
    LINEAR: queries.predict_linear,
    RANDOM_FOREST: queries.predict_random_forest,
    BOOSTED_TREES: queries.predict_boosted_trees,
}
PASSTHROUGH_COLUMNS = ["vendor_number", "brand", "total_purchase_dollars", LABEL]


@pytest.fixture(scope="module")
def summary(spark, sample_dir):
    return materialize(summary_of(spark, sample_dir))


@pytest.fixture(scope="module")
def predictions(spark, sample_dir):
    return {
        name: query(spark, sample_dir).toPandas() for name, query in QUERIES.items()
    }


@pytest.fixture(scope="module")
def trained(spark, summary, tmp_path_factory):
    """Return a warehouse containing the saved models and their metrics."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trained")))
    train_and_compare(summary, warehouse)
    return warehouse


def predict_least_squares(summary_pdf):
    """Fit least squares on the training rows of a pandas summary and return predictions for all rows."""
    design_matrix = np.column_stack(
        [np.ones(len(summary_pdf)), summary_pdf[list(FEATURES)].to_numpy(dtype=float)]
    )
    design_matrix /= np.maximum(np.abs(design_matrix).max(axis=0), 1)
    train_mask = (summary_pdf.brand % 5 != 0).to_numpy()
    weights = np.linalg.lstsq(
        design_matrix[train_mask], summary_pdf[LABEL].to_numpy(dtype=float)[train_mask]
    )[0]
    return summary_pdf[PASSTHROUGH_COLUMNS].assign(prediction=design_matrix @ weights)


def predict_least_squares_holdout(summary_pdf):
    """Return the holdout rows from :func:`predict_least_squares`."""
    return predict_least_squares(summary_pdf)[summary_pdf.brand % 5 == 0].values


def test_linear_model_matches_ordinary_least_squares(spark, filled_dir):
    expected = predict_least_squares_holdout(
        run_sql_definition(filled_dir, SUMMARY_TABLE).to_pandas()
    )
    assert_same_rows(
        queries.predict_linear(spark, filled_dir), expected, rel=1e-7, absolute=1e-6
    )


def test_linear_model_handles_collinear_and_constant_features(summary):
    collinear_df = summary.withColumns(
        {"actual_price": col("purchase_price") * 2, "volume": lit(750.0)}
    )
    split = TrainTestSplit.of(collinear_df)
    actual_df = with_prediction(split.held_out, train(split, LINEAR)).select(
        *PASSTHROUGH_COLUMNS, "prediction"
    )
    assert_same_rows(
        actual_df,
        predict_least_squares_holdout(collinear_df.toPandas()),
        rel=1e-6,
        absolute=1e-3,
    )


@pytest.mark.parametrize("name", [RANDOM_FOREST, BOOSTED_TREES])
def test_tree_models_beat_mean_baseline_on_holdout(summary, predictions, name):
    summary_pdf = summary.toPandas()
    holdout_pdf = predictions[name]
    train_labels = summary_pdf[LABEL][summary_pdf.brand % 5 != 0].astype(float)
    holdout_labels = holdout_pdf[LABEL].astype(float)
    assert_same_rows(
        holdout_pdf[PASSTHROUGH_COLUMNS].values,
        summary_pdf[summary_pdf.brand % 5 == 0][PASSTHROUGH_COLUMNS].values,
    )
    assert (holdout_pdf.prediction - holdout_labels).abs().mean() <= 0.5 * (
        train_labels.mean() - holdout_labels
    ).abs().mean()
    assert (
        name != RANDOM_FOREST
        or holdout_pdf.prediction.between(train_labels.min(), train_labels.max()).all()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_predictions_are_independent_of_partitioning_and_holdout_labels(
    summary, predictions, name
):
    perturbed_df = summary.withColumn(
        LABEL, when(col("brand") % 5 == 0, -1).otherwise(col(LABEL))
    ).repartition(5)
    split = TrainTestSplit.of(materialize(perturbed_df))
    actual_df = with_prediction(split.held_out, train(split, name)).select(
        "brand", "prediction"
    )
    assert_same_rows(
        actual_df,
        predictions[name][["brand", "prediction"]].astype(object).values,
        rel=1e-12,
    )


def test_training_reads_rows_once_and_unpersists_them(spark, summary, warehouse):
    read_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_reads(quantity):
        read_count.add(1)
        return quantity

    # Duplicate rows are counted individually, and rows with a null brand are excluded from both splits.
    input_df = summary.union(summary).union(summary.withColumn("brand", lit(None)))
    input_df = input_df.withColumn(
        "total_purchase_quantity", count_reads("total_purchase_quantity")
    )
    metrics = train_and_compare(input_df, warehouse).first()
    assert (
        read_count.value
        == metrics.train_rows + metrics.test_rows
        == 2 * summary.count()
    )
    assert not TrainTestSplit.of(input_df).training.storageLevel.useDisk


def test_metrics_match_saved_models(summary, predictions, trained):
    expected = []
    for name, holdout_pdf in predictions.items():
        labels = holdout_pdf[LABEL].astype(float)
        mse = ((holdout_pdf.prediction - labels) ** 2).mean()
        scores = (
            (holdout_pdf.prediction - labels).abs().mean(),
            np.sqrt(mse),
            1 - mse / labels.var(ddof=0),
        )
        expected.append(
            (name, summary.count() - len(holdout_pdf), len(holdout_pdf), *scores)
        )
    assert_same_rows(trained.read(METRICS_TABLE), expected)
    assert (
        with_prediction(
            summary, PipelineModel.load(get_model_path(trained, LINEAR))
        ).count()
        == summary.count()
    )


def test_vendor_name_variants_and_duplicate_listings_cause_no_sales_gap(
    spark, warehouse
):
    purchases, sales, prices = [], [], []
    for brand in range(60):
        key = {"vendor_number": brand % 3, "vendor_no": brand % 3, "brand": brand}
        # Vendor 1 has two name variants, vendor 2 has two price listings, and one holdout product is a large outlier.
        dollars, variant_count = 500_000 if brand == 0 else 100 + 8 * brand, (
            2 if brand % 3 == 1 else 1
        )
        line = {
            "purchase_price": 2,
            "quantity": dollars // (2 * variant_count),
            "dollars": dollars // variant_count,
        }
        purchases += [
            key | line | {"vendor_name": "V" + " " * padding}
            for padding in range(variant_count)
        ]
        prices += [
            key | {"price": 3 + listing}
            for listing in range(2 if brand % 3 == 2 else 1)
        ]
        sales.append(key | {"sales_dollars": dollars * 1.5})
    summary_df = materialize(
        build_vendor_summary(make_sources(spark, sales, purchases, prices))
    )
    train_and_compare(materialize(aggregate_product_totals(summary_df)), warehouse)

    actual_df = store_predictions(summary_df, warehouse, warehouse)
    actual_df = actual_df.select(
        "vendor_number", "product_count", "gap_pct", "model_name"
    )
    assert_same_rows(
        actual_df, [(vendor, 20, 0.0, LINEAR) for vendor in range(3)], absolute=1e-3
    )


def test_vendor_predictions_do_not_double_count_product_sales(
    summary, trained, warehouse
):
    sales_by_vendor = (
        summary.toPandas()
        .groupby(list(PRODUCT_KEY))[LABEL]
        .max()
        .groupby("vendor_number")
    )
    actual_pdf = store_predictions(summary, trained, warehouse, LINEAR).toPandas()
    expected = [(vendor, len(sales), sales.sum()) for vendor, sales in sales_by_vendor]
    assert_same_rows(
        actual_pdf[["vendor_number", "product_count", "sales_dollars"]].values, expected
    )
    np.testing.assert_allclose(
        actual_pdf.gap_dollars,
        actual_pdf.sales_dollars.astype(float) - actual_pdf.predicted_dollars,
    )


def test_best_saved_model_scores_new_summary(summary, trained, warehouse):
    new_summary_df = summary.withColumns(
        {"brand": -col("brand"), "volume": lit(math.inf)}
    )
    store_predictions(new_summary_df, trained, warehouse)
    products_pdf = warehouse.read(PRODUCT_PREDICTIONS_TABLE).toPandas()
    best = min(trained.read(METRICS_TABLE).collect(), key=lambda row: row.rmse)
    assert set(products_pdf.model_name) == {best.model_name}
    assert len(products_pdf) == new_summary_df.select(*PRODUCT_KEY).distinct().count()
    assert np.isfinite(products_pdf.predicted_dollars).all()
    with pytest.raises(ValueError, match="must be one of"):
        store_predictions(new_summary_df, trained, warehouse, "unknown")


def test_stale_models_from_previous_run_are_ignored(summary, trained, warehouse):
    PipelineModel.load(get_model_path(trained, LINEAR)).save(
        get_model_path(warehouse, LINEAR)
    )
    train_and_compare(summary.limit(0), warehouse)
    vendors_df = store_predictions(summary, warehouse, warehouse, LINEAR)
    assert_same_rows(
        vendors_df.select("predicted_dollars", "gap_pct", "model_name").distinct(),
        [(None, None, None)],
    )


@pytest.mark.parametrize("kept", ["brand % 5 = 0", "brand % 5 <> 0"])
def test_metrics_are_null_when_either_split_is_empty(summary, warehouse, kept):
    metrics_df = train_and_compare(summary.where(kept), warehouse)
    assert_same_rows(
        metrics_df.select("model_name", "mae", "rmse", "r2"),
        [(name, None, None, None) for name in QUERIES],
    )


def test_random_forest_on_few_rows_bootstraps_and_predicts_within_label_range(summary):
    split = TrainTestSplit.of(
        materialize(
            summary.where("brand % 5 = 1")
            .limit(3)
            .withColumn(LABEL, 900 + col("brand") % 7)
        )
    )
    model = train(split, RANDOM_FOREST)
    assert model.stages[1].getBootstrap()
    assert (
        with_prediction(summary, model)
        .where(~col("prediction").between(*split.label_range))
        .isEmpty()
    )


def test_metrics_with_one_training_row_and_one_holdout_row(summary, warehouse):
    input_df = (
        summary.where("brand % 5 = 0")
        .limit(1)
        .union(summary.where("brand % 5 = 1").limit(1))
    )
    input_df = materialize(input_df.withColumn(LABEL, (col("brand") % 5) * 7))
    assert_same_rows(
        train_and_compare(input_df, warehouse),
        [(name, 1, 1, 7.0, 7.0, None) for name in QUERIES],
    )


@pytest.mark.parametrize("name", QUERIES)
def test_predictions_are_empty_without_training_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_metrics_are_null_for_empty_tables(spark, empty_dir):
    assert_same_rows(
        queries.regression_metrics(spark, empty_dir),
        [(name, 0, 0, None, None, None) for name in QUERIES],
    )
