"""Validation queries over a folder containing the header and line tables of raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktally.ingest.captured import LINES_TABLE, RawExports
from stocktally.sources.warehouse import Warehouse


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV file from all of its lines."""
    return RawExports.read(spark, data_dir).inferred_columns()


def csv_sales_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales export as typed rows."""
    return RawExports.read(spark, data_dir).typed_sales()


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rejected lines of the four source exports, with their rejection reasons."""
    rejected_df = RawExports.read(spark, data_dir).rejected_lines()
    return Warehouse.temporary(spark).quarantine.replace(LINES_TABLE, rejected_df)
