"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from stocktally.ingest.captured import (
    HEADERS_SCHEMA,
    HEADERS_TABLE,
    LINES_SCHEMA,
    LINES_TABLE,
)
from stocktally.sources.tables import (
    INVOICES,
    PRICES,
    PURCHASES,
    SALES,
    SOURCE_SCHEMAS,
    SUPPLY_SCHEMAS,
    Sources,
    Supply,
)
from stocktally.sql_definitions import statement

SCHEMAS = {
    **SOURCE_SCHEMAS,
    **SUPPLY_SCHEMAS,
    HEADERS_TABLE: HEADERS_SCHEMA,
    LINES_TABLE: LINES_SCHEMA,
}
# Disable auto-broadcast and lower the AQE skew thresholds so Spark treats a few thousand rows like a few million.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with its declared schema. Omitted columns are null; decimal columns accept any number."""
    decimal_cols = {
        field.name
        for field in SCHEMAS[table_name]
        if isinstance(field.dataType, DecimalType)
    }
    typed_rows = [
        {
            key: (
                Decimal(str(value))
                if key in decimal_cols and value is not None
                else value
            )
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame for a source table; see :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_sources(
    spark: SparkSession, sales=(), purchases=(), prices=(), invoices=()
) -> Sources:
    """Build all four source tables from lists of rows."""
    rows_by_table = {
        SALES: sales,
        PURCHASES: purchases,
        PRICES: prices,
        INVOICES: invoices,
    }
    return Sources(*(frame(spark, name, rows) for name, rows in rows_by_table.items()))


def make_supply(
    spark: SparkSession, opening_stock=(), deliveries=(), price_breaks=()
) -> Supply:
    """Build the three supply tables from lists of rows."""
    rows_by_table = zip(
        SUPPLY_SCHEMAS, (opening_stock, deliveries, price_breaks), strict=True
    )
    return Supply(*(frame(spark, name, rows) for name, rows in rows_by_table))


def rows_to_dicts(columns: str, rows: Iterable[Sequence]) -> list[dict]:
    """Convert rows to dictionaries keyed by the whitespace-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def export_sources(
    data_dir: str, output_dir: Path, format_header: Callable[[str], str] = str
) -> str:
    """Write a dataset's four source tables to a directory as CSV files."""
    for name in SOURCE_SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        arrow_csv.write_csv(
            table.rename_columns(list(map(format_header, table.column_names))),
            output_dir / f"{name}.csv",
        )
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL definitions in DuckDB and return the result."""
    return run_sql(data_dir, statement(name))


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as a list of tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(
    actual, expected, rel: float = 1e-9, absolute: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual = sorted(rows_of(actual), key=_sort_key)
    expected = sorted(rows_of(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = (
            (
                math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows all match."""
    actual_table = actual.toArrow()
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual_table, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual_table, expected)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def t_tail_by_quadrature(t: float, dof: float) -> float:
    """Compute the two-sided Student's t p-value by Simpson's rule, substituting t = sqrt(dof) * tan(theta)."""

    def integrate_from(start: float) -> float:
        angles, step = np.linspace(
            start, min(start + 40 / math.sqrt(dof), math.pi / 2), 400_001, retstep=True
        )
        integrand = np.cos(angles) ** (dof - 1)
        return (
            step
            / 3
            * (
                integrand[0]
                + 4 * integrand[1::2].sum()
                + 2 * integrand[2:-1:2].sum()
                + integrand[-1]
            )
        )

    return float(integrate_from(math.atan(abs(t) / math.sqrt(dof))) / integrate_from(0))


def _sort_key(row: tuple) -> tuple:
    non_floats = (value for value in row if not isinstance(value, float))
    exact_key = [
        repr(value.normalize() if isinstance(value, Decimal) else value)
        for value in non_floats
    ]
    return exact_key, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
