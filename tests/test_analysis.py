"""Tests for the statistical queries, the analysis report and result ordering."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stocktally.analysis import queries
from stocktally.catalog import discover_queries
from stocktally.plans.report import (
    EXPORT_FOLDER,
    HEADLINES_TABLE,
    export_analysis,
    store_report,
)
from stocktally.summary.build import SUMMARY_TABLE, summary_of
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql_definition,
    rows_of,
    t_tail_by_quadrature,
)

ANALYSIS_QUERY_NAMES = [
    "promotion_candidates",
    "top_vendors_by_sales",
    "top_brands_by_sales",
    "low_turnover_vendors",
    "purchase_pareto",
    "procurement_concentration",
    "bulk_price_effect",
    "unsold_capital_total",
    "unsold_capital_by_vendor",
]


def get_segment_margins(data_dir):
    segments_pdf = run_sql_definition(data_dir, "performance_segments").to_pandas()
    segments_pdf = segments_pdf[np.isfinite(segments_pdf.profit_margin)]
    return {
        segment: segments_pdf.profit_margin[segments_pdf.segment == segment].to_numpy()
        for segment in ("top", "low")
    }


def test_margin_intervals_use_95_percent_confidence_level(spark, filled_dir):
    margins = get_segment_margins(filled_dir)
    intervals = queries.margin_confidence_interval(spark, filled_dir).collect()
    assert {row.segment for row in intervals} == set(margins)
    for segment, count, mean, stddev, lower, upper in intervals:
        values = margins[segment]
        assert (count, mean, stddev) == pytest.approx(
            (len(values), values.mean(), values.std(ddof=1))
        )
        assert (lower + upper) / 2 == pytest.approx(mean)
        assert t_tail_by_quadrature(
            (upper - mean) * math.sqrt(count) / stddev, count - 1
        ) == pytest.approx(0.05)


def test_welch_t_test_matches_reference_implementation(spark, filled_dir):
    top, low = get_segment_margins(filled_dir).values()
    a = top.var(ddof=1) / len(top)
    b = low.var(ddof=1) / len(low)
    t_statistic = (top.mean() - low.mean()) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a * a / (len(top) - 1) + b * b / (len(low) - 1))
    p_value = t_tail_by_quadrature(t_statistic, dof)
    expected = (
        len(top),
        len(low),
        top.mean(),
        low.mean(),
        t_statistic,
        dof,
        p_value,
        p_value < 0.05,
    )
    assert_same_rows(
        queries.welch_t_test(spark, filled_dir), [expected], rel=1e-7, absolute=0
    )


def test_statistics_handle_empty_tables(spark, empty_dir):
    empty_stats = (0, None, None, None, None)
    assert_same_rows(
        queries.margin_confidence_interval(spark, empty_dir),
        [("top", *empty_stats), ("low", *empty_stats)],
    )
    assert rows_of(queries.welch_t_test(spark, empty_dir)) == [(0, 0, *[None] * 6)]
    assert rows_of(queries.approx_performance_segments(spark, empty_dir)) == []


def test_analysis_report_handles_empty_tables(spark, empty_dir):
    assert rows_of(queries.analysis_report(spark, empty_dir)) == [
        (0, 0, 0, None, None, None, 0, None, 0, *[None] * 4)
    ]


def test_segment_statistics_are_exact_given_approximate_thresholds(spark, filled_dir):
    profitable_pdf = run_sql_definition(filled_dir, "profitable_rows").to_pandas()
    sales = profitable_pdf.total_sales_dollars
    stats_by_segment = {
        row.segment: row
        for row in queries.approx_performance_segments(spark, filled_dir).collect()
    }
    for segment, quantile in {"top": 0.75, "low": 0.25}.items():
        _, total, threshold, count, mean = stats_by_segment[segment]
        segment_pdf = profitable_pdf[
            sales >= threshold if segment == "top" else sales <= threshold
        ]
        assert threshold in set(sales)
        assert (sales < threshold).mean() <= quantile + 0.005
        assert (sales <= threshold).mean() >= quantile - 0.005
        assert (total, count) == (len(profitable_pdf), len(segment_pdf))
        assert mean == pytest.approx(
            segment_pdf.profit_margin[np.isfinite(segment_pdf.profit_margin)].mean()
        )


def test_report_writes_all_result_tables_and_matching_headlines(
    spark, data_dir, warehouse
):
    headlines_df = store_report(
        warehouse.replace(SUMMARY_TABLE, summary_of(spark, data_dir)), warehouse
    )

    other_tables = [
        SUMMARY_TABLE,
        HEADLINES_TABLE,
        "welch_t_test",
        "margin_confidence_interval",
    ]
    assert warehouse.names() == sorted(ANALYSIS_QUERY_NAMES + other_tables)
    for name in ANALYSIS_QUERY_NAMES:
        assert_same_table(warehouse.read(name), run_sql_definition(data_dir, name))

    def read_value(table_name, column, condition="rank_no = 1"):
        row = warehouse.read(table_name).where(condition).first()
        return row and row[column]

    expected = (
        run_sql_definition(data_dir, SUMMARY_TABLE).num_rows,
        run_sql_definition(data_dir, "profitable_rows").num_rows,
        run_sql_definition(data_dir, "promotion_candidates").num_rows,
        read_value("top_vendors_by_sales", "vendor_name"),
        read_value("top_brands_by_sales", "description"),
        read_value("low_turnover_vendors", "vendor_name"),
        read_value("procurement_concentration", "top_ten_pct"),
        read_value("bulk_price_effect", "reduction_pct", "order_size = 'Large'"),
        read_value("unsold_capital_total", "unsold_value", "true"),
        *(
            read_value("welch_t_test", column, "true")
            for column in ("top_mean", "low_mean", "t_statistic", "significant")
        ),
    )
    assert rows_of(headlines_df) == [expected]


def test_export_overwrites_previous_output_with_standard_csv(
    spark, sample_dir, awkward_dir, warehouse
):
    for source_dir in (sample_dir, awkward_dir):
        export_analysis(
            warehouse.replace(SUMMARY_TABLE, summary_of(spark, source_dir)), warehouse
        )

    files = Path(warehouse.folder(EXPORT_FOLDER)).glob("*.csv")
    actual = pd.concat(pd.read_csv(file, keep_default_na=False) for file in files)
    expected = run_sql_definition(awkward_dir, "analysis_csv_export").to_pandas()
    assert list(actual.columns) == list(expected.columns)
    assert sorted(actual.description) == sorted(expected.description.fillna(""))


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("vendor_summary_raw", "total_purchase_dollars", True),
        ("sales_summary", "total_sales_dollars", False),
        ("purchase_totals_by_brand", "total_dollars", False),
        ("promotion_candidates", "total_sales_dollars", False),
    ],
)
def test_query_results_are_sorted(spark, sample_dir, name, column, descending):
    values = [
        row[column]
        for row in discover_queries()[name](spark, sample_dir).collect()
        if row[column] is not None
    ]
    assert values == sorted(values, reverse=descending)
