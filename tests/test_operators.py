"""Test the generic operators against brute-force NumPy and pandas reference implementations."""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from stocktally.operators import quantiles
from stocktally.operators.correlation import compute_correlations
from stocktally.operators.distributions import (
    DistributionProfile,
    compute_box_plot_stats,
    describe,
    find_outliers,
)
from stocktally.operators.inference import compute_confidence_intervals, welch_test
from stocktally.operators.joins import salted_join, adaptive_skew_join
from stocktally.operators.quantiles import exact_quantiles
from stocktally.operators.ranking import with_running_totals, get_top_n
from stocktally.operators.variables import Variables
from stocktally.session import session_settings
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    assert_same_rows,
    get_final_plan,
    rows_of,
)

INF = math.inf
PROBABILITIES = [0, 0.001, 0.15, Fraction(1, 3), 0.5, 0.85, 1]


@pytest.fixture
def variables(spark):
    """Return a factory that builds Variables from equal-length lists of doubles."""

    def build(**columns):
        table = pa.table(
            {name: pa.array(values, pa.float64()) for name, values in columns.items()}
        )
        return Variables.of_columns(spark.createDataFrame(table))

    return build


@pytest.fixture(scope="module")
def rough_columns():
    rng, size = np.random.default_rng(1), 60_000
    return {
        "heavy_tail": rng.standard_cauchy(size),
        "hot_value": np.where(rng.random(size) < 0.34, 0.25, rng.normal(size=size)),
        "few_values": rng.integers(0, 3, size).astype(float),
        "large_ids": 2.0**50 + np.arange(size),
        "constant": np.full(size, 0.1),
    }


def test_quantiles_match_known_values(variables):
    assert exact_quantiles(variables(x=[10, 1, 4, 2, None]), [0.15, 0.25, 0.85]) == [
        pytest.approx([1.45, 1.75, 7.3])
    ]
    assert exact_quantiles(
        variables(x=[1, 2, 2, 2, 3, 4, 5]), [Fraction(1, 3), Fraction(2, 3)]
    ) == [[2, 3]]


@pytest.mark.parametrize(
    ("max_listed_values", "most_passes"), [(0, 5), (quantiles.MAX_COLLECTED_VALUES, 2)]
)
def test_quantiles_match_numpy_within_pass_limit(
    variables, rough_columns, max_listed_values, most_passes, monkeypatch
):
    original_cells_near = quantiles._cells_near
    cell_counts = []

    def spy_cells_near(*args):
        cells = original_cells_near(*args)
        cell_counts.append(len(cells))
        return cells

    monkeypatch.setattr(quantiles, "_cells_near", spy_cells_near)
    columns = rough_columns | {"ever_closer": 1 + 2.0 ** -np.linspace(5, 52, 60_000)}
    result = exact_quantiles(variables(**columns), PROBABILITIES, max_listed_values)
    expected = [
        np.quantile(values, [float(p) for p in PROBABILITIES])
        for values in columns.values()
    ]
    np.testing.assert_allclose(result, expected, rtol=1e-12)
    assert len(cell_counts) <= most_passes
    assert max(cell_counts) <= 6 * len(PROBABILITIES) * len(columns)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.sampled_from([0.0, -0.0, 1.0]),
        min_size=1,
        max_size=2000,
    )
)
def test_quantiles_match_numpy_for_arbitrary_values(spark, values):
    result = exact_quantiles(
        Variables.of(spark.createDataFrame(pa.table({"x": values})), "x"), PROBABILITIES
    )
    np.testing.assert_allclose(
        result[0],
        np.quantile(values, [float(p) for p in PROBABILITIES]),
        rtol=1e-9,
        atol=1e-2,
    )


def test_quantiles_reject_out_of_range_probability(variables):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(variables(x=[1]), [15])


def test_describe_handles_infinities_and_missing_values(variables):
    columns = variables(
        one_side=[-INF, 1, 3],
        both=[-INF, INF, None],
        single=[None, 2, math.nan],
        none=[None] * 3,
    )
    expected = [
        ("one_side", 3, -INF, None, -INF, -INF, 1.0, 2.0, 3.0),
        ("both", 2, None, None, -INF, None, None, None, INF),
        ("single", 1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0),
        ("none", 0, *[None] * 7),
    ]
    assert_same_rows(describe(columns), expected)


def test_value_on_iqr_fence_is_not_an_outlier(variables):
    columns = variables(
        x=[-0.21, -0.2, 0.1, 0.1, 0.2, 0.3, 0.3, 0.6, 0.61, INF], none=[INF] * 10
    )
    assert_same_rows(
        compute_box_plot_stats(columns), [("x", 9, 0.1, 0.2, 0.3, -0.2, 0.6, 1, 1)]
    )
    assert_same_rows(
        find_outliers(columns, keep=[]), [("x", -0.21, "low"), ("x", 0.61, "high")]
    )


def test_histograms_match_numpy(variables, rough_columns):
    columns = {
        name: values for name, values in rough_columns.items() if name != "large_ids"
    }
    result = (
        DistributionProfile.measure(variables(**columns)).histograms(bins=7).toPandas()
    )
    for name, values in columns.items():
        counts, edges = np.histogram(values, bins=7)
        bins = result[result.column_name == name].sort_values("bin_no")
        assert list(bins.row_count) == list(counts)
        assert {*zip(bins.range_low, bins.range_high, strict=True)} == {
            (edges[0], edges[-1])
        }


def test_densities_match_brute_force_kde_including_tails(variables, rough_columns):
    result = (
        DistributionProfile.measure(variables(**rough_columns)).densities().toPandas()
    )
    assert set(result.column_name) == set(rough_columns) - {"constant"}
    for name in ("heavy_tail", "hot_value", "few_values"):
        values, curve = rough_columns[name], result[
            result.column_name == name
        ].sort_values("point_no")
        bandwidth, grid = values.std(ddof=1) * len(values) ** -0.2, np.linspace(
            values.min(), values.max(), 200
        )
        expected = np.array(
            [np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean() for x in grid]
        )
        expected /= bandwidth * math.sqrt(2 * math.pi)
        np.testing.assert_allclose(curve.x, grid, rtol=1e-9)
        np.testing.assert_allclose(
            curve.density, np.where(expected < 1e-30, 0, expected), rtol=1e-10
        )


def test_correlations_use_pairwise_finite_rows(spark):
    rng, size = np.random.default_rng(2), 30_000
    base = rng.integers(0, 1000, size).astype(float)
    pdf = pd.DataFrame(
        {
            "id": base,
            "noisy": base + rng.normal(0, 300, size),
            "falling": -base,
            "constant": 0.1,
        }
    )
    pdf.loc[rng.random(size) < 0.3, "noisy"] = INF
    pdf.loc[rng.random(size) < 0.3, "falling"] = np.nan
    pdf["flat_beside_noisy"] = np.where(np.isfinite(pdf.noisy), 0.3, base)
    cleaned_pdf = pdf.replace(INF, np.nan)

    shifted_df = spark.createDataFrame(
        pa.Table.from_pandas(pdf.assign(id=pdf.id + 1e12))
    )
    result = compute_correlations(shifted_df).collect()
    assert len(result) == 25
    for a, b, count, correlation in result:
        complete_rows = cleaned_pdf[cleaned_pdf[a].notna() & cleaned_pdf[b].notna()]
        assert count == len(complete_rows)
        if complete_rows[a].nunique() < 2 or complete_rows[b].nunique() < 2:
            assert correlation is None
        else:
            assert correlation == pytest.approx(
                complete_rows[a].corr(complete_rows[b]), abs=1e-8
            )


def test_confidence_intervals_match_known_values(variables):
    result = compute_confidence_intervals(
        variables(five=[10, 20, 30, 40, 50, INF], one=[7] + [None] * 5, none=[None] * 6)
    )
    expected = [
        ("five", 5, 30.0, math.sqrt(250), 10.367568, 49.632432),
        ("one", 1, 7.0, None, None, None),
        ("none", 0, None, None, None, None),
    ]
    assert_same_rows(result, expected, absolute=1e-6)


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        (
            [10, 20, 30, 40, 50],
            [35, 45, 55, 65],
            (5, 4, 30.0, 50.0, -2.088932, 6.980769, 0.075198, False),
        ),
        ([1, 2, 3], [9, 9], (3, 2, 2.0, 9.0, -12.124356, 2.0, 0.006734, True)),
        ([0.1] * 37, [0.7] * 11, (37, 11, 0.1, 0.7, None, None, None, None)),
        ([1, 2], [3], (2, 1, 1.5, 3.0, None, None, None, None)),
        ([1, 2], [], (2, 0, 1.5, None, None, None, None, None)),
    ],
)
def test_welch_test_matches_known_values(spark, first, second, expected):
    rows = [(True, float(value)) for value in first] + [
        (False, float(value)) for value in second
    ]
    df = spark.createDataFrame(rows, "in_first boolean, value double")
    assert_same_rows(
        welch_test(df, "value", {"a": df.in_first, "b": ~df.in_first}),
        [expected],
        absolute=1e-6,
    )


def test_get_top_n_returns_rows_in_rank_order(spark):
    df = spark.createDataFrame(
        [("b", 1), ("a", 1), ("c", 2), ("d", 0)], "name string, score int"
    )
    assert rows_of(get_top_n(df, [desc("score"), "name"], 3)) == [
        (1, "c", 2),
        (2, "a", 1),
        (3, "b", 1),
    ]


def test_running_totals_handle_ties_across_partitions(spark):
    amounts = {key: 5 if key % 3 == 0 else key * 7919 % 101 - 20 for key in range(3000)}
    df = spark.createDataFrame(list(amounts.items()), "key long, amount long")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_running_totals(df, [desc("amount"), "key"], "amount")
    assert len(result.inputFiles()) == 8

    keys = sorted(amounts, key=lambda key: (-amounts[key], key))
    totals = list(accumulate(amounts[key] for key in keys))
    assert_same_rows(
        result,
        [
            (key, amounts[key], i + 1, totals[i], totals[-1])
            for i, key in enumerate(keys)
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.createDataFrame(
        [(key, i) for i, key in enumerate([1] * 50 + [2, 3, None])],
        "key long, item long",
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")], "key long, note string"
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how, ["item"]),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full", ["id"])


def test_skewed_partition_is_split_only_by_adaptive_skew_join(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    counts_df = spark.range(120_000).groupBy((col("id") % 60_000).alias("key")).count()
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" not in get_final_plan(
            skewed_df.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_final_plan(
            adaptive_skew_join(skewed_df, counts_df, ["key"], "left")
        )
