"""Tests for the embedding range join against a brute-force all-pairs reference."""

import math
from itertools import combinations

import numpy as np
import pytest

from stocktally.llm.definitions import EMBEDDING_DUPLICATES_SQL
from stocktally.llm.queries import embedding_duplicates
from stocktally.llm.range_join import RangeJoinSettings, cluster_embeddings
from tests.llm.support import find_connected_components, table, with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, run_sql

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_range_join(rows, min_cosine):
    unit_vectors = {
        vec_id: (label, np.divide(vector, math.hypot(*vector)))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    edges = [
        (a, b)
        for (a, (label, x)), (b, (other_label, y)) in combinations(
            unit_vectors.items(), 2
        )
        if label == other_label and len(x) == len(y) and x @ y >= min_cosine
    ]
    components = find_connected_components((vec_id for vec_id, _, _ in rows), edges)
    return [
        (vec_id, degree, root, vec_id == root)
        for vec_id, (degree, root) in components.items()
    ]


def test_links_across_cells_and_tiles_are_counted_once(spark):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(500, 3))
    near_duplicates = [1, 2, 3] + rng.normal(0, 0.1, (120, 3))
    chain = [(math.cos(angle), math.sin(angle), 0) for angle in np.arange(0, 5, 0.09)]
    vectors = rng.permutation(
        np.vstack([random_vectors, near_duplicates, chain, [random_vectors[0]] * 60])
    ).tolist()
    rows = [(i - 50, vector, int(i % 7 == 0)) for i, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [math.inf, 2.0, 3.0],
        [1.0, 2.0],
    ]
    edge_cases += [[1.0, 2.01], [1e300, 2e300, 3e300], [1e-300, 2e-300, 3e-300]]
    rows += [(2**40 + i, vector, 0) for i, vector in enumerate(edge_cases)]
    rows += [(5000, vectors[0], None), (5001, vectors[0], None)]

    embeddings = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, [*rows, *rows[:5], (None, vectors[0], 0)])
    )
    actual = cluster_embeddings(
        embeddings, RangeJoinSettings(min_cosine=0.995, tile_rows=24)
    )
    assert_same_rows(actual, brute_force_range_join(rows, 0.995))


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    assert_same_table(
        embedding_duplicates(spark, sample_dir),
        run_sql(sample_dir, EMBEDDING_DUPLICATES_SQL),
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, EMBEDDINGS_SCHEMA, [])).collect() == []


def test_rejects_out_of_range_min_cosine():
    with pytest.raises(ValueError, match="cosine"):
        RangeJoinSettings(min_cosine=98)
