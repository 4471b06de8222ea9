"""Find near-duplicate embeddings with an exact range join, partitioned into Voronoi cells around pivots.

For unit vectors, a cosine similarity of at least c is equivalent to a distance of at most r = sqrt(2 - 2c).
A vector's home cell is that of its nearest pivot. For a matching pair x and y with home pivots p and q, the
triangle inequality gives

    (d(x, q) - d(x, p)) + (d(y, p) - d(y, q)) <= 2 * d(x, y) <= 2r,

so one of the two is at most r further from the other's pivot than from its own. Only such vectors are
replicated to the other cell, after which each cell is self-joined independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from stocktally.llm.arrays import (
    flat_values,
    to_list_array,
    lengths_to_segment_ids,
    chunk_by_weight,
)
from stocktally.llm.components import (
    FOREST_SCHEMA,
    group_exact_duplicates,
    build_spanning_forest,
    with_components,
)
from stocktally.operators.joins import adaptive_skew_join
from stocktally.session import get_shuffle_partitions
from stocktally.sources.scratch import Workspace, materialize

# Added to the replication radius so that rounding errors can only add replicas, never drop them.
ROUNDING_TOLERANCE = 1e-6
# Maximum number of vector-to-pivot distances held in memory at once.
PANEL_CELLS = 1 << 21
CELL_KEY = ["label", "width", "cell"]


@dataclass(frozen=True)
class RangeJoinSettings:
    """Settings for the range join.

    Vectors match if their cosine similarity is at least ``min_cosine``; the other settings only affect
    performance. Each label uses one pivot per ``tile_rows`` vectors, from a sample of at most ``max_pivots``.
    A cell with more than ``tile_rows`` vectors is split into tiles that are joined in separate tasks.
    """

    min_cosine: float = 0.98
    tile_rows: int = 1536
    max_pivots: int = 2048

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1 or min(self.tile_rows, self.max_pivots) < 1:
            raise ValueError("the cosine must be from -1 to 1 and all sizes positive")

    @property
    def radius(self) -> float:
        """The maximum Euclidean distance between matching unit vectors."""
        return math.sqrt(2 - 2 * self.min_cosine) + ROUNDING_TOLERANCE


def cluster_embeddings(
    embeddings: DataFrame, settings: RangeJoinSettings | None = None
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the component's smallest id) and ``kept``.

    Only vectors with the same ``label`` and dimension are compared, in double precision. An ``embedding``
    matches nothing if it is null, empty or all zeros, contains a null or non-finite value, or has no label.
    Rows with a null id are dropped, and rows that share an id are deduplicated independently of input order.
    Identical vectors are deduplicated before the join, and no task outputs the full list of matching pairs.
    """
    settings = settings or RangeJoinSettings()
    nodes = embeddings.select(
        col("vec_id").cast("long").alias("node"), "label", "embedding", _fingerprint()
    )
    with Workspace(embeddings.sparkSession) as workspace:
        members = workspace.store(
            group_exact_duplicates(workspace.store(nodes.drop("embedding")))
        )
        vectors = workspace.store(_deduplicate_vectors(nodes, members, settings))
        assigned = workspace.store(
            _assign_cells(vectors, _choose_pivots(vectors, settings), settings)
        )
        components = with_components(
            members,
            workspace.store(_join_cells(assigned, settings, workspace)),
            workspace,
        )
        is_kept = (col("node") == col("component_id")).alias("kept")
        return materialize(
            components.select(
                col("node").alias("vec_id"), "n_links", "component_id", is_kept
            )
        )


def _fingerprint() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the vector is invalid and cannot match."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    hashes = (xxhash64(lit(seed), "label", "embedding") for seed in (0, 1))
    return when(is_valid, struct(*hashes)).alias("fingerprint")


def _deduplicate_vectors(
    nodes: DataFrame, members: DataFrame, settings: RangeJoinSettings
) -> DataFrame:
    """Return one vector per group of exact duplicates, with the number of ``pivots`` for its label."""
    representatives = members.filter(
        (col("node") == col("representative")) & col("fingerprint").isNotNull()
    )
    pivot_counts = representatives.groupBy("label").agg(
        ceil(count("*") / settings.tile_rows).alias("pivots")
    )
    vectors = nodes.select("fingerprint", "embedding").dropDuplicates(["fingerprint"])
    joined = vectors.join(
        adaptive_skew_join(representatives, pivot_counts, ["label"], "inner"),
        "fingerprint",
    )
    return joined.select(
        "node",
        "copies",
        "label",
        size("embedding").alias("width"),
        "embedding",
        "pivots",
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the L2-normalized vectors as a matrix, zero-padding shorter ones."""
    values, lengths = flat_values(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    # Scale by a power of two first, which is exact and prevents overflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return np.sqrt(np.maximum(2 - 2 * left[:, :width] @ right[:, :width].T, 0))


def _choose_pivots(vectors: DataFrame, settings: RangeJoinSettings) -> np.ndarray:
    """Sample a bounded number of pivots, dropping any within twice the radius of an earlier one.

    The cells of pivots that close together would largely be replicated into each other.
    """
    num_pivots = min(vectors.agg(F.max("pivots")).first()[0] or 1, settings.max_pivots)
    sample = (
        vectors.orderBy(xxhash64("node"), "node").limit(num_pivots).select("embedding")
    )
    pivots = _normalize_vectors(sample.toArrow()["embedding"])
    return pivots[
        ~np.tril(_pairwise_distances(pivots, pivots) <= 2 * settings.radius, -1).any(
            axis=1
        )
    ]


def _assign_cells(
    vectors: DataFrame, pivots: np.ndarray, settings: RangeJoinSettings
) -> DataFrame:
    """Add each vector's ``home`` cell and the other cells it is replicated to (``visits``)."""

    def compute_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        pivot_distances = _pairwise_distances(pivots, pivots)
        for embeddings, pivot_counts in batches:
            for chunk in chunk_by_weight(
                np.full(len(pivot_counts), sum(pivots.shape)), PANEL_CELLS
            ):
                distances = _pairwise_distances(
                    _normalize_vectors(embeddings[chunk]), pivots
                )
                distances[
                    np.arange(len(pivots)) >= pivot_counts[chunk].to_numpy()[:, None]
                ] = np.inf
                yield _home_and_visits(distances, pivot_distances, settings.radius)

    cells_col = arrow_udf(compute_cells, "home long, visits array<long>")(
        "embedding", "pivots"
    )
    return (
        vectors.withColumn("cells", cells_col)
        .select("*", "cells.*")
        .drop("cells", "pivots")
    )


def _home_and_visits(
    distances: np.ndarray, pivot_distances: np.ndarray, radius: float
) -> pa.Array:
    home = distances.argmin(axis=1)
    home_distance = distances.min(axis=1)
    row, cell = np.nonzero(distances - home_distance[:, None] <= radius)
    # The segment between two matching vectors crosses the hyperplane bisecting their pivots, so one of them is
    # within half the radius of that hyperplane. This is tighter than the bound above and yields fewer replicas.
    near_boundary = (
        distances[row, cell] ** 2 - home_distance[row] ** 2
        <= radius * pivot_distances[home[row], cell]
    )
    is_replica = near_boundary & (cell != home[row])
    replica_cells = to_list_array(
        cell[is_replica], np.bincount(row[is_replica], minlength=len(home))
    )
    return pa.StructArray.from_arrays(
        [pa.array(home), replica_cells], ["home", "visits"]
    )


def _join_cells(
    assigned: DataFrame, settings: RangeJoinSettings, workspace: Workspace
) -> DataFrame:
    """Join each cell's home vectors with all of its vectors, including replicas, over a grid of tiles."""
    cell_vectors = assigned.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    is_home = col("cell") == col("home")
    grids = cell_vectors.groupBy(*CELL_KEY).agg(
        ceil(count_if(is_home) / settings.tile_rows).alias("grid_rows"),
        ceil(count("*") / settings.tile_rows).alias("grid_columns"),
    )
    cell_vectors = adaptive_skew_join(
        cell_vectors,
        workspace.store(grids.filter(col("grid_rows") > 0)),
        CELL_KEY,
        "inner",
    )

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    grid_row, grid_column = (
        pmod(xxhash64("node"), col(size_col))
        for size_col in ("grid_rows", "grid_columns")
    )
    row_tiles = transform(
        sequence(lit(0), col("grid_columns") - 1),
        lambda column: make_tile(grid_row, column),
    )
    column_tiles = transform(
        sequence(lit(0), col("grid_rows") - 1), lambda row: make_tile(row, grid_column)
    )
    tiles = when(is_home, array_union(row_tiles, column_tiles)).otherwise(column_tiles)
    tiled = cell_vectors.withColumn("tile", explode(tiles)).select(
        *CELL_KEY,
        "tile",
        (is_home & (col("tile.row") == grid_row)).alias("in_rows"),
        (col("tile.column") == grid_column).alias("in_columns"),
        "node",
        "copies",
        "embedding",
        "home",
        when(is_home, col("visits")).alias("visits"),
    )
    grouped = tiled.repartition(
        get_shuffle_partitions(workspace.spark), *CELL_KEY, "tile"
    ).groupBy(*CELL_KEY, "tile")
    return grouped.applyInArrow(
        lambda vectors: _join_tile(vectors, settings.min_cosine), FOREST_SCHEMA
    )


def _join_tile(vectors: pa.Table, min_cosine: float) -> pa.Table:
    """Find the matching pairs in one tile and return their spanning forest.

    If two vectors are replicated to each other's cells, the pair is counted only in the lower-numbered cell.
    """
    vectors = vectors.sort_by("node")
    points = _normalize_vectors(vectors["embedding"])
    home = vectors["home"].to_numpy()
    rows, columns = (
        np.flatnonzero(vectors[side].to_numpy()) for side in ("in_rows", "in_columns")
    )
    replica_cells, replica_counts = flat_values(vectors["visits"].take(rows))
    cell = vectors["cell"][0].as_py()

    in_lower_cell = np.zeros((len(rows), home.max() + 1), bool)
    in_lower_cell[
        lengths_to_segment_ids(replica_counts)[replica_cells < cell],
        replica_cells[replica_cells < cell],
    ] = True
    pair_mask = np.where(
        home[columns] == cell, rows[:, None] < columns, ~in_lower_cell[:, home[columns]]
    )
    row, column = np.nonzero(
        pair_mask & (points[rows] @ points[columns].T >= min_cosine)
    )
    return build_spanning_forest(
        vectors["node"].to_numpy(),
        vectors["copies"].to_numpy(),
        rows[row],
        columns[column],
    )
