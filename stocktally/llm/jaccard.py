"""Exact Jaccard similarity self-join on word shingles, via a blocked product of a sparse matrix and its transpose.

The matrix has one row per document and one column per shingle, so each entry of the product is the overlap
of two documents. At threshold t, a row of size n needs an overlap of at least t * n. This bound prunes nearly
all of the product without losing any matches:

1. Identical rows are deduplicated. A row is dropped if more than (1 - t) * n of its columns are unique to it.
2. The remaining rows sort their shared columns by ascending document frequency. Matching rows must share
   a column in a short prefix (prefix filtering), so rows with similar prefixes are grouped into bands, and
   band pairs with disjoint prefixes are skipped.
3. Bands are split into blocks of bounded size. Each task multiplies two blocks, applies the threshold and
   emits a spanning forest instead of all matching pairs.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stocktally.functions.names import quoted
from stocktally.llm.arrays import (
    flat_values,
    to_list_array,
    lengths_to_offsets,
    sorted_distinct,
    make_text_udf,
)
from stocktally.llm.components import (
    FOREST_SCHEMA,
    group_exact_duplicates,
    build_spanning_forest,
    with_components,
)
from stocktally.llm.sparse_product import overlap_counts
from stocktally.llm.words import NON_WHITESPACE, split_words
from stocktally.operators.joins import broadcast_if_small, adaptive_skew_join
from stocktally.session import get_shuffle_partitions
from stocktally.sources.scratch import Workspace, materialize

# The prefilter counts document frequencies for a SCREENING_FACTOR * (1 - t) fraction of the shingles, enough
# to rule out most documents. The rest have every shingle counted, so this value does not affect results.
SCREENING_FACTOR = 1.6


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity threshold and block sizes for the Jaccard self-join.

    Documents match if their sets of ``shingle_words``-word shingles have a similarity of at least ``percent``.
    A matrix block holds about ``block_rows`` rows or ``block_entries`` entries, whichever limit is reached first.
    """

    shingle_words: int = 5
    percent: int = 80
    block_rows: int = 1024
    block_entries: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.block_rows, self.block_entries) < 1
        ):
            raise ValueError(
                "the similarity must be from 1 to 100 percent and all sizes positive"
            )

    def links(self, overlap, size, other_size):
        """Return whether two sets meet the similarity threshold. Accepts Spark columns or NumPy arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap that a set of this size needs to match any other set."""
        return ceil(size * self.percent / 100)

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that can match one of ``size``, given at most this overlap."""
        return floor(overlap * (100 + self.percent) / self.percent) - size

    def block_count(self) -> Column:
        """Return an aggregate expression for the number of blocks needed to hold a band's rows."""
        return ceil(
            greatest(count("*") / self.block_rows, F.sum("size") / self.block_entries)
        )


def cluster_by_jaccard(
    docs: DataFrame, settings: JaccardSettings | None = None, count_links: bool = False
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    Returns one row per ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle width
    forms a single shingle. A null text or one without words has no shingles and matches nothing. Rows with a
    null id are dropped. For duplicate ids, the row with the greatest text hash is used.

    ``count_links`` adds ``n_links``, the number of other documents matched directly. Its cost is quadratic
    in the size of the largest near-duplicate cluster, which clustering alone avoids.
    """
    settings = settings or JaccardSettings()
    texts = docs.select(col("doc_id").cast("long").alias("node"), "text")
    with Workspace(docs.sparkSession) as workspace:
        members = _prefilter_candidates(texts, settings, workspace)
        rows = _build_matrix_rows(texts, members, settings, workspace)
        if count_links:
            rows = rows.withColumn("centre", lit(None).cast("long"))
        else:
            rows = workspace.store(_with_band_centres(rows, settings))
        centre_edges = rows.select(
            "node", col("centre").alias("root"), lit(0).alias("links")
        ).dropna()
        forests = workspace.store(
            _compute_block_products(rows, settings).unionByName(centre_edges)
        )
        output_columns = [
            col("node").alias("doc_id"),
            col("size").alias("n_shingles"),
            "component_id",
        ]
        if count_links:
            output_columns.append("n_links")
        return materialize(
            with_components(members, forests, workspace).select(*output_columns)
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings | None = None
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_by_jaccard` cluster, preserving all columns.

    If several rows share that id, keep the one whose text was compared, breaking ties on the other columns.
    """
    representative_ids = (
        cluster_by_jaccard(docs, settings)
        .filter(col("doc_id") == col("component_id"))
        .select("doc_id")
    )
    rows = docs.select(
        "doc_id",
        _dedup_tiebreaker(),
        xxhash64(struct(*map(quoted, docs.drop("text").columns)).cast("string")).alias(
            "rest"
        ),
        struct(*map(quoted, docs.columns)).alias("row"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("precedence"), "rest")
    )
    deduplicated = rows.withColumn("place", row_number).filter(col("place") == 1)
    return deduplicated.join(representative_ids, "doc_id", "left_semi").select("row.*")


def _dedup_tiebreaker() -> Column:
    """Return a tiebreaker for duplicate ids that is deterministic across passes and task retries."""
    return xxhash64("text").alias("precedence")


def _compute_shingle_sets(width: int, sample_fraction: float) -> Column:
    """Return each shingle set's size, fingerprint and hashes in the lowest ``sample_fraction`` of the hash range."""
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def shingle_batch(texts: pa.Array) -> pa.Array:
        hashes, counts = split_words(texts, NON_WHITESPACE).shingles(width)
        sets = [
            sorted_distinct(doc_hashes)
            for doc_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1])
        ]
        sampled = [
            shingles[: shingles.searchsorted(max_hash, "right")] for shingles in sets
        ]
        fields = {
            "size": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                pa.binary(),
            ),
            "columns": to_list_array(
                np.concatenate(sampled), np.fromiter(map(len, sampled), np.int64)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    return make_text_udf(
        shingle_batch, "size long, fingerprint binary, columns array<long>"
    )("text")


def _prefilter_candidates(
    texts: DataFrame, settings: JaccardSettings, output_workspace: Workspace
) -> DataFrame:
    """Group documents with identical shingle sets and flag those that could match a different set (``may_link``)."""
    shingle_set = _compute_shingle_sets(
        settings.shingle_words, SCREENING_FACTOR * (100 - settings.percent) / 100
    )
    with Workspace(output_workspace.spark) as workspace:
        rows = texts.select(
            "node", _dedup_tiebreaker(), shingle_set.alias("set")
        ).select("node", "precedence", "set.*")
        rows = workspace.store(rows.withColumn("row", monotonically_increasing_id()))
        by_shingle = rows.select("row", explode("columns").alias("column")).groupBy(
            "column"
        )
        singletons = by_shingle.agg(
            F.min("row").alias("row"), count("*").alias("rows")
        ).filter(col("rows") == 1)
        singletons = singletons.groupBy("row").agg(count("*").alias("private"))
        may_link = col("size") - coalesce("private", lit(0)) >= settings.least_overlap(
            col("size")
        )
        flagged = rows.join(singletons, "row", "left").withColumn("may_link", may_link)
        flagged = workspace.store(
            flagged.select("node", "precedence", "fingerprint", "size", "may_link")
        )
        return output_workspace.store(
            group_exact_duplicates(flagged).drop("precedence")
        )


def _build_matrix_rows(
    texts: DataFrame,
    members: DataFrame,
    settings: JaccardSettings,
    output_workspace: Workspace,
) -> DataFrame:
    """Build a matrix row for each remaining candidate, with its shared ``columns`` sorted by ascending frequency.

    A row's ``anchor`` is the smallest node id that has one of its prefix columns, so near-duplicates tend to share it.
    """
    candidates = members.filter(
        col("may_link") & (col("node") == col("representative")) & (col("size") > 0)
    )
    sets = texts.join(
        broadcast_if_small(candidates.select("node", "fingerprint")), "node"
    )
    sets = sets.select(
        "node",
        "fingerprint",
        _compute_shingle_sets(settings.shingle_words, 1).alias("set"),
    )
    selected_shingles = when(
        col("fingerprint") == col("set.fingerprint"), col("set.columns")
    )
    with Workspace(output_workspace.spark) as workspace:
        stored_sets = workspace.store(
            sets.select("node", selected_shingles.alias("columns"))
        )
        entries = stored_sets.select("node", explode("columns").alias("column"))
        frequencies = entries.groupBy("column").agg(
            count("*").alias("rows"), F.min("node").alias("first_row")
        )
        shared_entries = adaptive_skew_join(
            entries, frequencies.filter(col("rows") > 1), ["column"], "inner"
        )
        sorted_entries = sort_array(collect_list(struct("rows", "column", "first_row")))
        rows = (
            shared_entries.repartition("node")
            .groupBy("node")
            .agg(sorted_entries.alias("entries"))
        )
        rows = rows.join(candidates.select("node", "size", "copies"), "node")
        rows = rows.withColumn("columns", array_distinct("entries.column"))
        rows = rows.withColumn(
            "leading",
            (F.size("columns") - settings.least_overlap(col("size")) + 1).cast("int"),
        )
        return output_workspace.store(
            rows.filter(col("leading") > 0).select(
                "node",
                "size",
                "copies",
                "columns",
                "leading",
                array_min(F.slice("entries.first_row", 1, "leading")).alias("anchor"),
                (
                    aggregate("entries.rows", lit(0.0), lambda acc, x: acc + x)
                    / col("size")
                ).alias("typicality"),
            )
        )


def _with_band_centres(rows: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Compare each multi-block band with its most typical row, and set that row as the ``centre`` of its matches.

    Rows with the same centre are already connected, so their pairwise products can be skipped. This avoids
    quadratic cost on very large near-duplicate clusters.
    """
    centre_row = max_by(struct("node", "size", "columns"), struct("typicality", "node"))
    bands = rows.groupBy("anchor").agg(
        settings.block_count().alias("blocks"), centre_row.alias("typical")
    )
    joined = adaptive_skew_join(
        rows, bands.filter(col("blocks") > 1), ["anchor"], "left"
    )
    overlap = array_size(array_intersect("columns", "typical.columns")).cast("long")
    is_match = settings.links(overlap, col("size"), col("typical.size"))
    return joined.select(
        *rows.columns, when(is_match, col("typical.node")).alias("centre")
    )


def _find_candidate_band_pairs(rows: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the product's sparsity pattern: the (``band``, ``partner``) pairs that may contain matches.

    Uses positional filtering: the overlap of two rows is at most the number of columns from their first
    common column onward.
    """
    prefix = posexplode(F.slice("columns", 1, "leading")).alias("position", "column")
    entries = rows.select(
        "band", "size", F.size("columns").cast("long").alias("shared"), prefix
    )
    max_partner_size = settings.largest_partner(
        col("shared") - col("position"), col("size")
    )
    bounds = entries.groupBy("column", "band").agg(
        F.min("size").alias("smallest"), F.max(max_partner_size).alias("reach")
    )
    partner_bounds = bounds.toDF(
        "column", "partner", "partner_smallest", "partner_reach"
    )
    sizes_compatible = (col("partner_smallest") <= col("reach")) & (
        col("smallest") <= col("partner_reach")
    )
    already_connected = (col("band") == col("partner")) & col("band.centred")
    return (
        bounds.join(partner_bounds, "column")
        .filter(sizes_compatible & ~already_connected)
        .select("band", "partner")
        .distinct()
    )


def _compute_block_products(rows: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Replicate each row to every block pair that includes its block, then multiply each pair."""
    rows = rows.withColumn(
        "band", struct("anchor", col("centre").isNotNull().alias("centred"))
    )
    block_counts = rows.groupBy("band").agg(settings.block_count().alias("blocks"))
    band_pairs = adaptive_skew_join(
        _find_candidate_band_pairs(rows, settings), block_counts, ["band"], "inner"
    )
    band_pairs = adaptive_skew_join(
        band_pairs, block_counts.toDF("partner", "partner_blocks"), ["partner"], "inner"
    )
    replicated = rows.join(band_pairs, "band").withColumn(
        "number", explode(sequence(lit(0), col("partner_blocks") - 1))
    )
    row_block = struct("band", pmod(xxhash64("node"), col("blocks")).alias("number"))
    partner_block = struct(col("partner").alias("band"), "number")
    operands = replicated.select(
        least(row_block, partner_block).alias("left"),
        greatest(row_block, partner_block).alias("right"),
        (row_block <= partner_block).alias("in_left"),
        (row_block >= partner_block).alias("in_right"),
        "node",
        "size",
        "copies",
        "columns",
    )
    block_pairs = operands.repartition(
        get_shuffle_partitions(rows.sparkSession), "left", "right"
    ).groupBy("left", "right")
    return block_pairs.applyInArrow(
        lambda pair: _multiply(pair, settings), FOREST_SCHEMA
    )


def _multiply(blocks: pa.Table, settings: JaccardSettings) -> pa.Table:
    """Return a spanning forest of the matches between two blocks, or within a single block."""
    blocks = blocks.sort_by("node")
    left, right = (
        np.flatnonzero(blocks[side].to_numpy()) for side in ("in_left", "in_right")
    )
    overlaps = overlap_counts(
        *(flat_values(blocks["columns"].take(side)) for side in (left, right))
    )
    sizes = blocks["size"].to_numpy()
    is_match = settings.links(overlaps, sizes[left, None], sizes[right])
    left_idx, right_idx = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    return build_spanning_forest(
        blocks["node"].to_numpy(),
        blocks["copies"].to_numpy(),
        left[left_idx],
        right[right_idx],
    )
