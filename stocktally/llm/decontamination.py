"""Detect benchmark contamination in training documents with a word-level Wu-Manber search.

The documents are never shuffled. The benchmark is compiled into size-bounded blocks, each block is
sent to the executors, and the documents are scanned once per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    greatest,
    lit,
    sort_array,
    struct,
)

from stocktally.functions.names import quoted
from stocktally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sorted_distinct,
    make_text_udf,
)
from stocktally.llm.words import ALPHANUMERIC, split_words
from stocktally.llm.wu_manber import PatternSet
from stocktally.sources.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
HITS_TYPE = (
    "n_words long, spans array<struct<start: long, stop: long>>, item_ids array<string>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is shorter. A document
    word is a hit if it falls within a matched window. ``hit_spans`` holds the word position ranges that
    together cover the hits, and ``item_ids`` holds the sorted ids of the matched items, as strings.

    Null and empty texts have no words, in either input. A null item id becomes the empty string, and items
    that share an id count once. Duplicate documents are preserved. Existing columns with the same names as
    the added ones are overwritten. Each pass searches for at most ``block_bytes`` of items, or a single item.
    """
    output_columns = {
        "n_words": col("hits.n_words"),
        "n_hit": _count_covered_positions(sort_array("hits.spans")),
        "hit_spans": sort_array("hits.spans"),
        "item_ids": sort_array("hits.item_ids"),
        "contaminated": F.size("hits.spans") > 0,
    }
    hits_df = _search_benchmark(
        docs_df,
        docs_df.drop(*output_columns).columns,
        benchmark_df,
        window_words,
        block_bytes,
    )
    return hits_df.select(
        "row.*", *(column.alias(name) for name, column in output_columns.items())
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag and return the rest unchanged."""
    hits_df = _search_benchmark(
        docs_df, docs_df.columns, benchmark_df, window_words, block_bytes
    )
    return hits_df.filter(F.size("hits.spans") == 0).select("row.*")


class BenchmarkBlock:
    """N-gram index over a block of benchmark items, with one pattern set per length so short items don't slow the rest."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window_words: int) -> None:
        ids = pa.array(
            [item_id for item_id, _ in items], pa.string()
        ).dictionary_encode()
        words = split_words(
            pa.array([text for _, text in items], pa.large_binary()), ALPHANUMERIC
        )
        self.item_ids = ids.dictionary
        self.vocabulary = words.vocabulary
        # Symbol 0 is reserved for out-of-vocabulary words.
        symbols = (words.codes + 1).astype(np.uint32)
        starts = lengths_to_offsets(words.counts)
        window_lengths = np.minimum(words.counts, window_words)

        self.searches: list[tuple[PatternSet, pa.ListArray]] = []
        for length in sorted_distinct(window_lengths[window_lengths > 0]):
            item_indices = np.flatnonzero(window_lengths == length)
            window_counts = words.counts[item_indices] - length + 1
            windows = sliding_window_view(symbols, length)[
                concat_ranges(starts[item_indices], window_counts)
            ]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            items_by_pattern = _collect_distinct_lists(
                pattern_ids,
                ids.indices.to_numpy()[item_indices][
                    lengths_to_segment_ids(window_counts)
                ],
                len(patterns),
            )
            self.searches.append((PatternSet(patterns), items_by_pattern))

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word spans and matched item ids for each text."""
        words = split_words(texts, ALPHANUMERIC)
        vocab_indices = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        symbols = (vocab_indices + 1).astype(np.uint32)[words.codes]
        offsets = lengths_to_offsets(words.counts)

        # Pad each text with one position so spans from adjacent texts cannot merge.
        is_hit = np.zeros(len(symbols) + len(texts), bool)
        hit_texts = [offsets[:0]]
        hit_items = [offsets[:0]]
        for patterns, items_by_pattern in self.searches:
            starts, pattern_ids = patterns.search(symbols)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + patterns.length <= offsets[text_indices + 1]
            is_hit[
                (starts + text_indices)[in_bounds, None] + np.arange(patterns.length)
            ] = True
            patterns_by_text = _collect_distinct_lists(
                text_indices[in_bounds], pattern_ids[in_bounds], len(texts)
            )
            items = items_by_pattern.take(patterns_by_text.values)
            hit_texts.append(
                patterns_by_text.value_parent_indices()
                .take(items.value_parent_indices())
                .to_numpy()
            )
            hit_items.append(items.values.to_numpy())

        items = _collect_distinct_lists(
            np.concatenate(hit_texts), np.concatenate(hit_items), len(texts)
        )
        fields = {
            "n_words": pa.array(words.counts),
            "spans": _hits_to_spans(is_hit, offsets + np.arange(len(offsets))),
            "item_ids": pa.ListArray.from_arrays(
                items.offsets, self.item_ids.take(items.values)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)


def _search_benchmark(
    docs_df: DataFrame,
    passthrough_columns: Sequence[str],
    benchmark_df: DataFrame,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``passthrough_columns`` as a ``row`` struct, with ``hits`` merged across all benchmark blocks."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    df = docs_df.select(struct(*map(quoted, passthrough_columns)).alias("row"))
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, block_bytes)
    ):
        hits = make_text_udf(BenchmarkBlock(items, window_words).hits, HITS_TYPE)(
            "row.text"
        )
        if block_index:
            # Materialize intermediate results so executors hold only one block at a time.
            df = materialize(df)
            for name in ("spans", "item_ids"):
                hits = hits.withField(name, array_union(hits[name], col("hits")[name]))
        df = df.withColumn("hits", hits)
    return df


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield blocks of (id, text) items. Always yields at least one block, which may be empty."""
    items_df = benchmark_df.select(
        coalesce(col("item_id").cast("string"), lit("")), col("text").cast("binary")
    )
    block, size = [], 0
    for item_id, text in items_df.filter(F.length("text") > 0).toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def _collect_distinct_lists(
    list_indices: np.ndarray, values: np.ndarray, list_count: int
) -> pa.ListArray:
    """Group 32-bit values into lists by list index, deduplicating within each list."""
    packed_pairs = sorted_distinct(list_indices.astype(np.int64) << 32 | values)
    return to_list_array(
        packed_pairs & 0xFFFFFFFF, np.bincount(packed_pairs >> 32, minlength=list_count)
    )


def _hits_to_spans(is_hit: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a hit mask to a list of spans per text, relative to the start of that text."""
    starts, stops = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], stops - offsets[text_indices]],
        ["start", "stop"],
    )
    return to_list_array(spans, np.bincount(text_indices, minlength=len(offsets) - 1))


def _count_covered_positions(spans: Column) -> Column:
    """Count the distinct positions covered by sorted spans, which can overlap when several blocks match the same words."""

    def merge_span(acc: Column, span: Column) -> Column:
        stop = greatest(acc["stop"], span["stop"])
        count = acc["count"] + stop - greatest(acc["stop"], span["start"])
        return struct(count.alias("count"), stop.alias("stop"))

    zero = lit(0).cast("long")
    return aggregate(
        spans,
        struct(zero.alias("count"), zero.alias("stop")),
        merge_span,
        lambda acc: acc["count"],
    )
