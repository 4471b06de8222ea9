"""Extract the main text of web pages by removing boilerplate shared with the nearest neighbour on the same host.

Pages with similar URLs share a template. Pages are sorted by host and path, each is diffed against the adjacent
page with the closest path, and the lines in their longest common subsequence are removed. The sort is range
partitioned, so a very large host is spread across many tasks. Each page is parsed once and shuffled once.

Diffing alone misses ads and menus that vary between pages, and it would remove a sentence that two articles
happen to share. The result is therefore checked against the markup: elements marked up as boilerplate and
everything outside the article element are dropped, while the article's own paragraphs are kept.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    regexp_extract,
)

from stocktally.llm.alignment import find_lcs_positions, common_prefix_length
from stocktally.llm.arrays import CHUNK_BYTES, ROW_BYTES, chunk_texts
from stocktally.llm.html_lines import TEXT_BLOCK_TAGS, Line, Page, read_page
from stocktally.llm.neighbours import (
    KeyRanges,
    compute_key_ranges,
    iter_with_neighbours,
)

# Captures the host (without user info or port) and the rest of the URL.
URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*?)(?::\d*)?([/?#].*)?$"
# A neighbour that shares more than this fraction of a page's text is a duplicate and cannot identify the template.
DUPLICATE_PAGE_THRESHOLD = 0.95

_PARSED_SCHEMA = (
    "block int, at_home boolean, address binary, page_id long, url string, page binary"
)


class _PageEntry(NamedTuple):
    at_home: bool
    host: bytes
    address: bytes
    page_id: int | None
    url: str | None
    page: Page


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return one row per page with its ``page_id``, ``url``, main ``text`` (one line per block) and ``n_chars``.

    Null or empty HTML yields empty text. Extraction falls back to markup alone if a page has no URL, is the
    only page on its host, or has only duplicates as neighbours. Equal URLs are ordered by id, and ties between
    equally close neighbours go to the earlier page. Duplicate rows are preserved; other columns are ignored.
    """
    pages_df = pages_df.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    key_ranges = compute_key_ranges(pages_df, _page_sort_key())
    pages_df = pages_df.withColumns(
        {
            "address": _page_sort_key(),
            "html": coalesce(make_valid_utf8("html"), lit("")),
        }
    )
    parsed_df = pages_df.mapInArrow(
        lambda batches: _parse(batches, key_ranges), _PARSED_SCHEMA
    )
    sorted_df = parsed_df.repartitionById(
        max(len(key_ranges.lasts), 1), "block"
    ).sortWithinPartitions("address", "page")
    texts_df = sorted_df.mapInArrow(
        _difference, "page_id long, url string, text string"
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(page: Page, neighbours: Iterable[Page] = ()) -> str:
    """Return the main text of a page after diffing it against its first non-duplicate neighbour."""
    template_positions = _find_template_lines(page, neighbours)
    lines = {
        position: line for position, line in enumerate(page.lines) if not line.furniture
    }
    content_lines = {
        position: line
        for position, line in lines.items()
        if position not in template_positions and (line.heading == 1 or not line.linked)
    }
    article_range = _find_article_range(page, lines, content_lines)
    is_enclosed = len(article_range) < len(page.lines)
    body_styles = {
        (line.container, line.style)
        for line in content_lines.values()
        if line.style and (is_enclosed or line.article)
    }

    def should_keep(position: int, line: Line) -> bool:
        is_paragraph = (line.container, line.style) in body_styles or (
            line.article > 0 and line.style in TEXT_BLOCK_TAGS
        )
        if position in template_positions:
            return is_paragraph and not line.linked
        return is_paragraph or position in content_lines

    return "\n".join(
        line.text
        for position, line in lines.items()
        if position in article_range and should_keep(position, line)
    )


def _find_template_lines(page: Page, neighbours: Iterable[Page]) -> set[int]:
    texts = [line.text for line in page.lines]
    content_lengths = [
        0 if line.furniture or line.linked else len(line.text) for line in page.lines
    ]
    for neighbour in neighbours:
        shared_positions = find_lcs_positions(
            texts, [line.text for line in neighbour.lines]
        )
        if sum(
            content_lengths[position] for position in shared_positions
        ) <= DUPLICATE_PAGE_THRESHOLD * sum(content_lengths):
            return set(shared_positions)
    return set()


def _find_article_range(
    page: Page, lines: dict[int, Line], content_lines: dict[int, Line]
) -> range:
    """Return the line range of the articles with a headline, or else of the element with the most page-specific text.

    The fallback is the enclosing article if there is one, otherwise the smallest element that also contains the
    text's heading. Without a heading the text's boundaries are unknown, so the range covers the whole page.
    """
    if headline_extents := [
        page.extents[line.article]
        for line in lines.values()
        if line.article and line.heading == 1
    ]:
        return range(headline_extents[0][0], headline_extents[-1][1])
    char_counts = Counter()
    for line in content_lines.values():
        char_counts[line.container, line.article] += (
            0 if line.heading else len(line.text)
        )
    container, article = max(char_counts, key=char_counts.get, default=(0, 0))
    if article:
        return range(*page.extents[article])
    start, stop = page.extents[container]
    heading_positions = [
        position
        for position, line in content_lines.items()
        if line.heading and position < stop
    ]
    if not heading_positions:
        return range(len(page.lines))
    start = min(
        start,
        min(
            reversed(heading_positions),
            key=lambda position: content_lines[position].heading,
        ),
    )
    return min(
        (
            range(*extent)
            for extent in page.extents
            if extent[0] <= start and stop <= extent[1]
        ),
        key=len,
    )


def _page_sort_key() -> Column:
    """Build a page's sort key from its host, path and id, separated by null bytes."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), URL_PATTERN, group) for group in (1, 2)
    )
    return concat_ws("\0", lower(host), path, lpad(F.hex("page_id"), 16, "0")).cast(
        "binary"
    )


def _parse(
    batches: Iterator[pa.RecordBatch], key_ranges: KeyRanges
) -> Iterator[pa.RecordBatch]:
    """Parse each page and emit it to every partition that needs it, compressed because its lines dominate the shuffle."""
    compressor = zstandard.ZstdCompressor()
    for pages in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["html"])
    ):
        parsed = map(read_page, pages["html"].to_pylist())
        serialized = (
            json.dumps(page, ensure_ascii=False, separators=(",", ":"))
            for page in parsed
        )
        compressed = pa.array(
            [compressor.compress(text.encode()) for text in serialized], pa.binary()
        )
        sort_keys = enumerate(pages["address"].to_pylist())
        assignments = [
            (row_index, *assignment)
            for row_index, key in sort_keys
            for assignment in key_ranges.places(key)
        ]
        row_indices, partition_ids, is_primary = zip(*assignments, strict=True)
        output_batch = (
            pages.select(["address", "page_id", "url"])
            .append_column("page", compressed)
            .take(list(row_indices))
        )
        yield output_batch.add_column(0, "at_home", pa.array(is_primary)).add_column(
            0, "block", pa.array(partition_ids, pa.int32())
        )


def _deserialize_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[_PageEntry]:
    decompressor = zstandard.ZstdDecompressor()
    for row in (row for batch in batches for row in batch.to_pylist()):
        lines, extents = json.loads(decompressor.decompress(row["page"]))
        page = Page([Line(*line) for line in lines], extents)
        host = row["address"].partition(b"\0")[0]
        yield _PageEntry(
            row["at_home"], host, row["address"], row["page_id"], row["url"], page
        )


def _rank_same_host_neighbours(
    entry: _PageEntry, *adjacent: _PageEntry | None
) -> list[Page]:
    same_host = [
        other for other in adjacent if other and entry.host and other.host == entry.host
    ]
    same_host.sort(
        key=lambda other: -common_prefix_length(entry.address, other.address)
    )
    return [other.page for other in same_host]


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the main text for one sorted partition, using a sliding window of three parsed pages."""
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "text": pa.string()})
    rows, size = [], 0
    for prev_entry, entry, next_entry in iter_with_neighbours(
        _deserialize_entries(batches)
    ):
        if entry.at_home:
            text = extract_page_text(
                entry.page, _rank_same_host_neighbours(entry, prev_entry, next_entry)
            )
            rows.append({"page_id": entry.page_id, "url": entry.url, "text": text})
            size += max(len(text), ROW_BYTES)
        if size > CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
