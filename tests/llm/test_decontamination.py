"""Tests for Wu-Manber search against a brute-force sliding-window reference. Benchmark items are synthetic."""

import random
import re

import numpy as np
import pytest

from stocktally.llm.decontamination import drop_contaminated, find_contamination
from stocktally.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from stocktally.llm.queries import benchmark_contamination
from stocktally.llm.wu_manber import PatternSet
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, table
from tests.support import assert_same_rows, assert_same_table, run_sql

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, ngram_size):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item)) for item_id, item in items
    ):
        length = min(len(item_words), ngram_size)
        ngrams = [
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
            if length
        ]
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 50), (2, 9), (4, 3), (10, 2), (10, 1000)]
)
def test_pattern_search_matches_brute_force(length, alphabet):
    rng = np.random.default_rng(length)
    symbols = rng.integers(alphabet, size=3000).astype(np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)
    candidates = [
        windows[[0, -1]],
        rng.choice(windows, 20),
        rng.choice(symbols, (20, length)),
    ]
    patterns = np.unique(np.vstack(candidates), axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert (
        sorted(np.column_stack(PatternSet(patterns).search(symbols)).tolist())
        == expected.tolist()
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(1)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 12))) for item_id in range(7, 19)]
    items += [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "ONE!"),
        (None, "x y"),
        (5, "x y"),
        (5, "y z"),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "y",
        "x y z",
        *(generate_text(rng.randint(0, 200)) for _ in range(40)),
        generate_text(5000),
    ]
    actual = find_contamination(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, items), 5, block_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 5))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        actual.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    rng = random.Random(2)
    item = prose(rng)
    overlapping_texts = [
        f"{prose(rng, 2000)} {' '.join(item.split()[3 : 3 + count])}"
        for count in (10, 9)
    ]
    docs = documents(spark, overlapping_texts + EDGE_CASE_TEXTS)
    docs = docs.union(docs)
    assert_same_rows(
        drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, [(1, item)])),
        docs.filter("doc_id > 0"),
    )
    assert_same_rows(drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, [])), docs)
    assert (
        drop_contaminated(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, item)])
        ).collect()
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        benchmark_contamination(spark, sample_dir),
        run_sql(sample_dir, BENCHMARK_CONTAMINATION_SQL),
    )
