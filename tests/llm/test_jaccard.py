"""Tests for the Jaccard similarity join and its helpers against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from stocktally.llm.components import connected_components
from stocktally.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from stocktally.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from stocktally.llm.queries import near_duplicate_groups
from stocktally.llm.sparse_product import overlap_counts
from stocktally.sources.scratch import Workspace
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    prose,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, assert_same_table, run_sql


def brute_force_near_duplicates(texts, settings):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - settings.shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + settings.shingle_words]) for start in starts}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= settings.percent * len(a | b)
    ]
    components = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, degree)
        for doc_id, (degree, root) in components.items()
    ]


def generate_overlapping_texts():
    """Generate duplicates, edits above and below the thresholds, a chain, a large cluster and a shared passage."""
    rng, word_lists = random.Random(1), []

    def apply_random_edits(words, num_edits):
        edit_positions = set(rng.sample(range(len(words)), num_edits))
        return [
            f"edit{rng.randrange(3)}" if i in edit_positions else word
            for i, word in enumerate(words)
        ]

    for _ in range(25):
        original = generate_words(rng, rng.randint(8, 120))
        word_lists += [
            apply_random_edits(original, rng.randrange(4))[rng.randrange(3) :]
            for _ in range(rng.randint(1, 6))
        ]
    stream, cluster_base, passage = (
        generate_words(rng, count) for count in (300, 90, 60)
    )
    word_lists += [stream[start : start + 60] for start in range(0, 200, 4)]
    word_lists += [
        apply_random_edits(cluster_base, rng.randrange(4)) for _ in range(90)
    ]
    word_lists += [passage + generate_words(rng, rng.randint(1, 20)) for _ in range(40)]
    word_lists += [stream[-count:] for count in (23, 20, 19)]
    texts = [" ".join(words) for words in word_lists]
    texts += [*EDGE_CASE_TEXTS * 2, "One", "a b", "A\tB", "a b a b a b a b a", "É", "é"]
    rng.shuffle(texts)
    return texts


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(1)
    left, right = (
        rng.random((num_rows, 400)) < rng.random(400) ** 4 for num_rows in (70, 50)
    )
    blocks = [
        (np.nonzero(block)[1] * -(2**40), block.sum(axis=1)) for block in (left, right)
    ]
    np.testing.assert_array_equal(overlap_counts(*blocks), left.astype(int) @ right.T)


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(2).sample(range(-100, 100), 200)
    edges = table(
        spark,
        "node long, root long",
        [*zip(nodes, nodes[1:], strict=False), (501, 500), (7, 7)],
    )
    with Workspace(spark) as workspace:
        assert_same_rows(
            connected_components(edges, workspace),
            [*((node, -100) for node in range(-99, 100)), (501, 500)],
        )


@pytest.mark.parametrize(
    ("settings", "count_links"),
    [
        (JaccardSettings(4, 85, block_rows=16), False),
        (JaccardSettings(5, 80, block_rows=16), True),
        (JaccardSettings(2, 30), True),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, settings, count_links):
    texts = generate_overlapping_texts()
    expected = [
        row[: 3 + count_links] for row in brute_force_near_duplicates(texts, settings)
    ]
    assert_same_rows(
        cluster_by_jaccard(documents(spark, texts), settings, count_links), expected
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(3)
    long_text = prose(rng, 3000)
    short_text = prose(rng)
    expected = [
        (1, long_text),
        (4, short_text),
        (5, None),
        (6, None),
        (7, ""),
        (8, long_text[:20_000] + prose(rng, 1000)),
    ]
    duplicates = [
        (2, long_text + " more"),
        (3, long_text),
        (4, short_text),
        (None, short_text),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, duplicates + expected))
    )
    assert_same_table(
        actual,
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, expected)).toArrow(),
    )


def test_duplicate_ids_keep_the_row_used_for_comparison(spark):
    rng = random.Random(4)
    texts = [prose(rng) for _ in range(40)]
    rows = [(i // 2, text) for i, text in enumerate(texts)] + list(
        enumerate(texts, 100)
    )
    docs = table(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "tags", create_map(lit("kind"), lit("prose"))
    )
    assert_same_rows(drop_near_duplicates(docs).select("text"), zip(texts))


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        near_duplicate_groups(spark, sample_dir),
        run_sql(sample_dir, NEAR_DUPLICATE_GROUPS_SQL),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
