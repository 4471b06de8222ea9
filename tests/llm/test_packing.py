"""Tests for sequence packing in Hilbert curve order, using exact round trips against the tokenizer."""

import random
import zlib
from itertools import groupby, product

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st

from stocktally.llm.hilbert import compute_hilbert_keys
from stocktally.llm.packing import PackingSettings, assemble_sequences, pack_documents
from stocktally.llm.queries import packed_pieces
from stocktally.llm.tokenizing import Encoder, load_tokenizer, read_tokenizer
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import rows_of, run_sql

TEXT_FRAGMENTS = ["<|endoftext|>", "  ", "'s", "ll", *" \n\t'aZ7.|<é酒\xa0 \x85"]
fragment_texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = load_tokenizer(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer(), np.uint16)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@hypothesis.settings(deadline=None, max_examples=500, derandomize=True)
@hypothesis.given(st.lists(fragment_texts, min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(encoder, token_ids, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts))[:-1]] == list(
        map(token_ids, texts)
    )


def test_sequences_contain_all_document_tokens_in_hilbert_order(spark, token_ids):
    rng = random.Random(1)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(prose(rng, rng.randint(1, 30)) for _ in range(60))]
        )
    )
    rows += [rows[10], (None, "no id")]
    settings = PackingSettings(sequence_tokens=100, separator_id=50256)
    pieces = pack_documents(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)), settings
    )
    sequences = sorted(assemble_sequences(pieces, settings).collect())

    ordered_docs = rows_of(
        pieces.filter("start = 0").orderBy("curve_key", "doc_id").select("doc_id")
    )
    stream = [
        token
        for (doc_id,) in ordered_docs
        for token in [*token_ids(dict(rows)[doc_id]), 50256]
    ]
    assert len(ordered_docs) == len(rows)
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(-(-len(stream) // 100))
    )
    assert [
        token for sequence in sequences for token in sequence.input_ids
    ] == stream + [50256] * (-len(stream) % 100)
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {100}


def test_hilbert_order_groups_documents_by_topic(spark):
    rng = random.Random(2)
    topics = [
        "red green blue white",
        "one two three four",
        "cat dog horse bird",
        "run walk swim fly",
    ]
    topics = [topic.split() for topic in topics]
    texts = [" ".join(rng.choices(topics[i % 4], k=60)) for i in range(200)]
    ordered_docs = rows_of(
        pack_documents(documents(spark, texts))
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    assert len(list(groupby(doc_id % 4 for doc_id, *_ in ordered_docs))) <= 20


def test_sample_corpus_pieces_are_contiguous_with_correct_checksums(
    spark, tiny_dir, token_ids
):
    texts = rows_of(run_sql(tiny_dir, "SELECT doc_id, text FROM documents"))
    expected = {doc_id: [*token_ids(text), 0] for doc_id, text in texts}
    position = 0
    packed_counts = dict.fromkeys(expected, 0)
    for piece in (
        packed_pieces(spark, tiny_dir).orderBy("sequence_id", "offset").collect()
    ):
        ids = expected[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
        assert 0 < piece.length <= 1024 - piece.offset
        position, packed_counts[piece.doc_id] = (
            position + piece.length,
            piece.start + piece.length,
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []
