"""End-to-end pipeline tests on a corpus with injected defects. All texts, including the toxic word, are synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from stocktally.llm.tables import read_table
from stocktally.sources.files import Location
from stocktally.sources.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, rows_of

CLEAN = range(300)
JUNK = range(300, 380)
TOXIC = range(380, 460)
COPIES = range(460, 480)
LEAKS = range(480, 490)


def write_corpus(output_dir, rows, labels=(), benchmark_items=()):
    def write_table(name, schema, table_rows):
        records = [dict(zip(schema, row, strict=False)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )

    write_table(
        "documents",
        {"doc_id": pa.int64(), "text": pa.string()}
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string()),
        rows,
    )
    write_table(
        "labels",
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        labels,
    )
    write_table(
        "benchmark",
        {"item_id": pa.int64(), "text": pa.string()},
        enumerate(benchmark_items),
    )
    return str(output_dir)


@pytest.fixture
def planted_dir(tmp_path):
    rng = random.Random(1)
    benchmark_item, texts = prose(rng, 3), [
        prose(rng, rng.randint(10, 16)) for _ in CLEAN
    ]
    texts += [prose(rng, 12).upper().replace(" ", "!!! ") for _ in JUNK]
    texts += [f"{prose(rng, 6)} Zorblick {prose(rng, 6)}" for _ in TOXIC]
    texts += [texts[doc_id % 7] + " More." * (doc_id % 2) for doc_id in COPIES]
    texts += [f"{prose(rng, 10)} {benchmark_item}" for _ in LEAKS]

    def make_label_row(doc_id):
        """Build a label row, inverting held-out labels to expose any leakage into training."""
        is_held_out = zlib.crc32(str(doc_id).encode()) % 3 == 1
        return (
            doc_id,
            int((doc_id in JUNK) == is_held_out),
            int((doc_id in TOXIC) != is_held_out),
        )

    return write_corpus(
        tmp_path,
        enumerate(texts),
        map(make_label_row, range(len(texts))),
        [benchmark_item],
    )


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output and cached blocks before each Parquet write."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)


@pytest.mark.usefixtures("losing_executors")
def test_each_stage_removes_exactly_its_target_documents(spark, planted_dir):
    docs = read_table(spark, planted_dir, "documents")
    expected = rows_of(docs)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), rejected_ids in zip(
        filters, [JUNK, TOXIC, COPIES, LEAKS], strict=True
    ):
        filtered_docs = materialize(stage(spark, docs, planted_dir))
        expected = [row for row in expected if row[0] not in rejected_ids]
        assert filtered_docs.dtypes == docs.dtypes
        assert_same_rows(filtered_docs, expected)
        docs = filtered_docs
    assert_same_rows(
        pack(spark, docs, planted_dir).filter("start = 0").select("doc_id"), zip(CLEAN)
    )


def test_edge_case_rows_are_packed_once_without_labels_or_benchmark(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    pieces = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [*rows, *rows, (None, "no id")])
    )
    assert_same_rows(pieces.filter("start = 0").select("doc_id"), zip(range(len(rows))))


def test_intermediate_table_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_files, exists_by_stage = [], []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(Location(spark, docs.inputFiles()[0]))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("passing on", passthrough_stage)] * 3
    )
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [(1, "text")])).count() == 1
    )
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [file.exists() for file in input_files] == [True, False, False]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
