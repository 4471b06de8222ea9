"""Tests for warehouses, keyed tables, CSV export and scratch storage. The edge-case strings are synthetic."""

import math
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import DecimalType, LongType

from stocktally.functions.arithmetic import MONEY
from stocktally.functions.text import parse_exact
from stocktally.sources import scratch
from stocktally.sources.csv_export import read_csv, write_csv
from stocktally.sources.files import Location
from stocktally.sources.keyed_table import KeyedTable
from stocktally.sources.tables import (
    INVOICES,
    SOURCE_SCHEMAS,
    read_source,
    build_schema,
)
from tests.awkward_data import TEXTS
from tests.support import assert_same_rows, rows_of


def test_replace_overwrites_schema(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    warehouse.replace("t", spark.range(1).select(lit("x").alias("word")))
    assert [row.asDict() for row in warehouse.read("t").collect()] == [{"word": "x"}]


def test_table_names_with_special_characters_can_be_listed_and_queried(
    spark, warehouse
):
    for name, row_count in {"sales [2024]*": 2, "sales 2": 3}.items():
        warehouse.replace(name, spark.range(row_count))
    assert warehouse.names() == ["sales 2", "sales [2024]*"]
    assert rows_of(warehouse.sql("SELECT count(*) FROM `sales [2024]*`")) == [(2,)]


def test_replace_rows_preserves_declared_schema(spark, warehouse):
    schema = build_schema(id=DecimalType(3, 1))
    with pytest.raises(FileNotFoundError):
        warehouse.replace_rows("t", spark.range(2))
    warehouse.declare("t", schema)
    assert warehouse.read("t").isEmpty()
    warehouse.replace_rows("t", spark.range(2))
    warehouse.declare("t", schema)
    assert (warehouse.read("t").schema, warehouse.read("t").count()) == (schema, 2)


def test_read_source_conforms_to_declared_schema(spark, warehouse):
    raw_rows = [("net 30", 1.5, "2024-03-01"), (None, None, "3/1/2024")]
    warehouse.replace(
        INVOICES,
        spark.createDataFrame(
            raw_rows, "terms string, freight double, invoice_date string"
        ),
    )
    invoices_df = read_source(spark, warehouse.root, INVOICES)
    assert invoices_df.schema == SOURCE_SCHEMAS[INVOICES]
    assert set(rows_of(invoices_df)) == {
        (None, None, date(2024, 3, 1), None, None, 1.5),
        (None,) * 6,
    }


def test_read_source_rejects_partially_written_table(spark, warehouse):
    Path(warehouse.path(INVOICES), "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="did not finish"):
        read_source(spark, warehouse.root, INVOICES)


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    failing_df = spark.range(0, 9, 1, 3).select(
        when(col("id") < 8, 1).otherwise(raise_error("stopped")).alias("n")
    )
    for name in ("t", "new"):
        with pytest.raises(PySparkException, match="stopped"):
            warehouse.replace(name, failing_df)
    assert warehouse.names() == ["t"]
    assert_same_rows(warehouse.read("t"), [(0,), (1,), (2,)])


def test_replace_can_read_from_target_and_retains_previous_version(spark, warehouse):
    warehouse.replace("t", warehouse.replace("t", spark.range(3)).filter("id > 1"))
    (previous_path,) = warehouse.superseded_folders()
    assert (warehouse.read("t").count(), spark.read.parquet(previous_path).count()) == (
        1,
        3,
    )


def test_parse_exact_accepts_only_numbers_that_fit_without_rounding(spark):
    cases = {
        " +7 ": (7, 7),
        "12.0": (12, 12),
        "1.500": (None, 1.5),
        ".25e1": (None, 2.5),
        "1200E-2": (12, 12),
        "5.": (5, 5),
        "-0.0e999": (0, 0),
        "0" * 50 + "3." + "0" * 50: (3, 3),
        "1e13": (10**13, None),
        f"{2**63 - 1}.0": (2**63 - 1, None),
    }
    invalid_inputs = [
        "1.234",
        "1." + "0" * 50 + "1",
        "1e-999",
        "1e99999999999",
        str(2**63),
    ]
    invalid_inputs += ["3 cs", "$9.99", "NaN", ".", "", None]
    input_df = spark.createDataFrame(zip([*cases, *invalid_inputs]), "text string")
    actual_df = input_df.select(
        "text", parse_exact("text", LongType()), parse_exact("text", MONEY)
    )
    assert {row[0]: row[1:] for row in rows_of(actual_df)} == cases | dict.fromkeys(
        invalid_inputs, (None, None)
    )


def test_csv_round_trip_is_exact(spark, tmp_path):
    numbers = [math.inf, -math.inf, None, 1 / 3, 5e-324]
    rows = [
        (text, numbers[i % len(numbers)], i)
        for i, text in enumerate([*TEXTS, None, '""', '\\"', "null", "\r"])
    ]
    df = spark.createDataFrame(rows, "text string, number double, id int")
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), rows, rel=0, absolute=0)


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "new/state.json"
    file.create_json({"text": "a\nb"})
    with pytest.raises(FileExistsError):
        file.create_json({})
    assert file.read_json() == {"text": "a\nb"}


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.create_scratch_folder(cluster_session)


@pytest.mark.parametrize(
    ("first_keys", "snapshot_is_rewritten"), [(3, True), (20_000, False)]
)
def test_upsert_keeps_latest_value_per_key(
    spark, tmp_path, first_keys, snapshot_is_rewritten
):
    table = KeyedTable(spark, str(tmp_path), max_change_sets=2)
    rng = random.Random(5)
    batches = [
        range(first_keys),
        *(rng.sample([None, *range(-3, 6)], size) for size in (4, 9, 0, 5, 3)),
    ]
    expected = {}
    for batch_index, keys in enumerate(batches):
        batch_df = spark.createDataFrame(
            [(key, batch_index) for key in keys], "key long, value int"
        )
        table.upsert(batch_df, ["key"], f"b{batch_index}")
        expected |= dict.fromkeys(keys, batch_index)
        assert_same_rows(table.read(), expected.items())

    assert table.has_batch("b0") and table.has_batch("b5") and not table.has_batch("b6")
    assert table.read_snapshot().filter("value > 0").isEmpty() != snapshot_is_rewritten
    superseded = {Path(folder).name for folder in table.superseded_folders()}
    assert superseded and not superseded & {
        Path(file).parent.name for file in table.read().inputFiles()
    }


def test_failed_upsert_leaves_table_unchanged(spark, warehouse):
    table = warehouse.keyed("t")
    table.upsert(spark.range(3).withColumn("value", lit(1)), ["id"])
    failing_df = spark.range(9).withColumn(
        "value", when(col("id") < 8, 2).otherwise(raise_error("stopped"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(failing_df, ["id"], "second")
    assert not table.has_batch("second")
    assert_same_rows(warehouse.read("t"), [(0, 1), (1, 1), (2, 1)])
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(failing_df, ["value"])
