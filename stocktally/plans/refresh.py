"""Resumable nightly pipeline: load, summary, model training and forecast.

Every stage fully overwrites its outputs, so an incomplete stage is safe to rerun. A stage is complete once
its marker has been created, after its last write. Markers are stored per run under ``_refresh``.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stocktally.forecasting.settings import DEFAULT_FORECAST_SETTINGS, ForecastSettings
from stocktally.ingest.declared import DEFAULT_NAMING, NamingConfig
from stocktally.ingest.exports import find_exports
from stocktally.operators.joins import union_all
from stocktally.operators.ranking import DEFAULT_TOP_N
from stocktally.plans.forecast import FORECAST_TABLE, run_forecast
from stocktally.plans.load import load_sources
from stocktally.plans.summary import store_summary
from stocktally.plans.training import METRICS_TABLE, train_and_compare
from stocktally.sources.files import Location
from stocktally.sources.tables import SALES, SOURCE_SCHEMAS, read_source, read_sources
from stocktally.sources.warehouse import Warehouse
from stocktally.summary.build import SUMMARY_TABLE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stage:
    name: str
    tables: tuple[str, ...]
    run: Callable[[], object]


def refresh(
    folder: str,
    destination: Warehouse,
    settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
    vendor_count: int | None = DEFAULT_TOP_N,
    naming: NamingConfig = DEFAULT_NAMING,
) -> DataFrame:
    """Run the four stages on a folder of exports, and return the row count of each output table.

    An incomplete run is resumed only if its exports and settings are unchanged. Otherwise, or if the
    previous run completed, all stages run again.
    """
    spark, root = destination.spark, destination.root
    stages = (
        _Stage(
            "load",
            tuple(SOURCE_SCHEMAS),
            lambda: load_sources(folder, destination, naming),
        ),
        _Stage(
            "summary",
            (SUMMARY_TABLE,),
            lambda: store_summary(read_sources(spark, root), destination),
        ),
        _Stage(
            "training",
            (METRICS_TABLE,),
            lambda: train_and_compare(destination.read(SUMMARY_TABLE), destination),
        ),
        _Stage(
            "forecast",
            (FORECAST_TABLE,),
            lambda: run_forecast(
                read_source(spark, root, SALES), destination, settings, vendor_count
            ),
        ),
    )
    checkpoint_dir = Location(spark, destination.folder("_refresh"))
    run_no = _resume_or_start_run(
        checkpoint_dir,
        _compute_run_fingerprint(spark, folder, naming, settings, vendor_count),
        stages[-1],
    )
    for stage in stages:
        marker = _get_stage_marker_path(checkpoint_dir, run_no, stage)
        if marker.exists():
            log.info("run %d: %s had finished and is skipped", run_no, stage.name)
            continue
        start_time = time.monotonic()
        stage.run()
        elapsed_seconds = time.monotonic() - start_time
        marker.create_json({"seconds": round(elapsed_seconds, 1)})
        log.info("run %d: %s took %.1f s", run_no, stage.name, elapsed_seconds)
    return union_all(
        _count_table_rows(destination, table, stage_no)
        for stage_no, stage in enumerate(stages, start=1)
        for table in stage.tables
    )


def _resume_or_start_run(
    checkpoint_dir: Location, fingerprint: str, last_stage: _Stage
) -> int:
    latest_run_file = checkpoint_dir.last_match("run-*.json")
    previous_run = (
        latest_run_file.read_json()
        if latest_run_file
        else {"run_no": 0, "fingerprint": None}
    )
    run_no = previous_run["run_no"]
    if (
        previous_run["fingerprint"] != fingerprint
        or _get_stage_marker_path(checkpoint_dir, run_no, last_stage).exists()
    ):
        run_no += 1
        (checkpoint_dir / f"run-{run_no:06d}.json").create_json(
            {"run_no": run_no, "fingerprint": fingerprint}
        )
    return run_no


def _get_stage_marker_path(
    checkpoint_dir: Location, run_no: int, stage: _Stage
) -> Location:
    return checkpoint_dir / f"done-{run_no:06d}-{stage.name}.json"


def _compute_run_fingerprint(
    spark: SparkSession, folder: str, naming: NamingConfig, *run_settings: object
) -> str:
    """Hash the source exports' paths, sizes and modification times together with the run's settings."""
    exports = find_exports(spark, folder)
    source_exports = [exports.get(naming.export_of(table)) for table in SOURCE_SCHEMAS]
    return hashlib.sha256(
        repr((source_exports, naming, run_settings)).encode()
    ).hexdigest()


def _count_table_rows(warehouse: Warehouse, table: str, stage_no: int) -> DataFrame:
    df = warehouse.read(table) if warehouse.has(table) else warehouse.spark.range(0)
    return df.agg(
        lit(table).alias("table_name"),
        lit(stage_no).alias("stage_no"),
        count("*").alias("row_count"),
    )
