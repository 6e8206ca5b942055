"""Build with quality gates: test each table once it is written so that bad data does not propagate downstream."""

from collections.abc import Collection
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelmart.errors import DuplicateMergeKeyError, NumericConversionError
from reelmart.models.lineage import FACT_MODELS, STAGE_MODELS, Model
from reelmart.plans.layers import build_validated_source, merge_into, rebuild
from reelmart.plans.load import LOADED, load_day
from reelmart.quality.testing import (
    FAIL,
    Result,
    record_results,
    run_tests,
    get_worst_status,
    get_tests_with_status,
)
from reelmart.schemas import RAW_TABLES
from reelmart.session import map_concurrently
from reelmart.sources.archive import restore_landing
from reelmart.sources.landing import Landing, run_time
from reelmart.storage.warehouse import Transaction, Warehouse

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"
ERRORED = "error"
BUILD_LOG = "build_log"
_LOG_SCHEMA = "run_date date, table_name string, status string, row_count bigint, failed_tests bigint"


class BuildResult(NamedTuple):
    """Build outcome for one table. Only tables that were written have test results."""

    status: str
    results: tuple[Result, ...] = ()

    @property
    def failed_tests(self) -> int | None:
        return len(get_tests_with_status(self.results, FAIL)) if self.results else None


def _try_write_model(tx: Transaction, model: Model, run_at: datetime) -> bool:
    """Write one model, returning False on a numeric conversion error or a duplicate merge key."""
    try:
        if model.key:
            merge_into(tx, model, build_validated_source(tx, model, run_at))
        else:
            rebuild(tx, [model], run_at)
    except (NumericConversionError, DuplicateMergeKeyError):
        return False
    return True


def _test_tables(tx: Transaction, tables: Collection[str]) -> dict[str, BuildResult]:
    all_results = run_tests(tx, {table: tx.read(table) for table in tables})
    by_table = {
        table: tuple(result for result in all_results if result.test.table == table)
        for table in tables
    }
    return {
        table: BuildResult(
            FAILED if get_worst_status(results) == FAIL else PASSED, results
        )
        for table, results in by_table.items()
    }


def build_with_quality_gates(
    tx: Transaction, run_at: datetime
) -> dict[str, BuildResult]:
    """Test the stored raw tables, then write and test, layer by layer, the models whose inputs all passed."""
    builds = _test_tables(tx, RAW_TABLES.values())
    for layer in (STAGE_MODELS, FACT_MODELS):
        ready_models = [
            model
            for model in layer
            if all(builds[table].status == PASSED for table in model.inputs)
        ]
        write_succeeded = map_concurrently(
            tx.spark, lambda model: _try_write_model(tx, model, run_at), ready_models
        )
        builds |= {
            model.name: BuildResult(ERRORED if model in ready_models else SKIPPED)
            for model in layer
        }
        builds |= _test_tables(
            tx, [model.name for model in ready_models if write_succeeded[model]]
        )
    return builds


def build_day(
    warehouse: Warehouse, landing: Landing, run_date: date
) -> dict[str, BuildResult]:
    """Load a date's files and build the models with quality gates. Return an empty dict if the load fails."""
    if load_day(warehouse, landing, run_date) != LOADED:
        return {}
    run_at = run_time(run_date)
    with warehouse.transaction() as tx:
        builds = build_with_quality_gates(tx, run_at)
        log_rows = [
            (run_date, name, build.status, tx.row_count(name), build.failed_tests)
            for name, build in builds.items()
        ]
        tx.record(BUILD_LOG, run_date.isoformat(), log_rows, _LOG_SCHEMA)
        record_results(
            tx,
            [result for build in builds.values() for result in build.results],
            run_at,
        )
    return builds


def gated_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build every archived date in order, testing each table before building its downstream models.

    Returns one row per loaded date and table. The status is ``passed`` or ``failed`` based on its tests,
    ``error`` on a numeric conversion error or duplicate merge key, or ``skipped`` if an input did not pass.
    Errored and skipped tables keep their previous data, while independent tables are still built.
    """
    landing, _, run_dates = restore_landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for run_date in run_dates:
        build_day(warehouse, landing, run_date)
    return warehouse.snapshot().read_or_empty(BUILD_LOG, _LOG_SCHEMA)
