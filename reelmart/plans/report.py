"""Per-table run reports and alert messages. This module stores alerts but does not send them."""

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.errors import DataTestError
from reelmart.plans.layers import MergeCounts
from reelmart.plans.suite import DryRunBuild
from reelmart.quality.declarations import WARN
from reelmart.quality.testing import (
    FAIL,
    Result,
    record_results,
    require_passed,
    get_worst_status,
    get_tests_with_status,
)
from reelmart.sources.tables import DEFAULT_TIMES, RunTimes, read_current_export
from reelmart.storage.scratch import resolve_work_folder
from reelmart.storage.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

ENVIRONMENTS = ("dev", "staging", "prod")
SUCCESS, FAILURE = "success", "failure"
RUN_HISTORY = "run_history"
NOTIFICATIONS_TABLE = "notices"

_HISTORY_SCHEMA = (
    "env string, run_at timestamp, layer string, table_name string, row_count bigint, tests_run bigint, "
    "failed_tests string, warned_tests string, status string, run_status string, step_seconds map<string, double>"
)
_NOTIFICATION_SCHEMA = (
    "env string, run_at timestamp, run_status string, step string, text string"
)


def get_environment_warehouse(
    spark: SparkSession, warehouse_dir: str, env: str
) -> Warehouse:
    """Return an environment's warehouse. Each has its own directory to isolate test runs from production."""
    if env not in ENVIRONMENTS:
        raise ValueError(
            f"the environment must be one of {', '.join(ENVIRONMENTS)}, not {env!r}"
        )
    return Warehouse(spark, f"{warehouse_dir}/{env}")


@dataclass
class Run:
    """State of a pipeline run in one environment, updated as its steps execute."""

    env: str
    run_at: datetime
    last_step: str | None = None
    error: Exception | None = None
    step_seconds: dict[str, float] = field(default_factory=dict)
    merges: dict[str, MergeCounts] = field(default_factory=dict)
    results: list[Result] = field(default_factory=list)

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Record a step's name and duration. If it fails, record the exception and re-raise it."""
        self.last_step = name
        start_time = time.monotonic()
        logger.info(
            "[%s] %s: starting step %s", self.env, self.run_at.isoformat(), name
        )
        try:
            yield
        except Exception as error:
            self.error = error
            raise
        finally:
            self.step_seconds[name] = time.monotonic() - start_time

    @property
    def status(self) -> str:
        return FAILURE if self.error else SUCCESS

    @property
    def outcome(self) -> str:
        """``success``, or the name of the step that failed."""
        return self.last_step if self.error else SUCCESS

    @property
    def notice(self) -> str:
        """The alert message for an external notifier to send."""
        prefix = f"[{self.env}] The run of {self.run_at.isoformat()}"
        if self.error:
            return f"{prefix} failed in step {self.last_step}: {self.error}"
        warning_count = len(get_tests_with_status(self.results, WARN))
        return f"{prefix} succeeded through step {self.last_step}: {len(self.results)} tests ran, {warning_count} warned."


def _format_test_labels(results: Sequence[Result], status: str) -> str:
    return ",".join(
        sorted(
            f"{test.column}:{test.kind}"
            for test in get_tests_with_status(results, status)
        )
    )


def _build_report_row(run: Run, table: str, row_count: int) -> tuple:
    results = [result for result in run.results if result.test.table == table]
    layer = table.rpartition("_")[2]
    test_summary = (
        len(results),
        _format_test_labels(results, FAIL),
        _format_test_labels(results, WARN),
    )
    status = get_worst_status(results) if results else None
    return (
        run.env,
        run.run_at,
        layer,
        table,
        row_count,
        *test_summary,
        status,
        run.status,
        run.step_seconds,
    )


def record_run(tx: Transaction, run: Run, row_counts: Mapping[str, int]) -> None:
    """Store a run's report, alert message and test results. Recording the same run again overwrites them."""
    run_key = f"{run.env} {run.run_at.isoformat()}"
    tx.record(
        RUN_HISTORY,
        run_key,
        [_build_report_row(run, *entry) for entry in row_counts.items()],
        _HISTORY_SCHEMA,
    )
    tx.record(
        NOTIFICATIONS_TABLE,
        run_key,
        [(run.env, run.run_at, run.status, run.last_step, run.notice)],
        _NOTIFICATION_SCHEMA,
    )
    record_results(tx, run.results, run.run_at)


def run_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    env: str = "dev",
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Build and test all models from today's export and return a run summary for alerting.

    Returns one row per raw, stage and fact table with its row count, the tests that failed or warned (as
    ``column:kind``), its ``status`` and the run status. The rows are written to ``run_history`` with step
    durations, and the alert message to ``notices``. Stored raw, stage and fact tables are not modified.
    """
    export = read_current_export(spark, data_dir, times)
    run = Run(env, export.run_at)
    warehouse = get_environment_warehouse(
        spark, resolve_work_folder(spark, warehouse_dir), env
    )
    build = DryRunBuild(export)
    with run.step("stage"):
        build.stage()
    with run.step("facts"):
        build.build_facts()
    with suppress(DataTestError), run.step("tests"):
        run.results, row_counts = build.check()
        require_passed(run.results)
    with warehouse.transaction() as tx:
        record_run(tx, run, row_counts)
    return (
        tx.read(RUN_HISTORY).where(F.col("run_at") == run.run_at).drop("step_seconds")
    )
