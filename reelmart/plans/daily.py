"""Daily pipeline: wait for source files, load, stage, merge facts, run quality tests and report."""

from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.errors import DataError
from reelmart.frames import create_small_df, union_all
from reelmart.functions.times import utc_date
from reelmart.models.lineage import ACTORS, ALL_TABLES, FACT_MODELS, STAGE_MODELS, Model
from reelmart.plans.layers import change_log_table_name, merge_facts, rebuild
from reelmart.plans.load import get_loaded_date, replace_raw_tables
from reelmart.plans.report import Run, get_environment_warehouse, record_run
from reelmart.quality.declarations import WARN
from reelmart.quality.testing import (
    FAIL,
    require_passed,
    run_tests,
    get_tests_with_status,
)
from reelmart.session import map_concurrently
from reelmart.sources.archive import restore_landing
from reelmart.sources.landing import (
    Landing,
    open_landing,
    require_all_sources,
    run_time,
)
from reelmart.storage.scratch import resolve_work_folder
from reelmart.storage.warehouse import Snapshot, Warehouse

_UNFINISHED_RUN = "daily_run"
_SUMMARY_SCHEMA = (
    "run_date date, outcome string, popularity_rows bigint, actor_rows bigint, genre_rows bigint, "
    "performances bigint, failed_tests bigint, warned_tests bigint"
)
_CHANGES_SCHEMA = (
    "run_date date, table_name string, id string, genre string, actor_name string, "
    "change_kind string, changed_columns string, final_updated_at timestamp"
)


class RunOptions(NamedTuple):
    """Run flags: ``all_columns`` loads undeclared columns too; ``changed_only`` merges only new or changed rows."""

    all_columns: bool = False
    changed_only: bool = False


def _get_completed_steps(
    snapshot: Snapshot, run_date: date, files: list[str]
) -> list[str]:
    """Return the steps an interrupted run committed for the same files, unless other files were loaded since."""
    checkpoint = snapshot.progress.get(_UNFINISHED_RUN)
    resumable = (
        checkpoint
        and checkpoint["files"] == files
        and get_loaded_date(snapshot) == run_date
    )
    return checkpoint["done"] if resumable else []


def _run_steps(
    warehouse: Warehouse, landing: Landing, run: Run, options: RunOptions
) -> None:
    run_date = run.run_at.date()
    with run.step("wait"):
        deliveries = landing.wait_for(run_date)
        require_all_sources(deliveries)

    steps = {
        "load": lambda tx: replace_raw_tables(
            tx, landing, deliveries, run_date, options.all_columns
        ),
        "stage": lambda tx: rebuild(tx, STAGE_MODELS, run.run_at),
        "facts": lambda tx: run.merges.update(
            merge_facts(tx, run.run_at, changed_only=options.changed_only)
        ),
    }
    files = sorted(delivery.folder for delivery in deliveries.values())
    completed_steps = _get_completed_steps(warehouse.snapshot(), run_date, files)
    for name, step in steps.items():
        if name not in completed_steps:
            completed_steps = [*completed_steps, name]
            with run.step(name), warehouse.transaction() as tx:
                step(tx)
                tx.progress[_UNFINISHED_RUN] = {"files": files, "done": completed_steps}

    with run.step("tests"):
        with warehouse.transaction() as tx:
            run.results = run_tests(tx, map_concurrently(tx.spark, tx.read, ALL_TABLES))
        require_passed(run.results)


def _finalize_run(warehouse: Warehouse, run: Run, resumable: bool = False) -> None:
    with warehouse.transaction() as tx:
        record_run(tx, run, {name: tx.row_count(name) for name in ALL_TABLES})
        if not resumable:
            tx.progress[_UNFINISHED_RUN] = None


def run_day(
    warehouse: Warehouse,
    landing: Landing,
    run_date: date,
    env: str = "dev",
    options: RunOptions = RunOptions(),
) -> Run:
    """Run the pipeline for one date and store its report and notification.

    Each step commits its tables atomically with a checkpoint, so an interrupted run resumes at the
    unfinished step. Rerunning a completed run is idempotent. A data error stops the run and is
    recorded in the returned ``Run``; any other error is reported and re-raised.
    """
    run = Run(env, run_time(run_date))
    try:
        with suppress(DataError):
            _run_steps(warehouse, landing, run, options)
    except Exception:
        _finalize_run(warehouse, run, resumable=True)
        raise
    _finalize_run(warehouse, run)
    return run


def run_environment(
    spark: SparkSession,
    env: str,
    landing_dir: str,
    warehouse_dir: str,
    run_date: date,
    drop_folder: bool = False,
    options: RunOptions = RunOptions(),
) -> Run:
    """Call :func:`run_day` for ``dev``, ``staging`` or ``prod``. This is the scheduler entry point."""
    landing = open_landing(spark, landing_dir, drop_folder)
    return run_day(
        get_environment_warehouse(spark, warehouse_dir, env),
        landing,
        run_date,
        env,
        options,
    )


def backfill(
    warehouse: Warehouse, data_dir: str, env: str, options: RunOptions = RunOptions()
) -> Iterator[Run]:
    """Lazily run every date in the delivery archive in order, yielding each run as it finishes."""
    landing, _, run_dates = restore_landing(warehouse.spark, data_dir)
    return (
        run_day(warehouse, landing, run_date, env, options) for run_date in run_dates
    )


def backfill_and_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    env: str,
    options: RunOptions = RunOptions(),
) -> Snapshot:
    """Run a full :func:`backfill` and return a snapshot of the environment's tables."""
    warehouse = get_environment_warehouse(
        spark, resolve_work_folder(spark, warehouse_dir), env
    )
    list(backfill(warehouse, data_dir, env, options))
    return warehouse.snapshot()


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    env: str = "dev",
) -> DataFrame:
    """Backfill a warehouse from the delivery archive, running the full daily pipeline for each date.

    Returns one row per date. ``outcome`` is ``success`` or the step that failed: ``wait``, ``load``, ``stage``,
    ``facts`` or ``tests``. A failed step modifies no tables and does not block later dates. The other
    columns hold each fact's row count after the run and, if tests ran, the failure and warning counts.
    """
    warehouse = get_environment_warehouse(
        spark, resolve_work_folder(spark, warehouse_dir), env
    )
    has_actors = warehouse.snapshot().row_count(ACTORS.name) > 0
    performances = (
        warehouse.read(ACTORS.name).agg(F.sum(ACTORS.measure)).first()[0]
        if has_actors
        else 0
    )
    summaries = []
    for run in backfill(warehouse, data_dir, env):
        performances = run.merges[ACTORS.name].measured if run.merges else performances
        row_counts = [warehouse.snapshot().row_count(fact.name) for fact in FACT_MODELS]
        test_counts = [
            len(get_tests_with_status(run.results, status)) if run.results else None
            for status in (FAIL, WARN)
        ]
        summaries.append(
            (run.run_at.date(), run.outcome, *row_counts, performances, *test_counts)
        )
    return create_small_df(spark, summaries, _SUMMARY_SCHEMA)


def _read_change_log(snapshot: Snapshot, fact: Model) -> DataFrame:
    last_updated_df = snapshot.read(fact.name).select(
        *fact.key, F.col("updated_at").alias("final_updated_at")
    )
    metadata_cols = utc_date("updated_at").alias("run_date"), F.lit(fact.name).alias(
        "table_name"
    )
    changes_df = snapshot.read(change_log_table_name(fact)).select(
        *metadata_cols, *fact.key, "change_kind", "changed_columns"
    )
    return changes_df.join(last_updated_df, list(fact.key), "left")


def daily_changed_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    env: str = "dev",
) -> DataFrame:
    """Backfill like :func:`daily_run`, but merge only new and changed fact rows, and return the change log.

    The final fact values are the same, but ``updated_at`` records when a row last changed. Returns one
    row per date and written row, with its key, whether it was ``inserted`` or ``updated``, the changed
    columns, and the key's ``updated_at`` timestamp after the last run.
    """
    snapshot = backfill_and_snapshot(
        spark, data_dir, warehouse_dir, env, RunOptions(changed_only=True)
    )
    change_logs = [
        _read_change_log(snapshot, fact)
        for fact in FACT_MODELS
        if change_log_table_name(fact) in snapshot
    ]
    return union_all([create_small_df(spark, [], _CHANGES_SCHEMA), *change_logs])
