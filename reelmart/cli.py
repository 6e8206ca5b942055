"""Command-line interface. Exits with status 1 on data errors so that a scheduler can alert."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.errors import DataError
from reelmart.functions.times import parse_instant
from reelmart.incremental.availability import (
    read_availability_periods,
    track_availability,
)
from reelmart.incremental.merges import run_fact_layer
from reelmart.jobs import JOB_GROUPS, JOBS
from reelmart.models.lineage import ALL_TABLES, FACT_MODELS
from reelmart.plans.builds import run_stage_layer
from reelmart.plans.daily import RunOptions, run_environment
from reelmart.plans.gated import PASSED, build_day
from reelmart.plans.layers import rebuild
from reelmart.plans.load import LOADED, load_day
from reelmart.plans.report import ENVIRONMENTS, get_environment_warehouse
from reelmart.quality.declarations import ERROR
from reelmart.quality.freshness import freshness
from reelmart.quality.quarantine import quarantine, quarantine_table
from reelmart.quality.testing import record_results, require_passed, run_tests
from reelmart.reports.stored import REPORTS, run_warehouse_report
from reelmart.schemas import RAW_TABLES
from reelmart.session import build_session
from reelmart.sources.landing import Landing, open_landing, run_time
from reelmart.sources.tables import DEFAULT_TIMES, Export, RunTimes
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming import credits, monitors, titles
from reelmart.streaming.files import start_file_ingestion

PREVIEW_ROWS = 50

_STREAMING_JOBS = {
    job.table: job
    for job in (
        titles.STAGE_TITLES_JOB,
        titles.POPULARITY_UPSERT_JOB,
        titles.TYPE_SHARES_JOB,
        monitors.PAIRING_JOB,
        monitors.HOURLY_QUALITY_JOB,
        monitors.GAP_ALERTS_JOB,
    )
}


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(options: Namespace) -> Warehouse:
    return get_environment_warehouse(_spark(), options.warehouse, options.env)


def _open_landing(options: Namespace) -> Landing:
    return open_landing(_spark(), options.landing, options.drop_folder)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=60)


def _daily(options: Namespace) -> None:
    """Wait for the day's files, load, stage, merge the facts, test and report."""
    paths = (options.landing, options.warehouse)
    run_options = RunOptions(options.all_columns, options.changed_only)
    run = run_environment(
        _spark(), options.env, *paths, options.date, options.drop_folder, run_options
    )
    if run.error:
        raise DataError(run.notice)
    print(run.notice)


def _gated(options: Namespace) -> None:
    """Run the daily pipeline, testing each table before building its downstream tables."""
    results = build_day(_open_warehouse(options), _open_landing(options), options.date)
    if not results:
        raise DataError("the day's files were not loaded")
    summary = "\n".join(f"{name}: {result.status}" for name, result in results.items())
    if any(result.status != PASSED for result in results.values()):
        raise DataError(summary)
    print(summary)


def _load(options: Namespace) -> None:
    """Overwrite both raw tables with the day's files."""
    status = load_day(
        _open_warehouse(options),
        _open_landing(options),
        options.date,
        options.all_columns,
    )
    if status != LOADED:
        raise DataError(status)
    print(status)


def _stage(options: Namespace) -> None:
    """Rebuild the stage tables from the stored raw tables."""
    warehouse = _open_warehouse(options)
    raw_tables = map(warehouse.snapshot().read, RAW_TABLES.values())
    _write_or_show(
        run_stage_layer(warehouse, Export(*raw_tables, run_time(options.date)))
    )


def _facts(options: Namespace) -> None:
    """Merge the stored stage tables into the fact tables."""
    warehouse = _open_warehouse(options)
    if options.full_refresh:
        with warehouse.transaction() as tx:
            rebuild(tx, FACT_MODELS, run_time(options.date))
        print(
            "\n".join(
                f"{fact.name}: {tx.row_count(fact.name)} rows" for fact in FACT_MODELS
            )
        )
    else:
        _write_or_show(
            run_fact_layer(warehouse, run_time(options.date), options.changed_only)
        )


def _test(options: Namespace) -> None:
    """Run the data tests on the stored tables."""
    with _open_warehouse(options).transaction() as tx:
        results = run_tests(tx, {name: tx.read(name) for name in options.tables})
        record_results(tx, results, datetime.now(timezone.utc))
    print(
        "\n".join(
            f"{result.status:4} {result.failures:>8} {result.test.name}"
            for result in results
        )
    )
    require_passed(results)


def _quarantine(options: Namespace) -> None:
    """Move rows that fail a source test from the stored raw tables to quarantine."""
    with _open_warehouse(options).transaction() as tx:
        quarantine(tx, {name: tx.read(name) for name in RAW_TABLES.values()})
    print(
        "\n".join(
            f"{name}: {tx.row_count(name)} rows"
            for name in map(quarantine_table, RAW_TABLES.values())
        )
    )


def _freshness(options: Namespace) -> None:
    """Check how long ago the raw tables were loaded."""
    snapshot = _open_warehouse(options).snapshot()
    report = freshness(
        {name: snapshot.read(name) for name in RAW_TABLES.values()},
        [datetime.now(timezone.utc)],
    )
    _write_or_show(report)
    if not report.where(F.col("status") == ERROR).isEmpty():
        raise DataError("a raw table is out of date")


def _availability(options: Namespace) -> None:
    """Record titles added or removed by the loaded export and list all availability periods."""
    warehouse = _open_warehouse(options)
    track_availability(warehouse)
    _write_or_show(read_availability_periods(warehouse.snapshot()), options.output)


def _report(options: Namespace) -> None:
    """Run a read-only report on the stored fact tables."""
    _write_or_show(
        run_warehouse_report(_spark(), options.report, options.warehouse, options.env),
        options.output,
    )


def _watch(options: Namespace) -> None:
    """Append CSV files to the raw tables as they land."""
    start_file_ingestion(
        _open_warehouse(options), Landing(_spark(), options.landing), options.interval
    ).awaitTermination()


def _follow(options: Namespace) -> None:
    """Stream feed files from an inbox directory into a live table."""
    warehouse = _open_warehouse(options)
    if options.live_table == credits.LIVE_CREDITS:
        job = credits.credit_dedup_job(warehouse)
    else:
        job = _STREAMING_JOBS.get(options.live_table) or credits.appearance_counts_job(
            warehouse.read(RAW_TABLES["titles"])
        )
    job.start(warehouse, options.inbox, options.interval).awaitTermination()


def _tables(options: Namespace) -> None:
    """List the stored tables with their row counts."""
    warehouse = _open_warehouse(options)
    if options.folders:
        print("\n".join(warehouse.folders_in_use()))
    else:
        snapshot = warehouse.snapshot()
        print(
            "\n".join(
                f"{snapshot.row_count(name):>14} {name}"
                for name in sorted(snapshot.tables)
            )
        )


def _show(options: Namespace) -> None:
    """Print or export a stored table."""
    _write_or_show(_open_warehouse(options).read(options.table), options.output)


def _jobs(options: Namespace) -> None:
    """List the jobs, or describe one."""
    if options.name:
        print(inspect.getdoc(JOBS[options.name]))
        return
    lines = []
    for heading, jobs in JOB_GROUPS.items():
        lines += [
            heading,
            *[f"  {job.__name__:30} {job.__doc__.splitlines()[0]}" for job in jobs],
            "",
        ]
    print("\n".join(lines), end="")


def _job(options: Namespace) -> None:
    """Run any job on a data directory."""
    job = JOBS[options.job]
    available_kwargs = {
        "warehouse_dir": options.store,
        "export_dir": options.store,
        "times": RunTimes(options.prior_run_at, options.run_at),
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    _write_or_show(job(_spark(), options.data, **job_kwargs), options.output)


_ARGUMENTS = {
    "--warehouse": dict(
        required=True, help="folder that holds one warehouse per environment"
    ),
    "--env": dict(choices=ENVIRONMENTS, default=ENVIRONMENTS[0]),
    "--landing": dict(required=True, help="folder in which the CSV files arrive"),
    "--drop-folder": dict(
        action="store_true", help="that folder simply holds titles.csv and credits.csv"
    ),
    "--date": dict(
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="default: today in UTC",
    ),
    "--full-refresh": dict(
        action="store_true", help="rebuild instead, which drops keys that have vanished"
    ),
    "--changed-only": dict(
        action="store_true",
        help="write and stamp only the fact rows that are new or differ",
    ),
    "--all-columns": dict(
        action="store_true", help="keep the files' undeclared columns in the raw tables"
    ),
    "--tables": dict(
        nargs="+",
        choices=ALL_TABLES,
        default=ALL_TABLES,
        metavar="TABLE",
        help="default: all eight",
    ),
    "--folders": dict(
        action="store_true", help="list the folders that are in use instead"
    ),
    "--inbox": dict(
        required=True, help="folder with one subfolder of Parquet files per feed"
    ),
    "--interval": dict(
        help='keep running with a batch every so often, such as "5 minutes"'
    ),
    "--data": dict(
        required=True, help="folder with the input tables as <name>.parquet"
    ),
    "--store": dict(
        help="folder for what the job stores; default: a new one under spark.checkpoint.dir"
    ),
    "--run-at": dict(
        type=parse_instant, default=DEFAULT_TIMES.current, help="time of today's run"
    ),
    "--prior-run-at": dict(
        type=parse_instant, default=DEFAULT_TIMES.prior, help="time of yesterday's run"
    ),
    "--output": dict(
        help="new folder for the whole result as Parquet; default: print the first rows"
    ),
    "live_table": dict(
        choices=[*_STREAMING_JOBS, credits.LIVE_CREDITS, credits.LIVE_APPEARANCES]
    ),
    "report": dict(choices=REPORTS),
    "table": dict(help="as listed by the tables command"),
    "job": dict(choices=JOBS, metavar="JOB", help="as listed by the jobs command"),
    "name": dict(nargs="?", choices=JOBS, metavar="JOB"),
}
_WAREHOUSE_ARGS = ("--warehouse", "--env")
_INGEST_ARGS = (*_WAREHOUSE_ARGS, "--landing", "--drop-folder", "--date")
_COMMANDS: dict[str, tuple[Callable[[Namespace], None], Sequence[str]]] = {
    "daily": (_daily, [*_INGEST_ARGS, "--all-columns", "--changed-only"]),
    "gated": (_gated, _INGEST_ARGS),
    "load": (_load, [*_INGEST_ARGS, "--all-columns"]),
    "quarantine": (_quarantine, _WAREHOUSE_ARGS),
    "stage": (_stage, [*_WAREHOUSE_ARGS, "--date"]),
    "facts": (_facts, [*_WAREHOUSE_ARGS, "--date", "--full-refresh", "--changed-only"]),
    "test": (_test, [*_WAREHOUSE_ARGS, "--tables"]),
    "freshness": (_freshness, _WAREHOUSE_ARGS),
    "availability": (_availability, [*_WAREHOUSE_ARGS, "--output"]),
    "report": (_report, ["report", *_WAREHOUSE_ARGS, "--output"]),
    "watch": (_watch, [*_WAREHOUSE_ARGS, "--landing", "--interval"]),
    "follow": (_follow, ["live_table", *_WAREHOUSE_ARGS, "--inbox", "--interval"]),
    "tables": (_tables, [*_WAREHOUSE_ARGS, "--folders"]),
    "show": (_show, ["table", *_WAREHOUSE_ARGS, "--output"]),
    "jobs": (_jobs, ["name"]),
    "job": (
        _job,
        ["job", "--data", "--store", "--run-at", "--prior-run-at", "--output"],
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reelmart", description="Daily ELT for a catalogue of films and shows."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except DataError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
