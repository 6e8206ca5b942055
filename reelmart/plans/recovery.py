"""Crash recovery check: inject failures at critical points in a daily run and verify that storage stays consistent.

Run it against a new file system or object store before using that storage for the daily pipeline.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.models.lineage import ACTORS, ALL_TABLES, FACT_MODELS
from reelmart.operators.merge import diff_rows
from reelmart.plans.daily import run_day
from reelmart.schemas import RAW_TABLES
from reelmart.session import map_concurrently
from reelmart.sources.archive import restore_landing
from reelmart.sources.landing import Landing
from reelmart.storage.warehouse import Part, Snapshot, Warehouse

_ACTORS_SCHEMA = (
    "genre string, actor_name string, total_performances bigint, updated_at timestamp"
)


class SimulatedCrash(BaseException):
    """A simulated process crash. Extends ``BaseException`` to bypass cleanup in ``except Exception`` handlers."""


class CrashingWarehouse(Warehouse):
    """A warehouse that raises :class:`SimulatedCrash` on a write to any of the given tables."""

    def __init__(
        self, spark: SparkSession, root: str, crash_on_tables: Collection[str]
    ):
        super().__init__(spark, root)
        self._fatal_tables = crash_on_tables

    def write_part(self, name: str, rows: DataFrame) -> Part:
        if name in self._fatal_tables:
            raise SimulatedCrash(name)
        return super().write_part(name, rows)


def simulate_crashed_run(
    warehouse: Warehouse,
    landing: Landing,
    run_date: date,
    layer_tables: Collection[str],
    written: str,
) -> None:
    """Crash a run with only one of ``layer_tables`` written, and verify that readers cannot see the partial write."""
    before = warehouse.snapshot()
    try:
        run_day(
            CrashingWarehouse(
                warehouse.spark, str(warehouse.root), set(layer_tables) - {written}
            ),
            landing,
            run_date,
        )
    except SimulatedCrash:
        after = warehouse.snapshot()
        if any(
            before.tables.get(name) != after.tables.get(name) for name in layer_tables
        ):
            raise RuntimeError(
                f"a run that was cut off after writing {written} published tables"
            ) from None


def find_differing_tables(
    left: Snapshot, right: Snapshot, table_names: Sequence[str] = ALL_TABLES
) -> list[str]:
    """Return the names of tables whose rows differ between two snapshots."""

    def table_differs(name: str) -> bool:
        if name in left and name in right:
            return not diff_rows(left.read(name), right.read(name)).isEmpty()
        return name in left or name in right

    return [
        name
        for name, has_diff in map_concurrently(
            left.spark, table_differs, table_names
        ).items()
        if has_diff
    ]


def verify_crash_recovery(
    warehouse: Warehouse, landing: Landing, run_date: date
) -> None:
    """Crash a date's run mid-load and mid-merge, resume it, then verify that a rerun is idempotent.

    Each attempt opens a new warehouse instance, so it relies only on state persisted by earlier attempts.
    """
    simulate_crashed_run(
        warehouse, landing, run_date, RAW_TABLES.values(), written=RAW_TABLES["titles"]
    )
    simulate_crashed_run(
        warehouse,
        landing,
        run_date,
        [fact.name for fact in FACT_MODELS],
        written=ACTORS.name,
    )

    def run_to_completion() -> Snapshot:
        run_day(Warehouse(warehouse.spark, str(warehouse.root)), landing, run_date)
        return warehouse.snapshot()

    changed_tables = find_differing_tables(run_to_completion(), run_to_completion())
    if changed_tables:
        raise RuntimeError(
            f"repeating the run of {run_date} changed {', '.join(changed_tables)}"
        )


def daily_run_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill from the archive, interrupting the last date's run twice, and return the actors fact.

    The run crashes with one raw table written and again with one fact merged. It then resumes from its
    checkpoint alone and is rerun. The job raises if a partial step was visible to readers or the rerun
    changed a table, so the returned fact matches that of an uninterrupted backfill.
    """
    landing, _, run_dates = restore_landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for run_date in run_dates[:-1]:
        run_day(warehouse, landing, run_date)
    if run_dates:
        verify_crash_recovery(warehouse, landing, run_dates[-1])
    return warehouse.snapshot().read_or_empty(ACTORS.name, _ACTORS_SCHEMA)
