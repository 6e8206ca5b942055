"""Source freshness checks based on the latest load timestamp."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.functions.times import hours_between
from reelmart.quality.declarations import ERROR, WARN
from reelmart.quality.testing import PASS
from reelmart.sources.tables import DEFAULT_TIMES, RunTimes, read_current_export

# Warn after one missed daily load and error after two, each with a one-hour grace period.
WARN_AFTER_HOURS = 25
ERROR_AFTER_HOURS = 49

# Check each load at its own run time and 30 minutes into each of the next two daily runs.
CHECK_DELAYS = (
    timedelta(0),
    timedelta(days=1, minutes=30),
    timedelta(days=2, minutes=30),
)


def freshness_status(
    age_hours: Column,
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
) -> Column:
    """Classify an age in hours as ``pass``, ``warn`` or ``error``. A null age is an error."""
    return (
        F.when(age_hours <= warn_after, PASS)
        .when(age_hours <= error_after, WARN)
        .otherwise(ERROR)
    )


def freshness(
    tables: Mapping[str, DataFrame],
    check_times: Sequence[datetime],
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return the age and status of each table's latest load at each check time, reading only ``loaded_at``."""
    latest_loads = union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.max("loaded_at").alias("newest_loaded_at"),
        )
        for name, df in tables.items()
    )
    checks = latest_loads.select(
        "table_name",
        F.explode(F.lit(list(check_times))).alias("checked_at"),
        "newest_loaded_at",
    )
    age = hours_between("newest_loaded_at", "checked_at")
    return checks.withColumns(
        {"age_hours": age, "status": freshness_status(age, warn_after, error_after)}
    )


def source_freshness(
    spark: SparkSession, data_dir: str, times: RunTimes = DEFAULT_TIMES
) -> DataFrame:
    """Report raw table freshness at the current run and on the next two mornings, assuming no new load.

    Returns one row per table and check time. ``status`` is ``warn`` if the latest load is more than
    25 hours old, and ``error`` if it is more than 49 hours old or the table is empty.
    """
    export = read_current_export(spark, data_dir, times)
    return freshness(
        export.raw_tables, [export.run_at + delay for delay in CHECK_DELAYS]
    )
