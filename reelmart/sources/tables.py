"""Readers for the input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import INPUT_SCHEMAS

FEEDS = ("title_feed", "credit_feed")


class RunTimes(NamedTuple):
    """Run timestamps for the prior and current exports."""

    prior: datetime
    current: datetime


# Default run timestamps. Jobs never read the system clock, so reruns are deterministic.
DEFAULT_TIMES = RunTimes(
    datetime(2024, 1, 1, 6, tzinfo=timezone.utc),
    datetime(2024, 1, 2, 5, tzinfo=timezone.utc),
)


class Export(NamedTuple):
    """One day's full export. All data derived from it is timestamped with ``run_at``."""

    titles: DataFrame
    credits: DataFrame
    run_at: datetime

    @property
    def raw_tables(self) -> dict[str, DataFrame]:
        """The export's DataFrames, keyed by the source table names used in models and tests."""
        return {"titles_raw": self.titles, "credits_raw": self.credits}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_prior_export(
    spark: SparkSession, data_dir: str, run_times: RunTimes = DEFAULT_TIMES
) -> Export:
    """Read the prior day's export."""
    titles, credits = (
        read_table(spark, data_dir, name) for name in ("titles_prior", "credits_prior")
    )
    return Export(titles, credits, run_times.prior)


def read_current_export(
    spark: SparkSession, data_dir: str, run_times: RunTimes = DEFAULT_TIMES
) -> Export:
    """Read the current day's export."""
    titles, credits = (
        read_table(spark, data_dir, name) for name in ("titles_raw", "credits_raw")
    )
    return Export(titles, credits, run_times.current)


def read_both_exports(
    spark: SparkSession, data_dir: str, run_times: RunTimes = DEFAULT_TIMES
) -> tuple[Export, Export]:
    """Read the prior and current exports, in that order."""
    return read_prior_export(spark, data_dir, run_times), read_current_export(
        spark, data_dir, run_times
    )
