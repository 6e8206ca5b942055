"""Restore archived deliveries to a landing zone to backfill a warehouse or replay past runs.

The archive has two tables: ``csv_files`` lists the files and ``csv_records`` holds their content.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmart.functions.times import from_micros
from reelmart.schemas import SOURCE_COLUMNS
from reelmart.session import run_concurrently
from reelmart.sources.csv_syntax import text_checksum
from reelmart.sources.landing import Delivery, Landing
from reelmart.sources.tables import read_table
from reelmart.storage.scratch import resolve_work_folder


class RestoredLanding(NamedTuple):
    """A landing zone, its deliveries in arrival order, and the scheduled run dates."""

    landing: Landing
    deliveries: list[Delivery]
    run_dates: list[date]


def restore_files(
    spark: SparkSession, data_dir: str, *sources: str, landing_dir: str | None = None
) -> RestoredLanding:
    """Restore the archived files of the given sources (both by default) without announcing the deliveries.

    Records are range-partitioned, so a large file is written by many tasks as consecutive part files.
    Only the file metadata and checksums, a few rows per day, are collected to the driver.
    """
    sources = sources or tuple(SOURCE_COLUMNS)
    landing = Landing(spark, resolve_work_folder(spark, landing_dir))
    partition_columns = ["source_name", "run_date", "file_id"]
    all_files = read_table(spark, data_dir, "csv_files")
    selected_files = all_files.where(F.col("source_name").isin(*sources))

    records = read_table(spark, data_dir, "csv_records")
    # Nulls sort first, which puts each header before its file's records.
    headers = selected_files.select(
        *partition_columns,
        F.lit(None).alias("record_id"),
        F.col("header_line").alias("record_text")
    )
    lines = (
        records.join(selected_files.select(partition_columns), "file_id")
        .unionByName(headers)
        .orderBy(*partition_columns, "record_id")
    )
    writer = lines.select(*partition_columns, "record_text").write.partitionBy(
        partition_columns
    )

    checksum = F.sum(text_checksum(F.col("record_text")).cast("decimal(20)")).alias(
        "checksum"
    )
    files_with_checksums = all_files.join(
        records.groupBy("file_id").agg(checksum), "file_id", "left"
    )
    file_metadata = files_with_checksums.select(
        *partition_columns, F.unix_micros("arrived_at").alias("micros"), "checksum"
    )
    _, metadata_rows = run_concurrently(
        spark,
        lambda: writer.text(str(landing.root), lineSep="\n"),
        file_metadata.collect,
    )
    deliveries = [
        Delivery(*row[:3], from_micros(row.micros), int(row.checksum or 0))
        for row in metadata_rows
        if row.source_name in sources
    ]
    deliveries.sort(key=lambda delivery: (delivery.arrived_at, delivery.file_id))
    return RestoredLanding(
        landing, deliveries, sorted({row["run_date"] for row in metadata_rows})
    )


def restore_landing(
    spark: SparkSession, data_dir: str, *sources: str, landing_dir: str | None = None
) -> RestoredLanding:
    """Run :func:`restore_files`, then announce each delivery with its original arrival time."""
    restored = restore_files(spark, data_dir, *sources, landing_dir=landing_dir)
    for delivery in restored.deliveries:
        restored.landing.announce(delivery)
    return restored
