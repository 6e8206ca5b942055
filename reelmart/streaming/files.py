"""Streaming ingestion of CSV files as they land, rather than on a fixed schedule."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.frames import create_small_df, union_all
from reelmart.plans.load import LOADED, append_files
from reelmart.schemas import SOURCE_COLUMNS
from reelmart.session import map_concurrently
from reelmart.sources.archive import restore_files
from reelmart.sources.landing import MARKER_SUFFIX, Delivery, Landing
from reelmart.storage.warehouse import Snapshot, Transaction, Warehouse
from reelmart.streaming.runner import (
    FILE_SOURCE_OPTIONS,
    REPLAY_BATCHES,
    write_stream_exactly_once,
)

INGESTED_FILES = "ingested_files"
MAX_FILES_PER_BATCH = 100
_FILE_SCHEMA = "file_id bigint, source_name string, status string"
_LOG_SCHEMA = f"{_FILE_SCHEMA}, rows_loaded bigint, distinct_ids bigint"


def _filter_new_deliveries(
    snapshot: Snapshot, deliveries: list[Delivery]
) -> list[Delivery]:
    if INGESTED_FILES not in snapshot:
        return deliveries
    log_df = snapshot.read(INGESTED_FILES).where(
        F.col("file_id").isin([file.file_id for file in deliveries])
    )
    processed_ids = {row["file_id"] for row in log_df.collect()}
    return [file for file in deliveries if file.file_id not in processed_ids]


def ingest_files(tx: Transaction, landing: Landing, deliveries: list[Delivery]) -> None:
    """Append valid files to the raw tables and record each file's status in the ingestion log.

    File ids that are already in the log are skipped, even if redelivered in another directory.
    """
    new_files = _filter_new_deliveries(tx, deliveries)

    def ingest_source(source: str) -> DataFrame:
        files = [file for file in new_files if file.source == source]
        loaded_df, errors = append_files(tx, landing, files)
        statuses = [
            (file.file_id, source, "rejected" if file.file_id in errors else LOADED)
            for file in files
        ]
        counts = loaded_df.groupBy("file_id").agg(
            F.count("*").alias("rows_loaded"),
            F.count_distinct("id").alias("distinct_ids"),
        )
        return (
            create_small_df(tx.spark, statuses, _FILE_SCHEMA)
            .join(counts, "file_id", "left")
            .fillna(0)
        )

    sources = SOURCE_COLUMNS.keys() & {file.source for file in new_files}
    if sources:
        tx.append(
            INGESTED_FILES,
            union_all(map_concurrently(tx.spark, ingest_source, sources).values()),
        )


def start_file_ingestion(
    warehouse: Warehouse, landing: Landing, interval: str | None = None
) -> StreamingQuery:
    """Start exactly-once ingestion of every file in the landing zone that has an arrival marker.

    The stream reads the markers rather than the data files. This ensures that a file is complete when
    discovered, can be accepted or rejected as a whole, and is still read in parallel by multiple tasks.
    """
    reader = warehouse.spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, **FILE_SOURCE_OPTIONS
    )
    markers = reader.text(
        str(landing.root), wholetext=True, pathGlobFilter=f"*{MARKER_SUFFIX}"
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        ingest_files(
            tx, landing, [Delivery.from_marker(*marker) for marker in batch.collect()]
        )

    arrival_events = markers.select("_metadata.file_path", "value")
    return write_stream_exactly_once(
        arrival_events, warehouse, INGESTED_FILES, process_batch, interval=interval
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the archived CSV files in batches, and append each to its raw table exactly once.

    The stream stops after every batch and resumes from its checkpoint. Returns the ingestion log, with one row
    per file: its status (``loaded`` or ``rejected``), loaded row count and distinct id count.
    """
    landing, deliveries, _ = restore_files(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    batch_size = math.ceil(len(deliveries) / REPLAY_BATCHES)
    for batch_index in range(REPLAY_BATCHES):
        for delivery in deliveries[
            batch_index * batch_size : (batch_index + 1) * batch_size
        ]:
            landing.announce(delivery)
        start_file_ingestion(warehouse, landing).awaitTermination()
    return warehouse.snapshot().read_or_empty(INGESTED_FILES, _LOG_SCHEMA)
