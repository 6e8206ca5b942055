"""Exactly-once streaming writes to the warehouse, and backfills that replay stored feeds."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.frames import union_all
from reelmart.schemas import INPUT_SCHEMAS
from reelmart.session import map_concurrently, is_local
from reelmart.sources.tables import read_table
from reelmart.storage.paths import SharedPath
from reelmart.storage.scratch import resolve_work_folder
from reelmart.storage.warehouse import Transaction, Warehouse

REPLAY_BATCHES = 3
MIN_CLUSTER_STATE_PARTITIONS = 200

# By default Spark ignores files over a week older than the newest one, which could skip a copied backlog.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "3650d"}


class FeedJob(NamedTuple):
    """A streaming job that maintains ``table``.

    ``plan`` transforms the input streams (one per feed) into the output stream, and ``apply`` writes each micro-batch.
    """

    table: str
    feeds: tuple[str, ...]
    plan: Callable[..., DataFrame]
    apply: Callable[[Transaction, DataFrame], object]
    output_mode: str = "append"

    def start(
        self, warehouse: Warehouse, inbox_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start streaming Parquet files from ``<inbox_dir>/<feed>``; see :func:`write_stream_exactly_once`."""
        reader = warehouse.spark.readStream.options(**FILE_SOURCE_OPTIONS)
        streams = [
            reader.schema(INPUT_SCHEMAS[feed]).parquet(f"{inbox_dir}/{feed}")
            for feed in self.feeds
        ]
        return write_stream_exactly_once(
            self.plan(*streams),
            warehouse,
            self.table,
            self.apply,
            self.output_mode,
            interval,
        )


def make_upsert_job(
    table: str, feeds: tuple[str, ...], plan: Callable[..., DataFrame], key: list[str]
) -> FeedJob:
    """Create a job that upserts only the keys changed by each micro-batch. ``plan`` must aggregate by ``key``."""
    return FeedJob(
        table,
        feeds,
        plan,
        lambda tx, updates_df: tx.patch(table, updates_df, key),
        "update",
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts.

    State grows with the catalogue, so it is stored in RocksDB rather than on the heap. The state partition
    count cannot change later. It defaults to one per core, with a minimum on clusters, which may not have
    scaled up yet.
    """
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        1 if is_local(spark) else MIN_CLUSTER_STATE_PARTITIONS,
    )
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    unset_keys = [
        conf_key for conf_key in defaults if spark.conf.get(conf_key, None) is None
    ]
    for conf_key in unset_keys:
        spark.conf.set(conf_key, defaults[conf_key])
    try:
        yield
    finally:
        for conf_key in unset_keys:
            spark.conf.unset(conf_key)


def _progress_key(stream_name: str) -> str:
    return f"stream:{stream_name}"


def write_stream_exactly_once(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to the warehouse exactly once.

    The batch ID is committed in the same transaction as the data, so a batch that Spark redelivers
    after a crash is not written again. With an ``interval`` such as ``"5 minutes"`` the query keeps
    running; otherwise it processes all available data and stops.
    """
    progress_key = _progress_key(stream_name)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tx:
            if batch_id > tx.progress.get(progress_key, -1):
                write_batch(tx, batch_df)
                tx.progress[progress_key] = batch_id
            else:
                # Already committed, but the batch must still be evaluated to advance the state store.
                batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _state_store_defaults(warehouse.spark):
        return writer.option(
            "checkpointLocation", str(warehouse.root / f"_streams/{stream_name}")
        ).start()


def _split_by_load_time(
    feeds: Mapping[str, DataFrame], output_dir: SharedPath, num_batches: int
) -> None:
    """Partition the feeds into ``<feed>/batch=<n>``, using the same ``loaded_at`` boundaries for all of them."""
    load_micros = F.unix_micros("loaded_at")
    load_times_df = union_all(feed_df.select("loaded_at") for feed_df in feeds.values())
    min_micros, max_micros = load_times_df.agg(
        F.min(load_micros), F.max(load_micros)
    ).first()
    if min_micros is not None:
        batch_index = F.call_function(
            "div",
            load_micros - min_micros,
            F.lit((max_micros - min_micros) // num_batches + 1),
        )

        def write_feed(name: str) -> None:
            feeds[name].withColumn("batch", batch_index).write.partitionBy(
                "batch"
            ).parquet(str(output_dir / name))

        map_concurrently(load_times_df.sparkSession, write_feed, feeds)


def replay(
    job: FeedJob, warehouse: Warehouse, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Backfill a job's table by replaying the stored feeds in load order.

    The query stops after every batch and resumes from its checkpoint, as a scheduled run would.
    """
    if _progress_key(job.table) in warehouse.snapshot().progress:
        raise ValueError(
            f"{job.table} has been fed before, so a replay would count rows twice"
        )
    spark = warehouse.spark
    feeds = {name: read_table(spark, data_dir, name) for name in job.feeds}
    work_dir = SharedPath(spark, resolve_work_folder(spark))
    staging_dir = work_dir / "waiting"
    inbox_dir = work_dir / "inbox"
    _split_by_load_time(feeds, staging_dir, num_batches)
    for name in feeds:
        (inbox_dir / name).make_folder()

    for batch_index in range(num_batches):
        for partition_dir in staging_dir.glob(f"*/batch={batch_index}"):
            partition_dir.move_to(
                inbox_dir / partition_dir.parent.name / f"batch-{batch_index}"
            )
        job.start(warehouse, str(inbox_dir)).awaitTermination()

    if job.table not in warehouse.snapshot():
        # Empty feeds trigger no micro-batch, but readers still expect the table to exist.
        with warehouse.transaction() as tx:
            job.apply(tx, job.plan(*feeds.values()))
    return warehouse.read(job.table)
