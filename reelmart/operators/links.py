"""Index, partition and cache graph edges for iterative algorithms.

A graph is a bipartite edge list of distinct (``member``, ``group``) rows, such as a person and a title.
Members are neighbours if they share a group, but those pairs are never materialized. Messages pass from
members to groups and back, so each step costs one row per edge regardless of group size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.skew import (
    SLICE,
    find_hot_keys,
    replicate_across_salts,
    salt_rows,
)
from reelmart.session import run_concurrently
from reelmart.storage.scratch import (
    checkpoint_with_count,
    materialize_as_parquet,
    resolve_work_folder,
    write_parquet_with_count,
)

# Bounds on edges per partition: smaller ones are not worth the task overhead, larger ones cause memory pressure.
MIN_EDGES_PER_PARTITION = 25_000
MAX_PARTITION_LINKS = 4_000_000


class IndexedGraph(NamedTuple):
    """A graph with integer member and group IDs, which join and aggregate much faster than strings.

    ``names`` maps each ``member`` ID to its original ``name``. Member IDs preserve the sort order of the names.
    """

    links: DataFrame
    names: DataFrame

    def with_names(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the member IDs in the given columns with their original names."""
        for column in columns:
            joined = df.join(
                self.names.select(F.col("member").alias(column), "name"), column
            )
            df = joined.withColumn(column, F.col("name")).select(df.columns)
        return df


def index_nodes(edges: DataFrame) -> IndexedGraph:
    """Replace members and groups with integer IDs, materialized so that they are stable across downstream tasks."""
    edges = materialize_as_parquet(
        edges.select(F.col("member").alias("name"), F.col("group").alias("group_name"))
    )
    node_id = F.monotonically_increasing_id()
    names, groups = run_concurrently(
        edges.sparkSession,
        lambda: materialize_as_parquet(
            edges.select("name")
            .distinct()
            .orderBy("name")
            .withColumn("member", node_id)
        ),
        lambda: materialize_as_parquet(
            edges.select("group_name").distinct().withColumn("group", node_id)
        ),
    )
    return IndexedGraph(
        edges.join(groups, "group_name").join(names, "name").select("member", "group"),
        names,
    )


def _create_iteration_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a session on the same cluster that is tuned for iteration, without affecting other jobs."""
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        # AQE partition coalescing would break co-partitioning with the cached edges.
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        # Let every iteration reuse the generated code compiled for the first.
        "spark.sql.codegen.useIdInClassName": False,
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


class _PartitionedEdges:
    """Cached edges, partitioned and sorted once by the ``sender`` column, with hot keys salted."""

    def __init__(self, edges: DataFrame, sender: str, edges_per_slice: int | None):
        self._sender = sender
        self.hot = None
        if edges_per_slice:
            hot_keys, hot_key_count = checkpoint_with_count(
                find_hot_keys(edges, [sender], edges_per_slice)
            )
            if hot_key_count:
                self.hot = hot_keys
                edges = salt_rows(edges, hot_keys, [sender])
        self._key = [sender] if self.hot is None else [sender, SLICE]
        self.links = (
            edges.repartition(*self._key).sortWithinPartitions(*self._key).persist()
        )

    def __call__(self, values: DataFrame) -> DataFrame:
        if self.hot is not None:
            values = replicate_across_salts(values, self.hot, [self._sender])
        return self.links.join(values, self._key).drop(*self._key)


class Graph:
    """Context manager that caches a graph's edges for message passing in both directions.

    Given one row per member, ``to_groups`` returns that row once for each of the member's groups;
    ``to_members`` does the reverse. Only the values are shuffled; the edges are never reshuffled. ``links``
    is also written to Parquet, so a lost executor's partitions are reloaded rather than recomputed.
    """

    def __init__(self, edges: DataFrame):
        spark = edges.sparkSession
        path = resolve_work_folder(spark)
        self.size = write_parquet_with_count(edges, path)
        self.links = spark.read.schema(edges.schema).parquet(path)

        parallelism = min(
            spark.sparkContext.defaultParallelism, self.size // MIN_EDGES_PER_PARTITION
        )
        num_partitions = max(1, parallelism, self.size // MAX_PARTITION_LINKS)
        iteration_edges = (
            _create_iteration_session(spark, num_partitions)
            .read.schema(edges.schema)
            .parquet(path)
        )
        # A sender is a hot key if its edges alone would fill a partition.
        edges_per_slice = self.size // num_partitions if num_partitions > 1 else None
        self.to_groups, self.to_members = run_concurrently(
            spark,
            lambda: _PartitionedEdges(iteration_edges, "member", edges_per_slice),
            lambda: _PartitionedEdges(iteration_edges, "group", edges_per_slice),
        )

    def __enter__(self) -> Graph:
        return self

    def __exit__(self, *exc_info) -> None:
        self.to_groups.links.unpersist()
        self.to_members.links.unpersist()

    def members(self) -> DataFrame:
        """Return each ``member`` with its ``degree``, the number of groups it belongs to."""
        return self.to_groups.links.groupBy("member").agg(F.count("*").alias("degree"))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame from the iteration session and return it in the caller's session."""
        return materialize_as_parquet(df, self.links.sparkSession)
