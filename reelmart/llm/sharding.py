"""Contiguous, size-balanced sharding using distributed prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.corpus import sanitize_text
from reelmart.storage.scratch import materialize_as_parquet


def record_bytes() -> Column:
    """Return a document's size in a shard: the UTF-8 length of its text (0 if null) plus one separator byte."""
    return F.octet_length(sanitize_text()).cast("long") + 1


def prefix_sums(
    df: DataFrame, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each ``row`` struct with its ``size``, 0-based ``rank``, exclusive prefix sum ``before`` and ``total``.

    Rows are range-partitioned by sort key and summed per partition; only the partition totals go to
    a single task. This uses only keys and sizes, so the full rows are shuffled once.
    Nulls sort first, ties are broken by row hash, and a null or negative size counts as 0.
    """
    sized_df = df.select(
        F.struct("*").alias("row"),
        F.struct(*order_by).alias("key"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    # Unique row ids let a partition boundary split a long run of identical rows. Materialize the ids
    # and the sampled ranges, because a retried task could produce different ones.
    tiebreaker = F.xxhash64(F.col("row").cast("string"))
    row_id = F.monotonically_increasing_id()
    indexed_df = materialize_as_parquet(
        sized_df.withColumns({"tie": tiebreaker, "number": row_id})
    )
    sort_cols = ["key", "tie", "number"]
    partitioned_df = materialize_as_parquet(
        indexed_df.drop("row")
        .repartitionByRange(*sort_cols)
        .withColumn("part", F.spark_partition_id())
    )

    totals_df = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    cumulative_window = Window.orderBy("part")
    offsets_df = totals_df.select(
        "part",
        (F.sum("bytes").over(cumulative_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(cumulative_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    partition_window = (
        Window.partitionBy("part")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The offsets are small enough to broadcast: one row per shuffle partition.
    sums_df = partitioned_df.join(F.broadcast(offsets_df), "part").select(
        "number",
        (F.col("rows_before") + F.row_number().over(partition_window) - 1).alias(
            "rank"
        ),
        (
            F.col("bytes_before") + F.sum("size").over(partition_window) - F.col("size")
        ).alias("before"),
        "total",
    )
    return indexed_df.join(sums_df, "number").select(
        "row", "size", "rank", "before", "total"
    )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign every row a 0-based ``shard`` and a consecutive 0-based ``slot`` within that shard.

    Rows are sorted by ``order_by`` and their cumulative size is split into equal ranges. Each row is
    assigned by its midpoint, so no shard deviates from its target size by more than the largest row.
    A shard next to a very large row may be empty. ``size`` defaults to :func:`record_bytes`.

    Null ids sort first, and tied or duplicate rows each get their own slot. Existing ``shard`` and
    ``slot`` columns are replaced; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sums_df = prefix_sums(
        docs.drop("shard", "slot"), record_bytes() if size is None else size, order_by
    )
    midpoint_shard_sql = f"(2 * CAST(before AS DECIMAL(20)) + size) * {num_shards} DIV (2 * greatest(total, 1))"
    sharded_df = sums_df.withColumn(
        "shard", F.expr(f"CAST(least({midpoint_shard_sql}, {num_shards - 1}) AS INT)")
    )
    min_ranks_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first"))
    slot = (F.col("rank") - F.col("first")).alias("slot")
    return sharded_df.join(F.broadcast(min_ranks_df), "shard").select(
        "row.*", "shard", slot
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` as ``shard=<n>`` partitions whose files sort in slot order.

    Large shards are written by multiple tasks. ``output_dir`` must not already exist.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard")
