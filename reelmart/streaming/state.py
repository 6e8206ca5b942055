"""Stateful streaming helpers: deduplication across micro-batches and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_seen(
    stream_df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key and its aggregates only in the micro-batch where it first appears. Requires update mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. It emits every key
    in the current batch, and a key is new if its minimum and maximum batch timestamps are equal.
    Spark logs the batch timestamp in milliseconds and reuses it on retry, so this fails only if the clock
    is set back to the exact millisecond of an earlier batch.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*key)
        .agg(is_new, *aggregates)
        .where("_is_new")
        .drop("_is_new")
    )


def add_stored_totals(
    deltas_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the stored totals to the matching non-key columns of ``deltas_df``, treating missing totals as zero."""
    value_columns = [column for column in deltas_df.columns if column not in key]
    previous_df = stored_df.select(*key, F.struct(*value_columns).alias("stored"))
    new_totals = {
        column: F.col(column) + F.coalesce(f"stored.{column}", F.lit(0))
        for column in value_columns
    }
    return (
        deltas_df.join(previous_df, list(key), "left")
        .withColumns(new_totals)
        .select(deltas_df.columns)
    )
