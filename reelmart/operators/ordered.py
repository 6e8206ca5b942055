"""Running aggregates, as-of joins and ranks for keys that are too large for one window partition.

Rows are range-partitioned into bands by sort order. Window functions run within each band, and the aggregate
of the same key's preceding bands is joined in from a table with at most one row per band.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.storage.scratch import checkpoint

BAND = "_band"

# How to merge two partial results of each aggregate function; null represents an empty input.
_COMBINE: dict[Callable, Callable[[Column, Column], Column]] = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.max: F.greatest,
    F.min: F.least,
}


def assign_range_bands(
    rows: DataFrame, key: Sequence[str], order: str, bands: int | None = None
) -> DataFrame:
    """Range-partition the rows evenly by (key, order) and store the partition ID in ``BAND``.

    The key must not be null and ``order`` must be unique within it. Range boundaries are sampled,
    so the result is checkpointed to keep the bands stable for downstream readers.
    """
    partitioned = (
        rows.repartitionByRange(bands, *key, order)
        if bands
        else rows.repartitionByRange(*key, order)
    )
    return checkpoint(partitioned.withColumn(BAND, F.spark_partition_id()))


def with_preceding_aggregate(
    banded: DataFrame,
    name: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    key: Sequence[str],
    order: str,
    descending: bool = False,
) -> DataFrame:
    """Add column ``name`` with the ``F.sum``, ``F.max`` or ``F.min`` of ``value`` over the key's preceding rows."""
    direction = F.desc if descending else F.asc
    preceding_bands = (
        Window.partitionBy(*key)
        .orderBy(direction(BAND))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*key, BAND)
        .orderBy(direction(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # Safe to broadcast: only one key can span each boundary, so this has fewer rows than there are bands.
    prefix_totals = (
        banded.groupBy(*key, BAND)
        .agg(agg_func(value).alias("_total"))
        .select(*key, BAND, agg_func("_total").over(preceding_bands).alias("_carried"))
        .where(F.isnotnull("_carried"))
    )
    return (
        banded.withColumn(name, agg_func(value).over(preceding_rows))
        .join(F.broadcast(prefix_totals), [*key, BAND], "left")
        .withColumn(name, _COMBINE[agg_func](F.col(name), F.col("_carried")))
        .drop("_carried")
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: Sequence[str],
    event_time: str,
    valid_from: str,
    bands: int | None = None,
) -> DataFrame:
    """Join each event to the latest state with the same key whose ``valid_from`` is at or before its ``event_time``.

    State columns are null if there is no match. Both sides are sorted into one timeline and the state is
    forward-filled, which avoids a per-key cross product. State timestamps must be unique per key.
    """
    value_cols = [column for column in states.columns if column not in key]
    # States sort before events with the same timestamp, and the hash tiebreaker lets a hot timestamp span bands.
    event_sort_key = F.struct(
        F.col(event_time).alias("time"), F.xxhash64(*events.columns).alias("tie")
    )
    state_sort_key = F.struct(
        F.col(valid_from).alias("time"), F.lit(None).cast("bigint").alias("tie")
    )
    state = F.struct(
        valid_from, *[column for column in value_cols if column != valid_from]
    )
    timeline = union_all(
        [
            events.withColumn("_place", event_sort_key),
            states.select(*key, state_sort_key.alias("_place"), state.alias("_state")),
        ]
    )
    filled = with_preceding_aggregate(
        assign_range_bands(timeline, key, "_place", bands),
        "_held",
        F.max,
        "_state",
        key,
        "_place",
    )
    return filled.where(F.isnull("_state")).select(
        *events.columns, *[f"_held.{column}" for column in value_cols]
    )


def value_ranks(rows: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Compute the descending ``rank`` of each distinct value within its key, leaving gaps after ties."""
    histogram = assign_range_bands(rows.groupBy(*key, value).count(), key, value)
    cumulative = with_preceding_aggregate(
        histogram, "_ahead", F.sum, "count", key, value, descending=True
    )
    return cumulative.select(
        *key, value, (F.coalesce("_ahead", F.lit(0)) + 1).alias("rank")
    )


def count_ranks(rows: DataFrame, key: Sequence[str], count: str) -> DataFrame:
    """Rank a count column like :func:`value_ranks`, and add its per-key sum as ``total``.

    Counts that sum to n have at most sqrt(2n) distinct values, so no range partitioning is needed.
    """
    key_window = Window.partitionBy(*key)
    histogram = rows.groupBy(*key, count).agg(F.count("*").alias("_tied"))
    running_count = F.sum("_tied").over(key_window.orderBy(F.desc(count)))
    total = F.sum(F.col(count) * F.col("_tied")).over(key_window)
    return histogram.select(
        *key,
        count,
        (running_count - F.col("_tied") + 1).alias("rank"),
        total.alias("total"),
    )
