"""Skew-aware joins that distribute hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which
:func:`lookup_join` ensures. AQE does not help when the join's output dominates the cost, or when one
side keeps its partitioning across iterations. Those joins are salted, and only hot keys incur the overhead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = "_slice"
ROWS_PER_SLICE = 500_000

# Caps the broadcast table of hot keys. Any key beyond the cap holds less than 1 / MAX_HOT_KEYS of the
# rows and is joined unsalted, so the cap never affects results.
MAX_HOT_KEYS = 10_000


def lookup_join(
    skewed: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that was just aggregated on the join key.

    Spark would reuse the lookup table's partitioning, which pins each hot key to one task. Rebalancing
    first costs a shuffle of the small side, but lets AQE broadcast it if it is small enough
    at runtime, or split the skewed partitions otherwise.
    """
    return skewed.join(lookup.hint("rebalance"), list(key), how)


def find_hot_keys(
    df: DataFrame, key: Sequence[str], rows_per_slice: int | None = None
) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salt buckets (``_slices``) each needs."""
    num_salts = (
        F.ceil(F.count("*") / (rows_per_slice or ROWS_PER_SLICE))
        .cast("int")
        .alias("_slices")
    )
    hot_keys = df.groupBy(*key).agg(num_salts).where(F.col("_slices") > 1)
    return hot_keys.orderBy(F.desc("_slices"), *key).limit(MAX_HOT_KEYS)


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, key: Sequence[str], salt: Column
) -> DataFrame:
    joined = df.join(F.broadcast(hot_keys), list(key), "left").withColumn(
        "_slices", F.coalesce("_slices", F.lit(1))
    )
    return joined.withColumn(SLICE, salt).drop("_slices")


def salt_rows(df: DataFrame, hot_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Assign each row a salt (``SLICE``) by hashing its contents, so that task retries are deterministic."""
    num_salts = F.col("_slices")
    salt = F.pmod(F.xxhash64(*df.columns), num_salts).cast("int")
    return _with_salt(df, hot_keys, key, F.when(num_salts > 1, salt).otherwise(0))


def replicate_across_salts(
    df: DataFrame, hot_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Replicate each row once per salt value (``SLICE``) of its key."""
    return _with_salt(
        df, hot_keys, key, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_slice: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform ``skewed.join(other, key, how)``, salting the hot keys of ``skewed``.

    Duplicate rows get the same salt, so aggregate them into counts first. Unless ``tasks`` sets the partition
    count, AQE sizes partitions by the join's input, regardless of its output size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat unmatched rows of the replicated side"
        )
    hot_keys = find_hot_keys(skewed, key, rows_per_slice)
    salted = salt_rows(skewed, hot_keys, key)
    if tasks:
        salted = salted.repartition(tasks, *key, SLICE)
    # Force a shuffle to distribute the salt buckets. A broadcast join would leave a hot key's output in one task.
    return (
        salted.hint("merge")
        .join(replicate_across_salts(other, hot_keys, key), [*key, SLICE], how)
        .drop(SLICE)
    )
