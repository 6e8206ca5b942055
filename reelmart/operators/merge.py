"""Upserts and change detection, implemented with joins and aggregations because Parquet has no MERGE."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTION = "_action"
INSERTED = "inserted"
CHANGED = "changed"
RESTAMPED = "restamped"
UNTOUCHED = "untouched"
ACTIONS = (INSERTED, CHANGED, RESTAMPED, UNTOUCHED)
MAX_PUSHDOWN_KEYS = 256


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the ``order_by`` columns, with nulls sorting lowest.

    Uses an aggregation rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    value_cols_sql = ", ".join(column for column in df.columns if column not in key)
    latest = df.groupBy(*key).agg(
        F.expr(
            f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)})) AS _latest"
        )
    )
    return latest.selectExpr(
        *[column if column in key else f"_latest.{column}" for column in df.columns]
    )


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a predicate on the first key column that keeps all rows with these keys and lets Parquet skip pages.

    Returns a literal true above ``MAX_PUSHDOWN_KEYS`` distinct values, since most pages would be read anyway.
    """
    name = keys.columns[0]
    values = {
        value for (value,) in keys.select(name).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    }
    if len(values) > MAX_PUSHDOWN_KEYS:
        return F.lit(True)
    # A long IN list is pushed down to Parquet only as a min/max range. Use ORs, paired up to keep the tree shallow.
    column = F.col(name)
    predicates = [column == value for value in values] or [F.lit(False)]
    while len(predicates) > 1:
        predicates = [reduce(or_, pair) for pair in batched(predicates, 2)]
    return predicates[0]


def classify_merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    timestamp_col: str = "updated_at",
) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``, with each row's merge action in ``ACTION``.

    A matched row is ``CHANGED`` if any column other than ``timestamp_col`` differs, otherwise ``RESTAMPED``. Both
    sides must have unique keys, so the single full outer join cannot be skewed. Null keys never match.
    """
    value_cols = [column for column in target.columns if column not in key]
    old = target.selectExpr(*key, f"struct({', '.join(value_cols)}) AS _old")
    new = source.selectExpr(*key, f"struct({', '.join(value_cols)}) AS _new")
    is_unchanged = (
        " AND ".join(
            f"_old.{column} <=> _new.{column}"
            for column in value_cols
            if column != timestamp_col
        )
        or "true"
    )
    return old.join(new, list(key), "full").selectExpr(
        *[
            (
                name
                if name in key
                else f"if(_new IS NULL, _old.{name}, _new.{name}) AS {name}"
            )
            for name in target.columns
        ],
        f"""CASE WHEN _new IS NULL THEN '{UNTOUCHED}' WHEN _old IS NULL THEN '{INSERTED}'
            WHEN {is_unchanged} THEN '{RESTAMPED}' ELSE '{CHANGED}' END AS {ACTION}""",
    )


def update_where(
    target: DataFrame, source: DataFrame, key: Sequence[str], condition: Column
) -> DataFrame:
    """Update the matched ``target`` rows that satisfy ``condition``, without inserting unmatched source rows."""
    value_cols = [column for column in target.columns if column not in key]
    joined = target.join(
        source.select(*key, F.struct(*value_cols).alias("_new")), list(key), "left"
    )
    merged_row = F.coalesce(F.when(condition, F.col("_new")), F.struct(*value_cols))
    return joined.withColumns(
        {column: merged_row[column] for column in value_cols}
    ).select(target.columns)


def get_changed_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    timestamp_col: str = "updated_at",
) -> DataFrame:
    """Return the source rows that are new or differ from the target, ignoring ``timestamp_col``.

    ``change_kind`` is ``inserted`` or ``updated``. Updated rows also list their ``changed_columns``.
    """
    value_cols = [column for column in source.columns if column not in key]
    diff_exprs = (
        f"if(_old.{column} <=> {column}, NULL, '{column}')"
        for column in value_cols
        if column != timestamp_col
    )
    compared = source.join(
        target.select(*key, F.struct(*value_cols).alias("_old")), list(key), "left"
    ).selectExpr(
        *source.columns,
        f"if(_old IS NULL, '{INSERTED}', 'updated') AS change_kind",
        f"if(_old IS NULL, NULL, concat_ws({', '.join([repr(','), *diff_exprs])})) AS changed_columns",
    )
    return compared.where("changed_columns IS DISTINCT FROM ''")


def compare_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences on both sides as ``old_rows`` and ``new_rows``, in one shuffle.

    Rows are compared by value with null-safe equality, so a hash collision cannot hide a change.
    """
    tagged = old.withColumn("_is_new", F.lit(False)).unionByName(
        new.withColumn("_is_new", F.lit(True))
    )
    return tagged.groupBy(old.columns).agg(
        F.count_if(~F.col("_is_new")).alias("old_rows"),
        F.count_if("_is_new").alias("new_rows"),
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between ``old`` and ``new``."""
    return compare_row_counts(old, new).where(F.col("old_rows") != F.col("new_rows"))


def checksums(df: DataFrame, key: Sequence[str], num_lanes: int) -> DataFrame:
    """Compute an array of checksums per key by summing row hashes in each ``lane``, without shuffling the input rows.

    The collision probability is about 1 in 2**48.
    """
    value_cols = [column for column in df.columns if column not in (*key, "lane")]
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    hashed = df.select(
        *key,
        "lane",
        F.shiftright(F.xxhash64(*value_cols, *map(F.isnull, value_cols)), 16).alias(
            "hash"
        ),
    )
    sums_sql = ", ".join(
        f"try_sum(if(lane = {lane}, hash, 0))" for lane in range(num_lanes)
    )
    return hashed.groupBy(*key).agg(F.expr(f"array({sums_sql}) AS sums"))


def find_changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys whose :func:`checksums` differ, with ``lanes`` as a bitmask of the lanes that may have changed."""
    key = old.columns[:-1]
    joined = old.toDF(*key, "old").join(new.toDF(*key, "new"), key, "full")
    # A checksum that overflowed is null, so treat it as a possible change.
    candidates = joined.where("NOT old <=> new OR exists(new, sum -> sum IS NULL)")
    lane_bits = "transform(coalesce(old, new), (sum, lane) -> if(old[lane] = new[lane], 0L, shiftleft(1L, lane)))"
    return candidates.selectExpr(
        *key, f"aggregate({lane_bits}, 0L, (all, bit) -> all | bit) AS lanes"
    )
