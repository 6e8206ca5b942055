"""Snapshot diffs between two full exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import concat_matching_names
from reelmart.models.stage import usable_credits
from reelmart.operators.merge import compare_row_counts
from reelmart.schemas import CREDIT_COLUMNS, TITLE_COLUMNS
from reelmart.sources.tables import read_both_exports


def keyed_diff(
    old: DataFrame, new: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Classify each key as inserted, deleted, updated (with the changed columns), unchanged or conflicting.

    A conflict is a key with multiple distinct rows on one side. Rows common to both sides are
    matched in the first shuffle; only unmatched rows carry their values into the second.
    """
    versions = compare_row_counts(
        *[df.where(F.isnotnull(key)).select(key, *value_columns) for df in (old, new)]
    )
    in_old = F.col("old_rows") > 0
    in_new = F.col("new_rows") > 0
    per_key = versions.groupBy(key).agg(
        F.count_if(in_old).alias("old_versions"),
        F.count_if(in_new).alias("new_versions"),
        F.min(F.when(~in_new, F.struct(*value_columns))).alias("gone"),
        F.min(F.when(~in_old, F.struct(*value_columns))).alias("come"),
    )
    change_kind = (
        F.when(F.col("old_versions") == 0, "inserted")
        .when(F.col("new_versions") == 0, "deleted")
        .when(F.greatest("old_versions", "new_versions") > 1, "conflict")
        .when(F.isnull("come"), "same")
        .otherwise("updated")
    )
    changed_names = concat_matching_names(
        {
            column: ~F.col("gone")[column].eqNullSafe(F.col("come")[column])
            for column in value_columns
        }
    )
    changed_columns = F.when(change_kind == "updated", changed_names).alias(
        "changed_columns"
    )
    return per_key.select(
        key,
        change_kind.alias("change_kind"),
        changed_columns,
        "old_versions",
        "new_versions",
    )


def set_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows present on only one side, labelled ``added`` or ``removed``."""
    unmatched = compare_row_counts(old, new).where(F.least("old_rows", "new_rows") == 0)
    change_kind = F.when(F.col("old_rows") == 0, "added").otherwise("removed")
    return unmatched.select(*old.columns, change_kind.alias("change_kind"))


def titles_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw values of each title id between yesterday's export and today's.

    ``change_kind`` is ``inserted``, ``deleted``, ``same``, ``updated`` (with ``changed_columns``), or
    ``conflict`` if one export has multiple distinct rows for the id. Exact duplicates count as one version.
    """
    prior, current = read_both_exports(spark, data_dir)
    return keyed_diff(
        prior.titles,
        current.titles,
        "id",
        [column for column in TITLE_COLUMNS if column != "id"],
    )


def credits_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned credits that were ``added`` or ``removed`` between yesterday's export and today's.

    Applying the diff to yesterday's stage table yields today's. A renamed character appears as one
    removal and one addition.
    """
    old, new = (
        usable_credits(export.credits).select(*CREDIT_COLUMNS)
        for export in read_both_exports(spark, data_dir)
    )
    return set_diff(old, new)
