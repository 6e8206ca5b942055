"""Streaming tables built from the title feed, where each row is a complete new version of a title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.functions.numbers import is_unconvertible, to_number
from reelmart.functions.text import concat_matching_names
from reelmart.models.facts import type_totals, genre_parts_with_type, with_percentages
from reelmart.models.stage import DETAIL_NUMERIC_TYPES, detail_columns, named_titles
from reelmart.models.views import clean_title_feed
from reelmart.operators.merge import latest_per_key
from reelmart.session import map_concurrently
from reelmart.storage.warehouse import TOMBSTONE_COLUMN, Transaction, Warehouse
from reelmart.streaming.runner import FeedJob, replay, make_upsert_job
from reelmart.streaming.state import add_stored_totals

STAGED_VERSIONS = "title_versions_stage"
QUARANTINED_VERSIONS = "title_versions_quarantine"
LIVE_POPULARITY = "live_popularity"
LIVE_SHARES = "live_content_type_share"
COUNTED_VERSIONS = f"{LIVE_SHARES}_versions"


def stage_versions(tx: Transaction, titles: DataFrame) -> None:
    """Append cleaned rows to the staging table and quarantine rows with invalid numeric values."""
    cast_failures = {
        column: is_unconvertible(column, dtype)
        for column, dtype in DETAIL_NUMERIC_TYPES.items()
    }
    flagged_df = titles.withColumn(
        "faulty_columns", concat_matching_names(cast_failures)
    )
    is_valid = F.col("faulty_columns") == ""
    outputs = {
        STAGED_VERSIONS: flagged_df.where(is_valid).select(
            "row_id", *detail_columns(to_number), "loaded_at"
        ),
        QUARANTINED_VERSIONS: flagged_df.where(~is_valid),
    }
    map_concurrently(tx.spark, lambda table: tx.append(table, outputs[table]), outputs)


def get_latest_versions(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each title's latest version by export time, regardless of arrival order."""
    versions_df = clean_title_feed(feed_df).select(
        "id", *columns, "row_id", "exported_at"
    )
    return latest_per_key(versions_df, ["id"], ["exported_at", "row_id"])


def update_shares(tx: Transaction, current: DataFrame) -> None:
    """Update the stored shares incrementally, adding the current versions and retracting those they supersede."""
    upserted_df = tx.scan(
        COUNTED_VERSIONS,
        [tx.patch(COUNTED_VERSIONS, current.sortWithinPartitions("id"), ["id"])],
    )
    deltas = [upserted_df.withColumn("sign", F.lit(1))]
    if COUNTED_VERSIONS in tx.start:
        superseded_df = tx.start.read(COUNTED_VERSIONS, upserted_df.select("id"))
        deltas.append(superseded_df.withColumn("sign", F.lit(-1)))
    totals_df = (
        genre_parts_with_type(union_all(deltas), "sign")
        .groupBy("genre")
        .agg(*type_totals(F.col("sign")))
    )
    if LIVE_SHARES in tx:
        totals_df = add_stored_totals(totals_df, tx.read(LIVE_SHARES), ["genre"])
    tx.patch(
        LIVE_SHARES,
        with_percentages(totals_df).withColumn(
            TOMBSTONE_COLUMN, F.col("total_content") == 0
        ),
        ["genre"],
    )


STAGE_TITLES_JOB = FeedJob(
    STAGED_VERSIONS, ("title_feed",), named_titles, stage_versions
)
POPULARITY_UPSERT_JOB = make_upsert_job(
    LIVE_POPULARITY,
    ("title_feed",),
    lambda df: get_latest_versions(
        df, "title", "type", "genres", "imdb_score", "tmdb_popularity", "tmdb_score"
    ),
    key=["id"],
)
TYPE_SHARES_JOB = FeedJob(
    LIVE_SHARES,
    ("title_feed",),
    lambda df: get_latest_versions(df, "type", "genres"),
    update_shares,
    "update",
)


def stream_stage_titles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the cleaned title feed into a staging table, with one row per version.

    Rows with a non-numeric year, runtime or seasons value go to ``title_versions_quarantine`` along with
    the invalid column names, so they cannot fail the stream. Returns the final staging table.
    """
    return replay(STAGE_TITLES_JOB, Warehouse(spark, warehouse_dir), data_dir)


def stream_popularity_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each title's latest scores, handling late and out-of-order records.

    Versions are ordered by export time, so a late-arriving stale version never overwrites a newer one.
    Returns the final table, with one row per id.
    """
    return replay(POPULARITY_UPSERT_JOB, Warehouse(spark, warehouse_dir), data_dir)


def stream_content_type_share(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the shares of films and shows per genre, based on the latest version of each title in the feed.

    When a title's type or genres change, its previous version is retracted, and genres with no remaining
    titles are deleted. Returns the final table.
    """
    return replay(TYPE_SHARES_JOB, Warehouse(spark, warehouse_dir), data_dir)
