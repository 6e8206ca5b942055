"""SCD Type 2 title history and late-arrival statistics for the feeds.

A feed can be heavily skewed towards one id, so no job here puts all rows of an id in a single window partition.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.functions.times import hours_between, utc_date
from reelmart.models.facts import (
    SHARE_TOTALS,
    type_totals,
    genre_parts_with_type,
    with_percentages,
)
from reelmart.models.stage import usable_credits
from reelmart.models.views import clean_title_feed
from reelmart.operators.merge import latest_per_key
from reelmart.operators.ordered import (
    as_of_join,
    assign_range_bands,
    with_preceding_aggregate,
)
from reelmart.schemas import CREDIT_COLUMNS
from reelmart.sources.landing import WAIT_HOURS
from reelmart.sources.tables import FEEDS, read_table
from reelmart.storage.scratch import checkpoint
from reelmart.storage.warehouse import Warehouse

TRACKED_COLUMNS = ("title", "type", "genres", "age_certification")
# Sentinel timestamp that precedes all feed rows. A title's version in the full export is valid from this time.
BEGINNING_OF_TIME = datetime(1900, 1, 2, tzinfo=timezone.utc)


def build_scd2_history(
    versions: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    bands: int | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history per id, starting a new numbered period whenever ``tracked_columns`` change.

    Versions are ordered by ``exported_at``; ties are resolved by keeping the highest ``row_id``.
    """
    timestamped = versions.where(F.isnotnull("exported_at")).withColumnRenamed(
        "exported_at", "valid_from"
    )
    states = timestamped.select(
        "id", "valid_from", "row_id", F.struct(*tracked_columns).alias("state")
    )
    window_kwargs = {"key": ["id"], "order": "valid_from"}
    states = assign_range_bands(
        latest_per_key(states, ["id", "valid_from"], ["row_id", "state"]),
        bands=bands,
        **window_kwargs,
    )

    with_previous = with_preceding_aggregate(
        states, "previous", F.max, F.struct("valid_from", "state"), **window_kwargs
    )
    changes = checkpoint(
        with_previous.where(~F.col("state").eqNullSafe(F.col("previous.state"))).drop(
            "previous"
        )
    )
    numbered = with_preceding_aggregate(
        changes, "earlier_periods", F.sum, F.lit(1), **window_kwargs
    )
    periods = with_preceding_aggregate(
        numbered, "valid_to", F.min, "valid_from", descending=True, **window_kwargs
    )
    version_no = (
        (F.coalesce("earlier_periods", F.lit(0)) + 1).cast("int").alias("version_no")
    )
    return periods.select("id", version_no, "state.*", "valid_from", "valid_to")


def compute_daily_shares(
    periods: DataFrame, start_date: date | None = None
) -> DataFrame:
    """Compute the end-of-day share fact for each day on which it changed.

    Each period contributes +1 when it starts and -1 when it ends. Changes before ``start_date`` are
    attributed to that date.
    """
    genre_periods = genre_parts_with_type(periods, "valid_from", "valid_to")
    deltas = genre_periods.selectExpr(
        "genre", "type", "stack(2, valid_from, 1, valid_to, -1) AS (time, sign)"
    ).dropna()
    as_of_date = F.greatest(utc_date("time"), F.lit(start_date).cast("date")).alias(
        "as_of_date"
    )
    daily_deltas = deltas.groupBy("genre", as_of_date).agg(*type_totals(F.col("sign")))
    daily_deltas = daily_deltas.where(
        " OR ".join(f"{total} <> 0" for total in SHARE_TOTALS)
    )
    # Each window partition has at most one row per calendar day.
    window = Window.partitionBy("genre").orderBy("as_of_date")
    return with_percentages(
        daily_deltas.withColumns(
            {total: F.sum(total).over(window) for total in SHARE_TOTALS}
        )
    )


def join_credits_as_of(
    credits: DataFrame, periods: DataFrame, bands: int | None = None
) -> DataFrame:
    """Join each distinct credit to its title's period as of its first export time, falling back to load time."""
    credited_at = F.min(F.coalesce("exported_at", "loaded_at")).alias("credited_at")
    distinct_credits = usable_credits(credits).groupBy(*CREDIT_COLUMNS).agg(credited_at)
    return as_of_join(
        distinct_credits,
        periods.drop("valid_to"),
        ["id"],
        "credited_at",
        "valid_from",
        bands,
    )


def compute_late_arrival_stats(
    feeds: Mapping[str, DataFrame], bands: int | None = None
) -> DataFrame:
    """Compute ingestion lag per feed and load date, and count rows loaded after a newer row with the same id."""
    feed_rows = union_all(
        feed.select(F.lit(name).alias("table_name"), "id", "loaded_at", "exported_at")
        for name, feed in feeds.items()
    )
    lag_hours = hours_between("exported_at", "loaded_at")
    lag_stats = feed_rows.groupBy(
        "table_name", utc_date("loaded_at").alias("load_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(lag_hours.isNull()).alias("undated_rows"),
        F.count_if(lag_hours > WAIT_HOURS).alias("late_rows"),
        F.avg(lag_hours).alias("mean_lag_hours"),
        F.max(lag_hours).alias("max_lag_hours"),
    )

    # Rows within a load are ordered by export time, so a preceding newer export must come from an earlier load.
    key = ["table_name", "id"]
    arrivals = feed_rows.dropna().groupBy(*key, "loaded_at", "exported_at").count()
    arrivals = arrivals.withColumn("arrival", F.struct("loaded_at", "exported_at"))
    with_running_max = with_preceding_aggregate(
        assign_range_bands(arrivals, key, "arrival", bands),
        "newest",
        F.max,
        "exported_at",
        key,
        "arrival",
    )
    out_of_order_counts = (
        with_running_max.where(F.col("newest") > F.col("exported_at"))
        .groupBy("table_name", utc_date("loaded_at").alias("load_date"))
        .agg(F.sum("count").alias("overtaken_rows"))
    )
    return lag_stats.join(
        out_of_order_counts, ["table_name", "load_date"], "left"
    ).fillna({"overtaken_rows": 0})


def build_catalogue_history(titles: DataFrame, feed: DataFrame) -> DataFrame:
    """Run :func:`build_scd2_history` for all titles, starting from a full export and applying the feed's changes.

    Feed rows without an export time fall back to their load time.
    """
    baseline = titles.withColumns(
        {"exported_at": F.lit(BEGINNING_OF_TIME), "row_id": F.lit(None).cast("bigint")}
    )
    updates = feed.withColumn("exported_at", F.coalesce("exported_at", "loaded_at"))
    return build_scd2_history(clean_title_feed(baseline.unionByName(updates)))


def title_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of every title in the feed for point-in-time reporting.

    Returns one row per period, by export time, in which a title's name, type, genres and certification
    were unchanged. ``valid_to`` is exclusive, and null for the current version. Score changes do not
    start a new period.
    """
    periods = build_scd2_history(
        clean_title_feed(read_table(spark, data_dir, "title_feed"))
    )
    return Warehouse(spark, warehouse_dir).store("title_history", periods)


def genre_share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report film and show shares per genre over time; the share fact stores only current values.

    The full export is the baseline as of its load date, and feed changes are applied on top of it.
    Returns one row of end-of-day totals per genre and UTC day on which they changed. Each id is counted
    once. When a genre loses its last title, it gets a row of zeros with null percentages.
    """
    titles, feed = (
        read_table(spark, data_dir, name) for name in ("titles_raw", "title_feed")
    )
    return compute_daily_shares(
        build_catalogue_history(titles, feed),
        titles.agg(F.min(utc_date("loaded_at"))).first()[0],
    )


def credits_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each credit in the feed to the title version that was valid when the credit was first exported.

    Counts derived from these rows stay stable when a title is later renamed or changes genres.
    A title's first version is its row in the full export, with a null ``valid_from``. Title columns are
    null only if the title was unknown at the time. Credits without an export time fall back to their load time.
    """
    titles, feed, credits = (
        read_table(spark, data_dir, name) for name in ("titles_raw", *FEEDS)
    )
    joined = join_credits_as_of(credits, build_catalogue_history(titles, feed))
    return joined.withColumn(
        "valid_from", F.nullif("valid_from", F.lit(BEGINNING_OF_TIME))
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving rows per feed and UTC load date, to assess whether merging in load order is safe.

    Lag is the time from export to load, and a row is late if its lag exceeds six hours. ``overtaken_rows``
    counts out-of-order rows: those loaded after a newer row with the same id. Merging in load order
    would overwrite that newer row.
    """
    return compute_late_arrival_stats(
        {name: read_table(spark, data_dir, name) for name in FEEDS}
    )
