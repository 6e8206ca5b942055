"""Feed monitors for unmatched titles and credits, data quality violations and freshness gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.functions.times import hours_between, utc_date
from reelmart.quality.declarations import get_tests_for_table
from reelmart.quality.freshness import WARN_AFTER_HOURS, freshness_status
from reelmart.quality.testing import FAIL, PASS
from reelmart.sources.landing import WAIT_HOURS
from reelmart.sources.tables import FEEDS
from reelmart.storage.warehouse import Transaction, Warehouse
from reelmart.streaming.runner import FeedJob, replay, make_upsert_job

LOAD_DAYS = "feed_load_days"
FRESHNESS_ALERTS = "freshness_alerts"

# Maps each declared test on raw credits to the column that holds its violation count.
_VIOLATION_COLUMNS = {
    "credits_raw.id.not_null": "null_ids",
    "credits_raw.name.not_null": "null_names",
    "credits_raw.role.not_null": "null_roles",
    "credits_raw.role.accepted_values": "unlisted_roles",
}


def pairing_status(title_feed: DataFrame, credit_feed: DataFrame) -> DataFrame:
    """Classify each id by whether its title and first credit arrived within ``WAIT_HOURS`` of each other.

    Aggregating the union keeps one row of state per id, whereas a stream-stream join would keep every row.
    """
    titles = title_feed.select("id", F.col("loaded_at").alias("title_loaded_at"))
    credits = credit_feed.select("id", F.col("loaded_at").alias("credit_loaded_at"))
    first_loads = (
        union_all([titles, credits])
        .where(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.min("title_loaded_at").alias("title_loaded_at"),
            F.min("credit_loaded_at").alias("credit_loaded_at"),
            F.count("credit_loaded_at").alias("credit_rows"),
        )
    )
    credit_delay = hours_between("title_loaded_at", "credit_loaded_at")
    status = (
        F.when(F.isnull("title_loaded_at"), "no_title")
        .when(F.isnull("credit_loaded_at"), "no_credits")
        .when(credit_delay > WAIT_HOURS, "credits_late")
        .when(credit_delay < -WAIT_HOURS, "title_late")
        .otherwise("in_time")
    )
    return first_loads.withColumn("status", status)


def hourly_quality(credit_feed: DataFrame) -> DataFrame:
    """Count rows that fail the credit source tests per hourly window of ``exported_at`` (``loaded_at`` if null)."""
    violations = {
        _VIOLATION_COLUMNS.get(test.name, test.name): test.suspect()
        for test in get_tests_for_table("credits_raw")
    }
    hourly_counts = credit_feed.groupBy(
        F.window(F.coalesce("exported_at", "loaded_at"), "1 hour")
    ).agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(column)
            for column, condition in violations.items()
        ],
        F.count_if(F.greatest(*violations.values())).alias("bad_rows"),
    )
    status = F.when(F.col("bad_rows") > 0, FAIL).otherwise(PASS)
    return hourly_counts.select(
        F.col("window.start").alias("window_start"), "*", status.alias("status")
    ).drop("window")


def load_times(*feeds: DataFrame) -> DataFrame:
    """Union the ``loaded_at`` timestamps of both feeds, tagging each row with its feed name."""
    return union_all(
        feed.select(F.lit(name).alias("table_name"), "loaded_at")
        for name, feed in zip(FEEDS, feeds)
    )


def update_gap_alerts(tx: Transaction, loads: DataFrame) -> None:
    """Merge load times into one stored summary row per feed and day, then recompute the freshness alerts.

    The alert threshold exceeds a day, so a qualifying gap runs from one day's last load to a later day's first.
    """
    day_key = ["table_name", "load_date"]
    ts = F.col("loaded_at")
    intervals = loads.select("table_name", utc_date(ts), ts, ts, F.lit(1)).toDF(
        *day_key, "first", "last", "first_rows"
    )
    if LOAD_DAYS in tx:
        intervals = intervals.unionByName(tx.read(LOAD_DAYS))
    intervals_by_start = intervals.groupBy(*day_key, "first").agg(
        F.max("last").alias("last"), F.sum("first_rows").alias("first_rows")
    )
    daily_loads = intervals_by_start.groupBy(day_key).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min_by("first_rows", "first").alias("first_rows"),
    )
    tx.replace(LOAD_DAYS, daily_loads)

    previous_loaded_at = F.lag("last").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    gap_hours = hours_between(previous_loaded_at, "first")
    gaps = tx.read(LOAD_DAYS).select(
        "table_name",
        previous_loaded_at.alias("last_loaded_at"),
        F.col("first").alias("next_loaded_at"),
        gap_hours.alias("gap_hours"),
        freshness_status(gap_hours).alias("status"),
        F.col("first_rows").alias("backlog_rows"),
    )
    tx.replace(FRESHNESS_ALERTS, gaps.where(F.col("gap_hours") > WARN_AFTER_HOURS))


PAIRING_JOB = make_upsert_job("title_credit_pairing", FEEDS, pairing_status, key=["id"])
HOURLY_QUALITY_JOB = make_upsert_job(
    "credit_quality_by_hour", ("credit_feed",), hourly_quality, key=["window_start"]
)
GAP_ALERTS_JOB = FeedJob(FRESHNESS_ALERTS, FEEDS, load_times, update_gap_alerts)


def stream_title_credit_wait(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream both feeds and report whether each title's credits arrived on time, late or not at all.

    Returns one row per id, with its first load time in each feed. ``status`` is ``in_time`` if those are within
    six hours of each other, otherwise ``credits_late`` or ``title_late``. It remains ``no_credits`` or
    ``no_title`` until a matching record arrives in the other feed.
    """
    return replay(PAIRING_JOB, Warehouse(spark, warehouse_dir), data_dir)


def stream_quality_windows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the credit source tests on the streaming feed, so that a bad delivery is detected within the hour.

    Returns one row per UTC export hour, with its row count, violation counts per test and ``status``.
    A late-arriving row updates the window in which it was exported.
    """
    return replay(HOURLY_QUALITY_JOB, Warehouse(spark, warehouse_dir), data_dir)


def stream_freshness_gaps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream both feeds and store an alert for each gap between loads that exceeds a freshness threshold.

    Returns one row per gap of over 25 hours (``warn``) or 49 hours (``error``), with its start and end
    timestamps and the number of backlog rows loaded when it ended.
    """
    return replay(GAP_ALERTS_JOB, Warehouse(spark, warehouse_dir), data_dir)
