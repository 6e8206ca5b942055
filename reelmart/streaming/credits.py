"""Streaming tables built from the credit feed, which may redeliver any credit at any time."""

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.models.facts import actor_appearances, extract_genre_details
from reelmart.models.lineage import ACTORS, CREDITS
from reelmart.models.stage import clean_credits, get_acting_credits, usable_credits
from reelmart.schemas import ACTOR, CREDIT_COLUMNS, build_string_schema
from reelmart.sources.tables import read_table
from reelmart.storage.paths import SharedPath
from reelmart.storage.scratch import temporary_stash, write_parquet
from reelmart.storage.warehouse import Transaction, Warehouse
from reelmart.streaming.runner import FeedJob, replay
from reelmart.streaming.state import add_stored_totals, first_seen

LIVE_CREDITS = f"live_{CREDITS.name}"
LIVE_APPEARANCES = "live_actor_appearances"
STAGED_GENRES = f"{LIVE_APPEARANCES}_genres"


def _seed_path(warehouse: Warehouse) -> SharedPath:
    return warehouse.root / f"_streams/{LIVE_CREDITS}_seed"


def seed_credits(warehouse: Warehouse, credits: DataFrame) -> None:
    """Seed the live staging table from a full export, with ``first_loaded_at`` set to null."""
    seed_df = clean_credits(credits).withColumn(
        "first_loaded_at", F.lit(None).cast("timestamp")
    )
    write_parquet(warehouse.store(LIVE_CREDITS, seed_df), str(_seed_path(warehouse)))


def credit_dedup_job(warehouse: Warehouse) -> FeedJob:
    """Build the job that deduplicates credits and appends new ones to the live staging table.

    Seen credits are tracked in Spark's state store, so a micro-batch looks up its keys without reading the table.
    The seed enters the state store as a second source, which the first micro-batch reads in full.
    """
    seed_dir = _seed_path(warehouse)
    seed_dir.make_folder()

    def deduplicate_credits(feed: DataFrame) -> DataFrame:
        reader = (
            feed.sparkSession.readStream if feed.isStreaming else feed.sparkSession.read
        )
        seed_df = reader.schema(build_string_schema(CREDIT_COLUMNS)).parquet(
            str(seed_dir)
        )
        credits = union_all(
            [usable_credits(feed).select(*CREDIT_COLUMNS, "loaded_at"), seed_df]
        )
        first_loaded_at = F.expr(
            "if(count(*) = count(loaded_at), min(loaded_at), NULL) AS first_loaded_at"
        )
        return first_seen(credits, CREDIT_COLUMNS, first_loaded_at).where(
            F.isnotnull("first_loaded_at")
        )

    return FeedJob(
        LIVE_CREDITS,
        ("credit_feed",),
        deduplicate_credits,
        lambda tx, df: tx.append(LIVE_CREDITS, df),
        "update",
    )


def _update_appearance_counts(tx: Transaction, increments: DataFrame) -> None:
    if LIVE_APPEARANCES not in tx:
        tx.replace(LIVE_APPEARANCES, increments.sortWithinPartitions(*ACTORS.key))
        return
    with temporary_stash(increments, tx.spark) as counts:
        totals = add_stored_totals(
            counts, tx.read(LIVE_APPEARANCES, counts.select(*ACTORS.key)), ACTORS.key
        )
        tx.patch(LIVE_APPEARANCES, totals.sortWithinPartitions(*ACTORS.key), ACTORS.key)


def count_appearances(titles: DataFrame, tx: Transaction, credits: DataFrame) -> None:
    """Add already deduplicated credits to the stored appearance counts per genre and actor.

    Genres are staged once for each set of title files. Both genres and counts are stored sorted
    by key, so a small micro-batch reads only the Parquet pages that it needs.
    """
    version = sha256(
        repr(sorted(titles.inputFiles()) or titles.semanticHash()).encode()
    ).hexdigest()
    if tx.progress.get(STAGED_GENRES) != version:
        tx.replace(
            STAGED_GENRES,
            extract_genre_details(titles).select("id", "genres").orderBy("id"),
        )
        tx.progress[STAGED_GENRES] = version
    # Materialize the micro-batch so the join can use adaptive query execution, which stateful plans disable.
    with temporary_stash(credits, tx.spark) as batch:
        _update_appearance_counts(
            tx,
            actor_appearances(
                tx.read(STAGED_GENRES, batch.select("id").distinct()), batch
            ),
        )


def new_acting_credits(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed's acting credits, emitting each only on first arrival."""
    return first_seen(get_acting_credits(feed), ["id", "name", "character"]).withColumn(
        "role", F.lit(ACTOR)
    )


def appearance_counts_job(titles: DataFrame) -> FeedJob:
    """Build the job that counts actor appearances by joining incoming credits to a static set of raw titles."""
    return FeedJob(
        LIVE_APPEARANCES,
        ("credit_feed",),
        new_acting_credits,
        partial(count_appearances, titles),
        "update",
    )


def stream_credits_dedup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the deduplicated credit feed into a staging table seeded from the current export.

    Duplicates are dropped no matter how late they arrive. Returns the appended credits, each with its
    first load timestamp.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    seed_credits(warehouse, read_table(spark, data_dir, "credits_raw"))
    return replay(credit_dedup_job(warehouse), warehouse, data_dir).where(
        F.isnotnull("first_loaded_at")
    )


def stream_actor_genre_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the credit feed and count appearances per genre and actor, using the current export's genres.

    Every credit is tracked in Spark's state store, so duplicates are counted once. Each micro-batch upserts
    only the counts that changed. Returns the final table.
    """
    job = appearance_counts_job(read_table(spark, data_dir, "titles_raw"))
    return replay(job, Warehouse(spark, warehouse_dir), data_dir)
