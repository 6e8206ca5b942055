"""Upsert daily exports into the fact tables. Merges update and insert rows but never delete them."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.frames import create_small_df
from reelmart.functions.numbers import conversion_errors, require_number, to_number
from reelmart.models.facts import (
    actor_appearances,
    actors_of,
    extract_genre_details,
    popularity,
    shares_of,
    with_updated_at,
)
from reelmart.models.lineage import ACTORS, DETAILS, POPULARITY, SCORES, SHARES, Model
from reelmart.models.stage import (
    Conversion,
    clean_details,
    clean_scores,
    usable_credits,
)
from reelmart.operators.merge import update_where
from reelmart.operators.skew import lookup_join
from reelmart.plans.layers import merge_facts, merge_into, stage_export
from reelmart.schemas import CREDIT_COLUMNS, TITLE_COLUMNS
from reelmart.sources.tables import DEFAULT_TIMES, Export, RunTimes, read_both_exports
from reelmart.storage.scratch import materialize_as_parquet
from reelmart.storage.warehouse import Transaction, Warehouse

RECENCY_WINDOW = timedelta(days=1)
KEY_CONFLICTS_TABLE = f"{POPULARITY.name}_key_conflicts"
_MERGE_METRICS = (
    "rows_before",
    "rejected_keys",
    "inserted",
    "updated",
    "changed",
    "untouched",
    "rows_after",
)


def run_fact_layer(
    warehouse: Warehouse, run_at: datetime, changed_only: bool = False
) -> DataFrame:
    """Merge the staging tables into all three fact tables and return the metrics for each merge."""
    with warehouse.transaction() as tx:
        counts_by_table = merge_facts(
            tx, run_at, set_aside_repeats=True, changed_only=changed_only
        )
    rows = [
        (name, *[getattr(counts, metric) for metric in _MERGE_METRICS])
        for name, counts in counts_by_table.items()
    ]
    schema = ", ".join(
        ["table_name string", *[f"{metric} bigint" for metric in _MERGE_METRICS]]
    )
    return create_small_df(warehouse.spark, rows, schema)


def merge_changed_popularity(tx: Transaction, run_at: datetime) -> int:
    """Upsert only new or changed staged titles and return their count."""
    counts = merge_facts(
        tx, run_at, [POPULARITY], set_aside_repeats=True, changed_only=True
    )[POPULARITY.name]
    return counts.inserted + counts.changed


def merge_recent(
    tx: Transaction,
    model: Model,
    source: DataFrame,
    run_at: datetime,
    lookback: timedelta = RECENCY_WINDOW,
) -> None:
    """Update only the fact rows last updated less than ``lookback`` before the run.

    New keys are never inserted, and a key that misses one run stays stale permanently.
    """
    is_recent = F.col("updated_at") > run_at - lookback
    tx.replace(
        model.name, update_where(tx.read(model.name), source, model.key, is_recent)
    )


def build_actors_with_load_time(export: Export) -> DataFrame:
    """Build the actors fact with ``updated_at`` set to the latest credit load time per genre and actor."""
    credits = (
        usable_credits(export.credits)
        .groupBy(*CREDIT_COLUMNS)
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    return actor_appearances(
        extract_genre_details(export.titles),
        credits,
        F.max("loaded_at").alias("updated_at"),
    )


def count_rows_per_id(titles: DataFrame) -> DataFrame:
    """Count each id's ``raw_rows`` and the ``source_rows`` they would produce for the popularity fact."""
    counts = [
        F.count("*").alias("raw_rows"),
        (F.count("*") * F.count("title")).alias("source_rows"),
    ]
    return titles.where(F.isnotnull("id")).groupBy("id").agg(*counts)


def find_key_conflicts(titles: DataFrame, target: DataFrame) -> DataFrame:
    """Return the duplicate ids that block a popularity merge, with diagnostics for resolving them."""
    # Find the few duplicate ids first so that only their full rows are shuffled.
    duplicate_ids = materialize_as_parquet(
        count_rows_per_id(titles).where(F.col("source_rows") > 1)
    )
    distinct_rows = titles.select(*TITLE_COLUMNS).join(duplicate_ids, "id").distinct()
    conflicts = distinct_rows.groupBy(duplicate_ids.columns).agg(
        F.count("*").alias("versions")
    )
    existing_ids = target.join(duplicate_ids, "id", "left_semi").select(
        "id", F.lit(True).alias("in_target")
    )
    return conflicts.join(existing_ids, "id", "left").fillna({"in_target": False})


def _build_popularity_from_raw(
    titles: DataFrame, run_at: datetime, convert: Conversion = require_number
) -> DataFrame:
    return with_updated_at(
        popularity(
            clean_details(titles, run_at, convert), clean_scores(titles, convert)
        ),
        run_at,
    )


def merge_unless_conflicting(warehouse: Warehouse, export: Export) -> DataFrame:
    """Merge an export into the popularity fact only if no ids conflict, and return any conflicts.

    As with every popularity merge, an invalid numeric value raises an error.
    """
    with conversion_errors(), warehouse.transaction() as tx:
        if not tx.replace(
            KEY_CONFLICTS_TABLE,
            find_key_conflicts(export.titles, tx.read(POPULARITY.name)),
        ).rows:
            merge_into(
                tx, POPULARITY, _build_popularity_from_raw(export.titles, export.run_at)
            )
    return tx.read(KEY_CONFLICTS_TABLE)


def popularity_fact_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Merge yesterday's and then today's titles into the stored popularity fact, and return it.

    One row per id, timestamped with the last run that delivered it, whether or not it changed. Ids
    duplicated within an export are quarantined in ``popularity_fact_rejected``. Both quarantined ids
    and ids missing from the export keep their existing rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for export in read_both_exports(spark, data_dir, times):
        with warehouse.transaction() as tx:
            stage_export(tx, export, [DETAILS, SCORES])
            merge_facts(tx, export.run_at, [POPULARITY], set_aside_repeats=True)
    return warehouse.read(POPULARITY.name)


def popularity_changed_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Like :func:`popularity_fact_merge`, but write only the titles that are new or have changed.

    Values are compared after cleaning, so formatting differences in numbers or lists are ignored.
    ``updated_at`` therefore records when a title last changed, and a run with few changes writes few rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for export in read_both_exports(spark, data_dir, times):
        with warehouse.transaction() as tx:
            stage_export(tx, export, [DETAILS, SCORES])
            merge_changed_popularity(tx, export.run_at)
    return warehouse.read(POPULARITY.name)


def actors_dominating_fact_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Merge yesterday's and then today's appearances into the stored actors fact, and return it.

    One row per genre and actor. A new count replaces the stored one rather than adding to it; a pair
    missing from today's export keeps yesterday's count and timestamp.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for export in read_both_exports(spark, data_dir, times):
        with warehouse.transaction() as tx:
            merge_into(tx, ACTORS, actors_of(export))
    return warehouse.read(ACTORS.name)


def content_type_share_fact_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Merge yesterday's and then today's shares into the stored share fact, and return it.

    One row per genre. A genre missing from today's export keeps yesterday's metrics and timestamp.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for export in read_both_exports(spark, data_dir, times):
        with warehouse.transaction() as tx:
            merge_into(tx, SHARES, shares_of(export))
    return warehouse.read(SHARES.name)


def fact_layer_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Run the staging and fact layers for yesterday and today, and return today's merge metrics.

    One row per fact, counting the keys that were inserted, updated (and how many of those changed),
    untouched, or rejected as duplicates. The three facts are published in a single transaction.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for export in read_both_exports(spark, data_dir, times):
        with warehouse.transaction() as tx:
            stage_export(tx, export)
        report = run_fact_layer(warehouse, export.run_at)
    return report


def actors_recent_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Merge today's counts into yesterday's actors fact, updating only rows less than a day old.

    Each row's initial ``updated_at`` is the load time of its latest raw credit. The recency filter limits
    the rows updated, but lets the fact drift from the catalogue; ``actors_affected_refresh`` avoids this.
    """
    prior, current = read_both_exports(spark, data_dir, times)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store(ACTORS.name, build_actors_with_load_time(prior))
    with warehouse.transaction() as tx:
        merge_recent(tx, ACTORS, actors_of(current), current.run_at)
    return tx.read(ACTORS.name)


def merge_key_guard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Try to merge today's export into yesterday's popularity fact, and return any conflicting ids.

    One row per duplicate id: its raw row count, the number of fact rows it would produce, its distinct
    ``versions`` (1 for exact duplicates) and whether it already exists in the fact. Any conflict leaves
    the stored fact unchanged; an empty result means the merge was applied.
    """
    prior, current = read_both_exports(spark, data_dir, times)
    duplicate_ids = count_rows_per_id(prior.titles).where(F.col("raw_rows") > 1)
    unique_titles = lookup_join(prior.titles, duplicate_ids, ["id"], "left_anti")
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store(
        POPULARITY.name,
        _build_popularity_from_raw(unique_titles, prior.run_at, to_number),
    )
    return merge_unless_conflicting(warehouse, current)
