"""Incrementally refresh the aggregate facts from the changes between two exports, including deletes.

Unlike a merge, a refresh matches the result of a full rebuild while writing only the affected
keys. :func:`find_stale_rows` returns the obsolete rows that a merge would retain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.functions.text import normalize_name
from reelmart.incremental.merges import count_rows_per_id
from reelmart.models.facts import (
    actors_of,
    extract_genre_details,
    genre_parts,
    shares_of,
    with_updated_at,
    type_totals,
    genre_parts_with_type,
    with_percentages,
)
from reelmart.models.lineage import ACTORS, POPULARITY, SHARES, Model
from reelmart.models.stage import named_titles, get_acting_credits
from reelmart.operators.merge import checksums, compare_row_counts, find_changed_keys
from reelmart.operators.skew import find_hot_keys, lookup_join
from reelmart.schemas import ACTOR, CREDIT_COLUMNS
from reelmart.session import run_concurrently
from reelmart.sources.tables import DEFAULT_TIMES, Export, RunTimes, read_both_exports
from reelmart.storage.scratch import materialize_as_parquet
from reelmart.storage.warehouse import TOMBSTONE_COLUMN, Transaction, Warehouse

SOURCE_CHECKSUMS_TABLE = f"{ACTORS.name}_checksums"
LARGE_CASTS_TABLE = f"{ACTORS.name}_large_casts"
# Checksum each cast in buckets by name, and split large casts into slices, so a changed credit reprocesses few others.
CHECKSUM_BUCKETS = 16
CREDITS_PER_SLICE = 64
# Sentinel slice for title rows; a change to these invalidates every slice of the title.
_ALL_SLICES = -1


def refresh_shares(tx: Transaction, old: Export, new: Export) -> None:
    """Refresh the share fact from ``old`` to ``new``, writing only the genres whose titles changed."""
    row_counts = compare_row_counts(
        *[
            genre_parts_with_type(extract_genre_details(export.titles), "id")
            for export in (old, new)
        ]
    )
    is_affected = F.bool_or(F.col("old_rows") != F.col("new_rows")).alias("affected")
    totals = (
        row_counts.groupBy("genre")
        .agg(*type_totals(F.col("new_rows")), is_affected)
        .where("affected")
        .drop("affected")
    )
    changes = with_updated_at(with_percentages(totals), new.run_at).withColumn(
        TOMBSTONE_COLUMN, F.col("total_content") == 0
    )
    tx.patch(SHARES.name, changes, SHARES.key)


def _bucket_acting_credits(credits: DataFrame, large_casts: DataFrame) -> DataFrame:
    """Assign each raw acting credit a ``slice`` and bucket (``lane``) within its title by hashing the normalized name."""
    acting_credits = credits.where(F.isnotnull("id") & (F.col("role") == ACTOR)).join(
        F.broadcast(large_casts), "id", "left"
    )
    bucket_index = F.pmod(
        F.xxhash64(normalize_name("name")),
        F.coalesce("_slices", F.lit(1)).cast("bigint") * CHECKSUM_BUCKETS,
    )
    bucketed = acting_credits.withColumn("place", bucket_index)
    return bucketed.selectExpr(
        *CREDIT_COLUMNS,
        f"place DIV {CHECKSUM_BUCKETS} AS slice",
        f"int(place % {CHECKSUM_BUCKETS}) AS lane",
    )


def _compute_source_checksums(export: Export, large_casts: DataFrame) -> DataFrame:
    """Checksum the actors fact's raw inputs. Cleaning is skipped, as a false positive only costs an extra comparison."""
    genres = named_titles(export.titles).selectExpr(
        "id", f"{_ALL_SLICES} AS slice", "0 AS lane", "genres"
    )
    acting_credits = _bucket_acting_credits(export.credits, large_casts).drop("role")
    return checksums(
        union_all([genres, acting_credits]), ["id", "slice"], CHECKSUM_BUCKETS
    )


def save_source_state(tx: Transaction, export: Export) -> None:
    """Save an export's change detection state for :func:`refresh_actors`. Call this whenever the fact is rebuilt."""
    tx.replace(
        LARGE_CASTS_TABLE, find_hot_keys(export.credits, ["id"], CREDITS_PER_SLICE)
    )
    tx.replace(
        SOURCE_CHECKSUMS_TABLE,
        _compute_source_checksums(export, tx.read(LARGE_CASTS_TABLE)),
    )


def compute_appearance_deltas(
    old: Export, new: Export, changed_keys: DataFrame, large_casts: DataFrame
) -> DataFrame:
    """Return the net ``change``, possibly 0, for each genre and actor where any title's contribution changed.

    Only rows from the titles and buckets in ``changed_keys`` are cleaned and shuffled.
    """
    changed_titles = changed_keys.where(F.col("slice") == _ALL_SLICES).join(
        F.broadcast(large_casts), "id", "left"
    )
    invalidated_slices = changed_titles.selectExpr(
        "id", "explode(sequence(0, coalesce(_slices, 1) - 1))", "-1L"
    )
    changed_slices = materialize_as_parquet(changed_keys.union(invalidated_slices))

    def get_affected_genres(export: Export) -> DataFrame:
        return genre_parts(
            extract_genre_details(
                export.titles.join(changed_slices, "id", "left_semi")
            ),
            "id",
        )

    def get_affected_credits(export: Export) -> DataFrame:
        join_condition = F.expr(
            "id = changed_id AND slice = changed_slice AND bit_get(lanes, lane) = 1"
        )
        bucket_masks = changed_slices.toDF("changed_id", "changed_slice", "lanes")
        return get_acting_credits(
            _bucket_acting_credits(export.credits, large_casts).join(
                bucket_masks, join_condition, "left_semi"
            )
        )

    genre_counts = compare_row_counts(
        get_affected_genres(old), get_affected_genres(new)
    )
    credit_counts = compare_row_counts(
        get_affected_credits(old), get_affected_credits(new)
    )
    role_counts = credit_counts.groupBy("id", F.col("name").alias("actor_name")).agg(
        F.count_if(F.col("old_rows") > 0).alias("old_parts"),
        F.count_if(F.col("new_rows") > 0).alias("new_parts"),
    )
    delta = F.col("new_rows") * F.col("new_parts") - F.col("old_rows") * F.col(
        "old_parts"
    )
    contributions = lookup_join(role_counts, genre_counts, ["id"]).where(delta != 0)
    return contributions.groupBy(*ACTORS.key).agg(F.sum(delta).alias("change"))


def refresh_actors(tx: Transaction, old: Export, new: Export) -> None:
    """Refresh the actors fact from ``old`` to ``new`` by applying each affected genre-actor pair's delta.

    The new export's checksums are compared with the stored ones and then replace them, which makes
    the refresh idempotent.
    """
    if SOURCE_CHECKSUMS_TABLE not in tx:
        save_source_state(tx, old)
    large_casts = tx.read(LARGE_CASTS_TABLE)
    old_checksums = tx.read(SOURCE_CHECKSUMS_TABLE)
    tx.replace(SOURCE_CHECKSUMS_TABLE, _compute_source_checksums(new, large_casts))
    changed_keys = find_changed_keys(old_checksums, tx.read(SOURCE_CHECKSUMS_TABLE))
    deltas = materialize_as_parquet(
        compute_appearance_deltas(old, new, changed_keys, large_casts)
    )
    affected = deltas.join(
        tx.read(ACTORS.name, deltas.select(*ACTORS.key)), list(ACTORS.key), "left"
    )
    pending = affected.where(
        F.isnull("updated_at") | (F.col("updated_at") < new.run_at)
    )
    total = F.coalesce("total_performances", F.lit(0)) + F.col("change")
    changes = pending.select(
        *ACTORS.key,
        total.alias("total_performances"),
        (total <= 0).alias(TOMBSTONE_COLUMN),
    )
    tx.patch(ACTORS.name, with_updated_at(changes, new.run_at), ACTORS.key)


def find_stale_rows(old: Export, new: Export) -> DataFrame:
    """Return the keys missing from ``new`` that remain in each fact after merging ``new`` over ``old``."""

    def find_stale_keys(
        fact: Model,
        stored: DataFrame,
        rebuilt: DataFrame,
        key_expr: str,
        count_column: str,
    ) -> DataFrame:
        stale = stored.join(rebuilt, list(fact.key), "left_anti")
        return stale.selectExpr(
            f"'{fact.name}' AS table_name",
            f"{key_expr} AS fact_key",
            f"{count_column} AS stale_count",
        )

    merged_ids = count_rows_per_id(old.titles).where(F.col("source_rows") == 1)
    return union_all(
        [
            find_stale_keys(
                POPULARITY,
                merged_ids,
                named_titles(new.titles).select("id").distinct(),
                "id",
                "source_rows",
            ),
            find_stale_keys(
                ACTORS,
                actors_of(old),
                actors_of(new),
                "genre || '|' || actor_name",
                "total_performances",
            ),
            find_stale_keys(
                SHARES, shares_of(old), shares_of(new), "genre", "total_content"
            ),
        ]
    )


def share_affected_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Store yesterday's share fact and refresh only the genres whose titles changed today.

    The metrics match a full rebuild, and genres with no remaining titles are deleted. Only the affected
    genres get today's ``updated_at``.
    """
    prior, current = read_both_exports(spark, data_dir, times)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.store(SHARES.name, shares_of(prior))
    with warehouse.transaction() as tx:
        refresh_shares(tx, prior, current)
    return tx.read(SHARES.name)


def actors_affected_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    times: RunTimes = DEFAULT_TIMES,
) -> DataFrame:
    """Store yesterday's actors fact and refresh only the genre-actor pairs affected by today's changes.

    A pair is affected if a change to any title's genres or cast alters that title's contribution to it.
    The counts match a full rebuild, and pairs whose count drops to zero are deleted. Only the
    affected pairs get today's ``updated_at``.
    """
    prior, current = read_both_exports(spark, data_dir, times)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as tx:
        run_concurrently(
            spark,
            lambda: tx.replace(ACTORS.name, actors_of(prior)),
            lambda: save_source_state(tx, prior),
        )
    with warehouse.transaction() as tx:
        refresh_actors(tx, prior, current)
    return tx.read(ACTORS.name)


def stale_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's fact rows that today's merges retain but a full rebuild would drop.

    Merges never delete, so stale rows accumulate; use this report to decide when a full refresh is due.
    Each row has the fact name, the key as a string, and the stale title or performance count.
    """
    return find_stale_rows(*read_both_exports(spark, data_dir))
