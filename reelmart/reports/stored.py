"""Read-only reports that query a warehouse's stored fact tables without rebuilding them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.frames import create_small_df
from reelmart.functions.numbers import null_if_out_of_range
from reelmart.functions.text import split_list
from reelmart.models.lineage import ACTORS, FACT_MODELS, POPULARITY, SHARES
from reelmart.plans.daily import backfill_and_snapshot
from reelmart.plans.report import get_environment_warehouse
from reelmart.reports.rankings import TOP_N, rank_actors
from reelmart.schemas import SCORE_RANGE
from reelmart.storage.warehouse import Snapshot

_OVERVIEW_SCHEMA = (
    "genre string, total_content bigint, movie_pct double, show_pct double, actors bigint, performances bigint, "
    "top_actors string, rated_titles bigint, mean_imdb_score double, most_popular_id string"
)


def _top_actors_by_genre(appearances: DataFrame) -> DataFrame:
    # Filtering on the row number lets each task keep only its local top N before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("genre").orderBy(F.desc("total_performances"), "actor_name")
    )
    top_actors = (
        appearances.withColumn("place", row_number)
        .where(F.col("place") <= TOP_N)
        .groupBy("genre")
    )
    ranked_names = F.sort_array(F.collect_list(F.struct("place", "actor_name")))[
        "actor_name"
    ]
    return top_actors.agg(F.array_join(ranked_names, "|").alias("top_actors"))


def _title_stats_by_genre(popularity: DataFrame) -> DataFrame:
    score = null_if_out_of_range(F.col("imdb_score"), SCORE_RANGE)
    popularity_sort_key = F.when(
        F.isnotnull("tmdb_popularity"), F.struct(-F.col("tmdb_popularity"), "id")
    )
    title_genres = popularity.withColumn(
        "genre", F.explode(F.array_distinct(split_list("genres")))
    )
    return title_genres.groupBy("genre").agg(
        F.count(score).alias("rated_titles"),
        F.avg(score).alias("mean_imdb_score"),
        F.min(popularity_sort_key)["id"].alias("most_popular_id"),
    )


def genre_overview(snapshot: Snapshot) -> DataFrame:
    """Return metrics from all three facts for each genre in the shares or actors fact; empty before the first merge."""
    if not any(fact.name in snapshot for fact in FACT_MODELS):
        return create_small_df(snapshot.spark, [], _OVERVIEW_SCHEMA)
    shares = snapshot.read(SHARES.name).select(
        "genre", "total_content", "movie_pct", "show_pct"
    )
    appearances = snapshot.read(ACTORS.name)
    actor_stats = appearances.groupBy("genre").agg(
        F.count("*").alias("actors"), F.sum(ACTORS.measure).alias("performances")
    )
    return (
        shares.join(
            actor_stats.join(_top_actors_by_genre(appearances), "genre"),
            "genre",
            "full",
        )
        .join(_title_stats_by_genre(snapshot.read(POPULARITY.name)), "genre", "left")
        .fillna(0, ["actors", "performances", "rated_titles"])
    )


REPORTS = {
    "genres": genre_overview,
    "actor_ranks": lambda snapshot: rank_actors(snapshot.read(ACTORS.name)),
    "top_actors": lambda snapshot: rank_actors(snapshot.read(ACTORS.name), TOP_N),
}


def run_warehouse_report(
    spark: SparkSession, report_name: str, warehouse_dir: str, env: str = "dev"
) -> DataFrame:
    """Run one of the ``REPORTS`` against an environment's existing warehouse."""
    return REPORTS[report_name](
        get_environment_warehouse(spark, warehouse_dir, env).snapshot()
    )


def warehouse_genre_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    env: str = "dev",
) -> DataFrame:
    """Backfill a warehouse from the archive, then report on each genre using only the stored facts.

    Returns one row per genre: movie and show shares, actor and performance counts, the top ten actors,
    the number of rated titles, their mean score and the most popular title. Rows missing from later
    exports are still counted because the fact tables retain them.
    """
    return genre_overview(backfill_and_snapshot(spark, data_dir, warehouse_dir, env))
