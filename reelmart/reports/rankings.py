"""Actor and title rankings. A genre or type is far too large for one task, so none is sorted in a single partition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.functions.numbers import to_double, to_integer
from reelmart.models.facts import actors_of
from reelmart.models.views import (
    filter_movies_and_shows,
    explode_genres,
    parse_valid_score,
)
from reelmart.operators.ordered import count_ranks, value_ranks
from reelmart.operators.skew import lookup_join
from reelmart.sources.tables import read_both_exports, read_current_export, read_table
from reelmart.storage.scratch import checkpoint

TOP_N = 10


def rank_actors(appearances: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Add each actor's rank and share within the genre to the actors fact, optionally limited to ``max_rank``.

    Ranks are computed over each genre's distinct counts and then joined back.
    """
    ranks = count_ranks(appearances, ["genre"], "total_performances")
    if max_rank is not None:
        ranks = ranks.where(F.col("rank") <= max_rank)
    return lookup_join(appearances, ranks, ["genre", "total_performances"]).select(
        "genre",
        "actor_name",
        "total_performances",
        F.col("rank").alias("genre_rank"),
        (F.col("total_performances") / F.col("total")).alias("genre_share"),
    )


def top_rated_titles(titles: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the ``top_n`` titles per genre and type by score, then votes, deduplicating each ID to its top row."""
    metric_columns = [
        parse_valid_score("imdb_score").alias("imdb_score"),
        to_integer("imdb_votes", "bigint").alias("imdb_votes"),
    ]
    rated = explode_genres(
        filter_movies_and_shows(titles), "type", "id", "title", *metric_columns
    ).where(F.isnotnull("imdb_score"))
    # Bitwise NOT reverses the sort order of votes without the overflow risk of negation.
    sort_key = F.struct(
        -F.col("imdb_score"),
        F.isnull("imdb_votes"),
        F.bitwise_not("imdb_votes"),
        "title",
    )
    best_row = F.min_by(F.struct("title", "imdb_score", "imdb_votes"), sort_key)
    deduplicated = rated.groupBy("genre", "type", "id").agg(best_row.alias("row"))

    # Filtering on the row number lets each task keep only its local top N before the shuffle.
    rank_window = Window.partitionBy("genre", "type").orderBy(
        F.desc("row.imdb_score"), F.desc("row.imdb_votes"), "id"
    )
    top_titles = deduplicated.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= top_n)
    return top_titles.select("genre", "type", "place", "id", "row.*")


def popularity_rank_changes(old_titles: DataFrame, new_titles: DataFrame) -> DataFrame:
    """Return each title's popularity and rank within its type in both exports, along with its change in rank."""
    titles_by_side = {"old": old_titles, "new": new_titles}
    combined = union_all(
        filter_movies_and_shows(titles).withColumn("side", F.lit(side))
        for side, titles in titles_by_side.items()
    )
    max_popularity = F.max(to_double("tmdb_popularity")).alias("popularity")
    popularity = checkpoint(
        combined.groupBy("side", "type", "id").agg(max_popularity).dropna()
    )
    ranked = lookup_join(
        popularity,
        value_ranks(popularity, ["side", "type"], "popularity"),
        ["side", "type", "popularity"],
    )
    pivot_columns = [
        F.max(F.when(F.col("side") == side, F.col(metric))).alias(f"{side}_{metric}")
        for metric in ("popularity", "rank")
        for side in titles_by_side
    ]
    return (
        ranked.groupBy("type", "id")
        .agg(*pivot_columns)
        .withColumn("places_gained", F.expr("old_rank - new_rank"))
    )


def actor_rank_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all of today's actors within each genre by appearances, with their share of the genre total.

    Actors with equal counts share a rank, leaving a gap before the next rank.
    """
    return rank_actors(actors_of(read_current_export(spark, data_dir)))


def top_actors_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actors ranked in the top ten of each of today's genres, including ties."""
    return rank_actors(actors_of(read_current_export(spark, data_dir)), TOP_N).drop(
        "genre_share"
    )


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List today's ten top-rated movies and ten top-rated shows in each genre.

    Score ties are broken by votes and then by ID, so ``place`` runs from 1 to 10 without duplicates.
    """
    return top_rated_titles(read_table(spark, data_dir, "titles_raw"))


def popularity_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which movies and shows rose or fell in popularity since yesterday.

    Returns one row per title, with its popularity and its rank within its type on both days. A day's
    metrics, and ``places_gained``, are null if the title has no popularity value on that day.
    """
    prior, current = read_both_exports(spark, data_dir)
    return popularity_rank_changes(prior.titles, current.titles)
