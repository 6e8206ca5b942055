"""Catalogue metrics aggregated by genre, country, year and director."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.numbers import to_double, to_integer
from reelmart.functions.text import blank_to_null
from reelmart.models.facts import with_percentages
from reelmart.models.stage import named_titles
from reelmart.models.views import (
    filter_movies_and_shows,
    explode_list_column,
    explode_genres,
    parse_valid_score,
    parse_valid_year,
    get_person_title_edges,
)
from reelmart.operators.skew import lookup_join
from reelmart.schemas import DIRECTOR, MOVIE, SHOW
from reelmart.sources.tables import read_table


def shares_by_country(titles: DataFrame) -> DataFrame:
    """Compute movie and show shares per country and genre by distinct id. Co-productions count fully in each country."""
    typed_titles = named_titles(titles).where(F.isnotnull("type"))
    title_genres = explode_genres(typed_titles, "id", "type", "production_countries")
    country_genres = explode_list_column(
        title_genres, "production_countries", "country", "genre", "id", "type"
    )
    type_flags = country_genres.groupBy("country", "genre", "id").agg(
        F.bool_or(F.col("type") == MOVIE).alias("movie"),
        F.bool_or(F.col("type") == SHOW).alias("show"),
    )
    totals = type_flags.groupBy("country", "genre").agg(
        F.count_if("movie").alias("total_movies"),
        F.count_if("show").alias("total_shows"),
        F.count("*").alias("total_content"),
    )
    return with_percentages(totals)


def score_summary(titles: DataFrame) -> DataFrame:
    """Compute mean IMDb and TMDB scores and their mean absolute difference per genre and type, ignoring nulls."""
    parsed_columns = [
        parse_valid_score("imdb_score").alias("imdb"),
        parse_valid_score("tmdb_score").alias("tmdb"),
        to_double("imdb_votes").alias("votes"),
    ]
    imdb, tmdb = F.col("imdb"), F.col("tmdb")
    weight = F.when(imdb.isNotNull() & (F.col("votes") > 0), F.col("votes"))
    return (
        explode_genres(filter_movies_and_shows(titles), "type", *parsed_columns)
        .groupBy("genre", "type")
        .agg(
            F.count("*").alias("titles"),
            F.count(imdb).alias("imdb_rated"),
            F.count(tmdb).alias("tmdb_rated"),
            F.avg(imdb).alias("imdb_mean"),
            F.avg(tmdb).alias("tmdb_mean"),
            (F.sum(imdb * weight) / F.sum(weight)).alias("vote_weighted_mean"),
            F.avg(F.abs(imdb - tmdb)).alias("mean_abs_gap"),
        )
    )


def yearly_trend(titles: DataFrame) -> DataFrame:
    """Compute title count, share of the year, year-over-year change and running total per genre and release year."""
    dated_titles = (
        named_titles(titles)
        .withColumn("release_year", parse_valid_year())
        .dropna(subset="release_year")
    )
    year_totals = dated_titles.groupBy("release_year").agg(
        F.count_distinct("id").alias("year_titles")
    )
    title_genres = explode_genres(dated_titles, "id", "release_year")
    counts = title_genres.groupBy("genre", "release_year").agg(
        F.count_distinct("id").alias("titles")
    )

    # The valid year range bounds the size of both the broadcast table and each window partition.
    genre_window = Window.partitionBy("genre").orderBy("release_year")
    prior_year_count = F.coalesce(
        F.sum("titles").over(genre_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return counts.join(F.broadcast(year_totals), "release_year").select(
        "genre",
        "release_year",
        "titles",
        (F.col("titles") / F.col("year_titles")).alias("year_share"),
        (F.col("titles") - prior_year_count).alias("change_on_year"),
        F.sum("titles").over(genre_window).alias("running_titles"),
    )


def rollup(titles: DataFrame) -> DataFrame:
    """Roll up title count, mean runtime and mean score by type, certification and decade.

    ``depth`` identifies the subtotal level.
    """
    year = parse_valid_year()
    # Values that overflow bigint have no fractional part, so the double fallback needs no rounding.
    minutes = F.coalesce(
        to_integer("runtime", "bigint").cast("double"), to_double("runtime")
    )
    parsed_titles = named_titles(titles).select(
        "type",
        blank_to_null("age_certification").alias("age_certification"),
        (F.floor(year / 10) * 10).cast("int").alias("decade"),
        minutes.alias("minutes"),
        parse_valid_score("imdb_score").alias("score"),
    )
    group_columns = ["type", "age_certification", "decade"]
    totals = parsed_titles.rollup(*group_columns).agg(
        (len(group_columns) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("titles"),
        F.avg(F.when(F.col("minutes") > 0, F.col("minutes"))).alias("mean_runtime"),
        F.avg("score").alias("mean_imdb_score"),
    )
    return totals.select(
        "depth", *group_columns, "titles", "mean_runtime", "mean_imdb_score"
    )


def director_ratings(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Compute each director's mean score per genre and its ratio to the overall genre mean."""
    valid_titles = named_titles(titles)
    scores = valid_titles.groupBy("id").agg(
        F.max(parse_valid_score("imdb_score")).alias("score")
    )
    title_genre_scores = lookup_join(
        explode_genres(valid_titles, "id").distinct(), scores, ["id"]
    )
    genre_means = title_genre_scores.groupBy("genre").agg(
        F.avg("score").alias("genre_mean")
    )

    director_titles = lookup_join(
        get_person_title_edges(credits, DIRECTOR), title_genre_scores, ["id"]
    )
    ratings = director_titles.groupBy(
        "genre", F.col("name").alias("director_name")
    ).agg(
        F.count("*").alias("titles"),
        F.count("score").alias("rated_titles"),
        F.avg("score").alias("mean_score"),
    )
    with_genre_means = lookup_join(ratings, genre_means, ["genre"])
    return with_genre_means.select(
        *ratings.columns, F.try_divide("mean_score", "genre_mean").alias("genre_ratio")
    )


def country_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of movies and shows by production country and genre in the current export.

    Returns one row per country and genre, counting distinct ids. A co-production counts in full for
    each country.
    """
    return shares_by_country(read_table(spark, data_dir, "titles_raw"))


def genre_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movie and show ratings by genre in the current export, and the gap between IMDb and TMDB.

    Means include only scores from 0 to 10, so a missing score is never treated as zero.
    ``vote_weighted_mean`` weights each IMDb score by its vote count.
    """
    return score_summary(read_table(spark, data_dir, "titles_raw"))


def genre_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report title count trends by genre and release year in the current export.

    Returns one row per genre and year, with the distinct title count, its share of that year's titles,
    the change from the previous calendar year, and the running total.
    """
    return yearly_trend(read_table(spark, data_dir, "titles_raw"))


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current catalogue's title count, mean runtime and mean score by type, age certification and decade.

    ``depth`` is the number of columns a row is grouped by, with 0 for the grand total. It distinguishes
    a subtotal row from a group whose key is actually null.
    """
    return rollup(read_table(spark, data_dir, "titles_raw"))


def director_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each director's scores with the genre average in the current export.

    Returns one row per genre and director, with the title count and mean score. ``genre_ratio`` is that
    mean divided by the mean score of all titles in the genre.
    """
    return director_ratings(
        read_table(spark, data_dir, "titles_raw"),
        read_table(spark, data_dir, "credits_raw"),
    )
