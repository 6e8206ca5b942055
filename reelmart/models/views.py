"""Permissive views over the raw tables, shared by reports that must not fail on malformed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import to_double, to_integer, null_if_out_of_range
from reelmart.functions.text import (
    blank_to_null,
    clean_list,
    has_text,
    parse_distinct_entries,
)
from reelmart.models.stage import named_titles, usable_credits
from reelmart.schemas import CONTENT_TYPES, SCORE_RANGE, YEAR_RANGE


def parse_valid_score(column: str) -> Column:
    """Parse a rating score, returning null if it is non-numeric or out of range."""
    return null_if_out_of_range(to_double(column), SCORE_RANGE)


def parse_valid_year() -> Column:
    """Parse the release year, returning null if it is non-numeric or out of range."""
    return null_if_out_of_range(to_integer("release_year"), YEAR_RANGE)


def filter_movies_and_shows(titles: DataFrame) -> DataFrame:
    """Filter to movies and shows with a non-null id and title."""
    return named_titles(titles).where(F.col("type").isin(*CONTENT_TYPES))


def explode_list_column(
    titles: DataFrame, list_column: str, output_column: str, *columns: Column | str
) -> DataFrame:
    """Explode a raw list column's distinct, non-empty elements into ``output_column``, keeping the given columns."""
    # A plain explode would make Spark infer a size filter that parses each list two more times.
    parsed = titles.select(
        *columns, parse_distinct_entries(list_column).alias(output_column)
    )
    return parsed.withColumn(output_column, F.explode_outer(output_column)).where(
        F.isnotnull(output_column)
    )


def explode_genres(titles: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each raw title row into one row per distinct, non-empty ``genre``, keeping the given columns."""
    return explode_list_column(titles, "genres", "genre", *columns)


def filter_named_credits(credits: DataFrame, role: str | None = None) -> DataFrame:
    """Return valid credits with a non-blank name, optionally filtered by role."""
    named_credits = usable_credits(credits.where(has_text("name")))
    return named_credits.where(F.col("role") == role) if role else named_credits


def get_person_title_edges(credits: DataFrame, role: str | None = None) -> DataFrame:
    """Return the distinct pairs of person ``name`` and title ``id``."""
    return filter_named_credits(credits, role).select("name", "id").distinct()


def clean_title_feed(feed: DataFrame) -> DataFrame:
    """Clean the title feed rows that have an id and a title, casting scores to double or null if invalid."""
    return named_titles(feed).select(
        "id",
        "title",
        "type",
        clean_list("genres").alias("genres"),
        blank_to_null("age_certification").alias("age_certification"),
        *[
            to_double(column).alias(column)
            for column in ("imdb_score", "tmdb_popularity", "tmdb_score")
        ],
        "row_id",
        "exported_at",
        "loaded_at",
    )
