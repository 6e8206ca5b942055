"""The stage layer: cleans raw string columns and casts them to their target types.

A non-numeric value fails the job that evaluates its column. Pass ``convert=to_number`` to get
null instead.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.numbers import require_number
from reelmart.functions.text import blank_to_null, clean_list, normalize_name
from reelmart.schemas import ACTOR, CREDIT_COLUMNS, ROLES

Conversion = Callable[[str, str], Column]

# Target data types for each model's raw numeric columns.
DETAIL_NUMERIC_TYPES = {"release_year": "int", "runtime": "int", "seasons": "int"}
SCORE_NUMERIC_TYPES = {
    "imdb_score": "double",
    "imdb_votes": "bigint",
    "tmdb_popularity": "double",
    "tmdb_score": "double",
}


def named_titles(titles: DataFrame) -> DataFrame:
    """Filter raw titles to rows with a non-null id and title."""
    return titles.where(F.isnotnull("id") & F.isnotnull("title"))


def detail_columns(convert: Conversion = require_number) -> list[Column | str]:
    """Return the column expressions that clean a raw title's descriptive fields."""
    numeric_columns = {
        column: convert(column, data_type)
        for column, data_type in DETAIL_NUMERIC_TYPES.items()
    }
    return [
        "id",
        "title",
        "type",
        "description",
        numeric_columns["release_year"].alias("release_year"),
        blank_to_null("age_certification").alias("age_certification"),
        numeric_columns["runtime"].alias("runtime_minutes"),
        clean_list("genres").alias("genres"),
        clean_list("production_countries").alias("production_countries"),
        numeric_columns["seasons"].alias("seasons"),
    ]


def clean_details(
    titles: DataFrame, run_at: datetime, convert: Conversion = require_number
) -> DataFrame:
    """Clean title details and add the run timestamp. Duplicate ids are kept so that tests can detect them."""
    return named_titles(titles).select(
        *detail_columns(convert), F.lit(run_at).alias("loaded_at")
    )


def clean_scores(titles: DataFrame, convert: Conversion = require_number) -> DataFrame:
    """Clean title scores and votes. Missing scores stay null so that they do not bias averages."""
    numeric_columns = [
        convert(column, data_type).alias(column)
        for column, data_type in SCORE_NUMERIC_TYPES.items()
    ]
    return titles.where(F.isnotnull("id")).select(
        "id", F.nullif("imdb_id", F.lit("")).alias("imdb_id"), *numeric_columns
    )


def usable_credits(credits: DataFrame) -> DataFrame:
    """Filter to valid actor and director credits and normalise names, keeping duplicates and other columns.

    The raw role must match exactly, so lowercase ``actor`` is filtered out.
    """
    is_valid = F.isnotnull("id") & F.isnotnull("name") & F.col("role").isin(*ROLES)
    return credits.where(is_valid).withColumn("name", normalize_name("name"))


def clean_credits(credits: DataFrame) -> DataFrame:
    """Deduplicate valid credits. An actor who plays two characters in a title keeps both credits."""
    return usable_credits(credits).select(*CREDIT_COLUMNS).distinct()


def get_acting_credits(credits: DataFrame) -> DataFrame:
    """Return the title id, name and character of every valid acting credit, keeping duplicates."""
    return (
        usable_credits(credits)
        .where(F.col("role") == ACTOR)
        .select("id", "name", "character")
    )


def clean_acting_credits(credits: DataFrame) -> DataFrame:
    """Return the actor rows of :func:`clean_credits`. The constant role is added last to avoid shuffling it."""
    return get_acting_credits(credits).distinct().withColumn("role", F.lit(ACTOR))
