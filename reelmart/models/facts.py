"""The fact layer, computed from the stage tables.

Genre lists are not deduplicated: a repeated genre counts twice, and an empty list yields the genre ``''``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.frames import ROW_COUNT_COLUMN
from reelmart.functions.numbers import percent
from reelmart.functions.text import clean_list, split_list
from reelmart.models.stage import clean_acting_credits, named_titles
from reelmart.operators.merge import compare_row_counts
from reelmart.operators.skew import salted_join
from reelmart.schemas import ACTOR, MOVIE, SHOW
from reelmart.sources.tables import Export

# actor_name comes first because merges sort by this key, and a low-cardinality leading column slows the sort.
APPEARANCE_KEY = ("actor_name", "genre")
SHARE_TOTALS = ("total_movies", "total_shows", "total_content")

# A duplicate id fans out in the popularity join, so it needs much smaller salt buckets than a typical hot key.
DETAILS_PER_SLICE = 500
_POPULARITY_DETAILS = (
    "title",
    "type",
    "description",
    "release_year",
    "genres",
    "runtime_minutes",
    "age_certification",
)


def with_updated_at(df: DataFrame, run_at: datetime) -> DataFrame:
    """Add the run timestamp as ``updated_at``."""
    return df.withColumn("updated_at", F.lit(run_at))


def extract_genre_details(titles: DataFrame) -> DataFrame:
    """Derive the staged detail columns needed by the genre facts directly from raw titles."""
    return named_titles(titles).select(
        "id", "type", clean_list("genres").alias("genres")
    )


def genre_parts(details: DataFrame, *columns: str) -> DataFrame:
    """Explode each title row into one row per ``genre``, keeping the given columns."""
    return details.where(F.isnotnull("genres")).select(
        *columns, F.explode(split_list("genres")).alias("genre")
    )


def count_genre_listings(details: DataFrame) -> DataFrame:
    """Count listings per id and genre. Pre-aggregating avoids join fan-out from duplicate titles."""
    return (
        genre_parts(details, "id")
        .groupBy("id", "genre")
        .agg(F.count("*").alias("listings"))
    )


def popularity(details: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join title details to scores, keeping titles that have no scores.

    Both sides grow with the catalogue, so neither is broadcast. A downstream merge on id reuses the shuffle.
    """
    return details.select("id", *_POPULARITY_DETAILS).join(
        scores.hint("merge"), "id", "left"
    )


def spread_popularity(details: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute :func:`popularity` from stored stage tables, salting the join to spread duplicate ids across tasks."""
    # The scan position lets even exact duplicate rows be assigned different salts.
    indexed_details = details.select(
        "id", *_POPULARITY_DETAILS, F.monotonically_increasing_id().alias("_position")
    )
    return salted_join(indexed_details, scores, ["id"], "left", DETAILS_PER_SLICE).drop(
        "_position"
    )


def _count_staged_rows_per_id(details: DataFrame, scores: DataFrame) -> DataFrame:
    counts = compare_row_counts(details.select("id"), scores.select("id")).toDF(
        "id", "detail_rows", "score_rows"
    )
    return counts.withColumn(
        "source_rows", F.col("detail_rows") * F.greatest("score_rows", F.lit(1))
    )


def uneven_title_ids(details: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ids that do not occur exactly once in each stage table, with their ``detail_rows`` and ``score_rows``."""
    return _count_staged_rows_per_id(details, scores).where(
        "detail_rows <> 1 OR score_rows <> 1"
    )


def prepare_popularity_inputs(
    details: DataFrame, scores: DataFrame, uneven_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the unjoined inputs of :func:`popularity`, with each row's join multiplicity in ``ROW_COUNT_COLUMN``.

    ``uneven_ids`` is the output of :func:`uneven_title_ids`, which is small unless the export is corrupt.
    """

    def with_row_count(df: DataFrame, count_expr: str) -> DataFrame:
        return df.join(
            uneven_ids.selectExpr("id", f"{count_expr} AS {ROW_COUNT_COLUMN}"),
            "id",
            "left",
        ).fillna({ROW_COUNT_COLUMN: 1})

    weighted_details = with_row_count(
        details.select("id", *_POPULARITY_DETAILS), "greatest(score_rows, 1)"
    )
    return weighted_details, with_row_count(scores, "detail_rows").where(
        F.col(ROW_COUNT_COLUMN) > 0
    )


def popularity_keys(details: DataFrame, scores: DataFrame) -> DataFrame:
    """Count the ``source_rows`` per ``id`` of :func:`popularity` without running the potentially quadratic join."""
    return (
        _count_staged_rows_per_id(details, scores)
        .where("source_rows > 0")
        .select("id", "source_rows")
    )


def find_duplicate_title_ids(details: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ids duplicated in either stage table, with the ``source_rows`` that :func:`popularity` would produce."""
    duplicates = _count_staged_rows_per_id(details, scores).where(
        "greatest(detail_rows, score_rows) > 1"
    )
    return duplicates.select("id", "source_rows")


def title_countries(details: DataFrame) -> DataFrame:
    """Explode each title row into one row per non-empty production ``country``, keeping duplicates."""
    return details.select(
        "id", F.explode(split_list("production_countries")).alias("country")
    ).where("country <> ''")


def performances(details: DataFrame, credits: DataFrame) -> DataFrame:
    """Join each acting credit to the genres of its title.

    The sort-merge hint shuffles both sides, so adaptive execution can split partitions skewed by a large cast.
    Without it, the planner would estimate the credits from their compressed size and broadcast them.
    """
    acting_credits = credits.where(F.col("role") == ACTOR).withColumnRenamed(
        "name", "actor_name"
    )
    return acting_credits.join(count_genre_listings(details).hint("merge"), "id")


def actor_appearances(
    details: DataFrame, credits: DataFrame, *figures: Column
) -> DataFrame:
    """Count appearances per actor and genre. ``figures`` are additional aggregates over the same credits."""
    grouped = performances(details, credits).groupBy(*APPEARANCE_KEY)
    totals = grouped.agg(F.sum("listings").alias("total_performances"), *figures)
    return totals.select("genre", "actor_name", *totals.columns[len(APPEARANCE_KEY) :])


def type_totals(weight: Column) -> list[Column]:
    """Return aggregate expressions that sum ``weight`` over movies, shows and all content."""
    movies, shows = (
        F.sum(F.when(F.col("type") == content_type, weight).otherwise(0))
        for content_type in (MOVIE, SHOW)
    )
    return [
        total.alias(name)
        for name, total in zip(SHARE_TOTALS, (movies, shows, F.sum(weight)))
    ]


def with_percentages(totals: DataFrame) -> DataFrame:
    """Add movie and show percentages. The denominator includes other types, so they may not sum to 100."""
    movies, shows, content = map(F.col, SHARE_TOTALS)
    return totals.withColumns(
        {"movie_pct": percent(movies, content), "show_pct": percent(shows, content)}
    )


def genre_parts_with_type(details: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`genre_parts` to titles with a non-null ``type``, keeping that column."""
    return genre_parts(details.where(F.isnotnull("type")), "type", *columns)


def type_shares(details: DataFrame) -> DataFrame:
    """Compute movie and show counts and percentages per genre."""
    return with_percentages(
        genre_parts_with_type(details).groupBy("genre").agg(*type_totals(F.lit(1)))
    )


def actors_of(export: Export) -> DataFrame:
    """Build the actors fact for one export without materialising stage tables."""
    return with_updated_at(
        actor_appearances(
            extract_genre_details(export.titles), clean_acting_credits(export.credits)
        ),
        export.run_at,
    )


def shares_of(export: Export) -> DataFrame:
    """Build the content type share fact for one export without materialising stage tables."""
    return with_updated_at(
        type_shares(extract_genre_details(export.titles)), export.run_at
    )
