"""Datasets published alongside the fact tables: a bridge table, a person dimension and title documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import clean_list, parse_distinct_entries, split_list
from reelmart.models.stage import named_titles
from reelmart.models.views import (
    filter_named_credits,
    parse_valid_score,
    parse_valid_year,
)
from reelmart.schemas import ACTOR, CREDIT_COLUMNS, DIRECTOR
from reelmart.sources.tables import read_current_export, read_table
from reelmart.storage.scratch import resolve_work_folder
from reelmart.storage.warehouse import Warehouse

LIST_COLUMNS = ["genres", "production_countries"]


def build_list_bridge(titles: DataFrame) -> DataFrame:
    """Return one row per title and genre or country entry, with its first position and occurrence count."""
    unpivoted = named_titles(titles).unpivot("id", LIST_COLUMNS, "list_name", "text")
    entries = unpivoted.select(
        "id",
        "list_name",
        F.posexplode(split_list(clean_list("text"))).alias("index", "entry"),
    )
    return entries.groupBy("id", "list_name", "entry").agg(
        (F.min("index") + 1).alias("first_position"), F.count("*").alias("occurrences")
    )


def build_person_dimension(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one row per actor or director, with title counts by role, active years, best score and main genre."""
    # Prepend a null genre to every title so that the null group holds each person's career totals.
    genres = F.array_prepend(
        parse_distinct_entries(F.coalesce("genres", F.lit(""))),
        F.lit(None).cast("string"),
    )
    parsed_columns = [
        parse_valid_year().alias("year"),
        parse_valid_score("imdb_score").alias("score"),
    ]
    title_genres = (
        named_titles(titles)
        .select("id", "genres", *parsed_columns)
        .withColumn("genre", F.explode(genres))
    )
    title_stats = title_genres.groupBy("id", "genre").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max("score").alias("best_imdb_score"),
    )
    person_titles = (
        filter_named_credits(credits)
        .groupBy(F.col("name").alias("person_name"), "id")
        .agg(
            F.bool_or(F.col("role") == ACTOR).alias("acted"),
            F.bool_or(F.col("role") == DIRECTOR).alias("directed"),
        )
    )

    min_max_exprs = [F.min("first_year").alias("first_year")]
    min_max_exprs += [
        F.max(column).alias(column) for column in ("last_year", "best_imdb_score")
    ]
    count_exprs = {
        "titles": F.count("*"),
        "acted_titles": F.count_if("acted"),
        "directed_titles": F.count_if("directed"),
    }
    by_genre = person_titles.join(title_stats, "id", "left").groupBy(
        "person_name", "genre"
    )
    by_genre = by_genre.agg(
        *[expr.alias(name) for name, expr in count_exprs.items()], *min_max_exprs
    )
    main_genre = F.min(
        F.when(F.isnotnull("genre"), F.struct(-F.col("titles"), "genre"))
    )["genre"]
    total_exprs = [F.max(name).alias(name) for name in count_exprs]
    return by_genre.groupBy("person_name").agg(
        *total_exprs, *min_max_exprs, main_genre.alias("main_genre")
    )


def build_cast_documents(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one row per title with sorted arrays of its directors and actors.

    Each document must contain the full cast. Credits are pre-aggregated to one row per title, role and
    name, so a task collects no more than the document needs, however often the same names are credited.
    """
    credit_counts = (
        filter_named_credits(credits)
        .select(*CREDIT_COLUMNS)
        .distinct()
        .groupBy("id", "role", "name")
        .count()
    )
    is_actor = F.col("role") == ACTOR
    title_casts = credit_counts.groupBy("id").agg(
        F.collect_list(F.when(~is_actor, F.col("name"))).alias("directors"),
        F.collect_list(F.when(is_actor, F.col("name"))).alias("actors"),
        F.sum(F.when(is_actor, F.col("count"))).alias("performances"),
    )
    empty_array = F.array().cast("array<string>")
    sorted_names = [
        F.sort_array(F.coalesce(column, empty_array)).alias(column)
        for column in ("directors", "actors")
    ]
    documents = (
        named_titles(titles)
        .groupBy("id")
        .agg(F.min("title").alias("title"))
        .join(title_casts, "id", "left")
    )
    return documents.select(
        "id",
        "title",
        *sorted_names,
        F.coalesce("performances", F.lit(0)).alias("performances")
    )


def title_list_bridge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the current genre and country lists to a bridge table that reports can join and filter without parsing.

    Returns one row per id, list and entry, with its first position in the list and its occurrence count.
    Empty entries are kept, matching the fact tables.
    """
    bridge = build_list_bridge(read_table(spark, data_dir, "titles_raw"))
    return Warehouse(spark, warehouse_dir).store("title_list_bridge", bridge)


def person_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the person dimension with career summaries of the current export's actors and directors.

    Returns one row per name, with total and per-role title counts, first and last release year,
    best score, and the genre with the most titles.
    """
    export = read_current_export(spark, data_dir)
    return Warehouse(spark, warehouse_dir).store(
        "person_dimension", build_person_dimension(export.titles, export.credits)
    )


def title_cast_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per title with its directors and cast, for catalogue pages and search.

    The documents are written to a new directory as JSON Lines and then read back. The result contains
    the sorted names as pipe-delimited strings, along with their counts.
    """
    export = read_current_export(spark, data_dir)
    documents = build_cast_documents(export.titles, export.credits)
    output_dir = resolve_work_folder(spark, export_dir)
    documents.write.json(output_dir)
    return spark.read.json(output_dir, documents.schema, mode="FAILFAST").select(
        "id",
        "title",
        F.array_join("directors", "|").alias("directors"),
        F.array_join("actors", "|").alias("actors"),
        F.size("directors").cast("bigint").alias("director_count"),
        F.size("actors").cast("bigint").alias("actor_count"),
        "performances",
    )
