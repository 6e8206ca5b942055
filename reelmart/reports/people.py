"""Actor appearance counts keyed by the supplier's person ID, unlike the fact tables, which are keyed by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.models.facts import extract_genre_details, count_genre_listings
from reelmart.models.views import filter_named_credits
from reelmart.operators.skew import lookup_join
from reelmart.schemas import ACTOR
from reelmart.sources.tables import read_current_export
from reelmart.storage.scratch import materialize_as_parquet


def fill_missing_person_ids(
    actor_credits: DataFrame, name_variants: DataFrame
) -> DataFrame:
    """Fill in a null ``person_id`` when the credit's name maps to exactly one ID."""
    id_lookup = name_variants.groupBy("name").agg(
        F.when(F.count("*") == 1, F.min("person_id")).alias("person_id")
    )
    filled = lookup_join(
        actor_credits.where(F.isnull("person_id")).drop("person_id"),
        id_lookup,
        ["name"],
        "left",
    )
    return actor_credits.where(F.isnotnull("person_id")).unionByName(filled)


def appearances_by_person(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Count performances per genre and person ID. Credits whose ID cannot be resolved are counted by name."""
    actor_credits = filter_named_credits(credits, ACTOR).select(
        "id", "name", "character", "person_id"
    )
    name_variants = materialize_as_parquet(
        actor_credits.where(F.isnotnull("person_id"))
        .groupBy("person_id", "name")
        .count()
    )
    canonical_names = name_variants.groupBy("person_id").agg(
        F.expr("min(struct(-count, name)).name AS usual_name")
    )

    resolved_credits = fill_missing_person_ids(actor_credits, name_variants)
    performances = resolved_credits.withColumn(
        "name", F.when(F.isnull("person_id"), F.col("name"))
    ).distinct()
    counts = (
        performances.join(count_genre_listings(extract_genre_details(titles)), "id")
        .groupBy("person_id", "name", "genre")
        .agg(F.sum("listings").alias("total_performances"))
    )
    counts_with_names = lookup_join(counts, canonical_names, ["person_id"], "left")
    return counts_with_names.selectExpr(
        "genre",
        "person_id",
        "coalesce(usual_name, name) AS actor_name",
        "total_performances",
    )


def actor_appearances_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count today's appearances per genre and person, separating same-name actors and merging spelling variants.

    This is the actors fact keyed by the supplier's ``person_id`` instead of the name; ``actor_name`` is
    the person's most frequent spelling. A missing ID is filled in if the credit's name maps to exactly
    one ID; otherwise the credit is counted by name under a null ``person_id``.
    """
    export = read_current_export(spark, data_dir)
    return appearances_by_person(export.titles, export.credits)
