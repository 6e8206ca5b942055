"""Impact analysis: fact table metrics affected by raw rows that fail source tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.functions.text import clean_list, concat_matching_names
from reelmart.models.facts import genre_parts, genre_parts_with_type
from reelmart.models.lineage import ACTORS, POPULARITY, SHARES, Model
from reelmart.models.stage import named_titles, get_acting_credits
from reelmart.quality.declarations import get_tests_for_table
from reelmart.quality.quarantine import get_blocking_tests, with_failure_reasons
from reelmart.sources.tables import Export, read_current_export


def _aggregate_title_genres(title_genres: DataFrame) -> DataFrame:
    return title_genres.groupBy("id", "genre").agg(
        F.count("*").alias("weight"), F.bit_or("faults").alias("faults")
    )


def _find_affected_keys(fact: Model, contributions: DataFrame) -> DataFrame:
    """Return the fact keys that invalid titles contribute to.

    ``contributions`` has one row per key and title id, with its ``weight`` and ``faults`` bitmask.
    The rows of an id are either all valid or all invalid, because a duplicate id is itself a failure.
    """
    key_totals = contributions.groupBy(*fact.key).agg(
        F.sum("weight").alias("total_count"),
        F.expr("sum(if(faults = 0, weight, 0)) AS clean_count"),
        F.expr("count_if(faults > 0) AS faulty_titles"),
        F.bit_or("faults").alias("faults"),
    )
    return key_totals.where("clean_count < total_count").withColumn(
        "table_name", F.lit(fact.name)
    )


def compute_bad_row_impact(export: Export) -> DataFrame:
    """Return counts with and without invalid titles, plus failure reasons, for each affected fact table and key."""
    tests = get_tests_for_table("titles_raw")
    reasons = list(get_blocking_tests(export.titles.columns, tests))
    # Encode the reasons as a bitmask so they can be combined across any number of rows with bit_or.
    reason_array = F.split("reasons", ",")
    failure_mask = sum(
        F.array_contains(reason_array, name).cast("int") * 2**bit
        for bit, name in enumerate(reasons)
    )
    titles = with_failure_reasons(export.titles, tests).withColumns(
        {"faults": failure_mask, "genres": clean_list("genres")}
    )

    joined_row_count = (F.count("*") * F.count("title")).alias("weight")
    invalid_by_id = titles.where(F.isnotnull("id") & (F.col("faults") > 0)).groupBy(
        "id"
    )
    credit_counts = (
        get_acting_credits(export.credits)
        .distinct()
        .groupBy("id", F.col("name").alias("actor_name"))
        .count()
    )
    appearances = credit_counts.join(
        _aggregate_title_genres(genre_parts(named_titles(titles), "id", "faults")), "id"
    )
    affected_keys = union_all(
        [
            _find_affected_keys(
                POPULARITY,
                invalid_by_id.agg(joined_row_count, F.bit_or("faults").alias("faults")),
            ),
            _find_affected_keys(
                ACTORS,
                appearances.withColumn("weight", F.col("weight") * F.col("count")),
            ),
            _find_affected_keys(
                SHARES,
                _aggregate_title_genres(
                    genre_parts_with_type(named_titles(titles), "id", "faults")
                ),
            ),
        ]
    )
    failure_reasons = concat_matching_names(
        {name: F.bit_get("faults", F.lit(bit)) == 1 for bit, name in enumerate(reasons)}
    )
    impact_columns = (
        "total_count",
        "clean_count",
        "faulty_titles",
        failure_reasons.alias("reasons"),
    )
    return affected_keys.select(
        "table_name", "id", "genre", "actor_name", *impact_columns
    )


def bad_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how invalid title rows in the current export affect the three fact tables.

    The facts are built before the tests can block these rows. Returns one row per fact table and key
    whose count would drop if they were quarantined, with both counts, the number of invalid title ids
    responsible, and their failure reasons. Invalid credits never reach a fact table. The result is not persisted.
    """
    return compute_bad_row_impact(read_current_export(spark, data_dir))
