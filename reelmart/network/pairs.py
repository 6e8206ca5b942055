"""Co-occurrence and similarity joins over people, names and titles. Results are exact, not approximate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.models.views import filter_named_credits, get_person_title_edges
from reelmart.operators.edits import find_one_edit_pairs
from reelmart.operators.overlap import find_overlapping_pairs, find_similar_sets
from reelmart.schemas import ACTOR, DIRECTOR
from reelmart.sources.tables import read_table
from reelmart.storage.scratch import checkpoint

MIN_CAST_SIMILARITY = 0.5


def _get_filmographies(credits: DataFrame, role: str) -> DataFrame:
    return get_person_title_edges(credits, role).withColumnsRenamed(
        {"name": "owner", "id": "element"}
    )


def find_costar_pairs(credits: DataFrame) -> DataFrame:
    """Find actor pairs sharing at least two titles, with the Jaccard similarity of their filmographies."""
    shared_count = F.col("shared")
    return find_overlapping_pairs(_get_filmographies(credits, ACTOR)).select(
        F.col("owner_a").alias("actor_a"),
        F.col("owner_b").alias("actor_b"),
        shared_count.alias("shared_titles"),
        (shared_count / (F.col("size_a") + F.col("size_b") - shared_count)).alias(
            "overlap"
        ),
    )


def find_actor_director_pairs(credits: DataFrame) -> DataFrame:
    """Find director-actor pairs sharing at least two titles, with the fraction of the director's titles shared."""
    return find_overlapping_pairs(
        _get_filmographies(credits, DIRECTOR), _get_filmographies(credits, ACTOR)
    ).select(
        F.col("owner_a").alias("director_name"),
        F.col("owner_b").alias("actor_name"),
        F.col("shared").alias("shared_titles"),
        F.col("size_a").alias("director_titles"),
        (F.col("shared") / F.col("size_a")).alias("director_share"),
    )


def find_similar_casts(
    credits: DataFrame, min_similarity: float = MIN_CAST_SIMILARITY
) -> DataFrame:
    """Find title pairs whose casts share at least two actors and have Jaccard similarity >= ``min_similarity``."""
    casts = get_person_title_edges(credits, ACTOR).withColumnsRenamed(
        {"id": "owner", "name": "element"}
    )
    return find_similar_sets(casts, min_similarity, min_shared=2).toDF(
        "id_a", "id_b", "shared_actors", "similarity"
    )


def find_spelling_variants(credits: DataFrame) -> DataFrame:
    """Find name pairs at edit distance 1, with their title counts and whether they share a ``person_id``."""
    named_credits = filter_named_credits(credits)
    pairs = checkpoint(
        find_one_edit_pairs(
            checkpoint(get_person_title_edges(credits).groupBy("name").count()), "name"
        )
    )
    pairs = pairs.select(
        *[F.col(f"{side}.{field}") for field in ("name", "count") for side in "ab"]
    )
    pairs = pairs.toDF("name_a", "name_b", "titles_a", "titles_b")

    person_ids = named_credits.select("name", "person_id").dropna().distinct()
    pairs_with_id = pairs.join(person_ids.toDF("name_a", "person_id"), "name_a")
    matched_pairs = pairs_with_id.join(
        person_ids.toDF("name_b", "person_id"), ["name_b", "person_id"], "left_semi"
    )
    same_person_pairs = matched_pairs.select(
        "name_a", "name_b", F.lit(True).alias("same_person")
    ).distinct()
    return pairs.join(same_person_pairs, ["name_a", "name_b"], "left").fillna(
        {"same_person": False}
    )


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pair of today's actors with at least two titles in common.

    ``overlap`` is the Jaccard similarity of their title sets, so it is 1 for two actors who
    always appear together.
    """
    return find_costar_pairs(read_table(spark, data_dir, "credits_raw"))


def actor_director_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each of today's directors with the actors they have cast at least twice.

    ``director_share`` is the fraction of the director's titles in which the actor appears.
    """
    return find_actor_director_pairs(read_table(spark, data_dir, "credits_raw"))


def similar_cast_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely sequels and duplicate listings: all pairs of today's titles with similar casts.

    Each pair shares at least two actors, and ``similarity``, the Jaccard similarity of the casts, is at
    least 0.5.
    """
    return find_similar_casts(read_table(spark, data_dir, "credits_raw"))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings, which split one person's count in the actors fact.

    Returns one row per pair of today's names at Levenshtein distance 1, with each name's title count.
    ``same_person`` is true if the supplier lists both names under the same ``person_id``.
    """
    return find_spelling_variants(read_table(spark, data_dir, "credits_raw"))
