"""The collaboration graph of actors and directors, connected through shared titles.

People are identified by normalised name and titles by id, even if the id is missing from the titles export.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.models.views import get_person_title_edges
from reelmart.operators.graph import (
    components,
    shortest_path_lengths,
    page_rank,
    propagate_labels,
)
from reelmart.operators.skew import lookup_join
from reelmart.schemas import ACTOR
from reelmart.sources.tables import read_table

INFLUENCE_ITERATIONS = 20
DAMPING = 0.85
COMMUNITY_ITERATIONS = 10


def build_person_title_edges(credits: DataFrame, role: str | None = None) -> DataFrame:
    """Build the edges of a bipartite graph with people as ``member`` and titles as ``group``."""
    return get_person_title_edges(credits, role).withColumnsRenamed(
        {"name": "member", "id": "group"}
    )


def detect_communities(
    credits: DataFrame, iterations: int = COMMUNITY_ITERATIONS
) -> DataFrame:
    """Assign each person a community using label propagation and add the community size."""
    labels = propagate_labels(build_person_title_edges(credits), iterations).toDF(
        "person_name", "community"
    )
    sizes = labels.groupBy("community").agg(F.count("*").alias("community_size"))
    return lookup_join(labels, sizes, ["community"]).select(
        "person_name", "community", "community_size"
    )


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of today's actor and director graph.

    Returns one row per person with their component (labelled by its alphabetically first person) and its
    person and title counts. Small components are productions isolated from the rest of the industry.
    """
    edges = build_person_title_edges(read_table(spark, data_dir, "credits_raw"))
    return components(edges).toDF(
        "person_name", "component", "component_people", "component_titles"
    )


def actor_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score today's actors by graph centrality, which title counts alone do not capture.

    ``influence`` is PageRank after 20 iterations of an actor-to-title-to-actor random walk.
    It averages 1 and is higher for actors with well-connected co-stars.
    """
    edges = build_person_title_edges(read_table(spark, data_dir, "credits_raw"), ACTOR)
    return page_rank(edges, INFLUENCE_ITERATIONS, DAMPING).toDF(
        "actor_name", "titles", "influence"
    )


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length, in shared titles, from today's actor with the most titles to every actor.

    That actor is the ``origin`` and has ``separation`` 0. Unreachable actors have a null ``separation``.
    """
    edges = build_person_title_edges(read_table(spark, data_dir, "credits_raw"), ACTOR)
    return shortest_path_lengths(edges).toDF("actor_name", "origin", "separation")


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of actors and directors who mostly work together, using label propagation.

    In each of ten iterations, titles take the most frequent label of their people, then people that of their
    titles. Returns one row per person with their final label (a person's name) and the community size.
    """
    return detect_communities(read_table(spark, data_dir, "credits_raw"))
