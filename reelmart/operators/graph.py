"""PageRank, label propagation, shortest paths and connected components for the bipartite graphs in :mod:`.links`."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.frames import union_all
from reelmart.operators.links import Graph, index_nodes
from reelmart.operators.skew import lookup_join
from reelmart.storage.scratch import (
    checkpoint,
    checkpoint_with_count,
    materialize_as_parquet,
)

ITERATIONS_PER_CHECKPOINT = 5
STEPS_PER_CONTRACTION = 4
MAX_OPEN_LEVELS = 32


def _iterate(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
        state = step(state)
    return state


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each ``member``. Scores have a mean of 1."""
    indexed = index_nodes(edges)
    agg_exprs = [
        F.count("*").alias("degree"),
        (1 - damping + damping * F.sum("share")).alias("score"),
    ]
    with Graph(indexed.links) as graph:

        def update_scores(members: DataFrame) -> DataFrame:
            contributions = graph.to_groups(
                members.selectExpr("member", "score / degree AS share")
            )
            groups = contributions.groupBy("group").agg(F.avg("share").alias("share"))
            return graph.to_members(groups).groupBy("member").agg(*agg_exprs)

        scores = graph.result(
            _iterate(
                update_scores,
                graph.members().withColumn("score", F.lit(1.0)),
                iterations,
            )
        )
    return indexed.with_names(scores, "member")


def _most_frequent_label(labels: DataFrame, node_col: str) -> DataFrame:
    """Return the most frequent ``label`` for each node, breaking ties by the smallest label."""
    label_counts = labels.groupBy(node_col, "label").count()
    return label_counts.groupBy(node_col).agg(
        F.expr("min(struct(-count, label)).label AS label")
    )


def _most_frequent_label_skew_aware(
    labels: DataFrame, node_col: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Compute :func:`_most_frequent_label` in one shuffle, or two for ``hot_keys`` that are too large for one task."""
    if hot_keys is None:
        return _most_frequent_label(labels.repartition(node_col), node_col)
    regular, skewed = (
        labels.join(F.broadcast(hot_keys), node_col, how)
        for how in ("left_anti", "left_semi")
    )
    return _most_frequent_label(regular.repartition(node_col), node_col).union(
        _most_frequent_label(skewed, node_col)
    )


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each ``member`` a ``label`` by propagating the most frequent label alternately to groups and members.

    Each member starts with its own ID as its label. Ties go to the smallest label, so the result is deterministic.
    """
    edges = edges.select("member", "group")
    if any(data_type != "bigint" for _, data_type in edges.dtypes):
        indexed = index_nodes(edges)
        return indexed.with_names(
            propagate_labels(indexed.links, iterations), "member", "label"
        )
    with Graph(edges.dropna()) as graph:
        members = graph.members().selectExpr("member", "member AS label")
        for iteration in range(iterations):
            # Truncate the lineage: with hot keys the labels are read twice, so the plan would double every iteration.
            if iteration:
                members = materialize_as_parquet(members)
            groups = _most_frequent_label_skew_aware(
                graph.to_groups(members), "group", graph.to_members.hot
            )
            members = _most_frequent_label_skew_aware(
                graph.to_members(groups), "member", graph.to_groups.hot
            )
        return graph.result(members)


def shortest_path_lengths(edges: DataFrame, origin: object = None) -> DataFrame:
    """Return each ``member`` with the ``origin`` and its distance from it in ``steps``, or null if unreachable.

    The origin defaults to the member with the highest degree, breaking ties by the smallest member.
    """
    with Graph(edges) as graph:
        members = graph.members()
        if origin is None:
            origin = members.selectExpr("min(struct(-degree, member)).member").first()[
                0
            ]
        origin_lit = F.lit(origin).cast(edges.schema["member"].dataType)
        frontier, frontier_size = checkpoint_with_count(
            members.where(F.col("member") == origin_lit).select("member")
        )
        prev_frontier = frontier
        levels = []
        for distance in count():
            levels.append(frontier.withColumn("steps", F.lit(distance)))
            if not frontier_size:
                break
            if len(levels) == MAX_OPEN_LEVELS:
                levels = [checkpoint(union_all(levels))]
            # Edges are undirected, so any visited neighbour is in the current or the previous BFS level.
            neighbours = graph.to_members(
                graph.to_groups(frontier).distinct()
            ).distinct()
            unvisited = neighbours.join(frontier, "member", "left_anti").join(
                prev_frontier, "member", "left_anti"
            )
            prev_frontier = frontier
            frontier, frontier_size = checkpoint_with_count(unvisited)
        distances = members.join(union_all(levels), "member", "left")
        return graph.result(
            distances.select("member", origin_lit.alias("origin"), "steps")
        )


def _find_candidate_leaders(graph: Graph, seed: int) -> DataFrame:
    """Pair each ``member`` with every distinct ``leader`` of its groups.

    A group's leader is the member within a few hops that ranks first in a seeded pseudo-random order.
    """
    min_hash_leader = F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    members = graph.members().selectExpr("member", "member AS leader")
    for _ in range(STEPS_PER_CONTRACTION):
        candidates = graph.to_members(
            graph.to_groups(members).groupBy("group").agg(min_hash_leader)
        )
        members = candidates.groupBy("member").agg(min_hash_leader)
    return graph.result(candidates.distinct())


def _find_component_leaders(graph: Graph, depth: int = 0) -> DataFrame:
    """Map each ``member`` to the ``leader`` that represents its connected component.

    Recursively contracts neighbourhoods into their leaders, which form the next graph (based on
    Bögeholz, Brand and Todor, ICDE 2020). The graph shrinks by a constant factor in each round, so even
    a long path needs only O(log n) contractions.
    """
    candidates = _find_candidate_leaders(graph, seed=depth)
    assignments = materialize_as_parquet(
        candidates.groupBy("member").agg(
            F.min("leader").alias("own_leader"), F.count("*").alias("leaders")
        )
    )

    # A member with multiple candidate leaders connects them in the contracted graph.
    leader_edges = candidates.join(assignments.where(F.col("leaders") > 1), "member")
    with Graph(
        leader_edges.selectExpr("leader AS member", "own_leader AS group").distinct()
    ) as contracted:
        if not contracted.size:
            return assignments.selectExpr("member", "own_leader AS leader")
        roots = _find_component_leaders(contracted, depth + 1).withColumnRenamed(
            "member", "own_leader"
        )
    return assignments.join(roots, "own_leader", "left").selectExpr(
        "member", "coalesce(leader, own_leader) AS leader"
    )


def components(edges: DataFrame) -> DataFrame:
    """Return each ``member`` with its connected ``component`` and the component's ``members`` and ``groups`` counts.

    A component is identified by its smallest member.
    """
    indexed = index_nodes(edges)
    with Graph(indexed.links) as graph:
        leaders = _find_component_leaders(graph)

    # All members of a group are in the same component, so count each group once by attributing it to one member.
    group_counts = (
        graph.links.groupBy("group")
        .agg(F.min("member").alias("member"))
        .groupBy("member")
        .count()
    )
    members = materialize_as_parquet(leaders.join(group_counts, "member", "left"))
    totals = members.groupBy("leader").agg(
        F.min("member").alias("component"),
        F.count("*").alias("members"),
        F.sum("count").alias("groups"),
    )
    labelled = lookup_join(
        indexed.with_names(members, "member"),
        indexed.with_names(totals, "component"),
        ["leader"],
    )
    return labelled.select("member", "component", "members", "groups")
