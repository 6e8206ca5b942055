"""Connected components for graphs that are already nearly star-shaped, such as similarity join output."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmart.operators.skew import lookup_join
from reelmart.storage.scratch import materialize_as_parquet


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (``node``, ``parent``) edges with ``parent < node``, return one edge per node to its component's root.

    The root is the smallest node and has no row. Each iteration halves chains with a small-star and a large-star
    step (Kiveris et al., SoCC 2014). The edge count never grows, and high-degree nodes are split as skewed joins.
    """
    while True:
        min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))
        small_star_df = lookup_join(edges_df, min_parents_df, ["node"]).selectExpr(
            "if(parent = lowest, node, parent) AS node",
            "lowest AS parent",
            "parent != lowest AS moved",
        )
        grandparents_df = min_parents_df.selectExpr("node AS parent", "lowest AS above")
        large_star_df = lookup_join(
            small_star_df, grandparents_df, ["parent"], "left"
        ).selectExpr(
            "node",
            "coalesce(above, parent) AS parent",
            "moved OR above IS NOT NULL AS moved",
        )
        observation = Observation()
        deduped_df = large_star_df.groupBy("node", "parent").agg(
            F.bool_or("moved").alias("moved")
        )
        edges_df = materialize_as_parquet(
            deduped_df.observe(observation, F.count_if("moved").alias("moves")).drop(
                "moved"
            )
        )
        if not observation.get["moves"]:
            return edges_df
