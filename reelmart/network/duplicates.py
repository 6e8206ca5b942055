"""Entity resolution for titles that the supplier lists under multiple ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import to_double
from reelmart.functions.text import blank_to_null
from reelmart.operators.graph import components
from reelmart.operators.skew import lookup_join
from reelmart.sources.tables import read_table


def cluster_duplicate_titles(titles: DataFrame) -> DataFrame:
    """Cluster ids that match directly or transitively on ``imdb_id`` or on title, type and year."""
    title = F.upper(blank_to_null("title"))
    # Adding 0 normalises -0.0 to 0.0. The length prefix makes the boundary between title and type unambiguous.
    year = (to_double("release_year") + 0.0).cast("string")
    natural_key = F.concat(
        F.lit("work:"),
        year,
        F.lit(":"),
        F.length(title).cast("string"),
        F.lit(":"),
        title,
        "type",
    )
    imdb_key = F.concat(F.lit("site:"), blank_to_null("imdb_id"))

    titles_with_id = titles.where(F.isnotnull("id"))
    match_keys = titles_with_id.select(
        F.col("id").alias("member"),
        F.explode(F.array(natural_key, imdb_key)).alias("group"),
    )
    edges = match_keys.dropna().distinct()
    # Nearly all match keys belong to a single id. Dropping those shrinks the graph to a small fraction of the table.
    shared_keys = edges.groupBy("group").count().where(F.col("count") > 1)
    clusters = components(
        lookup_join(edges, shared_keys, ["group"], "left_semi")
    ).withColumnRenamed("member", "id")
    clustered = titles_with_id.select("id").distinct().join(clusters, "id", "left")
    return clustered.selectExpr(
        "id",
        "coalesce(component, id) AS cluster_id",
        "coalesce(members, 1) AS cluster_size",
    )


def duplicate_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster today's ids that refer to the same title and are therefore double-counted in the facts.

    Two ids match if they share an ``imdb_id`` or have the same title, type and release year, and matches
    are transitive. Returns one row per id with its cluster's smallest id and size.
    """
    return cluster_duplicate_titles(read_table(spark, data_dir, "titles_raw"))
