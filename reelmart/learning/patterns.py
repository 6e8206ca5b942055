"""Unsupervised learning: genre association rules and k-means segmentation of titles."""

import math
from fractions import Fraction

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.numbers import to_double, null_if_out_of_range
from reelmart.learning.training import select_unique_titles
from reelmart.models.stage import named_titles
from reelmart.models.views import explode_genres
from reelmart.operators.skew import lookup_join
from reelmart.session import map_concurrently
from reelmart.sources.tables import read_table
from reelmart.storage.scratch import checkpoint, checkpoint_with_count
from reelmart.storage.warehouse import Transaction, Warehouse

MIN_SUPPORT = Fraction(5, 1000)
MIN_CONFIDENCE = 0.5

SEGMENTS = 8
SEGMENT_CENTRES_TABLE = "segment_centres"
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2)


def mine_genre_rules(
    titles_df: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine genre association rules that meet the support and confidence thresholds, using FP-growth."""
    title_genres_df = checkpoint(
        explode_genres(named_titles(titles_df), "id").distinct()
    )
    basket_count = title_genres_df.select("id").distinct().count()
    min_titles = max(1, math.ceil(min_support * basket_count))

    # Infrequent genres cannot appear in a rule. Dropping them bounds the basket size for ids with many dirty entries.
    frequent_genres_df = (
        title_genres_df.groupBy("genre").count().where(F.col("count") >= min_titles)
    )
    joined_df = lookup_join(title_genres_df, frequent_genres_df, ["genre"], "left")
    baskets_df = joined_df.groupBy("id").agg(
        F.collect_list(F.when(F.isnotnull("count"), F.col("genre"))).alias("items")
    )
    # Subtract 0.5 so that floating-point error cannot change the minimum count FP-growth derives from minSupport.
    fp_growth = FPGrowth(
        minSupport=(min_titles - 0.5) / max(1, basket_count),
        minConfidence=min_confidence,
    )
    return fp_growth.fit(baskets_df).associationRules.select(
        F.array_join(F.sort_array("antecedent"), ",").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * basket_count).cast("bigint").alias("titles"),
        "confidence",
        "lift",
    )


def standardize_features(titles_df: DataFrame) -> DataFrame:
    """Return z-scores of score, runtime, log votes and log popularity for titles that have all four."""

    def parse_non_negative(column: str) -> Column:
        return null_if_out_of_range(to_double(column), (0, math.inf))

    features = {
        "score": parse_non_negative("imdb_score"),
        "runtime": parse_non_negative("runtime"),
        "reach": F.log1p(parse_non_negative("imdb_votes")),
        "popularity": F.log1p(parse_non_negative("tmdb_popularity")),
    }
    features_df = checkpoint(
        select_unique_titles(titles_df).withColumns(features).select("id", *features)
    ).dropna()
    stats = features_df.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in features]
    ).first()
    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, stats)
    }
    return features_df.withColumns(z_scores)


def _fit_best_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct points than segments.
        return KMeans(
            k=num_segments, seed=seed, solver="row", predictionCol="segment"
        ).fit(features_df)

    return min(
        map_concurrently(features_df.sparkSession, fit, SEEDS).values(),
        key=lambda model: model.summary.trainingCost,
    )


def segment_titles(
    tx: Transaction, titles_df: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster titles with k-means, store the centroids and sizes, and return each title's distance to its centroid."""
    features_df, row_count = checkpoint_with_count(standardize_features(titles_df))
    feature_names = features_df.columns[1:]
    features_df = features_df.withColumn(
        "features", array_to_vector(F.array(*feature_names))
    )
    clustered_df = (
        _fit_best_kmeans(features_df, num_segments).transform(features_df)
        if row_count
        else features_df.withColumn("segment", F.lit(0))
    )

    means = [F.avg(name).alias(f"mean_{name}") for name in feature_names]
    tx.replace(
        SEGMENT_CENTRES_TABLE,
        clustered_df.groupBy("segment").agg(F.count("*").alias("titles"), *means),
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in feature_names)
    )
    with_centroids_df = clustered_df.join(
        F.broadcast(tx.read(SEGMENT_CENTRES_TABLE)), "segment"
    )
    return with_centroids_df.select("id", "segment", distance.alias("distance"))


def genre_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from the current genre lists, for suggesting missing genres.

    A rule states that titles with all the ``antecedent`` genres also have the ``consequent``. Rules need
    at least 0.5% support among titles with genres and at least 50% confidence.
    """
    return mine_genre_rules(read_table(spark, data_dir, "titles_raw"))


def title_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster the current titles into eight segments by score, runtime, votes and popularity.

    Returns one row per title that has all four features, with its segment and its distance to the
    centroid in standard deviations. Centroids and segment sizes are stored in ``segment_centres``.
    """
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return segment_titles(tx, read_table(spark, data_dir, "titles_raw"))
