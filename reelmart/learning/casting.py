"""Recommend actors to directors who have not worked with them.

Scoring: Every title belongs to several candidate pools: its community (``circle``), found by label propagation
over shared credits, each of its genres, and the whole catalogue. Within a pool, the probability that an actor
appears in a director's next title is the share of the director's titles in the pool (the affinity, ``leaning``)
times the share of the pool's titles that feature the actor. The score is the maximum across pools.

Top-k search: Actor rankings within a pool are the same for all directors. A director's top k therefore fall within
the first k positions, plus one per excluded actor, of one of their pools, so the search is exact even though it
stops at that depth. Titles with many directors and a large cast have high join fan-out (``crowded``), so their
director-actor pairs are never generated. Instead, the casts of a director's high-fan-out titles form an exclusion
group (``troupe``), which is removed from the rankings once for all directors who share it. Other titles produce
only a few pairs per credit.

Pruning: Any ranking that reaches the search depth contains at least k new actors. The score at that depth is
therefore a lower bound (``floor``) for the director, and lower-scoring candidates are dropped before the shuffle.
Titles, people and pools are ordinal-encoded throughout the search, preserving their sort order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.models.stage import named_titles
from reelmart.models.views import filter_named_credits, explode_genres
from reelmart.operators.graph import propagate_labels
from reelmart.operators.merge import compare_row_counts
from reelmart.operators.numbering import OrdinalEncoder
from reelmart.operators.ordered import assign_range_bands, with_preceding_aggregate
from reelmart.operators.skew import lookup_join, salted_join
from reelmart.schemas import DIRECTOR
from reelmart.session import run_concurrently
from reelmart.sources.tables import read_current_export
from reelmart.storage.scratch import materialize_with_count, materialize_as_parquet

SUGGESTIONS = 10
CIRCLE_ITERATIONS = 6
# Smoothing term added to every pool's title count to down-weight very small pools.
PRIOR_TITLES = 10

# These settings affect performance only, never the result. A title is flagged as high-fan-out if joining
# its directors to its cast would produce more than CROWDED_PAIRS_PER_CREDIT rows per credit.
CROWDED_PAIRS_PER_CREDIT = 4
PLACES_PER_PAGE = 16
DIRECTORS_PER_SLICE = 10_000
PLACES_PER_SLICE = 10_000

_NO_TROUPE = "none"
_LIST = ["pool", "troupe"]


def assign_candidate_pools(
    titles: DataFrame, credits: DataFrame, ids: OrdinalEncoder | None = None
) -> DataFrame:
    """Return one row per credited title ``id`` and ``pool`` it belongs to. Communities are labelled with a title id.

    If the title ids in ``credits`` are ordinal-encoded, pass their encoder as ``ids``.
    """
    edges = credits.select(
        F.col("id").alias("member"), F.col("name").alias("group")
    ).distinct()
    communities = propagate_labels(edges, CIRCLE_ITERATIONS).toDF("id", "circle")
    communities = materialize_as_parquet(
        ids.decode(communities, "circle", "id") if ids else communities
    )
    genres = (
        explode_genres(named_titles(titles), "id")
        .join(communities, "id", "left_semi")
        .distinct()
    )
    pools = communities.selectExpr(
        "id", "explode(array('circle of ' || circle, 'catalogue')) AS pool"
    )
    return pools.union(genres.selectExpr("id", "'genre ' || genre"))


def _add_collaborator_stats(
    directing_credits: DataFrame, acting_credits: DataFrame, top_k: int
) -> DataFrame:
    """Add each title's ``cast`` size, its high-fan-out flag (``crowded``) and per-director statistics.

    The director columns are the exclusion group id (``troupe``), the title count (``directed``)
    and the required search ``depth``.
    """
    credit_counts = compare_row_counts(
        directing_credits.select("id"), acting_credits.select("id")
    ).toDF("id", "directors", "cast")
    is_high_fanout = F.expr(
        f"double(directors) * `cast` > {CROWDED_PAIRS_PER_CREDIT} * (directors + `cast`)"
    )
    enriched = materialize_as_parquet(
        lookup_join(
            directing_credits,
            credit_counts.select("id", "cast", is_high_fanout.alias("crowded")),
            ["id"],
        )
    )
    group_id_expr = " || '-' || ".join(
        f"hex(bit_xor(xxhash64({key})) FILTER (WHERE crowded))"
        for key in ("id", "1, id")
    )
    director_stats = enriched.groupBy("director").agg(
        F.expr(f"coalesce({group_id_expr}, '{_NO_TROUPE}') AS troupe"),
        F.count("*").alias("directed"),
        # Further exclusions are bounded by the cast sizes of the director's other titles, plus the director.
        F.expr(f"sum(if(crowded, 0, `cast`)) + 1 + {top_k} AS depth"),
    )
    return lookup_join(enriched, director_stats, ["director"])


def _compute_pool_affinities(
    directing_credits: DataFrame, pools: DataFrame
) -> DataFrame:
    """Compute the affinity (``leaning``) and smoothed pool size (``pool_titles``) per director and pool."""
    pool_sizes = (
        pools.selectExpr("explode(pools) AS pool")
        .groupBy("pool")
        .agg(F.count("*").alias("size"))
    )
    exploded = directing_credits.join(pools, "id").withColumn(
        "pool", F.explode("pools")
    )
    title_counts = exploded.groupBy("director", *_LIST, "directed", "depth").count()
    metrics = "count / directed AS leaning", f"size + {PRIOR_TITLES} AS pool_titles"
    return lookup_join(title_counts, pool_sizes, ["pool"]).selectExpr(
        "director", *_LIST, "depth", *metrics
    )


def _select_candidate_actors(
    acting_credits: DataFrame,
    exclusions: DataFrame,
    pools: DataFrame,
    affinities: DataFrame,
) -> DataFrame:
    """Return each pool's actors that may fall within a director's search depth, with a sort key (``standing``).

    Actors outside all exclusion groups are never removed from a ranking. Once enough of them fill
    a pool's maximum search depth, actors with fewer titles can be pruned before ranking.
    """
    excluded_actors = exclusions.selectExpr("actor", "true AS in_troupe").distinct()
    # Shuffle each credit once, before exploding its pools. This also partitions by actor for the aggregation.
    pooled_credits = acting_credits.join(pools, "id").join(
        excluded_actors.hint("shuffle_hash"), "actor", "left"
    )
    exploded = pooled_credits.withColumn("pool", F.explode("pools"))
    title_counts = materialize_as_parquet(
        exploded.groupBy("actor", "in_troupe", "pool").agg(F.count("*").alias("titles"))
    )

    # Counts that sum to n have at most sqrt(2n) distinct values, so a pool's histogram fits in one window partition.
    histogram = (
        title_counts.where(F.isnull("in_troupe")).groupBy("pool", "titles").count()
    )
    cumulative = histogram.withColumn(
        "places",
        F.sum("count").over(Window.partitionBy("pool").orderBy(F.desc("titles"))),
    )
    depth_reached = cumulative.join(
        affinities.groupBy("pool").agg(F.max("depth").alias("depth")), "pool"
    ).where("places >= depth")
    thresholds = materialize_as_parquet(
        depth_reached.groupBy("pool").agg(F.max("titles").alias("bar")).where("bar > 1")
    )
    candidates = title_counts.join(thresholds, "pool", "left").where(
        "titles >= coalesce(bar, 1)"
    )
    return candidates.selectExpr(
        "pool", "struct(-titles AS negated_titles, actor) AS standing"
    )


def _rank_actor_lists(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Add a zero-based rank (``ahead``) per ``key``, ordered by ``standing``, and materialize the result."""
    ranked = with_preceding_aggregate(
        assign_range_bands(candidates, key, "standing"),
        "ahead",
        F.sum,
        F.lit(1),
        key,
        "standing",
    )
    return materialize_as_parquet(
        ranked.select(*candidates.columns, "ahead").fillna({"ahead": 0})
    )


def _join_to_depth(
    queries: DataFrame, rankings: DataFrame, key: list[str]
) -> DataFrame:
    """Join each row of ``queries`` to the top ``depth`` entries of its ranking.

    Rankings are joined by page, and each page is as large as all previous pages combined. Each query
    therefore needs few pages and, beyond the first page, matches at most twice the entries it needs.
    """

    def build_page_expr(rank_expr: str) -> str:
        return f"length(bin({rank_expr} DIV {PLACES_PER_PAGE}))"

    queries_with_sizes = lookup_join(
        queries, rankings.groupBy(key).agg(F.count("*").alias("places")), key
    )
    pages = F.expr(
        f"explode(sequence(1, {build_page_expr('(least(depth, places) - 1)')}))"
    )
    paged_rankings = rankings.withColumn("page", F.expr(build_page_expr("ahead")))
    paged_queries = queries_with_sizes.withColumn("page", pages).drop("places")
    joined = salted_join(
        paged_queries,
        paged_rankings,
        [*key, "page"],
        rows_per_slice=DIRECTORS_PER_SLICE,
    )
    return joined.where("ahead < depth").withColumn("actor", F.col("standing.actor"))


def _build_actor_lists(
    acting_credits: DataFrame,
    directing_credits: DataFrame,
    pools: DataFrame,
    affinities: DataFrame,
) -> DataFrame:
    """Rank the non-excluded actors per pool and exclusion group, with sort key ``standing`` and rank ``ahead``."""
    high_fanout_titles = materialize_as_parquet(
        directing_credits.where("crowded").select("troupe", "id", "cast").distinct()
    )
    high_fanout_credits = acting_credits.join(high_fanout_titles, "id", "left_semi")
    exclusions, exclusion_count = materialize_with_count(
        salted_join(high_fanout_credits, high_fanout_titles, ["id"]).select(
            "actor", "troupe"
        )
    )
    pool_rankings = _rank_actor_lists(
        _select_candidate_actors(acting_credits, exclusions, pools, affinities),
        ["pool"],
    )
    default_rankings = pool_rankings.withColumn("troupe", F.lit(_NO_TROUPE))
    if not exclusion_count:
        return default_rankings

    max_depths = affinities.groupBy(_LIST).agg(F.max("depth").alias("depth"))
    queries = lookup_join(
        max_depths,
        high_fanout_titles.groupBy("troupe").agg(F.sum("cast").alias("struck")),
        ["troupe"],
    )
    candidates = _join_to_depth(
        queries.selectExpr(*_LIST, "depth + struck AS depth"), pool_rankings, ["pool"]
    )
    eligible = candidates.join(exclusions, ["actor", "troupe"], "left_anti")
    return default_rankings.unionByName(
        _rank_actor_lists(eligible.select(*_LIST, "standing"), _LIST)
    )


def _score_candidates(affinities: DataFrame, rankings: DataFrame) -> DataFrame:
    """Score the actors within each director's search depth, pruning those below the director's lower bound."""
    score = F.expr("leaning * (-standing.negated_titles / pool_titles)")
    cutoff_rows = affinities.withColumn("ahead", F.col("depth") - 1).join(
        rankings, [*_LIST, "ahead"]
    )
    lower_bounds = cutoff_rows.groupBy("director").agg(F.max(score).alias("floor"))
    candidates = _join_to_depth(
        affinities.join(materialize_as_parquet(lower_bounds), "director", "left"),
        rankings,
        _LIST,
    )
    scored = candidates.withColumn("score", score).where(
        "actor <> director AND score >= coalesce(floor, 0)"
    )
    return scored.select("director", "depth", "actor", "score", "pool")


def _rank_new_candidates(
    candidates: DataFrame, known_pairs: DataFrame, top_k: int
) -> DataFrame:
    """Return each director's ``top_k`` candidates with their rank (``place``), excluding ``known_pairs``.

    A single shuffle co-locates candidates and known pairs. Skewed directors are salted by actor hash.
    """

    def select_top_k(df: DataFrame, *key: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*key).orderBy(F.desc("score"), "actor")
        )
        return df.withColumn("place", rank).where(F.col("place") <= top_k)

    salt = F.expr(f"pmod(xxhash64(actor), depth DIV {PLACES_PER_SLICE} + 1)")
    pairs = (
        candidates.unionByName(known_pairs, allowMissingColumns=True)
        .withColumn("slice", salt)
        .drop("depth")
    )
    by_actor = pairs.repartition("director", "slice").groupBy(
        "director", "slice", "actor"
    )
    best_scores = by_actor.agg(
        F.expr("max(struct(score, pool)) AS best"),
        F.expr("bool_or(score IS NULL) AS known"),
    )
    new_candidates = best_scores.where("NOT known").select(
        "director", "slice", "actor", "best.*"
    )
    return select_top_k(
        select_top_k(new_candidates, "director", "slice"), "director"
    ).select("director", "place", "actor", "score", "pool")


def recommend_actors(
    titles: DataFrame, credits: DataFrame, top_k: int = SUGGESTIONS
) -> DataFrame:
    """Return each director's ``top_k`` new actors: ``place``, ``actor_name``, ``score`` and the pool as ``reason``."""
    spark = credits.sparkSession
    named_credits = filter_named_credits(credits)
    id_encoder, name_encoder = run_concurrently(
        spark,
        lambda: OrdinalEncoder(named_credits.select("id")),
        lambda: OrdinalEncoder(named_credits.select("name")),
    )
    roles = named_credits.select(
        "id", "name", (F.col("role") == DIRECTOR).alias("directs")
    )
    credits = materialize_as_parquet(
        id_encoder.encode(name_encoder.encode(roles, "name"), "id").distinct()
    )
    acting_credits = credits.where("NOT directs").select(
        "id", F.col("name").alias("actor")
    )
    directors = credits.where("directs").select("id", F.col("name").alias("director"))
    named_pools, directing_credits = run_concurrently(
        spark,
        lambda: materialize_as_parquet(
            assign_candidate_pools(titles, credits, id_encoder)
        ),
        lambda: materialize_as_parquet(
            _add_collaborator_stats(directors, acting_credits, top_k)
        ),
    )
    pool_encoder = OrdinalEncoder(named_pools.select("pool"))
    pools_by_title = (
        pool_encoder.encode(named_pools, "pool")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("pool")).alias("pools"))
    )
    pools = materialize_as_parquet(id_encoder.encode(pools_by_title, "id"))
    affinities = materialize_as_parquet(
        _compute_pool_affinities(directing_credits, pools)
    )
    candidates = _score_candidates(
        affinities,
        _build_actor_lists(acting_credits, directing_credits, pools, affinities),
    )

    known_pairs = salted_join(
        acting_credits,
        directing_credits.where("NOT crowded").select("id", "director", "depth"),
        ["id"],
    ).drop("id")
    ranked = name_encoder.decode(
        pool_encoder.decode(
            _rank_new_candidates(candidates, known_pairs, top_k), "pool"
        ),
        "actor",
        "director",
    )
    return ranked.toDF("director_name", "place", "actor_name", "score", "reason")


def casting_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten actors to each director in today's export, excluding past collaborators.

    One row per director and rank (``place``). ``score`` estimates the probability that the actor appears
    in the director's next title, and ``reason`` names the pool that produced it, such as a community or genre.
    """
    export = read_current_export(spark, data_dir)
    return recommend_actors(export.titles, export.credits)
