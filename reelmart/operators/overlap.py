"""Exact set overlap and similarity joins that avoid generating every pair with an element in common.

Sets are given as distinct (``owner``, ``element``) rows. Both joins use prefix filtering
(Chaudhuri, Ganti and Kaushik, ICDE 2006): with elements sorted by ascending frequency, sets with enough
overlap must share one of their rarer elements. The most frequent elements are checked only during verification,
so an element that appears in a third of all sets generates no candidate pairs itself.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.skew import lookup_join, salted_join
from reelmart.storage.scratch import checkpoint, materialize_as_parquet

# Pair generation has a high fan-out, so it uses much smaller salt buckets than an ordinary join.
OWNERS_PER_SLICE = 1_000

# Up to this many owners, generating all pairs shuffles less data than excluding the element and looking it up later.
FEW_OWNERS = 64


def _with_frequency(members: DataFrame, threshold: int = 0) -> DataFrame:
    """Add each element's ``frequency`` and keep the rows where it exceeds ``threshold``."""
    counts = members.groupBy("element").agg(F.count("*").alias("frequency"))
    if threshold:
        # Materialize so that the planner knows the actual size and shuffles the members only if necessary.
        counts = materialize_as_parquet(counts.where(F.col("frequency") > threshold))
    return lookup_join(members, counts, ["element"])


def _select_join_side(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.select(
        "element", *[F.col(column).alias(f"{column}_{suffix}") for column in columns]
    )


def _meetings(
    left: DataFrame, right: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Join on ``element``, returning ``columns`` suffixed ``_a`` and ``_b`` once per element that two owners share."""
    sides = _select_join_side(left, "a", *columns), _select_join_side(
        right, "b", *columns
    )
    return salted_join(
        *sides, ["element"], rows_per_slice=OWNERS_PER_SLICE, tasks=tasks
    ).drop("element")


def _index_sets(members: DataFrame) -> DataFrame:
    """Assign each set of ``size`` two or more an integer ID, ``number``, which is cheaper to shuffle than its owner.

    ``last`` is the set's most frequent element, or null if its frequency does not exceed ``FEW_OWNERS``.
    """
    key = ["in_first", "owner"]
    sizes = (
        members.groupBy(key).agg(F.count("*").alias("size")).where(F.col("size") > 1)
    )
    most_frequent = (
        _with_frequency(members, FEW_OWNERS)
        .groupBy(key)
        .agg(F.max(F.struct("frequency", "element")).alias("last"))
    )
    sets = sizes.join(most_frequent.hint("merge"), key, "left")
    # Checkpoint so that the IDs are stable across downstream tasks.
    return checkpoint(sets.withColumn("number", F.monotonically_increasing_id()))


def _drop_most_frequent_element(members: DataFrame) -> DataFrame:
    """Drop each set's ``last`` (most frequent) element, if it has one."""
    return members.where("NOT element <=> last.element")


def _count_shared_elements(prefix_matches: DataFrame, members: DataFrame) -> DataFrame:
    """Return pairs of set IDs with at least two ``shared`` elements, counting those excluded from the prefixes."""
    # An excluded element can be shared only if both sets have one, and only the rarer one. Look it up in the other set.
    prefix_matches = prefix_matches.selectExpr(
        "number_a",
        "number_b",
        """CASE WHEN last_a <= last_b THEN struct(number_b AS number, last_a.element)
            WHEN last_b < last_a THEN struct(number_a AS number, last_b.element) END AS probe""",
    )
    candidates = (
        prefix_matches.groupBy(prefix_matches.columns)
        .count()
        .where("count > 1 OR probe IS NOT NULL")
    )
    element_lookup = members.where("last IS NOT NULL").select(
        "number", "element", F.lit(1).alias("found")
    )
    probes = candidates.selectExpr(
        "*", "coalesce(probe.number, number_a) AS number", "probe.element"
    )
    joined = probes.join(element_lookup.hint("merge"), ["number", "element"], "left")
    return joined.selectExpr(
        "number_a", "number_b", "count + coalesce(found, 0) AS shared"
    ).where("shared > 1")


def _with_owners(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Look up the ``owner`` and ``size`` for ``number_a`` and ``number_b``, and add them as structs ``a`` and ``b``."""
    owners = sets.select("number", "owner", "size").hint("merge")
    for side in "ab":
        pairs = pairs.join(
            owners.withColumnRenamed("number", f"number_{side}"), f"number_{side}"
        )
        pairs = pairs.withColumn(side, F.struct("owner", "size")).drop("owner", "size")
    return pairs


def find_overlapping_pairs(
    left: DataFrame, right: DataFrame | None = None
) -> DataFrame:
    """Find all pairs of different owners that share at least two elements.

    Pairs take one owner from each input, or both from ``left`` in ascending order if ``right`` is omitted.
    Returns ``owner_a``, ``owner_b``, their ``size_a`` and ``size_b``, and the ``shared`` element count.
    """
    is_self_join = right is None
    members = left.withColumn("in_first", F.lit(True))
    if not is_self_join:
        members = members.unionByName(right.withColumn("in_first", F.lit(False)))
    members = checkpoint(members.where(F.isnotnull("owner") & F.isnotnull("element")))
    sets = _index_sets(members)
    indexed = checkpoint(
        members.join(sets.hint("merge"), ["in_first", "owner"]).drop("owner", "size")
    )

    # At most one of two shared elements is a set's most frequent, so candidate generation can skip that element.
    prefixes = _drop_most_frequent_element(indexed)
    right_prefixes = prefixes if is_self_join else prefixes.where("NOT in_first")
    # Each task aggregates far more pairs than it reads rows, so this join uses more partitions than usual.
    tasks = 2 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_matches = _meetings(
        prefixes.where("in_first"), right_prefixes, "number", "last", tasks=tasks
    )
    if is_self_join:
        prefix_matches = prefix_matches.where("number_a < number_b")

    pairs = _with_owners(_count_shared_elements(prefix_matches, indexed), sets)
    if is_self_join:
        pairs = pairs.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
    else:
        pairs = pairs.where("a.owner <> b.owner")
    columns = [
        F.col(side)[field].alias(f"{field}_{side}")
        for field in ("owner", "size")
        for side in "ab"
    ]
    return pairs.select(*columns, "shared")


def _jaccard_prefixes(
    members: DataFrame, similarity: float, min_shared: int
) -> DataFrame:
    """Return each set's prefix, dropping its most frequent elements while those alone could not meet the thresholds.

    An element's ``tail`` is the number of elements in its set that are at least as frequent.
    """
    owner_window = Window.partitionBy("owner")
    # Each window partition holds one set's distinct frequencies, at most sqrt(2n) for n input rows.
    histogram = (
        members.groupBy("owner", "frequency")
        .count()
        .select(
            "owner",
            "frequency",
            F.sum("count").over(owner_window).alias("size"),
            F.sum("count")
            .over(owner_window.orderBy(F.desc("frequency")))
            .alias("tail"),
        )
    )
    tail = F.col("tail")
    prefix_frequencies = histogram.where(
        (tail >= min_shared) & (tail / F.col("size") >= similarity)
    )
    return lookup_join(members, prefix_frequencies, ["owner", "frequency"]).select(
        "owner", "element", "size", "tail"
    )


def find_similar_sets(
    members: DataFrame, similarity: float, min_shared: int = 1
) -> DataFrame:
    """Find all pairs ``owner_a`` < ``owner_b`` that meet the minimum ``shared`` count and Jaccard ``similarity``."""
    members = checkpoint(_with_frequency(members))
    prefixes = checkpoint(_jaccard_prefixes(members, similarity, min_shared))
    # The overlap of two sets is bounded by the shorter tail at their rarest shared element. The smaller set
    # is only matched against sets at least as large, so it needs a much shorter prefix.
    short_prefixes = prefixes.where(F.expr("tail / (2 * size - tail)") >= similarity)
    candidates = (
        _meetings(prefixes, short_prefixes, "owner", "size", "tail")
        .toDF("owner_b", "size_b", "tail_b", "owner_a", "size_a", "tail_a")
        .where("size_a < size_b OR (size_a = size_b AND owner_a < owner_b)")
        .where(
            F.expr("least(tail_a, tail_b) / (size_a + size_b - least(tail_a, tail_b))")
            >= similarity
        )
        .drop("tail_a", "tail_b")
        .distinct()
    )

    # Verify candidates by looking up the smaller set's elements in the larger one, without collecting either set.
    probes = candidates.join(_select_join_side(members, "a", "owner"), "owner_a")
    intersection = probes.join(
        _select_join_side(members, "b", "owner"), ["owner_b", "element"], "left_semi"
    )
    overlap = F.col("count")
    jaccard = overlap / (F.col("size_a") + F.col("size_b") - overlap)
    matches = (
        intersection.groupBy(candidates.columns)
        .count()
        .where((overlap >= min_shared) & (jaccard >= similarity))
    )
    return matches.select(
        F.least("owner_a", "owner_b").alias("owner_a"),
        F.greatest("owner_a", "owner_b").alias("owner_b"),
        overlap.alias("shared"),
        jaccard.alias("similarity"),
    )
