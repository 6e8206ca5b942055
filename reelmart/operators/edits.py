"""Find all pairs of strings at edit distance 1 without an all-pairs comparison.

A single edit leaves either the first or the last half of a string unchanged, so each half serves as a blocking key.
One task searches each block, so a string is shuffled a few times rather than once per character.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.skew import find_hot_keys
from reelmart.storage.scratch import checkpoint, checkpoint_with_count

# Blocks that exceed either limit are too expensive for one task and fall back to per-character signature matching.
MAX_BLOCK_TEXTS = 5_000
MAX_HALF_LENGTH = 32


def _as_struct(df: DataFrame, column: str) -> Column:
    return F.struct(column, *[other for other in df.columns if other != column])


def _repartition_for_fanout(df: DataFrame, key: str) -> DataFrame:
    """Shuffle into smaller partitions ahead of a row fan-out, which AQE cannot anticipate."""
    return df.repartition(
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _drop_singleton_keys(df: DataFrame, *key: str) -> DataFrame:
    """Drop rows whose key occurs only once."""
    return (
        df.withColumn("peers", F.count("*").over(Window.partitionBy(*key)))
        .where("peers > 1")
        .drop("peers")
    )


def _add_blocking_keys(df: DataFrame, column: str) -> DataFrame:
    """Emit each ``row`` with a ``block`` key for its prefix (``at_start``) and its suffix of ``half`` characters.

    For odd lengths, ``half`` is rounded both ways so that a string also shares a block with those one character longer.
    """
    text = F.col("row")[column]
    half_lengths = F.array_distinct(
        F.array(F.floor(F.length(text) / 2), F.ceil(F.length(text) / 2))
    )
    halves = df.select(_as_struct(df, column).alias("row")).withColumn(
        "half", F.explode(half_lengths)
    )
    halves = halves.withColumn("at_start", F.explode(F.lit([True, False])))
    affix = F.when(F.col("at_start"), F.left(text, "half")).otherwise(
        F.right(text, "half")
    )
    return halves.withColumn("block", F.hash("at_start", affix))


def _pairs_within_blocks(halves: DataFrame, column: str) -> DataFrame:
    """Find pairs in each block by joining on variants with at most one character deleted. May return duplicates."""
    blocks = _drop_singleton_keys(_repartition_for_fanout(halves, "block"), "block")

    text = F.col("row")[column]
    rest_length = F.length(text) - F.col("half")
    rest = F.when(F.col("at_start"), F.right(text, rest_length)).otherwise(
        F.left(text, rest_length)
    )
    # Deleting past the end is a no-op. A string whose half was rounded up is the shorter one and needs only that variant.
    positions = (
        "sequence(if(length(rest) < half, length(rest) + 1, 1), length(rest) + 1)"
    )
    hashes = F.expr(
        f"array_distinct(transform({positions}, gap -> xxhash64(block, overlay(rest, '', gap, 1))))"
    )
    variants = blocks.withColumn("rest", rest).select(
        "block", F.explode_outer(hashes).alias("variant"), "row"
    )

    shared = checkpoint(
        _drop_singleton_keys(variants, "block", "variant").drop("block")
    )
    candidates = shared.toDF("variant", "a").join(
        shared.toDF("variant", "b").hint("merge"), "variant"
    )
    a, b = F.col("a")[column], F.col("b")[column]
    return candidates.where((a < b) & (F.levenshtein(a, b) == 1)).drop("variant")


def _find_pairs_by_signature(df: DataFrame, column: str) -> DataFrame:
    """Find pairs among very long or highly similar strings, at the cost of shuffling one row per character.

    A string's signature is the XOR of its (character, position) hashes, so the signature with one character masked
    or deleted can be derived in constant time for any length. Signatures match only for strings one edit apart.
    """
    texts = df.select(
        F.xxhash64(column).alias("text_hash"),
        F.array_remove(F.split(column, ""), "").alias("chars"),
    )
    signature = "aggregate(transform(chars, (char, gap) -> xxhash64(char, gap)), 0L, (all, one) -> all ^ one)"
    # Partition by string before exploding so that the window needs no further shuffle.
    texts = _repartition_for_fanout(
        texts.withColumn("whole", F.expr(signature)), "text_hash"
    )
    chars = texts.selectExpr("text_hash", "whole", "posexplode(chars) AS (gap, char)")
    masked = chars.withColumn("rest", F.expr("whole ^ xxhash64(char, gap)"))
    suffix_window = (
        Window.partitionBy("text_hash")
        .orderBy(F.desc("gap"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    shifted = masked.withColumn(
        "moved",
        F.bit_xor(F.expr("xxhash64(char, gap) ^ xxhash64(char, gap - 1)")).over(
            suffix_window
        ),
    )
    # Keep one deletion per run of repeated characters, since they all produce the same string.
    next_char = F.lag("char").over(
        Window.partitionBy("text_hash").orderBy(F.desc("gap"))
    )
    deletions = shifted.withColumn("following", next_char).where(
        "NOT char <=> following"
    )

    # Force a sort-merge join: the planner underestimates the exploded row count and might broadcast these rows.
    mask_keys = masked.select("rest", "gap", "text_hash").hint("merge")
    substitutions = mask_keys.toDF("rest", "gap", "hash_a").join(
        mask_keys.toDF("rest", "gap", "hash_b"), ["rest", "gap"]
    )
    deletion_keys = deletions.selectExpr(
        "rest ^ coalesce(moved, 0) AS whole", "text_hash AS hash_b", "gap"
    ).hint("merge")
    insertions = texts.selectExpr("whole", "text_hash AS hash_a").join(
        deletion_keys, "whole"
    )
    candidates = (
        substitutions.where("hash_a < hash_b")
        .drop("rest")
        .unionByName(insertions.drop("whole"))
    )

    by_hash = df.select(F.xxhash64(column), _as_struct(df, column))
    pairs = candidates.join(by_hash.toDF("hash_a", "one"), "hash_a").join(
        by_hash.toDF("hash_b", "other"), "hash_b"
    )
    variant_a, variant_b = (
        F.overlay(F.col(side)[column], F.lit(""), F.col("gap") + 1, 1)
        for side in ("one", "other")
    )
    verified = pairs.where(variant_b.isin(variant_a, F.col("one")[column]))
    return verified.select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
    )


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Find pairs of rows whose distinct strings differ by one inserted, deleted or substituted code point.

    Returns both rows as structs ``a`` and ``b``, ordered by ``column``.
    """
    halves = _add_blocking_keys(df, column)
    hot_blocks = checkpoint(find_hot_keys(halves, ["block"], MAX_BLOCK_TEXTS)).select(
        "block", F.lit(True).alias("crowded")
    )
    halves = halves.join(F.broadcast(hot_blocks), "block", "left")
    is_oversized = F.isnotnull("crowded") | (F.col("half") > MAX_HALF_LENGTH)

    pairs = _pairs_within_blocks(halves.where(~is_oversized).drop("crowded"), column)
    oversized, oversized_count = checkpoint_with_count(
        halves.where(is_oversized).select("row.*").distinct()
    )
    if oversized_count:
        pairs = pairs.unionByName(_find_pairs_by_signature(oversized, column))
    # Duplicate pairs come from different tasks, so map-side deduplication would only waste memory.
    return pairs.repartition("a", "b").distinct()
