"""Exact Jaccard similarity self-join of documents, represented as sets of word shingles.

Uses prefix filtering: two similar sets must share an element of their *prefixes*, the rarest few
elements of each. Spark groups the candidate sets into tiles, and :mod:`.skipping` joins each tile.

1. Deduplicate documents with identical sets, keeping the smallest id.
2. Order shingles by document frequency. Most prefixes then contain only unique shingles, so those
   sets cannot match and are pruned.
3. For each shared prefix shingle, assign the set to a *cell*, a candidate bucket keyed by the smallest
   id containing that shingle. Near duplicates agree on that id, so they are compared in a few cells
   rather than once per shingle.
4. Split cells that are too large for one task into tiles.
5. Reassign large cells of similar but non-matching sets, such as pages from one template, ranking all
   their shingles by frequency. In any matching pair, one set has the first common shingle *early*, within
   about half its prefix, so pairs in which neither set is early are skipped.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    WHITE_SPACE,
    Ragged,
    bytes_to_ragged,
    build_normalization_table,
    lists_to_ragged,
    concat_ranges,
    shingles,
    sorted_unique_per_row,
    hash_words,
)
from reelmart.llm.corpus import (
    doc_id,
    prepare_join_keys,
    map_text_batches,
    deduplicate_by_id,
    sanitize_text,
)
from reelmart.llm.skipping import find_local_components, self_join
from reelmart.llm.stars import find_connected_components
from reelmart.operators.skew import lookup_join
from reelmart.storage.scratch import materialize_with_count, materialize_as_parquet

TILE_SHINGLES = 2**19
# A tile's cost also grows with its number of sets, so each set counts as at least this many shingles.
MIN_WEIGHT = 2**9
# Overlapping tiles only need to connect a large near-duplicate cluster. They are kept smaller because
# the cost is the cluster size times the tile size.
OVERLAPPING_TILE_SETS = 128
# If a cell's unconnected sets fill more tiles than this, reassigning them is cheaper than joining tile by tile.
REASSIGNED_TILES = 4
# Any global order gives the same matches, so only shingles with low hashes are ranked by frequency, and the
# rest follow in hash order. The ranked fraction exceeds the prefix fraction of a set by this margin.
RANKED_SURPLUS = Fraction(3, 20)

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE)


class _JaccardMatcher(NamedTuple):
    width: int
    threshold: Fraction

    def sets(self, batch: pa.RecordBatch) -> Ragged:
        words, _ = hash_words(bytes_to_ragged(batch["text"]), _NORMALIZATION_TABLE)
        hashes = shingles(words, self.width)
        return sorted_unique_per_row(
            Ragged(hashes.values.view(np.int64), hashes.offsets)
        )

    def whole_sets(self, batch: pa.RecordBatch) -> dict[str, Any]:
        return {"doc_id": batch["doc_id"], "shingles": self.sets(batch).to_arrow()}

    def profiles(self, batch: pa.RecordBatch) -> dict[str, Any]:
        sets = self.sets(batch)
        sizes = sets.sizes
        prefix_lengths = (
            sizes + sizes * -self.threshold.numerator // self.threshold.denominator + 1
        )
        is_low_hash = (
            sets.values
            <= int(min(1 - self.threshold + RANKED_SURPLUS, 1) * (2**64 - 1)) - 2**63
        )
        return {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "prefix": prefix_lengths,
            "digest": pa.array(
                [xxhash.xxh3_128_digest(sets.row(row)) for row in range(len(sizes))],
                pa.binary(),
            ),
            "leading": sets.where(
                is_low_hash
                | (concat_ranges(0, sizes) < np.repeat(prefix_lengths, sizes))
            ).to_arrow(),
        }


def _seats(sets: DataFrame) -> DataFrame:
    """Return cell assignments: each set's ``doc_id`` and ``weight`` for every ``cell`` that may contain a match.

    An assignment is ``early`` unless it comes only from the last ``late`` shingles of the set's ``prefix``.
    """
    leading = sets.select("doc_id", F.explode("leading").alias("shingle")).where(
        "shingle IS NOT NULL"
    )
    frequencies = leading.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("cell")
    )
    unique_counts = (
        frequencies.where("holders = 1")
        .groupBy(F.col("cell").alias("doc_id"))
        .agg(F.count("*").alias("own"))
    )
    candidates = (
        sets.join(unique_counts, "doc_id", "left")
        .selectExpr("*", "prefix - coalesce(own, 0) AS open")
        .where("open > 0")
    )
    postings = candidates.select(
        "doc_id", "size", "open", "late", F.explode("leading").alias("shingle")
    )
    shared = lookup_join(postings, frequencies.where("holders > 1"), ["shingle"])
    ranked = shared.groupBy("doc_id", "size", "open", "late").agg(
        F.expr("sort_array(collect_list(struct(holders, shingle, cell))).cell AS cells")
    )
    early_sql = "array_distinct(slice(cells, 1, greatest(open - late, 0)))"
    cell_lists = ranked.selectExpr(
        "*",
        f"posexplode(array({early_sql}, array_except(slice(cells, 1, open), {early_sql})))",
    )
    weight_sql = f"greatest(size, {MIN_WEIGHT}) AS weight"
    return cell_lists.selectExpr(
        "doc_id", weight_sql, "pos = 0 AS early", "explode(col) AS cell"
    )


def _assign_overlapping_tiles(seats: DataFrame) -> DataFrame:
    """Assign one tile per small cell, and hash-partition each large cell twice so that its tiles overlap."""
    tiles_sql = "array(pmod(xxhash64(cell, doc_id), parts), parts + pmod(xxhash64(doc_id, cell, 1), parts))"
    return seats.selectExpr(
        "doc_id", "cell", f"explode(if(parts = 1, array(0L), {tiles_sql})) AS tile"
    )


def _flag_outside_largest_group(seats: DataFrame, stars: DataFrame) -> DataFrame:
    """Flag cell assignments as ``stray`` if their set is outside the cell's largest connected component."""
    labeled = seats.join(stars.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labeled = labeled.withColumn("parent", F.coalesce("parent", "doc_id"))
    component_sizes = labeled.groupBy("cell", "parent").count()
    largest = component_sizes.groupBy("cell").agg(
        F.expr("max(struct(count, parent)).parent AS largest")
    )
    return materialize_as_parquet(
        lookup_join(labeled, largest, ["cell"]).withColumn(
            "stray", F.expr("parent != largest")
        )
    )


def _assign_covering_tiles(seats: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign tiles covering every pair in a cell that has at least one ``stray`` and at least one ``early`` set."""
    # Encode the two flags as a bitmask, kind, which can be recovered from a part number as part % 4.
    with_kind = seats.withColumn("kind", F.expr("2 * int(stray) + int(early)"))
    part_counts_sql = ", ".join(
        f"ceil(sum(if(kind = {kind}, weight, 0)) / {tile_shingles})"
        for kind in range(4)
    )
    part_counts = with_kind.groupBy("cell").agg(
        F.expr(f"if(count(*) > 1, array({part_counts_sql}), NULL) AS counts")
    )
    partners_sql = "if((kind | other) = 3 AND count > 0, sequence(other, 4 * count - 1, 4), array())"
    part_pairs = lookup_join(with_kind, part_counts.dropna(), ["cell"]).selectExpr(
        "doc_id",
        "cell",
        "kind + 4 * pmod(xxhash64(doc_id), counts[kind]) AS part",
        f"explode(flatten(transform(counts, (count, other) -> {partners_sql}))) AS partner",
    )
    return part_pairs.selectExpr(
        "doc_id",
        "cell",
        "shiftleft(least(part, partner), 32) + greatest(part, partner) AS tile",
    )


class JaccardJoin:
    """Jaccard self-join of documents, providing connected components or matching pairs.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Its set contains every shingle of ``width``
    words, or the whole text if that is shorter. Sets match if their Jaccard similarity is at least
    ``threshold``. ``tile_shingles`` bounds memory per task and does not affect results.

    ``members`` has each document's ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with an identical set.

    Text that is null or has no words never matches. Rows with the same id are deduplicated to the
    smallest text. A row with a null id never matches, and all its output ids are null.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        matcher = _JaccardMatcher(width, Fraction(threshold).limit_denominator(10**6))
        self._threshold = matcher.threshold
        self._tile_shingles = tile_shingles
        texts = deduplicate_by_id(docs.select(doc_id(), sanitize_text()))
        profiles = materialize_as_parquet(
            map_text_batches(
                texts,
                matcher.profiles,
                "doc_id long, size long, prefix long, digest binary, leading array<long>",
            )
        )

        eligible = profiles.where("size > 0 AND doc_id IS NOT NULL")
        canonical_ids = eligible.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
        with_set_id = lookup_join(
            eligible.select("doc_id", "digest"), canonical_ids, ["digest"]
        )
        duplicates = prepare_join_keys(
            with_set_id.where("doc_id > set_id").drop("digest")
        )
        self.members = profiles.join(duplicates, "doc_id", "left").selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(set_id, doc_id) AS set_id"
        )

        # Only some shingles are ranked here, so position within the prefix cannot be used for pruning.
        assignments = materialize_as_parquet(
            _seats(
                eligible.join(duplicates, "doc_id", "left_anti").withColumn(
                    "late", F.lit(0)
                )
            )
        )
        num_parts = F.ceil(
            F.greatest(
                F.sum("weight") / tile_shingles, F.count("*") / OVERLAPPING_TILE_SETS
            )
        ).alias("parts")
        cells = assignments.groupBy("cell").agg(F.count("*").alias("sets"), num_parts)
        self._seats = materialize_as_parquet(
            lookup_join(assignments, cells.where("sets > 1"), ["cell"])
        )
        candidates = texts.join(
            prepare_join_keys(self._seats.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        self._sets = materialize_as_parquet(
            map_text_batches(
                candidates, matcher.whole_sets, "doc_id long, shingles array<long>"
            )
        )

    def _per_tile(
        self, tiles: DataFrame, func: Callable[[np.ndarray, Ragged], dict], schema: str
    ) -> DataFrame:
        def process_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            return pa.table(
                func(tile["doc_id"].to_numpy(), lists_to_ragged(tile["shingles"]))
            )

        return (
            self._sets.join(prepare_join_keys(tiles), "doc_id")
            .groupBy("cell", "tile")
            .applyInArrow(process_tile, schema)
        )

    def _stars(self, tiles: DataFrame) -> DataFrame:
        """Return an edge from each set to the smallest id in its tile-local component, instead of all pairs."""
        threshold = self._threshold

        def build_edges(ids: np.ndarray, sets: Ragged) -> dict[str, np.ndarray]:
            parents = ids[find_local_components(sets, threshold)]
            return {"node": ids[parents < ids], "parent": parents[parents < ids]}

        return self._per_tile(tiles, build_edges, "node long, parent long")

    def _reseated(self, seats: DataFrame) -> DataFrame:
        """Reassign the given sets to cells, ranking every shingle by its frequency among those sets."""
        numerator, denominator = self._threshold.as_integer_ratio()
        sets = self._sets.join(
            prepare_join_keys(seats.select("doc_id").distinct()), "doc_id", "left_semi"
        )
        with_size = sets.selectExpr(
            "doc_id", "shingles AS `leading`", "bigint(size(shingles)) AS size"
        )
        # How many of a set's shingles can be missing from any match, and from a match of equal or larger size.
        slack, early_slack = (
            f"size * {denominator - numerator} DIV {divisor}"
            for divisor in (denominator, denominator + numerator)
        )
        return materialize_as_parquet(
            _seats(
                with_size.selectExpr(
                    "*", f"{slack} + 1 AS prefix", f"{slack} - {early_slack} AS late"
                )
            )
        )

    def _meetings(
        self, seats: DataFrame, add_flag: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return tiles covering every match in ``seats`` where ``add_flag`` marks at least one side ``stray``."""
        flagged = add_flag(seats)
        unconnected_weights = (
            flagged.where("stray").groupBy("cell").agg(F.sum("weight").alias("weight"))
        )
        dense_cells = prepare_join_keys(
            unconnected_weights.where(
                F.col("weight") > REASSIGNED_TILES * self._tile_shingles
            ).select("cell")
        )
        tiles = _assign_covering_tiles(
            flagged.join(dense_cells, "cell", "left_anti"), self._tile_shingles
        )
        if dense_cells.isEmpty():
            return tiles
        reassigned_tiles = _assign_covering_tiles(
            add_flag(self._reseated(flagged.join(dense_cells, "cell", "left_semi"))),
            self._tile_shingles,
        )
        # Original and reassigned cells may share an id, so use negative tile ids to avoid collisions.
        return tiles.union(reassigned_tiles.withColumn("tile", -1 - F.col("tile")))

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

        Large near-duplicate clusters take linear time: overlapping tiles connect the cluster, and pairs
        within a component are redundant. Only sets outside it are then compared with the other sets.
        """
        stars = find_connected_components(
            materialize_as_parquet(self._stars(_assign_overlapping_tiles(self._seats)))
        )
        split_cells = self._seats.where("parts > 1")
        if not split_cells.isEmpty():
            new_edges, edge_count = materialize_with_count(
                self._stars(
                    self._meetings(
                        split_cells, partial(_flag_outside_largest_group, stars=stars)
                    )
                )
            )
            stars = (
                find_connected_components(stars.union(new_edges))
                if edge_count
                else stars
            )
        labeled = self.members.join(
            stars.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        return labeled.selectExpr(
            "doc_id", "n_shingles", "coalesce(parent, set_id) AS component_id"
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``set_id``, the larger ``other_id`` and ``similarity``."""
        threshold = self._threshold

        def find_pairs(ids: np.ndarray, sets: Ragged) -> dict[str, np.ndarray]:
            rows, matches, similarities = zip(*self_join(sets, threshold))
            left = np.repeat(rows, list(map(len, matches)))
            right = np.concatenate(matches)
            mask = left < right
            return {
                "set_id": ids[left[mask]],
                "other_id": ids[right[mask]],
                "similarity": np.hstack(similarities)[mask],
            }

        tiles = self._meetings(
            self._seats, lambda seats: seats.withColumn("stray", F.lit(True))
        )
        return self._per_tile(
            tiles, find_pairs, "set_id long, other_id long, similarity double"
        ).distinct()


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each :class:`JaccardJoin` component, preserving all columns.

    Rows with the same id are deduplicated. Rows with a null id or no words are all kept.
    """
    components = JaccardJoin(docs, width, threshold).components()
    duplicate_ids = prepare_join_keys(
        components.where("component_id < doc_id").select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
