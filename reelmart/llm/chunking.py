"""Substring deduplication using content-defined chunking.

Chunk boundaries are the local maxima of a rolling gear hash. They depend only on nearby bytes, so a
passage is chunked the same way wherever it occurs, and an insertion affects only the chunks around it.
Unlike testing the hash against a mask, local maxima give chunks of very uniform length (Bjørner,
Blass and Gurevich, 2010), so even a short passage is likely to contain a complete chunk.
"""

from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    bytes_to_ragged,
    hash_slices,
    lists_to_ragged,
    mix64,
    concat_ranges,
    sliding_extreme,
)
from reelmart.llm.corpus import (
    doc_id,
    map_text_batches,
    deduplicate_by_id,
    sanitize_text,
)
from reelmart.llm.cuts import (
    SPAN_REMOVAL_SCHEMA,
    remove_spans,
    merge_spans,
    build_unchanged_rows,
)

GEAR_TABLE = (mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64) >> 32).astype(
    np.uint32
)
# A byte no longer affects the 32-bit hash after this many shifts.
GEAR_WINDOW = 32


def _find_hash_maxima(texts: Ragged, radius: int) -> np.ndarray:
    """Return the byte offsets where ``hash = (hash << 1) + GEAR[byte]`` is highest within ``radius`` in each text."""
    padding = max(radius, GEAR_WINDOW)
    segment_sizes = np.full(2 * len(texts.offsets) - 1, padding)
    segment_sizes[1::2] = texts.sizes
    in_text = np.repeat(np.arange(len(segment_sizes)) % 2 == 1, segment_sizes)
    hashes = np.zeros(len(in_text), np.uint32)
    hashes[in_text] = GEAR_TABLE.take(texts.values)
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    hashes *= in_text
    window_max = sliding_extreme(np.maximum, hashes, radius)
    candidates = hashes[radius:-radius]
    is_local_max = (candidates > window_max[: -radius - 1]) & (
        candidates >= window_max[radius + 1 :]
    )
    return np.flatnonzero(is_local_max[in_text[radius:-radius]])


def find_chunk_spans(
    texts: Ragged, radius: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of all chunks in a batch, splitting oversized chunks every ``max_bytes``."""
    bounds = np.sort(
        np.concatenate([_find_hash_maxima(texts, radius) + 1, texts.offsets])
    )
    chunk_counts = -(-np.diff(bounds) // max_bytes)
    starts = (
        np.repeat(bounds[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * max_bytes
    )
    return starts, np.minimum(starts + max_bytes, np.repeat(bounds[1:], chunk_counts))


def _align_to_char_boundary(
    data: np.ndarray, offsets: np.ndarray, step: int
) -> np.ndarray:
    """Move offsets that fall inside a UTF-8 character to a boundary, in the direction of ``step``."""
    for _ in range(3):
        offsets = offsets + step * (
            (offsets < len(data)) & (data.take(offsets, mode="clip") >> 6 == 0b10)
        )
    return offsets


def remove_repeated_chunks(
    docs: DataFrame, radius: int = 16, max_bytes: int = 256, min_run: int = 96
) -> DataFrame:
    """Remove chunks that are duplicated across documents.

    Returns ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` UTF-8 bytes per document.

    Each chunk is owned by the smallest ``doc_id`` that contains its 64-bit digest. In other documents, a
    run of such chunks is removed if it has at least ``min_run`` bytes or covers the whole text. Shorter
    runs are treated as common phrases. Chunks average ``2 * radius + 1`` bytes. Owners are found by
    aggregation and the digest is never a join key, so even a very common chunk costs one row per task.

    Only whole chunks are removed, so the edges of a duplicated passage remain. A single word repeated many
    times may remain in full, as its hash has no local maximum. ``remove_repeated_substrings`` is byte-exact.

    Null text is treated as empty, and repetition within a document is allowed. Rows that share an id are
    deduplicated to the smallest text. Rows with a null id are not compared and are returned unchanged.
    """
    if min(radius, max_bytes, min_run) < 1:
        raise ValueError("radius, max_bytes and min_run must be positive")

    def chunk_and_hash(texts: Ragged) -> tuple[np.ndarray, ...]:
        starts, ends = find_chunk_spans(texts, radius, max_bytes)
        row_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        return (
            row_idx,
            starts,
            ends,
            hash_slices(texts.values, starts, ends).view(np.int64),
        )

    def compute_digests(batch: pa.RecordBatch) -> dict[str, Any]:
        row_idx, _, _, digests = chunk_and_hash(bytes_to_ragged(batch["text"]))
        return {"doc_id": batch["doc_id"].take(row_idx), "digest": digests}

    def deduplicate_batch(batch: pa.RecordBatch) -> dict[str, Any]:
        texts = bytes_to_ragged(batch["text"])
        owned_digests = lists_to_ragged(batch["own"])
        row_idx, starts, ends, digests = chunk_and_hash(texts)
        is_duplicate = ~pc.is_in(
            digests + row_idx, pa.array(owned_digests.values + owned_digests.owners)
        ).to_numpy(zero_copy_only=False)
        starts, ends = merge_spans(texts, starts[is_duplicate], ends[is_duplicate])
        starts = _align_to_char_boundary(texts.values, starts, 1)
        ends = _align_to_char_boundary(texts.values, ends, -1)
        doc_sizes = texts.sizes[
            np.searchsorted(texts.offsets[:-1], starts, "right") - 1
        ]
        should_remove = (ends > starts) & (
            ends - starts >= np.minimum(doc_sizes, min_run)
        )
        return remove_spans(
            batch["doc_id"], texts, starts[should_remove], ends[should_remove]
        )

    texts_df = deduplicate_by_id(docs.select(doc_id(), sanitize_text()))
    with_id_df = texts_df.where(F.col("doc_id").isNotNull())
    chunks_df = map_text_batches(
        with_id_df, compute_digests, "doc_id long, digest long"
    )
    owners_df = chunks_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    owned_digests_df = owners_df.groupBy("doc_id").agg(
        F.collect_list("digest").alias("own")
    )
    with_digests_df = with_id_df.join(owned_digests_df, "doc_id", "left").withColumn(
        "own", F.coalesce("own", F.array())
    )
    return map_text_batches(
        with_digests_df, deduplicate_batch, SPAN_REMOVAL_SCHEMA
    ).union(build_unchanged_rows(texts_df.where(F.col("doc_id").isNull())))
