"""Exact substring deduplication using Burrows-Wheeler transforms (BWTs) built column by column.

A single BWT of the corpus would need a full pass for each byte of the longest document, so the
suffixes are partitioned first. Every window of ``min_length`` bytes has an *anchor* (a minimizer):
the smallest hash among its shorter substrings. Equal windows have equal anchors.
Consecutive windows with the same anchor form a *piece*, which is shorter than twice ``min_length``.

1. Each block of documents reports its anchors and receives those that also occur in another document.
2. Each block sends the pieces with shared anchors to the anchor's bucket.
3. Each bucket builds the BWT and LCP array of its distinct pieces. Suffixes sharing a ``min_length``-byte
   prefix are adjacent there, and all except those from the earliest document are duplicates.
4. Each block removes its duplicate spans.

Hot keys cannot overload a task: a block reports each anchor once and sends each piece for only one
document, and anchors with too many pieces are repartitioned by the hash of the full window.
"""

from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Ragged,
    bytes_to_ragged,
    mark_run_starts,
    read_uint64_windows,
    hash_slices,
    mix64,
    concat_ranges,
    sliding_extreme,
)
from reelmart.llm.bwt import END, build_bwts, build_inverse_suffix_array
from reelmart.llm.corpus import (
    ROW_BYTES,
    doc_id,
    prepare_join_keys,
    deduplicate_by_id,
    sanitize_text,
)
from reelmart.llm.cuts import (
    SPAN_REMOVAL_SCHEMA,
    remove_spans,
    merge_spans,
    build_unchanged_rows,
)
from reelmart.llm.parcels import RecordCodec
from reelmart.operators.skew import lookup_join
from reelmart.storage.scratch import get_checkpoint_folder, materialize_as_parquet

MAX_ANCHOR_LENGTH = 24
# Batch sizes that keep each step's arrays in the CPU cache.
WINDOWS_PER_STEP = 2**15
PIECES_PER_TRANSFORM = 2**12

_Key = tuple[pa.Scalar, ...]
_MAX_ID = np.iinfo(np.int64).max


class _Pieces(NamedTuple):
    """Byte ranges within a block, each with the hash used as its partition key."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> "_Pieces":
        return _Pieces(*(field[mask] for field in self))


def _sort_by_id(block: pa.Table) -> tuple[np.ndarray, Ragged]:
    """Return a block's ids and texts sorted by id, so byte offsets are stable across steps and retries."""
    block = block.sort_by("doc_id")
    return block["doc_id"].to_numpy(), bytes_to_ragged(block["text"])


def _positions_to_rows(texts: Ragged, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(texts.offsets, positions, "right") - 1


class _TaskSteps:
    """Executor-side logic for the four deduplication steps."""

    def __init__(self, min_length: int, num_buckets: int, crowd: int, scratch: str):
        self.min_length = min_length
        self.buckets = num_buckets
        self.crowd = crowd
        self.scratch = scratch
        self.anchor_length = min((min_length + 1) // 2, MAX_ANCHOR_LENGTH)
        self.windows = min_length - self.anchor_length + 1
        self.width = min_length + self.windows - 1
        self.reports = RecordCodec(anchor="u4", pieces="u4", several_documents="?")
        self.answers = RecordCodec(anchor="u4", crowded="?")
        self.pieces = RecordCodec(
            doc_id="i8", start="u4", length="u4", anchor="u2", symbols=f"S{self.width}"
        )
        self.repeats = RecordCodec(start="u4", length="u4")

    def _window_anchors(self, data: np.ndarray) -> np.ndarray:
        lanes = read_uint64_windows(data) & LOW_BYTE_MASKS[min(self.anchor_length, 8)]
        lanes *= GOLDEN_RATIO_64
        lanes ^= lanes >> 29
        num_hashes = len(data) - self.anchor_length + 1
        hashes = np.zeros(num_hashes, np.uint64)
        for offset in (
            *range(0, self.anchor_length - 8, 8),
            max(self.anchor_length - 8, 0),
        ):
            hashes += lanes[offset : offset + num_hashes]
            hashes *= GOLDEN_RATIO_64
        return sliding_extreme(np.minimum, hashes, self.windows)

    def _split(self, texts: Ragged) -> _Pieces:
        """Split a block into ordered pieces that cover every window of every text exactly once."""
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(
            0, len(texts.values) - self.min_length + 1, WINDOWS_PER_STEP
        ):
            batch_anchors = self._window_anchors(
                texts.values[start : start + WINDOWS_PER_STEP + self.min_length - 1]
            )
            run_starts = np.flatnonzero(mark_run_starts(batch_anchors))
            starts.append(start + run_starts)
            anchors.append(batch_anchors[run_starts])
        run_starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)

        bounds = np.sort(
            np.concatenate([run_starts[mark_run_starts(anchors)], texts.offsets])
        )
        segment_starts = bounds[bounds < len(texts.values)]
        text_ends = texts.offsets[_positions_to_rows(texts, segment_starts) + 1]
        segment_ends = np.minimum(
            bounds[1 : len(segment_starts) + 1], text_ends - self.min_length + 1
        )
        # Periodic text can keep the same anchor indefinitely, so split long runs at the maximum piece length.
        piece_counts = np.maximum(-((segment_starts - segment_ends) // self.windows), 0)
        starts = (
            np.repeat(segment_starts, piece_counts)
            + concat_ranges(0, piece_counts) * self.windows
        )
        ends = (
            np.minimum(starts + self.windows, np.repeat(segment_ends, piece_counts))
            + self.min_length
            - 1
        )
        return _Pieces(
            starts,
            ends,
            self._addressed(anchors[np.searchsorted(run_starts, starts, "right") - 1]),
        )

    def _addressed(self, hashes: np.ndarray) -> np.ndarray:
        """Return hashes with the bucket id in the upper 32 bits. Anchor collisions only cost extra comparisons."""
        hashes = mix64(hashes)
        return ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def _symbols(self, texts: Ragged, pieces: _Pieces) -> np.ndarray:
        """Return the pieces as padded strings. UTF-8 never uses 255, so adding 1 frees 0 as the terminator."""
        padded = np.concatenate([texts.values + 1, np.zeros(self.width, np.uint8)])
        strings = sliding_window_view(padded, self.width)[pieces.starts]
        strings *= np.arange(self.width) < (pieces.ends - pieces.starts)[:, None]
        return strings.view(f"S{self.width}").ravel()

    def _single_windows(self, texts: Ragged, pieces: _Pieces) -> _Pieces:
        starts = concat_ranges(
            pieces.starts, pieces.ends - pieces.starts - self.min_length + 1
        )
        ends = starts + self.min_length
        return _Pieces(
            starts, ends, self._addressed(hash_slices(texts.values, starts, ends))
        )

    def _seen_earlier(self, texts: Ragged, pieces: _Pieces) -> np.ndarray:
        """Flag pieces that also occur in an earlier document of the same block. Pieces must be sorted by offset."""
        _, first_indices, inverse = np.unique(
            self._symbols(texts, pieces), return_index=True, return_inverse=True
        )
        rows = _positions_to_rows(texts, pieces.starts)
        return rows > rows[first_indices[inverse]]

    def report_anchors(self, key: _Key, block: pa.Table) -> pa.Table:
        _, texts = _sort_by_id(block)
        pieces = self._split(texts)
        order = np.argsort(pieces.anchors)
        anchors = pieces.anchors[order]
        rows = _positions_to_rows(texts, pieces.starts)[order]
        run_starts = np.flatnonzero(mark_run_starts(anchors))
        return self.reports.pack(
            key[0].as_py(),
            anchors[run_starts] >> 32,
            anchor=anchors[run_starts],
            pieces=np.diff(run_starts, append=len(anchors)),
            several_documents=np.minimum.reduceat(rows, run_starts)
            < np.maximum.reduceat(rows, run_starts),
        )

    def answer_shared(self, key: _Key, packed_reports: pa.Table) -> pa.Table:
        reports = self.reports.unpack(packed_reports)
        _, inverse, block_counts = np.unique(
            reports["anchor"], return_inverse=True, return_counts=True
        )
        is_shared = (block_counts[inverse] > 1) | reports["several_documents"]
        is_hot = (np.bincount(inverse, reports["pieces"]) > self.crowd)[inverse]
        receivers = reports["sender"][is_shared]
        return self.answers.pack(
            key[0].as_py(),
            receivers,
            anchor=reports["anchor"][is_shared],
            crowded=is_hot[is_shared],
        )

    def send_pieces(
        self, key: _Key, block: pa.Table, packed_responses: pa.Table
    ) -> pa.Table:
        doc_ids, texts = _sort_by_id(block)
        responses = self.answers.unpack(packed_responses)
        pieces = self._split(texts)
        response_indices = pc.index_in(
            pieces.anchors, pa.array(responses["sender"] << 32 | responses["anchor"])
        )
        pieces = pieces.where(
            response_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        is_hot = responses["crowded"][response_indices.drop_null().to_numpy()]
        is_duplicate = self._seen_earlier(texts, pieces)
        windows = self._single_windows(texts, pieces.where(is_hot & ~is_duplicate))
        is_duplicate_window = self._seen_earlier(texts, windows)

        unresolved = _Pieces(
            *np.hstack(
                [
                    pieces.where(~is_hot & ~is_duplicate),
                    windows.where(~is_duplicate_window),
                ]
            )
        )
        starts, ends = merge_spans(
            texts,
            *np.hstack(
                [pieces.where(is_duplicate), windows.where(is_duplicate_window)]
            )[:2],
        )
        # Duplicate spans already resolved within the block are passed through with empty symbols.
        outgoing = _Pieces(
            *np.hstack(
                [unresolved, (starts, ends, np.full(len(starts), key[0].as_py() << 32))]
            )
        )
        return self.pieces.pack(
            key[0].as_py(),
            outgoing.anchors >> 32,
            doc_id=doc_ids[_positions_to_rows(texts, outgoing.starts)],
            start=outgoing.starts,
            length=outgoing.ends - outgoing.starts,
            anchor=outgoing.anchors,
            symbols=np.append(
                self._symbols(texts, unresolved), np.zeros(len(starts), "S1")
            ),
        )

    def _repeated_windows(
        self, pieces: Mapping[str, np.ndarray], indices: np.ndarray
    ) -> np.ndarray:
        """Flag windows that occur in an earlier document, for the pieces at ``indices`` (sorted by anchor)."""
        run_starts = np.flatnonzero(mark_run_starts(pieces["anchor"][indices]))
        batches = [
            slice(*bounds)
            for bounds in pairwise(
                [
                    *run_starts[mark_run_starts(run_starts // PIECES_PER_TRANSFORM)],
                    len(indices),
                ]
            )
        ]
        unique_pieces = [
            np.unique(pieces["symbols"][indices[batch]], return_inverse=True)
            for batch in batches
        ]
        matrices = [
            strings.view(np.uint8).reshape(-1, self.width)
            for strings, _ in unique_pieces
        ]
        transforms = build_bwts(matrices, self.scratch) if batches else ()

        is_duplicate = np.zeros((len(indices), self.windows), bool)
        for transform, strings, (_, inverse), batch in zip(
            transforms, matrices, unique_pieces, batches, strict=True
        ):
            lcp_intervals = np.cumsum(transform.lcp < self.min_length, dtype=np.int32)
            window_ids = lcp_intervals[
                build_inverse_suffix_array(strings, transform.bwt)[:, : self.windows]
            ][inverse]
            doc_ids = np.repeat(pieces["doc_id"][indices[batch]], self.windows).reshape(
                window_ids.shape
            )
            min_doc_ids = np.full(lcp_intervals[-1] + 1, _MAX_ID)
            np.minimum.at(min_doc_ids, window_ids.ravel(), doc_ids.ravel())
            is_duplicate[batch] = (min_doc_ids[window_ids] < doc_ids) & (
                strings[inverse, self.min_length - 1 :] != END
            )
        return is_duplicate

    def find_repeats(self, key: _Key, packed_pieces: pa.Table) -> pa.Table:
        pieces = self.pieces.unpack(packed_pieces)
        is_resolved = pieces["symbols"] == b""
        unresolved = np.flatnonzero(~is_resolved)
        unresolved = unresolved[np.argsort(pieces["anchor"][unresolved], kind="stable")]
        piece_indices, bounds = np.nonzero(
            np.diff(
                self._repeated_windows(pieces, unresolved), prepend=False, append=False
            )
        )
        piece_indices = unresolved[piece_indices[::2]]
        run_starts = bounds[::2]
        run_ends = bounds[1::2]
        return self.repeats.pack(
            key[0].as_py(),
            np.append(pieces["sender"][piece_indices], pieces["sender"][is_resolved]),
            start=np.append(
                pieces["start"][piece_indices] + run_starts,
                pieces["start"][is_resolved],
            ),
            length=np.append(
                run_ends - run_starts + self.min_length - 1,
                pieces["length"][is_resolved],
            ),
        )

    def cut_repeats(self, block: pa.Table, packed_repeats: pa.Table) -> pa.Table:
        doc_ids, texts = _sort_by_id(block)
        repeats = self.repeats.unpack(packed_repeats)
        spans = merge_spans(
            texts, repeats["start"], repeats["start"] + repeats["length"]
        )
        return pa.table(remove_spans(pa.array(doc_ids), texts, *spans))


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 2**22,
    crowd: int = 2**15,
    scratch: str | None = None,
) -> DataFrame:
    """Deduplicate substrings; return each document's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it is part of a substring of ``min_length`` UTF-8 bytes that also occurs in the
    original text of a document with a smaller id. The result is exact: hashes only control partitioning.
    Spans are byte offsets and may split a multi-byte character, so decode ``kept`` leniently.

    ``block_bytes`` is the amount of text a task loads at once, and ``crowd`` is the piece count above which
    a hot anchor is repartitioned by window; neither affects the result. Tasks write temporary files to
    ``scratch`` (default: the shared checkpoint directory), which PyArrow must be able to open.

    Null text is treated as empty. Repeats within a document are not removed. For duplicate ids, the
    smallest text is used; rows with a null id are excluded from matching and returned unchanged.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    spark = docs.sparkSession
    texts_df = deduplicate_by_id(docs.select(doc_id(), sanitize_text()))
    keyed_df = texts_df.where(F.col("doc_id").isNotNull())

    # Exact duplicates of an earlier document are emptied up front; they contribute no new substrings.
    digest_exprs = (
        "bigint(octet_length(text)) AS n_bytes",
        "unhex(sha2(text, 256)) AS digest",
    )
    digests_df = materialize_as_parquet(keyed_df.selectExpr("doc_id", *digest_exprs))
    min_ids_df = (
        digests_df.where(F.col("n_bytes") >= min_length)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    duplicates_df = prepare_join_keys(
        lookup_join(digests_df, min_ids_df, ["digest"])
        .where("doc_id > first")
        .select("doc_id", "n_bytes")
    )
    emptied_df = duplicates_df.selectExpr(
        "doc_id", "n_bytes", "array(struct(0L AS start, n_bytes AS end))", "X''"
    )

    total_bytes = digests_df.agg(F.sum(F.col("n_bytes") + ROW_BYTES)).first()[0] or 0
    num_blocks = max(
        -(-total_bytes // block_bytes), spark.sparkContext.defaultParallelism
    )
    steps = _TaskSteps(
        min_length, num_blocks, crowd, scratch or get_checkpoint_folder(spark)
    )
    distinct_df = keyed_df.join(duplicates_df, "doc_id", "left_anti")
    blocks = distinct_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
    ).groupBy("block")

    reports_df = blocks.applyInArrow(
        lambda key, block: steps.report_anchors(key, block), steps.reports.schema
    )
    shared_anchors_df = reports_df.groupBy("receiver").applyInArrow(
        lambda key, rows: steps.answer_shared(key, rows), steps.answers.schema
    )
    pieces_df = blocks.cogroup(shared_anchors_df.groupBy("receiver")).applyInArrow(
        lambda key, block, rows: steps.send_pieces(key, block, rows),
        steps.pieces.schema,
    )
    repeats_df = pieces_df.groupBy("receiver").applyInArrow(
        lambda key, rows: steps.find_repeats(key, rows), steps.repeats.schema
    )
    deduped_df = blocks.cogroup(repeats_df.groupBy("receiver")).applyInArrow(
        lambda block, rows: steps.cut_repeats(block, rows), SPAN_REMOVAL_SCHEMA
    )
    return deduped_df.union(emptied_df).union(
        build_unchanged_rows(texts_df.where(F.col("doc_id").isNull()))
    )
