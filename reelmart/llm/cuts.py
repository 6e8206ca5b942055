"""Byte span removal and the output schema shared by both substring deduplication methods."""

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    Ragged,
    ragged_to_binary,
    mark_run_starts,
    sizes_to_offsets,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"
SPAN_REMOVAL_SCHEMA = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"


def merge_spans(
    texts: Ragged, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort a batch's byte spans and merge overlapping or adjacent spans within each text."""
    order = np.argsort(starts)
    starts = starts[order].astype(np.int64)
    ends = np.maximum.accumulate(ends[order].astype(np.int64))
    is_new_span = mark_run_starts(np.searchsorted(texts.offsets, starts, "right"))
    is_new_span[1:] |= starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def remove_spans(
    doc_ids: pa.Array, texts: Ragged, starts: np.ndarray, ends: np.ndarray
) -> dict[str, Any]:
    """Remove already merged spans from a batch of texts and return the ``SPAN_REMOVAL_SCHEMA`` columns."""
    span_offsets = np.searchsorted(starts, texts.offsets)
    text_starts = np.repeat(texts.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return {
        "doc_id": doc_ids,
        "n_bytes": texts.sizes,
        "spans": pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
        "kept": ragged_to_binary(
            Ragged(
                texts.values[keep_mask],
                texts.offsets - sizes_to_offsets(ends - starts)[span_offsets],
            )
        ),
    }


def build_unchanged_rows(texts: DataFrame) -> DataFrame:
    """Build ``SPAN_REMOVAL_SCHEMA`` rows for texts with no spans to remove."""
    return texts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast(SPANS_TYPE).alias("spans"),
        F.col("text").cast("binary").alias("kept"),
    )
