"""Pack examples into training sequences under joint limits on tokens, segments and loss tokens.

This is a vector bin packing problem. Each sequence is filled using the dot-product heuristic (Panigrahy
et al., 2011): among the pieces that fit, pick the one whose demands best match the remaining capacity.

Pieces are ordered by hash and partitioned into pools of a few thousand, which are packed independently. Each
pool has a representative mix of lengths and wastes about one sequence. Source skew and duplicates cannot enlarge it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import (
    Ragged,
    ragged_to_binary,
    bytes_to_ragged,
    sizes_to_offsets,
)
from reelmart.llm.corpus import bounded_batches, doc_id, sanitize_text
from reelmart.llm.sharding import prefix_sums
from reelmart.llm.tokens import Encoder, read_vocabulary
from reelmart.storage.scratch import materialize_as_parquet

POOL_PIECES = 4096
_PIECE_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"


class SequenceLimits(NamedTuple):
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def _split_example(
    total_tokens: int, prompt: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start, length, loss tokens, ``total_tokens``) per piece. Every piece but the last reaches a limit."""
    start = 0
    while start < total_tokens:
        end = min(
            start + limits.tokens, max(start, prompt) + limits.loss_tokens, total_tokens
        )
        yield start, end - start, max(end - max(start, prompt), 0), total_tokens
        start = end


def tokenize_and_split(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    vocabulary: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize examples and split those that exceed the sequence limits.

    An example is the optional ``prompt`` column followed by ``text`` and ``eos_id``. Prompt tokens are
    excluded from the loss. Each piece has ``doc_id``, ``start``, ``length``, ``loss_tokens``, the example's
    ``doc_tokens``, and ``ids`` encoded as little-endian 32-bit integers. The ``vocabulary`` file is only
    needed on the driver.

    Null text or prompts are treated as empty, so every row yields at least the EOS token. Null and
    duplicate ids are passed through.
    """
    if min(limits) < 1:
        raise ValueError("all limits must be positive")
    broadcast_vocabulary = examples.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(broadcast_vocabulary.value)
        eos = np.array([eos_id], np.uint32)
        for batch in bounded_batches(batches):
            ids, pieces = [], []
            for row, texts in enumerate(
                zip(batch["prompt"].to_pylist(), batch["text"].to_pylist())
            ):
                prompt_ids, text_ids = map(encoder.encode, texts)
                ids += prompt_ids, text_ids, eos
                pieces += (
                    (row, *piece)
                    for piece in _split_example(
                        len(prompt_ids) + len(text_ids) + 1, len(prompt_ids), limits
                    )
                )
            rows, starts, lengths, loss_tokens, totals = np.array(pieces).T
            binary_ids = ragged_to_binary(
                Ragged(np.concatenate(ids, dtype="<u4"), sizes_to_offsets(lengths))
            )
            metadata = {
                "start": starts,
                "length": lengths,
                "loss_tokens": loss_tokens,
                "doc_tokens": totals,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(rows), **metadata, "ids": binary_ids}
            )

    texts = examples.select(
        doc_id(),
        (sanitize_text(prompt) if prompt else F.lit("")).alias("prompt"),
        sanitize_text(),
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def dot_product_packing(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset within that sequence. Ties are broken by input order."""
    if (
        lengths.max(initial=0) > limits.tokens
        or loss_tokens.max(initial=0) > limits.loss_tokens
        or limits.segments < 1
    ):
        raise ValueError("a piece exceeds the limits; cut it under the same ones")
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    unassigned, sequence = np.arange(len(lengths)), 0
    while len(unassigned):
        tokens_left = limits.tokens
        loss_left = limits.loss_tokens
        candidates = unassigned
        # Every piece uses one segment, so the segment limit affects all scores equally and only bounds the loop.
        for _ in range(limits.segments):
            length_scores = lengths[candidates] * (tokens_left / limits.tokens**2)
            best = candidates[
                np.argmax(
                    length_scores
                    + loss_tokens[candidates] * (loss_left / limits.loss_tokens**2)
                )
            ]
            sequences[best], offsets[best] = sequence, limits.tokens - tokens_left
            tokens_left = tokens_left - lengths[best]
            loss_left = loss_left - loss_tokens[best]
            unassigned = unassigned[unassigned != best]
            candidates = candidates[
                (candidates != best)
                & (lengths[candidates] <= tokens_left)
                & (loss_tokens[candidates] <= loss_left)
            ]
            if not len(candidates):
                break
        sequence += 1
    return sequences, offsets


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and gapless, to the output of :func:`tokenize_and_split`.

    Only ``doc_id``, ``start``, ``length`` and ``loss_tokens`` are required. The result is independent of
    input partitioning. All rows, including duplicates, are packed. Existing ``sequence_id`` or
    ``offset`` columns are replaced, and other columns are preserved.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        sequences, offsets = dot_product_packing(
            pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
        )
        return pa.table(
            {
                "rank": pool["rank"],
                "pool": pool["pool"],
                "sequence": sequences,
                "offset": offsets,
            }
        )

    ranked = prefix_sums(
        pieces.drop("sequence_id", "offset"), F.lit(1), [F.xxhash64("doc_id", "start")]
    )
    pools = ranked.selectExpr(
        f"rank DIV {pool_pieces} AS pool", "rank", "row.length", "row.loss_tokens"
    )
    assignments = materialize_as_parquet(
        pools.groupBy("pool").applyInArrow(
            pack_pool, "rank long, pool long, sequence long, offset long"
        )
    )
    sequence_counts = assignments.groupBy("pool").agg(
        (F.max("sequence") + 1).alias("sequences")
    )
    pool_offsets = prefix_sums(sequence_counts, F.col("sequences"), ["pool"]).select(
        "row.pool", "before"
    )
    with_sequence_id = assignments.join(pool_offsets, "pool").selectExpr(
        "rank", "before + sequence AS sequence_id", "offset"
    )
    return ranked.join(with_sequence_id, "rank").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build ``input_ids``, ``segment_ids`` and ``loss_mask`` for each ``sequence_id`` from :func:`pack_pieces`.

    All three are padded to the token limit. Segment ids start at 1, and padding is segment 0.
    """

    @F.arrow_udf("array<int>")
    def unpack(ids: pa.Array) -> pa.Array:
        data = bytes_to_ragged(ids)
        return Ragged(data.values.view("<i4"), data.offsets // 4).to_arrow()

    def build_padded_sql(piece_sql: str, pad_value: object) -> str:
        return f"concat(flatten(transform(pieces, (piece, at) -> {piece_sql})), array_repeat({pad_value}, padding))"

    sequences = (
        packed.withColumn("ids", unpack("ids"))
        .groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, int(length) size, int(loss_tokens) loss, ids))) AS pieces"
            ),
            F.expr(f"int({limits.tokens} - sum(length)) AS padding"),
        )
    )
    mask_sql = "concat(array_repeat(false, piece.size - piece.loss), array_repeat(true, piece.loss))"
    return sequences.selectExpr(
        "sequence_id",
        f"{build_padded_sql('piece.ids', pad_id)} AS input_ids",
        f"{build_padded_sql('array_repeat(at + 1, piece.size)', 0)} AS segment_ids",
        f"{build_padded_sql(mask_sql, 'false')} AS loss_mask",
    )
