import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmart.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_split,
    dot_product_packing,
    pack_pieces,
)
from reelmart.llm.tokens import Encoder, read_vocabulary
from tests.llm.support import documents, make_numbered_documents, prose


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_ids_match_tokenizers_library(encode):
    rng = random.Random(1)
    fragments = [
        "'s",
        "'",
        "t",
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        " ",
        "é",
        "語",
        "😀",
        "12",
        "<|endoftext|>",
        "...",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)]
    unicode_chars = map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    texts += [" ".join(f"a{character}'s 1{character}" for character in unicode_chars)]
    texts += [
        prose(rng, 20_000),
        "".join(rng.choices(fragments[:-2], k=80_000)),
        "a" * 100_000,
        " " * 70_000 + "x",
    ]
    encoder = Encoder(read_vocabulary())
    assert all(encoder.encode(text).tolist() == encode(text) for text in texts)


def test_encoder_supports_custom_vocabulary():
    vocabulary = read_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = (
        Tokenizer.from_str(vocabulary).encode("Two Words", add_special_tokens=False).ids
    )
    assert Encoder(vocabulary).encode("Two Words").tolist() == expected


def test_dot_product_packing_matches_reference_implementation():
    rng = random.Random(2)
    limits = SequenceLimits(128, 4, 32)
    demands = [
        (length, 1, rng.randint(0, min(length, 32)))
        for length in rng.choices(range(1, 129), k=300)
    ]
    pending, expected, sequence_id, remaining = list(range(300)), {}, 0, limits
    while pending:
        candidates = [
            piece for piece in pending if all(np.less_equal(demands[piece], remaining))
        ]
        if not candidates:
            sequence_id, remaining = sequence_id + 1, limits
            continue
        best = max(
            candidates,
            key=lambda piece: np.divide(demands[piece], limits)
            @ np.divide(remaining, limits),
        )
        expected[best], remaining = (
            sequence_id,
            limits.tokens - remaining[0],
        ), np.subtract(remaining, demands[best])
        pending.remove(best)
    lengths, _, loss_token_counts = np.array(demands).T
    assert (
        dict(enumerate(zip(*dot_product_packing(lengths, loss_token_counts, limits))))
        == expected
    )


def test_packed_instruction_data_respects_limits_and_round_trips(spark, encode):
    rng = random.Random(3)
    limits = SequenceLimits(200, 5, 60)
    rows = [
        (doc_id, prose(rng, rng.randint(0, 25)), prose(rng, rng.randint(0, 90)))
        for doc_id in range(300)
    ]
    rows += [(doc_id, None, None) for doc_id in range(300, 400)] + [
        (400, prose(rng, 3000), "")
    ]
    pieces_df = tokenize_and_split(
        documents(spark, rows).withColumnRenamed("lang", "question"),
        limits,
        prompt="question",
    )
    packed_df = pack_pieces(pieces_df, limits, pool_pieces=200)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, limits).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        assert len(row.input_ids) == len(row.segment_ids) == len(row.loss_mask) == 200
        assert max(row.segment_ids) <= 5 and sum(row.loss_mask) <= 60

    unpacked = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        assert piece.start == len(unpacked[piece.doc_id])
        row, span = sequences[piece.sequence_id], slice(
            piece.offset, piece.offset + piece.length
        )
        unpacked[piece.doc_id] += zip(row.input_ids[span], row.loss_mask[span])
    assert unpacked == {
        doc_id: [(token, False) for token in encode(prompt)]
        + [(token, True) for token in [*encode(text), 1]]
        for doc_id, text, prompt in rows
    }


def test_padding_is_below_one_percent(spark):
    rng = random.Random(4)
    packed_df = pack_pieces(
        tokenize_and_split(
            make_numbered_documents(
                spark, [prose(rng, int(rng.lognormvariate(5, 1))) for _ in range(800)]
            )
        )
    )
    num_tokens, num_sequences = packed_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens > 0.99 * 2048 * num_sequences


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    pieces_df = tokenize_and_split(
        documents(spark, [(None, "a"), (None, "a"), (1, "b"), (1, "b")])
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS offset", "'x' AS rank", "'x' AS pool")
    ).orderBy("offset")
    assert packed_df.select("sequence_id", "offset", "pool").collect() == [
        (0, offset, "x") for offset in (0, 2, 4, 6)
    ]
    assert sorted(row.doc_id or 0 for row in packed_df.collect()) == [0, 0, 1, 1]
    assert pack_pieces(tokenize_and_split(documents(spark, []))).collect() == []
