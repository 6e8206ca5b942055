import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.arrays import bytes_to_ragged
from reelmart.llm.bwt import build_bwts, build_inverse_suffix_array
from reelmart.llm.chunking import GEAR_TABLE, find_chunk_spans, remove_repeated_chunks
from reelmart.llm.suffixes import remove_repeated_substrings
from tests.llm.support import collect_by_id, documents, make_numbered_documents, prose


def mask_to_spans(mask):
    edges = np.flatnonzero(
        np.diff(np.array(mask, bool), prepend=False, append=False)
    ).tolist()
    return list(zip(edges[::2], edges[1::2]))


def remove_spans(data, spans):
    bounds = [0, *(edge for span in spans for edge in span), len(data)]
    return (
        len(data),
        spans,
        b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
    )


def outcome(df):
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for doc_id, row in collect_by_id(df).items()
    }


def reference_window_dedup(rows, window_size):
    seen_windows, expected = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = [False] * len(data)
        for start, window in enumerate(windows):
            if window in seen_windows:
                duplicate_mask[start : start + window_size] = [True] * window_size
        seen_windows.update(windows)
        expected[doc_id] = remove_spans(data, mask_to_spans(duplicate_mask))
    return expected


def reference_chunks(data, radius=16, max_bytes=256):
    hashes, rolling_hash = [], 0
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**32
        hashes.append(rolling_hash)
    chunks, start = [], 0
    for pos, value in enumerate(hashes):
        before = hashes[max(pos - radius, 0) : pos]
        after = hashes[pos + 1 : pos + 1 + radius]
        if (
            value > max(before, default=0)
            and value >= max(after, default=0)
            or pos + 1 in (start + max_bytes, len(data))
        ):
            chunks.append(data[start : pos + 1])
            start = pos + 1
    return chunks


def make_corpus_with_repeats(seed):
    rng = random.Random(seed)
    passages = [prose(rng, size) for size in (5, 7, 8, 9, 20, 60, 200)]
    texts = [
        " ".join(
            rng.choice([prose(rng, 12), *passages]) for _ in range(rng.randint(1, 4))
        )
        for _ in range(120)
    ]
    texts += [
        *texts[:10],
        None,
        "",
        "short",
        "short",
        "x" * 49,
        "x" * 50,
        "x" * 900,
        "ab" * 300,
        "ba" * 200,
        "語" * 90,
    ]
    texts += ["語" * 40 + "誤", prose(rng, 20_000) + passages[-1]]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def test_bwt_matches_naive_suffix_sort(tmp_path):
    rng = random.Random(1)
    collections = [
        [bytes(rng.choices(b"abc", k=rng.randint(1, 9))) for _ in range(size)]
        for size in (1, 7, 60)
    ]
    matrices = [
        np.array(strings, "S9").view(np.uint8).reshape(-1, 9) for strings in collections
    ]
    transforms = list(build_bwts(matrices, str(tmp_path)))
    for strings, matrix, (bwt, lcp) in zip(
        collections, matrices, transforms, strict=True
    ):
        suffixes = sorted(
            (text[pos:], row, pos)
            for row, text in enumerate(strings)
            for pos in range(len(text) + 1)
        )
        assert bwt.tolist() == [
            strings[row][pos - 1] if pos else 0 for _, row, pos in suffixes
        ]
        assert lcp.tolist() == [0] + [
            len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
        ]
        ranks = build_inverse_suffix_array(matrix, bwt)
        assert all(
            ranks[row, pos] == rank
            for rank, (suffix, row, pos) in enumerate(suffixes)
            if suffix
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "settings",
    [{}, {"block_bytes": 20_000, "crowd": 3}, {"min_length": 7}, {"min_length": 300}],
)
def test_substring_dedup_matches_sliding_window_reference(spark, settings):
    rows = make_corpus_with_repeats(2)
    deduped_df = remove_repeated_substrings(documents(spark, rows), **settings)
    assert outcome(deduped_df) == reference_window_dedup(
        rows, settings.get("min_length", 50)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(random.Random(3).choices("abcdefgh", k=80))
    actual = outcome(
        remove_repeated_substrings(
            make_numbered_documents(spark, [text[:40], text[40:]] * 20 + [text])
        )
    )
    assert not any(spans for _, spans, _ in actual.values())


def test_chunks_match_gear_hash_reference():
    texts = [text or "" for _, text in make_corpus_with_repeats(4)[:-1]]
    batch = bytes_to_ragged(pa.array(texts))
    actual = [
        batch.values[start:end].tobytes()
        for start, end in zip(*find_chunk_spans(batch, 16, 256))
    ]
    assert actual == [
        chunk for text in texts for chunk in reference_chunks(text.encode())
    ]


def test_chunk_dedup_matches_set_based_reference(spark):
    rows = [
        (doc_id, (text or "").encode("ascii", "ignore").decode())
        for doc_id, text in make_corpus_with_repeats(5)
    ]
    seen_chunks, expected = set(), {}
    for doc_id, text in sorted(rows):
        chunks = reference_chunks(text.encode())
        spans = mask_to_spans([chunk in seen_chunks for chunk in chunks for _ in chunk])
        expected[doc_id] = remove_spans(
            text.encode(),
            [(start, end) for start, end in spans if end - start >= min(96, len(text))],
        )
        seen_chunks.update(chunks)
    assert outcome(remove_repeated_chunks(documents(spark, rows))) == expected


def test_chunk_dedup_removes_short_exact_duplicates_but_keeps_short_shared_prefixes(
    spark,
):
    rng = random.Random(8)
    texts = [
        "a",
        "語é",
        *("".join(rng.choices("abcdefgh ", k=size)) for size in (20, 60, 95)),
    ]
    unique_texts = ["", f"{texts[-1]} {prose(rng, 40)}"]
    actual = outcome(
        remove_repeated_chunks(make_numbered_documents(spark, texts * 2 + unique_texts))
    )
    assert [actual[doc_id][2].decode() for doc_id in sorted(actual)] == texts + [
        ""
    ] * len(texts) + unique_texts


def test_chunk_dedup_detects_shifted_passages_and_preserves_utf8_boundaries(spark):
    rng = random.Random(6)
    passages = [prose(rng, 51) for _ in range(100)]
    texts = [
        f"{prose(rng, rng.randint(1, 80))} {passage} {prose(rng, 30)}"
        for passage in passages * 2
    ]
    actual = outcome(remove_repeated_chunks(make_numbered_documents(spark, texts)))
    assert [bool(actual[doc_id][1]) for doc_id in range(200)] == [False] * 100 + [
        True
    ] * 100
    assert all(
        actual[doc_id][2].decode().endswith(texts[doc_id][-100:])
        for doc_id in range(200)
    )


@pytest.mark.parametrize("remove", [remove_repeated_substrings, remove_repeated_chunks])
def test_handles_null_ids_duplicate_ids_and_empty_input(spark, remove):
    text = prose(random.Random(7), 80)
    rows = [
        (None, text),
        (None, text),
        (2, text),
        (2, text),
        (3, text),
        (4, "b"),
        (4, "a"),
        (5, None),
    ]
    actual = sorted(
        (row.doc_id or 0, row.kept.decode())
        for row in remove(documents(spark, rows)).collect()
    )
    assert actual == [(0, text), (0, text), (2, text), (3, ""), (4, "a"), (5, "")]
    assert remove(documents(spark, [])).collect() == []
