"""Language-independent ratio and length features for the quality classifier."""

import string

import numpy as np

from reelmart.llm.arrays import (
    WHITE_SPACE,
    Ragged,
    mark_run_starts,
    build_normalization_table,
    shingles,
    sorted_unique_per_row,
    hash_words,
)

# Byte categories whose frequency is measured per text. A byte belongs to the first category that lists it.
BYTE_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "spaces": " \t\v\f\r",
    "stops": ".,;:",
    "exclamations": "!?",
    "quotes": "\"'()-",
    "symbols": string.punctuation,
}
# Inclusive upper bounds of the word length bins, in bytes. A final bin holds all longer words.
WORD_LENGTH_BINS = (1, 4, 9, 19)
NUM_FEATURES = len(BYTE_KINDS) + len(WORD_LENGTH_BINS) + 1 + 5

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE)
_LINE_SPLIT_TABLE = bytes.maketrans(b" \n", b"_ ")
_BYTE_KIND_TABLE = bytes(
    next(
        (
            kind
            for kind, chars in enumerate(BYTE_KINDS.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def _histograms(rows: Ragged, num_bins: int) -> np.ndarray:
    return np.bincount(
        rows.owners * num_bins + rows.values, minlength=len(rows.sizes) * num_bins
    ).reshape(-1, num_bins)


def _duplicate_ratio(rows: Ragged) -> np.ndarray:
    return (rows.sizes - sorted_unique_per_row(rows).sizes) / np.maximum(rows.sizes, 1)


def extract_text_features(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return ``NUM_FEATURES`` features per text, scaled to roughly [0, 1], and each text's word count."""
    words, word_lengths = hash_words(texts, _NORMALIZATION_TABLE)
    byte_kinds = np.frombuffer(
        texts.values.tobytes().translate(_BYTE_KIND_TABLE), np.uint8
    )
    byte_counts = _histograms(
        Ragged(byte_kinds - 1, texts.offsets).where(byte_kinds > 0), len(BYTE_KINDS)
    )
    length_counts = _histograms(
        Ragged(np.searchsorted(WORD_LENGTH_BINS, word_lengths), words.offsets),
        len(WORD_LENGTH_BINS) + 1,
    )
    consecutive_repeats = words.totals(
        ~mark_run_starts(words.values) & ~mark_run_starts(words.owners)
    )
    ratios = [
        byte_counts / np.maximum(texts.sizes, 1)[:, None],
        length_counts / np.maximum(words.sizes, 1)[:, None],
        consecutive_repeats / np.maximum(words.sizes, 1),
        _duplicate_ratio(shingles(words, 3)),
        _duplicate_ratio(hash_words(texts, _LINE_SPLIT_TABLE)[0]),
        _duplicate_ratio(words),
    ]
    return (
        np.column_stack([np.sqrt(np.column_stack(ratios)), np.log1p(words.sizes) / 10]),
        words.sizes,
    )
