"""Encoding of full texts to token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CHUNK_CHARS = 2**15

# The byte-level BPE pre-tokenization pattern, and the bytes that its vocabulary files store without remapping.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Byte-level BPE tokens never cross the end of a word, so it is safe to split there.
_WORD_END = re.compile(r"(?<=\S)[ \n]")


def read_vocabulary(path: str | None = None) -> str:
    """Read a vocabulary file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the vocabulary is byte-level BPE with ids in merge order and no extra options."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
    ):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    added_tokens = config["added_tokens"]
    if any(
        token["lstrip"] or token["rstrip"] or _WORD_END.search(token["content"])
        for token in added_tokens
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merge_ids == list(range(256, 256 + len(merge_ids)))


def _iter_text_chunks(text: str) -> Iterator[str]:
    start = 0
    while boundary := _WORD_END.search(text, start + CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Encoder:
    """Text encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    Plain byte-level BPE runs on tiktoken with the same merges, which is several times faster, and is
    chunked to bound memory use. Falls back to ``tokenizers`` for all other vocabularies, and for
    chunks that contain an added token or an extremely long word.
    """

    def __init__(self, vocabulary: str):
        config = json.loads(vocabulary)
        self._vocabulary, self._merges = vocabulary, None
        self._added = [token["content"] for token in config["added_tokens"]]
        if _is_plain_byte_bpe(config):
            unicode_to_byte = dict(
                enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256)
            )
            tokens = (
                item
                for item in config["model"]["vocab"].items()
                if item[0] not in self._added
            )
            ranks = {
                token.translate(unicode_to_byte).encode("latin-1"): rank
                for token, rank in tokens
            }
            self._merges = tiktoken.Encoding(
                "vocabulary",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_stretch(self, text: str) -> np.ndarray:
        if (
            not self._merges
            or len(text) > 2 * CHUNK_CHARS
            or any(token in text for token in self._added)
        ):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._merges.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text as a ``uint32`` array."""
        chunks = filter(None, _iter_text_chunks(text) if self._merges else [text])
        return np.concatenate(
            [np.zeros(0, np.uint32), *map(self._encode_stretch, chunks)]
        )
