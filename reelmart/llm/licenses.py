"""Fuzzy matching of short license notices, tolerating typos, line breaks and comment markers.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any match must contain at least one
seed exactly. An Aho-Corasick automaton finds all seeds in a single pass, and the much slower fuzzy
matcher runs only on small windows around them. No shuffle is required.
"""

import re
from collections.abc import Mapping
from functools import cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelmart.llm.arrays import ASCII_NON_ALPHANUMERIC, build_normalization_table
from reelmart.llm.corpus import doc_id, apply_text_udf

# Names and opening phrases of common licenses, mapped to their labels.
NOTICES = {
    "all rights reserved": "reserved",
    "apache license version 2.0": "apache-2.0",
    "spdx license identifier apache 2.0": "apache-2.0",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by": "cc-by",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc0 1.0": "cc0",
    "general public license": "gpl",
    "affero general public": "agpl",
    "lesser general public": "lgpl",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}
# Maximum lengths of a short notice and of its short words, which alone distinguish it from ordinary text and
# other licenses: "mit license" is one edit from "it license", and "bsd 2 clause" from "bsd 4 clause".
SHORT_NOTICE, SHORT_WORD = 13, 3

_NORMALIZATION_TABLE = build_normalization_table(ASCII_NON_ALPHANUMERIC)
_WORD = re.compile("[^ ]+")
_INTEGER_FIELDS = dict.fromkeys(("start", "end", "word", "edits"), pa.int64())
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "notice": pa.string(),
        **_INTEGER_FIELDS,
        "score": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


class _Notice(NamedTuple):
    label: str
    words: str
    edits: int


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _has_required_words(notice: str, matched_text: str) -> bool:
    """Check that a match of a short notice contains all its short words, or differs only in spacing."""
    if len(notice) > SHORT_NOTICE or notice.replace(" ", "") == matched_text.replace(
        " ", ""
    ):
        return True
    return {word for word in notice.split(" ") if len(word) <= SHORT_WORD} <= set(
        matched_text.split(" ")
    )


class NoticeFinder:
    """Searches text for license notices using a seed index and fuzzy verification."""

    def __init__(self, notices: Mapping[str, str], chars_per_edit: int, max_edits: int):
        self.seeds = ahocorasick.Automaton()
        self.patterns = {}
        for text, label in notices.items():
            phrase = b" ".join(_tokenize(text)).decode()
            if not phrase:
                raise ValueError(f"the notice {text!r} has no words")
            edits = min(len(phrase) // chars_per_edit, max_edits)
            notice, escaped = _Notice(label, phrase, edits), regex.escape(phrase)
            fuzzy_patterns = (
                f" (?! )((?:{escaped}){{e<={limit}}})(?<! ) "
                for limit in range(edits + 1)
            )
            self.patterns[notice] = list(map(regex.compile, fuzzy_patterns))
            for start, end in pairwise(
                len(phrase) * i // (edits + 1) for i in range(edits + 2)
            ):
                seed = phrase[start:end]
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (notice, end)])
        self.seeds.make_automaton()

    def _verify(self, notice: _Notice, window: str) -> tuple[int, int, int] | None:
        """Return the start, end and edit distance of the best whole-word match in the window, if any."""
        for edits, pattern in enumerate(self.patterns[notice]):
            for match in pattern.finditer(window, overlapped=True):
                if _has_required_words(notice.words, match[1]):
                    return *match.span(1), edits
        return None

    def _hits(self, text: str) -> list[tuple[int, int, int, _Notice]]:
        """Return verified matches in normalized text, resolving overlaps of the same notice by fewest edits."""
        candidates = {
            (notice, last + 1 - end)
            for last, entries in self.seeds.iter(text)
            for notice, end in entries
        }
        # Cache verification: repetitive text has many seed hits but few distinct windows.
        verify, verified = cache(self._verify), set()
        for notice, expected_start in candidates:
            window_start = max(expected_start - notice.edits - 1, 0)
            if match := verify(
                notice,
                text[
                    window_start : expected_start + len(notice.words) + notice.edits + 1
                ],
            ):
                start, end, edits = match
                verified.add((notice, window_start + start, window_start + end, edits))
        matches = []
        for notice, start, end, edits in sorted(verified):
            if not matches or matches[-1][3] != notice or matches[-1][1] <= start:
                matches.append((start, end, edits, notice))
            elif edits < matches[-1][2]:
                matches[-1] = start, end, edits, notice
        return sorted(matches)

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and notice matches."""
        words = _tokenize(text)
        matches = self._hits(b" ".join([b"", *words, b""]).decode())
        if not matches:
            return len(words), []
        spans = [
            word.span()
            for word in _WORD.finditer(
                text.encode().translate(_NORMALIZATION_TABLE).decode()
            )
        ]
        normalized_offsets = accumulate(
            (end - start + 1 for start, end in spans), initial=1
        )
        word_index_by_offset = {
            start: index for index, start in enumerate(normalized_offsets)
        }
        results = []
        for start, end, edits, notice in matches:
            first = word_index_by_offset[start]
            last = word_index_by_offset[end + 1] - 1
            score = 1 - edits / len(notice.words)
            results.append(
                (
                    notice.label,
                    notice.words,
                    spans[first][0],
                    spans[last][1],
                    first,
                    edits,
                    score,
                )
            )
        return len(words), results


def find_notices(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    chars_per_edit: int = 9,
    max_edits: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the ``notices`` found in its full text, ordered by position.

    Words are runs of digits, letters and non-ASCII characters, lowercased for A-Z only. A notice matches
    whole words and allows one character insertion, deletion or substitution per ``chars_per_edit``
    characters of the notice, up to ``max_edits``. Each match has the ``label``, the normalized
    ``notice``, ``start`` and ``end`` offsets in code points, the index of its first ``word``, the
    number of ``edits``, and a ``score`` of 1 - edits / notice length.

    In notices of up to ``SHORT_NOTICE`` characters, words of up to ``SHORT_WORD`` characters, such as "mit"
    or "2", must match exactly. Notices shorter than ``chars_per_edit`` allow no edits.

    Null or empty text has no words and no notices. Ids are passed through, so rows with null or
    duplicate ids are preserved.
    """
    if not notices or chars_per_edit < 2:
        raise ValueError(
            "give at least one notice, and allow at most one edit in two characters"
        )
    scan = apply_text_udf(
        NoticeFinder(notices, chars_per_edit, max_edits).scan, _SCAN_RESULT_TYPE
    )
    return docs.select(doc_id(), scan.alias("scan")).select("doc_id", "scan.*")
