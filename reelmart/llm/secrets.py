"""Credential detection and redaction, including under nested URL, Unicode, base64 and compression encodings.

Each text is scanned in full and independently, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import doc_id, apply_text_udf
from reelmart.llm.decoding import iter_decoded_layers

# Secret kind -> (pattern, minimum secret length). The pattern's last group captures the secret.
RULES = {
    "assign": (
        re.compile(
            rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(rb"([0-9a-f]{32,})"), 32),
}
OPAQUE = "opaque"
KINDS = (*RULES, *(f"decoded_{kind}" for kind in RULES), OPAQUE)

# A text that decodes to more than a fixed budget plus an allowance per input byte counts as a decompression bomb.
DECODE_BUDGET_BYTES = 2**24
DECODE_BUDGET_PER_BYTE = 64

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encodings": pa.list_(pa.string()),
        "match_start": pa.int64(),
    }
)


class Finding(NamedTuple):
    """A secret's span in the text (code point offsets, end exclusive) and the encodings applied to it.

    The full rule match, which includes the key of an assignment, runs from ``match_start`` to ``end``.
    """

    kind: str
    start: int
    end: int
    encodings: list[str]
    match_start: int


def _iter_rule_matches(data: bytes) -> Iterator[tuple[str, int, int, int]]:
    for kind, (pattern, min_length) in RULES.items():
        for match in pattern.finditer(data):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield kind, match.start(), start, end


def _to_code_point_offsets(data: bytes, findings: list[Finding]) -> list[Finding]:
    byte_offsets = sorted(
        {
            0,
            *(
                offset
                for hit in findings
                for offset in (hit.match_start, hit.start, hit.end)
            ),
        }
    )
    char_offsets = {0: 0}
    for prev, offset in pairwise(byte_offsets):
        char_offsets[offset] = char_offsets[prev] + len(
            data[prev:offset].translate(None, bytes(range(0x80, 0xC0)))
        )
    return [
        hit._replace(
            start=char_offsets[hit.start],
            end=char_offsets[hit.end],
            match_start=char_offsets[hit.match_start],
        )
        for hit in findings
    ]


def scan_text_for_secrets(
    text: str, decode_budget: int = DECODE_BUDGET_BYTES
) -> list[Finding]:
    """Return the secrets in a text, sorted by start offset and then by ``KINDS`` order."""
    data = text.encode()
    findings = {}
    for layer in iter_decoded_layers(
        data, decode_budget + DECODE_BUDGET_PER_BYTE * len(data)
    ):
        for kind, match_start, start, end in (
            [(OPAQUE, 0, 0, 0)]
            if layer.data is None
            else _iter_rule_matches(layer.data)
        ):
            span = layer.locate(start, end)
            label = f"decoded_{kind}" if layer.origin and kind != OPAQUE else kind
            findings.setdefault(
                (kind, span),
                Finding(
                    label, *span, layer.encodings(), layer.locate(match_start, end)[0]
                ),
            )
    sorted_findings = sorted(
        findings.values(), key=lambda hit: (hit.start, KINDS.index(hit.kind), hit.end)
    )
    return _to_code_point_offsets(data, sorted_findings)


def find_secrets(
    docs: DataFrame, decode_budget: int = DECODE_BUDGET_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of :class:`Finding` structs.

    A plaintext secret has its rule's kind, and its span covers the value without the key. A secret
    found after decoding has kind ``decoded_<kind>``, and its span covers the encoded characters.
    Content that decodes to more than ``decode_budget`` bytes plus the per-byte allowance is reported
    as ``opaque``, so a decompression bomb can neither crash the job nor evade detection.

    Null or empty text has no secrets. Ids are passed through, so rows with null or duplicate ids are preserved.
    """
    findings = apply_text_udf(
        lambda text: scan_text_for_secrets(text, decode_budget), pa.list_(_FINDING_TYPE)
    )
    return docs.select(doc_id(), findings.alias("secrets"))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", decode_budget: int = DECODE_BUDGET_BYTES
) -> DataFrame:
    """Replace every span reported by :func:`find_secrets` with ``mask``, preserving all rows and columns.

    Overlapping secrets share one mask. Null text stays null.
    """

    def redact(text: str) -> str | None:
        parts, cursor = [], 0
        for finding in scan_text_for_secrets(text, decode_budget):
            if finding.start >= cursor:
                parts += text[cursor : finding.start], mask
            cursor = max(cursor, finding.end)
        return "".join([*parts, text[cursor:]]) if parts else None

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(redact, pa.string()), "text")
    )
