"""Decode nested encodings and map decoded bytes back to their source offsets."""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Generator, Iterator
from hashlib import blake2b
from typing import NamedTuple

import zstandard

Span = tuple[int, int]
SpanMapper = Callable[[int, int], Span]
Decoded = tuple[str, bytes, SpanMapper]

_PERCENT = re.compile(rb"%([0-9A-Fa-f]{2})")
_UNICODE = re.compile(
    rb"(?=[\\%&\xe2\xef\x00])(?:"
    rb"(?:[\\%]u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2}))"
    rb"|\\(?P<quoted>[\"'/\\])"
    rb"|(?P<entity>&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon|sol|plus);)"
    rb"|(?P<full_width>\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e])"
    # Zero-width characters, and the null bytes that pad ASCII characters in UTF-16.
    rb"|(?P<invisible>\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|(?<=[ -~])\x00))"
)
_LINE_BREAK = re.compile(rb"\r?\n")
# A line-wrapped block or a single run. 19 characters encode 14 bytes, the shortest secret including its key.
_BASE64 = re.compile(
    rb"(?=[\w+/-]{19})(?:(?P<wrapped>(?:[\w+/-]{60,}+\r?\n)+[\w+/-]*)|[\w+/-]+)"
)
_URL_SAFE = bytes.maketrans(b"-_", b"+/")

# Magic bytes of each compression format.
_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<zstd>\x28\xb5\x2f\xfd)"
    rb"|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
)
# Read streams in small chunks so that even a decompressor with no output limit emits only a few megabytes per call.
_STEP_BYTES = 256
# A stream that fails before this many bytes is treated as a false match on the magic bytes.
_MIN_STREAM_BYTES = 20
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(31),
    "zlib": zlib.decompressobj,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
}


class Origin(NamedTuple):
    """One decoding step: the encoding name, the output-to-input span mapping, and the previous step."""

    encoding: str
    locate: SpanMapper
    outer: "Origin | None"


class DecodedLayer(NamedTuple):
    """Decoded bytes and their origin. ``data`` is None if decoding would have exceeded the byte budget."""

    data: bytes | None
    origin: Origin | None

    def _steps(self) -> Iterator[Origin]:
        step = self.origin
        while step:
            yield step
            step = step.outer

    def encodings(self) -> list[str]:
        """Return the encodings applied to this layer, outermost first."""
        return [step.encoding for step in self._steps()][::-1]

    def locate(self, start: int, end: int) -> Span:
        """Return the span of the original input that encodes ``data[start:end]``."""
        for step in self._steps():
            start, end = step.locate(start, end)
        return start, end


def _replace_escapes(
    data: bytes, span: Span, pattern: re.Pattern, decode: Callable[[re.Match], bytes]
) -> tuple[bytes, SpanMapper]:
    """Decode the escapes within ``span``. Return the decoded bytes and a mapper back to source offsets."""
    parts, source_pos, decoded_size = [], span[0], 0
    source_spans = [(source_pos, source_pos)]
    decoded_starts = [0]
    decoded_ends = [0]
    for match in pattern.finditer(data, *span):
        parts += data[source_pos : match.start()], decode(match)
        decoded_starts.append(decoded_size + len(parts[-2]))
        decoded_size = decoded_starts[-1] + len(parts[-1])
        source_pos = match.end()
        decoded_ends.append(decoded_size)
        source_spans.append(match.span())

    def locate(start: int, end: int) -> Span:
        first = bisect_right(decoded_starts, start) - 1
        last = bisect_left(decoded_starts, end) - 1
        offset_after_escape = start - decoded_ends[first]
        source_start = (
            source_spans[first][0]
            if offset_after_escape < 0
            else source_spans[first][1] + offset_after_escape
        )
        return source_start, source_spans[last][1] + max(end - decoded_ends[last], 0)

    return b"".join([*parts, data[source_pos : span[1]]]), locate


def _decode_unicode_escape(match: re.Match) -> bytes:
    if match.lastgroup == "quoted":
        return match["quoted"]
    if match.lastgroup == "entity":
        return html.unescape(match[0].decode()).encode()
    if match.lastgroup == "full_width":
        return unicodedata.normalize("NFKC", match[0].decode()).encode()
    if match.lastgroup == "invisible":
        return b""
    return chr(min(int(match[match.lastindex], 16), 0x10FFFF)).encode(errors="replace")


def _decode_escaped_lines(
    data: bytes, encoding: str, pattern: re.Pattern, decode: Callable
) -> Iterator[Decoded]:
    """Decode each line containing an escape. Yield the whole line, since a secret may be only partly escaped."""
    end = 0
    while match := pattern.search(data, end):
        start = data.rfind(b"\n", 0, match.start()) + 1
        end = data.find(b"\n", match.end())
        end = len(data) if end < 0 else end
        yield encoding, *_replace_escapes(data, (start, end), pattern, decode)


def _make_base64_span_mapper(offset: int) -> SpanMapper:
    return lambda start, end: (offset + start * 4 // 3, offset + (end * 4 + 2) // 3)


def _decode_base64_runs(data: bytes) -> Iterator[Decoded]:
    """Decode each base64 run at all four alignments, since it may be prefixed by a path or a name."""
    for match in _BASE64.finditer(data):
        if match["wrapped"]:
            yield "wrapped", *_replace_escapes(
                data, match.span(), _LINE_BREAK, lambda _: b""
            )
            continue
        for offset in range(4):
            run = match[0][offset:].translate(_URL_SAFE)
            decodable = run[:-1] if len(run) % 4 == 1 else run
            yield "base64", binascii.a2b_base64(
                decodable + b"=="
            ), _make_base64_span_mapper(match.start() + offset)


def _decompress_stream(
    encoding: str, data: memoryview, max_bytes: int, chunk_size: int = _STEP_BYTES
) -> tuple[bytes, int, bool]:
    """Decompress the stream at the start of ``data``. Return its content, the bytes consumed and an EOF flag.

    Reading stops once the content exceeds ``max_bytes``. A corrupt stream returns the content before the error.
    """
    decompressor = _DECOMPRESSORS[encoding]()
    content = bytearray()
    bytes_read = 0
    while bytes_read < len(data) and len(content) <= max_bytes and not decompressor.eof:
        chunk = data[bytes_read : bytes_read + chunk_size]
        limit_args = () if encoding == "zstd" else (max_bytes + 1 - len(content),)
        try:
            content += decompressor.decompress(chunk, *limit_args)
        except (zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError):
            # A failed call discards its partial output, so retry one byte at a time to recover it.
            if chunk_size > 1:
                return _decompress_stream(encoding, data, max_bytes, 1)
            return (
                bytes(content) if bytes_read >= _MIN_STREAM_BYTES else b"",
                bytes_read,
                False,
            )
        bytes_read += len(chunk)
    return bytes(content), bytes_read - len(decompressor.unused_data), decompressor.eof


def _decode_compressed_streams(
    data: bytes, get_budget: Callable[[], int]
) -> Generator[Decoded, None, bytes]:
    """Yield each decompressed stream. Offsets cannot be traced through compression, so spans map to the whole stream.

    Return the data with complete streams replaced by spaces, since their bytes are not text.
    """
    masked, search_pos = bytearray(data), 0
    while match := _MAGIC.search(data, search_pos):
        start, remaining = match.start(), memoryview(data)[match.start() :]
        # With no budget left, skip decompression: the raw remaining bytes already exceed it.
        content, bytes_read, eof = (
            _decompress_stream(match.lastgroup, remaining, get_budget())
            if get_budget()
            else (bytes(remaining), len(remaining), False)
        )
        yield match.lastgroup, content, lambda *_, span=(
            start,
            start + bytes_read if eof else len(data),
        ): span
        search_pos = start + (bytes_read if eof else max(bytes_read - _STEP_BYTES, 1))
        if eof:
            masked[start:search_pos] = b" " * bytes_read
    return bytes(masked)


def _decode_layer(
    layer: DecodedLayer, get_budget: Callable[[], int]
) -> Iterator[Decoded]:
    text = (
        (yield from _decode_compressed_streams(layer.data, get_budget))
        if layer.origin
        else layer.data
    )
    yield from _decode_escaped_lines(
        text, "url", _PERCENT, lambda match: binascii.a2b_hex(match[1])
    )
    yield from _decode_escaped_lines(text, "unicode", _UNICODE, _decode_unicode_escape)
    yield from _decode_base64_runs(text)


def iter_decoded_layers(data: bytes, budget: int) -> Iterator[DecodedLayer]:
    """Yield the input followed by every layer that can be decoded from it, in breadth-first order.

    Layers are deduplicated by content and source span, which breaks cycles and merges paths that
    decode the same encodings in a different order. Depth is unlimited, but the total decoded size is
    capped at ``budget`` bytes. A layer over budget is yielded with ``data=None``, never skipped. It also
    halves the remaining budget, so any number of decompression bombs costs at most as much as two.
    """
    worklist = deque([DecodedLayer(data, None)])
    seen = set()
    while worklist:
        layer = worklist.popleft()
        yield layer
        for encoding, decoded, locate in _decode_layer(layer, lambda: budget):
            if not decoded:
                continue
            inner = DecodedLayer(decoded, Origin(encoding, locate, layer.origin))
            source_span = inner.locate(0, len(decoded))
            dedup_key = blake2b(decoded, digest_size=16).digest(), source_span
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(decoded) > budget:
                budget //= 2
                yield DecodedLayer(
                    None, Origin(encoding, lambda *_, span=source_span: span, None)
                )
            else:
                budget -= len(decoded)
                worklist.append(inner)
