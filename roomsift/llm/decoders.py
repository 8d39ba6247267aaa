"""Decode one layer of encoding, mapping spans in the decoded text back to the source text.

Decoded bytes are represented as Latin-1 text so that decoders can be chained in any order.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from typing import NamedTuple

import zstandard

# Percent, backslash and HTML escapes; full-width ASCII and invisible characters, including their UTF-8
# bytes; and the NUL bytes of UTF-16-encoded ASCII. Each decodes to shorter or more normalized text.
ESCAPES = {
    "url": r"%[0-9A-Fa-f]{2}",
    "unicode": r"[%\\]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}|\\x[0-9A-Fa-f]{2}",
    "quoted": r"""\\["'/]""",
    "html": r"&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon|plus|sol|lowbar);",
    "wide": "[\uff01-\uff5e\u3000]",
    "invisible": "[\x00\xad\u200b-\u200d\u2060\ufeff]+",
    "utf8": "[\xe2\xe3\xef][\x80\x81\xbb-\xbd][\x80-\xbf]",
}

# Patterns matching the leading bytes of each compression format.
MAGIC_BYTES = {
    "gzip": "\x1f\x8b\x08",
    "zlib": "x[\x01\x5e\x9c\xda]",
    "bzip2": "BZh[1-9]1AY",
    "xz": "\xfd7zXZ\x00",
    "zstd": "\\(\xb5/\xfd",
}

# Standard and URL-safe base64 alphabets. The shortest secret is 12 bytes, or 16 base64 characters.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_MIN_BASE64_LENGTH = 16

# Prefilter in RE2 syntax: a text must match this for any decoder to apply. Plain words do not count as base64.
ENCODED_PATTERN = "|".join(
    [
        *ESCAPES.values(),
        *MAGIC_BYTES.values(),
        *(
            f"{_BASE64_CHAR}[a-z]{{{n}}}[A-Z0-9+/_-]{_BASE64_CHAR}{{{_MIN_BASE64_LENGTH - n - 2}}}"
            for n in range(15)
        ),
    ]
)

_ESCAPE = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in ESCAPES.items())
)
_COMPRESSED = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in MAGIC_BYTES.items())
)
_BASE64 = re.compile(f"({_BASE64_CHAR}{{{_MIN_BASE64_LENGTH},}})={{0,2}}")
_WRAPPED_BASE64 = re.compile(
    f"(?<!{_BASE64_CHAR})(?:{_BASE64_CHAR}{{60,}}+\\r?\\n)++{_BASE64_CHAR}*+={{0,2}}"
)
_PLAIN_WORD = re.compile(".[a-z]*")
_LINE_END = re.compile("\r?\n")
_STANDARD_ALPHABET = str.maketrans("-_", "+/")

_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
_DECOMPRESSION_ERRORS = (
    OSError,
    EOFError,
    zlib.error,
    lzma.LZMAError,
    zstandard.ZstdError,
)

SpanMap = Callable[[int, int], tuple[int, int]]


class DecodedText(NamedTuple):
    """A decoded ``text``. ``origin`` maps its spans back to the encoded text."""

    encoding: str
    text: str
    origin: SpanMap


class CompressedStream:
    """Compressed data beginning at offset ``start``. ``end`` is the current read position."""

    def __init__(self, text: str, start: int, encoding: str) -> None:
        self._text = text
        self.start = start
        self.end = start
        self.encoding = encoding
        self.is_cut_short = False

    def inflated(self, size: int) -> Iterator[str]:
        """Yield decompressed chunks of up to roughly ``size`` bytes, as far as possible if the stream is corrupt."""
        decompressor = _DECOMPRESSORS[self.encoding]()
        # Zstandard has no output limit argument, but small reads expand to a few megabytes at most.
        read_size, limit_args = (
            (128, ()) if self.encoding == "zstd" else (1024, (size,))
        )
        with suppress(*_DECOMPRESSION_ERRORS):
            while self.end < len(self._text) and not decompressor.eof:
                chunk = self._text[self.end : self.end + read_size].encode(
                    "latin-1", "replace"
                )
                self.end += len(chunk)
                output = decompressor.decompress(chunk, *limit_args)
                while len(output) in limit_args and not decompressor.eof:
                    yield output.decode("latin-1")
                    output = decompressor.decompress(
                        getattr(decompressor, "unconsumed_tail", b""), *limit_args
                    )
                yield output.decode("latin-1")
            self.end, self.is_cut_short = (
                self.end - len(decompressor.unused_data),
                not decompressor.eof,
            )


def decodings(text: str) -> Iterator[DecodedText]:
    """Yield every single-layer escape or base64 decoding of a substring. Decoding never increases length."""
    yield from _unescape_lines(text)
    for match in _WRAPPED_BASE64.finditer(text):
        yield DecodedText(
            "lines",
            *_replace_with_span_map(text, *match.span(), _LINE_END, lambda _: ""),
        )
    yield from _decode_base64_runs(text)


def streams(text: str) -> Iterator[CompressedStream]:
    """Return a candidate compressed stream for each magic byte match in the text."""
    return (
        CompressedStream(text, match.start(), match.lastgroup)
        for match in _COMPRESSED.finditer(text)
    )


def _unescape_lines(text: str) -> Iterator[DecodedText]:
    """Decode all escape types in one pass, skipping lines without escapes since secrets never span lines."""
    end = 0
    while match := _ESCAPE.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) % (len(text) + 1)
        yield DecodedText(
            match.lastgroup,
            *_replace_with_span_map(text, start, end, _ESCAPE, _unescape),
        )


def _unescape(match: re.Match) -> str:
    escape = match[0]
    match match.lastgroup:
        case "url" | "unicode":
            return chr(int(escape.strip("%\\uUx{}"), 16))
        case "quoted":
            return escape[1]
        case "html":
            return html.unescape(escape)
        case "wide":
            return unicodedata.normalize("NFKC", escape)
        case "utf8":
            return escape.encode("latin-1").decode()
    return ""


def _replace_with_span_map(
    text: str, start: int, end: int, pattern: re.Pattern, replace: Callable
) -> tuple[str, SpanMap]:
    """Replace each match in ``text[start:end]`` with at most one character; return the result and its span map."""
    parts, offsets, sources, length = [], [], [], 0

    def append_part(part: str, source_start: int, width: int) -> None:
        nonlocal length
        parts.append(part)
        offsets.append(length)
        sources.append((source_start, width))
        length += len(part)

    for match in pattern.finditer(text, start, end):
        append_part(text[start : match.start()], start, 1)
        append_part(replace(match), match.start(), len(match[0]))
        start = match.end()
    append_part(text[start:end], start, 1)

    def get_source_span(position: int) -> tuple[int, int]:
        index = bisect_right(offsets, position) - 1
        source_start, width = sources[index]
        return (
            source_start + position - offsets[index],
            source_start + position - offsets[index] + width,
        )

    return "".join(parts), lambda span_start, span_end: (
        get_source_span(span_start)[0],
        get_source_span(span_end - 1)[1],
    )


def _decode_base64_runs(text: str) -> Iterator[DecodedText]:
    """Decode each base64 run at all four alignments, since it may have an unrelated prefix such as a URL path."""
    for match in _BASE64.finditer(text):
        if _PLAIN_WORD.fullmatch(match[1]):
            continue
        for offset in range(4):
            encoded = match[1][offset:].translate(_STANDARD_ALPHABET)
            data = binascii.a2b_base64(
                (encoded[:-1] if len(encoded) % 4 == 1 else encoded) + "=="
            )
            span_map = partial(
                _base64_span, match.start() + offset, match.end(), len(data)
            )
            yield DecodedText("base64", data.decode("latin-1"), span_map)


def _base64_span(
    run_start: int, run_end: int, size: int, start: int, end: int
) -> tuple[int, int]:
    return run_start + 4 * start // 3, (
        run_end if end == size else run_start + (4 * end + 2) // 3
    )
