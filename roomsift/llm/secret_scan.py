"""Detect secrets, including those under nested URL, Unicode, base64 and compression layers.

A text's layers are processed from a worklist. Each layer is scanned and its decodable parts are
decoded and queued, until no new layers remain. A layer already seen at the same source span is
skipped, which breaks cycles. Findings are mapped back through the layers to spans of the original text.
Compressed data is decompressed and scanned in overlapping windows rather than loaded all at once.
"""

import hashlib
import re
from collections import deque
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from roomsift.llm.decoders import (
    ENCODED_PATTERN,
    DecodedText,
    CompressedStream,
    decodings,
    streams,
)
from roomsift.llm.spans import redact, spans_column, prefilter_texts
from roomsift.llm.tasks import batch_by_size

# Match values assigned to credential-like names, access key ids, and long hexadecimal keys.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
MIN_SECRET_LENGTH = 6

# Content that could not be fully decoded. It is treated as a secret because it may contain one.
OPAQUE = "opaque"
SECRET_KINDS = (*PATTERNS, OPAQUE)

# Maximum decompressed characters per stream, including nested streams. Guards against decompression bombs.
DECODING_BUDGET = 1 << 28

# The layers under each encoded part may total LAYER_BUDGET characters plus LAYER_FACTOR times its length.
LAYER_BUDGET = 1 << 24
LAYER_FACTOR = 32

# Window size and overlap with the previous window, in characters, for scanning decompressed data.
WINDOW = 1 << 20
OVERLAP = 1 << 16

REDACTION_MARKER = "[REDACTED]"

# Tells the enclosing window that a stream was truncated at the end of its layer. Not a secret kind.
_TRUNCATED = "cut short"

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}
_PREFILTER_PATTERN = "|".join([*PATTERNS.values(), ENCODED_PATTERN])


class Finding(NamedTuple):
    """A detected secret. ``encodings`` lists its layers, outermost first, and is empty for plaintext."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def find_secret_spans(
    text: Column | str = "text", allowance: int = DECODING_BUDGET
) -> Column:
    """Return the findings of ``scan`` as an array of structs, which is empty for null or empty text."""
    return spans_column(
        partial(_scan_batch, allowance=allowance), "encodings: array<string>", text
    )


def redact_secrets(
    documents: DataFrame,
    marker: str = REDACTION_MARKER,
    allowance: int = DECODING_BUDGET,
) -> DataFrame:
    """Replace the secrets in each row with ``marker``. Null texts and texts without secrets are unchanged."""
    return redact(documents, partial(_scan_batch, allowance=allowance), marker)


def scan(text: str, allowance: int = DECODING_BUDGET) -> list[Finding]:
    """Return the secrets in a text, sorted by start offset and then in ``SECRET_KINDS`` order.

    Within a layer, matches of each kind are leftmost and non-overlapping. A secret in a compressed
    stream is reported with the span of the whole stream. A stream that exceeds its ``allowance`` is
    also reported as "opaque", which does not affect the rest of the text.
    """
    # Each stream window is searched by a generator on an explicit stack, so nesting has no depth limit.
    stack, findings = [_search(text, allowance)], None
    while stack:
        try:
            stack.append(stack[-1].send(findings))
            findings = None
        except StopIteration as stop:
            stack.pop()
            findings = stop.value
    secrets = (finding for finding in findings if finding.kind in SECRET_KINDS)
    return sorted(
        secrets,
        key=lambda finding: (
            finding.start,
            SECRET_KINDS.index(finding.kind),
            finding.end,
        ),
    )


@dataclass
class _DecodingBudget:
    """An encoded part's remaining character budget (``left``) and results cached by digest (``windows``)."""

    left: int
    windows: dict[bytes, tuple[dict[str, list[str]], int]] = field(default_factory=dict)

    def spend(self, characters: int) -> bool:
        self.left -= characters
        return self.left >= 0


def _search(
    text: str, allowance: int, parent_budget: _DecodingBudget | None = None
) -> Generator:
    """Scan all layers of a text, or of a window from the stream that owns ``parent_budget``."""
    findings: dict[tuple[str, int, int], Finding] = {}
    worklist: deque[tuple[str, tuple[DecodedText, ...], _DecodingBudget | None]] = (
        deque([(text, (), None)])
    )
    seen = {(_digest(text), 0, len(text))}

    def add_finding(
        kind: str,
        span: tuple[int, int],
        layers: tuple[DecodedText, ...],
        *inner_encodings: str,
    ) -> None:
        key = kind, *_to_source_span(span, layers)
        findings.setdefault(
            key,
            Finding(*key, [*(layer.encoding for layer in layers), *inner_encodings]),
        )

    while worklist:
        content, layers, budget = worklist.popleft()
        for kind, span in _matches(content):
            add_finding(kind, span, layers)
        for stream in streams(content):
            encodings_by_kind = yield from _search_stream(
                stream, parent_budget or _DecodingBudget(allowance)
            )
            for kind, inner_encodings in encodings_by_kind.items():
                end = len(content) if kind == OPAQUE else stream.end
                add_finding(
                    kind, (stream.start, end), layers, stream.encoding, *inner_encodings
                )
        for decoded in filter(attrgetter("text"), decodings(content)):
            child_layers = (*layers, decoded._replace(text=""))
            full_span = (0, len(decoded.text))
            layer_budget = budget or _DecodingBudget(
                LAYER_BUDGET + LAYER_FACTOR * len(decoded.text)
            )
            if not layer_budget.spend(len(decoded.text) + len(layers)):
                add_finding(OPAQUE, full_span, child_layers)
            elif (
                layer_key := (
                    _digest(decoded.text),
                    *_to_source_span(full_span, child_layers),
                )
            ) not in seen:
                seen.add(layer_key)
                worklist.append((decoded.text, child_layers, layer_budget))
    return list(findings.values())


def _search_stream(stream: CompressedStream, budget: _DecodingBudget) -> Generator:
    """Scan a compressed stream and map each secret kind found to its inner encodings.

    If a window ends inside a nested stream, it is retained from the start of that stream and at least
    doubled. Windows already seen, as in a stream that contains itself, are not rescanned.
    """
    encodings_by_kind = {}
    window = ""
    chunks = filter(None, stream.inflated(WINDOW))
    while new_text := "".join(
        next(batch_by_size(chunks, len, max(WINDOW, len(window))), [])
    ):
        if not budget.spend(len(new_text)):
            return encodings_by_kind | {OPAQUE: []}
        window += new_text
        if (digest := _digest(window)) not in budget.windows:
            overlap_start = len(window) - OVERLAP
            budget.windows[digest] = {}, overlap_start
            findings = yield _search(window, 0, budget)
            truncated_starts = [
                finding.start
                for finding in findings
                if finding.kind == _TRUNCATED and finding.end >= overlap_start
            ]
            secrets = {
                finding.kind: finding.encodings
                for finding in reversed(findings)
                if finding.kind in SECRET_KINDS
            }
            budget.windows[digest] = secrets, min(
                [overlap_start, *(start - OVERLAP for start in truncated_starts)]
            )
        secrets, next_start = budget.windows[digest]
        encodings_by_kind = secrets | encodings_by_kind
        window = window[max(next_start, 0) :]
    return (
        encodings_by_kind | {_TRUNCATED: []}
        if stream.is_cut_short
        else encodings_by_kind
    )


def _scan_batch(texts: pa.Array, allowance: int) -> list[list[Finding]]:
    findings_by_row = {
        row: scan(text, allowance)
        for row, text in prefilter_texts(texts, _PREFILTER_PATTERN)
    }
    return [findings_by_row.get(row, []) for row in range(len(texts))]


def _matches(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    for kind, pattern in _COMPILED_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= MIN_SECRET_LENGTH:
                yield kind, match.span()


def _to_source_span(
    span: tuple[int, int], layers: tuple[DecodedText, ...]
) -> tuple[int, int]:
    for layer in reversed(layers):
        span = layer.origin(*span)
    return span


def _digest(text: str) -> bytes:
    return hashlib.blake2b(
        text.encode("utf-8", "surrogatepass"), digest_size=16
    ).digest()
