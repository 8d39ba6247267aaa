"""Helpers for text spans: (kind, start, end, ...) tuples with code point offsets and an exclusive end."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from roomsift.llm.documents import replace_text
from roomsift.llm.tasks import apply_text_udf

SpanFinder = Callable[[pa.Array], list[list[tuple]]]


def prefilter_texts(texts: pa.Array, pattern: str) -> Iterable[tuple[int, str]]:
    """Return (row index, text) for texts matching an RE2 pattern, so most skip the slower Python search."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def spans_column(
    find_spans: SpanFinder, extra_fields: str, text: Column | str
) -> Column:
    """Apply ``find_spans`` to each text and return the spans as an array of structs."""
    fields = (
        f"spans array<struct<kind: string, start: bigint, end: bigint, {extra_fields}>>"
    )
    return apply_text_udf(lambda texts: {"spans": find_spans(texts)}, fields, text)[
        "spans"
    ]


def redact(documents: DataFrame, find_spans: SpanFinder, marker: str) -> DataFrame:
    """Replace each detected span with ``marker``. Overlapping spans are replaced by a single marker."""

    def redact_batch(texts: pa.Array) -> dict:
        texts_with_spans = zip(texts, find_spans(texts))
        return {
            "text": [
                _redact_spans(text.as_py(), spans, marker) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    return replace_text(
        documents, apply_text_udf(redact_batch, "text string", "text")["text"]
    )


def _redact_spans(text: str, spans: Iterable[tuple], marker: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted(span[1:3] for span in spans):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return marker.join([*segments, text[cursor:]])
