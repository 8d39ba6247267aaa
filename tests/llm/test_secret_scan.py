"""Test plaintext secret detection against reference regexes, and encoded secrets with nested encodings."""

import base64
import bz2
import gzip
import lzma
import re
import zlib
from itertools import product
from random import Random
from urllib.parse import quote

import pytest
import zstandard

from roomsift.llm import secret_scan
from roomsift.llm.decoders import DecodedText, decodings, streams
from roomsift.llm.secret_scan import redact_secrets, scan, find_secret_spans
from tests.llm.corpus import make_corpus, given_documents, odd_documents, prose
from tests.support import assert_same_rows, evaluate

# All credentials in this file are synthetic test data.
PASSWORD = "password=made-up-1"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2

RULES = {
    "assign": (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"(?-i:AKIA[A-Z0-9]+)", 0, 20),
    "hex": (r"(?-i:[0-9a-f]+)", 0, 24),
}


def make_base64_encoder(compress=bytes):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(c):04X}" for c in text),
    "html": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "wide": lambda text: "".join(
        chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in text
    ),
    "invisible": "\u200b".join,
    "base64": make_base64_encoder(),
    "url-safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "gzip": make_base64_encoder(gzip.compress),
    "zlib": make_base64_encoder(zlib.compress),
    "bzip2": make_base64_encoder(bz2.compress),
    "xz": make_base64_encoder(lambda data: lzma.compress(data, preset=0)),
    "zstd": make_base64_encoder(zstandard.compress),
}


def reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "", re.ASCII | re.IGNORECASE)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_plaintext_findings_match_reference(spark):
    rng = Random(1)
    keywords = ["Token", "to\u212aen", "api_KEY", "secret", "AKIA"]
    parts = [*" :='\"\né\U0001f600", *keywords, "ABCD0123", "0123abcdef", "x"]
    texts = {
        "".join(rng.choices(parts, [1] * 13 + [5, 8, 1], k=25)) for _ in range(4000)
    }
    spans_by_text = evaluate(
        spark, find_secret_spans(), texts | {text for _, text in odd_documents()}
    )
    assert {span.kind for spans in spans_by_text.values() for span in spans} == set(
        RULES
    )
    for text, spans in spans_by_text.items():
        assert [span[:3] for span in spans if not span.encodings] == reference_spans(
            text
        )


def test_decoding_adds_no_false_positives_on_prose(spark):
    spans_by_text = evaluate(
        spark, find_secret_spans(), {text for _, text in given_documents()}
    )
    assert all(
        [span[:3] for span in spans] == reference_spans(text)
        for text, spans in spans_by_text.items()
    )


def test_detects_secret_under_up_to_three_encoding_layers(spark):
    blobs = {
        outer(middle(inner(PASSWORD)))
        for inner in ENCODERS.values()
        for middle, outer in product([str, *ENCODERS.values()], repeat=2)
    }
    for text, spans in evaluate(
        spark, find_secret_spans(), (f"é\U0001f600 {blob} end" for blob in blobs)
    ).items():
        assert any(span.kind == "assign" and span.encodings for span in spans), text
        assert all(3 <= span.start < span.end <= len(text) - 4 for span in spans), text


def test_spans_cover_only_the_encoded_secret():
    text = "see\n?next=" + quote(quote(f"a b {PASSWORD} c", safe=""))
    (finding,) = scan(text)
    assert (text[finding.start : finding.end], finding.encodings) == (
        "password%253Dmade-up-1",
        ["url", "url"],
    )
    text = "https://host.example/ab/" + make_base64_encoder()(
        f"{'.' * 30}{ACCESS_KEY}{'.' * 31}"
    )
    assert [finding[:3] for finding in scan(text)] == [("access", 24 + 40, 24 + 67)]
    blob = ENCODERS["gzip"](f"{'.' * 300}{ACCESS_KEY}")
    assert scan(f"<{blob}>") == [("access", 1, 1 + len(blob), ["base64", "gzip"])]


def test_decodes_wrapped_base64_utf16_and_truncated_streams():
    noise = Random(1).randbytes(3000)
    for blob in [
        base64.encodebytes(f"{'.' * 50}{ACCESS_KEY}".encode()),
        base64.b64encode(ACCESS_KEY.encode("utf-16-le")),
        base64.b64encode(gzip.compress(f"{ACCESS_KEY} ".encode() * 99 + noise)[:-900]),
    ]:
        assert "access" in {finding.kind for finding in scan(blob.decode())}


def test_nesting_has_no_depth_limit():
    assert len(scan(PASSWORD.replace("=", "%" + "25" * 299 + "3D"))[0].encodings) == 300


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def decode_reversed(text):
        yield DecodedText("mirror", text[::-1], lambda *span: span)

    monkeypatch.setattr(secret_scan, "decodings", decode_reversed)
    assert [(finding.kind, finding.encodings) for finding in scan(PASSWORD[::-1])] == [
        ("assign", ["mirror"])
    ]


@pytest.mark.parametrize("encoding", ["gzip", "bzip2", "xz", "zstd"])
def test_decompression_bomb_is_reported_and_not_expanded(encoding):
    text = f"{PASSWORD} {ENCODERS[encoding](' ' * 20_000_000)}"
    spans = {finding[:3] for finding in scan(text, allowance=1000)}
    assert {
        ("assign", 0, len(PASSWORD)),
        ("opaque", len(PASSWORD) + 1, len(text)),
    } <= spans


def test_detects_secrets_inside_and_adjacent_to_large_payload():
    large_blob = ENCODERS["gzip"]("a line of a log\n" * 1_300_000 + "0f" * 12)
    blobs = [ENCODERS["base64"](PASSWORD), large_blob, ENCODERS["zlib"](ACCESS_KEY)]
    text = " ".join(blobs)
    for budget, expected_kind in [
        (secret_scan.DECODING_BUDGET, "hex"),
        (1000, "opaque"),
    ]:
        actual = [
            (kind, text[start:end])
            for kind, start, end, encodings in scan(text, budget)
            if encodings
        ]
        assert actual == list(zip(["assign", expected_kind, "access"], blobs))


@pytest.mark.parametrize("encoding", ["gzip", "bzip2", "xz", "zstd"])
def test_detects_secrets_and_nested_streams_across_window_boundaries(
    monkeypatch, encoding
):
    monkeypatch.setattr(secret_scan, "WINDOW", 100)
    monkeypatch.setattr(secret_scan, "OVERLAP", 30)
    inner = ENCODERS["gzip"](f"{prose(1, 300)} {ACCESS_KEY}")
    for padding in range(0, 130, 3):
        blob = ENCODERS[encoding](
            f"{'.' * padding} {PASSWORD} {'.' * padding} {inner} {'.' * 300}"
        )
        assert [finding[:3] for finding in scan(blob)] == [
            ("assign", 0, len(blob)),
            ("access", 0, len(blob)),
        ]


def test_worklist_scan_matches_recursive_reference():
    def scan_recursively(text):
        spans = set(reference_spans(text))
        for layer in decodings(text):
            spans |= {
                (kind, *layer.origin(*span))
                for kind, *span in scan_recursively(layer.text)
            }
        for stream in streams(text):
            inner_spans = scan_recursively("".join(stream.inflated(1 << 30)))
            spans |= {(kind, stream.start, stream.end) for kind, *_ in inner_spans}
        return spans

    def make_nested_text(depth):
        if not depth:
            return rng.choice([PASSWORD, ACCESS_KEY, "0f" * 12, "nothing"])
        parts = (
            rng.choice([*ENCODERS.values()])(make_nested_text(rng.randrange(depth)))
            for _ in range(2)
        )
        return rng.choice(" \n&").join(parts)

    rng = Random(2)
    for text in map(make_nested_text, [1, 2, 3] * 40):
        assert {finding[:3] for finding in scan(text)} == scan_recursively(text)


def test_redaction_changes_only_secrets_and_text_length(spark):
    before = [
        (20, f"a token={'0f' * 16} b {make_base64_encoder()(ACCESS_KEY)} c"),
        (None, PASSWORD),
        (None, PASSWORD),
    ]
    after = [
        (20, "a [REDACTED] b [REDACTED] c"),
        (None, "[REDACTED]"),
        (None, "[REDACTED]"),
    ]
    clean_docs = [
        document for document in odd_documents() if not reference_spans(document[1])
    ]
    redacted_df = redact_secrets(make_corpus(spark, before + clean_docs))
    expected_df = make_corpus(spark, after + clean_docs)
    assert redacted_df.dtypes == expected_df.dtypes
    assert_same_rows(redacted_df.collect(), expected_df.collect())
    assert redact_secrets(make_corpus(spark, [])).collect() == []
