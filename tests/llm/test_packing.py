"""Test token IDs against the reference tokenizer, and sequence packing by round trip."""

import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from roomsift.llm import tokens
from roomsift.llm.packing import HarmonicPacker, Piece, pack_documents, explode_pieces
from roomsift.llm.tokens import DEFAULT_TOKENIZER, Encoder
from tests.llm.corpus import make_corpus, given_documents, odd_documents
from tests.support import physical_plan, values


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def ids_in(data):
    return np.frombuffer(data, "<u4").tolist()


def get_packed_lengths(packer, lengths):
    documents = (
        Piece(n, length, 0, np.zeros(length)) for n, length in enumerate(lengths)
    )
    return [[len(piece.ids) for piece in pieces] for pieces in packer.pack(documents)]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 40_000)
    rng = Random(1)
    encoder = Encoder(spark, tokenizer_path(name))
    letters = "aaBsé1Σİ\u0345Å\u0301\U0001f600ห้"
    parts = [
        *letters,
        *".,!?'   \n\t\v\x00\x1c\x85\xa0\u2028",
        "<|endoftext|>",
        "'ll",
        "The",
        " J\u030c",
    ]
    for batch_size in (1, 300, 300, 300, 300):
        texts = [
            "",
            *(
                "".join(rng.choices(parts, k=rng.randrange(25)))
                for _ in range(batch_size - 1)
            ),
        ]
        assert list(
            map(ids_in, encoder.encode(pa.array(texts)).to_pylist())
        ) == reference_token_ids(texts, name)


def test_encodes_full_text_when_tokenizer_crosses_word_boundaries(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = ["in new york now"]
    tokenizer.add_tokens(["new york"])
    tokenizer.save(f"{tmp_path}/added.json")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.normalizer = normalizers.Replace("w y", "wy")
    tokenizer.save(f"{tmp_path}/joined.json")
    for path in map(str, tmp_path.iterdir()):
        assert [
            ids_in(Encoder(spark, path).encode(pa.array(texts))[0].as_py())
        ] == reference_token_ids(texts, path)


def test_sequence_holds_fixed_piece_count_per_size_class():
    packed = get_packed_lengths(
        HarmonicPacker(capacity=60, slack=1), [31, 21, 16, 30, 20, 18, 5, 25]
    )
    assert packed == [[31], [21, 30], [16, 20, 18], [5, 25]]


def test_packs_documents_of_all_lengths_by_size_class():
    lengths = Random(1).choices([*range(1, 63), *range(63, 2049, 99)], k=20_000)
    by_size_class = defaultdict(list)
    for length in lengths:
        by_size_class[2048 // length].append(length)
    full_bins = [
        group[n - j : n]
        for j, group in by_size_class.items()
        for n in range(j, len(group) + 1, j)
    ]
    assert {2048 // length for length in range(10, 63)} <= set(map(len, full_bins))
    assert sorted(
        get_packed_lengths(HarmonicPacker(slack=1), lengths)[: len(full_bins)]
    ) == sorted(full_bins)
    assert get_packed_lengths(HarmonicPacker(), [10, 62] * 33 + [10] * 171) == [
        [62] * 33,
        [10] * 204,
    ]


def test_piece_underfilling_its_slot_is_split_into_next_size_class():
    assert get_packed_lengths(HarmonicPacker(capacity=60), [50, 50, 110]) == [
        [30, 30],
        [60],
        [20, 20, 20],
        [30],
    ]


@pytest.mark.parametrize(
    "lengths", [[1025] * 500, [684] * 500, [1] * 9000, range(1, 5000, 7)]
)
def test_padding_is_bounded_for_worst_case_lengths(lengths):
    assert (
        len(get_packed_lengths(HarmonicPacker(), lengths)) - 1
    ) * 2048 <= 1.03 * sum(lengths)


@pytest.mark.parametrize("documents", [odd_documents, given_documents, list])
def test_pieces_reconstruct_documents_and_sequences(spark, documents):
    texts = [text for _, text in documents()]
    sequences_df = pack_documents(make_corpus(spark, enumerate(texts)))
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    pieces = explode_pieces(sequences_df).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(by_document[piece.doc_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        by_document[piece.doc_id] += ids_in(piece.ids)
    assert by_document == {
        n: [*ids, 1]
        for n, ids in enumerate(reference_token_ids([text or "" for text in texts]))
    }

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.doc_tokens == len(
            by_document[piece.doc_id]
        ) and piece.ids_crc32 == zlib.crc32(piece.ids)
        assert piece.offset == len(by_sequence[piece.sequence_id])
        by_sequence[piece.sequence_id] += ids_in(piece.ids)
    for row in sequences_df.collect():
        padding = 0 if row.length.bit_count() == 1 else 2048 - row.length
        assert (
            row.length <= 2048
            and ids_in(row.ids) == by_sequence.pop(row.sequence_id) + [0] * padding
        )
    assert not by_sequence


def test_packs_duplicate_rows_and_null_ids(spark):
    pieces_df = explode_pieces(
        pack_documents(
            make_corpus(spark, [(1, "a"), (1, "a"), (None, "a b"), (None, None)])
        )
    )
    assert values(pieces_df, "length", "doc_id") == [
        (1, None),
        (2, 1),
        (2, 1),
        (3, None),
    ]


def test_packing_avoids_shuffle_and_ignores_row_order(spark):
    def pack_range(*bounds):
        df = spark.range(*bounds, numPartitions=1)
        return pack_documents(
            df.selectExpr("id AS doc_id", "repeat('a ', id * 9) AS text")
        )

    assert pack_range(0, 200, 1).collect() == pack_range(199, -1, -1).collect()
    assert "Exchange" not in physical_plan(pack_range(0, 200, 1))
