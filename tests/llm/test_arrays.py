"""Test the array operations against pure-Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from roomsift.llm import hash_tables
from roomsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    gram_hashes,
    mix_bits,
    row_hashes,
    sliding_min,
    stable_argsort,
)
from roomsift.llm.blocks import pack, unpack
from roomsift.llm.hash_tables import HashTable
from roomsift.llm.tasks import iter_slices
from roomsift.llm.words import ALPHANUMERIC, CASE_SENSITIVE, LOWER_CASE, Words

TEXTS = st.lists(
    st.text("aB1 \n\v\x00\x1f,é\u00a0\U0001f600", max_size=40), min_size=1, max_size=6
)
KEYS = st.lists(
    st.integers(0, 3) | st.integers(2**64 - 4, 2**64 - 1) | st.integers(0, 2**64 - 1)
)
NO_DEADLINE_SETTINGS = settings(deadline=None, database=None)


@NO_DEADLINE_SETTINGS
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    lowercased = [text.encode().lower().decode() for text in texts]
    for alphabet, pattern, source in [
        (CASE_SENSITIVE, r"[^\x20\x09-\x0D]+", texts),
        (LOWER_CASE, r"[^\x20\x09-\x0D]+", lowercased),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased),
    ]:
        words = Words.split(pa.array(["skipped", *texts])[1:], alphabet)
        expected = [re.findall(pattern, text) for text in source]
        tokens = [word.decode()[:-1] for word in words.strings().to_pylist()]
        assert tokens == sum(expected, []) and list(words.counts) == list(
            map(len, expected)
        )
        assert (
            len(set(zip(tokens, words.hashes())))
            == len(set(tokens))
            == len(set(words.hashes()))
        )


def test_word_hashes_depend_on_every_byte_and_position():
    words = [
        *("a" * n + "b" + "a" * (40 - n) for n in range(41)),
        *("\0" * n for n in range(1, 20)),
    ]
    assert len(set(Words.split(pa.array(words), CASE_SENSITIVE).hashes())) == len(words)


@NO_DEADLINE_SETTINGS
@given(KEYS, st.integers(1, 21))
def test_sliding_operations_match_per_window_results(keys, size):
    values = np.array(keys, np.uint64)
    windows = np.array(
        [keys[n : n + size] for n in range(len(keys) - size + 1)], np.uint64
    ).reshape(-1, size)
    assert list(sliding_min(values, size)) == list(windows.min(axis=1))
    assert list(gram_hashes(mix_bits(values), size)) == list(row_hashes(windows.T))


@NO_DEADLINE_SETTINGS
@given(KEYS)
def test_sort_order_is_stable(keys):
    assert list(stable_argsort(np.array(keys, np.uint64))) == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    texts = pa.array(["ab", "cd", "x" * 50, "", "", "", "", "e"])
    chunks = iter_slices(texts, max_bytes=4, max_rows=3)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


def test_pack_unpack_round_trip():
    rng = np.random.default_rng(1)
    buckets = np.repeat([0, 3, 4], [1, 900, 20])
    sizes = rng.integers(0, 9, 921)
    columns = [rng.integers(-(2**63), 2**63, 921), np.zeros(921, np.int64), sizes]
    data = rng.integers(0, 256, sizes.sum()).astype(np.uint8)
    blocks = pa.record_batch(
        pack(buckets, columns, to_binary_array(data, sizes_to_offsets(sizes)))
    )
    numbers, strings = zip(*unpack(blocks))
    assert blocks["bucket"].to_pylist() == [0, 3, 4]
    numbers = [np.stack(block, dtype=np.int64) for block in numbers]
    assert (np.hstack(numbers) == columns).all() and (
        np.concatenate(strings) == data
    ).all()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_hash_table_lookup_matches_only_stored_keys(tmp_path, monkeypatch, is_mounted):
    if not is_mounted:
        storage = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
        monkeypatch.setattr(
            hash_tables, "locate", lambda uri: (storage, uri.rpartition("/")[2])
        )
    rng = np.random.default_rng(2)
    keys = np.unique(
        np.append(
            rng.integers(0, 2**62, 20_000, np.uint64) * 4, np.uint64([0, 2**64 - 1])
        )
    )
    counts = np.stack(
        [rng.integers(1, 4, len(keys)), rng.integers(0, 2**40, len(keys))]
    )
    table = HashTable(tmp_path.as_uri(), shards=4, columns=2)
    shards = rng.integers(0, 3, len(keys))
    for shard in range(4):
        table.write(shard, keys[shards == shard], counts[:, shards == shard])
    rows, indices = table.lookup(np.tile(keys[::-1], 2), np.tile(shards[::-1], 2))
    assert (rows[indices] == np.tile(counts, 2).T[::-1]).all()
    assert not table.lookup(
        rng.integers(0, 2**64, 20_000, np.uint64), np.arange(20_000) % 4
    )[0].any()
