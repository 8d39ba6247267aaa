"""Batch-encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
import string
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roomsift.llm.arrays import to_binary_array, sizes_to_offsets, get_string_buffers
from roomsift.llm.tasks import iter_slices
from roomsift.llm.words import CASE_SENSITIVE, LOWER_CASE, SPACE, Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

# A worker clears its cache of encoded words once it exceeds this size.
MEMO_BYTES = 96 << 20

# Tokenizer pipeline steps that never cross a word boundary. The two ``_WORD_SPLITTERS`` also drop
# whitespace and separate a word from its trailing punctuation.
_LOCAL_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_LOCAL_SPLITTERS = ("ByteLevel", "Digits", "Punctuation")

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_STOP = np.isin(np.arange(256), list(b".,;:!?"))


class Encoder:
    """A tokenizer that is broadcast to the executors. It adds no special tokens and never truncates.

    If the configuration shows that words are tokenized independently, each worker caches the ids per
    word. This is several times faster than encoding whole texts and gives the same ids.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        """Load the tokenizer from ``path``, which defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer_json = tokenizer_path.read_text("utf-8")
        self._way = _select_encode_function(json.loads(tokenizer_json))
        # A worker reuses its copy of a broadcast value across tasks, so the word cache is stored there.
        self._shared: Broadcast = spark.sparkContext.broadcast({"json": tokenizer_json})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary string of ``ID_TYPE`` token ids."""
        state = self._shared.value
        if "encode" not in state:
            # Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(state["json"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            state["encode"] = partial(self._way, tokenizer)
        # The memory pool would otherwise retain the previous call's hash tables, which are larger than the cache.
        pa.default_memory_pool().release_unused()
        return state["encode"](texts)


def _select_encode_function(config: dict) -> Callable[[Tokenizer, pa.Array], pa.Array]:
    normalizers = _steps(config["normalizer"], "normalizers")
    first_splitter, *splitters = _steps(config["pre_tokenizer"], "pretokenizers") or [
        None
    ]
    can_encode_per_word = (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and first_splitter in _WORD_SPLITTERS
        and all(step["type"] in _LOCAL_SPLITTERS for step in splitters)
        and all(
            re.fullmatch(r"[<\[][^\s.,;:!?]+", token["content"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
    if can_encode_per_word:
        return partial(
            _encode_words, lower_initials={"type": "Lowercase"} in normalizers, memo=[]
        )
    return _encode_whole


def _steps(stage: dict | None, name: str) -> list[dict]:
    return stage.get(name, [stage]) if stage else []


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    chunks = []
    for row_slice in iter_slices(texts):
        encodings = tokenizer.encode_batch_fast(
            texts[row_slice].to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        chunks.append(
            to_binary_array(
                np.fromiter(chain(*ids), ID_TYPE), sizes_to_offsets(list(map(len, ids)))
            )
        )
    return pa.chunked_array(chunks, pa.large_binary()).combine_chunks()


def _cut(texts: pa.Array, lower_initials: bool) -> tuple[pa.Array, np.ndarray]:
    """Return the space-prefixed words and their count per text. Trailing punctuation is a separate word."""
    words = Words.split(texts, CASE_SENSITIVE)
    data = np.roll(words.data, 1)
    if lower_initials:
        # Skip initials followed by a non-ASCII byte: a combining accent may compose with the
        # lowercase letter but not with the uppercase one.
        initials = words.edges[:-1][words.data[words.edges[:-1] + 1] < 128] + 1
        data[initials] = np.frombuffer(LOWER_CASE, np.uint8)[data[initials]]
    is_boundary = np.append(data == SPACE, True)
    word_ends = words.edges[1:] - 1
    is_boundary[
        word_ends[_IS_STOP[data[word_ends]] & _IS_LETTER[data[word_ends - 1]]]
    ] = True
    offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, offsets).cast(pa.binary()), np.diff(
        offsets.searchsorted(words.edges[words.bounds])
    )


def _encode_words(
    tokenizer: Tokenizer,
    texts: pa.Array,
    lower_initials: bool,
    memo: list[pa.RecordBatch],
) -> pa.Array:
    words, counts = zip(
        *(_cut(texts[row_slice], lower_initials) for row_slice in iter_slices(texts))
    )
    words = pa.concat_arrays(words).dictionary_encode()

    if sum(batch.nbytes for batch in memo) > MEMO_BYTES:
        memo.clear()
    cache = pa.Table.from_batches(
        memo, pa.schema({"word": pa.binary(), "ids": pa.binary()})
    )
    indices = pc.index_in(cache["word"], words.dictionary)
    hits = indices.drop_null().to_numpy()
    misses = np.setdiff1d(np.arange(len(words.dictionary)), hits, assume_unique=True)
    new_words = words.dictionary.take(misses)
    new_ids = _encode_whole(tokenizer, new_words.cast(pa.string())).cast(pa.binary())
    if len(misses):
        memo.append(pa.record_batch({"word": new_words, "ids": new_ids}))

    distinct_ids = pa.concat_arrays(
        [*cache["ids"].filter(indices.is_valid()).chunks, new_ids]
    )
    ids, offsets = get_string_buffers(
        distinct_ids.take(np.argsort(np.concatenate([hits, misses]))).take(
            words.indices
        )
    )
    return to_binary_array(ids, offsets[sizes_to_offsets(np.concatenate(counts))])
