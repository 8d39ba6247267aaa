"""Compute exact token counts for every prefix of a text by dynamic programming over a BPE vocabulary.

A sequence of pieces is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own concatenation. Of the pieces that end at a given position, only one can therefore follow
the last piece of the preceding prefix, and the token count is that prefix's count plus one.

A token cannot span two characters that are never adjacent in any piece. Texts are split at these
boundaries into segments (mostly words), and each worker caches the results for short segments. The
tokenizer is only called to check pairs of pieces. Once the counts are stored, truncation and token
budgets are plain column expressions.
"""

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import sub
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roomsift.llm.arrays import to_binary_array, get_string_buffers
from roomsift.llm.tasks import slice_text_batches, whole_text
from roomsift.llm.words import code_points

DEFAULT_MODEL = "piece_bpe_32k.model"

# Maximum entries in each per-worker LRU cache (one for segments, one for piece pairs).
CACHE_SIZE = 1 << 18

# A segment can be as long as its text. To bound memory, only cache those up to this many code points.
MAX_CACHED_LENGTH = 32

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# Out-of-vocabulary sentinel that separates a piece pair from the space the tokenizer prepends.
_BARRIER = "\U0010ffff"

_COUNT_BATCH_BYTES = 2 << 20


def count_prefix_tokens(
    documents: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens`` for every row, without a shuffle.

    ``prefix_tokens[n]`` is the token count of the first n code points, excluding BOS and EOS
    tokens. Null text becomes an empty string with counts ``[0]``. Duplicate rows and null ids
    are preserved; other columns are dropped.

    The model defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory. It must be a
    SentencePiece BPE model with byte fallback and no text normalisation.
    """
    model = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    pieces = _get_bpe_pieces(SentencePieceProcessor(model_proto=model))
    # Workers reuse their copy of a broadcast value across tasks, so cache the counter in it.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"model": model, "pieces": pieces}
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        for batch in slice_text_batches(batches, max_bytes=_COUNT_BATCH_BYTES):
            if "counter" not in state:
                state["counter"] = _PrefixTokenCounter(state["model"], state["pieces"])
            yield batch.append_column(
                "prefix_tokens", state["counter"].count(batch["text"])
            )

    texts = documents.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(
        count_partition, "doc_id bigint, text string, prefix_tokens array<int>"
    )


def prefix_token_count(length: Column | int | None = None) -> Column:
    """Return the token count of the first ``length`` code points (the full text if null or too large)."""
    last_index = F.size("prefix_tokens") - 1
    return F.get(
        "prefix_tokens",
        F.greatest(F.least(F.lit(length), last_index), F.lit(0)).cast("int"),
    ).cast("long")


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``max_tokens`` tokens.

    A longer prefix can have fewer tokens, so the result may be past where the limit is first exceeded.
    Returns null if ``max_tokens`` is null or negative.
    """
    num_prefixes = F.size("prefix_tokens").cast("long")
    position_from_end = F.array_position(
        F.reverse(F.transform("prefix_tokens", lambda count: count <= max_tokens)), True
    )
    return F.when(prefix_token_count() <= max_tokens, num_prefixes - 1).otherwise(
        num_prefixes - F.nullifzero(position_from_end)
    )


def truncated(counts_df: DataFrame, max_tokens: Column | int) -> DataFrame:
    """Truncate each text to its ``max_prefix_length`` and return ``doc_id``, ``text`` and ``n_tokens``."""
    lengths_df = counts_df.withColumn("_kept", max_prefix_length(max_tokens))
    token_count = F.when(
        lengths_df["_kept"].isNotNull(), prefix_token_count(lengths_df["_kept"])
    )
    return lengths_df.select(
        "doc_id", F.left("text", "_kept").alias("text"), token_count.alias("n_tokens")
    )


class _PrefixTokenCounter:
    """Memoised dynamic-programming prefix token counter for a single model."""

    def __init__(self, model: bytes, pieces: list[str]) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        self._lead = len(self._processor.encode(_BARRIER))
        self._finder = ahocorasick.Automaton()
        for piece in pieces:
            self._finder.add_word(piece, piece)
        self._finder.make_automaton()

        char_pairs = np.array(
            [pair for piece in pieces for pair in pairwise(map(ord, piece))], np.int64
        )
        alphabet, char_indices = np.unique(char_pairs, return_inverse=True)
        self._letter_of = np.zeros(ord(_BARRIER) + 1, np.int32)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._is_cut = np.ones((len(alphabet) + 1,) * 2, bool)
        self._is_cut[tuple(char_indices.reshape(-1, 2).T + 1)] = False

        self._can_follow = lru_cache(CACHE_SIZE)(self._stay_apart)
        self._recall = lru_cache(CACHE_SIZE)(self._solve)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return each text's prefix token counts. The entry for the tokenizer's leading space is set to 0."""
        prefixed_texts = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        codes, offsets = code_points(prefixed_texts)
        char_ids = self._letter_of.take(codes)
        is_boundary = np.pad(
            self._is_cut.take(char_ids[:-1] * len(self._is_cut) + char_ids[1:]), 1
        )
        is_boundary[offsets] = True
        segments = to_binary_array(
            codes, np.flatnonzero(is_boundary)
        ).dictionary_encode()
        segment_deltas = pa.array(
            map(self._steps, segments.dictionary.to_numpy(False)), pa.large_binary()
        )
        deltas = (
            get_string_buffers(segment_deltas.take(segments.indices))[0]
            .view(np.int32)
            .copy()
        )
        deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1], dtype=np.int32)[
            :-1
        ]
        counts = deltas.cumsum(dtype=np.int32)
        counts[offsets[:-1]] = 0
        return pa.ListArray.from_arrays(offsets, counts)

    def _steps(self, segment_utf32: bytes) -> bytes:
        return (
            self._recall(segment_utf32)
            if len(segment_utf32) <= 4 * MAX_CACHED_LENGTH
            else self._solve(segment_utf32)
        )

    def _solve(self, segment_utf32: bytes) -> bytes:
        """Compute the token count delta at each code point of a segment."""
        segment = segment_utf32.decode("utf-32-le")
        last_pieces = [""]
        counts = [0]
        can_follow = self._can_follow
        for end, piece in self._finder.iter(segment):
            if end == len(last_pieces) - 1 and can_follow(
                last_pieces[-len(piece)], piece
            ):
                counts.append(counts[-len(piece)] + 1)
                last_pieces.append(piece)
        if len(counts) == 1:
            # An out-of-vocabulary character forms its own segment and falls back to one token per byte.
            counts.append(len(segment.encode()))
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Check whether two concatenated pieces encode back to themselves. ``prev_piece`` may be empty."""
        encoded = self._processor.encode(_BARRIER + prev_piece + piece, out_type=str)[
            self._lead :
        ]
        return len(encoded) == 1 + bool(prev_piece) and len(encoded[-1]) == len(piece)


def _get_bpe_pieces(processor: SentencePieceProcessor) -> list[str]:
    """Return the model's non-special pieces, after validating that encoding depends only on BPE merges."""
    special_checks = processor.is_unknown, processor.is_control, processor.is_byte
    ids = list(range(processor.vocab_size()))
    ids = np.flatnonzero(
        ~np.any([check(ids) for check in special_checks], axis=0)
    ).tolist()
    pieces = [piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(ids)]
    probe_text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)])) + "  "
    expected_text = f" {probe_text}".replace(" ", _SPACE_MARK)
    requirements = {
        "merge pairs": not _supports_nbest_encoding(processor),
        "fall back on bytes": processor.is_byte(processor.encode(_BARRIER)[-1]),
        "leave texts as they are": processor.normalize(probe_text) == expected_text,
        "have every character of its pieces": set("".join(pieces)) <= set(pieces),
        # User-defined pieces have a score of 0, as does the first merge.
        "have no user-defined pieces": processor.get_score(ids).count(0) <= 1,
        "have no unused pieces": not any(processor.is_unused(ids)),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"to count prefixes, the model must {' and '.join(unmet)}")
    return pieces


def _supports_nbest_encoding(processor: SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support."""
    try:
        return len(processor.nbest_encode("a", nbest_size=2)) > 0
    except RuntimeError:
        return False
