"""Shared NumPy and Arrow helpers. Ragged arrays are stored as flat values plus row ``offsets``."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The golden ratio as a 64-bit fraction.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# Shifts and multipliers of the MurmurHash3 and SplitMix64 finalisers, keyed by item size in bytes.
FINALISERS = {
    4: (16, 0x85EBCA6B, 13, 0xC2B2AE35, 16),
    8: (30, 0xBF58476D1CE4E5B9, 27, 0x94D049BB133111EB, 31),
}


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned integers."""
    shift1, multiplier1, shift2, multiplier2, shift3 = FINALISERS[values.itemsize]
    values = values ^ (values >> shift1)
    values *= multiplier1
    values ^= values >> shift2
    values *= multiplier2
    values ^= values >> shift3
    return values


def gram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each n-gram of ``hashes`` by repeated window doubling."""
    modulus = 1 << 8 * hashes.itemsize
    ngrams, width = hashes, 1
    for bit in f"{ngram_size:b}"[1:]:
        ngrams = ngrams[:-width] * pow(GOLDEN_RATIO_64, width, modulus) + ngrams[width:]
        width = 2 * width
        if bit == "1":
            ngrams = ngrams[:-1] * (GOLDEN_RATIO_64 % modulus) + hashes[width:]
            width = width + 1
    return mix_bits(ngrams)


def row_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of the given integer columns. Equivalent to the n-gram hash of the bit-mixed values."""
    hashes = mix_bits(columns[0].astype(np.uint64))
    for column in columns[1:]:
        hashes *= GOLDEN_RATIO_64
        hashes += mix_bits(column.astype(np.uint64))
    return mix_bits(hashes)


def downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative values to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive identical rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of non-negative keys, several times faster than NumPy's.

    Each index is packed into the low bits of its key so that a plain vectorized sort can be used.
    If key bits were dropped to fit the index, a second sort of the nearly sorted keys breaks ties.
    """
    keys = keys.astype(np.uint64, copy=False)
    index_bits = len(keys).bit_length()
    dropped_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys >> dropped_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index into it."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based offsets of an Arrow string array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each row's values packed into one byte string."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow list array with one list of structs per row."""
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
