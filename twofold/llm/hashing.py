"""Vectorized 64-bit hashing of short values. Hashes are deterministic across processes and machines."""

from collections.abc import Sequence

import numpy as np

from twofold.llm.ragged import Ragged, span_indices

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def extend(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the tuple hashes after appending one item to each tuple."""
    return mix64(hashes ^ items)


def hash_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash equal-length columns of unsigned integers row by row."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = extend(hashes, column)
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_tail_chunks)
    byte_offsets = span_indices(1, n_tail_chunks) << 3
    tail_chunks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += Ragged.of_lengths(
        mix64(tail_chunks + byte_offsets.view(np.uint64) * _GOLDEN_GAMMA), n_tail_chunks
    ).reduce()
    return extend(hashes, lengths.astype(np.uint64))


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices.

    A plain sort is several times faster than ``argsort``, so the indices are packed into the low bits. The few hashes
    that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    sort_indices = packed.view(np.int64)
    sorted_hashes = hashes[sort_indices]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        corrected_order = np.argsort(sorted_hashes, kind="stable")
        return sorted_hashes[corrected_order], sort_indices[corrected_order]
    return sorted_hashes, sort_indices


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    return is_start


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, in hash order, and the inverse indices, as in ``np.unique``."""
    sorted_hashes, sort_indices = sort_hashes(hashes)
    is_start = is_run_start(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[sort_indices] = np.cumsum(is_start) - 1
    return sort_indices[np.flatnonzero(is_start)], inverse
