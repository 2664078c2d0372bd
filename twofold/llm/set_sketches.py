"""Compact sketches of a text's shingle set: a digest, MinHash half keys, and a parity bitmap."""

import hashlib

import numpy as np
import pyarrow as pa

from twofold.llm.hashing import hash_tuples, mix64
from twofold.llm.ragged import Ragged, lengths_to_offsets
from twofold.llm.text import block_ranges

_BITS_PER_SHINGLE = 2
_WORDS_PER_BATCH = 1 << 20


def compute_set_digests(sets: Ragged) -> pa.Array:
    """Return a 128-bit digest of each shingle set. Equal sets have equal digests."""
    return pa.array(
        [hashlib.sha256(shingles).digest()[:16] for shingles in sets], pa.binary()
    )


def half_keys(sets: Ragged, n_keys: int, hashes_per_key: int) -> np.ndarray:
    """Return MinHash keys per set. At Jaccard similarity ``s``, each matches with probability ``s ** hashes_per_key``."""
    shingles = sets.values.astype(np.uint32)
    seeds = (
        mix64(np.arange(n_keys * hashes_per_key, dtype=np.uint64))
        .view("<u4")
        .reshape(n_keys, hashes_per_key, 2)
    )
    permuted = sets.like(np.empty_like(shingles))
    keys = []
    for key_index, key_seeds in enumerate(seeds):
        key_parts = [np.full(len(sets), key_index, np.uint64)]
        for xor_mask, multiplier in key_seeds:
            np.bitwise_xor(shingles, xor_mask, out=permuted.values)
            np.multiply(permuted.values, multiplier | 1, out=permuted.values)
            key_parts.append(permuted.reduce(np.minimum))
        keys.append(hash_tuples(key_parts))
    return np.stack(keys, axis=1).view(np.int64)


def parity_bitmaps(sets: Ragged) -> Ragged:
    """Build a bitmap per set, with a power-of-two number of 64-bit words, by toggling one bit per shingle.

    Shared shingles cancel out under XOR, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference. This prunes most pairs with no false negatives (Sandes et al., 2020).
    """
    n_bits = 1 << np.frexp(np.maximum(_BITS_PER_SHINGLE * sets.lengths, 64) - 1)[
        1
    ].astype(np.int64)
    offsets = lengths_to_offsets(n_bits)
    bit_indices = (sets.values >> 32).view(np.int64) & np.repeat(
        n_bits - 1, sets.lengths
    )
    flip_counts = np.bincount(
        bit_indices + np.repeat(offsets[:-1], sets.lengths), minlength=offsets[-1]
    )
    return Ragged(
        np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64), offsets // 64
    )


def meets_jaccard_threshold(
    threshold_pct: int, total_size: np.ndarray, diff_size: np.ndarray
) -> np.ndarray:
    """Check the Jaccard threshold given the sum of two sets' sizes and the size of their symmetric difference."""
    return 100 * (total_size - diff_size) >= threshold_pct * (total_size + diff_size)


def may_meet_jaccard_threshold(
    threshold_pct: int,
    sizes: np.ndarray,
    bitmaps: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a mask of the row pairs that pass the size and bitmap filters. There are no false negatives."""
    packed = Ragged.of_bytes(bitmaps)
    words = Ragged(packed.values.view(np.uint64), packed.offsets // 8)
    total_sizes = sizes[left] + sizes[right]
    is_candidate = meets_jaccard_threshold(
        threshold_pct, total_sizes, np.abs(sizes[left] - sizes[right])
    )
    widths = np.minimum(words.lengths[left], words.lengths[right]) * is_candidate
    for width in np.unique(words.lengths).tolist():
        pair_indices = np.flatnonzero(widths == width)
        for batch in (
            pair_indices[block]
            for block in block_ranges(widths[pair_indices], _WORDS_PER_BATCH)
        ):
            is_used = np.zeros(len(words), bool)
            is_used[left[batch]] = is_used[right[batch]] = True
            folded = _fold_bitmaps(words.take(np.flatnonzero(is_used)), width)
            positions = np.cumsum(is_used) - 1
            diff_bits = folded.take(positions[left[batch]], axis=0) ^ folded.take(
                positions[right[batch]], axis=0
            )
            is_candidate[batch] = meets_jaccard_threshold(
                threshold_pct,
                total_sizes[batch],
                np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64),
            )
    return is_candidate


def _fold_bitmaps(bitmaps: Ragged, width: int) -> np.ndarray:
    """XOR-fold bitmaps down to ``width`` words, which is equivalent to building them at that width."""
    return np.bitwise_xor.reduceat(
        bitmaps.values.reshape(-1, width), bitmaps.offsets[:-1] // width, axis=0
    )
