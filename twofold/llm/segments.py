"""Deduplicate the words in a block of texts before encoding, since repeated words dominate tokenization time."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from twofold.llm.ragged import Ragged
from twofold.llm.text import block_ranges, release_memory

SEGMENTED_BLOCK_BYTES = 48 << 20


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, of whether it may end in whitespace."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(0x10000))):
        table[(..., *char.encode()[-2:])] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


@dataclass(frozen=True)
class SegmentedTexts:
    """Small blocks of texts, stored as indices into a shared dictionary of distinct segments."""

    distinct: pa.BinaryArray
    blocks: list[Ragged]


def find_after_non_whitespace(data: np.ndarray, char: str) -> np.ndarray:
    """Return the UTF-8 byte positions where an ASCII character follows one that is definitely not whitespace."""
    prev_indices = np.flatnonzero(data[1:] == ord(char))
    return (
        prev_indices[
            ~_WHITESPACE_SUFFIX_TABLE[data[prev_indices - 1], data[prev_indices]]
        ]
        + 1
    )


def segment_texts(
    blocks: Iterable[Ragged], find_splits: Callable[[np.ndarray], Iterable[np.ndarray]]
) -> SegmentedTexts:
    """Split small text blocks before the byte positions from ``find_splits`` and dictionary-encode the segments."""
    segments, segment_offsets = [], []
    for texts in blocks:
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        for positions in (texts.offsets, *find_splits(texts.values)):
            is_boundary[positions] = True
        boundaries = np.flatnonzero(is_boundary)
        # Arrow drops empty chunks, so every block ends with an empty sentinel segment that no text references.
        segments.append(
            Ragged(texts.values, np.append(boundaries, boundaries[-1])).to_binary()
        )
        segment_offsets.append(np.searchsorted(boundaries, texts.offsets))
    chunks = pa.chunked_array(segments, pa.binary()).dictionary_encode().chunks
    encoded_blocks = [
        Ragged(chunk.indices.to_numpy()[:-1], offsets)
        for chunk, offsets in zip(chunks, segment_offsets)
    ]
    return SegmentedTexts(
        chunks[-1].dictionary if chunks else pa.array([], pa.binary()), encoded_blocks
    )


class EncodedTexts:
    """Token ids for a batch of texts, stored once per distinct segment and expanded on demand."""

    def __init__(
        self,
        segmented: SegmentedTexts,
        encode: Callable[[pa.BinaryArray], Ragged],
        batch_bytes: int,
    ):
        release_memory()
        sizes = Ragged.of_bytes(segmented.distinct).lengths
        batches = [
            encode(segmented.distinct[row_slice])
            for row_slice in block_ranges(sizes, batch_bytes)
        ]
        token_ids = np.concatenate(
            [np.empty(0, np.int32), *(batch.values for batch in batches)],
            dtype=np.int32,
        )
        lengths = np.concatenate(
            [np.empty(0, np.int64), *(batch.lengths for batch in batches)]
        )
        self._blocks = segmented.blocks
        self._segment_ids = Ragged.of_lengths(token_ids, lengths)

    @property
    def lengths(self) -> np.ndarray:
        """The token count of each text."""
        segment_lengths = self._segment_ids.lengths
        return np.concatenate(
            [
                texts.like(segment_lengths[texts.values]).reduce()
                for texts in self._blocks
            ]
        )

    def blocks(self) -> Iterator[Ragged]:
        """Yield the token ids of each text, one small block at a time."""
        for texts in self._blocks:
            token_ids = self._segment_ids.take(texts.values)
            yield Ragged(token_ids.values, token_ids.offsets[texts.offsets])
