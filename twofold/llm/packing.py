"""Pack documents into context windows using sum-of-squares bin packing (Csirik et al., 2006).

Each document is placed to minimize the sum of the squared counts of open windows at each fill level. This spreads open
windows across many levels, so most later documents fill one exactly. Each partition is packed as an independent stream
by the task that tokenizes it, so no tokens are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from twofold.llm.bpe import TextEncoder, TokenizerFile
from twofold.llm.segments import SEGMENTED_BLOCK_BYTES
from twofold.llm.text import select_id_and_text, with_memory_release, text_blocks

_ID_BYTES = 4
_SEQUENCE_BITS = 32
_TOKENS_PER_BATCH = 1 << 20
_PIECE_FIELDS = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, stored as little-endian uint32."""

    doc_id: Any
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        return self._replace(
            start=self.start + start, ids=self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        )


class SumOfSquaresPacker:
    """Online bin packer that tracks one stream's open windows by fill level."""

    def __init__(self, window: int):
        self._window = window
        self._open: list[list[list[Piece]]] = [[] for _ in range(window)]
        # Change in the sum of squares when a window leaves or reaches each level. Empty and full windows cost nothing.
        self._leaving = np.concatenate([[0], np.full(window - 1, np.inf)])
        self._reaching = np.concatenate([np.ones(window), [0]])

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece no longer than a window, and return its window if now full. Ties go to the fullest window."""
        length = piece.length
        cost_deltas = (
            self._leaving[: self._window - length + 1] + self._reaching[length:]
        )
        level = self._window - length - int(cost_deltas[::-1].argmin())
        pieces = self._open[level].pop() if level else []
        pieces.append(piece)
        self._recount(level)
        if level + length == self._window:
            return pieces
        self._open[level + length].append(pieces)
        self._recount(level + length)
        return None

    def close(self, min_gap: int | None) -> Iterator[list[Piece]]:
        """Flush the open windows, filling gaps of at least ``min_gap`` with tokens moved from the emptiest ones."""
        windows = [pieces for level in reversed(self._open) for pieces in level]
        for i, pieces in enumerate(windows):
            gap = self._window - sum(piece.length for piece in pieces)
            while min_gap and gap >= min_gap and i < len(windows) - 1:
                moved_piece = windows[-1].pop()
                pieces.append(moved_piece.part(0, gap))
                if moved_piece.length > gap:
                    windows[-1].append(moved_piece.part(gap, moved_piece.length))
                elif not windows[-1]:
                    windows.pop()
                gap -= pieces[-1].length
            yield pieces

    def _recount(self, level: int) -> None:
        if level:
            n_open = len(self._open[level])
            self._leaving[level] = 1 - 2 * n_open if n_open else np.inf
            self._reaching[level] = 1 + 2 * n_open


def pack_stream(
    documents: Iterable[Piece], window: int, min_gap: int | None
) -> Iterator[list[Piece]]:
    """Yield packed windows. A long document fills whole windows, and its remainder is packed like a short document."""
    packer = SumOfSquaresPacker(window)
    for document in documents:
        for start in range(0, document.length, window):
            if full_window := packer.place(document.part(start, start + window)):
                yield full_window
    yield from packer.close(min_gap)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    window: int = 2048,
    min_gap: int | None = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize full texts, append ``end_id`` to each, and pack them into sequences of at most ``window`` tokens.

    Every token appears in exactly one sequence, and long texts span multiple sequences. A null or empty text encodes
    to just ``end_id``. Each row is a separate document, even with a null or duplicate id. Rows are sorted within
    partitions so that task retries are deterministic; a different partitioning produces different but equally valid
    sequences. Other columns are ignored, and empty input returns no rows.

    Args:
        min_gap: At the end of a partition, gaps of at least this length in open windows are filled with tokens from
            the emptiest ones. If ``None``, gaps are left for padding and documents that fit a window are never split.

    Returns:
        One row per piece: ``doc_id``, ``start`` (position in the document), ``length``, ``ids`` (little-endian
        uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` (position in the sequence).
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    texts = select_id_and_text(docs, id_col, text_col).sortWithinPartitions(
        "doc_id", "text"
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_FIELDS)])
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_stream(
            _encode_documents(batches, TextEncoder(tokenizer), end_id), window, min_gap
        )
        indexed_windows = enumerate(
            windows, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        while chunk := list(islice(indexed_windows, _TOKENS_PER_BATCH // window + 1)):
            yield pa.record_batch(
                [list(values) for values in zip(*_iter_piece_rows(chunk))],
                schema=arrow_schema,
            )

    return texts.mapInArrow(with_memory_release(pack_partition), schema)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Assemble the output of ``pack_documents`` into one padded training row per ``sequence_id``.

    ``input_ids`` holds exactly ``window`` token ids in the same binary format. ``doc_ids`` and ``lengths`` list its
    pieces in order and can be used to build per-document attention masks. Each group holds at most ``window`` tokens.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        token_ids, window * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    metadata = col("pieces.doc_id").alias("doc_ids"), col("pieces.length").alias(
        "lengths"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", padded.alias("input_ids"), *metadata)
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in text_blocks(batch["text"], SEGMENTED_BLOCK_BYTES):
            for block in encoder.encode(texts).blocks():
                for ids in block.like(block.values.astype("<u4")).padded(
                    end_id, after=1
                ):
                    yield Piece(next(doc_ids), len(ids), 0, ids.tobytes())


def _iter_piece_rows(windows: Iterable[tuple[int, list[Piece]]]) -> Iterator[tuple]:
    for sequence_id, pieces in windows:
        offset = 0
        for piece in pieces:
            yield piece.doc_id, piece.start, piece.length, piece.ids, piece.doc_tokens, sequence_id, offset
            offset += piece.length
