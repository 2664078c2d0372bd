"""SentencePiece encoding and decoding with a unigram model (Kudo, 2018).

Each text is tokenized into the pieces with the highest total log score. A double-array trie finds the candidate pieces
at every position, and the Viterbi algorithm selects the best path, vectorized over the distinct words in a text block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from twofold.cluster import BroadcastModel
from twofold.functions.columns import column
from twofold.llm.double_array import DoubleArray
from twofold.llm.hashing import is_run_start
from twofold.llm.piece_files import WHITESPACE_MARKER, PieceType, PieceFile
from twofold.llm.ragged import Ragged, lengths_to_offsets, span_indices
from twofold.llm.segments import EncodedTexts, find_after_non_whitespace, segment_texts
from twofold.llm.text import (
    BLOCK_BYTES,
    block_ranges,
    select_id_and_text,
    make_struct_array,
    text_blocks,
)
from twofold.sources.files import Files

# Unknown characters: the penalty subtracted from the minimum piece score, and the text they decode to.
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "

_NO_PIECE_ID = -1
_BLOCK_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class UnigramModel:
    """An array-backed unigram tokenizer.

    The whitespace marker is stored as a space, so a literal marker in the input remains a distinct character.
    ``byte_ids`` maps each byte to its piece id if the model has byte fallback.
    """

    trie: DoubleArray
    scores: np.ndarray
    surfaces: Ragged
    marked: np.ndarray
    byte_ids: np.ndarray | None
    unknown_id: int
    within_words: bool
    settings: PieceFile

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "UnigramModel":
        """Load a model file. Piece scores are treated as log scores regardless of how the model was trained."""
        return cls.build(PieceFile.parse(Files(spark).read_bytes(path)))

    @classmethod
    def build(cls, model_file: PieceFile) -> "UnigramModel":
        types = np.array([piece.kind for piece in model_file.pieces])
        if PieceType.UNKNOWN not in types:
            raise ValueError("a model needs an unknown piece")
        surfaces = [
            _piece_to_bytes(piece.text, piece.kind) for piece in model_file.pieces
        ]
        vocab = {
            surfaces[i]: i
            for i in np.flatnonzero(
                np.isin(types, [PieceType.NORMAL, PieceType.USER_DEFINED])
            ).tolist()
        }
        byte_ids = {
            surfaces[i]: i for i in np.flatnonzero(types == PieceType.BYTE).tolist()
        }
        scores = np.where(
            types == PieceType.NORMAL, [piece.score for piece in model_file.pieces], 0.0
        )
        return cls(
            trie=DoubleArray.build(vocab),
            scores=np.append(scores, scores.min() - UNKNOWN_PENALTY),
            surfaces=Ragged.of_bytes(pa.array(surfaces)),
            marked=np.array(
                [
                    piece.text.startswith(WHITESPACE_MARKER)
                    for piece in model_file.pieces
                ]
            ),
            byte_ids=(
                np.array([byte_ids[byte] for byte in sorted(byte_ids)])
                if len(byte_ids) == 256
                else None
            ),
            unknown_id=int(np.argmax(types == PieceType.UNKNOWN)),
            within_words=not any(b" " in surface.lstrip(b" ") for surface in vocab),
            settings=PieceFile([], model_file.dummy_prefix, model_file.normalizer),
        )

    def encode(self, texts: pa.Array) -> Iterator[Ragged]:
        """Encode the texts as piece ids, one block at a time."""
        blocks = map(self._normalized, text_blocks(texts))
        segmented = segment_texts(
            blocks,
            lambda data: (
                [find_after_non_whitespace(data, " ")] if self.within_words else []
            ),
        )
        return EncodedTexts(segmented, self._best_pieces, _LATTICE_BYTES).blocks()

    def decode(self, ids: Ragged) -> pa.StringArray:
        in_vocab = (ids.values >= 0) & (ids.values < len(self.surfaces))
        ids = ids.like(np.where(in_vocab, ids.values, self.unknown_id).astype(np.int64))
        ids = ids.where(self.surfaces.lengths[ids.values] > 0)
        surfaces = self.surfaces.take(ids.values)
        starts = surfaces.offsets[ids.offsets[:-1]]
        stops = surfaces.offsets[ids.offsets[1:]]
        if self.settings.dummy_prefix:
            non_empty = starts < stops
            starts[non_empty] += self.marked[ids.values[ids.offsets[:-1][non_empty]]]
        data = surfaces.values.tobytes()
        return pa.array(
            [
                data[start:stop].decode(errors="replace")
                for start, stop in zip(starts, stops)
            ],
            pa.string(),
        )

    def _normalized(self, texts: pa.Array) -> Ragged:
        data = Ragged.of_bytes(texts)
        if self.settings.normalizer:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.settings.normalizer
            )
            normalized = (
                processor.normalize(row.tobytes().decode(errors="replace"))
                for row in data
            )
            return Ragged.of_bytes(
                pa.array(
                    [text.replace(WHITESPACE_MARKER, " ") for text in normalized],
                    pa.string(),
                )
            )
        prefixed = (data.lengths > 0) & self.settings.dummy_prefix
        return Ragged.of_lengths(
            np.insert(data.values, data.offsets[:-1][prefixed], ord(" ")),
            data.lengths + prefixed,
        )

    def _best_pieces(self, segments: pa.BinaryArray) -> Ragged:
        words = Ragged.of_bytes(segments)
        starts, stops, piece_ids = self._lattice(words)
        path = _find_viterbi_path(
            starts, stops, self.scores[piece_ids], len(words.values)
        )
        starts = starts[path]
        stops = stops[path]
        piece_ids = piece_ids[path]
        is_unknown = piece_ids == _NO_PIECE_ID
        if self.byte_ids is None:
            return Ragged(
                np.where(is_unknown, self.unknown_id, piece_ids),
                np.searchsorted(starts, words.offsets),
            )
        n_ids = np.where(is_unknown, stops - starts, 1)
        ids = np.repeat(piece_ids, n_ids)
        ids[ids == _NO_PIECE_ID] = self.byte_ids[
            words.values[span_indices(starts[is_unknown], n_ids[is_unknown])]
        ]
        return Ragged(
            ids, lengths_to_offsets(n_ids)[np.searchsorted(starts, words.offsets)]
        )

    def _lattice(self, words: Ragged) -> tuple[np.ndarray, ...]:
        """Return edge starts, stops and ids for all matching pieces and for characters with no one-character piece."""
        is_char_start = np.append(words.values & 0xC0 != 0x80, True)
        is_char_start[words.offsets] = True
        char_offsets = np.flatnonzero(is_char_start)
        char_stops = np.repeat(char_offsets[1:], np.diff(char_offsets))
        word_stops = np.repeat(words.offsets[1:], words.lengths)[char_offsets[:-1]]
        edges, is_unknown = [], is_char_start[:-1].copy()
        for starts, length, piece_ids in self.trie.prefixes(
            words.values, char_offsets[:-1], word_stops
        ):
            ends_on_boundary = is_char_start[length:][starts]
            edges.append(
                (
                    starts[ends_on_boundary],
                    starts[ends_on_boundary] + length,
                    piece_ids[ends_on_boundary],
                )
            )
            is_unknown[starts[char_stops[starts] == starts + length]] = False
        unknown_starts = np.flatnonzero(is_unknown)
        edges.append(
            (
                unknown_starts,
                char_stops[unknown_starts],
                np.full(len(unknown_starts), _NO_PIECE_ID),
            )
        )
        return tuple(map(np.concatenate, zip(*edges)))


def encode_pieces(
    docs: DataFrame,
    model: UnigramModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Tokenize every row without a shuffle, returning ``doc_id``, ``text`` and ``ids``.

    Rows with null or duplicate document ids are kept. Null or empty text produces no piece ids. Out-of-vocabulary
    characters fall back to byte ids, or to the unknown id if the model has no byte fallback. Ties between
    segmentations go to the one with the longer last piece. Texts are never truncated, other columns are ignored, and
    empty input returns no rows.

    If ``decode`` is true, the same task also decodes the ids into a ``decoded`` column. This round trip shows what the
    model loses, and is cheaper than calling ``decode_pieces`` on the result.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = broadcast_model.load()
        for texts in (
            texts for batch in batches for texts in text_blocks(batch, _BLOCK_BYTES)
        ):
            for ids in tokenizer.encode(texts):
                yield make_struct_array(
                    ids=ids.to_lists(),
                    decoded=(
                        tokenizer.decode(ids)
                        if decode
                        else pa.nulls(len(ids), "string")
                    ),
                )

    encoded = select_id_and_text(docs, id_col, text_col).withColumn(
        "pieces", encode_udf("text")
    )
    return encoded.select("doc_id", "text", "pieces.*" if decode else "pieces.ids")


def decode_pieces(
    spark: SparkSession, ids: str | Column, model: UnigramModel
) -> Column:
    """Decode a column of piece id arrays to text.

    Whitespace markers become spaces, and the dummy prefix is stripped. Byte pieces are concatenated, with invalid
    UTF-8 replaced by U+FFFD. Control pieces are dropped. Null and out-of-range ids are treated as unknown. A null
    array decodes to an empty string.
    """
    broadcast_model = BroadcastModel(spark, model)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = broadcast_model.load()
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch), 0).to_numpy() + 1
            yield from (
                tokenizer.decode(Ragged.of_lists(batch[rows]))
                for rows in block_ranges(sizes, BLOCK_BYTES // 4)
            )

    return decode_udf(column(ids))


def _piece_to_bytes(text: str, piece_type: int) -> bytes:
    if piece_type == PieceType.BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: UNKNOWN_TEXT}
        .get(piece_type, text.replace(WHITESPACE_MARKER, " "))
        .encode()
    )


def _find_viterbi_path(
    starts: np.ndarray, stops: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices of the highest-scoring path from position 0 to ``size``, in path order.

    Positions that no edge spans lie on every path, so they split the lattice into independent segments. Step ``t``
    relaxes the edges that start at byte offset ``t`` in all segments at once.
    """
    positions = np.arange(size + 1)
    n_spanning = np.cumsum(
        np.bincount(starts + 1, minlength=size + 1)
        - np.bincount(stops, minlength=size + 1)
    )
    depths = positions - np.maximum.accumulate(np.where(n_spanning == 0, positions, 0))
    steps = depths[starts].astype(np.min_scalar_type(depths.max()))
    order = np.argsort(steps, kind="stable")
    starts = starts[order]
    stops = stops[order]
    scores = scores[order]

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for lo, hi in pairwise(
        [*np.flatnonzero(is_run_start(steps[order])).tolist(), len(order)]
    ):
        targets = stops[lo:hi]
        path_scores = scores[lo:hi] + (best_scores[starts[lo:hi]] if lo else 0)
        (improved,) = (path_scores > best_scores[targets]).nonzero()
        best_scores[targets[improved]], backpointers[targets[improved]] = (
            path_scores[improved],
            lo + improved,
        )

    on_path = np.zeros(size + 1, bool)
    frontier = np.flatnonzero(depths == 0)[1:]
    while len(frontier):
        on_path[frontier] = True
        frontier = starts[backpointers[frontier]]
        frontier = frontier[depths[frontier] > 0]
    return order[backpointers[on_path]]
