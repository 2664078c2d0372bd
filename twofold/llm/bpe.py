"""Run a ``tokenizer.json`` tokenizer inside a Spark task, for token counting and packing."""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from twofold.cluster import BroadcastModel
from twofold.llm.ragged import Ragged, lengths_to_offsets
from twofold.llm.segments import EncodedTexts, find_after_non_whitespace, segment_texts
from twofold.llm.text import release_memory, text_blocks
from twofold.sources.files import Files

MAX_TOKENIZER_BYTES = 256 << 20

_BATCH_BYTES = 1 << 14


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the local ``TOKENIZER_DIR``."""
    return f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file_name}"


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition. With ``special_as_text``, special tokens in the input are encoded as ordinary text."""

    definition: BroadcastModel[str]
    special_as_text: bool

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, special_as_text: bool = False
    ) -> "TokenizerFile":
        return cls(
            BroadcastModel(
                spark, Files(spark).read_bytes(path, MAX_TOKENIZER_BYTES).decode()
            ),
            special_as_text,
        )


class TextEncoder:
    """Gives the library's ids for whole texts, without added special tokens, cuts or padding. Null is empty."""

    def __init__(self, tokenizer_file: TokenizerFile):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        definition = tokenizer_file.definition.load()
        config = json.loads(definition)
        added_token_chars = "".join(
            token["content"] for token in config.get("added_tokens", [])
        )
        self._word_by_word = _splits_by_pattern(config)
        self._marks = np.isin(
            np.arange(256),
            [ord(char) for char in string.punctuation if char not in added_token_chars],
        )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = tokenizer_file.special_as_text
        # A byte-level token has one character per byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> EncodedTexts:
        release_memory()
        segmented = segment_texts(
            map(Ragged.of_bytes, text_blocks(texts)), self._sure_borders
        )
        return EncodedTexts(segmented, self._encode_segments, _BATCH_BYTES)

    def _sure_borders(self, data: np.ndarray) -> Iterator[np.ndarray]:
        """Yield common boundaries where the pre-tokenizer regex always splits.

        These occur after a word, around a single line feed and before punctuation.
        """
        if not self._word_by_word:
            return
        yield find_after_non_whitespace(data, " ")
        line_feeds = find_after_non_whitespace(data[:-1], "\n")
        yield line_feeds
        next_bytes = data[line_feeds + 1]
        yield line_feeds[(next_bytes > ord(" ")) & (next_bytes < 127)] + 1
        is_letter = (data | 32) - ord("a") < 26
        after_letters = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] > ord(" "))) + 1
        )
        yield after_letters[self._marks[data[after_letters]]]

    def _encode_segments(self, segments: pa.BinaryArray) -> Ragged:
        """Return the token ids of each segment.

        The tokenizer is faster on fewer, longer texts, so segments are concatenated wherever it will split them anyway.
        """
        data = Ragged.of_bytes(segments)
        if self._word_by_word:
            needs_split = np.ones(len(data.values) + 1, bool)
            for boundaries in self._sure_borders(data.values):
                needs_split[boundaries] = False
            ids = self._library_ids(
                Ragged(data.values, data.offsets[needs_split[data.offsets]])
            ).values
            token_offsets = lengths_to_offsets(self._token_bytes[ids])
            # The token bytes differ from the input if it is invalid UTF-8 or a byte is missing from the vocabulary.
            if token_offsets[-1] == len(data.values):
                return Ragged(ids, np.searchsorted(token_offsets, data.offsets))
        return self._library_ids(data)

    def _library_ids(self, data: Ragged) -> Ragged:
        texts = [
            text.decode(errors="replace")
            for text in data.to_binary().to_numpy(zero_copy_only=False)
        ]
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return Ragged.of_lists(pa.array(ids, pa.list_(pa.int32())))


def _splits_by_pattern(config: dict) -> bool:
    """Return whether pre-tokenization depends only on the byte-level regex. If not, texts are encoded unsplit."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_boundary_sensitive_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n")
        for token in config.get("added_tokens", [])
    )
    return (
        is_plain_byte_level
        and not config.get("normalizer")
        and not has_boundary_sensitive_tokens
    )
