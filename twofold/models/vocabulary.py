"""Uncased WordPiece vocabulary and column expressions for tokenizing text with it.

Text is normalised and split into words in the JVM. Python tokenizes only the *distinct* words of each Arrow
batch, and Arrow copies the results to repeated occurrences. There is no shuffle, so frequent words
cannot cause data skew.
"""

import functools
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DataType, LongType, StringType
from pyspark.sql.pandas.types import to_arrow_type

from twofold.cluster import BroadcastModel
from twofold.functions.text import words

# Special tokens and WordPiece settings for BERT-style vocabularies.
CLS_TOKEN = "[CLS]"
SEP_TOKEN = "[SEP]"
PAD_TOKEN = "[PAD]"
UNK_TOKEN = "[UNK]"
CONTINUATION_PREFIX = "##"
MAX_WORD_LENGTH = 100

_WORD_CACHE_SIZE = 1 << 18


class SpecialTokenIds(NamedTuple):
    """The ids of a sequence's start, end and padding tokens."""

    cls: int
    sep: int
    pad: int


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping. Ids need not be contiguous, and no id is reserved."""

    ids: Mapping[str, int]
    pad_token: str = PAD_TOKEN
    unk_token: str = UNK_TOKEN

    def __post_init__(self) -> None:
        missing_tokens = [
            token
            for token in (CLS_TOKEN, SEP_TOKEN, self.pad_token, self.unk_token)
            if token not in self.ids
        ]
        if missing_tokens:
            raise ValueError(
                f"the vocabulary lacks the special tokens {missing_tokens}"
            )

    @property
    def special_ids(self) -> SpecialTokenIds:
        return SpecialTokenIds(
            self.ids[CLS_TOKEN], self.ids[SEP_TOKEN], self.ids[self.pad_token]
        )

    def tokenize(self, spark: SparkSession, text: str | Column) -> Column:
        """All subword tokens of a text, without special tokens."""
        return self._per_word(spark, Vocabulary.pieces, StringType())(words(text))

    def token_ids(self, spark: SparkSession, text: str | Column) -> Column:
        """The ids of all subword tokens of a text, without special tokens."""
        return self._per_word(spark, Vocabulary._piece_ids, LongType())(words(text))

    def tokens_to_ids(self, spark: SparkSession, tokens: str | Column) -> Column:
        """Map each token in an array to its id by exact match, falling back to the unknown token's id."""
        return self._per_word(spark, Vocabulary._whole_word_id, LongType())(tokens)

    def pieces(self, word: str) -> list[str]:
        """Split a word by greedy longest-prefix matching. If any part has no match, return only the unknown token."""
        if len(word) > MAX_WORD_LENGTH:
            return [self.unk_token]
        subwords = []
        while word:
            prefix = CONTINUATION_PREFIX if subwords else ""
            match_length = next(
                (n for n in range(len(word), 0, -1) if prefix + word[:n] in self.ids),
                None,
            )
            if match_length is None:
                return [self.unk_token]
            subwords.append(prefix + word[:match_length])
            word = word[match_length:]
        return subwords

    def _piece_ids(self, word: str) -> list[int]:
        return [self.ids[piece] for piece in self.pieces(word)]

    def _whole_word_id(self, word: str) -> list[int]:
        return [self.ids.get(word, self.ids[self.unk_token])]

    def _per_word(
        self,
        spark: SparkSession,
        expand_fn: Callable[["Vocabulary", str], list],
        element_type: DataType,
    ) -> Callable[[str | Column], Column]:
        """Build an Arrow UDF that flat-maps ``expand_fn`` over an array of words."""
        broadcast_vocab = BroadcastModel(spark, self)
        list_type = pa.list_(to_arrow_type(element_type))

        @arrow_udf(ArrayType(element_type))
        def expand_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            expand_word = functools.lru_cache(_WORD_CACHE_SIZE)(
                functools.partial(expand_fn, broadcast_vocab.load())
            )
            for sentences in batches:
                dict_encoded = sentences.flatten().dictionary_encode()
                word_tokens = pa.array(
                    map(expand_word, dict_encoded.dictionary.to_pylist()), list_type
                ).take(dict_encoded.indices)
                sentence_offsets = pc.subtract(sentences.offsets, sentences.offsets[0])
                yield pa.ListArray.from_arrays(
                    word_tokens.offsets.take(sentence_offsets), word_tokens.flatten()
                )

        return expand_words
