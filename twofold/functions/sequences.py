"""Pad and truncate token sequences to a fixed length. The arrays may contain tokens or token ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_repeat,
    concat,
    least,
    lit,
    size,
)

from twofold.functions.columns import column

Token = str | int
Length = int | Column

N_SPECIAL_TOKENS = 2


def add_special_tokens(tokens: str | Column, cls: Token, sep: Token) -> Column:
    """Prepend the ``cls`` token and append the ``sep`` token."""
    return concat(array(lit(cls)), column(tokens), array(lit(sep)))


def truncate_tokens(tokens: str | Column, maxlen: Length) -> Column:
    """Keep the tokens that fit into ``maxlen`` beside the two special tokens."""
    return F.slice(column(tokens), 1, maxlen - N_SPECIAL_TOKENS)


def pad_tokens(tokens: str | Column, maxlen: Length, pad: Token) -> Column:
    """Append padding up to ``maxlen``."""
    return concat(column(tokens), array_repeat(lit(pad), maxlen - size(column(tokens))))


def build_padded_sequence(
    tokens: str | Column, maxlen: Length, cls: Token, sep: Token, pad: Token
) -> Column:
    """Truncate the tokens, add ``cls`` and ``sep``, and pad to exactly ``maxlen`` elements."""
    return pad_tokens(
        add_special_tokens(truncate_tokens(tokens, maxlen), cls, sep), maxlen, pad
    )


def attention_mask(tokens: str | Column, maxlen: Length) -> Column:
    """Build the attention mask for ``build_padded_sequence``: 0 for padding, else 1.

    The mask is derived from the token count rather than the ids, since some vocabularies assign id 0 to a
    real token and some have no dedicated padding token.
    """
    unpadded_length = least(size(column(tokens)) + N_SPECIAL_TOKENS, lit(maxlen))
    return concat(
        array_repeat(lit(1), unpadded_length),
        array_repeat(lit(0), maxlen - unpadded_length),
    )


def strip_padding(tokens: str | Column, mask: str | Column) -> Column:
    """Remove trailing padding from a sequence using its attention mask."""
    return F.slice(
        column(tokens),
        1,
        array_position(array_append(column(mask), 0), 0).cast("int") - 1,
    )
