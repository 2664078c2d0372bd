"""Encode a corpus as fixed-length token ids and attention masks."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from twofold.functions.sequences import (
    N_SPECIAL_TOKENS,
    Length,
    attention_mask,
    build_padded_sequence,
)


class Tokenizer(Protocol):
    """Interface for converting a text column into token ids."""

    @property
    def special_ids(self) -> tuple[int, int, int]:
        """The start, end and padding token ids."""

    def token_ids(self, spark: SparkSession, text: str | Column) -> Column:
        """The ids of all tokens of a text, without special tokens; none for null."""


@dataclass(frozen=True)
class SequenceLengths:
    """The fixed lengths of encoded sentences, special tokens included."""

    train: int = 30
    val: int = 50

    def __post_init__(self) -> None:
        if min(self.train, self.val) < N_SPECIAL_TOKENS:
            raise ValueError(
                f"a sequence needs room for its {N_SPECIAL_TOKENS} special tokens: {self}"
            )

    def by_split(self) -> Column:
        """Return the training length where ``split`` is ``train``, and the validation length otherwise."""
        return when(col("split") == "train", self.train).otherwise(self.val)


def encode_text(
    df: DataFrame, text_col: str, tokenizer: Tokenizer, max_length: Length
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask``, padded or truncated to ``max_length``. Null is treated as empty text.

    Requires no shuffle and supports streaming DataFrames.
    """
    tokenized_df = df.withColumn("_ids", tokenizer.token_ids(df.sparkSession, text_col))
    return tokenized_df.withColumns(
        {
            "input_ids": build_padded_sequence(
                "_ids", max_length, *tokenizer.special_ids
            ),
            "attention_mask": attention_mask("_ids", max_length),
        }
    ).drop("_ids")


def count_token(tokens_col: str, token: str | int) -> Column:
    """Count the occurrences of a token or token id in an array column."""
    return size(tokens_col) - size(array_remove(tokens_col, token))


def build_length_report(
    df: DataFrame,
    tokens_col: str,
    unk_token: str | int,
    max_length: Length,
    by: Sequence[str] = (),
) -> DataFrame:
    """Report token counts and the truncation and padding that ``max_length`` would cause, given untruncated token arrays."""
    n_tokens = size(tokens_col)
    overflow = n_tokens - (max_length - N_SPECIAL_TOKENS)
    return df.groupBy(*by).agg(
        count("*").alias("n_sentences"),
        F.sum(n_tokens).alias("n_tokens"),
        F.sum(count_token(tokens_col, unk_token)).alias("n_unknown"),
        F.max(n_tokens).alias("max_tokens"),
        count_if(overflow > 0).alias("truncated_sentences"),
        F.sum(greatest(overflow, lit(0))).alias("lost_tokens"),
        F.sum(greatest(-overflow, lit(0))).alias("padding_tokens"),
    )


def stack_batches(encoded_df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per ``batch_id``, with its ``ids``, ``labels`` and concatenated sequences in id order."""
    sorted_examples = sort_array(
        collect_list(struct(id_col, "label", "input_ids", "attention_mask"))
    )
    rows = col("rows")
    return (
        encoded_df.groupBy("batch_id")
        .agg(sorted_examples.alias("rows"))
        .select(
            "batch_id",
            size(rows).alias("n_rows"),
            rows[id_col].alias("ids"),
            rows["label"].alias("labels"),
            flatten(rows["input_ids"]).alias("input_ids"),
            flatten(rows["attention_mask"]).alias("attention_mask"),
        )
    )
