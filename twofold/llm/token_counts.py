"""Corpus token counts and truncation statistics for any context limit.

Texts are tokenized once and aggregated into an exact length histogram. A corpus of ``n`` tokens has at most about
``sqrt(2 n)`` distinct lengths, and suffix sums over them provide every statistic without rescanning the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    when,
)

from twofold.functions.columns import array_literal, column
from twofold.llm.bpe import TextEncoder, TokenizerFile
from twofold.llm.segments import SEGMENTED_BLOCK_BYTES
from twofold.llm.staging import staged
from twofold.llm.text import select_id_and_text, map_texts
from twofold.operators.ordering import Slices, build_value_sort_key


def token_lengths(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for every row, including duplicates. A null or empty text has 0 tokens.

    Texts are never truncated. Null ids are preserved, other columns are ignored, and empty input returns no rows.
    """

    def make_token_counter():
        encoder = TextEncoder(tokenizer)
        return lambda texts: pa.array(encoder.encode(texts).lengths)

    lengths = map_texts("text", make_token_counter, "bigint", SEGMENTED_BLOCK_BYTES)
    return select_id_and_text(docs, id_col, text_col).select(
        "doc_id", lengths.alias("n_tokens")
    )


@dataclass(frozen=True)
class LengthHistogram:
    """A token length histogram. ``table`` has one row per distinct length (none for an empty corpus), with columns:

    - ``n_tokens`` and ``n_documents``: the length and its document count.
    - ``next_n_tokens``: the next larger length; null for the maximum.
    - ``documents_longer`` and ``tokens_in_longer``: suffix sums over all larger lengths.
    - ``total_documents`` and ``total_tokens``: corpus totals.
    - ``share_within``: the fraction of documents of at most this length.
    - ``truncated_tokens``: the tokens remaining when every document is truncated to this length.
    """

    table: DataFrame

    def at_limits(self, limits: Sequence[int]) -> DataFrame:
        """Return truncation statistics for each context ``limit``, which need not be an observed length."""
        is_shortest = col("documents_longer") + col("n_documents") == col(
            "total_documents"
        )

        def is_in_bin(limit: Column) -> Column:
            is_below_next = coalesce(limit < col("next_n_tokens"), lit(True))
            return is_below_next & ((limit >= col("n_tokens")) | is_shortest)

        limits_df = self.table.withColumn(
            "limit", explode(F.filter(array_literal(limits, "bigint"), is_in_bin))
        )
        truncates_all = col("limit") < col("n_tokens")
        n_truncated = when(truncates_all, col("total_documents")).otherwise(
            col("documents_longer")
        )
        tokens_lost = when(truncates_all, col("total_tokens")).otherwise(
            col("tokens_in_longer")
        ) - n_truncated * col("limit")
        tokens_kept = col("total_tokens") - tokens_lost
        return limits_df.select(
            "limit",
            n_truncated.alias("documents_cut"),
            tokens_kept.alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the nearest-rank quantile of ``n_tokens`` for each probability, which is output as ``share``."""
        cumulative_count = col("total_documents") - col("documents_longer")

        def is_in_bin(probability: Column) -> Column:
            rank = greatest(
                ceil(probability.cast("decimal(16, 15)") * col("total_documents")),
                lit(1),
            )
            return rank.between(
                cumulative_count - col("n_documents") + 1, cumulative_count
            )

        probability = explode(
            F.filter(array_literal(probabilities, "double"), is_in_bin)
        )
        return self.table.select(probability.alias("share"), "n_tokens")


def length_histogram(
    lengths_df: DataFrame, length_col: str = "n_tokens"
) -> LengthHistogram:
    """Aggregate documents by length, treating null as 0. Counts are partially aggregated before the shuffle."""
    length = coalesce(column(length_col).cast("bigint"), lit(0)).alias("n_tokens")
    length_counts = staged(
        lengths_df.groupBy(length).agg(count("*").alias("n_documents")),
        "length-histogram",
    )

    slices = Slices(length_counts, build_value_sort_key(length_counts, "n_tokens"))
    measures = {
        "documents": "n_documents",
        "tokens": col("n_tokens") * col("n_documents"),
    }
    running_totals = slices.accumulate(slices.rows, measures, peek=["n_tokens"])
    documents_longer = col("documents_total") - col("documents")
    table = running_totals.select(
        "n_tokens",
        "n_documents",
        "next_n_tokens",
        documents_longer.alias("documents_longer"),
        (col("tokens_total") - col("tokens")).alias("tokens_in_longer"),
        col("documents_total").alias("total_documents"),
        col("tokens_total").alias("total_tokens"),
        (col("documents") / col("documents_total")).alias("share_within"),
        (col("tokens") + col("n_tokens") * documents_longer).alias("truncated_tokens"),
    )
    return LengthHistogram(table)
