"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity scoring.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A to Z and appending an end token. Start tokens pad
the context of the first words. Every n-gram is counted, with no pruning or sampling.

Counting takes one shuffle for the vocabulary and one per order. Each order's table stores the n-gram counts and,
below the highest order, statistics on the tokens that follow each n-gram. Probabilities are computed from these at
scoring time, so counting needs no join and never groups n-grams by context.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from twofold.cluster import task_slots
from twofold.llm.hash_arrays import (
    SHARD_SCHEMA,
    MemoryMappedTable,
    WorkerFolder,
    serialize_shard,
    write_shards,
)
from twofold.llm.hashing import extend, factorize, mix64
from twofold.llm.packed_counts import (
    Batches,
    Counts,
    shuffle_partial_counts,
    merge,
    downcast_unsigned,
)
from twofold.llm.ragged import Ragged, span_indices
from twofold.llm.text import (
    select_id_and_text,
    map_texts,
    split_words,
    make_struct_array,
    text_blocks,
)
from twofold.sources.files import Files
from twofold.sources.workspace import new_workspace_path

# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_END_HASH = 0
_START_ID, _FIRST_WORD_ID = 1, 2
_VOCABULARY_TABLE = 0
_BLOCK_BYTES = 2 << 20
_SUMMARY_FILE = "summary.json"
_SCORE_SCHEMA = (
    "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"
)


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata and table statistics. ``tallies[0]`` describes the vocabulary and ``tallies[k]`` order ``k``.

    Each entry holds the sum of a table's counts, followed by the number of keys with a count of 1, 2, 3, 4 and 5+.
    """

    vocabulary_folder: str
    ngram_folder: str
    n_shards: int
    tallies: Sequence[Sequence[int]]

    @property
    def order(self) -> int:
        return len(self.tallies) - 1

    @property
    def train_tokens(self) -> int:
        return self.tallies[_VOCABULARY_TABLE][0]

    @property
    def vocabulary_size(self) -> int:
        return sum(self.tallies[_VOCABULARY_TABLE][1:])

    def discounts(self, order: int) -> tuple[float, ...]:
        """Return the discounts for counts of 1, 2 and 3+ at the given order."""
        counts_of_counts = self.tallies[order]
        if not all(counts_of_counts[1:5]):
            return FALLBACK_DISCOUNTS
        ratio = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
        estimates = tuple(
            k - (k + 1) * ratio * counts_of_counts[k + 1] / counts_of_counts[k]
            for k in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class LanguageModel:
    """A handle to a fitted model's files, small enough to be serialized with every task."""

    summary: ModelSummary
    vocabulary: WorkerFolder
    ngrams: WorkerFolder

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, copy_to_executors: bool = False
    ) -> "LanguageModel":
        """Load a saved model. Its files are copied to executors on request, or if the folder is not mounted."""
        summary = ModelSummary(**Files(spark).read_json(f"{folder}/{_SUMMARY_FILE}"))
        subfolders = summary.vocabulary_folder, summary.ngram_folder
        return cls(
            summary,
            *(
                WorkerFolder.share(spark, f"{folder}/{name}", copy_to_executors)
                for name in subfolders
            ),
        )

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score documents in a single pass, returning one row per input row, even for null or duplicate ids.

        A null or empty text consists of only the end token. Out-of-vocabulary words map to a single unknown token.
        Other columns are ignored, and empty input returns no rows.

        Returns:
            ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary token count), ``base_score`` (log10 probability under
            an add-one unigram model), ``score`` (log10 probability under this model) and per-token ``perplexity``.
        """
        scores = map_texts(
            "text", lambda: _Scorer(self).score, _SCORE_SCHEMA, _BLOCK_BYTES
        )
        scored_df = select_id_and_text(docs, id_col, text_col).select(
            "doc_id", scores.alias("scores")
        )
        perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
        return scored_df.select("doc_id", "scores.*").withColumn(
            "perplexity", perplexity
        )


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    text_bytes_per_shard: int = 8 << 20,
) -> LanguageModel:
    """Count all n-grams in ``docs`` and save the model to a new ``folder``, by default in the shared workspace.

    Null texts are treated as empty, and rows are not deduplicated. A model fitted on empty input contains only the
    unknown token, with probability 1. Each task holds one shard at a time, which takes about 20 times
    ``text_bytes_per_shard`` of memory.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    folder = folder or new_workspace_path(spark, "language-model")
    texts_df = select_id_and_text(docs, id_col, text_col).select("text")
    text_bytes = (
        texts_df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    n_shards = max(
        math.ceil(text_bytes / text_bytes_per_shard),
        min(task_slots(spark), text_bytes // _BLOCK_BYTES),
    )
    # Folder names must be unique because Spark identifies files distributed to executors by basename only.
    subfolders = [
        f"{prefix}-{uuid.uuid4().hex[:12]}" for prefix in ("vocabulary", "ngrams")
    ]

    vocabulary_df = shuffle_partial_counts(
        texts_df, _word_occurrences, n_shards
    ).mapInArrow(partial(_build_vocabulary_shard, n_shards), SHARD_SCHEMA)
    write_shards(vocabulary_df, f"{folder}/{subfolders[0]}")
    vocabulary = WorkerFolder.share(spark, f"{folder}/{subfolders[0]}")

    # Write all orders in one query so that each shuffle feeds both its own table and the next lower order.
    counts_df = shuffle_partial_counts(
        texts_df, partial(_ngram_occurrences, vocabulary, n_shards, order), n_shards
    )
    table_dfs = []
    for _ in range(order):
        table_dfs.append(
            counts_df.mapInArrow(partial(_build_ngram_shard, n_shards), SHARD_SCHEMA)
        )
        counts_df = shuffle_partial_counts(counts_df, _lower_order_counts, n_shards)
    write_shards(reduce(DataFrame.union, table_dfs), f"{folder}/{subfolders[1]}")
    ngrams = WorkerFolder.share(spark, f"{folder}/{subfolders[1]}")

    summary = ModelSummary(
        *subfolders,
        n_shards,
        _compute_table_stats(spark, vocabulary, ngrams, n_shards, order),
    )
    Files(spark).write_json(f"{folder}/{_SUMMARY_FILE}", asdict(summary))
    return LanguageModel(summary, vocabulary, ngrams)


def _hash_tokens(texts: pa.Array) -> Ragged:
    return split_words(texts).hashes().padded(_END_HASH, after=1)


def _iter_token_blocks(batches: Batches) -> Iterator[Ragged]:
    return (
        _hash_tokens(texts)
        for batch in batches
        for texts in text_blocks(batch["text"], _BLOCK_BYTES)
    )


def _word_occurrences(batches: Batches) -> Iterator[Counts]:
    return (
        Counts([tokens.values], [np.ones(len(tokens.values), np.uint8)])
        for tokens in _iter_token_blocks(batches)
    )


def _build_vocabulary_shard(n_shards: int, batches: Batches) -> Batches:
    """Serialize each word's count and id. Frequent words get small ids, which compress well in later shuffles."""
    for shard, hashes, words in merge(batches):
        (counts,) = words.amounts
        ids = np.empty(len(counts), np.int64)
        ids[np.argsort(counts, kind="stable")[::-1]] = (
            _FIRST_WORD_ID + shard + n_shards * np.arange(len(counts))
        )
        yield serialize_shard(
            _VOCABULARY_TABLE,
            shard,
            n_shards,
            hashes,
            [counts, downcast_unsigned(ids)],
            np.uint64,
        )


def _ngram_occurrences(
    vocabulary: WorkerFolder, n_shards: int, order: int, batches: Batches
) -> Iterator[Counts]:
    vocabulary_table = MemoryMappedTable(
        vocabulary, _VOCABULARY_TABLE, n_shards, width=2
    )
    for tokens in _iter_token_blocks(batches):
        ids = tokens.like(
            downcast_unsigned(vocabulary_table.lookup(mix64(tokens.values))[:, 1])
        ).padded(_START_ID, before=order - 1)
        ngram_starts = span_indices(ids.offsets[:-1], tokens.lengths)
        yield Counts(
            [ids.values[shift:][ngram_starts] for shift in range(order)],
            [np.ones(len(ngram_starts), np.uint8)],
        )


def _lower_order_counts(batches: Batches) -> Iterator[Counts]:
    """Derive counts for the next lower order from the distinct n-grams.

    The five values are the continuation count, the sum of the successors' counts, and the number of successors with a
    count of 1, 2 and 3+. Each n-gram contributes to the first for its suffix and to the other four for its context.
    """
    for _, _, ngrams in merge(batches):
        # An n-gram of only start tokens occurs solely as a context and has no count of its own.
        observed = np.flatnonzero(ngrams.amounts[0])
        ids = [column[observed] for column in ngrams.items]
        counts = ngrams.amounts[0][observed]
        zeros = np.zeros(len(observed), np.uint8)
        suffix_cols = [*ids[1:], zeros + 1, zeros, zeros, zeros, zeros]
        context_cols = [*ids[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
        columns = [np.concatenate(pair) for pair in zip(suffix_cols, context_cols)]
        yield Counts(columns[:-5], columns[-5:])


def _build_ngram_shard(n_shards: int, batches: Batches) -> Batches:
    for shard, hashes, ngrams in merge(batches):
        yield serialize_shard(
            len(ngrams.items), shard, n_shards, hashes, ngrams.amounts, np.uint32
        )


def _open_tables(
    vocabulary: WorkerFolder, ngrams: WorkerFolder, n_shards: int, order: int
) -> list[MemoryMappedTable]:
    ngram_tables = [
        MemoryMappedTable(ngrams, k, n_shards, width=1 if k == order else 5)
        for k in range(1, order + 1)
    ]
    return [
        MemoryMappedTable(vocabulary, _VOCABULARY_TABLE, n_shards, width=2),
        *ngram_tables,
    ]


def _compute_table_stats(
    spark: SparkSession,
    vocabulary: WorkerFolder,
    ngrams: WorkerFolder,
    n_shards: int,
    order: int,
) -> list[list[int]]:
    def compute_partition_stats(batches: Batches) -> Batches:
        stats = np.zeros((order + 1, 6), np.int64)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for table, table_stats in zip(
                _open_tables(vocabulary, ngrams, n_shards, order), stats
            ):
                values, n_keys = table.tally(shard)
                counts = values[:, 0]
                table_stats += [
                    counts @ n_keys,
                    *(n_keys[np.minimum(counts, 5) == k].sum() for k in range(1, 6)),
                ]
        yield pa.record_batch({"cell": np.arange(stats.size), "amount": stats.ravel()})

    partial_stats_df = spark.range(n_shards).mapInArrow(
        compute_partition_stats, "cell bigint, amount bigint"
    )
    totals = dict(partial_stats_df.groupBy("cell").agg(F.sum("amount")).collect())
    return [
        [totals.get(6 * table + stat_index, 0) for stat_index in range(6)]
        for table in range(order + 1)
    ]


class _Scorer:
    """A task-local text scorer backed by the model's memory-mapped tables."""

    def __init__(self, model: LanguageModel):
        self._summary = summary = model.summary
        self._tables = _open_tables(
            model.vocabulary, model.ngrams, summary.n_shards, summary.order
        )

    def score(self, texts: pa.Array) -> pa.StructArray:
        summary = self._summary
        tokens = _hash_tokens(texts)
        counts, ids = self._tables[_VOCABULARY_TABLE].lookup(mix64(tokens.values)).T
        padded_ids = tokens.like(ids.astype(np.uint64)).padded(
            _START_ID, before=summary.order - 1
        )
        target_indices = span_indices(
            padded_ids.offsets[:-1] + summary.order - 1, tokens.lengths
        )
        unigram_probabilities = (counts + 1) / (
            summary.train_tokens + summary.vocabulary_size + 1
        )
        return make_struct_array(
            n_tokens=tokens.lengths,
            n_known=tokens.like(counts > 0).reduce(),
            base_score=tokens.like(np.log10(unigram_probabilities)).reduce(),
            score=tokens.like(
                np.log10(self._probabilities(padded_ids.values)[target_indices])
            ).reduce(),
        )

    def _probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's probability given its context, interpolating from uniform up to the highest order."""
        summary = self._summary
        probabilities = np.full(len(ids), 1 / (summary.vocabulary_size + 1))
        context_total, n_singletons, n_doubletons, *higher_count_bins = summary.tallies[
            1
        ]
        discount_mass = np.dot(
            summary.discounts(1), [n_singletons, n_doubletons, sum(higher_count_bins)]
        )
        hashes = mix64(ids)
        for order in range(1, summary.order + 1):
            first_indices, inverse = factorize(hashes)
            entries = self._tables[order].lookup_sorted(hashes[first_indices])
            discounted_counts = (
                entries[:, 0]
                - np.array([0, *summary.discounts(order)])[np.minimum(entries[:, 0], 3)]
            )
            # Back off to the lower-order probability for unseen contexts.
            np.divide(
                discounted_counts[inverse] + discount_mass * probabilities,
                context_total,
                out=probabilities,
                where=context_total > 0,
            )
            if order < summary.order:
                context_indices = np.roll(inverse, 1)
                context_total = entries[:, 1][context_indices]
                discount_mass = sum(
                    discount * n
                    for discount, n in zip(summary.discounts(order + 1), entries.T[2:])
                )[context_indices]
                hashes = extend(np.roll(hashes, 1), ids)
        return probabilities
