"""Toxicity scoring by k-nearest neighbours on exact TF-IDF cosine similarity, returning the neighbours as evidence.

Toxicity usually comes from a few words, so with the full vocabulary a text's nearest neighbours would only match its
harmless words. Features are therefore limited to terms that a likelihood-ratio test associates with the toxic label
(Yang and Pedersen, 1997). Inverse document frequencies are computed over the whole corpus. Neighbour votes are weighted
by inverse squared distance, and a sigmoid fitted to out-of-fold votes calibrates them to probabilities (Platt, 1999).

Near-duplicates are not independent samples: counting each one would associate all their ordinary words with their
label. Near-duplicates with the same label therefore share a total weight of 1 in feature selection, voting and
calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, xxhash64

from twofold.cluster import BroadcastModel
from twofold.functions.columns import column
from twofold.llm.block_max import BlockMaxIndex
from twofold.llm.components import union_roots
from twofold.llm.hashing import factorize, hash_tuples
from twofold.llm.ragged import Ragged
from twofold.llm.sampling import balanced_sample
from twofold.llm.set_sketches import half_keys
from twofold.llm.staging import staged
from twofold.llm.terms import (
    ANY_WORD,
    TermCounts,
    expand_words_to_terms,
    extract_word_terms,
)
from twofold.llm.text import (
    block_ranges,
    select_id_and_text,
    map_texts,
    with_memory_release,
    shingle_counts,
    make_struct_array,
    count_values_per_row,
    text_blocks,
    text_sizes,
)
from twofold.models.arrays import logistic, to_lists

_BLOCK_BYTES = 2 << 20
_MIN_DISTANCE = 0.05
_EXAMPLE_ORDER = [("label", "ascending"), ("digest", "ascending")]
_SHINGLE_WORDS, _MINHASHES, _BANDS = 2, 128, 32
# Almost three standard errors below 0.8, so pairs with a shingle Jaccard similarity of 0.8 are rarely missed.
_MIN_AGREEMENT = 0.7


@dataclass(frozen=True)
class ToxicitySettings:
    """Toxicity model hyperparameters. ``max_examples`` caps the labelled sample, and therefore the index size.

    A term is selected if its rate in toxic examples is at least ``min_lift`` times its rate in clean examples and
    the G statistic of that difference is at least ``min_association``. The number of selected terms is not capped.
    """

    max_examples: int = 20_000
    min_association: float = 12.0
    min_lift: float = 8.0
    neighbours: int = 10
    folds: int = 5
    threshold: float = 0.7


@dataclass(frozen=True)
class Examples:
    """An index of deduplicated example vectors. Each entry stores its first row and weighted fraction of toxic labels.

    An entry's vote weight is the sum of its example weights, capped at 1.
    """

    idf: np.ndarray
    index: BlockMaxIndex
    rows: np.ndarray
    toxic_shares: np.ndarray
    vote_weights: np.ndarray

    @classmethod
    def build(
        cls,
        counts: TermCounts,
        labels: np.ndarray,
        example_weights: np.ndarray,
        idf: np.ndarray,
    ) -> "Examples":
        terms, weights = counts.unit_vectors(idf)
        rows, inverse = _deduplicate_vectors(terms, weights)
        total_weights = np.bincount(inverse, example_weights)
        toxic_shares = np.bincount(inverse, labels * example_weights) / total_weights
        # Cluster vectors into blocks by their highest-weighted term to keep the block-max bounds tight.
        order = np.argsort(
            [
                terms[row][weights[row].argmax()] if len(terms[row]) else 0
                for row in rows
            ],
            kind="stable",
        )
        index = BlockMaxIndex.build(
            terms.take(rows[order]), weights.take(rows[order]).values, len(idf)
        )
        return cls(
            idf,
            index,
            rows[order],
            toxic_shares[order],
            np.minimum(total_weights[order], 1),
        )

    def vote(self, counts: TermCounts, k: int) -> tuple[np.ndarray, Ragged, np.ndarray]:
        """Return each text's weighted toxic vote (0 without neighbours), nearest entries and cosine similarities."""
        terms, weights = counts.unit_vectors(self.idf)
        rows, inverse = _deduplicate_vectors(terms, weights)
        entries, cosines = zip(
            *(self.index.nearest(terms[row], weights[row], k) for row in rows)
        )
        nearest = Ragged.of_lengths(
            np.concatenate(entries), [len(matches) for matches in entries]
        )
        cosines = np.minimum(np.concatenate(cosines), 1)
        neighbour_weights = (
            self.vote_weights[nearest.values] * (1 - cosines + _MIN_DISTANCE) ** -2
        )
        toxic_weights = nearest.like(
            neighbour_weights * self.toxic_shares[nearest.values]
        ).reduce()
        votes = toxic_weights / np.where(
            nearest.lengths > 0, nearest.like(neighbour_weights).reduce(), 1
        )
        return (
            votes[inverse],
            nearest.take(inverse),
            nearest.like(cosines).take(inverse).values,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. The calibrated probability is ``sigmoid(slope * vote + intercept)``."""

    settings: ToxicitySettings
    vocabulary: np.ndarray
    examples: Examples
    example_ids: pa.Array
    id_type: str
    slope: float
    intercept: float

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and the ``verdict`` fields for every row, including rows with null or duplicate ids.

        Other columns are ignored, and empty input returns no rows.
        """
        verdict = self.verdict(docs.sparkSession, "text").alias("verdict")
        return (
            select_id_and_text(docs, id_col, text_col)
            .select("doc_id", verdict)
            .select("doc_id", "verdict.*")
        )

    def verdict(self, spark: SparkSession, text: str | Column) -> Column:
        """Return the prediction as a struct column. It uses the full text and depends on no other input.

        ``score`` is the probability of the toxic label, and ``predicted`` is 1 at or above the threshold. ``evidence``
        lists the nearest examples with their cosine similarity and label. Null or empty text has no neighbours and
        gets the minimum score. A model fitted without toxic examples always predicts 0. Ties between neighbours are
        broken by index order, so identical texts get identical evidence.
        """
        broadcast_model = BroadcastModel(spark, self)
        evidence_type = (
            f"array<struct<example_id: {self.id_type}, cosine: double, toxic: double>>"
        )
        return_type = (
            f"struct<score: double, predicted: int, evidence: {evidence_type}>"
        )
        return map_texts(
            text, lambda: broadcast_model.load().judge, return_type, _BLOCK_BYTES
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        votes, nearest, cosines = self.examples.vote(
            TermCounts.of(texts, self.vocabulary), self.settings.neighbours
        )
        score = logistic(self.slope * votes + self.intercept)
        evidence = make_struct_array(
            example_id=self.example_ids.take(self.examples.rows[nearest.values]),
            cosine=cosines,
            toxic=self.examples.toxic_shares[nearest.values],
        )
        predicted = (score >= self.settings.threshold).astype(np.int32)
        return make_struct_array(
            score=score, predicted=predicted, evidence=nearest.like(evidence).to_lists()
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a balanced sample of the documents labelled 0 or 1. Other labels and null ids are ignored.

    Examples are deduplicated by text and label. Near-duplicates are all indexed, with a total weight of 1 per label.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    sample = staged(
        _sample_examples(texts, labels, settings, id_col, label_col),
        "toxicity-examples",
    )
    example_groups = _group_near_duplicates(sample)
    group_ids = example_groups["group"].to_numpy()
    weights = example_groups["weight"].to_numpy()
    vocabulary = _select_candidate_terms(sample, example_groups, settings)
    idf = _compute_idf(texts, vocabulary)

    def count_terms(block: pa.Array) -> pa.StructArray:
        tf = TermCounts.of(block, vocabulary)
        terms, counts = (
            tf.terms.like(values.astype(np.int32))
            for values in (tf.terms.values, tf.counts)
        )
        return make_struct_array(terms=terms.to_lists(), counts=counts.to_lists())

    vectors = map_texts(
        "text",
        lambda: count_terms,
        "struct<terms: array<int>, counts: array<int>>",
        _BLOCK_BYTES,
    )
    rows = (
        sample.withColumn("vector", vectors)
        .select("doc_id", "label", "label_rows", "digest", "vector.*")
        .toArrow()
    )
    rows = rows.sort_by(_EXAMPLE_ORDER)
    terms, occurrences = (
        Ragged.of_lists(rows[name].combine_chunks()) for name in ("terms", "counts")
    )
    counts = TermCounts(terms, occurrences.values)
    y = rows["label"].to_numpy()

    def build_index(indices: np.ndarray) -> Examples:
        subset = counts.take(indices), y[indices], weights[indices]
        return Examples.build(
            *subset, idf * _get_significant_term_mask(*subset, len(idf), settings)
        )

    # Grouped cross-validation: hold out each example and its near-duplicates from feature selection and the index.
    folds = group_ids % settings.folds
    votes = np.zeros(len(y))
    for fold in np.unique(folds):
        test_idx = np.flatnonzero(folds == fold)
        train_idx = np.flatnonzero(folds != fold)
        votes[test_idx], _, _ = build_index(train_idx).vote(
            counts.take(test_idx), settings.neighbours
        )
    calibration = _fit_sigmoid(
        votes, y, rows["label_rows"].to_numpy() * weights / np.bincount(y, weights)[y]
    )
    ids_and_type = (
        rows["doc_id"].combine_chunks(),
        sample.schema["doc_id"].dataType.simpleString(),
    )
    return ToxicityModel(
        settings,
        vocabulary,
        build_index(np.arange(len(y))),
        *ids_and_type,
        *calibration,
    )


def _sample_examples(
    texts: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings,
    id_col: str,
    label_col: str,
) -> DataFrame:
    """Draw a balanced, deduplicated sample. Ids are sampled and broadcast, so only sampled texts are shuffled."""
    doc_labels = labels.select(
        column(id_col).alias("doc_id"),
        column(label_col).try_cast("double").alias("label"),
    )
    valid_labels = doc_labels.where(col("label").isin(0, 1)).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    candidates = valid_labels.withColumns(
        {"label": col("label").cast("int"), "draw": xxhash64("doc_id")}
    )
    sampled_ids = texts.sparkSession.createDataFrame(
        balanced_sample(candidates, settings.max_examples)
    )
    examples = texts.join(broadcast(sampled_ids), "doc_id").fillna("", ["text"])
    deduplicated = examples.groupBy("text", "label", "label_rows").agg(
        F.min("doc_id").alias("doc_id")
    )
    return deduplicated.withColumn("digest", xxhash64("text"))


def _group_near_duplicates(sample: DataFrame) -> pa.Table:
    """Return each example's ``label``, ``digest``, ``group`` and ``weight``, sorted by label and digest.

    Groups are connected components of texts whose MinHash signatures mostly match. Only the hashes and labels are
    collected to the driver, not the texts.
    """

    def minhash(block: pa.Array) -> pa.Array:
        return to_lists(
            half_keys(shingle_counts(block, _SHINGLE_WORDS)[0], _MINHASHES, 1)
        )

    signatures = sample.select(
        "label",
        "digest",
        map_texts("text", lambda: minhash, "array<bigint>").alias("minhashes"),
    )
    rows = signatures.toArrow().sort_by(_EXAMPLE_ORDER)
    minhashes = (
        Ragged.of_lists(rows["minhashes"].combine_chunks())
        .values.view(np.uint64)
        .reshape(-1, _MINHASHES)
    )
    roots = np.arange(len(rows))
    for band in np.split(minhashes.T, _BANDS):
        first_idx, buckets = factorize(hash_tuples(band))
        candidates = first_idx[buckets]
        matches = np.flatnonzero(
            (minhashes == minhashes[candidates]).mean(axis=1) >= _MIN_AGREEMENT
        )
        union_roots(roots, matches, candidates[matches])
    group_ids = np.unique(roots, return_inverse=True)[1]
    group_label_keys = 2 * group_ids + rows["label"].to_numpy()
    weights = 1 / np.bincount(group_label_keys)[group_label_keys]
    return pa.table(
        {
            "label": rows["label"],
            "digest": rows["digest"],
            "group": group_ids,
            "weight": weights,
        }
    )


def _select_candidate_terms(
    sample: DataFrame, example_groups: pa.Table, settings: ToxicitySettings
) -> np.ndarray:
    """Return the sorted hashes of terms that reach half of both thresholds. Each fold then selects from these."""

    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in block_ranges(text_sizes(batch["text"]), _BLOCK_BYTES):
                terms, _ = count_values_per_row(
                    expand_words_to_terms(*extract_word_terms(batch["text"][rows]))
                )
                first_idx, inverse = factorize(terms.values)
                exploded = (
                    np.repeat(batch[name][rows].to_numpy(), terms.lengths)
                    for name in ("label", "weight")
                )
                toxic, clean = _sum_term_weights_by_label(
                    inverse, *exploded, len(first_idx)
                )
                yield pa.record_batch(
                    {
                        "term": terms.values[first_idx].view(np.int64),
                        "toxic": toxic,
                        "clean": clean,
                    }
                )

    n_clean, n_toxic = np.bincount(
        example_groups["label"].to_numpy(), example_groups["weight"].to_numpy(), 2
    ).tolist()
    if not n_toxic:
        return np.empty(0, np.uint64)
    weights = broadcast(sample.sparkSession.createDataFrame(example_groups))
    weighted = sample.join(weights, ["label", "digest"]).select(
        "text", "label", "weight"
    )
    partials = weighted.mapInArrow(
        with_memory_release(count_terms_by_label),
        "term bigint, toxic double, clean double",
    )
    term_counts = partials.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    g_statistic, lift = _compute_g_statistic_and_lift(
        col("toxic"), col("clean"), n_toxic, n_clean, log
    )
    candidates = term_counts.where(
        (g_statistic >= settings.min_association / 2) & (lift >= settings.min_lift / 2)
    )
    return np.sort(
        candidates.select("term").toArrow()["term"].to_numpy().view(np.uint64)
    )


def _sum_term_weights_by_label(
    terms: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_terms: int
) -> list[np.ndarray]:
    """Return each term's weighted document frequency in the toxic examples and in the clean examples."""
    return [
        np.bincount(terms, weights * (labels == label), n_terms).astype(np.float64)
        for label in (1, 0)
    ]


def _get_significant_term_mask(
    counts: TermCounts,
    labels: np.ndarray,
    weights: np.ndarray,
    n_terms: int,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Return a mask of the terms that meet the G statistic and lift thresholds. ``ANY_WORD`` is always included."""
    row_idx = counts.terms.owners()
    toxic, clean = _sum_term_weights_by_label(
        counts.terms.values, labels[row_idx], weights[row_idx], n_terms
    )
    n_clean, n_toxic = np.bincount(labels, weights, 2)
    g_statistic, lift = _compute_g_statistic_and_lift(
        toxic, clean, n_toxic, n_clean, np.log
    )
    return (g_statistic >= settings.min_association) & (lift >= settings.min_lift) | (
        np.arange(n_terms) == ANY_WORD
    )


def _compute_g_statistic_and_lift(toxic, clean, n_toxic: float, n_clean: float, log_fn):
    """Compute the G statistic and lift from per-label document frequencies, given as Spark columns or NumPy arrays."""
    eps = 1e-9
    pooled_rate = (toxic + clean) / (n_toxic + n_clean + eps)
    cells = [
        (doc_freq, n * pooled_rate)
        for doc_freq, n in ((toxic, n_toxic), (clean, n_clean))
    ]
    cells += [
        (n - doc_freq, n * (1 - pooled_rate))
        for doc_freq, n in ((toxic, n_toxic), (clean, n_clean))
    ]
    # Rounding in the weight sums can make an empty cell slightly negative, so use log(x ** 2) instead of 2 * log(x).
    g_statistic = sum(
        observed * log_fn(((observed + eps) / (expected + eps)) ** 2)
        for observed, expected in cells
    )
    return g_statistic, toxic * n_clean / (clean * n_toxic + eps)


def _compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute the smoothed IDF ``1 + ln((1 + n) / (1 + doc_freq))`` over the ``n`` documents with at least one word."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for block in (
            block
            for batch in batches
            for block in text_blocks(batch["text"], _BLOCK_BYTES)
        ):
            counts += np.bincount(
                TermCounts.of(block, vocabulary).terms.values, minlength=len(counts)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "holders": counts[counts > 0]}
        )

    partials = texts.select("text").mapInArrow(
        with_memory_release(count_doc_freqs), "term bigint, holders bigint"
    )
    totals = partials.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    doc_freqs = np.zeros(len(vocabulary) + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return 1 + np.log((1 + doc_freqs[ANY_WORD]) / (1 + doc_freqs))


def _deduplicate_vectors(
    terms: Ragged, weights: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct vector, and the inverse mapping from rows to distinct vectors."""
    seen = {}
    inverse = np.array(
        [
            seen.setdefault((t.tobytes(), w.tobytes()), len(seen))
            for t, w in zip(terms, weights)
        ],
        int,
    )
    return np.unique(inverse, return_index=True)[1], inverse


def _fit_sigmoid(
    votes: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method, weighting each example by the labelled rows it represents.

    Pseudo-observations with target 0.5 at votes 0 and 1 keep the fit finite when the labels are perfectly separable
    or the input is empty. The slope is never negative, so a higher toxic vote never lowers the score.
    """
    weights = np.append(
        sample_weights * len(sample_weights) / max(sample_weights.sum(), 1), [1, 1]
    )
    targets = np.append(labels, [0.5, 0.5])
    features = np.stack([np.append(votes, [0, 1]), np.ones(len(targets))], axis=1)
    coefs = np.zeros(2)
    for _ in range(50):
        probs = logistic(features @ coefs)
        hessian = features.T @ (features * (weights * probs * (1 - probs))[:, None])
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        coefs += step / max(np.abs(step).max() / 2, 1)
    if coefs[0] > 0:
        return float(coefs[0]), float(coefs[1])
    base_rate = np.average(targets, weights=weights)
    return 0.0, float(np.log(base_rate / (1 - base_rate)))
