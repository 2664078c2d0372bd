"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Subwords are the character n-grams of a text's lowercased words, including word boundaries, hashed into buckets.
The model is trained with stochastic gradient descent on a bounded sample, then applied in a single map stage.

A fifth of the sample is held out to calibrate two rejection thresholds: a minimum probability for the predicted
language, and a minimum fraction of subwords seen in training, which catches inputs such as unknown scripts.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from twofold.cluster import BroadcastModel
from twofold.functions.columns import column
from twofold.llm.hashing import extend, factorize, mix64
from twofold.llm.ragged import Ragged, lengths_to_offsets, span_indices
from twofold.llm.sampling import balanced_sample
from twofold.llm.text import (
    select_id_and_text,
    map_texts,
    split_words,
    make_struct_array,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
_PASSAGE_WORDS = (1, 2, 4, 8, 16, 32, 64)
_CALIBRATION_STRIDE = 5
_FOREIGN_FRACTIONS = (0.01, 0.05, 0.15, 0.3, 0.5)
_CONFIDENCE = 0.99
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, familiarity: double, accepted: boolean>"
)


@dataclass(frozen=True)
class LanguageIdSettings:
    """Training and calibration settings for language identification.

    ``max_rows`` and ``max_bytes`` limit the sample of full texts; increase them with the number of languages.

    ``precision`` is the target fraction of accepted texts that are classified correctly, at every length down to one
    word. Its score threshold is lowered if the sample shows that it rejects more than ``max_rejected`` of the
    correctly classified full texts. A small sample can only detect a large excess over that rate.
    """

    max_rows: int = 4000
    max_bytes: int = 4 << 20
    longest_subword: int = 4
    n_buckets: int = 1 << 20
    dimensions: int = 16
    batch_size: int = 32
    epochs: int = 1
    min_steps: int = 400
    learning_rate: float = 0.2
    precision: float = 0.99
    max_rejected: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class _Subwords:
    """Texts encoded as word ids, with each distinct word's subword buckets and whether it contains a letter."""

    texts: Ragged
    buckets: Ragged
    lettered: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: LanguageIdSettings) -> "_Subwords":
        words = split_words(texts, at_punctuation=True)
        first_indices, word_ids = factorize(words.hashes().values)
        lengths = words.lengths[first_indices]
        unique_words = Ragged.of_lengths(
            words.data[span_indices(words.starts[first_indices], lengths)], lengths
        )
        joined = (
            unique_words.padded(_SPACE, before=1)
            .values.tobytes()
            .decode(errors="replace")
            .lower()
        )
        size = len(joined)
        code_points = np.frombuffer(
            (joined + " " * settings.longest_subword).encode("utf-32-le"), "<u4"
        )
        word_starts = np.flatnonzero(code_points[: size + 1] == _SPACE)
        is_letter = np.char.isalpha(code_points.view("<U1"))
        is_word_char = is_letter | (code_points > 127)
        code_points = np.where(is_word_char, code_points, np.uint32(_SPACE))

        # A subword may start or end with a word boundary, but cannot cross one or consist only of boundaries.
        hashes = [mix64(code_points[:size])]
        valid = [is_word_char[:size]]
        within_word = np.ones(size, bool)
        for offset in range(1, settings.longest_subword):
            hashes.append(extend(hashes[-1], code_points[offset : offset + size]))
            valid.append(
                within_word & (is_word_char[:size] | is_word_char[1 : 1 + size])
            )
            within_word = within_word & is_word_char[offset : offset + size]
        valid = np.stack(valid, axis=1)
        buckets = (np.stack(hashes, axis=1)[valid] % settings.n_buckets).view(np.int64)
        word_buckets = Ragged(
            buckets,
            lengths_to_offsets(valid.ravel())[word_starts * settings.longest_subword],
        )
        return cls(
            Ragged(word_ids, words.offsets),
            word_buckets,
            Ragged(is_letter[:size], word_starts).reduce() > 0,
        )

    def sums(self, subword_values: np.ndarray) -> np.ndarray:
        """Sum per-subword values, first by distinct word and then by text."""
        return self.per_text(self.buckets.like(subword_values).reduce())

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        return self.texts.like(
            word_values.astype(np.float64)[self.texts.values]
        ).reduce()


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``rows`` maps each bucket to its row in ``embeddings``; row 0 is reserved for unseen buckets.

    Logits are scaled by ``sharpness * n ** growth`` for a text with ``n`` known subwords, because the mean embedding
    is more reliable for longer texts. ``precision_reached`` is the calibrated precision estimate at ``min_score``
    for the worst-performing passage length.
    """

    settings: LanguageIdSettings
    languages: tuple[str, ...]
    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.5
    min_familiarity: float = 0.0
    precision_reached: float | None = None

    def identify(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and the ``verdict`` fields for every row, including rows with null or duplicate ids.

        Other columns are ignored, and empty input returns no rows.
        """
        prediction = self.verdict(docs.sparkSession, "text").alias("verdict")
        return (
            select_id_and_text(docs, id_col, text_col)
            .select("doc_id", prediction)
            .select("doc_id", "verdict.*")
        )

    def verdict(self, spark: SparkSession, text: str | Column) -> Column:
        """Return a struct column with the language prediction for the full text.

        ``lang_pred`` is the most likely language, with ties broken by frequency, and ``score`` is its calibrated
        probability. ``familiarity`` is the fraction of subwords seen in training. ``accepted`` is false if either is
        too low. Null texts and texts without letters are labeled ``und`` with score 0 and rejected, as are all texts
        if the model had no training data.
        """
        broadcast_model = BroadcastModel(spark, self)
        return map_texts(
            text, lambda: broadcast_model.load().judge, _PREDICTION_SCHEMA, 2 << 20
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        subwords = _Subwords.of(texts, self.settings)
        logits, n_known, familiarity = self._evidence(subwords)
        probabilities = _softmax(
            logits * (self.sharpness * n_known**self.growth)[:, None]
        )
        is_determined = (subwords.per_text(subwords.lettered) > 0) & bool(
            self.languages
        )
        score = probabilities.max(axis=1) * is_determined
        predicted_labels = np.where(
            is_determined, probabilities.argmax(axis=1), len(self.languages)
        )
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predicted_labels),
            score=score,
            familiarity=familiarity,
            accepted=is_determined
            & (score >= self.min_score)
            & (familiarity > self.min_familiarity),
        )

    def calibrated(
        self,
        texts: pa.Array,
        text_labels: np.ndarray,
        passages: _Subwords,
        passage_labels: np.ndarray,
    ) -> "LanguageIdentifier":
        """Return a copy with the logit scale and both thresholds fitted on held-out texts and their passages."""
        settings, (logits, n_known, _) = self.settings, self._evidence(passages)

        def predict_proba(sharpness: float, growth: float) -> np.ndarray:
            return _softmax(logits * (sharpness * n_known**growth)[:, None])

        def log_likelihood(scale: tuple[float, float]) -> float:
            # Allow for label noise: an unknown fraction of passages (e.g. boilerplate) is in a different language.
            label_probs = predict_proba(*scale)[
                np.arange(len(passage_labels)), passage_labels
            ]
            return max(
                np.log((1 - rate) * label_probs + rate / logits.shape[1]).sum()
                for rate in _FOREIGN_FRACTIONS
            )

        sharpness, growth = max(
            product(np.geomspace(0.05, 5, 11), (0, 0.25, 0.5, 0.75, 1)),
            key=log_likelihood,
        )
        model = replace(self, sharpness=float(sharpness), growth=float(growth))
        scores = predict_proba(sharpness, growth).max(axis=1)
        n_words = passages.texts.lengths
        threshold = max(
            _threshold_for_precision(scores[n_words == n], settings.precision)
            for n in _PASSAGE_WORDS
        )
        preds = model.judge(texts)
        correct = (
            preds.field("lang_pred").to_numpy(False)
            == np.array(self.languages, object)[text_labels]
        )
        max_threshold = _threshold_for_rejection_rate(
            preds.field("score").to_numpy()[correct], settings.max_rejected
        )
        min_score = float(min(threshold, settings.precision, max_threshold))
        accepted_by_length = (
            scores[(n_words == n) & (scores >= min_score)] for n in _PASSAGE_WORDS
        )
        precision = min(
            (float(group.mean()) for group in accepted_by_length if len(group)),
            default=None,
        )
        min_familiarity = np.median(preds.field("familiarity").to_numpy()) / 2
        return replace(
            model,
            min_score=min_score,
            min_familiarity=float(min_familiarity),
            precision_reached=precision,
        )

    def _evidence(
        self, subwords: _Subwords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = self.rows[subwords.buckets.values].astype(np.int64)
        n_known = subwords.sums(rows > 0)
        pooled = np.stack(
            [
                subwords.sums(dim[rows]) / np.maximum(n_known, 1)
                for dim in self.embeddings.T
            ],
            axis=1,
        )
        n_subwords = subwords.per_text(subwords.buckets.lengths)
        return pooled @ self.weights, n_known, n_known / np.maximum(n_subwords, 1)


def fit_language_id(
    docs: DataFrame,
    settings: LanguageIdSettings = LanguageIdSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Train a model on a balanced, deduplicated sample of labeled rows whose text contains a letter."""
    sample = _sample_texts(docs, settings, text_col, lang_col)
    sorted_sample = sample.sort_by(
        [("label_rows", "descending"), ("label", "ascending")]
    )
    languages = tuple(dict.fromkeys(sorted_sample["label"].to_pylist()))
    labels = np.array(
        [languages.index(label) for label in sorted_sample["label"].to_pylist()],
        np.int64,
    )
    texts = sorted_sample["text"].combine_chunks()
    subwords = _Subwords.of(texts, settings)

    rng = np.random.default_rng(settings.seed)
    holdout_mask = span_indices(1, np.bincount(labels)) % _CALIBRATION_STRIDE == 0
    model = _fit_sgd(
        *_split_passages(subwords, labels, ~holdout_mask, rng), languages, settings, rng
    )
    if not holdout_mask.any():
        return model
    passages = _split_passages(subwords, labels, holdout_mask, rng)
    return model.calibrated(texts.filter(holdout_mask), labels[holdout_mask], *passages)


def _sample_texts(
    docs: DataFrame, settings: LanguageIdSettings, text_col: str, lang_col: str
) -> pa.Table:
    texts = docs.select(
        column(text_col).cast("string").alias("text"),
        column(lang_col).cast("string").alias("label"),
    )
    is_valid = (
        col("label").isNotNull()
        & col("text").rlike(r"\p{L}")
        & (col("bytes") <= settings.max_bytes)
    )
    labeled = texts.withColumns(
        {"draw": xxhash64("text", "label"), "bytes": octet_length("text")}
    ).where(is_valid)
    sample = balanced_sample(labeled.drop("text"), settings.max_rows)
    remaining_bytes = settings.max_bytes
    fits_budget = []
    for size in sample["bytes"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    capped_sample = sample.filter(pa.array(fits_budget, pa.bool_()))
    sample_keys = docs.sparkSession.createDataFrame(
        capped_sample.select(["draw", "label_rows"])
    )
    return (
        labeled.join(broadcast(sample_keys), "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )


def _split_passages(
    subwords: _Subwords, labels: np.ndarray, mask: np.ndarray, rng: np.random.Generator
) -> tuple[_Subwords, np.ndarray]:
    """Split the texts selected by ``mask`` into consecutive random-length passages that inherit the text's label."""
    texts = subwords.texts.take(np.flatnonzero(mask))
    split_points = np.cumsum(rng.choice(_PASSAGE_WORDS, len(texts.values)))
    offsets = np.union1d(texts.offsets, split_points[split_points < len(texts.values)])
    return (
        replace(subwords, texts=Ragged(texts.values, offsets)),
        labels[mask][texts.owners()[offsets[:-1]]],
    )


def _fit_sgd(
    passages: _Subwords,
    labels: np.ndarray,
    languages: tuple[str, ...],
    settings: LanguageIdSettings,
    rng: np.random.Generator,
) -> LanguageIdentifier:
    """Minimize cross-entropy over shuffled mini-batches, with a learning rate that decays linearly to 0."""
    seen_buckets = np.unique(
        passages.buckets.take(np.unique(passages.texts.values)).values
    )
    rows = np.zeros(settings.n_buckets, np.int32)
    rows[seen_buckets] = np.arange(1, len(seen_buckets) + 1)
    word_rows = passages.buckets.like(rows[passages.buckets.values])
    embeddings = np.zeros((len(seen_buckets) + 1, settings.dimensions))
    weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, max(len(languages), 1))
    )

    epochs = max(
        settings.epochs,
        math.ceil(settings.min_steps * settings.batch_size / max(len(labels), 1)),
    )
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
    for start in range(0, len(order), settings.batch_size):
        batch = order[start : start + settings.batch_size]
        words = passages.texts.take(batch)
        features = word_rows.take(words.values)
        active_rows, inverse = np.unique(features.values, return_inverse=True)
        flat_indices = (
            np.repeat(words.owners(), features.lengths) * len(active_rows) + inverse
        )
        counts = np.bincount(
            flat_indices, minlength=len(batch) * len(active_rows)
        ).reshape(len(batch), -1)
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

        pooled = frequencies @ embeddings[active_rows]
        errors = _softmax(pooled @ weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        errors *= settings.learning_rate * (1 - start / len(order))
        embeddings[active_rows] -= frequencies.T @ (errors @ weights.T)
        weights -= pooled.T @ errors

    if weights.shape[1] < settings.dimensions:
        # With few languages, averaging precomputed subword logits is equivalent and cheaper.
        embeddings = embeddings @ weights
        weights = np.eye(weights.shape[1])
    return LanguageIdentifier(
        settings, languages, rows, np.asfortranarray(embeddings, np.float32), weights
    )


def _threshold_for_precision(scores: np.ndarray, precision: float) -> float:
    """Return the threshold at which accepted scores (calibrated probabilities) average at least ``precision``."""
    sorted_scores = np.sort(scores)[::-1]
    rejected_scores = sorted_scores[
        np.cumsum(sorted_scores) < precision * np.arange(1, len(sorted_scores) + 1)
    ]
    return np.nextafter(rejected_scores.max(initial=0), 1)


def _threshold_for_rejection_rate(scores: np.ndarray, max_rejected: float) -> float:
    """Return the highest threshold whose sample rejection rate does not significantly exceed ``max_rejected``.

    One rejection is always allowed so that a single outlier cannot determine the threshold.
    """
    expected = max(len(scores) * max_rejected, 1e-9)
    cdf = 0.0
    for n_rejected, score in enumerate(np.sort(scores)):
        # Poisson CDF: the probability of at most n_rejected rejections.
        cdf += math.exp(
            n_rejected * math.log(expected) - expected - math.lgamma(n_rejected + 1)
        )
        if n_rejected and cdf >= _CONFIDENCE:
            return score
    return 1.0


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
