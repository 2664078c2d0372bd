"""Text classifier composed of a tokenizer, an encoder network and a linear head.

Inference maps over Arrow batches, so it needs no shuffle and also supports streaming DataFrames.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from twofold.cluster import BroadcastModel
from twofold.functions.sequences import Length, strip_padding
from twofold.models.arrays import to_lists, to_matrix
from twofold.models.head import with_logits
from twofold.operators.text_encoding import Tokenizer, encode_text

Weights = Mapping[str, np.ndarray]

# Encoders whose first-token ([CLS]) embedding is known to represent the whole sequence.
SUPPORTED_MODEL_TYPES = ("bert", "albert", "distilbert")

_SEQUENCES_PER_CALL = 256


class EncoderNetwork(Protocol):
    """An encoder that takes named weights, plus token id and attention mask matrices with one row per sequence."""

    def first_vectors(
        self, weights: Weights, input_ids: np.ndarray, attention_mask: np.ndarray
    ) -> np.ndarray:
        """Return the last hidden state of each sequence's first token."""

    def gradients(
        self,
        weights: Weights,
        input_ids: np.ndarray,
        attention_mask: np.ndarray,
        labels: np.ndarray,
    ) -> Weights:
        """Return the gradient of the batch's mean binary cross-entropy for every weight, including the head.

        Training updates the arrays in ``weights`` in place between calls.
        """


@dataclass(frozen=True)
class TextModel:
    """A text classifier. ``weights`` stores the head as one ``head`` array or as ``head.weight`` and ``head.bias``."""

    model_type: str
    tokenizer: Tokenizer
    network: EncoderNetwork
    weights: Weights

    def __post_init__(self) -> None:
        validate_model_type(self.model_type)

    @property
    def head(self) -> np.ndarray:
        """The head's weights followed by its bias."""
        weights = self.weights
        return (
            weights["head"]
            if "head" in weights
            else np.append(weights["head.weight"], weights["head.bias"])
        )

    def encode(self, sentences_df: DataFrame, maxlen: Length) -> DataFrame:
        """Tokenize the ``sentence`` column, adding ``input_ids`` and ``attention_mask``."""
        return encode_text(sentences_df, "sentence", self.tokenizer, maxlen)

    def embed(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``vector``, the encoder's first-token ([CLS]) embedding.

        Padding cannot affect the result, so it is stripped before the forward pass. The hidden states of other
        tokens never leave the task.
        """
        broadcast_model = BroadcastModel(
            encoded_df.sparkSession, (self.network, self.weights)
        )
        hidden_size = len(self.head) - 1

        @arrow_udf("array<double>")
        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            network, weights = broadcast_model.load()
            for sequences in batches:
                embeddings = np.empty((len(sequences), hidden_size))
                for length, row_indices in _batch_by_length(sequences):
                    input_ids = to_matrix(sequences.take(row_indices), length)
                    embeddings[row_indices] = network.first_vectors(
                        weights, input_ids, np.ones_like(input_ids)
                    )
                yield to_lists(embeddings)

        return encoded_df.withColumn(
            "vector", embed_batches(strip_padding("input_ids", "attention_mask"))
        )

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``vector`` and the head's ``logit``."""
        return with_logits(self.embed(encoded_df), self.head)


class ModelSource(Protocol):
    """Interface for loading pretrained models and saving fine-tuned ones."""

    def load(self, spark: SparkSession) -> TextModel:
        """Load the model for inference."""

    def load_trainable(self, spark: SparkSession) -> TextModel:
        """Load the model for fine-tuning. Raises unless its network provides gradients for all weights."""

    def save_tuned(
        self, spark: SparkSession, tuned_model: TextModel, model_dir: str
    ) -> None:
        """Write a fine-tuned model to a new directory, in a format that the same source type can load."""


def validate_model_type(model_type: str | None) -> None:
    if model_type not in SUPPORTED_MODEL_TYPES:
        raise ValueError(
            f"model type {model_type!r} is not one of {', '.join(SUPPORTED_MODEL_TYPES)}"
        )


def _batch_by_length(sequences: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(length, row_indices)`` for small batches of equal-length sequences, bounding memory per forward pass."""
    lengths = sequences.value_lengths().to_numpy()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        for start in range(0, len(row_indices), _SEQUENCES_PER_CALL):
            yield length, row_indices[start : start + _SEQUENCES_PER_CALL]
