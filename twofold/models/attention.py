"""The architecture of the saved checkpoints: one attention layer queried by the first position, then a linear head.

Let ``x_i`` be the sum of the token and position embeddings at unmasked position ``i``. The text embedding
is ``tanh(x_0 + sum_i a_i x_i)``, where ``a`` is the softmax of ``x_0 . x_i / sqrt(hidden_size)``.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from twofold.models.arrays import logistic
from twofold.models.text_model import Weights


@dataclass(frozen=True)
class AttentionNetwork:
    """An attention classifier with weights ``token_embeddings``, ``position_embeddings`` and ``head`` (bias last).

    ``token_ids`` is sorted and gives the token id of each row of ``token_embeddings``. Weights are stored as
    float32, and computation uses float64.
    """

    token_ids: np.ndarray

    def first_vectors(
        self, weights: Weights, ids: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        return self._forward(weights, self._rows(ids), mask)[-1]

    def gradients(
        self, weights: Weights, ids: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the batch's mean binary cross-entropy. Unused tokens and padding get exactly 0."""
        token_indices = self._rows(ids)
        head = weights["head"]
        x, attention, pooled = self._forward(weights, token_indices, mask)

        d_logit = (logistic(pooled @ head[:-1] + head[-1]) - labels) / len(labels)
        d_sum = np.outer(d_logit, head[:-1]) * (1 - pooled**2)
        d_attention = _batch_dot(x, d_sum)
        d_product = (
            attention
            * (d_attention - (attention * d_attention).sum(1, keepdims=True))
            / np.sqrt(x.shape[2])
        )
        d_x = np.stack([attention, d_product], axis=2) @ np.stack(
            [d_sum, x[:, 0]], axis=1
        )
        d_x[:, 0] += d_sum + _weighted_sums(x, d_product)

        unmasked = np.flatnonzero(mask == 1)
        d_unmasked = d_x.reshape(-1, x.shape[2]).take(unmasked, axis=0)
        d_tokens = _scatter_add(
            d_unmasked, token_indices.take(unmasked), weights["token_embeddings"]
        )
        d_positions = np.zeros_like(weights["position_embeddings"])
        d_positions[: ids.shape[1]] = d_x.sum(axis=0)
        d_head = np.append(d_logit @ pooled, d_logit.sum())
        return {
            "token_embeddings": d_tokens,
            "position_embeddings": d_positions,
            "head": d_head,
        }

    def _rows(self, ids: np.ndarray) -> np.ndarray:
        """Map token ids to embedding row indices, skipping the binary search if the vocabulary ids are consecutive."""
        if self._consecutive:
            return np.maximum(np.subtract(ids, self.token_ids[0], dtype=np.intp), 0)
        return np.searchsorted(self.token_ids, ids)

    @cached_property
    def _consecutive(self) -> bool:
        return bool((np.diff(self.token_ids) == 1).all())

    @staticmethod
    def _forward(
        weights: Weights, indices: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = weights["position_embeddings"]
        if indices.shape[1] > len(positions):
            raise ValueError(
                f"the encoder has {len(positions)} positions, but sequences have {indices.shape[1]}"
            )
        x = (
            weights["token_embeddings"]
            .take(indices, axis=0)
            .astype(np.float64, copy=False)
        )
        x += positions[: indices.shape[1]].astype(np.float64, copy=False)
        scores = np.where(
            mask == 1, _batch_dot(x, x[:, 0]) / np.sqrt(x.shape[2]), -np.inf
        )
        attention = np.exp(scores - scores.max(axis=1, keepdims=True))
        attention /= attention.sum(axis=1, keepdims=True)
        return x, attention, np.tanh(x[:, 0] + _weighted_sums(x, attention))


def _batch_dot(x: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute the dot product of each sequence's vector with ``x`` at every position."""
    return (x @ vectors[:, :, None])[:, :, 0]


def _weighted_sums(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of ``x`` over the positions of each sequence."""
    return (weights[:, None] @ x)[:, 0]


def _scatter_add(
    vectors: np.ndarray, indices: np.ndarray, like: np.ndarray
) -> np.ndarray:
    """Scatter-add vectors into the given rows of a zero matrix. ``np.add.at`` is much faster on flattened arrays."""
    sums = np.zeros(like.size, like.dtype)
    width = like.shape[1]
    np.add.at(
        sums,
        (indices[:, None] * width + np.arange(width)).ravel(),
        vectors.astype(like.dtype).ravel(),
    )
    return sums.reshape(like.shape)
