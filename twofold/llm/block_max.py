"""A block-max inverted index for exact top-k dot product search over sparse vectors (Ding and Suel, 2011).

Vectors are assigned sequential ids and partitioned into blocks. Alongside each term's postings, the index stores the
term's maximum weight per block. These maxima give an upper bound on the score of any vector in a block, so blocks are
scanned in descending order of their bound and the search stops at the first one that cannot enter the top k.
"""

from dataclasses import dataclass

import numpy as np

from twofold.llm.hashing import is_run_start
from twofold.llm.ragged import Ragged, span_indices


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index grouped into *runs*, each containing one term's postings in one block.

    ``blocks`` maps each term to the block ids of its runs. ``postings`` maps each run to its vector ids.
    """

    blocks: Ragged
    maxima: np.ndarray
    postings: Ragged
    weights: np.ndarray

    @classmethod
    def build(
        cls, terms: Ragged, weights: np.ndarray, n_terms: int, block_size: int = 32
    ) -> "BlockMaxIndex":
        """Build an index from vectors given as rows of distinct terms, each with a positive weight."""
        order = np.argsort(terms.values, kind="stable")
        sorted_terms = terms.values[order]
        vector_ids = terms.owners()[order]
        weights = weights[order]
        run_starts = np.flatnonzero(
            is_run_start(sorted_terms) | is_run_start(vector_ids // block_size)
        )
        postings = Ragged(vector_ids, np.append(run_starts, len(vector_ids)))
        blocks = Ragged(
            vector_ids[run_starts] // block_size,
            np.searchsorted(sorted_terms[run_starts], np.arange(n_terms + 1)),
        )
        return cls(blocks, postings.like(weights).reduce(np.maximum), postings, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and dot products of the top ``k`` vectors sharing a query term, breaking ties by lowest id."""
        runs, n_runs = _get_entry_indices(self.blocks, terms)
        query_weights = np.repeat(weights, n_runs)
        blocks = self.blocks.values[runs]
        block_bounds = np.bincount(blocks, query_weights * self.maxima[runs])
        sorted_bounds = np.sort(block_bounds)[::-1]
        run_bounds = block_bounds[blocks]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        threshold, max_bound, n_blocks = 0.0, np.inf, k
        while max_bound > threshold:
            min_bound = max(
                sorted_bounds[n_blocks] if n_blocks < len(sorted_bounds) else 0.0,
                threshold,
            )
            (selected,) = (
                (run_bounds >= min_bound) & (run_bounds < max_bound)
            ).nonzero()
            postings, n_postings = _get_entry_indices(self.postings, runs[selected])
            partial_scores = (
                np.repeat(query_weights[selected], n_postings) * self.weights[postings]
            )
            scores = np.bincount(self.postings.values[postings], partial_scores)
            (candidates,) = ((scores >= threshold) & (scores > 0)).nonzero()
            top_ids = np.concatenate([top_ids, candidates])
            top_scores = np.concatenate([top_scores, scores[candidates]])
            top_indices = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
            threshold = top_scores[-1] if len(top_ids) == k else 0.0
            max_bound = min_bound
            n_blocks = 8 * n_blocks
        return top_ids, top_scores


def _get_entry_indices(
    rows: Ragged, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = rows.offsets[row_indices]
    lengths = rows.offsets[row_indices + 1] - starts
    return span_indices(starts, lengths), lengths
