"""TF-IDF vectorization of texts over a given vocabulary.

Each word expands to several terms: the word itself and its stems, which are its 4-, 5-, 6- and 7-byte prefixes. Stems
let inflected and compound words match related forms. Term 0 holds the total word count, so a vector also reflects how
much of its text the vocabulary covers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from twofold.llm.hashing import factorize, hash_spans, mix64
from twofold.llm.ragged import Ragged
from twofold.llm.text import split_words, count_values_per_row

ANY_WORD = 0
STEM_BYTES = (4, 5, 6, 7)


def extract_word_terms(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the texts as dictionary-encoded word ids, and the term hashes of each distinct word."""
    words = split_words(texts, at_punctuation=True)
    hashes = words.hashes().values
    first_indices, word_ids = factorize(hashes)
    starts = words.starts[first_indices]
    lengths = words.lengths[first_indices]
    word_indices, term_types = np.nonzero(
        lengths[:, None] >= np.array([0, *STEM_BYTES])
    )
    stems = mix64(
        hash_spans(
            words.data, starts[word_indices], np.array([0, *STEM_BYTES])[term_types]
        )
    )
    terms = np.where(term_types == 0, hashes[first_indices][word_indices], stems)
    return Ragged(word_ids, words.offsets), Ragged.of_lengths(
        terms, np.bincount(word_indices)
    )


def expand_words_to_terms(word_ids: Ragged, terms_by_word: Ragged) -> Ragged:
    """Replace each word id with that word's terms."""
    word_ids = word_ids.where(terms_by_word.lengths[word_ids.values] > 0)
    terms = terms_by_word.take(word_ids.values)
    return Ragged(terms.values, terms.offsets[word_ids.offsets])


@dataclass(frozen=True)
class TermCounts:
    """The term ids of each text in ascending order, with their frequencies."""

    terms: Ragged
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> "TermCounts":
        """Count terms over the full texts. The sorted hashes in ``vocabulary`` map to term ids starting at 1."""
        word_ids, hashes = extract_word_terms(texts)
        term_ids = np.searchsorted(vocabulary, hashes.values, "right")
        in_vocab = (term_ids > 0) & (
            np.insert(vocabulary, 0, 0)[term_ids] == hashes.values
        )
        terms, counts = count_values_per_row(
            expand_words_to_terms(
                word_ids, hashes.like(term_ids).where(in_vocab)
            ).padded(ANY_WORD, before=1)
        )
        counts[terms.offsets[:-1]] = word_ids.lengths
        return cls(terms, counts).where(counts > 0)

    def where(self, mask: np.ndarray) -> "TermCounts":
        return TermCounts(self.terms.where(mask), self.counts[mask])

    def take(self, row_indices: np.ndarray) -> "TermCounts":
        return TermCounts(
            self.terms.take(row_indices),
            self.terms.like(self.counts).take(row_indices).values,
        )

    def unit_vectors(self, idf: np.ndarray) -> tuple[Ragged, Ragged]:
        """Return terms and their L2-normalized ``(1 + ln count) * idf`` weights, dropping terms whose ``idf`` is 0."""
        filtered = self.where(idf[self.terms.values] > 0)
        weights = (1 + np.log(filtered.counts)) * idf[filtered.terms.values]
        norms = np.sqrt(filtered.terms.like(weights**2).reduce())
        return filtered.terms, filtered.terms.like(
            weights / np.repeat(norms, filtered.terms.lengths)
        )
