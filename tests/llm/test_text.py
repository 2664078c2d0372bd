from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import DETERMINISTIC_SETTINGS, shingles, words
from twofold.llm.hashing import factorize, sort_hashes
from twofold.llm.text import shingle_counts, split_words, text_blocks

TEXTS = st.lists(
    st.none() | st.text("aAbZ \t\n\r\x0b\x00\x1cé\u00a0漢", max_size=40), max_size=6
)


@given(TEXTS)
@DETERMINISTIC_SETTINGS
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = split_words(pa.array(["skipped", *texts], pa.string())[1:]).hashes()
    expected = [words(text) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    assert (
        len(set(zip(all_words, hashes.values.tolist())))
        == len(set(all_words))
        == len(set(hashes.values.tolist()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "a" * position + "b" + "a" * (40 - position) for position in range(41)
    ] + ["a" * n for n in range(1, 42)]
    assert len(set(split_words(pa.array(variants)).hashes().values.tolist())) == len(
        variants
    )


@given(TEXTS, st.integers(1, 5))
@DETERMINISTIC_SETTINGS
def test_shingles_are_counted_per_text(texts, width):
    shingle_sets, counts = shingle_counts(pa.array(texts, pa.string()), width)
    expected = [sorted(Counter(shingles(text, width)).values()) for text in texts]
    assert [sorted(row.tolist()) for row in shingle_sets.like(counts)] == expected


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=60))
@DETERMINISTIC_SETTINGS
def test_sorts_and_factorizes_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    sorted_hashes, sort_indices = sort_hashes(hashes)
    assert sorted_hashes.tolist() == sorted(values) == hashes[sort_indices].tolist()
    unique_indices, codes = factorize(hashes)
    assert (
        hashes[unique_indices].tolist() == sorted(set(values))
        and hashes[unique_indices][codes].tolist() == values
    )


def test_blocks_are_size_bounded_without_splitting_texts():
    texts = ["a" * size for size in (10, 5000, 0, 700, 700, 700)] + [None]
    blocks = [block.to_pylist() for block in text_blocks(pa.array(texts), 2200)]
    assert sum(blocks, []) == texts
    assert all(
        len(block) == 1 or sum(len(text or "") for text in block) <= 2200
        for block in blocks
    )
