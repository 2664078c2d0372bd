from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    DETERMINISTIC_SETTINGS,
    reference_components,
    apply_random_edits,
    generate_text,
    shingles,
    similar_pairs,
)
from tests.support.results import collect_sorted_tuples
from twofold.llm import minhash
from twofold.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from twofold.llm.set_sketches import (
    half_keys,
    may_meet_jaccard_threshold,
    parity_bitmaps,
)
from twofold.llm.staging import staged
from twofold.llm.text import shingle_counts


def make_word_sequence(prefix, start, stop):
    return " ".join(f"{prefix}x{n}" for n in range(start, stop))


def expected_rows(rows, width):
    roots = reference_components(dict(rows), similar_pairs(rows, width))
    return sorted(
        (
            doc_id,
            len(set(shingles(text, width))),
            roots[doc_id],
            roots[doc_id] == doc_id,
        )
        for doc_id, text in rows
    )


def test_half_key_collision_rate_matches_theoretical_probability():
    texts = [
        make_word_sequence(n, *span)
        for n in range(2000)
        for span in ((0, 90), (10, 100))
    ]
    keys = half_keys(shingle_counts(pa.array(texts), 1)[0], 16, 3)
    collisions = (keys[0::2] == keys[1::2]).sum(axis=1)
    assert (collisions.mean(), collisions.var()) == pytest.approx(
        (16 * 0.512, 16 * 0.512 * 0.488), rel=0.08
    )
    assert (collisions >= 2).mean() > 0.998 and MinHashSettings().recall(0.8) > 0.9998


@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(31, 160)), min_size=2, max_size=8
    ),
    st.integers(10, 100),
)
@DETERMINISTIC_SETTINGS
def test_bitmap_filter_has_no_false_negatives(spans, threshold_percent):
    rows = [(n, make_word_sequence("a", *span)) for n, span in enumerate(spans)]
    shingle_sets, _ = shingle_counts(pa.array([text for _, text in rows]), 1)
    left, right = (
        np.array(similar_pairs(rows, 1, threshold_percent), int).reshape(-1, 2).T
    )
    assert may_meet_jaccard_threshold(
        threshold_percent,
        shingle_sets.lengths,
        parity_bitmaps(shingle_sets).to_binary(),
        left,
        right,
    ).all()


def test_bitmap_filter_prunes_pairs_well_below_threshold():
    shingle_sets, _ = shingle_counts(
        pa.array(
            [make_word_sequence(n, s, s + 250) for n in range(50) for s in (0, 45)]
        ),
        1,
    )
    left = np.arange(0, 100, 2)
    assert not may_meet_jaccard_threshold(
        80,
        shingle_sets.lengths,
        parity_bitmaps(shingle_sets).to_binary(),
        left,
        left + 1,
    ).any()


@pytest.mark.parametrize("width", [2, 5])
def test_components_match_brute_force(docs, width):
    hot_text = generate_text(1, 200)
    passage = generate_text(2, 70)
    texts = (
        [generate_text(100 + n, 80) for n in range(40)]
        + [hot_text.upper()] * 30
        + [apply_random_edits(hot_text, n % 14, n) for n in range(150)]
    )
    texts += [f"{generate_text(200 + n, n % 25)} {passage}" for n in range(80)]
    texts += [make_word_sequence("chain", 6 * n, 6 * n + 100) for n in range(12)]
    texts += [
        make_word_sequence(prefix, 0, n + width - 1)
        for prefix, n in (("on", 100), ("on", 80), ("off", 100), ("off", 79))
    ]
    rows = [(n * 7919 % 1009, text) for n, text in enumerate(texts)]
    result_df = find_near_duplicates(
        docs(rows), MinHashSettings(shingle_words=width, tile_rows=16)
    )
    assert collect_sorted_tuples(result_df) == expected_rows(rows, width)


def test_finds_pair_when_all_bucket_leaders_are_dissimilar(docs):
    shared_text = make_word_sequence("shared", 0, 100)
    leaders = [(n, f"{shared_text} {make_word_sequence(n, 0, 30)}") for n in range(150)]
    rows = [*leaders, (200, shared_text), (201, f"{shared_text} more")]
    result_df = find_near_duplicates(
        docs(rows), MinHashSettings(shingle_words=1, tile_rows=8)
    )
    assert collect_sorted_tuples(
        result_df.where("not kept").select("doc_id", "component_id")
    ) == [(201, 200)]


def test_staged_tables_stay_bounded_for_large_near_duplicate_cluster(docs, monkeypatch):
    shared_text = make_word_sequence("shared", 0, 100)
    staged_dfs = []
    rows = [
        (n, f"{shared_text} {make_word_sequence(n, 0, 2 if n < 300 else 40)}")
        for n in range(310)
    ]
    monkeypatch.setattr(
        minhash,
        "staged",
        lambda df, label: staged_dfs.append(staged(df, label)) or staged_dfs[-1],
    )
    assert collect_sorted_tuples(
        find_near_duplicates(docs(rows), MinHashSettings(shingle_words=1))
    ) == expected_rows(rows, 1)
    assert max(
        staged_df.count() for staged_df in staged_dfs
    ) <= MinHashSettings().half_keys * len(rows)


def test_edge_case_rows_are_matched_only_by_their_words(docs):
    rows = [
        *EDGE_CASE_ROWS,
        (9, None),
        (10, "ONE"),
        (11, "a row without an id"),
        (12, EDGE_CASE_ROWS[-1][1] + " more"),
    ]
    roots = {10: 4, 12: 8}
    expected = [
        (
            doc_id,
            len(set(shingles(text, 5))),
            roots.get(doc_id, doc_id),
            doc_id not in roots,
        )
        for doc_id, text in rows
    ]
    assert Counter(collect_sorted_tuples(find_near_duplicates(docs(rows)))) == Counter(
        expected
    )
    assert find_near_duplicates(docs([])).collect() == []


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(docs):
    docs_df = docs(
        [
            (3, "a b"),
            (1, "A B"),
            (1, "A B"),
            (2, None),
            (4, None),
            (None, "a b"),
            (5, "z"),
            (5, "y"),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, "a b"),
        (1, "A B"),
        (2, None),
        (4, None),
        (5, "y"),
    ]
