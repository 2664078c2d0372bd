import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    reference_components,
    apply_random_edits,
    generate_text,
)
from tests.support.results import collect_sorted_tuples
from twofold.llm.simhash import (
    compute_fingerprints,
    hamming_similarity,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
    simhash,
)
from twofold.llm.text import shingle_counts

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    terms, counts = shingle_counts(pa.array([text], pa.string()), 2)
    weighted_terms = [
        (term, count.bit_length())
        for term, count in zip(terms.values.tolist(), counts.tolist())
    ]
    bit_sums = [
        sum(weight if term >> bit & 1 else -weight for term, weight in weighted_terms)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def make_clustered_fingerprints():
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(300)
    ]
    return [
        (n, to_signed_int64(centres[n % 30 * (n > 120)] ^ mask))
        for n, mask in enumerate(flip_masks)
    ]


def test_edge_case_fingerprints_match_reference_simhash(odd_docs, docs):
    assert Counter(collect_sorted_tuples(compute_fingerprints(odd_docs))) == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        reference_simhash(None) == 0 and compute_fingerprints(docs([])).collect() == []
    )


def test_similarity_decreases_with_edit_count(frame):
    rows = [
        (
            k,
            generate_text(n, 400),
            apply_random_edits(generate_text(n, 400), k, n).upper(),
        )
        for k in (0, 4, 80, 400)
        for n in range(20)
    ]
    similarity_df = frame(rows, "k int, a string, b string").select(
        "k", hamming_similarity(simhash("a"), simhash("b")).alias("like")
    )
    identical, lightly_edited, heavily_edited, unrelated = (
        mean
        for _, mean in collect_sorted_tuples(similarity_df.groupBy("k").avg("like"))
    )
    assert (
        identical == 1 > lightly_edited > 0.9 > heavily_edited > 0.65 > unrelated > 0.45
    )


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_finds_each_pair_within_hamming_radius_exactly_once(frame, radius):
    rows = make_clustered_fingerprints()
    all_pairs = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(sorted({fingerprint for _, fingerprint in rows}), 2)
    ]
    pairs_df = find_near_duplicate_pairs(
        frame(rows, FINGERPRINT_SCHEMA), radius, tile_rows=16
    )
    assert collect_sorted_tuples(pairs_df) == [
        pair for pair in all_pairs if pair[2] <= radius
    ]


def test_groups_match_reference_degrees_and_connected_components(frame):
    rows = make_clustered_fingerprints()
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(rows, 2)
        if hamming_distance(a, b) <= 3
    ]
    roots = reference_components(dict(rows), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    groups_df = find_near_duplicate_groups(
        frame([*rows, (999, None)], FINGERPRINT_SCHEMA), tile_rows=16
    )
    assert collect_sorted_tuples(groups_df) == sorted(
        {(fingerprint, degrees[n], roots[n]) for n, fingerprint in rows}
    )


def test_groups_count_null_and_duplicate_ids_and_handle_empty_input(frame):
    assert collect_sorted_tuples(
        find_near_duplicate_groups(
            frame([(None, 0), (4, 1), (4, 1)], FINGERPRINT_SCHEMA)
        )
    ) == [(0, 2, None), (1, 2, 4)]
    assert find_near_duplicate_groups(frame([], FINGERPRINT_SCHEMA)).isEmpty()
