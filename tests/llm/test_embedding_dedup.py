import math

import numpy as np

from tests.llm.corpora import reference_components, with_conflicting_columns
from tests.support.results import collect_sorted_tuples
from twofold.llm.embedding_dedup import ProjectionSettings, near_duplicate_vectors

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_duplicates(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = reference_components(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), roots[n], roots[n] == n)
        for n in range(len(matrix))
    ]


def test_clusters_larger_than_window_match_brute_force(frame):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(rng.normal(size=24), noise, (size, 24))
        for size, noise in ((300, 0.03), (200, 0.17))
    ]
    chain = np.pad(
        [[math.cos(0.2 * n), math.sin(0.2 * n)] for n in range(12)], ((0, 0), (0, 22))
    )
    matrix = rng.permutation(
        np.vstack([*clusters, clusters[1][:40], chain, rng.normal(size=(300, 24))])
    )
    vectors_df = frame(enumerate(matrix.tolist()), VECTOR_SCHEMA)
    assert collect_sorted_tuples(
        near_duplicate_vectors(vectors_df, ProjectionSettings(window=32, tile_rows=64))
    ) == brute_force_duplicates(matrix)


def test_finds_isolated_pairs_near_threshold_with_small_window(frame):
    rng = np.random.default_rng(1)
    planes = np.linalg.qr(rng.normal(size=(1500, 32, 2))).Q
    matrix = np.vstack(
        [planes[:, :, 0], planes[:500] @ [0.951, math.sqrt(1 - 0.951**2)]]
    )
    matrix = np.vstack([matrix, planes[500:1000] @ [0.949, math.sqrt(1 - 0.949**2)]])
    actual = collect_sorted_tuples(
        near_duplicate_vectors(
            frame(enumerate(matrix.tolist()), VECTOR_SCHEMA),
            ProjectionSettings(window=8),
        )
    )
    matched = {row for row in actual if row[1]}
    assert (
        matched <= set(brute_force_duplicates(matrix)) and len(matched) >= 0.97 * 1000
    )


def test_finds_isolated_pairs_in_anisotropic_embeddings(frame):
    rng = np.random.default_rng(2)
    # A shared first coordinate gives all pairs a cosine similarity of about 0.8; 500 vectors have a neighbour at 0.955.
    planes = np.linalg.qr(rng.normal(size=(2000, 63, 2))).Q
    residuals = np.vstack(
        [planes[:, :, 0], planes[:500] @ [0.775, math.sqrt(1 - 0.775**2)]]
    )
    matrix = np.hstack([np.full((len(residuals), 1), 2.0), residuals])
    vectors_df = frame(enumerate(matrix.tolist()), VECTOR_SCHEMA)
    actual = collect_sorted_tuples(
        near_duplicate_vectors(vectors_df, ProjectionSettings(window=8, tile_rows=128))
    )
    matched = {row for row in actual if row[1]}
    assert len(matched) >= 0.99 * 1000 and matched <= set(
        brute_force_duplicates(matrix)
    )


def test_passes_scale_with_vector_count_to_maintain_recall():
    assert [ProjectionSettings().passes(n) for n in (0, 512, 10**5, 10**9)] == [
        1,
        1,
        8,
        41,
    ]


def test_invalid_vectors_have_no_matches(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (22, [1e-300, 0.0]),
        (22, [1e-300, 0.0]),
        (None, [1.0, 0.0]),
    ]
    higher_dim_rows = [(30, [1.0, 0, 0, 0, 0]), (31, [19.0, 6, 1, 1, 1])]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(
            frame(
                [*enumerate(invalid_vectors), *valid_rows, *higher_dim_rows],
                VECTOR_SCHEMA,
            )
        )
    )
    unmatched = [(n, 0, n, True) for n in [None, *range(len(invalid_vectors))]]
    matched = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
        (22, 3, 20, False),
    ]
    assert collect_sorted_tuples(result_df) == [
        *unmatched,
        *matched,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(frame):
    assert near_duplicate_vectors(frame([], VECTOR_SCHEMA)).collect() == []
