import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import DETERMINISTIC_SETTINGS, reference_components
from tests.support.results import collect_sorted_tuples
from twofold.llm.components import connected_components, union_roots
from twofold.llm.tiles import assign_tiles, map_tiles


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
@DETERMINISTIC_SETTINGS
def test_union_roots_merges_components_across_batches(edges):
    roots = np.arange(30)
    for batch in (edges[:15], edges[15:]):
        union_roots(roots, *np.array(batch, int).reshape(-1, 2).T)
    assert dict(enumerate(roots.tolist())) == reference_components(range(30), edges)


def test_connected_components_assigns_min_id_in_chain_star_and_random_graphs(frame):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(200, 500)),
        (7, 7),
        (-5, 2**62),
        (2**62, -5),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(frame([*edges, (None, 3)], "a bigint, b bigint"))
    assert collect_sorted_tuples(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_bounded_tiles_pair_each_probe_with_each_group_member_once(
    frame, session_settings
):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [(0, n, n % 3 == 0) for n in range(90)] + [
        (1, 100, True),
        (1, 101, True),
        (2, 102, True),
        (3, 1, False),
    ]
    tiled_df = assign_tiles(
        frame(rows, "g int, id bigint, probe boolean"), ["g"], tile_rows=8
    )

    def generate_id_pairs(tiles):
        return (
            pa.record_batch({"a": tiles.numbers("id")[a], "b": tiles.numbers("id")[b]})
            for a, b in tiles.pairs()
        )

    expected = [
        (a, b)
        for group_a, a, is_probe in rows
        for group_b, b, _ in rows
        if is_probe and group_a == group_b and a != b
    ]
    assert collect_sorted_tuples(
        map_tiles(tiled_df, ["g"], generate_id_pairs, "a bigint, b bigint")
    ) == sorted(expected)
    assert (
        max(
            Counter(
                collect_sorted_tuples(
                    tiled_df.select("g", "probe_slice", "member_slice")
                )
            ).values()
        )
        <= 30
    )
