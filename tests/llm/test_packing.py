import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    DETERMINISTIC_SETTINGS,
    reference_token_ids,
    generate_text,
)
from tests.support.results import collect_sorted_tuples
from twofold.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    pack_stream,
    build_padded_sequences,
)


def make_documents(lengths):
    return [
        Piece(doc_id, n, 0, np.arange(n, dtype="<u4").tobytes())
        for doc_id, n in enumerate(lengths)
    ]


def fill(window):
    return sum(piece.length for piece in window)


@given(st.lists(st.integers(1, 12), max_size=60))
@DETERMINISTIC_SETTINGS
def test_each_placement_minimizes_sum_of_squares(lengths):
    packer, level_counts = SumOfSquaresPacker(12), Counter()

    def simulate_placement(level, length):
        updated = level_counts - Counter([level]) + Counter([level + length])
        return Counter(
            {fill_level: n for fill_level, n in updated.items() if fill_level < 12}
        )

    for piece in make_documents(lengths):
        candidates = [
            level for level in [0, *level_counts] if level + piece.length <= 12
        ]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, piece.length).values()),
                -level,
            ),
        )
        level_counts = simulate_placement(best_level, piece.length)
        assert bool(packer.place(piece)) == (best_level + piece.length == 12)
        assert Counter(map(fill, packer.close(None))) == level_counts


@given(st.lists(st.integers(1, 40), max_size=40), st.none() | st.integers(1, 5))
@DETERMINISTIC_SETTINGS
def test_each_token_appears_in_exactly_one_piece(lengths, min_gap):
    windows = list(pack_stream(make_documents(lengths), 16, min_gap))
    pieces = sorted(piece for window in windows for piece in window)
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        document.ids for document in make_documents(lengths)
    )
    assert all(np.frombuffer(piece.ids, "<u4")[0] == piece.start for piece in pieces)
    assert all(0 < fill(window) <= 16 for window in windows)
    if min_gap:
        assert sum(16 - fill(window) >= min_gap for window in windows) <= 1
    else:
        assert len(pieces) == sum(-(-n // 16) for n in lengths)


def test_long_stream_needs_little_padding_without_extra_splits():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1)) + 1 for _ in range(10_000)]
    assert (
        sum(lengths)
        / (2048 * len(list(pack_stream(make_documents(lengths), 2048, None))))
        > 0.98
    )


def test_edge_case_rows_are_packed_without_gaps(odd_docs, docs, byte_pairs):
    pieces = pack_documents(odd_docs, byte_pairs, end_id=1, window=512).collect()
    token_ids = [
        [*row, 1] for row in reference_token_ids(text for _, text in EDGE_CASE_ROWS)
    ]
    expected = Counter(
        (i, len(row), *token)
        for (i, _), row in zip(EDGE_CASE_ROWS, token_ids)
        for token in enumerate(row)
    )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        tokens = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(tokens, piece.start)
        )
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(tokens),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected and max(sequence_lengths.values()) == 512
    assert pack_documents(docs([]), byte_pairs, end_id=1).collect() == []


def test_packing_is_independent_of_row_order_within_partition(docs, byte_pairs):
    rows = [(n, generate_text(n, n % 40)) for n in range(300)]
    forward_df, reversed_df = (
        docs(ordered_rows).repartition(16, "doc_id")
        for ordered_rows in (rows, rows[::-1])
    )
    assert collect_sorted_tuples(
        pack_documents(forward_df, byte_pairs, 1, 64)
    ) == collect_sorted_tuples(pack_documents(reversed_df, byte_pairs, 1, 64))


def test_sequences_preserve_piece_order_and_are_right_padded(docs, byte_pairs):
    texts = {n: generate_text(n, n % 5) for n in range(40)}
    token_ids = dict(zip(texts, reference_token_ids(texts.values())))
    pieces_df = pack_documents(
        docs(texts.items()), byte_pairs, end_id=1, window=32, min_gap=None
    )
    sequences = build_padded_sequences(pieces_df, pad_id=70_000, window=32).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(texts)
    for row in sequences:
        unpadded_ids = [
            token for doc_id in row.doc_ids for token in [*token_ids[doc_id], 1]
        ]
        assert np.frombuffer(row.input_ids, "<u4").tolist() == unpadded_ids + [
            70_000
        ] * (32 - sum(row.lengths))
