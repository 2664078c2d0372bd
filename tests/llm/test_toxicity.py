import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    DETERMINISTIC_SETTINGS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from twofold.llm.block_max import BlockMaxIndex
from twofold.llm.ragged import Ragged
from twofold.llm.terms import TermCounts, extract_word_terms
from twofold.llm.toxicity import ToxicitySettings, fit_toxicity

# Synthetic insults: a few fixed words, plus variants of one stem with different suffixes.
INSULTS = ["zorp", "blarg", "snivet", *(f"grumbo{suffix}" for suffix in range(3))]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed, insults=INSULTS):
    return f"{generate_text(seed, 60)} {', '.join(random.Random(seed).choices(insults, k=3))}! {generate_text(-seed, 60)}"


CORPUS = [
    (n, generate_toxic_text(n) if n % 8 == 0 else generate_text(n, 120))
    for n in range(1, 801)
]


@pytest.fixture(scope="module")
def model(docs, frame):
    labels = [(n, int(n % 8 == 0)) for n in range(1, 501)] + [
        (600, None),
        (601, 2),
        (None, 1),
        (9999, 1),
        (8, 1),
    ]
    return fit_toxicity(
        docs(CORPUS),
        with_conflicting_columns(frame(labels, LABEL_SCHEMA)),
        ToxicitySettings(max_examples=300),
    )


@given(st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([1, 4, 32]))
@DETERMINISTIC_SETTINGS
def test_index_top_k_matches_full_scan_including_ties(seed, k, block_size):
    rng = np.random.default_rng(seed)
    query, *vectors = rng.integers(1, 4, (200, 15)) * (
        rng.random((200, 15)) < np.linspace(0.9, 0.02, 15)
    )
    dense = np.array(vectors, float)
    terms = Ragged.of_lengths(dense.nonzero()[1], (dense > 0).sum(axis=1))
    index = BlockMaxIndex.build(terms, dense[dense > 0], 15, block_size)
    actual, dot_products = index.nearest(
        query.nonzero()[0], query[query > 0].astype(float), k
    )
    expected = [
        row
        for row in np.argsort(-dense @ query, kind="stable")[:k]
        if dense[row] @ query
    ]
    assert (
        actual.tolist() == expected
        and dot_products.tolist() == (dense @ query)[expected].tolist()
    )


def test_vectors_use_sublinear_tf_idf_weights():
    vocabulary = np.sort(extract_word_terms(pa.array(["bad"]))[1].values)
    counts = TermCounts.of(pa.array(["Bad, bad: fine", "fine", None]), vocabulary)
    terms, weights = counts.unit_vectors(np.array([1, 3]))
    raw_weights = np.array([1 + math.log(3), 3 * (1 + math.log(2))])
    assert [row.tolist() for row in terms] == [[0, 1], [0], []]
    assert weights.values == pytest.approx(
        [*raw_weights / np.linalg.norm(raw_weights), 1]
    )


def test_classifies_unlabelled_documents_with_evidence(model, docs):
    rows = model.score(docs(CORPUS[500:])).collect()
    assert {row.doc_id for row in rows if row.predicted} == set(range(504, 801, 8))
    assert np.mean([row.score for row in rows]) == pytest.approx(1 / 8, abs=0.02)
    for row in rows:
        assert (row.evidence[0].example_id % 8 == 0) == row.predicted and len(
            row.evidence
        ) == 10
        assert all(example.example_id <= 500 for example in row.evidence)


def test_idf_uses_full_corpus_when_examples_are_capped(model):
    doc_freqs = np.bincount(
        TermCounts.of(
            pa.array([text for _, text in CORPUS]), model.vocabulary
        ).terms.values
    )
    is_selected = model.examples.idf > 0
    assert len(model.example_ids) == 300 and doc_freqs[0] == len(CORPUS)
    assert model.examples.idf[is_selected] == pytest.approx(
        1 + np.log((1 + len(CORPUS)) / (1 + doc_freqs[is_selected]))
    )


def test_detects_unseen_variants_of_known_stem_at_end_of_long_text(model):
    long_text = generate_text(1, 5000)
    predictions = model.judge(
        pa.array([long_text, f"{long_text} grumboish grumbos grumboed"])
    )
    assert predictions.field("predicted").to_pylist() == [0, 1]


def rare_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(n_words)
    ]


def test_near_duplicates_of_long_toxic_text_count_once(docs, frame):
    benign_words = rare_words(0, 1500)
    near_duplicates = [
        (
            n,
            f"{apply_random_edits(' '.join(benign_words), 10, n)} {generate_text(n, n % 20)} zorp blarg",
        )
        for n in range(1000, 1300)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(1, 501)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    model = fit_toxicity(docs(CORPUS + near_duplicates), frame(labels, LABEL_SCHEMA))
    rows = model.score(
        docs([*CORPUS[500:], near_duplicates[0], (2000, " ".join(benign_words[:200]))])
    ).collect()
    assert {row.doc_id for row in rows if row.predicted} == {*range(504, 801, 8), 1000}
    assert len(model.example_ids) == len(labels)


def test_feature_selection_retains_all_significant_terms(docs, frame):
    insults = rare_words(1, 1200)
    toxic_rows = [
        (n, " ".join(random.Random(n).sample(insults, 400))) for n in range(60)
    ]
    non_toxic_rows = [(n, generate_text(n, 100)) for n in range(60, 300)]
    model = fit_toxicity(
        docs(toxic_rows + non_toxic_rows),
        frame([(n, int(n < 60)) for n in range(300)], LABEL_SCHEMA),
    )
    terms = np.unique(extract_word_terms(pa.array(insults))[1].values)
    assert (
        len(terms) > 5000
        and np.isin(terms, model.vocabulary[model.examples.idf[1:] > 0]).all()
    )


def test_edge_case_rows_are_scored_as_non_toxic(model, odd_docs, docs):
    rows = model.score(odd_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert (
        all(0 <= row.score < 0.1 for row in rows)
        and model.score(docs([])).collect() == []
    )
    assert {row.doc_id for row in rows if not row.evidence} == {1, 2, 3}


@pytest.mark.parametrize(
    "marks", [[], [(1, 0), (4, 0), (5, 0)], [(1, 1), (5, 0), (5, 1), (8, 0)]]
)
def test_uninformative_labels_yield_no_toxic_predictions(odd_docs, frame, marks):
    scored_df = fit_toxicity(odd_docs, frame(marks, LABEL_SCHEMA)).score(odd_docs)
    assert [row.predicted for row in scored_df.collect()] == [0] * len(EDGE_CASE_ROWS)
