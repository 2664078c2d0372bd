import json
import math
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    DETERMINISTIC_SETTINGS,
    reference_token_ids,
    tokenizer_path,
)
from tests.support.results import collect_sorted_tuples
from twofold.cluster import BroadcastModel
from twofold.llm.bpe import TextEncoder, TokenizerFile
from twofold.llm.token_counts import length_histogram, token_lengths

FRAGMENTS = [
    *" \n\t\r.,'$\u00a0\u2003\u2029\u0085\x1caàé7",
    "  ",
    "The",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(
    scope="module",
    params=[False, True],
    ids=["special tokens", "special tokens as text"],
)
def encoders(request, spark):
    """Return a TextEncoder and a reference Tokenizer, adding whitespace and punctuation merges to expose bad splits."""
    definition = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    model = definition["model"]
    for pair in [
        ("Ġ", "Ġ"),
        ("Ċ", "Ġ"),
        ("Ġ", "Ċ"),
        ("Âł", "Ġ"),
        ("Âł", "Ċ"),
        ("a", "."),
        ("Ċ", "a"),
    ]:
        model["vocab"].setdefault("".join(pair), max(model["vocab"].values()) + 2)
        model["merges"].append(
            " ".join(pair) if isinstance(model["merges"][0], str) else pair
        )
    reference = Tokenizer.from_str(json.dumps(definition))
    reference.encode_special_tokens = request.param
    return (
        TextEncoder(
            TokenizerFile(BroadcastModel(spark, json.dumps(definition)), request.param)
        ),
        reference,
    )


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
            "".join
        ),
        max_size=5,
    )
)
@settings(DETERMINISTIC_SETTINGS, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    token_ids = [
        row.tolist()
        for block in encoder.encode(pa.array(texts, pa.string())).blocks()
        for row in block
    ]
    assert token_ids == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters(encoders):
    encoder, reference = encoders
    # The input is intentionally invalid UTF-8.
    (block,) = encoder.encode(pa.array([b"good \xff\xc3 good end"])).blocks()
    assert block.values.tolist() == reference.encode("good \ufffd\ufffd good end").ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_token_lengths_match_reference_tokenizer(spark, odd_docs, name):
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    lengths_df = token_lengths(
        odd_docs, TokenizerFile.read(spark, tokenizer_path(name))
    )
    assert Counter(collect_sorted_tuples(lengths_df)) == Counter(
        zip(doc_ids, map(len, reference_token_ids(texts, name)))
    )


def test_histogram_gives_exact_truncation_stats_and_quantiles(frame):
    lengths = [3, 3, 3, 5, 8, 8, 21, 40, 40, 3_000_000_000] * 10
    histogram = length_histogram(frame([(n,) for n in lengths], "n_tokens bigint"))
    rows = histogram.table.collect()
    assert {row.n_tokens: row.n_documents for row in rows} == Counter(lengths)
    for row in rows:
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))

    limits = [*range(43), 2**40]
    retained_counts = [sum(min(n, limit) for n in lengths) for limit in limits]
    expected = [
        (limit, sum(n > limit for n in lengths), k, sum(lengths) - k)
        for limit, k in zip(limits, retained_counts)
    ]
    assert collect_sorted_tuples(histogram.at_limits(limits)) == expected

    ranks = {
        percent / 100: max(math.ceil(Fraction(percent, 100) * len(lengths)), 1)
        for percent in range(101)
    }
    assert collect_sorted_tuples(histogram.quantiles(list(ranks))) == [
        (quantile, sorted(lengths)[rank - 1]) for quantile, rank in ranks.items()
    ]


def test_histogram_treats_null_length_as_zero_and_handles_empty_corpus(
    frame, docs, byte_pairs
):
    assert collect_sorted_tuples(
        length_histogram(frame([(None,), (0,)], "n_tokens int")).quantiles([1.0])
    ) == [(1.0, 0)]
    histogram = length_histogram(token_lengths(docs([]), byte_pairs))
    assert (
        histogram.table.isEmpty()
        and histogram.at_limits([5]).isEmpty()
        and histogram.quantiles([0.5]).isEmpty()
    )
