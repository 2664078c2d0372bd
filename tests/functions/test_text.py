import csv
import io
import math
import random
import string
import unicodedata

import pytest
from pyspark.sql.functions import size

from twofold.functions.categories import (
    cast_to_string,
    class_code,
    one_hot_array,
    yes_no_flag,
)
from twofold.functions.sequences import attention_mask, build_padded_sequence
from twofold.functions.text import words


def reference_words(text):
    cleaned = [
        c
        for c in text
        if c in "\t\n\r" or not (c == "�" or unicodedata.category(c) in ("Cc", "Cf"))
    ]
    normalized = [
        c
        for c in unicodedata.normalize("NFD", "".join(cleaned).lower())
        if unicodedata.category(c) != "Mn"
    ]

    def is_punctuation_or_cjk(c):
        return (
            unicodedata.category(c)[0] == "P"
            or c in string.punctuation
            or "CJK UNIFIED" in unicodedata.name(c, "")
        )

    return "".join(
        f" {c} " if is_punctuation_or_cjk(c) else c for c in normalized
    ).split()


def test_words_matches_reference_implementation(evaluate):
    # Synthetic random strings, drawn from scripts and symbols that each exercise a different tokenization rule.
    alphabet = (
        string.printable
        + "ÉéİıßǄﬁŁǿः한글カが山豈\U00020000🎬€«—…ЖЙ\x00\x1c\x7f\x85\xa0\xad​ 　�"
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 25))) for _ in range(2000)]
    assert evaluate(words("x"), texts, "string") == [
        reference_words(text) for text in texts
    ]


def test_words_handles_null_and_very_long_text(evaluate):
    assert evaluate(words("x"), [None, "aж" * 100_000], "string") == [
        [],
        ["aж" * 100_000],
    ]
    assert evaluate(size(words("x")), ["so, " * 100_000], "string") == [200_000]


@pytest.mark.parametrize(
    ("tokens", "framed", "mask"),
    [
        ([], [2, 3, 9, 9], [1, 1, 0, 0]),
        ([0], [2, 0, 3, 9], [1, 1, 1, 0]),
        ([9, 5], [2, 9, 5, 3], [1, 1, 1, 1]),
        ([4, 5, 6], [2, 4, 5, 3], [1, 1, 1, 1]),
    ],
)
def test_sequences_are_padded_or_truncated_to_length(evaluate, tokens, framed, mask):
    assert evaluate(
        build_padded_sequence("x", 4, cls=2, sep=3, pad=9), [tokens], "array<bigint>"
    ) == [framed]
    assert evaluate(attention_mask("x", 4), [tokens], "array<bigint>") == [mask]


@pytest.mark.parametrize(
    ("classes", "codes"),
    [
        (["No"], [[0], [0], None]),
        (["No", "Yes"], [[0], [1], None]),
        (["No", "Yes", "nan"], [[1, 0, 0], [0, 1, 0], None]),
    ],
)
def test_class_encoding_depends_on_number_of_classes(evaluate, classes, codes):
    assert evaluate(class_code("x", classes), ["No", "Yes", None], "string") == codes


def test_encoding_of_null_and_unseen_categories(evaluate):
    assert evaluate(one_hot_array("x", ["", "E"]), ["", "E", "e", None], "string") == [
        [1, 0],
        [0, 1],
        [0, 0],
        [0, 0],
    ]
    assert evaluate(one_hot_array("x", []), ["E"], "string") == [[]]
    assert evaluate(yes_no_flag("x"), ["Yes", "No", "yes", None], "string") == [
        1,
        0,
        None,
        None,
    ]


def test_missing_numbers_cast_to_nan_string(frame):
    df = frame([(1.5,), (math.nan,), (None,)], "x double")
    assert [row[0] for row in df.select(cast_to_string(df.schema["x"])).collect()] == [
        "1.5",
        "nan",
        "nan",
    ]
