"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import os
import random
import re
import string
from itertools import combinations

from hypothesis import HealthCheck, settings
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)

LONG_TEXT = " ".join(f"word{i % 7919} and" for i in range(120_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "The same SHORT text, twice."),
    (5, "The same SHORT text, twice."),
    (None, "a row without an id"),
    (-6, "É é\u00a0ß \u2003 漢字 😀 ▁ nul\x00byte <|endoftext|>  two  spaces\n\nend "),
    (2**62, "x" * 3000),
    (7, "12 34 ... !!!"),
    (8, LONG_TEXT),
]

_CONFLICTING_COLUMNS = "id other key row kept score verdict ids label draw digest host path rule template probe vector count start"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("clash")
            for name in _CONFLICTING_COLUMNS.split()
            if name not in df.columns
        }
    )


def tokenizer_path(file_name):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def reference_token_ids(texts, tokenizer_file="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def shingles(text, width):
    tokens = words(text)
    return [
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    ]


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def apply_random_edits(text, n_edits, seed):
    tokens, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def reference_components(nodes, edges):
    """Map each node to the smallest id in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def similar_pairs(rows, width, threshold_percent=80):
    shingle_sets = [(doc_id, set(shingles(text, width))) for doc_id, text in rows]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
