"""Minimal text models and synthetic sentences for tests."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, repeat, when

from twofold.models.attention import AttentionNetwork
from twofold.models.text_model import TextModel
from twofold.models.vocabulary import Vocabulary

TOKENS = "[PAD] [UNK] [CLS] [SEP] a good film un ##watch ##able ! cafe bad".split()
VOCABULARY = Vocabulary({token: token_id for token_id, token in enumerate(TOKENS)})
HIDDEN_SIZE = 4

# ONNX element types.
_FLOAT, _INT64 = 1, 7


def make_reviews(spark: SparkSession, n: int) -> DataFrame:
    """Generate reviews labeled 1 if they contain "good" and 0 otherwise. Every fifth row is in the validation split."""
    label = (col("id") % 3 == 0).cast("int")
    filler = repeat(lit("a "), (col("id") % 4).cast("int"))
    return spark.range(n).select(
        "id",
        when(col("id") % 5 == 0, "val").otherwise("train").alias("split"),
        concat(filler, when(label == 1, "good film!").otherwise("bad film")).alias(
            "sentence"
        ),
        label.alias("label"),
    )


def build_attention_model(dtype=np.float32) -> TextModel:
    rng = np.random.default_rng(0)
    shapes = {
        "token_embeddings": (len(TOKENS), HIDDEN_SIZE),
        "position_embeddings": (8, HIDDEN_SIZE),
        "head": HIDDEN_SIZE + 1,
    }
    weights = {
        name: rng.normal(0, 0.5, shape).astype(dtype) for name, shape in shapes.items()
    }
    return TextModel(
        "bert", VOCABULARY, AttentionNetwork(np.arange(len(TOKENS))), weights
    )


def build_embedding_sum_graph() -> bytes:
    """Build an ONNX encoder that outputs the sum of the unmasked token embeddings at every unmasked position."""
    nodes = [
        _encode_node("Gather", ["token_embeddings", "input_ids"], "embedded"),
        _encode_node("CastLike", ["attention_mask", "embedded"], "mask"),
        _encode_node("Einsum", ["embedded", "mask", "mask"], "last_hidden_state")
        + _encode_field(
            5,
            _encode_field(1, "equation")
            + _encode_field(4, "bth,bt,bs->bsh")
            + _encode_field(20, 3),
        ),
    ]
    inputs = [
        _encode_tensor_info("input_ids", _INT64),
        _encode_tensor_info("attention_mask", _INT64),
        _encode_tensor_info("token_embeddings", _FLOAT),
    ]
    graph = b"".join(
        [
            *(_encode_field(1, node) for node in nodes),
            _encode_field(2, "sum"),
            *(_encode_field(11, tensor_info) for tensor_info in inputs),
        ]
    )
    return (
        _encode_field(1, 8)
        + _encode_field(
            7,
            graph + _encode_field(12, _encode_tensor_info("last_hidden_state", _FLOAT)),
        )
        + _encode_field(8, _encode_field(2, 18))
    )


def build_failing_gradient_graph() -> bytes:
    """Build an ONNX encoder that embeds tokens in an If subgraph and whose gradient output fails when computed."""
    lookup = _encode_node("Gather", ["doubled", "input_ids"], "embedded")
    subgraph = (
        _encode_field(1, lookup)
        + _encode_field(2, "branch")
        + _encode_field(12, _encode_tensor_info("embedded", _FLOAT))
    )
    branches = (
        _encode_field(
            5,
            _encode_field(1, name) + _encode_field(6, subgraph) + _encode_field(20, 5),
        )
        for name in ("then_branch", "else_branch")
    )
    nodes = [
        _encode_node("Add", ["tokens", "tokens"], "doubled"),
        _encode_node("Size", ["tokens"], "size"),
        _encode_node("Equal", ["size", "size"], "always"),
        _encode_node("If", ["always"], "last_hidden_state") + b"".join(branches),
        _encode_node("Gather", ["tokens", "size"], "grad.tokens"),
    ]
    inputs = (
        _encode_field(11, _encode_tensor_info(*input_spec))
        for input_spec in (("input_ids", _INT64), ("tokens", _FLOAT))
    )
    outputs = (
        _encode_field(12, _encode_tensor_info(name, _FLOAT))
        for name in ("last_hidden_state", "grad.tokens")
    )
    graph = b"".join(
        [
            *(_encode_field(1, node) for node in nodes),
            _encode_field(2, "failing"),
            *inputs,
            *outputs,
        ]
    )
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 18))
    )


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return (
        b"".join(_encode_field(1, name) for name in inputs)
        + _encode_field(2, output)
        + _encode_field(4, op_type)
    )


def _encode_tensor_info(name: str, element_type: int) -> bytes:
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, element_type))
    )


def _encode_field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a single protobuf field."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
