"""Helpers for converting NumPy arrays to and from Arrow, and for saving and loading them."""

import hashlib
import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from twofold.limits import MODEL_SIZE_LIMIT
from twofold.sources.files import Files


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of non-null lists of length ``width`` to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each row of a byte matrix into a binary value, which Spark copies in bulk rather than element by element."""
    rows = pa.Array.from_buffers(
        pa.binary(matrix.shape[1]), len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def from_binary(rows: pa.Array) -> np.ndarray:
    """Unpack the output of ``to_binary`` into a byte matrix. Requires at least one row."""
    width = len(rows[0].as_buffer())
    packed = rows.cast(pa.binary(width))
    return np.frombuffer(
        packed.buffers()[1], np.uint8, len(rows) * width, packed.offset * width
    ).reshape(-1, width)


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute the sigmoid ``1 / (1 + exp(-logit))`` without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def save_arrays(
    spark: SparkSession, arrays: Mapping[str, np.ndarray], path: str
) -> None:
    """Write named arrays to a new ``.npz`` file."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    Files(spark).write_bytes(path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load named arrays from an ``.npz`` file."""
    return dict(np.load(io.BytesIO(read_model_file(spark, path))))


def read_model_file(spark: SparkSession, path: str) -> bytes:
    """Read a model file into memory after checking it against the model size limit."""
    fs = Files(spark)
    MODEL_SIZE_LIMIT.check(spark, fs.size(path), path)
    return fs.read_bytes(path, MODEL_SIZE_LIMIT.of(spark))


def fingerprint_arrays(arrays: Mapping[str, np.ndarray]) -> str:
    """Return the SHA-256 hex digest of the array contents, hashed in name order."""
    digest = hashlib.sha256()
    for name in sorted(arrays):
        digest.update(arrays[name].tobytes())
    return digest.hexdigest()
