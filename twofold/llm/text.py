"""Texts inside a task: blocks of bounded size, their words and their word shingles."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from twofold.cluster import repartition_small_scan
from twofold.functions.columns import column, prevent_inlining
from twofold.llm.hashing import is_run_start, hash_spans, hash_tuples
from twofold.llm.ragged import Ragged, lengths_to_offsets, span_indices

BLOCK_BYTES = 1 << 20

_ROW_BYTES = 256


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``doc_id`` and ``text``, so that no other column can clash with an operator's own, on all cores."""
    narrow = docs.select(
        column(id_col).alias("doc_id"), column(text_col).cast("string").alias("text")
    )
    return repartition_small_scan(narrow, "doc_id")


def filter_in_parallel(
    docs: DataFrame, costly_condition: Column, id_col: str
) -> DataFrame:
    """Filter on all cores. Catalyst would move a plain filter below the shuffle that spreads a small input."""
    whole_row = struct(*map(column, docs.columns)).alias("row")
    judged = repartition_small_scan(docs, id_col).select(
        whole_row, prevent_inlining(costly_condition).alias("kept")
    )
    return judged.where("kept").select("row.*")


def block_ranges(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to at most ``max_size``. A larger row is a block of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_sizes(texts: pa.Array) -> np.ndarray:
    """The bytes of every text, and an allowance for what is kept per row."""
    return (
        pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
        + _ROW_BYTES
    )


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Whole texts in blocks, so that the memory for working on them does not follow the size of an Arrow batch."""
    return (texts[rows] for rows in block_ranges(text_sizes(texts), max_bytes))


def map_texts(
    text: str | Column,
    start: Callable[[], Callable[[pa.Array], pa.Array]],
    kind: str,
    max_bytes: int = BLOCK_BYTES,
) -> Column:
    """A column of type ``kind``. ``start`` runs once per task and gives the function that maps a block of texts."""

    def per_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = start()
        for texts in batches:
            yield from map(apply, text_blocks(texts, max_bytes))

    def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return with_memory_release(per_block)(batches)

    return arrow_udf(mapped, kind)(column(text).cast("string"))


def release_memory() -> None:
    """Hand freed memory back to the machine. Workers are reused, and each allocator would keep its own peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """The same task function, which calls ``release_memory`` once its own variables are gone."""

    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return run


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class WordSpans:
    """The words of some texts, as spans of ``data``. Text ``i`` has the words from ``offsets[i]`` on."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        return Ragged(hash_spans(self.data, self.starts, self.lengths), self.offsets)


def split_words(texts: pa.Array, at_punctuation: bool = False) -> WordSpans:
    """Lower-case A to Z, and split at ASCII white space or at every ASCII character that is no letter or digit."""
    spaced = Ragged.of_bytes(texts).padded(ord(" "), after=1)
    data = spaced.values
    data |= _between(data, "A", "Z").view(np.uint8) << 5
    if at_punctuation:
        inside = _between(data, "a", "z") | _between(data, "0", "9") | (data > 127)
    else:
        inside = ~_between(data, "\t", "\r") & (data != ord(" "))
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts = edges[0::2].copy()
    return WordSpans(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, spaced.offsets)
    )


def shingle_counts(texts: pa.Array, width: int) -> tuple[Ragged, np.ndarray]:
    """The sorted, distinct hashes of every text's runs of ``width`` words, and how often each occurs.

    A text with fewer words has its whole sequence as one shingle, and a text without words has none.
    """
    words = split_words(texts).hashes()
    padded = words.padded(0, after=width - 1)
    n_runs = max(len(padded.values) - width + 1, 0)
    runs = hash_tuples(
        [padded.values[shift : shift + n_runs] for shift in range(width)]
    )
    n_shingles = np.maximum(words.lengths - width + 1, words.lengths > 0)
    shingles = Ragged.of_lengths(
        runs[span_indices(padded.offsets[:-1], n_shingles)], n_shingles
    )
    return count_values_per_row(shingles)


def count_values_per_row(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """The distinct values of every row, which is sorted in place, and how often each occurs there."""
    for row in rows:
        row.sort()
    begins = is_run_start(rows.values)
    begins[rows.offsets[:-1][rows.lengths > 0]] = True
    firsts = np.flatnonzero(begins)
    return Ragged(rows.values[firsts], np.searchsorted(firsts, rows.offsets)), np.diff(
        firsts, append=len(begins)
    )


def _between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    # Bytes below the first wrap around to large ones.
    return data - ord(first) <= ord(last) - ord(first)
