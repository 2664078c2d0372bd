"""SimHash fingerprints (Charikar, 2002) and exact Hamming radius search (Manku et al., 2007).

Each term adds or subtracts its weight at each of 64 bit positions according to its hash, so similar texts differ in
few bits. The search splits the bits into ``radius + 2`` blocks. Two fingerprints within the radius match on at least
two whole blocks, so one hash table per pair of blocks, keyed by those bits, finds every such pair.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, count, lit, posexplode

from twofold.functions.columns import array_literal, column
from twofold.llm.components import connected_components, union_roots
from twofold.llm.staging import staged
from twofold.llm.text import select_id_and_text, map_texts, shingle_counts
from twofold.llm.tiles import TILE_ROWS, TileBatch, assign_tiles, map_tiles

FINGERPRINT_BITS = 64

_KEY_BLOCKS = 2
_BUCKET_COLUMNS = ("table", "key")
_BIT_SIGNS_BY_BYTE = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)


def simhash(text: str | Column, term_words: int = 2) -> Column:
    """Compute the SimHash fingerprint of the full text as a bigint.

    Terms are shingles of ``term_words`` words with ASCII letters lowercased. A term that occurs ``n`` times has weight
    ``1 + floor(log2 n)``. A weighted sum of zero gives a 0 bit, so a null or empty text has fingerprint 0.
    """
    return map_texts(text, lambda: partial(_simhash_batch, term_words), "bigint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits between two fingerprints. Unrelated texts score about 0.5."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def compute_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", term_words: int = 2
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` per row, including null or duplicate ids. Other columns are ignored."""
    return select_id_and_text(docs, id_col, text_col).select(
        "doc_id", simhash("text", term_words).alias("fingerprint")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within the Hamming radius once, ignoring nulls.

    The columns are ``fingerprint``, the larger ``other`` and ``distance``. Each value represents all its documents.
    """

    def emit_pairs(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
        values = tiles.numbers("fingerprint")
        for left, right in _iter_pairs_within_radius(tiles, radius):
            smaller, larger = (
                values[side[values[left] < values[right]]] for side in (left, right)
            )
            distance = np.bitwise_count((smaller ^ larger).view(np.uint64)).astype(
                np.int32
            )
            yield pa.record_batch(
                {"fingerprint": smaller, "other": larger, "distance": distance}
            )

    return _search(
        _group_by_fingerprint(fingerprints),
        radius,
        tile_rows,
        emit_pairs,
        "fingerprint bigint, other bigint, distance int",
    )


def find_near_duplicate_groups(
    fingerprints: DataFrame, radius: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster near-duplicates, returning one row per distinct ``fingerprint`` to join back to the documents.

    ``n_near`` counts the other rows within the radius of a document with that fingerprint, and ``component_id`` is the
    smallest ``doc_id`` in its connected component. Null fingerprints are ignored. Rows with a null id are counted but
    add no edges. Empty input returns no rows, and pairs are never materialized as rows.
    """
    groups = _group_by_fingerprint(fingerprints)

    def count_and_link_neighbours(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
        roots = np.arange(len(tiles.rows))
        n_near = np.zeros(len(tiles.rows), np.int64)
        for left, right in _iter_pairs_within_radius(tiles, radius):
            np.add.at(n_near, left, tiles.numbers("copies")[right])
            union_roots(roots, left, right)
        columns = {name: tiles.rows[name] for name in ("fingerprint", "id")}
        columns.update(root=tiles.rows["id"].take(roots), n_near=n_near)
        yield pa.record_batch(columns).filter(
            (n_near > 0) | (roots != np.arange(len(roots)))
        )

    id_type = groups.schema["id"].dataType.simpleString()
    schema = f"fingerprint bigint, id {id_type}, root {id_type}, n_near bigint"
    matches = staged(
        _search(groups, radius, tile_rows, count_and_link_neighbours, schema),
        "near-fingerprints",
    )
    neighbour_counts = matches.groupBy("fingerprint").agg(
        F.sum("n_near").alias("n_near")
    )
    components = connected_components(matches.select("id", "root"))
    return (
        groups.join(neighbour_counts, "fingerprint", "left")
        .join(components, "id", "left")
        .select(
            "fingerprint",
            (col("copies") - 1 + coalesce("n_near", lit(0))).alias("n_near"),
            coalesce("component_id", "id").alias("component_id"),
        )
    )


def _simhash_batch(term_words: int, texts: pa.Array) -> pa.Array:
    """Fingerprint a batch of texts. Summing weights per hash byte value takes 8 passes over the terms instead of 64."""
    terms, counts = shingle_counts(texts, term_words)
    weights = np.frexp(counts)[1].astype(np.float64)
    bin_offsets = terms.owners() * 256
    bit_sums = [
        np.bincount(bin_offsets + byte, weights, len(terms) * 256).reshape(-1, 256)
        @ _BIT_SIGNS_BY_BYTE
        for byte in terms.values.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    ]
    return pa.array(
        np.packbits(np.hstack(bit_sums) > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _build_table_masks(radius: int) -> np.ndarray:
    if not 0 <= radius <= FINGERPRINT_BITS - _KEY_BLOCKS:
        raise ValueError(
            f"the radius must be between 0 and {FINGERPRINT_BITS - _KEY_BLOCKS}"
        )
    n_blocks = radius + _KEY_BLOCKS
    block_masks = [
        (1 << stop) - (1 << start)
        for start, stop in pairwise(
            FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1)
        )
    ]
    return np.array(
        [sum(key_masks) for key_masks in combinations(block_masks, _KEY_BLOCKS)],
        np.uint64,
    )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    non_null_df = fingerprints.select("doc_id", "fingerprint").where(
        column("fingerprint").isNotNull()
    )
    return staged(
        non_null_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), count("*").alias("copies")
        ),
        "prints",
    )


def _search(
    groups: DataFrame,
    radius: int,
    tile_rows: int,
    compare: Callable[[TileBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    masks = array_literal(_build_table_masks(radius).view(np.int64).tolist(), "bigint")
    entries = groups.select("*", posexplode(masks).alias("table", "mask"))
    keyed_df = entries.withColumns(
        {"key": col("fingerprint").bitwiseAND(col("mask")), "probe": lit(True)}
    )
    return map_tiles(
        assign_tiles(keyed_df.drop("mask"), _BUCKET_COLUMNS, tile_rows),
        _BUCKET_COLUMNS,
        compare,
        schema,
    )


def _iter_pairs_within_radius(
    tiles: TileBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within the radius, deduplicated by emitting each only from the first table where its keys match."""
    values = tiles.numbers("fingerprint").view(np.uint64)
    masks = _build_table_masks(radius)
    for left, right in tiles.pairs():
        diff_bits = values[left] ^ values[right]
        match_indices = np.flatnonzero(np.bitwise_count(diff_bits) <= radius)
        first_table = (diff_bits[match_indices, None] & masks == 0).argmax(axis=1)
        match_indices = match_indices[
            first_table == tiles.numbers("table")[left[match_indices]]
        ]
        yield left[match_indices], right[match_indices]
