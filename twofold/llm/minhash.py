"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Sundaram et al., 2013).

Each document gets 16 half keys of 3 minhashes each, and every pair of half keys forms the key of an LSH table. This
yields 120 tables with 6 minhashes per key while computing only 48 minhashes instead of 720. Two documents with
similarity 0.8 share a bucket with probability 0.9998; at 0.9, the false negative rate is 1 in 25 million.

Every pair in a bucket is resolved without materializing all pairs:

1. Documents with identical shingle sets are linked by digest and deduplicated to one representative.
2. In the 16 tables of adjacent half keys, each bucket member is compared with the member that has the smallest id.
   This connects a large cluster of near duplicates in linear time.
3. In all tables, members still in different components are compared in tiles, skipping pairs within the bucket's
   largest component. A half key dominated by one component is used directly as a bucket, since its tables would
   be redundant.

A bitmap prefilter discards pairs that cannot meet the threshold. Only the remaining candidates are joined to their
texts and verified on their full shingle sets.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from twofold.functions.columns import column
from twofold.llm.components import connected_components, merge_components
from twofold.llm.ragged import Ragged
from twofold.llm.set_sketches import (
    meets_jaccard_threshold,
    compute_set_digests,
    half_keys,
    may_meet_jaccard_threshold,
    parity_bitmaps,
)
from twofold.llm.staging import staged
from twofold.llm.text import (
    BLOCK_BYTES,
    block_ranges,
    select_id_and_text,
    map_texts,
    shingle_counts,
    make_struct_array,
    text_sizes,
)
from twofold.llm.tiles import TILE_ROWS, TileBatch, assign_tiles, map_tiles
from twofold.models.arrays import to_lists, to_matrix
from twofold.operators.joins import broadcast_if_small

_SKETCH_SCHEMA = (
    "struct<n_shingles: bigint, digest: binary, halves: array<bigint>, bitmap: binary>"
)
_BUCKET_COLUMNS = ("table", "key")


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash settings. Documents are linked if their shingle sets' Jaccard similarity is at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 16
    hashes_per_half: int = 3
    tile_rows: int = TILE_ROWS

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share at least two half keys and are compared."""
        p_match = similarity**self.hashes_per_half
        return (
            1
            - (1 - p_match) ** self.half_keys
            - self.half_keys * p_match * (1 - p_match) ** (self.half_keys - 1)
        )


def find_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size has one
    shingle. Null texts and texts without words have no shingles and never match. Rows sharing an id are treated as one
    document, which can match through any of their texts. Rows with a null id never match and are kept with a null
    component. Texts are never truncated, and the similarity threshold is inclusive. Other columns are ignored, and
    empty input returns no rows.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumnRenamed("doc_id", "id")
    sketch = map_texts(
        "text", lambda: partial(_compute_sketches, settings), _SKETCH_SCHEMA
    )
    sketches = staged(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*"), "sketches"
    )

    eligible = sketches.where(col("id").isNotNull() & (col("n_shingles") > 0))
    aggs = (F.first(name).alias(name) for name in ("n_shingles", "halves", "bitmap"))
    sets = staged(
        eligible.groupBy("digest").agg(
            F.min("id").alias("id"), F.max("id").alias("last"), *aggs
        ),
        "sets",
    )
    representatives = sets.where(col("id") != col("last")).select(
        "digest", col("id").alias("other")
    )
    exact_edges = eligible.join(representatives, "digest").select("id", "other")

    initial_edges = _verify_pairs(
        _prefilter_pairs(
            _pair_with_bucket_representatives(sets, settings), sets, settings
        ),
        texts,
        settings,
    )
    components = connected_components(exact_edges.union(initial_edges))
    remaining_edges = _verify_pairs(
        _find_unresolved_pairs(
            _find_unresolved_buckets(sets, components, settings), sets, settings
        ),
        texts,
        settings,
    )
    components = merge_components(components, remaining_edges)

    return sketches.join(components, "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        coalesce("component_id", "id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept, with all their columns.

    Among rows sharing an id, the one whose text sorts first is kept. The documents are only shuffled if the measured
    size of the ids to drop is too large to broadcast.
    """
    results = find_near_duplicates(docs, settings, id_col, text_col).where(
        col("doc_id").isNotNull()
    )
    id_stats = results.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected = staged(id_stats.where(~col("kept") | (col("n_rows") > 1)), "duplicates")

    def join_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids.select(col("doc_id").alias(id_col))), id_col, how
        )

    unaffected = join_ids(affected, "left_anti").select(*map(column, docs.columns))
    dup_ids = affected.where("kept")
    if dup_ids.isEmpty():
        return unaffected
    first_row = min_by(
        struct(*map(column, docs.columns)), coalesce(column(text_col), lit(""))
    )
    deduplicated = (
        join_ids(dup_ids, "left_semi")
        .groupBy(column(id_col).alias("id"))
        .agg(first_row.alias("row"))
    )
    return unaffected.union(deduplicated.select("row.*"))


def _compute_sketches(settings: MinHashSettings, texts: pa.Array) -> pa.StructArray:
    sets, _ = shingle_counts(texts, settings.shingle_words)
    halves = to_lists(half_keys(sets, settings.half_keys, settings.hashes_per_half))
    bitmaps = parity_bitmaps(sets).to_binary()
    return make_struct_array(
        n_shingles=sets.lengths,
        digest=compute_set_digests(sets),
        halves=halves,
        bitmap=bitmaps,
    )


def _pair_with_bucket_representatives(
    sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Pair each document with the smallest id (``other``) in each of its buckets, using adjacent half keys only."""
    n, halves = settings.half_keys, col("halves")
    keys = array(*(xxhash64(halves[i], halves[(i + 1) % n]) for i in range(n)))
    entries = sets.select("id", explode(F.slice(keys, 1, math.comb(n, 2))).alias("key"))
    buckets = entries.groupBy("key").agg(
        F.min("id").alias("other"), count("*").alias("n")
    )
    shared_buckets = staged(buckets.where(col("n") > 1).drop("n"), "buckets")
    return (
        entries.join(shared_buckets, "key")
        .where(col("id") != col("other"))
        .select("id", "other")
        .distinct()
    )


def _find_unresolved_buckets(
    sets: DataFrame, components: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the members of multi-component buckets, with ``probe`` set for those outside the largest component.

    Two documents can share a table key only if they share both of its halves. Keys are therefore built only from half
    keys that span multiple components, which excludes documents that collide only within their own component.
    """
    labeled = sets.select("id", "halves").join(components, "id", "left")
    component = coalesce("component_id", "id").alias("component_id")
    halves = labeled.select(
        "id", component, posexplode("halves").alias("number", "half")
    )
    shared_halves = staged(
        _find_multi_component_groups(halves, ["half"]).select("half", "dominated"),
        "shared-halves",
    )
    sorted_halves = array_sort(
        collect_list(struct("number", "half", "dominated"))
    ).alias("own")
    doc_halves = (
        halves.join(shared_halves, "half")
        .groupBy("id", "component_id")
        .agg(sorted_halves)
    )
    exploded = doc_halves.select(
        "*", posexplode(F.slice("own", 1, F.size("own") - 1)).alias("place", "first")
    )
    tail = F.slice("own", col("place") + 2, F.size("own"))
    pairs = exploded.withColumn(
        "second", explode(when(col("first.dominated"), array("first")).otherwise(tail))
    )
    table = col("first.number") * settings.half_keys + col("second.number")
    key = xxhash64("first.half", "second.half")
    entries = staged(
        pairs.select("id", "component_id", table.alias("table"), key.alias("key")),
        "keys",
    )

    unresolved = staged(
        _find_multi_component_groups(entries, _BUCKET_COLUMNS).drop("dominated"),
        "mixed-buckets",
    )
    is_probe = (col("component_id") != col("largest")).alias("probe")
    return staged(
        entries.join(unresolved, list(_BUCKET_COLUMNS)).select(
            *_BUCKET_COLUMNS, "id", "component_id", is_probe
        ),
        "mixed-members",
    )


def _find_multi_component_groups(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the groups that span multiple components.

    ``largest`` is the id of the group's largest component, and ``dominated`` is true if it has at least half the rows.
    """
    counts = members.groupBy(*by, "component_id").count()
    largest = F.max(struct("count", "component_id"))["component_id"].alias("largest")
    dominated = (2 * F.max("count") >= F.sum("count")).alias("dominated")
    return (
        counts.groupBy(*by)
        .agg(largest, dominated, count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join ``attributes``, keyed by ``id``, to both sides of each pair, prefixing the second side with ``other_``."""
    other_attributes = attributes.toDF(
        *("other" if name == "id" else f"other_{name}" for name in attributes.columns)
    )
    return pairs.join(attributes, "id").join(other_attributes, "other")


def _prefilter_pairs(
    pairs: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    @arrow_udf("boolean")
    def may_match(
        size: pa.Array, other_size: pa.Array, bitmap: pa.Array, other_bitmap: pa.Array
    ) -> pa.Array:
        sizes = pa.concat_arrays([size, other_size]).to_numpy()
        bitmaps = pa.concat_arrays([bitmap, other_bitmap])
        rows = np.arange(len(size))
        return pa.array(
            may_meet_jaccard_threshold(
                settings.percent, sizes, bitmaps, rows, rows + len(size)
            )
        )

    joined = _join_pair_attributes(pairs, sets.select("id", "n_shingles", "bitmap"))
    return joined.where(
        may_match("n_shingles", "other_n_shingles", "bitmap", "other_bitmap")
    ).select("id", "other")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold. Only candidate texts are shuffled."""

    @arrow_udf("boolean")
    def is_similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sides in batches:
            for rows in block_ranges(sum(map(text_sizes, sides)), BLOCK_BYTES):
                left, right = (
                    shingle_counts(side[rows], settings.shingle_words)[0]
                    for side in sides
                )
                totals = left.lengths + right.lengths
                yield pa.array(
                    meets_jaccard_threshold(
                        settings.percent,
                        totals,
                        totals - 2 * _intersection_sizes(left, right),
                    )
                )

    pairs = staged(pairs, "candidates")
    if pairs.isEmpty():
        return pairs
    candidate_ids = broadcast_if_small(
        pairs.select(explode(array("id", "other")).alias("id"))
    )
    candidate_texts = staged(
        texts.join(candidate_ids, "id", "left_semi").distinct(), "candidate-texts"
    )
    return (
        _join_pair_attributes(pairs, candidate_texts)
        .where(is_similar("text", "other_text"))
        .select("id", "other")
    )


def _intersection_sizes(sets: Ragged, other: Ragged) -> np.ndarray:
    """Return each pair's intersection size, or -1 if the first set is empty so that two empty sets never match."""
    return np.array(
        [
            len(np.intersect1d(a, b, assume_unique=True)) if len(a) else -1
            for a, b in zip(sets, other)
        ]
    )


def _find_unresolved_pairs(
    members: DataFrame, sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the distinct cross-component pairs that share two half keys and pass the bitmap prefilter."""

    def find_candidates(tiles: TileBatch) -> Iterator[pa.RecordBatch]:
        ids, component_ids, is_probe = map(
            tiles.numbers, ("id", "component_id", "probe")
        )
        halves = to_matrix(tiles.rows["halves"], settings.half_keys)
        for left, right in tiles.pairs():
            unresolved = (component_ids[left] != component_ids[right]) & (
                (ids[left] < ids[right]) | ~is_probe[right]
            )
            left, right = left[unresolved], right[unresolved]
            may_match = may_meet_jaccard_threshold(
                settings.percent,
                tiles.numbers("n_shingles"),
                tiles.rows["bitmap"],
                left,
                right,
            )
            left, right = left[may_match], right[may_match]
            mismatches = halves[left] != halves[right]
            first, second = np.argsort(mismatches, axis=1, kind="stable")[:, :2].T
            table_i, table_j = np.divmod(
                tiles.numbers("table")[left], settings.half_keys
            )
            emit = (
                ((~mismatches).sum(axis=1) > 1)
                & (first == table_i)
                & ((second == table_j) | (table_i == table_j))
            )
            yield pa.record_batch(
                [tiles.rows["id"].take(side[emit]) for side in (left, right)],
                ["id", "other"],
            )

    tiled = assign_tiles(members, _BUCKET_COLUMNS, settings.tile_rows).join(
        sets.drop("digest", "last"), "id"
    )
    id_type = sets.schema["id"].dataType.simpleString()
    return map_tiles(
        tiled, _BUCKET_COLUMNS, find_candidates, f"id {id_type}, other {id_type}"
    )
