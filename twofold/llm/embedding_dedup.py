"""Near-duplicate vector detection using sorted random projections (Charikar, 2002; Ravichandran et al., 2005).

Each pass sorts all vectors by a key built from the signs of their random projections. Similar vectors share long key
prefixes, so each vector is compared with a bounded window of the vectors that follow it. The verified pairs from all
passes are merged into connected components.

The number of passes assumes that all pairs in a bucket (vectors sharing a prefix of a given length) are compared. In
dense regions a bucket can exceed the window, so its members are compared in tiles. Only pairs within the bucket's
largest component can be skipped, so the cost for a bucket of unconnected vectors is quadratic in its size.

A window cannot cover a dense cluster, so neighbours are then counted exactly within each component. Vectors within half
the threshold angle of the component's centroid are all neighbours of each other and need no comparison. The remaining
vectors are compared with the whole component in tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    hypot,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from twofold.functions.columns import column, integer_divide
from twofold.llm.components import connected_components, union_roots, merge_components
from twofold.llm.ragged import Ragged
from twofold.llm.staging import staged
from twofold.llm.tiles import TILE_ROWS, TileBatch, assign_tiles, map_tiles
from twofold.models.arrays import to_lists
from twofold.operators.ordering import SortKey, with_positions, build_value_sort_key

_SIGN_BITS, _TIE_BITS = 40, 23
_WINDOWS_PER_BLOCK = 8
_ROWS_PER_BATCH = 256
_BUCKET_COLUMNS = ["pass", "width", "prefix"]


@dataclass(frozen=True)
class ProjectionSettings:
    """Settings for finding neighbours: vectors with a cosine similarity of at least ``min_cosine``.

    ``recall`` is the minimum probability of finding an isolated pair at that threshold, for any data distribution.
    Each pass shuffles the distinct vectors once. Vectors in buckets larger than ``window`` are shuffled again, once
    for each tile they belong to.
    """

    min_cosine: float = 0.95
    window: int = 512
    recall: float = 0.99
    tile_rows: int = TILE_ROWS
    seed: int = 0

    def prefix_bits(self, n_vectors: int) -> float:
        """Return the prefix length at which uniformly distributed vectors form buckets of size ``window``."""
        return max(math.log2(max(n_vectors, 1) / self.window), 0)

    def passes(self, n_vectors: int) -> int:
        """Return the number of passes needed for a pair to share a bucket at least once with probability ``recall``."""
        miss_probability = 1 - (
            1 - math.acos(self.min_cosine) / math.pi
        ) ** self.prefix_bits(n_vectors)
        return (
            math.ceil(math.log(1 - self.recall, miss_probability))
            if miss_probability
            else 1
        )


def near_duplicate_vectors(
    embeddings: DataFrame,
    settings: ProjectionSettings = ProjectionSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Cosine similarity is computed in double precision, and the threshold is inclusive. A vector that is null, empty or
    zero, or contains a null or non-finite value, has no neighbours. A row with a null id has no neighbours and a null
    component. Vectors of different dimensions never match. Duplicate rows count as separate vectors, and rows with the
    same id share a component. Other columns are ignored, and empty input returns no rows.
    """
    vectors_df = embeddings.select(
        column(id_col).alias("vec_id"), column(vector_col).alias("vector")
    )
    is_finite_nonzero = forall(
        "vector", lambda x: F.abs(x.cast("double")) < math.inf
    ) & exists("vector", lambda x: x != 0)
    is_valid = is_finite_nonzero & col("vec_id").isNotNull()
    # Deduplicate vectors by a 128-bit hash. The first half also distinguishes different vectors with the same id.
    hash_cols = {
        name: when(is_valid, xxhash64(lit(name), "vector"))
        for name in ("digest", "second_digest")
    }
    vectors_df = vectors_df.withColumns(hash_cols)
    dedup_aggs = (
        F.min("vec_id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    distinct_df = staged(
        vectors_df.where(is_valid).groupBy(*hash_cols).agg(*dedup_aggs), "vectors"
    )
    id_mapping_df = staged(
        vectors_df.drop("vector").join(
            distinct_df.drop("vector"), list(hash_cols), "left"
        ),
        "vector-ids",
    )

    duplicate_edges_df = id_mapping_df.select("vec_id", "id")
    keys_df = _compute_projection_keys(distinct_df, settings)
    components_df = connected_components(
        _find_window_edges(keys_df, distinct_df, settings).union(duplicate_edges_df)
    )
    components_df = merge_components(
        components_df,
        _find_large_bucket_edges(keys_df, distinct_df, components_df, settings),
    )
    neighbour_counts_df = _count_neighbours(distinct_df, components_df, settings)
    return (
        id_mapping_df.join(neighbour_counts_df, ["id", "digest"], "left")
        .join(components_df.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            (coalesce(col("copies") - 1, lit(0)) + coalesce("n_links", lit(0))).alias(
                "n_links"
            ),
            coalesce("component_id", "vec_id").alias("component_id"),
            col("component_id").isNull().alias("kept"),
        )
    )


def _compute_projection_keys(
    distinct_df: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Compute the sort ``key`` and bucket ``prefix`` for each vector and ``pass``."""
    n_vectors = distinct_df.count()
    n_passes = settings.passes(n_vectors)

    @arrow_udf("array<bigint>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        vectors = Ragged.of_lists(embeddings)
        signatures = np.zeros((len(embeddings), n_passes), np.int64)
        for dim in np.unique(vectors.lengths).tolist():
            row_indices = np.flatnonzero(vectors.lengths == dim)
            matrix = _to_scaled_matrix(vectors, row_indices)
            rng = np.random.default_rng([settings.seed, dim])
            for pass_index in range(n_passes):
                directions = rng.normal(size=(dim, _SIGN_BITS))
                signatures[row_indices, pass_index] = (matrix @ directions > 0) @ (
                    1 << np.arange(_SIGN_BITS)
                )
        return to_lists(signatures)

    signatures_df = distinct_df.select(
        "id",
        "digest",
        size("vector").alias("width"),
        posexplode(compute_signatures("vector")),
    )
    # Salt the key so that vectors with equal signatures sort differently in each pass and cannot create a hot key.
    key = shiftleft("col", _TIE_BITS) + pmod(
        xxhash64("digest", "pos"), lit(1 << _TIE_BITS)
    )
    prefix = shiftright(
        "col", max(_SIGN_BITS - math.floor(settings.prefix_bits(n_vectors)), 0)
    )
    key_cols = col("pos").alias("pass"), key.alias("key"), prefix.alias("prefix")
    return staged(signatures_df.select("id", "digest", "width", *key_cols), "pass-keys")


def _find_window_edges(
    keys_df: DataFrame, distinct_df: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Return edges spanning the verified pairs of all passes. Only keys are sorted; vectors shuffle once per pass."""
    keys_df = keys_df.drop("prefix")
    block_rows = _WINDOWS_PER_BLOCK * settings.window

    def find_block_edges(block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by("id").combine_chunks()
        position_order = np.argsort(sorted_block["position"].to_numpy())
        matrix = _to_scaled_matrix(
            Ragged.of_lists(sorted_block["vector"].chunk(0)), position_order
        )
        roots = np.arange(len(block))
        for start in range(0, len(block), _ROWS_PER_BATCH):
            stop = start + _ROWS_PER_BATCH
            is_similar = (
                _cosine_similarities(
                    matrix[start:stop], matrix[start : stop + settings.window]
                )
                >= settings.min_cosine
            )
            left, right = np.nonzero(np.tril(np.triu(is_similar, 1), settings.window))
            union_roots(
                roots, position_order[start + left], position_order[start + right]
            )
        edges = pa.table(
            {"id": sorted_block["id"], "other": sorted_block["id"].take(roots)}
        )
        return edges.filter(roots != np.arange(len(block)))

    sort_key = SortKey(
        [col("key"), col("digest"), col("id")],
        build_value_sort_key(keys_df, "key").add_ranges,
    )
    # Blocks overlap: the first window of each block is also appended to the previous block.
    current_block = integer_divide(col("position"), block_rows)
    overlap_block = integer_divide(
        greatest(col("position") - settings.window, lit(0)), block_rows
    )
    blocks_df = with_positions(keys_df, sort_key, ["pass", "width"]).withColumn(
        "block", explode(sequence(overlap_block, current_block))
    )
    block_vectors_df = blocks_df.join(distinct_df, ["id", "digest"]).select(
        "pass", "width", "block", "position", "id", "vector"
    )
    id_type = distinct_df.schema["id"].dataType.simpleString()
    return block_vectors_df.groupBy("pass", "width", "block").applyInArrow(
        find_block_edges, f"id {id_type}, other {id_type}"
    )


def _find_large_bucket_edges(
    keys_df: DataFrame,
    distinct_df: DataFrame,
    components_df: DataFrame,
    settings: ProjectionSettings,
) -> DataFrame:
    """Return edges spanning similar pairs from different components in each bucket larger than the window."""
    labelled_df = keys_df.join(components_df, "id", "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )
    component_sizes_df = labelled_df.groupBy(*_BUCKET_COLUMNS, "component_id").count()
    largest_component = F.max(struct("count", "component_id"))["component_id"].alias(
        "largest"
    )
    buckets_df = component_sizes_df.groupBy(*_BUCKET_COLUMNS).agg(
        largest_component, F.sum("count").alias("length")
    )
    large_buckets_df = staged(
        buckets_df.where(col("length") > settings.window), "long-runs"
    )
    is_probe = (col("component_id") != col("largest")).alias("probe")
    members_df = labelled_df.join(large_buckets_df, _BUCKET_COLUMNS).select(
        *_BUCKET_COLUMNS, "id", "digest", "component_id", is_probe
    )
    tiled_df = assign_tiles(members_df, _BUCKET_COLUMNS, settings.tile_rows)
    tile_vectors_df = tiled_df.join(
        distinct_df.select("id", "digest", "vector"), ["id", "digest"]
    )
    id_type = distinct_df.schema["id"].dataType.simpleString()
    return map_tiles(
        tile_vectors_df,
        _BUCKET_COLUMNS,
        partial(_find_edges_in_tiles, settings),
        f"id {id_type}, other {id_type}",
    )


def _find_edges_in_tiles(
    settings: ProjectionSettings, tiles: TileBatch
) -> Iterator[pa.RecordBatch]:
    vectors = Ragged.of_lists(tiles.rows["vector"])
    encoded_components = tiles.rows["component_id"].dictionary_encode()
    component_ids = encoded_components.dictionary
    component_indices = encoded_components.indices.to_numpy()
    roots = np.arange(len(component_ids))
    for probes, members in zip(tiles.probes, tiles.members):
        if len(probes) and len(members):
            is_similar = (
                _cosine_similarities(
                    _to_scaled_matrix(vectors, probes),
                    _to_scaled_matrix(vectors, members),
                )
                >= settings.min_cosine
            )
            left, right = np.nonzero(is_similar)
            union_roots(
                roots,
                component_indices[probes[left]],
                component_indices[members[right]],
            )
    yield pa.record_batch(
        {"id": component_ids, "other": component_ids.take(roots)}
    ).filter(roots != np.arange(len(component_ids)))


def _count_neighbours(
    distinct_df: DataFrame, components_df: DataFrame, settings: ProjectionSettings
) -> DataFrame:
    """Count the neighbouring rows of each distinct vector in a component, excluding its exact duplicates."""
    roots_df = components_df.select(
        col("component_id").alias("id"), "component_id"
    ).distinct()
    clustered_df = staged(
        distinct_df.join(components_df.union(roots_df), "id").withColumn(
            "norm", _norm("vector")
        ),
        "clustered",
    )
    by_dimension = clustered_df.select(
        "component_id", "norm", posexplode("vector")
    ).groupBy("component_id", "pos")
    sums_df = by_dimension.agg(F.sum(col("col") / col("norm")).alias("total"))
    centroid = array_sort(collect_list(struct("pos", "total")))["total"].alias("centre")
    centroids_df = staged(sums_df.groupBy("component_id").agg(centroid), "centres")

    products = zip_with("vector", "centre", lambda x, c: x / col("norm") * c)
    cosine = try_divide(
        aggregate(products, lit(0.0), lambda acc, x: acc + x), _norm("centre")
    )
    is_core = coalesce(
        cosine > math.cos(math.acos(settings.min_cosine) / 2) + 1e-9, lit(False)
    )
    members_df = clustered_df.join(centroids_df, "component_id").withColumns(
        {"probe": ~is_core, "width": size("vector")}
    )
    members_df = staged(members_df.drop("centre", "norm"), "cluster-members")

    core_df = members_df.where(~col("probe"))
    core_sizes_df = staged(
        core_df.groupBy("component_id").agg(F.sum("copies").alias("n_core")), "cores"
    )
    core_counts_df = core_df.join(core_sizes_df, "component_id").select(
        "id", "digest", col("n_core") - col("copies")
    )
    group_cols = ["component_id", "width"]
    id_schema = f"id {distinct_df.schema['id'].dataType.simpleString()}"
    tiled_df = assign_tiles(members_df, group_cols, settings.tile_rows)
    tile_counts_df = map_tiles(
        tiled_df,
        group_cols,
        partial(_count_neighbours_in_tiles, settings),
        f"{id_schema}, digest bigint, n_links bigint",
    )
    return staged(
        tile_counts_df.union(core_counts_df)
        .groupBy("id", "digest")
        .agg(F.sum("n_links").alias("n_links")),
        "link-counts",
    )


def _count_neighbours_in_tiles(
    settings: ProjectionSettings, tiles: TileBatch
) -> Iterator[pa.RecordBatch]:
    vectors = Ragged.of_lists(tiles.rows["vector"])
    copies = tiles.numbers("copies")
    is_core = ~tiles.numbers("probe")
    n_neighbours = np.zeros(len(copies), np.int64)
    for probes, members in zip(tiles.probes, tiles.members):
        if len(probes) and len(members):
            is_similar = (
                _cosine_similarities(
                    _to_scaled_matrix(vectors, probes),
                    _to_scaled_matrix(vectors, members),
                )
                >= settings.min_cosine
            )
            is_similar &= probes[:, None] != members
            n_neighbours[probes] += is_similar @ copies[members]
            n_neighbours[members] += copies[probes] @ is_similar * is_core[members]
    yield tiles.rows.select(["id", "digest"]).append_column(
        "n_links", pa.array(n_neighbours)
    ).filter(n_neighbours > 0)


def _norm(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda acc, x: hypot(acc, x))


def _to_scaled_matrix(vectors: Ragged, row_indices: np.ndarray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each by a power of two to avoid overflow when squaring."""
    matrix = (
        vectors.take(row_indices)
        .values.reshape(len(row_indices), -1)
        .astype(np.float64)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
