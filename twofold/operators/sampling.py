"""Deterministic splits, folds, shuffles and batches.

All randomness comes from hashing the row's id with a seed. Unlike with ``rand`` and ``randomSplit``,
results therefore do not depend on row order, partitioning or task retries.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from twofold.cluster import cached
from twofold.functions.columns import column, integer_divide
from twofold.limits import CATEGORY_LIMIT
from twofold.operators.ordering import (
    SLICE_COL,
    Slices,
    first_rows,
    build_hash_sort_key,
    with_positions,
    build_value_sort_key,
)

TEST_SIZE = 0.3
BATCH_SIZE = 32
N_FOLDS = 3

_MIN_HASH_VALUE = -(1 << 63)
_BITS_PER_PASS = 12


def seeded_hash(id_col: str, *seeds: int | Column) -> Column:
    """Return a uniform signed 64-bit hash that depends only on the id and the seeds.

    The hash is one-to-one on 64-bit ids, so distinct numeric ids never collide.
    """
    return xxhash64(*[lit(seed).cast("bigint") for seed in seeds], column(id_col))


def is_sampled(row_hash: Column, fraction: float) -> Column:
    """Check whether a hash falls in the lowest ``fraction`` of the hash space."""
    return (
        row_hash < _MIN_HASH_VALUE + int(fraction * (1 << 64))
        if fraction < 1
        else lit(True)
    )


def train_test_split(
    df: DataFrame,
    id_col: str,
    test_size: float = TEST_SIZE,
    seed: int = 0,
    exact: bool = True,
) -> DataFrame:
    """Add a random, unstratified ``split`` column (``train`` or ``test``) without shuffling the rows.

    With ``exact``, the test set is the ``ceil(test_size * n)`` rows with the lowest hashes. Otherwise, each id
    is assigned to the test set with probability ``test_size``, so assignments are stable as the table grows.
    """
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, not {test_size}"
        )
    row_hash = seeded_hash(id_col, seed)
    if exact:
        with cached(df.select(row_hash.alias("draw"))) as hashes_df:
            is_test = row_hash <= _find_hash_quantile(
                hashes_df, Fraction(str(test_size))
            )
    else:
        is_test = is_sampled(row_hash, test_size)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def assign_stratified_folds(
    df: DataFrame, label: str, id_col: str, k: int = N_FOLDS
) -> DataFrame:
    """Add ``fold``, from 0 to ``k - 1``, for unshuffled stratified folds that preserve class proportions.

    Classes are concatenated in order of first appearance, and their positions are allocated to the folds
    round-robin. This gives each class a quota per fold, which its rows fill in id order.

    Each fold is therefore an id range within a class. Range boundaries are computed from ids and labels alone,
    and rows are then assigned by comparison, without a shuffle. The number of classes is subject to ``CATEGORY_LIMIT``.
    """
    if k < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {k}")
    # Null is a valid class, so wrap the label in a struct to make the join key null-safe.
    keyed_df = df.withColumn("_class", struct(column(label).alias("label")))
    boundaries_df = _find_fold_boundaries(
        keyed_df.select("_class", column(id_col).alias("id")), k
    )
    fold = sum(
        when(column(id_col) >= get("_beginnings", i), 1).otherwise(0)
        for i in range(k - 1)
    )
    return (
        keyed_df.join(boundaries_df, "_class", "left")
        .withColumn("fold", fold)
        .drop("_class", "_beginnings")
    )


def shuffle_rows(
    df: DataFrame, id_col: str, epochs: int, seed: int = 0, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Replicate the rows per ``epoch``, each time with a new random ``position`` and the corresponding ``batch_id``."""
    replicated_df = df.withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1), lit(1)))
    )
    sort_key = build_hash_sort_key(
        df.sparkSession, seeded_hash(id_col, seed, col("epoch")), id_col
    )
    return _with_batch_id(
        with_positions(replicated_df, sort_key, ["epoch"]), batch_size
    )


def assign_batches(
    df: DataFrame, order_col: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add ``position`` and ``batch_id``, ordered by a unique column. Only the last batch may be partial."""
    return _with_batch_id(
        with_positions(df, build_value_sort_key(df, order_col)), batch_size
    )


def count_batches(n_rows: Column, batch_size: int = BATCH_SIZE) -> Column:
    """Return the number of batches, including any final partial batch."""
    return integer_divide(n_rows + (batch_size - 1), batch_size)


def head(df: DataFrame, id_col: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the smallest ids, with a 1-based ``row_no``.

    A plain top-k reads every column and sends ``n`` full rows per partition to one task. To avoid that, the ids
    are scanned first: the minima of ``n`` hash buckets are ``n`` distinct ids, so their maximum is an upper bound
    on the ``n`` smallest ids. Filtering on that bound lets the scan skip most of the data.
    """
    min_ids_df = df.groupBy(pmod(F.hash(id_col), lit(max(n, 1)))).agg(
        F.min(id_col).alias("lowest")
    )
    n_buckets, upper_bound = min_ids_df.agg(F.count("lowest"), F.max("lowest")).first()
    if n_buckets == n:
        df = df.where(column(id_col) <= upper_bound)
    return (
        df.orderBy(id_col)
        .limit(n)
        .withColumn("row_no", row_number().over(Window.orderBy(id_col)))
    )


def preview_samples(
    df: DataFrame, id_col: str, split_col: str = "split", n: int = 2
) -> DataFrame:
    """Return the first ``n`` examples of each split, with a 1-based ``sample_no``."""
    return first_rows(df, id_col, n, [split_col]).withColumnRenamed(
        "row_no", "sample_no"
    )


def _find_fold_boundaries(keys_df: DataFrame, k: int) -> DataFrame:
    """Return the starting ids of folds 1 to ``k - 1`` for each class, with a broadcast hint.

    Rows are counted per class and id range, so only the few slices containing a fold boundary need sorting.
    """
    spark = keys_df.sparkSession
    slices = Slices(keys_df, build_value_sort_key(keys_df, "id"), ["_class"])

    def collect_and_broadcast(df: DataFrame) -> DataFrame:
        arrow_table = df.limit((CATEGORY_LIMIT.of(spark) + 1) * (k - 1)).toArrow()
        CATEGORY_LIMIT.check(
            spark, len(arrow_table) // (k - 1), "the classes of the folds"
        )
        return broadcast(spark.createDataFrame(arrow_table, df.schema))

    def count_before_fold(n_rows: Column) -> Column:
        """Count how many of the first ``n_rows`` positions are allocated round-robin to earlier folds."""
        return integer_divide(n_rows, k) * col("fold") + least(n_rows % k, col("fold"))

    class_window = Window.partitionBy("_class")
    class_stats = {
        "size": F.sum("n").over(class_window),
        "first_id": F.min("first_id").over(class_window),
    }
    offsets_df = (
        slices.summarize(
            slices.rows, F.count("*").alias("n"), F.min("id").alias("first_id")
        )
        .withColumns({"before": slices.sum_before("n"), **class_stats})
        .withColumn("end", F.sum("n").over(Window.orderBy("first_id")))
        .withColumn("fold", explode(sequence(lit(1), lit(k - 1))))
        .withColumn(
            "place",
            count_before_fold(col("end"))
            - count_before_fold(col("end") - col("size"))
            - col("before")
            + 1,
        )
        .where(col("place").between(1, col("n")))
        .select(SLICE_COL, "fold", "place")
    )
    rank = row_number().over(Window.partitionBy(SLICE_COL, "fold").orderBy("id"))
    boundaries_df = (
        slices.rows.join(collect_and_broadcast(offsets_df), SLICE_COL)
        .withColumn("rank", rank)
        .where("rank = place")
    )
    return collect_and_broadcast(
        boundaries_df.groupBy("_class").agg(collect_list("id").alias("_beginnings"))
    )


def _find_hash_quantile(hashes_df: DataFrame, fraction: Fraction) -> int:
    """Return a threshold with exactly ``ceil(fraction * n)`` of the ``n`` distinct hashes at or below it.

    Uses radix selection. Each pass counts hashes by twelve more leading bits and narrows to the bucket
    containing the threshold, so a trillion rows take four passes over eight bytes per row.
    """
    remaining = None
    for shift in [*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0]:
        bucket = shiftright("draw", shift)
        bucket_counts = sorted(hashes_df.groupBy(bucket).count().collect())
        if not bucket_counts:
            break
        if remaining is None:
            remaining = math.ceil(fraction * sum(count for _, count in bucket_counts))
        for leading_bits, count in bucket_counts:
            if count == remaining:
                return ((leading_bits + 1) << shift) - 1
            if count > remaining:
                hashes_df = hashes_df.where(bucket == leading_bits)
                break
            remaining -= count
    if remaining:
        raise ValueError(
            "an exact split needs unique ids, but the id at the cut is repeated"
        )
    return _MIN_HASH_VALUE


def _with_batch_id(ranked_df: DataFrame, batch_size: int) -> DataFrame:
    return ranked_df.withColumn("batch_id", integer_divide(col("position"), batch_size))
