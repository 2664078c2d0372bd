"""Size-limited, class-balanced sampling of labelled rows for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from twofold.llm.staging import staged
from twofold.operators.joins import lookup_join


def balanced_sample(labelled_df: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` distinct rows of a narrow DataFrame with ``label`` and a uniform 64-bit hash ``draw``.

    Labels are interleaved, so rare ones are included in full and any prefix of the result is also balanced. The added
    ``label_rows`` column holds the label's input row count. The sample is independent of the partitioning.
    """
    label_counts = staged(
        labelled_df.groupBy("label").agg(count("*").alias("label_rows")), "label-sizes"
    )
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("label_rows")
    ranked_df = lookup_join(labelled_df, label_counts, ["label"], "draw").withColumn(
        "turn", expected_rank
    )
    candidates = ranked_df.where(col("turn") <= 2 * max_rows).distinct()
    return (
        candidates.orderBy("turn", "draw", "label")
        .limit(max_rows)
        .drop("turn")
        .toArrow()
    )
