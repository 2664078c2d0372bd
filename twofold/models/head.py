"""Linear classification head on frozen embeddings: scoring, gradient aggregation in Spark, and training.

A head is a flat array of weights followed by the bias. Training rows must have a ``vector`` of finite
values and a ``label`` of 0 or 1.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, when

from twofold.cluster import cached, create_local_dataframe
from twofold.functions.classification import bce_loss, logit_accuracy
from twofold.functions.columns import array_literal, prevent_inlining, integer_divide
from twofold.functions.logistic import sigmoid
from twofold.functions.vectors import linear_head
from twofold.models.adam import AdamState
from twofold.operators.ordering import build_hash_sort_key, with_positions
from twofold.operators.sampling import seeded_hash
from twofold.sources.tables import Record, find_latest_version, publish_version

_MAX_SOLVER_ITERATIONS = 1000
_SOLVER_TOLERANCE = 1e-12
# The optimal bias for single-class data is infinite; this value keeps the loss and its gradient below 1e-17.
_SATURATED_BIAS = 40.0


@dataclass(frozen=True)
class HeadSettings:
    """Hyperparameters for training the head with mini-batch Adam.

    By default, each epoch randomly assigns rows to ``steps_per_epoch`` batches, so the batch size grows with the
    data and the number of Spark jobs is fixed. If ``batch_size`` is set, every batch except the last has that many
    rows, and the number of jobs grows with the data instead.
    """

    epochs: int = 2
    step_size: float = 0.2
    steps_per_epoch: int = 8
    seed: int = 0
    batch_size: int | None = None


@dataclass(frozen=True)
class TrainedHead:
    """A checkpoint of the head at an epoch boundary, with the optimiser state needed to resume training."""

    adam: AdamState
    epochs: int = 0

    @classmethod
    def start(cls, head: np.ndarray) -> "TrainedHead":
        return cls(AdamState.start(head.astype(np.float64)))

    @classmethod
    def from_record(cls, record: Record) -> "TrainedHead":
        arrays = [
            np.array(record[name])
            for name in ("parameters", "first_moment", "second_moment")
        ]
        return cls(AdamState(*arrays, record["steps"]), record["epochs"])

    @property
    def head(self) -> np.ndarray:
        return self.adam.parameters

    def to_record(self) -> Record:
        """Serialise the state to JSON-compatible values without losing double precision."""
        return {
            "epochs": self.epochs,
            **{
                name: np.asarray(value).tolist()
                for name, value in vars(self.adam).items()
            },
        }


def with_logits(
    df: DataFrame, head: np.ndarray, output_col: str = "logit"
) -> DataFrame:
    """Add the head's logit, which is null where ``vector`` is null."""
    with_head = df.withColumn("_head", array_literal(head.tolist(), "double"))
    return with_head.withColumn(
        output_col, linear_head("vector", "_head", len(head) - 1)
    ).drop("_head")


def compute_loss_gradient(train_df: DataFrame, head: np.ndarray) -> DataFrame:
    """Return the mean cross-entropy ``gradient`` (null for empty input) and ``n_rows`` per ``parameter_no``."""
    return _compute_mean_gradient(train_df, head).select(
        posexplode("gradient").alias("parameter_no", "gradient"), "n_rows"
    )


def train_epoch(
    train_df: DataFrame, id_col: str, state: TrainedHead, settings: HeadSettings
) -> TrainedHead:
    """Train for one more epoch, running one Spark job per step. Empty batches are skipped."""
    adam = state.adam
    for batch_df in _iter_batches(train_df, id_col, state.epochs, settings):
        ((gradient, n_rows),) = _compute_mean_gradient(
            batch_df, adam.parameters
        ).collect()
        if n_rows:
            adam = adam.step(np.array(gradient), settings.step_size)
    return TrainedHead(adam, state.epochs + 1)


def train_head(
    train_df: DataFrame,
    id_col: str,
    head: np.ndarray,
    settings: HeadSettings,
    path: str,
    save_every: int = 1,
) -> list[TrainedHead]:
    """Train up to ``settings.epochs``, resuming from the checkpoint at ``path`` or else starting from ``head``.

    A checkpoint is saved every ``save_every`` epochs and after the last one. Returns the state after each
    epoch trained by this call.
    """
    spark = train_df.sparkSession
    state = load_head(spark, path) or TrainedHead.start(head)
    history = []
    while state.epochs < settings.epochs:
        state = train_epoch(train_df, id_col, state, settings)
        history.append(state)
        if state.epochs % save_every == 0 or state.epochs == settings.epochs:
            save_head(spark, state, path)
    return history


def fit_converged_head(train_df: DataFrame, width: int) -> np.ndarray:
    """Fit the head by minimising the unregularised mean cross-entropy with MLlib's L-BFGS solver."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return np.append(
            np.zeros(width),
            (
                0.0
                if min_label is None
                else math.copysign(_SATURATED_BIAS, min_label - 0.5)
            ),
        )
    estimator = LogisticRegression(
        regParam=0.0, maxIter=_MAX_SOLVER_ITERATIONS, tol=_SOLVER_TOLERANCE
    )
    model = estimator.fit(
        train_df.select(array_to_vector("vector").alias("features"), "label")
    )
    return np.append(model.coefficients.toArray(), model.intercept)


def compute_learning_curve(df: DataFrame, heads: Sequence[np.ndarray]) -> DataFrame:
    """Eagerly compute ``train_loss``, ``val_loss`` and ``val_accuracy`` per ``epoch`` in a single pass."""
    exploded_heads = posexplode(
        array_literal([head.tolist() for head in heads], "array<double>")
    ).alias("epoch", "head")
    train_logit, val_logit = (
        when(col("split") == split, col("logit")) for split in ("train", "val")
    )
    metrics_df = (
        df.select("split", "label", "vector", exploded_heads)
        .withColumn("logit", linear_head("vector", "head", len(heads[0]) - 1))
        .groupBy("epoch")
        .agg(
            bce_loss("label", train_logit).alias("train_loss"),
            bce_loss("label", val_logit).alias("val_loss"),
            logit_accuracy("label", val_logit).alias("val_accuracy"),
        )
    )
    metrics_by_epoch = {row.epoch: row.asDict() for row in metrics_df.collect()}
    curve = [
        metrics_by_epoch.get(epoch, {"epoch": epoch}) for epoch in range(len(heads))
    ]
    return create_local_dataframe(
        df.sparkSession,
        curve,
        "epoch int, train_loss double, val_loss double, val_accuracy double",
    )


def save_head(spark: SparkSession, state: TrainedHead, path: str) -> None:
    """Publish the head and its optimiser state as the latest version at ``path``."""
    publish_version(spark, path, lambda _: state.to_record())


def load_head(spark: SparkSession, path: str) -> TrainedHead | None:
    """Load the latest head checkpoint from ``path``, or return None if there is none."""
    version = find_latest_version(spark, path)
    return TrainedHead.from_record(version.record) if version else None


def _compute_mean_gradient(train_df: DataFrame, head: np.ndarray) -> DataFrame:
    """Aggregate the mean gradient and row count into a single row.

    Spark runs one task per input partition and merges the partial sums, so vectors never leave the JVM.
    The head is not inlined into the generated code, which lets all steps reuse one compiled plan.
    """
    with_head = train_df.select(
        "vector",
        "label",
        prevent_inlining(array_literal(head.tolist(), "double")).alias("head"),
    )
    error = sigmoid(linear_head("vector", "head", len(head) - 1)) - col("label")
    sum_exprs = [
        *(f"sum(error * vector[{i}])" for i in range(len(head) - 1)),
        "sum(error)",
    ]
    means_sql = ", ".join(
        f"{sum_expr} / greatest(count(*), 1)" for sum_expr in sum_exprs
    )
    return with_head.withColumn("error", error).selectExpr(
        f"array({means_sql}) AS gradient", "count(*) AS n_rows"
    )


def _iter_batches(
    train_df: DataFrame, id_col: str, epoch: int, settings: HeadSettings
) -> Iterator[DataFrame]:
    """Yield an epoch's mini-batches. Rows are cached in batch order so each scan can prune other batches' blocks."""
    row_hash = seeded_hash(id_col, settings.seed, epoch)
    n_steps = settings.steps_per_epoch
    if settings.batch_size:
        n_steps = math.ceil(train_df.count() / settings.batch_size)
        shuffled_df = with_positions(
            train_df.select(id_col, "vector", "label"),
            build_hash_sort_key(train_df.sparkSession, row_hash, id_col),
        )
        batched_df = shuffled_df.withColumn(
            "batch_no", integer_divide(col("position"), settings.batch_size)
        )
    else:
        batched_df = train_df.withColumn("batch_no", pmod(row_hash, lit(n_steps)))
    if n_steps == 1:
        yield train_df
        return
    with cached(
        batched_df.select("batch_no", "vector", "label").sortWithinPartitions(
            "batch_no"
        )
    ) as cached_df:
        for step in range(n_steps):
            yield cached_df.where(col("batch_no") == step)
