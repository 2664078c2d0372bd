"""Pretrained encoders stored as two tables, ``encoder_checkpoints`` and ``subword_vocab``."""

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from twofold.cluster import run_concurrently, create_local_dataframe
from twofold.limits import VOCABULARY_SIZE_LIMIT
from twofold.models.arrays import to_lists, to_matrix
from twofold.models.attention import AttentionNetwork
from twofold.models.text_model import SUPPORTED_MODEL_TYPES, TextModel
from twofold.models.vocabulary import Vocabulary
from twofold.sources.catalog import SCHEMAS, load_table, table_path


class CheckpointStore:
    """Reads encoder checkpoints from a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._checkpoints = load_table(spark, data_dir, "encoder_checkpoints")
        self._tokens = load_table(spark, data_dir, "subword_vocab")

    def listing(self) -> DataFrame:
        """Return each checkpoint's ``model_name`` and whether its model type is ``supported``."""
        is_supported = col("model_type").isin(*SUPPORTED_MODEL_TYPES)
        return self._checkpoints.select("model_name", is_supported.alias("supported"))

    def for_each_supported(self, build_fn: Callable[[str], DataFrame]) -> DataFrame:
        """Call ``build_fn`` concurrently with each supported checkpoint's name and union the results."""
        names = sorted(
            row.model_name for row in self.listing().where("supported").collect()
        )
        if not names:
            raise ValueError(
                f"no checkpoint has one of the model types {', '.join(SUPPORTED_MODEL_TYPES)}"
            )
        results = run_concurrently(
            self._checkpoints.sparkSession,
            [functools.partial(build_fn, name) for name in names],
        )
        named_dfs = [
            df.select(lit(name).alias("model_name"), "*")
            for name, df in zip(names, results)
        ]
        return functools.reduce(DataFrame.unionByName, named_dfs)

    def head(self, name: str) -> np.ndarray:
        """Load only a checkpoint's head, as its weights followed by its bias."""
        return np.append(*self._row(name, "head_weights", "head_bias"))

    def vocabulary(self, name: str) -> Vocabulary:
        """Load a checkpoint's vocabulary without reading any embeddings."""
        return _build_vocabulary(
            self._token_table(name, "token"), *self._row(name, "pad_token", "unk_token")
        )

    def load(self, name: str) -> TextModel:
        """Load a full checkpoint. Unsupported model types raise an error."""
        row = self._row(name, "*")
        tokens = self._token_table(name, "token", "embedding")
        weights = {
            "token_embeddings": to_matrix(tokens["embedding"], row.hidden_size),
            "position_embeddings": np.array(row.position_embeddings, np.float32),
            "head": np.array([*row.head_weights, row.head_bias], np.float32),
        }
        vocabulary = _build_vocabulary(tokens, row.pad_token, row.unk_token)
        return TextModel(
            row.model_type,
            vocabulary,
            AttentionNetwork(tokens["token_id"].to_numpy()),
            weights,
        )

    def _row(self, name: str, *columns: str) -> Row:
        row = (
            self._checkpoints.where(col("model_name") == name).select(*columns).first()
        )
        if row is None:
            raise ValueError(f"there is no checkpoint named {name!r}")
        return row

    def _token_table(self, name: str, *columns: str) -> pa.Table:
        tokens_df = self._tokens.where(col("model_name") == name).select(
            "token_id", *columns
        )
        tokens = tokens_df.limit(
            VOCABULARY_SIZE_LIMIT.of(tokens_df.sparkSession) + 1
        ).toArrow()
        VOCABULARY_SIZE_LIMIT.check(
            tokens_df.sparkSession, len(tokens), f"the vocabulary of {name!r}"
        )
        return tokens.sort_by("token_id")


@dataclass(frozen=True)
class StoredCheckpoint:
    """Reference to a named checkpoint in the ``CheckpointStore`` at ``folder``."""

    folder: str
    name: str

    def load(self, spark: SparkSession) -> TextModel:
        return CheckpointStore(spark, self.folder).load(self.name)

    def load_trainable(self, spark: SparkSession) -> TextModel:
        return self.load(spark)

    def save_tuned(
        self, spark: SparkSession, tuned_model: TextModel, output_dir: str
    ) -> None:
        save_checkpoint(spark, tuned_model, self.name, output_dir)


def save_checkpoint(
    spark: SparkSession, checkpoint: TextModel, name: str, output_dir: str
) -> None:
    """Write a model loaded from a ``CheckpointStore`` to a new directory, which can be read as a separate store."""
    vocabulary = checkpoint.tokenizer
    embeddings = checkpoint.weights["token_embeddings"]
    checkpoint_row = {
        "model_name": name,
        "model_type": checkpoint.model_type,
        "hidden_size": embeddings.shape[1],
        "pad_token": vocabulary.pad_token,
        "unk_token": vocabulary.unk_token,
        "position_embeddings": checkpoint.weights["position_embeddings"].tolist(),
        "head_weights": checkpoint.head[:-1].tolist(),
        "head_bias": float(checkpoint.head[-1]),
    }
    tokens = {
        "token_id": checkpoint.network.token_ids,
        "model_name": pa.repeat(name, len(embeddings)),
        "token": sorted(vocabulary.ids, key=vocabulary.ids.get),
        "embedding": to_lists(embeddings.astype(np.float32)),
    }
    tables = {
        "encoder_checkpoints": create_local_dataframe(
            spark, [checkpoint_row], SCHEMAS["encoder_checkpoints"]
        ),
        "subword_vocab": spark.createDataFrame(pa.table(tokens)),
    }
    for table_name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(output_dir, table_name))


def _build_vocabulary(tokens: pa.Table, pad_token: str, unk_token: str) -> Vocabulary:
    return Vocabulary(
        dict(zip(tokens["token"].to_pylist(), tokens["token_id"].to_pylist())),
        pad_token,
        unk_token,
    )
