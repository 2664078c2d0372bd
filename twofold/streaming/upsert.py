"""A keyed Parquet table that supports streaming upserts."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twofold.operators.versions import get_latest_versions
from twofold.sources.tables import (
    Version,
    find_latest_version,
    get_version,
    read_version,
    write_table,
)

_LAYER_COLUMN = "_layer"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per ``key``: the greatest by ``order``, with ties going to the last write.

    Rewriting the table for each micro-batch would cost time proportional to its size. Instead, an upsert
    appends a layer containing only its own rows, and reads deduplicate across layers. Whenever ``fan_in``
    layers accumulate at one level, they are compacted into one layer at the next level. Both the layer
    count and the write amplification therefore grow logarithmically with the number of upserts.
    """

    path: str
    key: Sequence[str]
    order: Sequence[str] = ()
    fan_in: int = 8

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows. Repeating the last upsert, as a restarted stream may do, is idempotent for readers."""
        spark = df.sparkSession
        level, layers = 0, self._layers(spark)
        while (
            len(layers) >= self.fan_in - 1
            and layers[self.fan_in - 2].record["level"] == level
        ):
            level += 1
            layers_to_compact, layers = (
                layers[: self.fan_in - 1],
                layers[self.fan_in - 1 :],
            )
            df = self._resolve(
                [df, *(read_version(spark, layer) for layer in layers_to_compact)]
            )
        write_table(
            df, self.path, level=level, below=[layer.number for layer in layers]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key. Filters on the key are pushed down to each layer's scan."""
        layers = self._layers(spark)
        if not layers:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return self._resolve([read_version(spark, layer) for layer in layers])

    def _layers(self, spark: SparkSession) -> list[Version]:
        """Return the versions that make up the table, newest first."""
        latest = find_latest_version(spark, self.path)
        return (
            [
                latest,
                *(
                    get_version(spark, self.path, number)
                    for number in latest.record["below"]
                ),
            ]
            if latest
            else []
        )

    def _resolve(self, dfs_newest_first: Sequence[DataFrame]) -> DataFrame:
        layer_dfs = [
            df.withColumn(_LAYER_COLUMN, lit(-index))
            for index, df in enumerate(dfs_newest_first)
        ]
        union_df = functools.reduce(DataFrame.unionByName, layer_dfs)
        return get_latest_versions(
            union_df, self.key, [*self.order, _LAYER_COLUMN]
        ).drop(_LAYER_COLUMN)
