"""Size limits for collected and broadcast data. A job that exceeds one fails; data is never truncated.

Each limit is a Spark session config, so any job can increase it, for example with ``spark-submit --conf``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int
    unit: str

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))

    def check(self, spark: SparkSession, size: int, description: str) -> None:
        limit = self.of(spark)
        if size > limit:
            raise ValueError(
                f"{description}: more than {limit:,} {self.unit}; raise {self.setting} if that is intended"
            )


# Each category adds an element to every encoded row, and a higher-cardinality column is unlikely to be categorical.
CATEGORY_LIMIT = Limit("spark.twofold.maxCategories", 100_000, "categories")
# Several times the size of the largest published vocabularies.
VOCABULARY_SIZE_LIMIT = Limit("spark.twofold.maxVocabularyTokens", 2_000_000, "tokens")
MODEL_SIZE_LIMIT = Limit("spark.twofold.maxModelBytes", 2 << 30, "bytes")
