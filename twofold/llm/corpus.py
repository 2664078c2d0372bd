"""Read tables from a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from twofold.sources.catalog import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following Parquet tables.

    - ``documents``: ``doc_id``, ``text`` and its language ``lang``.
    - ``labels``: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``, for a subset of documents.
    - ``embeddings``: ``vec_id`` and ``embedding``.
    - ``pages``: ``page_id`` and ``url``.
    """
    return spark.read.parquet(table_path(data_dir, name))
