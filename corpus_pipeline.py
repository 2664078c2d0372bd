"""Corpus preprocessing pipeline: language filtering, toxicity filtering, near-deduplication and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. All stages but the last filter the rows of ``docs`` and leave its columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from twofold.llm.bpe import TokenizerFile, resolve_tokenizer_path
from twofold.llm.corpus import read_corpus_table
from twofold.llm.language_id import fit_language_id
from twofold.llm.minhash import drop_near_duplicates
from twofold.llm.packing import pack_documents
from twofold.llm.queries import BYTE_PAIR_FILE, END_ID
from twofold.llm.text import filter_in_parallel
from twofold.llm.toxicity import fit_toxicity
from twofold.sources.workspace import materialize

# Spark's default allows Arrow batches of up to 64 MB, and each task holds several copies of a batch off-heap.
MAX_ARROW_BATCH = "8m"

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and keep the documents it classifies with confidence.

    Null texts and texts with no letters are dropped. Documents with a null ``lang`` are classified like any other.
    """
    _bound_arrow_batches(spark)
    return filter_in_parallel(
        docs, fit_language_id(docs).verdict(spark, "text")["accepted"], "doc_id"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours. Keep all rows if no label is toxic."""
    _bound_arrow_batches(spark)
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_in_parallel(
        docs, model.verdict(spark, "text")["predicted"] == 0, "doc_id"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per connected component of near duplicates (five-word shingle Jaccard similarity >= 0.8)."""
    _bound_arrow_batches(spark)
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences. Return one row per segment, with its token ids."""
    _bound_arrow_batches(spark)
    tokenizer = TokenizerFile.read(
        spark, resolve_tokenizer_path(BYTE_PAIR_FILE), special_as_text=True
    )
    return pack_documents(docs, tokenizer, END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _bound_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured. The limit must stay set, as stages are evaluated lazily."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, MAX_ARROW_BATCH)
