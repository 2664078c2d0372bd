"""Tokenize and encode the corpus of review sentences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from twofold.cluster import repartition_small_scan
from twofold.functions.classification import is_labelled
from twofold.functions.sequences import (
    N_SPECIAL_TOKENS,
    attention_mask,
    build_padded_sequence,
)
from twofold.functions.text import words
from twofold.jobs.scoring import write_encoded
from twofold.models.checkpoints import CheckpointStore
from twofold.models.vocabulary import CLS_TOKEN, SEP_TOKEN, Vocabulary
from twofold.operators.sampling import assign_batches
from twofold.operators.text_encoding import (
    SequenceLengths,
    count_token,
    encode_text,
    build_length_report,
    stack_batches,
)
from twofold.sources.catalog import load_table
from twofold.sources.workspace import new_workspace_path

BASE_CHECKPOINT = "base"
SEQUENCE_LENGTHS = SequenceLengths()


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review sentences, repartitioning a small scan so that text processing uses all cores."""
    return repartition_small_scan(
        load_table(spark, data_dir, "review_sentences"), "sentence_id"
    )


def sentence_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sentence into normalised, lowercase words and punctuation marks."""
    words_df = load_corpus(spark, data_dir).select(
        "sentence_id", words("sentence").alias("words")
    )
    return words_df.withColumn("n_words", size("words"))


def sentence_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sentence into subwords using the base vocabulary, without truncation."""
    vocabulary = _load_base_vocabulary(spark, data_dir)
    tokenized = load_corpus(spark, data_dir).withColumn(
        "tokens", vocabulary.tokenize(spark, "sentence")
    )
    n_unknown = count_token("tokens", vocabulary.unk_token)
    return tokenized.select(
        "sentence_id",
        "tokens",
        size("tokens").alias("n_tokens"),
        n_unknown.alias("n_unknown"),
    )


def sentence_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as fixed-length token ids and attention masks, partitioned by split."""
    corpus = load_corpus(spark, data_dir)
    vocabulary = _load_base_vocabulary(spark, data_dir)
    return write_encoded(
        corpus,
        vocabulary,
        SEQUENCE_LENGTHS.by_split(),
        new_workspace_path(spark, "encoded"),
    )


def sentence_encode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode whole words with the base vocabulary: truncate, add special tokens, pad and map to token ids."""
    vocabulary = _load_base_vocabulary(spark, data_dir)
    maxlen = SEQUENCE_LENGTHS.by_split()
    return (
        load_corpus(spark, data_dir)
        .withColumn("words", words("sentence"))
        .withColumn(
            "tokens",
            build_padded_sequence(
                "words", maxlen, CLS_TOKEN, SEP_TOKEN, vocabulary.pad_token
            ),
        )
        .select(
            "sentence_id",
            "tokens",
            vocabulary.tokens_to_ids(spark, "tokens").alias("input_ids"),
            attention_mask("words", maxlen).alias("attention_mask"),
            (size("words") > maxlen - N_SPECIAL_TOKENS).alias("truncated"),
        )
    )


def sentence_encode_per_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the corpus for every supported checkpoint, each with its own vocabulary and special tokens."""
    store = CheckpointStore(spark, data_dir)
    corpus = load_corpus(spark, data_dir)

    def encode_corpus(model_name: str) -> DataFrame:
        sequences = encode_text(
            corpus,
            "sentence",
            store.vocabulary(model_name),
            SEQUENCE_LENGTHS.by_split(),
        )
        return sequences.select("sentence_id", "input_ids", "attention_mask")

    return store.for_each_supported(encode_corpus)


def sentence_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncated sentences, dropped tokens, padding and unknown tokens at each split's sequence length."""
    vocabulary = _load_base_vocabulary(spark, data_dir)
    tokenized = load_corpus(spark, data_dir).select(
        "split", vocabulary.token_ids(spark, "sentence").alias("ids")
    )
    return build_length_report(
        tokenized,
        "ids",
        vocabulary.ids[vocabulary.unk_token],
        SEQUENCE_LENGTHS.by_split(),
        ["split"],
    )


def sentence_validation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the encoded validation sentences into model input batches, in file order."""
    val_df = load_table(spark, data_dir, "review_sentences").where(
        (col("split") == "val") & is_labelled()
    )
    vocabulary = _load_base_vocabulary(spark, data_dir)
    encoded = encode_text(
        assign_batches(val_df, "sentence_id"),
        "sentence",
        vocabulary,
        SEQUENCE_LENGTHS.val,
    )
    return stack_batches(encoded, "sentence_id").withColumnRenamed(
        "ids", "sentence_ids"
    )


def _load_base_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return CheckpointStore(spark, data_dir).vocabulary(BASE_CHECKPOINT)
