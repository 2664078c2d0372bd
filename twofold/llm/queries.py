"""Queries that run each operator on a full table in a corpus directory with the project's standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_extract, sha2, size

from twofold.llm.bpe import TokenizerFile, resolve_tokenizer_path
from twofold.llm.corpus import read_corpus_table
from twofold.llm.embedding_dedup import near_duplicate_vectors
from twofold.llm.kneser_ney import fit_language_model
from twofold.llm.language_id import fit_language_id
from twofold.llm.minhash import MinHashSettings, find_near_duplicates
from twofold.llm.packing import pack_documents
from twofold.llm.token_counts import length_histogram, token_lengths
from twofold.llm.toxicity import fit_toxicity
from twofold.llm.unigram import UnigramModel, encode_pieces
from twofold.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    match_longest_rule,
    url_host,
    url_path,
)
from twofold.llm.url_templates import fit_template_tree

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_ID = 1
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 6 of 7 folds and with an add-one unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=7)
    model = fit_language_model(docs.where(~is_held_out))
    train_tokens = lit(model.summary.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as piece ids and check whether decoding reproduces the original text."""
    model = UnigramModel.read(spark, resolve_tokenizer_path(PIECE_FILE))
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), model, decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_pieces"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a quarter of the documents out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    predictions = fit_language_id(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "familiarity",
        "accepted",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity >= 0.8 and mark the first of each cluster as kept."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        MinHashSettings(shingle_words=2),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the totals retained when truncating to each length."""
    tokenizer = TokenizerFile.read(spark, resolve_tokenizer_path(BYTE_PAIR_FILE))
    return length_histogram(
        token_lengths(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    ).table


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece's position and token id checksum."""
    tokenizer = TokenizerFile.read(spark, resolve_tokenizer_path(BYTE_PAIR_FILE))
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity from its nearest labelled neighbours, holding out a third of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=3)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "evidence"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95 and mark the first of each cluster as kept."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page by the URL rules, falling back to its host's path templates when no rule matches.

    For training, a page that matches a rule takes its label from that rule. Any other page whose path ends with the
    id of a labelled document is labelled bad if that document is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_unwanted = ((col("toxic") == 1) | (col("quality") == 0)).alias("unwanted")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", is_unwanted)
    doc_id = regexp_extract(url_path("url"), r"/([0-9]+)(/|\.html)?$", 1).try_cast(
        "bigint"
    )
    is_blocked = (
        match_longest_rule(url_host("url"), url_path("url"), URL_RULES)["verdict"]
        == BLOCK
    )
    labelled_df = pages.withColumn("doc_id", doc_id).join(labels, "doc_id", "left")
    return fit_template_tree(
        labelled_df.withColumn("bad", coalesce(is_blocked, "unwanted"))
    ).judge(pages, URL_RULES)


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in the given fold out of ``of`` folds. Assignment depends only on ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % of == fold
