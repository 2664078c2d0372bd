"""Run, validate and train the stored encoders on the review sentences."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    posexplode,
    row_number,
    when,
)

from twofold.cluster import create_local_dataframe
from twofold.functions.classification import bce_loss, is_labelled, logit_accuracy
from twofold.jobs.finetuning import HISTORY_SCHEMA, run_finetuning
from twofold.jobs.scoring import score_corpus
from twofold.jobs.sentiment import SentimentSettings, run_training_job
from twofold.models.checkpoints import CheckpointStore, StoredCheckpoint
from twofold.models.finetune import FinetuneSettings
from twofold.models.head import HeadSettings, train_head, with_logits
from twofold.models.text_model import TextModel
from twofold.operators.sampling import preview_samples
from twofold.operators.validation import batched_evaluation
from twofold.plans.sentences import BASE_CHECKPOINT, SEQUENCE_LENGTHS, load_corpus
from twofold.sources.catalog import load_table, table_path
from twofold.sources.tables import read_split, write_splits, write_table
from twofold.sources.workspace import new_workspace_path

# The stored encoders have a single attention layer with slowly changing gradients, so they tolerate many local steps.
FINETUNE_SETTINGS = FinetuneSettings(local_steps=128)


def sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base encoder's embedding of each sentence, and return one row per sentence and dimension."""
    checkpoint = _load_base_checkpoint(spark, data_dir)
    vectors = checkpoint.embed(
        checkpoint.encode(load_corpus(spark, data_dir), SEQUENCE_LENGTHS.by_split())
    )
    stored_df = write_table(
        vectors.select("sentence_id", "split", "label", "vector"),
        new_workspace_path(spark, "vectors"),
    )
    return stored_df.select(
        "sentence_id", posexplode("vector").alias("dimension", "value")
    )


def sentiment_score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base checkpoint's logit, probability and predicted class for every sentence."""
    corpus = load_corpus(spark, data_dir)
    checkpoint = _load_base_checkpoint(spark, data_dir)
    return score_corpus(
        corpus.drop("label"),
        checkpoint,
        SEQUENCE_LENGTHS.by_split(),
        new_workspace_path(spark, "predictions"),
    )


def sentiment_preview_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and score the first two examples of each split as a sanity check of the data and model."""
    checkpoint = _load_base_checkpoint(spark, data_dir)
    samples = preview_samples(
        load_table(spark, data_dir, "review_sentences"), "sentence_id"
    )
    scored = checkpoint.score(checkpoint.encode(samples, SEQUENCE_LENGTHS.by_split()))
    example_cols = ["sentence_id", "sentence", "label", "input_ids", "attention_mask"]
    return scored.select("split", "sample_no", *example_cols, "logit")


def sentiment_validate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for every stored checkpoint. Metrics are null for unsupported model types."""
    store = CheckpointStore(spark, data_dir)
    val_df = load_corpus(spark, data_dir).where((col("split") == "val") & is_labelled())

    def score_validation_set(model_name: str) -> DataFrame:
        checkpoint = store.load(model_name)
        return checkpoint.score(
            checkpoint.encode(val_df, SEQUENCE_LENGTHS.by_split())
        ).select("sentence_id", "label", "logit")

    logits = write_table(
        store.for_each_supported(score_validation_set),
        new_workspace_path(spark, "logits"),
    )
    metrics = batched_evaluation(
        logits, "label", "logit", "sentence_id", ["model_name"]
    ).drop("accuracy_key")
    counts = {
        name: coalesce(name, when(col("supported"), 0))
        for name in ("n_rows", "n_batches")
    }
    return store.listing().join(metrics, "model_name", "left").withColumns(counts)


def sentiment_compare_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a head on each supported encoder with the same settings, and flag the best one."""
    store = CheckpointStore(spark, data_dir)
    output_dir = new_workspace_path(spark, "encoder-comparison")
    labelled = load_corpus(spark, data_dir).where(
        col("split").isin("train", "val") & is_labelled()
    )

    def train_and_evaluate(model_name: str) -> DataFrame:
        checkpoint = store.load(model_name)
        model_dir = f"{output_dir}/model-{quote(model_name, safe='')}"
        encoded = checkpoint.encode(labelled, SEQUENCE_LENGTHS.by_split())
        embedded = checkpoint.embed(encoded).select(
            "sentence_id", "split", "label", "vector"
        )
        vectors = write_splits(embedded, f"{model_dir}/vectors")
        train_df = read_split(spark, f"{model_dir}/vectors", "train")
        *_, last_epoch = train_head(
            train_df,
            "sentence_id",
            checkpoint.head,
            HeadSettings(),
            f"{model_dir}/head",
        )
        logits = with_logits(
            with_logits(vectors, checkpoint.head, "start_logit"), last_epoch.head
        )
        val_label = when(col("split") == "val", col("label"))
        return logits.agg(
            count_if(col("split") == "train").alias("train_rows"),
            count(val_label).alias("val_rows"),
            bce_loss(val_label, "start_logit").alias("start_val_loss"),
            bce_loss(val_label, "logit").alias("val_loss"),
            logit_accuracy(val_label, "logit").alias("val_accuracy"),
        )

    rank = row_number().over(Window.orderBy(desc("val_accuracy"), "model_name"))
    return store.for_each_supported(train_and_evaluate).withColumn("best", rank == 1)


def sentiment_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment training job end to end on the raw TSV lines, and return its per-epoch history."""
    lines_path = table_path(data_dir, "sentence_tsv_lines")
    settings = SentimentSettings(StoredCheckpoint(data_dir, BASE_CHECKPOINT))
    return run_training_job(
        spark,
        settings,
        lines_path,
        lines_path,
        new_workspace_path(spark, "sentiment-training"),
    )


def sentiment_finetune_all_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the base encoder and its head together, and save them as a new checkpoint."""
    source = StoredCheckpoint(data_dir, BASE_CHECKPOINT)
    corpus = load_corpus(spark, data_dir)
    result = run_finetuning(
        source,
        corpus,
        "sentence_id",
        new_workspace_path(spark, "finetuning"),
        SEQUENCE_LENGTHS,
        FINETUNE_SETTINGS,
    )
    initial_embeddings = result.start_weights["token_embeddings"]

    def count_changed_tokens(epoch: int) -> int:
        return int(
            (result.weights(epoch)["token_embeddings"] != initial_embeddings)
            .any(axis=1)
            .sum()
        )

    history = [
        {**stage.record, "changed_tokens": count_changed_tokens(epoch)}
        for epoch, stage in enumerate(result.epochs)
    ]
    return create_local_dataframe(
        spark, history, f"{HISTORY_SCHEMA}, changed_tokens bigint"
    )


def _load_base_checkpoint(spark: SparkSession, data_dir: str) -> TextModel:
    return CheckpointStore(spark, data_dir).load(BASE_CHECKPOINT)
