"""CLI commands for sentiment classifier training and scoring."""

from argparse import ArgumentParser, Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from twofold.cli.experiments import EXPERIMENT_OPTION
from twofold.jobs.finetuning import run_finetuning_on_files
from twofold.jobs.scoring import score_corpus
from twofold.jobs.sentiment import SentimentSettings, run_training_job
from twofold.models.checkpoints import StoredCheckpoint
from twofold.models.finetune import FinetuneSettings
from twofold.models.head import HeadSettings, TrainedHead
from twofold.models.supplied_transformer import ModelFiles
from twofold.models.text_model import TextModel
from twofold.operators.sampling import BATCH_SIZE
from twofold.operators.text_encoding import SequenceLengths
from twofold.sources.tables import get_current_version, find_latest_version

# Head training runs few steps, and each Adam update changes a weight by roughly the learning rate.
_MIN_HEAD_STEP_SIZE = 1e-3


def sentiment_train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a classification head on a frozen encoder using TSV files."""
    if options.step_size < _MIN_HEAD_STEP_SIZE:
        raise ValueError(
            f"a step size of {options.step_size} suits sentiment-finetune; it would barely move a head"
        )
    head_settings = HeadSettings(
        options.epochs,
        options.step_size,
        options.steps_per_epoch,
        batch_size=options.batch_size,
    )
    settings = SentimentSettings(
        _resolve_encoder(spark, options),
        _get_sequence_lengths(options),
        head_settings,
        options.val_batch_size,
    )
    return run_training_job(
        spark, settings, options.train_path, options.val_path, options.output
    ).orderBy("epoch")


def sentiment_finetune(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fine-tune all encoder and classification head weights using TSV files."""
    encoder_source = _resolve_encoder(spark, options)
    paths = (options.train_path, options.val_path, options.output)
    settings = FinetuneSettings(
        options.epochs,
        options.step_size,
        options.batch_size,
        options.workers,
        options.local_steps,
    )
    return run_finetuning_on_files(
        spark, encoder_source, *paths, _get_sequence_lengths(options), settings
    ).history.orderBy("epoch")


def sentiment_score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Classify the `sentence` column of a Parquet table."""
    sentences_df = spark.read.parquet(options.input)
    model = load_trained_model(spark, options)
    return (
        score_corpus(sentences_df, model, options.maxlen, options.output)
        .groupBy("prediction")
        .count()
    )


def load_trained_model(spark: SparkSession, options: Namespace) -> TextModel:
    """Load the selected encoder, replacing its head with the trained one if ``--head`` is set."""
    model = _resolve_encoder(spark, options).load(spark)
    if options.head:
        trained_head = TrainedHead.from_record(
            get_current_version(spark, options.head).record
        )
        model = replace(model, weights={**model.weights, "head": trained_head.head})
    return model


def encoder_options(job: ArgumentParser) -> None:
    encoder_group = job.add_mutually_exclusive_group(required=True)
    encoder_group.add_argument(
        "--checkpoint", nargs=2, metavar=("FOLDER", "NAME"), help="a stored checkpoint"
    )
    encoder_group.add_argument(
        "--exported",
        nargs=2,
        metavar=("TYPE", "FOLDER"),
        help="an ONNX graph and its tokenizer",
    )


def head_options(job: ArgumentParser) -> None:
    _add_training_options(job, HeadSettings())
    job.add_argument(
        "--steps-per-epoch",
        type=int,
        default=HeadSettings.steps_per_epoch,
        help="one Spark job each",
    )
    job.add_argument(
        "--batch-size",
        type=int,
        help="rows per training step, in place of a number of steps",
    )
    job.add_argument(
        "--val-batch-size",
        type=int,
        default=BATCH_SIZE,
        help="rows per validation batch",
    )


def finetuning_options(job: ArgumentParser) -> None:
    _add_training_options(job, FinetuneSettings())
    job.add_argument(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="rows per training and validation batch",
    )
    job.add_argument(
        "--workers",
        type=int,
        default=FinetuneSettings.workers,
        help="copies that train side by side",
    )
    job.add_argument(
        "--local-steps",
        type=int,
        default=FinetuneSettings.local_steps,
        help="steps until they combine",
    )


def scoring_options(job: ArgumentParser) -> None:
    job.add_argument("--input", required=True, help="Parquet files of sentences")
    job.add_argument(
        "--head", help="the folder `head` in the output of sentiment-train"
    )
    job.add_argument("--maxlen", type=int, default=SequenceLengths.val)


def _add_training_options(
    job: ArgumentParser, defaults: HeadSettings | FinetuneSettings
) -> None:
    job.add_argument(
        EXPERIMENT_OPTION,
        help="a YAML file of settings, which the other options override",
    )
    job.add_argument(
        "--train-path",
        required=True,
        help="headed tab-separated files, or a .parquet table of lines",
    )
    job.add_argument("--val-path", required=True, help="the same for validation")
    job.add_argument("--epochs", type=int, default=defaults.epochs)
    job.add_argument("--step-size", type=float, default=defaults.step_size)
    job.add_argument("--maxlen-train", type=int, default=SequenceLengths.train)
    job.add_argument("--maxlen-val", type=int, default=SequenceLengths.val)


def _resolve_encoder(
    spark: SparkSession, options: Namespace
) -> StoredCheckpoint | ModelFiles:
    """The folder may also be the ``model`` in the output of sentiment-finetune, whose newest version is then taken."""

    def resolve_latest_dir(model_dir: str) -> str:
        version = find_latest_version(spark, model_dir)
        return version.folder if version else model_dir

    if options.exported:
        model_type, model_dir = options.exported
        return ModelFiles.in_folder(spark, resolve_latest_dir(model_dir), model_type)
    model_dir, name = options.checkpoint
    return StoredCheckpoint(resolve_latest_dir(model_dir), name)


def _get_sequence_lengths(options: Namespace) -> SequenceLengths:
    return SequenceLengths(options.maxlen_train, options.maxlen_val)


COMMANDS = {
    sentiment_train: [encoder_options, head_options],
    sentiment_finetune: [encoder_options, finetuning_options],
    sentiment_score: [encoder_options, scoring_options],
}
