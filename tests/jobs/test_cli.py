import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support.results import collect_sorted_tuples
from tests.support.tiny_models import (
    TOKENS,
    build_attention_model,
    make_reviews,
    build_embedding_sum_graph,
)
from twofold.cli import build_parser, main
from twofold.cli.experiments import expand_experiment_args
from twofold.sources.catalog import table_path
from twofold.sources.tables import read_table
from twofold.streaming.loading import observation_table


def write_landing_files(data_dir, table, landing_dir):
    landing_dir.mkdir()
    raw_lines = pq.read_table(table_path(data_dir, table)).to_pandas()
    for file_name, lines in raw_lines.sort_values("line_no").groupby("file_name"):
        (landing_dir / file_name).write_bytes("".join(lines.line + "\n").encode())
    return landing_dir


def run_cli(job, **options):
    argv = [job]
    for name, value in options.items():
        argv += [
            f"--{name.replace('_', '-')}",
            *(value if isinstance(value, list) else [value]),
        ]
    main([str(arg) for arg in argv])


def test_csv_profile_matches_pandas(spark, small_dir, tmp_path):
    weather_pdf = (
        pq.read_table(table_path(small_dir, "weather_obs"))
        .to_pandas()
        .drop(columns="obs_id")
    )
    weather_pdf.to_csv(tmp_path / "weather.csv", index=False, na_rep="NA")
    run_cli("rain-profile", data_path=tmp_path / "weather.csv", output=tmp_path / "job")

    def read_report(name):
        return read_table(spark, f"{tmp_path}/job/{name}").toPandas()

    assert (
        read_report("missing_values").set_index("column_name").total.to_dict()
        == weather_pdf.isna().sum().to_dict()
    )
    medians = read_report("summary").set_index("column_name").q50.to_dict()
    assert medians == pytest.approx(weather_pdf.median(numeric_only=True).to_dict())
    assert list(read_report("locations").sort_values("ordinal").location) == list(
        weather_pdf.location.unique()
    )
    assert list(read_report("first_rows").sort_values("row_no").obs_date) == list(
        weather_pdf.obs_date[:1000]
    )
    assert (
        read_report("histograms").groupby("column_name").n_values.sum().rainfall
        == weather_pdf.rainfall.count()
    )


def test_rain_training_and_scoring_end_to_end(spark, small_dir, tmp_path, capsys):
    landing_dir = write_landing_files(
        small_dir, "weather_csv_lines", tmp_path / "landed"
    )
    run_cli(
        "rain-train",
        data_path=landing_dir,
        output=tmp_path / "job",
        num_trees=5,
        max_depth=2,
    )
    assert "roc_auc" in capsys.readouterr().out
    feed_path = table_path(small_dir, "weather_feed")
    run_cli(
        "rain-score",
        input=feed_path,
        model=tmp_path / "job/model",
        output=tmp_path / "forecasts",
    )
    batch_df = read_table(spark, f"{tmp_path}/forecasts")
    assert (
        0
        < batch_df.where("scorable").count()
        < batch_df.count()
        == spark.read.parquet(feed_path).count()
    )

    spark.read.parquet(feed_path).write.parquet(f"{tmp_path}/feed")
    run_cli(
        "stream-rain-score",
        input=tmp_path / "feed",
        model=tmp_path / "job/model",
        output=tmp_path / "live",
        once=[],
    )
    streamed_df = observation_table(f"{tmp_path}/live/table").read(spark)
    assert streamed_df.count() == batch_df.select("obs_id").distinct().count()
    assert set(collect_sorted_tuples(streamed_df)) <= set(
        collect_sorted_tuples(batch_df.select(streamed_df.columns))
    )


@pytest.mark.parametrize("job", ["sentiment-train", "sentiment-finetune"])
def test_sentiment_training_from_files_improves_accuracy(
    spark, small_dir, tmp_path, job
):
    landing_dir = write_landing_files(
        small_dir, "sentence_tsv_lines", tmp_path / "landed"
    )
    checkpoint = [small_dir, "base"]
    paths = {
        "train_path": landing_dir / "train-*",
        "val_path": landing_dir / "dev-*",
        "output": tmp_path / "job",
    }
    run_cli(job, checkpoint=checkpoint, step_size=0.05, **paths)
    if job == "sentiment-train":
        trained_options = {"head": tmp_path / "job/head"}
    else:
        trained_options = {"checkpoint": [tmp_path / "job/model", "base"]}

    def compute_accuracy(**options):
        sentences_path = table_path(small_dir, "review_sentences")
        run_cli(
            "sentiment-score",
            input=sentences_path,
            output=tmp_path / "scores",
            **{"checkpoint": checkpoint, **options},
        )
        return (
            read_table(spark, f"{tmp_path}/scores")
            .selectExpr("avg(int(label = prediction))")
            .first()[0]
        )

    assert compute_accuracy(**trained_options) > compute_accuracy() + 0.1


def test_experiment_config_trains_head_on_headless_exported_encoder(spark, tmp_path):
    export_dir = tmp_path / "exported"
    config_path = tmp_path / "experiment.yaml"
    export_dir.mkdir()
    (export_dir / "encoder.onnx").write_bytes(build_embedding_sum_graph())
    (export_dir / "vocab.txt").write_text("\n".join(TOKENS))
    np.savez(
        export_dir / "weights.npz",
        token_embeddings=build_attention_model().weights["token_embeddings"],
    )
    config_path.write_text(
        f"model_type: bert\nmodel_name_or_path: {export_dir}\nnum_threads: 1\nlr: 5e-1\nnum_eps: 9"
    )
    make_reviews(spark, 300).toPandas().to_csv(
        tmp_path / "reviews.tsv", sep="\t", index=False
    )
    paths = {
        "train_path": tmp_path / "reviews.tsv",
        "val_path": tmp_path / "reviews.tsv",
        "output": tmp_path / "job",
    }

    run_cli("sentiment-train", epochs=2, config_file=config_path, **paths)
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/job/history").select("epoch", "best_accuracy")
    )[-1] == (1, 1.0)
    with pytest.raises(FileNotFoundError, match="no tokenizer"):
        run_cli(
            "sentiment-train",
            config_file=config_path,
            exported=["bert", tmp_path],
            **paths,
        )
    config_path.write_text("learning_rate: 1")
    with pytest.raises(ValueError, match="learning_rate"):
        run_cli("sentiment-train", config_file=config_path, **paths)


def test_args_file_can_reference_experiment_config_and_override_encoder(tmp_path):
    config_path = tmp_path / "experiment.yaml"
    args_path = tmp_path / "arguments.txt"
    config_path.write_text(
        "model_type: bert\nmodel_name_or_path: exported\nlr: 3e-5\nbatch_size: 8"
    )
    argv = "sentiment-finetune --checkpoint data base --train-path a --val-path b --output c --config-file".split()
    args_path.write_text("\n".join([*argv, str(config_path)]))
    options = build_parser().parse_args(
        expand_experiment_args([f"@{args_path}", "--batch-size", "16"])
    )
    assert (options.checkpoint, options.exported) == (["data", "base"], None)
    assert (options.step_size, options.batch_size) == (3e-5, 16)


def test_restarted_stream_processes_only_new_files(spark, small_dir, tmp_path):
    sentences_df = spark.read.parquet(table_path(small_dir, "review_sentences"))
    landing_dir = tmp_path / "landing"
    for split in ("train", "val"):
        sentences_df.where(sentences_df.split == split).repartition(2).write.parquet(
            f"{landing_dir}/{split}"
        )
        options = {
            "input": landing_dir,
            "output": tmp_path / "live",
            "max_files": 1,
            "once": [],
        }
        run_cli("stream-sentiment-score", checkpoint=[small_dir, "base"], **options)
    scored_df = spark.read.parquet(f"{tmp_path}/live/table")
    assert collect_sorted_tuples(
        scored_df.select("sentence_id")
    ) == collect_sorted_tuples(sentences_df.select("sentence_id"))
    assert (tmp_path / "live/progress/commits/3").exists()
