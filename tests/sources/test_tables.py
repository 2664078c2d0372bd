from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.support.results import collect_sorted_tuples
from twofold.cluster import BroadcastModel
from twofold.sources.files import Files
from twofold.sources.files import Files
from twofold.sources.tables import (
    get_current_version,
    publish_version,
    read_split,
    read_table,
    write_splits,
    write_table,
)
from twofold.sources.workspace import new_workspace_path, get_checkpoint_dir


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    original_df = write_table(spark.range(3), str(tmp_path), source="first")
    write_table(
        original_df.select((col("id") + 10).alias("shifted")),
        str(tmp_path),
        source="second",
    )
    assert collect_sorted_tuples(read_table(spark, str(tmp_path))) == [
        (10,),
        (11,),
        (12,),
    ]
    assert get_current_version(spark, str(tmp_path)).record["source"] == "second"
    assert original_df.count() == 3


def test_interrupted_write_is_not_visible_to_readers(spark, tmp_path):
    def write_then_fail(path):
        spark.range(100).write.parquet(path)
        raise InterruptedError

    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))
    write_table(spark.range(3), str(tmp_path))
    with pytest.raises(InterruptedError):
        publish_version(spark, str(tmp_path), write_then_fail)
    assert read_table(spark, str(tmp_path)).count() == 3
    assert write_table(spark.range(5), str(tmp_path)).count() == 5


def test_split_names_round_trip_and_read_split_prunes_partitions(
    spark, frame, tmp_path
):
    rows = list(
        enumerate(["train", "val", "", "007", "a/b", "Train", "other", "x" * 300, None])
    )
    assert (
        collect_sorted_tuples(
            write_splits(frame(rows, "id int, split string"), str(tmp_path))
        )
        == rows
    )
    assert collect_sorted_tuples(read_split(spark, str(tmp_path), "")) == [(2, "")]
    for file in tmp_path.glob("*/*=val/*.parquet"):
        file.write_text("corrupted for the test")
    assert collect_sorted_tuples(read_split(spark, str(tmp_path), "train")) == [
        (0, "train")
    ]


def test_empty_table_preserves_schema(frame, tmp_path):
    written_df = write_splits(frame([], "id int, split string"), str(tmp_path))
    assert (written_df.dtypes, written_df.count()) == (
        [("id", "int"), ("split", "string")],
        0,
    )


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_workspace_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_workspace_path(spark, "job") != new_workspace_path(spark, "job")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_size_limits_are_enforced_before_read_and_broadcast(spark, tmp_path):
    fs = Files(spark)
    path = str(tmp_path / "model")
    content = bytes(range(256)) * 4
    fs.write_bytes(path, content)
    assert fs.read_bytes(path) == content
    with pytest.raises(ValueError, match="1,024 bytes"):
        fs.read_bytes(path, max_bytes=1000)
    with pytest.raises(ValueError, match="exceeds"):
        BroadcastModel(spark, content, max_bytes=1000)


def test_directory_listing_handles_special_characters(spark, tmp_path):
    assert (
        Files(spark).names(str(tmp_path))
        == Files(spark).names(f"{tmp_path}/absent")
        == []
    )
    names = ["100% a, b", "two\nlines", "v000001"]
    for name in names:
        (tmp_path / name).mkdir()
    assert Files(spark).names(str(tmp_path)) == names
