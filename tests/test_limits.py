import pytest

from twofold.cluster import BroadcastModel
from twofold.limits import CATEGORY_LIMIT, MODEL_SIZE_LIMIT, VOCABULARY_SIZE_LIMIT
from twofold.models.checkpoints import CheckpointStore
from twofold.operators.encoding import fit_categories


@pytest.mark.parametrize(
    "limit, work",
    [
        (CATEGORY_LIMIT, lambda spark, _: fit_categories(spark.range(11), ["id"])),
        (
            VOCABULARY_SIZE_LIMIT,
            lambda spark, data_dir: CheckpointStore(spark, data_dir).vocabulary("base"),
        ),
        (MODEL_SIZE_LIMIT, lambda spark, _: BroadcastModel(spark, bytes(11))),
    ],
    ids=["categories", "tokens", "bytes"],
)
def test_limit_error_names_the_config_key_to_increase(
    spark, small_dir, session_settings, limit, work
):
    session_settings({limit.setting: "10"})
    with pytest.raises(
        ValueError, match=f"more than 10 {limit.unit}; raise {limit.setting}"
    ):
        work(spark, small_dir)
    session_settings({limit.setting: "100000"})
    assert work(spark, small_dir)
