"""Schemas and loaders for the input tables of the rain and sentiment jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Column names and types of a daily weather observation, in source file order.
_OBSERVATION_TYPES = {
    "obs_date": StringType(),
    "location": StringType(),
    "min_temp": DoubleType(),
    "max_temp": DoubleType(),
    "rainfall": DoubleType(),
    "evaporation": DoubleType(),
    "sunshine": DoubleType(),
    "wind_gust_dir": StringType(),
    "wind_gust_speed": DoubleType(),
    "wind_dir_9am": StringType(),
    "wind_dir_3pm": StringType(),
    "wind_speed_9am": DoubleType(),
    "wind_speed_3pm": DoubleType(),
    "humidity_9am": DoubleType(),
    "humidity_3pm": DoubleType(),
    "pressure_9am": DoubleType(),
    "pressure_3pm": DoubleType(),
    "cloud_9am": DoubleType(),
    "cloud_3pm": DoubleType(),
    "temp_9am": DoubleType(),
    "temp_3pm": DoubleType(),
    "rain_today": StringType(),
    "rain_tomorrow": StringType(),
}
OBSERVATION_SCHEMA = StructType(
    [StructField(name, dtype) for name, dtype in _OBSERVATION_TYPES.items()]
)
OBSERVATION_COLUMNS = tuple(_OBSERVATION_TYPES)
# The corresponding CSV header names: Date, Location, MinTemp and so on.
OBSERVATION_HEADER = (
    "Date",
    *(
        "".join(map(str.capitalize, name.split("_")))
        for name in OBSERVATION_COLUMNS[1:]
    ),
)
MEASUREMENT_COLUMNS = tuple(
    name for name, dtype in _OBSERVATION_TYPES.items() if dtype == DoubleType()
)
WIND_DIRECTION_COLUMNS = ("wind_gust_dir", "wind_dir_9am", "wind_dir_3pm")
RAIN_FLAG_COLUMNS = ("rain_today", "rain_tomorrow")
DATE_LOCATION_COLUMNS = ("obs_date", "location")

# The latest version of an observation is the delivery that sorts last by these columns.
VERSION_ORDER = ("issued_at", "delivery_id")

_OBSERVATION_DDL = ", ".join(
    f"{name} {dtype.simpleString()}" for name, dtype in _OBSERVATION_TYPES.items()
)
SCHEMAS = {
    "weather_obs": f"obs_id bigint, {_OBSERVATION_DDL}",
    "weather_feed": f"delivery_id bigint, obs_id bigint, issued_at timestamp_ntz, {_OBSERVATION_DDL}",
    "weather_csv_lines": "line_id bigint, file_name string, line_no int, line string",
    "rain_scores": (
        "score_id bigint, model_name string, split string, location string, scored_at timestamp_ntz, "
        "label int, score double"
    ),
    "review_sentences": "sentence_id bigint, split string, sentence string, label int",
    "sentence_tsv_lines": "line_id bigint, file_name string, split string, line_no int, line string",
    "validation_logits": "run_id bigint, epoch int, sentence_id bigint, label int, logit double",
    "encoder_states": "example_id bigint, split string, label int, hidden array<array<float>>",
    "encoder_checkpoints": (
        "model_name string, model_type string, hidden_size int, pad_token string, unk_token string, "
        "position_embeddings array<array<float>>, head_weights array<float>, head_bias float"
    ),
    "subword_vocab": "token_id bigint, model_name string, token string, embedding array<float>",
    "supplied_models": (
        "model_name string, model_type string, hidden_size int, tokenizer_file string, lower_case boolean, "
        "cls_token string, sep_token string, pad_token string, unk_token string"
    ),
    "supplied_model_files": "file_id bigint, model_name string, file_name string, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table from ``data_dir``. The explicit schema avoids triggering a Spark job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_deliveries(
    spark: SparkSession, data_dir: str, cols: Sequence[str]
) -> DataFrame:
    """Load ``delivery_id`` and ``cols`` from the feed, deduplicating redeliveries, which are exact copies."""
    return (
        load_table(spark, data_dir, "weather_feed")
        .select("delivery_id", *cols)
        .distinct()
    )
